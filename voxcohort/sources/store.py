"""Crash-safe output tables: every write creates a new numbered commit folder, and nothing is deleted."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    percentile_approx,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from voxcohort.functions.names import quoted
from voxcohort.functions.numeric import finite
from voxcohort.runtime import (
    RECORDINGS_PER_COMMIT,
    ConfigurableLimit,
    hadoop_path,
    literal_table,
    materialize,
    run_concurrently,
)
from voxcohort.sources.manifests import Manifest, exists

# Compaction fan-in for append-only tables: how many commits, or parts of the same level, are merged into one part.
PARTS_PER_MERGE = ConfigurableLimit("spark.voxcohort.partsPerMerge", 16)

_COMMIT_PREFIX = "commit-"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table stored as a folder of commits. A commit is visible once it has a ``_SUCCESS`` marker.

    Use ``latest`` to read a table that each run replaces, and ``appended`` to read one written with ``append``.
    """

    spark: SparkSession
    folder: str

    def write(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        suffix: str = "",
        **options: object,
    ) -> str:
        """Write ``rows`` as the next commit and return its path, which ends in ``suffix`` (such as ``-full``)."""
        commit_numbers = [int(name.split("-")[1]) for name in self._commit_names()]
        path = self._commit_path(max(commit_numbers, default=0) + 1) + suffix
        rows.write.format(file_format).partitionBy(*partition_by).options(
            **options, **_SUCCESS_MARKER_OPTIONS
        ).save(path)
        return path

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as the next commit, and compact the table if enough commits have accumulated.

        Compaction is tiered by level, so after n commits a row has been rewritten about log(n) times and the table
        has about log(n) parts. A compaction takes effect when its manifest is published; until then, or if it is
        interrupted, readers use its source folders.
        """
        manifest, commits, last_number = self._state()
        rows.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
            self._commit_path(last_number + 1)
        )
        source_paths = [*commits, self._commit_path(last_number + 1)]
        fan_in = max(PARTS_PER_MERGE.of(rows), 2)
        if len(source_paths) < fan_in:
            return
        parts, level = list(manifest.parts), 1
        while (
            len(
                same_level_parts := [
                    name for name, part_level in parts if part_level == level
                ]
            )
            >= fan_in - 1
        ):
            source_paths += [f"{self.folder}/{name}" for name in same_level_parts]
            parts, level = parts[: -len(same_level_parts)], level + 1
        merged_name = f"merged-{last_number + 1:08d}-{uuid.uuid4().hex}"
        merged_df = self.spark.read.option("mergeSchema", True).parquet(*source_paths)
        merged_df.hint("rebalance").write.parquet(f"{self.folder}/{merged_name}")
        Manifest(
            manifest.version + 1, last_number + 1, (*parts, (merged_name, level))
        ).publish(self.spark, self.folder)

    def parts(self) -> list[str]:
        """Return the folders that together hold every appended row exactly once, without a directory listing."""
        manifest, commits, _ = self._state()
        return [*[f"{self.folder}/{name}" for name, _ in manifest.parts], *commits]

    def commits(self) -> list[str]:
        """Return the paths of the completed commits, oldest first."""
        return list(self.newest_first())[::-1]

    def newest_first(self) -> Iterator[str]:
        """Iterate over the paths of the completed commits, newest first, checking each one lazily."""
        paths = (f"{self.folder}/{name}" for name in reversed(self._commit_names()))
        return (path for path in paths if self._is_finished(path))

    def latest_path(self) -> str:
        """Return the path of the latest completed commit."""
        if not (path := next(self.newest_first(), None)):
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        return path

    def latest(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest completed commit."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.latest_path())

    def replace(self, rows: DataFrame, **options: object) -> DataFrame:
        """Write ``rows`` as a new commit that supersedes the earlier ones, and return it read back from storage."""
        return self.spark.read.schema(rows.schema).parquet(self.write(rows, **options))

    def appended(self, schema: StructType | str) -> DataFrame:
        """Read all completed commits, or return an empty DataFrame if there are none."""
        parts = self.parts()
        return (
            self.spark.read.schema(schema).parquet(*parts)
            if parts
            else literal_table(self.spark, [], schema)
        )

    def missing(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the ``rows`` whose key hasn't been appended yet, so an interrupted job can resume."""
        return rows.join(
            self.appended(rows.select(*key).schema), list(key), "left_anti"
        )

    def pending_batches(
        self, recordings: DataFrame, requested_df: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield the recordings in ``requested_df`` that haven't been appended yet, in batches to commit separately.

        Only the IDs are compared with the table. Each batch's IDs are small enough to broadcast, so
        selecting its recordings never shuffles the audio.
        """
        pending_df = materialize(
            self.missing(requested_df.select("rec_id"), ["rec_id"])
        )
        for in_range in _key_range_predicates(
            pending_df,
            "rec_id",
            -(-pending_df.count() // RECORDINGS_PER_COMMIT.of(pending_df)),
        ):
            yield recordings.where(in_range).join(
                broadcast(pending_df.where(in_range)), "rec_id", "left_semi"
            )

    def _state(self) -> tuple[Manifest, list[str], int]:
        """Return the manifest, the completed commits after it, and the last commit number used, even if incomplete."""
        manifest = Manifest.newest(self.spark, self.folder)
        candidate_paths = map(self._commit_path, count(manifest.through + 1))
        started_commits = list(
            takewhile(lambda path: exists(self.spark, path), candidate_paths)
        )
        return (
            manifest,
            list(filter(self._is_finished, started_commits)),
            manifest.through + len(started_commits),
        )

    def _commit_path(self, number: int) -> str:
        return f"{self.folder}/{_COMMIT_PREFIX}{number:08d}"

    def _is_finished(self, commit_path: str) -> bool:
        return exists(self.spark, f"{commit_path}/_SUCCESS")

    def _commit_names(self) -> list[str]:
        if not exists(self.spark, self.folder):
            return []
        file_system, jvm_path = hadoop_path(self.spark, self.folder)
        names = [
            status.getPath().getName() for status in file_system.listStatus(jvm_path)
        ]
        return sorted(name for name in names if name.startswith(_COMMIT_PREFIX))


def publish(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Concurrently replace the named tables under ``folder`` and return them read back from storage."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        lambda name=name: StoredTable(spark, f"{folder}/{name}").replace(tables[name])
        for name in tables
    ]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest commit of a stored table, falling back to plain Parquet files at ``path``."""
    return spark.read.parquet(next(StoredTable(spark, path).newest_first(), path))


def _key_range_predicates(rows: DataFrame, key: str, num_ranges: int) -> list[Column]:
    """Return predicates that split ``rows`` into roughly equal-sized ranges of a numeric key."""
    if num_ranges <= 1:
        return [lit(True)] * num_ranges
    bounds = rows.agg(
        percentile_approx(
            key, [i / num_ranges for i in range(1, num_ranges)], 100 * num_ranges
        )
    ).first()[0]
    inner_predicates = [
        (col(key) > low) & (col(key) <= high) for low, high in pairwise(bounds)
    ]
    return [col(key) <= bounds[0], *inner_predicates, col(key) > bounds[-1]]


# Result tables stored as CSV files that round-trip with their types.

_NESTED_TYPES = (ArrayType, MapType, StructType)

# Standard CSV with doubled quotes. Spark's defaults would trim whitespace, treat backslashes as
# escapes, rewrite line breaks inside a cell and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_results(results: DataFrame, folder: str) -> str:
    """Write ``results`` as a new commit of CSV files with headers, and return its path.

    Nested columns are serialized as JSON. Nulls and non-finite doubles are written as empty cells.
    """
    columns = []
    for field in results.schema:
        value = _nullify_non_finite(col(quoted(field.name)), field.dataType)
        columns.append(
            (
                to_json(value) if isinstance(field.dataType, _NESTED_TYPES) else value
            ).alias(field.name)
        )
    return StoredTable(results.sparkSession, folder).write(
        results.select(*columns), "csv", **_CSV_OPTIONS
    )


def read_results(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the latest results that ``write_results`` wrote to ``folder``."""
    fields = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    nested_types = {
        field.name: field.dataType
        for field in fields
        if isinstance(field.dataType, _NESTED_TYPES)
    }
    csv_schema = StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name in nested_types
                else field
            )
            for field in fields
        ]
    )
    # An empty cell is read as this sentinel and therefore as null, while a quoted empty string is preserved.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(csv_schema).options(
        multiLine=True, mode="FAILFAST", nullValue=null_sentinel, **_CSV_OPTIONS
    )
    parsed_columns = {
        name: from_json(quoted(name), data_type)
        for name, data_type in nested_types.items()
    }
    return reader.csv(StoredTable(spark, folder).latest_path()).withColumns(
        parsed_columns
    )


def read_results_as_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest results without a schema, as string columns named by the header."""
    return spark.read.options(multiLine=True, **_CSV_OPTIONS).csv(
        StoredTable(spark, folder).latest_path()
    )


def save_results(results: DataFrame, folder: str) -> DataFrame:
    """Write ``results`` and return them read back from storage, so that they are computed only once."""
    write_results(results, folder)
    return read_results(results.sparkSession, folder, results.schema)


def _nullify_non_finite(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DoubleType):
        return finite(value)
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _nullify_non_finite(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _nullify_non_finite(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return value
