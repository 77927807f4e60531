"""Read and write plain files on any file system shared by the executors."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from voxcohort.functions.names import strip
from voxcohort.operators.ordered import OrderedGroups, row_number
from voxcohort.sources.listing import list_files
from voxcohort.sources.paths import to_absolute_path, resolve_filesystem
from voxcohort.sources.store import StoredTable


def input_file_path() -> Column:
    """Return each row's source file path in ``to_absolute_path`` format. Filters on it prune whole files."""
    encoded_path = regexp_replace("_metadata.file_path", r"\Afile:(//)?", "")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def is_hidden_path(root: str) -> Column:
    """Return whether any ``file_path`` component below ``root`` starts with a dot or underscore.

    ``root`` must be in ``to_absolute_path`` format.
    """
    return substr("file_path", lit(len(root) + 1)).rlike(r"/[._]")


def read_files(
    spark: SparkSession, folder: str, suffix: str = "", hidden: bool = False
) -> DataFrame:
    """Read ``file_path`` and ``content`` for the files under ``folder`` that end in ``suffix``.

    Spark reads the regular files, and those it skips are added from a separate listing. Hidden files, whose name
    or folder starts with a dot or underscore, are included only if ``hidden`` is set; other empty files always are.
    """

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            file_system, fs_path = resolve_filesystem(path)
            with file_system.open_input_stream(fs_path, compression=None) as stream:
                yield pa.record_batch({"file_path": [path], "content": [stream.read()]})

    root = to_absolute_path(spark, folder)
    is_hidden = is_hidden_path(root)
    regular_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
        .load(folder)
        .where(col("length") > 0)
        .select(input_file_path().alias("file_path"), "content")
        .where(~is_hidden)
    )
    needs_fallback = when(is_hidden, hidden).otherwise(col("size") == 0) & col(
        "file_path"
    ).endswith(suffix)
    fallback_df = (
        list_files(spark, root)
        .where(needs_fallback)
        .mapInArrow(read_contents, "file_path string, content binary")
    )
    return regular_df.unionByName(fallback_df)


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as ``file_path``, ``line_no`` (1-based) and ``line_text``. Large files are read in splits."""
    lines_df = spark.read.text(paths, lineSep="\n").select(
        input_file_path().alias("file_path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("arrival"),
        regexp_replace("value", "\\A\ufeff", "").alias("line_text"),
    )
    numbered = OrderedGroups.of(lines_df, ["file_path"], ["split", "arrival"]).scan(
        line_no=row_number()
    )
    return numbered.rows.select("file_path", "line_no", "line_text")


# Worklists: text files that list the recordings to process, one per line.


def read_worklists(
    spark: SparkSession, paths: str | list[str], audio_folder: str
) -> DataFrame:
    """Read the lines of worklist files whose entries are relative to ``audio_folder``."""
    return read_lines(spark, paths).select(
        col("file_path").alias("list_name"),
        "line_no",
        lit(to_absolute_path(spark, audio_folder)).alias("folder"),
        "line_text",
    )


def parse_worklist_entries(worklists_df: DataFrame) -> DataFrame:
    """Parse each non-blank line into a trimmed ``name`` and its resolved ``file_path``."""
    return (
        worklists_df.withColumn("name", strip("line_text"))
        .where(col("name") != "")
        .select(
            "list_name",
            "line_no",
            "folder",
            "name",
            concat_ws("/", "folder", "name").alias("file_path"),
        )
    )


def filter_listed_recordings(
    recordings_df: DataFrame, worklists_df: DataFrame
) -> DataFrame:
    """Return the recordings that appear in any worklist. Repeated entries don't produce duplicates."""
    return recordings_df.join(
        parse_worklist_entries(worklists_df).select("file_path").distinct(),
        "file_path",
        "left_semi",
    )


def write_worklist(entries_df: DataFrame, folder: str) -> str:
    """Write the ``name`` column as text, partitioned by the audio ``folder`` column, and return the path."""
    table = StoredTable(entries_df.sparkSession, folder)
    return table.write(
        entries_df.select("folder", "name"), "text", partition_by=["folder"]
    )
