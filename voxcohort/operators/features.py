"""Subject tables with their acoustic features packed into one array column.

Spark disables whole-stage code generation for plans with more than 100 columns, and a study has
about 1,000 features. Tables therefore use the wide format only when they are read and written.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    forall,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
)
from pyspark.sql.types import StructType

from voxcohort.functions.names import make_names_unique, quoted
from voxcohort.functions.numeric import finite
from voxcohort.functions.vectors import constant
from voxcohort.matrices import from_bytes, to_bytes, to_matrix
from voxcohort.runtime import CELLS_PER_TASK, compute_partition_count

# Sentinel slot that identifies the table's non-feature columns.
_NON_FEATURE_GROUP = -1
# Short columns are batched into one analysis call, up to about this many values.
_VALUES_AT_ONCE = 100_000
_LABELS_PER_BYTE = 4


@dataclass(frozen=True)
class FeatureTable:
    """A table whose ``features`` array holds a finite double or a null for each of ``names``."""

    rows: DataFrame
    names: Sequence[str]

    @classmethod
    def from_wide(cls, wide_df: DataFrame, names: Sequence[str]) -> FeatureTable:
        """Pack the numeric columns ``names`` into an array, replacing non-finite values with null."""
        feature_names = set(names)
        other_cols = [
            quoted(name) for name in wide_df.columns if name not in feature_names
        ]
        features = F.transform(
            array(*[wide_df[quoted(name)] for name in names]).cast("array<double>"),
            finite,
        )
        return cls(
            wide_df.withColumn("features", features).select(*other_cols, "features"),
            list(names),
        )

    def transform(self, func: Callable[..., DataFrame], *args: object) -> FeatureTable:
        """Apply a DataFrame transformation that leaves the ``features`` column unchanged."""
        return replace(self, rows=func(self.rows, *args))

    def complete(self) -> FeatureTable:
        """Drop rows with any null feature. Missing values are never imputed."""
        return replace(
            self,
            rows=self.rows.where(forall("features", lambda value: value.isNotNull())),
        )

    def value(self, name: str) -> Column:
        """Return a single feature as a column."""
        return col("features")[self.names.index(name)]

    def values(self, names: Sequence[str]) -> Column:
        """Return the given features as an array column, in the order of ``names``."""
        slot_by_name = {name: slot for slot, name in enumerate(self.names)}

        def select_features(features: Column) -> Column:
            return array(*[features[slot_by_name[name]] for name in names]).cast(
                "array<double>"
            )

        # Reference ``features`` only once, because a pushed-down filter recomputes it for every reference.
        return F.transform(array("features"), select_features)[0]

    def select(self, names: Sequence[str]) -> FeatureTable:
        """Keep only the features ``names``, in that order."""
        return FeatureTable(
            self.rows.withColumn("features", self.values(names)), list(names)
        )

    def without_prefix(self, prefix: str) -> FeatureTable:
        """Strip ``prefix`` from the feature names so that they match across waves."""
        return replace(self, names=[name.removeprefix(prefix) for name in self.names])

    def long(self, *id_cols: str) -> DataFrame:
        """Unpivot to one row per input row and feature, with ``id_cols``, ``slot`` (array index) and ``value``."""
        # A non-outer explode makes Spark add a filter for empty arrays, which computes each array a second time.
        explode = posexplode_outer if self.names else posexplode
        return self.rows.select(*id_cols, explode("features").alias("slot", "value"))

    def named(self, df: DataFrame, output_col: str = "feature") -> DataFrame:
        """Replace the ``slot`` column of ``df`` with ``output_col``, which holds the feature name."""
        feature_name = constant(list(self.names), "array<string>")[col("slot")]
        return df.withColumn("slot", feature_name).withColumnRenamed("slot", output_col)

    def wide(self, prefix: str = "") -> DataFrame:
        """Return the table in wide format: the non-feature columns, then one column per feature."""
        other_cols = [name for name in self.rows.columns if name != "features"]
        output_names = make_names_unique(
            [prefix + name for name in self.names], taken=other_cols
        )
        features = col("features")
        feature_cols = [features[slot] for slot in range(len(output_names))]
        return self.rows.select(*map(quoted, other_cols), *feature_cols).toDF(
            *other_cols, *output_names
        )


def count_non_null(features_col: str = "features") -> Column:
    """Count the non-null features in each row."""
    return size(array_compact(features_col))


def melt(
    rows: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot columns of the same type to long format. The query plan stays small for any number of columns."""
    values = array(*map(quoted, value_cols))
    return rows.select(*id_cols, posexplode(values).alias("_slot", value_name)).select(
        *id_cols,
        constant(list(value_cols), "array<string>")[col("_slot")].alias(var_name),
        value_name,
    )


# Helpers for statistics that sort each feature once and reuse the order across many label vectors.
#
# A cohort table is wide and short: about 1,000 features and dozens of targets, and a whole column fits in one task for
# up to millions of subjects. Ranking such columns as matrices is hundreds of times cheaper than a window per target.
# Callers check ``columns_per_task`` and fall back to Spark SQL for longer columns.


def columns_per_task(table: FeatureTable, n_rows: int, n_labels: int) -> int:
    """Return how many whole feature columns fit in a task alongside the packed labels. May be zero."""
    return max(
        0,
        CELLS_PER_TASK.of(table.rows) // max(n_rows, 1)
        - n_labels // (8 * _LABELS_PER_BYTE)
        - 1,
    )


def pack_labels(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Bit-pack the ``labels`` list column into byte columns, two bits per label, since every task gets a copy."""
    labels = to_matrix(rows["labels"]).astype(np.uint8) & 3
    packed = rows.drop_columns("labels")
    for start in range(0, labels.shape[1], _LABELS_PER_BYTE):
        shifted = [
            label << 2 * i
            for i, label in enumerate(labels.T[start : start + _LABELS_PER_BYTE])
        ]
        packed = packed.append_column(
            f"labels_{start // _LABELS_PER_BYTE}",
            pa.array(np.bitwise_or.reduce(shifted)),
        )
    return packed


def unpack_labels(
    rows: pa.Table, n_labels: int, row_order: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each label vector packed by ``pack_labels``, in ``row_order``. A label of -1 is decoded as 3."""
    for start in range(0, n_labels, _LABELS_PER_BYTE):
        packed = rows[f"labels_{start // _LABELS_PER_BYTE}"].to_numpy().take(row_order)
        yield from (
            packed >> 2 * i & 3 for i in range(min(_LABELS_PER_BYTE, n_labels - start))
        )


def map_columns(
    table: FeatureTable,
    max_columns: int,
    analysis_fn: Callable[[np.ndarray, np.ndarray, pa.Table], pa.Table],
    schema: StructType | str,
    preprocess_fn: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda rows: rows,
) -> DataFrame:
    """Partition the features across tasks, at most ``max_columns`` each, and call ``analysis_fn(slots, columns, rows)``.

    ``columns`` is a matrix with one feature per row and NaN for missing values. ``rows`` holds the non-feature columns
    after ``preprocess_fn`` is applied. Each task reads its features sequentially and processes them in small batches,
    or one at a time if the columns are long.
    """
    n_features = len(table.names)
    shard_size = max(
        1,
        min(
            max_columns,
            -(-n_features // compute_partition_count(table.rows.sparkSession)),
        ),
    )
    n_shards = max(1, -(-n_features // shard_size))

    def split_into_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches if n_features else ():
            non_feature_bytes, columns = (
                to_bytes(preprocess_fn(batch.drop_columns("features"))),
                to_matrix(batch["features"]).T,
            )
            slots = np.arange(n_features, dtype=np.int32)
            for shard in range(n_shards):
                shard_slots = slots[shard * shard_size : (shard + 1) * shard_size]
                keys = [
                    np.full(len(shard_slots) + 1, shard, np.int32),
                    np.insert(shard_slots, 0, _NON_FEATURE_GROUP),
                ]
                chunks = [
                    non_feature_bytes,
                    *[columns[slot].tobytes() for slot in shard_slots],
                ]
                yield pa.record_batch([*keys, chunks], ["share", "slot", "cell"])

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            entry
            for batch in batches
            for entry in zip(batch["slot"].to_pylist(), batch["cell"], strict=True)
        )
        buffered: dict[int, np.ndarray] = {}
        for slot, slot_chunks in itertools.groupby(chunks, lambda entry: entry[0]):
            if slot == _NON_FEATURE_GROUP:
                rows = pa.concat_tables(
                    from_bytes(chunk) for _, chunk in slot_chunks
                ).combine_chunks()
                continue
            buffered[slot] = np.frombuffer(
                b"".join(chunk.as_buffer() for _, chunk in slot_chunks)
            )
            if (
                len(buffered) * len(rows) >= _VALUES_AT_ONCE
                or (slot + 1) % shard_size == 0
                or slot + 1 == n_features
            ):
                slots = np.array(list(buffered), np.int32)
                columns = np.array(list(buffered.values()))
                buffered = {}
                yield from analysis_fn(slots, columns, rows).to_batches()

    # Sort every column's chunks into the same order so that rows stay aligned across columns.
    return (
        table.rows.mapInArrow(split_into_shards, "share int, slot int, cell binary")
        .withColumn("piece", monotonically_increasing_id())
        .repartitionById(n_shards, "share")
        .sortWithinPartitions("share", "slot", "piece")
        .mapInArrow(process_shard, schema)
    )
