"""Sharding by Hilbert curve order over several metadata columns.

Rows that are close along the curve are close in every column. Each shard therefore covers a narrow range of all of
them, and a reader that filters on any of the columns can skip most files using min/max statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    grouping_id,
    lit,
    percentile_approx,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from voxcohort.functions.numeric import int_div
from voxcohort.functions.vectors import constant
from voxcohort.llm.tables import order_by_range_tiles, unique_column_name
from voxcohort.operators.ordered import running_sum
from voxcohort.runtime import materialize, compute_partition_count

# Width of the sort key: the high bits hold the curve index, and a hash of the id fills the rest as a tie-breaker.
_POSITION_BITS = 63
_MAX_CURVE_BITS = 40


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of a matrix with one row per dimension (Skilling 2004)."""
    axes = coordinates.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_reflected = axis >> bit & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_reflected)
            axes[0] ^= low_mask * is_reflected | swap_mask
            axis ^= swap_mask
    index, parity = np.zeros_like(axes[0]), 0
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ axis >> bit & 1
            index = index << 1 | parity
    return index


def assign_hilbert_shards(
    docs: DataFrame, dimensions: Sequence[Column | str], num_shards: int, bits: int = 6
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and a consecutive per-shard ``slot``. Shard sizes differ by at most one row.

    Each dimension, numeric or not, is split into ``2 ** bits`` buckets at its exact quantiles, nulls first. Rows with
    the same curve index are ordered by a hash of their id, so even heavily skewed data is spread across tasks and
    shards. Duplicate rows get adjacent slots. The rows are shuffled once and returned in curve order.
    Texts of any length, null ids and other columns pass through unchanged, but existing columns with the three output
    names are overwritten. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) <= _MAX_CURVE_BITS or bits > 10:
        raise ValueError(
            f"there must be a shard, and 1 to 10 bits per dimension but {_MAX_CURVE_BITS} at most in all"
        )
    columns = [
        col(dimension) if isinstance(dimension, str) else dimension
        for dimension in dimensions
    ]
    names = [f"dimension_{i}" for i in range(len(columns))]
    points = materialize(docs.select("doc_id", *columns).toDF("doc_id", *names))
    num_rows = points.count()
    tie_break_bits = _POSITION_BITS - bits * len(columns)
    boundaries = _compute_quantile_boundaries(points, names, num_rows, 1 << bits)

    @arrow_udf("bigint")
    def encode_sort_key(tie_break: pa.Array, *buckets: pa.Array) -> pa.Array:
        index = hilbert_index(np.array([bucket.to_numpy() for bucket in buckets]), bits)
        return pa.array(index << tie_break_bits | tie_break.to_numpy())

    def build_sort_key(values: Sequence[Column]) -> Column:
        tie_break = shiftrightunsigned(xxhash64("doc_id"), 64 - tie_break_bits)
        return encode_sort_key(
            tie_break,
            *[
                _bucketize(value, bounds)
                for value, bounds in zip(values, boundaries, strict=True)
            ],
        )

    key_col = unique_column_name(docs, "position")
    sort_keys = points.select(
        build_sort_key([col(name) for name in names]).alias(key_col)
    )
    sorted_docs, rank = _sort_with_global_rank(
        docs.withColumn(key_col, build_sort_key(columns)), sort_keys, key_col
    )
    shard = int_div(rank * num_shards, max(num_rows, 1))
    output_columns = {
        "curve_index": shiftright(col(key_col)["value"], tie_break_bits),
        "shard": shard.cast("int"),
        "slot": rank - int_div(shard * num_rows + num_shards - 1, num_shards),
    }
    return sorted_docs.withColumns(output_columns).drop(key_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_hilbert_shards`` to a new directory as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_quantile_boundaries(
    points: DataFrame, names: list[str], num_rows: int, num_buckets: int
) -> list[list[tuple]]:
    """For each dimension, return (bucket, minimum value) for its non-empty buckets above 0, in descending order."""
    counts = materialize(
        points.groupingSets([[name] for name in names], *names).agg(
            grouping_id().alias("dimension"), count("*").alias("rows")
        )
    )
    cumulative_counts = (
        order_by_range_tiles(counts, ["dimension"], names)
        .scan(through=running_sum("rows"))
        .rows
    )
    bucket = int_div(
        (col("through") - col("rows")) * num_buckets, max(num_rows, 1)
    ).alias("cell")
    min_values = cumulative_counts.groupBy("dimension", bucket).agg(
        *[F.min(name).alias(name) for name in names]
    )
    boundary_rows = sorted(
        min_values.where(col("cell") > 0).collect(), key=lambda row: -row.cell
    )
    return [
        [(row.cell, row[name]) for row in boundary_rows if row[name] is not None]
        for name in names
    ]


def _bucketize(value: Column, boundaries: list[tuple]) -> Column:
    null_case = when(value.isNull(), 0)
    return reduce(
        lambda acc, bound: acc.when(value >= lit(bound[1]), bound[0]),
        boundaries,
        null_case,
    ).otherwise(0)


def _sort_with_global_rank(
    df: DataFrame, sort_keys: DataFrame, key_col: str
) -> tuple[DataFrame, Column]:
    """Sort wide rows by the bigint ``key_col`` in one shuffle, and return them with a zero-based rank expression.

    Partition ranges and rank offsets are precomputed from ``sort_keys``, a narrow table of the same keys, so a retried
    task sees the same rows. ``key_col`` becomes a struct whose ``value`` field holds the sort key.
    """
    sort_keys = materialize(sort_keys)
    num_partitions = compute_partition_count(df.sparkSession)
    fractions = lit([i / num_partitions for i in range(num_partitions)])
    quantiles = sort_keys.agg(
        percentile_approx(key_col, fractions, max(10_000, 20 * num_partitions))
    ).first()[0]
    boundaries = np.unique(np.array(quantiles or [], np.int64)[1:])

    @arrow_udf("int")
    def assign_partition(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries, values.to_numpy()), pa.int32())

    partition_id, counts = (
        sort_keys.select(assign_partition(key_col).alias("task"))
        .groupBy("task")
        .count()
        .toArrow()
        .columns
    )
    partition_sizes = np.zeros(len(boundaries) + 1, np.int64)
    partition_sizes[partition_id.to_numpy()] = counts.to_numpy()
    keyed_df = df.withColumn(
        key_col,
        struct(col(key_col).alias("value"), assign_partition(key_col).alias("task")),
    )
    partition_id = col(key_col)["task"]
    sort_key = col(key_col)["value"]
    local_rank = row_number().over(
        Window.partitionBy(partition_id).orderBy(sort_key, "doc_id")
    )
    rank_offsets = constant(
        (np.cumsum(partition_sizes) - partition_sizes).tolist(), "array<bigint>"
    )
    return (
        keyed_df.repartitionById(len(partition_sizes), partition_id),
        rank_offsets[partition_id] + local_rank - 1,
    )
