"""Helpers for row keys and for skew-tolerant joins and sorting."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from voxcohort.llm.bloom import BlockedBloomFilter
from voxcohort.operators.ordered import OrderedGroups
from voxcohort.runtime import ConfigurableLimit, materialize, compute_partition_count

# Broadcast threshold for lookup tables, in bytes of serialized JSON.
MAX_BROADCAST_BYTES = ConfigurableLimit("spark.voxcohort.llm.lookupBytes", 16 << 20)


def row_key(id_col: str = "doc_id", *content_cols: Column | str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different content."""
    return struct(
        col(id_col).alias("id"), xxhash64(*(content_cols or ["text"])).alias("content")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and return it with a size-based join hint, along with whether it will be broadcast."""
    materialized_df = materialize(df)
    size_bytes = (
        materialized_df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
        or 0
    )
    is_broadcast = size_bytes <= MAX_BROADCAST_BYTES.of(df)
    return (
        materialized_df.hint("broadcast" if is_broadcast else "shuffle_hash"),
        is_broadcast,
    )


def join_results(
    df: DataFrame, key: Column, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results_df``, which has one row per ``key``, back to ``df``.

    Its non-key columns replace same-named columns in ``df``. If it is too large to broadcast, a Bloom filter of its
    keys is broadcast instead, and only rows that may match are shuffled.
    """
    key_col = unique_column_name(df, "key")
    lookup_df, is_broadcast = broadcast_if_small(
        results_df.withColumnRenamed("key", key_col)
    )
    keyed_df = df.withColumn(key_col, key).drop(
        *[column for column in lookup_df.columns if column != key_col]
    )
    if is_broadcast:
        return keyed_df.join(lookup_df, key_col, how).drop(key_col)
    bloom_filter = BlockedBloomFilter.of(lookup_df, key_col, lookup_df.count())
    joined_df = bloom_filter.possible_hits(keyed_df, key_col).join(
        lookup_df, key_col, how
    )
    if how != "inner":
        joined_df = joined_df.unionByName(
            bloom_filter.certain_misses(keyed_df, key_col), allowMissingColumns=True
        )
    return joined_df.drop(key_col)


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table to a DataFrame that may be heavily skewed on the join key ``on``.

    A small lookup table is broadcast. Otherwise ``df`` is salted by ``spread_by``, and each lookup row is replicated
    only to the salts that occur with its key. This scans ``df`` twice, so it should be materialized.
    """
    hinted_df, is_broadcast = broadcast_if_small(lookup_df)
    if is_broadcast:
        return df.join(hinted_df, on, how)
    salted_df = df.withColumn(
        "salt", pmod(xxhash64(spread_by), lit(compute_partition_count(df.sparkSession)))
    )
    replicated_df = salted_df.select(on, "salt").distinct().join(hinted_df, on)
    return salted_df.join(replicated_df.hint("shuffle_hash"), [on, "salt"], how).drop(
        "salt"
    )


def order_by_range_tiles(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> OrderedGroups:
    """Order rows within groups, splitting every group into ranges since any may be too large for one task."""
    return OrderedGroups.of(df, group_cols, order_cols, largest=sys.maxsize)


def most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``, excluding all rows tied across the cutoff."""
    # Counts that sum to N take fewer than sqrt(2N) distinct values, so this histogram is always small.
    histogram = counts_df.groupBy("count").agg(F.count("*").alias("rows")).collect()
    for count, num_rows in sorted(histogram, reverse=True):
        limit -= num_rows
        if limit < 0:
            return counts_df.where(col("count") > count)
    return counts_df
