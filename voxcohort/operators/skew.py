"""Helpers for skewed groups and for rows that are too large to shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode_outer,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
)

from voxcohort.functions.numeric import int_div
from voxcohort.operators.ordered import OrderedGroups, running_sum
from voxcohort.runtime import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    materialize,
    compute_partition_count,
)

# Skew handling: isolate hot groups so they don't slow down the rest.

# Above this many hot groups, skip the split and treat every group as large.
_MAX_HOT_GROUPS = 20


def apply_with_skew_split(
    rows: DataFrame, by: Sequence[str], transform: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Apply the per-group ``transform(rows, largest)`` to regular and hot groups separately.

    ``largest`` is the row count of the largest group passed to that call. Only the few groups that
    exceed the per-task row limit incur the cost of tiling; the rest use plain window functions.
    """
    top_groups = (
        rows.groupBy(*by)
        .agg(count("*").alias("size"))
        .orderBy(desc("size"))
        .take(_MAX_HOT_GROUPS + 1)
    )
    rows_per_task = ROWS_PER_TASK.of(rows)
    hot_groups = [group for group in top_groups if group.size > rows_per_task]
    if len(hot_groups) in (0, len(top_groups)):
        return transform(rows, top_groups[0].size if top_groups else 0)
    is_hot = reduce(
        or_,
        [
            reduce(and_, [col(key).eqNullSafe(group[key]) for key in by])
            for group in hot_groups
        ],
    )
    regular_result = transform(rows.where(~is_hot), top_groups[len(hot_groups)].size)
    return regular_result.unionByName(transform(rows.where(is_hot), top_groups[0].size))


def repartition_by_group(rows: DataFrame, by: Sequence[str], largest: int) -> DataFrame:
    """Repartition on ``by`` if every group fits in one task, so later per-group steps avoid a shuffle."""
    return (
        rows.repartition(compute_partition_count(rows.sparkSession), *by)
        if largest <= ROWS_PER_TASK.of(rows)
        else rows
    )


def explode_range(
    rows: DataFrame, first: Column, last: Column, name: str, longest: int
) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last`` inclusive, splitting oversized ranges across tasks."""
    chunk_size = ROWS_PER_TASK.of(rows)
    if longest <= chunk_size:
        return rows.withColumn(name, explode_outer(sequence(first, last)))
    chunks = rows.withColumn(
        name, explode_outer(sequence(first, last, lit(chunk_size)))
    ).hint("rebalance")
    return chunks.withColumn(
        name, explode_outer(sequence(name, least(col(name) + chunk_size - 1, last)))
    )


# Broadcast joins for rows that are too large to shuffle, such as whole recordings.


def chunked_broadcast_join(
    large_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Inner join ``large_df`` with ``lookup_df``, which has one row per numeric ``key``, and apply ``transform``.

    ``lookup_df`` is broadcast whole if its estimated size is within the broadcast limit. Otherwise it is split
    into key ranges small enough to broadcast, and each range is joined, transformed and materialized in turn.
    The range filter is pushed down to the scan of ``large_df``.
    """
    materialized_lookup = materialize(lookup_df)
    max_bytes = BROADCAST_BYTES.of(lookup_df)
    row_sizes = materialized_lookup.select(
        key, octet_length(to_json(struct("*"))).alias("bytes")
    )
    total_bytes, n_rows, *key_bounds = row_sizes.agg(
        F.sum("bytes"), count("*"), F.min(key), F.max(key)
    ).first()

    def join_key_range(low: int | None, high: int | None) -> DataFrame:
        in_range = col(key).between(low, high)
        return transform(
            large_df.where(in_range).join(
                broadcast(materialized_lookup.where(in_range)), key
            )
        )

    if (total_bytes or 0) <= max_bytes:
        return join_key_range(*key_bounds)
    cumulative_sizes = (
        OrderedGroups.of(row_sizes, [], [key], n_rows)
        .scan(end=running_sum("bytes"))
        .rows
    )
    key_ranges = (
        cumulative_sizes.groupBy(int_div("end", max_bytes))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        DataFrame.unionByName,
        [materialize(join_key_range(low, high)) for _, low, high in key_ranges],
    )
