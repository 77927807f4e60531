"""Window functions return the same rows whether or not their groups are split into tiles."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import SMALL_LIMITS, assert_rows, limits, table
from voxcohort.operators import ordered
from voxcohort.operators.ordered import TILE, OrderedGroups
from voxcohort.operators.skew import explode_range, apply_with_skew_split
from voxcohort.runtime import max_group_size

_draw = random.Random(1)
GROUPS = {
    "hot": [
        (position, _draw.randint(-5, 5))
        for position in sorted(_draw.sample(range(-20, 90), 60))
    ],
    "single": [(3, 7)],
    "sparse": [(0, 1), (1000, 2), (1001, -1)],
}


@pytest.fixture
def rows(spark):
    records = [(name, *entry) for name, entries in GROUPS.items() for entry in entries]
    return table(
        spark,
        "name string, place bigint, value bigint",
        *random.Random(2).sample(records, len(records))
    )


@pytest.fixture(params=["one window", "range tiles", "grid tiles"])
def sequence(request, spark, rows):
    with limits(spark, {} if request.param == "one window" else SMALL_LIMITS):
        position_col = col("place") if request.param == "grid tiles" else None
        groups = OrderedGroups.of(
            rows, ["name"], ["place"], approximate_place=position_col
        )
        assert groups.tiled == (request.param != "one window")
        yield groups


def test_scans_match_reference_loop(sequence):
    result = sequence.scan(
        number=ordered.row_number(),
        through=ordered.running_sum("value"),
        highest=ordered.running_max("value"),
        highest_before=ordered.preceding_max("value"),
        before=ordered.lag_value("value"),
        after=ordered.following("value"),
        lowest=ordered.group_aggregate(F.min, "value"),
    )
    expected = []
    for name, entries in GROUPS.items():
        values = [value for _, value in entries]
        for i, entry in enumerate(entries):
            prefix = values[: i + 1]
            padded = [None, *values, None]
            running = (i + 1, sum(prefix), max(prefix), max(values[:i], default=None))
            expected.append(
                (name, *entry, *running, padded[i], padded[i + 2], min(values))
            )
    assert_rows(result.rows, expected)


def test_scans_skip_rows_that_were_filtered_out(sequence):
    result = sequence.where(col("value") > 3).scan(before=ordered.lag_value("place"))
    filtered = {
        name: [position for position, value in entries if value > 3]
        for name, entries in GROUPS.items()
    }
    expected = [
        (name, *pair)
        for name, positions in filtered.items()
        for pair in zip(positions, [None, *positions], strict=False)
    ]
    assert_rows(result.rows.select("name", "place", "before"), expected)


def test_dense_ranks_count_ties_once(rows, either_way):
    ranked = OrderedGroups.of(rows, ["name"], ["value"]).scan(rank=ordered.dense_rank())
    distinct = {
        name: sorted({value for _, value in entries})
        for name, entries in GROUPS.items()
    }
    expected = [
        (name, *entry, distinct[name].index(entry[1]) + 1)
        for name, entries in GROUPS.items()
        for entry in entries
    ]
    assert_rows(ranked.rows, expected)


def test_skewed_groups_are_processed_separately(spark, rows):
    with limits(spark, SMALL_LIMITS):
        bounds_df = apply_with_skew_split(
            rows, ["name"], lambda df, max_size: df.withColumn("bound", lit(max_size))
        )
    assert_rows(
        bounds_df.groupBy("name", "bound").count(),
        [("hot", 60, 60), ("single", 3, 1), ("sparse", 3, 3)],
    )


def test_sliding_window_spans_tile_boundaries(sequence):
    result_df = sequence.nearby(
        5, lambda window: {"total": F.sum("value").over(window.rowsBetween(-5, 5))}
    )
    expected = [
        (name, *entry, sum(value for _, value in entries[max(i - 5, 0) : i + 6]))
        for name, entries in GROUPS.items()
        for i, entry in enumerate(entries)
    ]
    assert_rows(result_df, expected)


def test_skewed_group_is_spread_across_tiles(spark, rows):
    with limits(spark, SMALL_LIMITS):
        assert (
            max_group_size(
                OrderedGroups.of(rows, ["name"], ["place"]).source, ["name", TILE]
            )
            <= len(GROUPS["hot"]) / 3
        )


def test_explode_range_emits_every_value_of_long_ranges(spark, either_way):
    ranges_df = table(spark, "first bigint, last bigint", (3, 3), (10, 22))
    expected = [(3, 3, 3), *[(10, 22, n) for n in range(10, 23)]]
    assert_rows(
        explode_range(ranges_df, col("first"), col("last"), "n", longest=13), expected
    )
