"""Tests for Hilbert curve sharding."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import count_distinct, length, spark_partition_id

from tests.llm.texts import EDGE_CASE_ROWS
from tests.support import assert_rows, limits, table
from voxcohort.llm.queries import shard_layout
from voxcohort.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards
from voxcohort.runtime import ROWS_PER_TASK


def assert_balanced_contiguous_shards(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    ordered = sorted((row.shard, row.slot, row.curve_index) for row in rows)
    assert [row[:2] for row in ordered] == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert [row[2] for row in ordered] == sorted(row.curve_index for row in rows)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions))).T
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_written_shards_are_clustered_on_both_skewed_dimensions(spark, tmp_path):
    points = [
        (16 * i + j, 2.0**i, f"name{j:02d}") for i in range(16) for j in range(16)
    ]
    sharded = assign_hilbert_shards(
        table(spark, "doc_id bigint, x double, y string", *points), ["x", "y"], 16
    )
    write_shards(sharded, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(stored.select("doc_id", "x", "y").collect()) == points
    distinct_counts = (
        stored.groupBy("shard").agg(count_distinct("x"), count_distinct("y")).collect()
    )
    assert sorted(distinct_counts) == [(shard, 4, 4) for shard in range(16)]


def test_hot_cell_is_split_and_layout_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    other_rows = [
        (i, rng.choice([None, *"aéz"]), rng.choice([None, np.nan, rng.random()]))
        for i in range(300, 500)
    ]
    docs = table(
        spark,
        "doc_id bigint, x string, y double",
        *[(i, "hot", 1.0) for i in range(300)],
        *other_rows,
    )
    rows = (
        assign_hilbert_shards(docs, ["x", "y"], 7)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_balanced_contiguous_shards(rows, 7)
    assert max(Counter(row.task for row in rows).values()) < 150
    with limits(spark, {ROWS_PER_TASK: 5}):
        resharded = assign_hilbert_shards(docs.repartition(9), ["x", "y"], 7).collect()
    assert {(row.doc_id, row.shard, row.slot) for row in resharded} == {
        (row.doc_id, row.shard, row.slot) for row in rows
    }


def reference_hilbert_curve(bits):
    """Return the cells of a square grid in Hilbert order.

    The curve is built recursively from four copies of the lower-order curve, with the first and last reflected.
    """
    if not bits:
        return [(0, 0)]
    subcurve = reference_hilbert_curve(bits - 1)
    half = 1 << bits - 1
    return [
        *[(y, x) for x, y in subcurve],
        *[(x, half + y) for x, y in subcurve],
        *[(half + x, half + y) for x, y in subcurve],
        *[(2 * half - 1 - y, half - 1 - x) for x, y in subcurve],
    ]


def test_layout_matches_global_sort_along_reference_curve(spark):
    rng = random.Random(1)
    curve = reference_hilbert_curve(3)
    points = [
        (i, rng.choice([None, *"aaaabcdéz"]), rng.choice([None, 7, rng.randrange(50)]))
        for i in range(203)
    ]

    def quantile_bucket(point, axis):
        if point[axis] is None:
            return 0
        return (
            8
            * sum(other[axis] is None or other[axis] < point[axis] for other in points)
            // len(points)
        )

    def sort_key(point):
        tie_break = xxhash.xxh64_intdigest(point[0].to_bytes(8, "little"), seed=42)
        return (
            curve.index((quantile_bucket(point, 1), quantile_bucket(point, 2))),
            tie_break,
        )

    expected, shard_sizes = [], Counter()
    for rank, point in enumerate(sorted(points, key=sort_key)):
        shard = rank * 9 // len(points)
        expected.append((point[0], sort_key(point)[0], shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    sharded = assign_hilbert_shards(
        table(spark, "doc_id bigint, x string, y int", *points), ["x", "y"], 9, bits=3
    )
    assert_rows(sharded.select("doc_id", "curve_index", "shard", "slot"), expected)


@pytest.mark.parametrize("shards", [5, 40])
def test_handles_edge_case_rows(odd_docs, shards):
    rows = assign_hilbert_shards(
        odd_docs, ["source", length("text"), "doc_id"], shards
    ).collect()
    assert_balanced_contiguous_shards(rows, shards)
    assert Counter((*row[:2], row.position) for row in rows) == Counter(
        (*row[:2], "mine") for row in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        assign_hilbert_shards(no_docs, ["source"], 3).select("shard", "slot").collect()
        == []
    )


def test_report_assigns_every_document_to_a_shard(spark, study_folder, corpus):
    rows = shard_layout(spark, study_folder).collect()
    assert_balanced_contiguous_shards(rows, 24)
    assert sorted(row[:2] for row in rows) == sorted(
        (i, len(text.encode()) + 8) for i, text in corpus.items()
    )
