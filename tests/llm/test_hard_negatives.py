"""Tests for hard negative mining, using a brute-force search as the reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import INF, NAN, limits, table, tuples
from voxcohort.llm.hard_negatives import TILE_CELLS, MiningConfig, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_hard_negatives(rows, is_anchor, config):
    vectors = {
        id_: [math.floor(config.scale * x) for x in vector] for id_, vector, _ in rows
    }
    labels = {id_: label for id_, _, label in rows}
    triplets = []
    for anchor in filter(is_anchor, vectors):
        scores = {
            id_: sum(x * y for x, y in zip(vectors[anchor], vector, strict=False))
            for id_, vector in vectors.items()
        }
        ranked = sorted(set(vectors) - {anchor}, key=lambda id_: (-scores[id_], id_))
        for positive in [id_ for id_ in ranked if labels[id_] == labels[anchor]][
            : config.positives
        ]:
            low, high = (
                config.least_percent * scores[positive],
                config.most_percent * scores[positive],
            )
            candidates = [
                id_
                for id_ in ranked
                if labels[id_] != labels[anchor] and low <= 100 * scores[id_] <= high
            ]
            for rank, negative in enumerate(candidates[: config.negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def mine(spark, rows, config=MiningConfig(), every=1):
    return sorted(
        tuples(
            mine_hard_negatives(
                table(spark, SCHEMA, *rows), col("vec_id") % every == 0, config
            )
        )
    )


@pytest.mark.parametrize("cells", [TILE_CELLS.default, 150])
@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(40, 3, least_percent=50, most_percent=95, scale=2)],
)
def test_matches_brute_force_with_ties_and_duplicate_vectors(spark, mining, cells):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(240, 4))
    vectors[::3] = vectors[0]
    rows = [
        (id_ - 20, vector, int(rng.integers(4)))
        for id_, vector in enumerate(vectors.tolist())
    ]
    expected = brute_force_hard_negatives(rows, lambda id_: id_ % 4 == 0, mining)
    with limits(spark, {TILE_CELLS: cells}):
        assert mine(spark, rows, mining, every=4) == expected
    assert len(expected) > 500


def test_score_range_is_inclusive_and_empty_for_scores_below_zero(spark):
    rows = [(0, [1.0], 0), (1, [10.0], 0), (2, [0.0], 0), (3, [-10.0], 0)]
    rows += [
        (4, [11.0], 1),
        (5, [10.0], 1),
        (6, [8.0], 1),
        (7, [7.0], 1),
        (8, [0.0], 1),
        (9, [-9.0], 1),
    ]
    expected = [(0, 1, 1, 5, 10, 10), (0, 1, 2, 6, 10, 8), (0, 2, 1, 8, 0, 0)]
    assert mine(spark, rows, MiningConfig(scale=1), every=100) == expected


def test_skips_invalid_rows_and_deduplicates_ids(spark):
    valid_rows = [
        (0, [1.0, 1.0], 0),
        (1, [1.0, 0.5], 0),
        (2, [1.4], 1),
        (3, [], 0),
        (4, [0.0, 0.0, 9.0], 2),
    ]
    invalid_rows = [
        (5, None, 0),
        (6, [1.0, None], 1),
        (7, [NAN, 1.0], 1),
        (8, [INF, 1.0], 0),
        (9, [1.0, 0.4], None),
    ]
    rows = [
        *valid_rows,
        *invalid_rows,
        (None, [1.0, 0.45], 1),
        valid_rows[2],
        (2, [1.45], 3),
    ]
    conflicting_columns = dict.fromkeys(
        ["id", "score", "slot", "tile", "own", "is_anchor", "rank"], lit("mine")
    )
    mined_df = mine_hard_negatives(
        table(spark, SCHEMA, *rows).withColumns(conflicting_columns), lit(True)
    )
    assert (
        sorted(tuples(mined_df))
        == brute_force_hard_negatives(valid_rows, lambda _: True, MiningConfig())
        != []
    )


def test_large_scores_are_exact_within_int64_and_saturate_on_overflow(spark):
    rows = [
        (0, [2.0**30, 1.0], 0),
        (1, [2.0**30, 2.0], 0),
        (2, [2.0**30, 3.0], 1),
        (3, [2.0**30, 1.0], 1),
    ]
    assert mine(spark, rows, MiningConfig(scale=1), every=100) == [
        (0, 1, 1, 3, 2**60 + 2, 2**60 + 1)
    ]
    overflow_rows = [(0, [1e308], 0), (1, [1e30], 0), (2, [1e20], 1)]
    assert mine(spark, overflow_rows, every=100) == [(0, 1, 1, 2, 2**63 - 1, 2**63 - 1)]


def test_empty_input_returns_no_rows(spark):
    mined_df = mine_hard_negatives(table(spark, SCHEMA), lit(True))
    assert mined_df.columns == [
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    ]
    assert mined_df.isEmpty()
