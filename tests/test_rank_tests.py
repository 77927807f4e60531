"""Rank tests and false discovery rate control, checked against a brute-force pairwise computation."""

import itertools
import math

import numpy as np
import pytest

from tests.support import NAN, assert_rows, table
from voxcohort.operators.ranking import annotate_results


def brute_force_mann_whitney(negatives, positives):
    """Return the U statistic, two-sided p-value and effect size (absolute difference in medians)."""
    n0 = len(negatives)
    n1 = len(positives)
    pooled = np.append(negatives, positives)
    u = (negatives[:, None] > positives).sum() + (
        negatives[:, None] == positives
    ).sum() / 2
    tie_counts = np.unique(pooled, return_counts=True)[1]
    deviation, n = abs(u - n0 * n1 / 2), n0 + n1
    if min(n0, n1) <= 8 and tie_counts.max() == 1:
        m = min(n0, n1)
        rank_sums = np.array(
            [sum(ranks) for ranks in itertools.combinations(range(n), m)]
        )
        p = (np.abs(rank_sums - rank_sums.mean()) >= deviation - 1e-9).mean()
    else:
        variance = (
            n0 * n1 / 12 * (n + 1 - (tie_counts**3 - tie_counts).sum() / (n * (n - 1)))
        )
        p = (
            min(1.0, math.erfc((deviation - 0.5) / math.sqrt(2 * variance)))
            if variance
            else 1.0
        )
    return u, p, abs(np.median(positives) - np.median(negatives))


@pytest.fixture(scope="module")
def study():
    rng = np.random.default_rng(3)
    targets = {
        "even": [0, 1] * 12 + [None],
        "rare": [1] * 5 + [0] * 20,
        "too_rare": [1] * 4 + [0] * 21,
    }
    signal = rng.normal(size=25) + 4 * np.array(
        [label or 0 for label in targets["even"]]
    )
    with_nan = np.append(NAN, rng.normal(size=24))
    return (
        np.column_stack([signal, rng.integers(0, 3, 25), np.ones(25), with_nan]),
        targets,
    )


def test_annotate_results_orders_features_by_position_and_preserves_all_rows(spark):
    results_df = table(
        spark, "target string, model string", ("y", "m"), ("y", "m"), ("y", "PCA")
    )
    schema = (
        "target string, model string, position int, feature string, significant boolean"
    )
    significance_df = table(
        spark, schema, ("y", "m", 2, "a", False), ("y", "m", 1, "b", True)
    )
    assert_rows(
        annotate_results(results_df, significance_df),
        [("y", "m", "b, a", "True, False")] * 2 + [("y", "PCA", "", "")],
    )
