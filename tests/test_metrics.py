"""Tests for classification metrics on worked examples and edge cases."""

import numpy as np
import pytest

from tests.support import NAN, assert_rows, table
from voxcohort.operators import metrics, ranking
from voxcohort.operators.metrics import CONFUSION_COUNTS, ThresholdPolicy

GROUP_COLS = ["name"]
EXAMPLE_ROWS = [
    (0.9, 1),
    (0.8, 0),
    (0.8, 1),
    (0.6, 1),
    (0.4, 0),
    (0.3, 0),
    (0.2, 1),
    (0.1, 0),
]
INVALID_ROWS = [(NAN, 1), (None, 0), (0.7, None), (0.7, 2)]


def scores(spark, **groups):
    rows = [
        (name, float(score) if score is not None else None, label)
        for name, pairs in groups.items()
        for score, label in pairs
    ]
    return table(spark, "name string, score double, label int", *rows)


def test_worked_example(spark, either_way):
    result = metrics.evaluate(
        scores(spark, example=EXAMPLE_ROWS + INVALID_ROWS), GROUP_COLS
    ).first()
    assert (result.roc_auc, result.pr_auc, result.pr_trapezoid) == pytest.approx(
        (0.71875, 0.747024, 0.769345), abs=1e-6
    )
    assert (
        result.threshold,
        result.tp,
        result.tn,
        result.fp,
        result.fn,
        result.f1,
    ) == (0.6, 3, 3, 1, 1, 0.75)
    assert (result.best, result.at_threshold, result.at_lowest) == (0.75, 0.75, 0.5)


def test_threshold_falls_back_to_default_when_minimums_are_not_met(spark):
    policies = {
        "demanding": ThresholdPolicy(floors=(0.9, 0.3)),
        "strict": ThresholdPolicy(default=0.6, strict=True),
    }
    expected = [
        ("example", "demanding", 0.5, None, 3, 3, 1, 1),
        ("example", "strict", 0.6, None, 2, 3, 1, 2),
    ]
    assert_rows(
        metrics.tune_thresholds(
            scores(spark, example=EXAMPLE_ROWS), GROUP_COLS, policies
        ),
        expected,
    )


def test_f1_tie_selects_lowest_threshold(spark):
    tied_df = scores(spark, tied=[(0.9, 1), (0.7, 0), (0.6, 0), (0.2, 1)])
    assert_rows(
        metrics.evaluate(tied_df, GROUP_COLS).select("threshold", "tuned_f1"),
        [(0.2, 2 / 3)],
    )


def test_groups_with_one_class(spark):
    scores_df = scores(
        spark, negatives=[(0.9, 0), (0.1, 0)], positives=[(0.9, 1), (0.1, 1)]
    )
    result_df = metrics.evaluate(scores_df, GROUP_COLS).select(
        "name", "roc_auc", "pr_auc", "best", "balanced_accuracy", *CONFUSION_COUNTS
    )
    assert_rows(
        result_df,
        [
            ("negatives", None, None, None, 0.5, 0, 1, 1, 0),
            ("positives", None, 1, 1, 1, 2, 0, 0, 0),
        ],
    )


def test_approximate_auc_bounds_contain_exact_auc_regardless_of_ties(spark):
    rng = np.random.default_rng(5)
    labels = (rng.random(4000) < 0.3).astype(int)
    continuous_scores = rng.normal(labels, 1)
    groups = {
        "smooth": continuous_scores,
        "narrow": 0.5 + 1e-12 * continuous_scores,
        "coarse": np.rint(continuous_scores),
        "spike": np.where(rng.random(4000) < 0.6, 0.25, continuous_scores),
        "constant": np.zeros(4000),
    }
    scores_df = scores(
        spark,
        no_positives=[(0.3, 0)],
        **{name: zip(values, labels.tolist()) for name, values in groups.items()}
    )
    results = {
        row.name: row
        for row in metrics.approximate_roc_auc(scores_df, GROUP_COLS).collect()
    }
    assert tuple(results["no_positives"][1:]) == (0, 1, None, None, None)
    for name, values in groups.items():
        exact_auc = (
            np.sign(values[labels == 1, None] - values[labels == 0]).mean() + 1
        ) / 2
        assert (
            results[name].auc_low - 1e-12 <= exact_auc <= results[name].auc_high + 1e-12
        )
        assert (
            results[name].auc_low
            <= results[name].roc_auc
            <= results[name].auc_high
            <= results[name].auc_low + 0.01
        )


def test_select_best_models_does_not_fill_null_metrics_from_other_models(spark):
    schema = "target string, model string, f1_mean double, roc_auc double"
    results_df = table(
        spark,
        schema,
        ("y", "b", 0.8, None),
        ("y", "c", 0.8, 0.9),
        ("y", "a", NAN, 0.7),
        ("z", "a", None, 1),
    )
    assert_rows(
        ranking.select_best_models(results_df, ["target"], {"f1": ["f1_mean"]}),
        [("y", "f1", "b", 0.8, None)],
    )
