"""Tests that boosted trees match a brute-force reference and do not depend on how the data is partitioned."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count

from tests.support import assert_rows, cohort, limits, tuples
from voxcohort.learning import training
from voxcohort.learning.boosting import fit_trees_in_task
from voxcohort.learning.fits import FitSpec
from voxcohort.learning.models import BoostedTrees, Model, FeatureReducer
from voxcohort.learning.preprocessing import Projection
from voxcohort.learning.sets import (
    ALL_CASES,
    HOLDOUT,
    CaseBlock,
    TrainingDesign,
    TrainingSet,
)
from voxcohort.learning.trees import NUM_BINS
from voxcohort.operators.metrics import ARGMAX_POLICY
from voxcohort.plans.experiments import Experiment, fit_and_score
from voxcohort.runtime import CELLS_PER_TASK, ConfigurableLimit

# Also use small Arrow batches so that every task processes several blocks per model.
ROW_PARALLEL_LIMITS = {
    CELLS_PER_TASK: 1000,
    ConfigurableLimit("spark.sql.execution.arrow.maxRecordsPerBatch", 0): 37,
}


@pytest.fixture(scope="module")
def study():
    rng = np.random.default_rng(12)
    features = rng.normal(size=(400, 4))
    return features, (
        features[:, 0] * features[:, 1] + features[:, 2] + 0.3 * rng.normal(size=400)
        > 0.7
    ).astype(int)


def brute_force_boosting(features, labels, params):
    """Return the training log-odds from boosting that evaluates every split on all rows of each node."""
    weights = np.where(labels, (labels == 0).sum() / labels.sum(), 1)
    margins = np.zeros(len(labels))
    split_masks = [
        values > cut
        for values in features.T
        for cut in np.quantile(values, np.arange(1, NUM_BINS) / NUM_BINS)
    ]

    def grow_tree(node_mask, depth, gradients, hessians):
        def structure_score(*masks):
            return sum(
                gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)
                for mask in masks
            )

        candidate_splits = [
            (node_mask & mask, node_mask & ~mask) for mask in split_masks if depth
        ]
        valid_splits = [
            split
            for split in candidate_splits
            if min(hessians[mask].sum() for mask in split) >= 1
        ]
        best_split = max(
            valid_splits, key=lambda split: structure_score(*split), default=()
        )
        if structure_score(*best_split) <= structure_score(node_mask):
            return (
                node_mask
                * -gradients[node_mask].sum()
                / (hessians[node_mask].sum() + 1)
            )
        return sum(
            grow_tree(child_mask, depth - 1, gradients, hessians)
            for child_mask in best_split
        )

    for _ in range(params.trees):
        probs = 1 / (1 + np.exp(-margins))
        derivatives = weights * (probs - labels), weights * probs * (1 - probs)
        margins += params.rate * grow_tree(
            np.ones(len(labels), bool), params.depth, *derivatives
        )
    return margins


def test_trees_match_brute_force_split_search(study):
    (features, labels), params = study, BoostedTrees(
        "ratio", trees=4, depth=4, rate=0.5
    )
    labels_by_set = np.column_stack([np.roll(labels, 1), labels]).astype(np.int8)
    block = CaseBlock(np.arange(400), features, labels_by_set, np.zeros((400, 2), int))
    training_set = TrainingSet("y", ALL_CASES, tuple(np.bincount(labels)), (0, 0))
    identity = Projection(np.arange(4), 0, 1)
    fits = {
        set_id: FitSpec(set_id, training_set, Model("trees", params), identity)
        for set_id in (0, 1)
    }
    results = fit_trees_in_task(
        fits, {set_id: fit.real_sample(block) for set_id, fit in fits.items()}, block
    )
    assert results[1].margins(features) == pytest.approx(
        brute_force_boosting(features, labels, params), abs=1e-5
    )


def test_distributed_histograms_produce_same_trees_as_single_task(spark, study):
    features, labels = study
    params = BoostedTrees("ratio", trees=12, depth=3, rate=0.3, edge_cases=100)
    models = [
        Model("all", params),
        Model("oversampled", params, FeatureReducer("best", 3), smote_neighbours=3),
        Model(
            "sampled",
            params,
            FeatureReducer("best", 2),
            sampler=lambda df: df.where(col("place") % 3 > 0),
        ),
    ]
    experiment = Experiment(
        cohort(spark, features.round(1), y=labels),
        ["y"],
        models,
        TrainingDesign(folds=0),
    )
    model_parallel = experiment.train([HOLDOUT])
    with limits(spark, ROW_PARALLEL_LIMITS):
        row_parallel = experiment.train([HOLDOUT])
    assert len(row_parallel.fitted) == 3
    for (_, expected), (_, actual) in zip(
        model_parallel.fitted, row_parallel.fitted, strict=True
    ):
        np.testing.assert_equal(
            (vars(expected.forest), expected.weights),
            (vars(actual.forest), actual.weights),
        )
    assert_rows(row_parallel.scores, tuples(model_parallel.scores), tolerance=0)


@pytest.mark.parametrize("engine", ["histograms", "mllib"])
def test_boosted_trees_learn_nonlinear_decision_boundary(spark, tmp_path, engine):
    features = np.random.default_rng(13).normal(size=(600, 4))
    subjects = cohort(spark, features, y=(np.abs(features[:, 1]) > 1.1).astype(int))
    model = Model(
        "trees",
        BoostedTrees("ratio", 4, 3, 0.5, engine),
        FeatureReducer("best", 2),
        smote_neighbours=3,
    )
    scores = fit_and_score(subjects, ["y"], model, str(tmp_path))
    accuracy = scores.groupBy("split").agg(
        count("*"), avg((col("label") == col("predicted")).cast("int"))
    )
    assert_rows(accuracy, [("train", 480, 1), ("test", 120, 1)], tolerance=0.06)


def test_scores_are_independent_of_other_fits_in_batch(spark, study):
    features, labels = study
    subjects = cohort(spark, features, y=labels, z=labels[::-1])
    model = Model("trees", BoostedTrees(trees=3))
    experiment = Experiment(subjects, ["y", "z"], [model], TrainingDesign())
    batched_df = experiment.train([*range(5), HOLDOUT]).scores
    single_df = experiment.train([HOLDOUT], [("y", model)]).scores
    assert_rows(
        batched_df.where((col("target") == "y") & (col("fold") == HOLDOUT)),
        tuples(single_df),
        tolerance=0,
    )


def test_failed_fit_does_not_abort_other_fits_in_batch(spark, study, monkeypatch):
    def fail_on_small_samples(fits, samples, block):
        if any(len(sample.labels) < 100 for sample in samples.values()):
            raise FloatingPointError("made up for the test")
        return fit_trees_in_task(fits, samples, block)

    monkeypatch.setattr(training, "fit_trees_in_task", fail_on_small_samples)
    features, labels = study
    subjects = cohort(
        spark, features, y=labels, few=[*labels[:100].tolist(), *[None] * 300]
    )
    experiment = Experiment(
        subjects,
        ["y", "few"],
        [Model("trees", BoostedTrees(trees=3))],
        TrainingDesign(refits=()),
    )
    report = experiment.cross_validate(ARGMAX_POLICY).select(
        "target", "n_folds", "error"
    )
    assert_rows(
        report, [("y", 5, None), ("few", None, "the fit failed: made up for the test")]
    )


def test_rejects_invalid_hyperparameters():
    with pytest.raises(ValueError, match="depth"):
        replace(BoostedTrees(), depth=30)
