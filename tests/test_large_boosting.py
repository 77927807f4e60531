"""Test that a cohort too large for one task skips per-level Spark passes if each model's binned data fits in one."""

from unittest import mock

import numpy as np

from tests.support import assert_rows, cohort, limits, tuples
from voxcohort.learning import boosting
from voxcohort.learning.models import BoostedTrees, Model, FeatureReducer
from voxcohort.learning.sets import HOLDOUT, TrainingDesign
from voxcohort.plans.experiments import Experiment
from voxcohort.runtime import CELLS_PER_TASK


def test_binned_training_produces_identical_trees_without_distributed_passes(spark):
    features = np.random.default_rng(24).normal(size=(400, 12))
    subjects = cohort(
        spark, features, y=(features[:, 0] * features[:, 1] > 0.4).astype(int)
    )
    params = BoostedTrees("ratio", trees=6, depth=3, rate=0.3)
    models = [
        Model("all", params),
        Model("oversampled", params, FeatureReducer("best", 3), smote_neighbours=3),
    ]
    experiment = Experiment(subjects, ["y"], models, TrainingDesign(folds=0))
    reference = experiment.train([HOLDOUT])
    with limits(spark, {CELLS_PER_TASK: 4000}), mock.patch.object(
        boosting, "CasesInCluster"
    ) as mock_distributed:
        binned = experiment.train([HOLDOUT])
    mock_distributed.assert_not_called()
    for (_, expected), (_, actual) in zip(reference.fitted, binned.fitted, strict=True):
        np.testing.assert_equal(
            (vars(expected.forest), expected.weights),
            (vars(actual.forest), actual.weights),
        )
    assert_rows(binned.scores, tuples(reference.scores), tolerance=0)
