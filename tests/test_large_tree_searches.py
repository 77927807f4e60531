"""Boosted model search scores each fold in the task that trains it and collects only the refitted trees."""

import numpy as np

from tests.support import assert_rows, cohort, limits, tuples
from voxcohort.learning.models import BoostedTrees, Model, FeatureReducer
from voxcohort.learning.sets import HOLDOUT, TrainingDesign
from voxcohort.plans.experiments import Experiment
from voxcohort.runtime import CELLS_PER_TASK


def test_fold_trees_are_not_collected_and_scores_are_identical(spark):
    features = np.random.default_rng(41).normal(size=(400, 12)).round(1)
    subjects = cohort(
        spark, features, y=(features[:, 0] * features[:, 1] > 0.4).astype(int)
    )
    config = BoostedTrees(trees=6, depth=3, rate=0.3)
    models = [
        Model("all", config),
        Model("oversampled", config, FeatureReducer("best", 3), smote_neighbours=3),
    ]
    experiment = Experiment(subjects, ["y"], models, TrainingDesign(folds=2))
    expected = experiment.train([0, 1, HOLDOUT])
    with limits(spark, {CELLS_PER_TASK: 4000}):
        binned = experiment.train([0, 1, HOLDOUT])
    assert [result.forest is not None for _, result in binned.fitted] == [
        False,
        False,
        True,
    ] * 2
    assert [result.weights for _, result in binned.fitted] == [
        result.weights for _, result in expected.fitted
    ]
    assert_rows(binned.scores, tuples(expected.scores), tolerance=0)
