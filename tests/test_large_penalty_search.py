"""Distributed regularization search without materializing one row per score."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from tests.support import cohort, limits
from voxcohort.learning import logistic
from voxcohort.learning.models import ELASTIC_NET, LASSO, Model
from voxcohort.learning.sets import ALL_CASES, TrainingDesign
from voxcohort.plans.experiments import Experiment
from voxcohort.runtime import CELLS_PER_TASK


def test_inner_folds_are_evaluated_as_blocks_unless_they_exceed_task_limit(spark):
    rng = np.random.default_rng(22)
    features = rng.normal(size=(300, 4)).round()
    subjects = cohort(
        spark, features, y=(features[:, 0] + rng.logistic(size=300) > 1).astype(int)
    )
    models = [
        Model(config.criterion, replace(config, strengths=(1e-4, 0.1)))
        for config in (ELASTIC_NET, LASSO)
    ]
    experiment = Experiment(
        subjects, ["y"], models, TrainingDesign(0, folds=0, refits=(ALL_CASES,))
    )

    def run_penalty_search():
        return [
            value
            for _, result in experiment.train([ALL_CASES]).fitted
            for value in (result.c, result.cv_score)
        ]

    expected = run_penalty_search()
    for cell_limit, expected_calls in ((1000, 0), (32, 1)):
        with limits(spark, {CELLS_PER_TASK: cell_limit}):
            with mock.patch.object(
                logistic, "evaluate", wraps=logistic.evaluate
            ) as evaluate_spy:
                assert run_penalty_search() == pytest.approx(expected, abs=1e-6)
        assert evaluate_spy.call_count == expected_calls
