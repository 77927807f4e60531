"""In distributed training, the refit after a regularisation search warm-starts from the inner CV fold solutions."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from tests.support import cohort, limits
from voxcohort.learning import logistic
from voxcohort.learning.models import LASSO, Model
from voxcohort.learning.sets import ALL_CASES, TrainingDesign
from voxcohort.plans.experiments import Experiment
from voxcohort.runtime import CELLS_PER_TASK


def test_refit_warm_starts_near_optimum_and_matches_single_task_fit(spark):
    rng = np.random.default_rng(46)
    features = rng.normal(size=(600, 4))
    labels = (2 * features[:, 0] - features[:, 1] + rng.logistic(size=600) > 1).astype(
        int
    )
    subjects = cohort(spark, features, y=labels)
    models = [Model("m", replace(LASSO, strengths=(1e-4, 0.1)))]
    experiment = Experiment(
        subjects, ["y"], models, TrainingDesign(0, folds=0, refits=(ALL_CASES,))
    )
    ((_, expected),) = experiment.train([ALL_CASES]).fitted
    with limits(spark, {CELLS_PER_TASK: 2000}), mock.patch.object(
        logistic, "_newton", wraps=logistic._newton
    ) as newton_spy:
        ((_, actual),) = experiment.train([ALL_CASES]).fitted
    (initial_coefs,) = newton_spy.call_args.args[1][0].reached.coefficients
    assert initial_coefs == pytest.approx(
        [*expected.weights, expected.intercept], abs=0.2
    )
    assert (actual.c, actual.weights) == (
        expected.c,
        pytest.approx(expected.weights, abs=1e-6),
    )
