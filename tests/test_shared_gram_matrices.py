"""Inner folds with many samples per coefficient share one Gram matrix per regularization strength."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from tests.support import cohort, limits
from voxcohort.learning import logistic
from voxcohort.learning.models import ELASTIC_NET, Model
from voxcohort.learning.sets import ALL_CASES, TrainingDesign
from voxcohort.plans.experiments import Experiment
from voxcohort.runtime import CELLS_PER_TASK


def test_balanced_medium_dataset_uses_one_gram_matrix_per_strength(spark):
    rng = np.random.default_rng(47)
    features = rng.normal(size=(4500, 3))
    subjects = cohort(
        spark, features, y=(features[:, 0] + rng.logistic(size=4500) > 0).astype(int)
    )
    models = [Model("m", replace(ELASTIC_NET, strengths=(1e-4, 0.1)))]
    experiment = Experiment(
        subjects, ["y"], models, TrainingDesign(0, folds=0, refits=(ALL_CASES,))
    )
    ((_, expected),) = experiment.train([ALL_CASES]).fitted
    with limits(spark, {CELLS_PER_TASK: 10_000}):
        with mock.patch.object(
            logistic, "sum_by_key", wraps=logistic.sum_by_key
        ) as sum_by_key_spy:
            ((_, actual),) = experiment.train([ALL_CASES]).fitted
    candidates, gram_indices = (
        sum_by_key_spy.call_args_list[1].kwargs["finish"].args[0][0]
    )
    assert len(candidates.left_out) == 10 and np.array_equal(gram_indices, [0, 5])
    assert (actual.c, actual.weights) == (
        expected.c,
        pytest.approx(expected.weights, abs=1e-6),
    )
