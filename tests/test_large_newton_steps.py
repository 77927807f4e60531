"""On large datasets, Newton steps use estimated Gram matrices and still converge to the full-data optimum."""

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


def test_grid_too_large_for_one_pass_converges_to_same_model_with_newton_steps(
    spark, monkeypatch
):
    rng = np.random.default_rng(23)
    features = rng.normal(size=(12_000, 4))
    labels = (features[:, 0] - features[:, 1] + rng.logistic(size=12_000) > 1).astype(
        int
    )
    # Add an extreme outlier and a sparse feature.
    features[0, 2], features[20:, 3] = 1e4, 0
    models = [Model(name, replace(LASSO, strengths=(1e-4, 1.0))) for name in "ab"]
    experiment = Experiment(
        cohort(spark, features, y=labels),
        ["y"],
        models,
        TrainingDesign(0, folds=0, refits=(ALL_CASES,)),
    )
    expected = experiment.train([ALL_CASES]).fitted[0][1]
    monkeypatch.setattr(logistic, "_GRAM_ENTRIES", 200)
    with limits(spark, {CELLS_PER_TASK: 20_000}), mock.patch.object(
        logistic, "_quasi_newton"
    ) as mock_quasi_newton:
        actual = [result for _, result in experiment.train([ALL_CASES]).fitted]
    mock_quasi_newton.assert_not_called()
    assert [result.c for result in actual] == [expected.c] * 2
    assert actual[1].weights == pytest.approx(expected.weights, abs=1e-5)
