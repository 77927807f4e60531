"""Test that in a grid with and without oversampling, only passes for oversampled models read the synthetic rows."""

from dataclasses import replace
from unittest import mock

import numpy as np

from tests.support import assert_rows, cohort, limits, tuples
from voxcohort.learning import logistic
from voxcohort.learning.models import ELASTIC_NET, Logistic, Model
from voxcohort.learning.sets import HOLDOUT, TrainingDesign
from voxcohort.plans.experiments import Experiment
from voxcohort.runtime import CELLS_PER_TASK


def test_penalty_tuning_does_not_read_synthetic_rows_of_other_models(spark):
    subjects = cohort(
        spark,
        np.random.default_rng(39).normal(size=(200, 3)),
        y=(np.arange(200) % 4 == 0).astype(int),
    )
    models = [
        Model("a", Logistic(), smote_neighbours=3),
        Model("b", replace(ELASTIC_NET, strengths=(1e-4, 1.0))),
    ]
    experiment = Experiment(subjects, ["y"], models, TrainingDesign(folds=0))
    expected = tuples(experiment.train([HOLDOUT]).scores)
    with limits(spark, {CELLS_PER_TASK: 600}):
        with mock.patch.object(
            logistic, "sum_by_key", wraps=logistic.sum_by_key
        ) as sum_by_key_spy:
            assert_rows(experiment.train([HOLDOUT]).scores, expected, tolerance=1e-6)
    assert [len(call.args) for call in sum_by_key_spy.call_args_list[:2]] == [2, 1]
