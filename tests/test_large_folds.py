"""Test that ranking materializes range partitions only if a fold exceeds the task limit, regardless of cohort size."""

from unittest import mock

import numpy as np

from tests.support import assert_rows, cohort, limits, tuples
from voxcohort.learning.models import BALANCED_LOGISTIC, Model
from voxcohort.learning.sets import TrainingDesign
from voxcohort.operators import ordered
from voxcohort.operators.metrics import ARGMAX_POLICY
from voxcohort.plans.experiments import Experiment
from voxcohort.runtime import ROWS_PER_TASK


def test_folds_within_task_limit_are_ranked_without_materializing_scores(spark):
    subjects = cohort(
        spark, np.random.default_rng(26).normal(size=(200, 2)), y=np.arange(200) % 2
    )
    experiment = Experiment(
        subjects,
        ["y"],
        [Model("m", BALANCED_LOGISTIC)],
        TrainingDesign(test_share=0, refits=()),
    )
    expected = tuples(experiment.cross_validate(ARGMAX_POLICY))
    with limits(spark, {ROWS_PER_TASK: 40}), mock.patch.object(
        ordered, "materialize"
    ) as mock_materialize:
        assert_rows(experiment.cross_validate(ARGMAX_POLICY), expected)
    mock_materialize.assert_not_called()
