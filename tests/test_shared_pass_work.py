"""A data pass reuses work across fits on the same training set and across candidates with identical coefficients."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from voxcohort.learning import logistic
from voxcohort.learning.fits import FitSpec, TrainingSample, iter_samples
from voxcohort.learning.models import LASSO, Model
from voxcohort.learning.preprocessing import Projection
from voxcohort.learning.sets import HOLDOUT, CaseBlock, TrainingSet
from voxcohort.matrices import to_list_array


def lasso_on(slots):
    projection = Projection(
        np.array(slots), np.ones(len(slots)), np.full(len(slots), 2.0)
    )
    return FitSpec(
        0, TrainingSet("y", HOLDOUT, (100, 100), (0, 0)), Model("L1", LASSO), projection
    )


@pytest.mark.parametrize("leaders", [None, np.array([0, 5, 10])])
def test_duplicate_candidates_are_evaluated_once(leaders):
    rng = np.random.default_rng(5)
    fit = lasso_on([0, 1, 2])
    sample = TrainingSample(
        rng.normal(size=(200, 3)), np.tile(np.int8([0, 1]), 100), np.arange(200) // 2
    )
    coefficients = np.vstack(
        [np.zeros((5, 4)), rng.normal(size=(5, 4)), np.zeros((5, 4))]
    )
    candidates = logistic.Candidates(coefficients, np.tile(range(5), 3))
    if leaders is None:
        expected = logistic.loss_gradient_and_gram(fit, sample, candidates)
    else:
        expected = logistic.loss_gradient_and_approx_gram(
            fit, sample, (candidates, leaders)
        )
    with mock.patch.object(
        logistic, "loss_and_gradient", wraps=logistic.loss_and_gradient
    ) as loss_spy:
        actual = logistic._compute_newton_sums(fit, sample, (candidates, leaders))
    assert actual == pytest.approx(expected, rel=1e-12, abs=1e-12)
    assert [len(call.args[2].left_out) for call in loss_spy.call_args_list] == [10]


def test_training_rows_are_selected_once_for_all_projections():
    features = np.arange(12.0).reshape(4, 3)
    places = np.array([[0], [-1], [0], [1]])
    columns = {
        "features": features,
        "labels": np.int8([[0], [0], [1], [1]]),
        "places": places,
    }
    batch = pa.record_batch(
        {
            "row_id": np.arange(4),
            **{name: to_list_array(values) for name, values in columns.items()},
        }
    )
    fits = dict(enumerate(map(lasso_on, [[0, 1, 2], [0, 2], [1]])))
    with mock.patch.object(
        CaseBlock, "trained", autospec=True, side_effect=CaseBlock.trained
    ) as trained_spy:
        samples = dict(iter_samples(batch, fits))
    assert trained_spy.call_count == 1
    for fit_id, fit in fits.items():
        assert (
            samples[fit_id].features.tolist()
            == ((features[[0, 2, 3]][:, fit.projection.slots] - 1) / 2).tolist()
        )
        assert samples[fit_id].labels.tolist() == [0, 1, 1]
