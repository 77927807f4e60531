"""Scaling statistics and mutual information on long columns: packed labels, a shared sort order and small buffers."""

import tracemalloc
from unittest import mock

import numpy as np
import pytest

from tests.support import assert_rows, cohort, limits, tuples
from voxcohort.learning import information, preprocessing
from voxcohort.learning.sets import TrainingDesign, TrainingSets
from voxcohort.runtime import CELLS_PER_TASK


def test_column_and_labels_of_many_training_sets_fit_one_task(spark):
    rng = np.random.default_rng(33)
    targets = {name: rng.integers(0, 2, 100) for name in "abc"}
    training_sets = TrainingSets.draw(
        cohort(spark, rng.normal(size=(100, 3)).round(1), **targets),
        list(targets),
        TrainingDesign(),
    )

    def compute_statistics():
        return preprocessing.compute_feature_statistics(
            training_sets, range(len(training_sets.sets)), with_information=True
        )

    with limits(spark, {CELLS_PER_TASK: 32}):
        tiled_rows = tuples(compute_statistics())
    with limits(spark, {CELLS_PER_TASK: 200}), mock.patch.object(
        preprocessing, "statistics_by_tiles"
    ) as mock_tiled_statistics:
        assert_rows(compute_statistics(), tiled_rows, tolerance=1e-9)
    mock_tiled_statistics.assert_not_called()


def test_chunked_mutual_information_matches_definition(monkeypatch):
    rng = np.random.default_rng(34)
    negatives = np.sort(rng.normal(size=90))
    positives = np.sort(rng.normal(2, size=31))
    digammas = information.digamma_table(121)
    terms = []
    for same_class, other_class in ((negatives, positives), (positives, negatives)):
        radii = np.sort(np.abs(same_class[:, None] - same_class))[:, 3:4]
        terms += list(
            digammas[3]
            - digammas[len(same_class)]
            - digammas[3 + (np.abs(same_class[:, None] - other_class) < radii).sum(1)]
        )
    monkeypatch.setattr(information, "_VALUES_AT_ONCE", 2)
    assert information.mutual_information(
        negatives, positives, digammas
    ) == pytest.approx(digammas[121] + np.mean(terms))


def test_mutual_information_does_not_copy_large_class_arrays():
    negatives, positives = np.random.default_rng(35).normal(size=(2, 400_000)).round(1)
    keys = np.arange(400_000) * 5000
    digammas = information.digamma_table(800_000)
    tracemalloc.start()
    try:
        jittered = [
            information.break_class_ties(values, keys + i, 0.0, 1.0, 800_000)
            for i, values in enumerate((negatives, positives))
        ]
        information.mutual_information(*jittered, digammas)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * keys.nbytes
