"""Exact neighbour search compares all block pairs, but the shuffle size per point does not grow with the block count."""

from unittest import mock

import numpy as np

from tests.support import assert_rows, cohort, limits, tuples
from voxcohort.learning import neighbours
from voxcohort.learning.sets import TrainingDesign, TrainingSets
from voxcohort.learning.smote import Oversampler
from voxcohort.runtime import VECTORS_PER_CELL


def test_search_with_many_blocks_bounds_candidates_and_finds_same_neighbours(spark):
    features = np.random.default_rng(38).normal(size=(150, 5))
    row_index = np.arange(150)
    subjects = cohort(
        spark,
        features,
        y=(row_index % 3 == 0).astype(int),
        z=(row_index % 5 > 0).astype(int),
    )
    oversampler = Oversampler.on_scaled_features(
        TrainingSets.draw(subjects, ["y", "z"], TrainingDesign(0, 2, ()))
    )
    expected = tuples(oversampler.neighbours())
    with limits(spark, {VECTORS_PER_CELL: 8}):
        with mock.patch.object(
            neighbours, "_nearest", wraps=neighbours._nearest
        ) as nearest_spy:
            assert_rows(oversampler.neighbours(), expected)
        assert nearest_spy.call_args.args[0].count() <= 3 * len(expected)
