"""Scaling runs on every training pass, so it must copy the feature matrix only once."""

import tracemalloc

import numpy as np
import pytest

from voxcohort.learning.preprocessing import Projection


@pytest.mark.parametrize("slots", [np.arange(30), np.arange(30)[::-1], np.arange(20)])
def test_scaling_makes_one_copy_and_does_not_mutate_input(slots):
    features = np.random.default_rng(45).normal(size=(20_000, 30))
    center = slots / 7
    spread = slots + 0.3
    features.flags.writeable = False
    tracemalloc.start()
    try:
        scaled = Projection(slots, center, spread)(features)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(scaled, (features[:, slots] - center) / spread)
    assert peak_bytes < 1.2 * scaled.nbytes
