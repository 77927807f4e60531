"""Test that binning counts the edges below each value without allocating large intermediate arrays."""

import tracemalloc

import numpy as np

from voxcohort.learning.trees import compute_bin_edges, to_bins


def test_to_bins_matches_searchsorted_with_low_peak_memory():
    features = np.random.default_rng(44).normal(size=(100_001, 30)).round(1)
    features[:, 0], features[:2, 1] = 7, (np.inf, -np.inf)
    edges = compute_bin_edges(features[2:2000])
    tracemalloc.start()
    try:
        bins = to_bins(features, edges)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(bins.T, list(map(np.searchsorted, edges, features.T)))
    assert peak_bytes < 2 * features.size
