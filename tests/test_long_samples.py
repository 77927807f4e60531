"""Boosting from packed bins yields the same trees with less memory, so larger samples avoid distributed training."""

import tracemalloc
from unittest import mock

import numpy as np
import pytest

from tests.support import assert_rows, cohort, limits, tuples
from voxcohort.learning import boosting
from voxcohort.learning.fits import FitSpec
from voxcohort.learning.models import BoostedTrees, Model
from voxcohort.learning.preprocessing import Projection
from voxcohort.learning.sets import ALL_CASES, HOLDOUT, TrainingDesign, TrainingSet
from voxcohort.learning.trees import NUM_BINS
from voxcohort.plans.experiments import Experiment
from voxcohort.runtime import CELLS_PER_TASK


def make_binned_sample(n_rows, n_features, depth):
    rng = np.random.default_rng(31)
    bins = rng.integers(0, NUM_BINS, (n_rows, n_features), np.uint8)
    labels = (bins[:, 0] / 8 - bins[:, -1] / 4 + rng.logistic(size=n_rows) > 0).astype(
        np.int8
    )
    model = Model("trees", BoostedTrees("ratio", trees=3, depth=depth, rate=0.5))
    training_set = TrainingSet("y", ALL_CASES, tuple(np.bincount(labels)), (0, 0))
    fit_spec = FitSpec(0, training_set, model, Projection(np.arange(n_features), 0, 1))
    return (
        fit_spec,
        bins,
        labels,
        [np.tile(np.arange(float(NUM_BINS)), (n_features, 1))],
    )


def train_from_blocks(fit_spec, bins, labels, bin_edges):
    blocks = (
        (bins[start : start + 7000].ravel(), labels[start : start + 7000])
        for start in range(0, len(labels), 7000)
    )
    return boosting.boost(
        boosting.SingleModelBinnedDataset(fit_spec, blocks), {0: fit_spec}, bin_edges
    )[0]


@pytest.mark.parametrize(("count", "width"), [(30, 1), (300, 12), (20_000, 25)])
def test_packed_bins_produce_identical_trees(count, width):
    fit_spec, bins, labels, bin_edges = make_binned_sample(count, width, depth=6)
    unpacked = boosting.boost(
        boosting.LocalBinnedDataset([fit_spec], [bins], [labels]),
        {0: fit_spec},
        bin_edges,
    )[0]
    packed = train_from_blocks(fit_spec, bins, labels, bin_edges)
    np.testing.assert_equal(
        (vars(packed.forest), packed.weights), (vars(unpacked.forest), unpacked.weights)
    )


def test_peak_training_memory_stays_within_estimate():
    sample = make_binned_sample(500_000, 24, depth=4)
    tracemalloc.start()
    try:
        train_from_blocks(*sample)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes <= 8 * boosting._estimate_task_cells(sample[0]) < 60 * 500_000


def test_skips_distributed_training_when_packed_sample_fits_one_task(spark):
    features = np.random.default_rng(32).normal(size=(2500, 12))
    subjects = cohort(
        spark, features, y=(features[:, 0] * features[:, 11] > 0.4).astype(int)
    )
    experiment = Experiment(
        subjects,
        ["y"],
        [Model("m", BoostedTrees(trees=3, depth=2))],
        TrainingDesign(folds=0),
    )
    expected = tuples(experiment.train([HOLDOUT]).scores)
    with limits(spark, {CELLS_PER_TASK: 6000}), mock.patch.object(
        boosting, "CasesInCluster"
    ) as mock_distributed_dataset:
        assert_rows(experiment.train([HOLDOUT]).scores, expected, tolerance=0)
    mock_distributed_dataset.assert_not_called()
