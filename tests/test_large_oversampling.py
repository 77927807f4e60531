"""Oversampling a large cohort avoids collecting data to the driver and duplicating vectors or results."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_rows, cohort, limits, tuples
from voxcohort.learning.models import Logistic, Model
from voxcohort.learning.sets import TrainingDesign, TrainingSets
from voxcohort.learning.smote import Oversampler
from voxcohort.matrices import from_bytes
from voxcohort.plans.experiments import Experiment
from voxcohort.runtime import CELLS_PER_TASK, VECTORS_PER_CELL


@pytest.fixture(scope="module")
def subjects(spark):
    rng = np.random.default_rng(21)
    return cohort(
        spark, rng.normal(size=(300, 5)), y=(np.arange(300) % 6 == 0).astype(int)
    )


@pytest.fixture(scope="module")
def oversampler(subjects):
    return Oversampler.on_scaled_features(
        TrainingSets.draw(subjects, ["y"], TrainingDesign(test_share=0, refits=()))
    )


def test_oversampling_does_not_broadcast_features(oversampler, capsys):
    oversampler.tiles().explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "BroadcastExchange" not in plan


def test_folds_share_minority_class_and_tiling_preserves_synthetic_cases(
    spark, oversampler
):
    (tile,) = oversampler.tiles().toArrow().to_batches()
    assert [len(from_bytes(tile[name][0])) for name in ("recipes", "cases")] == [
        800,
        50,
    ]
    expected = tuples(oversampler.synthetic_cases())
    with limits(spark, {CELLS_PER_TASK: 32}):
        assert oversampler.tiles().count() > 8
        assert_rows(oversampler.synthetic_cases(), expected, tolerance=0)


def test_shared_block_search_matches_per_fold_search(spark, oversampler):
    query_df = spark.range(7).select(lit(2).alias("group"), col("id").alias("place"))
    expected_all = tuples(oversampler.neighbours())
    expected_subset = tuples(oversampler.neighbours(query_df))
    assert (len(expected_all), len(expected_subset)) == (600, 21)
    with limits(spark, {VECTORS_PER_CELL: 16}), mock.patch(
        "voxcohort.learning.smote.nearest_neighbours"
    ) as mock_per_fold_search:
        assert_rows(oversampler.neighbours(), expected_all)
        assert_rows(oversampler.neighbours(query_df), expected_subset)
    mock_per_fold_search.assert_not_called()


def test_distributed_training_does_not_materialize_synthetic_cases(spark, subjects):
    experiment = Experiment(
        subjects,
        ["y"],
        [Model("m", Logistic(), smote_neighbours=3)],
        TrainingDesign(refits=()),
    )
    expected = tuples(experiment.train([0, 1]).scores)
    with limits(spark, {CELLS_PER_TASK: 1000}), mock.patch.object(
        Oversampler, "synthetic_cases"
    ) as mock_synthetic_cases:
        assert_rows(experiment.train([0, 1]).scores, expected, tolerance=1e-6)
    mock_synthetic_cases.assert_not_called()
