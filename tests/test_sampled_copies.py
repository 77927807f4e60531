"""Duplicate rows from a sampler are materialized once but keep their multiplicity in the output."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import array, col, explode, lit

from tests.support import cohort, tuples
from voxcohort.learning import own_steps
from voxcohort.learning.preprocessing import Projection
from voxcohort.learning.sets import TrainingSets
from voxcohort.runtime import materialize


def test_sampler_materializes_duplicates_once_and_keeps_modified_rows_distinct(
    spark, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        own_steps,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    training_sets = TrainingSets.per_target(
        cohort(spark, [[10], [20], [30]], y=[0, 0, 1]), ["y"]
    )

    def sampler(df):
        shifted = array(col("features")[0] + col("shift"))
        return df.withColumn("shift", explode(lit([0, 0, 0, 1]))).withColumn(
            "features", shifted
        )

    sampled_df, class_counts = own_steps.apply_sampler(
        training_sets, {0: Projection(np.arange(1), np.zeros(1), np.ones(1))}, sampler
    )
    assert Counter(tuples(sampled_df.select(col("features")[0]))) == {
        (value + shift,): count
        for value in (10, 20, 30)
        for shift, count in ((0, 3), (1, 1))
    }
    assert (class_counts, materialized[0].count()) == ({0: (8, 4)}, 6)
