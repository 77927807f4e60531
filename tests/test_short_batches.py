"""Arrow batches of large rows are limited to a few megabytes, regardless of partition size."""

from unittest import mock

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, repeat

from tests.support import cohort
from voxcohort import runtime
from voxcohort.learning import preprocessing
from voxcohort.learning.sets import TrainingSets

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_max_batch_mb(spark):
    """Return the largest Arrow batch size, in MB, for a 20 MB partition under the current session config."""

    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    large_rows_df = spark.range(20, numPartitions=1).select(
        repeat((col("id") % 10).cast("string"), 1 << 20)
    )
    return max(
        row.rows
        for row in large_rows_df.mapInArrow(count_batch_rows, "rows bigint").collect()
    )


def test_feature_statistics_limit_arrow_batch_size(spark):
    training_sets = TrainingSets.per_target(
        cohort(spark, np.arange(20).reshape(10, 2), y=[0, 1] * 5), ["y"]
    )
    with mock.patch.object(
        preprocessing,
        "materialize",
        side_effect=lambda _df: measure_max_batch_mb(spark),
    ):
        assert (
            preprocessing.compute_feature_statistics(
                training_sets, [0], with_information=True
            )
            <= 5
        )
    assert measure_max_batch_mb(spark) == 20


def test_existing_session_batch_limit_is_preserved(spark):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "9m")
    try:
        with runtime.short_batches(spark):
            assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "9m"
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "9m"
    finally:
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
