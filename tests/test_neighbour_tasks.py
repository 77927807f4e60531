"""The number of tasks in a neighbour search scales with the number of blocks."""

import numpy as np
from pyspark.sql.functions import lit

from tests.support import limits, table
from voxcohort.learning.neighbours import _IvfIndex
from voxcohort.runtime import VECTORS_PER_CELL


def test_partition_count_scales_with_block_count(spark):
    rows = [
        (0, 0, i, vector)
        for i, vector in enumerate(
            np.random.default_rng(25).normal(size=(80, 2)).tolist()
        )
    ]
    points_df = table(
        spark, "group int, cell int, row_id bigint, vector array<double>", *rows
    )
    with limits(spark, {VECTORS_PER_CELL: 10}):
        assert (
            _IvfIndex(points_df, {})
            .search(points_df.withColumn("probe", lit(0)), 1)
            .rdd.getNumPartitions()
            == 32
        )
