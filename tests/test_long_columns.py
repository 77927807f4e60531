"""Long feature columns are processed one at a time, row-aligned with the table's other columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import array, col, when

from tests.support import assert_rows
from voxcohort.operators.features import FeatureTable, map_columns


def test_map_columns_loads_one_long_column_at_a_time(spark):
    features = array(
        *[when(col("id") != slot, col("id") * float(slot)) for slot in range(9)]
    )
    table = FeatureTable(
        spark.range(120_000, numPartitions=5).withColumn("features", features),
        list("abcdefghi"),
    )

    def count_aligned_values(slots, columns, rows):
        match_counts = (columns == np.outer(slots, rows["id"].to_numpy())).sum(axis=1)
        return pa.table(
            [slots, match_counts, np.full(len(slots), len(columns))],
            ["slot", "matching", "held"],
        )

    result_df = map_columns(
        table, 9, count_aligned_values, "slot int, matching bigint, held bigint"
    )
    assert_rows(result_df, [(slot, 119_999, 1) for slot in range(9)])
