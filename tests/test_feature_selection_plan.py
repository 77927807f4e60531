"""Test that filtering on selected features builds each row's array only a few times, not once per feature."""

from pyspark.sql.functions import col, lit, nullif

from tests.support import tuples
from voxcohort.operators.features import FeatureTable


def test_filter_on_selected_features_does_not_rebuild_array_per_feature(spark, capsys):
    names = [f"x{i}" for i in range(20)]
    wide_df = spark.range(3).select(
        "id", *[nullif(col("id") + i, lit(21)).alias(n) for i, n in enumerate(names)]
    )
    complete_df = (
        FeatureTable.from_wide(wide_df, names).select(names[:0:-1]).complete().rows
    )
    complete_df.explain()
    assert 1 <= capsys.readouterr().out.count("transform(") <= 4
    assert sorted(tuples(complete_df)) == [
        (row_id, list(range(row_id + 19, row_id, -1))) for row_id in (0, 1)
    ]
