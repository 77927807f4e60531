"""Tests that a wave's features are never broadcast through the driver, regardless of Spark's size estimate."""

from voxcohort.operators.waves import compute_wave_changes
from voxcohort.queries._inputs import read_both_waves


def test_wave_join_uses_sort_merge_join_without_broadcast(spark, study_folder, capsys):
    compute_wave_changes(*read_both_waves(spark, study_folder)).rows.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
