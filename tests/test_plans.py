"""Properties of the physical plans that matter on a large cluster."""

import re

import pytest
from pyspark.sql.functions import lit

from tests.support import limits, recordings, synthesize_voice, wav_bytes
from voxcohort.audio.frames import measure_frames
from voxcohort.audio.measures import MFCC
from voxcohort.queries import discover_reports
from voxcohort.runtime import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    ConfigurableLimit,
    materialize_lookup,
)
from voxcohort.sources.store import StoredTable

REPORTS = discover_reports()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\+- Exchange ", plan))


def test_label_query_prunes_feature_columns(spark, study_folder, plan_of):
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", plan_of(REPORTS["followup_labels"](spark, study_folder))
    )
    assert "t1_ysr_sad" in read_schema and "paa" not in read_schema


@pytest.mark.parametrize(
    "name",
    [
        "speaker_roles",
        "active_speakers",
        "exclusive_runs",
        "merge_patient_segments",
        "curve_areas",
        "leaderboard",
    ],
)
def test_per_group_steps_share_one_shuffle(spark, study_folder, plan_of, name):
    plan = plan_of(REPORTS[name](spark, study_folder))
    assert count_shuffles(plan) == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_track_and_skewed_file_filters_are_pushed_down(spark, study_folder, plan_of):
    with limits(spark, {ROWS_PER_TASK: 1400}):
        pushed_filters = re.findall(
            r"PushedFilters: (.*)",
            plan_of(REPORTS["phonation_features"](spark, study_folder)),
        )
    assert pushed_filters
    for filters in pushed_filters:
        assert (
            "In(track, [amplitude,energy_db,f0])" in filters
            and "Not(EqualNullSafe(file_name" in filters
        )


def test_multi_file_corpus_is_analysed_without_shuffle(spark, tmp_path, plan_of):
    corpus_df = recordings(
        spark, {str(i): wav_bytes(synthesize_voice(0.05)) for i in range(70)}
    ).select("rec_id", "wav_bytes")
    corpus_df.write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/corpus")
    frames_df = measure_frames(spark.read.parquet(f"{tmp_path}/corpus"), [MFCC]).rows
    assert count_shuffles(plan_of(frames_df)) == 0
    assert frames_df.count() == 70


def test_lookup_table_is_broadcast_only_below_size_limit(spark, plan_of):
    df = spark.range(100)
    lookup_df = spark.range(10).withColumn("text", lit("x" * 100))
    assert "BroadcastHashJoin" in plan_of(df.join(materialize_lookup(lookup_df), "id"))
    with limits(spark, {BROADCAST_BYTES: 1000}):
        assert "Broadcast" not in plan_of(df.join(materialize_lookup(lookup_df), "id"))


@pytest.mark.parametrize(
    "name",
    [
        "denoise_corpus",
        "isolate_by_turns",
        "isolate_by_embedding",
        "segment_clips",
        "recordings_to_study_table",
        "package_transfer",
    ],
)
def test_audio_is_not_shuffled_when_lookup_tables_exceed_broadcast_limit(
    spark, study_folder, plan_of, monkeypatch, name
):
    plans = []
    original_checkpoint = type(spark.range(0)).checkpoint
    original_write = StoredTable.write

    def explain_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    def explain_and_write(stored_table, df, *args, **kwargs):
        plans.append(plan_of(df))
        return original_write(stored_table, df, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "write", explain_and_write)
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", explain_and_checkpoint)
    with limits(
        spark,
        {
            ConfigurableLimit("spark.sql.autoBroadcastJoinThreshold", 0): -1,
            BROADCAST_BYTES: 1500,
        },
    ):
        final_plan = plan_of(REPORTS[name](spark, study_folder))
    all_plans = "".join([*plans, final_plan])
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", all_plans)
    assert shuffle_inputs and not re.search(
        r"\b(wav_bytes|pcm|piece|content|chunk|sealed)#", "".join(shuffle_inputs)
    )
    for filters in re.findall(
        r"(?:turns|segments)\.parquet\]\nPushedFilters: (.*)", all_plans
    ):
        assert name == "segment_clips" or "LessThanOrEqual(rec_id" in filters
