"""Schemas and readers for the study's tables, stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxcohort.functions.names import extract_subject_id
from voxcohort.operators.features import FeatureTable
from voxcohort.sources.store import read_parquet
from voxcohort.study import BASELINE, FOLLOWUP, StudyWave

# The wave tables are omitted because their schemas depend on which features were extracted.
SCHEMAS = {
    "recordings": "rec_id bigint, file_path string, wave string, site string, modified_at timestamp, wav_bytes binary",
    "worklists": "list_name string, line_no bigint, folder string, line_text string",
    "speaker_turns": "rec_id bigint, start_s double, end_s double, speaker string",
    "voice_segments": "rec_id bigint, start_s double, end_s double, embedding array<float>",
    "frame_tracks": "file_name string, frame_no bigint, track string, reading double",
    "baseline_csv": "file_name string, line_no bigint, line_text string",
    "followup_workbooks": "file_path string, modified_at timestamp, xlsx_bytes binary",
    "model_scores": (
        "target_name string, model_name string, fold int, case_id bigint, truth int, score double, scored_at timestamp"
    ),
    "model_results": (
        "run_id bigint, target_name string, model_name string, f1_mean double, roc_auc double, pr_auc double, "
        "f1 double, precision_at_recall double, tp bigint, tn bigint, fp bigint, fn bigint, "
        "selected_features array<string>, importances array<struct<feature_name: string, gain: double>>, "
        "error_text string, saved_at timestamp"
    ),
    "saved_models": (
        "target_name string, model_name string, term string, coefficient double, center double, spread double"
    ),
    "audio_models": "model_name string, onnx_bytes binary",
}

# Maps the stored column names of the three model tables to the names that the operators expect.
MODEL_COLUMN_RENAMES = {
    "target_name": "target",
    "model_name": "model",
    "truth": "label",
}

_WAVE_TABLES = {BASELINE: "baseline_wave", FOLLOWUP: "followup_wave"}
TABLES = (*SCHEMAS, *_WAVE_TABLES.values())


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the existing and new files of a table in ``SCHEMAS``, with the columns that the operators expect."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming source needs a folder or a glob. This glob matches either a single file or a folder of part files.
    stream_df = reader.parquet(f"{folder}/{name}[.]parquet")
    if name == "recordings":
        return stream_df.withColumn("subject", extract_subject_id("file_path"))
    return stream_df.withColumnsRenamed(MODEL_COLUMN_RENAMES)


def read_subject_table(spark: SparkSession, path: str, wave: StudyWave) -> FeatureTable:
    """Read a wide Parquet table containing the questionnaire columns and the features of ``wave``."""
    wide_df = read_parquet(spark, path)
    return FeatureTable.from_wide(wide_df, wave.features(wide_df.columns))


def read_wave(spark: SparkSession, folder: str, wave: StudyWave) -> FeatureTable:
    """Read the study's subject table for one wave."""
    return read_subject_table(spark, f"{folder}/{_WAVE_TABLES[wave]}.parquet", wave)
