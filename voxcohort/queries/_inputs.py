"""Loaders for the subject tables and networks shared by several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voxcohort.audio.networks import NetworkLoader, make_onnx_loader
from voxcohort.operators import labels
from voxcohort.operators.features import FeatureTable, count_non_null
from voxcohort.sources.tables import SCHEMAS, read_wave
from voxcohort.study import BASELINE, FOLLOWUP


def read_both_waves(spark: SparkSession, folder: str) -> list[FeatureTable]:
    """Read the baseline and follow-up tables."""
    return [read_wave(spark, folder, wave) for wave in (BASELINE, FOLLOWUP)]


def read_labelled_baseline(spark: SparkSession, folder: str) -> FeatureTable:
    """Read the baseline table and add its 22 targets."""
    return read_wave(spark, folder, BASELINE).transform(labels.with_baseline_labels)


def read_labelled_followup(spark: SparkSession, folder: str) -> FeatureTable:
    """Read the follow-up table and add its 22 targets."""
    return read_wave(spark, folder, FOLLOWUP).transform(labels.with_followup_labels)


def read_flagged_followup(spark: SparkSession, folder: str) -> FeatureTable:
    """Read the follow-up table and add only its clinical targets, which require no extra pass over the data."""
    return read_wave(spark, folder, FOLLOWUP).transform(labels.with_followup_flags)


def build_change_report(changes: FeatureTable) -> DataFrame:
    """Return the change table with each row's feature deltas replaced by their non-null count."""
    return changes.rows.withColumn("n_deltas", count_non_null()).drop("features")


def get_network_loader(
    spark: SparkSession, folder: str, model_name: str
) -> NetworkLoader:
    """Return a loader for the study's ``speaker`` or ``voice_activity`` network."""
    models_df = spark.read.schema(SCHEMAS["audio_models"]).parquet(
        f"{folder}/audio_models.parquet"
    )
    row = models_df.where(col("model_name") == model_name).first()
    if row is None:
        raise ValueError(f"audio_models has no network named {model_name}")
    return make_onnx_loader(bytes(row.onnx_bytes))
