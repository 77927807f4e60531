"""Queries that run the streaming jobs over all available input and return their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxcohort.runtime import new_scratch_folder
from voxcohort.sources.tables import stream_table
from voxcohort.streaming.jobs import (
    get_confusion_table,
    get_functionals_table,
    read_intake_report,
    get_session_table,
    take_in_recordings,
    track_confusion,
    track_functionals,
    track_sessions,
)


def stream_recording_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the recordings as a stream and return the status and an initial summary of each."""
    output_dir = new_scratch_folder(spark, "intake")
    take_in_recordings(
        stream_table(spark, folder, "recordings"), output_dir
    ).awaitTermination()
    return read_intake_report(spark, output_dir)


def stream_frame_functionals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running statistics per file and track from a frame measurement stream with late and duplicate records."""
    output_dir = new_scratch_folder(spark, "running-functionals")
    track_functionals(
        stream_table(spark, folder, "frame_tracks"), output_dir
    ).awaitTermination()
    return get_functionals_table(spark, output_dir).read()


def stream_speech_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize a stream of diarized turns into speech sessions per speaker."""
    output_dir = new_scratch_folder(spark, "sessions")
    track_sessions(
        stream_table(spark, folder, "speaker_turns"), output_dir
    ).awaitTermination()
    return get_session_table(spark, output_dir).read()


def stream_daily_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily confusion matrix counts per model from a stream of labelled predictions."""
    output_dir = new_scratch_folder(spark, "daily-confusion")
    track_confusion(
        stream_table(spark, folder, "model_scores"), output_dir
    ).awaitTermination()
    return get_confusion_table(spark, output_dir).read()
