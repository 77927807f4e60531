"""Queries for speaker diarization and role assignment, based on diarized turns and speaker embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from voxcohort.operators import turns
from voxcohort.operators.diarization import diarize
from voxcohort.operators.voices import SpeakerEmbeddings
from voxcohort.sources.tables import SCHEMAS


def speaker_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each speaker's role (interviewer or interviewee) and speaking time per diarized recording."""
    speaker_turns = spark.read.schema(SCHEMAS["speaker_turns"]).parquet(
        f"{folder}/speaker_turns.parquet"
    )
    return turns.speaker_roles(speaker_turns)


def active_speakers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timeline of active speakers, including overlapping speech."""
    speaker_turns = spark.read.schema(SCHEMAS["speaker_turns"]).parquet(
        f"{folder}/speaker_turns.parquet"
    )
    return turns.active_speakers(speaker_turns)


def exclusive_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return single-speaker intervals, both ``exact`` and ``bridged`` (merged across silence)."""
    speaker_turns = spark.read.schema(SCHEMAS["speaker_turns"]).parquet(
        f"{folder}/speaker_turns.parquet"
    )
    return turns.exclusive_runs(speaker_turns).drop("role")


def roles_by_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """Label speech segments as interviewer or patient by embedding similarity to the recording's first speaker."""
    segments = spark.read.schema(SCHEMAS["voice_segments"]).parquet(
        f"{folder}/voice_segments.parquet"
    )
    return SpeakerEmbeddings(segments).roles()


def voice_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the embedding centroid per recording and role, with one row per dimension."""
    segments = spark.read.schema(SCHEMAS["voice_segments"]).parquet(
        f"{folder}/voice_segments.parquet"
    )
    components = (
        SpeakerEmbeddings(segments)
        .centroids()
        .select("*", posexplode("centroid").alias("index", "component"))
    )
    return components.select(
        "rec_id",
        "role",
        (col("index") + 1).alias("dimension"),
        "n_segments",
        "component",
    )


def centroid_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the patient segments whose embedding is similar to the recording's patient centroid."""
    segments = spark.read.schema(SCHEMAS["voice_segments"]).parquet(
        f"{folder}/voice_segments.parquet"
    )
    return SpeakerEmbeddings(segments).consistency()


def merge_patient_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the patient segments that pass the centroid filter into spans, across gaps of up to 20 seconds."""
    segments = spark.read.schema(SCHEMAS["voice_segments"]).parquet(
        f"{folder}/voice_segments.parquet"
    )
    return SpeakerEmbeddings(segments).patient_spans()


def diarize_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a speaker to each segment by clustering the speaker embeddings within each recording."""
    segments = spark.read.schema(SCHEMAS["voice_segments"]).parquet(
        f"{folder}/voice_segments.parquet"
    )
    return diarize(segments)


def diarize_segments_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ``diarize_segments`` for recordings too long for one task by pre-clustering batches of 500 segments."""
    segments = spark.read.schema(SCHEMAS["voice_segments"]).parquet(
        f"{folder}/voice_segments.parquet"
    )
    return diarize(segments, stretch=500)
