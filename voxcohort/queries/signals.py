"""Queries for block-level and frame-level signal analysis of the recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, sqrt, when

from voxcohort.audio import denoise, frames, networks
from voxcohort.audio.acoustics import summarise_articulation
from voxcohort.audio.blocks import with_levels
from voxcohort.audio.measures import (
    CHROMA,
    MFCC,
    PITCH,
    SPECTRAL_SHAPE,
    TIME_DOMAIN,
    Measure,
)
from voxcohort.audio.resample import resample
from voxcohort.functions.names import extract_subject_id
from voxcohort.plans import corpus
from voxcohort.plans.isolation import (
    extract_segment_clips,
    run_diarization,
    get_readable_formats,
)
from voxcohort.queries._inputs import get_network_loader
from voxcohort.runtime import new_scratch_folder
from voxcohort.sources.tables import SCHEMAS


def _load_frame_measures(
    spark: SparkSession, folder: str, *measures: Measure
) -> DataFrame:
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    return (
        frames.measure_frames(recordings.select("rec_id", "wav_bytes"), measures)
        .wide()
        .drop("rate")
    )


def amplitude_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each recording's format, amplitude range and any file corruption."""
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    recordings = recordings.withColumn("subject", extract_subject_id("file_path"))
    return corpus.audit_amplitudes(recordings).drop("file_path")


def decode_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as one-second mono blocks and return a summary per block."""
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    recordings = recordings.withColumn("subject", extract_subject_id("file_path"))
    return corpus.describe_blocks(
        corpus.store_blocks(recordings, new_scratch_folder(spark, "blocks"))
    )


def resample_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each recording to 16 kHz mono, in one-second blocks."""
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    blocks = resample(recordings.select("rec_id", "wav_bytes"))
    return blocks.select(
        "rec_id",
        "block_no",
        "source_rate",
        size("samples").alias("n_samples"),
        "samples",
    )


def noise_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each recording's stationary noise gate threshold per frequency bin."""
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    return denoise.noise_profile(recordings.select("rec_id", "wav_bytes"))


def frame_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute zero-crossing rate, energy, energy entropy and their deltas per frame."""
    return _load_frame_measures(
        spark, folder, TIME_DOMAIN, frames.changes_in(TIME_DOMAIN)
    )


def frame_spectral_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute spectral centroid, spread, entropy, flux and roll-off per frame."""
    short_names = {
        name: name.removeprefix("spectral_") for name in SPECTRAL_SHAPE.names
    }
    return _load_frame_measures(spark, folder, SPECTRAL_SHAPE).withColumnsRenamed(
        short_names
    )


def frame_mfcc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 13 mel-frequency cepstral coefficients (MFCCs) per frame."""
    return _load_frame_measures(spark, folder, MFCC)


def frame_chroma(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 12 chroma features (energy fraction per pitch class) and their standard deviation per frame."""
    return _load_frame_measures(spark, folder, CHROMA)


def track_pitch(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak amplitude and fundamental frequency (F0) per frame. F0 is 0 Hz for unvoiced frames."""
    return _load_frame_measures(spark, folder, PITCH).withColumnRenamed("f0", "f0_hz")


def detect_speech(spark: SparkSession, folder: str) -> DataFrame:
    """Find each recording's speech intervals using energy-based voice activity detection (VAD)."""
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    return frames.detect_speech(recordings.select("rec_id", "wav_bytes"))


def articulation_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistics of Bark-band energies and cepstra at voicing onsets and offsets, and of two formants."""
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    return summarise_articulation(recordings.select("rec_id", "wav_bytes"))


def segment_clips(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one clip per speech segment, padded to one second, and return a summary per clip."""

    def summarise_clips(clips: DataFrame) -> DataFrame:
        first_sample = F.max(
            when(col("start_instant") == 0, col("first_sample"))
        ).alias("first_sample")
        by_clip = with_levels(clips).groupBy(
            "rec_id", "clip_no", "rate", "n_cut", "n_instants"
        )
        return by_clip.agg(
            sqrt(F.sum("energy") / col("n_instants")).alias("rms"), first_sample
        )

    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    segments = spark.read.schema(SCHEMAS["voice_segments"]).parquet(
        f"{folder}/voice_segments.parquet"
    )
    return extract_segment_clips(
        recordings, segments, ["rec_id", "clip_no", "n_cut"], summarise_clips
    )


def embed_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one speaker embedding per speech segment using the study's speaker model."""
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    segments = spark.read.schema(SCHEMAS["voice_segments"]).parquet(
        f"{folder}/voice_segments.parquet"
    )
    speaker_loader = get_network_loader(spark, folder, "speaker")
    return networks.embed_segments(
        recordings, segments, get_readable_formats(recordings), speaker_loader
    )


def diarize_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Derive speaker turns from raw audio using voice activity detection, speaker embedding and clustering."""
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    recordings = recordings.withColumn("subject", extract_subject_id("file_path"))
    network_loaders = [
        get_network_loader(spark, folder, name)
        for name in ("voice_activity", "speaker")
    ]
    return run_diarization(
        recordings, new_scratch_folder(spark, "speakers"), *network_loaders
    )
