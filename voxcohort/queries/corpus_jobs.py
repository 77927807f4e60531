"""Queries for the batch jobs that produce audio files and feature tables from the recordings."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, length, sha2, struct, when

from voxcohort.functions.names import extract_subject_id
from voxcohort.functions.numeric import finite
from voxcohort.operators import blobs
from voxcohort.plans import corpus, extraction, isolation
from voxcohort.plans.corpus import package_files
from voxcohort.plans.extraction import attach_questionnaire, build_study_tables
from voxcohort.queries._inputs import get_network_loader
from voxcohort.runtime import new_scratch_folder
from voxcohort.sources.tables import SCHEMAS, read_wave
from voxcohort.study import BASELINE, FOLLOWUP


def denoise_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write a denoised mono file for each recording in the worklists and return a report row per worklist entry."""
    worklists = spark.read.schema(SCHEMAS["worklists"]).parquet(
        f"{folder}/worklists.parquet"
    )
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    recordings = recordings.withColumn("subject", extract_subject_id("file_path"))
    output_dir = new_scratch_folder(spark, "denoised")
    return corpus.denoise_corpus(worklists, recordings, output_dir)


def isolate_by_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Write each interviewee's non-overlapping speech using diarized turns, and return a summary per file."""
    worklists = spark.read.schema(SCHEMAS["worklists"]).parquet(
        f"{folder}/worklists.parquet"
    )
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    recordings = recordings.withColumn("subject", extract_subject_id("file_path"))
    speaker_turns = spark.read.schema(SCHEMAS["speaker_turns"]).parquet(
        f"{folder}/speaker_turns.parquet"
    )
    output_dir = new_scratch_folder(spark, "isolated")
    return isolation.isolate_by_turns(
        worklists, recordings, speaker_turns, output_dir
    ).drop("output_name")


def isolate_by_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """Write the interviewee's speech, identified by speaker embedding similarity, and return a summary per file."""
    worklists = spark.read.schema(SCHEMAS["worklists"]).parquet(
        f"{folder}/worklists.parquet"
    )
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    recordings = recordings.withColumn("subject", extract_subject_id("file_path"))
    segments = spark.read.schema(SCHEMAS["voice_segments"]).parquet(
        f"{folder}/voice_segments.parquet"
    )
    output_dir = new_scratch_folder(spark, "isolated")
    return isolation.isolate_by_embedding(
        worklists, recordings, segments, output_dir
    ).drop("output_name")


def isolate_from_audio(spark: SparkSession, folder: str) -> DataFrame:
    """Write the interviewee's speech using the VAD and speaker embedding models, and report on each readable recording."""
    worklists = spark.read.schema(SCHEMAS["worklists"]).parquet(
        f"{folder}/worklists.parquet"
    )
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    recordings = recordings.withColumn("subject", extract_subject_id("file_path"))
    model_config = isolation.SpeechModelConfig(
        *[
            get_network_loader(spark, folder, name)
            for name in ("voice_activity", "speaker")
        ]
    )
    output_dir = new_scratch_folder(spark, "isolated")
    return isolation.isolate_from_audio(
        worklists, recordings, model_config, output_dir
    ).drop("output_name")


def pending_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the worklist paths still pending speaker isolation and write them as a new worklist."""
    worklists = spark.read.schema(SCHEMAS["worklists"]).parquet(
        f"{folder}/worklists.parquet"
    )
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    recordings = recordings.withColumn("subject", extract_subject_id("file_path"))
    speaker_turns = spark.read.schema(SCHEMAS["speaker_turns"]).parquet(
        f"{folder}/speaker_turns.parquet"
    )
    output_dir = new_scratch_folder(spark, "pending")
    return isolation.write_pending_worklist(
        worklists, recordings, speaker_turns, output_dir
    )


def extract_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide acoustic feature tables and return each recording's status and a subset of its features."""
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    recordings = recordings.withColumn("subject", extract_subject_id("file_path"))
    table = extraction.extract_features(
        recordings, new_scratch_folder(spark, "features")
    )
    preview_features = (
        "zcr_mean",
        "energy_std",
        "energy_entropy_min",
        "spectral_centroid_mean",
        "mfcc_1_max",
    )
    return table.rows.select(
        "rec_id",
        "wave",
        "subject",
        "status",
        array_size("features").alias("n_features"),
        "n_frames",
        *[table.value(f"paa_{name}").alias(name) for name in preview_features],
    )


def recordings_to_study_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run the audio pipeline end to end and return each recording's processing route, mean energy and screening score."""
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    recordings = recordings.withColumn("subject", extract_subject_id("file_path"))
    speaker_turns = spark.read.schema(SCHEMAS["speaker_turns"]).parquet(
        f"{folder}/speaker_turns.parquet"
    )
    segments = spark.read.schema(SCHEMAS["voice_segments"]).parquet(
        f"{folder}/voice_segments.parquet"
    )
    questionnaires = {
        wave: read_wave(spark, folder, wave).rows.drop("features")
        for wave in (BASELINE, FOLLOWUP)
    }
    table = build_study_tables(
        recordings,
        speaker_turns,
        segments,
        {wave.name: rows for wave, rows in questionnaires.items()},
        new_scratch_folder(spark, "study"),
    )
    rows, wave_answer_cols = table.rows, []
    for wave, questionnaire in questionnaires.items():
        answers = struct(
            "row_id", finite(f"{wave.questionnaire_prefix}pq16_sum").alias("pq16_sum")
        )
        rows = attach_questionnaire(
            rows, questionnaire.select("subject_id", answers.alias(wave.name))
        )
        wave_answer_cols.append(when(col("wave") == wave.name, col(wave.name)))
    return rows.withColumn("answers", coalesce(*wave_answer_cols)).select(
        *table.rows.drop("features").columns,
        table.value("paa_energy_mean").alias("energy_mean"),
        "answers.*",
    )


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Build a transfer manifest with paths relative to the common root, file sizes and an empty-file check."""
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    files = recordings.withColumn("size", length("wav_bytes").cast("bigint"))
    return blobs.build_file_manifest(files).select(
        "rec_id", "root", "rel_name", "size", "sendable"
    )


def chunk_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Split each file into fixed-size chunks and return each chunk's metadata and SHA-256 checksum."""
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    return blobs.split_into_chunks(recordings, "wav_bytes").select(
        "rec_id",
        "chunk_no",
        "byte_offset",
        length("chunk").alias("n_bytes"),
        "n_chunks",
        sha2("chunk", 256).alias("chunk_sha256"),
    )


def package_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a transfer: encrypt the corpus with an ephemeral key and verify that every file can be restored."""
    recordings = spark.read.schema(SCHEMAS["recordings"]).parquet(
        f"{folder}/recordings.parquet"
    )
    recordings = recordings.withColumn("subject", extract_subject_id("file_path"))
    files = recordings.withColumnRenamed("wav_bytes", "content")
    manifest = package_files(
        files,
        secrets.token_bytes(blobs.KEY_BYTES),
        new_scratch_folder(spark, "transfer"),
    )
    return manifest.select(
        "rec_id", "size", "status", "n_chunks", "stored_bytes", "restored_sha256"
    )
