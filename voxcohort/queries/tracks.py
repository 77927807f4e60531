"""Queries over the stored frame tracks of speaker-isolated recordings."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voxcohort.functions.numeric import finite
from voxcohort.operators import tracks
from voxcohort.operators.skew import apply_with_skew_split
from voxcohort.operators.summaries import functionals
from voxcohort.plans.extraction import (
    append_track_functionals,
    merge_tracks_with_questionnaires,
)
from voxcohort.runtime import materialize, new_scratch_folder
from voxcohort.sources.tables import SCHEMAS, read_wave
from voxcohort.study import BASELINE


def _summarise_tracks(
    frame_tracks: DataFrame,
    track_names: Sequence[str],
    measure_fn: Callable[..., DataFrame],
) -> DataFrame:
    def summarise(subset: DataFrame, max_group_size: int) -> DataFrame:
        frames = tracks.pivot_tracks_to_frames(subset, track_names)
        return functionals(
            measure_fn(frames, ["file_name"], max_group_size), ["file_name", "measure"]
        ).drop("skew", "kurtosis")

    return apply_with_skew_split(
        frame_tracks.where(col("track").isin(*track_names)), ["file_name"], summarise
    )


def phonation_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistics of pitch deltas, jitter, shimmer, perturbation and energy over each file's voiced frames."""
    frame_tracks = spark.read.schema(SCHEMAS["frame_tracks"]).parquet(
        f"{folder}/frame_tracks.parquet"
    )
    return _summarise_tracks(
        frame_tracks, ["f0", "amplitude", "energy_db"], tracks.phonation_measures
    )


def prosody_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistics of each file's pitch and energy contours and of its voiced, unvoiced and pause segments."""
    frame_tracks = spark.read.schema(SCHEMAS["frame_tracks"]).parquet(
        f"{folder}/frame_tracks.parquet"
    )

    def compute_measures(
        frames: DataFrame, group_cols: Sequence[str], max_group_size: int
    ) -> DataFrame:
        return tracks.compute_prosody_measures(
            materialize(frames), group_cols, max_group_size
        )

    return _summarise_tracks(frame_tracks, ["f0", "energy_db"], compute_measures)


def voicing_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the voicing onsets and offsets used to measure articulation, with their energy delta and formants."""
    frame_tracks = spark.read.schema(SCHEMAS["frame_tracks"]).parquet(
        f"{folder}/frame_tracks.parquet"
    )
    frames = tracks.pivot_tracks_to_frames(
        frame_tracks, ["f0", "energy_db", "f1", "f2"]
    )
    return tracks.find_voicing_transitions(frames, ["file_name"])


def append_frame_functionals(spark: SparkSession, folder: str) -> DataFrame:
    """Append six summary statistics per file and track to the feature table and return the table."""
    frame_tracks = spark.read.schema(SCHEMAS["frame_tracks"]).parquet(
        f"{folder}/frame_tracks.parquet"
    )
    return append_track_functionals(
        frame_tracks, new_scratch_folder(spark, "functionals")
    )


def merge_features_with_questionnaires(spark: SparkSession, folder: str) -> DataFrame:
    """Join every baseline questionnaire row to the main features of its subject's recording."""
    frame_tracks = spark.read.schema(SCHEMAS["frame_tracks"]).parquet(
        f"{folder}/frame_tracks.parquet"
    )
    questionnaires = read_wave(spark, folder, BASELINE).rows.drop("features")
    merged = merge_tracks_with_questionnaires(
        frame_tracks, questionnaires, new_scratch_folder(spark, "merged")
    )
    mean_cols = [
        col(f"baseline_{track}_mean").alias(f"{track}_mean")
        for track in ("f0", "energy_db", "zcr")
    ]
    return merged.select(
        "row_id",
        "subject_id",
        "n_files",
        "file_name",
        *mean_cols,
        finite("pq16_sum").alias("pq16_sum"),
    )
