"""Frame-level feature extraction and voice activity detection (VAD)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from voxcohort.audio.blocks import get_signal_keys
from voxcohort.audio.measures import ENERGY, Frames, Measure
from voxcohort.audio.networks import NetworkLoader, lazy_load_network
from voxcohort.audio.resample import MODEL_RATE, resample_tile, make_resampling_tiling
from voxcohort.audio.tiles import Tile, Tiling, analyse_tiles
from voxcohort.functions.numeric import ColumnOrName, int_div
from voxcohort.matrices import to_list_array
from voxcohort.operators.features import FeatureTable
from voxcohort.operators.ordered import (
    OrderedGroups,
    lag_value,
    running_sum,
    group_aggregate,
)
from voxcohort.operators.skew import repartition_by_group, apply_with_skew_split
from voxcohort.runtime import materialize

# Frame tables: one row per 50 ms frame, with a 25 ms hop.

# Spectral flux depends on the previous frame, and delta-flux and delta-delta features look back one more.
# Two hops are at most one frame length, so one frame length of context on each side is enough.
_CONTEXT_FRAMES = 2


def frame_length(rate: ColumnOrName | int) -> Column | int:
    """Return the 50 ms frame length in samples."""
    return int_div(rate, 20)


def frame_step(rate: ColumnOrName | int) -> Column | int:
    """Return the 25 ms hop length in samples."""
    return int_div(rate, 40)


def changes_in(measure: Measure) -> Measure:
    """Return a ``delta_<name>`` measure: the difference from the previous frame, or 0 for the first frame."""

    def compute_deltas(frames: Frames) -> np.ndarray:
        values = frames.measure(measure)
        return np.diff(values, prepend=values[:, :1])

    return Measure(tuple(f"delta_{name}" for name in measure.names), compute_deltas)


FRAME_TILING = Tiling(frame_step, frame_length)


def measure_tile(
    tile: Tile, measures: Sequence[Measure]
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the frame numbers and feature rows of complete frames starting in the tile, or ``None`` if it has none."""
    length = frame_length(tile.rate)
    step = frame_step(tile.rate)
    starts = np.arange(tile.start, min(tile.stop, tile.n_instants - length + 1), step)
    if not starts.size:
        return None
    n_context = min(tile.start // step, _CONTEXT_FRAMES)
    signal = tile.samples(tile.start - n_context * step, starts[-1] + length)
    frames = Frames(
        np.lib.stride_tricks.sliding_window_view(signal, length)[::step], tile.rate
    )
    return (
        starts // step,
        np.vstack([frames.measure(measure) for measure in measures]).T[n_context:],
    )


def measure_frames(audio: DataFrame, measures: Sequence[Measure]) -> FeatureTable:
    """Compute ``measures`` for every complete frame, with the signal's keys, ``rate`` and a zero-based ``frame_no``."""

    def extract_features(tile: Tile) -> dict | None:
        if not (result := measure_tile(tile, measures)):
            return None
        frame_numbers, features = result
        return {
            "rate": pa.repeat(tile.rate, len(frame_numbers)),
            "frame_no": frame_numbers,
            "features": to_list_array(features),
        }

    features_df = analyse_tiles(
        audio,
        FRAME_TILING,
        extract_features,
        "rate int, frame_no bigint, features array<double>",
    )
    return FeatureTable(
        features_df, [name for measure in measures for name in measure.names]
    )


# Speech interval detection from per-frame scores: either energy or the output of a VAD network.

# The speech probability above which a frame is classified as speech.
SPEECH_PROBABILITY_THRESHOLD = 0.5
MEAN_THRESHOLD_RATIO = 0.1


def detect_speech(
    audio: DataFrame, scorer: Measure = ENERGY, threshold: float | None = None
) -> DataFrame:
    """Run ``find_speech_intervals`` using the first feature of ``scorer`` as the frame score."""
    frames = measure_frames(audio, [scorer])
    score = frames.value(scorer.names[0]).alias("score")
    return find_speech_intervals(
        materialize(
            frames.rows.select(*get_signal_keys(audio), "rate", "frame_no", score)
        ),
        threshold,
    )


def speech_probabilities(audio: DataFrame, load_network: NetworkLoader) -> DataFrame:
    """Return a materialized table with the ``frame_no`` and ``score`` of each complete frame at 16 kHz.

    Inference runs one tile at a time, so a frame's score must not depend on the samples of other frames.
    """
    network = lazy_load_network(load_network)
    length = frame_length(MODEL_RATE)
    step = frame_step(MODEL_RATE)
    base_tiling = make_resampling_tiling(MODEL_RATE)

    def score_tile(tile: Tile) -> dict | None:
        # The tile's last frame extends into the next second.
        samples = resample_tile(
            replace(tile, stop=min(tile.stop + tile.rate, tile.n_instants)), MODEL_RATE
        )
        start_frame, stop_frame = (
            -(-position * MODEL_RATE // (tile.rate * step))
            for position in (tile.start, tile.stop)
        )
        n_frames = min(stop_frame - start_frame, (len(samples) - length) // step + 1)
        if n_frames <= 0:
            return None
        scores = network(samples[: (n_frames - 1) * step + length])
        return {
            "rate": pa.repeat(MODEL_RATE, n_frames),
            "frame_no": start_frame + np.arange(n_frames),
            "score": scores,
        }

    tiling = replace(base_tiling, context=lambda rate: base_tiling.context(rate) + rate)
    return materialize(
        analyse_tiles(
            audio, tiling, score_tile, "rate int, frame_no bigint, score double"
        )
    )


def find_speech_intervals(
    scores: DataFrame,
    threshold: float | None = None,
    mean_ratio: float = MEAN_THRESHOLD_RATIO,
) -> DataFrame:
    """Group consecutive frames scoring above ``threshold`` into numbered intervals per signal.

    The threshold defaults to ``mean_ratio`` times the signal's mean score. This suits energy, whose scale depends
    on the microphone, but would give false positives on silence if the scores are probabilities.
    """
    keys = scores.drop("rate", "frame_no", "score").columns
    frame_no = col("frame_no")

    def label_speech_frames(df: DataFrame, max_group_size: int) -> DataFrame:
        frames = OrderedGroups.of(
            repartition_by_group(df, keys, max_group_size),
            keys,
            [frame_no],
            max_group_size,
            frame_no,
        )
        cutoff = threshold
        if threshold is None:
            frames = frames.scan(
                total=group_aggregate(F.sum, "score"),
                frames=group_aggregate(F.sum, lit(1)),
            )
            cutoff = col("total") / col("frames") * mean_ratio
        return (
            frames.where(col("score") > cutoff)
            .scan(previous_no=lag_value(frame_no))
            .scan(
                interval_no=running_sum(
                    when(col("previous_no") == frame_no - 1, 0).otherwise(1)
                )
            )
            .rows
        )

    return (
        apply_with_skew_split(scores, keys, label_speech_frames)
        .groupBy(*keys, "interval_no", "rate")
        .agg(
            count("*").alias("n_frames"),
            (F.min(frame_no) * frame_step("rate") / col("rate")).alias("start_s"),
            (
                (F.max(frame_no) * frame_step("rate") + frame_length("rate"))
                / col("rate")
            ).alias("end_s"),
        )
        .drop("rate")
    )
