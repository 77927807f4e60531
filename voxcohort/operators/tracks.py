"""Phonation, prosody and voicing measures computed from the frames of each recording.

The input has one row per recording and ``frame_no``, with finite values or nulls in ``f0`` (Hz,
0 if unvoiced), ``amplitude`` and ``energy_db``. Measures are returned in long format (``measure``,
``value``), ready for ``summaries.functionals``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lit, regr_slope, when

from voxcohort.functions.numeric import is_finite
from voxcohort.operators.features import melt
from voxcohort.operators.ordered import (
    OrderedGroups,
    with_bounded_window_columns,
    row_number,
    group_aggregate,
)
from voxcohort.operators.skew import repartition_by_group

READING_KEY = ["file_name", "track", "frame_no"]
TRACKS = ("f0", "amplitude", "energy_db", "zcr", "f1", "f2")
PHONATION_MEASURES = ("df0", "ddf0", "jitter", "shimmer", "ppq", "apq", "log_energy")
_CONTOURS = ("f0", "energy_db")
_SEGMENT_MEASURES = ("voiced_s", "f0_slope", "pause_s", "unvoiced_s")
PROSODY_MEASURES = _CONTOURS + _SEGMENT_MEASURES

FRAME_STEP_S = 0.025
# Minimum length, in frames, for an unvoiced segment to count as a pause rather than a consonant.
PAUSE_FRAMES = 6
# Window sizes, in frames, for the pitch (PPQ) and amplitude (APQ) perturbation quotients.
PPQ_FRAMES, APQ_FRAMES = 5, 11


def get_finite_readings(tracks: DataFrame) -> DataFrame:
    """Return the deduplicated finite readings of a long-format track table as ``value``. Supports streaming."""
    return (
        tracks.where(is_finite("reading"))
        .dropDuplicates(READING_KEY)
        .withColumnRenamed("reading", "value")
    )


def pivot_tracks_to_frames(tracks: DataFrame, track_names: Sequence[str]) -> DataFrame:
    """Pivot to one row per file and frame, with one column per track. Duplicate readings resolve to the maximum."""
    return (
        tracks.where(col("track").isin(*track_names) & is_finite("reading"))
        .groupBy("file_name", "frame_no")
        .agg(
            *[
                F.max(when(col("track") == name, col("reading"))).alias(name)
                for name in track_names
            ]
        )
    )


def phonation_measures(
    frames: DataFrame, by: Sequence[str], largest: int | None = None
) -> DataFrame:
    """Compute pitch and amplitude perturbation across successive voiced frames, ignoring gaps between them."""
    f0, amplitude = col("f0"), col("amplitude")
    voiced_frames = frames.where((f0 > 0) & (amplitude > 0)).select(
        *by, "frame_no", f0, amplitude, "energy_db"
    )
    ordered_frames = OrderedGroups.of(
        repartition_by_group(voiced_frames, by, largest),
        by,
        ["frame_no"],
        largest,
        approximate_place=col("frame_no"),
    )
    group_aggregates = {
        "n_voiced": group_aggregate(F.sum, lit(1)),
        **{
            f"{track}_max": group_aggregate(F.max, track)
            for track in ("f0", "amplitude")
        },
        **{
            f"{track}_sum": group_aggregate(F.sum, track)
            for track in ("f0", "amplitude")
        },
    }

    def build_measures(window: WindowSpec) -> dict[str, Column]:
        def perturbation_quotient(track: str, window_size: int) -> Column:
            centred_window = window.rowsBetween(-(window_size // 2), window_size // 2)
            deviation = F.abs(col(track) - avg(track).over(centred_window))
            mean = col(f"{track}_sum") / col("n_voiced")
            return when(
                count(track).over(centred_window) == window_size, 100 * deviation / mean
            )

        f0_lag1 = lag(f0, 1).over(window)
        f0_lag2 = lag(f0, 2).over(window)
        return {
            "df0": f0 - f0_lag1,
            "ddf0": (f0 - f0_lag1) - (f0_lag1 - f0_lag2),
            "jitter": 100 * F.abs(f0 - f0_lag1) / col("f0_max"),
            "shimmer": 100
            * F.abs(amplitude - lag(amplitude).over(window))
            / col("amplitude_max"),
            "ppq": perturbation_quotient("f0", PPQ_FRAMES),
            "apq": perturbation_quotient("amplitude", APQ_FRAMES),
            "log_energy": col("energy_db"),
        }

    return melt(
        ordered_frames.nearby(APQ_FRAMES // 2, build_measures, **group_aggregates),
        by,
        PHONATION_MEASURES,
        "measure",
        "value",
    )


def compute_prosody_measures(
    frames: DataFrame, by: Sequence[str], largest: int | None = None
) -> DataFrame:
    """Compute pitch and energy per voiced frame, and duration and pitch slope per contiguous segment.

    ``frames`` is read twice, so callers should materialize it first.
    """
    is_voiced = col("voiced")
    frame_no = col("frame_no")
    valid_frames = frames.where(col("f0").isNotNull())
    voicing_states = valid_frames.select(
        *by, frame_no, *_CONTOURS, (col("f0") > 0).alias("voiced")
    )
    # Gaps and islands: frame number minus row number is constant across consecutive frames in the same state.
    ordered_frames = OrderedGroups.of(
        repartition_by_group(voicing_states, by, largest),
        [*by, "voiced"],
        [frame_no],
        largest,
        approximate_place=frame_no,
    )
    n_frames = count("*")
    segments = (
        ordered_frames.scan(place=row_number())
        .rows.groupBy(*by, is_voiced, (frame_no - col("place")).alias("stretch"))
        .agg(
            when(is_voiced, n_frames * FRAME_STEP_S).alias("voiced_s"),
            when(is_voiced, regr_slope("f0", frame_no) / FRAME_STEP_S).alias(
                "f0_slope"
            ),
            when(
                ~is_voiced & (n_frames >= PAUSE_FRAMES), n_frames * FRAME_STEP_S
            ).alias("pause_s"),
            when(~is_voiced & (n_frames < PAUSE_FRAMES), n_frames * FRAME_STEP_S).alias(
                "unvoiced_s"
            ),
        )
    )
    contours = melt(voicing_states.where(is_voiced), by, _CONTOURS, "measure", "value")
    return contours.unionByName(
        melt(segments, by, _SEGMENT_MEASURES, "measure", "value")
    )


def classify_transition(window: WindowSpec) -> Column:
    """Return ``onset`` or ``offset`` if voicing changed since the immediately preceding frame, otherwise null."""
    is_voiced = col("f0") > 0
    is_consecutive = lag("frame_no").over(window) == col("frame_no") - 1
    return when(
        is_consecutive & (is_voiced != lag(is_voiced).over(window)),
        when(is_voiced, "onset").otherwise("offset"),
    )


def find_voicing_transitions(frames: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the voicing onset and offset frames, with the energy change and the formants on the voiced side."""

    def build_measures(window: WindowSpec) -> dict[str, Column]:
        energy_after, energy_before = (
            avg("energy_db").over(window.rangeBetween(*bounds))
            for bounds in ((0, 1), (-2, -1))
        )
        formants = {
            name: when(col("f0") > 0, col(name)).otherwise(lag(name).over(window))
            for name in ("f1", "f2")
        }
        return {
            "kind": classify_transition(window),
            "energy_step_db": energy_after - energy_before,
            **formants,
        }

    classified = with_bounded_window_columns(frames, by, "frame_no", 2, build_measures)
    return classified.where(col("kind").isNotNull()).select(
        *by, "frame_no", "kind", "energy_step_db", "f1", "f2"
    )
