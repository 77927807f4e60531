"""Speaker activity derived from diarized turns with ``rec_id``, ``speaker``, ``start_s`` and ``end_s``.

Results are half-open intervals in whole milliseconds. Turns are deduplicated, and overlap between turns
of the same speaker is not counted as overlap. The first speaker in a recording is labelled the interviewer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from voxcohort.functions.numeric import to_ticks
from voxcohort.operators.ordered import (
    OrderedGroups,
    dense_rank,
    preceding_max,
    following,
    running_max,
    group_aggregate,
)
from voxcohort.operators.skew import (
    repartition_by_group,
    explode_range,
    apply_with_skew_split,
)

SPEAKER_KEY = ["rec_id", "speaker"]
INTERVIEWER = "interviewer"
INTERVIEWEE = "adolescent"
EXACT, BRIDGED = "exact", "bridged"
_TURN_ORDER = ("start_ms", "end_ms", "speaker")


def filter_valid_turns(turns: DataFrame) -> DataFrame:
    """Convert to ``start_ms`` and ``end_ms``, dropping turns that start before 0 or last under 1 ms. Supports streaming."""
    return turns.select(
        *SPEAKER_KEY,
        to_ticks("start_s", 1000).alias("start_ms"),
        to_ticks("end_s", 1000).alias("end_ms"),
    ).where((col("start_ms") >= 0) & (col("start_ms") < col("end_ms")))


def merge_intervals(
    intervals: DataFrame,
    by: Sequence[str],
    max_gap_ms: int,
    *aggregates: Column,
    largest: int | None = None,
) -> DataFrame:
    """Merge a group's distinct intervals that start at most ``max_gap_ms`` after the latest preceding end."""
    new_interval_start = when(
        col("start_ms") - col("_reached") <= max_gap_ms, None
    ).otherwise(col("start_ms"))
    return (
        OrderedGroups.of(intervals, by, ["start_ms", "end_ms"], largest)
        .scan(_reached=preceding_max("end_ms"))
        .scan(_opened=running_max(new_interval_start))
        .rows.groupBy(*by, col("_opened").alias("start_ms"))
        .agg(F.max("end_ms").alias("end_ms"), *aggregates)
    )


def speaker_roles(turns: DataFrame) -> DataFrame:
    """Return each speaker's ``role``, turn count, first start time and total talk time."""

    def assign_roles(distinct_turns: DataFrame, largest: int) -> DataFrame:
        added_talk_ms = greatest(
            col("end_ms") - greatest("start_ms", "reached"), lit(0)
        )
        speakers = (
            OrderedGroups.of(
                distinct_turns, SPEAKER_KEY, ["start_ms", "end_ms"], largest
            )
            .scan(reached=preceding_max("end_ms"))
            .rows.groupBy(*SPEAKER_KEY)
            .agg(
                count("*").alias("n_turns"),
                F.min("start_ms").alias("first_ms"),
                F.max(when(col("reached").isNull(), col("end_ms"))).alias(
                    "first_end_ms"
                ),
                F.sum(added_talk_ms).alias("talk_ms"),
            )
        )
        first_turn = group_aggregate(
            F.min, struct("first_ms", "first_end_ms", "speaker")
        )
        with_first_turn = OrderedGroups.of(
            speakers, ["rec_id"], ["speaker"], largest
        ).scan(opening=first_turn)
        return with_first_turn.rows.select(
            *SPEAKER_KEY, _speaker_role("speaker"), "n_turns", "first_ms", "talk_ms"
        )

    return _apply_per_recording(turns, assign_roles)


def active_speakers(turns: DataFrame) -> DataFrame:
    """Return the maximal intervals in which the same non-empty set of ``speakers`` is active."""

    def build_timeline(distinct_turns: DataFrame, largest: int) -> DataFrame:
        # After merging each speaker's turns, every start and end changes the set of active speakers. Slice n
        # starts at the n-th distinct boundary, so each span covers a contiguous range of slice numbers.
        spans = merge_intervals(distinct_turns, SPEAKER_KEY, 0, largest=largest)
        boundaries = spans.withColumn("at_ms", explode(array("start_ms", "end_ms")))
        slice_ranges = (
            OrderedGroups.of(boundaries, ["rec_id"], ["at_ms"], largest)
            .scan(slice_no=dense_rank())
            .rows.groupBy(*spans.columns)
            .agg(F.min("slice_no").alias("first"), F.max("slice_no").alias("next"))
        )
        # Emit a row for each slice a span covers, plus rows that set the end of the slice before it
        # and the start of the slice after it.
        slice_no = col("slice_no")
        first_slice = col("first")
        next_slice = col("next")
        start, end = col("start_ms"), col("end_ms")
        span_slices = explode_range(
            slice_ranges, first_slice - 1, next_slice, "slice_no", largest
        ).select(
            "rec_id",
            "slice_no",
            when(slice_no == first_slice, start)
            .when(slice_no == next_slice, end)
            .alias("begins"),
            when(slice_no + 1 == first_slice, start)
            .when(slice_no + 1 == next_slice, end)
            .alias("ends"),
            when(
                (first_slice <= slice_no) & (slice_no < next_slice), col("speaker")
            ).alias("speaker"),
        )
        return (
            span_slices.groupBy("rec_id", "slice_no")
            .agg(
                F.max("begins").alias("start_ms"),
                F.max("ends").alias("end_ms"),
                count("speaker").cast("int").alias("n_speakers"),
                sort_array(collect_list("speaker")).alias("speakers"),
            )
            .where(col("n_speakers") > 0)
            .drop("slice_no")
        )

    return _apply_per_recording(turns, build_timeline)


def exclusive_runs(
    turns: DataFrame, modes: Sequence[str] = (EXACT, BRIDGED)
) -> DataFrame:
    """Return the single-speaker intervals, with the speaker's ``role``, for each of the ``modes``.

    An ``exact`` run ends when its speaker stops. A ``bridged`` run extends across silence and that speaker's
    later turns until another speaker is active, or otherwise up to the recording's last millisecond.
    """

    def build_runs(distinct_turns: DataFrame, largest: int) -> DataFrame:
        # With turns sorted by start, only the latest-ending turn so far can be exclusive before the next one starts.
        # A turn by another speaker overlaps it until the earlier of the two ends.
        start = col("start_ms")
        preceding_end = col("ahead.end_ms")
        earlier_end = least("end_ms", coalesce(preceding_end, lit(0)))
        overlap_end = when(
            ~col("speaker").eqNullSafe(col("ahead.speaker")),
            greatest(start, earlier_end),
        )
        start_after_silence = when(start > preceding_end, start)
        end_and_speaker = struct("end_ms", "speaker")
        exclusive_intervals = (
            OrderedGroups.of(distinct_turns, ["rec_id"], _TURN_ORDER, largest)
            .scan(
                ahead=preceding_max(end_and_speaker),
                next_ms=following("start_ms"),
                opening=group_aggregate(F.min, struct(*_TURN_ORDER)),
            )
            .scan(
                contested_until=running_max(overlap_end),
                alone_from=running_max(coalesce(overlap_end, start_after_silence)),
            )
            .rows.withColumn("leader", greatest("ahead", end_and_speaker))
            .withColumn("alone_until", least("leader.end_ms", "next_ms"))
            .where(col("alone_from") < col("alone_until"))
        )
        bridged_end = coalesce("next_ms", col("leader.end_ms") - 1)
        columns_by_mode = {
            EXACT: (
                col("alone_from").alias("run"),
                col("alone_until").alias("until_ms"),
            ),
            BRIDGED: (
                col("contested_until").alias("run"),
                bridged_end.alias("until_ms"),
            ),
        }
        exploded_modes = inline(
            array(
                *[
                    struct(lit(mode).alias("mode"), *columns_by_mode[mode])
                    for mode in modes
                ]
            )
        )
        return (
            exclusive_intervals.select(
                "rec_id",
                "leader.speaker",
                _speaker_role("leader.speaker"),
                "alone_from",
                exploded_modes,
            )
            .groupBy(*SPEAKER_KEY, "role", "mode", "run")
            .agg(
                F.min("alone_from").alias("start_ms"), F.max("until_ms").alias("end_ms")
            )
            .select("rec_id", "mode", "start_ms", "end_ms", "speaker", "role")
        )

    return _apply_per_recording(turns, build_runs)


def _apply_per_recording(
    turns: DataFrame, transform: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    def deduplicate_and_apply(subset: DataFrame, largest: int) -> DataFrame:
        return transform(
            repartition_by_group(
                filter_valid_turns(subset), ["rec_id"], largest
            ).distinct(),
            largest,
        )

    return apply_with_skew_split(turns, ["rec_id"], deduplicate_and_apply)


def _speaker_role(speaker_col: str) -> Column:
    return (
        when(col(speaker_col) == col("opening.speaker"), INTERVIEWER)
        .otherwise(INTERVIEWEE)
        .alias("role")
    )
