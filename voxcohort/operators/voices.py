"""Finding the interviewee among speech segments by the likeness of their voice vectors.

Segments have a ``rec_id``, ``start_s``, ``end_s`` and an ``embedding``. The interviewer opens a
recording, so what sounds like its first segment is theirs, and the rest is the patient's.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    lit,
    max_by,
    size,
    struct,
    try_divide,
    when,
)

from voxcohort.functions.numeric import is_finite, ratio_or_zero
from voxcohort.functions.vectors import dot, norm, unit_vector
from voxcohort.operators.ordered import (
    OrderedGroups,
    lag_value,
    row_number,
    running_sum,
    group_aggregate,
)
from voxcohort.operators.skew import repartition_by_group, apply_with_skew_split

SEGMENT_KEY = ["rec_id", "start_s", "end_s"]
INTERVIEWER, PATIENT = "interviewer", "patient"

DIMENSIONS = 32
# The cosine from which two vectors are taken to be the same voice.
SAME_SPEAKER_THRESHOLD = 0.6
MAX_GAP_S = 20.0


def apply_to_ordered_segments(
    segments: DataFrame, keep: Column, compute: Callable[[OrderedGroups], DataFrame]
) -> DataFrame:
    """Apply ``compute`` to each recording's distinct segments that have a duration and meet ``keep``, in time order."""
    has_duration = (
        (col("start_s") >= 0) & (col("start_s") < col("end_s")) & is_finite("end_s")
    )

    def in_time_order(part: DataFrame, largest: int) -> DataFrame:
        distinct = repartition_by_group(
            part.where(has_duration & keep), ["rec_id"], largest
        ).dropDuplicates(SEGMENT_KEY)
        return compute(
            OrderedGroups.of(distinct, ["rec_id"], ["start_s", "end_s"], largest)
        )

    return apply_with_skew_split(segments, ["rec_id"], in_time_order)


def has_valid_embedding(dimensions: int) -> Column:
    """Whether a segment's embedding consists of ``dimensions`` finite values."""
    # Looking for a value that isn't there gives null if the array has a null. NaN is the greatest value.
    no_nulls = array_contains("embedding", lit(math.inf).cast("float")).isNotNull()
    extremes = is_finite(array_min("embedding")) & is_finite(array_max("embedding"))
    return (size("embedding") == dimensions) & extremes & no_nulls


@dataclass(frozen=True)
class SpeakerEmbeddings:
    """Questions about the voices in a table of segments. Segments without a usable vector take no part."""

    segments: DataFrame
    dimensions: int = DIMENSIONS
    threshold: float = SAME_SPEAKER_THRESHOLD

    def roles(self) -> DataFrame:
        """Every segment with its ``segment_no``, its ``cosine`` to the first and the ``role`` that follows."""
        return self._labelled(lambda own: own.rows).select(
            "rec_id", "segment_no", "start_s", "end_s", "cosine", "role"
        )

    def centroids(self) -> DataFrame:
        """Per recording and role, ``n_segments`` and the ``centroid``: their mean direction, at length 1."""
        embedding = col("embedding")
        shrink = col("shrink")
        total = array(*[F.sum(embedding[i] * shrink) for i in range(self.dimensions)])
        return (
            self._labelled(lambda own: own.rows)
            .groupBy("rec_id", "role")
            .agg(count("*").alias("n_segments"), total.alias("centroid"))
            .withColumn("centroid", unit_vector("centroid"))
        )

    def consistency(self) -> DataFrame:
        """Every patient segment with its ``cosine`` to the patient's average voice, and whether it is ``kept``."""
        return self._labelled(lambda own: self._patient(own).rows).select(
            "rec_id", "segment_no", "cosine", "kept"
        )

    def patient_spans(self, max_gap_s: float = MAX_GAP_S) -> DataFrame:
        """The kept patient segments, merged across short gaps into spans numbered as ``span_no``.

        A span ends where its last segment ends, and a bridged gap includes whoever speaks in it.
        """

        def spans(labelled: OrderedGroups) -> DataFrame:
            opens = when(
                col("start_s") - col("previous_end") <= max_gap_s, 0
            ).otherwise(1)
            return (
                self._patient(labelled)
                .where(col("kept"))
                .keep(*SEGMENT_KEY, "segment_no")
                .scan(previous_end=lag_value("end_s"))
                .scan(span_no=running_sum(opens))
                .rows.groupBy("rec_id", "span_no")
                .agg(
                    F.min("start_s").alias("start_s"),
                    max_by("end_s", "segment_no").alias("end_s"),
                    count("*").alias("n_segments"),
                )
            )

        return self._labelled(spans)

    def _labelled(self, compute: Callable[[OrderedGroups], DataFrame]) -> DataFrame:
        """Apply ``compute`` to the segments with their role. ``shrink`` is the factor that gives a vector length 1."""

        def label(segments: OrderedGroups) -> DataFrame:
            first = group_aggregate(
                F.min, struct("start_s", "end_s", "embedding", "length")
            )
            lengths = col("length") * col("first.length")
            return compute(
                segments.with_columns(length=norm("embedding", self.dimensions))
                .scan(segment_no=row_number(), first=first)
                .with_columns(shrink=ratio_or_zero(lit(1.0), "length"))
                .with_columns(
                    cosine=try_divide(
                        dot("embedding", "first.embedding", self.dimensions), lengths
                    )
                )
                .with_columns(
                    role=when(col("cosine") > self.threshold, INTERVIEWER).otherwise(
                        PATIENT
                    )
                )
            )

        return apply_to_ordered_segments(
            self.segments.select(*SEGMENT_KEY, "embedding"),
            has_valid_embedding(self.dimensions),
            label,
        )

    def _patient(self, labelled: OrderedGroups) -> OrderedGroups:
        embedding = col("embedding")
        shrink = col("shrink")
        totals = {
            f"total_{i}": group_aggregate(F.sum, embedding[i] * shrink)
            for i in range(self.dimensions)
        }
        lengths = col("length") * norm("total", self.dimensions)
        return (
            labelled.where(col("role") == PATIENT)
            .keep(*SEGMENT_KEY, "segment_no", "embedding", "length", "shrink")
            .scan(**totals)
            .with_columns(total=array(*totals))
            .with_columns(
                cosine=try_divide(dot("embedding", "total", self.dimensions), lengths)
            )
            .with_columns(kept=coalesce(col("cosine") >= self.threshold, lit(False)))
        )
