"""Binary targets derived from questionnaire flags and scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from voxcohort.functions.names import quoted
from voxcohort.functions.numeric import finite
from voxcohort.functions.vectors import constant
from voxcohort.operators.features import melt
from voxcohort.operators.quantiles import column_quantiles
from voxcohort.study import BASELINE, CUTOFFS, FOLLOWUP, SCALES


def combine_flags(
    rows: DataFrame, flags_by_label: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add one label column per entry: 1 if any of its flag columns equals 1, else 0, even if all are null."""
    conditions = {
        label: lit(1).isin([col(quoted(name)) for name in names])
        for label, names in flags_by_label.items()
    }
    return rows.withColumns(
        {
            label: when(any_flag_set, 1).otherwise(0)
            for label, any_flag_set in conditions.items()
        }
    )


def merge_borderline(rows: DataFrame, flag_cols: Sequence[str]) -> DataFrame:
    """Binarize three-level flags in place: normal is 0, borderline and clinical are 1, and other codes are null."""
    codes = {flag: col(quoted(flag)) for flag in flag_cols}
    return rows.withColumns(
        {
            flag: when(code == 0, 0).when(code.isin(1, 2), 1)
            for flag, code in codes.items()
        }
    )


def median_split(
    rows: DataFrame, score_cols: Sequence[str], keep_nulls: bool = False
) -> DataFrame:
    """Add ``<score>_binary``: 1 strictly above the median, else 0. Missing scores give 0, or null if ``keep_nulls``."""
    labels = {}
    for score, (median,) in column_quantiles(rows, score_cols, [0.5]).items():
        above_median = (finite(quoted(score)) > float(median or 0)).cast("int")
        labels[f"{score}_binary"] = (
            above_median if keep_nulls else coalesce(above_median, lit(0))
        )
    return rows.withColumns(labels)


def add_tail_labels(
    rows: DataFrame,
    label_by_score: Mapping[str, str],
    low: float = 0.2,
    high: float = 0.8,
) -> DataFrame:
    """Add a label per score: 0 at or below the ``low`` quantile, else 1 at or above the ``high`` one, else null."""
    cutoffs = column_quantiles(rows, list(label_by_score), [low, high])
    return rows.withColumns(
        {
            label_by_score[score]: when(finite(score) <= lit(low_cutoff), 0).when(
                finite(score) >= lit(high_cutoff), 1
            )
            for score, (low_cutoff, high_cutoff) in cutoffs.items()
        }
    )


def with_baseline_flags(rows: DataFrame) -> DataFrame:
    """Add the clinical targets of the baseline wave by combining each scale's two cutoff flags."""
    flags_by_label = {
        f"ysr_93_98_{scale}": [f"ysr_{cutoff}_{scale}" for cutoff in CUTOFFS]
        for scale in SCALES
    }
    return combine_flags(rows, flags_by_label)


def with_followup_flags(rows: DataFrame) -> DataFrame:
    """Convert the three-level flags of the follow-up wave into binary clinical targets."""
    return merge_borderline(rows, FOLLOWUP.clinical_targets)


def with_baseline_labels(rows: DataFrame) -> DataFrame:
    """Add all 22 targets of the baseline wave."""
    return median_split(with_baseline_flags(rows), BASELINE.scores)


def with_followup_labels(rows: DataFrame) -> DataFrame:
    """Add all 22 targets of the follow-up wave."""
    return median_split(with_followup_flags(rows), FOLLOWUP.scores)


def unpivot_labels(
    rows: DataFrame, targets: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the target columns into ``target`` and ``label`` so that a single job can process all targets."""
    return melt(rows, keep, targets, "target", "label")


def label_prevalence(rows: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return the class counts and positive rate, with one row per target even if the input is empty."""
    counts = [
        struct(
            count_if(label == 1).alias("positives"),
            count_if(label == 0).alias("negatives"),
            count_if(label.isNull()).alias("missing"),
        )
        for label in [col(quoted(target)) for target in targets]
    ]
    return (
        rows.agg(array(*counts).alias("counts"))
        .select(posexplode("counts").alias("slot", "counts"))
        .select(
            constant(list(targets), "array<string>")[col("slot")].alias("target"),
            "counts.*",
        )
        .withColumn("non_null", col("positives") + col("negatives"))
        .withColumn("share", try_divide("positives", "non_null"))
    )
