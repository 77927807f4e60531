"""Per-group descriptive statistics and outlier trimming for a ``value`` column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    flatten,
    floor,
    greatest,
    kurtosis,
    least,
    lit,
    map_from_entries,
    sequence,
    skewness,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
)

from voxcohort.functions.numeric import finite, is_finite
from voxcohort.functions.vectors import get_map_values
from voxcohort.operators.features import FeatureTable
from voxcohort.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    quantiles_from_counts,
)
from voxcohort.runtime import literal_table, materialize_lookup, use_all_cores

STATISTICS = ("mean", "std", "min", "max", "skew", "kurtosis")


def statistic_aggregates() -> dict[str, Column]:
    """Return the aggregates of ``value`` by name, using population std, biased skewness and excess kurtosis."""
    has_variance = F.min("value") < F.max("value")
    aggregates = {
        "mean": avg("value"),
        "std": when(has_variance, stddev_pop("value")).otherwise(0.0),
        "min": F.min("value"),
        "max": F.max("value"),
        "skew": when(has_variance, skewness("value")),
        "kurtosis": when(has_variance, kurtosis("value")),
    }
    return {name: aggregate.alias(name) for name, aggregate in aggregates.items()}


def functionals(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count ``n`` and the six ``STATISTICS`` of the finite values in each group."""
    return (
        rows.where(is_finite("value"))
        .groupBy(*by)
        .agg(count("*").alias("n"), *statistic_aggregates().values())
    )


def feature_names(measures: Sequence[str]) -> list[str]:
    """Return the ``<measure>_<statistic>`` feature names produced by ``pivot_statistics_to_features``."""
    return [
        f"{measure}_{statistic}" for measure in measures for statistic in STATISTICS
    ]


def pivot_statistics_to_features(
    summary: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> FeatureTable:
    """Pivot ``functionals`` output from one row per group and ``measure`` to one feature row per group.

    Statistics for a missing measure are null. ``n`` is the count of the group's most frequent measure.
    """
    stats_by_measure = map_from_entries(
        collect_list(struct("measure", array(*map(finite, STATISTICS))))
    )
    null_stats = array_repeat(lit(None).cast("double"), len(STATISTICS))
    ordered_stats = transform(
        get_map_values(stats_by_measure, measures),
        lambda stats: coalesce(stats, null_stats),
    )
    rows = summary.groupBy(*by).agg(
        F.max("n").alias("n"), flatten(ordered_stats).alias("features")
    )
    return FeatureTable(rows, feature_names(measures))


def value_counts(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value per group as ``n``, including nulls."""
    return rows.groupBy(*by, "value").agg(count("*").alias("n"))


def describe_features(table: FeatureTable, fractions: Mapping[str, float]) -> DataFrame:
    """Return one row per ``feature`` with its non-missing, missing and distinct counts and its exact quantiles."""
    n_rows = table.rows.count()
    counts = (
        table.transform(use_all_cores).long().dropna().groupBy("slot", "value").count()
    )
    slots = literal_table(
        table.rows.sparkSession,
        [(slot,) for slot in range(len(table.names))],
        "slot int",
    )
    summary = (
        slots.join(
            quantiles_from_counts(counts, ["slot"], fractions, n_rows), "slot", "left"
        )
        .fillna(0, ["n", "n_distinct"])
        .select(
            "slot",
            "n",
            (n_rows - col("n")).alias("n_missing"),
            "n_distinct",
            *fractions,
        )
    )
    return table.named(summary)


def histogram(rows: DataFrame, by: Sequence[str], bins: int = 30) -> DataFrame:
    """Count values in ``bins`` equal-width bins per group, including empty bins. The last bin is right-inclusive."""
    counts = value_counts(rows.where(is_finite("value")), by)
    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = materialize_lookup(
        counts.groupBy(*by).agg(
            (F.min("value") - margin).alias("low"),
            (F.max("value") + margin).alias("high"),
        )
    )
    low = col("low")
    width = col("high") - col("low")
    # Multiply before dividing so that a value exactly on a bin edge falls in the upper bin.
    bin_number = least(
        floor(try_divide(bins * (col("value") - low), width)) + 1, lit(bins)
    )
    binned = counts.join(ranges, list(by)).select(
        *by, "low", "high", bin_number.cast("int").alias("bin"), "n"
    )
    all_bins = ranges.select(
        "*", explode(sequence(lit(1), lit(bins))).alias("bin"), lit(0).alias("n")
    )
    return (
        binned.unionByName(all_bins)
        .groupBy(
            *by,
            "bin",
            (low + (col("bin") - 1) * width / bins).alias("bin_low"),
            (low + col("bin") * width / bins).alias("bin_high"),
        )
        .agg(F.sum("n").alias("n"))
    )


def iqr_limits(
    rows: DataFrame, by: Sequence[str], reach: float = 1.5, largest: int | None = None
) -> DataFrame:
    """Compute each group's quartiles and its ``low`` and ``high`` limits, ``reach`` IQRs below Q1 and above Q3."""
    margin = reach * (col("q3") - col("q1"))
    quartiles = exact_quantiles(rows, by, QUARTILES, largest)
    return materialize_lookup(
        quartiles.withColumns({"low": col("q1") - margin, "high": col("q3") + margin})
    )


def trim_by_iqr(
    rows: DataFrame, by: Sequence[str], reach: float = 1.5, largest: int | None = None
) -> DataFrame:
    """Return the finite values with their group's ``low`` and ``high`` IQR limits, flagging inliers as ``kept``."""
    limits = iqr_limits(rows, by, reach, largest).select(*by, "low", "high")
    return _flag_within_limits(rows, by, limits)


def trim_by_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    low: float = 0.05,
    high: float = 0.95,
    cap: float = 1e6,
    largest: int | None = None,
) -> DataFrame:
    """Flag inliers like ``trim_by_iqr``, using the ``low`` and ``high`` quantiles as limits.

    If any inlier in a group exceeds ``cap``, only that group's inliers strictly below ``cap`` are ``kept``.
    """
    limits = materialize_lookup(
        exact_quantiles(rows, by, {"low": low, "high": high}, largest).drop("n")
    )
    trimmed = _flag_within_limits(rows, by, limits)
    capped_groups = (
        trimmed.where(col("kept") & (col("value") > cap))
        .select(*by, lit(True).alias("_capped"))
        .distinct()
    )
    return (
        trimmed.join(materialize_lookup(capped_groups), list(by), "left")
        .withColumn(
            "kept", col("kept") & (col("_capped").isNull() | (col("value") < cap))
        )
        .drop("_capped")
    )


def _flag_within_limits(
    rows: DataFrame, by: Sequence[str], limits: DataFrame
) -> DataFrame:
    is_within_limits = col("value").between(col("low"), col("high"))
    return (
        rows.where(is_finite("value"))
        .join(limits, list(by))
        .withColumn("kept", is_within_limits)
    )


def build_trim_report(trimmed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Report each group's trimming limits and summary statistics of the retained values."""
    inlier_value = when(col("kept"), col("value"))
    return trimmed.groupBy(*by).agg(
        count("*").alias("n"),
        count(inlier_value).alias("n_kept"),
        first("low").alias("low"),
        first("high").alias("high"),
        F.min(inlier_value).alias("kept_min"),
        F.max(inlier_value).alias("kept_max"),
        avg(inlier_value).alias("kept_mean"),
    )


def box_stats(
    rows: DataFrame, by: Sequence[str], largest: int | None = None
) -> DataFrame:
    """Compute box plot statistics per group: quartiles, whiskers and outlier count."""
    flagged = _flag_within_limits(rows, by, iqr_limits(rows, by, largest=largest))
    inlier_value = when(col("kept"), col("value"))
    return flagged.groupBy(*by, "n", *QUARTILES).agg(
        least(F.min(inlier_value), col("q1")).alias("whisker_low"),
        greatest(F.max(inlier_value), col("q3")).alias("whisker_high"),
        count_if(~col("kept")).alias("n_outliers"),
    )


# Compute ``STATISTICS`` by merging partial central moments from each task (Pébay, 2008).

MOMENTS_TYPE = "array<struct<slot: bigint, n: bigint, mean: double, m2: double, m3: double, m4: double, min: double, max: double>>"


def partial_moments(matrix: np.ndarray) -> pa.ListArray:
    """Return one ``MOMENTS_TYPE`` value summarizing each column's finite values, skipping columns with none."""
    (slots,) = np.isfinite(matrix).any(axis=0).nonzero()
    values = matrix.take(slots, axis=1)
    finite_mask = np.isfinite(values)
    mean = values.mean(axis=0, where=finite_mask)
    deviations = np.where(finite_mask, values - mean, 0)
    squared_deviations = deviations * deviations
    fields = {
        "slot": slots,
        "n": finite_mask.sum(axis=0),
        "mean": mean,
        "m2": squared_deviations.sum(axis=0),
        "m3": (squared_deviations * deviations).sum(axis=0),
        "m4": (squared_deviations * squared_deviations).sum(axis=0),
        "min": values.min(axis=0, where=finite_mask, initial=np.inf),
        "max": values.max(axis=0, where=finite_mask, initial=-np.inf),
    }
    return pa.ListArray.from_arrays(
        [0, len(slots)], pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def merge_moments(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial moments per group into the statistics ``summaries.functionals`` computes from raw values."""
    n, shift, m2, m3, m4 = map(col, ("n", "shift", "m2", "m3", "m4"))
    window = Window.partitionBy(*by)
    total_count = F.sum(n)
    has_variance = F.min("min") < F.max("max")
    variance = F.sum(m2 + n * shift**2) / total_count
    third_moment = F.sum(m3 + 3 * shift * m2 + n * shift**3) / total_count
    fourth_moment = (
        F.sum(m4 + 4 * shift * m3 + 6 * shift**2 * m2 + n * shift**4) / total_count
    )
    return (
        partials.withColumn(
            "shift",
            col("mean")
            - F.sum(n * col("mean")).over(window) / total_count.over(window),
        )
        .groupBy(*by)
        .agg(
            total_count.alias("n"),
            (F.sum(n * col("mean")) / total_count).alias("mean"),
            when(has_variance, sqrt(variance)).otherwise(0.0).alias("std"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            when(has_variance, try_divide(third_moment, variance**1.5)).alias("skew"),
            when(has_variance, try_divide(fourth_moment, variance**2) - 3).alias(
                "kurtosis"
            ),
        )
    )
