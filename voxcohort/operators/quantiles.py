"""Exact and approximate quantiles per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    percentile,
    percentile_approx,
    when,
)

from voxcohort.functions.numeric import is_finite
from voxcohort.operators.features import melt
from voxcohort.operators.ordered import OrderedGroups, running_sum, group_aggregate
from voxcohort.runtime import ROWS_PER_TASK, max_group_size, materialize_lookup

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The quantile sketch has a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 10 / _SKETCH_ACCURACY


def exact_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    largest: int | None = None,
) -> DataFrame:
    """Compute the count ``n`` and exact, linearly interpolated quantiles of each group's finite ``value``s.

    ``probabilities`` maps output column names to quantile probabilities. Spark's ``percentile`` holds a
    group in memory, so it is used only if the ``largest`` group fits in one task. Otherwise a sketch
    brackets each quantile, and only the values inside the brackets are shuffled and ranked.
    """
    values = rows.select(*by, col("value").cast("double")).where(is_finite("value"))
    largest = max_group_size(values, by) if largest is None else largest
    if largest <= ROWS_PER_TASK.of(rows):
        return values.groupBy(*by).agg(
            F.count("*").alias("n"), *_percentiles(probabilities, lit(1))
        )
    counts = (
        _clamp_to_brackets(values, by, sorted(probabilities.values()))
        .groupBy(*by, "value")
        .count()
    )
    return quantiles_from_counts(counts, by, probabilities, largest).drop("n_distinct")


def quantiles_from_counts(
    counts: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    largest: int,
) -> DataFrame:
    """Like ``exact_quantiles``, but from distinct ``value``s and their ``count``. Also returns ``n_distinct``."""
    count_cols = F.sum("count").alias("n"), F.count("*").alias("n_distinct")
    if largest <= ROWS_PER_TASK.of(counts):
        return counts.groupBy(*by).agg(
            *count_cols, *_percentiles(probabilities, col("count"))
        )
    ranked = OrderedGroups.of(counts, by, ["value"], largest).scan(
        through=running_sum("count"), total=group_aggregate(F.sum, "count")
    )
    frequency_cols = col("count"), col("through"), col("total")
    quantile_cols = [
        interpolate_quantile(*frequency_cols, probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked.rows.groupBy(*by).agg(*count_cols, *quantile_cols)


def _percentiles(probabilities: Mapping[str, float], frequency: Column) -> list[Column]:
    percentiles = percentile("value", list(probabilities.values()), frequency)
    return [percentiles[i].alias(name) for i, name in enumerate(probabilities)]


def interpolate_quantile(
    count: Column, cumulative_count: Column, total: Column, probability: float
) -> Column:
    """Build the aggregate expression that interpolates a quantile from distinct ``value``s and cumulative counts."""
    fractional_rank = (total - 1) * probability
    low, high = (
        F.max(
            when(
                (cumulative_count - count <= rank) & (rank < cumulative_count),
                col("value"),
            )
        )
        for rank in (floor(fractional_rank), ceil(fractional_rank))
    )
    weight = F.max(fractional_rank - floor(fractional_rank))
    return when(low == high, low).otherwise((1 - weight) * low + weight * high)


def _clamp_to_brackets(
    values: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Clamp values outside every quantile bracket to a bracket boundary, preserving the sort order."""
    bound_probabilities = [
        min(1.0, max(0.0, probability + sign * _BRACKET_MARGIN))
        for probability in probabilities
        for sign in (-1, 1)
    ]
    brackets = values.groupBy(*by).agg(
        F.count("*").alias("_size"),
        percentile_approx("value", bound_probabilities, _SKETCH_ACCURACY).alias(
            "_edges"
        ),
    )
    value, bounds = col("value"), col("_edges")
    clamped = when(col("_size") <= _SKETCH_ACCURACY, value)
    for i in reversed(range(len(probabilities))):
        clamped = clamped.when(value >= bounds[2 * i], least(value, bounds[2 * i + 1]))
    return values.join(materialize_lookup(brackets), list(by)).select(
        *by, clamped.otherwise(bounds[0]).alias("value")
    )


def column_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Collect each column's exact quantiles to the driver. They are ``None`` if the column has no finite values."""
    named_probabilities = {
        f"q{i}": probability for i, probability in enumerate(probabilities)
    }
    quantiles = exact_quantiles(
        melt(rows, [], columns, "column", "value"),
        ["column"],
        named_probabilities,
        largest=rows.count(),
    )
    quantiles_by_column = {
        row["column"]: [row[name] for name in named_probabilities]
        for row in quantiles.collect()
    }
    return {
        column: quantiles_by_column.get(column, [None] * len(named_probabilities))
        for column in columns
    }


def approximate_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    percents: Sequence[int],
    accuracy: int = _SKETCH_ACCURACY,
) -> DataFrame:
    """Estimate quantiles in a single pass, one row per group and percent. Rank error is at most ``n / accuracy``."""
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    return (
        rows.where(is_finite("value"))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            map_from_arrays(lit(list(percents)), estimates).alias("found"),
        )
        .select(*by, explode("found").alias("percent", "quantile"), "n")
        .select(*by, "percent", "n", "quantile")
    )
