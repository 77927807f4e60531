"""Model selection, leaderboards and top coefficients. Every ordering uses a name as the final tie-breaker."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    forall,
    get,
    initcap,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from voxcohort.functions.names import short_name
from voxcohort.functions.numeric import ColumnOrName, as_column, is_finite
from voxcohort.operators.ordered import OrderedGroups, row_number
from voxcohort.operators.skew import repartition_by_group, apply_with_skew_split
from voxcohort.runtime import materialize_lookup

INTERCEPT = "(intercept)"
MODEL_KEY = ["target", "model"]

# The study's model selection criteria, each with the metrics to compare in order of precedence.
SELECTION_CRITERIA = {
    "f1_mean": ("f1_mean",),
    "roc_auc": ("roc_auc",),
    "pr_auc": ("pr_auc", "f1"),
}


def top_n(
    rows: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group with their ``position``. Spark limits each group before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("position", position).where(col("position") <= n)


def collect_by_position(value: ColumnOrName) -> Column:
    """Build the aggregate expression that collects a column of ``top_n`` rows into an array ordered by ``position``."""
    return sort_array(
        collect_list(struct("position", as_column(value).alias("value")))
    )["value"]


def leaderboard(
    results: DataFrame, by: Sequence[str], metric: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Deduplicate rows and add their ``position`` within each group, by descending ``metric`` with nulls last."""
    order = [coalesce(-col(metric), lit(math.inf)), *tie_breakers]

    def rank_rows(subset: DataFrame, largest: int) -> DataFrame:
        return (
            OrderedGroups.of(
                repartition_by_group(subset, by, largest).distinct(), by, order, largest
            )
            .scan(position=row_number())
            .rows
        )

    return apply_with_skew_split(results, by, rank_rows)


def select_best_models(
    results: DataFrame,
    by: Sequence[str],
    criteria: Mapping[str, Sequence[str]] = SELECTION_CRITERIA,
) -> DataFrame:
    """Return the best ``model``'s full row per group and ``criterion``, skipping rows with null or non-finite metrics."""
    criterion_sort_keys = [
        struct(
            lit(name).alias("criterion"),
            array(*[-col(metric) for metric in metrics]).alias("_behind"),
        )
        for name, metrics in criteria.items()
    ]
    candidate = struct("_behind", "model", *results.drop(*by, "model").columns)
    return (
        results.select("*", inline(array(*criterion_sort_keys)))
        .where(forall("_behind", is_finite))
        .groupBy(*by, "criterion")
        .agg(F.min(candidate).alias("_winner"))
        .select(*by, "criterion", "_winner.*")
        .drop("_behind")
    )


def top_coefficients(terms: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` features with the largest absolute coefficients for each linear model.

    PCA models are excluded because their terms are principal components rather than features.
    """
    feature_terms = terms.where(
        (col("term") != INTERCEPT)
        & is_finite("coefficient")
        & ~col("model").contains("PCA")
    )
    return top_n(
        feature_terms, MODEL_KEY, [F.abs("coefficient").desc(), "term"], n
    ).select(*MODEL_KEY, "position", col("term").alias("feature"), "coefficient")


def top_coefficients_wide(terms: DataFrame, n: int = 3) -> DataFrame:
    """Return one row per model with ``feature_<i>`` and ``coef_<i>`` columns, plus ``short_names`` for plot labels."""
    top_by_model = (
        top_coefficients(terms, n)
        .groupBy(*MODEL_KEY)
        .agg(
            collect_by_position("feature").alias("names"),
            collect_by_position("coefficient").alias("values"),
        )
    )
    return (
        terms.select(*MODEL_KEY)
        .distinct()
        .join(top_by_model, MODEL_KEY, "left")
        .select(
            *MODEL_KEY,
            *[
                coalesce(get("names", i), lit("")).alias(f"feature_{i + 1}")
                for i in range(n)
            ],
            *[get("values", i).alias(f"coef_{i + 1}") for i in range(n)],
            concat_ws(", ", transform("names", short_name)).alias("short_names"),
        )
    )


def annotate_results(results: DataFrame, feature_significance: DataFrame) -> DataFrame:
    """Add each model's ``top_features`` and ``significant`` flags as comma-separated strings, empty if it has none."""
    significant_str = initcap(col("significant").cast("string"))
    annotations = feature_significance.groupBy(*MODEL_KEY).agg(
        array_join(collect_by_position("feature"), ", ").alias("top_features"),
        array_join(collect_by_position(significant_str), ", ").alias("significant"),
    )
    annotated = results.join(materialize_lookup(annotations), MODEL_KEY, "left")
    return annotated.select(*results.columns, "top_features", "significant").fillna(
        "", ["top_features", "significant"]
    )
