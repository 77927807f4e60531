"""Standalone jobs for feature scaling, PCA and feature ranking, with results keyed by feature name."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from voxcohort.functions.vectors import constant
from voxcohort.learning.preprocessing import (
    EMPTY_PROJECTION,
    Projection,
    compute_feature_statistics,
    fit_pca,
    fit_profiles,
    apply_projection,
    compute_robust_scaling,
)
from voxcohort.learning.sets import TrainingSets
from voxcohort.operators.features import FeatureTable
from voxcohort.runtime import collect_at_most, literal_table, use_all_cores
from voxcohort.sources.store import publish


def scale_features(table: FeatureTable, folder: str) -> DataFrame:
    """Fit and store a robust ``scaling`` of the non-constant features on complete rows, and return those rows scaled."""
    complete_table = table.transform(use_all_cores).complete()
    scaling_df = table.named(
        compute_robust_scaling(complete_table.long(), ["slot"], table.rows.count())
    )
    return apply_scaling(
        complete_table,
        publish(folder, scaling=scaling_df.select("feature", "center", "spread"))[
            "scaling"
        ],
    )


def apply_scaling(table: FeatureTable, scaling_df: DataFrame) -> DataFrame:
    """Apply a stored scaling and return one row per input row and scaled feature.

    ``scaling_df`` has one row per feature column, so it is small enough to broadcast.
    """
    scaled_value = (col("value") - col("center")) / col("spread")
    return (
        table.named(table.long("row_id"))
        .join(broadcast(scaling_df), "feature")
        .select("row_id", "feature", "center", "spread", scaled_value.alias("scaled"))
    )


def project_on_components(
    table: FeatureTable, folder: str, n_components: int = 50
) -> DataFrame:
    """Fit PCA on the scaled features of the complete rows and store the leading ``components``.

    Returns each complete row's ``score`` on each ``component``, with the component's ``variance``.
    """
    training_sets = TrainingSets.unlabelled(table)
    scalings = {
        set_id: profile.scaling
        for set_id, profile in fit_profiles(training_sets, [0]).items()
    }
    projection = fit_pca(training_sets, scalings, n_components).get(0, EMPTY_PROJECTION)
    feature_names = [table.names[slot] for slot in projection.slots]
    component_rows = zip(
        feature_names,
        projection.center,
        projection.spread,
        projection.axes.tolist(),
        strict=True,
    )
    schema = "feature string, mean double, spread double, loadings array<double>"
    publish(
        folder,
        components=literal_table(table.rows.sparkSession, component_rows, schema).hint(
            "rebalance"
        ),
    )
    scores_df = apply_projection(
        FeatureTable(training_sets.cases, table.names), projection
    ).long("row_id")
    return scores_df.select(
        "row_id",
        (col("slot") + 1).alias("component"),
        col("value").alias("score"),
        constant(projection.variances.tolist(), "array<double>")[col("slot")].alias(
            "variance"
        ),
    )


def apply_components(table: FeatureTable, components_df: DataFrame) -> FeatureTable:
    """Project the complete rows of any table with the same features onto stored principal components."""
    component_rows = collect_at_most(
        components_df.select("feature", "mean", "spread", "loadings"),
        len(table.names),
        "features",
    )
    feature_names, *parameters = zip(*component_rows, strict=True)
    slots = np.array([table.names.index(name) for name in feature_names])
    return apply_projection(
        table.complete(), Projection(slots, *map(np.array, parameters))
    )


def rank_features(training_sets: TrainingSets, top_k: int = 100) -> DataFrame:
    """Rank non-constant features by mutual information with each set's target, marking the ``top_k`` as ``selected``.

    Sets with fewer than two cases in a class are skipped.
    """
    set_ids = [
        set_id
        for set_id, training_set in enumerate(training_sets.sets)
        if min(training_set.trained) >= 2
    ]
    set_metadata = [
        {"target": training_set.target, "n": sum(training_set.trained)}
        for training_set in training_sets.sets
    ]
    # Each window partition has one row per feature, regardless of the number of cases.
    rank = row_number().over(
        Window.partitionBy("set_id").orderBy(desc("mi"), "feature")
    )
    return (
        compute_feature_statistics(training_sets, set_ids, with_information=True)
        .withColumn(
            "set",
            constant(set_metadata, "array<struct<target string, n bigint>>")[
                col("set_id")
            ],
        )
        .withColumn(
            "feature", constant(list(training_sets.names), "array<string>")[col("slot")]
        )
        .select("set.target", "feature", "slot", "set.n", "mi", rank.alias("position"))
        .withColumn("selected", col("position") <= top_k)
    )


def selected_features(ranking_df: DataFrame) -> DataFrame:
    """Return each target's ``selected`` feature names in their original order, for use with ``FeatureTable.select``."""
    ordered_features = sort_array(collect_list(struct("slot", "feature")))["feature"]
    return (
        ranking_df.where(col("selected"))
        .groupBy("target")
        .agg(ordered_features.alias("selected"))
    )
