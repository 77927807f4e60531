"""Batch scoring of a cohort with stored logistic regression models.

Models are stored in a terms table, keyed by ``target`` and ``model``. Each row holds a ``term``, its
``coefficient`` and the ``center`` and ``spread`` used to scale it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sort_array,
    when,
)

from voxcohort.functions.numeric import is_finite, sigmoid
from voxcohort.functions.vectors import constant
from voxcohort.learning.preprocessing import Projection
from voxcohort.matrices import to_matrix
from voxcohort.operators.features import FeatureTable
from voxcohort.operators.ranking import INTERCEPT, MODEL_KEY
from voxcohort.runtime import CELLS_PER_TASK, compute_partition_count

# Each term is encoded as [slot, center, spread, coefficient].
_VALUES_PER_TERM = 4


def _assemble_models(terms_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Return one row per model with its intercept, its features sorted by slot and any validation error as ``problem``."""
    is_intercept = col("term") == INTERCEPT
    slot = (
        array_position(constant(list(feature_names), "array<string>"), col("term")) - 1
    )
    validation_error = (
        when(~is_finite("coefficient"), "has no finite coefficient")
        .when(~is_intercept & (slot < 0), "is not a feature of the cohort")
        .when(
            ~is_intercept & ~(is_finite("center") & is_finite("spread")),
            "has no finite scaling",
        )
    )
    spread = when(col("spread") == 0, 1.0).otherwise(col("spread"))
    feature = when(slot >= 0, array(slot, "center", spread, "coefficient"))
    return terms_df.groupBy(*MODEL_KEY).agg(
        F.min(concat("term", lit(" "), validation_error)).alias("problem"),
        coalesce(F.max(when(is_intercept, col("coefficient"))), lit(0.0)).alias(
            "intercept"
        ),
        sort_array(collect_set(feature)).alias("features"),
    )


def inapplicable_models(terms_df: DataFrame, table: FeatureTable) -> DataFrame:
    """Return the models that ``score_cohort`` skips, each with one validation error as ``problem``."""
    return (
        _assemble_models(terms_df, table.names)
        .where(col("problem").isNotNull())
        .select(*MODEL_KEY, "problem")
    )


def score_cohort(terms_df: DataFrame, table: FeatureTable) -> DataFrame:
    """Compute each valid model's ``score`` and ``predicted`` class for every row that has all of its features.

    If the models fit in a task they are broadcast, so the cohort is read once and never shuffled.
    Otherwise, the model terms are joined to the exploded feature values.
    """
    valid_df = _assemble_models(terms_df, table.names).where(col("problem").isNull())
    broadcast_limit = CELLS_PER_TASK.of(terms_df) // (
        _VALUES_PER_TERM * (len(table.names) + 1)
    )
    models = valid_df.take(broadcast_limit + 1)
    margins_df = (
        _compute_margins_by_broadcast(models, table)
        if len(models) <= broadcast_limit
        else _compute_margins_by_join(valid_df, table)
    )
    margin = col("margin")
    return margins_df.select(
        *MODEL_KEY,
        "row_id",
        sigmoid(margin).alias("score"),
        (margin > 0).cast("int").alias("predicted"),
    )


def _compute_margins_by_broadcast(
    models: Sequence[Row], table: FeatureTable
) -> DataFrame:
    parameters = []
    for model in models:
        slots, center, spread, coefficients = np.reshape(
            model.features, (-1, _VALUES_PER_TERM)
        ).T
        parameters.append(
            (
                Projection(slots.astype(int), center, spread),
                coefficients,
                model.intercept,
            )
        )

    def compute_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_matrix(batch["features"])
            for model_index, (scaling, coefficients, intercept) in enumerate(
                parameters
            ):
                margin = (scaling(features) * coefficients).sum(axis=1) + intercept
                columns = {
                    "number": np.full(len(margin), model_index, np.int32),
                    "row_id": batch["row_id"],
                    "margin": margin,
                }
                yield pa.record_batch(columns).filter(~np.isnan(margin))

    key_cols = {
        key: constant([model[key] for model in models], "array<string>")[col("number")]
        for key in MODEL_KEY
    }
    cohort_df = table.rows.select("row_id", "features")
    return cohort_df.mapInArrow(
        compute_margins, "number int, row_id bigint, margin double"
    ).withColumns(key_cols)


def _compute_margins_by_join(models_df: DataFrame, table: FeatureTable) -> DataFrame:
    # Treat the intercept as the coefficient of an extra feature that is always 1.
    intercept = array(lit(len(table.names)), lit(0.0), lit(1.0), "intercept")
    terms_df = models_df.select(
        *MODEL_KEY, explode(array_append("features", intercept)).alias("term")
    )
    values_df = table.rows.select(
        "row_id", posexplode(array_append("features", 1.0)).alias("slot", "value")
    )
    slot, center, spread, coefficient = (
        col("term")[i] for i in range(_VALUES_PER_TERM)
    )
    contribution = coefficient * (col("value") - center) / spread
    # The slot join key has low cardinality, so salt it to spread the work across all tasks.
    num_salts = -(
        -compute_partition_count(terms_df.sparkSession) // (len(table.names) + 1)
    )
    salted_terms_df = terms_df.withColumn("slot", slot.cast("int")).withColumn(
        "salt", explode(lit(list(range(num_salts))))
    )
    return (
        values_df.withColumn("salt", pmod(F.hash("row_id"), lit(num_salts)))
        .join(salted_terms_df, ["slot", "salt"])
        .groupBy(*MODEL_KEY, "row_id")
        .agg(when(count("value") == count("*"), F.sum(contribution)).alias("margin"))
        .dropna()
    )
