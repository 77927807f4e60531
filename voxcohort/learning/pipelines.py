"""Serialize fitted pipelines as table rows, and use them to score any cohort.

Each row holds everything needed for scoring, in plain columns that any Parquet reader supports:

- ``features``, ``center`` and ``spread``: the input feature names and their scaling parameters.
- ``axes``: each feature's loading on each principal component, or null without PCA.
- ``intercept``, and either the ``coefficients`` of a logistic model or boosted ``trees``. Both produce log odds.

Any other columns, such as ``target``, ``model`` and ``run_id``, are metadata and are passed through to the scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    size,
)
from pyspark.sql.types import StructType

from voxcohort.functions.numeric import sigmoid
from voxcohort.functions.vectors import constant
from voxcohort.learning.fits import FitSpec, FitResult
from voxcohort.learning.preprocessing import Projection
from voxcohort.learning.trees import TREES_TYPE
from voxcohort.matrices import to_matrix
from voxcohort.operators.features import FeatureTable
from voxcohort.operators.metrics import ARGMAX_POLICY
from voxcohort.operators.ordered import OrderedGroups, running_sum
from voxcohort.runtime import CELLS_PER_TASK, materialize

PIPELINE_SCHEMA = (
    "features array<string>, center array<double>, spread array<double>, axes array<array<double>>, "
    f"intercept double, coefficients array<double>, trees {TREES_TYPE}"
)
_PARAMETER_COLUMNS = (
    "features",
    "center",
    "spread",
    "axes",
    "intercept",
    "coefficients",
    "trees",
)


def to_pipeline_row(
    spec: FitSpec, result: FitResult, feature_names: Sequence[str]
) -> tuple:
    """Convert a successful fit on ``feature_names`` to a row matching ``PIPELINE_SCHEMA``."""
    projection = spec.projection
    forest = result.forest
    classifier = (None, forest.records()) if forest else (result.weights, None)
    axes = None if projection.axes is None else projection.axes.tolist()
    return (
        [feature_names[slot] for slot in projection.slots],
        projection.center,
        projection.spread,
        axes,
        result.intercept,
        *classifier,
    )


def find_inapplicable_pipelines(pipelines: DataFrame, table: FeatureTable) -> DataFrame:
    """Return the pipelines that ``apply_pipelines`` skips, listing the features the table lacks in ``absent``."""
    return (
        pipelines.withColumn("absent", _missing_features(table))
        .where(size("absent") > 0)
        .drop(*_PARAMETER_COLUMNS)
    )


def apply_pipelines(
    pipelines: DataFrame, table: FeatureTable, keep: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the pipeline metadata, ``keep`` columns, ``score`` and ``predicted`` for each pipeline and row.

    Features are matched by name, and each row is scored independently. If a row lacks a value that the pipeline needs,
    ``score`` and ``predicted`` are null and ``problem`` gives the reason. Pipelines are sent to the executors in blocks
    that fit in a task, so the cohort is never shuffled.
    """
    applicable = pipelines.where(size(_missing_features(table)) == 0)
    rows = table.rows.select(*keep, "features")
    result_fields = StructType.fromDDL("margin double, problem string")
    schema = StructType(
        [
            *applicable.drop(*_PARAMETER_COLUMNS).schema,
            *rows.drop("features").schema,
            *result_fields,
        ]
    ).toNullable()
    limit = CELLS_PER_TASK.of(pipelines)
    if (applicable.agg(F.sum(_estimate_parameter_count())).first()[0] or 0) <= limit:
        margins = _margins(applicable.toArrow(), rows, table.names, schema)
    else:
        block_margins = (
            materialize(_margins(block, rows, table.names, schema))
            for block in _blocks(applicable, limit)
        )
        margins = reduce(DataFrame.unionByName, block_margins)
    scored = margins.withColumn("score", sigmoid(col("margin"))).drop("margin")
    return scored.withColumn("predicted", ARGMAX_POLICY.passes_default().cast("int"))


def _missing_features(table: FeatureTable) -> Column:
    return array_except("features", constant(list(table.names), "array<string>"))


def _estimate_parameter_count() -> Column:
    """Estimate the number of parameters stored in a pipeline."""
    n_components = coalesce(array_size(get("axes", 0)), lit(0))
    n_leaves = coalesce(array_size("trees") * array_size(get("trees", 0).leaf), lit(0))
    return (1 + size("features") * (3 + n_components) + 3 * n_leaves).cast("bigint")


def _blocks(pipelines: DataFrame, limit: int) -> Iterator[pa.Table]:
    """Collect the pipelines one block at a time. A block exceeds ``limit`` parameters by less than one pipeline."""
    indexed = materialize(pipelines.withColumn("_place", monotonically_increasing_id()))
    with_offsets = (
        OrderedGroups.of(indexed, [], ["_place"])
        .scan(_end=running_sum(_estimate_parameter_count()))
        .rows
    )
    bucketed = materialize(
        with_offsets.withColumn("_block", floor(col("_end") / limit))
    )
    for (block_id,) in bucketed.select("_block").distinct().collect():
        yield bucketed.where(col("_block") == block_id).select(
            pipelines.columns
        ).toArrow()


@dataclass(frozen=True)
class _LoadedPipeline:
    """A deserialized pipeline, with its feature names resolved to indices in one table."""

    features: list[str]
    projection: Projection
    classifier: FitResult

    @classmethod
    def of(cls, row: dict, slot_by_name: dict[str, int]) -> _LoadedPipeline:
        slots = np.array([slot_by_name[name] for name in row["features"]], int)
        axes = np.array(row["axes"]) if row["axes"] else None
        classifier = FitResult.from_record(
            weights=row["coefficients"], intercept=row["intercept"], trees=row["trees"]
        )
        projection = Projection(
            slots, np.array(row["center"]), np.array(row["spread"]), axes
        )
        return cls(row["features"], projection, classifier)

    def judge(self, features: np.ndarray) -> list[pa.Array]:
        """Return each row's log odds, or an error message if it cannot be scored."""
        with np.errstate(over="ignore", invalid="ignore"):
            margins = self.classifier.margins(self.projection(features))
        nan_mask = np.isnan(
            np.column_stack([features.take(self.projection.slots, axis=1), margins])
        )
        error_messages = pa.array(
            [
                *[f"{name} is missing" for name in self.features],
                "its values are too large",
            ]
        )
        has_error = nan_mask.any(axis=1)
        return [
            pa.array(margins, mask=has_error),
            error_messages.take(pa.array(nan_mask.argmax(axis=1), mask=~has_error)),
        ]


def _margins(
    block: pa.Table, rows: DataFrame, feature_names: Sequence[str], schema: StructType
) -> DataFrame:
    slot_by_name = {name: slot for slot, name in enumerate(feature_names)}
    pipelines = [
        _LoadedPipeline.of(block.slice(i, 1).to_pylist()[0], slot_by_name)
        for i in range(len(block))
    ]
    metadata_columns = block.drop_columns(list(_PARAMETER_COLUMNS)).columns

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_matrix(batch["features"])
            passthrough_columns = batch.drop_columns("features").columns
            for i, pipeline in enumerate(pipelines):
                metadata = [
                    pa.repeat(column[i], len(batch)) for column in metadata_columns
                ]
                yield pa.record_batch(
                    [*metadata, *passthrough_columns, *pipeline.judge(features)],
                    schema.names,
                )

    return rows.mapInArrow(score_batches, schema)
