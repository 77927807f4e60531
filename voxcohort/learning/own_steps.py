"""Apply user-defined feature scorers, samplers and metrics, each of which is a DataFrame transform.

A step is called once for all training sets of a grid, so it must process each ``set_id`` separately, e.g. by grouping
on it. Each ``set_id`` contains only that set's training cases. See ``models`` for each step's input and output.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from voxcohort.functions.numeric import is_finite
from voxcohort.functions.vectors import constant
from voxcohort.learning.models import FeatureScorer, Metric, Sampler
from voxcohort.learning.preprocessing import FeatureProfile, Projection
from voxcohort.learning.sets import CaseBlock, TrainingSets
from voxcohort.matrices import to_list_array, to_matrix
from voxcohort.runtime import collect_at_most, materialize


def get_training_cases(
    data: TrainingSets, projections: Mapping[int, Projection]
) -> DataFrame:
    """Return the projected training cases of the given sets, in the input schema of a ``Sampler``."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(CaseBlock.of, batches):
            for set_id, projection in projections.items():
                train_rows = block.trained(set_id)
                labels = block.labels[train_rows, set_id].astype(np.int32)
                keys = {
                    "set_id": np.full_like(labels, set_id),
                    "row_id": block.row_ids[train_rows],
                    "label": labels,
                }
                features = to_list_array(projection(block.features[train_rows]))
                yield pa.record_batch(
                    {
                        **keys,
                        "place": block.places[train_rows, set_id],
                        "features": features,
                    }
                )

    cases = data.cases.mapInArrow(
        project,
        "set_id int, row_id bigint, label int, place bigint, features array<double>",
    )
    class_counts = constant(
        [training_set.trained for training_set in data.sets], "array<array<bigint>>"
    )[col("set_id")]
    target = constant(
        [training_set.target for training_set in data.sets], "array<string>"
    )[col("set_id")]
    label = col("label")
    return cases.withColumns(
        {
            "target": target,
            "class_rows": class_counts[label],
            "other_class_rows": class_counts[1 - label],
        }
    )


def apply_feature_scorer(
    data: TrainingSets, scalings: Mapping[int, Projection], scorer: FeatureScorer
) -> dict[int, FeatureProfile]:
    """Return each set's scaling with the scorer's ratings. Features with a missing, null or NaN rating rank last."""
    names = {set_id: scaling.terms(data.names) for set_id, scaling in scalings.items()}
    names_by_set = constant(
        [names.get(set_id, []) for set_id in range(len(data.sets))],
        "array<array<string>>",
    )
    feature_values = (
        get_training_cases(data, scalings)
        .select(
            "set_id",
            "target",
            "row_id",
            "label",
            posexplode("features").alias("feature", "value"),
        )
        .withColumn("feature", names_by_set[col("set_id")][col("feature")])
    )
    ratings_df = (
        scorer(feature_values)
        .select("set_id", "feature", col("rating").cast("double"))
        .dropna()
    )
    rows = collect_at_most(
        ratings_df,
        sum(map(len, names.values())),
        "ratings, one for each set and feature",
    )
    ratings = {(set_id, feature): rating for set_id, feature, rating in rows}
    if len(ratings) < len(rows):
        raise ValueError("the scorer rated a feature of one set twice")
    return {
        set_id: FeatureProfile(
            scalings[set_id],
            np.array([ratings.get((set_id, name), -np.inf) for name in feature_names]),
        )
        for set_id, feature_names in names.items()
    }


def apply_sampler(
    data: TrainingSets, projections: Mapping[int, Projection], sampler: Sampler
) -> tuple[DataFrame, dict[int, tuple[int, int]]]:
    """Resample the given sets' training cases, and return the materialized cases and each set's new class counts.

    The ``serial`` column determines the inner fold, so duplicates of a case stay in the same fold.
    """
    sampled = sampler(get_training_cases(data, projections))
    content_hash = pmod(xxhash64("features"), lit(1 << 31))
    serial = (
        coalesce("place", content_hash) if "place" in sampled.columns else content_hash
    )
    types = {"set_id": "int", "label": "int", "features": "array<double>"}
    columns = [col(name).cast(dtype) for name, dtype in types.items()]
    cases = sampled.select(*columns, serial.cast("bigint").alias("serial"))
    schema = (
        "set_id int, label int, features array<double>, serial bigint, copies bigint"
    )
    deduplicated = materialize(
        cases.mapInArrow(lambda batches: map(_deduplicate_with_counts, batches), schema)
    )
    widths = constant(
        {set_id: projection.width for set_id, projection in projections.items()},
        "map<string,int>",
    )
    has_all_features = (
        size("features") == widths[col("set_id").cast("string")]
    ) & forall("features", is_finite)
    is_valid = (has_all_features & col("label").isin(0, 1)).eqNullSafe(True)
    label_sums = [
        F.sum(when(col("label") == label, col("copies")).otherwise(0))
        for label in (0, 1)
    ]
    counts_df = deduplicated.groupBy(when(is_valid, col("set_id"))).agg(*label_sums)
    class_counts = {
        set_id: (negatives, positives)
        for set_id, negatives, positives in counts_df.collect()
    }
    if None in class_counts:
        raise ValueError(
            "a sampler must return cases of the sets it got, with a label of 0 or 1 and all features"
        )
    expanded = deduplicated.withColumn(
        "copies", explode(sequence(lit(1), "copies"))
    ).drop("copies")
    return expanded, {
        set_id: class_counts.get(set_id, (0, 0)) for set_id in projections
    }


def _deduplicate_with_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Collapse consecutive duplicate rows into one, recording the run length in ``copies``."""
    keys = np.column_stack(
        [batch[name].to_numpy(False) for name in ("set_id", "label", "serial")]
    )
    is_duplicate = np.zeros(len(batch), bool)
    widths = batch["features"].value_lengths().fill_null(0).to_numpy()
    candidates = 1 + np.flatnonzero(
        (keys[1:] == keys[:-1]).all(axis=1)
        & (widths[1:] == widths[:-1])
        & (widths[1:] > 0)
    )
    for rows in (
        candidates[widths[candidates] == width]
        for width in np.unique(widths[candidates])
    ):
        current, previous = (
            to_matrix(batch["features"].take(indices)) for indices in (rows, rows - 1)
        )
        is_duplicate[rows] = (current == previous).all(axis=1)
    run_starts = np.flatnonzero(~is_duplicate)
    return batch.take(run_starts).append_column(
        "copies", pa.array(np.diff(run_starts, append=len(batch)))
    )


def with_metrics(
    report: DataFrame,
    scores: DataFrame,
    group_cols: Sequence[str],
    metrics: Mapping[str, Metric],
) -> DataFrame:
    """Add a column for each named metric to ``report``, which has one row per group of ``scores``."""
    if collisions := {name.lower() for name in metrics} & {
        name.lower() for name in report.columns
    }:
        raise ValueError(
            f"the report already has columns named {', '.join(sorted(collisions))}"
        )
    aggregates = [
        metric.cast("double").alias(name)
        for name, metric in metrics.items()
        if isinstance(metric, Column)
    ]
    metric_dfs = [scores.groupBy(*group_cols).agg(*aggregates)] if aggregates else []
    for name, metric in metrics.items():
        if not isinstance(metric, Column):
            metric_dfs.append(
                metric(scores, group_cols).select(
                    *group_cols, col("value").cast("double").alias(name)
                )
            )
    for metric_df in metric_dfs:
        report = report.join(metric_df, list(group_cols), "left")
    return report
