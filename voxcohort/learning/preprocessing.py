"""Scaling, feature selection and PCA, each fitted only on the training cases of a set."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, nullif, transform, when
from pyspark.sql.pandas.types import from_arrow_type

from voxcohort.functions.vectors import constant
from voxcohort.learning.information import (
    digamma_table,
    mutual_information,
    noise_key,
    noise_key_columns,
    break_class_ties,
)
from voxcohort.learning.sets import NOT_IN_SET, CaseBlock, TrainingSets, sum_by_key
from voxcohort.learning.tiled_statistics import statistics_by_tiles
from voxcohort.matrices import group_row_indices, to_list_array, to_matrix
from voxcohort.operators.features import (
    FeatureTable,
    columns_per_task,
    unpack_labels,
    map_columns,
    pack_labels,
)
from voxcohort.operators.quantiles import QUARTILES, exact_quantiles
from voxcohort.runtime import CELLS_PER_TASK, materialize, short_batches

# Components below this fraction of the largest variance are treated as numerical noise.
_VARIANCE_EPSILON = 1e-10
_FEATURE_STATS_SCHEMA = pa.struct(
    {
        "set_id": "int32",
        "slot": "int32",
        "center": "double",
        "spread": "double",
        "mi": "double",
    }
)


@dataclass(frozen=True)
class Projection:
    """Fitted preprocessing that selects the features at ``slots``, scales them and projects them onto ``axes``, if set."""

    slots: np.ndarray
    center: np.ndarray
    spread: np.ndarray
    axes: np.ndarray | None = None
    variances: np.ndarray | None = None

    def __call__(self, features: np.ndarray) -> np.ndarray:
        if np.array_equal(self.slots, np.arange(features.shape[1])):
            scaled = np.array(features, float, order="C")
        else:
            scaled = features.take(self.slots, axis=1).astype(float, copy=False)
        scaled -= self.center
        scaled /= self.spread
        return scaled if self.axes is None else scaled @ self.axes

    @property
    def width(self) -> int:
        """The number of output columns."""
        return len(self.slots) if self.axes is None else self.axes.shape[1]

    def terms(self, names: Sequence[str]) -> list[str]:
        """Return the output column names, given the names of all input features."""
        if self.axes is None:
            return [names[slot] for slot in self.slots]
        return [f"pc_{index + 1:02d}" for index in range(self.axes.shape[1])]


EMPTY_PROJECTION = Projection(
    np.zeros(0, int), np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0)
)


@dataclass(frozen=True)
class FeatureProfile:
    """Robust ``scaling`` of a set's non-constant features, and each one's mutual ``information`` with the label."""

    scaling: Projection
    information: np.ndarray

    def best(self, count: int, names: Sequence[str]) -> Projection:
        """Return the scaling of the top ``count`` features by mutual information.

        Ties are broken by name, and the selected features keep their original order.
        """
        selected = np.sort(
            np.lexsort((self.scaling.terms(names), -self.information))[:count]
        )
        return Projection(
            self.scaling.slots[selected],
            self.scaling.center[selected],
            self.scaling.spread[selected],
        )


def compute_robust_scaling(
    values: DataFrame, group_cols: Sequence[str], largest: int | None = None
) -> DataFrame:
    """Compute ``center`` (median) and ``spread`` (IQR, or 1 if that is 0) for each group with a non-constant ``value``.

    MLlib's scaler uses approximate quartiles without interpolation and zeroes a feature whose range is 0.
    """
    iqr = nullif(col("q3") - col("q1"), lit(0.0))
    return (
        exact_quantiles(
            values, group_cols, {"least": 0.0, **QUARTILES, "greatest": 1.0}, largest
        )
        .where(col("least") < col("greatest"))
        .select(
            *group_cols,
            col("median").alias("center"),
            coalesce(iqr, lit(1.0)).alias("spread"),
            coalesce(iqr, col("greatest") - col("least")).alias("extent"),
        )
    )


def compute_feature_statistics(
    data: TrainingSets, set_ids: Sequence[int], with_information: bool
) -> DataFrame:
    """Compute ``center``, ``spread`` and ``mi`` per ``set_id`` and ``slot``, skipping features constant in training.

    If a few full columns fit in a task, the data is partitioned by feature and each task processes
    all sets from a single copy of its columns. Longer columns are sorted by Spark, also only once.
    """
    training_labels = transform(
        constant([int(set_id) for set_id in set_ids], "array<int>"),
        lambda set_id: when(col("places")[set_id] == NOT_IN_SET, NOT_IN_SET).otherwise(
            col("labels")[set_id]
        ),
    )
    labels = training_labels.cast("array<tinyint>").alias("labels")
    cases_df = data.cases.where(lit(bool(set_ids))).select(
        "features", labels, *noise_key_columns(data.seed)
    )
    table = FeatureTable(cases_df, data.names)
    if cols_per_task := columns_per_task(table, data.n_rows, len(set_ids)):
        return _compute_columnwise_statistics(
            table, set_ids, data.n_rows, with_information, cols_per_task
        )
    return statistics_by_tiles(cases_df, set_ids, data.n_rows, with_information)


def _compute_columnwise_statistics(
    table: FeatureTable,
    set_ids: Sequence[int],
    n_rows: int,
    with_information: bool,
    cols_per_task: int,
) -> DataFrame:
    def compute_stats(
        slots: np.ndarray, columns: np.ndarray, rows: pa.Table
    ) -> pa.Table:
        digammas = digamma_table(len(rows)) if with_information else None
        stats = []
        for slot, column in zip(slots.tolist(), columns, strict=True):
            keys = noise_key(
                rows["shift"].to_numpy(), rows["stride"].to_numpy(), np.int64(slot)
            ).astype(np.int32)
            # Sort once for all sets. Ties are ordered by noise key, so tie-breaking rarely changes the order.
            order = keys.argsort() if with_information else np.arange(len(keys))
            order = order[
                column[order].argsort(kind="stable" if with_information else None)
            ]
            column[:], keys = column[order], keys[order]
            for set_id, labels in zip(
                set_ids, unpack_labels(rows, len(set_ids), order), strict=True
            ):
                minimum, q1, center, q3, maximum = _five_number_summary(
                    column.compress(labels < 2)
                )
                if minimum < maximum:
                    mi, extent = 0.0, q3 - q1 if q3 > q1 else maximum - minimum
                    if with_information:
                        by_class = (
                            (column.compress(mask), keys.compress(mask))
                            for mask in (labels == 0, labels == 1)
                        )
                        jittered = (
                            break_class_ties(*class_data, center, extent, n_rows)
                            for class_data in by_class
                        )
                        mi = mutual_information(*jittered, digammas)
                    stats.append(
                        (set_id, slot, center, q3 - q1 if q3 > q1 else 1.0, mi)
                    )
        return pa.Table.from_struct_array(pa.array(stats, _FEATURE_STATS_SCHEMA))

    downcast = table.transform(
        DataFrame.withColumns,
        {key: col(key).cast("int") for key in ("shift", "stride")},
    )
    with short_batches(table.rows.sparkSession):
        return materialize(
            map_columns(
                downcast,
                cols_per_task,
                compute_stats,
                from_arrow_type(_FEATURE_STATS_SCHEMA),
                pack_labels,
            )
        )


def _five_number_summary(sorted_values: np.ndarray) -> np.ndarray:
    """Return the minimum, interpolated quartiles and maximum of a sorted array."""
    ranks = (len(sorted_values) - 1) * np.array([0, *QUARTILES.values(), 1])
    low = sorted_values[np.floor(ranks).astype(int)]
    high = sorted_values[np.ceil(ranks).astype(int)]
    fraction = ranks % 1
    return np.where(
        fraction < 0.5,
        low + (high - low) * fraction,
        high - (high - low) * (1 - fraction),
    )


def fit_profiles(
    data: TrainingSets, set_ids: Sequence[int], with_information: bool = False
) -> dict[int, FeatureProfile]:
    """Fit a ``FeatureProfile`` for each set that has at least one non-constant feature."""
    stats = (
        compute_feature_statistics(data, set_ids, with_information)
        .toArrow()
        .sort_by("slot")
    )
    slots, center, spread, mi = (
        stats[name].to_numpy() for name in ("slot", "center", "spread", "mi")
    )
    return {
        set_id: FeatureProfile(
            Projection(slots[indices], center[indices], spread[indices]), mi[indices]
        )
        for set_id, indices in group_row_indices(stats["set_id"])
    }


def fit_pca(
    data: TrainingSets, scalings: Mapping[int, Projection], count: int
) -> dict[int, Projection]:
    """Extend each set's scaling with up to ``count`` leading principal axes, using Gram matrices summed across tasks."""

    def compute_gram_matrices(
        set_ids: Sequence[int], batch: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray]]:
        block = CaseBlock.of(batch)
        for set_id in set_ids:
            scaled = np.insert(
                scalings[set_id](block.features[block.trained(set_id)]), 0, 1, axis=1
            )
            yield set_id, scaled.T @ scaled

    def decompose(set_id: int, total: np.ndarray) -> np.ndarray:
        gram = total.reshape(len(scalings[set_id].slots) + 1, -1)
        n, mean = gram[0, 0], gram[0, 1:] / gram[0, 0]
        variances, axes = np.linalg.eigh(
            (gram[1:, 1:] - n * np.outer(mean, mean)) / (n - 1)
        )
        top_indices = np.flatnonzero(variances > _VARIANCE_EPSILON * variances[-1])[
            ::-1
        ][:count]
        signs = np.sign(
            np.take_along_axis(axes, np.abs(axes).argmax(axis=0, keepdims=True), axis=0)
        )
        return np.column_stack(
            [np.append(0, mean), np.vstack([variances, axes * signs])[:, top_indices]]
        )

    # Gram matrices are large for wide feature vectors, so limit each pass to the sets that fit in one task.
    set_ids = list(scalings)
    sets_per_pass = max(1, CELLS_PER_TASK.of(data.cases) // (len(data.names) + 1) ** 2)
    passes = [
        (data.cases, partial(compute_gram_matrices, set_ids[i : i + sets_per_pass]))
        for i in range(0, len(set_ids), sets_per_pass)
    ]
    projections = {}
    for set_id, flattened in (
        sum_by_key(*passes, keys=len(set_ids), finish=decompose) if passes else {}
    ).items():
        scaling = scalings[set_id]
        packed = flattened.reshape(len(scaling.slots) + 1, -1)
        center = scaling.center + packed[1:, 0] * scaling.spread
        projections[set_id] = replace(
            scaling, center=center, axes=packed[1:, 1:], variances=packed[0, 1:]
        )
    return projections


def apply_projection(table: FeatureTable, projection: Projection) -> FeatureTable:
    """Apply fitted preprocessing to a table of complete rows with the same features it was fitted on."""

    @arrow_udf("array<double>")
    def project(features: pa.Array) -> pa.Array:
        return to_list_array(projection(to_matrix(features)))

    return FeatureTable(
        table.rows.withColumn("features", project("features")),
        projection.terms(table.names),
    )
