"""Overlapping training sets stored in a single table.

A study fits models for every target and fold, on nearly the same rows each time. Copying the
features for each set would grow the data a hundredfold. Instead, every case is stored once, with two
short arrays that encode its membership in each set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode,
    struct,
    transform,
    when,
)

from voxcohort.functions.numeric import int_div
from voxcohort.functions.vectors import constant, get_map_values
from voxcohort.learning.splits import (
    NUM_FOLDS,
    TEST_FRACTION,
    fold_boundaries,
    holdout_sizes,
    select_labelled_cases,
    order_within_classes,
    shuffle_within_classes,
    stratified_split,
)
from voxcohort.matrices import to_list_array, to_matrix
from voxcohort.operators.features import FeatureTable
from voxcohort.runtime import materialize, compute_partition_count
from voxcohort.study import SEED

# Sentinel fold numbers: HOLDOUT trains on the training split and scores the holdout; ALL_CASES trains on all cases.
HOLDOUT, ALL_CASES = -1, -2
# In ``labels``, marks a case that is not in the set. In ``places``, marks a case that is not used for training.
NOT_IN_SET = -1
# Bounds the number of partial sums merged in one task by the cluster size rather than the data size.
_PARTIAL_SUMS_PER_CORE = 4


@dataclass(frozen=True)
class TrainingDesign:
    """Configuration of the training sets to build for each target."""

    test_share: float = TEST_FRACTION
    folds: int = NUM_FOLDS
    """Number of cross-validation folds over the training cases; 0 disables cross-validation."""
    refits: tuple[int, ...] = (HOLDOUT,)
    undersample: bool = False
    neighbour_slack: float = 0.0
    """If positive, oversampling may use approximate neighbours; see ``neighbours.nearest_neighbours``."""
    seed: int = SEED
    shuffle: bool = True
    """If False, each fold is a contiguous block of rows from each class, and a holdout is not allowed."""

    def __post_init__(self) -> None:
        if self.test_share and not self.shuffle:
            raise ValueError("a holdout needs shuffled cases")

    @property
    def parts(self) -> tuple[int, ...]:
        """The fold numbers of one target, followed by its refits."""
        return (*range(self.folds), *self.refits)


@dataclass(frozen=True)
class TrainingSet:
    """A set's target and fold, with the (negative, positive) counts of its training and evaluation cases."""

    target: str
    fold: int
    trained: tuple[int, int]
    scored: tuple[int, int]

    @property
    def minority_label(self) -> int:
        """The label of the minority training class; 1 on a tie."""
        return int(self.trained[1] <= self.trained[0])


@dataclass(frozen=True)
class TrainingSets:
    """Materialized cases with ``row_id``, ``features``, and one entry per set in ``labels`` and ``places``.

    ``places`` holds a training case's random rank within its class, zero-based and without gaps.
    """

    cases: DataFrame
    names: Sequence[str]
    sets: Sequence[TrainingSet]
    n_rows: int
    """Upper bound on the number of stored cases."""
    seed: int = SEED

    @classmethod
    def draw(
        cls,
        table: FeatureTable,
        targets: Sequence[str],
        design: TrainingDesign = TrainingDesign(),
    ) -> TrainingSets:
        """Assign every target's cases to splits and folds.

        Only the narrow label rows are ranked, so the features go through a single shuffle.
        """
        n_rows = table.rows.count()
        labelled_df = select_labelled_cases(table, targets)
        ranked_df = (
            shuffle_within_classes(labelled_df, design.seed, n_rows)
            if design.shuffle
            else order_within_classes(labelled_df, n_rows)
        )
        split_df = stratified_split(ranked_df, design.test_share)
        by_target = map_from_entries(collect_list(struct("target", "roles")))
        not_in_sets = array_repeat(
            _membership_struct(lit(False), lit(NOT_IN_SET), lit(NOT_IN_SET)),
            len(design.parts),
        )
        memberships = flatten(
            transform(
                get_map_values(by_target, targets), lambda x: coalesce(x, not_in_sets)
            )
        )
        num_partitions = compute_partition_count(table.rows.sparkSession)
        memberships_df = (
            _with_set_membership(split_df, design)
            .repartition(num_partitions, "row_id")
            .groupBy("row_id")
            .agg(memberships.alias("roles"))
            .select(
                "row_id",
                col("roles.label").alias("labels"),
                col("roles.place").alias("places"),
            )
        )
        cases_df = materialize(
            table.rows.select("row_id", "features").join(
                memberships_df.hint("merge"), "row_id"
            )
        )
        class_counts = _count_classes_by_set(cases_df)
        sets = [
            TrainingSet(
                target,
                fold,
                *class_counts.get(t * len(design.parts) + p, ((0, 0), (0, 0))),
            )
            for t, target in enumerate(targets)
            for p, fold in enumerate(design.parts)
        ]
        return cls(cases_df, table.names, sets, n_rows, design.seed)

    @classmethod
    def per_target(
        cls, table: FeatureTable, targets: Sequence[str], seed: int = SEED
    ) -> TrainingSets:
        """Build one set per target that trains on all of the target's cases."""
        return cls.draw(
            table,
            targets,
            TrainingDesign(test_share=0, folds=0, refits=(ALL_CASES,), seed=seed),
        )

    @classmethod
    def unlabelled(cls, table: FeatureTable) -> TrainingSets:
        """Build a single set of all complete rows, for unsupervised steps."""
        labels = array(lit(0).cast("tinyint"))
        ranks = array(lit(0).cast("bigint"))
        cases_df = table.complete().rows.select(
            "row_id", "features", labels.alias("labels"), ranks.alias("places")
        )
        materialized_df = materialize(cases_df)
        n_rows = materialized_df.count()
        return cls(
            materialized_df,
            table.names,
            [TrainingSet("", ALL_CASES, (n_rows, 0), (0, 0))],
            n_rows,
        )

    def members(self, set_ids: Iterable[int]) -> DataFrame:
        """Return one row per set and case, with ``set_id``, ``row_id``, ``label``, ``trained`` and ``features``."""
        set_id = col("set_id")
        return (
            self.cases.withColumn(
                "set_id", explode(constant(list(set_ids), "array<int>"))
            )
            .withColumns(
                {
                    "label": col("labels")[set_id].cast("int"),
                    "trained": col("places")[set_id] != NOT_IN_SET,
                }
            )
            .where(col("label") != NOT_IN_SET)
            .select("set_id", "row_id", "label", "trained", "features")
        )


def _membership_struct(is_member: Column, label: Column, rank: Column) -> Column:
    return struct(
        when(is_member, label).otherwise(NOT_IN_SET).cast("tinyint").alias("label"),
        when(is_member, rank).otherwise(NOT_IN_SET).cast("bigint").alias("place"),
    )


def _with_set_membership(split_df: DataFrame, design: TrainingDesign) -> DataFrame:
    """Compute each case's ``label`` and ``place`` in every set of its target. Holdout cases have a negative ``rank``."""
    rank = col("rank")
    is_sampled = col("kept")
    label = col("label")
    holdout_counts = holdout_sizes(design.test_share)
    minority_count = least(col("n0") - holdout_counts[0], col("n1") - holdout_counts[1])
    ranked_df = split_df.withColumn(
        "rank", col("place") - col("class_test_rows")
    ).withColumn(
        "kept",
        (
            (rank < minority_count) | (minority_count == 0)
            if design.undersample
            else lit(True)
        ),
    )
    memberships = {
        HOLDOUT: _membership_struct(is_sampled, label, greatest(rank, lit(NOT_IN_SET))),
        ALL_CASES: _membership_struct(is_sampled, label, col("place")),
    }
    boundaries = [] if design.shuffle else fold_boundaries(design.folds)
    for fold in range(design.folds):
        if design.shuffle:
            in_fold = rank % design.folds == fold
            num_skipped = int_div(rank + design.folds - 1 - fold, design.folds)
        else:
            start, stop = boundaries[fold : fold + 2]
            in_fold = (rank >= start) & (rank < stop)
            num_skipped = when(rank >= stop, stop - start).otherwise(0)
        memberships[fold] = _membership_struct(
            is_sampled & (rank >= 0),
            label,
            when(in_fold, NOT_IN_SET).otherwise(rank - num_skipped),
        )
    return ranked_df.select(
        "row_id",
        "target",
        array(*[memberships[part] for part in design.parts]).alias("roles"),
    )


def _count_classes_by_set(
    cases_df: DataFrame,
) -> dict[int, tuple[tuple[int, int], tuple[int, int]]]:
    memberships_df = cases_df.select(
        "places", posexplode("labels").alias("set_id", "label")
    )
    is_train = col("places")[col("set_id")] != NOT_IN_SET
    counts = [
        count_if((col("label") == label) & in_split)
        for in_split in (is_train, ~is_train)
        for label in (0, 1)
    ]
    return {
        row[0]: (row[1:3], row[3:5])
        for row in memberships_df.groupBy("set_id").agg(*counts).collect()
    }


@dataclass(frozen=True)
class CaseBlock:
    """A batch of cases within a task, as NumPy arrays with one row per case."""

    row_ids: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> CaseBlock:
        """Build a block from a non-empty Arrow batch of cases."""
        return cls(
            batch["row_id"].to_numpy(),
            *[to_matrix(batch[name]) for name in ("features", "labels", "places")],
        )

    def trained(self, set_id: int) -> np.ndarray:
        """Return a boolean mask of the set's training cases."""
        return self.places[:, set_id] != NOT_IN_SET

    def members(self, set_id: int) -> np.ndarray:
        """Return a boolean mask of the set's training and evaluation cases."""
        return self.labels[:, set_id] != NOT_IN_SET


PartialSumFn = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]


def sum_by_key(
    *passes: tuple[DataFrame, PartialSumFn],
    keys: int,
    finish: Callable[[int, np.ndarray], np.ndarray] | None = None,
) -> Mapping[int, np.ndarray]:
    """Sum by key the arrays that each pass computes from the batches of its DataFrame, and collect the flattened totals.

    Each task pre-aggregates its own batches. The ``keys`` totals are model parameters, whose size is independent
    of the row count; ``finish`` can reduce each one further on the executor before it is collected.
    """
    schema = "key int, total array<double>"

    def make_aggregator(
        partial_sum_fn: PartialSumFn, finish_fn: Callable | None
    ) -> Callable:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals: dict[int, np.ndarray] = {}
            for key, values in (
                entry for batch in batches for entry in partial_sum_fn(batch)
            ):
                totals[key] = totals.get(key, 0.0) + values.ravel().astype(float)
            for key, total in totals.items():
                result = finish_fn(key, total) if finish_fn else total
                yield pa.record_batch(
                    {
                        "key": pa.array([key], pa.int32()),
                        "total": to_list_array(result.reshape(1, -1)),
                    }
                )

        return aggregate_partition

    def read_sums(batch: pa.RecordBatch) -> Iterable[tuple[int, np.ndarray]]:
        return zip(
            batch["key"].to_pylist(),
            (total.values.to_numpy(False) for total in batch["total"]),
            strict=True,
        )

    spark = passes[0][0].sparkSession
    max_tasks = _PARTIAL_SUMS_PER_CORE * spark.sparkContext.defaultParallelism
    partial_dfs = [
        df.coalesce(max_tasks).mapInArrow(make_aggregator(fn, None), schema)
        for df, fn in passes
    ]
    num_reducers = max(1, min(keys, spark.sparkContext.defaultParallelism))
    partitioned_df = reduce(DataFrame.union, partial_dfs).repartitionById(
        num_reducers, "key"
    )
    return dict(
        read_sums(
            partitioned_df.mapInArrow(
                make_aggregator(read_sums, finish), schema
            ).toArrow()
        )
    )
