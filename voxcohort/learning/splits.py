"""Exact stratified sampling of cases, which have a ``target``, a ``row_id`` and a ``label`` of 0 or 1.

Sampling ranks the rows of each class by a seeded hash of the row key. The result is independent of row
order and partitioning, and class proportions are exact, which ``sampleBy`` and ``randomSplit`` don't guarantee.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when

from voxcohort.functions.numeric import int_div, deterministic_uniform
from voxcohort.operators.features import FeatureTable
from voxcohort.operators.labels import label_prevalence, unpivot_labels
from voxcohort.operators.ordered import (
    OrderedGroups,
    TiledWindowExpression,
    row_number,
    running_sum,
    group_aggregate,
)
from voxcohort.operators.skew import repartition_by_group
from voxcohort.runtime import max_group_size
from voxcohort.study import SEED

TEST_FRACTION = 0.2
NUM_FOLDS = 5
# Negative-to-positive ratio above which classes count as imbalanced and positives are upweighted.
IMBALANCE_THRESHOLD = 1.5


def select_labelled_cases(table: FeatureTable, targets: Sequence[str]) -> DataFrame:
    """Return each target's cases: the rows with a label for that target and no missing features."""
    return unpivot_labels(table.complete().rows, targets, keep=["row_id"]).where(
        col("label").isin(0, 1)
    )


def shuffle_within_classes(
    cases_df: DataFrame, seed: int = SEED, largest: int | None = None
) -> DataFrame:
    """Rank cases randomly within each class.

    Adds the zero-based rank ``place``, the class size ``class_rows`` and the target's class counts ``n0`` and ``n1``.
    """
    largest = max_group_size(cases_df, ["target"]) if largest is None else largest
    randomized_df = repartition_by_group(cases_df, ["target"], largest).withColumn(
        "_draw", deterministic_uniform(seed, "target", "row_id")
    )
    ordered_groups = OrderedGroups.of(
        randomized_df, ["target"], ["_draw", "row_id"], largest, col("_draw") * largest
    )
    return _rank_within_classes(ordered_groups).drop("_draw")


def order_within_classes(cases_df: DataFrame, largest: int | None = None) -> DataFrame:
    """Like ``shuffle_within_classes``, but rank by ``row_id`` and also add each target's ``first_label``."""
    largest = max_group_size(cases_df, ["target"]) if largest is None else largest
    ordered_groups = OrderedGroups.of(
        repartition_by_group(cases_df, ["target"], largest),
        ["target"],
        ["row_id"],
        largest,
    )
    ranked_df = _rank_within_classes(
        ordered_groups, first_label=group_aggregate(F.min, struct("row_id", "label"))
    )
    return ranked_df.withColumn("first_label", col("first_label.label"))


def _rank_within_classes(
    ordered_groups: OrderedGroups, **window_exprs: TiledWindowExpression
) -> DataFrame:
    windowed = ordered_groups.scan(
        _cases=row_number(),
        _positives=running_sum("label"),
        n0=group_aggregate(F.sum, 1 - col("label")),
        n1=group_aggregate(F.sum, "label"),
        **window_exprs,
    )
    class_rank = (
        _select_by_label(col("_cases") - col("_positives"), col("_positives")) - 1
    )
    ranked_df = windowed.rows.withColumns(
        {"place": class_rank, "class_rows": _select_by_label(col("n0"), col("n1"))}
    )
    return ranked_df.drop("_cases", "_positives")


def _select_by_label(negative: Column, positive: Column) -> Column:
    return when(col("label") == 1, positive).otherwise(negative)


def holdout_sizes(test_fraction: float) -> tuple[Column, Column]:
    """Return the negative and positive counts for a holdout of ``ceil(test_fraction * n)`` shuffled cases.

    Positives are allocated proportionally and rounded to the nearest integer, with halves rounded down.
    """
    fraction = Fraction(test_fraction).limit_denominator(1_000_000)
    n = col("n0") + col("n1")
    holdout_size = int_div(
        n * fraction.numerator + fraction.denominator - 1, fraction.denominator
    )
    num_positives = int_div(
        2 * holdout_size.cast("decimal(19)") * col("n1") + n - 1, 2 * n
    )
    return holdout_size - num_positives, num_positives


def stratified_split(
    shuffled_df: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``) and ``class_test_rows`` to the output of ``shuffle_within_classes``."""
    with_sizes_df = shuffled_df.withColumn(
        "class_test_rows", _select_by_label(*holdout_sizes(test_fraction))
    )
    return with_sizes_df.withColumn(
        "split", when(col("place") < col("class_test_rows"), "test").otherwise("train")
    )


def stratified_folds(shuffled_df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add ``fold`` to the output of ``shuffle_within_classes``. Within a class, fold sizes differ by at most one."""
    return shuffled_df.withColumn("fold", (col("place") % num_folds).cast("int"))


def fold_boundaries(num_folds: int = NUM_FOLDS) -> list[Column]:
    """Return the within-class rank at which each unshuffled fold starts, followed by the end of the last fold.

    The columns apply to the output of ``order_within_classes``. Fold sizes match a round-robin assignment
    that starts with the class of the first case and continues with the other class.
    """
    other_class_count = col("n0") + col("n1") - col("class_rows")
    offset = when(col("label") == col("first_label"), 0).otherwise(other_class_count)

    def count_before_fold(fold: int, count: Column) -> Column:
        return int_div(count, num_folds) * fold + least(count % num_folds, lit(fold))

    return [
        count_before_fold(fold, offset + col("class_rows"))
        - count_before_fold(fold, offset)
        for fold in range(num_folds + 1)
    ]


def undersample(shuffled_df: DataFrame) -> DataFrame:
    """Flag an equal number of rows per class as ``kept``, or all rows if there is only one class.

    Expects the output of ``shuffle_within_classes``.
    """
    minority_count = least("n0", "n1")
    with_sizes_df = shuffled_df.withColumn(
        "class_kept_rows",
        when(minority_count > 0, minority_count).otherwise(col("class_rows")),
    )
    return with_sizes_df.withColumn("kept", col("place") < col("class_kept_rows"))


def class_weights(table: FeatureTable, targets: Sequence[str]) -> DataFrame:
    """Compute the class counts and class weights for each target.

    ``balanced_0`` and ``balanced_1`` give both classes the same total weight. ``ratio`` is the positive weight
    when negatives have weight 1, and ``gated`` is that ratio if the classes are imbalanced and 1 otherwise.
    """
    n0, n1 = col("negatives"), col("positives")
    has_both_classes = least(n0, n1) > 0
    weights = {
        "balanced_0": (n0 + n1) / (2 * n0),
        "balanced_1": (n0 + n1) / (2 * n1),
        "ratio": n0 / n1,
        "gated": when(n0 / n1 > IMBALANCE_THRESHOLD, n0 / n1).otherwise(1.0),
    }
    return label_prevalence(table.complete().rows, targets).select(
        "target",
        n0.alias("n0"),
        n1.alias("n1"),
        least(n0, n1).alias("minority"),
        has_both_classes.alias("eligible"),
        *[
            when(has_both_classes, weight).alias(name)
            for name, weight in weights.items()
        ],
    )
