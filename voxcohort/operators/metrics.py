"""Classification metrics computed from ``label`` and ``score`` columns, for any number of models at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    get,
    inline,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from voxcohort.functions.numeric import is_finite, ratio_or_zero
from voxcohort.functions.vectors import with_count_below
from voxcohort.operators.ordered import (
    OrderedGroups,
    row_number,
    running_sum,
    group_aggregate,
)
from voxcohort.operators.skew import repartition_by_group, apply_with_skew_split
from voxcohort.runtime import materialize_lookup

CONFUSION_COUNTS = ("tp", "tn", "fp", "fn")
POINT_METRICS = ("accuracy", "precision", "recall", "f1", "balanced_accuracy")

# The recall at which a screening instrument's precision is reported.
RECALL_TARGET = 0.7


@dataclass(frozen=True)
class ThresholdPolicy:
    """Policy for choosing the decision threshold that converts scores to predictions.

    ``floors`` sets the minimum precision and recall. The threshold is the score with the best F1
    that meets both, or ``default`` if none does. Without floors it is always ``default``. A score
    equal to the default counts as positive unless ``strict`` is set.
    """

    floors: tuple[float, float] | None = None
    default: float | Column = 0.5
    strict: bool = False

    def passes_default(self) -> Column:
        """Return whether a row is predicted positive at the default threshold."""
        return (
            col("score") > self.default if self.strict else col("score") >= self.default
        )


PRECISION_RECALL_FLOOR_POLICY = ThresholdPolicy(floors=(0.3, 0.3))
RECALL_FLOOR_POLICY = ThresholdPolicy(floors=(0.0, 0.3))
ARGMAX_POLICY = ThresholdPolicy(strict=True)


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a finite score."""
    return scores.where(col("label").isin(0, 1) & is_finite("score"))


def compute_confusion_counts(
    scores: DataFrame, by: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Compute ``CONFUSION_COUNTS`` per group, predicting positive at or above ``threshold``. Supports streaming."""
    is_positive = col("label") == 1
    predicted_positive = col("score") >= threshold
    return (
        filter_valid_scores(scores)
        .groupBy(*by)
        .agg(
            count_if(is_positive & predicted_positive).alias("tp"),
            count_if(~is_positive & ~predicted_positive).alias("tn"),
            count_if(~is_positive & predicted_positive).alias("fp"),
            count_if(is_positive & ~predicted_positive).alias("fn"),
        )
    )


def with_point_metrics(counts: DataFrame) -> DataFrame:
    """Add the ``POINT_METRICS``. Division by zero gives 0, and balanced accuracy ignores an absent class."""
    tp, tn, fp, fn = map(col, CONFUSION_COUNTS)
    sensitivity = try_divide(tp, tp + fn)
    specificity = try_divide(tn, tn + fp)
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + tn + fp + fn),
            **_class_metrics(tp, fp, fn),
            "balanced_accuracy": coalesce(
                (sensitivity + specificity) / 2, sensitivity, specificity
            ),
        }
    )


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def build_classification_report(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build four report rows per group from confusion counts: each class, the macro average and the weighted average."""
    tp, tn, fp, fn = map(col, CONFUSION_COUNTS)
    neg_metrics = _class_metrics(tn, fn, fp)
    pos_metrics = _class_metrics(tp, fp, fn)
    n_neg, n_pos = tn + fp, tp + fn
    report_lines = {
        "0": (neg_metrics, n_neg),
        "1": (pos_metrics, n_pos),
        "macro": (
            {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics},
            n_neg + n_pos,
        ),
        "weighted": (
            {
                name: (neg_metrics[name] * n_neg + pos_metrics[name] * n_pos)
                / (n_neg + n_pos)
                for name in pos_metrics
            },
            n_neg + n_pos,
        ),
    }
    line_structs = [
        struct(
            lit(line).alias("line"),
            *[value.alias(name) for name, value in metrics.items()],
            support.alias("support"),
        )
        for line, (metrics, support) in report_lines.items()
    ]
    return counts.select(*by, inline(array(*line_structs)))


def cumulative_counts_by_score(
    scores: DataFrame, by: Sequence[str], largest: int | None = None
) -> DataFrame:
    """Return one row per group and distinct score, numbered as ``point`` in descending score order.

    ``positives`` and ``negatives`` count the rows at that score, ``tp`` and ``fp`` those at or above
    it, and ``n_positives`` and ``n_negatives`` those of the whole group.
    """
    if largest is None:
        return apply_with_skew_split(
            scores,
            by,
            lambda subset, max_size: cumulative_counts_by_score(subset, by, max_size),
        )
    counts = (
        repartition_by_group(filter_valid_scores(scores), by, largest)
        .groupBy(*by, "score")
        .agg(
            count_if(col("label") == 1).alias("positives"),
            count_if(col("label") == 0).alias("negatives"),
        )
    )
    cumulative = OrderedGroups.of(counts, by, [-col("score")], largest).scan(
        point=row_number(),
        tp=running_sum("positives"),
        fp=running_sum("negatives"),
        n_positives=group_aggregate(F.sum, "positives"),
        n_negatives=group_aggregate(F.sum, "negatives"),
    )
    return cumulative.rows.withColumns(
        {
            "precision": col("tp") / (col("tp") + col("fp")),
            "recall": try_divide("tp", "n_positives"),
        }
    )


def compute_roc_pr_curves(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return every point of the ROC and precision-recall curves. Point 0 has no positive predictions."""
    curve_point = struct(
        "point", col("score").alias("threshold"), "tp", "fp", "precision"
    )
    origin = struct(
        lit(0).cast("bigint").alias("point"),
        lit(None).cast("double").alias("threshold"),
        lit(0).cast("bigint").alias("tp"),
        lit(0).cast("bigint").alias("fp"),
        lit(1.0).alias("precision"),
    )
    points = when(col("point") == 1, array(origin, curve_point)).otherwise(
        array(curve_point)
    )
    return (
        cumulative_counts_by_score(scores, by)
        .select(*by, inline(points), "n_positives", "n_negatives")
        .withColumns(
            {
                "recall": try_divide("tp", "n_positives"),
                "fpr": try_divide("fp", "n_negatives"),
            }
        )
        .drop("n_positives", "n_negatives")
    )


def evaluate(
    scores: DataFrame,
    by: Sequence[str],
    threshold: ThresholdPolicy = PRECISION_RECALL_FLOOR_POLICY,
    largest: int | None = None,
) -> DataFrame:
    """Compute all metrics per group from a single ranking of its scores. Catalyst prunes unselected metrics.

    The AUC metrics are ``roc_auc``, ``pr_auc`` (average precision) and ``pr_trapezoid``. ``CONFUSION_COUNTS``
    and ``POINT_METRICS`` are computed at the threshold chosen by the ``threshold`` policy. Precision at the
    recall target has three variants: ``best`` (maximum over thresholds), ``at_threshold`` (at the chosen
    threshold) and ``at_lowest`` (at the lowest score).
    """
    tp, fp, positives, negatives, precision = map(
        col, ("tp", "fp", "positives", "negatives", "precision")
    )
    n_pos, n_neg = F.sum(positives), F.sum(negatives)
    prev_precision = coalesce(
        try_divide(tp - positives, tp + fp - positives - negatives), lit(1.0)
    )
    aggregated = (
        cumulative_counts_by_score(scores, by, largest)
        .groupBy(*by)
        .agg(
            n_pos.alias("n_positives"),
            n_neg.alias("n_negatives"),
            try_divide(
                F.sum(negatives * (tp - positives / 2)), n_pos.cast("double") * n_neg
            ).alias("roc_auc"),
            try_divide(F.sum(positives * precision), n_pos).alias("pr_auc"),
            try_divide(
                F.sum(positives * (precision + prev_precision) / 2), n_pos
            ).alias("pr_trapezoid"),
            F.max(when(col("recall") >= RECALL_TARGET, precision)).alias("best"),
            when(n_pos > 0, n_pos / (n_neg + n_pos)).alias("at_lowest"),
            _operating_point(threshold).alias("_point"),
        )
    )
    metrics = with_point_metrics(_with_confusion_counts(aggregated))
    return metrics.withColumn(
        "at_threshold", when(col("recall") >= RECALL_TARGET, precision)
    )


def tune_thresholds(
    scores: DataFrame, by: Sequence[str], policies: Mapping[str, ThresholdPolicy]
) -> DataFrame:
    """Return ``threshold``, ``tuned_f1`` (null if the default is used) and confusion counts per group and ``rule``."""
    operating_points = create_map(
        *[
            expr
            for name, policy in policies.items()
            for expr in (lit(name), _operating_point(policy))
        ]
    )
    aggregated = (
        cumulative_counts_by_score(scores, by)
        .groupBy(*by, "n_positives", "n_negatives")
        .agg(operating_points.alias("_points"))
        .select("*", explode("_points").alias("rule", "_point"))
    )
    return _with_confusion_counts(aggregated).select(
        *by, "rule", "threshold", "tuned_f1", *CONFUSION_COUNTS
    )


def _operating_point(policy: ThresholdPolicy) -> Column:
    """Build the aggregate expression that selects a group's threshold from its cumulative counts."""
    predicted_positive = policy.passes_default()
    default_point = struct(
        lit(policy.default).alias("threshold"),
        lit(None).cast("double").alias("tuned_f1"),
        F.sum(when(predicted_positive, col("positives")).otherwise(0)).alias("tp"),
        F.sum(when(predicted_positive, col("negatives")).otherwise(0)).alias("fp"),
    )
    if policy.floors is None:
        return default_point
    tp = col("tp")
    f1_denominator = col("tp") + col("fp") + col("n_positives")
    # Above about 30 million rows, distinct F1 values can round to the same double; 25 decimal places distinguish them.
    needs_decimal = col("n_positives") + col("n_negatives") >= 2**25
    candidate = struct(
        (tp / f1_denominator).alias("merit"),
        when(
            needs_decimal,
            tp.cast("decimal(25,12)") / f1_denominator.cast("decimal(13,0)"),
        ).alias("exact_merit"),
        col("point"),
        struct(
            col("score").alias("threshold"),
            (2 * tp / f1_denominator).alias("tuned_f1"),
            "tp",
            "fp",
        ).alias("chosen"),
    )
    meets_floors = (col("precision") >= policy.floors[0]) & (
        col("recall") >= policy.floors[1]
    )
    return coalesce(F.max(when(meets_floors, candidate))["chosen"], default_point)


def _with_confusion_counts(aggregated: DataFrame) -> DataFrame:
    return (
        aggregated.select("*", "_point.*")
        .drop("_point")
        .withColumns(
            {"tn": col("n_negatives") - col("fp"), "fn": col("n_positives") - col("tp")}
        )
    )


def fold_summary(evaluated: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate per-fold ``evaluate`` results into means and population standard deviations, ignoring nulls."""
    mean_std_cols = [
        aggregate(metric).alias(f"{metric}_{suffix}")
        for metric in ("f1", "balanced_accuracy", "roc_auc", "pr_auc")
        for aggregate, suffix in ((avg, "mean"), (stddev_pop, "std"))
    ]
    return evaluated.groupBy(*by).agg(
        count("*").cast("int").alias("n_folds"),
        *mean_std_cols,
        avg("at_threshold").alias("precision_at_recall_mean"),
        *[
            avg(name).alias(f"{name}_mean")
            for name in (
                "threshold",
                *CONFUSION_COUNTS,
                "accuracy",
                "precision",
                "recall",
            )
        ],
    )


def approximate_roc_auc(
    scores: DataFrame, by: Sequence[str], n_splits: int = 255
) -> DataFrame:
    """Estimate each group's ROC AUC without sorting it, with guaranteed bounds ``auc_low`` and ``auc_high``.

    Scores are bucketed at approximate quantiles of the positive class, and each split point gets its
    own bucket. Only pairs within a bucket of unequal scores have an unknown order, and such a bucket
    holds at most about ``1 / n_splits`` of the positives, regardless of ties.
    """
    valid_scores = filter_valid_scores(scores)
    score = col("score")
    is_positive = col("label") == 1
    probabilities = [(i + 1) / (n_splits + 1) for i in range(n_splits)]
    splits = percentile_approx(when(is_positive, score), probabilities)
    with_splits = valid_scores.join(
        materialize_lookup(valid_scores.groupBy(*by).agg(splits.alias("_cuts"))),
        list(by),
    )
    buckets = (
        with_count_below(with_splits, "_below", "_cuts", n_splits, "score")
        .groupBy(
            *by, "_below", get("_cuts", "_below").eqNullSafe(score).alias("_on_cut")
        )
        .agg(
            count_if(is_positive).alias("n1"),
            count_if(~is_positive).alias("n0"),
            (F.min(score) < F.max(score)).alias("mixed"),
        )
    )
    # A plain window is safe here because a group has at most 2 * n_splits + 1 buckets.
    cumulative_negatives = F.sum("n0").over(
        Window.partitionBy(*by).orderBy("_below", "_on_cut")
    )
    n_neg = col("n0").cast("double")
    n_pos = col("n1")
    total_pairs = F.sum(n_neg) * F.sum(n_pos)
    u_statistic = F.sum(n_pos * (col("_through") - n_neg / 2))
    ambiguous_pairs = F.sum(when(col("mixed"), n_neg * n_pos).otherwise(0.0))
    return (
        buckets.withColumn("_through", cumulative_negatives)
        .groupBy(*by)
        .agg(
            F.sum("n1").alias("n_positives"),
            F.sum("n0").alias("n_negatives"),
            try_divide(u_statistic, total_pairs).alias("roc_auc"),
            try_divide(u_statistic - ambiguous_pairs / 2, total_pairs).alias("auc_low"),
            try_divide(u_statistic + ambiguous_pairs / 2, total_pairs).alias(
                "auc_high"
            ),
        )
    )
