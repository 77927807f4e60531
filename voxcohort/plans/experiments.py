"""Per-target classifier comparison: cross-validation, model selection and holdout evaluation.

Every workflow takes a subject table with a unique ``row_id`` and target columns of 0, 1 or
null, and a ``TrainingDesign`` with the seed, the holdout fraction and the number of folds.

Evaluation samples are never used for scaling, feature selection, resampling or fitting. By the study's
convention, however, thresholds are tuned on the same scores they are evaluated on, which makes F1 optimistic;
``select_and_test`` can use the cross-validation thresholds instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    row_number,
    sort_array,
    stddev_pop,
    struct,
    transform,
    when,
)

from voxcohort.functions.names import quoted
from voxcohort.functions.vectors import constant
from voxcohort.learning.models import (
    BoostedTrees,
    Metric,
    Model,
    FeatureReducer,
    ClassWeighting,
)
from voxcohort.learning.own_steps import with_metrics
from voxcohort.learning.sets import ALL_CASES, HOLDOUT, TrainingDesign, TrainingSets
from voxcohort.learning.training import TrainingResult, Trainer
from voxcohort.operators.features import FeatureTable
from voxcohort.operators.metrics import (
    PRECISION_RECALL_FLOOR_POLICY,
    CONFUSION_COUNTS,
    ARGMAX_POLICY,
    POINT_METRICS,
    RECALL_FLOOR_POLICY,
    ThresholdPolicy,
    evaluate,
    fold_summary,
)
from voxcohort.operators.ranking import (
    MODEL_KEY,
    annotate_results,
    select_best_models,
    top_coefficients,
)
from voxcohort.plans.screening import confirm_features
from voxcohort.runtime import literal_table
from voxcohort.sources.store import publish, save_results

MIN_CLASS_SIZE = 5
_SIZE_COLUMNS = ("n_train", "n_test", "test_positives")
_FOLD_KEY = [*MODEL_KEY, "fold"]
_FOLD_AGGREGATES = {"mean": avg, "std": stddev_pop}


class Experiment:
    """Training sets for several targets, with the preprocessing required by ``models`` fitted on each set."""

    def __init__(
        self,
        table: FeatureTable,
        targets: Sequence[str],
        models: Sequence[Model],
        design: TrainingDesign = TrainingDesign(),
        min_class_size: int = MIN_CLASS_SIZE,
    ):
        self.targets = targets
        self.models = models
        self.design = design
        self.min_class_size = min_class_size
        self.data = TrainingSets.draw(table, targets, design)
        self._set_ids = {
            (split.target, split.fold): set_id
            for set_id, split in enumerate(self.data.sets)
        }
        self.trainable = [
            target
            for target in targets
            if min(self.class_sizes(target)) >= min_class_size
        ]
        set_ids = [
            set_id
            for (target, _), set_id in self._set_ids.items()
            if target in self.trainable
        ]
        self._trainer = Trainer(
            self.data,
            set_ids,
            [model.reducer for model in models],
            design.neighbour_slack,
        )

    def class_sizes(self, target: str) -> tuple[int, int]:
        """Return the number of negative and positive training samples for a target, across all folds."""
        first_split = self.data.sets[self._set_ids[target, self.design.parts[0]]]
        validation_counts = first_split.scored if self.design.folds else (0, 0)
        return (
            first_split.trained[0] + validation_counts[0],
            first_split.trained[1] + validation_counts[1],
        )

    def shortage(self, target: str) -> str | None:
        """Return an error message if a target has too few samples per class to train on, otherwise ``None``."""
        n0, n1 = self.class_sizes(target)
        message = (
            f"needs {self.min_class_size} training cases per class, has {n0} and {n1}"
        )
        return None if target in self.trainable else message

    def train(
        self,
        folds: Sequence[int],
        selected: Iterable[tuple[str, Model]] | None = None,
        score_trained: bool = False,
    ) -> TrainingResult:
        """Fit all (target, model) pairs, or only the ``selected`` ones, on the given folds or refit sets."""
        pairs = (
            [(t, model) for t in self.trainable for model in self.models]
            if selected is None
            else selected
        )
        requests = [
            (self._set_ids[target, fold], model)
            for target, model in pairs
            for fold in folds
        ]
        return self._trainer.train(requests, score_trained)

    def cross_validate(
        self,
        threshold: ThresholdPolicy,
        summarise: Callable[..., DataFrame] = fold_summary,
        metrics: Mapping[str, Metric] | None = None,
    ) -> DataFrame:
        """Return one row per target and model with ``n_train``, ``n_positives``, the fold summary and any ``error``.

        Each custom metric in ``metrics`` adds its mean and standard deviation across folds.
        """
        result = self.train(range(self.design.folds))
        fold_metrics = evaluate(
            result.scores, _FOLD_KEY, threshold, result.most_held_out
        )
        summary = summarise(fold_metrics, MODEL_KEY)
        if metrics:
            custom_metrics = with_metrics(
                result.scores.select(_FOLD_KEY).distinct(),
                result.scores,
                _FOLD_KEY,
                metrics,
            )
            aggs = {
                f"{name}_{stat}": agg(quoted(name))
                for name in metrics
                for stat, agg in _FOLD_AGGREGATES.items()
            }
            summary = with_metrics(summary, custom_metrics, MODEL_KEY, aggs)
        pairs = [
            (target, model.name) for target in self.targets for model in self.models
        ]
        return self._report(pairs, result, summary).drop("n_test", "test_positives")

    def holdout_report(
        self,
        pairs: Sequence[tuple[str, str | None]],
        result: TrainingResult,
        threshold: ThresholdPolicy,
    ) -> DataFrame:
        """Return one row per (target, model name) pair with sample counts, holdout metrics and any ``error``."""
        metrics = evaluate(
            result.scores.where(~col("trained")),
            MODEL_KEY,
            threshold,
            result.most_held_out,
        )
        return self._report(pairs, result, metrics.drop("n_positives", "n_negatives"))

    def _report(
        self,
        pairs: Sequence[tuple[str, str | None]],
        result: TrainingResult,
        metrics: DataFrame,
    ) -> DataFrame:
        rows = []
        for target, name in pairs:
            n0, n1 = self.class_sizes(target)
            holdout = (
                self.data.sets[self._set_ids[target, HOLDOUT]].scored
                if HOLDOUT in self.design.parts
                else (0, 0)
            )
            fit_error = (
                "no model could be fitted"
                if name is None
                else result.errors.get((target, name))
            )
            error = self.shortage(target) or fit_error
            rows.append(
                (
                    target,
                    name,
                    n0 + n1,
                    n1,
                    sum(holdout),
                    holdout[1],
                    error,
                    error is None,
                )
            )
        schema = (
            "target string, model string, n_train bigint, n_positives bigint, n_test bigint, test_positives bigint, "
            "error string, fitted boolean"
        )
        # The metrics have at most one row per pair, so they can be broadcast.
        fitted_metrics = broadcast(metrics.withColumn("fitted", lit(True)))
        sizes = literal_table(metrics.sparkSession, rows, schema)
        return sizes.join(fitted_metrics, [*MODEL_KEY, "fitted"], "left").drop("fitted")


def _save_report(report: DataFrame, folder: str, name: str) -> DataFrame:
    return save_results(
        report.hint("rebalance").sortWithinPartitions("target"), f"{folder}/{name}"
    )


def cross_validate(
    table: FeatureTable,
    targets: Sequence[str],
    models: Sequence[Model],
    folder: str,
    threshold: ThresholdPolicy = PRECISION_RECALL_FLOOR_POLICY,
    design: TrainingDesign = TrainingDesign(),
    metrics: Mapping[str, Metric] | None = None,
) -> DataFrame:
    """Cross-validate all models on the same folds for each target, without using the design's holdout set.

    Models may have a custom scorer and sampler. Custom ``metrics`` are reported alongside the built-in ones.
    """
    experiment = Experiment(table, targets, models, replace(design, refits=()))
    return _save_report(
        experiment.cross_validate(threshold, metrics=metrics),
        folder,
        "cross_validation",
    )


def report_folds(
    table: FeatureTable,
    targets: Sequence[str],
    models: Sequence[Model],
    metrics: Mapping[str, Metric],
    folder: str,
    design: TrainingDesign = TrainingDesign(),
) -> DataFrame:
    """Cross-validate like ``cross_validate``, but report the result of each pipeline step per fold.

    Each row has the reducer's ``selected`` columns, the training size after resampling (``n_fitted``), the validation
    size (``n_scored``), the custom ``metrics`` and any ``error``. Targets with too few samples in a class have no rows.
    """
    result = Experiment(table, targets, models, replace(design, refits=())).train(
        range(design.folds)
    )
    rows = [
        (fit.training.target, fit.model.name, fit.training.fold)
        + (
            sum(fit.class_sizes),
            sum(fit.training.scored),
            fit.projection.terms(table.names),
            outcome.error,
        )
        for fit, outcome in result.results
    ]
    size_fields = "n_fitted bigint, n_scored bigint"
    schema = f"target string, model string, fold int, {size_fields}, selected array<string>, error string"
    folds = literal_table(table.rows.sparkSession, rows, schema)
    return _save_report(
        with_metrics(folds, result.scores, _FOLD_KEY, metrics), folder, "folds"
    )


def rank_by_cross_validation(
    table: FeatureTable,
    targets: Sequence[str],
    models: Sequence[Model],
    folder: str,
    design: TrainingDesign = TrainingDesign(),
) -> DataFrame:
    """Cross-validate all models on all samples at a 0.5 threshold and flag the ``best`` per target with both classes.

    Models are ranked by mean average precision, then by mean F1 (both descending), then by name.
    """
    experiment = Experiment(
        table, targets, models, replace(design, test_share=0, refits=())
    )
    report = experiment.cross_validate(ARGMAX_POLICY).withColumnRenamed(
        "n_train", "n_cases"
    )
    # Round because equal means can differ in the last bit, depending on the order in which folds were summed.
    sort_keys = [F.round(name, 12).desc() for name in ("pr_auc_mean", "f1_mean")]
    rank_window = Window.partitionBy("target").orderBy(*sort_keys, "model")
    is_best = (row_number().over(rank_window) == 1) & col("error").isNull()
    two_class_report = report.where(col("n_positives").between(1, col("n_cases") - 1))
    return _save_report(
        two_class_report.withColumn("best", is_best), folder, "cross_validation"
    )


def report_auc_by_fold(
    table: FeatureTable,
    targets: Sequence[str],
    models: Sequence[Model],
    folder: str,
    design: TrainingDesign = TrainingDesign(),
) -> DataFrame:
    """Cross-validate all models on all samples of each target, and report each fold's size and ROC AUC.

    With unshuffled folds, an outlier fold suggests data drift across the table's row order.
    """
    experiment = Experiment(
        table, targets, models, replace(design, test_share=0, refits=())
    )

    def summarise_auc(
        fold_metrics: DataFrame, group_columns: Sequence[str]
    ) -> DataFrame:
        return fold_metrics.groupBy(*group_columns).agg(
            sort_array(collect_list(struct("fold", "roc_auc")))["roc_auc"].alias(
                "fold_auc"
            ),
            avg("roc_auc").alias("roc_auc_mean"),
            stddev_pop("roc_auc").alias("roc_auc_std"),
        )

    class_counts = {
        target: [
            split.scored for split in experiment.data.sets if split.target == target
        ]
        for target in targets
    }
    fold_counts = constant(class_counts, "map<string,array<array<bigint>>>")[
        col("target")
    ]
    report = experiment.cross_validate(ARGMAX_POLICY, summarise_auc).select(
        *MODEL_KEY,
        transform(fold_counts, lambda counts: counts[0] + counts[1]).alias(
            "fold_cases"
        ),
        transform(fold_counts, lambda counts: counts[1]).alias("fold_positives"),
        "fold_auc",
        "roc_auc_mean",
        "roc_auc_std",
        "error",
    )
    return _save_report(report, folder, "cross_validation")


def compare_on_holdout(
    table: FeatureTable,
    targets: Sequence[str],
    models: Sequence[Model],
    folder: str,
    threshold: ThresholdPolicy = ARGMAX_POLICY,
    design: TrainingDesign = TrainingDesign(),
) -> DataFrame:
    """Fit all models and evaluate them on the same holdout set for each target.

    If the design enables undersampling, the majority training class is first reduced to the minority class size,
    and targets with a missing class are excluded.
    """
    experiment = Experiment(table, targets, models, replace(design, folds=0))
    eligible_targets = [
        split.target
        for split in experiment.data.sets
        if not design.undersample
        or all(split.trained[label] + split.scored[label] for label in (0, 1))
    ]
    pairs = [(target, model.name) for target in eligible_targets for model in models]
    report = experiment.holdout_report(pairs, experiment.train([HOLDOUT]), threshold)
    columns = (
        *MODEL_KEY,
        *_SIZE_COLUMNS,
        "roc_auc",
        "pr_auc",
        "threshold",
        *POINT_METRICS,
        *CONFUSION_COUNTS,
        "error",
    )
    return _save_report(report.select(*columns), folder, "holdout")


def _select_best_per_target(
    experiment: Experiment, threshold: ThresholdPolicy, folder: str
) -> dict[str, Row]:
    """Cross-validate, save the results of all models, and return the row with the best mean F1 for each target."""
    results = _save_report(
        experiment.cross_validate(threshold), folder, "cross_validation"
    )
    # Round because equal means can differ in the last bit, depending on the order in which folds were summed.
    best = select_best_models(
        results.withColumn("merit", F.round("f1_mean", 12)),
        ["target"],
        {"f1_mean": ["merit"]},
    )
    return {
        row.target: row
        for row in best.select(*MODEL_KEY, "f1_mean", "threshold_mean").collect()
    }


def _top_weighted_features(
    names: Sequence[str], weights: Sequence[float], count: int
) -> tuple[list[str], list[float]]:
    ranked = sorted(
        zip(names, weights, strict=True), key=lambda term: (-abs(term[1]), term[0])
    )[:count]
    return [name for name, _ in ranked], [weight for _, weight in ranked]


def _evaluate_best_models(
    experiment: Experiment, folder: str, tune_on_folds: bool
) -> tuple[DataFrame, dict[str, Model]]:
    best_rows = _select_best_per_target(
        experiment, PRECISION_RECALL_FLOOR_POLICY, folder
    )
    models_by_name = {model.name: model for model in experiment.models}
    best_models = {
        target: models_by_name[row.model] for target, row in best_rows.items()
    }
    result = experiment.train([HOLDOUT], best_models.items())
    details = []
    for fit, outcome in result.fitted:
        n_top = 3 if fit.projection.axes is None else 0
        top_terms = _top_weighted_features(
            fit.projection.terms(experiment.data.names), outcome.weights, n_top
        )
        details.append(
            (fit.training.target, best_rows[fit.training.target].f1_mean, *top_terms)
        )
    schema = "target string, f1_mean double, top_features array<string>, top_coefficients array<double>"
    cv_thresholds = constant(
        {target: row.threshold_mean for target, row in best_rows.items()},
        "map<string,double>",
    )
    threshold = (
        ThresholdPolicy(default=cv_thresholds[col("target")])
        if tune_on_folds
        else PRECISION_RECALL_FLOOR_POLICY
    )
    pairs = [
        (target, best_rows[target].model if target in best_rows else None)
        for target in experiment.targets
    ]
    report = experiment.holdout_report(pairs, result, threshold)
    report = report.join(
        literal_table(report.sparkSession, details, schema), "target", "left"
    ).select(
        "target",
        *_SIZE_COLUMNS,
        when(col("error").isNull(), col("model")).alias("model"),
        "f1_mean",
        "threshold",
        *POINT_METRICS,
        col("best").alias("precision_at_recall"),
        *CONFUSION_COUNTS,
        "top_features",
        "top_coefficients",
        "error",
    )
    return report, best_models


def select_and_test(
    table: FeatureTable,
    targets: Sequence[str],
    models: Sequence[Model],
    folder: str,
    tune_on_folds: bool = False,
    design: TrainingDesign = TrainingDesign(),
) -> DataFrame:
    """For each target, select the logistic model with the best mean F1, refit it and evaluate it on the holdout set.

    The report lists the selected model's top three features, unless it uses principal components.
    With ``tune_on_folds``, the holdout set is evaluated at the mean cross-validation threshold.
    """
    report, _ = _evaluate_best_models(
        Experiment(table, targets, models, design), folder, tune_on_folds
    )
    return _save_report(report, folder, "holdout")


def explain_best_models(
    table: FeatureTable,
    targets: Sequence[str],
    models: Sequence[Model],
    folder: str,
    design: TrainingDesign = TrainingDesign(),
) -> DataFrame:
    """Refit each model selected by ``select_and_test`` on all samples and confirm its top features with rank tests.

    Returns those features. Also saves the holdout report, with the features and their significance as lists.
    """
    experiment = Experiment(
        table, targets, models, replace(design, refits=(HOLDOUT, ALL_CASES))
    )
    report, best_models = _evaluate_best_models(experiment, folder, tune_on_folds=False)
    non_pca_models = [
        (target, model)
        for target, model in best_models.items()
        if model.reducer.kind != "components"
    ]
    top_features = top_coefficients(
        experiment.train([ALL_CASES], non_pca_models).terms()
    )
    confirmed = _save_report(
        confirm_features(top_features, table, targets), folder, "top_features"
    )
    _save_report(
        annotate_results(report.drop("top_features", "top_coefficients"), confirmed),
        folder,
        "holdout",
    )
    return confirmed


@dataclass(frozen=True)
class FeatureCountSearch:
    """Configuration for tuning the number of features used by boosted trees and evaluating the result."""

    counts: tuple[int, ...] = (30, 50, 100)
    trees: BoostedTrees = BoostedTrees()
    refit_weighting: ClassWeighting = "none"
    smote_neighbours: int = 0
    fold_threshold: ThresholdPolicy = PRECISION_RECALL_FLOOR_POLICY
    holdout_threshold: ThresholdPolicy = PRECISION_RECALL_FLOOR_POLICY
    precision_at_recall: str = "at_threshold"
    """The ``metrics.evaluate`` output column to report as ``precision_at_recall``."""


PLAIN_SEARCH = FeatureCountSearch()
OVERSAMPLED_SEARCH = FeatureCountSearch(smote_neighbours=5)
WEIGHTED_SEARCH = FeatureCountSearch(
    counts=(10, 25, 50, 75, 100),
    trees=BoostedTrees("ratio"),
    refit_weighting="gated",
    fold_threshold=ARGMAX_POLICY,
    holdout_threshold=RECALL_FLOOR_POLICY,
    precision_at_recall="best",
)


def search_feature_count(
    table: FeatureTable,
    targets: Sequence[str],
    search: FeatureCountSearch,
    folder: str,
    design: TrainingDesign = TrainingDesign(),
) -> DataFrame:
    """For each target, select the feature count ``k`` with the best mean F1, refit and evaluate on the holdout set.

    The report lists the ``selected`` features with their ``importances``, and the top five by importance.
    """
    # Ties are broken by model name, so zero-padding makes the smallest feature count sort first.
    models = [
        Model(
            f"Boosted {k:05d}",
            search.trees,
            FeatureReducer("best", k),
            search.smote_neighbours,
        )
        for k in search.counts
    ]
    experiment = Experiment(table, targets, models, design)
    best_rows = _select_best_per_target(experiment, search.fold_threshold, folder)
    refit_trees = replace(search.trees, weighting=search.refit_weighting)
    refit_models = {
        model.name: replace(model, classifier=refit_trees) for model in models
    }
    result = experiment.train(
        [HOLDOUT],
        [(target, refit_models[row.model]) for target, row in best_rows.items()],
    )
    details = []
    for fit, outcome in result.fitted:
        selected = fit.projection.terms(table.names)
        top_features, top_importances = _top_weighted_features(
            selected, outcome.weights, 5
        )
        rounded = [round(importance, 4) for importance in top_importances]
        details.append(
            (
                fit.training.target,
                fit.model.reducer.size,
                selected,
                outcome.weights,
                top_features,
                rounded,
            )
        )
    schema = (
        "target string, k int, selected array<string>, importances array<double>, "
        "top_features array<string>, top_importances array<double>"
    )
    pairs = [
        (target, best_rows[target].model if target in best_rows else None)
        for target in targets
    ]
    report = experiment.holdout_report(pairs, result, search.holdout_threshold)
    report = report.join(
        literal_table(report.sparkSession, details, schema), "target", "left"
    ).select(
        "target",
        *_SIZE_COLUMNS,
        "k",
        "threshold",
        *POINT_METRICS,
        col(search.precision_at_recall).alias("precision_at_recall"),
        *CONFUSION_COUNTS,
        "selected",
        "importances",
        "top_features",
        "top_importances",
        "error",
    )
    return _save_report(report, folder, "holdout")


def fit_final_models(
    table: FeatureTable,
    targets: Sequence[str],
    model: Model,
    folder: str,
    design: TrainingDesign = TrainingDesign(),
) -> DataFrame:
    """Fit one logistic model per target on all samples and save its terms for use by ``scoring``.

    A target is skipped if a class is missing or has too few samples for the inner folds. The terms of
    a failed fit have no coefficients, and ``error`` holds the reason.
    """
    classifier = model.classifier
    min_class_size = classifier.inner_folds if len(classifier.strengths) > 1 else 1
    experiment = Experiment(
        table,
        targets,
        [model],
        replace(design, test_share=0, folds=0, refits=(ALL_CASES,)),
        min_class_size,
    )
    return publish(
        folder, models=experiment.train([ALL_CASES]).terms().hint("rebalance")
    )["models"]


def fit_and_score(
    table: FeatureTable,
    targets: Sequence[str],
    model: Model,
    folder: str,
    design: TrainingDesign = TrainingDesign(),
) -> DataFrame:
    """Fit one model per target, save its holdout metrics, and return the scores of the training and test samples.

    A target whose training set is missing a class has no scores. Raises an error if any fit fails.
    """
    experiment = Experiment(
        table, targets, [model], replace(design, folds=0), min_class_size=1
    )
    result = experiment.train([HOLDOUT], score_trained=True)
    report = experiment.holdout_report(
        [(target, model.name) for target in targets], result, ARGMAX_POLICY
    )
    _save_report(
        report.select(
            *MODEL_KEY, *_SIZE_COLUMNS, "roc_auc", "pr_auc", *CONFUSION_COUNTS, "error"
        ),
        folder,
        "holdout",
    )
    result.raise_errors()
    return result.scores.select(
        "target",
        "row_id",
        "label",
        when(col("trained"), "train").otherwise("test").alias("split"),
        "score",
        ARGMAX_POLICY.passes_default().cast("int").alias("predicted"),
    )
