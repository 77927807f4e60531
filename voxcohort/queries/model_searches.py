"""Queries that run the study's model comparisons, each over its full model grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    explode,
    greatest,
    lit,
    sequence,
    stddev_pop,
    try_divide,
)

from voxcohort.functions.numeric import int_div
from voxcohort.learning.models import (
    GRIDS,
    BoostedTrees,
    Logistic,
    Model,
    FeatureReducer,
)
from voxcohort.learning.sets import TrainingDesign
from voxcohort.operators.metrics import (
    CONFUSION_COUNTS,
    ARGMAX_POLICY,
    RECALL_FLOOR_POLICY,
)
from voxcohort.operators.ranking import MODEL_KEY
from voxcohort.operators.waves import CHANGE_TARGETS, build_change_cases
from voxcohort.plans import experiments
from voxcohort.queries._inputs import (
    read_both_waves,
    read_flagged_followup,
    read_labelled_baseline,
    read_labelled_followup,
)
from voxcohort.runtime import new_scratch_folder
from voxcohort.study import BASELINE, FOLLOWUP


def _new_output_folder(spark: SparkSession) -> str:
    return new_scratch_folder(spark, "experiment")


def _mean_std_columns(*metrics: str) -> list[str]:
    return [
        f"{metric}_{statistic}" for metric in metrics for statistic in ("mean", "std")
    ]


def select_and_test_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout metrics for the best of nine logistic models per baseline median-split target."""
    table = read_labelled_baseline(spark, folder)
    report = experiments.select_and_test(
        table, BASELINE.median_targets, GRIDS["imbalanced"], _new_output_folder(spark)
    )
    return report.drop("top_features", "top_coefficients")


def select_and_test_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout metrics and top features for the best of six unweighted models per follow-up median-split target."""
    table = read_labelled_followup(spark, folder)
    return experiments.select_and_test(
        table, FOLLOWUP.median_targets, GRIDS["even"], _new_output_folder(spark)
    )


def select_and_test_clinical(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout metrics for the best of nine models per clinical target, at a threshold tuned on the CV folds."""
    table = read_flagged_followup(spark, folder)
    models = GRIDS["imbalanced"]
    return experiments.select_and_test(
        table,
        FOLLOWUP.clinical_targets,
        models,
        _new_output_folder(spark),
        tune_on_folds=True,
    )


def explain_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Refit each follow-up target's best model on all cases and return its top three features with rank test results."""
    table = read_labelled_followup(spark, folder)
    features = experiments.explain_best_models(
        table, FOLLOWUP.median_targets, GRIDS["even"], _new_output_folder(spark)
    )
    return features.select(
        "target",
        "position",
        "model",
        "feature",
        "coefficient",
        "p_value",
        "significant",
    )


def cv_tuned_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate nine logistic models per clinical target, with the threshold tuned per fold."""
    table = read_flagged_followup(spark, folder)
    report = experiments.cross_validate(
        table, FOLLOWUP.clinical_targets, GRIDS["imbalanced"], _new_output_folder(spark)
    )
    metric_cols = [
        *_mean_std_columns("f1", "balanced_accuracy"),
        "precision_at_recall_mean",
        "threshold_mean",
    ]
    return report.select(*MODEL_KEY, "n_train", *metric_cols, "error")


def cross_validate_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate twelve logistic models on all cases of each median-split target, at the default threshold."""
    table = read_labelled_followup(spark, folder)
    report = experiments.cross_validate(
        table,
        FOLLOWUP.median_targets,
        GRIDS["lasso_smote"],
        _new_output_folder(spark),
        ARGMAX_POLICY,
        TrainingDesign(test_share=0),
    )
    return report.withColumnRenamed("n_train", "n_cases").select(
        *MODEL_KEY,
        "n_cases",
        "n_positives",
        *_mean_std_columns("roc_auc", "pr_auc", "f1", "balanced_accuracy"),
        *[f"{count}_mean" for count in CONFUSION_COUNTS],
        "error",
    )


def clinical_auc_unshuffled(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ROC AUC for nine logistic models per clinical target using unshuffled five-fold cross-validation."""
    table = read_flagged_followup(spark, folder)
    design = TrainingDesign(test_share=0, shuffle=False)
    return experiments.report_auc_by_fold(
        table,
        FOLLOWUP.clinical_targets,
        GRIDS["lasso"],
        _new_output_folder(spark),
        design,
    )


def _absolute_correlation(values: DataFrame) -> DataFrame:
    stddev_product = stddev_pop("value") * stddev_pop("label")
    abs_correlation = F.abs(try_divide(covar_pop("value", "label"), stddev_product))
    return values.groupBy("set_id", "feature").agg(abs_correlation.alias("rating"))


def _oversample_minority_class(cases: DataFrame) -> DataFrame:
    n_copies = greatest(int_div(col("other_class_rows"), col("class_rows")), lit(1))
    return cases.withColumn("copy", explode(sequence(lit(1), n_copies)))


def cross_validate_own_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Return Brier scores per unshuffled fold for a custom pipeline with correlation-based selection and oversampling."""
    model = Model(
        "Own steps",
        Logistic(),
        FeatureReducer("best", 100, _absolute_correlation),
        sampler=_oversample_minority_class,
    )
    metrics = {"brier": avg((col("label") - col("score")) ** 2)}
    table = read_flagged_followup(spark, folder)
    design = TrainingDesign(test_share=0, shuffle=False)
    folds = experiments.report_folds(
        table,
        FOLLOWUP.clinical_targets,
        [model],
        metrics,
        _new_output_folder(spark),
        design,
    )
    if failed := folds.where(col("error").isNotNull()).first():
        raise RuntimeError(f"fold {failed.fold} of {failed.target}: {failed.error}")
    return folds.select("target", "fold", "n_fitted", "n_scored", "selected", "brier")


def holdout_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compare nine logistic models per clinical target on a single holdout set."""
    table = read_flagged_followup(spark, folder)
    report = experiments.compare_on_holdout(
        table, FOLLOWUP.clinical_targets, GRIDS["lasso"], _new_output_folder(spark)
    )
    return report.drop("threshold", "balanced_accuracy")


def holdout_grid_undersampled(spark: SparkSession, folder: str) -> DataFrame:
    """Compare six logistic models per clinical target on a single holdout set after undersampling the training set."""
    table = read_flagged_followup(spark, folder)
    report = experiments.compare_on_holdout(
        table,
        FOLLOWUP.clinical_targets,
        GRIDS["undersampled"],
        _new_output_folder(spark),
        design=TrainingDesign(undersample=True),
    )
    return report.drop("threshold", "balanced_accuracy")


def boosted_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout metrics per clinical target for class-weighted boosted trees on the top 50 features."""
    table = read_flagged_followup(spark, folder)
    model = Model("Boosted", BoostedTrees("ratio"), FeatureReducer("best", 50))
    return experiments.compare_on_holdout(
        table,
        FOLLOWUP.clinical_targets,
        [model],
        _new_output_folder(spark),
        RECALL_FLOOR_POLICY,
    )


def boosted_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout metrics on all 22 follow-up targets for class-weighted boosted trees with a tuned feature count."""
    table = read_labelled_followup(spark, folder)
    report = experiments.search_feature_count(
        table, FOLLOWUP.targets, experiments.WEIGHTED_SEARCH, _new_output_folder(spark)
    )
    return report.drop("importances")


def boosted_smote_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout metrics per clinical target for boosted trees trained on oversampled data."""
    table = read_flagged_followup(spark, folder)
    search_config = experiments.OVERSAMPLED_SEARCH
    report = experiments.search_feature_count(
        table, FOLLOWUP.clinical_targets, search_config, _new_output_folder(spark)
    )
    return report.drop("top_features", "top_importances")


def change_study_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate logistic models that predict extreme changes in screening scores from feature deltas."""
    changes = build_change_cases(*read_both_waves(spark, folder))
    return experiments.select_and_test(
        changes, CHANGE_TARGETS, GRIDS["even"], _new_output_folder(spark)
    )


def change_study_cross_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate nine logistic models on all subjects with extreme score changes and flag the best per target."""
    changes = build_change_cases(*read_both_waves(spark, folder))
    report = experiments.rank_by_cross_validation(
        changes, CHANGE_TARGETS, GRIDS["lasso"], _new_output_folder(spark)
    )
    metric_cols = [
        f"{name}_mean"
        for name in (
            "roc_auc",
            "pr_auc",
            "accuracy",
            "precision",
            "recall",
            "f1",
            *CONFUSION_COUNTS,
        )
    ]
    return report.select(
        *MODEL_KEY, "n_cases", "n_positives", *metric_cols, "best", "error"
    )


def change_study_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate boosted trees that predict extreme changes in screening scores from feature deltas."""
    changes = build_change_cases(*read_both_waves(spark, folder))
    report = experiments.search_feature_count(
        changes, CHANGE_TARGETS, experiments.PLAIN_SEARCH, _new_output_folder(spark)
    )
    return report.drop("top_features", "top_importances")
