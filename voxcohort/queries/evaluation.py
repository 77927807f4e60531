"""Queries that evaluate out-of-fold predictions by target, model and fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxcohort.operators import metrics
from voxcohort.operators.ranking import MODEL_KEY
from voxcohort.sources.tables import MODEL_COLUMN_RENAMES, SCHEMAS

_FOLD_KEY = [*MODEL_KEY, "fold"]


def point_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion matrix counts and standard classification metrics at a threshold of 0.5."""
    scores = spark.read.schema(SCHEMAS["model_scores"]).parquet(
        f"{folder}/model_scores.parquet"
    )
    scores = scores.withColumnsRenamed(MODEL_COLUMN_RENAMES)
    return metrics.with_point_metrics(
        metrics.compute_confusion_counts(scores, _FOLD_KEY)
    )


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with macro and weighted averages."""
    scores = spark.read.schema(SCHEMAS["model_scores"]).parquet(
        f"{folder}/model_scores.parquet"
    )
    scores = scores.withColumnsRenamed(MODEL_COLUMN_RENAMES)
    return metrics.build_classification_report(
        metrics.compute_confusion_counts(scores, _FOLD_KEY), _FOLD_KEY
    )


def score_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves."""
    scores = spark.read.schema(SCHEMAS["model_scores"]).parquet(
        f"{folder}/model_scores.parquet"
    )
    scores = scores.withColumnsRenamed(MODEL_COLUMN_RENAMES)
    return metrics.compute_roc_pr_curves(scores, _FOLD_KEY)


def curve_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact ROC AUC, average precision and trapezoidal PR AUC."""
    scores = spark.read.schema(SCHEMAS["model_scores"]).parquet(
        f"{folder}/model_scores.parquet"
    )
    scores = scores.withColumnsRenamed(MODEL_COLUMN_RENAMES)
    fold_metrics = metrics.evaluate(scores, _FOLD_KEY)
    return fold_metrics.select(
        *_FOLD_KEY, "n_positives", "n_negatives", "roc_auc", "pr_auc", "pr_trapezoid"
    )


def tune_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the threshold that maximises F1 under two policies: minimum precision and recall, and minimum recall only."""
    scores = spark.read.schema(SCHEMAS["model_scores"]).parquet(
        f"{folder}/model_scores.parquet"
    )
    scores = scores.withColumnsRenamed(MODEL_COLUMN_RENAMES)
    policies = {
        "both_floors": metrics.PRECISION_RECALL_FLOOR_POLICY,
        "recall_floor": metrics.RECALL_FLOOR_POLICY,
    }
    return metrics.tune_thresholds(scores, _FOLD_KEY, policies)


def precision_at_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision at 70% recall under each of the study's three definitions."""
    scores = spark.read.schema(SCHEMAS["model_scores"]).parquet(
        f"{folder}/model_scores.parquet"
    )
    scores = scores.withColumnsRenamed(MODEL_COLUMN_RENAMES)
    return metrics.evaluate(scores, _FOLD_KEY).select(
        *_FOLD_KEY, "best", "at_threshold", "at_lowest"
    )


def fold_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate cross-validation metrics by target and model, with the threshold tuned per fold."""
    scores = spark.read.schema(SCHEMAS["model_scores"]).parquet(
        f"{folder}/model_scores.parquet"
    )
    scores = scores.withColumnsRenamed(MODEL_COLUMN_RENAMES)
    summary = metrics.fold_summary(metrics.evaluate(scores, _FOLD_KEY), MODEL_KEY)
    return summary.drop("accuracy_mean", "precision_mean", "recall_mean")


def roc_auc_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each model's ROC AUC across all folds, with guaranteed bounds and without sorting the predictions."""
    scores = spark.read.schema(SCHEMAS["model_scores"]).parquet(
        f"{folder}/model_scores.parquet"
    )
    scores = scores.withColumnsRenamed(MODEL_COLUMN_RENAMES)
    return metrics.approximate_roc_auc(scores, MODEL_KEY)
