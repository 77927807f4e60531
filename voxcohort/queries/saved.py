"""Queries over the results and models saved by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, when

from voxcohort.functions.numeric import finite
from voxcohort.learning.scoring import inapplicable_models, score_cohort
from voxcohort.operators import ranking
from voxcohort.plans.screening import confirm_features, feature_boxes
from voxcohort.queries._inputs import read_labelled_followup
from voxcohort.runtime import new_scratch_folder
from voxcohort.sources.store import publish, save_results
from voxcohort.sources.tables import MODEL_COLUMN_RENAMES, SCHEMAS, read_wave
from voxcohort.study import FOLLOWUP

_RESULT_KEY = ["run_id", *ranking.MODEL_KEY]
_METRICS = ("f1_mean", "roc_auc", "pr_auc", "f1", "precision_at_recall")


def results_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the saved results and round-trip them through CSV, preserving types. Empty error strings become null."""
    results = spark.read.schema(SCHEMAS["model_results"]).parquet(
        f"{folder}/model_results.parquet"
    )
    results = results.withColumnsRenamed(MODEL_COLUMN_RENAMES)
    results = results.dropDuplicates(_RESULT_KEY)
    error_text = nullif("error_text", lit(""))
    return save_results(
        results.withColumn("error_text", error_text),
        new_scratch_folder(spark, "results"),
    )


def best_models(spark: SparkSession, folder: str) -> DataFrame:
    """Select the best model per run and target under each of the three selection criteria."""
    results = spark.read.schema(SCHEMAS["model_results"]).parquet(
        f"{folder}/model_results.parquet"
    )
    results = results.withColumnsRenamed(MODEL_COLUMN_RENAMES)
    model_metrics = results.select(
        *_RESULT_KEY, *[finite(name).alias(name) for name in _METRICS]
    )
    return ranking.select_best_models(model_metrics, ["run_id", "target"])


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each target's results across all runs by ROC AUC, with failed fits last."""
    results = spark.read.schema(SCHEMAS["model_results"]).parquet(
        f"{folder}/model_results.parquet"
    )
    results = results.withColumnsRenamed(MODEL_COLUMN_RENAMES)
    model_metrics = results.select(
        *_RESULT_KEY, finite("roc_auc").alias("roc_auc"), finite("f1").alias("f1")
    )
    ranked = ranking.leaderboard(
        model_metrics, ["target"], "roc_auc", ["run_id", "model"]
    )
    target_family = when(col("target").contains("_binary"), "median").otherwise(
        "clinical"
    )
    return ranked.select(
        *_RESULT_KEY, target_family.alias("family"), "position", "roc_auc", "f1"
    )


def top_features_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each saved model's top three features and their coefficients into a single row."""
    model_terms = spark.read.schema(SCHEMAS["saved_models"]).parquet(
        f"{folder}/saved_models.parquet"
    )
    model_terms = model_terms.withColumnsRenamed(MODEL_COLUMN_RENAMES)
    return ranking.top_coefficients_wide(model_terms)


def confirm_top_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run uncorrected rank tests on each saved model's top features, with and without outliers."""
    model_terms = spark.read.schema(SCHEMAS["saved_models"]).parquet(
        f"{folder}/saved_models.parquet"
    )
    model_terms = model_terms.withColumnsRenamed(MODEL_COLUMN_RENAMES)
    top_features = ranking.top_coefficients(model_terms).drop("coefficient")
    return confirm_features(
        top_features, read_labelled_followup(spark, folder), FOLLOWUP.targets
    )


def top_feature_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class box plot statistics for each target's top features."""
    model_terms = spark.read.schema(SCHEMAS["saved_models"]).parquet(
        f"{folder}/saved_models.parquet"
    )
    model_terms = model_terms.withColumnsRenamed(MODEL_COLUMN_RENAMES)
    top_features = ranking.top_coefficients(model_terms).drop("coefficient")
    return feature_boxes(
        top_features, read_labelled_followup(spark, folder), FOLLOWUP.targets
    )


def annotate_results(spark: SparkSession, folder: str) -> DataFrame:
    """Annotate the saved results with each model's top features and their statistical significance."""
    results = spark.read.schema(SCHEMAS["model_results"]).parquet(
        f"{folder}/model_results.parquet"
    )
    results = results.withColumnsRenamed(MODEL_COLUMN_RENAMES)
    model_metrics = results.select(*_RESULT_KEY, finite("f1").alias("f1")).distinct()
    return ranking.annotate_results(model_metrics, confirm_top_features(spark, folder))


def score_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Score the full follow-up cohort with every saved model and write a report of the inapplicable models."""
    model_terms = spark.read.schema(SCHEMAS["saved_models"]).parquet(
        f"{folder}/saved_models.parquet"
    )
    model_terms = model_terms.withColumnsRenamed(MODEL_COLUMN_RENAMES)
    table = read_wave(spark, folder, FOLLOWUP)
    publish(
        new_scratch_folder(spark, "scoring"),
        inapplicable_models=inapplicable_models(model_terms, table),
    )
    return score_cohort(model_terms, table)
