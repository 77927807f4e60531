"""Queries that persist fitted pipelines and then score a cohort using only the persisted tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, element_at, lit, when

from voxcohort.learning.models import (
    BALANCED_LOGISTIC,
    QUICK_BOOSTED_MODEL,
    REDUCERS,
    BoostedTrees,
    Model,
    build_model_grid,
)
from voxcohort.operators.features import count_non_null
from voxcohort.operators.ranking import MODEL_KEY
from voxcohort.operators.waves import get_shared_features
from voxcohort.plans import publishing
from voxcohort.queries._inputs import read_labelled_baseline, read_labelled_followup
from voxcohort.runtime import new_scratch_folder
from voxcohort.sources.store import read_parquet
from voxcohort.sources.tables import MODEL_COLUMN_RENAMES, SCHEMAS, read_wave
from voxcohort.study import BASELINE, FOLLOWUP


def _score_followup_with_baseline_models(
    spark: SparkSession, folder: str, targets: list[str], models: list[Model]
) -> DataFrame:
    """Train and persist models on the complete baseline rows, then score the complete follow-up rows with them."""
    baseline = read_labelled_baseline(spark, folder)
    followup = read_wave(spark, folder, FOLLOWUP)
    training_table = (
        baseline.complete()
        .without_prefix(BASELINE.feature_prefix)
        .select(get_shared_features(baseline, followup))
    )
    model_dir = new_scratch_folder(spark, "models")
    report = publishing.store_models(training_table, targets, models, model_dir).report
    if failed := report.where(col("status") == "failed").first():
        raise RuntimeError(f"{failed.model} for {failed.target}: {failed.reason}")
    flagged_followup = followup.transform(
        lambda rows: rows.withColumn(
            "complete", count_non_null() == len(followup.names)
        )
    )
    stored_models = read_parquet(spark, f"{model_dir}/models")
    cohort = flagged_followup.without_prefix(FOLLOWUP.feature_prefix)
    scores = publishing.score_table(
        stored_models,
        cohort,
        new_scratch_folder(spark, "scores"),
        ["row_id", "complete"],
    )
    return scores.where(col("complete")).select(
        *MODEL_KEY, "row_id", "n_train", "score", "predicted"
    )


def score_next_wave(spark: SparkSession, folder: str) -> DataFrame:
    """Score the follow-up wave with four persisted pipelines per clinical target, all trained on the baseline wave."""
    boosted_model = replace(
        QUICK_BOOSTED_MODEL,
        classifier=replace(QUICK_BOOSTED_MODEL.classifier, engine="histograms"),
    )
    models = [
        *build_model_grid(Model("{} - Balanced", BALANCED_LOGISTIC)),
        boosted_model,
    ]
    return _score_followup_with_baseline_models(
        spark, folder, BASELINE.clinical_targets, models
    )


def internalising_second_opinion(spark: SparkSession, folder: str) -> DataFrame:
    """Score follow-up internalising risk with two persisted baseline models and flag rows where they ``disagree``.

    One is logistic regression on principal components and the other is MLlib's gradient-boosted trees,
    so they tend to misclassify different rows.
    """
    boosted_trees = BoostedTrees("ratio", trees=30, depth=3, rate=0.2, engine="mllib")
    models = [
        Model("components", BALANCED_LOGISTIC, REDUCERS["PCA"]),
        Model("trees", boosted_trees, REDUCERS["KBest"]),
    ]
    scores = _score_followup_with_baseline_models(
        spark, folder, ["ysr_93_98_ip"], models
    )
    score_cols = [
        F.max(when(col("model") == model.name, col("score"))).alias(
            f"{model.name}_score"
        )
        for model in models
    ]
    return scores.groupBy("row_id").agg(
        *score_cols, (F.min("predicted") < F.max("predicted")).alias("disagree")
    )


def publish_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Refit each target's best saved model on all cases, persist it and score every complete follow-up row."""
    results = spark.read.schema(SCHEMAS["model_results"]).parquet(
        f"{folder}/model_results.parquet"
    )
    table = read_labelled_followup(spark, folder).without_prefix(
        FOLLOWUP.feature_prefix
    )
    study_models = publishing.get_study_models(FOLLOWUP)
    model_dir = new_scratch_folder(spark, "models")
    publishing.publish_winners(
        results.withColumnsRenamed(MODEL_COLUMN_RENAMES), table, study_models, model_dir
    )
    labels = array(*FOLLOWUP.targets).alias("labels")
    cohort = table.complete().transform(
        lambda rows: rows.select("row_id", "features", labels)
    )
    stored_models = read_parquet(spark, f"{model_dir}/models")
    scores = publishing.score_table(
        stored_models, cohort, new_scratch_folder(spark, "scores"), ["row_id", "labels"]
    )
    label = element_at(
        "labels", array_position(lit(FOLLOWUP.targets), col("target")).cast("int")
    )
    return scores.select(
        "target", "row_id", "run_id", "model", label.alias("label"), "score"
    )
