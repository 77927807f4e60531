"""Jobs that refit models on all cases, persist the full pipelines and use them to score other tables.

Persisting and scoring are separate jobs that share only the ``models`` table, documented in ``learning.pipelines``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, struct

from voxcohort.functions.numeric import is_finite
from voxcohort.learning.models import (
    GRIDS,
    LASSO,
    BoostedTrees,
    Model,
    FeatureReducer,
    build_model_grid,
)
from voxcohort.learning.pipelines import (
    PIPELINE_SCHEMA,
    apply_pipelines,
    find_inapplicable_pipelines,
    to_pipeline_row,
)
from voxcohort.learning.sets import ALL_CASES, TrainingDesign
from voxcohort.operators.features import FeatureTable
from voxcohort.operators.ranking import MODEL_KEY
from voxcohort.plans.experiments import Experiment
from voxcohort.runtime import literal_table, materialize
from voxcohort.sources.store import publish
from voxcohort.study import StudyWave

# Model used to refit a feature-count search. The reducer size is unset because it is read from each saved result.
FEATURE_SEARCH_MODEL = Model("Boosted", BoostedTrees("gated"), FeatureReducer("best"))

_MODEL_METADATA_SCHEMA = "target string, model string, run_id bigint, n_train bigint"


@dataclass(frozen=True)
class ModelCandidate:
    """A model to fit for a target and the run that selected it. If set, ``obstacle`` is the reason to skip it."""

    target: str
    name: str | None
    model: Model | None = None
    run_id: int | None = None
    obstacle: str | None = None


@dataclass(frozen=True)
class PublishResult:
    """The stored ``models`` and a ``report`` with one row per candidate.

    A candidate's ``status`` is ``stored``, or else ``skipped`` or ``failed`` with a ``reason``. Its ``reload_gap`` is
    the maximum absolute difference between the fitted and the reloaded model's scores on the training cases.
    """

    models: DataFrame
    report: DataFrame


def get_study_models(wave: StudyWave) -> dict[str, list[Model]]:
    """Return the study's models for each target of a wave: weighted for clinical flags, unweighted for median splits."""
    clinical_models = [
        *GRIDS["imbalanced"],
        *build_model_grid(Model("{} - L1", LASSO)),
        FEATURE_SEARCH_MODEL,
    ]
    median_models = [*GRIDS["even"], FEATURE_SEARCH_MODEL]
    return dict.fromkeys(wave.clinical_targets, clinical_models) | dict.fromkeys(
        wave.median_targets, median_models
    )


def store_models(
    table: FeatureTable,
    targets: Sequence[str],
    models: Sequence[Model],
    folder: str,
    design: TrainingDesign = TrainingDesign(),
) -> PublishResult:
    """Fit each model on all cases of each target and store it. Skipped or failed fits do not stop the others."""
    if len({model.name for model in models}) < len(models):
        raise ValueError("stored models need distinct names")
    candidates = [
        ModelCandidate(target, model.name, model)
        for target in targets
        for model in models
    ]
    return _refit_candidates(table, candidates, folder, design)


def publish_winners(
    results_df: DataFrame,
    table: FeatureTable,
    models_by_target: Mapping[str, Sequence[Model]],
    folder: str,
    design: TrainingDesign = TrainingDesign(),
) -> PublishResult:
    """Refit and store the best model for each target in ``results_df``, regardless of model type.

    Results must have ``target``, ``model`` and ``f1_mean`` columns; ``run_id`` and ``selected_features`` are optional.
    The highest finite ``f1_mean`` is selected, with ties broken by lowest run ID, then by model name. Names are
    looked up in ``models_by_target``. If the best model is not found there, it is skipped with no fallback to the
    runner-up.
    """
    best_results = _select_best_per_target(results_df, list(models_by_target))
    return _refit_candidates(
        table,
        [
            _build_candidate(target, best_results.get(target), models_by_target[target])
            for target in models_by_target
        ],
        folder,
        design,
    )


def score_table(
    models: DataFrame,
    table: FeatureTable,
    folder: str,
    keep_columns: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Score a table with stored ``models``, then write and return the ``scores``. No training data is needed.

    Rows that a model cannot score are written to ``unscored_rows``, and models that require a feature missing from
    the table are written to ``inapplicable_models``, each with the reason.
    """
    predictions_df = materialize(apply_pipelines(models, table, keep_columns))
    is_scored = col("problem").isNull()
    return publish(
        folder,
        scores=predictions_df.where(is_scored).drop("problem"),
        unscored_rows=predictions_df.where(~is_scored).drop("score", "predicted"),
        inapplicable_models=find_inapplicable_pipelines(models, table),
    )["scores"]


def _select_best_per_target(
    results_df: DataFrame, targets: Sequence[str]
) -> dict[str, Row]:
    optional_columns = {"run_id": "bigint", "selected_features": "array<string>"}
    missing_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in optional_columns.items()
        if name not in results_df.columns
    }
    f1_mean = col("f1_mean").cast("double")
    n_selected = array_size("selected_features").alias("n_selected")
    valid_df = results_df.withColumns(missing_columns).where(
        col("target").isin(targets) & is_finite(f1_mean)
    )
    return dict(
        valid_df.groupBy("target")
        .agg(F.min(struct(-f1_mean, "run_id", "model", n_selected)))
        .collect()
    )


def _build_candidate(
    target: str, best_result: Row | None, known_models: Sequence[Model]
) -> ModelCandidate:
    if best_result is None:
        return ModelCandidate(
            target, None, obstacle="no saved result has a finite f1_mean"
        )
    candidate = ModelCandidate(target, best_result.model, run_id=best_result.run_id)
    model = next(
        (model for model in known_models if model.name == best_result.model), None
    )
    if model is None:
        return replace(candidate, obstacle="the winner is not a known model")
    if model.reducer.kind == "best" and not model.reducer.size:
        if not best_result.n_selected:
            return replace(candidate, obstacle="the winner lists no selected features")
        model = replace(
            model, reducer=replace(model.reducer, size=best_result.n_selected)
        )
    return replace(candidate, model=model)


def _refit_candidates(
    table: FeatureTable,
    candidates: Sequence[ModelCandidate],
    folder: str,
    design: TrainingDesign,
) -> PublishResult:
    spark = table.rows.sparkSession
    requested_pairs = [
        (candidate.target, candidate.model)
        for candidate in candidates
        if candidate.model
    ]
    refit_design = replace(design, test_share=0, folds=0, refits=(ALL_CASES,))
    targets = list(dict.fromkeys(candidate.target for candidate in candidates))
    experiment = Experiment(
        table, targets, [model for _, model in requested_pairs], refit_design
    )
    trainable_pairs = [
        (target, model)
        for target, model in requested_pairs
        if target in experiment.trainable
    ]
    training_result = experiment.train([ALL_CASES], trainable_pairs, score_trained=True)
    fits_by_key = {
        (fit.training.target, fit.model.name): (fit, outcome)
        for fit, outcome in training_result.fitted
    }
    model_rows, report_rows = [], []
    for candidate in candidates:
        key = candidate.target, candidate.name
        metadata = (
            *key,
            candidate.run_id,
            sum(experiment.class_sizes(candidate.target)),
        )
        if key in fits_by_key:
            model_rows.append(
                (*metadata, *to_pipeline_row(*fits_by_key[key], table.names))
            )
        skip_reason = candidate.obstacle or experiment.shortage(candidate.target)
        error = training_result.errors.get(key)
        report_rows.append(
            (
                *metadata,
                "skipped" if skip_reason else "failed" if error else "stored",
                skip_reason or error,
            )
        )
    stored_models_df = publish(
        folder,
        models=literal_table(
            spark, model_rows, f"{_MODEL_METADATA_SCHEMA}, {PIPELINE_SCHEMA}"
        ),
    )["models"]
    status_df = literal_table(
        spark, report_rows, f"{_MODEL_METADATA_SCHEMA}, status string, reason string"
    )
    report_df = status_df.join(
        _compare_reloaded_scores(stored_models_df, table, training_result.scores),
        MODEL_KEY,
        "left",
    )
    return PublishResult(
        stored_models_df, publish(folder, report=report_df.hint("rebalance"))["report"]
    )


def _compare_reloaded_scores(
    stored_models_df: DataFrame, table: FeatureTable, training_scores_df: DataFrame
) -> DataFrame:
    reloaded_df = apply_pipelines(stored_models_df, table).select(
        *MODEL_KEY, "row_id", col("score").alias("reloaded")
    )
    abs_diff = coalesce(F.abs(col("score") - col("reloaded")), lit(1.0))
    joined_df = training_scores_df.join(
        reloaded_df.hint("merge"), [*MODEL_KEY, "row_id"], "left"
    )
    return joined_df.groupBy(*MODEL_KEY).agg(F.max(abs_diff).alias("reload_gap"))
