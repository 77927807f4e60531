"""Fit a grid of models on many training sets.

Scaling, feature selection, PCA and resampling run as Spark jobs over all sets at once. Classifier training is
model-parallel when the data fits in one task and data-parallel otherwise; both strategies give the same models.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from voxcohort.functions.vectors import constant
from voxcohort.learning.boosting import fit_trees_in_cluster, fit_trees_in_task
from voxcohort.learning.by_model import fit_model_parallel
from voxcohort.learning.fits import SCORE_SCHEMA, FitSpec, FitResult
from voxcohort.learning.logistic import fit_logistic_in_cluster, fit_logistic_in_task
from voxcohort.learning.mllib_trees import fit_trees_with_mllib
from voxcohort.learning.models import (
    BoostedTrees,
    Logistic,
    Model,
    FeatureReducer,
    Sampler,
)
from voxcohort.learning.own_steps import apply_feature_scorer, apply_sampler
from voxcohort.learning.preprocessing import (
    EMPTY_PROJECTION,
    Projection,
    fit_pca,
    fit_profiles,
)
from voxcohort.learning.sets import TrainingSets
from voxcohort.learning.smote import MinorityClass, Oversampler
from voxcohort.operators.ranking import INTERCEPT
from voxcohort.runtime import CELLS_PER_TASK, literal_table, materialize

_TERM_SCHEMA = (
    "target string, model string, term string, coefficient double, center double, spread double, "
    "n_cases bigint, c double, cv_score double, error string"
)


@dataclass(frozen=True)
class TrainingResult:
    """Training output: every fit with its result, the errors of failed fits, and the per-case scores."""

    data: TrainingSets
    results: Sequence[tuple[FitSpec, FitResult]]
    errors: Mapping[tuple[str, str], str]
    """Error messages keyed by target and model name."""
    scores: DataFrame
    """Columns: ``target``, ``model``, ``fold``, ``row_id``, ``label``, ``trained`` and ``score``."""

    @property
    def fitted(self) -> list[tuple[FitSpec, FitResult]]:
        """The fits that succeeded."""
        return [(fit, result) for fit, result in self.results if not result.error]

    @property
    def most_held_out(self) -> int:
        """The maximum number of held-out cases scored by a single fit."""
        return max((sum(fit.training.scored) for fit, _ in self.results), default=0)

    def raise_errors(self) -> None:
        """Raise ``RuntimeError`` if any fit failed. Intended for callers whose output cannot report failures."""
        if messages := [
            f"{model} for {target}: {error}"
            for (target, model), error in self.errors.items()
        ]:
            raise RuntimeError("; ".join(messages))

    def terms(self) -> DataFrame:
        """Return the linear models as one row per term, with its scaling, in the format that ``scoring`` expects.

        A model whose fit failed keeps its rows, with an ``error`` in place of the coefficients.
        """
        rows = []
        for fit, result in self.results:
            projection = fit.projection
            key = (fit.training.target, fit.model.name)
            metadata = (
                sum(fit.training.trained),
                result.c,
                result.cv_score,
                result.error,
            )
            rows.append((*key, INTERCEPT, result.intercept, None, None, *metadata))
            for i, term in enumerate(projection.terms(self.data.names)):
                scaling = (
                    (projection.center[i], projection.spread[i])
                    if projection.axes is None
                    else (None, None)
                )
                rows.append(
                    (
                        *key,
                        term,
                        None if result.error else result.weights[i],
                        *scaling,
                        *metadata,
                    )
                )
        return literal_table(self.scores.sparkSession, rows, _TERM_SCHEMA)


class Trainer:
    """Fits the preprocessing for ``reducers`` once on the sets in ``set_ids`` and reuses it to train models."""

    def __init__(
        self,
        data: TrainingSets,
        set_ids: Sequence[int],
        reducers: Iterable[FeatureReducer],
        smote_slack: float = 0.0,
    ):
        reducers = set(reducers)
        self.data, self.smote_slack = data, smote_slack
        scorers = {reducer.scorer for reducer in reducers if reducer.kind == "best"}
        self._profiles = fit_profiles(data, set_ids, with_information=None in scorers)
        scalings = {
            set_id: profile.scaling for set_id, profile in self._profiles.items()
        }
        self._rated = {
            scorer: (
                apply_feature_scorer(data, scalings, scorer)
                if scorer
                else self._profiles
            )
            for scorer in scorers
        }
        self._components = {
            reducer: fit_pca(data, scalings, reducer.size)
            for reducer in reducers
            if reducer.kind == "components"
        }

    def train(
        self, requests: Iterable[tuple[int, Model]], score_trained: bool = False
    ) -> TrainingResult:
        """Fit each model on its training set and score the held-out cases. A failed fit doesn't stop the others."""
        requests = list(requests)
        sets = self.data.sets
        get_projection = cache(self._reduced)
        fits = [
            FitSpec(
                set_id,
                sets[set_id],
                model.without_own_steps(),
                get_projection(set_id, model.reducer),
                score_trained,
            )
            for set_id, model in requests
        ]
        fits, oversampler = self._oversample(fits, [model for _, model in requests])
        fits, sampled_df = self._sample(
            fits, [model for _, model in requests], len(oversampler.minorities)
        )
        results_by_id = {
            fit_id: FitResult(error=reason)
            for fit_id, fit in enumerate(fits)
            if (reason := _get_skip_reason(fit))
        }
        fit_results, scores_df = _run_fits(
            oversampler,
            sampled_df,
            {i: fit for i, fit in enumerate(fits) if i not in results_by_id},
        )
        results_by_id |= fit_results
        results = [(fit, results_by_id[fit_id]) for fit_id, fit in enumerate(fits)]
        errors = {
            (fit.training.target, fit.model.name): result.error
            for fit, result in results
            if result.error
        }
        return TrainingResult(
            self.data, results, errors, _with_fit_metadata(scores_df, fits)
        )

    def _reduced(self, set_id: int, reducer: FeatureReducer) -> Projection:
        if set_id not in self._profiles:
            return EMPTY_PROJECTION
        if reducer.kind == "best":
            return self._rated[reducer.scorer][set_id].best(
                reducer.size, self.data.names
            )
        return (
            self._components[reducer][set_id]
            if reducer.kind == "components"
            else self._profiles[set_id].scaling
        )

    def _oversample(
        self, fits: Sequence[FitSpec], models: Sequence[Model]
    ) -> tuple[list[FitSpec], Oversampler]:
        """Assign a group id to each fit that uses SMOTE. Models that differ only in their classifier share a group."""
        grouped_fits, minorities, group_ids = [], [], {}
        for fit, model in zip(fits, models, strict=True):
            key = (fit.set_id, model.reducer, model.smote_neighbours)
            class_sizes = fit.training.trained
            if (
                model.smote_neighbours
                and 2 <= min(class_sizes) < max(class_sizes)
                and key not in group_ids
            ):
                group_ids[key] = len(minorities)
                minorities.append(
                    MinorityClass(fit.set_id, fit.projection, model.smote_neighbours)
                )
            grouped_fits.append(replace(fit, group=group_ids.get(key)))
        return grouped_fits, Oversampler(self.data, minorities, self.smote_slack)

    def _sample(
        self, fits: Sequence[FitSpec], models: Sequence[Model], first: int
    ) -> tuple[list[FitSpec], DataFrame | None]:
        """Run each sampler once per reducer, on all its sets. Group ids for the sampled cases start at ``first``."""
        fit_ids_by_sampler: dict[tuple[FeatureReducer, Sampler], list[int]] = {}
        for fit_id, model in enumerate(models):
            if model.sampler:
                fit_ids_by_sampler.setdefault(
                    (model.reducer, model.sampler), []
                ).append(fit_id)
        grouped_fits, sampled_dfs = list(fits), []
        for (_, sampler), fit_ids in fit_ids_by_sampler.items():
            cases_df, class_sizes = apply_sampler(
                self.data,
                {fits[i].set_id: fits[i].projection for i in fit_ids},
                sampler,
            )
            sampled_dfs.append(
                cases_df.withColumn("group", first + col("set_id")).drop("set_id")
            )
            for fit_id, set_id in ((fit_id, fits[fit_id].set_id) for fit_id in fit_ids):
                grouped_fits[fit_id] = replace(
                    fits[fit_id], group=first + set_id, sampled=class_sizes[set_id]
                )
            first += len(self.data.sets)
        return grouped_fits, (
            reduce(DataFrame.unionByName, sampled_dfs) if sampled_dfs else None
        )


def _get_skip_reason(fit: FitSpec) -> str | None:
    if fit.sampled and not min(fit.sampled):
        return "the sampler left a class without cases"
    if isinstance(fit.model.classifier, BoostedTrees) and not fit.width:
        return "no feature varies in the training cases"
    return None


def _run_fits(
    oversampler: Oversampler, sampled: DataFrame | None, fits: Mapping[int, FitSpec]
) -> tuple[dict[int, FitResult], DataFrame]:
    """Fit all logistic regressions in one batch, and boosted trees in one batch per configuration."""

    @cache
    def get_resampled_dfs() -> list[DataFrame]:
        tiles_df = materialize(oversampler.tiles()) if oversampler.minorities else None
        return [df for df in (tiles_df, sampled) if df is not None]

    @cache
    def get_resampled_rows() -> DataFrame | None:
        if not oversampler.minorities:
            return sampled
        synthetic_df = materialize(
            oversampler.synthetic_cases().select("group", "serial", "label", "features")
        )
        return synthetic_df if sampled is None else synthetic_df.unionByName(sampled)

    data = oversampler.data
    max_rows = max(
        [data.n_rows, *[sum(fit.sampled) for fit in fits.values() if fit.sampled]]
    )
    fits_in_one_task = max_rows * (
        len(data.names) + len(data.sets)
    ) <= CELLS_PER_TASK.of(data.cases)
    fits_by_config: dict[BoostedTrees | None, dict[int, FitSpec]] = {}
    for fit_id, fit in fits.items():
        classifier = fit.model.classifier
        fits_by_config.setdefault(
            None if isinstance(classifier, Logistic) else classifier, {}
        )[fit_id] = fit
    results_by_id = {}
    score_dfs = [literal_table(data.cases.sparkSession, [], SCORE_SCHEMA)]
    for tree_config, batch in fits_by_config.items():
        if tree_config and tree_config.engine == "mllib":
            output = fit_trees_with_mllib(data, get_resampled_rows(), batch)
        elif fits_in_one_task:
            output = fit_model_parallel(
                oversampler,
                sampled,
                batch,
                fit_trees_in_task if tree_config else fit_logistic_in_task,
            )
        else:
            output = (fit_trees_in_cluster if tree_config else fit_logistic_in_cluster)(
                data, get_resampled_dfs(), batch
            )
        results_by_id |= output[0]
        score_dfs.append(output[1])
    return results_by_id, reduce(DataFrame.unionByName, score_dfs)


def _with_fit_metadata(scores: DataFrame, fits: Sequence[FitSpec]) -> DataFrame:
    metadata = [
        {
            "target": fit.training.target,
            "model": fit.model.name,
            "fold": fit.training.fold,
        }
        for fit in fits
    ]
    metadata_col = constant(
        metadata, "array<struct<target string, model string, fold int>>"
    )[col("fit")]
    return scores.withColumn("fit", metadata_col).select(
        "fit.*", "row_id", "label", "trained", "score"
    )
