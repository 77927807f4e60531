"""Inputs and results for fitting one model on one training set."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voxcohort.learning.models import Model, compute_class_weights
from voxcohort.learning.preprocessing import Projection
from voxcohort.learning.sets import CaseBlock, TrainingSet, TrainingSets
from voxcohort.learning.smote import generate_synthetic_cases
from voxcohort.learning.trees import TREES_TYPE, Forest
from voxcohort.matrices import group_row_indices, to_matrix

SCORE_SCHEMA = "fit int, row_id bigint, label int, trained boolean, score double"
OUTCOME_TYPE = f"struct<weights array<double>, intercept double, c double, cv_score double, error string, trees {TREES_TYPE}>"


@dataclass(frozen=True)
class TrainingSample:
    """Projected training cases. ``places`` holds each case's random within-class rank, used to assign inner folds."""

    features: np.ndarray
    labels: np.ndarray
    places: np.ndarray
    _copies: dict = field(default_factory=dict, repr=False, compare=False)

    def features_as(self, dtype: np.dtype) -> np.ndarray:
        """Return the features in single or double precision, caching the conversion."""
        if dtype not in self._copies:
            self._copies[dtype] = self.features.astype(dtype, copy=False)
        return self._copies[dtype]

    def extended(self, other: TrainingSample) -> TrainingSample:
        """Return a new sample with the cases of ``other`` appended."""
        pairs = (
            (self.features, other.features),
            (self.labels, other.labels),
            (self.places, other.places),
        )
        return TrainingSample(*map(np.concatenate, pairs))


@dataclass(frozen=True)
class FitSpec:
    """A model, its training set, and the preprocessing fitted on that set."""

    set_id: int
    training: TrainingSet
    model: Model
    projection: Projection
    score_trained: bool = False
    group: int | None = None
    """The group ID of this fit's added cases, if it uses oversampling or a sampler."""
    sampled: tuple[int, int] | None = None
    """The class sizes of the sampler's output, which replaces the real cases."""

    @property
    def class_sizes(self) -> tuple[int, int]:
        """The number of training cases in classes 0 and 1. The counts are equal after oversampling."""
        return (
            self.training.trained
            if self.group is None
            else self.sampled or (max(self.training.trained),) * 2
        )

    @property
    def class_weights(self) -> np.ndarray:
        """The per-case weights for classes 0 and 1."""
        return np.array(
            compute_class_weights(self.model.classifier.weighting, *self.class_sizes)
        )

    @property
    def prior_log_odds(self) -> float:
        """The log odds of class 1 among the weighted training cases."""
        negatives, positives = self.class_weights * self.class_sizes
        return float(np.log(positives / negatives))

    @property
    def width(self) -> int:
        """The number of features passed to the classifier."""
        return self.projection.width

    def real_sample(self, block: CaseBlock) -> TrainingSample:
        """Return this fit's projected training cases from a block."""
        train_mask = block.trained(self.set_id)
        return TrainingSample(
            self.projection(block.features[train_mask]),
            block.labels[train_mask, self.set_id],
            block.places[train_mask, self.set_id],
        )

    def added_sample(
        self, rows: pa.RecordBatch | pa.Table, projected: np.ndarray
    ) -> TrainingSample:
        """Build a sample from added rows with ``label`` and ``serial``. Synthetic cases rank after the real minority."""
        rank_offset = 0 if self.sampled else min(self.training.trained) - 1
        return TrainingSample(
            projected,
            rows["label"].to_numpy().astype(np.int8),
            rank_offset + rows["serial"].to_numpy(),
        )

    def scored(self, block: CaseBlock) -> np.ndarray:
        """Return a boolean mask of the block's cases to score."""
        return block.members(self.set_id) & (
            self.score_trained | ~block.trained(self.set_id)
        )

    def score_rows(
        self, fit_id: int, block: CaseBlock, result: FitResult
    ) -> pa.RecordBatch:
        """Score the cases selected by ``scored`` and return rows matching ``SCORE_SCHEMA``."""
        scores = result.scores(self.projection(block.features[self.scored(block)]))
        return self.unscored_rows(fit_id, block).append_column(
            "score", pa.array(scores)
        )

    def unscored_rows(self, fit_id: int, block: CaseBlock) -> pa.RecordBatch:
        """Return the same rows as ``score_rows``, without the ``score`` column."""
        score_mask = self.scored(block)
        return pa.record_batch(
            {
                "fit": np.full(score_mask.sum(), fit_id, np.int32),
                "row_id": block.row_ids[score_mask],
                "label": block.labels[score_mask, self.set_id].astype(np.int32),
                "trained": block.trained(self.set_id)[score_mask],
            }
        )


@dataclass(frozen=True)
class FitResult:
    """The result of a fit: coefficients, a forest with normalised gain importances, or an error message."""

    weights: list[float] | None = None
    intercept: float | None = None
    c: float | None = None
    cv_score: float | None = None
    error: str | None = None
    forest: Forest | None = None

    @classmethod
    def from_record(cls, trees: list | None, **fields: object) -> FitResult:
        """Build a result from the fields of an ``OUTCOME_TYPE`` struct."""
        return cls(**fields, forest=Forest.from_records(trees) if trees else None)

    def record(self, with_trees: bool) -> dict:
        """Serialise the result to a dict matching ``OUTCOME_TYPE``."""
        fields = {name: value for name, value in vars(self).items() if name != "forest"}
        return {
            **fields,
            "trees": self.forest.records() if self.forest and with_trees else None,
        }

    def margins(self, projected: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1 for each row."""
        return self.intercept + (
            self.forest.margins(projected) if self.forest else projected @ self.weights
        )

    def scores(self, projected: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return np.exp(-np.logaddexp(0, -self.margins(projected)))


def iter_samples(
    batch: pa.RecordBatch, fits: Mapping[int, FitSpec]
) -> Iterator[tuple[int, TrainingSample]]:
    """Yield each fit's training sample from a batch of stored cases, oversampling tiles or sampler output."""
    if "recipes" in batch.schema.names:
        projections = {fit.group: fit.projection for fit in fits.values()}
        for group, recipes, features in generate_synthetic_cases(batch, projections):
            yield from (
                (fit_id, fit.added_sample(recipes, features))
                for fit_id, fit in fits.items()
                if fit.group == group
            )
        return
    if "serial" not in batch.schema.names:
        yield from _iter_real_samples(CaseBlock.of(batch), fits)
        return
    rows_by_group = {
        group: batch.take(indices)
        for group, indices in group_row_indices(batch["group"])
    }
    for fit_id, fit in fits.items():
        if added_rows := rows_by_group.get(fit.group):
            yield fit_id, fit.added_sample(
                added_rows, to_matrix(added_rows["features"])
            )


def _iter_real_samples(
    block: CaseBlock, fits: Mapping[int, FitSpec]
) -> Iterator[tuple[int, TrainingSample]]:
    """Yield each fit's ``real_sample``, reusing work across consecutive fits with the same set or projection."""
    real_fits = ((fit_id, fit) for fit_id, fit in fits.items() if not fit.sampled)
    for set_id, set_fits in itertools.groupby(real_fits, lambda item: item[1].set_id):
        train_mask = block.trained(set_id)
        projection = None
        features = block.features[train_mask]
        labels = block.labels[train_mask, set_id]
        ranks = block.places[train_mask, set_id]
        for fit_id, fit in set_fits:
            if fit.projection is not projection:
                projection = fit.projection
                sample = TrainingSample(fit.projection(features), labels, ranks)
            yield fit_id, sample


def score_distributed(
    data: TrainingSets, fits: Mapping[int, FitSpec], results: Mapping[int, FitResult]
) -> DataFrame:
    """Compute scores for all successful fits in a single pass over the stored cases."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(CaseBlock.of, batches):
            for fit_id, fit in fits.items():
                if not results[fit_id].error:
                    yield fit.score_rows(fit_id, block, results[fit_id])

    return data.cases.mapInArrow(score_partition, SCORE_SCHEMA)
