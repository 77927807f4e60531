"""Regularised logistic regression, batched over thousands of related problems.

Tuning the penalty by inner cross-validation for every target, fold and model takes about ten
thousand regressions. MLlib would scan the data for each of them in turn. Here they are optimised
jointly, so the whole grid costs about as many passes as a single regression.

When each pass is a Spark job and the Gram matrices fit in a task's memory, Newton's method is used, as it needs a tenth
of the passes. Otherwise a quasi-Newton method with cheaper iterations is used. Both run to convergence.

On very large datasets, early iterations approximate the Gram matrix from a subsample, which works as well at a fraction
of the cost. The loss and gradient are always computed on all cases, and they alone determine convergence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voxcohort.learning.descent import QuasiNewtonOptimiser
from voxcohort.learning.fits import (
    FitSpec,
    FitResult,
    TrainingSample,
    iter_samples,
    score_distributed,
)
from voxcohort.learning.newton import NewtonOptimiser, propose_step
from voxcohort.learning.sets import CaseBlock, TrainingSets, sum_by_key
from voxcohort.operators.metrics import evaluate
from voxcohort.runtime import CELLS_PER_TASK, compute_partition_count

# Per-sample partial aggregates for logistic regression. They are additive over any partitioning of the cases.

# Sentinel in ``left_out`` for a candidate that trains on all cases.
NO_FOLD = -1
# Small enough to fit in the CPU cache.
_MARGIN_BATCH_SIZE = 24_000
# Per-class subsample size for approximate Gram matrices. Outliers exceed ``_FAR`` times the median squared norm.
_CASES_PER_COEFFICIENT = 100
_LEAST_CASES = 2000
_FAR = 10
# With this many cases per class and coefficient, the inner folds have similar curvature and can share a Gram matrix.
_SHARED_GRAM_MIN_CASES = 20
# Switch from approximate to exact Gram matrices for problems that haven't converged after this many iterations.
_APPROX_GRAM_STEPS = 12
# Beyond these log odds the loss is negligible, and computing it would involve slow subnormal numbers.
_MAX_ABS_MARGIN = {np.dtype(np.float32): 50, np.dtype(np.float64): 500}


@dataclass(frozen=True)
class Candidates:
    """Candidate coefficient vectors for one fit (intercept last), each with its held-out inner fold."""

    coefficients: np.ndarray
    left_out: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds, with one row per candidate."""
        return self.coefficients[:, :-1] @ features.T + self.coefficients[:, -1:]


def squared_size(
    _fit: FitSpec, sample: TrainingSample, _candidates: None
) -> np.ndarray:
    """Return the sum of squared features, used to check whether the other aggregates could overflow."""
    return np.vdot(sample.features, sample.features)


def _exp_neg_abs(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.minimum(np.abs(margins), _MAX_ABS_MARGIN[margins.dtype]))


def _hessian_weights(
    fit: FitSpec, sample: TrainingSample, candidates: Candidates
) -> np.ndarray:
    """Return the second derivative of the loss with respect to the log odds, per candidate and case."""
    train_mask = (
        sample.places % fit.model.classifier.inner_folds != candidates.left_out[:, None]
    )
    features = sample.features_as(candidates.coefficients.dtype)
    odds = _exp_neg_abs(candidates.margins(features))
    return (
        fit.class_weights.astype(features.dtype)[sample.labels]
        * train_mask
        * (odds / (1 + odds) ** 2)
    )


def curvature(
    fit: FitSpec, sample: TrainingSample, candidates: Candidates
) -> np.ndarray:
    """Return the diagonal of the loss Hessian for each candidate."""
    weights = _hessian_weights(fit, sample, candidates)
    return np.column_stack(
        [weights @ sample.features_as(weights.dtype) ** 2, weights.sum(axis=1)]
    )


def loss_and_gradient(
    fit: FitSpec, sample: TrainingSample, candidates: Candidates
) -> np.ndarray:
    """Return each candidate's weighted log loss on its training cases, followed by its gradient."""
    precision = candidates.coefficients.dtype
    inner_folds = fit.model.classifier.inner_folds
    sums = np.zeros((len(candidates.left_out), sample.features.shape[1] + 2))
    case_weights = fit.class_weights.astype(precision)[sample.labels]
    signs = (1 - 2 * sample.labels).astype(precision)
    batch_size = max(1, _MARGIN_BATCH_SIZE // len(sums))
    for start in range(0, len(signs), batch_size):
        batch = slice(start, start + batch_size)
        features = sample.features_as(precision)[batch]
        weights = case_weights[batch]
        if candidates.left_out[0] != NO_FOLD:
            train_mask = (
                sample.places[batch] % inner_folds != np.arange(inner_folds)[:, None]
            )
            weights = (weights * train_mask)[candidates.left_out]
        signed_margins = candidates.margins(features) * signs[batch]
        odds = _exp_neg_abs(signed_margins)
        losses = np.maximum(signed_margins, 0) + np.log1p(odds)
        residuals = (
            weights * signs[batch] * (np.maximum(odds, signed_margins > 0) / (1 + odds))
        )
        sums[:, 0] += np.vecdot(weights, losses)
        sums[:, 1:-1] += residuals @ features
        sums[:, -1] += residuals.sum(axis=1)
    return sums


def loss_gradient_and_gram(
    fit: FitSpec, sample: TrainingSample, candidates: Candidates
) -> np.ndarray:
    """Return each candidate's ``loss_and_gradient``, followed by the upper triangle of its loss Hessian."""
    grams = _compute_gram_matrices(sample, _hessian_weights(fit, sample, candidates))
    return np.hstack([loss_and_gradient(fit, sample, candidates), grams])


def _compute_gram_matrices(
    sample: TrainingSample, case_weights: np.ndarray
) -> np.ndarray:
    design = np.column_stack([sample.features, np.ones(len(sample.labels))])
    upper_mask = ~np.tri(design.shape[1], k=-1, dtype=bool)
    grams = []
    buffer = np.empty_like(design)
    for weights in case_weights:
        active_rows = slice(None) if (weights > 0).all() else weights > 0
        sqrt_weights = np.sqrt(weights[active_rows])[:, None]
        weighted = np.multiply(
            design[active_rows], sqrt_weights, out=buffer[: len(sqrt_weights)]
        )
        grams.append((weighted.T @ weighted)[upper_mask])
    return np.array(grams)


def _subsample_strides(fit: FitSpec) -> np.ndarray:
    """Return the per-class subsampling stride used to approximate the Gram matrix."""
    return np.maximum(
        np.array(fit.class_sizes)
        // (_CASES_PER_COEFFICIENT * (fit.width + 1) + _LEAST_CASES),
        1,
    )


def _can_approximate_gram(fit: FitSpec) -> bool:
    """Return whether there are enough cases for an approximate Gram matrix to replace the exact per-fold ones."""
    return _subsample_strides(fit).max() > 1 or min(fit.class_sizes) >= max(
        _SHARED_GRAM_MIN_CASES * (fit.width + 1), _LEAST_CASES
    )


def loss_gradient_and_approx_gram(
    fit: FitSpec, sample: TrainingSample, request: tuple[Candidates, np.ndarray]
) -> np.ndarray:
    """Return ``loss_and_gradient`` for all candidates, then approximate Gram upper triangles for the given indices.

    All folds of a strength share one Gram matrix. Outliers contribute the most curvature, so they are always included.
    """
    (candidates, gram_indices), folds = request, fit.model.classifier.inner_folds
    sq_norms = np.vecdot(sample.features, sample.features)
    strides = np.where(
        sq_norms > _FAR * (np.median(sq_norms) if len(sq_norms) else 0),
        1,
        _subsample_strides(fit)[sample.labels],
    )
    mask = sample.places // folds % strides == 0
    subsample = TrainingSample(
        sample.features[mask], sample.labels[mask], sample.places[mask]
    )
    gram_candidates = Candidates(
        candidates.coefficients[gram_indices], np.full(len(gram_indices), NO_FOLD)
    )
    train_fraction = 1 if candidates.left_out[0] == NO_FOLD else 1 - 1 / folds
    grams = _compute_gram_matrices(
        subsample,
        _hessian_weights(fit, subsample, gram_candidates)
        * (train_fraction * strides[mask]),
    )
    return np.append(loss_and_gradient(fit, sample, candidates), grams)


# Gradient tolerances for convergence, relative to the objective, for inner folds and final fits respectively.
_FOLD_TOLERANCE, _FINAL_TOLERANCE = 1e-5, 1e-9
# Limits on the sum of squared features: to avoid float64 overflow, and to allow a float32 warm start.
_LARGEST_SQUARES, _TAME_SQUARES = 1e200, 1e12
_SINGLE_PRECISION_STEPS = 200
# Coefficients optimised jointly in one distributed batch; each needs about 250 bytes of optimiser state.
_MAX_COEFFICIENTS_PER_BATCH = 1_000_000
# Budget for the total number of Gram matrix entries that a task aggregates in one pass.
_GRAM_ENTRIES = 16_000_000
# Values held in memory per score while ranking a fold, and scores ranked per task (one fold at a time).
_NUMBERS_PER_SCORE = 4
_SCORES_PER_TASK = 8_000_000


class TrainingDataset(Protocol):
    """Local or distributed training data for several fits, keyed by fit number."""

    def total(
        self, requests: Mapping[int, Candidates | None], aggregate_fn: Callable
    ) -> Mapping[int, np.ndarray]:
        """Return the flattened sum of ``aggregate_fn(fit, sample, request)`` over each requested fit's samples."""

    def minimise(
        self, problems: _ProblemsByFit, tolerance: float, float32_fit_ids: Iterable[int]
    ) -> _ProblemsByFit:
        """Solve the problems. The fits in ``float32_fit_ids`` have features small enough for single precision."""

    def validate(
        self, candidates: Mapping[int, Candidates]
    ) -> Mapping[int, np.ndarray]:
        """Return each candidate's criterion on its held-out fold, or NaN where it is undefined."""


@dataclass(frozen=True)
class _RegressionProblems:
    """The regressions of one fit: their strengths, their current coefficients and whether all have converged."""

    strengths: np.ndarray
    reached: Candidates
    converged: bool = False

    @classmethod
    def of(
        cls, fit: FitSpec, strengths: Sequence[float], folds: Sequence[int]
    ) -> _RegressionProblems:
        initial = np.zeros((len(strengths) * len(folds), fit.width + 1))
        return cls(
            np.repeat(sorted(strengths), len(folds)),
            Candidates(initial, np.tile(folds, len(strengths))),
        )

    def refit(self, strength: float) -> _RegressionProblems:
        """Return the regression on all cases for ``strength``, warm-started from the mean of its fold solutions."""
        initial = self.reached.coefficients[self.strengths == strength].mean(
            axis=0, keepdims=True
        )
        return _RegressionProblems(
            np.array([strength]), Candidates(initial, np.array([NO_FOLD]))
        )


_ProblemsByFit = Mapping[int, _RegressionProblems]


def _fit(
    cases: TrainingDataset, fits: Mapping[int, FitSpec], from_folds: bool = False
) -> dict[int, FitResult]:
    """Tune each fit's penalty by inner cross-validation if it has several strengths, then fit on all its cases.

    A fit returns an error result unless all of its regressions converge. With ``from_folds``, the final
    regression is warm-started from the inner-fold solutions, which saves passes.
    """
    sq_norms = {
        number: total[0]
        for number, total in cases.total(dict.fromkeys(fits), squared_size).items()
    }
    results, selected, cv_problems = {}, {}, {}
    for number, fit in fits.items():
        classifier = fit.model.classifier
        results[number] = FitResult(
            error=f"the fit failed: it didn't converge in {classifier.max_steps} steps"
        )
        if not sq_norms[number] < _LARGEST_SQUARES:
            results[number] = FitResult(
                error="the fit failed: the scaled features are too large"
            )
        elif len(classifier.strengths) == 1:
            selected[number] = classifier.strengths[0], None
        else:
            cv_problems[number] = _RegressionProblems.of(
                fit, classifier.strengths, range(classifier.inner_folds)
            )
    cv_problems = cases.minimise(
        cv_problems,
        _FOLD_TOLERANCE,
        [number for number in cv_problems if sq_norms[number] < _TAME_SQUARES],
    )
    selected |= _select_regularisation_strengths(
        cases,
        {
            number: problems
            for number, problems in cv_problems.items()
            if problems.converged
        },
    )
    final_problems = {
        number: _RegressionProblems.of(fits[number], [c], [NO_FOLD])
        for number, (c, _) in selected.items()
    }
    if from_folds:
        final_problems |= {
            number: cv_problems[number].refit(c)
            for number, (c, _) in selected.items()
            if number in cv_problems
        }
    for number, problem in cases.minimise(final_problems, _FINAL_TOLERANCE, ()).items():
        if problem.converged:
            *weights, intercept = problem.reached.coefficients[0].tolist()
            results[number] = FitResult(weights, intercept, *selected[number])
    return results


def _select_regularisation_strengths(
    cases: TrainingDataset, solved: Mapping[int, _RegressionProblems]
) -> dict[int, tuple[float, float]]:
    """Return each fit's best strength and its mean inner-fold criterion. Ties go to the smallest strength."""
    selected = {}
    candidates = {number: problems.reached for number, problems in solved.items()}
    for number, cv_scores in cases.validate(candidates).items() if candidates else ():
        folds = candidates[number].left_out.max() + 1
        mean_scores = (
            np.ma.masked_invalid(cv_scores.reshape(-1, folds)).mean(axis=1).filled(0)
        )
        best_index = mean_scores.round(12).argmax()
        selected[number] = float(solved[number].strengths[best_index * folds]), float(
            mean_scores[best_index]
        )
    return selected


def _quasi_newton(
    cases: TrainingDataset,
    fits: Mapping[int, FitSpec],
    problems: _ProblemsByFit,
    tolerance: float,
    float32_fit_ids: Iterable[int],
) -> _ProblemsByFit:
    """Warm-start eligible fits in float32 at half the cost, then run all fits to convergence in float64."""
    warm_starts = _descend(
        cases,
        fits,
        {number: problems[number] for number in float32_fit_ids},
        np.float32,
        tolerance,
    )
    return _descend(cases, fits, {**problems, **warm_starts}, np.float64, tolerance)


def _newton(
    cases: CasesInCluster, problems: _ProblemsByFit, tolerance: float
) -> _ProblemsByFit:
    """Run Newton's method. Each pass sums the active problems' Gram matrices, and the reduce tasks compute the steps."""
    classifiers = {number: cases.fits[number].model.classifier for number in problems}
    optimisers = {
        number: NewtonOptimiser(
            problem.reached.coefficients, tolerance, classifiers[number].max_steps
        )
        for number, problem in problems.items()
    }
    iteration = 0
    while active := {
        number: optimiser.open
        for number, optimiser in optimisers.items()
        if optimiser.open.size
    }:
        trials = {
            n: Candidates(optimisers[n].trial, problems[n].reached.left_out[indices])
            for n, indices in active.items()
        }
        penalties = {
            n: (problems[n].strengths[indices], classifiers[n].l1_ratio)
            for n, indices in active.items()
        }
        approx_fit_ids = {
            n
            for n in trials
            if iteration < _APPROX_GRAM_STEPS and _can_approximate_gram(cases.fits[n])
        }
        gram_indices = {
            n: np.unique(penalties[n][0], return_index=True)[1] for n in approx_fit_ids
        }
        requests_by_pass, n_entries = {}, 0
        for n, trial in trials.items():
            n_entries += _count_gram_entries(
                cases.fits[n], len(gram_indices.get(n, trial.left_out))
            )
            requests_by_pass.setdefault(n_entries // _GRAM_ENTRIES, {})[n] = (
                trial,
                gram_indices.get(n),
            )
        for requests in requests_by_pass.values():
            for number, proposals in cases.total(
                requests, _compute_newton_sums, partial(_steps, requests, penalties)
            ).items():
                optimisers[number].advance(proposals.reshape(len(active[number]), -1))
        iteration += 1
    return {
        n: _RegressionProblems(
            problem.strengths,
            Candidates(optimisers[n].solution, problem.reached.left_out),
            optimisers[n].converged.all(),
        )
        for n, problem in problems.items()
    }


_GramRequest = tuple[Candidates, np.ndarray | None]


def _count_gram_entries(fit: FitSpec, n_matrices: int) -> int:
    return n_matrices * (fit.width + 1) * (fit.width + 2) // 2


def _compute_newton_sums(
    fit: FitSpec, sample: TrainingSample, request: _GramRequest
) -> np.ndarray:
    """Compute the losses, gradients and Gram matrices, deduplicating identical candidates first.

    Duplicates are common: all strengths start from the same point, and the most heavily regularised stay there.
    """
    (candidates, gram_indices), index_by_key = request, {}
    keys = zip(
        map(np.ndarray.tobytes, candidates.coefficients),
        candidates.left_out.tolist(),
        strict=True,
    )
    inverse = np.array(
        [index_by_key.setdefault(key, len(index_by_key)) for key in keys]
    )
    first_indices = np.unique(inverse, return_index=True)[1]
    distinct = Candidates(
        candidates.coefficients[first_indices], candidates.left_out[first_indices]
    )
    if gram_indices is None:
        return loss_gradient_and_gram(fit, sample, distinct)[inverse]
    gram_indices, gram_inverse = np.unique(inverse[gram_indices], return_inverse=True)
    aggregates = loss_gradient_and_approx_gram(fit, sample, (distinct, gram_indices))
    sums, grams = np.split(
        aggregates, [distinct.coefficients.size + len(first_indices)]
    )
    return np.append(
        sums.reshape(len(first_indices), -1)[inverse],
        grams.reshape(len(gram_indices), -1)[gram_inverse],
    )


def _steps(
    requests: Mapping[int, _GramRequest],
    penalties: Mapping[int, tuple[np.ndarray, float]],
    number: int,
    total: np.ndarray,
) -> np.ndarray:
    (trials, gram_indices), (strengths, l1_ratio) = requests[number], penalties[number]
    points = trials.coefficients
    if gram_indices is not None:
        sums, grams = np.split(total, [points.size + len(points)])
        shared_grams = grams.reshape(len(gram_indices), -1)[
            strengths[gram_indices].searchsorted(strengths)
        ]
        total = np.hstack([sums.reshape(len(points), -1), shared_grams])
    penalty_mask = np.append(np.ones(points.shape[1] - 1), 0)
    step_inputs = zip(
        points,
        total.reshape(len(points), -1),
        penalty_mask / strengths[:, None],
        strict=True,
    )
    return np.array(
        [
            propose_step(point, sums, l1_ratio * penalty, (1 - l1_ratio) * penalty)
            for point, sums, penalty in step_inputs
        ]
    )


def _descend(
    cases: TrainingDataset,
    fits: Mapping[int, FitSpec],
    problems: Mapping[int, _RegressionProblems],
    precision: type,
    tolerance: float,
) -> dict[int, _RegressionProblems]:
    """Continue optimising all ``problems`` in one quasi-Newton batch, left-padding fits that have fewer features."""
    if not problems:
        return {}
    fit_ids = list(problems)
    width = max(fits[number].width for number in problems) + 1
    offsets = np.cumsum([0, *[len(problem.strengths) for problem in problems.values()]])
    (l1, l2, initial), max_steps = np.zeros((3, offsets[-1], width)), np.zeros(
        offsets[-1]
    )
    for number, (start, stop) in zip(fit_ids, pairwise(offsets), strict=True):
        classifier, problem, n_columns = (
            fits[number].model.classifier,
            problems[number],
            fits[number].width + 1,
        )
        l1[start:stop, -n_columns:-1] = classifier.l1_ratio / problem.strengths[:, None]
        l2[start:stop, -n_columns:-1] = (1 - classifier.l1_ratio) / problem.strengths[
            :, None
        ]
        initial[start:stop, -n_columns:] = problem.reached.coefficients
        max_steps[start:stop] = (
            classifier.max_steps if precision is np.float64 else _SINGLE_PRECISION_STEPS
        )
    left_out = np.concatenate(
        [problem.reached.left_out for problem in problems.values()]
    )
    optimiser = QuasiNewtonOptimiser(
        l1, l2, initial, tolerance, 100 * np.finfo(precision).eps, max_steps
    )
    while optimiser.open.size:
        row_ranges = zip(
            fit_ids,
            pairwise(np.searchsorted(optimiser.open, offsets).tolist()),
            strict=True,
        )
        slices = {
            n: np.s_[start:stop, -fits[n].width - 1 :]
            for n, (start, stop) in row_ranges
            if start < stop
        }
        points, folds = optimiser.trial.astype(precision), left_out[optimiser.open]
        trials = {
            number: Candidates(points[fit_slice], folds[fit_slice[0]])
            for number, fit_slice in slices.items()
        }
        losses, (gradients, curvatures) = np.zeros(len(points)), np.zeros(
            (2, *points.shape)
        )
        if optimiser.wants_curvature:
            for number, total in cases.total(trials, curvature).items():
                curvatures[slices[number]] = total.reshape(
                    trials[number].coefficients.shape
                )
            optimiser.rescale(curvatures)
        for number, total in cases.total(trials, loss_and_gradient).items():
            sums = total.reshape(len(trials[number].left_out), -1)
            losses[slices[number][0]], gradients[slices[number]] = (
                sums[:, 0],
                sums[:, 1:],
            )
        optimiser.advance(losses, gradients)
    return {
        number: _RegressionProblems(
            problems[number].strengths,
            Candidates(
                optimiser.solution[start:stop, -fits[number].width - 1 :],
                left_out[start:stop],
            ),
            optimiser.converged[start:stop].all(),
        )
        for number, (start, stop) in zip(fit_ids, pairwise(offsets), strict=True)
    }


@dataclass(frozen=True)
class CasesInCluster:
    """Distributed training data, both original and resampled. Each request is one Spark pass shared by all fits."""

    tables: Sequence[DataFrame]
    fits: Mapping[int, FitSpec]
    n_rows: int

    def total(
        self,
        requests: Mapping[int, Candidates | _GramRequest | None],
        aggregate_fn: Callable,
        finish: Callable | None = None,
    ) -> Mapping[int, np.ndarray]:
        fits = {number: self.fits[number] for number in requests}

        def aggregate_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            return (
                (n, aggregate_fn(fits[n], sample, requests[n]))
                for n, sample in iter_samples(batch, fits)
            )

        return sum_by_key(
            *[(df, aggregate_batch) for df in self._tables_of(fits)],
            keys=len(fits),
            finish=finish,
        )

    def minimise(
        self, problems: _ProblemsByFit, tolerance: float, float32_fit_ids: Iterable[int]
    ) -> _ProblemsByFit:
        entry_counts = [
            _count_gram_entries(self.fits[n], len(problem.strengths))
            for n, problem in problems.items()
        ]
        can_approximate = any(_can_approximate_gram(self.fits[n]) for n in problems)
        if (
            max(entry_counts) if can_approximate else sum(entry_counts)
        ) <= _GRAM_ENTRIES:
            return _newton(self, problems, tolerance)
        return _quasi_newton(self, self.fits, problems, tolerance, float32_fit_ids)

    def validate(
        self, candidates: Mapping[int, Candidates]
    ) -> Mapping[int, np.ndarray]:
        fits = {number: self.fits[number] for number in candidates}
        max_fold_size = max(
            sum(fit.class_sizes) // fit.model.classifier.inner_folds
            for fit in fits.values()
        )
        fold_fits_in_task = _NUMBERS_PER_SCORE * max_fold_size <= CELLS_PER_TASK.of(
            self.tables[0]
        )
        cv_scores = {
            number: np.full(len(fit_candidates.left_out), np.nan)
            for number, fit_candidates in candidates.items()
        }
        for number, candidate, auc in (
            self._areas_of_blocks if fold_fits_in_task else self._areas_of_rows
        )(fits, candidates):
            cv_scores[number][candidate] = auc
        return cv_scores

    def _tables_of(self, fits: Mapping[int, FitSpec]) -> Sequence[DataFrame]:
        """Return the tables to scan. The resampled data is larger than the original, so skip it unless a fit uses it."""
        return (
            self.tables
            if any(fit.group is not None for fit in fits.values())
            else self.tables[:1]
        )

    def _areas_of_blocks(
        self, fits: Mapping[int, FitSpec], candidates: Mapping[int, Candidates]
    ) -> Iterable[tuple]:
        """Compute each candidate's AUC by ranking its held-out fold within a single task.

        A grid scores every case about a thousand times, so scores are shuffled as packed binary blocks.
        """

        def score_held_out_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for number, sample in (
                entry for batch in batches for entry in iter_samples(batch, fits)
            ):
                fit_candidates = candidates[number]
                held_out_masks = (
                    sample.places % fits[number].model.classifier.inner_folds
                    == fit_candidates.left_out[:, None]
                )
                margins_and_masks = zip(
                    fit_candidates.margins(sample.features), held_out_masks, strict=True
                )
                scores = [
                    margins[mask].tobytes() for margins, mask in margins_and_masks
                ]
                keys = {
                    "fit": np.full(len(scores), number),
                    "candidate": np.arange(len(scores)),
                }
                labels = [sample.labels[mask].tobytes() for mask in held_out_masks]
                yield pa.record_batch({**keys, "labels": labels, "scores": scores})

        def compute_candidate_auc(blocks: pa.Table) -> pa.Table:
            scores, labels = (
                b"".join(blocks[name].to_pylist()) for name in ("scores", "labels")
            )
            criterion = fits[blocks["fit"][0].as_py()].model.classifier.criterion
            auc = _compute_auc(
                criterion, np.frombuffer(scores), np.frombuffer(labels, np.int8)
            )
            return (
                blocks.select(["fit", "candidate"])
                .slice(0, 1)
                .append_column("area", [[float(auc)]])
            )

        schema = "fit bigint, candidate bigint, labels binary, scores binary"
        blocks_df = reduce(
            DataFrame.union,
            [
                df.mapInArrow(score_held_out_blocks, schema)
                for df in self._tables_of(fits)
            ],
        )
        n_scores = sum(
            sum(fit.class_sizes) * len(fit.model.classifier.strengths)
            for fit in fits.values()
        )
        n_partitions = max(
            compute_partition_count(blocks_df.sparkSession),
            n_scores // _SCORES_PER_TASK,
        )
        by_candidate = blocks_df.repartition(n_partitions, "fit", "candidate").groupBy(
            "fit", "candidate"
        )
        return by_candidate.applyInArrow(
            compute_candidate_auc, "fit bigint, candidate bigint, area double"
        ).collect()

    def _areas_of_rows(
        self, fits: Mapping[int, FitSpec], candidates: Mapping[int, Candidates]
    ) -> Iterable[tuple]:
        """Compute each candidate's AUC with distributed ranking, for folds too large for a single task."""

        def score_held_out_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for number, sample in (
                entry for batch in batches for entry in iter_samples(batch, fits)
            ):
                folds = sample.places % fits[number].model.classifier.inner_folds
                candidate_indices, case_indices = np.nonzero(
                    folds == candidates[number].left_out[:, None]
                )
                scores = candidates[number].margins(sample.features)[
                    candidate_indices, case_indices
                ]
                keys = {
                    "fit": np.full_like(case_indices, number),
                    "candidate": candidate_indices,
                }
                yield pa.record_batch(
                    {**keys, "label": sample.labels[case_indices], "score": scores}
                )

        schema = "fit bigint, candidate bigint, label tinyint, score double"
        scores_df = reduce(
            DataFrame.union,
            [
                df.mapInArrow(score_held_out_rows, schema)
                for df in self._tables_of(fits)
            ],
        )
        metrics_df = evaluate(scores_df, ["fit", "candidate"], largest=self.n_rows)
        rows = metrics_df.select("fit", "candidate", "roc_auc", "pr_auc").collect()
        return [
            (row.fit, row.candidate, row[fits[row.fit].model.classifier.criterion])
            for row in rows
        ]


def _batch_fits(fits: Mapping[int, FitSpec]) -> Iterable[dict[int, FitSpec]]:
    batches, n_coefficients = {}, 0
    for number, fit in fits.items():
        n_coefficients += (
            fit.width
            * len(fit.model.classifier.strengths)
            * fit.model.classifier.inner_folds
        )
        batches.setdefault(n_coefficients // _MAX_COEFFICIENTS_PER_BATCH, {})[
            number
        ] = fit
    return batches.values()


def fit_logistic_in_cluster(
    data: TrainingSets, added: Sequence[DataFrame], fits: Mapping[int, FitSpec]
) -> tuple[dict[int, FitResult], DataFrame]:
    """Fit models on distributed training sets of any size and return the models and their scores."""
    cases = CasesInCluster([data.cases.persist(), *added], fits, data.n_rows)
    results = {}
    try:
        for batch in _batch_fits(fits):
            results |= _fit(cases, batch, from_folds=True)
    finally:
        data.cases.unpersist()
    return results, score_distributed(data, fits, results)


@dataclass(frozen=True)
class LocalTrainingDataset:
    """The complete training samples for a few fits, held in the memory of the task that fits them."""

    fits: Mapping[int, FitSpec]
    samples: Mapping[int, TrainingSample]

    def total(
        self, requests: Mapping[int, Candidates | None], aggregate_fn: Callable
    ) -> Mapping[int, np.ndarray]:
        return {
            n: aggregate_fn(self.fits[n], self.samples[n], request).ravel()
            for n, request in requests.items()
        }

    def minimise(
        self, problems: _ProblemsByFit, tolerance: float, float32_fit_ids: Iterable[int]
    ) -> _ProblemsByFit:
        return _quasi_newton(self, self.fits, problems, tolerance, float32_fit_ids)

    def validate(
        self, candidates: Mapping[int, Candidates]
    ) -> Mapping[int, np.ndarray]:
        cv_scores = {}
        for number, fit_candidates in candidates.items():
            classifier, sample = (
                self.fits[number].model.classifier,
                self.samples[number],
            )
            held_out_masks = (
                sample.places % classifier.inner_folds
                == fit_candidates.left_out[:, None]
            )
            margins_and_masks = zip(
                fit_candidates.margins(sample.features), held_out_masks, strict=True
            )
            aucs = [
                _compute_auc(classifier.criterion, margins[mask], sample.labels[mask])
                for margins, mask in margins_and_masks
            ]
            cv_scores[number] = np.array(aucs)
        return cv_scores


def _compute_auc(criterion: str, margins: np.ndarray, labels: np.ndarray) -> float:
    """Compute the PR AUC or ROC AUC, matching the definitions in ``metrics.evaluate``."""
    negatives, positives = (np.sort(-margins[labels == label]) for label in (0, 1))
    false_positives = negatives.searchsorted(positives, "right")
    if criterion == "pr_auc":
        true_positives = positives.searchsorted(positives, "right")
        return (
            (true_positives / (true_positives + false_positives)).mean()
            if positives.size
            else np.nan
        )
    discordant_counts = (false_positives + negatives.searchsorted(positives)) / 2
    return (
        1 - discordant_counts.mean() / negatives.size
        if positives.size and negatives.size
        else np.nan
    )


def fit_logistic_in_task(
    fits: Mapping[int, FitSpec],
    samples: Mapping[int, TrainingSample],
    _block: CaseBlock,
) -> dict[int, FitResult]:
    """Fit models within a single task from their complete in-memory training samples."""
    return _fit(LocalTrainingDataset(fits, samples), fits)
