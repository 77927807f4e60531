"""Gradient boosting for multiple models at once, with each tree trained on its model's full training set.

Cases are binned once and are not shuffled again during training. For each tree level, one Spark pass aggregates the
gradient histograms of all models, the task that reduces a model's histograms finds its best splits, and only those
splits are collected to the driver.

Each pass is a Spark job, so 300 trees of depth 6 need 1,800 jobs. A cohort whose row count is known and that fits in
one task is therefore trained model-parallel instead; see ``by_model``. Larger cohorts are also trained model-parallel
after binning, provided each model's bins fit in one task. Sums are exact, so all three strategies give identical trees.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, inline, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxcohort.learning.fits import (
    OUTCOME_TYPE,
    SCORE_SCHEMA,
    FitSpec,
    FitResult,
    TrainingSample,
    iter_samples,
    score_distributed,
)
from voxcohort.learning.sets import CaseBlock, TrainingSets, sum_by_key
from voxcohort.learning.trees import (
    NUM_BINS,
    LEAF_PENALTY,
    MIN_CURVATURE,
    NO_SPLIT,
    BinnedRows,
    Forest,
    PackedRows,
    compute_bin_edges,
    find_best_splits,
    iter_batch_slices,
    compute_grad_hess,
    to_bins,
)
from voxcohort.matrices import from_bytes, to_bytes, to_list_array, to_matrix
from voxcohort.runtime import CELLS_PER_TASK, materialize, compute_partition_count

_MIN_SPLIT_GAIN = 1e-6
_BLOCK_SCHEMA = "model int, bins binary, labels binary, margins binary"
# Each pass reapplies the trees added since the last checkpoint, so checkpoint the margins after this many trees.
_CHECKPOINT_INTERVAL = 10
# Training a model needs its packed bins plus this many numbers per case, within a memory budget of a few matrices.
_NUMBERS_PER_CASE, _MATRICES_PER_TASK = 5, 3


@dataclass(frozen=True)
class _TreeBatch:
    """One tree per model, stored as per-level splits and leaf values. The root of model m is node m."""

    levels: Sequence[np.ndarray]
    leaves: np.ndarray


class BinnedDataset(Protocol):
    """Binned training cases and current margins (log odds) for multiple models, either local or distributed."""

    def best_cuts(self, levels: Sequence[np.ndarray], nodes: np.ndarray) -> np.ndarray:
        """Run ``find_best_splits`` on the full histograms of the sorted ``nodes`` directly below ``levels``."""

    def add(self, trees: _TreeBatch) -> None:
        """Update the margins with one completed tree per model."""


def boost(
    cases: BinnedDataset, fits: Mapping[int, FitSpec], edges: Sequence[np.ndarray]
) -> dict[int, FitResult]:
    """Run second-order boosting for fits that share a classifier. Result weights are normalised gain importances."""
    params = next(iter(fits.values())).model.classifier
    n_models = len(fits)
    splits = np.empty((n_models, params.trees, (1 << params.depth) - 1), np.int32)
    leaves = np.empty((n_models, params.trees, 1 << params.depth))
    gains = np.zeros((n_models, max(map(len, edges))))
    for tree_idx in range(params.trees):
        levels, leaf_sums = _grow_trees(cases, params.depth, gains)
        tree_batch = _TreeBatch(
            levels, -params.rate * leaf_sums[:, 0] / (leaf_sums[:, 1] + LEAF_PENALTY)
        )
        cases.add(tree_batch)
        splits[:, tree_idx] = np.hstack(
            [level.reshape(n_models, -1) for level in levels]
        )
        leaves[:, tree_idx] = tree_batch.leaves.reshape(n_models, -1)
    results = {}
    for model_idx, (fit_id, fit) in enumerate(fits.items()):
        forest = Forest(
            splits[model_idx] // NUM_BINS,
            edges[model_idx].take(splits[model_idx]),
            leaves[model_idx],
        )
        model_gains = gains[model_idx, : fit.width]
        results[fit_id] = FitResult(
            (model_gains / (model_gains.sum() or 1)).tolist(),
            fit.prior_log_odds,
            forest=forest,
        )
    return results


def _grow_trees(
    cases: BinnedDataset, depth: int, gains: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Grow one tree per model, updating ``gains`` in place. Return per-level splits and leaf gradient/Hessian sums."""
    nodes = np.arange(len(gains))
    levels = []
    sums = np.zeros((len(gains), 2))
    for level in range(depth):
        best = cases.best_cuts(levels, nodes) if len(nodes) else np.zeros((0, 6))
        sums[nodes] = best[:, 4:]
        parents = nodes[best[:, 1] > _MIN_SPLIT_GAIN]
        best = best[best[:, 1] > _MIN_SPLIT_GAIN]
        splits = np.full(len(sums), NO_SPLIT)
        left_sums = sums.copy()
        splits[parents], left_sums[parents] = best[:, 0], best[:, 2:4]
        np.add.at(gains, (parents >> level, splits[parents] // NUM_BINS), best[:, 1])
        levels.append(splits)
        sums = np.hstack([left_sums, sums - left_sums]).reshape(-1, 2)
        children = (2 * parents[:, None] + [0, 1]).ravel()
        nodes = children[sums[children, 1] >= 2 * MIN_CURVATURE]
    return levels, sums


def fit_trees_in_cluster(
    data: TrainingSets, added: Sequence[DataFrame], fits: Mapping[int, FitSpec]
) -> tuple[dict[int, FitResult], DataFrame]:
    """Fit boosted trees on training sets of any size and return the fitted models and their scores."""
    models = dict(enumerate(fits.values()))
    edges = _compute_bin_edges_distributed(data, models)

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model_idx, sample in (
            item for batch in batches for item in iter_samples(batch, models)
        ):
            if len(sample.labels):
                margins = np.full(len(sample.labels), models[model_idx].prior_log_odds)
                yield _TrainingBlock(
                    model_idx,
                    to_bins(sample.features, edges[model_idx]),
                    sample.labels,
                    margins,
                ).row()

    blocks = reduce(
        DataFrame.union,
        [df.mapInArrow(bin_partition, _BLOCK_SCHEMA) for df in (data.cases, *added)],
    )
    if max(
        map(_estimate_task_cells, fits.values())
    ) <= _MATRICES_PER_TASK * CELLS_PER_TASK.of(blocks):
        return _boost_model_parallel(data, blocks, fits, edges)
    # Give each model its own range of partitions, so each task emits a few histograms that each cover many rows.
    n_partitions = compute_partition_count(blocks.sparkSession)
    partition_id = floor(
        (col("model") * n_partitions + pmod(xxhash64("bins"), lit(n_partitions)))
        / len(models)
    ).cast("int")
    results = boost(
        CasesInCluster(
            materialize(blocks.repartitionById(n_partitions, partition_id)), models
        ),
        fits,
        edges,
    )
    return results, score_distributed(data, fits, results)


def _estimate_task_cells(fit: FitSpec) -> int:
    """Estimate the cells a task needs to train one model: its cases plus two levels of histograms."""
    histogram_cells = (2 * NUM_BINS * fit.width) << fit.model.classifier.depth
    return (
        sum(fit.class_sizes) * (PackedRows.words_for(fit.width) + _NUMBERS_PER_CASE)
        + histogram_cells
    )


def _boost_model_parallel(
    data: TrainingSets,
    blocks: DataFrame,
    fits: Mapping[int, FitSpec],
    edges: Sequence[np.ndarray],
) -> tuple[dict[int, FitResult], DataFrame]:
    """Train each model in a single task from its binned features, which are much smaller than the raw cohort.

    The same task scores the model's fold, so the trees for a search's many folds are never collected to the driver.
    """
    fit_ids = list(fits)
    schema = StructType.fromDDL(
        f"number int, outcome {OUTCOME_TYPE}, scores array<struct<{SCORE_SCHEMA}>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def train_and_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for (model_idx, is_training), model_rows in itertools.groupby(
            rows, lambda row: (row["model"], row["scored"] is None)
        ):
            fit_id = fit_ids[model_idx]
            fit = fits[fit_ids[model_idx]]
            if is_training:
                chunks = (
                    (
                        np.frombuffer(row["bins"], np.uint8),
                        np.frombuffer(row["labels"], np.int8),
                    )
                    for row in model_rows
                )
                result = boost(
                    SingleModelBinnedDataset(fit, chunks),
                    {model_idx: fit},
                    [edges[model_idx]],
                )[model_idx]
                record = result.record(with_trees=fit.training.fold < 0)
                yield pa.record_batch([[fit_id], [record], [[]]], schema=arrow_schema)
                continue
            for row in model_rows:
                # Split thresholds are bin edges, so a bin's upper edge reaches the same leaf as every value in the bin.
                bins = np.frombuffer(row["bins"], np.uint8).reshape(-1, fit.width)
                scores = pa.array(
                    result.scores(edges[model_idx][np.arange(fit.width), bins])
                )
                (scored_batch,) = (
                    from_bytes(pa.scalar(row["scored"]))
                    .append_column("score", scores)
                    .to_batches()
                )
                score_list = pa.ListArray.from_arrays(
                    [0, len(scored_batch)], scored_batch.to_struct_array()
                )
                yield pa.record_batch(
                    [[fit_id], [None], score_list], schema=arrow_schema
                )

    input_df = blocks.drop("margins").unionByName(
        _build_fold_blocks(data, fits, edges), allowMissingColumns=True
    )
    sorted_df = input_df.repartitionById(len(fits), "model").sortWithinPartitions(
        "model", col("scored").isNotNull()
    )
    fitted_df = materialize(sorted_df.mapInArrow(train_and_score, schema))
    records = (
        fitted_df.where(col("outcome").isNotNull())
        .select("number", "outcome")
        .toArrow()
        .to_pylist()
    )
    results = {
        row["number"]: FitResult.from_record(**row["outcome"]) for row in records
    }
    scores_df = fitted_df.select(inline("scores"))
    refits = {fit_id: fit for fit_id, fit in fits.items() if fit.training.fold < 0}
    return results, (
        scores_df.unionByName(score_distributed(data, refits, results))
        if refits
        else scores_df
    )


def _build_fold_blocks(
    data: TrainingSets, fits: Mapping[int, FitSpec], edges: Sequence[np.ndarray]
) -> DataFrame:
    """Build the scoring input for each fold's ``model``: its cases' ``bins`` and their serialised rows (``scored``)."""
    fold_fits = {
        model_idx: item
        for model_idx, item in enumerate(fits.items())
        if item[1].training.fold >= 0
    }

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(CaseBlock.of, batches):
            for model_idx, (fit_id, fit) in fold_fits.items():
                if len(rows := fit.unscored_rows(fit_id, block)):
                    bins = to_bins(
                        fit.projection(block.features[fit.scored(block)]),
                        edges[model_idx],
                    )
                    columns = {"bins": [bins.tobytes()], "scored": [to_bytes(rows)]}
                    yield pa.record_batch(
                        {"model": pa.array([model_idx], pa.int32()), **columns}
                    )

    return data.cases.where(lit(bool(fold_fits))).mapInArrow(
        bin_partition, "model int, bins binary, scored binary"
    )


def _sample_for_bin_edges(fit: FitSpec, block: CaseBlock) -> np.ndarray:
    """Return a stratified random sample of the block's projected training cases for computing bin edges."""
    class_sizes = np.array(fit.training.trained)
    ranks = block.places[:, fit.set_id]
    quotas = class_sizes * fit.model.classifier.edge_cases / class_sizes.sum()
    return fit.projection(
        block.features[
            block.trained(fit.set_id) & (ranks < quotas[block.labels[:, fit.set_id]])
        ]
    )


def _compute_bin_edges_distributed(
    data: TrainingSets, models: Mapping[int, FitSpec]
) -> list[np.ndarray]:
    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(CaseBlock.of, batches):
            for model_idx, fit in models.items():
                sample = _sample_for_bin_edges(fit, block)
                yield pa.record_batch(
                    {
                        "model": np.full(len(sample), model_idx),
                        "values": to_list_array(sample),
                    }
                )

    def compute_model_edges(sample: pa.Table) -> pa.Table:
        edges = compute_bin_edges(to_matrix(sample["values"]))
        return pa.table(
            {
                "model": sample["model"][:1],
                "values": to_list_array(edges.reshape(1, -1)),
            }
        )

    schema = "model bigint, values array<double>"
    edges_table = (
        data.cases.mapInArrow(sample_partition, schema)
        .groupBy("model")
        .applyInArrow(compute_model_edges, schema)
        .toArrow()
    )
    return [
        np.array(edges, float).reshape(-1, NUM_BINS)
        for edges in edges_table.sort_by("model")["values"].to_pylist()
    ]


@dataclass(frozen=True)
class _TrainingBlock:
    """A block of one model's training cases, serialised as a single row."""

    model: int
    bins: np.ndarray
    labels: np.ndarray
    margins: np.ndarray

    @classmethod
    def all_in(
        cls, batch: pa.RecordBatch, pending_trees: Sequence[_TreeBatch]
    ) -> Iterator[tuple[_TrainingBlock, BinnedRows]]:
        """Deserialise the blocks in a batch and apply ``pending_trees`` to their margins."""
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            labels = np.frombuffer(row["labels"], np.int8)
            margins = np.frombuffer(row["margins"]).copy()
            rows = BinnedRows(
                np.frombuffer(row["bins"], np.uint8).reshape(len(labels), -1)
            )
            for trees in pending_trees:
                margins += trees.leaves.take(
                    rows.descend(np.full(len(labels), row["model"]), *trees.levels)
                )
            yield cls(row["model"], rows.bins, labels, margins), rows

    def row(self) -> pa.RecordBatch:
        columns = {
            name: [getattr(self, name).tobytes()]
            for name in ("bins", "labels", "margins")
        }
        return pa.record_batch({"model": pa.array([self.model], pa.int32()), **columns})


class CasesInCluster:
    """Distributed dataset of materialised binned blocks. Each split search is one Spark pass shared by all models."""

    def __init__(self, blocks: DataFrame, models: Mapping[int, FitSpec]):
        self._blocks, self._newer = blocks, []
        self._weights, self._widths = zip(
            *[(fit.class_weights, fit.width) for fit in models.values()], strict=True
        )

    def best_cuts(self, levels: Sequence[np.ndarray], nodes: np.ndarray) -> np.ndarray:
        pending_trees = self._newer
        weights = self._weights
        widths = self._widths

        def compute_histograms(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[int, np.ndarray]]:
            for block, rows in _TrainingBlock.all_in(batch, pending_trees):
                if len(model_nodes := nodes[nodes >> len(levels) == block.model]):
                    row_nodes = rows.descend(
                        np.full(len(block.labels), block.model), *levels
                    )
                    grad_hess = compute_grad_hess(
                        block.margins, block.labels, weights[block.model][block.labels]
                    )
                    yield block.model, rows.histograms(
                        grad_hess, row_nodes, model_nodes
                    ).view(float)

        def find_model_splits(model_idx: int, histograms: np.ndarray) -> np.ndarray:
            return find_best_splits(
                histograms.view(complex).reshape(-1, NUM_BINS, widths[model_idx])
            )

        splits_by_model = sum_by_key(
            (self._blocks, compute_histograms),
            finish=find_model_splits,
            keys=len(widths),
        )
        return np.concatenate(
            [splits_by_model[model_idx] for model_idx in sorted(splits_by_model)]
        ).reshape(len(nodes), -1)

    def add(self, trees: _TreeBatch) -> None:
        pending_trees = self._newer = [*self._newer, trees]

        def update_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                block.row()
                for batch in batches
                for block, _ in _TrainingBlock.all_in(batch, pending_trees)
            )

        if len(pending_trees) == _CHECKPOINT_INTERVAL:
            self._blocks, self._newer = (
                materialize(self._blocks.mapInArrow(update_margins, _BLOCK_SCHEMA)),
                [],
            )


def fit_trees_in_task(
    fits: Mapping[int, FitSpec], samples: Mapping[int, TrainingSample], block: CaseBlock
) -> dict[int, FitResult]:
    """Fit models with the same feature count in one task, given their full training samples and the full cohort."""
    edges = [
        compute_bin_edges(_sample_for_bin_edges(fit, block)) for fit in fits.values()
    ]
    bins = [
        to_bins(sample.features, model_edges)
        for sample, model_edges in zip(samples.values(), edges, strict=True)
    ]
    return boost(
        LocalBinnedDataset(
            list(fits.values()), bins, [sample.labels for sample in samples.values()]
        ),
        fits,
        edges,
    )


class LocalBinnedDataset:
    """In-memory dataset that stacks the samples of a few models.

    Uses histogram subtraction: only the smaller child is aggregated, and its sibling is derived from the parent.
    """

    def __init__(
        self,
        fits: Sequence[FitSpec],
        bins: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
    ):
        self._rows = BinnedRows(np.vstack(bins) if len(bins) > 1 else bins[0])
        self._roots = np.repeat(np.arange(len(fits)), list(map(len, labels)))
        self._labels = np.concatenate(labels)
        self._weights = np.array([fit.class_weights for fit in fits])[
            self._roots, self._labels
        ]
        self._margins = np.array([fit.prior_log_odds for fit in fits])[self._roots]

    def best_cuts(self, levels: Sequence[np.ndarray], nodes: np.ndarray) -> np.ndarray:
        if levels:
            self._node = self._rows.descend(self._node, levels[-1])
            histograms = self._from_parents(nodes)
        else:
            self._node, self._slopes = self._roots, compute_grad_hess(
                self._margins, self._labels, self._weights
            )
            histograms = self._rows.histograms(self._slopes, self._node, nodes)
        self._level, self._parents, self._parent_sums = len(levels), nodes, histograms
        return find_best_splits(histograms)

    def add(self, trees: _TreeBatch) -> None:
        self._margins += trees.leaves.take(
            self._rows.descend(self._node, *trees.levels[self._level :])
        )

    def _from_parents(self, nodes: np.ndarray) -> np.ndarray:
        parents, pair_indices = np.unique(nodes >> 1, return_inverse=True)
        node_sizes = np.bincount(self._node, minlength=2 * parents[-1] + 2)
        smaller_children = 2 * parents + (
            node_sizes[2 * parents + 1] < node_sizes[2 * parents]
        )
        smaller_hists = self._rows.histograms(
            self._slopes, self._node, smaller_children
        )
        histograms = np.empty((len(nodes), *smaller_hists.shape[1:]), complex)
        parent_indices = self._parents.searchsorted(nodes >> 1)
        for hist, pair_idx, parent_idx, is_smaller in zip(
            histograms,
            pair_indices,
            parent_indices,
            smaller_children[pair_indices] == nodes,
            strict=True,
        ):
            if is_smaller:
                hist[:] = smaller_hists[pair_idx]
            else:
                np.subtract(
                    self._parent_sums[parent_idx], smaller_hists[pair_idx], out=hist
                )
        return histograms


class SingleModelBinnedDataset:
    """In-memory dataset for one model's large sample, packed incrementally as blocks arrive.

    Each node tracks its row indices, so no step copies the full dataset.
    """

    def __init__(self, fit: FitSpec, blocks: Iterable[tuple[np.ndarray, np.ndarray]]):
        self._rows = PackedRows(sum(fit.class_sizes), fit.width)
        self._weights = fit.class_weights
        n_rows = 0
        self._labels = np.empty(sum(fit.class_sizes), np.int8)
        for bins, labels in blocks:
            self._rows.put(n_rows, bins.reshape(len(labels), -1))
            self._labels[n_rows : n_rows + len(labels)] = labels
            n_rows += len(labels)
        self._labels = self._labels[:n_rows]
        self._margins = np.full(n_rows, fit.prior_log_odds)
        self._slopes = np.empty(n_rows, complex)

    def best_cuts(self, levels: Sequence[np.ndarray], nodes: np.ndarray) -> np.ndarray:
        if levels:
            self._descend(levels[-1])
            histograms = {}
            for parent in np.unique(nodes >> 1).tolist():
                smaller_child = min(
                    2 * parent,
                    2 * parent + 1,
                    key=lambda node: len(self._members[node]),
                )
                histograms[smaller_child] = self._rows.histogram(
                    self._slopes, self._members[smaller_child]
                )
                histograms[smaller_child ^ 1] = (
                    self._sums[parent] - histograms[smaller_child]
                )
        else:
            for chunk in iter_batch_slices(len(self._labels)):
                self._slopes[chunk] = compute_grad_hess(
                    self._margins[chunk],
                    self._labels[chunk],
                    self._weights[self._labels[chunk]],
                )
            self._members = [np.arange(len(self._labels), dtype=np.uint32)]
            histograms = {0: self._rows.histogram(self._slopes, self._members[0])}
        self._level, self._sums = len(levels), histograms
        return find_best_splits(np.array([histograms[node] for node in nodes.tolist()]))

    def add(self, trees: _TreeBatch) -> None:
        for splits in trees.levels[self._level :]:
            self._descend(splits)
        for row_indices, leaf_value in zip(self._members, trees.leaves, strict=True):
            np.add.at(self._margins, row_indices, leaf_value)

    def _descend(self, splits: np.ndarray) -> None:
        child_pairs = map(self._rows.split, self._members, splits.tolist())
        self._members = [row_indices for pair in child_pairs for row_indices in pair]
