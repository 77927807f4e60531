"""NumPy kernels for histogram-based gradient boosting with log loss: binning, histograms and split finding.

Gradients are quantised to a binary fixed-point grid so that their sums are exact. Histograms, and therefore trees,
are identical regardless of how rows are partitioned or the order in which Spark merges partial aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

NUM_BINS = 32
# A split is encoded as ``feature * NUM_BINS + bin`` and sends rows in higher bins right. This one sends all rows left.
NO_SPLIT = NUM_BINS - 1
# The L2 penalty on leaf values, and the minimum sum of hessians in a leaf.
LEAF_PENALTY, MIN_CURVATURE = 1.0, 1.0
TREES_TYPE = (
    "array<struct<feature: array<int>, threshold: array<double>, leaf: array<double>>>"
)

# Sums quantised at this scale are exact in double precision up to a total weight of eight billion.
_QUANTISATION_SCALE = 2.0**20
# Batch sizes small enough to fit in the CPU cache.
_CODES_AT_ONCE, _ROWS_AT_ONCE = 32_768, 8192
_BITS_PER_BIN = (NUM_BINS - 1).bit_length()
_BINS_PER_WORD = 12


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. Splits are in level order; values above the threshold go right."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @classmethod
    def from_records(cls, trees: Sequence) -> Forest:
        """Deserialize a forest from a ``TREES_TYPE`` value."""
        return cls(
            *[
                np.array([tree[name] for tree in trees])
                for name in ("feature", "threshold", "leaf")
            ]
        )

    def records(self) -> list[dict]:
        """Serialize the trees to a ``TREES_TYPE`` value."""
        return [
            dict(zip(vars(self), tree, strict=True))
            for tree in zip(*vars(self).values(), strict=True)
        ]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each row's raw margin: the sum of its leaf values, accumulated in tree order."""
        values, (num_trees, num_splits) = features.ravel(), self.feature.shape
        row_offsets = np.arange(len(features)) * features.shape[1]
        total = np.zeros(len(features))
        batch_size = max(1, _CODES_AT_ONCE // max(2 * len(features), 1))
        for start in range(0, num_trees, batch_size):
            tree_ids = np.arange(start, min(start + batch_size, num_trees))[:, None]
            node_ids = roots = tree_ids * num_splits
            for _ in range(num_splits.bit_length()):
                goes_right = values.take(
                    row_offsets + self.feature.take(node_ids)
                ) > self.threshold.take(node_ids)
                node_ids = 2 * node_ids + (1 - roots) + goes_right
            for leaf_values in self.leaf.take(node_ids + (tree_ids - num_splits)):
                total += leaf_values
        return total


def compute_bin_edges(features: np.ndarray) -> np.ndarray:
    """Return each feature's upper quantile bin edges, midway between adjacent values. The last bin is unbounded."""
    sorted_values = np.sort(features.T)
    ranks = np.arange(1, NUM_BINS) * (len(features) - 1) // NUM_BINS
    midpoints = (
        sorted_values[:, ranks] / 2
        + sorted_values[:, np.minimum(ranks + 1, len(features) - 1)] / 2
    )
    return np.column_stack([midpoints, np.full(len(midpoints), np.inf)])


def to_bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each value to a one-byte bin index. With so few edges, counting those below it is faster than searching."""
    bins = np.zeros(features.shape, np.uint8)
    batch_size = max(1, _CODES_AT_ONCE // (8 * len(edges)))
    tiled_edges = np.tile(edges.T[:-1], batch_size)
    for start in range(0, len(features), batch_size):
        values = features[start : start + batch_size].ravel()
        batch_bins = bins[start : start + batch_size].reshape(-1)
        for edge in tiled_edges[:, : len(values)]:
            batch_bins += (values > edge).view(np.uint8)
    return bins


def compute_grad_hess(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each row's gradient (real) and hessian (imaginary) as a complex number, so one pass can sum both."""
    probs = (1 + np.tanh(margins / 2)) / 2
    scaled_weights = _QUANTISATION_SCALE * weights
    return (
        np.rint(scaled_weights * (probs - labels))
        + 1j * np.rint(scaled_weights * probs * (1 - probs))
    ) * (1 / _QUANTISATION_SCALE)


class BinnedRows:
    """Binned feature rows for growing a tree. The children of node n are nodes 2n and 2n + 1 of the next level."""

    def __init__(self, bins: np.ndarray):
        self.bins, self.width = bins, bins.shape[1]
        index_dtype = np.min_scalar_type(NUM_BINS * self.width)
        self._cells = bins.astype(index_dtype) * self.width + np.arange(
            self.width, dtype=index_dtype
        )
        self._starts = np.arange(0, bins.size, self.width)

    def descend(self, node_ids: np.ndarray, *levels: np.ndarray) -> np.ndarray:
        """Apply the splits of each level in turn and return each row's resulting node id."""
        for splits in levels:
            node_ids = 2 * node_ids + (
                self.bins.take(self._starts + (splits // NUM_BINS).take(node_ids))
                > (splits % NUM_BINS).take(node_ids)
            )
        return node_ids

    def histograms(
        self, grad_hess: np.ndarray, node_ids: np.ndarray, target_nodes: np.ndarray
    ) -> np.ndarray:
        """Return gradient and hessian sums indexed by target node, bin and feature, cumulative over the bins."""
        hist_size = NUM_BINS * self.width
        offsets = np.full(max(node_ids.max(), target_nodes.max()) + 1, -1)
        offsets[target_nodes] = hist_size * np.arange(len(target_nodes))
        offsets = offsets.take(node_ids)
        sums = np.zeros((len(target_nodes), NUM_BINS, self.width), complex)
        active_rows = (offsets >= 0).nonzero()[0]
        batch_size = max(1, _CODES_AT_ONCE // self.width)
        for rows in (
            active_rows[start : start + batch_size]
            for start in range(0, len(active_rows), batch_size)
        ):
            flat_indices = offsets.take(rows).repeat(self.width)
            flat_indices += self._cells.take(rows, axis=0).ravel()
            np.add.at(
                sums.reshape(-1), flat_indices, grad_hess.take(rows).repeat(self.width)
            )
        for bin_index in range(1, NUM_BINS):
            sums[:, bin_index] += sums[:, bin_index - 1]
        return sums


class PackedRows:
    """Bit-packed bins for large inputs, twelve per word. Reading two adjacent bins as one code halves the additions."""

    def __init__(self, count: int, width: int):
        self.width, self._words = width, np.zeros(
            (count, self.words_for(width)), np.int64
        )

    @staticmethod
    def words_for(width: int) -> int:
        """Return the number of words needed to store a row of ``width`` bins."""
        return -(-width // _BINS_PER_WORD)

    def put(self, start: int, bins: np.ndarray) -> None:
        """Pack ``bins`` into the rows beginning at index ``start``."""
        for feature, column in enumerate(bins.T):
            word_index, position = divmod(feature, _BINS_PER_WORD)
            self._words[start : start + len(bins), word_index] |= (
                column.astype(np.int64) << _BITS_PER_BIN * position
            )

    def split(self, rows: np.ndarray, split_code: int) -> tuple[np.ndarray, np.ndarray]:
        """Partition the row indices into the left and right children of a split."""
        if split_code == NO_SPLIT:
            return rows, rows[:0]
        (word_index, position), goes_right = divmod(
            split_code // NUM_BINS, _BINS_PER_WORD
        ), np.empty(len(rows), bool)
        words = self._words[:, word_index]
        mask = (NUM_BINS - 1) << _BITS_PER_BIN * position
        threshold = split_code % NUM_BINS << _BITS_PER_BIN * position
        for batch in iter_batch_slices(len(rows)):
            np.greater(
                words[rows[batch].astype(np.intp)] & mask,
                threshold,
                out=goes_right[batch],
            )
        return rows.compress(~goes_right), rows.compress(goes_right)

    def histogram(self, grad_hess: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the gradient and hessian sums of ``rows`` indexed by bin and feature, cumulative over the bins."""
        joint_hist = np.zeros((-(-self.width // 2), NUM_BINS * NUM_BINS), complex)
        for batch in iter_batch_slices(len(rows)):
            batch_grad_hess = grad_hess.take(rows[batch])
            words = self._words.take(rows[batch], axis=0).T.copy()
            for pair_index, sums in enumerate(joint_hist):
                word = words[2 * pair_index // _BINS_PER_WORD]
                np.add.at(sums, word & (NUM_BINS * NUM_BINS - 1), batch_grad_hess)
                word >>= 2 * _BITS_PER_BIN
        joint_hist = joint_hist.reshape(-1, NUM_BINS, NUM_BINS)
        return (
            np.hstack([joint_hist.sum(axis=1), joint_hist.sum(axis=2)])
            .reshape(-1, NUM_BINS)[: self.width]
            .T.cumsum(axis=0)
        )


def iter_batch_slices(count: int) -> Iterator[slice]:
    """Yield slices that cover ``count`` rows in batches of ``_ROWS_AT_ONCE``."""
    return (
        slice(start, start + _ROWS_AT_ONCE) for start in range(0, count, _ROWS_AT_ONCE)
    )


def find_best_splits(histograms: np.ndarray) -> np.ndarray:
    """Return one row per node: best split, gain, left gradient, left hessian, total gradient and total hessian."""
    num_nodes, _, width = histograms.shape
    left_sums = histograms.reshape(num_nodes, -1)
    batch_size = max(1, _CODES_AT_ONCE // (2 * NUM_BINS * width))
    best = np.concatenate(
        [
            _score_splits(left_sums[start : start + batch_size]).argmax(axis=1)
            for start in range(0, num_nodes, batch_size)
        ]
    )
    best_left = left_sums[np.arange(num_nodes), best]
    total = left_sums[:, -1]
    gain = sum(
        child.real**2 / (child.imag + LEAF_PENALTY)
        for child in (best_left, total - best_left)
    )
    gain -= total.real**2 / (total.imag + LEAF_PENALTY)
    gain *= np.minimum(best_left.imag, total.imag - best_left.imag) >= MIN_CURVATURE
    splits = best % width * NUM_BINS + best // width
    return np.column_stack(
        [splits, gain, best_left.real, best_left.imag, total.real, total.imag]
    )


def _score_splits(left_sums: np.ndarray) -> np.ndarray:
    """Score each split, giving zero if a child's hessian is below ``MIN_CURVATURE``. float32 is enough to rank them."""
    scores, is_valid = 0, True
    for child in (left_sums, left_sums[:, -1:] - left_sums):
        gradient = child.real.astype(np.float32)
        hessian = child.imag.astype(np.float32)
        is_valid &= hessian >= MIN_CURVATURE
        hessian += LEAF_PENALTY
        gradient *= gradient
        scores += np.divide(gradient, hessian, out=gradient)
    return np.multiply(scores, is_valid, out=scores)
