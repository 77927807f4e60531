"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

The update is FTRL-Proximal (McMahan et al. 2013). Shards of the examples are trained in parallel from a common
state, and Spark averages their updates after each pass (iterative parameter mixing, McDonald et al. 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod

from voxcohort.llm.examples import sample_labelled_examples, sigmoid
from voxcohort.llm.text import Tokens, ngram_hashes, iter_text_batches, text_bytes
from voxcohort.runtime import materialize

# Arbitrary sentinel hash that replaces a repeated token.
_REPEAT_TOKEN_HASH = 0xD1770D1770D1770D


@dataclass(frozen=True)
class NgramHasher:
    """Hashes a text's n-grams of up to ``longest`` tokens into ``2 ** bits`` features, plus an intercept feature.

    Runs of punctuation count as tokens, and a token that repeats either of the previous two is replaced by a sentinel.
    Both are strong quality signals regardless of vocabulary.
    """

    bits: int = 18
    longest: int = 2

    @property
    def size(self) -> int:
        """The number of features, including the intercept."""
        return (1 << self.bits) + 1

    def vectors(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield a sparse CSR matrix for each batch of texts, as (row offsets, feature indices, values).

        Each value is the square root of the feature's relative frequency in the text, which normalises for length.
        """
        for rows in iter_text_batches(texts, 1 << 18):
            tokens = Tokens.of(texts[rows], marks=True)
            row_bases = np.arange(len(tokens) + 1) * self.size
            token_bases = tokens.owners * self.size
            flat_indices = [row_bases[1:] - 1]
            hashes = tokens.hashes.copy()
            for lag in (1, 2):
                hashes[lag:][
                    (tokens.hashes[lag:] == tokens.hashes[:-lag])
                    & (token_bases[lag:] == token_bases[:-lag])
                ] = _REPEAT_TOKEN_HASH
            for n in range(1, self.longest + 1):
                ngrams = (ngram_hashes(hashes, n) >> (64 - self.bits)).view(np.int64)
                flat_indices.append(
                    (token_bases[: len(ngrams)] + ngrams)[
                        token_bases[: len(ngrams)] == token_bases[n - 1 :]
                    ]
                )
            flat_indices, counts = np.unique(
                np.concatenate(flat_indices), return_counts=True
            )
            offsets = np.searchsorted(flat_indices, row_bases)
            totals = np.maximum(np.add.reduceat(counts, offsets[:-1]) - 1, 1)
            counts[offsets[1:] - 1] = totals
            row_nnz = np.diff(offsets)
            yield offsets, flat_indices - np.repeat(row_bases[:-1], row_nnz), np.sqrt(
                counts / np.repeat(totals, row_nnz)
            )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with L1 and L2 penalties and the per-feature learning rate ``alpha / (beta + sqrt(n))``.

    The state has two rows: each feature's adjusted sum of gradients (``z``) and its sum of squared gradients (``n``).
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised objective for the accumulated gradients."""
        z, n = state
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one training example."""
        z, n = active_state = state.take(features, axis=1)
        weights = self.weights(active_state)
        gradient = (sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[0].put(
            features,
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
        )
        state[1].put(features, new_n)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size depends only on the number of hashed features."""

    grams: NgramHasher
    weights: np.ndarray

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add the probability of label 1 as ``column``, replacing any existing column of that name. Does not shuffle.

        The score depends only on the full, untruncated text, so duplicate rows and rows with a null id are scored
        normally. Null or empty texts get the intercept-only score. Empty input returns an empty DataFrame.
        """

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            logits = [
                np.add.reduceat(self.weights[features] * values, offsets[:-1])
                for offsets, features, values in self.grams.vectors(texts)
            ]
            return pa.array(sigmoid(np.concatenate(logits)))

        return docs.withColumn(column, predict_probability(text_bytes()))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    passes: int = 4,
    max_examples: int = 40_000,
    examples_per_shard: int = 5_000,
    seed: int = 42,
) -> QualityModel:
    """Fit the classifier to ``labels`` (``doc_id``, ``label``), on a random sample of at most ``max_examples``.

    Shard assignment and ordering are derived from the ids, so the model doesn't depend on the input partitioning.
    Each task streams its shard and holds only the optimizer state in memory. With no labels, every score is 0.5.
    """
    examples, num_examples = sample_labelled_examples(docs, labels, max_examples, seed)
    num_shards = max(math.ceil(num_examples / examples_per_shard), 1)

    @arrow_udf("features array<int>, values array<float>")
    def vectorize(texts: pa.Array) -> pa.Array:
        chunks = [
            [
                pa.ListArray.from_arrays(offsets, flat)
                for flat in (features.astype(np.int32), values.astype(np.float32))
            ]
            for offsets, features, values in hasher.vectors(texts)
        ]
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(chunk, ["features", "values"])
                for chunk in chunks
            ]
        )

    vectors = materialize(
        examples.repartitionById(num_shards, pmod(F.hash("draw"), lit(num_shards)))
        .sortWithinPartitions("draw", "text")
        .select("label", vectorize("text").alias("vector"))
        .select("label", "vector.*")
    )
    state = np.zeros((2, hasher.size))
    for _ in range(passes):
        state = _run_parameter_mixing_pass(vectors, optimizer, state)
    return QualityModel(hasher, optimizer.weights(state))


def _run_parameter_mixing_pass(
    vectors: DataFrame, optimizer: FtrlOptimizer, initial_state: np.ndarray
) -> np.ndarray:
    """Run one training pass and return the state, averaging each feature over the shards that updated it."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = initial_state.copy()
        for batch in batches:
            for label, features, values in zip(*batch.columns, strict=True):
                optimizer.update(
                    state,
                    features.values.to_numpy(),
                    values.values.to_numpy(),
                    label.as_py(),
                )
        updated_features = np.flatnonzero((state != initial_state).any(axis=0))
        yield pa.record_batch(
            [updated_features, *state[:, updated_features]],
            ["feature", "pull", "squares"],
        )

    shard_states = vectors.mapInArrow(
        train_partition, "feature bigint, pull double, squares double"
    )
    feature_indices, *means = (
        shard_states.groupBy("feature").avg("pull", "squares").toArrow().columns
    )
    averaged_state = initial_state.copy()
    averaged_state[:, feature_indices.to_numpy()] = [mean.to_numpy() for mean in means]
    return averaged_state
