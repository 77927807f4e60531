"""Score texts with a hidden Markov language model trained on the whole corpus.

Every token that occurs more than once has its own emission probability in each state. Singleton tokens are pooled with
the unknown token to estimate each state's out-of-vocabulary rate; the pool is split in proportion to smoothed counts.

The emission matrix grows with the corpus, so it is stored as a sharded table. In each Baum-Welch pass, every block of
texts looks up its token weights in the shards and emits expected counts, which are aggregated by shard. The blocks are
not reshuffled between passes. Only the weights of a bounded number of frequent tokens are broadcast to all tasks,
which avoids shuffling them and does not affect the scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    substring,
)

from voxcohort.llm.hidden_markov import HiddenMarkovModel
from voxcohort.llm.packets import compress, pack, unpack
from voxcohort.llm.token_blocks import (
    count_tokens,
    shard_count,
    build_token_blocks,
    token_hashes,
    shard_token_lists,
    unpack_numbers,
    unpack_tokens,
)
from voxcohort.llm.words import mix64
from voxcohort.runtime import ConfigurableLimit, materialize

# Maximum number of tokens whose weights are broadcast to all tasks; the remaining weights are joined.
LOOKUP_TOKENS = ConfigurableLimit("spark.voxcohort.llm.lookupTokens", 400_000)
# Pseudocount added to every token, initial state and transition to keep all probabilities above zero.
SMOOTHING = 0.1

# Expected counts are quantized to multiples of this before the shuffle, so the many near-zero counts compress well.
_COUNT_UNIT = 2.0**-20
_INITIAL_SELF_TRANSITION_PROB = 0.98
_POOLED = -1
# A shard's tokens are sorted by descending count, and each unpooled token has a row in ``weights``. ``sums`` is a
# matrix with one column per state. Its rows are the weight totals, pool counts, initial counts and transition counts.
_SHARD_SCHEMA = (
    "shard int, tokens binary, counts binary, n_tokens bigint, n_distinct bigint, n_pooled bigint, "
    "weights binary, sums array<double>"
)
_LOOKUP_RESULT_SCHEMA = (
    "block bigint, shard int, places binary, counts binary, weights binary"
)
_EXPECTED_COUNTS_SCHEMA = (
    "shard int, places binary, expected binary, sums array<double>"
)
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class _ModelBlock:
    """A block of texts with an HMM restricted to the tokens that occur in the block."""

    number: int
    doc_ids: pa.Array
    codes: np.ndarray
    lengths: np.ndarray
    chain: HiddenMarkovModel
    counts: np.ndarray
    """Frequency of each symbol in the training data."""
    places: dict[int, np.ndarray]
    """For each shard, in order, the shard-local indices of its contiguous slice of the symbols."""


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``vocabulary`` stores the shards of all ``distinct`` training tokens and their emissions."""

    vocabulary: DataFrame
    shards: int
    start: np.ndarray
    transition: np.ndarray
    totals: np.ndarray
    """Sum of the emission weights for each state, used for normalization."""
    pooled: np.ndarray
    """Emission weights of a pooled token, per unit of smoothed count."""
    distinct: int
    train_tokens: int

    @classmethod
    def of(cls, vocabulary: DataFrame, num_shards: int, states: int) -> LanguageModel:
        """Materialize the shards and build a model from their sums. Initial transitions favor staying in a state."""
        materialized = materialize(vocabulary)
        # Otherwise Spark keeps the shuffle files of every pass until the driver runs garbage collection.
        vocabulary.rdd.cleanShuffleDependencies()
        size_cols = "n_tokens", "n_distinct", "n_pooled"
        cells = materialized.select(
            posexplode("sums").alias("cell", "value"), *size_cols
        )
        agg_rows = sorted(cells.groupBy("cell").sum("value", *size_cols).collect())
        n_tokens, n_distinct, n_pooled = agg_rows[0][2:] if agg_rows else (0, 0, 0)
        sums = (
            np.reshape([row[1] for row in agg_rows], (-1, states))
            if agg_rows
            else np.zeros((3 + states, states))
        )
        pool = sums[1] + SMOOTHING
        start = sums[2] + SMOOTHING
        transition = sums[3:] + SMOOTHING
        if not sums[2].any():
            transition = (
                _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
                + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
            )
        state_probs = start / start.sum(), transition / transition.sum(
            axis=1, keepdims=True
        )
        return cls(
            materialized,
            num_shards,
            *state_probs,
            sums[0] + pool,
            pool / _smoothed_total(n_pooled, n_pooled),
            n_distinct,
            n_tokens,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one score row per row of ``docs``, including duplicates and null ids. Extra columns are ignored.

        ``score`` is the model's log10 probability of the whole text, and ``base_score`` is that of a smoothed unigram
        baseline. ``n_tokens`` counts the text's tokens and ``n_known`` those seen in training. A null or empty text
        consists of just the end token, and long texts are not truncated. Empty input returns no rows.
        """
        blocks = build_token_blocks(docs)
        return self._score_placed(
            *_partition_blocks(blocks, self.shards, shard_count(blocks))
        )

    def _score_placed(
        self, texts: DataFrame, token_lists: _ShardedTokenLists
    ) -> DataFrame:
        score_fn = partial(
            _score_block, _smoothed_total(self.train_tokens, self.distinct)
        )
        return _map_blocks(self, texts, token_lists, score_fn, _SCORE_SCHEMA)


@dataclass(frozen=True)
class _ShardedTokenLists:
    """Token lists partitioned by ``shard``, and salted with ``copy`` when a shard's lookups exceed one task."""

    rows: DataFrame
    copies: int


def train_language_model(
    docs: DataFrame, states: int = 8, passes: int = 4, seed: int = 42
) -> LanguageModel:
    """Count every token in ``docs``, then run ``passes`` iterations of Baum-Welch over all texts.

    Apart from rounding, the model is independent of partitioning and size limits. Duplicate rows are counted once per
    occurrence. With no training texts, every token maps to the unknown token and has probability 1.
    """
    with _persist_training_blocks(docs) as (texts, token_lists, num_shards):
        return _run_baum_welch(texts, token_lists, num_shards, states, passes, seed)


def train_and_score(
    docs: DataFrame,
    train_filter: Column,
    states: int = 8,
    passes: int = 4,
    seed: int = 42,
) -> tuple[LanguageModel, DataFrame]:
    """Train a model on the rows matching ``train_filter`` and score all rows, including those where it is null.

    Equivalent to ``train_language_model`` followed by ``score``, but reuses the cached training partitions for
    scoring, so no text is tokenized or shuffled twice.
    """
    train_filter = coalesce(train_filter, lit(False))
    with _persist_training_blocks(docs.where(train_filter)) as (
        texts,
        token_lists,
        num_shards,
    ):
        model = _run_baum_welch(texts, token_lists, num_shards, states, passes, seed)
        train_scores = materialize(model._score_placed(texts, token_lists))
    return model, train_scores.union(model.score(docs.where(~train_filter)))


@contextmanager
def _persist_training_blocks(
    docs: DataFrame,
) -> Iterator[tuple[DataFrame, _ShardedTokenLists, int]]:
    """Yield the partitioned and persisted training texts and token lists, with the number of vocabulary shards."""
    blocks = build_token_blocks(docs)
    num_shards = shard_count(blocks)
    texts, token_lists = _partition_blocks(blocks, num_shards, num_shards)
    # Caching preserves the partitioning across passes. Lost partitions are recomputed from the materialized blocks.
    cached = [df.persist(StorageLevel.DISK_ONLY) for df in (texts, token_lists.rows)]
    try:
        yield texts, token_lists, num_shards
    finally:
        for df in cached:
            df.unpersist()


def _run_baum_welch(
    texts: DataFrame,
    token_lists: _ShardedTokenLists,
    num_shards: int,
    states: int,
    passes: int,
    seed: int,
) -> LanguageModel:
    def init_shard(shard_lists: pa.Table) -> pa.Table:
        return _init_shard(shard_lists, states, seed)

    def update_shard(shard: pa.Table, expected_counts: pa.Table) -> pa.Table:
        return _run_m_step(shard, expected_counts, states)

    initial_vocabulary = token_lists.rows.groupBy("shard", "copy").applyInArrow(
        init_shard, _SHARD_SCHEMA
    )
    model = LanguageModel.of(initial_vocabulary, num_shards, states)
    for _ in range(passes):
        expected_counts = _map_blocks(
            model, texts, token_lists, _run_e_step, _EXPECTED_COUNTS_SCHEMA
        )
        cogroup_inputs = model.vocabulary.drop("weights", "sums"), expected_counts
        grouped_vocab, grouped_counts = (
            df.repartition(num_shards, "shard").groupBy("shard")
            for df in cogroup_inputs
        )
        model = LanguageModel.of(
            grouped_vocab.cogroup(grouped_counts).applyInArrow(
                update_shard, _SHARD_SCHEMA
            ),
            num_shards,
            states,
        )
    return model


def init_emission_weights(tokens: list[bytes], states: int, seed: int) -> np.ndarray:
    """Return a log-normal initial weight for each token and state, deterministic given the token and the seed."""
    keys = mix64(np.arange(2 * states) + 2 * states * seed).reshape(2, 1, states)
    bits = mix64((token_hashes(tokens)[:, None] ^ keys).view(np.int64))
    radius, angle = ((bits >> 12) + 0.5) / 2.0**52
    return np.exp(np.sqrt(-2 * np.log(radius)) * np.cos(2 * np.pi * angle))


def _smoothed_total(n_tokens: int, n_distinct: int) -> float:
    """Return the total token count after additive smoothing, including the unknown token."""
    return n_tokens + SMOOTHING * (n_distinct + 1)


def _partition_blocks(
    blocks: DataFrame, num_shards: int, num_partitions: int
) -> tuple[DataFrame, _ShardedTokenLists]:
    """Partition the texts by block, and their token lists by the shard replica that serves the lookup."""
    num_replicas = math.ceil(num_partitions / num_shards)
    token_lists = shard_token_lists(blocks, num_shards).withColumn(
        "copy", pmod(F.hash("block"), lit(num_replicas))
    )
    texts = blocks.select("block", "doc_ids", "lengths", "codes").repartition(
        num_partitions, "block"
    )
    return texts, _ShardedTokenLists(
        token_lists.repartition(num_partitions, "shard", "copy"), num_replicas
    )


def _map_blocks(
    model: LanguageModel,
    texts: DataFrame,
    token_lists: _ShardedTokenLists,
    func: Callable[[_ModelBlock], pa.Table],
    schema: str,
) -> DataFrame:
    """Look up each block's tokens in the shards, cogroup the results with the texts, and apply ``func`` per block."""
    start = model.start
    transition = model.transition
    totals = model.totals
    pooled = model.pooled
    states = len(start)
    n_broadcast = LOOKUP_TOKENS.of(texts) // model.shards
    top_weights = model.vocabulary.select(
        "shard", substring("weights", 1, 4 * states * n_broadcast).alias("weights")
    )
    broadcast_weights = {
        shard: bytes(weights)
        for shard, weights in top_weights.where(length("weights") > 0).collect()
    }

    def lookup_tokens(requests: pa.Table, shard: pa.Table) -> pa.Table:
        return _lookup_tokens(requests, shard, states, n_broadcast)

    def process_block(block: pa.Table, lookups: pa.Table) -> pa.Table:
        lookups = lookups.sort_by("shard")
        counts = np.concatenate(list(map(unpack_numbers, lookups["counts"])))
        emission = np.outer(counts + SMOOTHING, pooled)
        shard_indices = {}
        offset = 0
        for lookup in lookups.to_pylist():
            indices = shard_indices[lookup["shard"]] = unpack(
                lookup["places"], np.int32
            )[:, 0]
            rows = emission[offset : offset + len(indices)]
            is_broadcast = (indices != _POOLED) & (indices < n_broadcast)
            rows[is_broadcast] = _weights(
                broadcast_weights.get(lookup["shard"], b""), states
            )[indices[is_broadcast]]
            rows[indices >= n_broadcast] = _weights(lookup["weights"], states)
            offset += len(indices)
        emission /= totals
        codes = unpack_numbers(block["codes"][0], np.int32)
        lengths = unpack_numbers(block["lengths"][0])
        block_id = block["block"][0].as_py()
        hmm = HiddenMarkovModel(start, transition, emission)
        return func(
            _ModelBlock(
                block_id,
                block["doc_ids"][0].values,
                codes,
                lengths,
                hmm,
                counts,
                shard_indices,
            )
        )

    replica_id = explode(sequence(lit(0), lit(token_lists.copies - 1))).alias("copy")
    replicas = model.vocabulary.select(
        "shard", replica_id, "tokens", "counts", "weights"
    ).groupBy("shard", "copy")
    lookup_results = (
        token_lists.rows.groupBy("shard", "copy")
        .cogroup(replicas)
        .applyInArrow(lookup_tokens, _LOOKUP_RESULT_SCHEMA)
    )
    return (
        texts.groupBy("block")
        .cogroup(lookup_results.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _weights(buffer: bytes, states: int) -> np.ndarray:
    return np.frombuffer(buffer, np.float32).reshape(-1, states)


def _lookup_tokens(
    requests: pa.Table, shard: pa.Table, states: int, n_broadcast: int
) -> pa.Table:
    """Return each token list's indices, counts and non-broadcast weights from ``shard``, which may be empty."""
    tokens = pa.array([], pa.binary())
    counts = np.zeros(1, np.int64)
    weights = _weights(b"", states)
    if len(shard):
        tokens = unpack_tokens(shard["tokens"][0])
        counts = np.append(unpack_numbers(shard["counts"][0]), 0)
        weights = _weights(shard["weights"][0].as_py(), states)
    token_lists = list(map(unpack_tokens, requests["tokens"]))
    all_indices = (
        pc.index_in(pa.chunked_array(token_lists, pa.binary()), value_set=tokens)
        .fill_null(len(tokens))
        .to_numpy()
    )
    columns = {"places": [], "counts": [], "weights": []}
    for token_indices in np.split(
        all_indices, np.cumsum(list(map(len, token_lists)), dtype=np.int64)
    )[:-1]:
        weight_indices = np.where(
            token_indices < len(weights), token_indices, _POOLED
        ).astype(np.int32)
        columns["places"].append(pack(weight_indices))
        columns["counts"].append(pack(counts[token_indices]))
        columns["weights"].append(
            weights[weight_indices[weight_indices >= n_broadcast]].tobytes()
        )
    packed = {name: pa.array(values, pa.binary()) for name, values in columns.items()}
    return pa.table({"block": requests["block"], "shard": requests["shard"], **packed})


def _init_shard(token_lists: pa.Table, states: int, seed: int) -> pa.Table:
    tokens, counts = count_tokens(token_lists)
    n_unpooled = int((counts > 1).sum())
    sums = np.zeros((2 + states, states))
    sums[0] = len(tokens) - n_unpooled
    columns = {
        "shard": token_lists["shard"][:1],
        "tokens": [compress(b" ".join(tokens))],
        "counts": [pack(counts)],
        "n_tokens": [counts.sum()],
        "n_distinct": [len(tokens)],
        "n_pooled": [len(tokens) - n_unpooled],
    }
    weights = counts[:n_unpooled, None] * init_emission_weights(
        tokens[:n_unpooled], states, seed
    )
    return _with_weights(pa.table(columns), weights, sums)


def _run_e_step(block: _ModelBlock) -> pa.Table:
    """Compute a block's expected emission counts by shard. One shard also gets the pool, start and transition counts."""
    counts = block.chain.expected_counts(block.codes, block.lengths)
    counts_by_shard = np.split(
        counts.emission,
        np.cumsum([len(indices) for indices in block.places.values()])[:-1],
    )
    columns = {"places": [], "expected": []}
    pool_counts = 0
    for indices, shard_counts in zip(
        block.places.values(), counts_by_shard, strict=True
    ):
        order = indices.argsort()
        pooled, unpooled = np.split(order, [np.count_nonzero(indices == _POOLED)])
        pool_counts += shard_counts[pooled].sum(axis=0)
        columns["places"].append(
            pack(np.diff(indices[unpooled], prepend=0).astype(np.int32))
        )
        columns["expected"].append(
            pack(np.rint(shard_counts[unpooled] / _COUNT_UNIT).astype(np.int64))
        )
    sums = [None] * len(counts_by_shard)
    target_index = np.random.default_rng(block.number).integers(len(counts_by_shard))
    sums[target_index] = np.vstack(
        [pool_counts, counts.start, counts.transition]
    ).ravel()
    return pa.table(
        {"shard": pa.array(list(block.places), pa.int32()), **columns, "sums": sums}
    )


def _run_m_step(shard: pa.Table, expected_counts: pa.Table, states: int) -> pa.Table:
    """Re-estimate one shard's weights as the smoothed sum of the expected counts from all blocks."""
    counts = np.zeros(
        (shard["n_distinct"][0].as_py() - shard["n_pooled"][0].as_py(), states)
    )
    for index_deltas, block_counts in zip(
        expected_counts["places"], expected_counts["expected"], strict=True
    ):
        counts[np.cumsum(unpack_numbers(index_deltas, np.int32))] += unpack(
            block_counts.as_py(), np.int64, states
        )
    sums = (
        pc.list_flatten(expected_counts["sums"])
        .to_numpy()
        .reshape(-1, 2 + states, states)
        .sum(axis=0)
    )
    return _with_weights(shard, counts * _COUNT_UNIT + SMOOTHING, sums)


def _with_weights(shard: pa.Table, weights: np.ndarray, sums: np.ndarray) -> pa.Table:
    weights_f32 = weights.astype(np.float32)
    all_sums = np.vstack([weights_f32.sum(axis=0, dtype=float), sums]).ravel()
    return shard.append_column(
        "weights", pa.array([weights_f32.tobytes()])
    ).append_column("sums", pa.array([all_sums]))


def _score_block(all_counts: float, block: _ModelBlock) -> pa.Table:
    offsets = np.cumsum(block.lengths) - block.lengths
    unigram_log_probs = np.log10((block.counts + SMOOTHING) / all_counts)
    columns = {
        "doc_id": block.doc_ids,
        "n_tokens": block.lengths,
        "n_known": np.add.reduceat(
            (block.counts > 0)[block.codes], offsets, dtype=np.int64
        ),
        "base_score": np.add.reduceat(unigram_log_probs[block.codes], offsets),
        "score": block.chain.log_likelihoods(block.codes, block.lengths) / math.log(10),
    }
    return pa.table(columns)
