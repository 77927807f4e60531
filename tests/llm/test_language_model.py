"""Tests for the hidden Markov language model."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.texts import EDGE_CASE_ROWS, split_ascii_words, documents, generate_text
from tests.support import limits, tuples
from voxcohort.llm.hidden_markov import ExpectedCounts, HiddenMarkovModel
from voxcohort.llm.language_model import (
    LOOKUP_TOKENS,
    init_emission_weights,
    train_and_score,
    train_language_model,
)
from voxcohort.llm.queries import language_model_scores
from voxcohort.llm.token_blocks import BLOCK_BYTES, SHARD_TOKENS


def brute_force_likelihood(hmm, symbols, counts):
    """Return a sequence's likelihood by enumerating all state paths, and add its expected counts to ``counts``."""
    paths = np.array(
        list(itertools.product(range(len(hmm.start)), repeat=len(symbols)))
    )
    weights = hmm.start[paths[:, 0]] * hmm.transition[paths[:, :-1], paths[:, 1:]].prod(
        axis=1
    )
    weights *= hmm.emission[symbols, paths].prod(axis=1)
    for path, posterior in zip(paths, weights / weights.sum(), strict=True):
        counts.start[path[0]] += posterior
        np.add.at(counts.transition, (path[:-1], path[1:]), posterior)
        np.add.at(counts.emission, (symbols, path), posterior)
    return weights.sum()


class ReferenceHMM:
    """In-memory Baum-Welch reference. Each repeated token has its own emission row; all others share the last row."""

    def __init__(self, train_texts, states, passes, seed=42):
        texts = [[*split_ascii_words(text), ""] for text in train_texts]
        self.seen = Counter(itertools.chain(*texts))
        self.own = {
            token: row
            for row, token in enumerate(
                token for token in self.seen if self.seen[token] > 1
            )
        }
        initial_weights = init_emission_weights(
            [token.encode() for token in self.own], states, seed
        )
        weights = [
            self.seen[token] * initial_weights[row] for token, row in self.own.items()
        ]
        weights = np.array(
            [*weights, np.full(states, len(self.seen) - len(self.own) + 0.1)]
        )
        initial_transition = 0.98 * np.eye(states) + 0.02 / states
        self.chain = HiddenMarkovModel(
            np.full(states, 1 / states),
            initial_transition,
            weights / weights.sum(axis=0),
        )
        symbols = np.array(
            [self.own.get(token, len(self.own)) for token in itertools.chain(*texts)]
        )
        for _ in range(passes):
            counts = self.chain.expected_counts(
                symbols, np.array(list(map(len, texts)))
            )
            start, transition, weights = (
                values + 0.1 for values in vars(counts).values()
            )
            self.chain = HiddenMarkovModel(
                start / start.sum(),
                transition / transition.sum(1)[:, None],
                weights / weights.sum(0),
            )

    def scores(self, text):
        """Return the token count, in-vocabulary token count, unigram score and HMM score, computed token by token."""
        tokens = [*split_ascii_words(text), ""]
        state_probs = self.chain.start
        score = 0.0
        rare_total = 1.1 * (len(self.seen) - len(self.own)) + 0.1
        for token in tokens:
            emission_share = (
                1 if token in self.own else (self.seen[token] + 0.1) / rare_total
            )
            state_probs = (
                state_probs
                * self.chain.emission[self.own.get(token, -1)]
                * emission_share
            )
            score += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ self.chain.transition
        smoothed_total = self.seen.total() + 0.1 * (len(self.seen) + 1)
        base_score = sum(
            math.log10((self.seen[token] + 0.1) / smoothed_total) for token in tokens
        )
        return (
            len(tokens),
            sum(token in self.seen for token in tokens),
            base_score,
            score,
        )


def assert_scores_close(actual, expected):
    """Compare scores with a tolerance, since the models are trained separately and Spark's stores float32 weights."""

    def to_sorted_array(rows):
        return np.array(
            sorted((-1 if doc_id is None else doc_id, *rest) for doc_id, *rest in rows)
        )

    assert to_sorted_array(actual) == pytest.approx(to_sorted_array(expected), rel=1e-5)


def make_bilingual_texts(count):
    return [
        " ".join(word + "xy"[i % 2] for word in generate_text(i, 30, vocabulary=150))
        for i in range(count)
    ]


@pytest.mark.parametrize("piece_tokens", [1, 2, 3, 1024])
def test_forward_backward_matches_brute_force_for_any_chunk_size(piece_tokens):
    rng = np.random.default_rng(3)
    start, transition, emission = (
        rng.dirichlet(np.ones(size), count) for size, count in [(3, 1), (3, 3), (5, 3)]
    )
    hmm = HiddenMarkovModel(start[0], transition, emission.T, piece_tokens)
    texts = [rng.integers(5, size=length) for length in (7, 1, 4, 6, 2)]
    expected = ExpectedCounts(np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3)))
    probabilities = [
        brute_force_likelihood(hmm, symbols, expected) for symbols in texts
    ]
    batch = np.concatenate(texts), np.array([len(symbols) for symbols in texts])
    actual = hmm.expected_counts(*batch)
    assert hmm.log_likelihoods(*batch) == pytest.approx(np.log(probabilities))
    for name, values in vars(expected).items():
        assert getattr(actual, name) == pytest.approx(values)


def test_long_sequence_preserves_counts_without_underflow():
    rng = np.random.default_rng(0)
    params = (
        np.full(4, 0.25),
        0.98 * np.eye(4) + 0.005,
        rng.dirichlet(np.ones(5000), 4).T.copy(),
    )
    symbols = rng.integers(5000, size=700_000)
    lengths = np.array([700_000])
    hmm = HiddenMarkovModel(*params)
    rechunked_hmm = HiddenMarkovModel(*params, piece_tokens=3001)
    counts = hmm.expected_counts(symbols, lengths)
    assert [values.sum() for values in vars(counts).values()] == pytest.approx(
        [1, 699_999, 700_000]
    )
    assert hmm.log_likelihoods(symbols, lengths) == pytest.approx(
        rechunked_hmm.log_likelihoods(symbols, lengths), rel=1e-12
    )


@pytest.mark.parametrize(
    "bounds",
    [{}, {LOOKUP_TOKENS: 0}, {LOOKUP_TOKENS: 40, BLOCK_BYTES: 600, SHARD_TOKENS: 150}],
    ids=len,
)
def test_training_matches_reference_baum_welch_regardless_of_limits(spark, bounds):
    texts = make_bilingual_texts(100)
    reference = ReferenceHMM(texts[:40], states=3, passes=3, seed=5)
    assert 40 < len(reference.own) < len(reference.seen)
    with limits(spark, bounds):
        model = train_language_model(
            documents(spark, texts[:40]).repartition(5), states=3, passes=3, seed=5
        )
        actual = tuples(model.score(documents(spark, texts)))
    assert_scores_close(
        actual, [(i, *reference.scores(text)) for i, text in enumerate(texts)]
    )
    assert model.transition == pytest.approx(reference.chain.transition, rel=1e-4)
    assert (model.distinct, model.train_tokens) == (
        len(reference.seen),
        reference.seen.total(),
    )


def test_likelihood_increases_with_each_pass():
    texts = make_bilingual_texts(40)
    models = [ReferenceHMM(texts, 3, passes) for passes in range(4)]
    assert (
        np.diff(
            [sum(model.scores(text)[-1] for text in texts) for model in models]
        ).min()
        > 0
    )


def test_edge_case_scores_match_reference(odd_docs, any_size):
    model = train_language_model(
        odd_docs.where(~col("doc_id").eqNullSafe(6)), states=2, passes=1
    )
    reference = ReferenceHMM(
        [text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id != 6], states=2, passes=1
    )
    actual = tuples(model.score(odd_docs))
    expected = [
        (doc_id, *reference.scores(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_scores_close(actual, expected)
    assert Counter(row[:3] for row in actual) == Counter(row[:3] for row in expected)


def test_train_and_score_keeps_rows_with_null_condition(odd_docs):
    model, scored_df = train_and_score(odd_docs, col("doc_id") != 6, states=2, passes=1)
    reference = ReferenceHMM(
        [text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id not in (6, None)],
        states=2,
        passes=1,
    )
    assert_scores_close(
        tuples(scored_df),
        [(doc_id, *reference.scores(text)) for doc_id, text, *_ in EDGE_CASE_ROWS],
    )
    assert model.train_tokens == reference.seen.total()


def test_handles_empty_input(spark, no_docs):
    model = train_language_model(no_docs, passes=1)
    assert_scores_close(
        tuples(model.score(documents(spark, ["two words"]))), [(0, 3, 0, 0.0, 0.0)]
    )
    assert model.score(no_docs).collect() == []
    assert train_and_score(no_docs, lit(True), passes=1)[1].collect() == []


def test_report_outperforms_unigram_baseline_on_held_out_texts(spark, study_folder):
    rows = language_model_scores(spark, study_folder).where(col("held_out")).collect()
    assert (
        sum(row.score - row.base_score for row in rows)
        / sum(row.n_tokens for row in rows)
        > 0.15
    )


def test_never_modifies_session_config(spark, monkeypatch):
    docs = documents(spark, ["one two", None])
    monkeypatch.setattr(
        type(spark.conf),
        "set",
        lambda _conf, key, _value: pytest.fail(f"{key} was set"),
    )
    assert train_language_model(docs, passes=1).score(docs).count() == 2
