"""Tests for the quality classifier."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    compute_roc_auc,
    documents,
    get_held_out_scores,
    labels,
    generate_text,
)
from tests.support import assert_rows, table
from voxcohort.llm.examples import sample_labelled_examples
from voxcohort.llm.quality import FtrlOptimizer, NgramHasher, train_quality_model
from voxcohort.llm.queries import quality_scores


def test_feature_values_are_sqrt_of_per_document_ngram_frequencies():
    texts = ["a b c a B!! x x y x", "", "x"]
    tokenized_texts = ["a b c a b !! x ditto y ditto", "", "x"]
    ((offsets, features, values),) = NgramHasher().vectors(
        pa.array([text.encode() for text in texts])
    )
    for text, start, stop in zip(tokenized_texts, offsets, offsets[1:], strict=False):
        words = text.split()
        ngram_counts = Counter([*words, *zip(words, words[1:], strict=False)])
        expected = [
            math.sqrt(count / ngram_counts.total()) for count in ngram_counts.values()
        ]
        assert sorted(values[start : stop - 1]) == pytest.approx(sorted(expected))
        assert (features[stop - 1], values[stop - 1]) == (1 << 18, 1)


def test_update_matches_published_ftrl_rule():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 8))
    z = defaultdict(float)
    n = defaultdict(float)

    def weight(i):
        return (
            0
            if abs(z[i]) <= 0.1
            else -(z[i] - math.copysign(0.1, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.2)
        )

    for _ in range(50):
        features, values = rng.choice(8, 3, replace=False), rng.random(3)
        label = int(0 in features)
        old_weights = [weight(i) for i in features]
        optimizer.update(state, features, values, label)
        error = 1 / (1 + math.exp(-np.dot(old_weights, values))) - label
        for i, value, old_weight in zip(features, values, old_weights, strict=True):
            gradient = error * value
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * old_weight
            )
            n[i] += gradient**2
    assert optimizer.weights(state) == pytest.approx([weight(i) for i in range(8)])


def reference_ftrl_weight(z, n):
    return (
        0.0
        if abs(z) <= 0.05
        else -(z - math.copysign(0.05, z)) / (0.1 + math.sqrt(n) + 0.01)
    )


def reference_score(state, vector):
    return 1 / (
        1
        + math.exp(
            -sum(
                reference_ftrl_weight(*state.get(i, (0, 0))) * value
                for i, value in vector.items()
            )
        )
    )


def reference_training_epoch(initial_state, shards):
    """Train each shard from ``initial_state``, one example and feature at a time, then average the updates."""
    updates = defaultdict(list)
    for examples in shards:
        state = dict(initial_state)
        for vector, label in examples:
            error = reference_score(state, vector) - label
            for i, value in vector.items():
                (z, n), gradient = state.get(i, (0, 0)), error * value
                new_n = n + gradient**2
                state[i] = (
                    z
                    + gradient
                    - (math.sqrt(new_n) - math.sqrt(n)) * reference_ftrl_weight(z, n),
                    new_n,
                )
        for i, feature_state in state.items() - initial_state.items():
            updates[i].append(feature_state)
    return initial_state | {
        i: tuple(np.mean(feature_states, axis=0))
        for i, feature_states in updates.items()
    }


def test_scores_match_reference_implementation(spark):
    texts = [
        " ".join([*generate_text(i, i % 20), *["buy now !!!"] * (i % 3 == 0)])
        for i in range(120)
    ]
    docs = documents(spark, texts)
    labels_df = labels(spark, [int(i % 3 > 0) for i in range(90)])

    def vectorize(text):
        ((_, features, values),) = NgramHasher().vectors(pa.array([bytes(text)]))
        return dict(zip(features.tolist(), values.tolist(), strict=True))

    sample = (
        sample_labelled_examples(docs, labels_df, 90, seed=42)[0]
        .withColumn("hash", F.hash("draw"))
        .collect()
    )
    shards = [
        [
            (vectorize(row.text), row.label)
            for row in sorted(sample)
            if row.hash % 3 == shard
        ]
        for shard in range(3)
    ]
    state = {}
    for _ in range(4):
        state = reference_training_epoch(state, shards)
    scored = (
        train_quality_model(docs, labels_df, examples_per_shard=30)
        .score(docs)
        .select("doc_id", "score")
    )
    assert_rows(
        scored,
        [
            (i, reference_score(state, vectorize(text.encode())))
            for i, text in enumerate(texts)
        ],
        1e-6,
    )


def test_sharded_training_learns_word_order_regardless_of_partitioning(spark):
    phrases = ["man bites dog", "dog bites man"]
    texts = [
        " ".join([*generate_text(i, 12), phrases[i % 2], *generate_text(-i, 5)])
        for i in range(400)
    ]
    docs = documents(spark, texts)
    labels_df = labels(spark, [i % 2 for i in range(300)])
    model, retrained = (
        train_quality_model(df, labels_df, examples_per_shard=80)
        for df in (docs, docs.repartition(7))
    )
    assert retrained.weights == pytest.approx(model.weights, abs=1e-9)
    assert all(
        (row.score > 0.5) == row.doc_id % 2
        for row in model.score(docs).where(col("doc_id") >= 300).collect()
    )


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = documents(spark, map(str, range(300)))
    labels_df = table(
        spark,
        "doc_id bigint, label int",
        (0, None),
        (1, 7),
        (2, 0),
        (2, 1),
        (None, 1),
        (999, 1),
        (3, 0),
    )
    examples, count = sample_labelled_examples(docs, labels_df, 10, seed=1)
    assert (
        count,
        sorted((bytes(row.text), row.label) for row in examples.collect()),
    ) == (2, [(b"2", 1), (b"3", 0)])
    examples, count = sample_labelled_examples(
        docs, labels(spark, [1] * 300), 10, seed=1
    )
    assert count == examples.count() == 10


def test_scores_all_edge_case_rows(spark, odd_docs, no_docs):
    model = train_quality_model(
        odd_docs, labels(spark, [1, 0, 0, None, 1, 1, 1, 0, 0]), passes=2
    )
    rows = model.score(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 < row.score < 1 and row.label == "mine" for row in rows)
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1
    assert model.score(no_docs).collect() == []


def test_scores_are_neutral_without_training_examples(spark, odd_docs, no_docs):
    model = train_quality_model(no_docs, labels(spark, []), passes=1)
    assert {row.score for row in model.score(odd_docs).collect()} == {0.5}


def test_report_is_accurate_on_held_out_labels(spark, study_folder, corpus):
    result = quality_scores(spark, study_folder).collect()
    negative_scores, positive_scores = get_held_out_scores(
        result, study_folder, "quality"
    )
    assert sorted(row.doc_id for row in result) == sorted(corpus)
    assert compute_roc_auc(negative_scores, positive_scores) > 0.98
    assert min((negative_scores < 0.5).mean(), (positive_scores >= 0.5).mean()) > 0.9
