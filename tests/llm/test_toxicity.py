"""The toxicity classifier. Its insults are made up for the tests."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    compute_roc_auc,
    documents,
    get_held_out_scores,
    labels,
    generate_text,
)
from tests.support import limits
from voxcohort.llm.queries import toxicity_scores
from voxcohort.llm.toxicity import (
    MAX_MODEL_NGRAMS,
    WORD_BITS,
    encode_bigrams,
    train_toxicity_model,
)


def text(seed, insult=None):
    words = generate_text(seed, 40)
    return " ".join([*words[:10], insult or "", *words[10:]])


def is_toxic(doc_id):
    return doc_id % 5 == 0


@pytest.fixture(scope="module")
def trained(spark):
    """Return synthetic documents and a model trained on a labelled subset of them.

    Toxic documents contain either a one-word insult or a bigram whose words are harmless on their own.
    """
    insults = ["Blorf!", "snark face"]
    harmless = ["snark", "face", "face snark", "snark wa face"]
    texts = [
        text(i, insults[i % 2] if is_toxic(i) else harmless[i % 4]) for i in range(1000)
    ]
    docs = documents(spark, texts)
    return docs, train_toxicity_model(
        docs, labels(spark, [int(is_toxic(i)) for i in range(700)])
    )


def test_detects_toxic_words_and_phrases_in_unlabelled_documents(trained):
    docs, model = trained
    retained_ids = {
        row.doc_id
        for row in model.drop_toxic(docs).where(col("doc_id") >= 700).collect()
    }
    assert retained_ids == {i for i in range(700, 1000) if not is_toxic(i)}


def test_detects_unseen_insult_variant_by_stem(spark):
    texts = [text(i, f"blorf{i % 35}" if is_toxic(i) else None) for i in range(300)]
    model = train_toxicity_model(
        documents(spark, texts), labels(spark, [int(is_toxic(i)) for i in range(300)])
    )
    assert model.drop_toxic(
        documents(spark, ["wa blorfest", "wa bluest"])
    ).collect() == [(1, "wa bluest")]


def test_conditional_probabilities_sum_to_one_in_both_models(trained):
    docs, model = trained
    texts = pa.array(
        [row.text.encode() for row in docs.where(col("doc_id") < 700).collect()]
    )
    seen = np.unique(encode_bigrams(texts)[0] >> WORD_BITS)
    unseen = 12345
    for context in [*seen[:4], unseen]:
        total = sum(
            model.models.probabilities(np.array([context << WORD_BITS | word]))
            for word in [*seen, unseen]
        )
        assert total.ravel() == pytest.approx([1, 1])


def test_models_reduce_to_kneser_ney_when_classes_are_identical(spark):
    texts = ["a b a c", "b c c a b", "c"]
    model = train_toxicity_model(
        documents(spark, texts * 2), labels(spark, [0, 0, 0, 1, 1, 1]), min_types=1
    )
    bigram_counts = Counter(
        bigram for doc in texts * 2 for bigram in pairwise(["", *doc.split(), ""])
    )
    continuation_counts = Counter(word for _, word in bigram_counts)

    def probability(context, word):
        backoff = (
            max(continuation_counts[word] - 0.75, 0)
            + 0.75 * len(continuation_counts) / (len(continuation_counts) + 1)
        ) / len(bigram_counts)
        successor_counts = [
            count
            for (prev_word, _), count in bigram_counts.items()
            if prev_word == context
        ]
        return (
            (
                max(bigram_counts[context, word] - 0.75, 0)
                + 0.75 * len(successor_counts) * backoff
            )
            / sum(successor_counts)
            if successor_counts
            else backoff
        )

    expected = [
        probability(*bigram) for bigram in pairwise(["", "a", "a", "new", "b", "c", ""])
    ]
    for actual in model.models.probabilities(
        encode_bigrams(pa.array([b"a a new b c"]))[0]
    ):
        assert actual == pytest.approx(expected)


def test_near_duplicate_toxic_documents_do_not_bias_harmless_words(spark):
    texts = [text(i, "blorf" if is_toxic(i) else None) for i in range(300)]
    duplicates = [f"{text(-1, 'blorf')} reply{i}" for i in range(150)]
    labels_df = labels(spark, [int(is_toxic(i)) for i in range(300)] + [1] * 150)
    model = train_toxicity_model(documents(spark, texts + duplicates), labels_df)
    assert [
        row.doc_id
        for row in model.drop_toxic(
            documents(spark, [text(-1), duplicates[0]])
        ).collect()
    ] == [0]


def test_drops_score_at_threshold_and_rejects_oversized_model(spark, trained):
    docs, model = trained
    single_doc = docs.where(col("doc_id") == 1)
    assert model.drop_toxic(single_doc, model.score(single_doc).first().score).isEmpty()
    with limits(spark, {MAX_MODEL_NGRAMS: 10}), pytest.raises(
        ValueError, match="lower max_examples"
    ):
        train_toxicity_model(docs, labels(spark, [0, 1] * 50))


def test_scores_and_preserves_all_edge_case_rows(spark, trained, odd_docs, no_docs):
    rows = (
        train_toxicity_model(odd_docs, labels(spark, [1, 0, 0, None, 1, 1, 1, 0, 0]))
        .score(odd_docs)
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in rows)
    _, model = trained
    assert Counter(model.drop_toxic(odd_docs).collect()) == Counter(EDGE_CASE_ROWS)
    assert model.drop_toxic(no_docs).collect() == []


@pytest.mark.parametrize("known", [[], [1] * 9])
def test_scores_are_neutral_when_a_class_is_missing(spark, odd_docs, known):
    model = train_toxicity_model(odd_docs, labels(spark, known))
    assert {row.score for row in model.score(odd_docs).collect()} == {0.5}


def test_report_is_accurate_on_held_out_labels(spark, study_folder):
    data_dir = study_folder.replace("sf0.01", "sf0.1")
    clean_scores, toxic_scores = get_held_out_scores(
        toxicity_scores(spark, data_dir).collect(), data_dir, "toxic"
    )
    # One in sixteen documents labelled toxic is junk text that no longer contains insults, capping ROC AUC near 0.97.
    assert compute_roc_auc(clean_scores, toxic_scores) > 0.96
    assert (toxic_scores >= 0.7).mean() > 0.9
    assert (clean_scores >= 0.7).mean() < 0.01
