"""Tests for substring deduplication, checked against a brute-force index of all word windows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)
from tests.support import limits, table, tuples
from voxcohort.llm import window_sieve
from voxcohort.llm.packets import pack, unpack
from voxcohort.llm.substring_dedup import mark_repeats, remove_repeats
from voxcohort.llm.suffix_trees import (
    SUBTREE_BYTES,
    find_frequent_prefixes,
    find_deep_leaves,
)
from voxcohort.llm.tables import MAX_BROADCAST_BYTES
from voxcohort.llm.window_sieve import SIEVE_BYTES, find_candidate_passages
from voxcohort.llm.words import Words
from voxcohort.runtime import ROWS_PER_TASK


def brute_force_substring_dedup(rows, window_size):
    """Return each row's ID, deduplicated text, original word count and removed word count."""
    tokenized = [
        (doc_id, [word.decode() for word in (text or "").encode().split()])
        for doc_id, text in rows
    ]

    def windows(doc_id, words):
        return [
            (i, tuple(words[i : i + window_size]))
            for i in range(len(words) - window_size + 1)
            if doc_id is not None
        ]

    min_doc_ids, results = {}, []
    for doc_id, words in tokenized:
        for _, window in windows(doc_id, words):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for doc_id, words in tokenized:
        removed = {
            i + j
            for i, window in windows(doc_id, words)
            if min_doc_ids[window] < doc_id
            for j in range(window_size)
        }
        results.append(
            (
                doc_id,
                " ".join(word for i, word in enumerate(words) if i not in removed),
                len(words),
                len(removed),
            )
        )
    return sorted(results, key=str)


def run_substring_dedup(docs, window_size):
    deduplicated = remove_repeats(docs, window_size, keep_spacing=False)
    return sorted(
        tuples(deduplicated.select("doc_id", "text", "n_words", "n_removed")), key=str
    )


def make_overlapping_texts():
    """Build texts that mix shared and per-text passages, including one very common passage and runs of a single word."""
    rng = random.Random(1)
    passages = [generate_text(seed, 30, vocabulary=20) for seed in range(8)]
    texts = []
    for seed in range(90):
        shared_suffix = rng.choice(passages)[rng.randrange(10) :]
        parts = [
            generate_text(100 + seed, 12, vocabulary=3),
            passages[0][:9],
            shared_suffix,
            ["la"] * rng.randrange(40),
        ]
        texts.append(
            rng.choice([" ", "\n", " \t "]).join(
                word for part in parts for word in part
            )
        )
    return texts + texts[:10]


@pytest.mark.parametrize("length", [1, 5, 13])
def test_matches_brute_force(spark, length):
    texts = make_overlapping_texts()
    assert run_substring_dedup(
        documents(spark, texts).repartition(3), length
    ) == brute_force_substring_dedup(enumerate(texts), length)


def test_matches_brute_force_with_small_groups_and_shuffle_joins(spark):
    texts = make_overlapping_texts()
    with limits(
        spark,
        {
            SIEVE_BYTES: 2000,
            SUBTREE_BYTES: 5000,
            MAX_BROADCAST_BYTES: 0,
            ROWS_PER_TASK: 200,
        },
    ):
        assert run_substring_dedup(
            documents(spark, texts).repartition(5), 5
        ) == brute_force_substring_dedup(enumerate(texts), 5)


def test_suffix_trees_reject_prefilter_false_positives(spark, monkeypatch):
    texts = [
        *make_overlapping_texts()[:20],
        *[" ".join(generate_text(seed, 200)) for seed in range(500, 505)],
    ]
    docs = documents(spark, texts)
    assert find_candidate_passages(docs, 8).where(col("key.id") >= 20).isEmpty()
    monkeypatch.setattr(window_sieve, "_FINGERPRINT_BITS", 1)
    assert find_candidate_passages(docs, 8).where(col("key.id") >= 20).count() == 5
    assert run_substring_dedup(docs, 8) == brute_force_substring_dedup(
        enumerate(texts), 8
    )


def test_only_frequent_prefixes_are_extended(spark):
    rows = [(n, f"of the w{n} ".encode(), 3, n, n) for n in range(40)] + [
        (99, b"a rare start ", 3, 0, 1)
    ]
    passages = table(
        spark,
        "number bigint, passage binary, n_words bigint, first bigint, last bigint",
        *rows,
    )
    assert len(find_frequent_prefixes(passages, 3, 16)) == len(["of", "of the"])


def test_deep_nodes_require_leaves_from_two_documents():
    symbols = np.array(
        [[1, 2, 3], [1, 2, 4], [1, 2, 3], [5, 5, 5], [5, 5, 5], [6, 6, 6]]
    )
    leaves, sources = find_deep_leaves(
        symbols, np.array([7, 1, 4, 2, 2, 3]), np.array([7, 1, 4, 2, 2, 9])
    )
    assert sorted(zip(leaves.tolist(), sources.tolist(), strict=True)) == [
        (0, 4),
        (2, 4),
        (5, 3),
    ]


def test_repeats_are_maximal_and_include_source_doc_id(spark):
    texts = ["a b c d e", "x d e f g", "a b c d e f g h", "A b c", "q r s q r s"]
    repeats_by_doc = {
        row.doc_id: list(map(tuple, row.repeats))
        for row in mark_repeats(documents(spark, texts), 3).collect()
    }
    assert repeats_by_doc == {0: [], 1: [], 2: [(0, 5, 0), (3, 7, 1)], 3: [], 4: []}


def test_preserves_whitespace_around_removed_spans(spark):
    texts = [" a  b\tc\n", "Title\n\na b c\nown words\n  end\n"]
    deduplicated = remove_repeats(documents(spark, texts), 3)
    assert sorted(tuples(deduplicated.select("doc_id", "text"))) == [
        (0, texts[0]),
        (1, "Title\n\nown words\n  end"),
    ]


def test_handles_edge_case_rows_and_duplicated_long_text(spark, odd_docs):
    duplicates = [
        (9, "start " + LONG_TEXT),
        (10, "a text that has no id at all"),
        (11, "so the same id with one more"),
    ]
    docs = odd_docs.unionByName(
        table(spark, "doc_id bigint, text string", *duplicates),
        allowMissingColumns=True,
    )
    deduplicated = remove_repeats(
        docs.withColumns(dict.fromkeys(["cut", "repeats", "n_words"], lit("mine"))),
        4,
        False,
    )
    rows = tuples(
        deduplicated.select(
            "doc_id", "text", "n_words", "n_removed", "cut", *CONFLICTING_COLUMNS
        )
    )
    assert sorted((row[:4] for row in rows), key=str) == brute_force_substring_dedup(
        [row[:2] for row in EDGE_CASE_ROWS] + duplicates, 4
    )
    assert {value for row in rows for value in row[4:]} == {"mine", None}


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeats(no_docs).isEmpty()


def test_windows_are_independent_of_batch_size():
    words = Words.of(
        pa.array([b"a bb\n\nccc " + b"d" * 20 + b" a bb", b"", b"a", b" a bb ccc"])
    )
    expected = [
        b"a bb ",
        b"bb ccc ",
        b"ccc " + b"d" * 20 + b" ",
        b"d" * 20 + b" a ",
        b"a bb ",
        b"a bb ",
        b"bb ccc ",
    ]
    for batch_size in (1, 3, 100):
        batches = list(words.windows(2, batch_size))
        assert [
            text for batch in batches for text in batch.texts().to_pylist()
        ] == expected
        hashes = np.concatenate([batch.hashes() for batch in batches]).tolist()
        assert [hashes.index(window_hash) for window_hash in hashes] == [
            expected.index(text) for text in expected
        ]


def test_packed_records_round_trip():
    records = np.array([[0, -1], [2**62, 7]])
    assert unpack(pack(records), np.int64, 2).tolist() == records.tolist()
    assert unpack(pack(records[:0]), np.int64, 2).shape == (0, 2)
