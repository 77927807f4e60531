"""Tests for exact deduplication."""

import random

import pytest

from tests.llm.texts import LONG_TEXT, documents
from tests.support import assert_rows, table
from voxcohort.llm.exact_dedup import (
    HASH_PARAMS,
    compute_fingerprints,
    mark_exact_duplicates,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_duplicate_groups(texts):
    groups = [
        [doc_id for doc_id, other in enumerate(texts) if other == text]
        for text in texts
    ]
    return [
        (doc_id, group[-1], len(group), doc_id == group[-1])
        for doc_id, group in enumerate(groups)
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_bytes):
    texts = [b"", b"\x00", b"exactly", random.Random(0).randbytes(100)]
    fingerprints = compute_fingerprints(
        table(spark, "key int, bytes binary", *enumerate(texts), (3, texts[3])),
        chunk_bytes,
    )
    fingerprints = {row.key: tuple(row.fingerprint) for row in fingerprints.collect()}
    for key, text in enumerate(texts):
        residues = [
            sum(byte * base**i for i, byte in enumerate(text)) % prime
            for prime, base in HASH_PARAMS
        ]
        assert fingerprints[key] == (len(text), *residues)


def test_hash_collisions_do_not_merge_distinct_texts(spark, any_size):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abé", k=4)) for _ in range(120)] + ["abab"] * 60
    marked_df = mark_exact_duplicates(
        documents(spark, texts), chunk_bytes=3, fields=[(3, 2)]
    )
    assert_rows(marked_df.select(*RESULT_COLUMNS), reference_duplicate_groups(texts))


def test_long_texts_are_duplicates_only_if_byte_identical(spark):
    texts = [
        LONG_TEXT,
        LONG_TEXT[:-1] + "è",
        LONG_TEXT,
        LONG_TEXT + " ",
        LONG_TEXT.lower(),
    ]
    assert_rows(
        mark_exact_duplicates(documents(spark, texts)).select(*RESULT_COLUMNS),
        reference_duplicate_groups(texts),
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    empty_rows = [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)]
    duplicate_rows = [(4, 5, 2, False), (4, 5, 2, False), (5, 5, 2, True)]
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 6, 6, None, -7, 8)]
    marked_df = mark_exact_duplicates(odd_docs)
    assert_rows(
        marked_df.select(*RESULT_COLUMNS, "key"),
        [(*row, "mine") for row in empty_rows + duplicate_rows + unique_rows],
    )
    assert mark_exact_duplicates(no_docs).select(*RESULT_COLUMNS).collect() == []
