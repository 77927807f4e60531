"""Tests for token alignment, checked against the upstream tokenizer libraries and a brute-force byte-level alignment."""

import hashlib
import os
import random
from collections import Counter
from functools import cache
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import col, lit

from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import limits, read_parquet_rows, table, tuples
from voxcohort.llm import queries
from voxcohort.llm.corpus import BYTE_LEVEL_FILE, SENTENCE_PIECE_FILE
from voxcohort.llm.tables import MAX_BROADCAST_BYTES
from voxcohort.llm.token_alignment import (
    LOOKUP_PAIRS,
    MAX_CACHED_WINDOWS,
    align_tokenizers,
)
from voxcohort.llm.tokenizer_files import (
    Tokenizer,
    load_byte_level_bpe,
    load_sentencepiece,
)

TEXTS = [
    "The tokenizers disagree about antidisestablishmentarianism, don't they?",
    "The tokenizers disagree.",
    "  two  spaces   and\ttabs\n\n lines \r\n",
    "<|endoftext|> and <s> and </s> and <unk> and <0x41>",
    "日本語のテキスト 😀😀 naïve 1234567",
    "a ▁ that one tokenizer reads as a space",
    " ",
    "",
    None,
]


def get_tokenizer_path(filename):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


@cache
def loaded():
    return load_byte_level_bpe(get_tokenizer_path(BYTE_LEVEL_FILE)), load_sentencepiece(
        get_tokenizer_path(SENTENCE_PIECE_FILE)
    )


@cache
def libraries():
    tokenizer_a = tokenizers.Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL_FILE))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCE_PIECE_FILE)
    )


def plain_alignment(text):
    """Return a text's alignment groups and token links by mapping each byte to its token in both tokenizers."""
    tokenizer_a, tokenizer_b = libraries()
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    ids_b = tokenizer_b.encode(text or "")
    ids_a = encoded.ids
    pieces = [tokenizer_b.id_to_piece(id_).replace("▁", " ") for id_ in ids_b]
    piece_bytes = [
        bytes([int(piece[1:5], 16)]) if tokenizer_b.is_byte(id_) else piece.encode()
        for id_, piece in zip(ids_b, pieces)
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [], []
    byte_to_token = [
        [i for i, token in enumerate(tokens) for _ in token]
        for tokens in (encoded.tokens, piece_bytes)
    ]
    links = sorted(set(zip(*byte_to_token, strict=True)))
    groups = []
    prev_link = (-1, -1)
    for i, j in links:
        if i != prev_link[0] and j != prev_link[1]:
            groups.append(([], []))
        groups[-1][0].extend(ids_a[prev_link[0] + 1 : i + 1])
        groups[-1][1].extend(ids_b[prev_link[1] + 1 : j + 1])
        prev_link = i, j
    return groups, [(ids_a[i], ids_b[j]) for i, j in links]


def brute_force_alignment(rows):
    aligned = [(doc_id, *plain_alignment(text)) for doc_id, text in rows]
    pair_counts = Counter(link for *_, links in aligned for link in links)
    max_counts = Counter()
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    results = []
    for doc_id, groups, links in aligned:
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(pair_counts[link] == max_counts[link[1]] for link in links)
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        results.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(links),
                n_best,
                sum(map(pair_counts.get, links)),
                serialized,
            )
        )
    return sorted(results, key=str)


@pytest.mark.parametrize(
    "bounds",
    [
        {},
        {LOOKUP_PAIRS: 12, MAX_CACHED_WINDOWS: 3},
        {LOOKUP_PAIRS: 0, MAX_BROADCAST_BYTES: 0},
    ],
)
def test_summary_matches_brute_force_regardless_of_size_limits(spark, bounds):
    with limits(spark, bounds):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
        try:
            actual = tuples(
                align_tokenizers(
                    documents(spark, TEXTS).coalesce(2), *loaded()
                ).summary()
            )
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(actual, key=str) == brute_force_alignment(enumerate(TEXTS))


def test_groups_and_pair_counts_match_brute_force(spark):
    aligned = align_tokenizers(documents(spark, TEXTS), *loaded())
    expected = list(map(plain_alignment, TEXTS))
    actual = [
        [tuple(group) for group in row.groups]
        for row in aligned.groups().orderBy("doc_id").collect()
    ]
    assert actual == [groups for groups, _ in expected]
    pair_counts = {
        (row.a_id, row.b_id): row["count"] for row in aligned.pair_counts.collect()
    }
    assert pair_counts == Counter(link for _, links in expected for link in links)


def test_space_is_an_anchor_only_at_a_shared_token_boundary(spark):
    # Stub tokenizers; the second has a token that spans two words.
    tokenizer_a = Tokenizer(
        [b" new", b" york", b" city"], lambda: lambda _text: [0, 1, 2]
    )
    tokenizer_b = Tokenizer(
        [b" new y", b"ork", b" city"], lambda: lambda _text: [0, 1, 2]
    )
    summary = align_tokenizers(
        documents(spark, ["new york city"]), tokenizer_a, tokenizer_b
    ).summary()
    assert tuples(summary) == [(0, 3, 3, 2, 4, 4, 4, "0,1|0,1;2|2")]


def test_handles_edge_case_rows(odd_docs):
    docs = odd_docs.withColumns(
        dict.fromkeys(["row", "windows", "n_best"], lit("mine"))
    )
    actual = tuples(align_tokenizers(docs, *loaded()).summary())
    assert sorted(actual, key=str) == brute_force_alignment(
        [row[:2] for row in EDGE_CASE_ROWS]
    )


def test_invalid_utf8_produces_no_tokens(spark):
    # The text is deliberately invalid UTF-8.
    docs = table(spark, "doc_id bigint, text binary", (1, b"a \xff b")).withColumn(
        "text", col("text").cast("string")
    )
    assert tuples(align_tokenizers(docs, *loaded()).summary()) == [
        (1, 0, 0, 0, 0, 0, 0, "")
    ]


def test_empty_input_returns_empty_reports(no_docs):
    aligned = align_tokenizers(no_docs, *loaded())
    assert (
        aligned.summary().isEmpty()
        and aligned.groups().isEmpty()
        and aligned.pair_counts.isEmpty()
    )


def test_byte_level_ids_match_tokenizers_library():
    rng = random.Random(0)
    encode = loaded()[0].start()
    fragments = [*" \n\t\r\x0b\x1c\x85\xa0 'sdl1²é字", "  ", "'ll", "́"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    texts += [
        "".join(
            chr(rng.randrange(0xE000, 0x20000)) + rng.choice(fragments)
            for _ in range(9000)
        )
    ]
    for text in [*texts, " " * 1_200_000 + "x"]:
        assert (
            list(encode(text))
            == libraries()[0].encode(" " + text, add_special_tokens=False).ids
        )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_byte_level_bpe(get_tokenizer_path("word_bpe_49k.json"))


def test_report_matches_brute_force(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    reference = brute_force_alignment(
        [
            (row["doc_id"], row["text"])
            for row in read_parquet_rows(data_dir, "documents")
        ]
    )
    expected = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in reference
    ]
    assert sorted(tuples(queries.token_alignments(spark, data_dir))) == sorted(expected)
