"""Tests for the tokenization, text chunking and join helpers shared by the operators."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import LONG_TEXT
from tests.support import assert_rows, table
from voxcohort.llm.tables import join_skewed, most_frequent
from voxcohort.llm.text import Tokens, iter_text_batches, iter_text_chunks


@settings(deadline=None)
@given(
    st.lists(st.text("aAbß1é .,#_\n\u00a0😀", max_size=12), max_size=6), st.booleans()
)
def test_hashes_are_equal_iff_tokens_are_equal(texts, keep_punctuation):
    tokens = Tokens.of(
        pa.array([text.encode() for text in texts], pa.binary()), keep_punctuation
    )
    expected = [
        re.findall(
            r"[^\W_]+|(?:[^\w\s]|_)+" if keep_punctuation else r"[^\W_]+",
            text.casefold(),
        )
        for text in texts
    ]
    assert tokens.lengths.tolist() == [len(words) for words in expected]
    words = [word for text in expected for word in text]
    assert (
        len(set(zip(words, tokens.hashes, strict=True)))
        == len(set(words))
        == len(set(tokens.hashes))
    )


def test_long_texts_are_chunked_on_word_boundaries():
    chunks = list(iter_text_chunks(LONG_TEXT.encode()))
    assert len(chunks) > 3
    assert [
        word for chunk in chunks for word in chunk.split()
    ] == LONG_TEXT.encode().split()
    # The second text is deliberately invalid UTF-8.
    assert Tokens.of(
        pa.array([LONG_TEXT.encode(), b"bad \xff\xfe bytes"])
    ).lengths.tolist() == [30_000, 2]


def test_batches_cover_every_row_once():
    texts = pa.array([b"x" * size for size in (0, 3, 4, 25, 1, 0, 9)])
    assert [(batch.start, batch.stop) for batch in iter_text_batches(texts, 10)] == [
        (0, 3),
        (3, 6),
        (6, 7),
    ]


def test_skewed_join_matches_regular_join(spark, any_size):
    rows = [(max(number - 30, 0), number) for number in range(34)]
    lookup = table(spark, "hot int, name string", (0, "zero"), (2, "two"), (9, "nine"))
    joined = join_skewed(
        table(spark, "hot int, number int", *rows),
        lookup,
        "hot",
        spread_by="number",
        how="left",
    )
    assert_rows(
        joined, [(key, number, {0: "zero", 2: "two"}.get(key)) for key, number in rows]
    )


def test_most_frequent_excludes_ties_at_cutoff(spark):
    counts = table(
        spark, "word string, count bigint", ("a", 9), ("b", 4), ("c", 4), ("d", 1)
    )
    assert [most_frequent(counts, limit).count() for limit in (0, 2, 3, 5)] == [
        0,
        1,
        3,
        4,
    ]
