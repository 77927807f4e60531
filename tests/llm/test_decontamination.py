"""Tests for benchmark decontamination."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import assert_rows, read_parquet_rows, table
from voxcohort.llm import decontamination
from voxcohort.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    edit_distances,
    mark_contaminated,
)
from voxcohort.llm.queries import benchmark_contamination
from voxcohort.runtime import materialize


def benchmark(spark, *items):
    return table(spark, "item_id bigint, text string", *items)


def reference_edit_distances(pattern, text):
    column = list(range(len(pattern) + 1))
    distances = []
    for word in text:
        previous, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (pattern_word != word),
                    previous[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        distances.append(column[-1])
    return distances


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 4), max_size=120),
)
def test_bit_parallel_edit_distances_match_dynamic_programming(pattern, text):
    assert list(edit_distances(pattern, text)) == reference_edit_distances(
        pattern, text
    )


@pytest.mark.parametrize(
    "opening", ["", "uvwxyzu"], ids=["distinct items", "a shared opening"]
)
def test_finds_all_matches_within_max_edit_distance(spark, any_size, opening):
    rng = random.Random(7)
    items = [
        [*opening, *rng.choices("abcdef", k=length)]
        for length in (5, 8, 10, 14, 20, 31, 70)
    ]

    def mutate_and_pad(words):
        mutated = [
            token
            for word in words
            for token in rng.choices([[word], [], ["x"], [word, "y"]], [12, 1, 1, 1])[0]
        ]
        return (
            rng.choices("abcdef", k=rng.choice([0, 40]))
            + mutated
            + rng.choices("abcdef", k=rng.choice([0, 9]))
        )

    texts = [mutate_and_pad(rng.choice(items)) for _ in range(150)]
    pair_distances = {
        (i, j): reference_edit_distances(item, text)
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
    }
    expected = [
        (i, j, min(distances), distances.index(min(distances)) + 1)
        for (i, j), distances in pair_distances.items()
        if min(distances) <= len(items[j]) // 5
    ]
    assert 50 < len(expected) < 200
    docs = documents(spark, map(" ".join, texts))
    matches_df = find_benchmark_matches(
        docs, benchmark(spark, *enumerate(map(" ".join, items)))
    )
    assert_rows(
        matches_df.select("doc_id", "item_id", "distance", "end_word"), expected
    )


def test_match_ignores_case_and_punctuation_and_reports_position(spark):
    item = "What is the capital of the country north of Spain?"
    texts = [
        "Quiz: WHAT is the capital -- of that country north of spain? Paris.",
        item[:22],
        item[22:],
    ]
    assert_rows(
        find_benchmark_matches(documents(spark, texts), benchmark(spark, (9, item))),
        [(0, 9, 10, 1, 1, 11)],
    )


def test_matches_short_items_and_scripts_without_spaces(spark):
    items = benchmark(
        spark,
        (1, "Canary7f3a"),
        (2, "four word canary string"),
        (3, "下列哪一项是光合作用的主要产物？"),
    )
    texts = [
        "a CANARY7F3A here",
        "the four word canary string",
        "four word string",
        "题目：下列哪个项是光合作用的主要产物呢",
    ]
    matches_df = find_benchmark_matches(documents(spark, texts), items).select(
        "doc_id", "item_id", "distance"
    )
    assert_rows(matches_df, [(0, 1, 0), (1, 2, 0), (3, 3, 1)])


@pytest.mark.parametrize(
    ("phrase_words", "most_hits"), [(5, 0), (9, 0), (40, 300 * 100 * 10)]
)
def test_common_phrase_hits_are_pruned_before_edit_distance(phrase_words, most_hits):
    phrase = " ".join(f"phrase{position}" for position in range(phrase_words))
    items = [
        phrase + "".join(f" own{item}x{position}" for position in range(20))
        for item in range(300)
    ]
    index = decontamination._BenchmarkIndex.of(
        pa.table({"item_id": range(300), "text": [text.encode() for text in items]}),
        0.2,
    )
    clean_words = decontamination._words(
        pa.array([f"{'filler ' * 90} {phrase} {'filler ' * 90}".encode()] * 100)
    )
    hit_batches = list(index.hits(clean_words))
    assert sum(map(len, hit_batches)) <= most_hits and all(
        index.plausible(clean_words, hits).empty for hits in hit_batches
    )
    leaked_words = decontamination._words(
        pa.array([items[7].replace("own7x3 ", "").encode()])
    )
    assert [
        (item, distance) for _, item, _, distance, *_ in index.matches(leaked_words)
    ] == [(7, 1)]


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    tail = " ".join(LONG_TEXT.split()[-12:])
    items = benchmark(
        spark,
        (1, None),
        (2, ""),
        (3, " ?! "),
        (None, tail),
        *[(5, "two three four five six")] * 2,
    )
    leaked_ids = {4, 5, -7}
    expected = [
        (row[0], True, 1, 0) if row[0] in leaked_ids else (row[0], False, 0, None)
        for row in EDGE_CASE_ROWS
    ]
    assert_rows(
        mark_contaminated(odd_docs, items).select(
            "doc_id", "contaminated", "n_items", "distance"
        ),
        expected,
    )
    assert_rows(
        drop_contaminated(odd_docs, items),
        [row for row in EDGE_CASE_ROWS if row[0] not in leaked_ids],
    )
    assert_rows(drop_contaminated(odd_docs, benchmark(spark)), EDGE_CASE_ROWS)
    assert drop_contaminated(no_docs, items).collect() == []


def test_report_flags_exactly_the_documents_containing_an_item(
    spark, study_folder, corpus
):
    items = [
        row["text"].casefold() for row in read_parquet_rows(study_folder, "benchmark")
    ]
    expected = [
        (doc_id, any(item in text.casefold() for item in items))
        for doc_id, text in corpus.items()
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 10
    assert_rows(
        benchmark_contamination(spark, study_folder).select("doc_id", "contaminated"),
        expected,
    )


def test_drops_contaminated_documents_across_batch_chunks_without_join(spark, capsys):
    item = "which of these seven made up rivers runs north"
    texts = ["x" * 800_000 + (f" {item}" if i % 3 == 1 else "") for i in range(8)]
    clean_df = drop_contaminated(
        materialize(documents(spark, texts).coalesce(1)), benchmark(spark, (1, item))
    )
    clean_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert_rows(clean_df.select("doc_id"), [(0,), (2,), (3,), (5,), (6,)])
