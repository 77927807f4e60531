"""Synthetic test documents and plain-Python reference helpers shared by the operator tests."""

import random
import re

import numpy as np

from tests.support import read_parquet_rows, table

LONG_TEXT = " ".join(f"Wort{i * i % 4999}é" for i in range(30_000))
# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key score root copies position count size shard kept spans distance label".split()
)
EDGE_CASE_SCHEMA = ", ".join(
    [
        "doc_id bigint, text string, source string",
        *[f"{name} string" for name in CONFLICTING_COLUMNS],
    ]
)
EDGE_CASE_ROWS = [
    (*row, *["mine"] * len(CONFLICTING_COLUMNS))
    for row in [
        (1, None, None),
        (2, "", "a"),
        (3, " \t\n", "a"),
        (4, "one two three four five six", "b"),
        (4, "one two three four five six", "b"),
        (5, "one two three four five six", None),
        (6, "the same id with one text", "a"),
        (6, "and with quite another 😀 \x00 one", "b"),
        (None, "a text that has no id at all", "b"),
        (None, None, None),
        (-7, LONG_TEXT, "a"),
        (8, "x" * 100_000, "b"),
    ]
]


def documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(spark, "doc_id bigint, text string", *enumerate(texts))


def labels(spark, values):
    return table(spark, "doc_id bigint, label int", *enumerate(values))


def generate_text(seed, num_words, vocabulary=400):
    """Return a list of synthetic words sampled from a Zipf distribution."""
    words = [
        "w" + "".join("abcdefghij"[int(digit)] for digit in str(rank))
        for rank in range(vocabulary)
    ]
    return random.Random(seed).choices(
        words, [1 / (rank + 1) for rank in range(vocabulary)], k=num_words
    )


def split_ascii_words(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def get_held_out_scores(scored_rows, folder, label_column):
    """Return the held-out documents' scores as two arrays: negatives (label 0) and positives (label 1)."""
    true_labels = {
        row["doc_id"]: row[label_column] for row in read_parquet_rows(folder, "labels")
    }
    held_out = [row for row in scored_rows if row.held_out]
    return [
        np.array(
            [row.score for row in held_out if true_labels.get(row.doc_id) == label]
        )
        for label in (0, 1)
    ]


def compute_roc_auc(negative_scores, positive_scores):
    return (1 + np.sign(positive_scores[:, None] - negative_scores).mean()) / 2
