"""Substring deduplication: remove passages that appear in an earlier document, such as licences and boilerplate.

A prefilter reduces the corpus to candidate passages. Each distinct passage is inserted into a prefix-partitioned
suffix tree once, however many documents contain it, and the tree's maximal repeats are joined back to all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from voxcohort.llm.suffix_trees import find_maximal_repeats
from voxcohort.llm.tables import join_results, join_skewed, row_key, unique_column_name
from voxcohort.llm.text import iter_text_batches, text_bytes
from voxcohort.llm.window_sieve import find_candidate_passages
from voxcohort.llm.words import Words
from voxcohort.runtime import ROWS_PER_TASK, materialize, compute_partition_count

_SPAN_TYPE = "array<struct<start: bigint, end: bigint, source_id: bigint>>"
# A passage is a hot key if its occurrence count exceeds ROWS_PER_TASK divided by this value.
_HOT_KEYS_PER_TASK = 200


def mark_repeats(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Add ``repeats`` to every row: the word spans that also occur in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared byte for byte. A span covers word offsets [``start``, ``end``),
    and each window of ``min_words`` words in it first occurs in document ``source_id``. Spans are sorted, and those
    with different sources may overlap. Text that repeats only within a single document isn't marked.

    Null, empty and too-short texts have no repeats, and long texts are searched in full. Rows with the same id don't
    match each other, so duplicate rows get the same result. A row with a null id is neither marked nor a source.
    An existing ``repeats`` column is overwritten, and empty input returns an empty DataFrame.
    """
    marked = join_results(docs, row_key(), _find_repeats_by_row(docs, min_words))
    return marked.withColumn("repeats", coalesce("repeats", array().cast(_SPAN_TYPE)))


def remove_repeats(
    docs: DataFrame, min_words: int = 13, keep_spacing: bool = True
) -> DataFrame:
    """Remove the ``mark_repeats`` spans from each ``text``, and add ``n_words`` (before removal) and ``n_removed``.

    Repeats are detected on the input, so the first document with a passage keeps it, and words that become adjacent
    aren't searched again. No rows are dropped, even if their text ends up empty; null texts become empty. Each word is
    removed with its trailing whitespace. Without ``keep_spacing``, the remaining words are joined by single spaces.
    """

    @arrow_udf("text binary, n_words bigint, n_removed bigint")
    def clean_texts(texts: pa.Array, boundaries: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[rows], boundaries[rows], keep_spacing)
                for rows in iter_text_batches(texts)
            ]
        )

    temp_col = unique_column_name(docs, "cut")
    marked = join_results(
        docs,
        row_key(),
        _find_repeats_by_row(docs, min_words).select(
            "key", _merged_span_boundaries().alias(temp_col)
        ),
    )
    output_columns = {
        "text": col(temp_col).text.cast("string"),
        **{field: col(temp_col)[field] for field in ("n_words", "n_removed")},
    }
    return (
        marked.withColumn(temp_col, clean_texts(text_bytes(), temp_col))
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _find_repeats_by_row(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the sorted ``repeats`` for each row ``key`` that has at least one."""
    if min_words < 1:
        raise ValueError("a repeat must have at least one word")
    doc_id = col("key.id").cast("bigint")
    digest = unhex(sha2("passage", 256)).alias("digest")
    occurrences = materialize(find_candidate_passages(docs, min_words))
    is_hot = (count("*") > ROWS_PER_TASK.of(docs) // _HOT_KEYS_PER_TASK).alias("hot")
    passages = materialize(
        occurrences.groupBy("passage", "n_words")
        .agg(F.min(doc_id).alias("first"), F.max(doc_id).alias("last"), is_hot)
        .withColumn("number", monotonically_increasing_id())
    )
    passage_digests = passages.select("number", digest, "hot")
    repeats = find_maximal_repeats(passages, min_words).join(
        passage_digests.hint("merge"), "number"
    )
    occurrence_offsets = occurrences.select("key", col("start").alias("shift"), digest)
    span = struct(
        *[(col("shift") + col(field)).alias(field) for field in ("start", "end")],
        "source_id",
    )
    return (
        _join_repeats_to_occurrences(
            repeats,
            occurrence_offsets,
            passage_digests.where(col("hot")).drop("number"),
        )
        .where(col("source_id") < doc_id)
        .groupBy("key")
        .agg(sort_array(collect_set(span)).alias("repeats"))
    )


def _join_repeats_to_occurrences(
    repeats: DataFrame, occurrences: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Join each passage's repeats to all its occurrences, salting only the few ``hot_keys`` to limit replication."""
    num_salts = when(
        col("hot"), compute_partition_count(repeats.sparkSession)
    ).otherwise(1)
    flagged = join_skewed(occurrences, hot_keys, "digest", spread_by="key", how="left")
    salted = flagged.withColumn("salt", pmod(F.hash("key"), num_salts)).drop("hot")
    replicated = repeats.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), ["digest", "salt"])


def _merged_span_boundaries() -> Column:
    """Merge a row's ``repeats`` into alternating start and end offsets. Relies on both starts and ends being sorted."""

    def outer_boundaries(span: Column, index: Column) -> Column:
        starts_interval = coalesce(
            get("repeats", index - 1).end < span.start, lit(True)
        )
        ends_interval = coalesce(span.end < get("repeats", index + 1).start, lit(True))
        return array(when(starts_interval, span.start), when(ends_interval, span.end))

    return array_compact(flatten(transform("repeats", outer_boundaries)))


def _remove_spans(
    texts: pa.Array, boundaries: pa.Array, keep_spacing: bool
) -> pa.StructArray:
    words = Words.of(texts, keep_spacing)
    cleaned_texts = []
    removed_counts = []
    for row, offsets in enumerate(boundaries.to_pylist()):
        start, end = words.firsts[row : row + 2].tolist()
        bounds = [start, *[start + offset for offset in offsets or ()], end]
        is_unchanged = keep_spacing and not offsets
        cleaned = (
            texts[row].as_py()
            if is_unchanged
            else b"".join(map(words.between, bounds[::2], bounds[1::2])).rstrip()
        )
        cleaned_texts.append(cleaned)
        removed_counts.append(sum(bounds[2::2]) - sum(bounds[1:-1:2]))
    columns = [
        pa.array(cleaned_texts, pa.binary()),
        np.diff(words.firsts),
        pa.array(removed_counts, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
