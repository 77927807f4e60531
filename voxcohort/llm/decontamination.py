"""Fuzzy matching of benchmark items in documents, allowing word substitutions, insertions and deletions.

An item that allows ``k`` word edits is split into ``k + 1`` segments. By the pigeonhole principle, at least one
segment is unedited, so only the windows around exact segment hits can contain a match. These are verified with the
bit-parallel edit distance of Myers (1999). Words are runs of letters and digits, compared case-insensitively. In
scripts that are written without spaces, each character is a word.

Benchmarks repeat phrases such as "which of the following is", and every hit on such a segment would have to be
verified for every item that contains it. Split points are therefore chosen to make segments rare, and a word-overlap
filter with no false negatives runs before the edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, floor, lit

from voxcohort.llm.tables import join_results, row_key
from voxcohort.llm.text import Tokens, ngram_hashes, iter_text_batches, text_bytes
from voxcohort.operators.ordered import OrderedGroups, running_sum
from voxcohort.runtime import ConfigurableLimit, materialize

# Bytes of benchmark text sent to the tasks in one block; the corpus is scanned once per block.
BENCHMARK_BYTES = ConfigurableLimit("spark.voxcohort.llm.benchmarkBytes", 16 << 20)

_MATCH_COLUMNS = ("item_id", "item_words", "distance", "start_word", "end_word")
# Maximum number of items that may share a segment before they are re-split, and maximum words per re-split segment.
_SHARED_PIECE, _LONGEST_PIECE = 3, 12
# Optimizing split points takes quadratic time, so items with more words than this keep their even split.
_MAX_RESPLIT_WORDS = 2000
# Cost model: a one-word segment is hit as often as one shared by 50 items, and each extra word makes it rarer.
_HITS_OF_ONE_WORD, _RARER_PER_WORD = 50.0, 20.0
# Number of words around hits that the word-overlap filter processes per batch.
_WORDS_PER_BATCH = 1 << 20


def edit_distances(pattern: list[int], text: list[int]) -> Iterator[int]:
    """Yield, for each text position, the minimum edit distance between the pattern and a passage ending there."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    for word in text:
        eq = match_masks.get(word, 0)
        d0 = ((eq & vp) + vp ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
        yield distance


def _words(texts: pa.Array) -> Tokens:
    return Tokens.of(texts, split_unspaced=True)


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges and return each element's range index and value."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(lengths) + lengths)[range_idx],
    )


def _build_segment_table(
    items: Tokens, split_points: dict[int, Sequence[int]]
) -> pd.DataFrame:
    """Return the ``item``, ``offset``, ``length`` and ``hash`` of the segments between each item's split points."""
    rows = [
        (item, start, stop - start)
        for item, points in split_points.items()
        for start, stop in pairwise(points)
    ]
    segments = pd.DataFrame(rows, columns=["item", "offset", "length"], dtype=np.int64)
    positions = (items.starts[segments["item"]] + segments["offset"]).to_numpy()
    hashes = np.zeros(len(segments), np.uint64)
    for length, indices in segments.groupby("length").indices.items():
        hashes[indices] = ngram_hashes(items.hashes, length)[positions[indices]]
    return segments.assign(hash=hashes)


def _choose_split_points(items: Tokens, max_edits: np.ndarray) -> pd.DataFrame:
    """Split items evenly, then re-split those with a frequent segment. The split doesn't affect the matches found."""
    segment_counts = {
        item: int(max_edits[item]) + 1
        for item in np.flatnonzero(items.lengths).tolist()
    }
    split_points = {
        item: np.arange(count + 1) * items.lengths[item] // count
        for item, count in segment_counts.items()
    }
    even_segments = _build_segment_table(items, split_points)
    hot_items = even_segments["item"][
        even_segments.groupby("hash")["item"].transform("size") > _SHARED_PIECE
    ].unique()
    if not len(hot_items):
        return even_segments
    hits_by_length = []
    for length in range(1, _LONGEST_PIECE + 1):
        _, ngram_idx, ngram_counts = np.unique(
            ngram_hashes(items.hashes, length), return_inverse=True, return_counts=True
        )
        expected_hits = (
            ngram_counts[ngram_idx]
            - 1
            + _HITS_OF_ONE_WORD * _RARER_PER_WORD ** (1 - length)
        )
        hits_by_length.append(
            np.pad(
                expected_hits.astype(np.float32),
                (0, len(items.hashes) - len(ngram_idx)),
            )
        )
    can_resplit = items.lengths <= np.minimum(
        (max_edits + 1) * _LONGEST_PIECE, _MAX_RESPLIT_WORDS
    )
    for item in hot_items[can_resplit[hot_items]].tolist():
        span = slice(items.starts[item], items.starts[item] + items.lengths[item])
        split_points[item] = _find_rarest_split_points(
            np.array([hits[span] for hits in hits_by_length]), segment_counts[item]
        )
    return _build_segment_table(items, split_points)


def _find_rarest_split_points(hits: np.ndarray, num_segments: int) -> list[int]:
    """Return the split points that minimize total expected ``hits``, given by segment length and start word."""
    max_length, num_words = hits.shape
    lengths = np.arange(1, max_length + 1)[:, None]
    starts = np.arange(num_words + 1) - lengths
    hits_by_end = np.where(
        starts >= 0, hits[lengths - 1, np.maximum(starts, 0)], np.inf
    )
    min_hits = np.append(0, np.full(num_words, np.inf))
    backpointers = []
    split_points = [num_words]
    for _ in range(num_segments):
        totals = min_hits[np.maximum(starts, 0)] + hits_by_end
        min_hits = totals.min(axis=0)
        backpointers.append(totals.argmin(axis=0) + 1)
    for best_lengths in reversed(backpointers):
        split_points.append(split_points[-1] - int(best_lengths[split_points[-1]]))
    return split_points[::-1]


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Index of one block of benchmark items, with their edit budgets and a hash-sorted segment table per length."""

    ids: list[int | None]
    items: Tokens
    budgets: np.ndarray
    pieces: dict[int, pd.DataFrame]
    vocabulary: pd.Index
    """The distinct words of each item, encoded as word hash plus item index."""

    @classmethod
    def of(cls, block: pa.Table, error_rate: float) -> _BenchmarkIndex:
        items = _words(block["text"].combine_chunks())
        max_edits = (items.lengths * error_rate).astype(np.int64)
        segments_by_length = dict(
            list(
                _choose_split_points(items, max_edits)
                .sort_values("hash")
                .groupby("length")
            )
        )
        vocabulary = pd.Index(np.unique(items.hashes + items.owners.astype(np.uint64)))
        return cls(
            block["item_id"].to_pylist(),
            items,
            max_edits,
            segments_by_length,
            vocabulary,
        )

    def matches(self, texts: Tokens) -> Iterator[tuple]:
        """Yield the text index and ``_MATCH_COLUMNS`` of the earliest best passage for each matching text and item."""
        candidates = [self.plausible(texts, hits) for hits in self.hits(texts)]
        for (text_idx, item), hits in (
            pd.concat(candidates).groupby(["text", "item"]) if candidates else []
        ):
            words, pattern, max_edits = (
                texts[text_idx],
                self.items[item].tolist(),
                int(self.budgets[item]),
            )
            starts = np.unique(hits["start"])
            # Merge overlapping windows so that no word is scanned twice for the same item.
            runs = np.split(
                starts,
                np.flatnonzero(np.diff(starts) > len(pattern) + 2 * max_edits) + 1,
            )
            windows = [
                (max(run[0] - max_edits, 0), run[-1] + len(pattern) + max_edits)
                for run in runs
            ]
            distance, end = min(
                (distance, end)
                for low, high in windows
                for end, distance in enumerate(
                    edit_distances(pattern, words[low:high].tolist()), low + 1
                )
            )
            if distance <= max_edits:
                reversed_words = words[max(end - len(pattern) - max_edits, 0) : end][
                    ::-1
                ].tolist()
                length = (
                    list(edit_distances(pattern[::-1], reversed_words)).index(distance)
                    + 1
                )
                yield text_idx, self.ids[item], len(
                    pattern
                ), distance, end - length, end

    def hits(self, texts: Tokens) -> Iterator[pd.DataFrame]:
        """Yield bounded batches of exact segment hits: the ``text``, the ``item`` and its ``start`` if unedited."""
        for length, segments in self.pieces.items():
            hashes, item, offset = (
                segments[name].to_numpy() for name in ("hash", "item", "offset")
            )
            ngrams = ngram_hashes(texts.hashes, length)
            positions = np.flatnonzero(pd.Series(ngrams).isin(hashes))
            left = hashes.searchsorted(ngrams[positions])
            right = hashes.searchsorted(ngrams[positions], "right")
            cum_words = np.append(0, np.cumsum(self.items.lengths[item]))
            batch_starts = np.flatnonzero(
                np.diff(
                    np.cumsum(cum_words[right] - cum_words[left]) // _WORDS_PER_BATCH,
                    prepend=-1,
                )
            )
            for batch in (
                slice(*bounds) for bounds in pairwise([*batch_starts, len(positions)])
            ):
                hit_idx, segment_idx = _expand_ranges(
                    left[batch], (right - left)[batch]
                )
                position = positions[batch][hit_idx]
                text_idx = texts.starts.searchsorted(position, "right") - 1
                start = position - texts.starts[text_idx] - offset[segment_idx]
                yield pd.DataFrame(
                    {"text": text_idx, "item": item[segment_idx], "start": start}
                )

    def plausible(self, texts: Tokens, hits: pd.DataFrame) -> pd.DataFrame:
        """Keep the hits whose window shares enough words with the item to be within its edit budget."""
        text_idx, item, start = (hits[name].to_numpy() for name in hits)
        length = self.items.lengths[item]
        max_edits = self.budgets[item]
        low = np.maximum(start - max_edits, 0)
        high = np.minimum(start + length + max_edits, texts.lengths[text_idx])
        hit_idx, position = _expand_ranges(texts.starts[text_idx] + low, high - low)
        in_item = (
            self.vocabulary.get_indexer(
                texts.hashes[position] + item[hit_idx].astype(np.uint64)
            )
            >= 0
        )
        return hits[
            np.bincount(hit_idx[in_item], minlength=len(hits)) >= length - max_edits
        ]


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark`` (``item_id``, ``text``).

    A passage matches if its word edit ``distance`` from the item is at most ``error_rate`` times ``item_words``.
    ``start_word`` and ``end_word`` (exclusive) locate the closest passage; ties go to the earliest. There is no
    minimum item length, but items with no words, including nulls, never match. Duplicate rows in either table count
    once.
    """
    return _find_matches(docs, benchmark, error_rate).select(
        col("key.id").alias("doc_id"), *_MATCH_COLUMNS
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Add a ``contaminated`` flag, the number of matching items (``n_items``) and their minimum ``distance``.

    Texts are searched in full, as in ``find_benchmark_matches``; null and empty texts are clean. Duplicate rows and
    rows with a null id are evaluated by their text. Existing columns with the output names are replaced, and empty
    input gives empty output.
    """
    matches_by_key = _find_matches(docs, benchmark, error_rate).groupBy("key")
    marked = join_results(
        docs,
        row_key(),
        matches_by_key.agg(
            F.count("*").alias("n_items"), F.min("distance").alias("distance")
        ),
    )
    n_items = coalesce("n_items", lit(0))
    return marked.withColumns({"contaminated": n_items > 0, "n_items": n_items})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Return the rows that ``mark_contaminated`` would not flag, with all columns unchanged.

    The first benchmark block is applied as a filter, so the corpus is usually scanned once with no shuffle.
    Documents that match items in any additional blocks are removed with an anti join.
    """
    indexes = _iter_benchmark_indexes(benchmark, error_rate)
    first_index = next(indexes)
    if extra_matches := [materialize(_search_index(docs, index)) for index in indexes]:
        docs = join_results(
            docs,
            row_key(),
            reduce(DataFrame.unionByName, extra_matches).select("key").distinct(),
            "left_anti",
        )

    @arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        clean_mask = np.ones(len(texts), bool)
        for rows in iter_text_batches(texts):
            for text_idx, *_ in first_index.matches(_words(texts[rows])):
                clean_mask[rows.start + text_idx] = False
        return pa.array(clean_mask)

    return docs.where(is_clean(text_bytes()))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, error_rate: float
) -> DataFrame:
    matches = [
        materialize(_search_index(docs, index))
        for index in _iter_benchmark_indexes(benchmark, error_rate)
    ]
    return reduce(DataFrame.unionByName, matches).distinct()


def _iter_benchmark_indexes(
    benchmark: DataFrame, error_rate: float
) -> Iterator[_BenchmarkIndex]:
    """Yield an index per benchmark block, collecting one block at a time. An empty benchmark yields one empty index."""
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select(
        col("item_id").cast("bigint"), text_bytes().alias("text")
    ).distinct()
    with_offsets = (
        OrderedGroups.of(items, [], ["item_id", "text"])
        .scan(end=running_sum(F.length("text") + 8))
        .rows
    )
    blocks = materialize(
        with_offsets.withColumn(
            "block", floor(col("end") / BENCHMARK_BYTES.of(benchmark))
        )
    )
    for (block,) in blocks.select("block").distinct().collect() or [(0,)]:
        yield _BenchmarkIndex.of(
            blocks.where(col("block") == block).toArrow(), error_rate
        )


def _search_index(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_batches(batch["text"]):
                if matches := list(index.matches(_words(batch["text"][rows]))):
                    text_indices, *columns = (
                        pa.array(column, pa.int64())
                        for column in zip(*matches, strict=True)
                    )
                    yield pa.record_batch(
                        [batch["key"][rows].take(text_indices), *columns],
                        ["key", *_MATCH_COLUMNS],
                    )

    texts = docs.select(row_key().alias("key"), text_bytes().alias("text"))
    match_columns = [lit(None).cast("bigint").alias(name) for name in _MATCH_COLUMNS]
    return texts.mapInArrow(search, texts.select("key", *match_columns).schema)
