"""Find repeats across passages using a partitioned, word-level generalised suffix tree.

Suffixes are partitioned by their first word. Frequent prefixes are extended one word at a time so that every
partition fits in a task (Mansour et al. 2011). Each task builds its subtrees top-down (Tian et al. 2005). An internal
node whose depth is the minimum repeat length and whose leaves span multiple documents is a repeated window. Deeper
levels are unnecessary: consecutive repeated windows in a passage are merged into the maximal repeats.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from voxcohort.llm.packets import (
    PACKET_SCHEMA,
    ReceivedRecords,
    build_packets,
    shuffle_packets,
)
from voxcohort.llm.text import iter_text_batches
from voxcohort.llm.words import (
    SPACE,
    Windows,
    Words,
    extend,
    flag_run_starts,
    mix64,
    spread,
)
from voxcohort.runtime import ConfigurableLimit, compute_partition_count

# Target size in bytes of the suffixes processed by one subtree-building task.
SUBTREE_BYTES = ConfigurableLimit("spark.voxcohort.llm.subtreeBytes", 24 << 20)

# A prefix is frequent if it starts more than this fraction of a partition's suffixes. The sampling rate is chosen so
# that a prefix at the threshold is sampled about this many times.
_CROWDED_SHARE, _CROWDED_SAMPLES = 1 / 4, 16
# Cap the number of frequent prefixes, since they are sent to every task at eight bytes each.
_MAX_PREFIXES = 1 << 21
_PORTION_BYTES = 1 << 20
_SUFFIXES_AT_ONCE = 1 << 17
_REPEAT_COLUMNS = ["number", "start", "end", "source_id"]


@dataclass(frozen=True)
class _Suffixes:
    """A task-local batch of suffixes, each with its passage's ``number`` and ``first`` and ``last`` document ids."""

    windows: Windows
    number: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[_Suffixes]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_text_batches(batch["passage"], _PORTION_BYTES)
        ):
            for windows in Words.of(chunk["passage"]).windows(depth, _SUFFIXES_AT_ONCE):
                yield cls(
                    windows,
                    *[
                        chunk[name].to_numpy()[windows.owners]
                        for name in ("number", "first", "last")
                    ],
                )

    @property
    def draws(self) -> np.ndarray:
        """A deterministic pseudorandom value for each suffix, independent of its words."""
        return mix64(mix64(self.number).view(np.int64) + self.windows.places)

    def prefixes(self, frequent_prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest infrequent prefix hash, and the indices of those frequent at full depth."""
        word_hashes = self.windows.word_hashes()
        starts = self.windows.starts
        prefix_hashes = np.zeros(len(starts), np.uint64)
        active = np.arange(len(starts))
        for depth in range(self.windows.length):
            extended = prefix_hashes[active] = extend(
                prefix_hashes[active], word_hashes[starts[active] + depth]
            )
            active = active[
                frequent_prefixes.searchsorted(extended)
                < frequent_prefixes.searchsorted(extended, "right")
            ]
        return prefix_hashes, active

    def digests(self, indices: np.ndarray) -> list[bytes]:
        return [
            hashlib.sha256(text).digest()
            for text in self.windows.texts(indices).to_pylist()
        ]


def find_maximal_repeats(passages: DataFrame, depth: int) -> DataFrame:
    """Find repeats of at least ``depth`` words in a materialized DataFrame of distinct passages.

    Each input row has a passage ``number``, its text in ``passage``, its word count in ``n_words``, and the ``first``
    and ``last`` ids of the documents containing it. Each output row has a passage ``number`` and a maximal word range
    from ``start`` to ``end``, in which every window occurs in multiple documents and first appears in ``source_id``.
    """
    total_size, num_words = (
        total or 0
        for total in passages.agg(F.sum(length("passage")), F.sum("n_words")).first()
    )
    num_partitions = max(
        compute_partition_count(passages.sparkSession),
        math.ceil(total_size * depth / SUBTREE_BYTES.of(passages)),
    )
    frequent_prefixes = find_frequent_prefixes(
        passages, depth, _CROWDED_SHARE * num_words / num_partitions
    )
    doc_ranges = _get_frequent_node_doc_ranges(passages, depth, frequent_prefixes)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in _Suffixes.of(batches, depth):
            prefix_hashes, hot_indices = suffixes.prefixes(frequent_prefixes)
            if len(hot_indices):
                # A single hot node can't be split by prefix, so distribute its leaves randomly and attach the node's
                # document id range to each one.
                prefix_hashes[hot_indices] = suffixes.draws[hot_indices]
                hot_ranges = [
                    doc_ranges[digest] for digest in suffixes.digests(hot_indices)
                ]
                suffixes.first[hot_indices], suffixes.last[hot_indices] = np.transpose(
                    hot_ranges
                )
            leaf_columns = (
                suffixes.number,
                suffixes.windows.places,
                suffixes.first,
                suffixes.last,
            )
            yield build_packets(
                spread(prefix_hashes, num_partitions),
                *leaf_columns,
                texts=suffixes.windows.texts(),
            )

    def build_subtrees(records: ReceivedRecords) -> Iterator[pa.RecordBatch]:
        passage_ids, positions, first_ids, last_ids = records.columns
        leaves, source_ids = find_deep_leaves(
            _encode_words(records.text).reshape(-1, depth), first_ids, last_ids
        )
        order = np.lexsort((positions[leaves], passage_ids[leaves]))
        leaves = leaves[order]
        source_ids = source_ids[order]
        yield build_packets(
            spread(passage_ids[leaves], num_partitions),
            passage_ids[leaves],
            positions[leaves],
            source_ids,
        )

    def merge_windows(records: ReceivedRecords) -> Iterator[pa.RecordBatch]:
        passage_ids, positions, source_ids = records.columns[
            :, np.lexsort(records.columns[1::-1])
        ]
        starts = np.flatnonzero(flag_run_starts(positions, passage_ids, source_ids))
        ends = positions[starts] + np.diff(starts, append=len(positions)) + depth - 1
        yield pa.record_batch(
            [passage_ids[starts], positions[starts], ends, source_ids[starts]],
            _REPEAT_COLUMNS,
        )

    leaves_df = shuffle_packets(
        passages.mapInArrow(partition_suffixes, PACKET_SCHEMA),
        num_partitions,
        4,
        build_subtrees,
        PACKET_SCHEMA,
    )
    return shuffle_packets(
        leaves_df,
        num_partitions,
        3,
        merge_windows,
        ", ".join(f"{name} bigint" for name in _REPEAT_COLUMNS),
    )


def find_deep_leaves(
    symbols: np.ndarray, first_ids: np.ndarray, last_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix tree level by level, with one suffix per row of ``symbols``.

    Each node branches on its leaves' next symbols, and branches whose leaves all belong to one document are pruned.
    Returns the leaves under the deepest nodes, along with the first document id of each leaf's node.
    """
    leaves = np.arange(len(symbols))
    node_ids = np.zeros(len(symbols), np.int64)
    min_doc_ids = first_ids
    for column in symbols.T:
        if not len(leaves):
            break
        branch_keys = node_ids << 32 | column[leaves]
        order = branch_keys.argsort()
        leaves = leaves[order]
        is_new_node = np.diff(branch_keys[order], prepend=-1) != 0
        child_starts = np.flatnonzero(is_new_node)
        node_ids = np.cumsum(is_new_node) - 1
        min_doc_ids = np.minimum.reduceat(first_ids[leaves], child_starts)
        is_shared = (min_doc_ids < np.maximum.reduceat(last_ids[leaves], child_starts))[
            node_ids
        ]
        leaves = leaves[is_shared]
        node_ids = node_ids[is_shared]
    return leaves, min_doc_ids[node_ids]


def find_frequent_prefixes(
    passages: DataFrame, depth: int, threshold: float
) -> np.ndarray:
    """Return the sorted hashes of prefixes, of any length, that start more than about ``threshold`` suffixes.

    Frequencies are estimated from a sample. The estimate affects only partitioning, not which repeats are found.
    """
    sample_interval = max(1, int(threshold / _CROWDED_SAMPLES))

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _Suffixes.of(batches, depth):
            word_hashes = suffixes.windows.word_hashes()
            starts = suffixes.windows.starts[suffixes.draws % sample_interval == 0]
            prefix_hashes = np.zeros(len(starts), np.uint64)
            for offset in range(depth):
                prefix_hashes = extend(prefix_hashes, word_hashes[starts + offset])
                yield pa.record_batch({"prefix": prefix_hashes.view(np.int64)})

    counts_df = (
        passages.mapInArrow(sample_prefixes, "prefix bigint").groupBy("prefix").count()
    )
    frequent_df = (
        counts_df.where(col("count") >= _CROWDED_SAMPLES)
        .orderBy(desc("count"))
        .limit(_MAX_PREFIXES)
    )
    return np.sort(frequent_df.toArrow()["prefix"].to_numpy().view(np.uint64))


def _get_frequent_node_doc_ranges(
    passages: DataFrame, depth: int, frequent_prefixes: np.ndarray
) -> dict[bytes, tuple[int, int]]:
    """Map the digest of each full-depth frequent prefix to the first and last ids of the documents containing it."""
    if len(frequent_prefixes) < depth:
        return {}

    def extract_hot_leaves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in _Suffixes.of(batches, depth):
            if len(hot_indices := suffixes.prefixes(frequent_prefixes)[1]):
                columns = [
                    suffixes.digests(hot_indices),
                    suffixes.first[hot_indices],
                    suffixes.last[hot_indices],
                ]
                yield pa.record_batch(columns, ["digest", "first", "last"])

    leaves_df = passages.mapInArrow(
        extract_hot_leaves, "digest binary, first bigint, last bigint"
    )
    nodes_df = leaves_df.groupBy("digest").agg(F.min("first"), F.max("last"))
    return {
        bytes(digest): (first_id, last_id)
        for digest, first_id, last_id in nodes_df.collect()
    }


def _encode_words(text: bytes) -> np.ndarray:
    """Dictionary-encode the space-terminated words in ``text``, so that only identical words share a code."""
    offsets = np.append(0, np.flatnonzero(np.frombuffer(text, np.uint8) == SPACE) + 1)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )
