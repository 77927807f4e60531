"""Align two tokenizations of a corpus, for model distillation or vocabulary replacement.

Each text is tokenized in full by two tokenizers, A and B. An *anchor* is a byte offset where both end a token and both
continue with a token that starts with a space. Anchors split a text into windows of roughly one word, and no link
crosses an anchor. A window's alignment depends only on its token ids, so it is computed once and cached.

A *group* is a run of A tokens and a run of B tokens between two consecutive token boundaries shared by A and B.
A *link* is an A token and a B token whose byte ranges overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    monotonically_increasing_id,
    shiftright,
)

from voxcohort.llm.packets import pack, unpack
from voxcohort.llm.tables import join_results, most_frequent
from voxcohort.llm.text import iter_text_batches, text_bytes
from voxcohort.llm.tokenizer_files import Tokenizer
from voxcohort.runtime import ConfigurableLimit, materialize, use_all_cores

# Maximum number of id pairs whose counts are sent to every task. Counts for rarer pairs are fetched with a join.
LOOKUP_PAIRS = ConfigurableLimit("spark.voxcohort.llm.lookupPairs", 2_000_000)
# Maximum number of window alignments cached per task.
MAX_CACHED_WINDOWS = ConfigurableLimit("spark.voxcohort.llm.memoWindows", 100_000)

# A window is stored as its A ids followed by its B ids, which have this bit set.
_SIDE_B_OFFSET = 1 << 24
_BATCH_BYTES = 2 << 20
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@dataclass(frozen=True)
class _VocabularyBytes:
    """A task-local vocabulary lookup: each token id's bytes, byte length, and whether it starts with a space."""

    tokens: pa.Array
    sizes: np.ndarray
    spaced: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> _VocabularyBytes:
        tokens = pa.array(tokenizer.token_bytes, pa.binary())
        return cls(
            tokens,
            pc.binary_length(tokens).to_numpy(),
            pc.starts_with(tokens, " ").to_numpy(False),
        )

    def spell(self, token_ids: Sequence[np.ndarray]) -> list[bytes]:
        tokens = _to_list_array(
            list(map(len, token_ids)), self.tokens.take(np.concatenate(token_ids))
        )
        return pc.binary_join(tokens, b"").to_pylist()


def align_tokenizers(
    docs: DataFrame, tokenizer_a: Tokenizer, tokenizer_b: Tokenizer
) -> Alignment:
    """Tokenize each row of ``docs`` once with both tokenizers and materialize the windows for reuse across reports.

    A text has no tokens if it is null or empty, or if either tokenization doesn't decode to a space followed by the
    exact original bytes. Long texts are tokenized in full. Duplicate rows and rows with a null id are kept and counted
    like any others. Other columns are ignored, and an empty input produces empty reports.
    """
    vocabs = (_VocabularyBytes.of(tokenizer_a), _VocabularyBytes.of(tokenizer_b))
    encoder_factories = (tokenizer_a.start, tokenizer_b.start)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoders = []
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_text_batches(batch["text"], _BATCH_BYTES // 2)
        ):
            encoders = encoders or [factory() for factory in encoder_factories]
            windows = _split_into_windows(
                _encode_texts(chunk["text"].to_pylist(), encoders, vocabs), vocabs
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "windows": pa.array(map(pack, windows), pa.binary()),
                }
            )

    texts_df = use_all_cores(
        docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    )
    windows_df = texts_df.mapInArrow(
        tokenize_partition, "doc_id bigint, windows binary"
    )
    return Alignment(
        materialize(windows_df.withColumn("row", monotonically_increasing_id())), vocabs
    )


@dataclass(frozen=True)
class Alignment:
    """A corpus split into alignment windows. Each report scans the materialized windows in place."""

    rows: DataFrame
    spellings: tuple[_VocabularyBytes, _VocabularyBytes]

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id`` and ordered ``groups``, with each group's token ids in ``a`` and ``b``."""

        def build_groups(
            chunk: pa.RecordBatch, results: _WindowResults
        ) -> pa.RecordBatch:
            groups = results.table["groups"].take(results.entries)
            counts = results.per_row(
                pc.list_value_length(results.table["groups"]).to_numpy()
            )
            return pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "groups": _to_list_array(counts, groups.flatten()),
                }
            )

        schema = "doc_id bigint, groups array<struct<a: array<int>, b: array<int>>>"
        return self._report(
            self.rows,
            lambda aligned: {"groups": aligned.groups()},
            build_groups,
            schema,
        )

    @cached_property
    def pair_counts(self) -> DataFrame:
        """The link ``count`` per ``a_id`` and ``b_id``, with ``best`` flagging the highest counts for each B id."""

        def count_pairs(
            _chunk: pa.RecordBatch, results: _WindowResults
        ) -> pa.RecordBatch:
            links = results.table["links"]
            window_counts = np.bincount(results.entries, minlength=len(results.table))
            link_counts = pa.table(
                {
                    "pair": links.flatten(),
                    "count": window_counts[pc.list_parent_indices(links).to_numpy()],
                }
            )
            totals = (
                link_counts.filter(pc.field("count") > 0)
                .group_by("pair", False)
                .aggregate([("count", "sum")])
            )
            return pa.record_batch(
                [column.combine_chunks() for column in totals.columns],
                ["pair", "count"],
            )

        partial_counts_df = self._report(
            self.rows, _extract_links, count_pairs, "pair bigint, count bigint"
        )
        id_cols = {
            "a_id": shiftright("pair", 32).cast("int"),
            "b_id": col("pair").bitwiseAND(_SIDE_B_OFFSET - 1).cast("int"),
        }
        counts_df = materialize(
            partial_counts_df.groupBy("pair").agg(F.sum("count").alias("count"))
        ).withColumns(id_cols)
        # Safe to broadcast: at most one row per id in B's vocabulary.
        max_counts_df = broadcast(
            counts_df.groupBy("b_id").agg(F.max("count").alias("highest"))
        )
        best = (col("count") == col("highest")).alias("best")
        return counts_df.join(max_counts_df, "b_id").select(
            "pair", "a_id", "b_id", "count", best
        )

    def summary(self) -> DataFrame:
        """Return each row's token, group and link counts, along with how frequent its links are in the corpus.

        ``n_best`` counts the links whose pair is ``best``, including ties, and ``count_sum`` sums the pair counts of
        all the row's links. ``alignment`` serializes the groups as ``a1,a2|b1;a3|b2,b3`` and is empty for a row
        without tokens.
        """
        counts_df = self.pair_counts.select("pair", "count", "best")
        frequent_pairs = (
            most_frequent(counts_df, LOOKUP_PAIRS.of(counts_df))
            .toArrow()
            .sort_by("pair")
        )
        rare_df = (
            counts_df.where(col("count") < pc.min(frequent_pairs["count"]).as_py())
            if frequent_pairs.num_rows
            else counts_df
        )
        windows_df = (
            self.rows
            if rare_df.isEmpty()
            else self._with_rare_sums(frequent_pairs["pair"].combine_chunks(), rare_df)
        )

        def build_summary(
            chunk: pa.RecordBatch, results: _WindowResults
        ) -> pa.RecordBatch:
            totals = {
                name: results.per_row(results.table[name].to_numpy())
                for name in _COUNT_COLUMNS
            }
            totals_with_rare = {
                name: totals[name] + chunk[name].to_numpy()
                for name in _COUNT_COLUMNS
                if name in chunk.schema.names
            }
            serialized = pc.binary_join(
                _to_list_array(
                    results.counts, results.table["written"].take(results.entries)
                ),
                ";",
            )
            return pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **totals,
                    **totals_with_rare,
                    "alignment": serialized,
                }
            )

        schema = ", ".join(
            [
                *[f"{name} bigint" for name in ("doc_id", *_COUNT_COLUMNS)],
                "alignment string",
            ]
        )
        return self._report(
            windows_df,
            partial(
                _summarise_windows,
                *[column.to_numpy() for column in frequent_pairs.columns],
            ),
            build_summary,
            schema,
        )

    def _with_rare_sums(
        self, frequent_pairs: pa.Array, rare_df: DataFrame
    ) -> DataFrame:
        """Add each row's ``n_best`` and ``count_sum`` over its rare pairs. Hot pairs are dropped before the join."""

        def explode_rare_pairs(
            chunk: pa.RecordBatch, results: _WindowResults
        ) -> pa.RecordBatch:
            links = results.table["links"]
            row_ids = np.repeat(
                chunk["row"].to_numpy(),
                results.per_row(pc.list_value_length(links).to_numpy()),
            )
            pairs = links.take(results.entries).flatten()
            return pa.record_batch({"key": row_ids, "pair": pairs}).filter(
                pc.invert(pc.is_in(pairs, frequent_pairs))
            )

        links_df = self._report(
            self.rows, _extract_links, explode_rare_pairs, "key bigint, pair bigint"
        )
        agg_exprs = count_if("best").alias("n_best"), F.sum("count").alias("count_sum")
        row_totals_df = (
            links_df.join(rare_df.hint("merge"), "pair").groupBy("key").agg(*agg_exprs)
        )
        return join_results(self.rows, col("row"), row_totals_df).fillna(
            0, ["n_best", "count_sum"]
        )

    def _report(
        self, df: DataFrame, compute_fn: Callable, report_fn: Callable, schema: str
    ) -> DataFrame:
        """Cache the result of ``compute_fn`` for each distinct window and build output rows with ``report_fn``."""
        token_sizes = [vocab.sizes for vocab in self.spellings]
        capacity = MAX_CACHED_WINDOWS.of(df)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cache = _WindowCache(
                lambda windows: compute_fn(_AlignedWindows.of(windows, token_sizes)),
                capacity,
            )
            for chunk in (
                batch[rows]
                for batch in batches
                for rows in iter_text_batches(batch["windows"], _BATCH_BYTES)
            ):
                yield report_fn(
                    chunk,
                    cache.look_up(
                        [
                            unpack(packed, np.int32)[:, 0]
                            for packed in chunk["windows"].to_pylist()
                        ]
                    ),
                )
            del cache
            pa.default_memory_pool().release_unused()

        return df.mapInArrow(process_partition, schema)


def _to_list_array(
    counts: Sequence[int], values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts, dtype=np.int64)), values
    )


def _sums(counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with lengths given by ``counts``. Segments may be empty."""
    prefix_sums = np.append(0, np.cumsum(values, dtype=np.int64))
    return np.diff(prefix_sums[np.append(0, np.cumsum(counts, dtype=np.int64))])


def _encode_texts(
    texts: list[bytes], encoders: Sequence[Callable], vocabs: Sequence[_VocabularyBytes]
) -> list[list[np.ndarray]]:
    """Return each text's token ids per tokenizer. A text gets no ids if either tokenizer fails to round-trip it."""
    strings = [text.decode(errors="replace") for text in texts]
    encodings = [
        [np.asarray(encode(string), np.int32) for string in strings]
        for encode in encoders
    ]
    round_trips = zip(
        texts,
        *[
            vocab.spell(encoded)
            for vocab, encoded in zip(vocabs, encodings, strict=True)
        ],
        strict=True,
    )
    valid_mask = [
        bool(text) and b" " + text == decoded_a == decoded_b
        for text, decoded_a, decoded_b in round_trips
    ]
    return [
        [
            ids if is_valid else ids[:0]
            for ids, is_valid in zip(encoded, valid_mask, strict=True)
        ]
        for encoded in encodings
    ]


def _split_into_windows(
    encodings: list[list[np.ndarray]], vocabs: Sequence[_VocabularyBytes]
) -> list[np.ndarray]:
    """Return each text's concatenated windows. Every text starts with a space, and therefore at an anchor."""
    (a_ids, b_ids), space_counts, token_starts = map(np.concatenate, encodings), 0, []
    for ids, vocab in zip((a_ids, b_ids), vocabs, strict=True):
        offsets = np.append(0, np.cumsum(vocab.sizes[ids], dtype=np.int64))
        token_starts.append(offsets[:-1])
        space_flags = np.zeros(offsets[-1], np.int8)
        space_flags[token_starts[-1]] = vocab.spaced[ids]
        space_counts = space_counts + space_flags
    is_anchor_a, is_anchor_b = (
        space_counts[starts] == len(encodings) for starts in token_starts
    )
    anchors_a = np.append(np.flatnonzero(is_anchor_a), len(a_ids))
    anchors_b = np.flatnonzero(is_anchor_b)
    flat_ids = np.empty(len(a_ids) + len(b_ids), np.int32)
    flat_ids[np.arange(len(a_ids)) + anchors_b[np.cumsum(is_anchor_a) - 1]] = a_ids
    flat_ids[np.arange(len(b_ids)) + anchors_a[np.cumsum(is_anchor_b)]] = (
        b_ids | _SIDE_B_OFFSET
    )
    text_offsets = np.cumsum(
        [
            0,
            *[
                len(encoded_a) + len(encoded_b)
                for encoded_a, encoded_b in zip(*encodings, strict=True)
            ],
        ]
    )
    return [flat_ids[start:stop] for start, stop in pairwise(text_offsets)]


@dataclass(frozen=True)
class _AlignedWindows:
    """A batch of concatenated windows. Each span between consecutive token boundaries of A or B is exactly one link."""

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    """For each link, whether its A token ends with it."""
    ends_b: np.ndarray
    n_links: np.ndarray
    """For each window."""

    @classmethod
    def of(
        cls, windows: pa.Array, token_sizes: Sequence[np.ndarray]
    ) -> _AlignedWindows:
        flat_ids = np.frombuffer(
            pc.binary_join(_to_list_array([len(windows)], windows), b"")[0].as_buffer(),
            np.int32,
        )
        is_b = flat_ids >= _SIDE_B_OFFSET
        a_ids = flat_ids[~is_b]
        b_ids = flat_ids[is_b] - _SIDE_B_OFFSET
        offsets_a = np.cumsum(token_sizes[0][a_ids], dtype=np.int64)
        offsets_b = np.cumsum(token_sizes[1][b_ids], dtype=np.int64)
        is_token_end = np.zeros((2, offsets_a.max(initial=0) + 1), bool)
        is_token_end[0, offsets_a] = is_token_end[1, offsets_b] = True
        link_ends = np.flatnonzero(is_token_end[0] | is_token_end[1])
        is_window_end = np.roll(is_b, -1)[~is_b]
        n_links = np.diff(link_ends.searchsorted(offsets_a[is_window_end]), prepend=-1)
        return cls(
            a_ids,
            b_ids,
            is_token_end[0, link_ends],
            is_token_end[1, link_ends],
            n_links,
        )

    def per_window(self, link_values: np.ndarray) -> np.ndarray:
        return _sums(self.n_links, link_values)

    def pairs(self) -> np.ndarray:
        """Pack each link's A and B token ids into a single 64-bit integer."""
        a_ids = self.a[np.cumsum(self.ends_a) - self.ends_a]
        b_ids = self.b[np.cumsum(self.ends_b) - self.ends_b]
        return a_ids.astype(np.int64) << 32 | b_ids

    def groups(self) -> pa.ListArray:
        is_group_end = self.ends_a & self.ends_b
        sides = (self.a, self.ends_a), (self.b, self.ends_b)
        id_lists = [
            _to_list_array(np.diff(np.cumsum(ends)[is_group_end], prepend=0), ids)
            for ids, ends in sides
        ]
        return _to_list_array(
            self.per_window(is_group_end),
            pa.StructArray.from_arrays(id_lists, ["a", "b"]),
        )


def _extract_links(aligned: _AlignedWindows) -> dict[str, pa.Array]:
    return {"links": _to_list_array(aligned.n_links, aligned.pairs())}


def _summarise_windows(
    pairs: np.ndarray, counts: np.ndarray, best: np.ndarray, aligned: _AlignedWindows
) -> dict[str, object]:
    """Compute each window's ``_COUNT_COLUMNS`` and serialize its groups.

    Links missing from the sorted ``pairs`` lookup contribute nothing to ``n_best`` or ``count_sum``.
    """
    links, groups = aligned.pairs(), aligned.groups()
    is_best, count = np.zeros((2, len(links)), np.int64)
    if len(pairs):
        indices = np.minimum(pairs.searchsorted(links), len(pairs) - 1)
        is_best, count = (
            values[indices] * (pairs[indices] == links) for values in (best, counts)
        )
    link_metrics = (
        aligned.ends_a,
        aligned.ends_b,
        aligned.ends_a & aligned.ends_b,
        np.ones_like(links),
        is_best,
        count,
    )
    id_strings = [
        pc.binary_join(id_lists.cast(pa.list_(pa.string())), ",")
        for id_lists in groups.values.flatten()
    ]
    serialized = pc.binary_join(
        pa.ListArray.from_arrays(
            groups.offsets, pc.binary_join_element_wise(*id_strings, "|")
        ),
        ";",
    )
    return {
        **dict(zip(_COUNT_COLUMNS, map(aligned.per_window, link_metrics), strict=True)),
        "written": serialized,
    }


@dataclass(frozen=True)
class _WindowResults:
    """Window results for a batch of rows.

    ``counts`` holds the number of windows per row, and ``entries`` holds each window's index into ``table``, in order.
    """

    counts: np.ndarray
    entries: np.ndarray
    table: pa.RecordBatch

    def per_row(self, entry_values: np.ndarray) -> np.ndarray:
        return _sums(self.counts, entry_values[self.entries])


class _WindowCache:
    """A cache of results keyed by window token ids. Keeps the first windows seen, which include the frequent ones."""

    def __init__(self, compute_fn: Callable[[pa.Array], dict], capacity: int):
        self._derive = compute_fn
        self._capacity = capacity
        self._known = self._work_out(pa.array([], pa.binary()))

    def look_up(self, rows: Sequence[np.ndarray]) -> _WindowResults:
        flat_ids = np.concatenate(rows)
        is_b = flat_ids >= _SIDE_B_OFFSET
        starts = np.flatnonzero(~is_b & np.roll(is_b, 1))
        offsets = (np.append(starts, len(flat_ids)) * flat_ids.itemsize).astype(
            np.int32
        )
        windows = pa.Array.from_buffers(
            pa.binary(),
            len(starts),
            [None, pa.py_buffer(offsets), pa.py_buffer(flat_ids)],
        )
        # Encode cached windows first so that they keep their dictionary indices and new windows get the next ones.
        encoded = pa.concat_arrays([self._known["window"], windows]).dictionary_encode()
        num_cached = len(self._known)
        table = pa.concat_batches(
            [self._known, self._work_out(encoded.dictionary[num_cached:])]
        )
        self._known = table[: self._capacity]
        counts = np.diff(starts.searchsorted(np.cumsum([0, *map(len, rows)])))
        return _WindowResults(counts, encoded.indices.to_numpy()[num_cached:], table)

    def _work_out(self, windows: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"window": windows, **self._derive(windows)})
