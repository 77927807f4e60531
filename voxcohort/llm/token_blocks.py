"""Store a corpus as blocks of dictionary-encoded tokens, and shard a vocabulary too large for a single task.

Texts are tokenized once. Each block has its own dictionary of distinct tokens, sorted by hash, and the vocabulary is
range-partitioned into shards on the same hashes. A block therefore exchanges a single deduplicated token list with
each shard, so frequent words don't cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from voxcohort.llm.packets import compress, decompress, pack, unpack
from voxcohort.llm.text import iter_text_batches, text_or_empty
from voxcohort.runtime import ConfigurableLimit, materialize, compute_partition_count

# Target bytes of text per block. A longer text is never split.
BLOCK_BYTES = ConfigurableLimit("spark.voxcohort.llm.blockBytes", 24 << 20)
# Target number of token lookups per vocabulary shard, summed over all blocks.
SHARD_TOKENS = ConfigurableLimit("spark.voxcohort.llm.shardTokens", 1_000_000)

_SPLIT_BYTES = 2 << 20
_BLOCK_SCHEMA = "doc_ids array<bigint>, lengths binary, codes binary, tokens binary, counts binary, n_distinct bigint"


def build_token_blocks(docs: DataFrame) -> DataFrame:
    """Materialize the texts as blocks, each with a ``block`` id, its distinct ``tokens`` and their ``counts``.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an empty end token. ``codes`` holds the
    block's token sequence as indices into ``tokens``, and ``lengths`` holds the token count for each of ``doc_ids``.
    """
    block_bytes = BLOCK_BYTES.of(docs)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_text_batches(batch["text"], block_bytes)
        ):
            yield _encode_block(chunk)
            # Python workers are reused across tasks, so release this memory for the executor's later stages.
            pa.default_memory_pool().release_unused()

    texts_df = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return materialize(
        texts_df.mapInArrow(encode_partition, _BLOCK_SCHEMA).withColumn(
            "block", monotonically_increasing_id()
        )
    )


def shard_count(blocks: DataFrame) -> int:
    """Return the number of shards needed to hold the blocks' token lists, at one shard per task."""
    num_entries = blocks.agg(F.sum("n_distinct")).first()[0] or 0
    return max(
        compute_partition_count(blocks.sparkSession),
        math.ceil(num_entries / SHARD_TOKENS.of(blocks)),
    )


def shard_token_lists(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Split each block's ``tokens`` by ``shard``. Concatenating them in shard order restores the block's list."""

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, packed_tokens, packed_counts in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            tokens, counts = decompress(packed_tokens.as_py()).split(
                b" "
            ), unpack_numbers(packed_counts)
            shard_ids = ((token_hashes(tokens) >> 32) * num_shards >> 32).astype(
                np.int32
            )
            starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
            shard_slices = [
                slice(start, stop) for start, stop in pairwise([*starts, len(tokens)])
            ]
            columns = {
                "block": pa.repeat(block_id, len(starts)),
                "shard": shard_ids[starts],
                "tokens": [
                    compress(b" ".join(tokens[shard_slice]))
                    for shard_slice in shard_slices
                ],
                "counts": [pack(counts[shard_slice]) for shard_slice in shard_slices],
            }
            yield pa.record_batch(columns)

    token_lists_df = blocks.select("block", "tokens", "counts")
    return token_lists_df.mapInArrow(
        split_by_shard, "block bigint, shard int, tokens binary, counts binary"
    )


def count_tokens(token_lists: pa.Table) -> tuple[list[bytes], np.ndarray]:
    """Return the distinct tokens across ``token_lists`` and their total counts, most frequent first."""
    tokens = pa.chunked_array(map(unpack_tokens, token_lists["tokens"]))
    token_counts = pa.table(
        {
            "token": tokens,
            "count": np.concatenate(list(map(unpack_numbers, token_lists["counts"]))),
        }
    )
    totals = token_counts.group_by("token", use_threads=False).aggregate(
        [("count", "sum")]
    )
    totals = totals.sort_by([("count_sum", "descending"), ("token", "ascending")])
    return totals["token"].to_numpy().tolist(), totals["count_sum"].to_numpy()


def token_hashes(tokens: list[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each token that is stable across processes."""
    return np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))


def unpack_tokens(cell: pa.Scalar) -> pa.Array:
    """Deserialize a compressed token list, which is never empty."""
    return pc.split_pattern(pa.array([decompress(cell.as_py())]), b" ").flatten()


def unpack_numbers(cell: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    """Deserialize a packed list of integers."""
    return unpack(cell.as_py(), kind)[:, 0]


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokenized = [
        _tokenize(batch["text"][rows])
        for rows in iter_text_batches(batch["text"], _SPLIT_BYTES)
    ]
    lengths = np.concatenate(
        [pc.list_value_length(chunk).to_numpy() for chunk in tokenized]
    ).astype(np.int64)
    encoded = pa.chunked_array(
        [chunk.flatten().cast(pa.binary()) for chunk in tokenized]
    ).dictionary_encode()
    tokens = encoded.chunks[-1].dictionary.to_numpy(zero_copy_only=False)
    order = token_hashes(tokens.tolist()).argsort()
    codes = order.argsort().astype(np.int32)[
        np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])
    ]
    columns = {
        "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
        "lengths": [pack(lengths)],
        "codes": [pack(codes)],
        "tokens": [compress(b" ".join(tokens[order]))],
        "counts": [pack(np.bincount(codes))],
        "n_distinct": [len(tokens)],
    }
    return pa.record_batch(columns)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    space = pa.scalar(" ", texts.type)
    empty_separator = pa.scalar("", texts.type)
    space_terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts), space, empty_separator
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(space_terminated))
