"""Shuffle large numbers of small records by batching them into compressed packets.

One row per word would take many times the size of the corpus, so each task sends all its records for a destination
partition as a single row. Records never reference their packet, so results are unaffected if a retried task batches
them differently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PACKET_SCHEMA = "group int, numbers binary, text binary"
_SIZE_BYTES = 4


def compress(content: bytes) -> bytes:
    """Compress ``content`` into a Zstandard frame prefixed with the uncompressed size."""
    return (
        len(content).to_bytes(_SIZE_BYTES) + pa.compress(content, "zstd", asbytes=True)
        if content
        else b""
    )


def decompress(frame: bytes) -> bytes:
    """Decompress a frame produced by ``compress``."""
    size = int.from_bytes(frame[:_SIZE_BYTES])
    return (
        pa.decompress(frame[_SIZE_BYTES:], size, "zstd", asbytes=True) if size else b""
    )


def pack(records: np.ndarray) -> bytes:
    """Compress the rows of an integer array, transposing the bytes first so that unused high bytes compress well."""
    record_size = records.itemsize * int(np.prod(records.shape[1:]))
    return compress(
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(-1, record_size)
        .T.tobytes()
    )


def unpack(packed: bytes, dtype: type, width: int = 1) -> np.ndarray:
    """Decode the output of ``pack`` into a matrix with ``width`` columns."""
    byte_planes = np.frombuffer(decompress(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize * width, -1
    )
    return np.ascontiguousarray(byte_planes.T).view(dtype)


def build_packets(
    group_ids: np.ndarray, *columns: np.ndarray, texts: pa.Array | None = None
) -> pa.RecordBatch:
    """Build one packet per group, containing its records' 64-bit ``columns`` and concatenated ``texts``."""
    order = (
        np.sort(group_ids.astype(np.int64) << 32 | np.arange(len(group_ids)))
        & 0xFFFFFFFF
    )
    starts = np.flatnonzero(np.diff(group_ids[order], prepend=-1))
    offsets = np.append(starts, len(order))
    records = np.column_stack([column.astype(np.int64)[order] for column in columns])
    # Adjacent records share most of their bits, so store XOR deltas.
    deltas = records ^ np.roll(records, 1, axis=0)
    deltas[starts] = records[starts]
    packed_numbers = pa.array(
        [pack(deltas[start:stop]) for start, stop in pairwise(offsets)], pa.binary()
    )
    group_texts = [b""] * len(starts)
    if texts is not None:
        group_texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, texts.take(order)),
            pa.scalar(b"", texts.type),
        )
        group_texts = [compress(text.as_py()) for text in group_texts]
    packet_groups = pa.array(group_ids[order[starts]], pa.int32())
    return pa.record_batch(
        {
            "group": packet_groups,
            "numbers": packed_numbers,
            "text": pa.array(group_texts, pa.binary()),
        }
    )


@dataclass(frozen=True)
class ReceivedRecords:
    """All records of one group: a matrix with one row per numeric column, and the concatenated texts in record order."""

    columns: np.ndarray
    text: bytes


def shuffle_packets(
    packets: DataFrame,
    num_groups: int,
    width: int,
    func: Callable[[ReceivedRecords], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle each zero-based group to its own partition and apply ``func``. Callers must size groups to fit a task."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records, texts = [], []
        for batch in batches:
            for numbers, text in zip(batch["numbers"], batch["text"], strict=True):
                records.append(
                    np.bitwise_xor.accumulate(
                        unpack(numbers.as_py(), np.int64, width)
                    ).T
                )
                texts.append(decompress(text.as_py()))
        if records:
            received = ReceivedRecords(np.concatenate(records, axis=1), b"".join(texts))
            del records, texts
            yield from func(received)
        pa.default_memory_pool().release_unused()

    return packets.repartitionById(num_groups, "group").mapInArrow(
        process_partition, schema
    )
