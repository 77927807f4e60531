"""Decode WAV files into block tables and write block tables as WAV files (see ``audio.blocks``)."""

from __future__ import annotations

import hashlib
import itertools
import posixpath
import struct
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, substr, substring, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from voxcohort.audio.blocks import BLOCK_COLUMNS, BLOCK_SCHEMA
from voxcohort.functions.names import RECORDING_SUBJECT_PATTERN, extract_subject_id
from voxcohort.runtime import materialize, compute_partition_count
from voxcohort.sources.files import is_hidden_path, read_files
from voxcohort.sources.listing import list_files
from voxcohort.sources.paths import to_absolute_path, resolve_filesystem
from voxcohort.sources.wav_ranges import opened, plan_ranges, read_instants

_MIN_SAMPLE_RATE = 1000
_PCM, _EXTENSIBLE = 1, 0xFFFE
_BYTES_PER_BATCH = 1 << 24
# Large enough to fetch nearly any header in a single request.
_HEAD_BYTES = 512
_FORMAT_TYPE = pa.struct(
    {"rate": pa.int32(), "channels": pa.int32(), "n_instants": pa.int64()}
)
_HEADER_TYPE = pa.struct([*_FORMAT_TYPE, ("samples_at", pa.int64())])


def read_recordings(
    spark: SparkSession,
    folder: str,
    wave: str,
    suffix: str = "",
    subject_pattern: str = RECORDING_SUBJECT_PATTERN,
) -> DataFrame:
    """Read the files under ``folder`` as a recordings table. ``rec_id`` is stable if the folder is moved."""
    id_columns = _identity_columns(spark, folder, wave, subject_pattern)
    return read_files(spark, folder, suffix).select(
        *id_columns, col("content").alias("wav_bytes")
    )


def read_recording_references(
    spark: SparkSession,
    folder: str,
    wave: str,
    suffix: str = "",
    subject_pattern: str = RECORDING_SUBJECT_PATTERN,
) -> DataFrame:
    """Like ``read_recordings``, but return a ``wav_file`` reference instead of the bytes; see ``wav_ranges``.

    Only the headers are read, so files may exceed Spark's row size limit.
    """

    @arrow_udf(from_arrow_type(_HEADER_TYPE))
    def read_header_udf(paths: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array(
            map(read_header, paths.to_pylist(), sizes.to_pylist()), _HEADER_TYPE
        )

    file_filter = col("file_path").endswith(suffix) & ~is_hidden_path(
        to_absolute_path(spark, folder)
    )
    files = list_files(spark, folder).where(file_filter)
    wav_file = F.struct(col("file_path").alias("path"), "size", "header.*").alias(
        "wav_file"
    )
    with_headers = files.withColumn("header", read_header_udf("file_path", "size"))
    return materialize(
        with_headers.select(
            *_identity_columns(spark, folder, wave, subject_pattern), wav_file
        )
    )


def get_audio_column(recordings: DataFrame) -> str:
    """Return the name of a recordings table's audio column, either ``wav_bytes`` or ``wav_file``."""
    return "wav_file" if "wav_file" in recordings.columns else "wav_bytes"


def _identity_columns(
    spark: SparkSession, folder: str, wave: str, subject_pattern: str
) -> list[Column]:
    subject = extract_subject_id("file_path", subject_pattern).alias("subject")
    return [
        _file_id(spark, folder).alias("rec_id"),
        col("file_path"),
        lit(wave).alias("wave"),
        subject,
    ]


def with_file_ids(rows: DataFrame, catalogue: DataFrame, folder: str) -> DataFrame:
    """Remap ``rec_id`` in turns or segments from the catalogue's ID to the one assigned by ``read_recordings``.

    The catalogue's ``file_path`` must be under ``folder`` or relative to it. Rows with no catalogue match are dropped.
    """
    id_mapping = catalogue.select(
        "rec_id", _file_id(rows.sparkSession, folder).alias("file_id")
    ).distinct()
    return (
        rows.join(id_mapping, "rec_id")
        .drop("rec_id")
        .withColumnRenamed("file_id", "rec_id")
    )


def _file_id(spark: SparkSession, folder: str) -> Column:
    """Return a hash of ``file_path`` relative to ``folder``."""
    root = to_absolute_path(spark, folder).rstrip("/") + "/"
    path = col("file_path")
    return xxhash64(
        when(path.startswith(root), substr(path, lit(len(root) + 1))).otherwise(path)
    )


def parse_wav(head: memoryview, size: int) -> tuple[int, int, int, int] | None:
    """Return a WAV file's sample rate, channel count, sample frame count and data offset.

    Returns ``None`` unless the file is a complete 16-bit PCM WAV. ``size`` is the file size in bytes, and ``head`` is
    either the entire file or a prefix that includes the format chunk and the data chunk's header.
    """
    return _parse_header(
        lambda offset, length: bytes(head[offset : offset + length]), size
    )


def read_header(path: str, size: int) -> tuple[int, int, int, int] | None:
    """Like ``parse_wav``, but for a file on shared storage. Skips unrelated chunks and the sample data."""
    if not size:
        return None
    with opened(path) as file:
        head = file.read_at(min(size, _HEAD_BYTES), 0)

        def read_bytes(offset: int, length: int) -> bytes:
            length = min(length, size - offset)
            return (
                head[offset : offset + length]
                if offset + length <= len(head)
                else file.read_at(length, offset)
            )

        return _parse_header(read_bytes, size)


def _parse_header(
    read_bytes: Callable[[int, int], bytes], size: int
) -> tuple[int, int, int, int] | None:
    riff_header = read_bytes(0, 12)
    if riff_header[:4] != b"RIFF" or riff_header[8:] != b"WAVE":
        return None
    chunks, offset = {}, 12
    while (
        len(chunks) < 2
        and offset + 8 <= size
        and len(chunk_header := read_bytes(offset, 8)) == 8
    ):
        chunk_id, length = struct.unpack("<4sI", chunk_header)
        if chunk_id in (b"fmt ", b"data") and offset + 8 + length <= size:
            chunks.setdefault(chunk_id, (offset + 8, length))
        offset += 8 + length + length % 2
    if len(chunks) < 2 or chunks[b"fmt "][1] < 16:
        return None
    fmt_chunk, (data_offset, data_size) = (
        read_bytes(chunks[b"fmt "][0], 26),
        chunks[b"data"],
    )
    encoding, channels, rate, _, _, bit_depth = struct.unpack_from("<HHIIHH", fmt_chunk)
    if encoding == _EXTENSIBLE:
        encoding = int.from_bytes(fmt_chunk[24:], "little")
    if (
        encoding != _PCM
        or bit_depth != 16
        or channels < 1
        or not _MIN_SAMPLE_RATE <= rate < 2**31
    ):
        return None
    return rate, channels, data_size // (2 * channels), data_offset


def _as_memoryview(cell: pa.Scalar) -> memoryview:
    return (
        memoryview(cell.as_buffer() or b"").cast("B")
        if cell.is_valid
        else memoryview(b"")
    )


def read_samples(cell: pa.Scalar) -> tuple[int, int, int, memoryview] | None:
    """Return the sample rate, channel count, sample frame count and PCM bytes of the WAV file in an Arrow scalar.

    Returns ``None`` if the file is unreadable.
    """
    content = _as_memoryview(cell)
    if not (header := parse_wav(content, len(content))):
        return None
    rate, channels, n_instants, offset = header
    return (
        rate,
        channels,
        n_instants,
        content[offset : offset + 2 * channels * n_instants],
    )


def describe_recordings(recordings: DataFrame) -> DataFrame:
    """Replace the audio column with ``size``, plus ``rate``, ``channels`` and ``n_instants`` (null if unreadable)."""
    if "wav_file" in recordings.columns:
        return recordings.select(
            "*", "wav_file.size", *[f"wav_file.{name}" for name in _FORMAT_TYPE.names]
        ).drop("wav_file")

    @arrow_udf(from_arrow_type(_FORMAT_TYPE))
    def parse_format_udf(heads: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array(
            [
                wav and wav[:3]
                for wav in map(parse_wav, map(_as_memoryview, heads), sizes.to_pylist())
            ],
            _FORMAT_TYPE,
        )

    # Most files have the canonical 44-byte header, in which case only those bytes need to be sent to Python.
    is_canonical = (substring("wav_bytes", 13, 8) == b"fmt \x10\0\0\0") & (
        substring("wav_bytes", 37, 4) == b"data"
    )
    head = when(is_canonical, substring("wav_bytes", 1, 44)).otherwise(col("wav_bytes"))
    return (
        recordings.withColumns(
            {"size": F.length("wav_bytes").cast("bigint"), "wav_bytes": head}
        )
        # Marked as nondeterministic so that a filter on the format doesn't make Spark parse each file twice.
        .withColumn(
            "_format", parse_format_udf.asNondeterministic()("wav_bytes", "size")
        )
        .select("*", "_format.*")
        .drop("wav_bytes", "_format")
    )


def decode(recordings: DataFrame, keys: Sequence[str] = ("rec_id",)) -> DataFrame:
    """Split each recording into one-second blocks. Unreadable files produce no rows."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                for block_arrays in _iter_row_blocks(batch, row_index):
                    key_arrays = [
                        pa.repeat(batch[key][row_index], len(block_arrays[0]))
                        for key in keys
                    ]
                    yield pa.record_batch(
                        [*key_arrays, *block_arrays], [*keys, *BLOCK_COLUMNS]
                    )

    files = recordings.select(*keys, get_audio_column(recordings))
    if "wav_file" in files.columns:
        files = plan_ranges(files, col("wav_file.rate"))
    return files.mapInArrow(
        decode_partition,
        f"{files.select(*keys).schema.toNullable().toDDL()}, {BLOCK_SCHEMA}",
    )


def _iter_row_blocks(batch: pa.RecordBatch, row_index: int) -> Iterator[list]:
    """Yield the block columns for a row that holds either an entire file or a file range."""
    if "wav_file" in batch.schema.names:
        file, start, stop = (
            batch[name][row_index].as_py()
            for name in ("wav_file", "range_start", "range_stop")
        )
        yield from iter_block_columns(
            *[file[name] for name in _FORMAT_TYPE.names],
            read_instants(file, start, stop),
            start,
        )
    elif wav := read_samples(batch["wav_bytes"][row_index]):
        yield from iter_block_columns(*wav)


def iter_block_columns(
    rate: int,
    channels: int,
    n_instants: int,
    samples: bytes | memoryview,
    origin: int = 0,
) -> Iterator[list]:
    """Yield zero-copy, size-bounded batches of ``BLOCK_COLUMNS`` for samples starting at sample frame ``origin``."""
    frame_bytes = 2 * channels
    block_bytes = rate * frame_bytes
    batch_bytes = block_bytes * max(1, _BYTES_PER_BATCH // block_bytes)
    for batch_offset in range(0, len(samples), batch_bytes):
        chunk = samples[batch_offset : batch_offset + batch_bytes]
        starts = np.arange(0, len(chunk), block_bytes)
        offsets = np.append(starts, len(chunk)).astype(np.int32)
        yield [
            np.full(len(starts), rate, np.int32),
            np.full(len(starts), channels, np.int32),
            np.full(len(starts), n_instants),
            origin + (batch_offset + starts) // frame_bytes,
            pa.Array.from_buffers(
                pa.binary(),
                len(starts),
                [None, pa.py_buffer(offsets), pa.py_buffer(chunk)],
            ),
        ]


def build_wav_header(rate: int, channels: int, n_instants: int) -> bytes:
    """Build the canonical 44-byte header of a 16-bit PCM WAV file."""
    frame_bytes = 2 * channels
    fmt_chunk = struct.pack(
        "<4sIHHIIHH",
        b"fmt ",
        16,
        _PCM,
        channels,
        rate,
        rate * frame_bytes,
        frame_bytes,
        16,
    )
    riff_header = struct.pack("<4sI4s", b"RIFF", 36 + n_instants * frame_bytes, b"WAVE")
    return (
        riff_header + fmt_chunk + struct.pack("<4sI", b"data", n_instants * frame_bytes)
    )


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file that is renamed to ``name`` once the write completes.

    ``folder`` must be an absolute path (see ``to_absolute_path``).
    """
    file_system, root = resolve_filesystem(folder)
    file_system.create_dir(root)
    temp_path = posixpath.join(root, f".{uuid.uuid4().hex}.partial")
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, posixpath.join(root, name))


def write_wavs(
    blocks: DataFrame, folder: str, totals: Sequence[str] = (), in_order: bool = False
) -> DataFrame:
    """Write one WAV file per ``output_name`` and return each name with the ``pcm_sha256`` of its samples.

    The result also has per-file sums of the ``totals`` columns, so the audio need not be cached to compute them.
    Blocks are streamed to the file, so no task holds an entire recording in memory. Each file is renamed into place
    only when complete, which makes task retries and speculative execution safe. Set ``in_order`` to skip the shuffle
    when each file's blocks are already contiguous and sorted within one partition.
    """
    spark = blocks.sparkSession
    output_dir = to_absolute_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for name, file_blocks in itertools.groupby(
            rows, lambda row: row["output_name"]
        ):
            digest, sums = hashlib.sha256(), Counter()
            with new_file(output_dir, name) as stream:
                for index, block in enumerate(file_blocks):
                    if index == 0:
                        stream.write(
                            build_wav_header(
                                block["rate"], block["channels"], block["n_instants"]
                            )
                        )
                    stream.write(block["pcm"])
                    digest.update(block["pcm"])
                    sums.update({column: block[column] for column in totals})
            yield pa.RecordBatch.from_pylist(
                [{"output_name": name, "pcm_sha256": digest.hexdigest(), **sums}]
            )

    blocks = blocks.select("output_name", *BLOCK_COLUMNS, *totals)
    if not in_order:
        partitioned = blocks.repartition(compute_partition_count(spark), "output_name")
        blocks = partitioned.sortWithinPartitions("output_name", "start_instant")
    schema = ", ".join(
        [
            "output_name string",
            "pcm_sha256 string",
            *[f"{column} double" for column in totals],
        ]
    )
    return materialize(blocks.mapInArrow(write_partition, schema))
