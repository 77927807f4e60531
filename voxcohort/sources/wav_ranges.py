"""Read WAV files directly from storage in byte ranges, with parallelism that scales with file size.

These recordings tables have a ``wav_file`` struct instead of ``wav_bytes``. It holds the file's ``path``, ``size``,
audio format and data offset. The format is null for unreadable files. Only these small metadata rows are shuffled,
and a task holds at most one range of a file in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, least, lit, sequence

from voxcohort.functions.numeric import int_div
from voxcohort.runtime import ConfigurableLimit, materialize, compute_partition_count
from voxcohort.sources.paths import resolve_filesystem

# Bytes of sample data that a task reads from one file at a time.
RANGE_BYTES = ConfigurableLimit("spark.voxcohort.rangeBytes", 64 << 20)


@contextmanager
def opened(path: str) -> Iterator[pa.NativeFile]:
    """Open a file on shared storage for random-access reads inside a task."""
    file_system, resolved_path = resolve_filesystem(path)
    with file_system.open_input_file(resolved_path) as file:
        yield file


def plan_ranges(files: DataFrame, alignment: Column) -> DataFrame:
    """Split each readable file into sample frame ranges, one row per ``[range_start, range_stop)``.

    Ranges start at multiples of ``alignment`` sample frames. They are evenly repartitioned and materialized, so the
    job that reads them needs no shuffle.
    """
    wav_file = col("wav_file")
    limit = RANGE_BYTES.of(files)
    frame_bytes = 2 * wav_file.channels.cast("bigint")
    stride = alignment * greatest(int_div(lit(limit), frame_bytes * alignment), lit(1))
    start = explode(sequence(lit(0).cast("bigint"), wav_file.n_instants - 1, stride))
    ranges = files.where(wav_file.n_instants > 0).withColumn("range_start", start)
    ranges = ranges.withColumn(
        "range_stop", least(col("range_start") + stride, wav_file.n_instants)
    )
    n_ranges, total_bytes = ranges.agg(
        count("*"), F.sum((col("range_stop") - col("range_start")) * frame_bytes)
    ).first()
    n_partitions = min(
        n_ranges,
        max(
            compute_partition_count(files.sparkSession), -(-(total_bytes or 0) // limit)
        ),
    )
    return materialize(ranges.repartition(max(n_partitions, 1)))


def read_instants(wav_file: dict, start: int, stop: int) -> memoryview:
    """Read the PCM bytes of sample frames ``[start, stop)`` from a ``wav_file``."""
    with opened(wav_file["path"]) as stream:
        return memoryview(_read(stream, wav_file, start, stop))


def read_cuts(
    wav_file: dict, ranges: Iterable[tuple[int, int]], n_instants: int, limit: int
) -> Iterator[tuple[int, bytes]]:
    """Read only the given sample frame ``ranges``, concatenate them and pad with silence to ``n_instants``.

    Yields ``(start_frame, pcm)`` chunks of about ``limit`` bytes, aligned to whole seconds. ``start_frame`` is the
    chunk's position in the output signal.
    """
    frame_bytes = 2 * wav_file["channels"]
    chunk_frames = wav_file["rate"] * max(1, limit // (frame_bytes * wav_file["rate"]))
    output_offset, buffer = 0, bytearray()
    with opened(wav_file["path"]) as stream:
        for start, stop in ranges:
            while start < stop:
                read_stop = min(stop, start + chunk_frames - len(buffer) // frame_bytes)
                buffer += _read(stream, wav_file, start, read_stop)
                start = read_stop
                if len(buffer) == chunk_frames * frame_bytes:
                    yield output_offset, bytes(buffer)
                    output_offset, buffer = output_offset + chunk_frames, bytearray()
    for chunk_start in range(output_offset, n_instants, chunk_frames):
        yield chunk_start, bytes(buffer).ljust(
            min(chunk_frames, n_instants - chunk_start) * frame_bytes, b"\0"
        )
        buffer.clear()


def split_oversized_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the regular files, repartitioned by path, and the oversized files.

    A file is oversized if it exceeds both ``RANGE_BYTES`` and one core's share of the total bytes.
    """
    spark = files.sparkSession
    limit = RANGE_BYTES.of(files)
    size = col("wav_file.size")
    n_files, total_bytes = (
        value or 0 for value in files.agg(count("*"), F.sum(size)).first()
    )
    is_oversized = size > max(
        limit, total_bytes // spark.sparkContext.defaultParallelism
    )
    n_partitions = max(
        compute_partition_count(spark), min(n_files, total_bytes // limit)
    )
    return files.where(~is_oversized).repartition(
        n_partitions, "wav_file.path"
    ), files.where(is_oversized)


def _read(stream: pa.NativeFile, wav_file: dict, start: int, stop: int) -> bytes:
    if stream.size() != wav_file["size"]:
        raise OSError(f"{wav_file['path']} has changed since its header was read")
    frame_bytes = 2 * wav_file["channels"]
    return stream.read_at(
        (stop - start) * frame_bytes, wav_file["samples_at"] + start * frame_bytes
    )
