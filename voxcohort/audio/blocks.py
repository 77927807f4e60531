"""Schema and helpers for the block table, the format used to slice, shuffle and store audio.

Each row is a bounded chunk of one signal: the signal's key columns, its ``rate``, ``channels`` and
total ``n_instants``, and the interleaved 16-bit samples ``pcm`` starting at ``start_instant``. An
instant is a PCM frame (one sample per channel). A signal's blocks cover it with no gaps or overlaps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, substr

from voxcohort.functions.numeric import int_div

BLOCK_SCHEMA = (
    "rate int, channels int, n_instants bigint, start_instant bigint, pcm binary"
)
BLOCK_COLUMNS = ("rate", "channels", "n_instants", "start_instant", "pcm")
FULL_SCALE = 32768


def get_signal_keys(audio: DataFrame) -> list[str]:
    """Return the key columns that identify the signal in a block table or file table."""
    return [
        name
        for name in audio.columns
        if name not in (*BLOCK_COLUMNS, "wav_bytes", "wav_file")
    ]


def block_length() -> Column:
    """Return the block length in samples per channel."""
    return int_div(F.length("pcm"), 2 * col("channels"))


def slice_pcm(start: Column, stop: Column) -> Column:
    """Return the PCM bytes for the signal's sample range ``[start, stop)``, which must lie within the block."""
    stride = 2 * col("channels")
    offset = (start - col("start_instant")) * stride
    length = (stop - start) * stride
    return substr("pcm", offset.cast("int") + 1, length.cast("int"))


def to_mono(pcm: memoryview | pa.Buffer, channels: int) -> np.ndarray:
    """Downmix PCM to mono by averaging the channels, and scale it to [-1, 1]."""
    samples = np.frombuffer(pcm, "<i2")
    return (
        samples if channels == 1 else samples.reshape(-1, channels) @ np.ones(channels)
    ) / (channels * FULL_SCALE)


def mono_samples() -> Column:
    """Return the block's mono signal as a float array column."""

    @arrow_udf("array<float>")
    def mono(pcm: pa.Array, channels: pa.Array) -> pa.Array:
        signals = map(
            to_mono, (block.as_buffer() for block in pcm), channels.to_pylist()
        )
        return pa.array(
            [signal.astype(np.float32) for signal in signals], pa.list_(pa.float32())
        )

    return mono("pcm", "channels")


def with_levels(blocks: DataFrame) -> DataFrame:
    """Replace ``pcm`` with the block's ``length`` and the level statistics of its mono signal.

    The statistics are ``first_sample``, ``last_sample``, ``peak`` and ``energy`` (the sum of squares).
    """
    field_names = ("first_sample", "last_sample", "peak", "energy")

    def compute_levels(pcm: pa.Buffer, channels: int) -> tuple | None:
        if not pcm.size:
            return None
        mono = to_mono(pcm, channels)
        return mono[0], mono[-1], np.abs(mono).max(), mono @ mono

    @arrow_udf(", ".join(f"{name} double" for name in field_names))
    def levels_udf(pcm: pa.Array, channels: pa.Array) -> pa.Array:
        levels = [
            compute_levels(block.as_buffer(), count)
            for block, count in zip(pcm, channels.to_pylist(), strict=True)
        ]
        return pa.array(levels, pa.struct(dict.fromkeys(field_names, pa.float64())))

    measured_blocks = blocks.withColumns(
        {"length": block_length(), "_levels": levels_udf("pcm", "channels")}
    )
    return measured_blocks.select("*", "_levels.*").drop("pcm", "_levels")
