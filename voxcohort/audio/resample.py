"""Band-limited resampling with a Kaiser-windowed sinc filter."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from voxcohort.audio.tiles import Tile, Tiling, analyse_tiles
from voxcohort.functions.numeric import int_div

# The sample rate that speaker models are trained at.
MODEL_RATE = 16_000
_ZERO_CROSSINGS, _KAISER_BETA = 16, 8.0


def filter_half_width(source_rate: Column | int, rate: int) -> Column | int:
    """Return an upper bound on the source samples needed on each side of an output sample at ``rate``."""
    return _ZERO_CROSSINGS * (int_div(source_rate, rate) + 2)


def make_resampling_tiling(rate: int) -> Tiling:
    """Create a tiling aligned to whole seconds, with enough context for ``resample_tile`` to convert to ``rate``."""
    return Tiling(
        step=lambda source_rate: source_rate,
        context=lambda source_rate: filter_half_width(source_rate, rate),
    )


def resample_tile(tile: Tile, rate: int) -> np.ndarray:
    """Resample the tile, excluding its context, to ``rate`` with no filter delay."""
    return resample_span(
        tile,
        rate,
        *[-(-position * rate // tile.rate) for position in (tile.start, tile.stop)],
    )


def resample_span(tile: Tile, rate: int, start: int, stop: int) -> np.ndarray:
    """Return samples ``[start, stop)`` of the full signal at ``rate``. The tile must cover the filter's support."""
    if start == stop:
        return np.zeros(0)
    if tile.rate == rate:
        return tile.samples(start, stop)
    rate_gcd = math.gcd(tile.rate, rate)
    up = rate // rate_gcd
    down = tile.rate // rate_gcd
    cutoff = min(1.0, rate / tile.rate)
    half_width = math.ceil(_ZERO_CROSSINGS / cutoff)
    source_start = start * down // up
    signal = tile.samples(
        source_start - half_width, (stop - 1) * down // up + 1 + half_width
    )
    windows = np.lib.stride_tricks.sliding_window_view(signal, 2 * half_width + 1)
    result = np.empty(stop - start)
    # Polyphase filtering: outputs that are ``up`` samples apart have the same fractional offset and share a filter.
    offsets, remainders = np.divmod(
        np.arange(start, min(start + up, stop)) * down - source_start * up, up
    )
    distances = np.arange(-half_width, half_width + 1) - remainders[:, None] / up
    taper = np.interp(
        distances,
        np.linspace(-half_width, half_width, 513),
        np.kaiser(513, _KAISER_BETA),
        left=0,
    )
    for phase, weights in enumerate(cutoff * np.sinc(cutoff * distances) * taper):
        phase_output = result[phase::up]
        phase_output[:] = np.einsum(
            "ij,j->i", windows[offsets[phase] :: down][: len(phase_output)], weights
        )
    return result


def resample(audio: DataFrame, rate: int = MODEL_RATE) -> DataFrame:
    """Resample to mono at ``rate``, returning one row per second with ``block_no``, ``source_rate`` and ``samples``."""

    def resample_to_blocks(tile: Tile) -> dict:
        samples = resample_tile(tile, rate).astype(np.float32)
        starts = np.arange(0, len(samples), rate, dtype=np.int32)
        return {
            "block_no": tile.start // tile.rate + np.arange(len(starts)),
            "source_rate": pa.repeat(tile.rate, len(starts)),
            "samples": pa.ListArray.from_arrays(
                np.append(starts, len(samples)), samples
            ),
        }

    schema = "block_no bigint, source_rate int, samples array<float>"
    return analyse_tiles(
        audio, make_resampling_tiling(rate), resample_to_blocks, schema
    )
