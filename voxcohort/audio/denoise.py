"""Stationary spectral gating: STFT coefficients below a per-frequency threshold are removed as noise."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    when,
)

from voxcohort.audio.blocks import BLOCK_SCHEMA, FULL_SCALE, get_signal_keys
from voxcohort.audio.tiles import (
    Tile,
    Tiling,
    analyse_files,
    analyse_tiles,
    split_off_long_files,
)
from voxcohort.matrices import to_list_array
from voxcohort.runtime import materialize_lookup

WINDOW, HOP = 1024, 256
# Gate threshold, in standard deviations above each frequency bin's mean level.
GATE_DEVIATIONS = 0.2
_FLOOR_DB = -100.0
# A steady tone's level equals its threshold, so without a tolerance floating-point error would toggle the gate.
_GATE_TOLERANCE_DB = 1e-6
_HANN_WINDOW = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(WINDOW) / WINDOW)
_OVERLAP = WINDOW - HOP
GATE_TILING = Tiling(step=lambda _rate: HOP, context=lambda _rate: _OVERLAP)
_MOMENTS_SCHEMA = "rate int, n_instants bigint, windows bigint, means array<double>, variances array<double>"
_DENOISED_SCHEMA = f"{BLOCK_SCHEMA}, energy_in double, energy_out double"


def _compute_stft(signal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the spectrum of each complete window and its levels in decibels."""
    spectra = np.fft.rfft(
        np.lib.stride_tricks.sliding_window_view(signal, WINDOW)[::HOP] * _HANN_WINDOW
    )
    return spectra, 10 * np.log10(
        np.maximum(spectra.real**2 + spectra.imag**2, 10 ** (_FLOOR_DB / 10))
    )


def _levels(tile: Tile) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Return the count of windows starting in the tile, and the per-bin mean and variance of their levels.

    A signal shorter than one window is padded to a full window.
    """
    stop = (
        min(tile.stop + _OVERLAP, tile.n_instants)
        if tile.n_instants >= WINDOW
        else WINDOW
    )
    if stop - tile.start < WINDOW:
        return None
    _, levels = _compute_stft(tile.samples(tile.start, stop))
    return len(levels), levels.mean(axis=0), levels.var(axis=0)


def _compute_level_moments(tile: Tile) -> dict | None:
    if not (level_stats := _levels(tile)):
        return None
    n_windows, means, variances = level_stats
    moments = {
        "windows": [n_windows],
        "means": to_list_array(means[None]),
        "variances": to_list_array(variances[None]),
    }
    return {"rate": [tile.rate], "n_instants": [tile.n_instants], **moments}


def _merge_level_moments(
    moments: DataFrame, keys: list[str], deviations: float
) -> DataFrame:
    """Aggregate per-tile ``_compute_level_moments`` into one row per signal and bin, with its gate threshold."""
    n_windows, mean = col("windows"), col("mean")
    pooled_mean = F.sum(n_windows * mean) / F.sum(n_windows)
    between_var = when(
        F.min(mean) < F.max(mean),
        F.sum(n_windows * mean * mean) / F.sum(n_windows) - pooled_mean**2,
    )
    within_var = F.sum(n_windows * col("variances")[col("bin")]) / F.sum(n_windows)
    return (
        moments.select("*", posexplode_outer("means").alias("bin", "mean"))
        .groupBy(*keys, "rate", "n_instants", "bin")
        .agg(
            F.sum(n_windows).alias("n_windows"),
            (col("bin").cast("double") * col("rate") / WINDOW).alias("frequency_hz"),
            pooled_mean.alias("mean_db"),
            sqrt(within_var + greatest(between_var, lit(0.0))).alias("std_db"),
        )
        .withColumn("gate_db", col("mean_db") + deviations * col("std_db"))
    )


def noise_profile(audio: DataFrame, deviations: float = GATE_DEVIATIONS) -> DataFrame:
    """Return the mean level, standard deviation and gate threshold per signal and frequency ``bin``.

    Signals shorter than one window are excluded.
    """
    moments = analyse_tiles(
        audio, GATE_TILING, _compute_level_moments, _MOMENTS_SCHEMA
    ).where(col("n_instants") >= WINDOW)
    return _merge_level_moments(moments, get_signal_keys(audio), deviations).drop(
        "rate", "n_instants"
    )


def denoise(audio: DataFrame, deviations: float = GATE_DEVIATIONS) -> DataFrame:
    """Apply the spectral gate and return mono blocks, each with ``energy_in`` and ``energy_out``."""
    if "wav_bytes" not in audio.columns:
        return _denoise_distributed(audio, deviations)
    local_blocks, distributed_blocks = denoise_files(audio, deviations)
    return (
        local_blocks
        if distributed_blocks is None
        else local_blocks.unionByName(distributed_blocks)
    )


def denoise_files(
    files: DataFrame, deviations: float = GATE_DEVIATIONS
) -> tuple[DataFrame, DataFrame | None]:
    """Denoise files, returning the task-local blocks and the distributed blocks of long files (or ``None``).

    Task-local blocks are emitted in order by the task that reads their file. That task both computes and applies the
    gate, so the audio is never shuffled. It reads a file referenced by path twice, holding one range at a time.
    """
    short_files, long_files = split_off_long_files(files)
    distributed_blocks = (
        None
        if long_files is None or long_files.isEmpty()
        else _denoise_distributed(long_files, deviations)
    )
    return (
        analyse_files(
            short_files,
            GATE_TILING,
            partial(denoise_tiles, deviations=deviations),
            _DENOISED_SCHEMA,
        ),
        distributed_blocks,
    )


def denoise_tiles(
    tiles: Iterable[Tile], deviations: float = GATE_DEVIATIONS
) -> Iterator[dict]:
    """Yield a denoised block for each ``GATE_TILING`` tile of one signal. ``tiles`` is iterated twice."""
    window_counts, means, variances = map(
        np.array, zip(*filter(None, map(_levels, tiles)), strict=True)
    )
    mean = np.average(means, axis=0, weights=window_counts)
    gate_db = mean + deviations * np.sqrt(
        np.average(variances + (means - mean) ** 2, axis=0, weights=window_counts)
    )
    return (_apply_gate(tile, gate_db) for tile in tiles)


def _denoise_distributed(audio: DataFrame, deviations: float) -> DataFrame:
    """Denoise signals that span multiple tasks in two passes: compute each signal's gate, then apply it."""
    keys = get_signal_keys(audio)
    gates = (
        _merge_level_moments(
            analyse_tiles(audio, GATE_TILING, _compute_level_moments, _MOMENTS_SCHEMA),
            keys,
            deviations,
        )
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("bin", "gate_db")))["gate_db"].alias("gate")
        )
    )

    def denoise_tile(tile: Tile, gate: pa.ListScalar) -> dict:
        return _apply_gate(tile, gate.values.to_numpy())

    return analyse_tiles(
        audio.join(materialize_lookup(gates), keys),
        GATE_TILING,
        denoise_tile,
        _DENOISED_SCHEMA,
        extra=["gate"],
    )


def _apply_gate(tile: Tile, gate_db: np.ndarray) -> dict:
    length = tile.stop - tile.start
    n_hops = -(-length // HOP)
    spectra, levels = _compute_stft(
        tile.samples(tile.start - _OVERLAP, tile.start + n_hops * HOP + _OVERLAP)
    )
    windows = (
        np.fft.irfft(spectra * (levels >= gate_db - _GATE_TOLERANCE_DB)) * _HANN_WINDOW
    )
    hops_per_window = WINDOW // HOP
    overlap_added = sum(
        windows[hops_per_window - 1 - i :][:n_hops, i * HOP : (i + 1) * HOP]
        for i in range(hops_per_window)
    )
    denoised = overlap_added.ravel()[:length] * (
        FULL_SCALE * HOP / (_HANN_WINDOW @ _HANN_WINDOW)
    )
    # Truncating instead of rounding guarantees that quantising adds no energy.
    pcm = np.clip(denoised, -FULL_SCALE, FULL_SCALE - 1).astype("<i2")
    samples_in = tile.samples(tile.start, tile.stop)
    samples_out = pcm / FULL_SCALE
    return {
        "rate": [tile.rate],
        "channels": [1],
        "n_instants": [tile.n_instants],
        "start_instant": [tile.start],
        "pcm": [pcm.tobytes()],
        "energy_in": [samples_in @ samples_in],
        "energy_out": [samples_out @ samples_out],
    }
