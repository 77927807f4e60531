"""Short-time speech features, vectorised over all frames of a tile.

Grouping consecutive frames and aggregating their features is done in Spark SQL.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MIN_F0_HZ, MAX_F0_HZ = 60, 350
_MEL_BANDS, _CEPSTRA, _BARK_BANDS = 26, 13, 22
# Normalised autocorrelation peak thresholds for voiced and strongly periodic frames, respectively.
_VOICED, _CLEARLY_PERIODIC = 0.5, 0.9
_FORMANT_CEILING_HZ, _PREDICTOR_ORDER = 4000, 10


class Frames:
    """Consecutive frames of a mono signal, one per row of ``values``."""

    def __init__(self, values: np.ndarray, rate: int):
        self.values, self.rate = values, rate
        self.frequencies = np.arange(values.shape[1] // 2) * rate / values.shape[1]
        self.varies = values.min(axis=1) < values.max(axis=1)
        self._magnitudes, self._measured = None, {}

    def measure(self, measure: Measure) -> np.ndarray:
        """Return the measure's values, one row per feature name. Results are cached for reuse by other measures."""
        if measure.names not in self._measured:
            self._measured[measure.names] = np.asarray(measure.compute(self), float)
        return self._measured[measure.names]

    def magnitudes(self) -> np.ndarray:
        """Return the unwindowed magnitude spectrum below the Nyquist frequency, divided by the number of bins."""
        if self._magnitudes is None:
            n_bins = len(self.frequencies)
            self._magnitudes = np.abs(np.fft.rfft(self.values)[:, :n_bins]) / n_bins
            self._magnitudes[~self.varies, 1:] = 0
        return self._magnitudes


@dataclass(frozen=True)
class Measure:
    """A set of named per-frame features. ``compute`` returns one array for each of ``names``."""

    names: tuple[str, ...]
    compute: Callable[[Frames], object]


def _normalise_rows(values: np.ndarray) -> np.ndarray:
    totals = values.sum(axis=1, keepdims=True)
    return values / np.where(totals > 0, totals, 1)


def _subblock_entropy(values: np.ndarray) -> np.ndarray:
    subblock_size = values.shape[1] // 10
    probs = _normalise_rows(
        values[:, : 10 * subblock_size]
        .reshape(len(values), 10, subblock_size)
        .sum(axis=2)
    )
    return (probs * np.log2(1 / np.where(probs > 0, probs, 1))).sum(axis=1)


def _local_maxima_mask(curves: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the local maxima among each row's interior points."""
    return (curves[:, 1:-1] > curves[:, :-2]) & (curves[:, 1:-1] >= curves[:, 2:])


def _energy(frames: Frames) -> list[np.ndarray]:
    return [
        np.einsum("ij,ij->i", frames.values, frames.values) / frames.values.shape[1]
    ]


def _time_domain(frames: Frames) -> list[np.ndarray]:
    zero_crossing_rate = np.abs(np.diff(np.sign(frames.values))).mean(axis=1) / 2
    return [zero_crossing_rate, *_energy(frames), _subblock_entropy(frames.values**2)]


def _spectral_shape(frames: Frames) -> list[np.ndarray]:
    weights = _normalise_rows(frames.magnitudes())
    power = frames.magnitudes() ** 2
    n_bins = weights.shape[1]
    normalised_freqs = np.arange(1, n_bins + 1) / n_bins
    centroid = weights @ normalised_freqs
    spread = np.sqrt(
        (weights * (normalised_freqs - centroid[:, None]) ** 2).sum(axis=1)
    )
    flux = (np.diff(weights, axis=0, prepend=weights[:1]) ** 2).sum(axis=1)
    cumulative_power = power.cumsum(axis=1)
    rolloff = (cumulative_power > 0.9 * cumulative_power[:, -1:]).argmax(
        axis=1
    ) / n_bins
    return [centroid, spread, _subblock_entropy(power), flux, rolloff]


def _mel_cepstra(frames: Frames) -> np.ndarray:
    band_edges = 700 * (np.geomspace(1, 1 + frames.rate / 1400, _MEL_BANDS + 2) - 1)
    filterbank = np.array(
        [
            np.interp(frames.frequencies, band_edges[b : b + 3], [0, 1, 0])
            for b in range(_MEL_BANDS)
        ]
    )
    dct_basis = np.cos(
        np.pi / _MEL_BANDS * np.outer(np.arange(_CEPSTRA), np.arange(_MEL_BANDS) + 0.5)
    )
    dct_basis /= np.linalg.norm(dct_basis, axis=1, keepdims=True)
    return dct_basis @ np.log10(1e-8 + filterbank @ frames.magnitudes().T)


def _chroma(frames: Frames) -> list[np.ndarray]:
    pitch_class = np.rint(12 * np.log2(frames.frequencies[1:] / 27.5)) % 12
    chroma = _normalise_rows(
        frames.magnitudes()[:, 1:] ** 2 @ (pitch_class[:, None] == np.arange(12))
    )
    return [*chroma.T, chroma.std(axis=1)]


def _bark_energies(frames: Frames) -> np.ndarray:
    """Return the level of each Bark band in decibels, or NaN for bands above the Nyquist frequency."""
    bark = 13 * np.arctan(0.00076 * frames.frequencies) + 3.5 * np.arctan(
        (frames.frequencies / 7500) ** 2
    )
    in_band = np.floor(bark) == np.arange(_BARK_BANDS)[:, None]
    levels = 10 * np.log10(1e-12 + in_band @ frames.magnitudes().T ** 2)
    return np.where(in_band.any(axis=1, keepdims=True), levels, np.nan)


def _pitch(frames: Frames) -> list[np.ndarray]:
    """Return the peak amplitude and the fundamental frequency (F0), estimated by normalised autocorrelation."""
    centred = (frames.values - frames.values.mean(axis=1, keepdims=True)).astype(
        np.float32
    )
    n_samples = centred.shape[1]
    lags = np.arange(
        math.ceil(frames.rate / MAX_F0_HZ) - 1, frames.rate // MIN_F0_HZ + 2
    )
    fast_fft_sizes = [
        factor << int((n_samples + lags[-1]) // factor).bit_length()
        for factor in (2, 3, 5)
    ]
    spectrum = np.fft.rfft(centred, min(fast_fft_sizes))
    autocorr = np.fft.irfft(spectrum.real**2 + spectrum.imag**2)[:, lags]
    cumulative_energy = (centred**2).cumsum(axis=1)
    norms = np.sqrt(
        cumulative_energy[:, n_samples - 1 - lags]
        * (cumulative_energy[:, -1:] - cumulative_energy[:, lags - 1])
    )
    normalised_autocorr = autocorr / np.where(
        norms > 1e-3 * cumulative_energy[:, -1:], norms, np.inf
    )
    peak_heights = np.where(
        _local_maxima_mask(normalised_autocorr), normalised_autocorr[:, 1:-1], 0
    )
    max_peak = peak_heights.max(axis=1, keepdims=True)
    # Multiples of the period also produce peaks, so select the first peak that is high enough.
    peak_index = (
        peak_heights
        >= _CLEARLY_PERIODIC * np.where(max_peak >= _CLEARLY_PERIODIC, 1, max_peak)
    ).argmax(axis=1)
    left, peak, right = np.take_along_axis(
        normalised_autocorr, peak_index[:, None] + np.arange(3), axis=1
    ).T
    period = lags[peak_index + 1] + np.clip(
        (right - left) / np.maximum(2 * (2 * peak - left - right), 1e-12), -0.5, 0.5
    )
    voiced = frames.varies & (max_peak[:, 0] >= _VOICED)
    return [
        np.abs(frames.values).max(axis=1),
        voiced * np.clip(frames.rate / period, MIN_F0_HZ, MAX_F0_HZ),
    ]


def _voicing(frames: Frames) -> list[np.ndarray]:
    return [frames.measure(PITCH)[1] > 0]


def _formants(frames: Frames) -> np.ndarray:
    """Estimate F1 and F2 as the two lowest peaks of a band-limited LPC envelope; NaN if unvoiced or not found."""
    voiced = frames.measure(VOICING)[0] > 0
    values = frames.values[voiced]
    band_freqs = frames.frequencies[frames.frequencies <= _FORMANT_CEILING_HZ]
    pre_emphasised = (values - 0.97 * np.roll(values, 1, axis=1)) * np.hanning(
        values.shape[1]
    )
    power = np.abs(np.fft.rfft(pre_emphasised)[:, : len(band_freqs)]) ** 2
    taps = np.arange(_PREDICTOR_ORDER + 1)
    freq_grid = np.linspace(0, band_freqs[-1], 257)
    autocorr = power @ np.cos(np.pi / band_freqs[-1] * np.outer(band_freqs, taps))
    autocorr[:, 0] = (1 + 1e-9) * autocorr[:, 0] + 1e-30
    lpc_coeffs = np.linalg.solve(
        autocorr[:, np.abs(taps[:, None] - taps)], 1.0 * (taps == 0)
    )
    peak_counts = _local_maxima_mask(
        -np.abs(
            lpc_coeffs @ np.exp(1j * np.pi / band_freqs[-1] * np.outer(taps, freq_grid))
        )
    ).cumsum(axis=1)
    formants = np.full((2, len(voiced)), np.nan)
    formants[:, voiced] = [
        np.where(
            peak_counts[:, -1] > n,
            freq_grid[(peak_counts > n).argmax(axis=1) + 1],
            np.nan,
        )
        for n in (0, 1)
    ]
    return formants


def _numbered_names(prefix: str, count: int) -> tuple[str, ...]:
    return tuple(f"{prefix}_{number}" for number in range(1, count + 1))


ENERGY = Measure(("energy",), _energy)
TIME_DOMAIN = Measure(("zcr", "energy", "energy_entropy"), _time_domain)
SPECTRAL_SHAPE = Measure(
    (
        "spectral_centroid",
        "spectral_spread",
        "spectral_entropy",
        "spectral_flux",
        "spectral_rolloff",
    ),
    _spectral_shape,
)
MFCC = Measure(_numbered_names("mfcc", _CEPSTRA), _mel_cepstra)
CHROMA = Measure((*_numbered_names("chroma", 12), "chroma_std"), _chroma)
BARK = Measure(_numbered_names("bark", _BARK_BANDS), _bark_energies)
PITCH = Measure(("amplitude", "f0"), _pitch)
VOICING = Measure(("voiced",), _voicing)
FORMANTS = Measure(("f1", "f2"), _formants)
