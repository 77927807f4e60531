"""Mutual information between a numeric feature and a label, from nearest neighbours (Ross, 2014).

For each case, take the distance to its k-th nearest classmate and count the cases of the other
class that are closer. The fewer there are, the more the feature says about the label. Columns that
fit a task are measured here, and longer ones in ``tiled_statistics``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

N_NEIGHBOURS = 3
_MODULUS = 2**31 - 1
# Few enough to stay in the processor's cache.
_VALUES_AT_ONCE = 4096


def noise_key_columns(seed: int) -> list[Column]:
    """Two columns from which ``noise_key`` derives a case's noise in every feature, whatever its label."""
    return [
        pmod(xxhash64(lit(seed), lit(name), "row_id"), _MODULUS).alias(name)
        for name in ("shift", "stride")
    ]


def noise_key(shift, stride, slot):
    """A case's random whole number for one feature. Takes columns or arrays."""
    return (shift + stride * slot) % _MODULUS


def break_ties(
    centred: np.ndarray, magnitude: np.ndarray, keys: np.ndarray, n_cases: int
) -> np.ndarray:
    """Add noise that is negligible next to ``magnitude`` but orders equal values by their ``keys``."""
    # More cases need more room, or they would tie again at the limit of double precision.
    return centred + (keys / _MODULUS - 0.5) * magnitude * max(1e-9, n_cases * 1e-13)


def digamma_table(last: int) -> np.ndarray:
    """The digamma function of the whole numbers from 0, where it is undefined, to ``last``."""
    return (
        np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, last))])
        - np.euler_gamma
    )


def kth_neighbour_distances(own: np.ndarray, class_size: int) -> np.ndarray:
    """For rows of one class's sorted values, each value's distance to its k-th nearest in the row."""
    size = own.shape[1]
    k = min(N_NEIGHBOURS, class_size - 1)
    beyond = np.full((len(own), k), np.inf)
    padded = np.hstack([-beyond, own, beyond])
    # The k nearest classmates form one of the k + 1 windows of k + 1 sorted values around a case.
    reaches = [
        np.maximum(own - padded[:, i : i + size], padded[:, i + k : i + k + size] - own)
        for i in range(k + 1)
    ]
    return np.minimum.reduce(reaches)


def break_class_ties(
    values: np.ndarray, keys: np.ndarray, center: float, extent: float, n_cases: int
) -> np.ndarray:
    """Centre, ``untie`` and sort one class's values of a feature, in place."""
    for start in range(0, len(values), _VALUES_AT_ONCE):
        part = slice(start, start + _VALUES_AT_ONCE)
        centred = values[part] - center
        values[part] = break_ties(
            centred, np.abs(centred) + extent, keys[part], n_cases
        )
    if (values[1:] < values[:-1]).any():
        values.sort()
    return values


def mutual_information(
    zeros: np.ndarray, ones: np.ndarray, digammas: np.ndarray
) -> float:
    """The estimate from both classes' sorted, untied values. It goes along them, and copies only a few at a time."""
    total, count = 0.0, len(zeros) + len(ones)
    for own, other in ((zeros, ones), (ones, zeros)):
        size = len(own)
        k = min(N_NEIGHBOURS, len(own) - 1)
        total += size * (digammas[k] - digammas[size]) if size else np.nan
        for start in range(0, size, _VALUES_AT_ONCE):
            values = own[start : start + _VALUES_AT_ONCE]
            before = min(start, k)
            radii = kth_neighbour_distances(
                own[None, start - before : start + len(values) + k], size
            )[0, before:]
            low = values - radii[: len(values)]
            high = values + radii[: len(values)]
            near = other[
                other.searchsorted(low.min()) : other.searchsorted(high.max(), "right")
            ]
            total -= digammas[
                k
                + np.maximum(
                    near.searchsorted(high) - near.searchsorted(low, "right"), 0
                )
            ].sum()
    return np.maximum(digammas[count] + total / count, 0)
