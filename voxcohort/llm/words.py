"""Whitespace tokenization without normalization, and sliding word windows, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SPACE = ord(" ")
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
# An odd 64-bit multiplier derived from the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for _ in range(2):
        mixed ^= mixed >> 31
        mixed *= _HASH_MULTIPLIER
    return mixed ^ mixed >> 31


def spread(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash integer keys uniformly into ``n_buckets`` buckets."""
    return ((mix64(keys) >> 32) * n_buckets >> 32).astype(np.int64)


def extend(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend the polynomial hash of each word sequence by one word."""
    return prefix_hashes * _HASH_MULTIPLIER + word_hashes


@dataclass(frozen=True)
class Words:
    """A batch of texts split on ASCII whitespace. Word ``i``, with its trailing spacing, starts at ``offsets[i]``."""

    data: np.ndarray
    offsets: np.ndarray
    firsts: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    @classmethod
    def of(cls, texts: pa.Array, keep_spacing: bool = False) -> Words:
        """Tokenize binary texts. Unless ``keep_spacing`` is set, each word is followed by exactly one space."""
        raw_texts = texts.to_pylist()
        joined = b" ".join([*raw_texts, b""])
        normalized = np.frombuffer(joined.translate(_WHITESPACE_TO_SPACE), np.uint8)
        keep_mask = normalized != SPACE
        boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        starts, stops = boundaries[::2], boundaries[1::2]
        first_word_idx = starts.searchsorted(
            np.cumsum([0, *[len(text) + 1 for text in raw_texts]])
        )
        if keep_spacing:
            return cls(
                np.frombuffer(joined, np.uint8),
                np.append(starts, len(joined)),
                first_word_idx,
            )
        keep_mask[stops] = True
        return cls(
            normalized[keep_mask],
            np.append(0, np.cumsum(stops - starts + 1)),
            first_word_idx,
        )

    def between(self, start: int, stop: int) -> bytes:
        """Return the bytes of the words in ``[start, stop)``, including their trailing spacing."""
        return self.data[self.offsets[start] : self.offsets[stop]].tobytes()

    def windows(self, length: int, batch_size: int) -> Iterator[Windows]:
        """Yield all ``length``-word windows within each text, at most ``batch_size`` at a time even for long texts."""
        for batch_start in range(0, self.firsts[-1], batch_size):
            starts = np.arange(
                batch_start, min(batch_start + batch_size, self.firsts[-1])
            )
            text_idx = self.firsts.searchsorted(starts, "right") - 1
            in_bounds = starts + length <= self.firsts[text_idx + 1]
            if in_bounds.any():
                offsets = self.offsets[batch_start : batch_start + batch_size + length]
                positions = (starts - self.firsts[text_idx])[in_bounds]
                data = self.data[offsets[0] : offsets[-1]]
                yield Windows(
                    data,
                    offsets - offsets[0],
                    length,
                    np.flatnonzero(in_bounds),
                    text_idx[in_bounds],
                    positions,
                )


@dataclass(frozen=True)
class Windows:
    """A batch of word windows.

    Each window has a first word index (``starts``), a text index (``owners``) and a position in that text (``places``).
    """

    data: np.ndarray
    offsets: np.ndarray
    length: int
    starts: np.ndarray
    owners: np.ndarray
    places: np.ndarray

    def word_hashes(self) -> np.ndarray:
        """Hash each word in the batch. Most words fit in two 64-bit integers, which allows vectorized reads."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        starts = self.offsets[:-1]
        sizes = np.diff(self.offsets)
        unused_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
        hashes = uint64_view[starts] << unused_bits
        long_idx = np.flatnonzero(sizes > 8)
        hashes[long_idx] += mix64(uint64_view[self.offsets[long_idx + 1] - 8]) * (
            2 * sizes[long_idx] + 1
        ).astype(np.uint64)
        for i in np.flatnonzero(sizes > 16).tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[starts[i] : self.offsets[i + 1]]
            )
        return mix64(hashes)

    def hashes(self) -> np.ndarray:
        """Hash each window."""
        word_hashes = self.word_hashes()
        hashes = word_hashes[: len(word_hashes) - self.length + 1]
        for offset in range(1, self.length):
            hashes = extend(hashes, word_hashes[offset : offset + len(hashes)])
        return mix64(hashes[self.starts])

    def texts(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the selected windows' bytes. Windows ``length`` words apart don't overlap, so they share a buffer."""
        starts = self.starts[selection]
        buffer = pa.py_buffer(self.data)
        parts = []
        part_indices = []
        for shift in range(self.length):
            offsets = self.offsets[shift :: self.length].copy()
            indices = np.flatnonzero(starts % self.length == shift)
            strided = pa.Array.from_buffers(
                pa.large_binary(),
                len(offsets) - 1,
                [None, pa.py_buffer(offsets), buffer],
            )
            parts.append(strided.take(starts[indices] // self.length))
            part_indices.append(indices)
        return pa.concat_arrays(parts).take(np.concatenate(part_indices).argsort())


def flag_run_starts(positions: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Flag the first record of each run of consecutive ``positions`` with equal ``keys``. The input must be sorted."""
    is_start = np.diff(positions, prepend=-2) != 1
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start
