"""Splitting and hashing texts inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

_SPACE, _MARK, _LETTER, _WHOLE_WORD = 0, 1, 2, 3
# The code points of scripts that are written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han ideographs.
_UNSPACED_SCRIPT_RANGES = (
    (0xE00, 0xEFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0x20000, 0x3FFFF),
)
_CHUNK_BYTES = 1 << 16
_STEM_CHARACTERS = 5
_REST_OF_WORD = re.compile(rb"\S*")
# An odd 64-bit multiplier, from the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty() -> Column:
    """The ``text`` column, with null as the empty text."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """The text in UTF-8. Tasks take it in this form, so that a damaged character can't stop them."""
    return text_or_empty().cast("binary")


def iter_text_batches(texts: pa.Array, size: int = 2 << 20) -> Iterator[slice]:
    """Consecutive ranges of rows whose texts have about ``size`` bytes together; a longer text starts a range."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """A text in parts that end at white space and are small enough to be worked on in the processor's cache."""
    start = 0
    while start < len(text):
        stop = _REST_OF_WORD.match(text, start + _CHUNK_BYTES).end()
        yield text[start:stop]
        start = stop


@dataclass(frozen=True)
class Tokens:
    """The unsigned 64-bit ``hashes`` of the tokens of several texts, with each text's range among them."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        marks: bool = False,
        stem_bits: int = 0,
        split_unspaced: bool = False,
    ) -> Tokens:
        """Split UTF-8 texts into case-folded runs of letters and digits, and with ``marks`` of other signs too.

        The highest ``stem_bits`` of a hash depend on the token's first five characters only. With ``split_unspaced``,
        each letter of a script that is written without spaces is a token.
        """
        joined = b"".join(
            text.replace(b"\n", b" ") + b"\n" for text in texts.to_pylist()
        )
        hashes = [np.empty(0, np.uint64)]
        ends = [np.zeros(1, np.int64)]
        count = 0
        for stretch in iter_text_chunks(joined):
            folded = stretch.decode(errors="replace").casefold()
            characters = np.frombuffer(folded.encode("utf-32-le"), np.uint32)
            places, found = _hash_runs(
                characters, _MARK if marks else _LETTER, stem_bits, split_unspaced
            )
            hashes.append(found)
            ends.append(
                count + np.searchsorted(places, np.flatnonzero(characters == ord("\n")))
            )
            count += len(found)
        borders = np.concatenate(ends)
        return cls(np.concatenate(hashes), borders[:-1], np.diff(borders))

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.starts[text] : self.starts[text] + self.lengths[text]]

    @property
    def owners(self) -> np.ndarray:
        """For each token, the place of its text."""
        return np.repeat(np.arange(len(self)), self.lengths)


def ngram_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive token hashes."""
    count = max(len(tokens) - length + 1, 0)
    hashes = tokens[:count]
    for offset in range(1, length):
        hashes = hashes * _HASH_MULTIPLIER + tokens[offset : offset + count]
    return hashes


def _hash_runs(
    characters: np.ndarray, least_kind: int, stem_bits: int, split_unspaced: bool
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the hashes of the runs of like characters: sums of scrambled pairs of place and character."""
    alphabet = np.arange(characters.max() + 1, dtype=np.uint32).view("U1")
    kinds = np.select(
        [np.strings.isspace(alphabet), np.strings.isalnum(alphabet)],
        [_SPACE, _LETTER],
        _MARK,
    )
    for script in (
        kinds[first : last + 1]
        for first, last in _UNSPACED_SCRIPT_RANGES
        if split_unspaced
    ):
        script[script == _LETTER] = _WHOLE_WORD
    kind = kinds.astype(np.int8).take(characters)
    starts = np.append(
        0, np.flatnonzero((kind[1:] != kind[:-1]) | (kind[1:] == _WHOLE_WORD)) + 1
    )
    # Each character's place in its run, in the upper half of a number: a count that drops to zero at every start.
    steps = np.full(len(characters), 1 << 32)
    steps[starts] = (1 - np.diff(starts, prepend=-1)) << 32
    pairs = np.cumsum(steps, out=steps).view(np.uint64)
    pairs += characters
    for _ in range(2):
        pairs *= _HASH_MULTIPLIER
        pairs ^= pairs >> 29
    wanted = np.flatnonzero(kind.take(starts) >= least_kind)
    sums = np.zeros(len(pairs) + 1, np.uint64)
    np.cumsum(pairs, out=sums[1:])
    starts, stops = starts.take(wanted), np.append(starts, len(characters)).take(
        wanted + 1
    )
    hashes = sums.take(stops) - sums.take(starts)
    if stem_bits:
        stems = sums.take(np.minimum(starts + _STEM_CHARACTERS, stops)) - sums.take(
            starts
        )
        hashes = stems << (64 - stem_bits) | hashes >> stem_bits
    return starts, hashes
