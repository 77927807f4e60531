"""A blocked Bloom filter (Putze et al. 2007) in pure Spark SQL, for map-side filtering of rows."""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from voxcohort.runtime import ConfigurableLimit, materialize

# Maximum number of 64-byte blocks. Larger key sets get fewer bits per key, so more false positives reach the join.
MAX_BLOOM_BLOCKS = ConfigurableLimit("spark.voxcohort.llm.bloomBlocks", 1 << 19)

_WORDS_PER_BLOCK = 8
_BITS_PER_KEY = 16


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored as a table of non-empty blocks. A key sets one bit in each of its block's eight words."""

    table: DataFrame
    blocks: int

    @classmethod
    def of(cls, df: DataFrame, key_col: str, num_keys: int) -> BlockedBloomFilter:
        """Build a filter over ``key_col``, sized for about ``num_keys`` distinct values."""
        num_blocks = min(
            max(math.ceil(num_keys * _BITS_PER_KEY / (64 * _WORDS_PER_BLOCK)), 1),
            MAX_BLOOM_BLOCKS.of(df),
        )
        words = array(*[bit_or(mask) for mask in _key_bit_masks(key_col)])
        return cls(
            materialize(
                df.groupBy(_block(key_col, num_blocks).alias("block")).agg(
                    words.alias("words")
                )
            ),
            num_blocks,
        )

    def possible_hits(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return rows whose key is in the filter, plus false positives. The filter is broadcast to avoid a shuffle."""
        return self._probe(df, key_col, True)

    def certain_misses(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return rows whose key is definitely not in the filter: the complement of ``possible_hits``."""
        return self._probe(df, key_col, False)

    def _probe(self, df: DataFrame, key_col: str, keep_matches: bool) -> DataFrame:
        block_col, words_col = (
            f"bloom_{name}_{uuid.uuid4().hex}" for name in self.table.columns
        )
        bloom_df = broadcast(self.table.toDF(block_col, words_col))
        joined_df = df.join(
            bloom_df, _block(key_col, self.blocks) == col(block_col), "left"
        )
        is_match = reduce(
            and_,
            [
                col(words_col)[i].bitwiseAND(mask) != 0
                for i, mask in enumerate(_key_bit_masks(key_col))
            ],
        )
        return joined_df.where(is_match.eqNullSafe(True) == keep_matches).drop(
            block_col, words_col
        )


def _block(key_col: str, num_blocks: int) -> Column:
    return pmod(F.hash(key_col), lit(num_blocks))


def _key_bit_masks(key_col: str) -> list[Column]:
    """Return a single-bit mask for each word of the key's block, each derived from six bits of the same hash."""
    bit_positions = [
        shiftright(xxhash64(key_col), 6 * i).bitwiseAND(63)
        for i in range(_WORDS_PER_BLOCK)
    ]
    return [
        call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))
        for position in bit_positions
    ]
