"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed using only DataFrame functions.

Each key hashes to one block of eight 64-bit words and to one bit in each word, so a probe is a single lookup. The
blocks are the rows of a size-capped DataFrame, which makes it safe to broadcast. Exceeding the filter's capacity
only passes more false positives to the exact check downstream.
"""

import functools
import math
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetape.llm.rows import unique_column_name

WORDS_PER_BLOCK = 8
# 64 MB: holds 33 million keys at 16 bits each, and still rejects 90% of non-members at 100 million keys.
MAX_BLOCKS = 2**20


class BloomFilter:
    """A Bloom filter over a single-column DataFrame of keys, which is read twice and so should be materialized."""

    def __init__(
        self, keys: DataFrame, bits_per_key: float = 16, max_blocks: int = MAX_BLOCKS
    ):
        self.size = min(
            max(1, math.ceil(keys.count() * bits_per_key / (64 * WORDS_PER_BLOCK))),
            max_blocks,
        )
        key = F.col("key")
        words = [
            F.bit_or(mask).alias(f"word{i}") for i, mask in enumerate(self._bits(key))
        ]
        self._blocks = keys.toDF("key").groupBy(self._block(key)).agg(F.struct(*words))

    def _block(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.size))

    @staticmethod
    def _bits(key: Column) -> list[Column]:
        key_hash = F.xxhash64(F.xxhash64(key))
        bit_positions = [
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(WORDS_PER_BLOCK)
        ]
        return [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        ]

    def mark(self, df: DataFrame, key: Column, flag_col: str) -> DataFrame:
        """Add ``flag_col``, which is false only if ``key`` is definitely not in the filter. Does not shuffle ``df``."""
        block_col = unique_column_name(df, f"{flag_col}_block")
        words_col = unique_column_name(df, f"{flag_col}_words")
        probed = df.join(
            F.broadcast(self._blocks.toDF(block_col, words_col)),
            self._block(key) == F.col(block_col),
            "left",
        )
        hits = [
            F.col(words_col)[f"word{i}"].bitwiseAND(mask) != 0
            for i, mask in enumerate(self._bits(key))
        ]
        return probed.withColumn(
            flag_col, functools.reduce(operator.and_, hits).eqNullSafe(True)
        ).drop(block_col, words_col)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose ``key`` may be in the filter and rows whose ``key`` is definitely not."""
        flag_col = unique_column_name(df, "is_possible")
        flagged = self.mark(df, key, flag_col)
        return flagged.filter(F.col(flag_col)).drop(flag_col), flagged.filter(
            ~F.col(flag_col)
        ).drop(flag_col)

    def possible(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter."""
        return self.split(df, key)[0]
