"""Bloom filter for pre-filtering rows by join key without shuffling them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

# Each key sets one bit per word of its block. One byte per key gives about 3% false positives.
_WORDS_PER_BLOCK = 6
_KEYS_PER_BLOCK = 8 * _WORDS_PER_BLOCK
# Caps the broadcast size. Extra keys add false positives, which cost time but never lose a match.
MOST_BLOCKS = 2**20


class KeyBloomFilter:
    """A blocked Bloom filter over ``keys``, sized for about ``expected_count`` distinct keys."""

    def __init__(self, keys: DataFrame, expected_count: int):
        key_sql = ", ".join(f"CAST(`{name}` AS {dtype})" for name, dtype in keys.dtypes)
        num_blocks = min(expected_count // _KEYS_PER_BLOCK + 1, MOST_BLOCKS)
        block_index = f"(xxhash64({key_sql}) >>> {6 * _WORDS_PER_BLOCK}) % {num_blocks}"
        masks = {
            f"_word{i}": f"(1L << int((xxhash64({key_sql}) >>> {6 * i}) & 63))"
            for i in range(_WORDS_PER_BLOCK)
        }
        words = [F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items()]
        self._blocks = materialize(
            keys.groupBy(F.expr(block_index).alias("_screen")).agg(*words)
        )
        bit_checks = [f"({word} & {mask}) <> 0" for word, mask in masks.items()]
        self._passes = F.expr(" AND ".join([f"_screen = {block_index}", *bit_checks]))

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return df.join(F.broadcast(self._blocks), self._passes, "semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which are guaranteed not to match any key."""
        return df.join(F.broadcast(self._blocks), self._passes, "anti")
