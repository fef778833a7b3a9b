"""Bloom filter pre-filtering to avoid shuffling rows that cannot match in a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SCREEN_WORDS = 2**21


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Add ``maybe_wanted``: true if ``join_key`` is in ``keys_df``, with a few false positives.

    The Bloom filter has a bounded size and is broadcast as a table of its non-zero words. With
    hundreds of millions of keys most rows pass, which is slower but never causes false negatives.
    """
    hash_expr = f"xxhash64(CAST(`{join_key}` AS bigint))"
    word_index = F.expr(f"({hash_expr} >>> 12) % {SCREEN_WORDS}")
    mask = F.expr(
        f"(1L << int({hash_expr} & 63)) | (1L << int(({hash_expr} >>> 6) & 63))"
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return (
        df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .withColumn("maybe_wanted", F.col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_word", "_bits")
    )
