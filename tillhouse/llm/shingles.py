"""Word n-gram (shingle) sets, sorted in a corpus-wide order that puts rare shingles first.

Each shingle is a 64-bit key: a 6-bit frequency level followed by a 58-bit hash of its words, so
sorting by key sorts by frequency. Any ordering yields the same similar pairs, but a good one avoids
comparing unrelated documents. The ordering comes from two fixed-size counter tables built over all
documents. Shingles with counts above the hash collision noise come last, ordered by count. The
rest are ranked by the frequency of their words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from tillhouse.llm.batches import iter_text_slices
from tillhouse.llm.words import NOT_SPACE, TokenizedTexts, window_hashes
from tillhouse.session import ship_library

HASH_BITS = 58
_WORD_COUNTERS = 2**20
_SHINGLE_COUNTERS = 2**22
# Levels up to 31 reflect word frequency. From 32 up, each level doubles the shingle's own count.
_HOT_KEY_THRESHOLD = 32
# Keys at or above this value may occur in too many documents to be sent to a single task.
FIRST_HOT_KEY = (_HOT_KEY_THRESHOLD + 4) << HASH_BITS

# Counters are aggregated in two stages: the number of partitions, and the tasks per partial sum.
_COUNTER_PARTITIONS = 64
_TASKS_PER_SUM = 512
_COUNTERS_SCHEMA = "part int, counts binary"


@dataclass(frozen=True)
class ShingleFrequencies:
    """Frequency levels of words and shingles, indexed by hash."""

    shingle_words: int
    word_levels: np.ndarray
    shingle_levels: np.ndarray

    @classmethod
    def count(cls, documents: DataFrame, shingle_words: int) -> ShingleFrequencies:
        """Compute the global frequency ordering from the ``text`` column of all documents."""
        ship_library(documents.sparkSession)
        task_counts = documents.select("text").mapInArrow(
            partial(_count_partition, shingle_words=shingle_words), _COUNTERS_SCHEMA
        )
        total_counts = (
            task_counts.withColumn(
                "tasks", F.floor(F.spark_partition_id() / _TASKS_PER_SUM)
            )
            .groupBy("part", "tasks")
            .applyInArrow(_sum_counts, _COUNTERS_SCHEMA)
            .groupBy("part")
            .applyInArrow(_sum_counts, _COUNTERS_SCHEMA)
        )
        counters = np.zeros(_WORD_COUNTERS + _SHINGLE_COUNTERS, np.int64)
        for row in total_counts.toArrow().to_pylist():
            counters.reshape(_COUNTER_PARTITIONS, -1)[row["part"]] = _unpack_counts(
                row["counts"]
            )
        word_counts, shingle_counts = np.split(counters, [_WORD_COUNTERS])

        word_levels = (
            np.log1p(word_counts)
            * (_HOT_KEY_THRESHOLD - 1)
            / np.log1p(max(word_counts.max(), 1))
        )
        noise_floor = 2 * np.median(shingle_counts) + 2
        log_ratios = np.log2(np.maximum(shingle_counts / noise_floor, 1))
        shingle_levels = np.where(
            shingle_counts >= noise_floor,
            np.minimum(_HOT_KEY_THRESHOLD + log_ratios, 63),
            0,
        )
        return cls(
            shingle_words, word_levels.astype(np.uint8), shingle_levels.astype(np.uint8)
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle keys as a flat array with offsets."""
        word_hashes, starts, counts = _locate_shingles(texts, self.shingle_words)
        hashes = _shingle_hashes(word_hashes, starts, self.shingle_words)
        prefix_sums = lengths_to_offsets(
            self.word_levels[_counter_indices(word_hashes, _WORD_COUNTERS)]
        )
        mean_word_levels = (
            prefix_sums[starts + self.shingle_words] - prefix_sums[starts]
        ) // self.shingle_words
        levels = np.maximum(
            mean_word_levels,
            self.shingle_levels[_counter_indices(hashes, _SHINGLE_COUNTERS)],
        )
        keys = (levels.view(np.uint64) << HASH_BITS) | hashes

        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            keys[start:end].sort()
        is_first_occurrence = np.ones(len(keys), np.bool_)
        is_first_occurrence[1:] = keys[1:] != keys[:-1]
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return (
            keys[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )


def _locate_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all word hashes, each shingle's start index, and the shingle count per text.

    A text with at least one word but fewer than ``shingle_words`` is padded to form one shingle.
    """
    words = TokenizedTexts.split(texts, NOT_SPACE)
    padded_lengths = np.where(
        words.counts > 0, np.maximum(words.counts, shingle_words), 0
    )
    hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], padded_lengths - words.counts), 0
    )
    counts = np.maximum(padded_lengths - shingle_words + 1, 0)
    return (
        hashes,
        concat_ranges(lengths_to_offsets(padded_lengths)[:-1], counts),
        counts,
    )


def _shingle_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, shingle_words: int
) -> np.ndarray:
    return mix64(window_hashes(word_hashes, shingle_words)[starts]) >> (64 - HASH_BITS)


def _counter_indices(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return (hashes & (num_counters - 1)).view(np.int64)


def _count_partition(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    counters = np.zeros(_WORD_COUNTERS + _SHINGLE_COUNTERS, np.int64)
    for texts in iter_text_slices(batches):
        word_hashes, starts, _ = _locate_shingles(texts, shingle_words)
        shingle_hashes = _shingle_hashes(word_hashes, starts, shingle_words)
        np.add.at(counters, _counter_indices(word_hashes, _WORD_COUNTERS), 1)
        np.add.at(
            counters,
            _WORD_COUNTERS + _counter_indices(shingle_hashes, _SHINGLE_COUNTERS),
            1,
        )
    if counters.any():
        packed = [
            _pack_counts(part) for part in counters.reshape(_COUNTER_PARTITIONS, -1)
        ]
        yield pa.record_batch(
            {"part": np.arange(_COUNTER_PARTITIONS, dtype=np.int32), "counts": packed}
        )


def _sum_counts(rows: pa.Table) -> pa.Table:
    total = sum(_unpack_counts(counts.as_py()) for counts in rows["counts"])
    return pa.table({"part": rows["part"][:1], "counts": [_pack_counts(total)]})


def _pack_counts(counts: np.ndarray) -> bytes:
    """Compress counts using the narrowest dtype that fits, prefixed with its width in bytes."""
    width = np.min_scalar_type(counts.max()).itemsize
    return bytes([width]) + zlib.compress(counts.astype(f"<u{width}").tobytes(), 1)


def _unpack_counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed[1:]), f"<u{packed[0]}").astype(np.int64)
