"""Detect and remove benchmark contamination in training documents.

Texts are compared by word: a run of digits, letters and non-ASCII characters, with A-Z lowercased.
A *window* is an n-gram of ``window_words`` words from a benchmark item, or the whole item if it is
shorter. Window hashes are broadcast, documents are scanned within their partitions, and each hash
match is verified against the actual words. The documents are never shuffled.

Each broadcast holds at most roughly ``broadcast_bytes`` of benchmark text. Larger benchmarks are
split into shards of that size, and the documents are scanned once per shard.

Each row is checked independently on its text, regardless of its id or any duplicates. Null and
empty texts have no words, in both documents and benchmarks. Items with a null id still produce
hits but are omitted from ``item_ids``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    list_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    struct_array,
)
from tillhouse.llm.batches import sliced_udf, count_text_bytes, get_column_array
from tillhouse.llm.words import LETTERS_AND_DIGITS, TokenizedTexts, window_hashes
from tillhouse.sources.scratch import materialize

WINDOW_WORDS = 10
BROADCAST_BYTES = 8 * 2**20

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_HITS_TYPE = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: {_SPANS_TYPE}>"
# Number of leading hash bits checked in a lookup table before binary searching the sorted hashes.
_PREFILTER_BITS = 23


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and overlap with the benchmark.

    ``n_hit`` counts the words covered by any matching window, ``spans`` gives the runs of those
    words as UTF-8 byte ranges, and ``item_ids`` lists the matched items as sorted strings.
    """
    scanned_df = _scan(
        documents.select("doc_id", "text"), benchmark, window_words, broadcast_bytes
    )
    return scanned_df.select("row.doc_id", "hits.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the documents that contain no benchmark window, preserving all columns."""
    scanned_df = _scan(documents, benchmark, window_words, broadcast_bytes)
    return scanned_df.filter("hits.n_hit = 0").select("row.*")


def cut_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove contaminated spans from ``text``, preserving all rows and other columns."""
    scanned_df = _scan(documents, benchmark, window_words, broadcast_bytes)
    text_bytes = F.col("row.text").cast("binary")
    clean_fragments = F.zip_with(
        F.array_prepend("hits.spans.end", 0),
        F.array_append("hits.spans.start", F.length(text_bytes)),
        lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
            "string"
        ),
    )
    cleaned = F.when(
        F.col("hits.n_hit") > 0, F.array_join(clean_fragments, "")
    ).otherwise(F.col("row.text"))
    return scanned_df.select(
        F.col("row").withField("text", cleaned).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class WindowSet:
    """An index of the distinct windows in a set of benchmark items, sorted by hash.

    Window ``w`` covers ``lengths[w]`` entries of ``words``, starting at ``first_words[w]``. It
    occurs in ``items[item_offsets[w]:item_offsets[w + 1]]``, which are indices into ``item_ids``.
    """

    words: TokenizedTexts
    hashes: np.ndarray
    first_words: np.ndarray
    lengths: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array
    screen: np.ndarray

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, window_words: int) -> WindowSet:
        words = TokenizedTexts.split(texts, LETTERS_AND_DIGITS)
        item_window_lengths = np.minimum(words.counts, window_words)
        window_counts = np.where(
            words.counts > 0, words.counts - item_window_lengths + 1, 0
        )
        first_words = concat_ranges(words.offsets[:-1], window_counts)
        items = lengths_to_parent_indices(window_counts)
        lengths = item_window_lengths[items]

        word_hashes = words.hashes()
        hashes = np.zeros(len(items), np.uint64)
        for length in np.unique(lengths):
            length_mask = lengths == length
            hashes[length_mask] = window_hashes(word_hashes, length)[
                first_words[length_mask]
            ]

        order = np.argsort(hashes)
        hashes = hashes[order]
        first_words = first_words[order]
        lengths = lengths[order]
        same_hash_idx = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        is_duplicate = _phrases_equal(
            words.phrases(first_words[same_hash_idx], lengths[same_hash_idx]),
            words.phrases(first_words[same_hash_idx - 1], lengths[same_hash_idx - 1]),
        )
        distinct_idx = np.delete(np.arange(len(hashes)), same_hash_idx[is_duplicate])
        prefilter = np.zeros(2**_PREFILTER_BITS, np.bool_)
        prefilter[hashes >> (64 - _PREFILTER_BITS)] = True
        return cls(
            words,
            hashes[distinct_idx],
            first_words[distinct_idx],
            lengths[distinct_idx],
            np.append(distinct_idx, len(hashes)),
            items[order],
            item_ids,
            prefilter,
        )

    def occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and window index of every match within a text."""
        word_hashes = words.hashes()
        match_starts = [np.zeros(0, np.int64)]
        windows = [np.zeros(0, np.int64)]
        for length in np.flatnonzero(np.bincount(self.lengths)):
            hashes = window_hashes(word_hashes, length)
            starts = np.flatnonzero(
                self.screen[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
            )
            starts = starts[starts + length <= words.offsets[words.text_of(starts) + 1]]
            low = np.searchsorted(self.hashes, hashes[starts], side="left")
            match_counts = (
                np.searchsorted(self.hashes, hashes[starts], side="right") - low
            )
            starts = np.repeat(starts, match_counts)
            window_idx = concat_ranges(low, match_counts)
            verified = _phrases_equal(
                words.phrases(starts, np.full(len(starts), length)),
                self.words.phrases(
                    self.first_words[window_idx], self.lengths[window_idx]
                ),
            )
            match_starts.append(starts[verified])
            windows.append(window_idx[verified])
        return np.concatenate(match_starts), np.concatenate(windows)

    def hits(
        self, texts: pa.Array, earlier_ids: pa.Array, earlier_spans: pa.Array
    ) -> pa.Array:
        """Find each text's overlap with these items and merge it with results of earlier scans."""
        words = TokenizedTexts.split(texts, LETTERS_AND_DIGITS)
        match_starts, windows = self.occurrences(words)
        earlier_first, earlier_end = _as_word_ranges(words, earlier_spans)
        first, end = _merge_ranges(
            words,
            np.concatenate([match_starts, earlier_first]),
            np.concatenate([match_starts + self.lengths[windows], earlier_end]),
        )
        text_idx = words.text_of(first)
        text_starts = words.text_starts[text_idx]
        spans = struct_array(
            start=words.starts[first] - text_starts,
            end=words.ends[end - 1] - text_starts,
        )
        return struct_array(
            n_words=words.counts,
            n_hit=np.bincount(text_idx, end - first, len(texts)).astype(np.int64),
            item_ids=self._item_ids(words.text_of(match_starts), windows, earlier_ids),
            spans=list_array(
                lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))), spans
            ),
        )

    def _item_ids(
        self, text_indices: np.ndarray, windows: np.ndarray, earlier: pa.Array
    ) -> pa.Array:
        ids_per_text = [ids or [] for ids in earlier.to_pylist()]
        order = np.argsort(text_indices)
        hit_texts, starts = np.unique(text_indices[order], return_index=True)
        for text_idx, hit_windows in zip(
            hit_texts, np.split(windows[order], starts[1:])
        ):
            hit_windows = np.unique(hit_windows)
            low = self.item_offsets[hit_windows]
            high = self.item_offsets[hit_windows + 1]
            ids = self.item_ids.take(
                np.unique(self.items[concat_ranges(low, high - low)])
            )
            ids_per_text[text_idx] = sorted(
                {*ids_per_text[text_idx], *ids.drop_null().to_pylist()}
            )
        return pa.array(ids_per_text, pa.list_(pa.string()))


def _scan(
    documents: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """Compute ``hits`` for each document, nesting its columns in ``row`` to avoid name collisions."""
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    num_shards = max(math.ceil(count_text_bytes(items_df) / broadcast_bytes), 1)
    df = documents.select(
        F.struct("*").alias("row"), F.lit(None).cast(_HITS_TYPE).alias("hits")
    )
    for shard in range(num_shards):
        # Materialize between scans so that executors hold only one shard in memory at a time.
        df = materialize(df) if shard else df
        shard_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
        )
        scan_udf = _make_scan_udf(shard_df, window_words)
        df = df.withColumn("hits", scan_udf("row.text", "hits.item_ids", "hits.spans"))
    return df


def _make_scan_udf(items_df: DataFrame, window_words: int) -> Callable[..., Column]:
    spark = items_df.sparkSession
    table = items_df.toArrow()
    broadcast_windows = spark.sparkContext.broadcast(
        WindowSet.of(
            get_column_array(table, "item_id"),
            get_column_array(table, "text"),
            window_words,
        )
    )

    def benchmark_hits(
        texts: pa.Array, item_ids: pa.Array, spans: pa.Array
    ) -> pa.Array:
        return broadcast_windows.value.hits(texts, item_ids, spans)

    return sliced_udf(spark, benchmark_hits, _HITS_TYPE)


def _phrases_equal(left: pa.Array, right: pa.Array) -> np.ndarray:
    return pc.equal(left, right).to_numpy(zero_copy_only=False)


def _as_word_ranges(
    words: TokenizedTexts, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    text_starts = np.repeat(words.text_starts[:-1], list_lengths(spans))
    start, end = (
        text_starts + spans.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    return np.searchsorted(words.starts, start), np.searchsorted(words.starts, end)


def _merge_ranges(
    words: TokenizedTexts, first: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word ranges within each text."""
    order = np.argsort(first)
    first = first[order]
    max_end = np.maximum.accumulate(end[order])
    is_range_start = np.diff(words.text_of(first), prepend=-1) > 0
    is_range_start[1:] |= first[1:] > max_end[:-1]
    return first[is_range_start], max_end[np.roll(is_range_start, -1)]
