"""Distributed byte-pair encoding (BPE) of documents using a tree merge, plus decoding.

Long texts are recursively split in half, ignoring word boundaries, into short leaves. The leaves
are encoded in separate tasks, so even a single large document is parallelized across the cluster.
They are then merged pairwise up the same tree. A window around each boundary is re-encoded and
doubled until its ids match those on both sides, so the result equals encoding the unsplit text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import as_uint32_bytes, common_prefix_length, struct_array
from tillhouse.llm.batches import sliced_udf, sanitize_utf8
from tillhouse.llm.tokenizer import ColumnTokenizer
from tillhouse.session import shuffle_partitions

LEAF_CHARS = 16_384
# Initial window size, in characters on each side of a boundary.
INITIAL_WINDOW_RADIUS = 128
# Consecutive ids that must match on each side; more than a split can affect at a window's edge.
MIN_MATCHING_IDS = 16

_IDS_TYPE = "array<int>"

EncodeFn = Callable[[list[str]], list[np.ndarray]]


class TreeEncoder:
    """Encodes and decodes columns with a tokenizer loaded from a `tokenizers` library file."""

    def __init__(
        self, spark: SparkSession, tokenizer_file: str, leaf_chars: int = LEAF_CHARS
    ):
        self._spark = spark
        self._leaf_chars = leaf_chars
        self._tokenizer = spark.sparkContext.broadcast(
            ColumnTokenizer.from_file(tokenizer_file)
        )

    def encode(
        self, documents: DataFrame, round_trip: bool = False, as_bytes: bool = False
    ) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for every row, including duplicates and null doc ids.

        Null and empty texts produce no tokens. Texts that fit in one leaf are not shuffled.
        ``round_trip`` adds a ``decoded`` column, avoiding the second Python worker `decode` needs.
        With ``as_bytes``, ``ids`` is a binary column of little-endian uint32s instead of an array.
        """
        tokenizer = self._tokenizer
        builder = _OutputBuilder(self._tokenizer, round_trip, as_bytes)

        def encode_whole(texts: pa.Array) -> pa.Array:
            return builder.of(tokenizer.value.encode(texts))

        texts_df = documents.select("doc_id", sanitize_utf8("text").alias("text"))
        is_leaf = F.octet_length("text") <= self._leaf_chars
        encoded = sliced_udf(self._spark, encode_whole, builder.schema)("text")
        short_df = texts_df.filter(is_leaf).select("doc_id", encoded.alias("encoded"))
        long_df = self._encode_in_pieces(texts_df.filter(~is_leaf), builder)
        return short_df.unionByName(long_df).select("doc_id", "encoded.*")

    def decode(self, ids: str | Column) -> Column:
        """Decode a column of ids to text, keeping special tokens. Null decodes to empty text."""
        tokenizer = self._tokenizer

        def decode(id_lists: pa.Array) -> pa.Array:
            return tokenizer.value.decode(id_lists)

        return sliced_udf(self._spark, decode, "string")(ids)

    def _encode_in_pieces(
        self, texts_df: DataFrame, builder: _OutputBuilder
    ) -> DataFrame:
        tokenizer = self._tokenizer
        leaf_chars = self._leaf_chars

        def split_texts(texts: pa.Array) -> pa.Array:
            leaves = [split_into_leaves(text, leaf_chars) for text in texts.to_pylist()]
            return pa.array(leaves, pa.list_(pa.string()))

        def encode_leaves(leaves: pa.Array) -> pa.Array:
            return tokenizer.value.encode(leaves)

        def encode_batch(texts: list[str]) -> list[np.ndarray]:
            return [
                ids.values.to_numpy() for ids in tokenizer.value.encode(pa.array(texts))
            ]

        def merge_leaves(texts: pa.Array, lengths: pa.Array, ids: pa.Array) -> pa.Array:
            trees = [
                _build_encoded_spans(
                    text.as_py(), leaf_lengths.as_py(), leaf_ids.values
                )
                for text, leaf_lengths, leaf_ids in zip(texts, lengths, ids)
            ]
            return builder.of(
                pa.array(merge_trees(trees, encode_batch), pa.list_(pa.int32()))
            )

        # The digest distinguishes texts that share a doc_id. Duplicate rows are encoded once.
        doc_keys = ["doc_id", "digest"]
        leaf_texts = sliced_udf(self._spark, split_texts, "array<string>")("text")
        leaves_df = (
            texts_df.select(
                "doc_id",
                F.sha2("text", 256).alias("digest"),
                leaf_texts.alias("leaves"),
            )
            .select(*doc_keys, F.posexplode_outer("leaves").alias("place", "text"))
            .repartition(shuffle_partitions(self._spark), *doc_keys, "place")
            .groupBy(*doc_keys, "place", "text")
            .agg(F.count("*").alias("copies"))
        )
        grouped_df = (
            leaves_df.withColumn(
                "ids", sliced_udf(self._spark, encode_leaves, _IDS_TYPE)("text")
            )
            .groupBy(*doc_keys, "copies")
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "text", "ids"))).alias(
                    "leaves"
                )
            )
        )
        merged = sliced_udf(self._spark, merge_leaves, builder.schema)(
            F.array_join("leaves.text", ""),
            F.transform("leaves.text", F.length),
            "leaves.ids",
        )
        return (
            grouped_df.select("doc_id", "copies", merged.alias("encoded"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc_id", "encoded")
        )


@dataclass(frozen=True)
class _OutputBuilder:
    """Builds the UDF output struct from the final token ids of a batch of documents."""

    tokenizer: Broadcast[ColumnTokenizer]
    round_trip: bool
    as_bytes: bool

    @property
    def schema(self) -> str:
        ids_field = "ids binary" if self.as_bytes else f"ids {_IDS_TYPE}"
        return f"{ids_field}, decoded string" if self.round_trip else ids_field

    def of(self, ids: pa.Array) -> pa.Array:
        decoded = (
            {"decoded": self.tokenizer.value.decode(ids)} if self.round_trip else {}
        )
        return struct_array(
            ids=as_uint32_bytes(ids) if self.as_bytes else ids, **decoded
        )


@dataclass(frozen=True)
class EncodedSpan:
    """The token ids of ``text[start:end]``, encoded without the surrounding context."""

    text: str
    start: int
    end: int
    ids: np.ndarray


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve a text until each leaf fits in ``leaf_chars`` or cannot be split."""
    middle = _find_safe_boundary(text, len(text) // 2, len(text))
    if len(text) <= leaf_chars or middle in (0, len(text)):
        return [text]
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_trees(trees: list[list[EncodedSpan]], encode: EncodeFn) -> list[np.ndarray]:
    """Merge each text's leaves into its token ids, batching each level across all trees."""
    while pairs := [pair for spans in trees for pair in zip(spans[::2], spans[1::2])]:
        merged = iter(_merge_pairs(pairs, encode))
        trees = [
            [next(merged) for _ in spans[1::2]] + spans[len(spans) // 2 * 2 :]
            for spans in trees
        ]
    return [spans[0].ids for spans in trees]


def _build_encoded_spans(
    text: str, lengths: list[int], ids: pa.Array
) -> list[EncodedSpan]:
    ends = np.cumsum(lengths).tolist()
    return [
        EncodedSpan(text, end - length, end, leaf_ids.values.to_numpy())
        for length, end, leaf_ids in zip(lengths, ends, ids)
    ]


def _merge_pairs(
    pairs: list[tuple[EncodedSpan, EncodedSpan]], encode: EncodeFn
) -> list[EncodedSpan]:
    """Merge adjacent spans, retrying with a doubled window wherever the ids do not match."""
    merged: list[EncodedSpan | None] = [None] * len(pairs)
    radius = INITIAL_WINDOW_RADIUS
    while pending := [idx for idx, span in enumerate(merged) if span is None]:
        sides = [_get_window_sides(*pairs[idx], radius) for idx in pending]
        ids = iter(
            encode([text for tail, head in sides for text in (tail, head, tail + head)])
        )
        for idx, (tail, head) in zip(pending, sides):
            left, right = pairs[idx]
            tail_span = EncodedSpan(
                left.text, left.end - len(tail), left.end, next(ids)
            )
            head_span = EncodedSpan(
                left.text, right.start, right.start + len(head), next(ids)
            )
            merged[idx] = _splice(left, tail_span, next(ids), head_span, right)
        radius *= 2
    return merged


def _get_window_sides(
    left: EncodedSpan, right: EncodedSpan, radius: int
) -> tuple[str, str]:
    start = _find_safe_boundary(
        left.text, max(left.end - radius, left.start), left.start
    )
    end = _find_safe_boundary(
        left.text, min(right.start + radius, right.end), right.end
    )
    return left.text[start : left.end], left.text[right.start : end]


def _splice(
    left: EncodedSpan,
    tail: EncodedSpan,
    window: np.ndarray,
    head: EncodedSpan,
    right: EncodedSpan,
) -> EncodedSpan | None:
    """Replace the ids around the boundary with those of the window (``tail`` plus ``head``)."""
    num_left = _count_replaceable_ids(
        left.ids, tail.ids, window, tail.start == left.start
    )
    num_right = _count_replaceable_ids(
        right.ids[::-1], head.ids[::-1], window[::-1], head.end == right.end
    )
    if num_left is None or num_right is None:
        return None
    middle = window[len(tail.ids) - num_left : len(window) - len(head.ids) + num_right]
    ids = np.concatenate(
        [left.ids[: len(left.ids) - num_left], middle, right.ids[num_right:]]
    )
    return EncodedSpan(left.text, left.start, right.end, ids)


def _count_replaceable_ids(
    side: np.ndarray, tail: np.ndarray, window: np.ndarray, covers_side: bool
) -> int | None:
    """Count the trailing ids of ``side`` the window can replace; return None if too few match.

    The tail ends where the side ends and starts where the window starts. Any ids it shares with
    both therefore cover the same characters in all three, so no character offsets are needed.
    """
    suffix_length = common_prefix_length(side[::-1], tail[::-1])
    overlap = suffix_length + common_prefix_length(tail, window) - len(tail)
    return suffix_length if covers_side or overlap >= MIN_MATCHING_IDS else None


def _find_safe_boundary(text: str, position: int, limit: int) -> int:
    """Scan toward ``limit`` for the first split point that preserves Unicode normalization."""
    step = 1 if limit > position else -1
    while position != limit and _is_combining(text[position]):
        position += step
    return position


def _is_combining(character: str) -> bool:
    """Check if a character may combine with the previous one (marks, Hangul vowels and finals)."""
    return unicodedata.category(character) in ("Mn", "Mc", "Me", "Cn") or (
        "\u1160" <= character <= "\u11ff"
    )
