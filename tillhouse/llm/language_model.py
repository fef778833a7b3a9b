"""Document scoring with an n-gram model whose counts are stored in a Bloom filter (`count_filter`).

Text is split on ASCII whitespace, with A-Z lowercased, and an end token is appended to each text.
The end token also serves as the context for the first word. Each order is smoothed towards the
next lower order, as with a Dirichlet prior::

    P(word | history) = (c(history, word) + prior * P(word | shorter history)) / (c(history) + prior)

All training n-grams are counted, without pruning. Tasks pre-aggregate their counts and shuffle
packed arrays, so a frequent n-gram takes one entry per task.

A filter of up to ``broadcast_bytes`` is broadcast in shards, and scoring needs no shuffle. For a
larger filter, the n-grams to score are shuffled to its segments and the lookup results are
shuffled back. Both strategies produce the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    concat_bytes,
    find_sorted,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    struct_array,
)
from tillhouse.llm.batches import (
    sliced_udf,
    iter_text_slices,
    count_text_bytes,
    get_column_array,
)
from tillhouse.llm.count_filter import (
    LEVEL_COUNTS,
    CountFilter,
    Segment,
    quantize_counts,
    assign_segments,
)
from tillhouse.llm.shared_array import BroadcastArray
from tillhouse.llm.words import NOT_SPACE, TokenizedTexts, window_hashes
from tillhouse.session import ship_library, shuffle_partitions
from tillhouse.sources.scratch import materialize

ORDER = 2
PRIOR = 1000.0
BROADCAST_BYTES = 256 * 2**20
# Approximate bytes of input text per filter segment, and per bucket when scoring.
SEGMENT_TEXT_BYTES = 8 * 2**20
# Approximate shard size: the bytes of the filter that the driver holds at a time.
PIECE_BYTES = 12 * 2**20

_END_TOKEN = 0
_MAX_BUFFERED_KEYS = 2**21
_SEGMENTS_SCHEMA = (
    "segment bigint, bits binary, word_keys binary, word_counts binary,"
    " tokens bigint, quantised_tokens bigint"
)
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
_LOOKUP_RESULT_DTYPE = np.dtype([("key", "<u8"), ("level", "u1"), ("count", "<i8")])

# Maps sorted keys to their quantization levels in the filter and, for unigrams, their exact counts.
LookupFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Scorer:
    """Converts n-gram counts to probabilities. N is ``tokens`` and V is ``vocabulary``."""

    order: int
    prior: float
    tokens: int
    quantised_tokens: int
    vocabulary: int

    def score(self, texts: pa.Array, lookup_fn: LookupFn) -> pa.StructArray:
        ngrams = _NGrams.of(texts, self.order)
        levels, exact_counts = zip(
            *[_lookup_deduplicated(keys, lookup_fn) for keys in ngrams.keys]
        )
        counts = [LEVEL_COUNTS[order_levels] for order_levels in levels]

        smoothing_mass = 0.5 * (self.vocabulary + 1)
        base_probs = (exact_counts[0] + 0.5) / (self.tokens + smoothing_mass)
        probs = (counts[0] + 0.5) / (self.quantised_tokens + smoothing_mass)
        for history_len in range(1, self.order):
            idx = np.flatnonzero(ngrams.place >= history_len)
            lower_order = counts[history_len - 1]
            # An n-gram's count cannot exceed its prefix's or suffix's; clipping removes most false positives.
            clipped = np.minimum(
                counts[history_len][idx],
                np.minimum(lower_order[idx], lower_order[idx - 1]),
            )
            counts[history_len][idx] = clipped
            probs[idx] = (clipped + self.prior * probs[idx]) / (
                lower_order[idx - 1] + self.prior
            )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                lengths_to_parent_indices(ngrams.tokens),
                values[ngrams.place > 0],
                len(texts),
            )

        return struct_array(
            n_tokens=ngrams.tokens,
            n_known=sum_per_text(exact_counts[0] > 0).astype(np.int64),
            base_score=sum_per_text(np.log10(base_probs)),
            score=sum_per_text(np.log10(probs)),
        )


@dataclass(frozen=True)
class BloomLanguageModel:
    """A trained model. ``stored`` holds its non-empty ``segments``, totalling ``size`` bytes."""

    scorer: Scorer
    segments: int
    stored: DataFrame
    size: int


def train_language_model(
    documents: DataFrame,
    order: int = ORDER,
    prior: float = PRIOR,
    segment_text_bytes: int = SEGMENT_TEXT_BYTES,
) -> BloomLanguageModel:
    """Count the n-grams of up to ``order`` tokens in every ``text``, and store them in a filter.

    Null texts are treated as empty, and rows are not deduplicated. Words are identified by 63-bit
    hashes. A model trained on no rows assigns probability 1 to every text.
    """
    spark = documents.sparkSession
    ship_library(spark)
    texts = documents.select("text")
    segments = max(math.ceil(count_text_bytes(texts) / segment_text_bytes), 1)
    counts = texts.mapInArrow(
        partial(_count_partition_ngrams, order=order, segments=segments),
        "segment bigint, keys binary, counts binary",
    )
    by_segment = counts.repartitionById(
        shuffle_partitions(spark), F.col("segment").cast("int")
    )
    stored = materialize(
        by_segment.sortWithinPartitions("segment").mapInArrow(
            _build_segments, _SEGMENTS_SCHEMA
        )
    )
    totals = stored.selectExpr(
        "sum(tokens)",
        "sum(quantised_tokens)",
        "sum(length(word_keys)) DIV 8",
        "sum(length(bits) + length(word_keys) + length(word_counts))",
    ).first()
    *statistics, size = [total or 0 for total in totals]
    return BloomLanguageModel(Scorer(order, prior, *statistics), segments, stored, size)


def score_documents(
    documents: DataFrame,
    model: BloomLanguageModel,
    broadcast_bytes: int = BROADCAST_BYTES,
    segment_text_bytes: int = SEGMENT_TEXT_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the text. ``base_score`` is its unigram log10
    probability, using (c + 0.5) / (N + 0.5 (V + 1)) per token with exact counts. ``n_known`` is the
    number of tokens seen in training. A null text is treated as empty, so it has only the end
    token. Ids do not affect the scores.
    """
    texts = documents.select("doc_id", "text")
    if model.size > broadcast_bytes:
        return _score_by_shuffle(texts, model, segment_text_bytes)

    scorer = model.scorer
    lookup_fn = _broadcast_filter(model)

    def score_texts(batch: pa.Array) -> pa.Array:
        return scorer.score(batch, lookup_fn)

    scores = sliced_udf(documents.sparkSession, score_texts, _SCORES_SCHEMA)("text")
    return texts.select("doc_id", scores.alias("scores")).select("doc_id", "scores.*")


@dataclass(frozen=True)
class _NGrams:
    """The n-gram keys of a batch of texts, each padded with an end token on both sides.

    ``keys[h]`` hashes each token together with the ``h`` tokens before it. ``place`` is each
    token's position in its text; a key is invalid where ``h`` exceeds that position.
    """

    tokens: np.ndarray
    place: np.ndarray
    keys: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> _NGrams:
        words = TokenizedTexts.split(texts, NOT_SPACE)
        hashes = np.insert(
            words.hashes(), np.repeat(words.offsets, 2)[1:-1], _END_TOKEN
        )
        keys = [hashes | 1]
        for history_len in range(1, order):
            windows = window_hashes(np.pad(hashes, (history_len, 0)), history_len + 1)
            keys.append(mix64(windows + history_len) >> 1 << 1)
        return cls(words.counts + 1, concat_ranges(0, words.counts + 2), keys)

    def occurrences(self) -> np.ndarray:
        """Return the key of every n-gram that ends with a predicted token."""
        return np.concatenate(
            [
                keys[self.place >= max(history_len, 1)]
                for history_len, keys in enumerate(self.keys)
            ]
        )


def _broadcast_filter(model: BloomLanguageModel) -> LookupFn:
    """Stream the segments to the driver once, broadcast them in shards and return a lookup function."""
    spark = model.stored.sparkSession
    segments = model.segments
    segments_per_shard = max(PIECE_BYTES * segments // max(model.size, 1), 1)
    segment_iter = map(
        Segment._make, model.stored.select(*Segment._fields).toLocalIterator()
    )
    shard_lookups = []
    segment_to_shard = np.full(segments, -1, np.int32)
    while batch := sorted(islice(segment_iter, segments_per_shard)):
        segment_to_shard[[row.segment for row in batch]] = len(shard_lookups)
        shard_lookups.append(
            _broadcast_shard(spark, CountFilter.assemble(segments, batch))
        )

    def lookup_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        levels = np.zeros(len(keys), np.uint8)
        exact_counts = np.zeros(len(keys), np.int64)
        shard_ids = segment_to_shard[assign_segments(keys, segments)]
        for shard_id, lookup_fn in enumerate(shard_lookups):
            idx = np.flatnonzero(shard_ids == shard_id)
            levels[idx], exact_counts[idx] = lookup_fn(keys[idx])
        return levels, exact_counts

    return lookup_keys


def _broadcast_shard(spark: SparkSession, shard: CountFilter) -> LookupFn:
    layout = shard.segments, shard.present, shard.starts
    broadcasts = [
        BroadcastArray(spark, array)
        for array in (shard.bits, shard.word_keys, shard.word_counts)
    ]
    return lambda keys: _probe(
        CountFilter(*layout, *[bc.value for bc in broadcasts]), keys
    )


def _probe(
    count_filter: CountFilter, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return count_filter.levels(keys), count_filter.exact_counts(keys)


def _lookup_deduplicated(
    keys: np.ndarray, lookup_fn: LookupFn
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    levels, exact_counts = lookup_fn(unique_keys)
    return levels[inverse], exact_counts[inverse]


def _merge_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted (keys, counts) runs, summing the counts for each key."""
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _split_by_segment(
    keys: np.ndarray, segments: int
) -> tuple[np.ndarray, list[slice]]:
    """Return the segment ids of the sorted keys and the slice of keys in each segment."""
    segment_ids, starts = np.unique(assign_segments(keys, segments), return_index=True)
    return segment_ids, [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, segments: int
) -> Iterator[pa.RecordBatch]:
    def flush() -> pa.RecordBatch:
        keys, counts = _merge_counts(buffer)
        counts = counts.astype(np.min_scalar_type(counts.max()))
        segment_ids, runs = _split_by_segment(keys, segments)
        buffer.clear()
        return pa.record_batch(
            {
                "segment": segment_ids,
                "keys": [keys[run].tobytes() for run in runs],
                "counts": [counts[run].tobytes() for run in runs],
            }
        )

    buffer: list[tuple[np.ndarray, np.ndarray]] = []
    for texts in iter_text_slices(batches):
        buffer.append(
            np.unique(_NGrams.of(texts, order).occurrences(), return_counts=True)
        )
        if sum(len(keys) for keys, _ in buffer) >= _MAX_BUFFERED_KEYS:
            yield flush()
    if buffer:
        yield flush()


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for segment_id, parts in groupby(rows, itemgetter("segment")):
        keys, counts = _merge_counts(
            [_unpack_counts(part["keys"], part["counts"]) for part in parts]
        )
        unigram_counts = counts[keys % 2 == 1]
        totals = {
            "tokens": int(unigram_counts.sum()),
            "quantised_tokens": round(
                LEVEL_COUNTS[quantize_counts(unigram_counts)].sum()
            ),
        }
        yield pa.RecordBatch.from_pylist(
            [Segment.build(segment_id, keys, counts)._asdict() | totals]
        )


def _unpack_counts(keys: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(keys, np.uint64), np.frombuffer(
        counts, f"u{8 * len(counts) // len(keys)}"
    )


def _score_by_shuffle(
    texts: DataFrame, model: BloomLanguageModel, bucket_bytes: int
) -> DataFrame:
    """Score texts in hash buckets (``lot``), each querying a segment once for its distinct keys."""
    scorer, segments = model.scorer, model.segments
    num_buckets = max(math.ceil(count_text_bytes(texts) / bucket_bytes), 1)
    # Replicate the segments to spread the lookups when scoring more text than was used in training.
    num_replicas = math.ceil(num_buckets / segments)

    def build_requests(rows: pa.Table) -> pa.Table:
        ngram_batches = (
            _NGrams.of(batch, scorer.order)
            for batch in iter_text_slices(rows.to_batches())
        )
        keys, _ = _merge_counts(
            [
                np.unique(ngrams.occurrences(), return_counts=True)
                for ngrams in ngram_batches
            ]
        )
        segment_ids, runs = _split_by_segment(keys, segments)
        bucket = pa.repeat(rows["lot"][0], len(runs))
        return pa.table(
            {
                "lot": bucket,
                "segment": segment_ids,
                "keys": [keys[r].tobytes() for r in runs],
            }
        )

    def probe_segment(requests: pa.Table, stored: pa.Table) -> pa.Table:
        rows = stored.select(Segment._fields).to_pylist()
        count_filter = CountFilter.assemble(segments, [Segment(**row) for row in rows])
        responses = []
        for packed_keys in requests["keys"].to_pylist():
            keys = np.frombuffer(packed_keys, np.uint64)
            results = np.rec.fromarrays(
                [keys, *_probe(count_filter, keys)], _LOOKUP_RESULT_DTYPE
            )
            responses.append(results[results["level"] > 0].tobytes())
        return pa.table(
            {"lot": requests["lot"], "answers": pa.array(responses, pa.binary())}
        )

    def score_bucket(rows: pa.Table, responses: pa.Table) -> pa.Table:
        hits = np.frombuffer(
            concat_bytes(get_column_array(responses, "answers")), _LOOKUP_RESULT_DTYPE
        )
        lookup_fn = partial(_lookup_counts, hits[np.argsort(hits["key"])])
        scores = [
            scorer.score(batch, lookup_fn)
            for batch in iter_text_slices(rows.to_batches())
        ]
        return pa.Table.from_struct_array(pa.chunked_array(scores)).add_column(
            0, "doc_id", rows["doc_id"]
        )

    by_bucket = texts.withColumn(
        "lot", F.pmod(F.xxhash64("doc_id", "text"), num_buckets)
    ).groupBy("lot")
    requests = by_bucket.applyInArrow(
        build_requests, "lot bigint, segment bigint, keys binary"
    )
    replicas = model.stored.withColumn(
        "copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1)))
    )
    responses = (
        requests.withColumn("copy", F.col("lot") % num_replicas)
        .groupBy("segment", "copy")
        .cogroup(replicas.groupBy("segment", "copy"))
        .applyInArrow(probe_segment, "lot bigint, answers binary")
    )
    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_SCORES_SCHEMA}"
    )
    return by_bucket.cogroup(responses.groupBy("lot")).applyInArrow(
        score_bucket, schema
    )


def _lookup_counts(
    sorted_hits: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    results = np.zeros(len(keys), _LOOKUP_RESULT_DTYPE)
    found, idx = find_sorted(sorted_hits["key"], keys)
    results[found] = sorted_hits[idx]
    return results["level"], results["count"]
