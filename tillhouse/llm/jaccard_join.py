"""Exact Jaccard similarity self-join for clustering near-duplicate documents by word n-grams.

Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set of
``shingle_words``-word shingles; a shorter document becomes a single shingle. Two documents match
if the Jaccard similarity of their sets is at least ``threshold``. Shingles are compared by their
58-bit hashes.

1. Prefix filtering: all sets are sorted in one global order, rarest shingle first (`shingles`).
   Matching sets must share several prefix shingles, so only prefixes are shuffled. Documents with
   too few shared prefix shingles are pruned, as are those whose set duplicates an earlier one.
2. Candidate generation: the remaining documents that share a prefix shingle join the *candidate
   group* keyed by their minimum id. Two near duplicates are therefore compared about once,
   regardless of how many shingles they share.
3. Verification: each group is self-joined using tries (`set_trie`), in tiles of bounded size. An
   oversized group is first joined with a sample of itself, which connects most duplicates. A
   second pass compares only the pairs that are still in different components.

Tiles emit only enough edges to span their components, so nothing grows quadratically with the
size of a duplicate cluster. Counting matches per document does require comparing all pairs in a
candidate group; each pair is counted in the first group that contains both documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    byte_lengths,
    list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from tillhouse.llm.batches import sliced_udf, slice_by_size
from tillhouse.llm.screening import apply_bloom_filter
from tillhouse.llm.set_trie import are_disjoint, find_similar_pairs
from tillhouse.llm.shingles import FIRST_HOT_KEY, HASH_BITS, ShingleFrequencies
from tillhouse.llm.tiles import TILE_KEY, replicate_to_tiles
from tillhouse.operators.components import to_star_edges, connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize, materialize_result

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Approximate limits on the number of shingles and documents per block.
BLOCK_SHINGLES = 2**18
_BLOCK_DOCUMENTS = 512
# Extend each prefix by one shingle per this many shingles in the set. Similar sets then share that
# many more prefix shingles, which filters out sets that overlap by chance.
_SHINGLES_PER_EXTRA = 50


def cluster_similar_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's minimum id).

    Texts that are null or have no words have no shingles and match nothing. The result has one row
    per id: rows with the same id combine their matches and report the largest set size. Rows with
    a null id are dropped.
    """
    texts = _select_texts(documents)
    join = _JaccardJoin.of(texts, shingle_words, threshold, block_shingles)
    return materialize_result(documents.sparkSession, lambda: join.classes(texts))


def count_similar_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Like `cluster_similar_documents`, plus ``n_links``, the number of other matching documents.

    This is slower: identical sets are counted without comparison, but every near-duplicate pair
    must be compared. Rows are first deduplicated by id, deterministically.
    """

    def compute_counts() -> DataFrame:
        rows = documents.select("doc_id", "text")
        texts = _select_texts(
            _deduplicate_by_id(rows, unwanted=rows.select("doc_id").limit(0))
        )
        return _JaccardJoin.of(
            texts, shingle_words, threshold, block_shingles
        ).link_counts(texts)

    return materialize_result(documents.sparkSession, compute_counts)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, preserving all columns.

    Ties between rows with that id are broken deterministically. All rows with a null id are kept.
    """
    clusters = cluster_similar_documents(documents, shingle_words, threshold)
    return _deduplicate_by_id(
        documents, clusters.filter("doc_id <> component_id").select("doc_id")
    )


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("id"), "text").dropna(
        subset="id"
    )


def _deduplicate_by_id(documents: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Deduplicate by id and drop the ``unwanted`` ids; most unaffected rows skip the shuffle."""
    duplicate_ids = (
        documents.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    rows = apply_bloom_filter(
        rows, materialize(unwanted.union(duplicate_ids)), "doc_id"
    )
    is_hit = F.col("maybe_wanted") & F.col("doc_id").isNotNull()
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64(F.to_json("row")))
    )
    ranked = (
        rows.filter(is_hit).join(unwanted, "doc_id", "anti").withColumn("rank", rank)
    )
    return (
        rows.filter(~is_hit)
        .select("row.*")
        .union(ranked.filter("rank = 1").select("row.*"))
    )


@dataclass(frozen=True)
class _JaccardJoin:
    order: Broadcast[ShingleFrequencies]
    threshold: Fraction
    block_shingles: int

    @classmethod
    def of(
        cls, texts: DataFrame, shingle_words: int, threshold: float, block_shingles: int
    ) -> _JaccardJoin:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        order = texts.sparkSession.sparkContext.broadcast(
            ShingleFrequencies.count(texts, shingle_words)
        )
        return cls(order, Fraction(threshold).limit_denominator(10**6), block_shingles)

    def classes(self, texts: DataFrame) -> DataFrame:
        prefixes = materialize(self._prefixes(texts))
        sets = prefixes.dropna(subset="digest").select("id", "digest")
        canonical = materialize(
            sets.groupBy("digest").agg(F.min("id").alias("original"))
        )
        duplicate_edges = lookup(sets, canonical, "digest", "id", "inner").select(
            "id", "original"
        )
        members = materialize(
            self._neighbourhoods(prefixes.filter("partnered"), canonical)
        )
        sampled = materialize(
            replicate_to_tiles(
                members.withColumn("label", F.col("id")), self.block_shingles, True
            )
        )
        components = connected_components(
            self._links(sampled, texts).union(duplicate_edges)
        )

        oversized = sampled.filter("crowded AND block > 0").select(members.columns)
        if not oversized.isEmpty():
            labelled = oversized.join(components.toDF("id", "label"), "id", "left")
            labelled = materialize(
                labelled.withColumn("label", F.coalesce("label", "id"))
            )
            unresolved = materialize(replicate_to_tiles(labelled, self.block_shingles))
            if (
                not unresolved.isEmpty()
                and not (edges := self._links(unresolved, texts)).isEmpty()
            ):
                components = connected_components(components.union(edges))

        sizes = prefixes.groupBy("id").agg(F.max("size").alias("n_shingles"))
        return sizes.join(components.toDF("id", "component"), "id", "left").selectExpr(
            "id AS doc_id",
            "CAST(n_shingles AS bigint)",
            "coalesce(component, id) AS component_id",
        )

    def link_counts(self, texts: DataFrame) -> DataFrame:
        """Count matches per id, which must be unique. The minimum id represents identical sets."""
        prefixes = materialize(self._prefixes(texts))
        sets = prefixes.filter("zeroifnull(place) = 0").select("id", "size", "digest")
        by_digest = sets.dropna(subset="digest").groupBy("digest")
        canonical = materialize(
            by_digest.agg(F.min("id").alias("original"), F.count("*").alias("copies"))
        )
        unique_sets = canonical.withColumnRenamed("original", "id")
        by_group = Window.partitionBy("id").orderBy("group")
        prev_groups = F.collect_list("group").over(
            by_group.rowsBetween(Window.unboundedPreceding, -1)
        )
        members = materialize(
            self._neighbourhoods(prefixes.filter("partnered"), canonical)
            .join(unique_sets.drop("digest"), "id")
            .withColumns({"label": F.col("id"), "earlier": prev_groups})
        )
        assignments = materialize(replicate_to_tiles(members, self.block_shingles))
        matches = materialize(
            _build_tiles(assignments, texts, "copies", "earlier").mapInArrow(
                self.count_in_tiles, "id bigint, lesser bigint, links bigint"
            )
        )
        components = connected_components(matches.select("id", "lesser")).toDF(
            "id", "component"
        )
        set_stats = (
            unique_sets.join(
                matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
            )
            .join(components, "id", "left")
            .withColumnRenamed("id", "original")
        )
        return lookup(sets, set_stats, "digest", "id").selectExpr(
            "id AS doc_id",
            "CAST(size AS bigint) AS n_shingles",
            "coalesce(component, original, id) AS component_id",
            "zeroifnull(copies - 1) + zeroifnull(links) AS n_links",
        )

    def _prefixes(self, texts: DataFrame) -> DataFrame:
        """Return the prefix shingles shared with another document of compatible size.

        Each document's first row is always kept, with the ``digest`` of its set if non-empty.
        """
        prefix_udf = sliced_udf(
            texts.sparkSession,
            self.leading_shingles,
            "size int, digest binary, keys array<bigint>",
        )
        rows = (
            texts.select("id", prefix_udf("text").alias("set"))
            .select("id", "set.size", "set.digest", F.posexplode_outer("set.keys"))
            .toDF("id", "size", "digest", "place", "key")
            .withColumn("digest", F.when(F.col("place") == 0, F.col("digest")))
        )
        # Assume hot keys are shared, so that their rows can be salted across tasks to avoid skew.
        is_hot = F.shiftrightunsigned("key", HASH_BITS) >= FIRST_HOT_KEY >> HASH_BITS
        salt = F.when(is_hot | F.col("key").isNull(), F.col("id"))
        by_size = Window.partitionBy("key", "salt").orderBy("size", "id", "place")
        preceding = by_size.rowsBetween(Window.unboundedPreceding, -1)
        max_match_size = self._reach(
            shared_before=F.floor(F.col("size") / _SHINGLES_PER_EXTRA)
        )
        has_candidate = (
            is_hot
            | (F.max(max_match_size).over(preceding) >= F.col("size"))
            | (F.lead("size").over(by_size) <= max_match_size)
        )
        return (
            rows.withColumn("salt", salt)
            .repartition("key", "salt")
            .select(
                "id", "size", "digest", "key", "place", has_candidate.alias("partnered")
            )
            .filter("partnered OR zeroifnull(place) = 0")
        )

    def _reach(self, shared_before: Column | int) -> Column:
        """Return the largest set size that can match at a shingle, given the overlap before it."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_overlap = F.col("size").cast("long") - F.col("place") + shared_before
        return F.floor(max_overlap * (numerator + denominator) / numerator) - F.col(
            "size"
        )

    def _neighbourhoods(self, prefixes: DataFrame, canonical: DataFrame) -> DataFrame:
        """Assign documents to candidate groups.

        The first shingle that a matching pair shares always lies in both unextended prefixes.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = F.ceil(F.col("size").cast("long") * numerator / denominator)
        counts = prefixes.groupBy("id", "size").count()
        is_candidate = F.col("count") > F.floor(min_overlap / _SHINGLES_PER_EXTRA)
        canonical_ids = canonical.selectExpr("original AS id")
        candidates = materialize(
            counts.filter(is_candidate).select("id").join(canonical_ids, "id", "semi")
        )
        postings = materialize(
            prefixes.filter(F.col("place") <= F.col("size") - min_overlap)
            .transform(lookup, candidates, "id", "key", "semi")
            .select("id", "size", "key", self._reach(shared_before=0).alias("reach"))
        )
        key_stats = postings.groupBy("key").agg(
            F.min("id").alias("group"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("widest"),
        )
        size_filtered = lookup(postings, key_stats, "key", "id", "inner").filter(
            "smallest <= reach AND size <= widest"
        )
        weight = F.greatest(
            F.max("size"), F.lit(self.block_shingles // _BLOCK_DOCUMENTS)
        )
        return size_filtered.groupBy("group", "id").agg(weight.alias("weight"))

    def _links(self, assignments: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges between labels that span the connected components within each tile."""
        tiles = _build_tiles(assignments, texts)
        return materialize(
            tiles.mapInArrow(self.join_tiles, "label bigint, lesser bigint")
        )

    def leading_shingles(self, texts: pa.Array) -> pa.Array:
        """Return each set's size, digest and a prefix long enough to overlap any similar set."""
        keys, offsets = self.order.value.sets(texts)
        sizes = np.diff(offsets)
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        lengths = np.minimum(
            sizes - min_overlap + 1 + sizes // _SHINGLES_PER_EXTRA, sizes
        )
        prefix_keys = keys[concat_ranges(offsets[:-1], lengths)].view(np.int64)
        digests = [
            sha256(keys[start:end]).digest()[:16] if start < end else None
            for start, end in pairwise(offsets.tolist())
        ]
        return struct_array(
            size=sizes.astype(np.int32),
            digest=pa.array(digests, pa.binary()),
            keys=list_array(lengths_to_offsets(lengths), prefix_keys),
        )

    def join_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _iter_tile_slices(batches):
            edges = []
            for members, left_idx, right_idx in self._pairs_by_tile(tiles):
                labels = members.field("label").to_numpy()
                edges.append(to_star_edges(labels[left_idx], labels[right_idx]))
            endpoints = map(np.concatenate, zip(*edges))
            yield pa.record_batch(
                list(to_star_edges(*endpoints)), names=["label", "lesser"]
            )

    def count_in_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _iter_tile_slices(batches):
            summaries = [
                _summarize_matches(*pairs) for pairs in self._pairs_by_tile(tiles)
            ]
            yield pa.record_batch(
                list(np.hstack(summaries)), names=["id", "lesser", "links"]
            )

    def _pairs_by_tile(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[pa.StructArray, np.ndarray, np.ndarray]]:
        """Yield each tile's members and the member indices of its unique matching pairs."""
        members = tiles["members"].flatten()
        keys, offsets = self.order.value.sets(members.field("text"))
        blocks = np.where(np.diff(offsets) > 0, members.field("block").to_numpy(), -1)
        bounds = pairwise(lengths_to_offsets(list_lengths(tiles["members"])))
        block_pairs = zip(tiles["left"].to_pylist(), tiles["right"].to_pylist())
        for (start, end), (left_block, right_block) in zip(bounds, block_pairs):
            left_idx, right_idx = find_similar_pairs(
                keys[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
                np.flatnonzero(blocks[start:end] == left_block),
                np.flatnonzero(blocks[start:end] == right_block),
                self.threshold,
            )
            unique_mask = (left_idx < right_idx) | (left_block != right_block)
            yield members[start:end], left_idx[unique_mask], right_idx[unique_mask]


def _build_tiles(
    assignments: DataFrame, texts: DataFrame, *extra_cols: str
) -> DataFrame:
    """Collect each tile's ``members`` as structs of label, block, text and ``extra_cols``."""
    return (
        apply_bloom_filter(texts, assignments, "id")
        .filter("maybe_wanted")
        .join(assignments, "id")
        .repartition(shuffle_partitions(texts.sparkSession), *TILE_KEY)
        .groupBy(TILE_KEY)
        .agg(
            F.collect_set(F.struct("label", "block", "text", *extra_cols)).alias(
                "members"
            )
        )
    )


def _iter_tile_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_offsets = lengths_to_offsets(
            byte_lengths(batch["members"].flatten().field("text"))
        )
        tile_bytes = np.diff(
            text_offsets[lengths_to_offsets(list_lengths(batch["members"]))]
        )
        yield from (batch[rows] for rows in slice_by_size(tile_bytes))


def _summarize_matches(
    members: pa.StructArray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return (id, lesser, links) columns for a tile's new pairs: match counts, then spanning edges.

    A pair is new if its documents share no ``earlier`` candidate group.
    """
    ids = members.field("label").to_numpy()
    copy_counts = members.field("copies").to_numpy()
    prev_groups = members.field("earlier")
    is_new = are_disjoint(
        prev_groups.flatten().to_numpy(),
        lengths_to_offsets(list_lengths(prev_groups)),
        left_idx,
        right_idx,
    )
    left_idx = left_idx[is_new]
    right_idx = right_idx[is_new]
    match_counts = np.zeros_like(ids)
    np.add.at(match_counts, left_idx, copy_counts[right_idx])
    np.add.at(match_counts, right_idx, copy_counts[left_idx])
    src, dst = to_star_edges(ids[left_idx], ids[right_idx])
    count_records = np.stack([ids, ids, match_counts])[:, match_counts > 0]
    return np.hstack([count_records, np.stack([src, dst, np.zeros_like(dst)])])
