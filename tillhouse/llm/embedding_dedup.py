"""Near-duplicate embedding detection using lattice LSH and exact cosine similarity verification.

1. Deduplicate identical vectors, keeping a count of each.
2. Hash each vector to E8 lattice cells (buckets) in several tables (`lattice`). Only ids and
   bucket keys are shuffled; vectors are sent only to buckets with more than one member.
3. In large buckets, vectors within half the threshold angle of a common pivot form a *clique*.
   They all match by the triangle inequality, so their matches are counted without comparison.
4. Compare the remaining pairs in each bucket in tiles of bounded size (`tiles`). A pair counts
   only in its first shared bucket. Tiles emit match counts and spanning edges, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import list_array, list_lengths, lengths_to_offsets
from tillhouse.llm.batches import sliced_udf, slice_by_size
from tillhouse.llm.lattice import PROBES, LatticeHash, get_table_index
from tillhouse.llm.tiles import TILE_KEY, replicate_to_tiles
from tillhouse.operators.components import to_star_edges, connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize, materialize_result

THRESHOLD = 0.95
RECALL = 0.99
BLOCK_VECTORS = 512
# Minimum bucket size at which clique detection is worth its cost.
_LARGE_BUCKET_SIZE = 32
_VECTOR_BATCH_SIZE = 2048
_MATCHES_SCHEMA = "id bigint, links bigint, lesser bigint"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    block_vectors: int = BLOCK_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's minimum id) and ``kept``.

    Two vectors match if their double-precision cosine similarity is at least ``threshold``. There
    are no false positives, and a pair exactly at the threshold is found with probability ``recall``.

    An ``embedding`` that is null, empty or all zeros, or contains a null or non-finite value, never
    matches, nor do vectors of different dimensions. The result has one row per id: for duplicate
    ids, the first valid vector in sort order is used. Rows with a null id are dropped.
    """

    def build_result() -> DataFrame:
        vectors = materialize(_prepare_vectors(embeddings))
        valid_vectors = vectors.dropna(subset="vector")
        distinct_vectors = materialize(
            valid_vectors.groupBy("digest", "vector").agg(
                F.min("vec_id").alias("id"), F.count("*").alias("copies")
            )
        )
        plan = LatticeHash.plan(distinct_vectors.count(), threshold, recall, seed)
        matches = _SimilaritySearch(plan, threshold, block_vectors).links(
            distinct_vectors
        )
        component_id = F.coalesce("component", "vec_id")
        return lookup(
            vectors.select("vec_id", "digest"), matches, "digest", "vec_id"
        ).select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )

    return materialize_result(embeddings.sparkSession, build_result)


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``vector`` per id (null if invalid) and its 128-bit ``digest``."""

    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < math.inf, F.lit(False))

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda x: x != 0
    )
    vectors = (
        embeddings.select(F.col("vec_id").cast("long"), "embedding")
        .dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.min(F.when(is_valid, F.col("embedding"))).alias("vector"))
    )
    hash_cols = [
        F.xxhash64(F.lit(salt), "vector").alias(salt) for salt in ("high", "low")
    ]
    return vectors.withColumn("digest", F.struct(*hash_cols))


@dataclass(frozen=True)
class _SimilaritySearch:
    plan: LatticeHash
    threshold: float
    block_vectors: int

    def links(self, vectors: DataFrame) -> DataFrame:
        """Return ``n_links`` and ``component`` for each distinct vector, keyed by ``digest``."""
        spark = vectors.sparkSession
        shared_buckets = materialize(self._shared_cells(vectors))
        labels = materialize(self._cliques(vectors, shared_buckets))
        members = materialize(
            shared_buckets.join(labels, "id").select(
                "group", "id", "label", F.lit(1).alias("weight")
            )
        )
        member = F.struct("id", "label", "block", "copies", "vector")
        matches = materialize(
            replicate_to_tiles(members, self.block_vectors)
            .join(vectors, "id")
            .repartition(shuffle_partitions(spark), *TILE_KEY)
            .groupBy(TILE_KEY)
            .agg(F.collect_list(member).alias("members"))
            .mapInArrow(self.compare_tiles, _MATCHES_SCHEMA)
        )
        edges = (
            matches.select("id", "lesser").dropna().union(labels.select("id", "label"))
        )
        components = connected_components(edges).toDF("id", "component")
        intra_clique_counts = labels.groupBy("label").agg(
            (F.sum("copies") - 1).alias("inside")
        )
        inter_clique_counts = matches.groupBy("id").agg(F.sum("links").alias("outside"))
        return (
            lookup(labels, intra_clique_counts, "label", "id")
            .join(inter_clique_counts, "id", "left")
            .join(components, "id", "left")
            .selectExpr(
                "digest",
                "inside + zeroifnull(outside) AS n_links",
                "coalesce(component, id) AS component",
            )
        )

    def _shared_cells(self, vectors: DataFrame) -> DataFrame:
        """Return the members of each non-singleton bucket (``group``); large buckets get a pivot."""
        keys = sliced_udf(vectors.sparkSession, self.lattice_cells, "array<bigint>")(
            "vector"
        )
        assignments = materialize(vectors.select("id", keys.alias("keys"))).select(
            "id", F.explode("keys").alias("group")
        )
        bucket_stats = assignments.groupBy("group").agg(
            F.count("*").alias("size"), F.min(F.xxhash64("id")).alias("draw")
        )
        pivot = F.when(F.col("size") >= _LARGE_BUCKET_SIZE, F.col("draw")).alias(
            "pivot"
        )
        shared_buckets = materialize(
            bucket_stats.filter("size > 1").select("group", pivot)
        )
        return lookup(assignments, shared_buckets, "group", "id", "inner")

    def _cliques(self, vectors: DataFrame, shared_buckets: DataFrame) -> DataFrame:
        """Assign each vector a clique ``label``: its pivot's id if close enough, otherwise its own.

        The pivot is the vector with the lowest id hash across all of a vector's large buckets, so
        most members of a dense cluster select the same one.
        """
        min_pivots = (
            shared_buckets.dropna(subset="pivot")
            .groupBy("id")
            .agg(F.min("pivot").alias("pivot"))
        )
        pivots = vectors.selectExpr(
            "xxhash64(id) AS pivot", "id AS label", "vector AS centre"
        )
        candidates = materialize(vectors.select("id", "vector").join(min_pivots, "id"))
        cosine = sliced_udf(vectors.sparkSession, _cosines, "double")(
            "vector", "centre"
        )
        half_angle_cos = math.sqrt((1 + self.threshold) / 2) + 1e-9
        members = lookup(candidates, pivots, "pivot", "id", "inner").filter(
            cosine >= half_angle_cos
        )
        return vectors.join(members.select("id", "label"), "id", "left").select(
            "id", "digest", "copies", F.coalesce("label", "id").alias("label")
        )

    def lattice_cells(self, vectors: pa.Array) -> pa.Array:
        keys = self._keys(vectors)
        return list_array(
            np.arange(len(keys) + 1) * math.prod(keys.shape[1:]), keys.ravel()
        )

    def compare_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield match counts (``id``, ``links``) and edges between labels (``id``, ``lesser``)."""
        for batch in batches:
            for rows in slice_by_size(
                list_lengths(batch["members"]), _VECTOR_BATCH_SIZE
            ):
                members = batch["members"][rows].flatten()
                ids, labels, copies = (
                    members.field(name).to_numpy() for name in ("id", "label", "copies")
                )
                left, right = self._new_links(batch[rows])
                match_counts = np.zeros(len(ids), np.int64)
                np.add.at(match_counts, left, copies[right])
                np.add.at(match_counts, right, copies[left])
                yield _build_match_batch(
                    ids[match_counts > 0], links=match_counts[match_counts > 0]
                )
                src, dst = to_star_edges(labels[left], labels[right])
                yield _build_match_batch(src, lesser=dst)

    def _new_links(self, tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each tile's matching index pairs, excluding those that share an earlier bucket."""
        left, right, buckets = map(np.concatenate, zip(*self._close_pairs(tiles)))
        unique_indices, inverse = np.unique(
            np.concatenate([left, right]), return_inverse=True
        )
        keys = self._keys(
            tiles["members"].flatten().field("vector").take(unique_indices)
        )
        left_rows, right_rows = np.split(inverse, 2)
        pending = np.arange(len(buckets))
        is_new = np.ones(len(buckets), np.bool_)
        for table in range(self.plan.tables):
            pending = pending[
                is_new[pending] & (get_table_index(buckets[pending]) >= table)
            ]
            left_keys, right_keys = (
                keys[left_rows[pending], table],
                keys[right_rows[pending], table],
            )
            current_buckets = buckets[pending, None]
            is_earlier = (table < get_table_index(current_buckets)) | (
                left_keys < current_buckets
            )
            is_shared = np.logical_or.reduce(
                [left_keys == probe[:, None] for probe in right_keys.T]
            )
            is_new[pending[(is_shared & is_earlier).any(axis=1)]] = False
        return left[is_new], right[is_new]

    def _close_pairs(self, tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """For each tile, yield the matching index pairs with different labels and the bucket key."""
        members = tiles["members"].flatten()
        labels = members.field("label").to_numpy()
        blocks = members.field("block").to_numpy()
        offsets = lengths_to_offsets(list_lengths(tiles["members"]))
        tile_keys = list(zip(*[tiles[name].to_pylist() for name in TILE_KEY]))
        for indices, normalized in _normalize_by_dimension(members.field("vector")):
            tile_ranges = pairwise(indices.searchsorted(offsets))
            for (start, end), (bucket, left_block, right_block) in zip(
                tile_ranges, tile_keys
            ):
                tile_blocks = blocks[indices[start:end]]
                left_rows = start + np.flatnonzero(tile_blocks == left_block)
                right_rows = start + np.flatnonzero(tile_blocks == right_block)
                row, col = np.nonzero(
                    normalized[left_rows] @ normalized[right_rows].T >= self.threshold
                )
                left = indices[left_rows[row]]
                right = indices[right_rows[col]]
                mask = (labels[left] != labels[right]) & (
                    (left < right) | (left_block != right_block)
                )
                yield left[mask], right[mask], np.full(mask.sum(), bucket)

    def _keys(self, vectors: pa.Array) -> np.ndarray:
        keys = np.empty((len(vectors), self.plan.tables, 1 + PROBES), np.int64)
        for indices, normalized in _normalize_by_dimension(vectors):
            for start in range(0, len(indices), _VECTOR_BATCH_SIZE):
                batch_slice = slice(start, start + _VECTOR_BATCH_SIZE)
                keys[indices[batch_slice]] = self.plan.cells(normalized[batch_slice])
        return keys


def _normalize_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's indices and L2-normalized vectors."""
    dims = list_lengths(vectors)
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        rows = (
            vectors.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
        yield indices, rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cosines(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the row-wise cosine similarity, or -1 where the dimensions differ."""
    similarities = np.full(len(left), -1.0)
    same_dim = np.flatnonzero(list_lengths(left) == list_lengths(right))
    groups = zip(
        _normalize_by_dimension(left.take(same_dim)),
        _normalize_by_dimension(right.take(same_dim)),
    )
    for (indices, left_normalized), (_, right_normalized) in groups:
        similarities[same_dim[indices]] = (left_normalized * right_normalized).sum(
            axis=1
        )
    return pa.array(similarities)


def _build_match_batch(
    ids: np.ndarray, links: np.ndarray | None = None, lesser: np.ndarray | None = None
) -> pa.RecordBatch:
    nulls = pa.nulls(len(ids), pa.int64())
    columns = [
        ids,
        nulls if links is None else links,
        nulls if lesser is None else lesser,
    ]
    return pa.record_batch(columns, names=["id", "links", "lesser"])
