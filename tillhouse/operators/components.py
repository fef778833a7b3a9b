"""Connected components of a graph whose nodes are ids.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), to turn each component into a star rooted at its smallest id.
The iteration count grows logarithmically with chain length, and no step builds adjacency lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.session import ship_library
from tillhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest id it is connected to.

    ``edges`` must have two bigint columns. The root (smallest id) of a component has no output row.
    """
    ship_library(edges.sparkSession)
    oriented_edges = _collapse_batches(
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while not _has_converged(oriented_edges):
        oriented_edges = _collapse_batches(_small_star(_large_star(oriented_edges)))
    return oriented_edges.toDF("node", "component")


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list linking each non-root node to its component's smallest id."""
    ids, endpoint_idx = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src_idx, dst_idx = np.split(endpoint_idx, 2)
    root = np.arange(len(ids))
    while (root[src_idx] != root[dst_idx]).any():
        root_pairs = np.stack([root[src_idx], root[dst_idx]])
        np.minimum.at(root, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_leaf = ids[root] != ids
    return ids[is_leaf], ids[root][is_leaf]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low", "high").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return lookup(edges, _min_neighbours(edges), "high", "low", "inner").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lesser)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(has_lesser) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _collapse_batches(edges: DataFrame) -> DataFrame:
    """Collapse each Arrow batch into stars to reduce iterations, and materialize the result.

    Sorting co-locates edges with nearby ids, and range partitioning splits up very large stars.
    """

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(to_star_edges(*batch.columns)), names=["high", "low"]
            )

    sorted_edges = (
        edges.distinct()
        .repartitionByRange("low", "high")
        .sortWithinPartitions("low", "high")
    )
    return materialize(
        sorted_edges.mapInArrow(collapse_partition, "high bigint, low bigint")
    )
