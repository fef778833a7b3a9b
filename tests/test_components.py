"""Tests that connected components match union-find regardless of how edges are partitioned."""

from __future__ import annotations

import random
from itertools import pairwise

from tests.builders import make_df, values
from tillhouse.operators.components import connected_components


def union_find(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
    return [(node, find_root(node)) for node in sorted(parent)]


def test_matches_union_find_on_long_chains_stars_and_cycles(spark, many_partitions):
    rng = random.Random(7)
    ids = rng.sample(range(-(2**61), 2**61), 1500)
    chain = list(pairwise(ids[:600]))
    star = [(leaf, ids[600]) for leaf in ids[601:1100]]
    random_edges = [
        (rng.choice(ids[1100:]), rng.choice(ids[1100:])) for _ in range(300)
    ]
    edges = chain + star + random_edges + chain[:50] + [(ids[0], ids[0]), (5, 5)]
    components_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert values(components_df) == union_find(edges)


def test_no_valid_edges_returns_no_components(spark):
    assert connected_components(
        make_df(spark, "a bigint, b bigint", [(1, None)])
    ).isEmpty()
