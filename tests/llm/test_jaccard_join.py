"""Tests that the trie-based Jaccard join matches brute-force clusters and similar pairs."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df, values
from tests.llm.corpora import (
    make_documents,
    generate_words,
    brute_force_components,
    split_words,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.jaccard_join import (
    count_similar_documents,
    drop_near_duplicates,
    cluster_similar_documents,
)
from tillhouse.llm.screening import apply_bloom_filter
from tillhouse.llm.set_trie import find_similar_pairs
from tillhouse.llm.tiles import replicate_to_tiles

CHANGES = st.lists(
    st.frozensets(st.integers(0, 220), max_size=25), min_size=1, max_size=12
)
MEMBERS_SCHEMA = "group bigint, id bigint, label bigint, weight int"


def is_similar(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_jaccard_join(
    texts: list[str | None], width: int, threshold: str
) -> list[tuple]:
    def build_shingles(words: list[str]) -> set:
        starts = range(max(len(words) - width + 1, 1))
        return {tuple(words[i : i + width]) for i in starts if words}

    sets = [build_shingles(split_words(text)) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b) for a, b in pairs if is_similar(sets[a], sets[b], Fraction(threshold))
    ]
    clusters = brute_force_components(range(len(sets)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (i, len(shingles), clusters[i], degrees[i]) for i, shingles in enumerate(sets)
    ]


def make_edge_case_texts() -> list[str | None]:
    """Build near-threshold variants, a similarity chain, shared boilerplate and short texts."""
    rng = random.Random(6)

    def mutate(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"new{rng.randrange(3)}" if i in positions else w
            for i, w in enumerate(words)
        ]

    base, chain, boilerplate = (generate_words(rng, count) for count in (120, 400, 100))
    docs = [mutate(base, rng.randint(1, 4)) for _ in range(150)]
    docs += [mutate(words, 1) for words in docs[:60]]
    docs += [chain[i : i + 100] for i in range(0, 300, 4)]
    docs += [boilerplate + generate_words(rng, rng.randint(2, 30)) for _ in range(80)]
    docs += [generate_words(rng, 40)] * 90
    texts = [" ".join(words) for words in docs]
    texts += [
        None,
        None,
        "",
        " \n",
        "a",
        "A",
        "a a",
        "a\tb",
        "a b",
        "É",
        "é",
        "a b c",
        "a " * 9,
    ]
    return rng.sample(texts, len(texts))


@settings(deadline=None, database=None)
@given(
    CHANGES, st.sampled_from([3, 30, 200]), st.sampled_from(["1/3", "4/5", "9/10", "1"])
)
def test_trie_pairs_match_brute_force(changes, size, threshold):
    sets = [set(range(size)) ^ change or {0} for change in changes]
    indexed = np.arange(0, len(sets), 2)
    probes = np.arange(len(sets))
    elements = np.concatenate([sorted(s) for s in sets])
    offsets = lengths_to_offsets([len(s) for s in sets])
    actual = zip(
        *find_similar_pairs(elements, offsets, indexed, probes, Fraction(threshold))
    )
    pairs = [(a, b) for a, b in product(indexed, probes) if a != b]
    expected = [
        (a, b) for a, b in pairs if is_similar(sets[a], sets[b], Fraction(threshold))
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(
    "width, threshold, block", [(3, "0.9", 1500), (5, "0.8", 2**18)]
)
def test_clusters_match_brute_force(spark, width, threshold, block):
    texts = make_edge_case_texts()
    clusters_df = cluster_similar_documents(
        make_documents(spark, texts), width, float(threshold), block
    )
    assert values(clusters_df) == [
        row[:3] for row in brute_force_jaccard_join(texts, width, threshold)
    ]


@pytest.mark.parametrize(
    "width, threshold, block", [(3, "0.9", 1500), (5, "0.6", 2**18)]
)
def test_similar_document_counts_match_brute_force(spark, width, threshold, block):
    texts = make_edge_case_texts()
    counts_df = count_similar_documents(
        make_documents(spark, texts), width, float(threshold), block
    )
    assert values(counts_df) == brute_force_jaccard_join(texts, width, threshold)


def test_counts_deduplicate_ids_and_skip_null_ids(spark):
    rows = [
        (1, "x y"),
        (1, "x y"),
        (2, "X Y"),
        (2, "x  y"),
        (None, "x y"),
        (3, None),
        (4, ""),
    ]
    counts_df = count_similar_documents(
        with_conflicting_columns(make_documents_with_ids(spark, rows))
    )
    assert values(counts_df) == [(1, 1, 1, 1), (2, 1, 1, 1), (3, 0, 3, 0), (4, 0, 4, 0)]


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    def make_numbered_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{number}" for number in range(count))

    sizes = [("a", 300_002), ("a", 270_002), ("b", 1002), ("b", 901)]
    clusters_df = cluster_similar_documents(
        make_documents(spark, [make_numbered_text(*s) for s in sizes]), 3, 0.9
    )
    assert values(clusters_df) == [
        (0, 300_000, 0),
        (1, 270_000, 0),
        (2, 1000, 2),
        (3, 899, 3),
    ]


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_all_columns(spark):
    rows = [
        (1, "x y"),
        (1, "x y"),
        (2, "X Y"),
        (3, None),
        (4, None),
        (None, "x y"),
        (None, "x y"),
    ]
    rows += [(5, "p q"), (5, "r s"), (6, "r s")]
    df = with_conflicting_columns(make_documents_with_ids(spark, rows))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert values(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def test_empty_input_has_no_clusters(spark):
    assert cluster_similar_documents(make_documents(spark, [])).isEmpty()
    assert count_similar_documents(make_documents(spark, [])).isEmpty()


def test_tiles_are_bounded_and_cover_each_cross_label_pair_once(spark):
    members = [(1, i, max(i, 199), 1) for i in range(230)] + [
        (2, i, 0, 1) for i in range(99)
    ]
    tiles: dict[tuple, list] = {}
    for row in replicate_to_tiles(
        make_df(spark, MEMBERS_SCHEMA, members), block_weight=10
    ).collect():
        tiles.setdefault((row.group, row.left, row.right), []).append(row)
    compared_pairs = [
        tuple(sorted((left.id, right.id)))
        for (_, *tile_blocks), rows in tiles.items()
        for left, right in combinations(rows, 2)
        if sorted([left.block, right.block]) == tile_blocks
    ]
    assert sorted(compared_pairs) == [
        pair for pair in combinations(range(230), 2) if pair[1] >= 200
    ]
    assert max(map(len, tiles.values())) < 40


@pytest.mark.parametrize("words, most_passing", [(2**21, 110), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr("tillhouse.llm.screening.SCREEN_WORDS", words)
    df = spark.range(-5000, 5000)
    keys_df = spark.range(-5000, 5000, 100)
    candidates = values(
        apply_bloom_filter(df, keys_df, "id").filter("maybe_wanted"), "id"
    )
    assert set(values(keys_df)) <= set(candidates) and len(candidates) <= most_passing
