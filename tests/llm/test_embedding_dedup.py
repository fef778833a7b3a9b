"""Tests that lattice LSH has high recall and no false positives compared with brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.builders import make_df, values
from tests.llm.corpora import brute_force_components, with_conflicting_columns
from tillhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tillhouse.llm.lattice import ROOTS, LatticeHash, nearest_lattice_points

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    centres: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=centres.shape)
    orthogonal = normalize_rows(
        noise - (noise * centres).sum(axis=1, keepdims=True) * centres
    )
    return cosine * centres + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = brute_force_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    return [
        (i, row.sum(), components[i], components[i] == i)
        for i, row in enumerate(adjacency)
    ]


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    decoded = nearest_lattice_points(points)
    assert len(ROOTS) == 240
    assert (decoded.sum(axis=1) % 2 == 0).all() and (
        np.ptp(decoded % 1, axis=1) == 0
    ).all()
    assert ((points - decoded) @ ROOTS.T <= 1).all()


@pytest.mark.parametrize("corpus_size", [10**3, 10**9])
def test_hash_plan_meets_target_recall_at_threshold_for_any_corpus_size(corpus_size):
    rng = np.random.default_rng(1)
    plan = LatticeHash.plan(corpus_size, 0.95, 0.99)
    base_vectors = normalize_rows(rng.normal(size=(1000, 64)))
    base_cells = plan.cells(base_vectors)
    neighbour_cells = plan.cells(make_vectors_at_cosine(base_vectors, 0.95, rng))
    assert (base_cells[..., None] == neighbour_cells[:, :, None]).any(
        axis=(1, 2, 3)
    ).mean() > 0.975
    assert len(np.unique(base_cells)) > 0.97 * base_cells.size
    assert (plan.cells(base_vectors[7:8]) == base_cells[7]).all()


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(600, 64)))
    above = make_vectors_at_cosine(base_vectors[:400], 0.950001, rng)
    below = make_vectors_at_cosine(base_vectors[400:], 0.949999, rng)
    vectors = np.concatenate([base_vectors, 3 * above, below])
    actual = values(
        find_near_duplicate_vectors(
            make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
        )
    )
    expected = brute_force_duplicates(vectors)
    assert all(
        row == expected_row or row[1:3] == (0, row[0])
        for row, expected_row in zip(actual, expected)
    )
    assert sum(row[1] for row in actual) >= 0.96 * 800


def test_dense_duplicate_clusters_match_brute_force(spark):
    """Cover exact duplicates, tight and loose clusters with one centre, and a transitive chain."""
    rng = np.random.default_rng(3)
    centre = normalize_rows(rng.normal(size=(1, 32)))
    clusters = [
        make_vectors_at_cosine(centre.repeat(count, axis=0), cosine, rng)
        for count, cosine in ((150, 0.998), (120, 0.975), (30, 0.95))
    ]
    angles = np.arange(15)[:, None] * 0.2
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = rng.permutation(
        np.concatenate([*clusters, clusters[1][:5].repeat(20, axis=0), chain])
    )
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    result_df = find_near_duplicate_vectors(
        embeddings_df, recall=1 - 1e-7, block_vectors=64
    )
    assert values(result_df) == brute_force_duplicates(vectors)


def test_invalid_or_dimension_mismatched_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [(20, [1e300, 0.0]), (21, [1e-300, -0.0]), (21, [1e-300, -0.0]), (21, None)]
    rows += [(22, [1.0]), (23, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    actual = values(
        find_near_duplicate_vectors(
            with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23)]
    assert actual == sorted([*singletons, (20, 1, 20, True), (21, 1, 20, False)])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()
