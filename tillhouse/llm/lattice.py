"""Locality-sensitive hashing (LSH) of unit vectors using the E8 lattice.

Each hash table randomly projects a vector onto a few 8-dimensional blocks and quantizes each block
to its nearest lattice point. Together, these points identify the vector's cell (its hash bucket).
Multi-probing adds the neighbouring cells whose boundaries are closest to the vector. Two vectors
form a candidate pair if they share any cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache
from itertools import count, product

import numpy as np

# Lattice scale relative to unit vectors, and the number of neighbouring cells probed per table.
CELL_WIDTH = 2.0
PROBES = 3
# Target fraction of cells that also contain an unrelated vector.
_RANDOM_COLLISION_RATE = 0.02
_TRIALS = 4000
_TABLE_BITS = 10


def _shortest_vectors() -> np.ndarray:
    """Return the 240 root vectors of E8, one per facet of the origin's Voronoi cell."""
    integer_points = np.array(list(product((-1.0, 0.0, 1.0), repeat=8)))
    half_integer_points = np.array(list(product((-0.5, 0.5), repeat=8)))
    points = np.concatenate([integer_points, half_integer_points])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


ROOTS = _shortest_vectors()


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Quantize 8-dimensional rows to E8: all integers or all half-integers, with an even sum."""
    ints = _round_to_even_sum(points)
    half_ints = _round_to_even_sum(points - 0.5) + 0.5
    use_ints = ((points - ints) ** 2).sum(axis=1) <= ((points - half_ints) ** 2).sum(
        axis=1
    )
    return np.where(use_ints[:, None], ints, half_ints)


@dataclass(frozen=True)
class LatticeHash:
    """An LSH scheme with ``tables`` hash tables of ``blocks`` 8-dimensional blocks each."""

    tables: int
    blocks: int
    seed: int = 0

    @classmethod
    def plan(
        cls, num_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> LatticeHash:
        """Choose enough blocks to separate ``num_vectors`` vectors and tables to reach ``recall``.

        Recall is measured for pairs with cosine similarity exactly ``threshold`` and is higher
        for closer pairs. It depends only on geometry, so it is estimated from random pairs.
        """
        # Differences between unrelated vectors are normally distributed with this variance, which
        # includes the quantization error of both cells.
        variance = 2 / CELL_WIDTH**2 + 0.143
        cells_per_block = (2 * math.pi * variance) ** 4
        min_cells = num_vectors * (1 + PROBES) / _RANDOM_COLLISION_RATE
        blocks = next(
            blocks for blocks in count(2) if cells_per_block**blocks >= min_cells
        )

        rng = np.random.default_rng(seed)
        left = rng.uniform(0, 2, (_TRIALS, blocks, 8))
        right = left + rng.normal(
            0, math.sqrt(2 - 2 * threshold) / CELL_WIDTH, left.shape
        )
        multipliers = rng.integers(2**64, size=(blocks, 8), dtype=np.uint64)
        left_hashes = _probe_cell_hashes(left, multipliers)
        right_hashes = _probe_cell_hashes(right, multipliers)
        collisions = left_hashes[:, :, None] == right_hashes[:, None]
        recall_per_table = np.clip(collisions.any(axis=(1, 2)).mean(), 1 / _TRIALS, 0.9)
        tables = math.ceil(math.log(1 - recall) / math.log(1 - recall_per_table))
        if tables > 2**_TABLE_BITS:
            raise ValueError(
                f"a recall of {recall} at cosine {threshold} takes {tables} tables"
            )
        return cls(tables, blocks, seed)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by ``[vector, table, probe]``; see `get_table_index`.

        Inputs are rounded to multiples of powers of two. This makes every sum exact, so a vector
        gets the same keys on every machine, regardless of the other vectors in the batch.
        """
        projections, shifts, multipliers = _generate_hash_params(
            self, unit_vectors.shape[1]
        )
        projected = (
            np.rint(unit_vectors * 2**20) / 2**20 @ projections + shifts
        ).reshape(len(unit_vectors), self.tables, self.blocks, 8)
        keys = np.empty((len(unit_vectors), self.tables, 1 + PROBES), np.uint64)
        for table in range(self.tables):
            cell_hashes = _probe_cell_hashes(projected[:, table], multipliers)
            keys[:, table] = (cell_hashes >> _TABLE_BITS << _TABLE_BITS) | table
        return keys.view(np.int64)


def get_table_index(key: int) -> int:
    return key % 2**_TABLE_BITS


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers; if the sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    worst_dims = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, worst_dims] += np.where(
        errors[np.arange(len(odd_rows)), worst_dims] < 0, -1, 1
    )
    return rounded


def _probe_cell_hashes(points: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Hash each vector's own cell, then its probed neighbours, given ``points[vector, block]``."""

    def to_integer_coords(coordinates: np.ndarray) -> np.ndarray:
        return (2 * coordinates).astype(np.int64).view(np.uint64)

    flat_points = points.reshape(-1, 8)
    centres = nearest_lattice_points(flat_points)
    # The hash is linear, so moving to a given neighbour adds the same delta from any cell.
    base_hashes = (
        to_integer_coords(centres).reshape(len(points), -1) @ multipliers.ravel()
    )
    hash_deltas = (multipliers @ to_integer_coords(ROOTS).T).ravel()
    probe_scores = ((flat_points - centres) @ ROOTS.T).reshape(len(points), -1)
    cell_hashes = [base_hashes]
    for _ in range(PROBES):
        nearest_facets = probe_scores.argmax(axis=1)
        probe_scores[np.arange(len(points)), nearest_facets] = -np.inf
        cell_hashes.append(base_hashes + hash_deltas[nearest_facets])
    return np.stack(cell_hashes, axis=1)


@cache
def _generate_hash_params(
    lsh: LatticeHash, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate projections, shifts and hash multipliers, seeded separately per dimensionality."""
    rng = np.random.default_rng([lsh.seed, dimensions])
    output_dims = lsh.tables * lsh.blocks * 8
    projections = (
        np.rint(rng.normal(0, 2**12 / CELL_WIDTH, (dimensions, output_dims))) / 2**12
    )
    shifts = rng.integers(2**21, size=output_dims) / 2**20
    return (
        projections,
        shifts,
        rng.integers(2**64, size=(lsh.blocks, 8), dtype=np.uint64),
    )
