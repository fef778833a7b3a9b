"""Jaccard similarity join over sorted sets using a trie (prefix tree).

Indexed sets are stored as trie paths, so sets with a common prefix share nodes. All probe sets
traverse the trie together. Each tracks its overlap with the current path, so the overlap is
computed once for all sets under a node. A subtree is pruned for a probe as soon as the probe's
remaining elements, or the longest remaining path, are too few to reach the threshold even with the
smallest set in that subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import (
    common_prefix_length,
    lengths_to_offsets,
    lengths_to_parent_indices,
)


@dataclass(frozen=True)
class _Node:
    """A compressed trie node: its path segment, the sets ending here, and subtree bounds."""

    run: np.ndarray
    ending: np.ndarray
    smallest_set: int
    longest_rest: int
    children: list[_Node] = field(default_factory=list)


def find_similar_pairs(
    elements: np.ndarray,
    offsets: np.ndarray,
    indexed_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (indexed, probe) set pairs with Jaccard similarity of at least ``threshold``.

    Set ``s`` is ``elements[offsets[s]:offsets[s + 1]]`` and must be sorted, distinct and non-empty.
    ``indexed_ids`` and ``probe_ids`` are set indices and may overlap. Self-pairs are excluded.
    """
    pairs = [(indexed_ids[:0], probe_ids[:0])]
    if len(indexed_ids) and len(probe_ids):
        sizes = np.diff(offsets)
        paths = _rank_shared_elements(elements, offsets)
        pairs.extend(
            _search_trie(
                _build_trie(paths, sizes, indexed_ids),
                paths,
                sizes,
                probe_ids,
                threshold,
            )
        )
    left, right = map(np.concatenate, zip(*pairs))
    return left[left != right], right[left != right]


def are_disjoint(
    elements: np.ndarray,
    offsets: np.ndarray,
    left_ids: np.ndarray,
    right_ids: np.ndarray,
) -> np.ndarray:
    """Return whether each pair of sets is disjoint. Paired ids must differ; sets may be empty."""
    ranked_sets = _rank_shared_elements(elements, offsets)
    disjoint = np.ones(len(left_ids), np.bool_)
    for word in _to_bitsets(
        ranked_sets, max(ranks.max(initial=0) for ranks in ranked_sets)
    ).T:
        disjoint &= word[left_ids] & word[right_ids] == 0
    return disjoint


def _rank_shared_elements(
    elements: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Encode each set as dense ranks, dropping elements that occur once and so cannot overlap."""
    _, inverse, counts = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[inverse]
    ranks = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    return np.split(ranks, lengths_to_offsets(is_shared)[offsets[1:-1]])


def _build_trie(
    paths: list[np.ndarray], sizes: np.ndarray, indexed_ids: np.ndarray
) -> _Node:
    """Build a trie whose nodes each cover a range of sorted paths, up to their common prefix."""
    order = np.array(
        sorted(indexed_ids, key=lambda set_id: paths[set_id].astype(">u4").tobytes())
    )
    lengths = np.array([len(paths[set_id]) for set_id in order])
    lcp_lengths = np.array(
        [common_prefix_length(paths[a], paths[b]) for a, b in pairwise(order)]
    )
    roots: list[_Node] = []
    stack = [(roots, 0, len(order), 0)]
    while stack:
        siblings, low, high, parent_depth = stack.pop()
        depth = int(lcp_lengths[low : high - 1].min(initial=lengths[low]))
        child_start = low + np.count_nonzero(lengths[low:high] == depth)
        node = _Node(
            run=paths[order[low]][parent_depth:depth],
            ending=order[low:child_start],
            smallest_set=sizes[order[low:high]].min(),
            longest_rest=lengths[low:high].max() - depth,
        )
        siblings.append(node)
        if child_start < high:
            splits = (
                child_start
                + 1
                + np.flatnonzero(lcp_lengths[child_start : high - 1] == depth)
            )
            for start, end in pairwise([child_start, *splits, high]):
                stack.append((node.children, start, end, depth))
    return roots[0]


def _search_trie(
    root: _Node,
    paths: list[np.ndarray],
    sizes: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    bitsets = _to_bitsets(
        [paths[set_id] for set_id in probe_ids],
        max(path.max(initial=0) for path in paths),
    )
    popcounts = np.bitwise_count(bitsets).astype(np.int32)
    suffix_counts = popcounts.sum(
        axis=1, keepdims=True, dtype=np.int32
    ) - popcounts.cumsum(1, np.int32)
    probe_sizes = sizes[probe_ids]

    def meets_threshold(overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sums - overlap) * threshold.numerator
        )

    all_probes = np.arange(len(probe_ids))
    stack = [(root, all_probes, np.zeros_like(all_probes))]
    while stack:
        node, active, overlap = stack.pop()
        if len(node.run):
            first_word = int(node.run[0]) // 64
            last_word, last_bit = divmod(int(node.run[-1]), 64)
            run_mask = np.zeros(64 * (last_word + 1 - first_word), np.bool_)
            run_mask[node.run - 64 * first_word] = True
            probe_bits = bitsets[active, first_word : last_word + 1]
            intersection = probe_bits & np.packbits(run_mask, bitorder="little").view(
                "<u8"
            )
            overlap = overlap + np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )

            remaining = suffix_counts[active, last_word] + np.bitwise_count(
                probe_bits[:, -1] >> last_bit >> 1
            )
            max_overlap = overlap + np.minimum(remaining, node.longest_rest)
            is_candidate = meets_threshold(
                max_overlap, probe_sizes[active] + node.smallest_set
            )
            active, overlap = active[is_candidate], overlap[is_candidate]
        if len(active):
            if len(node.ending):
                size_sums = sizes[node.ending, None] + probe_sizes[active]
                set_indices, probe_indices = np.nonzero(
                    meets_threshold(overlap, size_sums)
                )
                yield node.ending[set_indices], probe_ids[active[probe_indices]]
            stack.extend((child, active, overlap) for child in node.children)


def _to_bitsets(sets: list[np.ndarray], max_rank: int) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per rank up to ``max_rank``."""
    num_words = max_rank // 64 + 1
    ranks = np.concatenate(sets)
    word_indices = (
        lengths_to_parent_indices([len(s) for s in sets]) * num_words + ranks // 64
    )
    bitsets = np.zeros(len(sets) * num_words, np.uint64)
    np.add.at(bitsets, word_indices, np.uint64(1) << (ranks % 64).astype(np.uint64))
    return bitsets.reshape(len(sets), num_words)
