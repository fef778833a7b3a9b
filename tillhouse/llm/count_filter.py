"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom Filter Language Models").

Counts are quantized to levels on a logarithmic scale, and a key at level ``n`` is inserted as the
``n`` events (key, 1) ... (key, n). A lookup probes these events in order until the first miss.
Levels are therefore never underestimated, and the probability of overestimating by ``d`` decays
exponentially in ``d``. Most n-grams are rare, so each takes about two bytes.

The filter is range-partitioned by key into independent segments, each sized for its own events,
so that tasks can build and probe them separately. Odd keys represent unigrams, whose exact counts
are stored alongside the filter.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import GOLDEN_GAMMA, find_sorted, mix64, lengths_to_offsets

# An event sets four bits in each of two words. This density gives a 1 in 400 false positive rate.
BITS_PER_EVENT = 14
_WORDS_PER_EVENT = 2
_BITS_PER_WORD = 4

# Minimum count for each level, starting at level 1; each is about 1.5x the previous one.
LEVEL_STARTS = np.unique(np.ceil(1.5 ** np.arange(100)).astype(np.int64))
# Representative count for each level, starting at level 0.
LEVEL_COUNTS = np.concatenate(
    [[0], np.sqrt(LEVEL_STARTS[:-1] * (LEVEL_STARTS[1:] - 1.0))]
)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(LEVEL_STARTS, counts, side="right")


def assign_segments(keys: np.ndarray, segments: int) -> np.ndarray:
    """Assign each key to a segment by partitioning the key space into equal ranges."""
    return ((keys >> 32) * segments >> 32).view(np.int64)


class Segment(NamedTuple):
    """A serialized filter segment, with arrays stored as little-endian 64-bit integers."""

    segment: int
    bits: bytes
    word_keys: bytes
    word_counts: bytes

    @classmethod
    def build(cls, segment_id: int, keys: np.ndarray, counts: np.ndarray) -> Segment:
        """Build a segment from sorted, distinct keys and their counts."""
        levels = quantize_counts(counts)
        bits = np.zeros(levels.sum() * BITS_PER_EVENT // 64 + 1, "<u8")
        active = np.arange(len(keys))
        for level in range(1, levels.max(initial=0) + 1):
            active = active[levels[active] >= level]
            for word_idx, mask in _compute_bit_masks(
                keys[active], level, np.uint64(len(bits))
            ):
                np.bitwise_or.at(bits, word_idx, mask)
        is_unigram = keys % 2 == 1
        unigram_arrays = keys[is_unigram].astype("<u8"), counts[is_unigram].astype(
            "<i8"
        )
        return cls(
            segment_id, bits.tobytes(), *(array.tobytes() for array in unigram_arrays)
        )


@dataclass(frozen=True)
class CountFilter:
    """A fully or partly loaded filter; ``present`` segments begin at the offsets in ``starts``."""

    segments: int
    present: np.ndarray
    starts: np.ndarray
    bits: np.ndarray
    word_keys: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def assemble(cls, segments: int, stored_segments: Iterable[Segment]) -> CountFilter:
        """Load segments, which must be in ascending order, without keeping a second copy."""
        present = []
        sizes = []
        bits = bytearray()
        keys = bytearray()
        counts = bytearray()
        for segment in stored_segments:
            present.append(segment.segment)
            sizes.append(len(segment.bits) // 8)
            bits += segment.bits
            keys += segment.word_keys
            counts += segment.word_counts
        return cls(
            segments,
            np.array(present, np.int64),
            lengths_to_offsets(np.array(sizes, np.int64)),
            np.frombuffer(bits, "<u8"),
            np.frombuffer(keys, "<u8"),
            np.frombuffer(counts, "<i8"),
        )

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's level using membership probes; 0 if the key is not found."""
        levels = np.zeros(len(keys), np.uint8)
        active, segment_idx = find_sorted(
            self.present, assign_segments(keys, self.segments)
        )
        sizes = np.diff(self.starts).view(np.uint64)
        level = 1
        while len(active) and level < len(LEVEL_COUNTS):
            found = np.ones(len(active), np.bool_)
            for word_idx, mask in _compute_bit_masks(
                keys[active], level, sizes[segment_idx]
            ):
                found &= self.bits[self.starts[segment_idx] + word_idx] & mask == mask
            active = active[found]
            segment_idx = segment_idx[found]
            levels[active] = level
            level += 1
        return levels

    def exact_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the exact count of each unigram key, and 0 for all other keys."""
        counts = np.zeros(len(keys), np.int64)
        unigram_idx = np.flatnonzero(keys & 1)
        found, positions = find_sorted(self.word_keys, keys[unigram_idx])
        counts[unigram_idx[found]] = self.word_counts[positions]
        return counts


def _compute_bit_masks(
    keys: np.ndarray, level: int, num_words: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash each event to word indices and bit masks in a segment of ``num_words`` 64-bit words."""
    probes = []
    for hash_idx in range(_WORDS_PER_EVENT):
        salt = (level * _WORDS_PER_EVENT + hash_idx) * int(GOLDEN_GAMMA) % 2**64
        hashes = mix64(keys + np.uint64(salt))
        mask = np.zeros(len(keys), np.uint64)
        for bit in range(_BITS_PER_WORD):
            mask |= np.uint64(1) << (hashes >> 6 * bit & 63)
        probes.append((((hashes >> 32) * num_words >> 32).view(np.int64), mask))
    return probes
