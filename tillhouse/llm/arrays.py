"""NumPy helpers for ragged arrays: many short sequences stored as a flat array plus offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash with full avalanche, to uint64 values."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent sequence index for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for each target; return match indices in ``targets`` and ``sorted_values``."""
    positions = np.searchsorted(sorted_values, targets)
    match_indices = np.flatnonzero(positions < len(sorted_values))
    match_indices = match_indices[
        sorted_values[positions[match_indices]] == targets[match_indices]
    ]
    return match_indices, positions[match_indices]


def common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix of two arrays."""
    length = min(len(left), len(right))
    mismatches = left[:length] != right[:length]
    return int(mismatches.argmax()) if mismatches.any() else length


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or 0 for null."""
    return pc.binary_length(strings).fill_null(0).to_numpy().astype(np.int64)


def concat_bytes(strings: pa.Array) -> bytes:
    """Concatenate the bytes of all strings. The input must not contain nulls."""
    single_list = list_array(np.array([0, len(strings)]), strings.cast(pa.binary()))
    return pc.binary_join(single_list, b"")[0].as_py()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_uint32_bytes(lists: pa.Array) -> pa.Array:
    """Pack each list into one binary value of little-endian unsigned 32-bit integers."""
    values = lists.flatten().to_numpy().astype("<u4")
    offsets = (4 * lengths_to_offsets(list_lengths(lists))).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )
