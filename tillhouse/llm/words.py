"""Vectorized word tokenization and hashing for text columns."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    byte_lengths,
    concat_bytes,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)


def _byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Word byte classes. Each includes all non-ASCII bytes, so multi-byte characters are never split.
NOT_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = _byte_class(rb"[0-9a-z\x80-\xFF]")
LETTERS = _byte_class(rb"[a-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
PADDING = b"\n" * 8


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into ASCII-lowercased words, indexed across the whole batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` starts at byte ``text_starts[t]`` and
    spans word indices ``offsets[t]`` to ``offsets[t + 1]`` (exclusive). A null text has no words.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, byte_class: bytes) -> TokenizedTexts:
        lines = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data = concat_bytes(lines).lower() + PADDING
        in_word = np.frombuffer(data.translate(byte_class), np.bool_)
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        text_starts = lengths_to_offsets(byte_lengths(lines))
        return cls(
            data, starts, ends, text_starts, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across processes."""
        lengths = self.ends - self.starts
        hashes = mix64(leading_bytes(self.data, self.starts, lengths)) + lengths.view(
            np.uint64
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_indices] - 1) // 8
        word_idx = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_idx = concat_ranges(1, extra_chunk_counts)
        chunks = leading_bytes(
            self.data,
            self.starts[word_idx] + 8 * chunk_idx,
            lengths[word_idx] - 8 * chunk_idx,
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(mix64(chunks) + chunk_idx.view(np.uint64) * GOLDEN_GAMMA),
        )
        return mix64(hashes)

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as a binary array."""
        lengths = self.ends[word_indices] - self.starts[word_indices]
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[word_indices], lengths)
        ]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(word_indices), buffers)

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the given spans of consecutive words, each joined by single spaces."""
        spans = list_array(
            lengths_to_offsets(lengths),
            self.spelled(concat_ranges(start_indices, lengths)),
        )
        return pc.binary_join(spans, pa.scalar(b" ", pa.large_binary()))


def leading_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to 8 bytes at each start offset as a uint64. ``data`` must end with `PADDING`."""
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete sliding window (n-gram) of ``length`` words."""
    window_count = max(len(word_hashes) - length + 1, 0)
    hashes = word_hashes[:window_count].copy()
    for offset in range(1, length):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + window_count]
    return hashes
