"""A file format that bit-packs token ids at the minimum bit width for the vocabulary.

All numbers are little-endian, and ids are stored least significant bit first::

    blocks    packed ids; blocks are byte-aligned and all but the last contain block_ids ids
    offsets   uint64 start offset of each block, followed by the end offset of the last block
    footer    uint64 number of ids, uint32 block_ids, uint32 bits per id, 8 bytes "TOKBITS1"

Any range of ids can be read by fetching only the blocks that contain it.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np

from tillhouse.llm.words import PADDING, leading_bytes

BLOCK_IDS = 2**16
MAGIC = b"TOKBITS1"
_FOOTER = struct.Struct("<QII8s")


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to store any id below ``vocabulary_size``."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids contiguously at ``bits`` bits each, zero-padding the last byte."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 2**bits:
        raise ValueError(
            f"ids from {ids.min()} to {ids.max()} do not fit in {bits} bits"
        )
    # A group of 64 ids fills a whole number of words, so each lane has a fixed word and shift.
    lanes = (
        np.pad(ids, (0, -len(ids) % 64)).reshape(-1, 64).T.astype(np.uint64, order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * bits, 64)
        words[word_idx] |= lane << shift
        if shift + bits > 64:
            words[word_idx + 1] |= lane >> (64 - shift)
    return words.T.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """Unpack ``count`` ids beginning at index ``start``."""
    bit_offsets = np.arange(start * bits, (start + count) * bits, bits)
    words = leading_bytes(packed + PADDING, bit_offsets >> 3, 8)
    return ((words >> (bit_offsets & 7).view(np.uint64)) & (2**bits - 1)).astype(
        np.uint32
    )


class PackedWriter:
    """Streams ids to a file, buffering less than one block between writes."""

    def __init__(self, stream: BinaryIO, bits: int, block_ids: int = BLOCK_IDS):
        self.count = 0
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._offsets = [0]
        self._held = np.zeros(0, np.int32)

    def write(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        self._held = np.concatenate([self._held, ids])
        while len(self._held) >= self._block_ids:
            self._write_block()

    def close(self) -> None:
        if len(self._held):
            self._write_block()
        self._stream.write(np.array(self._offsets, "<u8").tobytes())
        self._stream.write(_FOOTER.pack(self.count, self._block_ids, self._bits, MAGIC))
        self._stream.close()

    def _write_block(self) -> None:
        block, self._held = np.split(self._held, [self._block_ids])
        packed = pack(block, self._bits)
        self._stream.write(packed)
        self._offsets.append(self._offsets[-1] + len(packed))


class PackedReader:
    """Provides random access to the ids in a bit-packed file."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        size = stream.seek(0, 2)
        footer = self._bytes(max(size - _FOOTER.size, 0), size)
        if len(footer) < _FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("not a complete file of packed token ids")
        self.count, self._block_ids, self.bits, _ = _FOOTER.unpack(footer)
        num_blocks = -(-self.count // self._block_ids)
        table_end = size - _FOOTER.size
        offset_table = self._bytes(table_end - 8 * (num_blocks + 1), table_end)
        self._offsets = np.frombuffer(offset_table, "<u8").tolist()

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids beginning at index ``start``."""
        if not 0 <= start <= start + count <= self.count:
            raise IndexError(f"ids {start} to {start + count} of {self.count}")
        ids, num_read = np.empty(count, np.uint32), 0
        while num_read < count:
            block_idx, start_in_block = divmod(start + num_read, self._block_ids)
            chunk_size = min(count - num_read, self._block_ids - start_in_block)
            packed = self._bytes(self._offsets[block_idx], self._offsets[block_idx + 1])
            ids[num_read : num_read + chunk_size] = unpack(
                packed, self.bits, start_in_block, chunk_size
            )
            num_read += chunk_size
        return ids

    def _bytes(self, start: int, end: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(end - start)
