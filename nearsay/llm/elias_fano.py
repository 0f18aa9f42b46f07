"""Elias-Fano encoding of sorted integers in about ``2 + log2(mean gap)`` bits each (Elias 1974, Fano 1971).

The low bits of each value are stored verbatim. The high bits are stored in unary: value ``i``
sets bit ``high + i`` of a bit vector. Locating that bit is a *select* query, backed by a directory
that stores the number of set bits before each block of the vector.

Byte layout (little-endian): value count (u32), block count (u32) and low-bit width (u8); the
directory (u32 per block); the bit vector (32 bytes per block); the low bits.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<IIB")
_BLOCK_BYTES = 32
# Lookup table of the set-bit positions in each byte value, lowest first.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing, possibly empty sequence of unsigned 64-bit integers."""
    values = np.asarray(values, np.uint64)
    count = len(values)
    if not count:
        return _HEADER.pack(0, 0, 0)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the numbers must not descend")
    num_low_bits = min(63, max(0, (int(values[-1]) // count).bit_length() - 1))
    lows = (
        values[:, None] >> np.arange(num_low_bits, dtype=np.uint64) & np.uint64(1)
    ).astype(bool)
    positions = (values >> np.uint64(num_low_bits)).astype(np.int64) + np.arange(count)
    highs = np.zeros((positions[-1] // (8 * _BLOCK_BYTES) + 1, 8 * _BLOCK_BYTES), bool)
    highs.flat[positions] = True
    block_popcounts = highs.sum(axis=1)
    directory = (np.cumsum(block_popcounts) - block_popcounts).astype("<u4")
    packed = (np.packbits(bits, bitorder="little").tobytes() for bits in (highs, lows))
    return b"".join(
        [_HEADER.pack(count, len(highs), num_low_bits), directory.tobytes(), *packed]
    )


class EliasFano:
    """Random-access reader that decodes only the requested values of an encoded sequence."""

    def __init__(self, encoded: bytes) -> None:
        self._count, num_blocks, self._low_bits = _HEADER.unpack_from(encoded)
        body = np.frombuffer(encoded, np.uint8)[_HEADER.size :]
        directory, highs, self._lows = np.split(
            body, [4 * num_blocks, (4 + _BLOCK_BYTES) * num_blocks]
        )
        self._directory = directory.view("<u4")
        self._highs = highs.reshape(num_blocks, _BLOCK_BYTES)

    def __len__(self) -> int:
        return self._count

    def select(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes as unsigned 64-bit integers."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self._count)).any():
            raise IndexError("no such number")
        block = np.searchsorted(self._directory, indexes, side="right") - 1
        rank = indexes - self._directory[block]
        popcounts = np.bitwise_count(self._highs[block])
        is_before = popcounts.cumsum(axis=1, dtype=np.int16) <= rank[:, None]
        byte = is_before.sum(axis=1)
        bit = _SET_BITS[
            self._highs[block, byte],
            rank - (popcounts * is_before).sum(axis=1, dtype=np.int64),
        ]
        high = ((block * _BLOCK_BYTES + byte) * 8 + bit - indexes).astype(np.uint64)

        positions = indexes[:, None] * self._low_bits + np.arange(self._low_bits)
        low_bits = (self._lows[positions // 8] >> positions % 8 & 1).astype(np.uint64)
        low = (low_bits << np.arange(self._low_bits, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return high << np.uint64(self._low_bits) | low
