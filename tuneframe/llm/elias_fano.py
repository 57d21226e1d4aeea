"""Ascending numbers in little space, with access to any one of them.

Elias-Fano coding splits each of n numbers below u into its low log2(u / n) bits,
stored as they are, and the rest, stored as gaps in one bit string. That takes
about two bits a number beyond the low ones. The place of every 256th set bit
lets `select` find a number by counting bits in a short stretch.
"""

from __future__ import annotations

import struct

import numpy as np

STEP = 256  # numbers between two recorded places
_HEAD = struct.Struct("<QBQ")  # count, low bits a number, bytes of the gap string


def _low_width(count: int, most: int) -> int:
    return max((most // max(count, 1)).bit_length() - 1, 0)


def pack(values: np.ndarray) -> bytes:
    """Code ascending unsigned numbers; repeats are allowed."""
    values = np.ascontiguousarray(values, np.uint64)
    count = len(values)
    width = _low_width(count, int(values[-1]) if count else 0)
    low = np.zeros((count, width), np.uint8)
    for bit in range(width):
        low[:, bit] = (values >> np.uint64(bit)) & np.uint64(1)
    places = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    gaps = np.zeros(int(places[-1]) + 1 if count else 0, np.uint8)
    gaps[places] = 1
    gaps = np.packbits(gaps, bitorder="little")
    return b"".join([_HEAD.pack(count, width, len(gaps)), places[::STEP].astype("<u4").tobytes(), gaps.tobytes(),
                     np.packbits(low.reshape(-1), bitorder="little").tobytes()])


class EliasFano:
    """Reads what `pack` wrote."""

    def __init__(self, data: bytes):
        self._count, self._width, size = _HEAD.unpack_from(data)
        records = -(-self._count // STEP)
        self._places = np.frombuffer(data, "<u4", records, _HEAD.size)
        self._gaps = np.frombuffer(data, np.uint8, size, _HEAD.size + 4 * records)
        self._low = np.frombuffer(data, np.uint8, -(-self._count * self._width // 8), _HEAD.size + 4 * records + size)

    def __len__(self) -> int:
        return self._count

    def select(self, index: int) -> int:
        """The number at `index`, from a short stretch of the bit string."""
        if not 0 <= index < self._count:
            raise IndexError(index)
        place, left = int(self._places[index // STEP]), index % STEP
        at = place // 8
        window = np.unpackbits(self._gaps[at:at + 64], bitorder="little")
        window[:place % 8] = 0
        while (found := int(window.sum())) <= left:
            left -= found
            at += 64
            window = np.unpackbits(self._gaps[at:at + 64], bitorder="little")
        high = at * 8 + int(np.flatnonzero(window)[left]) - index
        first = index * self._width
        bits = np.unpackbits(self._low[first // 8:(first + self._width + 7) // 8], bitorder="little")
        low = sum(int(bit) << k for k, bit in enumerate(bits[first % 8:first % 8 + self._width]))
        return (high << self._width) | low

    def values(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The numbers from `start` to before `stop`, at once."""
        stop = self._count if stop is None else min(stop, self._count)
        if stop <= start:
            return np.zeros(0, np.uint64)
        record = start // STEP
        begin = int(self._places[record]) // 8
        last = stop // STEP + 1
        end = int(self._places[last]) // 8 + 1 if last < len(self._places) else len(self._gaps)
        ones = np.flatnonzero(np.unpackbits(self._gaps[begin:end], bitorder="little")) + begin * 8
        ones = ones[np.searchsorted(ones, int(self._places[record])):][start - record * STEP:][:stop - start]
        out = (ones - np.arange(start, stop)).astype(np.uint64) << np.uint64(self._width)
        if self._width:
            first = start * self._width
            bits = np.unpackbits(self._low[first // 8:-(-stop * self._width // 8)], bitorder="little")[first % 8:]
            bits = bits[:(stop - start) * self._width].reshape(-1, self._width)
            for bit in range(self._width):
                out |= bits[:, bit].astype(np.uint64) << np.uint64(bit)
        return out
