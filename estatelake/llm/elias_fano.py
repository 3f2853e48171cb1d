"""Elias-Fano coding of rising integer sequences, with constant-size select samples."""

from __future__ import annotations

import struct

import numpy as np

#: One in so many values has the place of its high bit stored.
SAMPLE = 512


def encoded(values: np.ndarray) -> bytes:
    """Code non-negative integers in rising order in about 2 + log2(last / count) bits each.

    Each value's low bits are stored as they are. Its high bits are the number
    of zeros before its one in a bit string; samples tell where some ones lie.
    """
    values = np.asarray(values, np.uint64)
    n, last = len(values), int(values[-1]) if len(values) else 0
    width = max(0, (last // n).bit_length() - 1) if n else 0
    low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    places = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
    high[places] = 1
    parts = [np.packbits(low.astype(np.uint8).reshape(-1), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes(),
             places[::SAMPLE].astype("<u4" if len(high) < 2**32 else "<u8").tobytes()]
    return struct.pack("<QB3Q", n, width, *map(len, parts)) + b"".join(parts)


class EliasFano:
    """Reads a coded sequence; ``self[i]`` decodes one value, ``all()`` every one."""

    HEAD = struct.calcsize("<QB3Q")

    def __init__(self, data: bytes, at: int = 0):
        self.n, self.width, *sizes = struct.unpack_from("<QB3Q", data, at)
        at += self.HEAD
        self.low, self.high, samples = (np.frombuffer(data, np.uint8, size, at + sum(sizes[:k])) for k, size in enumerate(sizes))
        self.samples = samples.view("<u4" if len(self.high) * 8 < 2**32 else "<u8")
        self.end = at + sum(sizes)

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """Place of the high bit of value ``i``, from the sample before it."""
        place, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        first = place // 8
        ones = np.flatnonzero(np.unpackbits(self.high[first:first + SAMPLE], bitorder="little")) + first * 8
        ones = ones[ones >= place]
        while left >= len(ones):
            left -= len(ones)
            first += SAMPLE
            ones = np.flatnonzero(np.unpackbits(self.high[first:first + SAMPLE], bitorder="little")) + first * 8
        return int(ones[left])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        start = i * self.width
        bits = np.unpackbits(self.low[start // 8:(start + self.width + 7) // 8], bitorder="little")[start % 8:start % 8 + self.width]
        return ((self.select(i) - i) << self.width) | sum(int(bit) << k for k, bit in enumerate(bits))

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        high = (ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.width)
        bits = np.unpackbits(self.low, count=self.n * self.width, bitorder="little").reshape(self.n, self.width).astype(np.uint64)
        return (high | (bits << np.arange(self.width, dtype=np.uint64)).sum(1, dtype=np.uint64)).astype(np.int64)
