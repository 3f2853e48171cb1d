"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

Words are runs of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
UTF-8 keeps those bytes out of multi-byte characters, so the byte view finds
the same words as the pattern does on characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LONG_WORD = 512
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def factors(count: int) -> np.ndarray:
    """Odd random multipliers by position; the same for every call."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)


@dataclass
class Words:
    """Words of some documents: document ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``length`` words, and whether it stays in one document.

        Run ``i`` starts at word ``i``.
        """
        n = len(self.hashes)
        if n < length:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        total = np.zeros(n - length + 1, np.uint64)
        for at, factor in enumerate(factors(length)):
            total += self.hashes[at:n - length + 1 + at] * factor
        end = np.repeat(self.first[1:], np.diff(self.first))[:n - length + 1]
        return mix(total), np.arange(n - length + 1) + length <= end


def text_blocks(batch: pa.RecordBatch, column: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``most_bytes`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        done = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + most_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


@dataclass
class Places:
    """Where the words of some documents lie: ``raw`` holds all texts and eight spare bytes."""

    raw: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of every text; null counts as empty. ``lower`` folds A-Z only."""
    found = word_places(texts, lower)
    return Words(word_hashes(found.raw, found.starts, found.lengths), found.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts with eight spare ones at the end, and where each text starts; null is empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    offsets = np.zeros(1, np.int64)
    if len(texts):
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    raw = np.zeros(size + 8, np.uint8)
    if size:
        raw[:size] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return raw, offsets - offsets[0]


def word_places(texts: pa.Array, lower: bool = False, between: np.ndarray = SPACE) -> Places:
    """Find the words of every text: runs of bytes that ``between`` doesn't mark."""
    raw, offsets = text_bytes(texts)
    size = int(offsets[-1])
    if lower:
        raw = LOWER[raw]
    solid = ~between[raw[:size]]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    # A text's first and last byte are borders, whatever stands next to them in the column.
    heads = offsets[:-1][offsets[:-1] < size]
    begins[heads] |= solid[heads]
    tails = heads[heads > 0] - 1
    ends[tails] |= solid[tails]
    starts = np.flatnonzero(begins)
    return Places(raw, starts, np.flatnonzero(ends) + 1 - starts, np.searchsorted(starts, offsets))


def word_hashes(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the words at ``starts``, eight bytes at a time; ``raw`` has eight spare bytes at its end."""
    eight = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    hashes = lengths.astype(np.uint64) * GOLDEN
    rows, at = np.arange(len(starts)), 0
    while len(rows) and at < LONG_WORD:
        left = lengths[rows] - at
        part = eight[starts[rows] + at]
        short = left < 8
        part[short] &= (np.uint64(1) << (left[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        hashes[rows] = mix(hashes[rows] ^ part) + GOLDEN
        at += 8
        rows = rows[left > 8]
    for row in rows:
        word = raw[starts[row]:starts[row] + lengths[row]].tobytes()
        hashes[row] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return hashes
