"""Encode texts with a tokenizer by their distinct units.

Words recur, and a tokenizer that never joins characters across certain places
gives each unit between them the same ids wherever it stands. So every task
sends each distinct unit to the tokenizer once and puts texts together from the
answers, which is several times faster than encoding whole texts.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from estatelake.llm.wordhash import SPACE, text_bytes, word_hashes

#: Units that the tokenizer gets at once; each of its answers takes far more memory than the ids in it.
UNITS_AT_ONCE = 10_000


def _kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    for c in range(128):
        kinds[c] = _ALNUM * chr(c).isalnum() + _MARK * (32 < c < 127 and not chr(c).isalnum() and chr(c) != "'")
    kinds[SPACE] = _SPACE
    # Last and first bytes of further white space in UTF-8; some belong to other characters as well.
    kinds[[0x1C, 0x1D, 0x1E, 0x1F]] = _ODD
    kinds[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = _TAIL
    kinds[[0xC2, 0xE1, 0xE2, 0xE3]] = _LEAD
    return kinds


_SPACE, _MARK, _ALNUM, _ODD, _TAIL, _LEAD = (1 << k for k in range(6))
KINDS = _kinds()


def byte_level_cuts(raw: np.ndarray) -> np.ndarray:
    """Places where a byte-level tokenizer with the usual split pattern always starts anew.

    They lie before white space that follows other characters, and before a mark
    that follows an ASCII letter or digit. Characters that may be white space
    beyond ASCII have no such place after them.
    """
    kinds = KINDS[raw]
    blank = kinds & (_SPACE | _ODD) > 0
    tail, lead = kinds & _TAIL > 0, kinds & _LEAD > 0
    blank[1:] |= tail[1:] & lead[:-1]
    blank[2:] |= tail[2:] & lead[:-2]
    cuts = np.zeros(len(raw), bool)
    cuts[1:] = ((kinds[1:] & _SPACE > 0) & ~blank[:-1]) | ((kinds[1:] & _MARK > 0) & (kinds[:-1] & _ALNUM > 0))
    return cuts


def vocabulary_cuts(pieces: list[bytes]) -> Callable[[np.ndarray], np.ndarray]:
    """Places between two bytes that stand side by side in no piece, so that no token goes across."""
    apart = np.ones((256, 256), bool)
    for piece in pieces:
        apart[list(piece[:-1]), list(piece[1:])] = False
    apart[:, 0x80:0xC0] = False  # within a character
    flat = apart.reshape(-1)

    def cuts(raw: np.ndarray) -> np.ndarray:
        return np.concatenate(([False], flat[(raw[:-1].astype(np.uint16) << np.uint16(8)) | raw[1:]]))

    return cuts


class UnitEncoder:
    """Encodes batches of texts; ``encode`` gives the ids of each of some strings."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], cuts: Callable[[np.ndarray], np.ndarray] | None, most_units: int = 2_000_000):
        self.encode, self.cuts, self.most_units = encode, cuts, most_units
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        raw, offsets = text_bytes(texts)
        size = int(offsets[-1])
        begins = self.cuts(raw)[:size] if self.cuts else np.zeros(size, bool)
        begins[offsets[:-1][offsets[:-1] < size]] = True
        starts = np.flatnonzero(begins)
        if not len(starts):
            return self.ids[:0], np.zeros(len(texts), np.int64)
        lengths = np.diff(np.append(starts, size))
        unit, hashes = pd.factorize(word_hashes(raw, starts, lengths))
        first = np.empty(len(hashes), np.int64)
        first[unit[::-1]] = np.arange(len(unit))[::-1]
        if len(self.hashes) > self.most_units:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(at, len(self.hashes) - 1)] != hashes
        if new.any():
            data = raw.tobytes()
            units = [data[a:a + n].decode() for a, n in zip(starts[first[new]].tolist(), lengths[first[new]].tolist())]
            found = [ids for k in range(0, len(units), UNITS_AT_ONCE) for ids in self.encode(units[k:k + UNITS_AT_ONCE])]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            known = len(self.starts) - 1
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            order = np.argsort(hashes[new])
            self.places = np.insert(self.places, at[new][order], known + order)
            self.hashes = np.insert(self.hashes, at[new][order], hashes[new][order])
            at = np.searchsorted(self.hashes, hashes)
        place = self.places[at][unit]
        counts = (self.starts[1:] - self.starts[:-1])[place]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(self.starts[place] - (ends - counts), counts) + np.arange(int(ends[-1]))]
        total = np.concatenate(([0], ends))
        return ids, np.diff(total[np.searchsorted(starts, offsets)])
