"""Minimal perfect hashing: n distinct keys take the places 0 to n-1.

Each level hashes the keys left over into twice as many bits and keeps the bits
that exactly one key hits; the others go on to the next level. A key's place is
the number of kept bits before its own. About four bits a key are stored, beside
the keys themselves, by which a foreign key is told apart.
"""

from __future__ import annotations

import numpy as np


def mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """Unsigned 64-bit keys scrambled, differently for each salt."""
    x = keys + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) % 2**64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Places for distinct unsigned 64-bit keys."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, before = keys, 0
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            bit = mixed(left, len(self.levels)) % np.uint64(size)
            hits = np.bincount(bit.astype(np.int64), minlength=size)
            words = np.packbits(hits == 1, bitorder="little").view("<u8")
            counts = np.bitwise_count(words).astype(np.int64)
            self.levels.append((words, before + np.cumsum(counts) - counts))
            before += int(counts.sum())
            left = left[hits[bit.astype(np.int64)] != 1]
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._places(keys)] = keys

    def _places(self, keys: np.ndarray) -> np.ndarray:
        places, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (words, before) in enumerate(self.levels):
            bit = mixed(keys[open_], level) % np.uint64(64 * len(words))
            word, shift = words[(bit >> np.uint64(6)).astype(np.int64)], bit & np.uint64(63)
            hit = (word >> shift) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            places[open_[hit]] = before[(bit >> np.uint64(6)).astype(np.int64)][hit] + lower[hit]
            open_ = open_[~hit]
        return places

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, and -1 for keys that are not in the set."""
        places = self._places(keys)
        known = places >= 0
        known[known] = self.keys[places[known]] == keys[known]
        return np.where(known, places, -1)
