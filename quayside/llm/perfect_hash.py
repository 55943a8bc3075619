"""Minimal perfect hashing: numbers 0 to n - 1 for n distinct keys, at a few bits a key.

Keys are hashed to the places of a table a little larger than their number. Those alone at their
place are settled there, and the others go on to a smaller table with another hash. A key's number
is the count of settled places before its own. A key that was not among those hashed also gets
some number, or none, so each number's key is kept to tell.
"""

from __future__ import annotations

import numpy as np

from quayside.llm.words import mix

SPACE = 1.5


class PerfectHash:
    """Built from distinct unsigned 64-bit keys; ``keys`` has them by their number."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.before: list[np.ndarray] = []
        settled, left = [], keys.astype(np.uint64)
        while len(left):
            at = self._place(left, len(self.levels), int(len(left) * SPACE) + 1)
            alone = np.bincount(at, minlength=int(len(left) * SPACE) + 1) == 1
            first = sum(map(len, settled))
            self.levels.append(alone)
            self.before.append((np.cumsum(alone) - alone + first).astype(np.int32))
            done = alone[at]
            settled.append(left[done][np.argsort(at[done])])
            left = left[~done]
        self.keys = np.concatenate(settled) if settled else left

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys + seed) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for those that were not hashed."""
        out = np.full(len(keys), -1)
        left = np.arange(len(keys))
        keys = keys.astype(np.uint64)
        for level, (alone, before) in enumerate(zip(self.levels, self.before)):
            at = self._place(keys[left], level, len(alone))
            hit = alone[at]
            out[left[hit]] = before[at[hit]]
            left = left[~hit]
        found = out >= 0
        found[found] = self.keys[out[found]] == keys[found]
        return np.where(found, out, -1)
