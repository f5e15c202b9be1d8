"""A static lookup table on a minimal perfect hash, as plain numpy arrays.

Keys are hashed into a bit array; positions hit by exactly one key are set, and
the other keys go on to the next, smaller level.  The rank of a key's set bit is
its index, so values lie in arrays without gaps and the keys themselves need not
be stored: a second hash of the key beside its value tells strangers apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEVELS = 40
BITS_PER_KEY = 2


def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & (2**64 - 1))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x94D049BB133111EB)
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


@dataclass
class HashTable:
    """``sizes``: bits per level; ``bits``: all levels, packed; ``check`` and
    ``value``: by index."""

    sizes: np.ndarray
    bits: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @staticmethod
    def build(keys: np.ndarray, check: np.ndarray, value: np.ndarray) -> HashTable:
        """Build from distinct uint64 ``keys``."""
        sizes, levels, order = [], [], []
        left = np.arange(len(keys))
        while len(left):
            if len(sizes) == LEVELS:
                raise ValueError("keys of a lookup table must be distinct")
            size = -(-len(left) * BITS_PER_KEY // 8) * 8
            at = _position(keys[left], len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            placed = alone[at]
            order.append(left[placed][np.argsort(at[placed])])
            levels.append(np.packbits(alone))
            sizes.append(size)
            left = left[~placed]
        index = np.concatenate(order) if order else left
        bits = np.concatenate(levels) if levels else np.zeros(0, np.uint8)
        return HashTable(np.array(sizes, np.int64), bits, check[index], value[index])

    def find(self, keys: np.ndarray, check: np.ndarray) -> np.ndarray:
        """Index of each key, or -1 for keys that are not in the table."""
        bits = np.unpackbits(self.bits).astype(bool)
        rank = np.cumsum(bits) - 1
        found = np.full(len(keys), -1, np.int64)
        left, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + _position(keys[left], level, int(size))
            hit = bits[at]
            found[left[hit]] = rank[at[hit]]
            left, base = left[~hit], base + int(size)
        known = found >= 0
        known[known] = self.check[found[known]] == check[known]
        found[~known] = -1
        return found
