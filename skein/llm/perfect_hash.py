"""Minimal perfect hashing: number n known keys from 0 to n - 1 with a few bits a key.

Keys are thrown into a bit array of twice their number.  A key that falls alone
sets its bit; the others try the next, smaller array.  A key's number is the
count of set bits before its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from skein.llm.words import mixed

_STEP = 0x9E3779B97F4A7C15


def _place(keys: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    return (mixed(keys.astype(np.uint64) ^ np.uint64(_STEP * (level + 1) % 2**64)) % np.asarray(size, np.uint64)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[list[int], bytes]:
    """The sizes of the bit arrays, in bits, and the arrays end to end, for distinct keys below 2**63."""
    sizes, arrays = [], []
    while len(keys):
        sizes.append(-(-2 * len(keys) // 64) * 64)
        place = _place(keys, len(sizes) - 1, sizes[-1])
        alone = np.bincount(place, minlength=sizes[-1]) == 1
        arrays.append(np.packbits(alone, bitorder="little").tobytes())
        keys = keys[~alone[place]]
    return sizes, b"".join(arrays)


@dataclass
class PerfectHash:
    """Functions built for separate parts of the keys, as one; the numbers of part 0 come first, then those of part 1 and so on."""

    sizes: np.ndarray
    offsets: np.ndarray
    bits: np.ndarray
    before: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[tuple[list[int], bytes]]) -> PerfectHash:
        levels = max([1, *(len(sizes) for sizes, _ in parts)])
        sizes = np.array([[*s, *[0] * (levels - len(s))] for s, _ in parts], np.int64).reshape(-1, levels)
        ends = np.cumsum(sizes.ravel()).reshape(sizes.shape)
        bits = np.frombuffer(b"".join(b for _, b in parts), np.uint64)
        return cls(sizes, ends - sizes, bits, np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits))

    def number(self, keys: np.ndarray, part: np.ndarray) -> np.ndarray:
        """The number of each key in its part; keys that were not built in get any number or -1."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level in range(self.sizes.shape[1]):
            left = left[self.sizes[part[left], level] > 0]
            bit = self.offsets[part[left], level] + _place(keys[left], level, self.sizes[part[left], level])
            word, shift = self.bits[bit >> 6], (bit & 63).astype(np.uint64)
            hit = (word >> shift) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            out[left[hit]] = (self.before[bit >> 6] + below)[hit]
            left = left[~hit]
        return out
