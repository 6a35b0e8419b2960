"""Sets of cut positions that answer "where is the k-th?" quickly.

Positions are kept in containers of 65,536 values, each in the smallest of three forms: a
sorted array, a bitmap, or runs of consecutive values. Running totals over the containers
lead to the one that holds the k-th position, which then finds it among its own.
"""

from __future__ import annotations

import numpy as np

SPAN = 1 << 16
ARRAY_MAX = 4096  # above this, a bitmap of 8 KB is smaller than two bytes for each value


class ArrayContainer:
    """Few values: the sorted values themselves."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.low[k])


class BitmapContainer:
    """Many scattered values: one bit for each possible value, and running totals by 64-bit word."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(SPAN, np.uint8)
        bits[low] = 1
        self.bits = np.packbits(bits, bitorder="little")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits.view(np.uint64)), dtype=np.int64)])

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, side="right")) - 1
        inside = np.flatnonzero(np.unpackbits(self.bits[8 * word:8 * word + 8], bitorder="little"))
        return 64 * word + int(inside[k - self.before[word]])


class RunContainer:
    """Long stretches of consecutive values: first value of each run, and running totals of their lengths."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self.starts = starts.astype(np.uint16)
        self.before = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest form for sorted values below ``SPAN``."""
    first = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 2 * len(first) < min(len(low), ARRAY_MAX):  # a run takes two values
        return RunContainer(low[first], np.diff(first, append=len(low)))
    return ArrayContainer(low) if len(low) <= ARRAY_MAX else BitmapContainer(low)


class BoundarySet:
    """Sorted distinct positions; ``select(k)`` is the k-th, counted from 0."""

    def __init__(self, positions: np.ndarray):
        high = positions // SPAN
        self.keys, first = np.unique(high, return_index=True)
        self.before = np.append(first, len(positions))
        self.containers = [container(positions[a:b] - SPAN * key)
                           for key, a, b in zip(self.keys, self.before[:-1], self.before[1:])]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, k: int) -> int:
        if not 0 <= k < len(self):
            raise IndexError(k)
        i = int(np.searchsorted(self.before, k, side="right")) - 1
        return SPAN * int(self.keys[i]) + self.containers[i].select(k - int(self.before[i]))
