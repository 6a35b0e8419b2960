"""A compressed full-text index (FM-index) over word sequences, for matches up to one length.

The Burrows-Wheeler transform of the text is kept in a wavelet matrix of packed bits. A
pattern is searched from its last word to its first; many patterns are searched at once.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """A bit vector that counts the ones before a position."""

    def __init__(self, bits: np.ndarray):
        words = np.zeros(len(bits) // 64 + 1, np.uint64)
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[:len(packed)] = packed
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        inside = self.words[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[block] + np.bitwise_count(inside)


class _WaveletMatrix:
    """Counts the occurrences of a symbol before a position of a sequence."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for shift in range(max(1, (n_symbols - 1).bit_length()) - 1, -1, -1):
            bit = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, _Bits(bit), int(len(bit) - bit.sum())))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])
        self.first = self._down(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._down(symbol, at) - self.first[symbol]


class FMIndex:
    """Index of ``text``, whole numbers below ``n_symbols``, for patterns of ``length`` symbols (17 to 32)."""

    def __init__(self, text: np.ndarray, n_symbols: int, length: int):
        n = len(text)
        rank, depth = text.astype(np.int64), 1
        while depth < 16:
            rank = self._ranks(rank * n_after(rank) + np.roll(rank, -depth))
            depth *= 2
        key = rank * n_after(rank) + np.roll(rank, depth - length)
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        # Position of the first occurrence of the pattern that begins a row.
        self.first = order[np.maximum.accumulate(np.where(new, np.arange(n), 0))].astype(np.int32)
        shorter = rank * n_after(rank) + np.roll(rank, depth - length + 1)
        starts = np.flatnonzero(np.concatenate([[True], np.diff(shorter[order]) != 0]))
        # Rows that agree in all but the last symbol.
        group = np.searchsorted(starts, np.arange(n), side="right") - 1
        self.group_start, self.group_end = starts[group].astype(np.int32), np.append(starts[1:], n)[group].astype(np.int32)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        self.last = _WaveletMatrix(text[order - 1].astype(np.int64), n_symbols)
        self.n, self.length = n, length

    @staticmethod
    def _ranks(key: np.ndarray) -> np.ndarray:
        order = np.argsort(key, kind="stable")
        ranks = np.empty(len(key), np.int64)
        ranks[order] = np.cumsum(np.concatenate([[False], np.diff(key[order]) != 0]))
        return ranks

    def first_matches(self, text: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each window of ``length`` symbols inside ``text[begins[i]:ends[i]]``, where the index first has it.

        The result has a value at each window's start in ``text``, -1 where there is no match or window.
        """
        found = np.full(len(text), -1, np.int64)
        low, high, matched = np.zeros(len(begins), np.int64), np.full(len(begins), self.n), np.zeros(len(begins), np.int64)
        at, active = ends - 1, np.arange(len(begins))
        while len(active := active[at[active] >= begins[active]]):
            # Of a full match only the first symbols go on, so that it can grow on the left.
            full = active[matched[active] == self.length]
            low[full], high[full] = self.group_start[low[full]], self.group_end[low[full]]
            matched[full] -= 1
            symbol = text[at[active]]
            low[active] = self.before[symbol] + self.last.rank(symbol, low[active])
            high[active] = self.before[symbol] + self.last.rank(symbol, high[active])
            matched[active] += 1
            # A window that isn't there: the search starts again with the one before it.
            lost = active[low[active] >= high[active]]
            at[lost] += matched[lost] - 1
            low[lost], high[lost], matched[lost] = 0, self.n, 0
            full = active[matched[active] == self.length]
            found[at[full]] = self.first[low[full]]
            at[active] -= 1
        return found


def n_after(ranks: np.ndarray) -> int:
    return int(ranks.max(initial=0)) + 1
