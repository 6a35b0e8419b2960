"""Buckets of word n-grams: the CRC-32 of "a", "a b" and "a b c", modulo a number of buckets.

Few words make up most of a corpus. The checksums of these, and of all pairs of the most
frequent of them, are computed once and sent to every task (:class:`Vocabulary`). The
checksum of a longer feature continues that of its beginning, so only words outside the
vocabulary are read byte by byte. Both ways give the same, exact checksums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAIRED = 512  # all pairs of so many words are in the vocabulary
_SHORT = 64

# Bytes as read: A-Z as a-z, and 0 for those that separate words.
_READ = np.arange(256, dtype=np.uint8)
_READ[65:91] += 32
_READ[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 0


def _shift_tables() -> np.ndarray:
    """``tables[n][j][b]``: what byte ``j`` of a checksum, of value ``b``, becomes ``n`` bytes later."""
    one = np.array([crc32(bytes([b])) for b in range(256)], np.uint32)
    one ^= one[0]  # without the checksum's own start and end values
    tables = np.zeros((_SHORT + 1, 4, 256), np.uint32)
    for j in range(4):
        tables[0, j] = np.arange(256, dtype=np.uint32) << np.uint32(8 * j)
    for n in range(_SHORT):
        tables[n + 1] = one[tables[n] & 255] ^ (tables[n] >> np.uint32(8))
    return tables


_SHIFT = _shift_tables().reshape(-1)


def continued(state: np.ndarray, added: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of texts with checksum ``state``, each followed by one of ``length`` (at most 64) bytes with checksum ``added``."""
    base = length.astype(np.int64) << 10
    out = added.copy()
    for j in range(4):
        out ^= _SHIFT[base + ((state >> np.uint32(8 * j)) & np.uint32(255)) + 256 * j]
    return out


@dataclass
class Texts:
    """Words of consecutive texts; text ``i`` has ``words[offsets[i]:offsets[i + 1]]``."""

    words: pa.Array
    offsets: np.ndarray


def read_words(data: np.ndarray, offsets: np.ndarray) -> Texts:
    """Runs of digits, small letters and non-ASCII characters, after reading A-Z as a-z."""
    low = _READ[data]
    inside = low != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = offsets[:-1][offsets[:-1] < len(data)]
    begins[cut] = inside[cut]
    starts = np.flatnonzero(begins)
    letters = low[inside]
    places = np.append((np.cumsum(inside) - 1)[starts], len(letters)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(letters)])
    return Texts(words, np.searchsorted(starts, offsets))


class Vocabulary:
    """Checksums of frequent words, most frequent first, and of all pairs of the first ones."""

    def __init__(self, words: list[bytes]):
        self.words = [w for w in words if len(w) < _SHORT]
        alone, spaced = self._direct(self.words)
        n = min(PAIRED, len(self.words))
        lengths = np.array([len(w) + 1 for w in self.words[:n]], np.int64)
        self.alone, self.spaced = alone, spaced
        self.pairs = continued(np.repeat(alone[:n], n), np.tile(spaced[:n], n), np.tile(lengths, n))

    @staticmethod
    def _direct(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Checksums of words, and of words with a space before them."""
        space = crc32(b" ")
        return np.array([crc32(w) for w in words], np.uint32), np.array([crc32(w, space) for w in words], np.uint32)

    @cached_property
    def _lookup(self) -> pa.Array:
        return pa.array(self.words, pa.binary())

    def _states(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in the vocabulary (-1: none) and both checksums of every word."""
        known = pc.fill_null(pc.index_in(words, value_set=self._lookup), -1).to_numpy(zero_copy_only=False)
        if not len(self.words):
            alone, spaced = np.zeros(len(words), np.uint32), np.zeros(len(words), np.uint32)
        else:
            alone, spaced = self.alone[known], self.spaced[known]
        unseen = np.flatnonzero(known < 0)
        if len(unseen):
            coded = words.take(pa.array(unseen)).dictionary_encode()
            direct = self._direct(coded.dictionary.to_pylist())
            at = coded.indices.to_numpy()
            alone[unseen], spaced[unseen] = direct[0][at], direct[1][at]
        return known, alone, spaced

    def checksums(self, texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
        """For 1, 2 and 3 words: the word each feature begins with, and its checksum."""
        words, n = texts.words, len(texts.words)
        known, alone, spaced = self._states(words)
        length = np.diff(np.frombuffer(words.buffers()[1], np.int32, n + 1)).astype(np.int64) + 1
        left = np.repeat(texts.offsets[1:], np.diff(texts.offsets)) - np.arange(n)  # words of the text from here on
        long = length > _SHORT

        def extended(state: np.ndarray, by: np.ndarray) -> np.ndarray:
            out = continued(state, spaced[by], np.where(long[by], 0, length[by]))
            for i in np.flatnonzero(long[by]):
                out[i] = crc32(words[int(by[i])].as_py(), crc32(b" ", int(state[i])))
            return out

        first = np.flatnonzero(left >= 2)
        pairs = np.empty(len(first), np.uint32)
        side = min(PAIRED, len(self.words))
        a, b = known[first], known[first + 1]
        frequent = (a >= 0) & (b >= 0) & (a < side) & (b < side)
        pairs[frequent] = self.pairs[a[frequent].astype(np.int64) * side + b[frequent]]
        rest = np.flatnonzero(~frequent)
        pairs[rest] = extended(alone[first[rest]], first[rest] + 1)
        three = left[first] >= 3
        return [(np.arange(n), alone), (first, pairs), (first[three], extended(pairs[three], first[three] + 2))]
