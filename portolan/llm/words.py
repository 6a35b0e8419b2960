"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of bytes between the white space characters ``\\x20 \\x09-\\x0D``.
A word's hash is a polynomial over its bytes, taken from running sums, so that a
block of texts needs a few passes over its bytes and no work per word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Word hashes of consecutive texts; text ``i`` has ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 20), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


def text_blocks(column: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into blocks of about ``max_bytes``: (first row, bytes, offsets).

    A text is never cut; a null counts as an empty text.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words_of(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """The words of a block of texts; ``fold_case`` reads A-Z as a-z."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    inside = ~_SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:n]
    ends[:-1] &= ~inside[1:] | cut[1:n]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * _powers_of(_BASE, n), out=sums[1:])
    inverse = _powers_of(pow(_BASE, -1, 1 << 64), n)
    return Words(mixed((sums[ends] - sums[begins]) * inverse[begins]), np.searchsorted(begins, offsets), begins, ends)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and offsets by text.

    A text of fewer words, but not none, has its whole word sequence as the only one.
    """
    h, offsets = words.hashes, words.offsets
    counts = np.diff(offsets)
    if not len(h):
        return h, offsets
    left = np.repeat(offsets[1:], counts) - np.arange(len(h))
    padded = np.concatenate([h, np.zeros(size, np.uint64)])
    value = np.zeros(len(h), np.uint64)
    for j in range(size):
        value = value * _STEP + np.where(left > j, padded[j:j + len(h)], np.uint64(0))
    keep = left >= size
    keep[offsets[:-1][(counts > 0) & (counts < size)]] = True
    return mixed(value[keep]), np.concatenate([[0], np.cumsum(keep)])[offsets]


def distinct_by_text(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and their offsets."""
    values = values.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[offsets]


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """A column of lists of 64-bit values."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))
