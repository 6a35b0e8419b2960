"""Fill-in-the-middle samples: texts whose middle part is moved behind its context."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from portolan.llm.boundaries import BoundarySet

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def unit_ends(text: str) -> np.ndarray:
    """Where a text may be cut, in code points: its start, and the end of every word of ASCII letters and of every other character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = ((codes | 32) >= 97) & ((codes | 32) <= 122)
    ends = np.ones(len(codes) + 1, bool)
    ends[1:-1] = ~(letter[:-1] & letter[1:])
    return np.flatnonzero(ends)


def draws(seed: int, key: str) -> list[int]:
    """Four repeatable 32-bit numbers for a document."""
    digest = sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def transform(text: str, numbers: list[int], fim_percent: int = 90, spm_percent: int = 20) -> tuple[str, int, str, int | None, int | None]:
    """A text's sample: (form, units, output, prefix length, middle length)."""
    cuts = BoundarySet(unit_ends(text))
    n = len(cuts) - 1
    if not text or numbers[2] % 100 >= fim_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", n, text, None, None
    a, b = (cuts.select(k) for k in sorted((numbers[0] % (n + 1), numbers[1] % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if numbers[3] % 100 < spm_percent:
        return "spm", n, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", a, b - a
    return "psm", n, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", a, b - a


def restored_text(output: Column, form: Column) -> Column:
    """The text that a sample was made from. No part holds a mark, so the marks separate the parts."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def fill_in_middle(docs: DataFrame, seed: int = 1, fim_percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """Rearrange ``docs`` (doc_id, text) for learning to fill gaps.

    Of all texts, ``fim_percent`` are cut at two random unit ends (see :func:`unit_ends`)
    and written as prefix, suffix, middle (``psm``) or, for ``spm_percent`` of these, as
    suffix, prefix, middle (``spm``), each part behind its mark. The others, empty texts and
    texts that already hold a mark stay as they are (``plain``). The choice depends on
    ``seed`` and doc_id alone, so repeated rows have equal results; a null doc_id draws as
    an empty one.

    Returns per row doc_id, n (units), form, output, prefix_chars and middle_chars (null if
    plain). A null text is empty; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["n", "form", "output", "prefix_chars", "middle_chars"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):  # outputs of a few texts at a time
                part = batch.slice(at, 256)
                keys = ("" if key is None else str(key) for key in part.column("doc_id").to_pylist())
                rows = [transform(text.as_py() or "", draws(seed, key), fim_percent, spm_percent)
                        for text, key in zip(part.column("text"), keys)]
                form, n, *rest = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, t) for c, t in zip((n, form, *rest), types))], names=["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(
        rearranged, f"doc_id {id_type}, n long, form string, output string, prefix_chars long, middle_chars long")
