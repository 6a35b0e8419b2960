"""Exact token counts for every prefix of a text, for SentencePiece BPE vocabularies.

The encoding of a prefix ends in exactly one piece, and without that piece it is the
encoding of a shorter prefix. So the counts follow from left to right: the last piece
is the one that byte-pair merging would leave beside the last piece of the rest. Words
are counted once and looked up after that, as no piece goes on over a space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

_SPACE = "▁"
_NORMAL, _USER_DEFINED = 1, 4


class PrefixCounter(dict):
    """Maps a word, with the spaces before it, to the change of the count at each of its characters."""

    def __init__(self, model: bytes, max_words: int = 1_000_000):
        super().__init__()
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        normal = spec.normalizer_spec
        self.scores = {p.piece: p.score for p in spec.pieces if p.type in (_NORMAL, _USER_DEFINED)}
        if (spec.trainer_spec.model_type != 2 or normal.precompiled_charsmap or normal.remove_extra_whitespaces
                or not normal.add_dummy_prefix or not spec.trainer_spec.byte_fallback
                or any(p.type == _USER_DEFINED for p in spec.pieces)
                or any(_SPACE in p.lstrip(_SPACE) for p in self.scores)):
            raise ValueError("only BPE vocabularies without text normalisation and with byte fallback are supported")
        self.longest = max(map(len, self.scores))
        self.max_words = max_words
        self.neighbours: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: the pair with the best score merges first, the leftmost of equals."""
        parts, scores = list(text), self.scores
        while True:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) > 2 * self.max_words:
                self.neighbours.clear()
            known = self.neighbours[left, right] = self.merged(left + right) == [p for p in (left, right) if p]
        return known

    def counts(self, word: str) -> list[int]:
        """Number of tokens of each prefix of ``word``, the empty one first."""
        counts, last, scores = [0], [""], self.scores
        for end in range(1, len(word) + 1):
            # Only one piece fits; most are short.
            for begin in range(end - 1, max(-1, end - 1 - self.longest), -1):
                piece = word[begin:end]
                known = piece in scores
                if (known or begin == end - 1) and self._stay_apart(last[begin], piece):
                    counts.append(counts[begin] + (1 if known else len(piece.encode())))
                    last.append(piece)
                    break
        return counts

    def __missing__(self, word: str) -> bytes:
        counts = self.counts(word.replace(" ", _SPACE))
        changes = bytes((b - a) & 0xFF for a, b in zip(counts, counts[1:]))
        if len(word) <= 64:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = changes
        return changes

    def changes(self, text: str) -> bytes:
        """For each character of a text, and the space put before it, the change of the token count (signed bytes)."""
        if not text:
            return b""
        text = " " + text.replace(_SPACE, " ")
        return b"".join(map(self.__getitem__, re.findall(" +[^ ]*", text)))


@lru_cache(maxsize=1)
def prefix_counter(model: bytes) -> PrefixCounter:
    """The counter of this Python process, kept with its words from task to task."""
    return PrefixCounter(model)


def tokens_of_prefix(changes: bytes, n_chars: int) -> int:
    """Number of tokens of the first ``n_chars`` characters of a text."""
    return int(np.frombuffer(changes, np.int8)[:n_chars + 1].sum(dtype=np.int64)) if n_chars > 0 else 0


def longest_prefix(changes: bytes, budget: int) -> int:
    """Number of characters of the longest prefix of a text that has at most ``budget`` tokens."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(changes, np.int8), dtype=np.int64)[1:] <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def prefix_token_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """Token counts of ``docs`` (doc_id, text) without begin, end or other added tokens.

    Returns per row doc_id, n_bytes (UTF-8), n_tokens and count_changes, from which
    ``tokens_of_prefix`` and ``longest_prefix`` answer questions about any prefix without
    encoding it. A null text is empty and has no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(model)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            changes = [counter.changes(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array([int(np.frombuffer(c, np.int8).sum(dtype=np.int64)) for c in changes], pa.int64()),
                 pa.array(changes, pa.binary())], names=["doc_id", "n_bytes", "n_tokens", "count_changes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, count_changes binary")
