"""Token ids of whole texts, with the ids of repeated words looked up."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The fast merger's splitter can't take about a million white space characters in a row.
# Any run of twice this length fills one of the blocks of a text.
SPACE_BLOCK = 100_000


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The contents of a vocabulary file, to send to the tasks; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _merger(spec: dict) -> tiktoken.Encoding | None:
    """The same vocabulary for tiktoken, which is faster on single words; None if it works otherwise."""
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model.get("merges", [])]
    ids = [model["vocab"]["".join(m)] for m in merges]
    if (split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)
            or spec.get("normalizer") or model["type"] != "BPE" or model.get("ignore_merges") or ids != sorted(ids)):
        return None
    special, to_byte = {t["content"] for t in spec.get("added_tokens", [])}, _byte_characters()
    ranks = {bytes(to_byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class WordTokenizer(dict):
    """Encodes texts as the ``tokenizers`` library does, remembering the ids of words.

    A byte-level vocabulary always cuts before a single space, so a text's ids are those
    of its first word, then those of each other word with the space before it. Texts with
    several spaces in a row are encoded in one piece; texts with the vocabulary's special
    strings or very long white space, and all texts for other kinds of vocabulary, by the
    library itself.
    """

    def __init__(self, vocabulary: bytes, max_words: int = 200_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary.decode("utf-8"))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(vocabulary)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.merger = _merger(spec)
        self.max_words = max_words

    def _merged(self, text: str) -> bytes:
        return array("I", self.merger.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._merged(" " + word)
        if len(word) <= 64:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit numbers."""
        if (self.merger is None or any(s in text for s in self.special)
                or any(text[i:i + SPACE_BLOCK].isspace() for i in range(0, len(text) - SPACE_BLOCK + 1, SPACE_BLOCK))):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if "  " in text:
            return self._merged(text)
        first, *words = text.split(" ")
        return self._merged(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokenizer(vocabulary: bytes) -> WordTokenizer:
    """The tokenizer of this Python process, kept with its words from task to task."""
    return WordTokenizer(vocabulary)
