import os
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from portolan.llm.packing import pack_documents, pack_tails
from portolan.llm.tokens import tokenizer_file, word_tokenizer

TEXTS = ["", " ", "a", "Hello world", " two  spaces   three", "line\n next\n\n  indented\t x", "don't they'll",
         "été 12½ Ⅷ 漢字 🙂", "end ", "<|endoftext|> inside <|endoftext|>", "\x1c \x85 \xa0 odd", "x" * 3000, "ab " * 2000]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def expected_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_library(vocabulary, library):
    for text in TEXTS:
        assert np.frombuffer(word_tokenizer(vocabulary).ids(text), "<u4").tolist() == expected_ids(library, text), text


@pytest.mark.parametrize("space", [" ", "\n", "\n "])
def test_very_long_white_space(vocabulary, library, space):
    text = f"a b{space * (1_200_000 // len(space))}c"
    assert word_tokenizer(vocabulary).ids(text) == np.array(expected_ids(library, text), "<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab'tsL .,\n\t  é1½<|>_-漢"), max_size=40))
def test_ids_equal_the_library_on_any_text(text):
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    tokenizer = word_tokenizer(vocabulary)
    assert np.frombuffer(tokenizer.ids(text), "<u4").tolist() == expected_ids(tokenizer.tokenizer, text)


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 63), st.integers(1, 300), max_size=20))
def test_tails_have_their_own_places(counts):
    histogram = np.zeros(64, np.int64)
    for n, times in counts.items():
        histogram[n] = times
    segments, sequences = pack_tails(histogram, 64)
    covered, used = Counter(), np.zeros(sequences * 64, int)
    for tail, first, past, _, start, length, position, stride in segments:
        for number in range(first, past):
            at = position + (number - first) * stride
            assert at // 64 == (at + length - 1) // 64
            used[at:at + length] += 1
            covered.update((tail, number, i) for i in range(start, start + length))
    assert used.max(initial=0) <= 1
    assert covered == {(n, i, j): 1 for n, times in counts.items() for i in range(times) for j in range(n)}
    assert used.sum() >= 0.9 * (len(used) - 64)


def test_every_id_lies_in_one_piece(spark, vocabulary, library):
    rows = [(i, text) for i, text in enumerate([*TEXTS, None, *(f"short text {i} " * (i % 90) for i in range(300))])]
    rows += [rows[3], (None, "no id")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, start string")
    pieces = pack_documents(docs, vocabulary, 1024).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    texts, by_doc = dict(rows), {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
    assert by_doc.keys() == texts.keys()
    copies = Counter(i for i, _ in rows)
    for doc_id, parts in by_doc.items():
        ids = np.array([*expected_ids(library, texts[doc_id]), 0], "<u4")
        assert all(p.doc_tokens == len(ids) for p in parts)
        assert all(p.ids_crc32 == crc32(ids[p.start:p.start + p.length].tobytes()) for p in parts)
        assert Counter(i for p in parts for i in range(p.start, p.start + p.length)) == {
            i: copies[doc_id] for i in range(len(ids))}
    assert pack_documents(docs.limit(0), vocabulary).count() == 0
