import os

import pytest
import sentencepiece
from hypothesis import given, settings, strategies as st

from portolan.llm.token_counts import longest_prefix, prefix_counter, prefix_token_counts, tokens_of_prefix
from portolan.llm.tokens import tokenizer_file

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def test_every_prefix_of_documents(spark, sf0001, library):
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").limit(12).collect()]
    counter = prefix_counter(tokenizer_file(MODEL))
    for text in (t[:700] for t in texts):
        changes = counter.changes(text)
        counts = [len(ids) for ids in library.encode([text[:i] for i in range(len(text) + 1)])]
        assert [tokens_of_prefix(changes, i) for i in range(len(text) + 1)] == counts
        for budget in (0, 1, 17, 10_000):
            assert longest_prefix(changes, budget) == max(i for i, n in enumerate(counts) if n <= budget)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from("abethionr  ing.,\n\t▁é漢🙂<s>/0x"), max_size=30))
def test_any_text(text):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    changes = prefix_counter(tokenizer_file(MODEL)).changes(text)
    assert tokens_of_prefix(changes, len(text)) == len(library.encode(text))


def test_counts_of_whole_documents(spark, odd, library):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumnRenamed("lang", "n_tokens")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = prefix_token_counts(docs, tokenizer_file(MODEL)).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {
        i: (len(t.encode()), len(library.encode(t))) for i, t in texts.items()}
