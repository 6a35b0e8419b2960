import random
import re
from hashlib import sha256

import numpy as np
import pytest

from portolan.llm import repeated_passages
from portolan.llm.fm_index import FMIndex
from portolan.llm.repeated_passages import drop_repeated_passages


def brute_force(rows, window):
    first, texts = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    out = {}
    for i in sorted(texts):
        words, gone = texts[i], set()
        for at in range(len(words) - window + 1):
            if first.setdefault(tuple(words[at:at + window]), (i, at)) != (i, at):
                gone.update(range(at, at + window))
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        out[i] = (len(words), len(gone), kept, sha256(kept.encode()).hexdigest())
    return out


@pytest.mark.parametrize("shard_words", [1_500_000, 900])
def test_equals_brute_force(spark, monkeypatch, shard_words):
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", shard_words)
    rng = random.Random(3)
    vocabulary = [f"é{i}" for i in range(50)] + ["The", "the", "x y"]
    passages = [rng.choices(vocabulary, k=rng.randint(18, 80)) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "same " * 200), (3, "same " * 19), (4, "same " * 20), (5, "a b\n" * 90)]
    for i in range(6, 90):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choice(passages) if rng.random() < 0.6 else rng.choices(vocabulary, k=rng.randint(1, 60))
        rows.append((i * 7, rng.choice([" ", "\t", "\n "]).join(words)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, anchor int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in drop_repeated_passages(docs).collect()}
    assert got == brute_force(rows, 20)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (9, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_passages(docs).collect())
    assert got == [(0, 0), (5, 0), (5, 0), (9, 30)]
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_short_texts_that_repeat_only_themselves(spark):
    rows = [(1, "one " * 25), (2, "two " * 21), (3, "three " * 20), (4, "a b c " * 9), (5, " ".join(f"w{i}" for i in range(40))), (6, "six " * 51)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in drop_repeated_passages(docs).collect()}
    assert got == brute_force(rows, 20)
    assert [got[i][1] for i in range(1, 7)] == [24, 20, 0, 24, 0, 50]


def test_a_passage_of_very_many_documents_is_spread(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", 1000)
    sizes = spark.sparkContext.accumulator(0)
    index = repeated_passages._repeats

    def counting(window):
        search = index(window)

        def count(shard):
            sizes.add(len(shard))
            return search(shard)

        return count

    monkeypatch.setattr(repeated_passages, "_repeats", counting)
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(i, f"{' '.join(f'a{i}-{j}' for j in range(15))} {passage} {' '.join(f'b{i}-{j}' for j in range(15))}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in drop_repeated_passages(docs).collect()}
    assert got == brute_force(rows, 20)
    assert sizes.value < 50


def test_index_finds_first_occurrences():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(1, 3, 900), 0)
    other = np.concatenate([text[100:160], rng.integers(1, 3, 50)])
    found = FMIndex(text, 3, 17).first_matches(other, np.array([0]), np.array([len(other)]))
    places = {}
    for i in range(len(text) - 17):
        places.setdefault(tuple(text[i:i + 17]), i)
    for i in range(len(other)):
        if found[i] >= 0:
            assert found[i] == places[tuple(other[i:i + 17])]
    assert (found[:44] >= 0).all()
