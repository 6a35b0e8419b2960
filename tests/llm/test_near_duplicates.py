import random

import pytest

from portolan.llm import near_duplicates
from portolan.llm.components import connected_components
from portolan.llm.near_duplicates import near_duplicate_groups


def shingle_set(text, size):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [w for w in "".join(c if c not in "\t\n\v\f\r" else " " for c in (text or "").translate(lower)).split(" ") if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size):
    sets = {i: shingle_set(t, size) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[b] > group[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(words, times, rng):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [1024, 16])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "One  two", "Été été", "été Été", "x" * 20_000]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(20, 150))
        texts += [edited(base, rng.randint(0, 8), rng) for _ in range(rng.randint(1, 25))]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, shingles int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, 4).collect()}
    assert got == brute_force(rows, 4)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (3, "q")],
                                 "doc_id long, text string")
    rows = sorted(((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()), key=str)
    assert rows == [(0, 1, True), (0, None, True), (1, 1, True), (1, 1, True), (3, 3, True)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}
