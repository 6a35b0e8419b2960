import random
import re

from portolan.llm.decontamination import WORD, benchmark_overlap


def words(text):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(WORD, (text or "").translate(upper))


def brute_force(docs, items, window):
    out = []
    for doc_id, text in docs:
        found, hit, ids = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(window, len(item))
            grams = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(found) - size + 1):
                if tuple(found[i:i + size]) in grams:
                    hit.update(range(i, i + size))
                    ids |= {str(item_id)} if item_id is not None else set()
        out.append((doc_id, len(found), len(hit), sorted(ids)))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["The", "été", "a1", "x-y", "Zu", "ÉTÉ", "漢字", "it's"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(8, 30)))) for i in range(30)]
    items += [(40, "Short one"), (41, "unique"), (42, ""), (43, None), (None, "no identifier here"), (10, "Short one"), (40, "Short one")]
    docs = [(1, None), (2, ""), (3, "..."), (3, "..."), (None, "short, ONE unique"), (4, "word " * 5000 + "no identifier here")]
    for i in range(10, 70):
        parts = [rng.choice(items)[1] or "" if rng.random() < 0.5 else " ".join(rng.choices(vocabulary, k=9)) for _ in range(rng.randint(1, 4))]
        docs.append((i, ", ".join(parts)))
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, key string")
    benchmark = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, words string")
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in benchmark_overlap(df, benchmark).collect()), key=str)
    assert got == brute_force(docs, items, 10)
    assert {r.n_hit for r in benchmark_overlap(df, benchmark.limit(0)).collect()} == {0}
    assert benchmark_overlap(df.limit(0), benchmark).count() == 0
