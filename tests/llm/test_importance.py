"""Importance resampling against a version that counts every feature by itself."""

import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

from portolan.llm.importance import importance_resample
from portolan.llm.jobs import benchmark_like_documents

SCHEMA = "doc_id long, text string"


def words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def buckets(text):
    w = words(text)
    return [crc32(" ".join(w[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def expected(docs, target, percent=5):
    s, t = Counter(b for _, text in docs for b in buckets(text)), Counter(b for text in target for b in buckets(text))
    n_s, n_t = s.total(), t.total()
    gain = [floor(1000 * log((t[b] + 1) * (n_s + 10000) / ((s[b] + 1) * (n_t + 10000)))) for b in range(10000)]
    rows = {}
    for doc_id, text in docs:
        weight = sum(gain[b] for b in buckets(text))
        h = int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(buckets(text)), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None]
    order = sorted((d for d, text in docs if len(words(text)) >= 20), key=lambda d: (-rows[d][2], d))
    for i, d in enumerate(order[:percent * len(order) // 100]):
        rows[d][3] = i + 1
    return rows


def texts(seed, n):
    r = random.Random(seed)
    known = ["".join(r.choice("abcdeéß0") for _ in range(r.randint(1, 9))) for _ in range(900)]
    return [" ".join(r.choice(known[:r.choice((20, 900))]) for _ in range(r.randint(0, 60))) + r.choice([".", "\n", ""]) for _ in range(n)]


def test_equals_counting_every_feature(spark):
    found = texts(1, 300)
    odd = [None, "", "...", "X" * 70 + " y " + "é" * 40 + " " + "Z" * 63 + " z", "a" * 64 + " b", "word " * 50_000, "One", "ONE two"]
    docs = list(enumerate(found + odd))
    target = [*texts(1, 5), None, "only here"]
    rows = spark.createDataFrame([(d, t, "extra") for d, t in docs], "doc_id long, text string, rank string").repartition(5)
    drawn = importance_resample(rows, spark.createDataFrame([(0, t) for t in target], SCHEMA), percent=10).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in drawn} == expected(docs, target, 10)


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "word " * 25)] * 3 + [(None, "other " * 25)], SCHEMA)
    drawn = importance_resample(docs, docs, percent=100).collect()
    assert sorted(r["rank"] for r in drawn) == [1, 2, 3, 4]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a b " * 20)], SCHEMA)
    assert importance_resample(none, some).count() == 0
    assert importance_resample(some, none, percent=100).first()["rank"] == 1


def test_job(spark, tmp_path):
    docs, target = list(enumerate(texts(2, 200))), texts(3, 4)
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(str(i), t) for i, t in enumerate(target)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    drawn = benchmark_like_documents(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in drawn} == expected(docs, target)
