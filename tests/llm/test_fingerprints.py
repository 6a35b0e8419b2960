import random

from pyspark.sql import functions as F

from portolan.llm.fingerprints import changed_branches, fingerprints_with_edits, likeness, merkle_fingerprint, next_ids


def test_edits_take_the_next_text(spark):
    texts = {0: "abcdefghi", 1: None, 3: "été à la plage", 9: "x", 10: "", 11: "🙂" * 7, 40: "a long text\n\nwith parts " * 30}
    rows = spark.createDataFrame([(i, t, "?") for i, t in texts.items()] + [(None, "abcdef", "?"), (9, "x", "?")],
                                 "doc_id long, text string, start string")
    found = fingerprints_with_edits(rows).collect()
    got = {r.doc_id: r for r in found}
    assert len(found) == len(texts) + 2
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[after] or ""
        k = len(text) // 3
        assert (got[i].n_chars, got[i].edited) == (len(text), text[:len(text) - k] + other[:k])
        assert got[i].near_edited >= (0.5 if len(text) > 100 else 0)
    assert got[None].edited == "abcd"
    assert fingerprints_with_edits(rows.limit(0)).count() == 0


def test_next_ids_follow_the_order(spark):
    source = random.Random(1)
    ids = list({source.randrange(-2**63, 2**63) for _ in range(500)})
    got = dict(next_ids(spark.createDataFrame([(i,) for i in ids], "doc_id long")).select("doc_id", "next_id").collect())
    order = sorted(ids, reverse=True)
    assert got == dict(zip(order, order[1:] + order[:1]))


def test_likeness_follows_shared_text(spark):
    text = "".join(f"sentence number {i} of this text.\n" for i in range(40))
    words = random.Random(2).choices("one other text holds many words and each of them counts for the whole of it".split(), k=2000)
    line = " ".join(words)
    pairs = [(text, text, 1.0, 1.0), (text, text + "!", 0.9, 0.999), (text, text.replace("sentence", "phrase"), 0.0, 0.1),
             ("a\nb", "a\n\nb", 0.0, 1.0), ("", None, 1.0, 1.0), ("", "a", 0.0, 0.0),
             # One character more in a paragraph without line ends changes the pieces around it only.
             (line, line[:500] + "x" + line[500:], 0.9, 0.999), (line, line[:len(line) * 2 // 3], 0.78, 0.82)]
    rows = spark.createDataFrame(pairs, "a string, b string, low double, high double")
    rows = rows.select(merkle_fingerprint(F.col("a")).alias("fa"), merkle_fingerprint(F.col("b")).alias("fb"), "low", "high", "a")
    for r in rows.withColumn("near", likeness(F.col("fa"), F.col("fb"))).collect():
        assert r.low <= r.near <= r.high, r
        assert (r.fa == r.fb) == (r.low == 1)
        assert len(r.a) < 5000 or len(r.fa) < 0.2 * len(r.a)


def test_branches_name_the_edit(spark):
    first = "title\n\nfirst line\nsecond line\nthird line\n\nend\n\nend"
    edits = {first: [], first.replace("second", "other"): [(2, 2)], "title\n\nend": [(2, 1), (2, 2), (2, 3)],
             first.replace("title", "Title").replace("third line", "third line!"): [(1, 1), (2, 3)],
             "": [(1, 1), (2, 1), (2, 2), (2, 3), (3, 1), (4, 1)], first + "\nmore": []}
    rows = spark.createDataFrame([(first, e) for e in edits], "a string, b string")
    rows = rows.withColumn("changed", changed_branches(merkle_fingerprint(F.col("a")), merkle_fingerprint(F.col("b"))))
    assert {r.b: [tuple(c) for c in r.changed] for r in rows.collect()} == edits
