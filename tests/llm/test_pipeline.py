import random
from collections import Counter

import corpus_pipeline
from portolan.llm import jobs


def test_stages_keep_the_columns_and_most_documents(spark, odd):
    docs = jobs.table(spark, odd, "documents")
    packed = corpus_pipeline.run(spark, odd)
    assert 0.6 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()
    name, first = corpus_pipeline.STAGES[0]
    assert first(spark, docs, odd).schema == docs.schema


def test_lines_that_a_source_repeats_go(spark, sf001):
    docs = jobs.table(spark, sf001, "documents")
    lines = lambda text: [x.strip() for x in (text or "").split("\n") if x.strip()]
    before = {r.doc_id: (r.source, r.text) for r in docs.collect()}
    sources = Counter(source for source, _ in set(before.values()))
    pages = Counter((source, line) for source, text in set(before.values()) for line in set(lines(text)))
    repeated = {k for k, n in pages.items() if n >= 5 and n > 0.01 * sources[k[0]]}
    after = {r.doc_id: lines(r.text) for r in corpus_pipeline.drop_repeated_lines(spark, docs, sf001).collect()}
    expected = {i: [x for x in lines(text) if (source, x) not in repeated] for i, (source, text) in before.items()}
    assert after == expected
    assert sum(len(lines(text)) for _, text in before.values()) - sum(map(len, after.values())) > 100


def test_rows_with_one_id_are_judged_apart(spark, tmp_path):
    words = lambda seed, n: " ".join(random.Random(seed).choices("red green blue white black grey pink teal".split(), k=n))
    copy, clean, leaked = words(1, 80), words(2, 80), words(3, 40)
    rows = [(1, copy), (2, copy + " end"), (2, clean), (3, clean + " " + leaked), (3, words(4, 60)), (4, words(5, 60)), (4, words(5, 60)), (5, None), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = Counter((r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert set(kept.values()) == {1} and set(rows) - set(kept) in ({rows[0]}, {rows[1]})
    spark.createDataFrame([("b1", leaked)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(rows) - Counter([rows[3]])
