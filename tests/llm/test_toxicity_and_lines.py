import random

from pyspark.sql import functions as F

from portolan.llm import jobs
from portolan.llm.boilerplate import drop_site_boilerplate, page_lines, url_host
from portolan.llm.toxicity import ToxicityModel, learn_toxicity, toxicity_score, weight_per_word


def test_disguised_words_and_exceptions():
    matcher = ToxicityModel({"idiot": 5.0, "clown": 2.0}, ("clown fish",), 1.0, 0.0).matcher()
    weight = lambda text: weight_per_word(text, matcher) * len((text or "").split()) / 1000
    for text in ("an idiot here", "IDIOT!", "1d10t", "іdіоt", "ïdiöt", "x\nidiot$$$"):
        assert round(weight(text), 6) == 5, text
    assert weight("a clown fish and a clown") == 2
    for text in (None, "", "idiotic", "videos", "cl own"):
        assert weight(text) == 0


def test_learned_lexicon_on_held_out_rows(spark, sf001):
    rows = jobs.document_toxicity(spark, sf001).join(jobs.table(spark, sf001, "labels"), "doc_id").where("held_out").collect()
    wrong = sum(r.predicted == 1 and r.toxic == 0 for r in rows)
    found = sum(r.predicted == 1 and r.toxic == 1 for r in rows)
    assert wrong == 0 and found >= 0.4 * sum(r.toxic for r in rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_learning_ignores_odd_labels(spark):
    rng = random.Random(1)
    texts = [(i, " ".join(rng.choices("red green blue white".split(), k=30)) + (" zounds" if i % 4 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame([*texts, (None, "zounds"), (300, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts] + [(None, 1), (3, None), (300, 0)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    assert list(model.weights) == ["zounds"]
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity_score(model, F.col("text")).alias("s")).collect()}
    assert scores[0] > 0.7 > 0.3 > scores[1] == scores[300]
    assert learn_toxicity(docs, labels.limit(0)).weights == {}


def test_beginnings_of_words(spark):
    # Invented words: the toxic texts inflect one stem, which harmless ones use now and then.
    rng = random.Random(2)
    other = lambda: "".join(rng.choices("abdeiklmnorstu", k=rng.randint(3, 9)))
    texts = [(i, " ".join([other() for _ in range(40)] + ["Grömpf" + other() for _ in range(4 if i % 5 == 0 else i % 2)])) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in texts[:200]], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    assert (list(model.weights), list(model.beginnings)) == ([], ["grömpf"])
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity_score(model, F.col("text")).alias("s")).collect()}
    assert all((scores[i] > 0.7) == (i % 5 == 0) for i in scores)


def test_lines_on_many_pages_of_a_site_go(spark):
    pages = [("a", f"Menu\nstory {i}\n\nfooter ", i) for i in range(10)] + [("a", "Menu\nstory 0\n\nfooter ", 0)] * 30
    pages += [("a", "Menu\nfooter", 7), ("a", None, 8), ("a", "", 9), ("b", "Menu\nother", 1), (None, "Menu", 1)]
    df = spark.createDataFrame(pages, "site string, text string, kept int")
    got = [(r.site, r.text, r.n_dropped) for r in drop_site_boilerplate(df).collect()]
    expected = [("a", f"story {i}\n", 2) for i in range(10)] + [("a", "story 0\n", 2)] * 30
    others = [("a", None, 0), ("a", "", 0), ("b", "Menu\nother", 0), (None, "Menu", 0)]
    assert sorted(got, key=str) == sorted([*expected, ("a", "", 1), *others], key=str)
    got = [(r.site, r.text, r.n_dropped) for r in drop_site_boilerplate(df, keep_pure=True).collect()]
    assert sorted(got, key=str) == sorted([*expected, ("a", "Menu\nfooter", 0), *others], key=str)
    assert drop_site_boilerplate(df.limit(0)).count() == 0


def test_lines_on_all_pages_of_a_small_site_go(spark):
    pages = [(site, f"Menu\nstory {i} of {site}" + ("\nshared" if i < 2 else "")) for site, n in (("two", 2), ("three", 3), ("four", 4)) for i in range(n)]
    got = drop_site_boilerplate(spark.createDataFrame(pages, "site string, text string")).collect()
    with_menu = lambda site: [r.text.startswith("Menu") for r in got if r.site == site]
    assert with_menu("two") == [True] * 2 and with_menu("three") == [False] * 3 and with_menu("four") == [False] * 4
    assert sum("shared" in r.text for r in got) == 6


def test_page_text(spark):
    html = "<html><head><title>T</title><script>var a='<p>';</script></head><body><p>One <b>two</b></p><!-- <p>x --><div>three</div></body>"
    row = spark.range(1).select(page_lines(F.lit(html)).alias("text"), url_host(F.lit("HTTP://u:p@Www.A.example:80/x")).alias("host")).first()
    assert (row.text, row.host) == ("One two\nthree", "www.a.example")
