"""Fill-in-the-middle samples: exact round trips, cut places and the set that finds them."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from portolan.llm.boundaries import ArrayContainer, BitmapContainer, BoundarySet, RunContainer
from portolan.llm.fill_in_middle import fill_in_middle, restored_text
from portolan.llm.jobs import fill_in_middle_documents


@pytest.mark.parametrize("share, kind", [(0.01, ArrayContainer), (0.5, BitmapContainer), (0.999, RunContainer)])
def test_select_equals_the_sorted_positions(share, kind):
    positions = np.flatnonzero(np.random.default_rng(5).random(3 * 65536) < share)
    positions = positions[(positions < 65536) | (positions >= 2 * 65536)]  # one container is empty
    cuts = BoundarySet(positions)
    assert {type(c) for c in cuts.containers} == {kind} and len(cuts) == len(positions)
    for k in [0, len(positions) - 1, *range(0, len(positions), 97)]:
        assert cuts.select(k) == positions[k]
    with pytest.raises(IndexError):
        cuts.select(len(positions))


def expected(doc_id, text):
    """The sample by its definition: (n, form, output)."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(sha256(f"1:{doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_and_round_trip(spark):
    r = random.Random(3)
    texts = ["".join(r.choice(["ab", "Z", " ", "9", "é", "\U0001F600", "\n", "<", "S>"]) for _ in range(r.randint(0, 40))) for _ in range(400)]
    texts += ["a <M> b", "<", "x" * 200_000, "word, " * 30_000, None]
    rows = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    found = fill_in_middle(rows)
    found = found.select("*", restored_text(found["output"], found["form"]).alias("text")).collect()
    assert len(found) == len(texts) and {f["form"] for f in found} == {"plain", "psm", "spm"}
    for f in found:
        text = texts[f["doc_id"]] or ""
        assert (f["n"], f["form"], f["output"]) == expected(f["doc_id"], text)
        assert f["text"] == text
        assert (f["prefix_chars"] is None) == (f["form"] == "plain")


def test_null_ids_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    found = fill_in_middle(rows).collect()
    assert len(found) == 3 and len({f["output"] for f in found if f["doc_id"] == 1}) == 1
    assert fill_in_middle(rows.limit(0)).count() == 0


def test_job_digests(spark, tmp_path):
    spark.createDataFrame([(i, f"one two é {i}") for i in range(30)] + [(99, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in fill_in_middle_documents(spark, str(tmp_path)).collect():
        text = "" if r["doc_id"] == 99 else f"one two é {r['doc_id']}"
        assert r["restored_sha256"] == sha256(text.encode()).hexdigest()
        assert r["output_sha256"] == sha256(expected(r["doc_id"], text)[2].encode()).hexdigest()
