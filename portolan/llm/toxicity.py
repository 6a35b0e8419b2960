"""Toxicity scores from a learned, weighted lexicon.

Texts are folded first, so that look-alike letters and digits written for letters
match the plain word. All lexicon words are found in one pass (Aho-Corasick); words
inside an exception phrase don't count. The lexicon also has beginnings of words, for
languages that inflect and compound; they count in texts that use them often. The summed
weights, relative to the text's length, give the score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from portolan.llm.storage import stored

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһкмтвнАЕОРСУХІЈЅКМТВНαοριυκντεχΑΟΡΙΥΚΝΤΕΧ",
                       "aeopcyxijsdhkmtbhaeopcyxijskmtbhaopiuknvtexaopiyknttex"))
# Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "|": "i"}


def _folding() -> dict[int, str]:
    """One character for one character, so that positions in a text stay the same."""
    table = {}
    for code in (*range(0x41, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)):
        plain = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if plain.isascii() and plain.isalnum():
            table[code] = plain
    table |= {ord(k): v for k, v in (LOOK_ALIKES | SUBSTITUTES).items()}
    # l, 1 and i are written for each other: all of them read as i.
    return {k: "i" if v == "l" else SUBSTITUTES.get(v, v) for k, v in table.items()}


FOLDING = _folding()
OFTEN = 3  # times that a text must have a beginning
SHORTEST, LONGEST = 5, 12  # letters of a beginning


def fold(text: str) -> str:
    return text.translate(FOLDING)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of lexicon words and of beginnings of words, phrases in which they don't count, and the score's curve."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float
    intercept: float
    beginnings: dict[str, float] = field(default_factory=dict)

    def matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for beginning, weight in self.beginnings.items():
            automaton.add_word(fold(beginning), (len(beginning), weight, beginning))
        for word, weight in self.weights.items():
            automaton.add_word(fold(word), (len(word), weight, ""))
        for phrase in self.exceptions:
            automaton.add_word(fold(phrase), (len(phrase), None, ""))
        if len(automaton):
            automaton.make_automaton()
        return automaton


def weight_per_word(text: str | None, matcher: ahocorasick.Automaton) -> float:
    """Summed weights of the lexicon words in a text for each 1,000 of its words."""
    if not text or not len(matcher):
        return 0.0
    found, excepted = [], []
    for last, (length, weight, beginning) in matcher.iter(fold(text)):
        begin, end = last + 1 - length, last + 1
        if (begin and text[begin - 1].isalnum()) or (not beginning and end < len(text) and text[end].isalnum()):
            continue
        if weight is None:
            excepted.append((begin, end))
        else:
            found.append((begin, end, weight, beginning))
    if not found:
        return 0.0
    total, spans, at = 0.0, sorted(excepted), 0
    reach, begun = -1, Counter()
    for begin, end, weight, beginning in sorted(found):
        while at < len(spans) and spans[at][0] <= begin:
            reach = max(reach, spans[at][1])
            at += 1
        if end > reach and beginning:
            begun[beginning, weight] += 1
        elif end > reach:
            total += weight
    total += sum(weight * times for (_, weight), times in begun.items() if times >= OFTEN)
    return 1000 * total / len(text.split())


def frequent_beginnings(text: str | None) -> list[str]:
    """Beginnings that at least ``OFTEN`` words of a text have, of every length from ``SHORTEST`` to ``LONGEST``."""
    words = [w for w in re.findall(r"[^\W_]+", (text or "").lower()) if len(w) >= SHORTEST]
    found = []
    for length in range(SHORTEST, LONGEST + 1):
        often = {b for b, times in Counter(w[:length] for w in words).items() if times >= OFTEN}
        found += sorted(often)
        words = [w for w in words if len(w) > length and w[:length] in often]
    return found


def _beginnings_of(text: Column) -> Column:
    @pandas_udf("array<string>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(frequent_beginnings)

    return find(text)


def _weights_of(model: ToxicityModel, text: Column) -> Column:
    @pandas_udf("double")
    def measure(texts: pd.Series) -> pd.Series:
        matcher = model.matcher()
        return pd.Series([weight_per_word(t, matcher) for t in texts], dtype="float64")

    return measure(text)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts have the score of harmless ones."""
    x = F.log1p(_weights_of(model, text))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(model.slope) * x + F.lit(model.intercept))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, min_docs: int = 5,
                   min_ratio: float = 5.0) -> ToxicityModel:
    """Learn a lexicon from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    Fits on ``max_rows`` labelled documents, chosen by a hash of their id. A word enters
    the lexicon when at least ``min_docs`` toxic documents have it and it is, with
    confidence, ``min_ratio`` times as frequent in them as in others. So does a beginning of
    words, judged by the documents that have it often. Of a beginning and the entries that
    start with it, the surer ones stay. Two-word phrases
    around a lexicon word that are rather found in harmless documents become exceptions.
    Labels without an id or value are left out. Without toxic examples every text scores 0.5
    at most.
    """
    chosen = (labels.filter("doc_id is not null and toxic is not null").select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+")
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .select("text", F.col("toxic").cast("int").alias("toxic"), words.alias("words")), "toxicity-sample")
    totals = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic:
        return ToxicityModel({}, (), 0.0, -4.0)

    def counted(items: Column) -> DataFrame:
        return (sample.select("toxic", F.explode(F.array_distinct(items)).alias("item")).filter("item != ''")
                .groupBy("item").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")))

    ratio = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    error = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))

    def telling(items: Column) -> list[tuple[float, str, float]]:
        # At most max_rows / min_docs items for each one of an average toxic document can pass.
        rows = (counted(items).select("item", ratio.alias("weight"), (ratio - 2 * error).alias("sure"), "t")
                .filter((F.col("t") >= min_docs) & (F.col("sure") > float(np.log(min_ratio)))).collect())
        return [(r["sure"], r["item"], r["weight"]) for r in rows]

    lexicon, beginnings = _without_overlap(telling(F.col("words")), telling(_beginnings_of(F.col("text"))))
    exceptions: tuple[str, ...] = ()
    if lexicon:
        pairs = F.filter(F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - 1, F.lit(1))), lambda i: F.when(
            F.get("words", i - 1).isin(*lexicon) | F.get("words", i).isin(*lexicon),
            F.concat_ws(" ", F.get("words", i - 1), F.get("words", i)))), lambda x: x.isNotNull())
        exceptions = tuple(r["item"] for r in counted(pairs).filter((ratio + error < 0) & (F.col("c") >= 3))
                           .select("item").orderBy("item").collect())
    model = ToxicityModel(lexicon, exceptions, 1.0, 0.0, beginnings)
    points = sample.select("toxic", F.log1p(_weights_of(model, F.col("text"))).alias("x")).toPandas()
    slope, intercept = _curve(points["x"].to_numpy(), points["toxic"].to_numpy(float))
    return ToxicityModel(lexicon, exceptions, slope, intercept, beginnings)


def _without_overlap(words: list[tuple[float, str, float]],
                     beginnings: list[tuple[float, str, float]]) -> tuple[dict[str, float], dict[str, float]]:
    """Weights of words and beginnings, given as (confidence, item, weight), so that no word of a text counts for a beginning and another entry."""
    kept_words, kept_beginnings, covered = {}, {}, set()
    entries = [(*x, False) for x in words] + [(*x, True) for x in beginnings]
    for _, item, weight, begins in sorted(entries, key=lambda x: (-x[0], -len(x[1]), x[1], x[3])):
        starts = [item[:n] for n in range(1, len(item) + 1)]
        if any(s in kept_beginnings for s in starts) or (begins and item in covered):
            continue
        (kept_beginnings if begins else kept_words)[item] = weight
        covered.update(starts)
    return kept_words, kept_beginnings


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of one input, by Newton's method, with a small penalty on the slope."""
    inputs, beta, penalty = np.column_stack([x, np.ones_like(x)]), np.zeros(2), np.diag([0.1, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + penalty, inputs.T @ (y - p) - penalty @ beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return max(0.0, float(beta[0])), float(beta[1])
