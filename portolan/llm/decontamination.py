"""Passages of benchmark items inside training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from portolan.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_BROADCAST_WINDOWS = 5_000_000  # 8 bytes each, about twice that when broadcast


def normal_words(text: Column) -> Column:
    """Runs of digits, small letters and non-ASCII characters, after reading A-Z as a-z."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), 0)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find every window of ``window`` consecutive item words in ``docs`` (doc_id, text).

    An item (``benchmark``: item_id, text) of fewer words, but not none, is one window.
    The hashes of all windows are broadcast after their number is checked (above
    ``MAX_BROADCAST_WINDOWS`` the planner chooses the join), every window of every
    document is looked up, and hits are confirmed on the words themselves.

    Returns per row of ``docs``: doc_id, n_words, n_hit (words inside any hit), item_ids
    (items with hits, sorted as strings). Null texts have no words. Items without an id
    count for n_hit but aren't listed. Equal rows get equal results.
    """
    words = benchmark.select("item_id", normal_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    begin = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))).alias("begin")
    grams = stored(words.select("item_id", "words", begin)
                   .select("item_id", F.slice("words", F.col("begin"), F.lit(window)).alias("gram"))
                   .select(F.xxhash64("gram").alias("key"), "gram", "item_id").distinct(), "benchmark-windows")
    lengths = [r[0] for r in grams.select(F.size("gram")).distinct().collect()]  # at most ``window`` values
    keys = grams.select("key").distinct()
    if keys.count() <= MAX_BROADCAST_WINDOWS:
        keys = F.broadcast(keys)

    text_key = F.xxhash64("text").alias("text_key")
    places = (docs.select("doc_id", text_key, normal_words(F.col("text")).alias("words"))
              .select("doc_id", "text_key", "words", F.posexplode("words").alias("at", "word")))
    if len(lengths) != 1:
        places = places.withColumn("length", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")))
    else:
        places = places.withColumn("length", F.lit(lengths[0]))
    gram = F.slice("words", F.col("at") + 1, F.col("length"))
    hits = (places.filter("at + length <= size(words)").withColumn("key", F.xxhash64(gram)).join(keys, "key")
            .select("doc_id", "text_key", "at", "length", "key", gram.alias("gram"))
            .join(grams, ["key", "gram"]))
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("at", "length"))),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda acc, x: F.struct(
            F.greatest(acc["end"], x["at"] + x["length"]).alias("end"),
            (acc["total"] + F.greatest(F.lit(0), x["at"] + x["length"] - F.greatest(acc["end"], x["at"]))).alias("total")),
        lambda acc: acc["total"])
    by_doc = (hits.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
              .agg(covered.cast("long").alias("n_hit"),
                   F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    counted = docs.select("doc_id", F.size(normal_words(F.col("text"))).cast("long").alias("n_words"), text_key)
    return (counted.join(by_doc, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
