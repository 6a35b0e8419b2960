"""Importance resampling: draw documents that look like a target collection.

Texts are compared by how often their word n-grams fall into hashed buckets. A bucket's
gain is the logarithm of its share in the target over its share in the documents; a
document's weight is the sum over its n-grams. Adding Gumbel noise to the weights and
taking the highest sums draws without replacement, in proportion to the weights' exponentials.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from portolan.llm.ngram_buckets import Vocabulary, read_words
from portolan.llm.storage import stored
from portolan.llm.words import text_blocks
from portolan.operators.identity import assign_ids

FREQUENT_WORDS = 20_000


def frequent_words(docs: DataFrame, n: int = FREQUENT_WORDS) -> list[bytes]:
    """Words that make up one in ``n`` words of all texts or more, so at most ``n``, most frequent first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                counts = read_words(data, offsets).words.value_counts()
                yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], names=["word", "n"])

    counts = stored(docs.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")),
                    "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [bytes(r["word"]) for r in counts.filter(F.col("n") * n >= total).orderBy(F.desc("n"), "word").collect()]


def bucket_counts(docs: DataFrame, vocabulary, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                for _, checksums in vocabulary.value.checksums(read_words(data, offsets)):
                    totals += np.bincount(checksums % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]  # at most ``buckets`` rows
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target to that in the source, both smoothed by one."""
    n, s, t = len(source), int(source.sum()), int(target.sum())
    return np.array([floor(1000 * log(float((b + 1) * (s + n)) / float((a + 1) * (t + n))))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, vocabulary, gains: np.ndarray) -> DataFrame:
    """Per document its numbers of words and n-grams, and the sum of their gains."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                texts = read_words(data, offsets)
                features, weights = np.zeros(len(offsets) - 1, np.int64), np.zeros(len(offsets) - 1, np.int64)
                for first, checksums in vocabulary.value.checksums(texts):
                    ends = np.searchsorted(first, texts.offsets)
                    features += np.diff(ends)
                    weights += np.diff(np.concatenate([[0], np.cumsum(gains[checksums % np.uint32(len(gains))])])[ends])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(features)), *map(pa.array, (np.diff(texts.offsets), features, weights))],
                    names=["doc_id", "n_words", "n_features", "weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weighed, f"doc_id {id_type}, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a repeatable draw from the standard Gumbel distribution."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def importance_resample(docs: DataFrame, target: DataFrame, percent: int = 5, buckets: int = 10_000, min_words: int = 20,
                        seed: int = 42) -> DataFrame:
    """Draw ``percent`` of ``docs`` (doc_id, text) so that they resemble the texts of ``target``.

    Only documents of ``min_words`` words or more can be drawn. Features are all runs of one
    to three words. Frequent words are taken from all documents; what is among them changes
    the speed alone.

    Returns per row doc_id, n_words, n_features, weight, score (weight with noise) and rank:
    1, 2, 3... by falling score, ties to the smaller doc_id, null if not drawn. Null and empty
    texts have no words and weigh 0; repeated rows are ranked one after the other; a null
    doc_id draws as an empty one. Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(frequent_words(docs)))
    gains = bucket_gains(bucket_counts(docs, vocabulary, buckets), bucket_counts(target, vocabulary, buckets))
    scored = stored(document_weights(docs, vocabulary, gains)
                    .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "importance-weights")
    eligible = scored.filter(F.col("n_words") >= min_words)
    drawn = eligible.count() * percent // 100
    ranked = assign_ids(eligible.withColumn("falling", -F.col("score")).withColumn("row", F.monotonically_increasing_id()),
                        ["falling", "doc_id", "row"], id_column="rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked.select(*scored.columns, rank).union(
        scored.filter(F.col("n_words") < min_words).select("*", F.lit(None).cast("bigint").alias("rank")))
