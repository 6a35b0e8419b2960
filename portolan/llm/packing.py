"""Packing of tokenised documents into training sequences of one length.

Every document is cut into full windows and a shorter tail. The tails are packed by
their length histogram: all pairs and triples of lengths that fill a window exactly
are enumerated, non-negative least squares gives how often to use each, the counts are
rounded down, and what is left is packed greedily. Tails that would leave a gap there
are cut into powers of two, which fill windows without gaps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from portolan.llm.storage import stored
from portolan.llm.tokens import word_tokenizer

SEGMENT_SCHEMA = "tail int, first long, past long, piece int, start int, length int, position long, stride int"


def combinations(window: int, present: np.ndarray) -> np.ndarray:
    """All pairs (with 0) and triples of present lengths that add up to ``window``, smallest first."""
    lengths = np.concatenate([[0], np.flatnonzero(present)])
    a, b = np.meshgrid(lengths, lengths, indexing="ij")
    a, b = a[a <= b], b[a <= b]
    c = window - a - b
    fits = (c >= b) & (c < window)
    a, b, c = a[fits], b[fits], c[fits]
    return np.column_stack([a, b, c])[present[c] > 0]


def repeat_counts(columns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each combination to match the histogram.

    Accelerated projected gradient; each row of ``columns`` lists the lengths one use takes.
    """
    n = len(histogram)
    used = columns > 0
    degree = np.bincount(columns[used], minlength=n)
    rate = 1 / np.maximum(1, (degree[columns] * used).sum(1))
    x = y = np.zeros(len(columns))
    t = 1.0
    for _ in range(steps):
        short = np.bincount(columns.ravel(), np.repeat(y, 3), n) - histogram
        short[0] = 0
        new = np.maximum(0, y - rate * short[columns].sum(1))
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    return x


def pack_tails(histogram: np.ndarray, window: int) -> tuple[list[tuple], int]:
    """Places for ``histogram[n]`` tails of each length n: (segments, number of sequences).

    A segment (tail, first, past, piece, start, length, position, stride) says that tails
    ``first`` to ``past - 1`` of length ``tail`` have their piece ``start``, ``length`` at
    ``position + (number - first) * stride``, counted over all sequences laid end to end.
    """
    left, taken = histogram.astype(np.int64), np.zeros(window, np.int64)
    segments: list[tuple] = []
    sequences = 0

    def use(lengths: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for n in lengths:
            first = int(taken[n])
            segments.append((n, first, first + times, -1, 0, n, sequences * window + offset, window))
            taken[n] += times
            left[n] -= times
            offset += n
        sequences += times

    columns = combinations(window, left)
    if len(columns):
        counts = np.floor(repeat_counts(columns, left.astype(float)) + 1e-6).astype(np.int64)
        for j in np.argsort(-counts, kind="stable"):
            need = Counter(int(n) for n in columns[j] if n)
            if (times := min(int(counts[j]), *(int(left[n]) // k for n, k in need.items()))) > 0:
                use(sorted(need.elements(), reverse=True), times)

    to_cut = []
    for longest in range(window - 1, 0, -1):
        while left[longest]:
            lengths, gap = [longest], window - longest
            free = left.copy()
            free[longest] -= 1
            while gap and len(fit := np.flatnonzero(free[1:gap + 1])):
                lengths.append(n := int(fit[-1]) + 1)
                free[n] -= 1
                gap -= n
            filled = window - gap
            if gap > window // 64 and filled & (filled - 1):
                to_cut.append((longest, int(left[longest])))
                left[longest] = 0
            else:
                use(lengths, min(int(left[n]) // k for n, k in Counter(lengths).items()))

    position = sequences * window
    for bit in range(window.bit_length() - 1, -1, -1):
        size = 1 << bit
        for n, times in to_cut:
            if n & size:
                start, first = n >> (bit + 1) << (bit + 1), int(taken[n])
                piece = (n >> (bit + 1)).bit_count()
                segments.append((n, first, first + times, piece, start, size, position, size))
                position += times * size
    return segments, -(-position // window)


def _token_profiles(docs: DataFrame, vocabulary: bytes, window: int) -> DataFrame:
    """Per document its number of tokens and the checksums of all pieces it may be cut into."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = word_tokenizer(vocabulary), TaskContext.get().partitionId()
        tails, windows = Counter(), 0
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = memoryview(tokenizer.ids(text.as_py() or "") + b"\0\0\0\0")
                n = len(ids) // 4
                full, tail = divmod(n, window)
                sums = [crc32(ids[i * 4 * window:(i + 1) * 4 * window]) for i in range(full)]
                at, cuts = full * window, []
                for bit in range(window.bit_length() - 1, -1, -1):
                    if tail >> bit & 1:
                        cuts.append(crc32(ids[4 * at:4 * (at + (1 << bit))]))
                        at += 1 << bit
                rows.append((n, sums, windows, tail, crc32(ids[4 * full * window:]), cuts, task, tails[tail]))
                tails[tail] += 1
                windows += full
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names=names)

    many = pa.list_(pa.int64())
    names = ["doc_id", "doc_tokens", "window_sums", "first_window", "tail", "tail_sum", "cut_sums", "task", "number"]
    types = [pa.int64(), many, pa.int64(), pa.int32(), pa.int64(), many, pa.int32(), pa.int64()]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        profile, f"doc_id {kind}, doc_tokens long, window_sums array<long>, first_window long, tail int, "
                 "tail_sum long, cut_sums array<long>, task int, number long")


def pack_documents(docs: DataFrame, vocabulary: bytes, window: int = 1024) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` tokens, a power of two.

    A document is its token ids followed by id 0; a null text is empty. Returns one row per
    piece: doc_id, start and length (in the document's ids), ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset (in the sequence).
    Pieces of a sequence follow each other without gaps, so it is padded only at its end.
    Every row of ``docs`` is packed, also repeated ones and rows without a doc_id.
    """
    if window < 2 or window & (window - 1):
        raise ValueError("window must be a power of two")
    spark = docs.sparkSession
    profiles = stored(_token_profiles(docs, vocabulary, window), "token-profiles")
    per_task = profiles.filter("tail > 0").groupBy("tail", "task").agg(F.count("*").alias("n"))
    histogram = np.zeros(window, np.int64)
    for row in per_task.groupBy("tail").agg(F.sum("n").alias("n")).collect():  # below ``window`` rows
        histogram[row["tail"]] = row["n"]
    segments, sequences = pack_tails(histogram, window)
    # Their number depends on ``window`` alone: at most one for each length in each combination.
    places = F.broadcast(spark.createDataFrame(segments, SEGMENT_SCHEMA))

    earlier = per_task.selectExpr("tail", "task", "sum(n) over (partition by tail order by task) - n as earlier")
    number = F.col("earlier") + F.col("number")
    position = F.col("position") + (F.col("nth") - F.col("first")) * F.col("stride")
    tails = (profiles.drop("window_sums").join(earlier, ["tail", "task"]).withColumn("nth", number)
             .join(places, "tail").filter("nth >= first and nth < past")
             .select("doc_id", (F.col("doc_tokens") - F.col("tail") + F.col("start")).alias("start"),
                     F.col("length").cast("long").alias("length"),
                     F.when(F.col("piece") < 0, F.col("tail_sum")).otherwise(F.get("cut_sums", F.col("piece"))).alias("ids_crc32"),
                     "doc_tokens", F.floor(position / window).alias("sequence_id"), (position % window).alias("offset")))
    windows = (profiles.select("doc_id", "doc_tokens", "task", "first_window", F.posexplode("window_sums").alias("i", "sum"))
               .select("doc_id", (F.col("i") * F.lit(window).cast("long")).alias("start"),
                       F.lit(window).cast("long").alias("length"), F.col("sum").alias("ids_crc32"), "doc_tokens",
                       (sequences + F.shiftleft(F.col("task").cast("long"), 40) + F.col("first_window") + F.col("i")).alias("sequence_id"),
                       F.lit(0).cast("long").alias("offset")))
    return windows.union(tails)
