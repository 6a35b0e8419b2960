"""Removal of passages that an earlier document, or an earlier part of the same one, has too.

A passage repeats when ``window`` consecutive words do. Each window is filed under its
anchor, the smallest hash of any ``GRAM`` words in it, so equal windows have equal
anchors. Only windows whose anchor occurs twice travel on: they are dealt by anchor to
shards, and each shard indexes its passages and looks up every window in them. An anchor
with more words than a shard should hold has its windows dealt one by one instead, by a
hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F

from portolan.llm.fm_index import FMIndex
from portolan.llm.storage import stored
from portolan.llm.words import Words, lists, mixed, text_blocks, words_of

GRAM = 6
MAX_RUN = 32  # windows in one record
SHARD_WORDS = 1_500_000
_STEP = np.uint64(0xD1342543DE82EF95)


def _grams(hashes: np.ndarray, window: int) -> np.ndarray:
    """Hashes of the ``GRAM`` words from each word on, and of ``window`` empty places after them."""
    n = len(hashes) + window
    padded, grams = np.concatenate([hashes, np.zeros(2 * window, np.uint64)]), np.zeros(n, np.uint64)
    for j in range(GRAM):
        grams = grams * _STEP + padded[j:j + n]
    return mixed(grams)


def anchored_runs(words: Words, window: int, grams: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with the same anchor: (first word, number of windows, anchor)."""
    n = len(words.hashes)
    left = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(n)
    whole = left >= window
    if not whole.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, span, width = _grams(words.hashes, window) if grams is None else grams, window - GRAM + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = least[:n]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1])
    since = np.arange(n) - np.maximum.accumulate(np.where(new, np.arange(n), 0))
    starts = np.flatnonzero(whole & (since % MAX_RUN == 0))
    counts = np.diff(np.append(np.cumsum(whole)[starts] - 1, whole.sum()))
    return starts, counts, anchor[starts]


def _may_repeat_inside(grams: np.ndarray, starts: np.ndarray, counts: np.ndarray, anchors: np.ndarray, window: int) -> np.ndarray:
    """Runs that have their anchor at two places, as every run with two equal windows does."""
    places = np.zeros(len(starts), np.int32)
    for j in range(MAX_RUN + window - GRAM):
        places += (grams[np.minimum(starts + j, len(grams) - 1)] == anchors) & (j < counts + window - GRAM)
    return places > 1


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, doc_id, times): of the same anchors in one block of texts the first has their number, the others 0.

    A run that may have equal windows itself counts twice.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, data, at in text_blocks(batch.column("text"), 4 << 20):
                words = words_of(data, at)
                grams = _grams(words.hashes, window)
                starts, counts, anchors = anchored_runs(words, window, grams)
                text = np.searchsorted(words.offsets, starts, side="right") - 1
                _, first, group = np.unique(anchors, return_index=True, return_inverse=True)
                times = np.zeros(len(anchors), np.int32)
                times[first] = np.bincount(group, 1 + _may_repeat_inside(grams, starts, counts, anchors, window), len(first))
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(ids[row + text]), pa.array(times)],
                                                 names=["anchor", "doc_id", "times"])

    return docs.mapInArrow(find, "anchor long, doc_id long, times int")


def _joined(doc: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted single windows as runs: (doc_id, first word, number of windows)."""
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (begin[1:] != begin[:-1] + 1)
    edges = np.flatnonzero(new)
    return doc[edges], begin[edges], np.diff(np.append(edges, len(doc)))


def _single_windows(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, anchors: np.ndarray, doc: np.ndarray,
                    begin: np.ndarray, window: int) -> pa.RecordBatch:
    """The windows of sorted runs one by one, with anchor and hash in place of their words; later equal ones are decided."""
    run = np.repeat(np.arange(len(starts)), counts)
    step = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts, anchors, doc, begin = starts[run] + step, anchors[run], doc[run], begin[run] + step
    value = np.zeros(len(starts), np.uint64)
    for j in range(window):
        value = value * _STEP + hashes[starts + j]
    value = mixed(value)
    _, first, group = np.unique(value, return_index=True, return_inverse=True)
    first = first[group]
    later = (doc[first] != doc) | (begin[first] != begin)
    past_doc, past_begin, past_windows = _joined(doc[later], begin[later])
    doc, begin, anchors, value = doc[~later], begin[~later], anchors[~later], value[~later]
    none, ones = np.zeros(len(past_doc), np.int64), np.ones(len(doc), np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([past_doc, doc])), pa.array(np.concatenate([past_begin, begin])),
         pa.array(np.concatenate([past_windows, ones])), pa.array(np.concatenate([past_doc, value.view(np.int64)])),
         lists(np.column_stack([anchors, value]).ravel(), np.concatenate([none, 2 * np.arange(len(doc) + 1)]))],
        names=["doc_id", "begin", "windows", "anchor", "words"])


def _passages(window: int, crowded: np.ndarray):
    """Cut the windows with repeated anchors out of the texts; those that repeat in one block are decided there.

    Runs with ``crowded`` anchors are given as single windows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            wanted = batch.column("anchors")
            for row, data, at in text_blocks(batch.column("text"), 4 << 20):
                words = words_of(data, at)
                starts, counts, anchors = anchored_runs(words, window)
                known = np.unique(wanted.slice(row, len(at) - 1).flatten().to_numpy(zero_copy_only=False).view(np.uint64))
                keep = np.isin(anchors, known)
                starts, counts, anchors = starts[keep], counts[keep], anchors[keep]
                text = np.searchsorted(words.offsets, starts, side="right") - 1
                doc, begin = ids[row + text], starts - words.offsets[text]
                order = np.lexsort((begin, doc))
                runs = [x[order] for x in (starts, counts, anchors, doc, begin)]
                single = np.isin(runs[2], crowded)
                if single.any():
                    yield _single_windows(words.hashes, *(x[single] for x in runs), window)
                starts, counts, anchors, doc, begin = (x[~single] for x in runs)
                value = counts.astype(np.uint64)
                for j in range(MAX_RUN + window - 1):
                    inside = j < counts + window - 1
                    value = np.where(inside, value * _STEP + words.hashes[np.minimum(starts + j, len(words.hashes) - 1)], value)
                _, first, group = np.unique(mixed(value), return_index=True, return_inverse=True)
                first = first[group]
                later = (doc[first] != doc) | (begin[first] != begin)
                sizes = np.where(later, 0, counts + window - 1)
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                index = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(begin), pa.array(counts), pa.array(anchors.view(np.int64)),
                     lists(words.hashes[index], offsets)], names=["doc_id", "begin", "windows", "anchor", "words"])

    return cut


def _repeats(window: int):
    """For the passages of one shard: the windows that an earlier passage has."""

    def search(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("begin", "ascending")]).combine_chunks()
        passages = shard["words"].combine_chunks()
        passages = passages.chunk(0) if isinstance(passages, pa.ChunkedArray) else passages
        sizes = np.diff(passages.offsets.to_numpy())
        names, symbols = np.unique(passages.flatten().to_numpy(), return_inverse=True)
        # A 0 ends each passage; no window goes over it.
        ends = np.cumsum(sizes + 1) - 1
        begins = ends - sizes
        text = np.zeros(ends[-1] + 1, np.int64)
        text[np.repeat(begins - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(len(symbols))] = symbols + 1
        first = FMIndex(text, len(names) + 1, window).first_matches(text, begins, ends)
        at = np.flatnonzero(first >= 0)
        passage = lambda position: np.searchsorted(ends, position)
        doc, begin = shard["doc_id"].to_numpy(), shard["begin"].to_numpy()
        own, other = passage(at), passage(first[at])
        start = begin[own] + at - begins[own]
        later = (doc[other] != doc[own]) | (begin[other] + first[at] - begins[other] != start)
        return _spans(*_joined(doc[own[later]], start[later]))

    return search


def _spans(doc: np.ndarray, begin: np.ndarray, windows: np.ndarray) -> pa.Table:
    return pa.table({"doc_id": pa.array(doc, pa.int64()), "begin": pa.array(begin, pa.int64()), "windows": pa.array(windows, pa.int64())})


def _repeated_singles(shard: pa.Table) -> pa.Table:
    """The single windows that an earlier one equals."""
    doc, begin = shard["doc_id"].to_numpy(), shard["begin"].to_numpy()
    anchor, value = pa.compute.list_flatten(shard["words"]).to_numpy().reshape(-1, 2).T
    order = np.lexsort((begin, doc, value, anchor))
    doc, begin, anchor, value = doc[order], begin[order], anchor[order], value[order]
    new = np.ones(len(doc), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (value[1:] != value[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))
    later = (doc[first] != doc) | (begin[first] != begin)
    return _spans(doc[later], begin[later], np.ones(later.sum(), np.int64))


def _without_repeats(window: int):

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words = (text.as_py() or "").encode().split()
                n = len(words)
                if spans.is_valid:
                    keep = np.ones(n, bool)
                    for span in spans.as_py():
                        keep[span["begin"]:span["begin"] + span["windows"] + window - 1] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                kept = b" ".join(words)
                rows.append((n, n - len(words), kept.decode(), sha256(kept).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))],
                                                 names=["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])

    return remove


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``docs`` (doc_id long, text) each word inside ``window`` words that also start earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one; all windows
    are judged on the texts as given. Words are divided by ASCII white space. Returns per row
    doc_id, n_words, n_removed, kept (the other words, joined by one space) and kept_sha256.

    Null texts have no words. Rows without a doc_id have no order and stay whole. Rows that
    repeat a doc_id count as one document: equal ones don't remove each other's words.
    ``window`` may be from 17 to 32.
    """
    docs = docs.select("doc_id", "text")
    named = docs.filter("doc_id is not null")
    anchors = stored(_anchors(named, window), "anchors")
    repeated = (anchors.filter("times > 0").selectExpr("doc_id", "anchor", "sum(times) over (partition by anchor) as n")
                .filter("n > 1").select("doc_id", "anchor").union(anchors.filter("times = 0").select("doc_id", "anchor")))
    suspects = stored(repeated.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "repeated-anchors")
    runs = suspects.agg(F.sum(F.size("anchors"))).first()[0] or 0
    shards = 1 + runs * (GRAM + window) // SHARD_WORDS
    # Fewer anchors than shards can be crowded.
    crowded = [r["anchor"] for r in suspects.select(F.explode("anchors").alias("anchor")).groupBy("anchor").count()
               .filter(F.col("count") * (GRAM + window) > SHARD_WORDS).collect()] if shards > 1 else []

    # Both joins read one exchange of the texts.
    passages = (named.join(suspects.hint("merge"), "doc_id").mapInArrow(
        _passages(window, np.array(crowded, np.int64).view(np.uint64)), "doc_id long, begin long, windows long, anchor long, words array<long>"))
    found = (passages.select("doc_id", "begin", "windows", "words", F.pmod("anchor", F.lit(shards)).alias("shard"))
             .groupBy("shard").applyInArrow(_passage_results(window), "doc_id long, begin long, windows long"))
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("begin", "windows")).alias("spans"))
    nameless = docs.filter("doc_id is null").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return named.join(spans.hint("merge"), "doc_id", "left").union(nameless).mapInArrow(
        _without_repeats(window), "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")


def _passage_results(window: int):
    """Passages decided before (without words) as they are, and what the others and the single windows repeat."""
    search = _repeats(window)

    def results(shard: pa.Table) -> pa.Table:
        sizes = pa.compute.list_value_length(shard["words"])
        decided = shard.filter(pa.compute.equal(sizes, 0)).select(["doc_id", "begin", "windows"])
        singles, open_ones = shard.filter(pa.compute.equal(sizes, 2)), shard.filter(pa.compute.greater(sizes, 2))
        found = [decided] + [_repeated_singles(singles)] * (len(singles) > 0)
        return pa.concat_tables(found + [search(open_ones)] if len(open_ones) else found)

    return results
