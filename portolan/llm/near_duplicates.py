"""Groups of documents whose sets of word shingles are nearly the same.

Signatures follow SuperMinHash: every shingle puts the signature's positions in an
order of its own, and a position keeps the smallest (rank, random value) that any
shingle gives it. Ranks are correlated between positions, which lowers the variance
of plain MinHash, and a text is done as soon as each of its positions has a value,
as later ranks can only be larger.

Documents that agree in one band of their signature are candidates. Every candidate
pair is either confirmed on the full sets or already joined by confirmed links, so
the result holds exactly the links of similar texts, up to the chance that a pair
shares no band (below one in ten million at a similarity of 0.8).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from portolan.llm.components import connected_components
from portolan.llm.storage import stored
from portolan.llm.words import distinct_by_text, lists, mixed, shingles, text_blocks, words_of

POSITIONS, BANDS, ROWS = 211, 42, 5  # a prime number of positions, at least BANDS * ROWS
BLOCK = 1024  # documents compared with each other in one step
_EMPTY = np.uint64(2**64 - 1)


def signatures(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``POSITIONS`` values for each text's elements."""
    n = len(offsets) - 1
    best = np.full(n * POSITIONS, _EMPTY)
    text = np.repeat(np.arange(n), np.diff(offsets))
    start = (elements % np.uint64(POSITIONS)).astype(np.int64)
    step = 1 + (mixed(elements) % np.uint64(POSITIONS - 1)).astype(np.int64)
    for rank in range(POSITIONS):
        value = np.uint64(rank << 32) | (mixed(elements + np.uint64(rank + 1)) >> np.uint64(32))
        np.minimum.at(best, text * POSITIONS + (start + step * rank) % POSITIONS, value)
        open_texts = (best.reshape(n, POSITIONS) == _EMPTY).any(1)
        left = open_texts[text]
        if not left.any():
            break
        elements, text, start, step = elements[left], text[left], start[left], step[left]
    return best.reshape(n, POSITIONS)


def _band_keys(signature: np.ndarray) -> np.ndarray:
    key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signature), 1))
    for row in range(ROWS):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + signature[:, row:BANDS * ROWS:ROWS])
    return key


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """Per row: number of distinct shingles, two sums that name the set, band keys."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in text_blocks(batch.column("text")):
                values, offsets = distinct_by_text(*shingles(words_of(data, at, fold_case=True), size))
                counts = np.diff(offsets)
                sums = [np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(v)])[offsets])
                        for v in (mixed(values), mixed(values ^ np.uint64(0x5851F42D4C957F2D)))]
                keys = _band_keys(signatures(values, offsets))
                ends = np.concatenate([[0], np.cumsum(np.where(counts > 0, BANDS, 0))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(counts)), pa.array(counts.astype(np.int64)),
                     *(pa.array(s.view(np.int64)) for s in sums), lists(keys[counts > 0].ravel(), ends)],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        profile, f"doc_id {kind}, n_shingles long, set_a long, set_b long, bands array<long>")


def _shingle_sets(docs: DataFrame, size: int) -> DataFrame:

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in text_blocks(batch.column("text")):
                found = lists(*distinct_by_text(*shingles(words_of(data, at, fold_case=True), size)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(found)), found],
                                                 names=["doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sets, f"doc_id {kind}, shingles array<long>")


def _links_between_components(percent: int):
    """For one block of a cluster: links that join components, at most one less than there are documents."""

    def links(key: tuple, block: pa.Table) -> pa.Table:
        ids, outer = block["doc_id"].to_pylist(), block["is_outer"].to_numpy()
        sets = block["shingles"].combine_chunks()
        sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
        counts = np.diff(sets.offsets.to_numpy())
        names, values, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(ids)), counts)
        shared = times[values] > 1
        row, column = row[shared], (np.cumsum(times > 1) - 1)[values[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        left, right = np.flatnonzero(outer), np.flatnonzero(~outer)
        common = np.zeros((len(left), len(right)), np.float32)
        width = 4096
        for low in range(0, int((times > 1).sum()), width):
            a, b = np.searchsorted(column, [low, low + width])
            marks = np.zeros((len(ids), width), np.float32)
            marks[row[a:b], column[a:b] - low] = 1
            common += marks[left] @ marks[right].T
        union = counts[left][:, None] + counts[right][None] - common
        component = block["component"].to_pylist()
        parent = {c: c for c in component}

        def root(x):
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        out = []
        for i, j in zip(*np.nonzero(100 * common >= percent * union)):
            i, j = left[i], right[j]
            if (a := root(component[i])) != (b := root(component[j])):
                parent[a] = b
                out.append((ids[i], ids[j]))
        kind = block.schema.field("doc_id").type
        return pa.table({"a": pa.array([x for x, _ in out], kind), "b": pa.array([x for _, x in out], kind)})

    return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text; other columns are ignored) by near-equal text.

    Two documents are linked when 100 * |common shingles| >= percent * |all shingles|,
    over their distinct runs of ``shingle_words`` words (A-Z read as a-z). Returns per
    row doc_id, n_shingles, component_id (smallest doc_id reachable over links) and
    kept (doc_id = component_id).

    A text without words, or a null one, is linked with nothing. Rows that repeat a
    doc_id are one document that has each of their texts. A row without a doc_id is
    returned as kept with its class's component, or none when nothing equals it.
    """
    profiles = stored(_profiles(docs, shingle_words), "shingle-profiles")
    # Equal sets count as one text from here on, under their smallest id.
    classes = stored(profiles.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
                     .agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                     .select("set_a", "set_b", "first.*"), "shingle-classes")
    buckets = classes.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    shared = stored(buckets.join(sizes, "bucket"), "shared-buckets")
    # The hub of a bucket is its most central member: near copies of one text mostly link to it.
    weight = shared.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    hubs = (shared.join(weight, "doc_id").groupBy("bucket")
            .agg(F.max(F.struct("weight", "doc_id")).alias("top")).select("bucket", F.col("top.doc_id").alias("hub")))
    clusters = stored(shared.join(hubs, "bucket").select("hub", "doc_id").distinct(), "clusters")
    # The candidates grow with the corpus, so their ids are never broadcast.
    candidates = clusters.select("doc_id").distinct().hint("merge")
    sets = stored(_shingle_sets(docs.join(candidates, "doc_id", "left_semi"), shingle_words), "shingle-sets")

    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    to_hub = (clusters.filter("hub != doc_id").join(sets.toDF("hub", "hub_shingles"), "hub").join(sets, "doc_id")
              .filter(100 * common >= percent * (F.size("shingles") + F.size("hub_shingles") - common))
              .select(F.col("hub").alias("a"), F.col("doc_id").alias("b")))
    found = stored(connected_components(to_hub), "hub-components")

    # What the hubs left apart is compared in blocks, skipping pairs that are joined already.
    member = clusters.join(found.toDF("doc_id", "component"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    # Only documents outside a cluster's largest component are compared, each with all members.
    sizes = member.groupBy("hub", "component").agg(F.count("*").alias("n"))
    apart = (sizes.groupBy("hub").agg(F.sum("n").alias("members"), F.max(F.struct("n", "component")).alias("main"))
             .filter("members > 2 and members > main.n")
             .select("hub", F.col("main.component").alias("main"), F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"),
                     F.ceil((F.col("members") - F.col("main.n")) / BLOCK).cast("int").alias("outer_blocks")))

    def part(blocks: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")

    def place(outer: Column, inner: Column, is_outer: bool) -> Column:
        return F.struct(outer.alias("outer_block"), inner.alias("block"), F.lit(is_outer).alias("is_outer"))

    as_member = F.transform(F.sequence(F.lit(0), F.col("outer_blocks") - 1), lambda i: place(i, part("blocks"), False))
    as_outer = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: place(part("outer_blocks"), i, True))
    places = F.when(F.col("component") == F.col("main"), as_member).otherwise(F.concat(as_member, as_outer))
    blocks = (member.join(apart, "hub").select("hub", "doc_id", "component", F.inline(places)).join(sets, "doc_id")
              .select("hub", "outer_block", "block", "doc_id", "component", "is_outer", "shingles"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    more = blocks.groupBy("hub", "outer_block", "block").applyInArrow(
        _links_between_components(percent), f"a {kind}, b {kind}")
    groups = connected_components(found.toDF("a", "b").union(more)).toDF("first_id", "group_id")

    named = classes.select("set_a", "set_b", F.col("doc_id").alias("first_id")).join(groups, "first_id", "left")
    component = F.coalesce("group_id", "first_id", "doc_id")
    return (profiles.drop("bands").join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, component).otherwise(F.col("doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
