"""Merkle fingerprints of texts: a tree over sections, paragraphs and pieces of paragraphs.

A text's sections are divided by blank lines and its paragraphs by line ends. A paragraph
is cut into pieces at ends of words that depend on the text alone, so an insertion changes
the pieces around it and not all that follow. A fingerprint is written
``root:section/paragraph piece piece,paragraph;section/...`` without the spaces: the root's
hash, then each section's hash and its paragraphs, each with the hashes of its pieces if it
has several. Equal roots mean equal texts. Two texts are compared from the top: equal
branches are passed over as a whole, and only differing ones are opened.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from portolan.llm.storage import stored

DIGITS = 5  # of each hash below the root
# The first 12 characters, so that short texts have several pieces; then at least 32, up to the end of a word on one of these characters, or 64 in all.
PIECE = r"(?s)^.{12}|.{32,62}?[.,;:!?adenrst]\s|.{1,64}"


def _text(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it stands there."""
    return F.transform(F.array(value), use)[0]


def merkle_fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; a null text counts as empty."""

    def digest(x: Column) -> Column:
        return F.sha2(x.cast("binary"), 256)

    def pieces(paragraph: Column) -> Column:
        found = F.regexp_extract_all(paragraph, F.lit(PIECE), 0)
        hashes = F.transform(found, lambda x: F.lpad(F.lower(F.hex(F.xxhash64(x).bitwiseAND(F.lit(16**DIGITS - 1)))), DIGITS, "0"))
        return F.when(F.char_length(paragraph) > 12, F.array_join(hashes, "")).otherwise("")

    def paragraph(x: Column) -> Column:
        return F.struct(digest(x).alias("hash"), pieces(x).alias("pieces"))

    def section(paragraphs: Column) -> Column:
        branches = F.transform(paragraphs, lambda p: F.concat(F.substring(p["hash"], 1, DIGITS), p["pieces"]))
        return F.struct(digest(F.array_join(paragraphs["hash"], "")).alias("hash"), F.array_join(branches, ",").alias("branches"))

    sections = F.transform(F.split(_text(text), "\n\n"), lambda s: F.transform(F.split(s, "\n"), paragraph))
    return _with(F.transform(sections, section), lambda tree: F.concat(
        digest(F.array_join(tree["hash"], "")), F.lit(":"),
        F.array_join(F.transform(tree, lambda s: F.concat(F.substring(s["hash"], 1, DIGITS), F.lit("/"), s["branches"])), ";")))


def _sections(fingerprint: Column) -> Column:
    return F.split(F.substring_index(fingerprint, ":", -1), ";")


def _paragraphs(sections: Column) -> Column:
    return F.flatten(F.transform(sections, lambda s: F.split(F.substring_index(s, "/", -1), ",")))


def _pieces(paragraphs: Column) -> Column:
    """Hashes of the pieces; a paragraph of one piece stands for it."""
    every = F.lit(f"[0-9a-f]{{{DIGITS}}}")
    return F.flatten(F.transform(paragraphs, lambda p: F.when(F.length(p) > DIGITS, F.regexp_extract_all(
        F.substring(p, DIGITS + 1, 1 << 30), every, 0)).otherwise(F.array(p))))


def _opened(a: Column, b: Column) -> Column:
    """Both lists of branches without those that they have in common at the beginning, in reverse order."""
    first_other = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return _with(F.when(first_other == 0, F.size(a) + 1).otherwise(first_other), lambda i: F.struct(
        F.reverse(F.slice(a, i, F.size(a))).alias("a"), F.reverse(F.slice(b, i, F.size(b))).alias("b")))


def _differing(a: Column, b: Column) -> Column:
    """What lies between the branches that both lists have in common at either end."""
    return _with(_opened(a, b), lambda x: _opened(x["a"], x["b"]))


def _n_shared(a: Column, b: Column) -> Column:
    """How many pieces of two lists can be paired with an equal one."""
    marked = F.sort_array(F.concat(F.transform(a, lambda x: F.concat(x, F.lit("a"))), F.transform(b, lambda x: F.concat(x, F.lit("b")))))

    def step(state: Column, x: Column) -> Column:
        piece = F.substring(x, 1, DIGITS)
        waiting = F.when(piece == state["piece"], state["waiting"]).otherwise(0)
        paired = x.endswith("b") & (waiting > 0)
        return F.struct(piece.alias("piece"), (waiting + F.when(x.endswith("a"), 1).when(paired, -1).otherwise(0)).alias("waiting"),
                        (state["n"] + paired.cast("int")).alias("n"))

    start = F.struct(F.lit("").alias("piece"), F.lit(0).alias("waiting"), F.lit(0).alias("n"))
    return F.when(F.arrays_overlap(a, b), F.aggregate(marked, start, step, lambda s: s["n"])).otherwise(0)


def likeness(first: Column, second: Column) -> Column:
    """Share of all pieces of two fingerprints that have an equal one in the other, from 0 to 1; 1 if the roots are equal.

    Repeated pieces count as often as both have them; their order doesn't matter.
    """

    def share(a: Column, b: Column) -> Column:
        rest = _with(_differing(a, b), lambda x: _differing(_paragraphs(x["a"]), _paragraphs(x["b"])))
        total = lambda x: F.size(_pieces(_paragraphs(x)))
        return _with(F.struct(total(a).alias("a"), total(b).alias("b")), lambda n: _with(
            _with(rest, lambda x: _differing(_pieces(x["a"]), _pieces(x["b"]))),
            lambda x: 2 * (n["a"] - F.size(x["a"]) + _n_shared(x["a"], x["b"])) / (n["a"] + n["b"])))

    branches = F.struct(_sections(first).alias("a"), _sections(second).alias("b"))
    return F.when(F.substring_index(first, ":", 1) == F.substring_index(second, ":", 1), 1.0).otherwise(
        _with(branches, lambda x: share(x["a"], x["b"])))


def changed_branches(first: Column, second: Column) -> Column:
    """Places in the first text that the second lacks: an array of (section, paragraph), both counted from 1.

    Only the sections that differ are opened.
    """
    opened = F.array_except(_sections(first), _sections(second))
    lacking = F.array_except(_paragraphs(opened), _paragraphs(F.array_except(_sections(second), _sections(first))))

    def places(section: Column, i: Column) -> Column:
        paragraphs = F.transform(_paragraphs(F.array(section)), lambda p, j: F.struct(
            (i + 1).alias("section"), (j + 1).alias("paragraph"), F.array_contains(lacking, p).alias("lacks")))
        found = F.transform(F.filter(paragraphs, lambda p: p["lacks"]), lambda p: F.struct(p["section"], p["paragraph"]))
        return F.when(F.array_contains(opened, section), found).otherwise(F.slice(found, 1, 0))

    return F.flatten(F.transform(_sections(first), places))


def next_ids(ids: DataFrame) -> DataFrame:
    """For distinct ``doc_id`` numbers, the next one in descending order; the first follows the last.

    Ids are dealt out by range and ordered within each range. Only the ranges' ends meet in one task.
    """
    # Stored, as a lost task could deal the ids out anew.
    ranges = stored(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "id-ranges")
    inner = ranges.selectExpr("*", "lead(doc_id) over (partition by range order by doc_id desc) as inner_id")
    ends = (ranges.groupBy("range").agg(F.max("doc_id").alias("top"))
            .selectExpr("range", "coalesce(lead(top) over (order by top desc), max(top) over ()) as outer_id"))
    return inner.join(ends, "range").select(*ids.columns, F.coalesce("inner_id", "outer_id").alias("next_id"))


def fingerprints_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text) and an edited version of it.

    The edited text has the last third of its characters replaced by the first as many of
    the next document, in descending order of doc_id. Returns doc_id, n_chars, edited (the
    text), fingerprint, edited_fingerprint, near_edited and near_next: the likeness of the
    text's fingerprint to those of the edited text and of the next document.

    Null texts count as empty. Rows that repeat a doc_id are each returned; as next document
    the one with the smallest text stands for them. Rows without a doc_id have no next
    document: their last third is removed, and near_next is 0.
    """
    docs = docs.select("doc_id", "text")
    length = F.char_length(_text(F.col("text")))
    named = docs.filter("doc_id is not null")
    sizes = named.groupBy("doc_id").agg(F.max(length).alias("n"))
    link = next_ids(sizes).select(F.col("doc_id").alias("receiver"), F.col("next_id").alias("doc_id"),
                                  F.floor(F.col("n") / 3).cast("int").alias("wanted"))
    # Only the part of the next text that is used travels on.
    following = (named.join(link.hint("merge"), "doc_id")
                 .select("receiver", F.substring(_text(F.col("text")), F.lit(1), F.col("wanted")).alias("start"),
                         merkle_fingerprint(F.col("text")).alias("next_fingerprint"))
                 .groupBy("receiver").agg(F.min(F.struct("start", "next_fingerprint")).alias("next")))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    own = F.substring(_text(F.col("text")), F.lit(1), (F.col("n_chars") - third).cast("int"))
    nameless = docs.filter("doc_id is null").withColumn("next", F.lit(None).cast(following.schema["next"].dataType))
    # This join reads the same exchange of the texts as the one above.
    return (named.join(following.hint("merge"), F.col("doc_id") == F.col("receiver"), "left")
            .select("doc_id", "text", "next").union(nameless)
            .withColumn("n_chars", length.cast("long"))
            .withColumn("edited", F.concat(own, F.coalesce(F.substring(F.col("next.start"), F.lit(1), third), F.lit(""))))
            .withColumn("fingerprint", merkle_fingerprint(F.col("text")))
            .withColumn("edited_fingerprint", merkle_fingerprint(F.col("edited")))
            .select("doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    F.coalesce(likeness(F.col("fingerprint"), F.col("next.next_fingerprint")), F.lit(0.0)).alias("near_next")))
