"""Credentials in texts: known notations, and strings too random to be words.

Everything is an expression over built-in functions, so a scan is one stage without a
shuffle, however large one source or one text is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import log2

from pyspark.sql import Column, DataFrame, functions as F

# A key name, a sign and a value; an access key id; a run of hexadecimal digits.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Character classes: what a candidate consists of, its characters, and the bits per character from
# which a window of it counts as random. Random windows have about 3.5 (hexadecimal) and 4.1 bits,
# words and names written together below 3.8.
CLASSES = (
    (r"^[0-9A-Fa-f]+$", "0123456789abcdef", 3.0),
    (r"^", "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-", 3.8),
)
# Candidates that aren't secrets: no digit or no letter, UUIDs, paths, placeholders, counted-up characters.
ALLOWED = (
    r"^[^0-9]*$", r"^[^A-Za-z]*$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(/[a-z_-]+){2}", r"(?i)example|placeholder|x{6}", r"(?i)0123456789|abcdefghij",
)
_BLOCK = 1000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambda functions read it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def match_spans(text: Column, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """(start, end) of every match of ``pattern`` in code points; ``keep`` selects matches by their text.

    The pieces between the matches give their places. Places are added up in blocks, so a
    text with very many matches costs little more than its length.
    """
    span = "array<struct<start:bigint,end:bigint>>"

    def placed(block: Column, begin: Column) -> Column:
        def step(acc: Column, x: Column) -> Column:
            start = acc["at"] + x["gap"]
            end = start + x["length"]
            return F.struct(end.alias("at"), F.when(x["kept"], F.array_append(acc["spans"], F.struct(start.alias("start"), end.alias("end"))))
                            .otherwise(acc["spans"]).alias("spans"))
        return F.aggregate(block, F.struct(begin.alias("at"), F.array().cast(span).alias("spans")), step, lambda acc: acc["spans"])

    def in_blocks(steps: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(steps), F.lit(_BLOCK)), lambda i: F.slice(steps, i, _BLOCK))
        return _let(blocks, lambda b: F.flatten(F.zip_with(b, begins(b), lambda block, begin: F.coalesce(placed(block, begin), F.array().cast(span)))))

    def begins(blocks: Column) -> Column:
        def total(block: Column) -> Column:
            return F.aggregate(block, F.lit(0).cast("bigint"), lambda n, x: n + x["gap"] + x["length"])
        return F.aggregate(blocks, F.array(F.lit(0).cast("bigint")), lambda acc, b: F.array_append(acc, F.element_at(acc, -1) + total(b)))

    steps = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(
            F.char_length(gap).cast("bigint").alias("gap"), F.coalesce(F.char_length(match), F.lit(0)).cast("bigint").alias("length"),
            (match.isNotNull() & (keep(match) if keep else F.lit(True))).alias("kept")))
    # Most texts have no match; they skip the rest.
    return F.when(text.rlike(pattern), _let(steps, in_blocks)).otherwise(F.array().cast(span))


def most_random_window(text: Column, alphabet: str, width: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``width`` characters in a row.

    The window moves by one character at a time: one count rises, one falls, and the sum of
    n * log2(n) over all counts follows from these two. Characters outside ``alphabet``
    count as one. A shorter text has none (null).
    """
    weights = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(width + 2)])

    def slide(codes: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            new, old = F.get(codes, i), F.when(i >= width, F.get(codes, i - width)).otherwise(F.lit(-1))
            n_old, same = F.get(acc["counts"], F.greatest(old, F.lit(0))), (new == old).cast("int")
            n_new = F.get(acc["counts"], new) - same
            fall = F.when(old >= 0, F.get(weights, n_old - 1) - F.get(weights, n_old)).otherwise(F.lit(0.0))
            total = acc["total"] + fall + F.get(weights, n_new + 1) - F.get(weights, n_new)
            return F.struct(
                F.transform(acc["counts"], lambda n, j: n + (j == new).cast("int") - (j == old).cast("int")).alias("counts"),
                total.alias("total"),
                F.when(i >= width - 1, F.least(acc["least"], total)).otherwise(acc["least"]).alias("least"))
        start = F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("total"),
                         F.lit(float("inf")).alias("least"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda acc: F.lit(log2(width)) - acc["least"] / width)

    codes = F.transform(F.split(text, "(?!^)(?!$)"), lambda c: F.instr(F.lit(alphabet), c))
    return F.when(F.char_length(text) >= width, _let(codes, slide))


def looks_random(candidate: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Whether a string has a random window for its character class and matches no ``allowed`` pattern."""
    random = F.lit(False)
    for consists, alphabet, bits in reversed(CLASSES):
        read = F.lower(candidate) if alphabet == alphabet.lower() else candidate
        random = F.when(candidate.rlike(consists), F.coalesce(most_random_window(read, alphabet) >= bits, F.lit(False))).otherwise(random)
    suppressed = F.lit(False)
    for pattern in allowed:
        suppressed = suppressed | candidate.rlike(pattern)
    return F.when(suppressed, F.lit(False)).otherwise(random)


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Places of likely credentials in ``docs`` (doc_id, text).

    Returns per row doc_id and ``findings``, an array of (start, kind, end), ordered by start
    and then by kind; places count code points, and the end is exclusive. Kinds:
    ``assign`` (a key name with a value of 12 characters or more), ``access`` (an access key
    id), ``hex`` (16 or more hexadecimal digits) and ``entropy``: strings of 20 or more
    characters of which some window looks random. Each kind is reported by itself, so a
    value that is also random has two findings. ``allowed`` patterns suppress only the last
    kind. Null and empty texts have no findings; repeated rows each get theirs; other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    value = lambda match: F.char_length(F.regexp_extract(match, ASSIGNED, 2)) >= 12
    found = docs.select(
        "doc_id", match_spans(text, ASSIGNED, value).alias("assign"), match_spans(text, ACCESS_KEY).alias("access"),
        match_spans(text, HEX).alias("hex"), match_spans(text, CANDIDATE, lambda c: looks_random(c, allowed)).alias("entropy"))
    ranked = lambda spans, rank: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end")))
    every = F.array_sort(F.concat(ranked(F.col("assign"), 0), ranked(F.col("access"), 1), ranked(F.col("hex"), 2), ranked(F.col("entropy"), 3)))
    kinds = F.array(*map(F.lit, KINDS))
    return found.select("doc_id", F.transform(every, lambda s: F.struct(
        s["start"].alias("start"), F.get(kinds, s["rank"]).alias("kind"), s["end"].alias("end"))).alias("findings"))
