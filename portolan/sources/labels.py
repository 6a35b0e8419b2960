"""Code dictionaries: workbook label sheets and SAS format source text.

Both become one long ``(table_name, code, label)`` frame that the warehouse
splits into its six label tables.  The format text parser finds blocks and
comments from their sparse boundary lines, then attaches every line to its
block with an equi-join on ``(file, line_no)``; no file is ever gathered
whole into one task or onto the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions.text import integer_text
from portolan.operators.quality import DataQualityError
from portolan.schemas import FORMAT_BLOCK_TABLES, LABEL_SHEET_TABLES, NUMERIC_LABEL_TABLES


def strip_space(c: Column) -> Column:
    """Trim all surrounding white space (spaces, tabs, line breaks), not only spaces."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _table_name_of(column: Column, mapping: dict[str, str]) -> Column:
    expr = None
    for source, table in mapping.items():
        term = F.when(column == F.lit(source), F.lit(table))
        expr = term if expr is None else expr.when(column == F.lit(source), F.lit(table))
    return expr


def _numeric_code(table: Column, code: Column) -> Column:
    # A number too large for the tables' int columns can't be a code of theirs.
    number = F.when(integer_text(code).try_cast("int").isNotNull(), integer_text(code))
    return F.when(table.isin(*sorted(NUMERIC_LABEL_TABLES)), number).otherwise(code)


def load_label_tables(label_sheets: DataFrame) -> DataFrame:
    """Route workbook sheets to the six label tables as ``(table_name, code, label)``.

    Codes and labels are trimmed; empty or null codes are dropped; numeric
    tables keep only whole-number codes, written as integer text.  When a code
    has several labels the greatest non-null one (binary order) is kept.
    """
    routed = label_sheets.select(
        _table_name_of(F.col("sheet"), LABEL_SHEET_TABLES).alias("table_name"),
        strip_space(F.col("code")).alias("code"),
        strip_space(F.col("label")).alias("label"),
    ).where(F.col("table_name").isNotNull() & F.col("code").isNotNull() & (F.col("code") != ""))
    coded = routed.select("table_name", _numeric_code(F.col("table_name"), F.col("code")).alias("code"), "label")
    return (coded.where(F.col("code").isNotNull())
            .groupBy("table_name", "code").agg(F.max("label").alias("label")))


def require_all_label_tables(labels: DataFrame) -> None:
    """Fail when any of the six label tables would be empty (collects at most six counts)."""
    present = {r["table_name"] for r in labels.select("table_name").distinct().collect()}
    missing = [t for t in LABEL_SHEET_TABLES.values() if t not in present]
    if missing:
        raise DataQualityError(f"label set(s) empty: {', '.join(missing)}")


def label_table(labels: DataFrame, table_name: str) -> DataFrame:
    """``(code, label)`` of one label table; numeric codes come back as int."""
    rows = labels.where(F.col("table_name") == F.lit(table_name))
    code = F.col("code").cast("int") if table_name in NUMERIC_LABEL_TABLES else F.col("code")
    return rows.select(code.alias("code"), F.col("label"))


# Patterns of SAS format source.  A block opens with `value NAME`; an entry is
# CODE = 'LABEL' with a quoted or digit code; quotes inside labels are doubled.
_BLOCK_START = r"^\s*value\s+(\$?\w+)"
_QUOTED = r"'(?:[^']|'')*'"
_ENTRY = r"^\s*(?:'((?:[^']|'')*)'|(\d+))[ \t]*=[ \t]*'((?:[^']|'')*)'"
_COMMENT_ENTRY = r"^\s*(\d+)[ \t]*=[ \t]*(.*\S)\s*$"
_OPEN_COMMENT = r"/\*(?:(?!\*/).)*$"

# Lines of one file that are read in order by one task.
PART_LINES = 50_000


def format_lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Read SAS format files as ``(file, line_no, text)``, one row per line numbered from 1."""
    whole = spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file"), F.col("value"))
    lines = whole.select("file", F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("pos", "text"))
    return lines.select("file", (F.col("pos") + 1).cast("int").alias("line_no"), "text")


def _with_state(marked: DataFrame) -> DataFrame:
    """Add what each line finds open: ``block`` (its name) and ``closed`` (the last earlier line with ``*/``, 0 if none).

    A marker line sets the state whatever it was before, so a part of a file is summed up by
    its last markers. Parts are read separately, and each begins with the last markers of the
    parts before it; a long file thus uses many tasks.
    """
    marks = marked.withColumns({
        "part": F.floor(F.col("line_no") / PART_LINES),
        "_block": F.when(F.col("_start") | F.col("_semi"), F.struct("line_no", F.when(F.col("_start"), F.lower("_name")).alias("name"))),
        "_end": F.when(F.col("_cclose"), F.col("line_no"))})
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (marks.groupBy("file", "part").agg(F.max("_block").alias("b"), F.max("_end").alias("e"))
             .select("file", "part", F.max("b").over(earlier).alias("_block_before"), F.max("e").over(earlier).alias("_end_before")))
    # By line number, so a repeated line doesn't see its own copy.
    above = Window.partitionBy("file", "part").orderBy("line_no").rangeBetween(Window.unboundedPreceding, -1)
    return marks.join(parts, ["file", "part"]).select(
        *marked.columns, F.coalesce(F.max("_block").over(above), "_block_before")["name"].alias("block"),
        F.coalesce(F.max("_end").over(above), "_end_before", F.lit(0)).alias("closed"))


def _visa_comments(lines: DataFrame) -> DataFrame:
    """Comments over several lines that mention I94VISA: the closing line before each, and where it starts."""
    since = F.when(F.col("_cclose"), F.col("line_no")).otherwise(F.col("closed"))
    starts = lines.where("_copen").groupBy("file", since.alias("closed")).agg(F.min("line_no").alias("begins"))
    # A line may end one comment and open the next; what follows its last opening belongs to the next.
    opened = F.regexp_extract("text", _OPEN_COMMENT, 0)
    names_visa = lambda part: F.upper(part).contains("I94VISA")
    mentions = lines.where(names_visa(F.col("text"))).select("file", "line_no", F.explode(F.array(
        F.when(names_visa(F.regexp_replace("text", _OPEN_COMMENT, "")), F.col("closed")), F.when(names_visa(opened), since))).alias("closed"))
    return mentions.join(starts, ["file", "closed"]).where("line_no >= begins").select("file", "closed", "begins").distinct()


def parse_format_lines(lines: DataFrame) -> DataFrame:
    """Extract ``(file, format_name, code, label, line_no)`` entries from SAS format text.

    Entries are read inside ``value`` blocks; outside blocks, lines ``DIGITS =
    WORDS`` inside a comment that mentions I94VISA are entries of ``i94visa``.
    A block ends with the first later line that has a ``;`` outside quotes; that line
    may open the next block, and a block that lacks its ``;`` ends where another opens.
    When a code repeats in a block, the entry with the greatest line_no wins.
    """
    text = F.col("text")
    unquoted = F.regexp_replace(text, _QUOTED, "")
    state = _with_state(lines.select(
        "file", "line_no", "text",
        F.regexp_extract(text, _BLOCK_START, 1).alias("_name"),
        unquoted.contains(";").alias("_semi"),
        unquoted.contains("*/").alias("_cclose"),
        # The line leaves a comment open: a '/*' with no '*/' after it on the line.
        unquoted.rlike(_OPEN_COMMENT).alias("_copen"),
    ).withColumn("_start", F.col("_name") != ""))

    digits = F.regexp_extract(text, _ENTRY, 2)
    block_entries = state.where(F.col("block").isNotNull() & text.rlike(_ENTRY)).select(
        "file", F.col("block").alias("format_name"), "line_no",
        strip_space(F.when(digits != "", digits).otherwise(F.regexp_extract(text, _ENTRY, 1))).alias("code"),
        strip_space(F.regexp_replace(F.regexp_extract(text, _ENTRY, 3), "''", "'")).alias("label"))
    visa_entries = (state.where(F.col("block").isNull() & text.rlike(_COMMENT_ENTRY)).join(_visa_comments(state), ["file", "closed"])
                    .where("line_no >= begins").select(
        "file", F.lit("i94visa").alias("format_name"), "line_no",
        F.regexp_extract(text, _COMMENT_ENTRY, 1).alias("code"),
        strip_space(F.regexp_replace(F.regexp_extract(text, _COMMENT_ENTRY, 2), r"\*/.*$", "")).alias("label")))

    best = block_entries.unionByName(visa_entries).groupBy("file", "format_name", "code").agg(F.max(F.struct("line_no", "label")).alias("_best"))
    return best.select("file", "format_name", "code", F.col("_best.label").alias("label"),
                       F.col("_best.line_no").cast("int").alias("line_no"))


def format_label_tables(entries: DataFrame) -> DataFrame:
    """Parsed format entries as ``(table_name, code, label)`` of the six label tables."""
    routed = entries.select(
        _table_name_of(F.col("format_name"), FORMAT_BLOCK_TABLES).alias("table_name"), "code", "label", "line_no")
    coded = routed.where(F.col("table_name").isNotNull()).select(
        "table_name", _numeric_code(F.col("table_name"), F.col("code")).alias("code"), "label", "line_no")
    best = (coded.where(F.col("code").isNotNull())
            .groupBy("table_name", "code").agg(F.max(F.struct("line_no", "label")).alias("_b")))
    return best.select("table_name", "code", F.col("_b.label").alias("label"))


def label_revision_diff(workbook: DataFrame, text: DataFrame) -> DataFrame:
    """Codes added (text only), removed (workbook only) or relabelled between two label revisions."""
    w = workbook.select("table_name", "code", F.col("label").alias("workbook_label"), F.lit(True).alias("_w"))
    t = text.select("table_name", "code", F.col("label").alias("text_label"), F.lit(True).alias("_t"))
    both = w.join(t, ["table_name", "code"], "full")
    status = (F.when(F.col("_w").isNull(), F.lit("added")).when(F.col("_t").isNull(), F.lit("removed"))
              .when(~F.col("workbook_label").eqNullSafe(F.col("text_label")), F.lit("changed")))
    return (both.select("table_name", "code", status.alias("status"), "workbook_label", "text_label")
            .where(F.col("status").isNotNull()))
