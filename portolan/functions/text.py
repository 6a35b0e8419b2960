"""String cleaners as Column expressions (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from portolan.functions._col import ColumnLike, as_column


def title_case(c: ColumnLike) -> Column:
    """Capitalise each space-separated word and lower-case the rest.

    Only single spaces separate words, so spacing is kept and letters after a
    hyphen or apostrophe stay lower-case (``o'fallon`` gives ``O'fallon``).
    Null in, null out.
    """
    return F.initcap(as_column(c))


def upper_code(c: ColumnLike) -> Column:
    """Upper-case a code such as a state code; null in, null out."""
    return F.upper(as_column(c))


def region_state(c: ColumnLike) -> Column:
    """Reduce an ISO region such as ``US-PA`` to its state part.

    With a ``-``, the text between the first and second ``-`` (the rest when
    there is no second one), upper-cased and possibly empty.  Without a ``-``
    the value is returned unchanged; null stays null.
    """
    col = as_column(c)
    return F.when(col.contains("-"), F.upper(F.split_part(col, F.lit("-"), F.lit(2)))).otherwise(col)


def strip_leading_zeros(c: ColumnLike) -> Column:
    """Trim a flight number and drop its zero padding; all zeros give ``0``."""
    trimmed = F.trim(as_column(c))
    stripped = F.regexp_replace(trimmed, r"^0+", "")
    return F.when((stripped == "") & (trimmed != ""), F.lit("0")).otherwise(stripped)


def integer_text(c: ColumnLike) -> Column:
    """Render a code that holds a whole number (``'236.0'``, ``' 236'``) as integer text.

    Anything that is not a whole number gives null.
    """
    text = F.trim(as_column(c).cast("string"))
    digits = F.regexp_extract(text, r"^([+-]?[0-9]+)(\.0*)?$", 1)
    return F.when(digits != "", digits.try_cast("bigint").cast("string"))
