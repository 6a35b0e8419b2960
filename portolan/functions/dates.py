"""Date parsers that never fail: a value that cannot be read becomes the placeholder date.

The placeholder ``1000-01-01`` marks a missing or unreadable date in the
warehouse; reports leave it out of date arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from portolan.functions._col import ColumnLike, as_column

PLACEHOLDER_DATE = dt.date(1000, 1, 1)
SAS_EPOCH = dt.date(1960, 1, 1)

# Day counts that map to a representable timestamp in the original nanosecond
# based loader; outside this range a SAS day count is treated as unreadable.
SAS_MIN_DAYS = -103098
SAS_MAX_DAYS = 106751

# Strict shapes accepted by the text parsers: digits only, two-digit month and day.
_PATTERN_SHAPES = {
    "yyyyMMdd": r"^[0-9]{8}$",
    "MMddyyyy": r"^[0-9]{8}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def placeholder() -> Column:
    return F.lit(PLACEHOLDER_DATE)


def is_missing_number(c: ColumnLike) -> Column:
    """True when a numeric value is null or NaN."""
    col = as_column(c)
    return col.isNull() | F.isnan(col)


def sas_day_count(c: ColumnLike) -> Column:
    """The truncated day count of a SAS date when it lies in the readable range, else null."""
    col = as_column(c)
    in_range = ~F.isnan(col) & (col > SAS_MIN_DAYS - 1) & (col < SAS_MAX_DAYS + 1)
    return F.when(in_range, col.cast("int"))


def sas_to_date(c: ColumnLike) -> Column:
    """SAS day count (days since 1960-01-01) to a date, fractions truncated toward zero.

    Null, NaN, infinity and counts outside the readable range give the placeholder.
    """
    return F.coalesce(F.date_add(F.lit(SAS_EPOCH), sas_day_count(c)), placeholder())


def strict_date(c: ColumnLike, fmt: str) -> Column:
    """Parse text with ``fmt`` strictly: the exact digit shape and a real calendar date.

    Anything else, null and the empty string included, gives the placeholder.
    """
    col = as_column(c)
    shape = _PATTERN_SHAPES.get(fmt)
    parsed = F.try_to_date(col, fmt)
    if shape is not None:
        parsed = F.when(col.rlike(shape), parsed)
    return F.coalesce(parsed, placeholder())


def is_real_date(c: ColumnLike) -> Column:
    """True when a cleaned date is present and is not the placeholder."""
    col = as_column(c)
    return col.isNotNull() & (col != placeholder())
