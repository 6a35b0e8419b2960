"""Size-checked broadcast for lookup tables.

A side is broadcast only after an action proves it holds at most
``max_rows`` rows; a larger side is joined without a hint, and adaptive
execution picks the join from its measured size at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every task.  Code dictionaries hold about a
# thousand entries; this bound leaves room for larger dictionaries while
# keeping the broadcast far below executor memory.
MAX_BROADCAST_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, bounded: bool) -> DataFrame:
    """Hint a broadcast only for a side already proven small."""
    return F.broadcast(df) if bounded else df
