"""Keep one version per key: the greatest under a stated preference order.

The choice is a ``max`` over a struct of the preference columns followed by
the whole row, grouped by the key.  ``max`` is a partial aggregate: each map
task first reduces its own versions of a key, so even a key holding a third
of all rows sends one row per task to the shuffle, and no key is ever
gathered whole into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, preference: Sequence[Column]) -> DataFrame:
    """One row per non-null ``key``: the row first in ``preference`` (each descending),
    remaining ties broken by the whole row in column order, nulls lowest, greatest wins."""
    columns = df.columns
    ranked = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(preference)],
                      F.struct(*columns).alias("_row"))
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col("_best._row")[c].alias(c) for c in columns])
