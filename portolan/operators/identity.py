"""Gap-free surrogate ids without a global window.

A ``row_number()`` over the whole table runs in one task.  Instead the rows
are range-partitioned by key (or kept as they are for keyless tables),
sorted within partitions and checkpointed to the shared checkpoint folder so
that both passes below see the same partitions.  One small aggregate counts
the rows of each partition, a running sum over those counts (one row per
partition, a proven bound) gives each partition its offset, and every row
gets ``offset + position in partition + current maximum + 1``.  The position
comes from ``monotonically_increasing_id``, whose low 33 bits number the rows
of a partition in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.session import checkpoint_root

_POSITION_BITS = 33


def assign_ids(df: DataFrame, key: Sequence[str] = (), start_after: int = 0, id_column: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Number the rows ``start_after + 1`` onward without gaps, in ascending ``key`` order.

    With an empty ``key`` the order is the stored order of the rows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if key:
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in key]).sortWithinPartitions(*key)
    staged = df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    located = staged.select(
        "*",
        F.shiftright(F.col("_mid"), _POSITION_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    numbered = located.join(F.broadcast(offsets), "_part")
    out_cols = [c for c in df.columns]
    return numbered.select(
        (F.lit(start_after) + F.col("_off") + F.col("_pos") + F.lit(1)).cast("bigint").alias(id_column),
        *out_cols,
    )


def current_max_id(table: DataFrame, id_column: str = "id") -> int:
    """Largest id already in a table, 0 when empty."""
    value = table.agg(F.max(id_column)).first()[0]
    return int(value or 0)
