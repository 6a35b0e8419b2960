"""Exact interpolated quantiles without gathering a group into one task.

Values are first reduced to distinct ``(group, value, count)`` rows (a
partial aggregate, so a value repeated in a third of all rows becomes one
row).  The distinct rows are range-partitioned by ``(group, value)`` — no two
rows share a key, so partitions stay balanced — and checkpointed.  A small
table of per-partition totals (one row per partition and group) gives each
partition its starting rank; a running sum inside each range partition then
places every distinct value on the global rank axis of its group.  The
quantile positions of each group (a handful of rows) are broadcast and
matched to the value spans that contain them.  Both small tables grow with
the number of groups, so they are broadcast only after a bounded count
proves them small; otherwise the joins are left to adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.lookup import MAX_BROADCAST_ROWS, bounded_broadcast, has_at_most
from portolan.session import checkpoint_root


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str, quantiles: Sequence[float],
                    partitions: int | None = None) -> DataFrame:
    """``(group..., q, quantile)``: the value at position ``q * (n - 1)`` of each group's ascending
    non-null values, interpolated linearly between neighbours.  Groups without values are absent."""
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = list(group)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = (distinct.repartitionByRange(n_parts, *keys, value).sortWithinPartitions(*keys, value)
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    totals = ranged.groupBy("_part", *keys).agg(F.sum("_c").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *keys, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"),
                            F.sum("_t").over(Window.partitionBy(*keys)).alias("_n"))
    running = Window.partitionBy("_part", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    # offsets has a row per partition and group, ends two per group and quantile.
    small = has_at_most(offsets, MAX_BROADCAST_ROWS // max(1, 2 * len(quantiles)))
    placed = (ranged.withColumn("_cum", F.sum("_c").over(running))
              .join(bounded_broadcast(offsets, small), ["_part", *keys])
              .select(*keys, value, (F.col("_off") + F.col("_cum") - F.col("_c")).alias("_lo"),
                      (F.col("_off") + F.col("_cum")).alias("_hi"), "_n"))
    sizes = offsets.groupBy(*keys).agg(F.first("_n").alias("_n"))
    targets = sizes.select(*keys, F.explode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("q"), "_n")
    targets = targets.select(*keys, "q", (F.col("q") * (F.col("_n") - 1)).alias("_pos"))
    ends = targets.select(*keys, "q", "_pos", F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), F.floor("_pos").alias("rank")),
        F.struct(F.lit("hi").alias("end"), F.ceil("_pos").alias("rank")))).alias("e")).select(
        *keys, "q", "_pos", "e.end", "e.rank")
    matched = placed.join(bounded_broadcast(ends, small), keys).where((F.col("rank") >= F.col("_lo")) & (F.col("rank") < F.col("_hi")))
    paired = matched.groupBy(*keys, "q", "_pos").agg(
        F.max(F.when(F.col("end") == "lo", F.col(value))).alias("_a"),
        F.max(F.when(F.col("end") == "hi", F.col(value))).alias("_b"))
    frac = F.col("_pos") - F.floor("_pos")
    return paired.select(*keys, "q", (F.col("_a") + (F.col("_b") - F.col("_a")) * frac).alias("quantile"))
