"""Arrival records for outside use, in which nobody can be singled out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.schemas import ARRIVAL_RELEASE
from portolan.session import work_folder

# Most telling first; a description that fits too few records loses its last trait.
TRAITS = ["visa_type", "arrival_year", "arrival_month", "residence_code", "addr_code", "gender", "age_band", "port_code"]


def anonymous_release(arrivals: DataFrame, k: int = 10) -> tuple[DataFrame, int]:
    """Descriptions that fit at least ``k`` records each, and the number of records withheld.

    Records are counted by all traits. Counts below ``k`` are then added up over ever fewer
    traits until they reach it; what doesn't even without any trait is withheld. A null trait
    is a value of its own.

    Only the first step reads records, later ones read counts. Each step is stored, so the
    next one and the result don't repeat it.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = arrivals.sparkSession
    folder = work_folder(spark, "anonymous-release")
    left = arrivals.withColumn("age_band", (F.floor(F.col("age") / 10) * 10).cast("int")).select(*TRAITS, F.lit(1).cast("bigint").alias("records"))
    steps = []
    for traits in range(len(TRAITS), -1, -1):
        counts = left.groupBy(*TRAITS[:traits]).agg(F.sum("records").alias("records")).where("records is not null")
        counts.write.parquet(f"{folder}/{traits}")
        counts = spark.read.schema(counts.schema).parquet(f"{folder}/{traits}")
        steps.append(counts.where(F.col("records") >= k).withColumn("traits", F.lit(traits)))
        left = counts.where(F.col("records") < k)
    withheld = left.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]
    released = steps[0]
    for step in steps[1:]:
        released = released.unionByName(step, allowMissingColumns=True)
    return released.select(*ARRIVAL_RELEASE.fieldNames()), withheld
