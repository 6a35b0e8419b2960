"""City demographics: cleaning and city/state summaries.

The extract has one row per city, state and population group, with the
city-level measures repeated on every group row.  Summaries first reduce it
to one row per (city, state_code) so that totals never count a city twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.text import title_case, upper_code
from portolan.operators.quality import require_columns
from portolan.schemas import DEMOGRAPHIC

REQUIRED = ("city", "state", "state_code")
CITY_MEASURES = ("median_age", "male_population", "female_population", "total_population",
                 "number_veterans", "foreign_born", "average_household_size")


def clean_demographics(raw: DataFrame) -> DataFrame:
    """Title-case city and state, upper-case state codes, conform to the demographic table."""
    require_columns(raw, REQUIRED, what="city demographics")
    fixed = {"city": title_case("city"), "state": title_case("state"), "state_code": upper_code("state_code")}
    return raw.select(*[fixed.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in DEMOGRAPHIC.fields])


def cities(demographics: DataFrame) -> DataFrame:
    """One row per distinct (city, state_code), each measure the greatest non-null value of its rows."""
    return demographics.groupBy("city", "state_code").agg(*[F.max(m).alias(m) for m in CITY_MEASURES])


def state_population_summary(demographics: DataFrame) -> DataFrame:
    """Population totals per state, counting each city once."""
    per_state = cities(demographics).groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cities"),
        *[F.sum(m).cast("bigint").alias(m) for m in
          ("total_population", "male_population", "female_population", "number_veterans", "foreign_born")])
    share = F.when(F.col("total_population") != 0, F.col("foreign_born") / F.col("total_population"))
    return per_state.withColumn("foreign_born_share", share)


def state_cities_population(demographics: DataFrame) -> DataFrame:
    """Per state code: number of (city, state_code) pairs and the sum of their greatest totals."""
    return cities(demographics).groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cities"), F.sum("total_population").cast("bigint").alias("population"))


def foreign_born_share_by_city(demographics: DataFrame) -> DataFrame:
    """Share of foreign-born residents per city, ranked within its state (equal shares share a rank)."""
    c = cities(demographics).where(
        F.col("city").isNotNull() & F.col("state_code").isNotNull() & F.col("foreign_born").isNotNull()
        & (F.col("total_population") > 0))
    share = (F.col("foreign_born") / F.col("total_population")).alias("share")
    with_share = c.select("city", "state_code", "foreign_born", "total_population", share)
    w = Window.partitionBy("state_code").orderBy(F.desc("share"))
    return with_share.withColumn("rank_in_state", F.rank().over(w).cast("int"))


def race_counts_pivot(demographics: DataFrame) -> DataFrame:
    """One row per city with a map of every population group's count and the largest group.

    The map is built from one row per (city, group); the number of groups of a
    city is bounded by the group vocabulary, not by the rows of the extract.
    """
    per_group = (demographics.where(F.col("race").isNotNull() & F.col("count").isNotNull())
                 .groupBy("city", "state_code", "race").agg(F.max("count").cast("int").alias("n")))
    return per_group.groupBy("city", "state_code").agg(
        F.map_from_entries(F.collect_list(F.struct("race", "n"))).alias("groups"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("race"))).alias("_top"),
    ).select("city", "state_code", "groups", F.col("_top.race").alias("largest_group"))


def demographic_consistency_check(demographics: DataFrame) -> DataFrame:
    """Cities whose rows contradict themselves: parts not adding up, or city measures differing."""
    m, f, t = F.col("male_population"), F.col("female_population"), F.col("total_population")
    mismatch = m.isNotNull() & f.isNotNull() & t.isNotNull() & ((m + f) != t)
    per_city = demographics.groupBy("city", "state_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(mismatch.cast("int")).alias("_mismatch"),
        F.greatest(*[F.count_distinct(F.col(c)) for c in CITY_MEASURES]).alias("_distinct"),
    )
    issues = F.filter(F.array(
        F.when(F.col("_mismatch") == 1, F.lit("sum_mismatch")),
        F.when(F.col("_distinct") > 1, F.lit("measure_conflict"))), lambda x: x.isNotNull())
    return per_city.select("city", "state_code", F.explode(issues).alias("issue"), "rows")
