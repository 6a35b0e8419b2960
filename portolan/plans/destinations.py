"""Reports that join arrivals, demographics, airports and temperatures.

The warehouse keys between these tables are not unique on the parent side
(a state has many demographic rows, many airports; a city name has many
temperature series), so each parent is aggregated to one row per key before
the join and no fact row is multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions.dates import is_real_date
from portolan.plans.airports import airports_per_state
from portolan.plans.demographics import cities, state_cities_population


def arrivals_per_state(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("addr_code").agg(F.count(F.lit(1)).alias("arrivals"))


def arrivals_state_demographics(cleaned: DataFrame, demographics: DataFrame) -> DataFrame:
    """Arrivals per destination state beside the state's city count and population."""
    states = state_cities_population(demographics).where(F.col("state_code").isNotNull())
    joined = arrivals_per_state(cleaned).join(states, F.col("addr_code") == F.col("state_code"), "left")
    return joined.select("addr_code", "arrivals", "cities", "population")


def arrivals_state_airports(cleaned: DataFrame, airports: DataFrame) -> DataFrame:
    """Arrivals per destination state beside the number of airports in that state."""
    per_state = airports_per_state(airports).where(F.col("state").isNotNull())
    joined = arrivals_per_state(cleaned).join(per_state, F.col("addr_code") == F.col("state"), "left")
    return joined.select("addr_code", "arrivals", F.coalesce(F.col("airports"), F.lit(0)).cast("bigint").alias("airports"))


def city_mean_temperature(temperatures: DataFrame) -> DataFrame:
    """Per city name: readings with a real date and a temperature, and their mean."""
    usable = temperatures.where(is_real_date("date") & F.col("avg").isNotNull() & F.col("city").isNotNull())
    return usable.groupBy("city").agg(F.avg("avg").alias("avg_temperature"), F.count(F.lit(1)).alias("readings"))


def city_climate_demographics(demographics: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Each demographic city with its mean recorded temperature, matched by city name alone."""
    per_city = cities(demographics).select("city", "state_code", "total_population")
    temps = city_mean_temperature(temperatures).withColumnRenamed("city", "_t_city")
    joined = per_city.join(temps, F.col("city") == F.col("_t_city"), "left")
    return joined.select("city", "state_code", F.col("total_population").cast("int"), "avg_temperature",
                         F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"))


def arrivals_vs_destination_climate(latest: DataFrame, demographics: DataFrame, climatology: DataFrame) -> DataFrame:
    """Monthly arrivals per destination state beside the mean temperature of that state's cities."""
    arrivals = (latest.where(F.col("arrival_month").between(1, 12) & F.col("addr_code").isNotNull())
                .groupBy("addr_code", "arrival_month").agg(F.count(F.lit(1)).alias("arrivals")))
    state_cities = demographics.where(F.col("state_code").isNotNull() & F.col("city").isNotNull()).select(
        "state_code", "city").distinct()
    us = climatology.where(F.col("country") == "United States").select("city", "month", "mean_temp")
    state_month = (state_cities.join(us, "city").groupBy("state_code", "month")
                   .agg(F.avg("mean_temp").alias("state_mean_temp")))
    joined = arrivals.join(state_month, (F.col("addr_code") == F.col("state_code"))
                           & (F.col("arrival_month") == F.col("month")), "left")
    return joined.select("addr_code", "arrival_month", "arrivals", "state_mean_temp")


def city_name_conflicts(demographics: DataFrame, temperatures: DataFrame) -> DataFrame:
    """City names the name-only key cannot tell apart: in several states or several series."""
    states = (demographics.where(F.col("city").isNotNull()).groupBy("city")
              .agg(F.count_distinct("state_code").alias("states")))
    series = (temperatures.where(F.col("city").isNotNull()).groupBy("city")
              .agg(F.count_distinct("latitude", "longitude").alias("series")))
    both = states.join(series, "city", "full")
    filled = both.select("city", F.coalesce("states", F.lit(0)).cast("bigint").alias("states"),
                         F.coalesce("series", F.lit(0)).cast("bigint").alias("series"))
    return filled.where((F.col("states") > 1) | (F.col("series") > 1))
