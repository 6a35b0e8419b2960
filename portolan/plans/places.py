"""Where temperature series lie, and one table of the places that all sources share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.operators.nearest import nearest_place


def compass_degrees(text: Column, positive: str, negative: str, limit: int) -> Column:
    """``12.34N`` as degrees; null for anything else, also beyond ``limit``."""
    degrees = F.regexp_extract(text, rf"^([0-9]+(?:\.[0-9]+)?)[{positive}{negative}]$", 1).try_cast("double")
    signed = F.when(text.endswith(negative), -degrees).otherwise(degrees)
    return F.when(degrees <= limit, signed)


def coordinate(text: Column, place: int, limit: int) -> Column:
    """One of two comma-separated numbers of degrees; null if there aren't two, or it is beyond ``limit``."""
    parts = F.split(text, ",")
    degrees = F.when(F.size(parts) == 2, F.trim(F.get(parts, F.lit(place))).try_cast("double"))
    return F.when(F.abs(degrees) <= limit, degrees)


def place_series(temperatures: DataFrame, airports: DataFrame, states: DataFrame, demographics: DataFrame) -> DataFrame:
    """Each temperature series (city, latitude, longitude) with the state of its nearest airport.

    Takes cleaned tables; ``states`` holds the state codes (code) that airports must have to
    count. ``total_population`` is the greatest one of the city of that name in that state.
    A series whose position can't be read has nulls; airports without one are passed over.
    """
    series = temperatures.select("city", "latitude", "longitude").distinct()
    key = F.struct("city", "latitude", "longitude")
    points = series.select(key.alias("point"), compass_degrees(F.col("latitude"), "N", "S", 90).alias("latitude"),
                           compass_degrees(F.col("longitude"), "E", "W", 180).alias("longitude"))
    listed = airports.join(states.select(F.col("code").alias("state")).distinct(), "state", "left_semi")
    # The identifier comes first, so it decides between airports at the same distance.
    places = listed.select(F.struct("identifier", "state").alias("place"), coordinate(F.col("coordinates"), 1, 90).alias("latitude"),
                           coordinate(F.col("coordinates"), 0, 180).alias("longitude"))
    nearest = nearest_place(points, places).select(
        F.col("point").alias("found"), F.col("place.state").alias("state_code"), F.col("place.identifier").alias("airport"), "distance_km")
    population = demographics.groupBy(F.col("city").alias("p_city"), F.col("state_code").alias("p_state")).agg(
        F.max("total_population").alias("total_population"))
    return (series.join(nearest, key.eqNullSafe(F.col("found")), "left")
            .join(population, (F.col("city") == F.col("p_city")) & (F.col("state_code") == F.col("p_state")), "left")
            .select("city", "latitude", "longitude", "state_code", "airport", "distance_km", "total_population"))


def city_key(name: Column) -> Column:
    """A city's name in lower case with single spaces; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), " +", " ")), F.lit(""))


def place_table(series: DataFrame, temperatures: DataFrame, airports: DataFrame, states: DataFrame, demographics: DataFrame) -> DataFrame:
    """One row per state and city found in demographics, airports or temperature series.

    ``series`` comes from ``place_series``; the other tables are cleaned ones, and ``states``
    holds the state codes (code) that count.  Each source is first reduced to one row per
    place, so the sources meet in one grouping instead of joins of their rows.
    """
    reading = F.col("avg").cast("double")
    known = F.when(~F.isnan(reading), reading)
    at = ["city", "latitude", "longitude"]
    sums = temperatures.groupBy(*at).agg(F.sum(known).alias("total"), F.count(known).alias("readings"))
    # Spellings of one city at one position are one series.
    measured = (series.where("state_code is not null").select(*at, "state_code").join(sums, at)
                .groupBy("state_code", city_key(F.col("city")).alias("city"), "latitude", "longitude")
                .agg(F.sum("total").alias("total"), F.sum("readings").alias("readings"))
                .groupBy("state_code", "city").agg(F.count(F.lit(1)).alias("series"), F.sum("total").alias("total"), F.sum("readings").alias("readings")))
    people = (demographics.groupBy("state_code", city_key(F.col("city")).alias("city"))
              .agg(F.max("total_population").cast("int").alias("total_population")))
    fields = (airports.groupBy(F.col("state").alias("state_code"), city_key(F.col("municipality")).alias("city"))
              .agg(F.count(F.lit(1)).alias("airports")))
    every = people.unionByName(fields, allowMissingColumns=True).unionByName(measured, allowMissingColumns=True)
    listed = every.where("city is not null").join(states.select(F.col("code").alias("state_code")).distinct(), "state_code", "left_semi")
    return listed.groupBy("state_code", "city").agg(
        F.max("total_population").alias("total_population"), F.coalesce(F.sum("airports"), F.lit(0)).alias("airports"),
        F.coalesce(F.sum("series"), F.lit(0)).alias("series"),
        F.try_divide(F.sum("total"), F.sum("readings")).alias("avg_temperature"))
