"""Airport list: cleaning for one country and per-state summaries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions.text import region_state
from portolan.operators.cleaning import filter_equals
from portolan.operators.quality import require_columns
from portolan.schemas import AIRPORT_CODE

DEFAULT_FILTER = {"iso_country": "US"}


def clean_airports(raw: DataFrame, filters: Mapping[str, object] | None = None) -> DataFrame:
    """Keep one country's airports (exact match on every filter), reduce the region to a state code,
    rename and drop columns.  ``None`` uses the default filter; an empty map keeps all rows."""
    require_columns(raw, ["ident", "type", "iso_country", "iso_region"], what="airport codes")
    kept = filter_equals(raw, DEFAULT_FILTER if filters is None else filters)
    exprs = {
        "identifier": F.col("ident"), "ship_type": F.col("type"), "country": F.col("iso_country"),
        "state": region_state("iso_region"),
    }
    return kept.select(*[exprs.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
                         for f in AIRPORT_CODE.fields])


def airports_per_state_type(airports: DataFrame) -> DataFrame:
    """Airports per state and facility type, with elevation statistics."""
    return airports.groupBy("state", "ship_type").agg(
        F.count(F.lit(1)).alias("airports"),
        F.avg("elevation_ft").alias("avg_elevation_ft"),
        F.max("elevation_ft").alias("max_elevation_ft"))


def airports_per_state(airports: DataFrame) -> DataFrame:
    return airports.groupBy("state").agg(F.count(F.lit(1)).alias("airports"))
