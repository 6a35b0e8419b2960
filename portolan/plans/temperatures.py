"""Monthly city temperatures: cleaning, per-country partitions and climate reports.

A series is one (country, city, latitude, longitude).  Reports work on
readings: cleaned rows of every country, exact repeats once, without
placeholder dates or missing temperatures.  Windows are partitioned by
series and ordered by month; a series spans at most the calendar range of
the records, so no window group grows with the number of series.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions.dates import is_real_date, strict_date
from portolan.functions.text import title_case
from portolan.operators.quality import DataQualityError, require_rows
from portolan.plans.loads import load_table
from portolan.plans.warehouse import Warehouse
from portolan.schemas import GLOBAL_TEMPERATURE, TEMPERATURE_PARTITION, WarehouseTable
from portolan.sources.readers import CSV_OPTIONS, read_partition

SERIES = ("country", "city", "latitude", "longitude")
DEFAULT_COUNTRY = "United States"
PARTITION_COLUMN = "Country"


def _cleaned(df: DataFrame, country: Column) -> DataFrame:
    return df.where(F.col("date").isNotNull() & F.col("City").isNotNull()).select(
        strict_date("date", "yyyy-MM-dd").alias("date"),
        F.col("AverageTemperature").cast("double").alias("avg"),
        F.col("AverageTemperatureUncertainty").cast("double").alias("avg_uncertainty"),
        title_case("City").alias("city"),
        country.cast("string").alias("country"),
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
    )


def clean_temperatures(raw: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's rows with date and city present: strict dates, title-cased cities, nulls kept.

    The equality on ``Country`` is pushed down to the Parquet scan.
    """
    return _cleaned(raw.where(F.col(PARTITION_COLUMN) == F.lit(country)), F.lit(country))


def clean_all_countries(raw: DataFrame) -> DataFrame:
    """Rows of every country cleaned with their own country."""
    return _cleaned(raw.where(F.col(PARTITION_COLUMN).isNotNull()), F.col(PARTITION_COLUMN))


def _local_path(path: str) -> str:
    parsed = urlparse(path)
    return os.path.normpath(parsed.path if parsed.scheme in ("", "file") else path).rstrip("/")


def reject_output_inside_input(input_path: str, output_path: str) -> None:
    """Refuse an output folder equal to or inside the input (overwrite would delete the input)."""
    src, out = _local_path(input_path), _local_path(output_path)
    if out == src or out.startswith(src + "/"):
        raise DataQualityError(f"output {output_path} equals or lies inside input {input_path}")


def partition_by_country(full: DataFrame, input_path: str, output_path: str, mode: str = "overwrite") -> DataFrame:
    """Write the full temperature set as headerless CSV, one folder per Country value.

    Files hold the first six columns in table order; a null Country goes to
    the default partition folder.  Returns rows written per country, counted
    by reading the written folders back, or an empty result (writing nothing)
    when the partition column is absent.
    """
    spark = full.sparkSession
    empty = spark.createDataFrame([], "country string, rows bigint")
    if PARTITION_COLUMN not in full.columns:
        return empty
    reject_output_inside_input(input_path, output_path)
    columns = [f.name for f in TEMPERATURE_PARTITION.fields]
    (full.select(*columns, PARTITION_COLUMN).write.mode(mode).partitionBy(PARTITION_COLUMN)
     .option("partitionOverwriteMode", "static")  # folders of countries that are gone go too
     .option("header", False).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(output_path))
    written = read_country_partitions(spark, output_path)
    return written.groupBy(F.col(PARTITION_COLUMN).alias("country")).agg(F.count(F.lit(1)).alias("rows"))


def read_country_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Every per-country folder read back with the positional schema; Country stays text."""
    schema = T.StructType(list(TEMPERATURE_PARTITION.fields) + [T.StructField(PARTITION_COLUMN, T.StringType())])
    return spark.read.schema(schema).options(header=False, basePath=root, **CSV_OPTIONS).csv(root)


def country_partition(spark: SparkSession, root: str, country: str) -> DataFrame:
    """One country's rows, read from its own folder alone, with the positional schema."""
    return read_partition(spark, root, PARTITION_COLUMN, country, schema=TEMPERATURE_PARTITION)


def clean_temperatures_from_partitions(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Read only one country's folder with the positional schema and clean it; fail if it is empty."""
    part = country_partition(spark, root, country)
    require_rows(part, f"temperature partition {country}")
    return clean_temperatures(part, country).select(*GLOBAL_TEMPERATURE.fieldNames())


# The temperature table with a folder per country, so that one can be loaded alone.
BY_COUNTRY = WarehouseTable("global_temperature", GLOBAL_TEMPERATURE, (), False, ("country",))


def load_country(wh: Warehouse, partitions: DataFrame, country: str) -> None:
    """Load one country's rows from its partition and replace only these in ``global_temperature``.

    Fails if there is no partition of exactly that name.
    """
    part = partitions.where(F.col(PARTITION_COLUMN) == F.lit(country))
    require_rows(part, f"temperature partition {country!r}")
    load_table(wh, BY_COUNTRY.name, part, lambda rows: clean_temperatures(rows, country),
               lambda rows: wh.replace_partition(BY_COUNTRY.name, {"country": country}, rows))


def readings(raw: DataFrame) -> DataFrame:
    """Cleaned rows of every country, exact repeats once, with a real date and a temperature."""
    return (clean_all_countries(raw).where(is_real_date("date") & F.col("avg").isNotNull())
            .dropDuplicates())


def monthly_climatology(readings_df: DataFrame) -> DataFrame:
    """Mean temperature per series and calendar month across all years."""
    return readings_df.groupBy(*SERIES, F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("avg").alias("mean_temp"),
        F.avg("avg_uncertainty").alias("mean_uncertainty"))


def decade_trend(readings_df: DataFrame) -> DataFrame:
    """Mean temperature per country and decade, with the number of series reporting."""
    decade = (F.floor(F.year("date") / 10) * 10).cast("int").alias("decade")
    return readings_df.groupBy("country", decade).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("city", "latitude", "longitude").alias("series"),
        F.avg("avg").alias("mean_temp"))


def anomaly(readings_df: DataFrame, base_start: str = "1951-01-01", base_end: str = "1980-12-31") -> DataFrame:
    """Each reading's departure from its series' baseline mean for the same calendar month."""
    month = F.month("date").alias("_month")
    base = (readings_df.where(F.col("date").between(F.lit(base_start).cast("date"), F.lit(base_end).cast("date")))
            .groupBy(*SERIES, month).agg(F.avg("avg").alias("_base")))
    keyed = readings_df.select(*SERIES, "date", "avg", month)
    joined = keyed.join(base, [*SERIES, "_month"], "left")
    return joined.select(*SERIES, "date", "avg", (F.col("avg") - F.col("_base")).alias("anomaly"))


def warmest_month(readings_df: DataFrame) -> DataFrame:
    """For each series and year, the warmest month (ties to the earliest) and its temperature."""
    best = readings_df.groupBy(*SERIES, F.year("date").alias("year")).agg(
        F.max(F.struct(F.col("avg"), (-F.month("date")).alias("neg_month"))).alias("_b"))
    return best.select(*SERIES, F.col("year").cast("int"), (-F.col("_b.neg_month")).cast("int").alias("warmest_month"),
                       F.col("_b.avg").alias("max_temp"))


def gap_fill(readings_df: DataFrame) -> DataFrame:
    """Complete monthly series from first to last reading, interpolating missing months linearly."""
    month_idx = (F.year("date") * 12 + F.month("date") - 1).alias("m")
    monthly = readings_df.groupBy(*SERIES, month_idx).agg(F.avg("avg").alias("reading"))
    spans = monthly.groupBy(*SERIES).agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    spine = spans.select(*SERIES, F.explode(F.sequence("lo", "hi")).alias("m"))
    full = spine.join(monthly, [*SERIES, "m"], "left")
    w = Window.partitionBy(*SERIES).orderBy("m")
    before = F.last(F.when(F.col("reading").isNotNull(), F.struct("m", "reading")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    # Looks back from the other end: a frame up to a group's end would be read anew for each row.
    after = F.last(F.when(F.col("reading").isNotNull(), F.struct("m", "reading")), ignorenulls=True).over(
        Window.partitionBy(*SERIES).orderBy(F.desc("m")).rowsBetween(Window.unboundedPreceding, 0))
    framed = full.select(*SERIES, "m", "reading", before.alias("b"), after.alias("a"))
    slope = (F.col("a.reading") - F.col("b.reading")) / (F.col("a.m") - F.col("b.m"))
    interpolated = F.col("b.reading") + slope * (F.col("m") - F.col("b.m"))
    date = F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1))
    return framed.select(
        *SERIES, date.alias("date"),
        F.coalesce(F.col("reading"), interpolated).alias("avg"),
        F.col("reading").isNull().alias("filled"))
