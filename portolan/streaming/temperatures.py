"""Streaming temperature landing: cleaned rows appended under one folder per country.

The file sink commits each batch's files in its own log inside the output
folder, so a restarted query never writes a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.plans.temperatures import clean_all_countries
from portolan.schemas import CITY_TEMPERATURES, GLOBAL_TEMPERATURE


# Tasks that write a country's rows of one batch.
COUNTRY_WRITERS = 2


def run_temperature_partitions(spark: SparkSession, landing: str, checkpoint: str, output: str,
                               files_per_batch: int | None = None, trigger_once: bool = True):
    reader = spark.readStream.schema(CITY_TEMPERATURES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Otherwise each task would write a small file for nearly every country.
    cleaned = clean_all_countries(reader.parquet(landing)).repartition("country", F.pmod(F.hash("city"), F.lit(COUNTRY_WRITERS)))
    writer = (cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("country").outputMode("append"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start(output)


def rows_per_country(spark: SparkSession, output: str) -> DataFrame:
    """Rows written per country folder (the file sink's log decides which files count)."""
    landed = spark.read.schema(GLOBAL_TEMPERATURE).parquet(output)
    return landed.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
