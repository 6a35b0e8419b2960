"""Streaming arrival jobs: files land in a folder and are processed as they arrive.

Each job reads the landing folder with a file stream source and a declared
schema, keeps its progress (and any operator state) in a checkpoint folder,
and writes through ``foreachBatch`` to sinks whose per-batch output is keyed
by the batch id.
A batch replayed after a restart overwrites its own earlier output instead
of adding to it, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.plans.arrivals import clean_arrivals, merge_arrivals, with_quarantine_reason
from portolan.plans.warehouse import Warehouse
from portolan.schemas import ARRIVAL_RECORDS


def arrival_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw arrival files as a stream, read in arrival order of the files."""
    reader = spark.readStream.schema(ARRIVAL_RECORDS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start(stream: DataFrame, checkpoint: str, handler, trigger_once: bool = True, output_mode: str = "append"):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _write_batch(df: DataFrame, sink: str, batch_id: int, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(f"{sink}/batch={batch_id}")


def _sink_batches(spark: SparkSession, sink: str, schema) -> DataFrame:
    from pyspark.sql import types as T
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    return spark.read.schema(full).option("basePath", sink).parquet(sink)


def run_port_day_counts(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                        files_per_batch: int | None = None, trigger_once: bool = True):
    """Running arrival counts per (port_code, arrival_date), late records included.

    The aggregation state holds one row per port and day (no watermark, so a
    record however late still updates its day).  Each batch publishes the
    keys it changed with their new totals.
    """
    counts = (clean_arrivals(arrival_stream(spark, landing, files_per_batch))
              .groupBy("port_code", "arrival_date").agg(F.count(F.lit(1)).alias("arrivals")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, sink, batch_id)

    return _start(counts, checkpoint, publish, trigger_once, output_mode="update")


def port_day_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current counts: for each key, the total published by its latest batch."""
    rows = _sink_batches(spark, sink, _schema("port_code string, arrival_date date, arrivals bigint"))
    latest = rows.groupBy("port_code", "arrival_date").agg(F.max(F.struct("batch", "arrivals")).alias("_l"))
    return latest.select("port_code", "arrival_date", F.col("_l.arrivals").alias("arrivals"))


def _schema(spec: str):
    from portolan.schemas import _schema as build
    return build(spec)


def run_drop_repeats(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                     files_per_batch: int | None = None, trigger_once: bool = True):
    """Pass each distinct cleaned arrival row downstream once.

    The sink is the record of what has passed.  It is partitioned by log month, and
    equal rows have the same log date, so a batch is compared only with the rows
    passed in its own log months.  A batch replayed after a restart is compared
    with the batches before it and overwrites its own sink folder, so no row
    passes twice.
    """
    rows = clean_arrivals(arrival_stream(spark, landing, files_per_batch))

    def publish(batch: DataFrame, batch_id: int) -> None:
        columns = batch.columns
        found = batch.withColumns({"log_month": F.date_format("log_date", "yyyy-MM"), "passed": F.lit(False)})
        if batch_id > 0:
            # One value per month: bounded by the calendar.
            months = [r[0] for r in found.select("log_month").distinct().collect()]
            earlier = (_sink_batches(spark, sink, batch.schema.add("log_month", "string"))
                       .where((F.col("batch") < batch_id) & F.col("log_month").isin(months)))
            found = found.unionByName(earlier.drop("batch").withColumn("passed", F.lit(True)))
        # Each task first drops its own copies, so a row that makes up much of a batch is no burden.
        new = found.groupBy(*columns, "log_month").agg(F.max("passed").alias("passed")).where(~F.col("passed")).drop("passed")
        (new.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("log_month")
         .parquet(f"{sink}/batch={batch_id}"))

    return _start(rows, checkpoint, publish, trigger_once)


def passed_rows(spark: SparkSession, sink: str, schema) -> DataFrame:
    return _sink_batches(spark, sink, schema).select(*schema.fieldNames())


def run_upsert(spark: SparkSession, landing: str, checkpoint: str, warehouse: Warehouse, table: str = "immigration",
               files_per_batch: int | None = None, trigger_once: bool = True):
    """Merge every arriving batch into the immigration table by cicid.

    The merge is idempotent and order-independent (the latest version wins
    under a fixed order), so a batch replayed after a restart changes nothing.
    On a table partitioned by arrival month a batch rewrites only the months
    holding its records.
    """
    cleaned = clean_arrivals(arrival_stream(spark, landing, files_per_batch))

    def merge(batch: DataFrame, batch_id: int) -> None:
        warehouse.merge(table, batch, merge_arrivals, key="cicid")

    return _start(cleaned, checkpoint, merge, trigger_once)


def run_validate(spark: SparkSession, landing: str, checkpoint: str, quarantine_sink: str, valid_sink: str,
                 labels: DataFrame, labels_bounded: bool, files_per_batch: int | None = None,
                 trigger_once: bool = True):
    """Route each raw row to quarantine (with its reason) or on to cleaning."""
    raw = arrival_stream(spark, landing, files_per_batch)

    def route(batch: DataFrame, batch_id: int) -> None:
        # Reading the landed files again costs less than keeping whole rows for the second write.
        flagged = with_quarantine_reason(batch, labels, labels_bounded)
        _write_batch(flagged.where(F.col("reason").isNotNull()).select(
            "cicid", "i94port", "arrdate", "depdate", "dtadfile", "reason"), quarantine_sink, batch_id)
        _write_batch(flagged.where(F.col("reason").isNull()).drop("reason"), valid_sink, batch_id)

    return _start(raw, checkpoint, route, trigger_once)
