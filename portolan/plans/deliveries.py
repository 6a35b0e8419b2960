"""Arrival records loaded delivery by delivery, each logged with what became of its rows.

A delivery holds the records logged in one calendar month; those without a readable log
date come first, as a delivery of their own.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions.dates import PLACEHOLDER_DATE, is_missing_number, is_real_date, strict_date
from portolan.plans.arrivals import clean_arrivals, merge_arrivals
from portolan.plans.loads import record_load
from portolan.plans.warehouse import Warehouse
from portolan.schemas import DELIVERY_LOG
from portolan.session import work_folder

log = logging.getLogger(__name__)


def deliveries(raw: DataFrame) -> Iterator[tuple[dt.date, DataFrame]]:
    """Raw arrival records by month of their log date, earliest first.

    They are first written to one folder per month, so a delivery reads its own rows only.
    """
    folder = work_folder(raw.sparkSession, "deliveries")
    month = F.trunc(strict_date("dtadfile", "yyyyMMdd"), "month")
    raw.withColumn("delivery", month).write.partitionBy("delivery").parquet(folder)
    landed = raw.sparkSession.read.schema(raw.schema.add("delivery", "date")).parquet(folder)
    # One row per month: bounded by the calendar.
    for (found,) in landed.select("delivery").distinct().orderBy("delivery").collect():
        yield found, landed.where(F.col("delivery") == F.lit(found)).drop("delivery")


def load_delivery(wh: Warehouse, month: dt.date, raw: DataFrame) -> None:
    """Merge one delivery into the immigration table and add it to the table ``delivery_log``.

    ``added`` and ``replaced`` count records that were new to the table or already there;
    ``superseded`` counts the remaining rows: repeats and versions that another one in the
    delivery or table beats. A failed load is logged with its error and raises it again.
    """
    wh.create_tables([DELIVERY_LOG])
    number = (wh.table(DELIVERY_LOG.name).agg(F.max("delivery")).first()[0] or 0) + 1
    month = None if month == PLACEHOLDER_DATE else month
    try:
        cleaned = clean_arrivals(raw)
        rows, missing = raw.agg(F.count(F.lit(1)), F.count_if(is_missing_number("cicid"))).first()
        keys = cleaned.select("cicid").where("cicid is not null").distinct().count()
        before = wh.table("immigration").count()
        wh.merge("immigration", cleaned, merge_arrivals, key="cicid")
        total = wh.table("immigration").count()
        # The table has one row per record and a merge removes none, so it grows by the new records.
        known = keys - (total - before)
    except Exception as failure:
        record_load(wh, "immigration", None, None, f"{type(failure).__name__}: {failure}"[:2000])
        raise
    record_load(wh, "immigration", rows, keys)
    entry = (number, month, rows, missing, keys - known, known, rows - missing - keys, total)
    wh.append(DELIVERY_LOG.name, wh.spark.createDataFrame([entry], DELIVERY_LOG.schema).coalesce(1))


def version_report(wh: Warehouse, name: str = "immigration") -> DataFrame:
    """What each readable version of the immigration table holds."""
    report = None
    for number, version in wh.versions(name).items():
        part = wh.table(version).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(is_real_date("departure_date")).alias("departed"),
            F.max(F.when(is_real_date("log_date"), F.col("log_date"))).alias("last_log_date")).select(F.lit(number).alias("version"), "*")
        report = part if report is None else report.unionByName(part)
    return report
