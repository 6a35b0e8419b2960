"""Single loads of warehouse tables, each logged with the rows it read and wrote."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.operators.counts import RowCount
from portolan.operators.quality import require_rows
from portolan.plans.warehouse import Warehouse
from portolan.schemas import LOAD_LOG

log = logging.getLogger(__name__)

# Appends to one table share a folder for unfinished files, so loads that run side by side take turns.
_log_turn = threading.Lock()


def record_load(wh: Warehouse, table_name: str, rows_read: int | None, rows_written: int | None, error: str | None = None) -> None:
    """Add one load to the table ``load_log``, which later loads go on with."""
    if error is None:
        log.info("%s: %d rows read, %d rows written", table_name, rows_read, rows_written)
    else:
        log.error("%s: load failed: %s", table_name, error)
    row = (uuid.uuid4().hex, table_name, datetime.now(timezone.utc).replace(tzinfo=None), rows_read, rows_written, error)
    with _log_turn:
        wh.create_tables([LOAD_LOG])
        wh.append(LOAD_LOG.name, wh.spark.createDataFrame([row], LOAD_LOG.schema).coalesce(1))


def load_table(wh: Warehouse, name: str, raw: DataFrame, clean: Callable[[DataFrame], DataFrame],
               write: Callable[[DataFrame], None] | None = None) -> tuple[int, int]:
    """Clean ``raw`` into a table and log the load; rows read and written.

    Both are counted by the job that writes.  A failed load is logged with its error and
    raises it again; an input without rows is a failure.  ``write`` replaces the whole
    table unless given.
    """
    read, written = RowCount(), RowCount()
    try:
        require_rows(raw, name)
        (write or (lambda rows: wh.replace(name, rows)))(written.over(clean(read.over(raw))))
    except Exception as failure:
        record_load(wh, name, None, None, f"{type(failure).__name__}: {failure}"[:2000])
        raise
    record_load(wh, name, read.value, written.value)
    return read.value, written.value


def column_fill(table: DataFrame) -> DataFrame:
    """Per column its present values (neither null nor NaN) and how many of them differ.

    Values are counted by themselves first, so a frequent one costs each task one row.
    """
    def text(field: T.StructField) -> F.Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = F.when(~F.isnan(value), value + F.lit(0.0))  # 0 and -0 are one value
        return value.cast("string")

    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in table.schema.fields]))
    counts = table.select(cells.alias("cell")).select("cell.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    there = F.col("value").isNotNull()
    return counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(there, F.col("n"))), F.lit(0)).cast("bigint").alias("present"),
        F.count(F.when(there, F.lit(1))).alias("distinct_values"))
