"""Every version of the arrival records, and what can be told or undone with them.

The immigration table holds one version per record. The history table beside it keeps
all of them with the time each was valid, so that a faulty delivery can be taken back
and published figures can be explained. Both are partitioned by arrival month: a delivery
rewrites only the months of the records it holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions.dates import PLACEHOLDER_DATE, is_real_date
from portolan.operators.lookup import MAX_BROADCAST_ROWS, bounded_broadcast, has_at_most
from portolan.plans.arrivals import version_preference
from portolan.plans.warehouse import Warehouse
from portolan.schemas import IMMIGRATION, WarehouseTable
from portolan.session import checkpoint_root

RECORD = IMMIGRATION.fieldNames()
HISTORY = WarehouseTable(
    "immigration_history",
    T.StructType(IMMIGRATION.fields + [T.StructField("version", T.IntegerType()), T.StructField("valid_to", T.DateType()),
                                       T.StructField("is_current", T.BooleanType()), T.StructField("changed", T.StringType())]),
    ("cicid", "version"), False, ("arrival_year", "arrival_month"))


def _rank(*others: F.Column | str) -> F.Column:
    """Orders the versions of a record; the greatest is the one that the immigration table keeps.

    Ties go to the greatest ``others``, by default the whole row.
    """
    names = ("log_date", "departed", "departure_date", "admission")
    return F.struct(*[p.alias(n) for n, p in zip(names, version_preference())], *(others or [F.struct(*RECORD).alias("record")]))


def with_validity(versions: DataFrame) -> DataFrame:
    """Number the different versions of each record and tell how long each was valid.

    ``version`` counts from 1, ``valid_to`` is the log date of the next version, ``changed``
    names the columns that differ from the one before.
    """
    order = Window.partitionBy("cicid").orderBy("rank")
    # The rank repeats the whole row, so rows are brought together by record before they get it.
    placed = (versions.where(F.col("cicid").isNotNull()).select(*RECORD).distinct().repartition("cicid").withColumn("rank", _rank())
              .select(*RECORD, F.row_number().over(order).alias("version"), F.lead("log_date").over(order).alias("valid_to"),
                      F.lead("cicid").over(order).isNull().alias("is_current"), F.lag("rank.record").over(order).alias("before")))
    differing = [F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in RECORD]
    return placed.withColumn("changed", F.when(F.col("version") > 1, F.concat_ws(",", *differing))).drop("before")


def _merge_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """The history with new versions; records that none of them belongs to stay as they are."""
    keys = incoming.select("cicid").distinct()
    known = existing.join(keys, "cicid", "left_semi").select(*RECORD)
    others = existing.join(keys, "cicid", "left_anti").select(*existing.columns)
    return others.unionByName(with_validity(known.union(incoming.select(*RECORD))))


def record_versions(wh: Warehouse, cleaned: DataFrame) -> None:
    """Add cleaned arrival records to the history table.

    Records may come in any order and more than once: the history depends only on which
    versions have come so far.
    """
    later = [F.lit(None).cast(f.dataType).alias(f.name) for f in HISTORY.schema.fields[len(RECORD):]]
    wh.merge(HISTORY.name, cleaned.select(*RECORD, *later), _merge_versions, key="cicid")


def versions(wh: Warehouse) -> DataFrame:
    """The history table as a report."""
    return wh.table(HISTORY.name).select(
        "cicid", "version", F.col("log_date").alias("valid_from"), "valid_to", "is_current", "arrival_date", "departure_date",
        "match_flag", "changed")


def busiest_delivery(cleaned: DataFrame) -> dt.date | None:
    """The log date with the most records, the latest of several."""
    first = (cleaned.where(is_real_date("log_date")).groupBy("log_date").agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("n"), F.desc("log_date")).first())
    return first and first["log_date"]


def withdraw_day(wh: Warehouse, day: dt.date) -> DataFrame:
    """Take back what was delivered on ``day``: records return to the version they had before, or go.

    Changes the immigration table, then the history. Each changes in one step, and until the
    history has changed the withdrawal can be repeated, so a stop at any point loses nothing.
    Returns one row per record delivered that day: ``removed``, ``restored`` or ``kept`` (a
    later version stays), with the version now in the table.
    """
    history = wh.table(HISTORY.name)
    of_day = F.col("log_date") == F.lit(day)
    checkpoint_root(wh.spark)
    # One day's records are few beside the history, which then needs no shuffle to find their versions.
    delivered = history.where(of_day).select("cicid").distinct().checkpoint()
    delivered = bounded_broadcast(delivered, has_at_most(delivered, MAX_BROADCAST_ROWS))
    # Read once from here on: the tables that it comes from change below.
    found = (history.join(delivered, "cicid", "left_semi").groupBy("cicid")
             .agg(F.max(F.when(~of_day, _rank())).alias("best"), F.max(F.col("is_current") & of_day).alias("was_current"))
             .select("cicid", F.col("best.record").alias("record"),
                     F.when(F.col("best").isNull(), "removed").when(F.col("was_current"), "restored").otherwise("kept").alias("action"))
             .checkpoint())
    changed = found.where("action != 'kept'").select("cicid")
    restored = found.where("action = 'restored'").select("record.*")
    wh.merge("immigration", restored, lambda existing, rows: existing.join(changed, "cicid", "left_anti").select(*RECORD).unionByName(rows),
             key="cicid", also_keys=changed)
    left = with_validity(history.join(delivered, "cicid", "left_semi").where(~of_day)).select(*HISTORY.schema.fieldNames())
    wh.merge(HISTORY.name, left, lambda existing, rows: existing.join(found, "cicid", "left_anti").select(*rows.columns).unionByName(rows),
             key="cicid", also_keys=found.select("cicid"))
    return found.select("cicid", "action", *[F.col("record")[c].alias(c) for c in ("log_date", "departure_date", "match_flag")])


def arrivals_as_published(cleaned: DataFrame) -> DataFrame:
    """Monthly arrival figures as they stood at the end of each month.

    A record counts once, in the latest version logged by then. Per record and log month only
    the last version matters; it adds itself to its arrival month and takes the version before
    it away. Running totals of these changes give every month end in one pass over the records.
    """
    logged = cleaned.where(is_real_date("log_date") & F.col("cicid").isNotNull()).withColumn("logged", F.trunc("log_date", "month"))
    # Among equal preferences the whole row decides, and it begins with these columns.
    last = logged.groupBy("cicid", "logged").agg(F.max(_rank("arrival_year", "arrival_month")).alias("v")).select(
        "cicid", "logged", F.struct("v.arrival_year", "v.arrival_month", F.col("v.departed").cast("int").alias("departed")).alias("now"))
    before = F.lag("now").over(Window.partitionBy("cicid").orderBy("logged"))
    step = lambda sign, version: F.struct(F.lit(sign).alias("sign"), F.col(version).alias("v"))
    steps = (last.withColumn("before", before).select("logged", F.inline(F.array(step(1, "now"), step(-1, "before"))))
             .where("v is not null"))
    changes = steps.groupBy("v.arrival_year", "v.arrival_month", "logged").agg(
        F.sum("sign").alias("arrivals"), F.sum(F.col("sign") * F.col("v.departed")).alias("departed"))
    # From here on there is at most one row per pair of months.
    months = changes.agg(F.min("logged").alias("first"), F.max("logged").alias("last"))
    groups = changes.groupBy("arrival_year", "arrival_month").agg(F.min("logged").alias("since"))
    spine = groups.join(F.broadcast(months)).select(
        "arrival_year", "arrival_month", F.explode(F.sequence("since", "last", F.expr("interval 1 month"))).alias("logged"))
    so_far = Window.partitionBy("arrival_year", "arrival_month").orderBy("logged")
    totals = (spine.join(changes, ["arrival_year", "arrival_month", "logged"], "left")
              .select("arrival_year", "arrival_month", "logged",
                      *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in ("arrivals", "departed")])
              .withColumn("change", F.col("arrivals") - F.coalesce(F.lag("arrivals").over(so_far), F.lit(0))))
    return totals.where("arrivals > 0").select(F.last_day("logged").alias("as_of"), "arrival_year", "arrival_month", "arrivals", "departed", "change")


def stay_survival(arrivals: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Share of travellers of each visa type who stay longer than a number of days (Kaplan-Meier).

    ``arrivals`` holds one version per record. Those without a departure are followed until
    ``as_of`` (by default the latest log date) and count as present up to then, so leaving
    them out doesn't shorten the stays. One row per visa type and day on which someone left.
    """
    if as_of is None:
        as_of = arrivals.agg(F.max("log_date")).first()[0] or PLACEHOLDER_DATE
    ended = is_real_date("departure_date")
    days = F.datediff(F.when(ended, F.col("departure_date")).otherwise(F.lit(as_of)), "arrival_date")
    stays = (arrivals.where(is_real_date("arrival_date")).select("visa_type", days.alias("day"), ended.alias("ended")).where("day >= 0")
             .groupBy("visa_type", "day").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("departures")))
    # One row per visa type and day from here on: bounded by the calendar.
    by_visa = Window.partitionBy("visa_type")
    at_risk = stays.withColumn("at_risk", F.sum("n").over(by_visa.orderBy(F.desc("day"))))
    return at_risk.where("departures > 0").select(
        "visa_type", "day", "at_risk", "departures",
        F.product(1 - F.col("departures") / F.col("at_risk")).over(by_visa.orderBy("day")).alias("share_present"))
