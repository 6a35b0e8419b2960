"""Arrival records: cleaning into the immigration fact layout, keeping the latest
version of each record, holding back unloadable rows, and the star model.

All steps are narrow transformations except the latest-version choice (one
shuffle on ``cicid``) and the label lookups (broadcast joins against label
tables of proven size), so a cleaned fact table is produced in a single stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions.dates import is_missing_number, placeholder, sas_day_count, sas_to_date, strict_date
from portolan.operators.cleaning import to_whole_number
from portolan.operators.latest import latest_per_key
from portolan.operators.lookup import MAX_BROADCAST_ROWS, bounded_broadcast, has_at_most
from portolan.operators.quality import first_failing_rule, require_columns, require_rows
from portolan.schemas import IMMIGRATION
from portolan.sources.labels import label_table

# Raw columns the warehouse does not keep.
DROPPED_COLUMNS = ("occup", "entdepu", "insnum", "visapost")

# Raw arrival column names and their warehouse names.
RENAMES = {
    "i94yr": "arrival_year", "i94mon": "arrival_month", "i94cit": "citizenship_code",
    "i94res": "residence_code", "i94port": "port_code", "arrdate": "arrival_date",
    "i94mode": "arrival_mode", "i94addr": "addr_code", "depdate": "departure_date",
    "i94bir": "age", "i94visa": "visa_type", "dtadfile": "log_date", "entdepa": "arrival_flag",
    "entdepd": "departure_flag", "matflag": "match_flag", "biryear": "birth_year",
    "dtaddto": "date_allowed_stay", "admnum": "admision_num", "fltno": "flight_num",
}

# Integer code columns, by raw name, where a missing value becomes 0.
INT_CODES = ("i94yr", "i94mon", "i94cit", "i94res", "i94mode", "i94bir", "i94visa", "biryear")


def _clean_expressions() -> dict[str, Column]:
    exprs: dict[str, Column] = {"cicid": F.col("cicid").try_cast("bigint")}
    for raw in INT_CODES:
        exprs[RENAMES[raw]] = to_whole_number(raw, "int")
    exprs["port_code"] = F.col("i94port")
    exprs["arrival_date"] = sas_to_date("arrdate")
    exprs["addr_code"] = F.col("i94addr")
    exprs["departure_date"] = sas_to_date("depdate")
    exprs["count"] = F.col("count")
    exprs["log_date"] = strict_date("dtadfile", "yyyyMMdd")
    exprs["arrival_flag"] = F.col("entdepa")
    exprs["departure_flag"] = F.col("entdepd")
    exprs["match_flag"] = F.col("matflag")
    exprs["date_allowed_stay"] = strict_date("dtaddto", "MMddyyyy")
    for same in ("gender", "airline", "visatype"):
        exprs[same] = F.col(same)
    exprs["admision_num"] = to_whole_number("admnum", "bigint")
    exprs["flight_num"] = F.col("fltno")
    return exprs


def clean_arrivals(raw: DataFrame) -> DataFrame:
    """Raw arrival records (28 columns) to the immigration layout (24 columns).

    Rows without a ``cicid`` (null or NaN) are dropped; repeats stay.  Integer
    codes are truncated toward zero with 0 for a missing value; SAS day counts
    and text dates become dates, with ``1000-01-01`` for anything unreadable.
    """
    require_columns(raw, ["cicid", *RENAMES.keys(), "gender", "airline", "visatype", "count"], what="arrival records")
    exprs = _clean_expressions()
    kept = raw.where(~is_missing_number("cicid"))
    return kept.select(*[exprs[f.name].cast(f.dataType).alias(f.name) for f in IMMIGRATION.fields])


def _truncates_to(c: str, value: int) -> Column:
    """Raw doubles that cleaning turns into ``value`` (truncation toward zero, 0 for missing or too large),
    written as plain comparisons where possible so the Parquet scan can skip row groups."""
    col = F.col(c)
    if value > 0:
        return (col >= float(value)) & (col < float(value + 1))
    if value < 0:
        return (col > float(value - 1)) & (col <= float(value))
    too_large = (col >= 2.0 ** 31) | (col <= -2.0 ** 31 - 1)
    return col.isNull() | F.isnan(col) | ((col > -1.0) & (col < 1.0)) | too_large


def clean_month(raw: DataFrame, year: int, month: int) -> DataFrame:
    """Cleaned arrivals of one (arrival_year, arrival_month).

    The month is selected on the raw year and month before cleaning, by
    comparisons the scan receives as pushed filters, so with files written in
    arrival order a month reads only its own row groups.
    """
    kept = raw.where(_truncates_to("i94yr", year) & _truncates_to("i94mon", month))
    cleaned = clean_arrivals(kept)
    return cleaned.where((F.col("arrival_year") == F.lit(year)) & (F.col("arrival_month") == F.lit(month)))


def split_by_month(raw: DataFrame, folder: str) -> DataFrame:
    """Raw arrival records written to ``folder`` by cleaned arrival year and month, and read from
    there with these two columns, so that a month reads its own rows only."""
    columns = {RENAMES[c]: to_whole_number(c, "int") for c in ("i94yr", "i94mon")}
    raw.withColumns(columns).write.partitionBy(*columns).parquet(folder)
    schema = T.StructType(raw.schema.fields + [T.StructField(name, T.IntegerType()) for name in columns])
    return raw.sparkSession.read.schema(schema).parquet(folder)


def version_preference() -> list[Column]:
    """Order of arrival record versions: latest file date, a real departure, the greatest
    departure date, the greatest admission number (all descending)."""
    return [
        F.col("log_date"),
        (F.col("departure_date") != placeholder()),
        F.col("departure_date"),
        F.col("admision_num"),
    ]


def latest_arrivals(cleaned: DataFrame) -> DataFrame:
    """One row per ``cicid``: its latest version under :func:`version_preference`."""
    return latest_per_key(cleaned, "cicid", version_preference())


def merge_arrivals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming cleaned rows into an immigration table by ``cicid``.

    An existing row is replaced only by a version that comes first in the same
    order; merging the same input again changes nothing.
    """
    return latest_arrivals(existing.select(*IMMIGRATION.fieldNames()).unionByName(incoming))


def quarantine_rules(port_codes: DataFrame | None = None) -> list[tuple[str, Column]]:
    """Ordered rules for raw arrival rows; the first failing rule is the reason.

    ``port_codes`` must be joined beforehand as a ``_port_known`` boolean column.
    """
    arr = F.col("arrdate")
    return [
        ("missing_cicid", is_missing_number("cicid")),
        ("bad_arrival_date", arr.isNull() | sas_day_count(arr).isNull()),
        ("unknown_port", F.col("i94port").isNull() | ~F.coalesce(F.col("_port_known"), F.lit(False))),
        ("departure_before_arrival", F.col("depdate").isNotNull() & (F.col("depdate") < arr)),
    ]


def with_quarantine_reason(raw: DataFrame, labels: DataFrame, labels_bounded: bool) -> DataFrame:
    """Raw arrival rows with ``reason``, the first failing rule (null for a loadable row)."""
    ports = (label_table(labels, "port_code").select(F.col("code").alias("_port"))
             .withColumn("_port_known", F.lit(True)))
    joined = raw.join(bounded_broadcast(ports, labels_bounded), raw["i94port"] == F.col("_port"), "left")
    reason = first_failing_rule(quarantine_rules())
    return joined.select(*[raw[c] for c in raw.columns], reason.alias("reason"))


def quarantined_arrivals(raw: DataFrame, labels: DataFrame, labels_bounded: bool) -> DataFrame:
    """Raw rows that cannot be loaded, with the first rule they fail."""
    flagged = with_quarantine_reason(raw, labels, labels_bounded)
    return flagged.where(F.col("reason").isNotNull()).select(
        "cicid", "i94port", "arrdate", "depdate", "dtadfile", "reason")


def loadable_arrivals(raw: DataFrame, labels: DataFrame, labels_bounded: bool) -> DataFrame:
    """Raw rows failing no quarantine rule, in the raw layout."""
    flagged = with_quarantine_reason(raw, labels, labels_bounded)
    return flagged.where(F.col("reason").isNull()).drop("reason")


def labels_are_small(labels: DataFrame) -> bool:
    """Prove a label set (or the sheet it is derived from) small enough to broadcast.

    One count that reads at most ``MAX_BROADCAST_ROWS + 1`` rows.
    """
    return has_at_most(labels, MAX_BROADCAST_ROWS)


def _decode(fact: DataFrame, labels: DataFrame, table: str, column: str, alias: str, bounded: bool) -> DataFrame:
    lookup = label_table(labels, table).select(F.col("code").alias(f"_{alias}_code"), F.col("label").alias(alias))
    joined = fact.join(bounded_broadcast(lookup, bounded), fact[column] == F.col(f"_{alias}_code"), "left")
    return joined.drop(f"_{alias}_code")


def star_arrivals(cleaned: DataFrame, labels: DataFrame, labels_bounded: bool, catch_all: str = "99") -> DataFrame:
    """Every cleaned arrival with its codes decoded through the label tables.

    Each lookup is a left broadcast join on a label table with unique codes,
    so no fact row is lost or multiplied.  A destination state that is not a
    code of ``address_code`` (null included) is folded into ``catch_all``.
    """
    fact = cleaned.select(
        "cicid", "arrival_date", "port_code", "citizenship_code", "residence_code", "arrival_mode",
        "visa_type", "arrival_flag", "departure_flag", "match_flag", "addr_code")
    for table, column, alias in (
        ("port_code", "port_code", "port_name"),
        ("country_residence_code", "citizenship_code", "citizenship_country"),
        ("country_residence_code", "residence_code", "residence_country"),
        ("flight_mode", "arrival_mode", "mode_name"),
        ("visatype", "visa_type", "visa_category"),
        ("flag_meaning", "arrival_flag", "arrival_flag_text"),
        ("flag_meaning", "departure_flag", "departure_flag_text"),
        ("flag_meaning", "match_flag", "match_flag_text"),
    ):
        fact = _decode(fact, labels, table, column, alias, labels_bounded)
    fact = with_state_code(fact, labels, labels_bounded, catch_all)
    fact = _decode(fact, labels, "address_code", "state_code", "state_name", labels_bounded)
    return fact.select(
        "cicid", "arrival_date", "port_code", "port_name", "citizenship_country", "residence_country",
        "mode_name", "visa_category", "arrival_flag_text", "departure_flag_text", "match_flag_text",
        "state_code", "state_name")


def with_state_code(fact: DataFrame, labels: DataFrame, labels_bounded: bool, catch_all: str = "99") -> DataFrame:
    """Add ``state_code``: ``addr_code`` when it is a listed state code, else ``catch_all``."""
    states = label_table(labels, "address_code").select(F.col("code").alias("_listed_state"))
    joined = fact.join(bounded_broadcast(states, labels_bounded), fact["addr_code"] == F.col("_listed_state"), "left")
    return joined.withColumn("state_code", F.coalesce(F.col("_listed_state"), F.lit(catch_all))).drop("_listed_state")


def require_cleaned(raw: DataFrame, cleaned: DataFrame) -> None:
    """Fail when the raw input or the cleaned result is empty."""
    require_rows(raw, "arrival records")
    require_rows(cleaned, "cleaned arrival records")
