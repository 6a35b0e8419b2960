"""Job entry points: each takes a session and the folder holding the raw input
tables (one Parquet data set per table, named after the table) and returns
the job's result as a DataFrame.

Jobs that write files place them in a fresh folder under the session's shared
checkpoint folder; jobs that manage catalog tables use a fresh database there.
"""

from __future__ import annotations

import datetime as dt
import logging
import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions.dates import is_missing_number, is_real_date
from portolan.operators.quality import require_rows
from portolan.plans import airports as airport_plans
from portolan.plans import arrival_reports as reports
from portolan.plans import demographics as demo_plans
from portolan.plans import deliveries, destinations, history, models, places, profiling
from portolan.plans import temperatures as temp_plans
from portolan.plans.arrivals import (clean_arrivals, clean_month, labels_are_small, latest_arrivals, loadable_arrivals,
                                     merge_arrivals, quarantined_arrivals, split_by_month, star_arrivals)
from portolan.plans.loads import column_fill, load_table
from portolan.plans.release import anonymous_release
from portolan.plans.warehouse import (LABEL_COLUMNS, FullLoad, LoadInterrupted, Warehouse, loaded_key_report, stored_labels,
                                      write_label_tables)
from portolan.schemas import ARRIVAL_RELEASE, DELIVERY_LOG, IMMIGRATION, PLACE, RAW_TABLES, WAREHOUSE_BY_NAME, WarehouseTable
from portolan.session import database_name, work_folder
from portolan.sources import labels as label_sources
from portolan.sources.readers import read_raw_table, table_path
from portolan.streaming import arrivals as arrival_streams
from portolan.streaming import temperatures as temperature_streams

log = logging.getLogger(__name__)

# Countries whose temperatures are loaded at the same time.
COUNTRY_LOADS = 12


# Inputs -------------------------------------------------------------------------------

def raw(spark: SparkSession, source: str, name: str) -> DataFrame:
    return read_raw_table(spark, source, name)


def cleaned_arrivals(spark: SparkSession, source: str) -> DataFrame:
    return clean_arrivals(raw(spark, source, "arrival_records"))


def upserted_arrivals(spark: SparkSession, source: str) -> DataFrame:
    return latest_arrivals(cleaned_arrivals(spark, source))


def label_set(spark: SparkSession, source: str) -> tuple[DataFrame, bool]:
    """The cleaned long label frame and whether it is proven small enough to broadcast.

    Cleaning only filters and groups the sheet rows, so the raw sheet's row
    count (read from Parquet footers) bounds the label set.
    """
    sheets = raw(spark, source, "label_sheets")
    return label_sources.load_label_tables(sheets), labels_are_small(sheets)


def cleaned_demographics(spark: SparkSession, source: str) -> DataFrame:
    return demo_plans.clean_demographics(raw(spark, source, "city_demographics"))


def cleaned_airports(spark: SparkSession, source: str) -> DataFrame:
    return airport_plans.clean_airports(raw(spark, source, "airport_codes"))


def cleaned_temperatures(spark: SparkSession, source: str, country: str = temp_plans.DEFAULT_COUNTRY) -> DataFrame:
    return temp_plans.clean_temperatures(raw(spark, source, "city_temperatures"), country)


def temperature_readings(spark: SparkSession, source: str) -> DataFrame:
    return temp_plans.readings(raw(spark, source, "city_temperatures"))


# Cleaning and loading -----------------------------------------------------------------

def _loaded(spark: SparkSession, name: str, rows: DataFrame, clean: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A warehouse table of its own, loaded with cleaned ``rows``; logs rows read and written."""
    wh = _fresh_warehouse(spark, name)
    wh.create_tables([_plain_table(name, WAREHOUSE_BY_NAME[name].schema)])
    load_table(wh, name, rows, clean)
    return wh.table(name)


def clean_arrivals_job(spark: SparkSession, source: str) -> DataFrame:
    """Clean raw arrival records into the immigration table; fails on empty input or output."""
    loaded = _loaded(spark, "immigration", raw(spark, source, "arrival_records"), clean_arrivals)
    require_rows(loaded, "cleaned arrival records")
    return loaded


def clean_demographics_job(spark: SparkSession, source: str) -> DataFrame:
    """Clean the census extract into the demographic table."""
    return _loaded(spark, "demographic", raw(spark, source, "city_demographics"), demo_plans.clean_demographics)


def clean_airports_job(spark: SparkSession, source: str) -> DataFrame:
    """Clean the airport list into the airport_code table."""
    return _loaded(spark, "airport_code", raw(spark, source, "airport_codes"), airport_plans.clean_airports)


def clean_temperatures_job(spark: SparkSession, source: str, partition_first: bool = False) -> DataFrame:
    """Clean one country's readings into the global_temperature table.

    With ``partition_first`` the whole set is first written as one folder per country,
    and only the chosen country's folder is read back.
    """
    full = raw(spark, source, "city_temperatures")
    if partition_first:
        folder = work_folder(spark, "temperature-partitions")
        temp_plans.partition_by_country(full, table_path(source, "city_temperatures"), folder)
        country = temp_plans.country_partition(spark, folder, temp_plans.DEFAULT_COUNTRY)
    else:
        country = full.where(F.col(temp_plans.PARTITION_COLUMN) == F.lit(temp_plans.DEFAULT_COUNTRY))
    return _loaded(spark, "global_temperature", country, temp_plans.clean_temperatures)


def load_extracts(spark: SparkSession, source: str) -> DataFrame:
    """Load four warehouse tables and report, per column, what arrived.

    ``source`` may hold text extracts (``NAME.csv``) instead of Parquet tables. One row per
    table and column: rows read from the input, rows loaded, present values (neither null
    nor NaN) and different ones. Fails on an input without rows, and names a missing column.
    """
    wh = _fresh_warehouse(spark, "extracts")
    report = None
    for table, name, clean in (("immigration", "arrival_records", clean_arrivals),
                               ("demographic", "city_demographics", demo_plans.clean_demographics),
                               ("airport_code", "airport_codes", airport_plans.clean_airports),
                               ("global_temperature", "city_temperatures", temp_plans.clean_temperatures)):
        wh.create_tables([_plain_table(table, WAREHOUSE_BY_NAME[table].schema)])
        read, loaded = load_table(wh, table, raw(spark, source, name), clean)
        part = column_fill(wh.table(table)).select(
            F.lit(table).alias("table_name"), "column_name", F.lit(read).cast("bigint").alias("rows_read"),
            F.lit(loaded).cast("bigint").alias("rows_loaded"), "present", "distinct_values")
        report = part if report is None else report.unionByName(part)
    return report


def partition_temperatures_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Write every temperature row as headerless CSV under a folder per country; rows per country."""
    input_path = table_path(source, "city_temperatures")
    return temp_plans.partition_by_country(raw(spark, source, "city_temperatures"), input_path, work_folder(spark, "temperature-partitions"))


def load_temperatures_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Split the temperatures into a partition per country and load each from its own.

    One row per country: rows in its partition and in the table, readings among these, and
    their first and last real date. Rows without a country aren't loaded.
    """
    folder = work_folder(spark, "temperature-partitions")
    counts = temp_plans.partition_by_country(raw(spark, source, "city_temperatures"), table_path(source, "city_temperatures"), folder)
    written = {r["country"]: r["rows"] for r in counts.where("country != ''").collect()}  # bounded by the number of countries
    wh = _fresh_warehouse(spark, "temperatures")
    wh.create_tables([temp_plans.BY_COUNTRY])
    partitions = temp_plans.read_country_partitions(spark, folder)
    # Each load is a few small jobs on rows of its own, so several run side by side.
    with ThreadPoolExecutor(max_workers=COUNTRY_LOADS) as pool:
        for future in [pool.submit(temp_plans.load_country, wh, partitions, country) for country in written]:
            future.result()
    real = F.when(is_real_date("date"), F.col("date"))
    loaded = wh.table("global_temperature").groupBy("country").agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.count_if(~is_missing_number("avg")).alias("readings"),
        F.min(real).alias("first_date"), F.max(real).alias("last_date"))
    return (spark.createDataFrame(list(written.items()), "country string, partition_rows bigint").join(loaded, "country", "left")
            .select("country", "partition_rows", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("loaded_rows", "readings")],
                    "first_date", "last_date"))


def complete_labels(spark: SparkSession, source: str) -> DataFrame:
    """The label set of the workbook; fails when any of the six tables would be empty."""
    labels = label_sources.load_label_tables(raw(spark, source, "label_sheets"))
    label_sources.require_all_label_tables(labels)
    return labels


def load_label_tables(spark: SparkSession, source: str) -> DataFrame:
    """Write the six label tables; their rows as (table_name, code, label)."""
    wh = _fresh_warehouse(spark, "labels")
    wh.create_tables([WAREHOUSE_BY_NAME[name] for name in LABEL_COLUMNS])
    write_label_tables(wh, complete_labels(spark, source))
    return stored_labels(wh)


def parse_format_labels(spark: SparkSession, source: str) -> DataFrame:
    """Code-label entries of the SAS format source text."""
    return label_sources.parse_format_lines(raw(spark, source, "format_lines"))


def label_revision_diff(spark: SparkSession, source: str) -> DataFrame:
    """Codes added, removed or relabelled between the label workbook and the format text."""
    workbook = label_sources.load_label_tables(raw(spark, source, "label_sheets"))
    text = label_sources.format_label_tables(parse_format_labels(spark, source))
    return label_sources.label_revision_diff(workbook, text)


def _fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, database_name(purpose), work_folder(spark, purpose))


def star_arrivals_model(spark: SparkSession, source: str) -> DataFrame:
    """Load the warehouse, then decode the codes of every loaded arrival; the view ``star_arrivals``."""
    wh = _fresh_warehouse(spark, "warehouse")
    FullLoad(wh, _warehouse_sources(spark, source), build_star_view).run()
    return spark.table("star_arrivals")


def _warehouse_sources(spark: SparkSession, source: str):
    return {
        "immigration": lambda: cleaned_arrivals(spark, source),
        "demographic": lambda: cleaned_demographics(spark, source),
        "airport_code": lambda: cleaned_airports(spark, source),
        "global_temperature": lambda: cleaned_temperatures(spark, source),
        "labels": lambda: complete_labels(spark, source),
    }


def build_star_view(wh: Warehouse) -> DataFrame:
    """The star model over the loaded tables, registered as the view ``star_arrivals``."""
    labels = stored_labels(wh)
    fact = wh.table("immigration").drop("id")
    star = star_arrivals(fact, labels, labels_are_small(labels))
    star.createOrReplaceTempView("star_arrivals")
    return star


def full_warehouse_load(spark: SparkSession, source: str) -> DataFrame:
    """Create the ten tables, run the five loads, number rows, build the star model; rows per table."""
    wh = _fresh_warehouse(spark, "warehouse")
    return FullLoad(wh, _warehouse_sources(spark, source), build_star_view).run()


def warehouse_key_report(spark: SparkSession, source: str) -> DataFrame:
    """Run the full load, then report null and repeated declared keys and ids of the loaded tables.

    The raw-input check (``key_uniqueness_report``) cannot see what cleaning and
    loading do to keys; this one checks the tables as queries will read them.
    """
    wh = _fresh_warehouse(spark, "warehouse")
    FullLoad(wh, _warehouse_sources(spark, source), build_star_view).run()
    return loaded_key_report(wh)


def resume_full_load(spark: SparkSession, source: str) -> DataFrame:
    """Stop the full load after a step, rerun it, and return the final rows per table."""
    wh = _fresh_warehouse(spark, "warehouse")
    load = FullLoad(wh, _warehouse_sources(spark, source), build_star_view)
    try:
        load.run(stop_after="load_airport_code")
    except LoadInterrupted:
        pass
    return FullLoad(wh, _warehouse_sources(spark, source), build_star_view).run()


def custom_warehouse_query(spark: SparkSession, source: str,
                           query: str = "SELECT state_code, state_name, count(*) AS arrivals "
                                        "FROM star_arrivals GROUP BY state_code, state_name") -> DataFrame:
    """Load the warehouse, build the star model, then run a caller's SQL over its tables."""
    wh = _fresh_warehouse(spark, "warehouse")
    FullLoad(wh, _warehouse_sources(spark, source), build_star_view).run()
    spark.catalog.setCurrentDatabase(wh.database)
    return spark.sql(query)


def create_warehouse_tables(spark: SparkSession, source: str) -> DataFrame:
    """Create the ten warehouse tables if absent; one row per table with whether it was created."""
    return _fresh_warehouse(spark, "warehouse").create_tables()


def drop_warehouse_tables(spark: SparkSession, source: str) -> DataFrame:
    """Create the ten tables, then drop them; one row per table with whether it existed."""
    wh = _fresh_warehouse(spark, "warehouse")
    wh.create_tables()
    return wh.drop_tables()


def _plain_table(name: str, schema) -> WarehouseTable:
    return WarehouseTable(name, schema, (), False)


# The immigration table that merges keep current: one row per cicid, files partitioned by
# arrival month so that a merge rewrites only the months holding the records it changes.
MERGED_IMMIGRATION = WarehouseTable("immigration", IMMIGRATION, ("cicid",), False, ("arrival_year", "arrival_month"))


def upsert_arrivals(spark: SparkSession, source: str) -> DataFrame:
    """Merge cleaned arrivals into an empty immigration table by cicid, twice; the table after."""
    wh = _fresh_warehouse(spark, "upsert")
    wh.create_tables([MERGED_IMMIGRATION])
    incoming = cleaned_arrivals(spark, source)
    wh.merge("immigration", incoming, merge_arrivals, key="cicid")
    wh.merge("immigration", incoming, merge_arrivals, key="cicid")
    return wh.table("immigration").select(*IMMIGRATION.fieldNames())


def arrival_version_history(spark: SparkSession, source: str) -> DataFrame:
    """Every version of each arrival record with the time it was valid and what changed.

    The history table first gets the records logged before the newest month, then that month's.
    """
    wh = _fresh_warehouse(spark, "history")
    wh.create_tables([history.HISTORY])
    cleaned = cleaned_arrivals(spark, source)
    newest = cleaned.agg(F.trunc(F.max("log_date"), "month")).first()[0]
    if newest is not None:
        for part in (cleaned.where(F.col("log_date") < F.lit(newest)), cleaned.where(F.col("log_date") >= F.lit(newest))):
            history.record_versions(wh, part)
    return history.versions(wh)


def withdraw_delivery(spark: SparkSession, source: str, day: dt.date | None = None) -> DataFrame:
    """Take the records logged on ``day`` (default: the day with the most) back out of the immigration table.

    One row per record delivered that day with what became of it.
    """
    wh = _fresh_warehouse(spark, "withdrawal")
    wh.create_tables([MERGED_IMMIGRATION, history.HISTORY])
    cleaned = cleaned_arrivals(spark, source)
    wh.merge("immigration", cleaned, merge_arrivals, key="cicid")
    history.record_versions(wh, cleaned)
    return history.withdraw_day(wh, day or history.busiest_delivery(cleaned))


def delivery_load_log(spark: SparkSession, source: str) -> DataFrame:
    """Load the arrival records month by month of their log date; what each delivery read, added and replaced."""
    wh = _fresh_warehouse(spark, "deliveries")
    wh.create_tables([MERGED_IMMIGRATION, DELIVERY_LOG])
    for month, rows in deliveries.deliveries(raw(spark, source, "arrival_records")):
        deliveries.load_delivery(wh, month, rows)
    return wh.table(DELIVERY_LOG.name)


def expire_table_versions(spark: SparkSession, source: str, keep: int = 3) -> DataFrame:
    """Merge the deliveries one by one, then delete what the newest ``keep`` table versions don't use; these versions."""
    wh = Warehouse(spark, database_name("versions"), work_folder(spark, "versions"), keep_versions=True)
    wh.create_tables([MERGED_IMMIGRATION])
    for _, rows in deliveries.deliveries(raw(spark, source, "arrival_records")):
        wh.merge("immigration", clean_arrivals(rows), merge_arrivals, key="cicid")
    wh.expire_versions("immigration", keep)
    return deliveries.version_report(wh)


def release_arrivals_anonymously(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Publish counts of arrival records by descriptions that fit at least ``k`` each; logs how many were withheld."""
    rows, withheld = anonymous_release(upserted_arrivals(spark, source), k)
    wh = _fresh_warehouse(spark, "release")
    wh.create_tables([_plain_table("arrival_release", ARRIVAL_RELEASE)])
    wh.replace("arrival_release", rows)
    log.info("arrival_release: %d records withheld", withheld)
    return wh.table("arrival_release")


def append_arrivals_table(spark: SparkSession, source: str) -> DataFrame:
    """Append cleaned arrivals twice, by column name, to a table declared with reversed columns."""
    from pyspark.sql import types as T
    reversed_schema = T.StructType(list(reversed(IMMIGRATION.fields)))
    wh = _fresh_warehouse(spark, "append")
    wh.create_tables([_plain_table("immigration", reversed_schema)])
    cleaned = cleaned_arrivals(spark, source)
    wh.append("immigration", cleaned)
    wh.append("immigration", cleaned)
    return wh.table("immigration").select(*IMMIGRATION.fieldNames())


def assign_surrogate_ids(spark: SparkSession, source: str) -> DataFrame:
    """Airports numbered 1..n in identifier order in an empty airport_code table."""
    wh = _fresh_warehouse(spark, "ids")
    wh.create_tables([WAREHOUSE_BY_NAME["airport_code"]])
    wh.replace_with_ids("airport_code", cleaned_airports(spark, source), continue_ids=True)
    return wh.table("airport_code").select("identifier", "id")


def export_csv_with_header(spark: SparkSession, source: str, sep: str = ",") -> DataFrame:
    """Write clean airports as CSV with a header and read them back with the same schema."""
    from portolan.schemas import AIRPORT_CODE
    from portolan.sources.writers import read_csv_export, write_csv_with_header
    out = work_folder(spark, "airports-csv")
    write_csv_with_header(cleaned_airports(spark, source), out, sep=sep)
    return read_csv_export(spark, out, AIRPORT_CODE, sep=sep)


def partitioned_arrivals_export(spark: SparkSession, source: str) -> DataFrame:
    """Write cleaned arrivals partitioned by year and month; rows per partition read back."""
    from portolan.sources.writers import partition_counts, write_partitioned
    out = work_folder(spark, "arrivals-by-month")
    write_partitioned(cleaned_arrivals(spark, source), out, ["arrival_year", "arrival_month"])
    return partition_counts(spark, out, IMMIGRATION, ["arrival_year", "arrival_month"])


def incremental_month_load(spark: SparkSession, source: str) -> DataFrame:
    """Load every month once in shuffled order, then each again; rows per partition of the store."""
    from portolan.sources.writers import load_month, partition_counts
    store = work_folder(spark, "immigration-by-month")
    records = split_by_month(raw(spark, source, "arrival_records"), work_folder(spark, "arrivals-by-month"))
    # One row per month present: bounded by the calendar, not by the records.
    months = [(r[0], r[1]) for r in clean_arrivals(records).select("arrival_year", "arrival_month").distinct().collect()]
    order = months[:]
    random.Random(3).shuffle(order)
    for year, month in order + months:
        of_month = records.where((F.col("arrival_year") == F.lit(year)) & (F.col("arrival_month") == F.lit(month)))
        load_month(clean_month(of_month, year, month), store, year, month)
    return partition_counts(spark, store, IMMIGRATION, ["arrival_year", "arrival_month"])


# Checks and profiles --------------------------------------------------------------------

def _raw_inputs(spark: SparkSession, source: str, names) -> dict[str, DataFrame]:
    return {n: raw(spark, source, n) for n in names}


def required_columns_check(spark: SparkSession, source: str, fail: bool = True) -> DataFrame:
    """Check that each input has the columns its jobs need; fails, naming the missing ones, unless told to report them."""
    tables = _raw_inputs(spark, source, profiling.REQUIRED_COLUMNS.keys())
    return profiling.required_columns_check(tables, fail=fail)


def input_row_counts(spark: SparkSession, source: str) -> DataFrame:
    return profiling.input_row_counts(_raw_inputs(spark, source, RAW_TABLES.keys()))


def key_uniqueness_report(spark: SparkSession, source: str) -> DataFrame:
    return profiling.key_uniqueness_report(raw(spark, source, "arrival_records"), raw(spark, source, "airport_codes"),
                                           raw(spark, source, "label_sheets"))


def orphan_codes_report(spark: SparkSession, source: str) -> DataFrame:
    labels, _ = label_set(spark, source)
    return profiling.orphan_codes_report(cleaned_arrivals(spark, source), labels, cleaned_demographics(spark, source),
                                         cleaned_airports(spark, source), cleaned_temperatures(spark, source))


def load_valid_arrivals(wh: Warehouse, source: str) -> None:
    """Clean the loadable arrival records into ``immigration``; the others go to ``arrival_quarantine`` with a reason."""
    labels, bounded = label_set(wh.spark, source)
    records = raw(wh.spark, source, "arrival_records")
    held_back = quarantined_arrivals(records, labels, bounded)
    wh.create_tables([_plain_table("arrival_quarantine", held_back.schema), _plain_table("immigration", IMMIGRATION)])
    wh.replace("arrival_quarantine", held_back)
    wh.replace("immigration", clean_arrivals(loadable_arrivals(records, labels, bounded)))


def quarantine_bad_arrivals(spark: SparkSession, source: str) -> DataFrame:
    """Load the valid arrival records and hold back the others; the rows held back."""
    wh = _fresh_warehouse(spark, "arrivals")
    load_valid_arrivals(wh, source)
    return wh.table("arrival_quarantine")


def column_presence_profile(spark: SparkSession, source: str) -> DataFrame:
    return profiling.column_presence_profile(raw(spark, source, "arrival_records"))


def numeric_profile(spark: SparkSession, source: str) -> DataFrame:
    return profiling.numeric_profile(raw(spark, source, "arrival_records"))


def first_rows(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    return profiling.first_rows(cleaned_temperatures(spark, source),
                                ["city", "date", "latitude", "longitude", "avg", "avg_uncertainty"], n)


def sentinel_date_report(spark: SparkSession, source: str) -> DataFrame:
    return reports.sentinel_date_report(cleaned_arrivals(spark, source))


def sparse_row_filter(spark: SparkSession, source: str, thresh: int = 5) -> DataFrame:
    from portolan.operators.cleaning import keep_dense_rows
    return keep_dense_rows(raw(spark, source, "arrival_records"), thresh)


def load_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    labels, bounded = label_set(spark, source)
    raw_df = raw(spark, source, "arrival_records")
    cleaned = clean_arrivals(raw_df)
    return profiling.load_reconciliation(raw_df, cleaned, latest_arrivals(cleaned),
                                         quarantined_arrivals(raw_df, labels, bounded))


def unlabeled_codes_report(spark: SparkSession, source: str) -> DataFrame:
    labels, bounded = label_set(spark, source)
    return reports.unlabeled_codes_report(cleaned_arrivals(spark, source), labels, bounded)


def demographic_consistency_check(spark: SparkSession, source: str) -> DataFrame:
    return demo_plans.demographic_consistency_check(cleaned_demographics(spark, source))


# Arrival reports ------------------------------------------------------------------------

def arrivals_by_country_month(spark: SparkSession, source: str) -> DataFrame:
    """Arrival records per country of residence and month, with the country label."""
    labels, bounded = label_set(spark, source)
    return reports.arrivals_by_country_month(upserted_arrivals(spark, source), labels, bounded)


def arrivals_by_port_day(spark: SparkSession, source: str) -> DataFrame:
    return reports.arrivals_by_port_day(upserted_arrivals(spark, source))


def top_ports_per_month(spark: SparkSession, source: str) -> DataFrame:
    labels, bounded = label_set(spark, source)
    return reports.top_ports_per_month(upserted_arrivals(spark, source), labels, bounded)


def arrivals_by_state_visa(spark: SparkSession, source: str) -> DataFrame:
    labels, bounded = label_set(spark, source)
    return reports.arrivals_by_state_visa(upserted_arrivals(spark, source), labels, bounded)


def arrivals_as_published(spark: SparkSession, source: str) -> DataFrame:
    """Arrivals per month as they were known at every month end, with the change since the one before."""
    return history.arrivals_as_published(cleaned_arrivals(spark, source))


def stay_survival_by_visa(spark: SparkSession, source: str, as_of: dt.date | None = None) -> DataFrame:
    """Share of travellers of each visa type still present after each number of days."""
    return history.stay_survival(upserted_arrivals(spark, source), as_of)


def state_visit_seasonality(spark: SparkSession, source: str) -> DataFrame:
    """Arrivals per destination state and month with the month's share of the state's year."""
    labels, bounded = label_set(spark, source)
    return reports.state_visit_seasonality(upserted_arrivals(spark, source), labels, bounded)


def stay_length_by_visa(spark: SparkSession, source: str) -> DataFrame:
    return reports.stay_length_by_visa(upserted_arrivals(spark, source))


def overstay_candidates(spark: SparkSession, source: str) -> DataFrame:
    cleaned = cleaned_arrivals(spark, source)
    return reports.overstay_candidates(latest_arrivals(cleaned), reports.latest_log_date(cleaned))


def age_band_by_citizenship(spark: SparkSession, source: str) -> DataFrame:
    return reports.age_band_by_citizenship(upserted_arrivals(spark, source))


def gender_mix_by_residence(spark: SparkSession, source: str) -> DataFrame:
    return reports.gender_mix_by_residence(upserted_arrivals(spark, source))


def airline_flight_volume(spark: SparkSession, source: str) -> DataFrame:
    return reports.airline_flight_volume(upserted_arrivals(spark, source))


def port_month_over_month(spark: SparkSession, source: str) -> DataFrame:
    return reports.port_month_over_month(upserted_arrivals(spark, source))


def residence_citizenship_mismatch(spark: SparkSession, source: str) -> DataFrame:
    labels, bounded = label_set(spark, source)
    return reports.residence_citizenship_mismatch(upserted_arrivals(spark, source), labels, bounded)


def arrival_mode_share_by_port(spark: SparkSession, source: str) -> DataFrame:
    return reports.arrival_mode_share_by_port(upserted_arrivals(spark, source))


def travellers_present_daily(spark: SparkSession, source: str) -> DataFrame:
    return reports.travellers_present_daily(upserted_arrivals(spark, source))


def port_traffic_rank(spark: SparkSession, source: str) -> DataFrame:
    return reports.port_traffic_rank(upserted_arrivals(spark, source))


def visa_class_consistency(spark: SparkSession, source: str) -> DataFrame:
    return reports.visa_class_consistency(upserted_arrivals(spark, source))


def travel_party_groups(spark: SparkSession, source: str) -> DataFrame:
    return reports.travel_party_groups(upserted_arrivals(spark, source))


def port_state_flow(spark: SparkSession, source: str) -> DataFrame:
    return reports.port_state_flow(upserted_arrivals(spark, source))


def weekday_arrival_pattern(spark: SparkSession, source: str) -> DataFrame:
    return reports.weekday_arrival_pattern(upserted_arrivals(spark, source))


def late_record_report(spark: SparkSession, source: str) -> DataFrame:
    return reports.late_record_report(cleaned_arrivals(spark, source))


def approx_distinct_admissions_by_port(spark: SparkSession, source: str) -> DataFrame:
    return reports.approx_distinct_admissions_by_port(cleaned_arrivals(spark, source))


def approx_stay_quantiles_by_visa(spark: SparkSession, source: str) -> DataFrame:
    return reports.approx_stay_quantiles_by_visa(upserted_arrivals(spark, source))


def sample_arrivals_by_port(spark: SparkSession, source: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    return reports.sample_arrivals_by_port(upserted_arrivals(spark, source), fraction, seed)


# Demographics, airports, temperatures and their joins ------------------------------------

def arrivals_state_demographics(spark: SparkSession, source: str) -> DataFrame:
    return destinations.arrivals_state_demographics(cleaned_arrivals(spark, source), cleaned_demographics(spark, source))


def arrivals_state_airports(spark: SparkSession, source: str) -> DataFrame:
    return destinations.arrivals_state_airports(cleaned_arrivals(spark, source), cleaned_airports(spark, source))


def place_temperature_series(spark: SparkSession, source: str) -> DataFrame:
    """Each temperature series with the state of its nearest airport and the population of its city there."""
    labels, _ = label_set(spark, source)
    return places.place_series(cleaned_temperatures(spark, source), cleaned_airports(spark, source),
                               label_sources.label_table(labels, "address_code"), cleaned_demographics(spark, source))


def build_place_table(spark: SparkSession, source: str) -> DataFrame:
    """One warehouse table of the cities that demographics, airports and temperatures share, by state."""
    labels, _ = label_set(spark, source)
    rows = places.place_table(place_temperature_series(spark, source), cleaned_temperatures(spark, source), cleaned_airports(spark, source),
                              label_sources.label_table(labels, "address_code"), cleaned_demographics(spark, source))
    wh = _fresh_warehouse(spark, "places")
    wh.create_tables([_plain_table("place", PLACE)])
    wh.replace("place", rows)
    return wh.table("place")


def city_climate_demographics(spark: SparkSession, source: str) -> DataFrame:
    return destinations.city_climate_demographics(cleaned_demographics(spark, source),
                                                  cleaned_temperatures(spark, source))


def arrivals_vs_destination_climate(spark: SparkSession, source: str) -> DataFrame:
    climatology = temp_plans.monthly_climatology(temperature_readings(spark, source))
    return destinations.arrivals_vs_destination_climate(upserted_arrivals(spark, source),
                                                        cleaned_demographics(spark, source), climatology)


def city_name_conflicts(spark: SparkSession, source: str) -> DataFrame:
    return destinations.city_name_conflicts(cleaned_demographics(spark, source), cleaned_temperatures(spark, source))


def state_population_summary(spark: SparkSession, source: str) -> DataFrame:
    return demo_plans.state_population_summary(cleaned_demographics(spark, source))


def foreign_born_share_by_city(spark: SparkSession, source: str) -> DataFrame:
    return demo_plans.foreign_born_share_by_city(cleaned_demographics(spark, source))


def race_counts_pivot(spark: SparkSession, source: str) -> DataFrame:
    return demo_plans.race_counts_pivot(cleaned_demographics(spark, source))


def airports_per_state_type(spark: SparkSession, source: str) -> DataFrame:
    return airport_plans.airports_per_state_type(cleaned_airports(spark, source))


def temperature_monthly_climatology(spark: SparkSession, source: str) -> DataFrame:
    return temp_plans.monthly_climatology(temperature_readings(spark, source))


def temperature_decade_trend(spark: SparkSession, source: str) -> DataFrame:
    return temp_plans.decade_trend(temperature_readings(spark, source))


def temperature_anomaly(spark: SparkSession, source: str) -> DataFrame:
    return temp_plans.anomaly(temperature_readings(spark, source))


def warmest_month_per_city(spark: SparkSession, source: str) -> DataFrame:
    return temp_plans.warmest_month(temperature_readings(spark, source))


def temperature_gap_fill(spark: SparkSession, source: str) -> DataFrame:
    return temp_plans.gap_fill(temperature_readings(spark, source))


# Models -----------------------------------------------------------------------------------

def city_climate_clusters(spark: SparkSession, source: str) -> DataFrame:
    return models.city_climate_clusters(temp_plans.monthly_climatology(temperature_readings(spark, source)))


def departure_record_model(spark: SparkSession, source: str) -> DataFrame:
    return models.departure_record_model(upserted_arrivals(spark, source))


def arrival_volume_forecast(spark: SparkSession, source: str) -> DataFrame:
    return models.arrival_volume_forecast(upserted_arrivals(spark, source))


# Streams ----------------------------------------------------------------------------------

def _arrival_landing(source: str) -> str:
    return f"{source.rstrip('/')}/arrival_records*.parquet"


def stream_arrivals_port_day_counts(spark: SparkSession, source: str, landing: str | None = None,
                                    files_per_batch: int | None = None) -> DataFrame:
    """Run the port-day count stream over landed arrival files; the current counts.

    ``landing`` is the folder (or glob) the files land in; by default the stored table itself.
    """
    base = work_folder(spark, "stream-port-day")
    arrival_streams.run_port_day_counts(spark, landing or _arrival_landing(source), f"{base}/checkpoint",
                                        f"{base}/sink", files_per_batch).awaitTermination()
    return arrival_streams.port_day_counts(spark, f"{base}/sink")


def stream_drop_repeats(spark: SparkSession, source: str, landing: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Pass each distinct cleaned arrival row once while files land; the rows passed."""
    base = work_folder(spark, "stream-distinct")
    arrival_streams.run_drop_repeats(spark, landing or _arrival_landing(source), f"{base}/checkpoint",
                                     f"{base}/sink", files_per_batch).awaitTermination()
    return arrival_streams.passed_rows(spark, f"{base}/sink", IMMIGRATION)


def stream_upsert_arrivals(spark: SparkSession, source: str, landing: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Merge every landed batch into the immigration table by cicid; the table after the stream."""
    wh = _fresh_warehouse(spark, "stream_upsert")
    wh.create_tables([MERGED_IMMIGRATION])
    arrival_streams.run_upsert(spark, landing or _arrival_landing(source), f"{wh.root}/checkpoint", wh,
                               files_per_batch=files_per_batch).awaitTermination()
    return wh.table("immigration").select(*IMMIGRATION.fieldNames())


def stream_validate_arrivals(spark: SparkSession, source: str, landing: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Route landed arrival rows to quarantine or on to cleaning; rows per reason and 'valid'."""
    labels, bounded = label_set(spark, source)
    base = work_folder(spark, "stream-validate")
    arrival_streams.run_validate(spark, landing or _arrival_landing(source), f"{base}/checkpoint",
                                 f"{base}/quarantine", f"{base}/valid", labels, bounded,
                                 files_per_batch).awaitTermination()
    quarantine = spark.read.parquet(f"{base}/quarantine").groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    valid = spark.read.parquet(f"{base}/valid").agg(F.lit("valid").alias("reason"), F.count(F.lit(1)).alias("rows"))
    return quarantine.unionByName(valid).where(F.col("rows") > 0)


def stream_temperature_partitions(spark: SparkSession, source: str, landing: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Land streaming temperature files into per-country folders; rows written per country."""
    base = work_folder(spark, "stream-temperatures")
    temperature_streams.run_temperature_partitions(
        spark, landing or f"{source.rstrip('/')}/city_temperatures*.parquet", f"{base}/checkpoint",
        f"{base}/out", files_per_batch).awaitTermination()
    return temperature_streams.rows_per_country(spark, f"{base}/out")
