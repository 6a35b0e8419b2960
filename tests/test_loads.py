"""What the single load jobs write, and the inputs they accept."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from portolan import jobs
from portolan.operators.quality import DataQualityError
from portolan.plans.arrival_reports import travellers_present_daily
from portolan.plans.warehouse import FullLoad, Warehouse
from portolan.schemas import WAREHOUSE_BY_NAME
from portolan.session import database_name, work_folder


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, database_name("loads"), work_folder(spark, "loads"))


def test_valid_and_quarantined_arrivals_make_up_the_input(spark, sf0001, warehouse):
    jobs.load_valid_arrivals(warehouse, sf0001)
    held_back, loaded = warehouse.table("arrival_quarantine"), warehouse.table("immigration")
    assert held_back.count() > 0 and held_back.where("reason is null").count() == 0
    assert held_back.count() + loaded.count() == jobs.raw(spark, sf0001, "arrival_records").count()
    assert loaded.where("arrival_date = date'1000-01-01'").count() == 0


def test_csv_extracts_give_the_same_tables(spark, sf0001):
    folder = work_folder(spark, "extracts")
    for name, sep in (("city_demographics", ";"), ("airport_codes", ",")):
        (jobs.raw(spark, sf0001, name).write.option("header", True).option("sep", sep).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/{name}.csv"))
    for job in (jobs.clean_demographics_job, jobs.clean_airports_job):
        assert rows(job(spark, folder)) == rows(job(spark, sf0001))


def test_temperatures_from_their_country_folder(spark, sf0001):
    assert rows(jobs.clean_temperatures_job(spark, sf0001, partition_first=True)) == rows(jobs.clean_temperatures_job(spark, sf0001))


def test_appending_with_ids_keeps_earlier_files(spark, sf0001, warehouse):
    warehouse.create_tables([WAREHOUSE_BY_NAME["airport_code"]])
    airports = jobs.cleaned_airports(spark, sf0001)
    warehouse.replace_with_ids("airport_code", airports, continue_ids=True)
    before = set(warehouse.table("airport_code").inputFiles())
    warehouse.replace_with_ids("airport_code", airports.limit(2), continue_ids=True)
    table = warehouse.table("airport_code")
    assert before < set(table.inputFiles())
    assert sorted(r.id for r in table.select("id").collect()) == list(range(1, airports.count() + 3))


def test_repeated_ids_are_numbered_anew(spark, sf0001, warehouse):
    warehouse.create_tables()
    airports = jobs.cleaned_airports(spark, sf0001)
    n = airports.count()
    # The first and last id are right, but one between them is there twice.
    ids = [1, 2, 2, *range(4, n + 1)]
    numbered = spark.createDataFrame([(i, *r) for i, r in zip(ids, airports.collect())], warehouse.table("airport_code").schema)
    warehouse.replace("airport_code", numbered)
    FullLoad(warehouse, {}, lambda wh: None)._verify_ids()
    assert sorted(r.id for r in warehouse.table("airport_code").collect()) == list(range(1, n + 1))


def test_missing_columns_fail_on_request(spark, sf0001):
    folder = work_folder(spark, "columns")
    for name in ("arrival_records", "city_demographics", "airport_codes", "city_temperatures"):
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (df.drop("iso_region") if name == "airport_codes" else df).write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(DataQualityError, match="airport_codes.iso_region"):
        jobs.required_columns_check(spark, folder, fail=True)


def test_days_without_events_keep_the_travellers_present(spark):
    unread = date(1000, 1, 1)
    stays = [(date(2016, 4, 1), date(2016, 4, 4)), (date(2016, 4, 1), unread), (date(2016, 4, 2), date(2016, 4, 1)),
             (unread, date(2016, 5, 1)), (date(2016, 4, 2), None)]
    latest = spark.createDataFrame(stays, "arrival_date date, departure_date date")
    got = [(r.day.day, r.arrivals, r.departures, r.present) for r in travellers_present_daily(latest).orderBy("day").collect()]
    assert got == [(1, 2, 0, 2), (2, 2, 0, 4), (3, 0, 0, 4), (4, 0, 1, 3)]
    assert travellers_present_daily(latest.where(F.lit(False))).count() == 0
