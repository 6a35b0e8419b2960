"""Text extracts: every value arrives as written, broken records stop the load, and loads are logged."""

import os

import pytest

from portolan import jobs
from portolan.operators.quality import DataQualityError
from portolan.plans.loads import column_fill, load_table
from portolan.plans.warehouse import Warehouse
from portolan.schemas import AIRPORT_CODES, WAREHOUSE_TABLES, WarehouseTable
from portolan.session import database_name, work_folder
from portolan.sources.readers import read_raw_table
from portolan.sources.writers import write_csv_with_header

# Made-up airport names with everything that delimited text has to protect.
NAMES = ["", None, " Field ", "NA", 'The "Old" Strip', "Bay, North", "two\nlines", "two\r\nlines", "007", "\\", 'x\\"', "#1", "null", "NaN", "'"]


def airports(spark):
    rows = [(str(i), "small_airport", name, float("nan") if i == 3 else None if i == 4 else i / 3, "NA", "US", "US-AK", name, None, "", None, "1, 2")
            for i, name in enumerate(NAMES)]
    return spark.createDataFrame(rows, AIRPORT_CODES)


def extract(tmp_path, text):
    os.makedirs(f"{tmp_path}/in")
    with open(f"{tmp_path}/in/airport_codes.csv", "w", newline="") as file:
        file.write(text)
    return f"{tmp_path}/in"


@pytest.mark.parametrize("sep", [",", ";"])
def test_every_value_arrives_as_written(spark, monkeypatch, sep):
    monkeypatch.setitem(jobs.read_raw_table.__globals__["CSV_SEPARATORS"], "airport_codes", sep)
    folder = work_folder(spark, "airports")
    write_csv_with_header(airports(spark), f"{folder}/airport_codes.csv", sep=sep)
    order = lambda df: [repr(tuple(r)) for r in sorted(df.collect(), key=lambda r: int(r.ident))]
    assert order(read_raw_table(spark, folder, "airport_codes")) == order(airports(spark))


def test_columns_in_another_order_and_a_missing_one(spark, tmp_path):
    folder = extract(tmp_path, 'iso_region,ident,type,iso_country,elevation_ft\nUS-AK,A1,heliport,US,12\n')
    table = read_raw_table(spark, folder, "airport_codes")
    assert table.first().asDict() == {"iso_region": "US-AK", "ident": "A1", "type": "heliport", "iso_country": "US", "elevation_ft": 12.0}
    with pytest.raises(DataQualityError, match="iso_region"):
        jobs.clean_airports_job(spark, extract(tmp_path / "x", "ident,type,iso_country\nA1,heliport,US\n"))


@pytest.mark.parametrize("record", ["A2,heliport,high", "A2,heliport", "A2,heliport,1,2"])
def test_unreadable_records_stop_the_load(spark, tmp_path, record):
    folder = extract(tmp_path, f"ident,type,elevation_ft\nA1,heliport,12\n{record}\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_raw_table(spark, folder, "airport_codes").collect()


def test_loads_are_logged(spark):
    wh = Warehouse(spark, database_name("log"), work_folder(spark, "log"))
    table = next(t for t in WAREHOUSE_TABLES if t.name == "airport_code")
    wh.create_tables([WarehouseTable(table.name, table.schema, (), False)])
    clean = lambda df: jobs.airport_plans.clean_airports(df.where("ident < '3'"))
    assert load_table(wh, "airport_code", airports(spark), clean) == (15, 8)
    for broken in (airports(spark).drop("iso_region"), airports(spark).limit(0)):
        with pytest.raises(DataQualityError):
            load_table(wh, "airport_code", broken, clean)
    logged = wh.table("load_log").orderBy("finished").collect()
    assert [(r.table_name, r.rows_read, r.rows_written) for r in logged] == [("airport_code", 15, 8)] + [("airport_code", None, None)] * 2
    assert logged[0].error is None and "iso_region" in logged[1].error and "no rows" in logged[2].error
    assert wh.table("airport_code").count() == 8


def test_fill_of_columns(spark):
    rows = spark.createDataFrame([(1.0, "a"), (0.0, "A"), (-0.0, ""), (float("nan"), None), (None, "a")], "x double, s string")
    assert {tuple(r) for r in column_fill(rows).collect()} == {("x", 3, 2), ("s", 4, 3)}


def test_extract_report_equals_the_stored_tables(spark, sf0001):
    folder = work_folder(spark, "extracts")
    for name in ("arrival_records", "city_demographics", "airport_codes", "city_temperatures"):
        write_csv_with_header(jobs.raw(spark, sf0001, name), f"{folder}/{name}.csv", sep=";" if name == "city_demographics" else ",")
    report = lambda source: {tuple(r) for r in jobs.load_extracts(spark, source).collect()}
    assert report(folder) == report(sf0001)
