"""Inputs that lack columns or hold values outside a code's range."""

import pytest
from pyspark.sql import functions as F

from portolan import jobs
from portolan.operators.quality import DataQualityError
from portolan.plans.arrivals import clean_arrivals, clean_month
from portolan.plans.models import city_climate_clusters
from portolan.plans.temperatures import partition_by_country
from portolan.session import work_folder
from portolan.sources.labels import load_label_tables

LACKING = {"city_demographics": "state_code", "airport_codes": "iso_region", "city_temperatures": "Country"}


@pytest.fixture(scope="module")
def incomplete(spark, sf0001):
    """The raw tables with one required column missing or written differently in three of them."""
    folder = work_folder(spark, "incomplete")
    for name in ("arrival_records", *LACKING):
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "airport_codes":
            df = df.withColumnRenamed("iso_region", "ISO_Region")
        elif name in LACKING:
            df = df.drop(LACKING[name])
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_missing_columns_are_reported(spark, incomplete):
    report = jobs.required_columns_check(spark, incomplete, fail=False)
    assert {(r.table_name, r.column_name) for r in report.where("not present").collect()} == set(LACKING.items())
    with pytest.raises(DataQualityError) as failure:
        jobs.required_columns_check(spark, incomplete)
    assert all(f"{table}.{column}" in str(failure.value) for table, column in LACKING.items())


def test_cleaning_names_a_missing_column(spark, incomplete):
    for job, column in ((jobs.clean_demographics_job, "state_code"), (jobs.clean_airports_job, "iso_region")):
        with pytest.raises(DataQualityError, match=column):
            job(spark, incomplete)


def test_temperatures_without_countries_write_nothing(spark, incomplete):
    assert jobs.partition_temperatures_by_country(spark, incomplete).count() == 0


def test_rewriting_partitions_removes_old_ones(spark, sf0001):
    full, out = jobs.raw(spark, sf0001, "city_temperatures"), work_folder(spark, "countries")
    assert partition_by_country(full, sf0001, out).count() > 1
    one = full.where("Country = 'United States'")
    assert [r.country for r in partition_by_country(one, sf0001, out).collect()] == ["United States"]


def test_only_whole_numbers_in_range_are_codes(spark):
    rows = [("I94VISA", c, c) for c in ("1.0", " 2", "12D", "1e1", "3.5", "99999999999", "")]
    got = load_label_tables(spark.createDataFrame(rows, "sheet string, code string, label string")).collect()
    assert sorted(r.code for r in got) == ["1", "2"]


def test_months_cover_overflowing_values(spark, sf0001):
    raw = jobs.raw(spark, sf0001, "arrival_records").where("cicid is not null").limit(4)
    raw = raw.withColumn("i94yr", F.lit(1e12)).withColumn("i94mon", F.lit(-1e12))
    assert clean_arrivals(raw).count() == clean_month(raw, 0, 0).count() == 4


def test_series_without_a_month_have_no_cluster(spark):
    rows = [("a", f"c{i}", "1N", "1E", m, float(i % 2 * 20 + m)) for i in range(10) for m in range(1, 13) if (i, m) != (3, 7)]
    df = spark.createDataFrame(rows, "country string, city string, latitude string, longitude string, month int, mean_temp double")
    got = {r.city: r.cluster for r in city_climate_clusters(df, k=2).collect()}
    assert len(got) == 10 and [c for c, v in got.items() if v is None] == ["c3"]
    assert len({got[f"c{i}"] for i in (0, 2, 4)}) == 1 and got["c0"] != got["c1"]
