"""Deliveries, table versions and per-country loads, on invented rows."""

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from portolan import jobs
from portolan.operators.quality import DataQualityError
from portolan.plans import deliveries
from portolan.plans.arrivals import merge_arrivals
from portolan.plans.temperatures import BY_COUNTRY, load_country
from portolan.plans.warehouse import Warehouse
from portolan.schemas import ARRIVAL_RECORDS, CITY_TEMPERATURES, IMMIGRATION
from portolan.session import database_name, work_folder

NAN = float("nan")


def arrivals(spark, *rows):
    """Raw records from (cicid, dtadfile, month, depdate)."""
    given = [dict(cicid=c, dtadfile=d, i94yr=2016.0, i94mon=float(m), arrdate=20550.0, depdate=x) for c, d, m, x in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in ARRIVAL_RECORDS.fieldNames()) for r in given], ARRIVAL_RECORDS)


RECORDS = [
    (1.0, None, 4, None), (2.0, "20161301", 4, None), (2.0, "20161301", 4, None),  # no readable log date
    (1.0, "20160405", 4, None), (3.0, "20160406", 4, None), (3.0, "20160407", 4, 20560.0), (None, "20160401", 4, None), (NAN, "20160401", 4, None),
    (3.0, "20160601", 4, 20561.0), (4.0, "20160602", 6, None), (4.0, "20160602", 6, None),
    (5.0, "20160801", 6, 20570.0),
]


def test_log_accounts_for_every_row(spark, tmp_path):
    arrivals(spark, *RECORDS).write.parquet(f"{tmp_path}/arrival_records.parquet")
    log = [tuple(r) for r in jobs.delivery_load_log(spark, str(tmp_path)).orderBy("delivery").collect()]
    assert log == [
        (1, None, 3, 0, 2, 0, 1, 2),
        (2, dt.date(2016, 4, 1), 5, 2, 1, 1, 1, 3),
        (3, dt.date(2016, 6, 1), 3, 0, 1, 1, 1, 4),
        (4, dt.date(2016, 8, 1), 1, 0, 1, 0, 0, 5),
    ]


def test_a_failed_delivery_is_logged(spark):
    wh = Warehouse(spark, database_name("deliveries"), work_folder(spark, "deliveries"))
    wh.create_tables([jobs.MERGED_IMMIGRATION])
    with pytest.raises(DataQualityError):
        deliveries.load_delivery(wh, dt.date(2016, 4, 1), arrivals(spark, *RECORDS).drop("cicid"))
    assert "cicid" in wh.table("load_log").first().error
    assert wh.table("delivery_log").count() == 0


def data_files(root):
    return {os.path.join(folder, f) for folder, _, files in os.walk(root) for f in files if f.endswith(".parquet")}


def test_expired_versions_free_only_unused_files(spark):
    wh = Warehouse(spark, database_name("versions"), work_folder(spark, "versions"), keep_versions=True)
    wh.create_tables([jobs.MERGED_IMMIGRATION])
    for _, rows in deliveries.deliveries(arrivals(spark, *RECORDS)):
        wh.merge("immigration", deliveries.clean_arrivals(rows), merge_arrivals, key="cicid")
    read = lambda: {n: sorted(map(repr, wh.table(v).select(*IMMIGRATION.fieldNames()).collect())) for n, v in wh.versions("immigration").items()}
    before, root = read(), wh.root.removeprefix("file:")
    assert sorted(before) == [0, 1, 2, 3, 4] and [len(before[n]) for n in range(5)] == [0, 2, 3, 4, 5]
    stored = data_files(root)
    files, size = wh.expire_versions("immigration", keep=2)
    assert read() == {n: before[n] for n in (3, 4)}
    used = {f.removeprefix("file://") for v in wh.versions("immigration").values() for f in wh.table(v).inputFiles()}
    assert data_files(root) == used < stored and files >= len(stored - used) and size > 0
    assert wh.expire_versions("immigration", keep=2) == (0, 0)
    report = {r.version: (r.rows, r.departed, r.last_log_date) for r in deliveries.version_report(wh).collect()}
    assert report == {3: (4, 1, dt.date(2016, 6, 2)), 4: (5, 2, dt.date(2016, 8, 1))}


def test_kept_versions_store_only_what_changed(spark):
    wh = Warehouse(spark, database_name("versions"), work_folder(spark, "versions"), keep_versions=True)
    wh.create_tables([jobs.MERGED_IMMIGRATION])
    merges = [
        [(float(c), "20160405", 4 + c % 2, None) for c in range(200)],
        [(7.0, "20160501", 5, 20560.0), (500.0, "20160501", 5, None), (501.0, "20160501", 4, None)],
        [(7.0, "20160601", 4, 20561.0), (500.0, "20160401", 5, None)],  # to another month; an older version
        [(7.0, "20160701", 5, 20562.0), (8.0, "20160701", 6, None)],
        [(float(c), "20160801", 4, 20563.0) for c in range(0, 120, 2)],  # much of one month
        [(8.0, "20160901", 4, 20564.0)],
    ]
    read = lambda version: sorted(map(repr, wh.table(version).select(*IMMIGRATION.fieldNames()).collect()))
    expected, stored = {0: []}, []
    so_far = spark.createDataFrame([], IMMIGRATION)
    for i, rows in enumerate(merges, 1):
        incoming = deliveries.clean_arrivals(arrivals(spark, *rows))
        before = data_files(wh.root.removeprefix("file:"))
        wh.merge("immigration", incoming, merge_arrivals, key="cicid")
        so_far = spark.createDataFrame(merge_arrivals(so_far, incoming).collect(), IMMIGRATION)
        expected[i] = sorted(map(repr, so_far.collect()))
        stored.append(sum(pq.ParquetFile(f).metadata.num_rows for f in data_files(wh.root.removeprefix("file:")) - before))
        assert read("immigration") == expected[i]
    # Besides the merged rows, only the keys that they replace.
    assert stored[0] == 200 and all(n <= 5 for n in (stored[1], stored[2], stored[3], stored[5])) and stored[4] >= 100
    assert {n: read(v) for n, v in wh.versions("immigration").items()} == expected
    assert wh.expire_versions("immigration", keep=2)[0] > 0
    assert {n: read(v) for n, v in wh.versions("immigration").items()} == {n: expected[n] for n in (5, 6)}
    used = {f.removeprefix("file://") for v in wh.versions("immigration").values() for f in wh.table(v).inputFiles()}
    assert data_files(wh.root.removeprefix("file:")) == used
    # Merges that keep no versions go on with the same table.
    plain = Warehouse(spark, wh.database, wh.root)
    plain.merge("immigration", deliveries.clean_arrivals(arrivals(spark, (9.0, "20161001", 5, None))), merge_arrivals, key="cicid")
    assert plain.table("immigration").count() == len(expected[6])
    plain.drop_tables([jobs.MERGED_IMMIGRATION])
    assert not spark.catalog.tableExists(f"{wh.database}.immigration")


def test_expiry_can_be_repeated_after_a_stop(spark, monkeypatch):
    wh = Warehouse(spark, database_name("versions"), work_folder(spark, "versions"), keep_versions=True)
    wh.create_tables([jobs.MERGED_IMMIGRATION])
    for i in range(3):
        wh.merge("immigration", deliveries.clean_arrivals(arrivals(spark, (1.0, f"2016040{i + 1}", 4, None))), merge_arrivals, key="cicid")
    delete, calls = wh._delete, []

    def stop_at_second(folder):
        calls.append(folder)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return delete(folder)

    monkeypatch.setattr(wh, "_delete", stop_at_second)
    with pytest.raises(RuntimeError):
        wh.expire_versions("immigration", keep=1)
    assert wh.table("immigration").count() == 1
    wh.expire_versions("immigration", keep=1)
    assert list(wh.versions("immigration")) == [3] and len(data_files(wh.root.removeprefix("file:"))) == 1


# Made-up country names that folders, numbers or white space could change.
COUNTRIES = ["007", " 7", "7", "Côte d'Ivoire", "a/b", "A=b", "north", "North", "x ", "1e3", "%41", "null"]


def temperatures(spark, countries):
    rows = [("1900-01-01", 1.5, None, "two\nlines", c, "1N", "1E") for c in countries]
    rows += [("bad", None, None, "City", c, "1N", "1E") for c in countries] + [(None, 1.0, None, "City", c, "1N", "1E") for c in countries]
    return spark.createDataFrame(rows, "date string, AverageTemperature double, AverageTemperatureUncertainty double, City string, Country string, "
                                       "Latitude string, Longitude string").to(CITY_TEMPERATURES)


def test_countries_keep_their_names(spark, tmp_path):
    temperatures(spark, [*COUNTRIES, None, ""]).write.parquet(f"{tmp_path}/city_temperatures.parquet")
    got = {tuple(r) for r in jobs.load_temperatures_by_country(spark, str(tmp_path)).collect()}
    assert got == {(c, 3, 2, 1, dt.date(1900, 1, 1), dt.date(1900, 1, 1)) for c in COUNTRIES}


def test_one_country_is_reloaded_alone(spark):
    wh = Warehouse(spark, database_name("countries"), work_folder(spark, "countries"))
    wh.create_tables([BY_COUNTRY])
    full = temperatures(spark, ["A", "B"])
    for country in ("B", "A", "A"):
        load_country(wh, full, country)
    untouched = wh.table("global_temperature").where("country = 'B'").inputFiles()
    load_country(wh, full.where("City <> 'City'"), "A")
    table = wh.table("global_temperature")
    assert Counter(r.country for r in table.collect()) == {"A": 1, "B": 2}
    assert table.where("country = 'B'").inputFiles() == untouched
    with pytest.raises(DataQualityError, match="'a'"):
        load_country(wh, full, "a")


def test_countries_load_side_by_side(spark, tmp_path, monkeypatch):
    import threading
    from portolan import jobs
    from portolan.schemas import CITY_TEMPERATURES
    blank = {f.name: None for f in CITY_TEMPERATURES.fields}
    rows = [dict(blank, date="2000-01-01", City="X", Country=c, Latitude="1N", Longitude="1E") for c in ("A", "B")]
    spark.createDataFrame(rows, CITY_TEMPERATURES).write.parquet(f"{tmp_path}/city_temperatures.parquet")
    load, both = jobs.temp_plans.load_country, threading.Barrier(2, timeout=60)

    def together(*args):
        both.wait()
        load(*args)

    monkeypatch.setattr(jobs.temp_plans, "load_country", together)
    assert {(r.country, r.loaded_rows) for r in jobs.load_temperatures_by_country(spark, str(tmp_path)).collect()} == {("A", 1), ("B", 1)}
