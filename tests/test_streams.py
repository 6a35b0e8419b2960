"""Streams over files landing in batches, with a stop and restart in between."""

import collections
import os
import tempfile

import pyarrow.parquet as pq

from portolan import jobs
from portolan.schemas import IMMIGRATION
from portolan.streaming import arrivals as streams
from portolan.streaming import temperatures as temp_streams


def land(source_table: str, landing: str, parts: int, start: int, stop: int) -> None:
    """Split a table into ``parts`` files in stored order and land files start..stop-1."""
    table = pq.read_table(source_table)
    step = -(-table.num_rows // parts)
    for i in range(start, stop):
        pq.write_table(table.slice(i * step, step), os.path.join(landing, f"part-{i:03d}.parquet"))


def folders():
    base = tempfile.mkdtemp(prefix="portolan-stream-", dir="/tmp")
    os.makedirs(f"{base}/landing")
    return base


def test_port_day_counts_survive_restart(spark, sf0001):
    base = folders()
    src = f"{sf0001}/arrival_records.parquet"
    land(src, f"{base}/landing", 4, 0, 2)
    streams.run_port_day_counts(spark, f"{base}/landing", f"{base}/ck", f"{base}/sink", 1).awaitTermination()
    land(src, f"{base}/landing", 4, 2, 4)
    streams.run_port_day_counts(spark, f"{base}/landing", f"{base}/ck", f"{base}/sink", 1).awaitTermination()
    got = {(r.port_code, r.arrival_date): r.arrivals for r in streams.port_day_counts(spark, f"{base}/sink").collect()}
    cleaned = jobs.cleaned_arrivals(spark, sf0001)
    want = {(r[0], r[1]): r[2] for r in cleaned.groupBy("port_code", "arrival_date").count().collect()}
    assert got == want
    pass


def test_drop_repeats_and_upsert(spark, sf0001):
    base = folders()
    src = f"{sf0001}/arrival_records.parquet"
    land(src, f"{base}/landing", 3, 0, 1)
    streams.run_drop_repeats(spark, f"{base}/landing", f"{base}/ck", f"{base}/sink", 1).awaitTermination()
    land(src, f"{base}/landing", 3, 1, 3)
    streams.run_drop_repeats(spark, f"{base}/landing", f"{base}/ck", f"{base}/sink", 1).awaitTermination()
    got = collections.Counter(map(tuple, streams.passed_rows(spark, f"{base}/sink", IMMIGRATION).collect()))
    want = collections.Counter(map(tuple, jobs.cleaned_arrivals(spark, sf0001).distinct().collect()))
    assert got == want

    latest = collections.Counter(map(tuple, jobs.upserted_arrivals(spark, sf0001).collect()))
    for layout, ck in ((jobs.MERGED_IMMIGRATION, "ck2"), (jobs._plain_table("immigration", IMMIGRATION), "ck3")):
        wh = jobs._fresh_warehouse(spark, "stream")
        wh.create_tables([layout])
        streams.run_upsert(spark, f"{base}/landing", f"{base}/{ck}", wh, files_per_batch=1).awaitTermination()
        table = collections.Counter(map(tuple, wh.table("immigration").select(*IMMIGRATION.fieldNames()).collect()))
        assert table == latest, layout.partition_by


def test_a_row_repeated_in_every_file_passes_once(spark, sf0001):
    base = folders()
    table = pq.read_table(f"{sf0001}/arrival_records.parquet")
    for i in range(2):
        pq.write_table(table.take([0] * 500 + [i + 1]), f"{base}/landing/part-{i}.parquet")
    streams.run_drop_repeats(spark, f"{base}/landing", f"{base}/ck", f"{base}/sink", 1).awaitTermination()
    passed = streams.passed_rows(spark, f"{base}/sink", IMMIGRATION)
    want = jobs.clean_arrivals(spark.read.parquet(f"{base}/landing")).distinct()
    assert collections.Counter(map(tuple, passed.collect())) == collections.Counter(map(tuple, want.collect()))


def test_validate_and_temperatures(spark, sf0001):
    base = folders()
    land(f"{sf0001}/arrival_records.parquet", f"{base}/landing", 2, 0, 2)
    labels, bounded = jobs.label_set(spark, sf0001)
    streams.run_validate(spark, f"{base}/landing", f"{base}/ck", f"{base}/q", f"{base}/v", labels, bounded,
                         1).awaitTermination()
    quarantined = spark.read.parquet(f"{base}/q").drop("batch")
    want = jobs.quarantine_bad_arrivals(spark, sf0001)
    assert collections.Counter(map(tuple, quarantined.collect())) == collections.Counter(map(tuple, want.collect()))
    assert spark.read.parquet(f"{base}/v").count() + quarantined.count() == jobs.raw(spark, sf0001,
                                                                                       "arrival_records").count()
    os.makedirs(f"{base}/tl")
    land(f"{sf0001}/city_temperatures.parquet", f"{base}/tl", 2, 0, 2)
    temp_streams.run_temperature_partitions(spark, f"{base}/tl", f"{base}/tck", f"{base}/tout", 1).awaitTermination()
    got = {r.country: r.rows for r in temp_streams.rows_per_country(spark, f"{base}/tout").collect()}
    raw = jobs.raw(spark, sf0001, "city_temperatures").where("Country is not null and date is not null and City is not null")
    assert got == {r[0]: r[1] for r in raw.groupBy("Country").count().collect()}
    pass


def test_passed_rows_are_kept_in_the_sink_by_log_month(spark, sf0001):
    base = folders()
    for i in range(2):
        land(f"{sf0001}/arrival_records.parquet", f"{base}/landing", 1, 0, 1)
        os.rename(f"{base}/landing/part-000.parquet", f"{base}/landing/copy-{i}.parquet")
    streams.run_drop_repeats(spark, f"{base}/landing", f"{base}/ck", f"{base}/sink", 1).awaitTermination()
    assert not os.path.exists(f"{base}/ck/state")
    assert any(name.startswith("log_month=") for name in os.listdir(f"{base}/sink/batch=0"))
    # The second batch holds only rows that have passed.
    assert spark.read.schema(IMMIGRATION).parquet(f"{base}/sink/batch=1").count() == 0


def test_a_batch_writes_few_files_per_country(spark, sf0001):
    base = folders()
    land(f"{sf0001}/city_temperatures.parquet", f"{base}/landing", 8, 0, 8)
    temp_streams.run_temperature_partitions(spark, f"{base}/landing", f"{base}/ck", f"{base}/out").awaitTermination()
    countries = [d for d in os.listdir(f"{base}/out") if d.startswith("country=")]
    assert countries
    for country in countries:
        files = [f for f in os.listdir(f"{base}/out/{country}") if f.endswith(".parquet")]
        assert len(files) <= temp_streams.COUNTRY_WRITERS, country
