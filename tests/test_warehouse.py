"""Warehouse writes: ids, appends by name, merges, exports, partitions and the full load."""

import collections

import pytest
from pyspark.sql import functions as F

from portolan import jobs
from portolan.operators.identity import assign_ids
from portolan.plans import warehouse
from portolan.plans.arrivals import merge_arrivals, split_by_month
from portolan.plans.warehouse import LOAD_STEPS, FullLoad, LoadInterrupted, Warehouse
from portolan.schemas import IMMIGRATION
from portolan.session import database_name, work_folder


def test_ids_are_gap_free_in_key_order_and_continue(spark):
    df = spark.createDataFrame([(k,) for k in ["d", "b", "a", "c", "e", "b2"]], "identifier string")
    first = assign_ids(df, ["identifier"], 0, partitions=3).collect()
    assert sorted(r.id for r in first) == list(range(1, 7))
    assert [r.identifier for r in sorted(first, key=lambda r: r.id)] == sorted(r.identifier for r in first)
    more = spark.createDataFrame([("z",), ("y",)], "identifier string")
    nxt = assign_ids(more, ["identifier"], 6).collect()
    assert {(r.identifier, r.id) for r in nxt} == {("y", 7), ("z", 8)}


def test_surrogate_ids_job(spark, sf001):
    rows = jobs.assign_surrogate_ids(spark, sf001).collect()
    ids = sorted(rows, key=lambda r: r.id)
    assert [r.id for r in ids] == list(range(1, len(rows) + 1))
    names = [r.identifier for r in ids]
    assert names == sorted(names, key=lambda s: s.encode())


def test_append_matches_by_name(spark, sf0001):
    appended = jobs.append_arrivals_table(spark, sf0001)
    cleaned = jobs.cleaned_arrivals(spark, sf0001)
    assert [(f.name, f.dataType) for f in appended.schema] == [(f.name, f.dataType) for f in cleaned.schema]
    want = collections.Counter(tuple(r) for r in cleaned.collect())
    got = collections.Counter(tuple(r) for r in appended.collect())
    assert got == collections.Counter({k: 2 * v for k, v in want.items()})


def test_append_rejects_wrong_types(spark):
    from portolan.operators.quality import DataQualityError
    from portolan.plans.warehouse import Warehouse
    from portolan.schemas import WarehouseTable
    wh = Warehouse(spark, database_name("t"), work_folder(spark, "t"))
    wh.create_tables([WarehouseTable("immigration", IMMIGRATION, (), False)])
    bad = spark.createDataFrame([("x",)], "cicid string")
    with pytest.raises(DataQualityError):
        wh.append("immigration", bad)
    assert wh.table("immigration").count() == 0


def test_merge_is_idempotent_and_prefers_latest(spark, sf0001):
    cleaned = jobs.cleaned_arrivals(spark, sf0001)
    once = merge_arrivals(cleaned.limit(0), cleaned)
    twice = merge_arrivals(once, cleaned)
    assert collections.Counter(map(tuple, once.collect())) == collections.Counter(map(tuple, twice.collect()))
    assert once.count() == cleaned.select("cicid").distinct().count()


def test_upsert_job_merges_twice(spark, sf0001):
    table = jobs.upsert_arrivals(spark, sf0001)
    latest = jobs.upserted_arrivals(spark, sf0001)
    assert collections.Counter(map(tuple, table.collect())) == collections.Counter(map(tuple, latest.collect()))


def test_csv_export_round_trip(spark, sf001):
    back = jobs.export_csv_with_header(spark, sf001)
    want = jobs.cleaned_airports(spark, sf001)

    def norm(rows):
        return collections.Counter(tuple(v if v != "" else None for v in r) for r in rows)

    assert norm(back.collect()) == norm(want.collect())
    assert back.where(F.col("coordinates").contains(",")).count() == want.where(F.col("coordinates").contains(",")).count()


def test_csv_round_trip_keeps_spaces_quotes_and_line_breaks(spark):
    from portolan.session import work_folder
    from portolan.sources.writers import read_csv_export, write_csv_with_header
    schema = "k string, s string, n double"
    rows = [("a", "  padded  ", 1.5), ("b", 'say "hi", then go', None), ("c", "two\nlines", -0.0),
            ("d", None, 2.0), ("e", "", 3.0), ("f", " ", None), ("g", "semi;colon", 4.0)]
    df = spark.createDataFrame(rows, schema)
    for sep in (",", ";"):
        out = work_folder(spark, "csv-odd")
        write_csv_with_header(df, out, sep=sep)
        back = {r.k: (r.s, r.n) for r in read_csv_export(spark, out, df.schema, sep=sep).collect()}
        # Only the empty string changes: it comes back null, as a null does.
        assert back == {k: (None if s == "" else s, n) for k, s, n in rows}, sep


def test_partitioned_export_and_monthly_loads(spark, sf0001):
    cleaned = jobs.cleaned_arrivals(spark, sf0001)
    per_month = {(r[0], r[1]): r[2] for r in cleaned.groupBy("arrival_year", "arrival_month").count().collect()}
    exported = {(r[0], r[1]): r[2] for r in jobs.partitioned_arrivals_export(spark, sf0001).collect()}
    loaded = {(r[0], r[1]): r[2] for r in jobs.incremental_month_load(spark, sf0001).collect()}
    assert exported == per_month == loaded


def test_temperature_partitions(spark, sf0001):
    counts = {r.country: r.rows for r in jobs.partition_temperatures_by_country(spark, sf0001).collect()}
    raw = jobs.raw(spark, sf0001, "city_temperatures")
    want = {r[0]: r[1] for r in raw.groupBy("Country").count().collect()}
    assert counts == want


def test_temperature_partitions_read_back_exactly(spark):
    from portolan.plans.temperatures import partition_by_country, read_country_partitions
    from portolan.schemas import CITY_TEMPERATURES
    from portolan.session import work_folder
    rows = [("1900-01-01", 1.5, 0.25, " Padded City ", "Aland", "1.00N", "2.00E"),
            ("1900-02-01", None, None, 'Quote "Town", Here', "Aland", "1.00N", "2.00E"),
            ("bad date", -3.0, 0.5, None, " Spaced ", "3.00S", "4.00W"),
            ("1900-01-01", 1.5, 0.25, " Padded City ", "Aland", "1.00N", "2.00E"),
            ("1901-01-01", 2.0, 0.1, "Nowhere", None, "5.00N", "6.00E")]
    df = spark.createDataFrame(rows, CITY_TEMPERATURES)
    out = work_folder(spark, "temperature-odd")
    counts = {r.country: r.rows for r in partition_by_country(df, "/data/in", out).collect()}
    assert counts == {"Aland": 3, " Spaced ": 1, None: 1}
    back = collections.Counter(map(tuple, read_country_partitions(spark, out).select(*df.columns).collect()))
    assert back == collections.Counter(map(tuple, df.collect()))


def test_partition_rejects_output_inside_input(spark, sf0001):
    from portolan.operators.quality import DataQualityError
    from portolan.plans.temperatures import partition_by_country
    raw = jobs.raw(spark, sf0001, "city_temperatures")
    with pytest.raises(DataQualityError):
        partition_by_country(raw, "/data/in", "/data/in/parts")
    assert partition_by_country(raw.drop("Country"), "/data/in", "/data/in").count() == 0


def _counts(df):
    return {r.table_name: r.rows for r in df.collect()}


def test_full_load_and_resume(spark, sf0001):
    full = _counts(jobs.full_warehouse_load(spark, sf0001))
    assert len(full) == 10
    assert full["immigration"] == jobs.cleaned_arrivals(spark, sf0001).count()
    assert full["airport_code"] == jobs.cleaned_airports(spark, sf0001).count()
    for step in LOAD_STEPS:
        wh = jobs._fresh_warehouse(spark, "resume")
        with pytest.raises(LoadInterrupted):
            FullLoad(wh, jobs._warehouse_sources(spark, sf0001), jobs.build_star_view).run(stop_after=step)
        again = FullLoad(wh, jobs._warehouse_sources(spark, sf0001), jobs.build_star_view).run()
        assert _counts(again) == full, step
        imm = wh.table("immigration")
        assert imm.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first() == (1, full["immigration"],
                                                                                      full["immigration"])


def test_load_resumes_in_a_new_process(spark, sf0001):
    """A new process with an in-memory catalog knows only the folder."""
    full = _counts(jobs.full_warehouse_load(spark, sf0001))
    for step in ("load_labels", "assign_ids", "star_model"):
        wh = jobs._fresh_warehouse(spark, "resume")
        with pytest.raises(LoadInterrupted):
            FullLoad(wh, jobs._warehouse_sources(spark, sf0001), jobs.build_star_view).run(stop_after=step)
        new = Warehouse(spark, database_name("resumed"), wh.root)
        resumed = FullLoad(new, jobs._warehouse_sources(spark, sf0001), jobs.build_star_view).run()
        assert _counts(resumed) == full, step


def test_second_load_replaces_the_first(spark, sf0001):
    wh = jobs._fresh_warehouse(spark, "twice")
    sources = jobs._warehouse_sources(spark, sf0001)
    FullLoad(wh, sources, jobs.build_star_view).run()
    fewer = dict(sources, immigration=lambda: jobs.cleaned_arrivals(spark, sf0001).where("arrival_month = 4"))
    expected = fewer["immigration"]().count()
    assert 0 < expected < wh.table("immigration").count()
    assert _counts(FullLoad(wh, fewer, jobs.build_star_view).run())["immigration"] == expected
    new = Warehouse(spark, database_name("again"), wh.root)
    new.create_tables(locations={"immigration": wh.locations["immigration"]})
    assert new.table("immigration").count() == expected


def _merged_table(spark):
    wh = jobs._fresh_warehouse(spark, "merge")
    wh.create_tables([jobs.MERGED_IMMIGRATION])
    return wh


def _rows(wh):
    return collections.Counter(map(tuple, wh.table("immigration").select(*IMMIGRATION.fieldNames()).collect()))


def test_partitioned_merge_rewrites_only_touched_months(spark, sf0001):
    cleaned = jobs.cleaned_arrivals(spark, sf0001)
    wh = _merged_table(spark)
    wh.merge("immigration", cleaned, merge_arrivals, key="cicid")
    assert _rows(wh) == collections.Counter(map(tuple, jobs.upserted_arrivals(spark, sf0001).collect()))
    before = {r.partition: r for r in spark.sql(f"SHOW PARTITIONS {wh.qualified(wh.version_table('immigration'))}").collect()}
    locations = {p: spark.sql(f"DESCRIBE FORMATTED {wh.qualified(wh.version_table('immigration'))} PARTITION "
                              f"({p.replace('/', ', ')})").where("col_name = 'Location'").first().data_type
                 for p in before}
    one = cleaned.where((F.col("arrival_year") == 2016) & (F.col("arrival_month") == 4)).limit(1)
    year, month, cicid = one.select("arrival_year", "arrival_month", "cicid").first()
    # A newer version of one record that also moves it to another month.
    newer = one.withColumn("log_date", F.lit("2999-01-01").cast("date")).withColumn("arrival_month", F.lit(11))
    wh.merge("immigration", newer, merge_arrivals, key="cicid")
    after = wh.table("immigration")
    assert after.where(F.col("cicid") == cicid).select("arrival_month").collect() == [(11,)]
    assert after.count() == jobs.upserted_arrivals(spark, sf0001).count()
    for p, loc in locations.items():
        now = spark.sql(f"DESCRIBE FORMATTED {wh.qualified(wh.version_table('immigration'))} PARTITION "
                        f"({p.replace('/', ', ')})").where("col_name = 'Location'").first().data_type
        changed = p in (f"arrival_year={year}/arrival_month={month}", f"arrival_year={year}/arrival_month=11")
        assert (now != loc) == changed, p
    # Merging an older version again changes nothing, and so does repeating the merge.
    snapshot = _rows(wh)
    wh.merge("immigration", one, merge_arrivals, key="cicid")
    wh.merge("immigration", newer, merge_arrivals, key="cicid")
    assert _rows(wh) == snapshot


def test_partitioned_merge_drops_a_month_left_empty(spark):
    wh = _merged_table(spark)
    row = {f.name: None for f in IMMIGRATION.fields}
    first = dict(row, cicid=1, arrival_year=2016, arrival_month=1, log_date=None)
    import datetime as dt
    first["log_date"] = dt.date(2016, 1, 5)
    moved = dict(first, arrival_month=2, log_date=dt.date(2016, 2, 5))
    wh.merge("immigration", spark.createDataFrame([first], IMMIGRATION), merge_arrivals, key="cicid")
    wh.merge("immigration", spark.createDataFrame([moved], IMMIGRATION), merge_arrivals, key="cicid")
    parts = [r.partition for r in spark.sql(f"SHOW PARTITIONS {wh.qualified(wh.version_table('immigration'))}").collect()]
    assert parts == ["arrival_year=2016/arrival_month=2"]
    assert wh.table("immigration").select("cicid", "arrival_month").collect() == [(1, 2)]


class _FailingSql:
    """A session stand-in whose ``sql`` fails at the given catalog change."""

    def __init__(self, spark, fail_at):
        self._spark = spark
        self.fail_at = fail_at

    def sql(self, statement):
        if statement.startswith(("CREATE", "ALTER", "DROP")):
            self.fail_at -= 1
            if self.fail_at < 0:
                raise RuntimeError("stopped")
        return self._spark.sql(statement)

    def __getattr__(self, name):
        return getattr(self._spark, name)


def test_partitioned_merge_stopped_at_any_step_is_all_or_nothing(spark, sf0001):
    cleaned = jobs.cleaned_arrivals(spark, sf0001)
    wh = _merged_table(spark)
    wh.merge("immigration", cleaned, merge_arrivals, key="cicid")
    sample = cleaned.where(F.col("arrival_month").isin(4, 5, 6)).dropDuplicates(["cicid"]).limit(30)
    newer = sample.withColumn("log_date", F.lit("2999-01-01").cast("date")).withColumn("gender", F.lit("Z"))
    newer = spark.createDataFrame(newer.collect(), newer.schema)
    before, after = _rows(wh), collections.Counter(map(tuple, merge_arrivals(cleaned, newer).collect()))
    assert before != after
    for step in range(4):
        wh.spark = _FailingSql(spark, step)
        with pytest.raises(RuntimeError):
            wh.merge("immigration", newer, merge_arrivals, key="cicid")
        wh.spark = spark
        assert _rows(wh) == (before if step < 3 else after), step
    wh.merge("immigration", newer, merge_arrivals, key="cicid")
    assert _rows(wh) == after


def test_partitioned_merge_loses_nothing_when_the_incoming_plan_is_not_repeatable(spark, sf0001):
    cleaned = jobs.cleaned_arrivals(spark, sf0001)
    wh = _merged_table(spark)
    wh.merge("immigration", cleaned, merge_arrivals, key="cicid")
    # Which 30 records this picks can change each time it is evaluated.
    sample = cleaned.where(F.col("arrival_month").isin(4, 5, 6)).dropDuplicates(["cicid"]).limit(30)
    newer = sample.withColumn("log_date", F.lit("2999-01-01").cast("date")).withColumn("gender", F.lit("Z"))
    wh.merge("immigration", newer, merge_arrivals, key="cicid")
    table = wh.table("immigration")
    distinct = cleaned.select("cicid").distinct().count()
    assert table.count() == distinct == table.select("cicid").distinct().count()
    assert table.where(F.col("gender") == "Z").count() == 30


@pytest.mark.parametrize("few", [True, False])
def test_partitioned_merge_hands_over_only_rows_that_can_change(spark, sf0001, monkeypatch, few):
    if not few:
        monkeypatch.setattr(warehouse, "MAX_BROADCAST_ROWS", 0)
    cleaned = merge_arrivals(jobs.cleaned_arrivals(spark, sf0001).limit(0), jobs.cleaned_arrivals(spark, sf0001))
    wh = _merged_table(spark)
    wh.merge("immigration", cleaned, merge_arrivals, key="cicid")
    before, seen = _rows(wh), []

    def counted(existing, incoming):
        seen.append((existing.count(), incoming.count()))
        return merge_arrivals(existing, incoming)

    wh.merge("immigration", cleaned.limit(3) if few else cleaned, counted, key="cicid")
    assert seen == ([(3, 3)] if few else []) and _rows(wh) == before


def test_months_are_split_once_and_lose_no_record(spark, sf0001):
    from portolan.session import work_folder
    raw = jobs.raw(spark, sf0001, "arrival_records")
    split = split_by_month(raw, work_folder(spark, "split"))
    of_month = split.where("arrival_year = 2016 and arrival_month = 4")
    assert {"arrival_year=2016/arrival_month=4"} == {"/".join(r[0].split("/")[-3:-1]) for r in of_month.select("_metadata.file_path").distinct().collect()}
    assert split.select(*raw.columns).exceptAll(raw).count() == 0 and split.count() == raw.count()


def test_a_merge_finds_its_partitions_without_reading_them(spark, sf0001, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter
    from portolan.plans import warehouse

    context, write, values = spark.sparkContext, DataFrameWriter.parquet, warehouse.partition_values
    group = f"after-write-{id(monkeypatch)}"

    def written(self, *args, **options):
        write(self, *args, **options)
        context.setJobGroup(group, "between the write and the partitions")

    def found(*args):
        context.setJobGroup("rest", "rest")
        return values(*args)

    rows = jobs.cleaned_arrivals(spark, sf0001).where("arrival_month in (3, 4)")
    wh = _merged_table(spark)
    monkeypatch.setattr(DataFrameWriter, "parquet", written)
    monkeypatch.setattr(warehouse, "partition_values", found)
    wh.merge("immigration", rows, merge_arrivals, key="cicid")
    assert wh.table("immigration").count() == rows.select("cicid").distinct().count()
    assert list(context.statusTracker().getJobIdsForGroup(group)) == []
