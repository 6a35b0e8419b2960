"""Sources and sinks: format files, per-country partitions, CSV readers and integrity joins."""

import collections
import os
import tempfile

from portolan import jobs
from portolan.operators.quality import orphan_rows, rows_with_parent
from portolan.plans.temperatures import clean_temperatures, clean_temperatures_from_partitions, partition_by_country
from portolan.sources.labels import format_lines_from_files, parse_format_lines
from portolan.sources.readers import read_csv_inferred, read_csv_text, read_source


def test_format_files_are_read_line_by_line(spark):
    folder = tempfile.mkdtemp(prefix="portolan-sas-", dir="/tmp")
    # Made-up format source for the test.
    with open(os.path.join(folder, "codes.sas"), "w") as fh:
        fh.write("proc format ;\n  value $demo\n  'A1' = 'FIRST'\n  'B2' = 'SECOND' ;\nrun ;\n")
    lines = format_lines_from_files(spark, folder)
    assert [(r.line_no, r.text) for r in lines.orderBy("line_no").collect()][:2] == [(1, "proc format ;"),
                                                                                     (2, "  value $demo")]
    rows = {(r.code, r.label, r.line_no) for r in parse_format_lines(lines).collect()}
    assert rows == {("A1", "FIRST", 3), ("B2", "SECOND", 4)}


def test_partitions_then_clean_one_country(spark, sf001):
    raw = jobs.raw(spark, sf001, "city_temperatures")
    out = tempfile.mkdtemp(prefix="portolan-parts-", dir="/tmp") + "/by_country"
    partition_by_country(raw, f"{sf001}/city_temperatures.parquet", out)
    from_parts = clean_temperatures_from_partitions(spark, out, "United States")
    direct = clean_temperatures(raw, "United States")
    assert collections.Counter(map(tuple, from_parts.collect())) == collections.Counter(map(tuple, direct.collect()))


def test_csv_readers(spark):
    folder = tempfile.mkdtemp(prefix="portolan-csv-", dir="/tmp")
    path = os.path.join(folder, "demo.csv")
    # Made-up demographic extract for the test: ';' separated, a quoted field holding the separator.
    with open(path, "w") as fh:
        fh.write('city;state;count\n"Silver; Spring";Maryland;12\nNA;Texas;\n')
    inferred = read_csv_inferred(spark, path, sep=";")
    assert dict(inferred.dtypes)["count"] == "int"
    rows = inferred.collect()
    assert rows[0]["city"] == "Silver; Spring" and rows[1]["city"] == "NA" and rows[1]["count"] is None
    assert dict(read_csv_text(spark, path, sep=";").dtypes)["count"] == "string"
    assert read_source(spark, path, "csv", sep=";").count() == 2


def test_integrity_joins(spark):
    child = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "k string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "p string")
    assert sorted(r.k for r in rows_with_parent(child, "k", parent, "p").collect()) == ["a", "a"]
    assert [r.k for r in orphan_rows(child, "k", parent, "p").collect()] == ["b"]
