"""Label sheets and SAS format text, on made-up dictionary rows."""

import pytest

from portolan.sources import labels
from portolan.sources.labels import format_label_tables, label_revision_diff, load_label_tables, parse_format_lines

# Made-up format source: a numeric block ending with ' ;' on its last entry, a
# quoted block ending with ';' on its own line (a padded code, a doubled quote,
# a repeated code, a label holding '=' and ';'), and visa codes in a comment.
FORMAT_TEXT = [
    "/* I94CIT & I94RES - country codes */",
    "  value i94cntyl",
    "   101 =  'ALPHA'",
    "   007 =  'BETA LAND'",
    "   102 =  'GAMMA' ;",
    "",
    "  value $i94prtl",
    "   'AB1'\t=\t'O''X TOWN, MN   '",
    "   'XYZ '  =  'PAD PORT'",
    "   'AB1' = 'SECOND LABEL'",
    "   'Q;1' = 'A=B; C'",
    ";",
    "/* I94VISA - visa codes:",
    "   1 = Business",
    "   2 = Pleasure trips",
    "*/",
    "/* I94MODE 1 = not an entry */",
    "   3 = outside any comment",
]


def lines_frame(spark, file="labels.sas", text=FORMAT_TEXT):
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(text)], "file string, line_no int, text string")


def test_format_entries(spark):
    rows = {(r.format_name, r.code): (r.label, r.line_no) for r in parse_format_lines(lines_frame(spark)).collect()}
    assert rows[("i94cntyl", "101")] == ("ALPHA", 3)
    assert rows[("i94cntyl", "007")] == ("BETA LAND", 4)
    assert rows[("i94cntyl", "102")] == ("GAMMA", 5)
    assert rows[("$i94prtl", "AB1")] == ("SECOND LABEL", 10)
    assert rows[("$i94prtl", "XYZ")] == ("PAD PORT", 9)
    assert rows[("$i94prtl", "Q;1")] == ("A=B; C", 11)
    assert rows[("i94visa", "1")] == ("Business", 14)
    assert rows[("i94visa", "2")] == ("Pleasure trips", 15)
    assert len(rows) == 8


@pytest.mark.parametrize("part_lines", [1, 3, 50_000])
def test_a_line_that_ends_one_block_may_open_the_next(spark, monkeypatch, part_lines):
    monkeypatch.setattr(labels, "PART_LINES", part_lines)
    text = ["value a", "1='x'", "value b ;", "2='y'", ";", "3='none'", "/* I94CIT", "4 = no visa", "*/ /* I94VISA", "5 = Study */ /* other", "6 = no", "*/",
            "/* first", "7 = Work", "I94VISA */", "8 = after", "value c", "9 = 'z'", "value d", "10 = 'w' ;", "11 = 'none'"]
    lines = lines_frame(spark, text=text)
    rows = {(r.format_name, r.code, r.label) for r in parse_format_lines(lines.unionByName(lines)).collect()}
    assert rows == {("a", "1", "x"), ("b", "2", "y"), ("i94visa", "5", "Study"), ("i94visa", "7", "Work"), ("c", "9", "z"), ("d", "10", "w")}


def test_doubled_quotes_and_padding(spark):
    text = ["value $p", "  'AB1' = 'O''X TOWN, MN   ' ;"]
    rows = parse_format_lines(lines_frame(spark, text=text)).collect()
    assert [(r.code, r.label) for r in rows] == [("AB1", "O'X TOWN, MN")]


def test_files_are_separate(spark):
    a = lines_frame(spark, "a.sas", ["value x", "  1 = 'ONE' ;"])
    b = lines_frame(spark, "b.sas", ["  1 = 'NOT IN A BLOCK'", "value x", "  1 = 'UNO'", ";"])
    rows = sorted((r.file, r.code, r.label) for r in parse_format_lines(a.unionByName(b)).collect())
    assert rows == [("a.sas", "1", "ONE"), ("b.sas", "1", "UNO")]


def test_label_sheets_are_cleaned(spark):
    sheets = spark.createDataFrame([
        ("I94CIT & I94RES", "236.0", "A"), ("I94CIT & I94RES", " 236", "B"), ("I94CIT & I94RES", "1.5", "X"),
        ("I94PORT", "AB1", " PADDED  "), ("I94PORT", "", "empty"), ("I94MODE", None, None),
        ("I94MODE", "1", "Air"), ("I94ADDR", "NY", "NEW YORK"), ("I94VISA", "2.0", "Leisure"),
        ("Flags Meaning", "M", "Matched"), ("Other", "1", "ignored"), ("I94ADDR", "NY", "NEW YORK"),
    ], "sheet string, code string, label string")
    rows = {(r.table_name, r.code): r.label for r in load_label_tables(sheets).collect()}
    assert rows == {("country_residence_code", "236"): "B", ("port_code", "AB1"): "PADDED",
                    ("flight_mode", "1"): "Air", ("address_code", "NY"): "NEW YORK",
                    ("visatype", "2"): "Leisure", ("flag_meaning", "M"): "Matched"}


def test_revision_diff(spark):
    wb = spark.createDataFrame([("port_code", "A", "x"), ("port_code", "B", "y"), ("port_code", "C", "z")],
                               "table_name string, code string, label string")
    tx = spark.createDataFrame([("port_code", "B", "y"), ("port_code", "C", "Z"), ("port_code", "D", "w")],
                               "table_name string, code string, label string")
    got = {(r.code, r.status) for r in label_revision_diff(wb, tx).collect()}
    assert got == {("A", "removed"), ("C", "changed"), ("D", "added")}


def test_text_tables_route_blocks(spark):
    entries = parse_format_lines(lines_frame(spark))
    rows = {(r.table_name, r.code) for r in format_label_tables(entries).collect()}
    assert ("country_residence_code", "7") in rows and ("visatype", "1") in rows
