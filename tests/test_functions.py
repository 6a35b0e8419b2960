"""Edge values of the column functions, on small rows built here."""

import datetime as dt
import math

from pyspark.sql import functions as F

from portolan.functions import region_state, sas_to_date, strict_date, strip_leading_zeros, title_case
from portolan.functions.text import integer_text

P = dt.date(1000, 1, 1)


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_title_case(spark):
    values = ["NEW YORK", "winston-salem", "o'fallon", "mcALLEN", "two  spaces", None]
    got = [r[0] for r in one_column(spark, values, "string").select(title_case("v")).collect()]
    assert got == ["New York", "Winston-salem", "O'fallon", "Mcallen", "Two  Spaces", None]


def test_region_state(spark):
    values = ["US-pa", "US-U-A", "us", "US-", None]
    got = [r[0] for r in one_column(spark, values, "string").select(region_state("v")).collect()]
    assert got == ["PA", "U", "us", "", None]


def test_sas_dates(spark):
    values = [0.0, 20574.0, 20574.9, -1.5, 106751.0, 106752.0, -103098.0, -103099.0, float("nan"),
              float("inf"), None]
    got = [r[0] for r in one_column(spark, values, "double").select(sas_to_date("v")).collect()]
    assert got[:5] == [dt.date(1960, 1, 1), dt.date(2016, 4, 30), dt.date(2016, 4, 30), dt.date(1959, 12, 31),
                       dt.date(2252, 4, 10)]
    assert got[5] == P and got[7] == P and got[8] == P and got[9] == P and got[10] == P
    assert got[6] == dt.date(1960, 1, 1) - dt.timedelta(days=103098)


def test_strict_dates(spark):
    mdy = ["10292016", "12319999", "D/S", "02302016", "1292016", "00000000", None]
    got = [r[0] for r in one_column(spark, mdy, "string").select(strict_date("v", "MMddyyyy")).collect()]
    assert got == [dt.date(2016, 10, 29), dt.date(9999, 12, 31), P, P, P, P, P]
    ymd = ["20160430", "20161301", " 20160430", None]
    got = [r[0] for r in one_column(spark, ymd, "string").select(strict_date("v", "yyyyMMdd")).collect()]
    assert got == [dt.date(2016, 4, 30), P, P, P]
    iso = ["1743-11-01", "2013-9-1", "1890-13-01", "01/03/1890", "", "unknown"]
    got = [r[0] for r in one_column(spark, iso, "string").select(strict_date("v", "yyyy-MM-dd")).collect()]
    assert got == [dt.date(1743, 11, 1), P, P, P, P, P]


def test_flight_numbers(spark):
    values = ["00123", "123", " 0042 ", "000", "LAND", None, ""]
    got = [r[0] for r in one_column(spark, values, "string").select(strip_leading_zeros("v")).collect()]
    assert got == ["123", "123", "42", "0", "LAND", None, ""]


def test_integer_codes(spark):
    values = ["236.0", " 236", "236.5", "abc", "007", None]
    got = [r[0] for r in one_column(spark, values, "string").select(integer_text("v")).collect()]
    assert got == ["236", "236", None, None, "7", None]


def test_whole_numbers_fill_and_truncate(spark):
    from portolan.operators.cleaning import to_whole_number
    values = [55000000001.0, 998.5, -1.7, float("nan"), None]
    df = one_column(spark, values, "double")
    assert [r[0] for r in df.select(to_whole_number("v", "bigint")).collect()] == [55000000001, 998, -1, 0, 0]
    as_int = [r[0] for r in df.select(to_whole_number("v", "int")).collect()]
    assert as_int[1:] == [998, -1, 0, 0] and as_int[0] == 0


def test_sparse_rows_count_nan_as_missing(spark):
    from portolan.operators.cleaning import keep_dense_rows
    df = spark.createDataFrame([(1.0, "a", None), (float("nan"), None, None), (1.0, "a", "b")],
                               "x double, y string, z string")
    assert keep_dense_rows(df, 2).count() == 2
    assert keep_dense_rows(df, 3).count() == 1


def test_filters_are_exact(spark):
    from portolan.operators.cleaning import filter_equals
    from portolan.operators.quality import DataQualityError
    df = spark.createDataFrame([("US",), ("us",), (" US",), (None,)], "iso_country string")
    assert filter_equals(df, {"iso_country": "US"}).count() == 1
    assert filter_equals(df, {}).count() == 4
    try:
        filter_equals(df, {"country": "US"})
    except DataQualityError as exc:
        assert "country" in str(exc)
    else:
        raise AssertionError("a filter on a missing column must fail")
    assert df.select(F.lit(1)).count() == 4


def test_exact_quantiles_match_brute_force(spark):
    import random

    from portolan.operators.quantiles import exact_quantiles
    rng = random.Random(4)
    rows = [("a", float(rng.randint(0, 20))) for _ in range(300)] + [("b", 5.0)] * 50 + [("c", None), ("d", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.q): r.quantile for r in exact_quantiles(df, ["g"], "v", [0.0, 0.25, 0.5, 0.9, 1.0], 3).collect()}
    for g in ("a", "b", "d"):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        for q in (0.0, 0.25, 0.5, 0.9, 1.0):
            pos = q * (len(vals) - 1)
            lo, hi = int(math.floor(pos)), int(math.ceil(pos))
            want = vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
            assert math.isclose(got[(g, q)], want), (g, q)
    assert not any(k[0] == "c" for k in got)


def test_exact_quantiles_without_broadcast_match_brute_force(spark, monkeypatch):
    import random

    from portolan.operators import quantiles
    # Force the many-groups path: no side is proven small enough to broadcast.
    monkeypatch.setattr(quantiles, "MAX_BROADCAST_ROWS", 1)
    rng = random.Random(9)
    rows = [(f"g{i % 40}", float(rng.randint(-5, 5))) for i in range(800)] + [("hot", 1.0)] * 400
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.q): r.quantile for r in quantiles.exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.75], 4).collect()}
    groups = {k for k, _ in rows}
    assert {k[0] for k in got} == groups
    for g in groups:
        vals = sorted(v for k, v in rows if k == g)
        for q in (0.1, 0.5, 0.75):
            pos = q * (len(vals) - 1)
            lo, hi = int(math.floor(pos)), int(math.ceil(pos))
            assert math.isclose(got[(g, q)], vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)), (g, q)


def test_star_model_is_the_same_without_broadcast_hints(spark, sf0001):
    import collections

    from portolan import jobs
    from portolan.plans.arrivals import star_arrivals
    labels, _ = jobs.label_set(spark, sf0001)
    cleaned = jobs.cleaned_arrivals(spark, sf0001)
    hinted = star_arrivals(cleaned, labels, True)
    plain = star_arrivals(cleaned, labels, False)
    assert collections.Counter(map(tuple, hinted.collect())) == collections.Counter(map(tuple, plain.collect()))
    assert plain.count() == cleaned.count()
