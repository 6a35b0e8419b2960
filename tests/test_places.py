"""Nearest places against a comparison of all pairs, and the reading of positions."""

import math
import random

import pytest
from pyspark.sql import functions as F

from portolan.operators.nearest import nearest_place
from portolan.plans.places import compass_degrees, coordinate, place_series, place_table
from portolan.schemas import AIRPORT_CODE, DEMOGRAPHIC, GLOBAL_TEMPERATURE

PLACE = "place string, latitude double, longitude double"
POINT = "point int, latitude double, longitude double"


def km(a, b):
    p, q, d = math.radians(a[0]), math.radians(b[0]), math.radians(a[1] - b[1])
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(d / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs_also_at_poles_and_date_line(spark, seed):
    r = random.Random(seed)
    anywhere = lambda: (math.degrees(math.asin(r.uniform(-1, 1))), r.uniform(-180, 180))
    crowd = lambda: (51 + r.uniform(0, 0.2), r.uniform(0, 0.2))
    edge = lambda: (r.choice((-1, 1)) * r.uniform(88, 90), r.uniform(-180, 180)) if r.random() < 0.5 else (r.uniform(-5, 5), r.choice((-180.0, 180.0, 179.9, -179.9)))
    places = [(f"p{i:04}", *(crowd, anywhere, edge)[i % 3 if seed == 1 else 0]()) for i in range(300)]
    places += [(f"q{name}", lat, lon) for name, lat, lon in places[:20]] + [("none", None, 1.0), (None, 51.0, 0.0)]
    points = [(i, *(crowd, anywhere, edge)[i % 3]()) for i in range(150)] + [(999, None, None)]
    got = {x.point: (x.place, x.distance_km) for x in nearest_place(spark.createDataFrame(points, POINT), spark.createDataFrame(places, PLACE)).collect()}
    assert got.keys() == {p[0] for p in points[:-1]}
    for i, lat, lon in points[:-1]:
        distance, name = min((km((lat, lon), p[1:]), p[0]) for p in places[:-2])
        assert got[i][0] == name and got[i][1] == pytest.approx(distance, abs=1e-5)


def test_one_far_place_ties_and_none(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0)], POINT)
    assert nearest_place(points, spark.createDataFrame([("a", 0.0, 180.0)], PLACE)).first().distance_km == pytest.approx(math.pi * 6371)
    assert nearest_place(points, spark.createDataFrame([("b", 0.0, 1.0), ("a", 0.0, -1.0)], PLACE)).first().place == "a"
    assert nearest_place(points, spark.createDataFrame([], PLACE)).count() == 0
    assert nearest_place(points.limit(0), spark.createDataFrame([("a", 1.0, 1.0)], PLACE)).count() == 0


def test_positions(spark):
    rows = spark.createDataFrame([("12.34N",), ("5S",), ("91N",), ("12.34",), ("N",), (None,), ("-5N",)], "t string")
    assert [r[0] for r in rows.select(compass_degrees(F.col("t"), "N", "S", 90)).collect()] == [12.34, -5, None, None, None, None, None]
    rows = spark.createDataFrame([("-70.5, 40.25",), ("1,2,3",), ("x, 1",), ("181, 1",), (None,), ("",)], "t string")
    assert [r[0] for r in rows.select(coordinate(F.col("t"), 0, 180)).collect()] == [-70.5, None, None, None, None, None]


def test_series_with_state_and_population(spark):
    def table(schema, *rows):
        return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)

    series = table(GLOBAL_TEMPERATURE, *[{"city": c, "latitude": lat, "longitude": lon} for c, lat, lon in
                                         [("Salem", "45N", "123W"), ("Salem", "45N", "123W"), ("Salem", "42N", "71W"), ("Lost", None, "1W")]])
    airports = table(AIRPORT_CODE, *[{"identifier": i, "state": s, "coordinates": c} for i, s, c in
                                     [("A", "OR", "-123.1, 45"), ("B", "MA", "-71.2, 42"), ("C", "XX", "-71, 42"), ("D", "MA", "here")]])
    people = table(DEMOGRAPHIC, *[{"city": "Salem", "state_code": s, "total_population": n} for s, n in [("OR", 5), ("OR", 7), ("oR", 9), ("WA", 1)]])
    states = spark.createDataFrame([("OR",), ("MA",), ("MA",)], "code string")
    got = {(r.city, r.longitude): (r.state_code, r.airport, r.total_population) for r in place_series(series, airports, states, people).collect()}
    assert got == {("Salem", "123W"): ("OR", "A", 7), ("Salem", "71W"): ("MA", "B", None), ("Lost", "1W"): (None, None, None)}


def test_places_of_all_sources(spark):
    def table(schema, *rows):
        return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)

    temperatures = table(GLOBAL_TEMPERATURE, *[{"city": c, "latitude": lat, "longitude": "71W", "avg": a} for c, lat, a in
                                               [("Salem", "42N", 10.0), ("Salem", "42N", 10.0), ("Salem", "42N", 4.0), ("Salem", "42N", None),
                                                ("Salem", "42N", math.nan), ("Salem ", "42N", 0.0), ("Salem", "43N", 1.0), ("Cold", "44N", None),
                                                ("Lost", "1N", 5.0), (None, "42N", 5.0)]])
    series = spark.createDataFrame([("Salem", "42N", "71W", "MA"), ("Salem ", "42N", "71W", "MA"), ("Salem", "43N", "71W", "MA"),
                                    ("Cold", "44N", "71W", "MA"), ("Lost", "1N", "71W", None), (None, "42N", "71W", "MA")],
                                   "city string, latitude string, longitude string, state_code string")
    airports = table(AIRPORT_CODE, *[{"identifier": str(i), "municipality": m, "state": s} for i, (m, s) in enumerate(
        [("SALEM", "MA"), (" salem", "MA"), ("Salem", "OR"), ("Salem", "ZZ"), ("  ", "MA"), (None, "MA"), ("Bend", None)])])
    people = table(DEMOGRAPHIC, *[{"city": c, "state_code": s, "total_population": n} for c, s, n in
                                  [("Salem", "MA", 7), ("Salem", "MA", 9), ("New  York", "NY", None), ("New York", "ny", 5)]])
    states = spark.createDataFrame([("MA", "x"), ("OR", "x"), ("NY", None)], "code string, label string")
    got = {(r.state_code, r.city): tuple(r)[2:] for r in place_table(series, temperatures, airports, states, people).collect()}
    assert got == {("MA", "salem"): (9, 2, 2, 5.0), ("OR", "salem"): (None, 1, 0, None), ("NY", "new york"): (None, 0, 0, None),
                   ("MA", "cold"): (None, 0, 1, None)}
