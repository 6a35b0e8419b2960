"""Published descriptions against a plain count, on made-up records."""

import logging
import random
from collections import Counter

from portolan import jobs
from portolan.plans.release import TRAITS, anonymous_release

SCHEMA = ("cicid bigint, visa_type int, arrival_year int, arrival_month int, residence_code int, addr_code string, "
          "gender string, age int, port_code string")


def expected(rows, k):
    left = [(*r[1:7], None if r[7] is None else r[7] // 10 * 10, r[8]) for r in rows]
    out = Counter()
    for traits in range(8, -1, -1):
        sizes = Counter(r[:traits] for r in left)
        out.update({(traits, *t, *[None] * (8 - traits), n): 1 for t, n in sizes.items() if n >= k})
        left = [r for r in left if sizes[r[:traits]] < k]
    return out, len(left)


def test_equals_a_plain_count(spark):
    r = random.Random(5)
    rows = [(i, r.choice([1, 2, 2, 2, None]), 2016, r.choice([4, 4, 5]), r.choice([0, 111, 582]), r.choice(["NY", "ny", None, "FL"]),
             r.choice(["M", "F", None]), r.choice([-1, 0, 9, 10, 35, None]), r.choice(["NYC", "MIA"])) for i in range(600)]
    rows += [(1000, 3, 2015, 1, 1, "XX", "X", 99, "AAA")]
    for k, some in ((10, rows), (3, rows), (10, rows[:4]), (1, rows[:4]), (10, [])):
        released, withheld = anonymous_release(spark.createDataFrame(some, SCHEMA), k)
        got = released.collect()
        assert (Counter(map(tuple, got)), withheld) == expected(some, k)
        assert sum(x.records for x in got) + withheld == len(some) and all(x.records >= k for x in got)


def test_release_holds_no_ids_and_logs_what_it_withheld(spark, sf0001, caplog):
    with caplog.at_level(logging.INFO, "portolan.jobs"):
        table = jobs.release_arrivals_anonymously(spark, sf0001)
    assert table.columns == ["traits", *TRAITS, "records"]
    withheld = int(caplog.messages[-1].split()[1])
    assert table.agg({"records": "sum"}).first()[0] + withheld == jobs.upserted_arrivals(spark, sf0001).count()
