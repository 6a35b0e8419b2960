"""Record versions, withdrawals, published figures and stays against plain Python over invented records."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from portolan import jobs
from portolan.plans import history
from portolan.plans.arrivals import merge_arrivals
from portolan.plans.warehouse import Warehouse
from portolan.schemas import IMMIGRATION
from portolan.session import database_name, work_folder

NONE = dt.date(1000, 1, 1)
COLUMNS = IMMIGRATION.fieldNames()


def record(cicid, log_date, month=4, departure=NONE, flag=None, admission=0, arrival=dt.date(2016, 4, 2), visa=1, count=1.0):
    values = dict(cicid=cicid, arrival_year=2016, arrival_month=month, arrival_date=arrival, departure_date=departure, log_date=log_date,
                  match_flag=flag, admision_num=admission, visa_type=visa, count=count)
    return tuple(values.get(c) for c in COLUMNS)


def invented(seed, n=160):
    r = random.Random(seed)
    day = lambda: NONE if r.random() < 0.1 else dt.date(2016, r.choice((1, 2, 3, 6)), r.randint(1, 3))
    rows = [record(r.randint(1, 50), day(), r.choice((0, 3, 4)), r.choice((NONE, dt.date(2016, 5, 1), dt.date(2016, 5, 2))),
                   r.choice((None, "M")), r.randint(0, 1), count=r.choice((1.0, float("nan")))) for _ in range(n)]
    return rows + rows[::5]


def order(row):
    v = dict(zip(COLUMNS, row))
    low = lambda x: (x is not None, "" if x is None else float("inf") if x != x else x)
    return (v["log_date"], v["departure_date"] != NONE, v["departure_date"], v["admision_num"], tuple(low(x) for x in row))


def expected_versions(rows):
    """cicid -> different rows in order; NaN equals itself."""
    chains = defaultdict(dict)
    for row in rows:
        chains[row[0]][repr(row)] = row
    return {k: sorted(v.values(), key=order) for k, v in chains.items()}


def plain(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.fixture
def warehouse(spark):
    wh = Warehouse(spark, database_name("history"), work_folder(spark, "history"))
    wh.create_tables([jobs.MERGED_IMMIGRATION, history.HISTORY])
    return wh


def test_history_in_any_order(spark, warehouse):
    rows = invented(1)
    shuffled = rows[:]
    random.Random(2).shuffle(shuffled)
    for part in (shuffled[:70], shuffled[70:90], shuffled[90:], shuffled[:30]):
        history.record_versions(warehouse, spark.createDataFrame(part, IMMIGRATION))
    expected = []
    for cicid, chain in expected_versions(rows).items():
        for i, row in enumerate(chain):
            v, before = dict(zip(COLUMNS, row)), chain[i - 1] if i else None
            changed = before and ",".join(c for c, x, y in zip(COLUMNS, row, before) if repr(x) != repr(y))
            later = chain[i + 1][COLUMNS.index("log_date")] if i + 1 < len(chain) else None
            expected.append((cicid, i + 1, v["log_date"], later, later is None, v["arrival_date"], v["departure_date"], v["match_flag"], changed))
    assert plain(history.versions(warehouse)) == sorted(map(repr, expected))


def load(spark, wh, rows):
    cleaned = spark.createDataFrame(rows, IMMIGRATION)
    wh.merge("immigration", cleaned, merge_arrivals, key="cicid")
    history.record_versions(wh, cleaned)


def test_withdrawal_leaves_the_table_without_that_day(spark, warehouse):
    rows, day = invented(3), dt.date(2016, 3, 2)
    load(spark, warehouse, rows)
    at = COLUMNS.index("log_date")
    before, after = expected_versions(rows), expected_versions([r for r in rows if r[at] != day])
    expected = []
    for cicid, chain in before.items():
        if any(r[at] == day for r in chain):
            now = dict(zip(COLUMNS, after[cicid][-1])) if cicid in after else {}
            action = "removed" if not now else "restored" if chain[-1][at] == day else "kept"
            expected.append((cicid, action, now.get("log_date"), now.get("departure_date"), now.get("match_flag")))
    assert {e[1] for e in expected} == {"removed", "restored", "kept"}
    assert plain(history.withdraw_day(warehouse, day)) == sorted(map(repr, expected))
    table = warehouse.table("immigration").select(*COLUMNS)
    assert plain(table) == sorted(repr(chain[-1]) for chain in after.values())
    assert history.withdraw_day(warehouse, day).count() == 0
    assert plain(warehouse.table("immigration").select(*COLUMNS)) == sorted(repr(chain[-1]) for chain in after.values())
    assert history.versions(warehouse).count() == sum(map(len, after.values()))


def test_a_stopped_withdrawal_can_be_repeated(spark, warehouse, monkeypatch):
    rows, day = [record(1, dt.date(2016, 4, 1)), record(1, dt.date(2016, 4, 9), flag="M"), record(2, dt.date(2016, 4, 9))], dt.date(2016, 4, 9)
    load(spark, warehouse, rows)
    before, switch = plain(warehouse.table("immigration").select(*COLUMNS)), Warehouse._switch

    def stop_at(table):
        def switched(self, name, version):
            if name == table:
                raise RuntimeError("stopped")
            switch(self, name, version)
        monkeypatch.setattr(Warehouse, "_switch", switched)
        with pytest.raises(RuntimeError, match="stopped"):
            history.withdraw_day(warehouse, day)

    stop_at("immigration")
    assert plain(warehouse.table("immigration").select(*COLUMNS)) == before
    stop_at("immigration_history")  # the first of the two tables has changed by now
    monkeypatch.setattr(Warehouse, "_switch", switch)
    history.withdraw_day(warehouse, day)
    assert plain(warehouse.table("immigration").select(*COLUMNS)) == [repr(rows[0])]
    assert history.versions(warehouse).count() == 1


def month_end(year, month):
    return dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(1)


def test_figures_as_published(spark):
    rows = invented(4)
    expected, last = [], {}
    for month in range(1, 7):
        as_of = month_end(2016, month)
        known = expected_versions([r for r in rows if NONE < r[COLUMNS.index("log_date")] <= as_of])
        now = defaultdict(lambda: [0, 0])
        for chain in known.values():
            v = dict(zip(COLUMNS, chain[-1]))
            now[v["arrival_year"], v["arrival_month"]][0] += 1
            now[v["arrival_year"], v["arrival_month"]][1] += v["departure_date"] != NONE
        expected += [(as_of, *k, n, departed, n - last.get(k, 0)) for k, (n, departed) in now.items()]
        last = {k: n for k, (n, _) in now.items()}
    assert plain(history.arrivals_as_published(spark.createDataFrame(rows, IMMIGRATION))) == sorted(map(repr, expected))


def test_survival_by_hand(spark):
    arrival = dt.date(2016, 4, 1)
    stay = lambda i, days, visa=1: record(i, dt.date(2016, 4, 11), arrival=arrival, visa=visa, departure=arrival + dt.timedelta(days) if days is not None else NONE)
    rows = [stay(1, 2), stay(2, 2), stay(3, 5), stay(4, None), stay(5, 20), stay(6, -1), record(7, dt.date(2016, 4, 11), arrival=NONE)]
    rows += [stay(8, 3, visa=2), stay(9, 3, visa=2)]  # everybody left on one day
    rows += [record(10, dt.date(2016, 4, 3), arrival=dt.date(2016, 4, 8), visa=1)]  # three days before the latest log date
    got = [tuple(r) for r in history.stay_survival(spark.createDataFrame(rows, IMMIGRATION)).orderBy("visa_type", "day").collect()]
    assert [g[:4] for g in got] == [(1, 2, 6, 2), (1, 5, 3, 1), (1, 20, 1, 1), (2, 3, 2, 2)]
    assert [g[4] for g in got] == pytest.approx([4 / 6, 4 / 6 * 2 / 3, 0, 0])


def test_empty_inputs(spark, warehouse):
    none = spark.createDataFrame([], IMMIGRATION)
    history.record_versions(warehouse, none)
    assert history.versions(warehouse).count() == 0
    assert history.arrivals_as_published(none).count() == history.stay_survival(none).count() == 0
    assert history.busiest_delivery(none) is None


def test_versions_are_shuffled_without_their_rank(spark):
    rows = spark.createDataFrame(invented(3), IMMIGRATION)
    plan = history.with_validity(rows)._jdf.queryExecution().optimizedPlan().toString()
    moved = plan[plan.index("RepartitionByExpression"):]
    assert "rank" not in moved


def test_a_withdrawal_sends_the_days_records_to_the_history(spark, warehouse, monkeypatch):
    rows = spark.createDataFrame(invented(4), IMMIGRATION)
    warehouse.merge("immigration", rows, merge_arrivals, key="cicid")
    history.record_versions(warehouse, rows)
    sent = []
    join = history.bounded_broadcast
    monkeypatch.setattr(history, "bounded_broadcast", lambda df, bounded: sent.append(bounded) or join(df, bounded))
    history.withdraw_day(warehouse, history.busiest_delivery(rows))
    assert sent == [True]
