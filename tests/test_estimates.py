"""Sketches and samples against brute-force answers on whole tables."""

import math

from pyspark.sql import functions as F

from portolan import jobs


def test_distinct_estimates_within_bounds(spark, sf001):
    est = {r.port_code: (r.records, r.distinct_estimate) for r in jobs.approx_distinct_admissions_by_port(spark, sf001).collect()}
    kept = jobs.cleaned_arrivals(spark, sf001).where(F.col("port_code").isNotNull() & (F.col("admision_num") != 0))
    exact = {r[0]: r[1] for r in kept.groupBy("port_code").agg(F.count_distinct("admision_num")).collect()}
    assert est.keys() == exact.keys()
    for port, (records, estimate) in est.items():
        d = exact[port]
        assert estimate <= records
        assert abs(estimate - d) <= (2 if d < 40 else 0.05 * d), port


def test_stay_quantiles_within_rank_error(spark, sf001):
    from portolan.plans.arrival_reports import stays
    rows = jobs.approx_stay_quantiles_by_visa(spark, sf001).collect()
    values = {}
    for r in stays(jobs.upserted_arrivals(spark, sf001)).collect():
        values.setdefault(r.visa_type, []).append(r.stay)
    for r in rows:
        v = sorted(values[r.visa_type])
        assert r.stays == len(v) and r.p50 <= r.p90 <= r.p99
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = v.index(est) + 1
            hi = len(v) - v[::-1].index(est)
            target = q * len(v)
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1


def test_sample_is_repeatable_and_stratified(spark, sf001):
    a = jobs.sample_arrivals_by_port(spark, sf001, 0.1, 3)
    b = jobs.sample_arrivals_by_port(spark, sf001, 0.1, 3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    per_port = {r[0]: r[1] for r in a.groupBy("port_code").count().collect()}
    totals = {r[0]: r[1] for r in jobs.upserted_arrivals(spark, sf001).groupBy("port_code").count().collect()}
    for port, n in totals.items():
        k = per_port.get(port, 0)
        assert abs(k - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def test_models_run(spark, sf001):
    metrics = {r.metric: r.value for r in jobs.departure_record_model(spark, sf001).collect()}
    assert 0.0 <= metrics["auc"] <= 1.0 and metrics["test_rows"] > 0
    assert 0.0 < metrics["positive_rate"] < 1.0
    assert metrics["accuracy"] >= metrics["majority_accuracy"] - 0.02
    forecast = jobs.arrival_volume_forecast(spark, sf001)
    assert forecast.where(F.col("forecast_arrivals") < 0).count() == 0
    clusters = jobs.city_climate_clusters(spark, sf001)
    assert clusters.count() > 0


def _arrivals(spark, rows):
    from portolan.schemas import IMMIGRATION
    blank = {f.name: None for f in IMMIGRATION.fields}
    return spark.createDataFrame([dict(blank, **r) for r in rows], IMMIGRATION)


def test_departure_model_learns_a_visa_signal_on_held_out_rows(spark):
    from portolan.plans.models import departure_record_model
    rows = []
    for i in range(4000):
        visa = 1 + i % 3
        # Business visitors (1) and students (3) get a matched departure; tourists (2) rarely do.
        matched = visa != 2 or i % 10 == 0
        rows.append({"cicid": i, "visa_type": visa, "residence_code": 100 + i % 7, "arrival_mode": 1 + i % 2,
                     "port_code": ["NYC", None, "ATL"][i % 3 if i % 5 else 1], "age": None if i % 17 == 0 else i % 80,
                     "arrival_month": 1 + i % 12, "match_flag": "M" if matched else None})
    metrics = {r.metric: r.value for r in departure_record_model(_arrivals(spark, rows)).collect()}
    assert metrics["auc"] > 0.9
    assert metrics["accuracy"] > metrics["majority_accuracy"] + 0.1


def test_departure_model_scores_after_row_counts_in_the_same_session(spark):
    from portolan.operators.counts import RowCount
    from portolan.plans.models import departure_record_model
    rows = _arrivals(spark, [{"cicid": i, "visa_type": 1 + i % 3, "match_flag": "M" if i % 3 else None} for i in range(200)])
    seen = RowCount()
    seen.over(rows).collect()
    assert seen.value == 200
    assert {r.metric: r.value for r in departure_record_model(rows).collect()}["auc"] > 0.9


def test_departure_model_reads_the_records_once(spark):
    from portolan.plans.models import departure_record_model
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(cicid):
        read.add(1)
        return cicid

    rows = _arrivals(spark, [{"cicid": i, "visa_type": 1 + i % 3, "match_flag": "M" if i % 3 else None} for i in range(200)])
    departure_record_model(rows.withColumn("cicid", counted("cicid"))).collect()
    assert read.value == 200


def test_forecast_matches_a_least_squares_line_per_port(spark, sf001):
    import numpy as np
    got = {r.port_code: r for r in jobs.arrival_volume_forecast(spark, sf001).collect()}
    monthly = (jobs.upserted_arrivals(spark, sf001)
               .where(F.col("arrival_month").between(1, 12) & (F.col("arrival_year") > 0))
               .groupBy("port_code", (F.col("arrival_year") * 12 + F.col("arrival_month") - 1).alias("t"))
               .count().collect())
    series = {}
    for r in monthly:
        series.setdefault(r.port_code, []).append((r.t, r["count"]))
    assert got.keys() == series.keys()
    for port, points in series.items():
        t = np.array([p[0] for p in points], dtype=float)
        y = np.array([p[1] for p in points], dtype=float)
        nxt = t.max() + 1
        if len(points) > 1 and np.ptp(t) > 0:
            slope, intercept = np.polyfit(t, y, 1)
        else:
            slope, intercept = 0.0, y.mean()
        want = max(0.0, intercept + slope * nxt)
        row = got[port]
        assert math.isclose(row.forecast_arrivals, want, rel_tol=1e-6, abs_tol=1e-6), port
        assert row.forecast_year * 12 + row.forecast_month - 1 == nxt
        assert row.history_months == len(points)


def test_climate_clusters_are_a_fixed_point(spark, sf001):
    import numpy as np
    from portolan.plans import models, temperatures
    climatology = temperatures.monthly_climatology(jobs.temperature_readings(spark, sf001))
    profiles = models.climate_profiles(climatology)
    clusters = jobs.city_climate_clusters(spark, sf001)
    joined = profiles.join(clusters.select(*temperatures.SERIES, "cluster"), list(temperatures.SERIES)).collect()
    assert len(joined) == profiles.count() == clusters.count()
    features = [f"m{m:02d}" for m in models.MONTHS]
    x = np.array([[r[c] for c in features] for r in joined])
    labels = np.array([r.cluster for r in joined])
    centres = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    ids = sorted(centres)
    dist = np.stack([((x - centres[c]) ** 2).sum(axis=1) for c in ids], axis=1)
    nearest = np.array(ids)[dist.argmin(axis=1)]
    own = dist[np.arange(len(x)), [ids.index(c) for c in labels]]
    # Every series sits with its nearest centre, up to ties within rounding.
    assert np.all((nearest == labels) | (own <= dist.min(axis=1) + 1e-6))
