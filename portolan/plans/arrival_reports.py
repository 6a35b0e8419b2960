"""Reports over arrival records.

Every report aggregates the fact rows first (partial aggregation combines
rows map-side, so a port or state holding a third of all rows costs one row
per task before the shuffle) and only then joins label tables, which are
broadcast behind a size check.  Windows run over aggregated rows, whose
count is bounded by the number of codes or days, never by the fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.dates import is_real_date, placeholder
from portolan.functions.text import strip_leading_zeros
from portolan.operators.lookup import bounded_broadcast
from portolan.plans.arrivals import with_state_code
from portolan.sources.labels import label_table, strip_space


def _label(labels: DataFrame, table: str, code_alias: str, label_alias: str, bounded: bool) -> DataFrame:
    t = label_table(labels, table).select(F.col("code").alias(code_alias), F.col("label").alias(label_alias))
    return bounded_broadcast(t, bounded)


def _attach_label(df: DataFrame, labels: DataFrame, table: str, column: str, label_alias: str,
                  bounded: bool) -> DataFrame:
    key = f"_{label_alias}_k"
    lookup = _label(labels, table, key, label_alias, bounded)
    return df.join(lookup, df[column] == F.col(key), "left").drop(key)


def arrivals_by_country_month(latest: DataFrame, labels: DataFrame, bounded: bool) -> DataFrame:
    """Arrival records per country of residence and month, with the country's label."""
    counts = latest.groupBy("residence_code", "arrival_year", "arrival_month").agg(
        F.count(F.lit(1)).alias("arrivals"))
    named = _attach_label(counts, labels, "country_residence_code", "residence_code", "residence_country", bounded)
    return named.select("residence_code", "residence_country", "arrival_year", "arrival_month", "arrivals")


def arrivals_by_port_day(latest: DataFrame) -> DataFrame:
    """Daily arrivals per port, with how many have a recorded departure."""
    return latest.groupBy("port_code", "arrival_date").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count(F.when(is_real_date("departure_date"), F.lit(1))).alias("departed"),
    )


def top_ports_per_month(latest: DataFrame, labels: DataFrame, bounded: bool, top: int = 10) -> DataFrame:
    """The ``top`` busiest ports of each month (ties by port code), with port labels."""
    counts = (latest.where(F.col("port_code").isNotNull() & F.col("arrival_month").between(1, 12))
              .groupBy("arrival_year", "arrival_month", "port_code").agg(F.count(F.lit(1)).alias("arrivals")))
    w = Window.partitionBy("arrival_year", "arrival_month").orderBy(F.desc("arrivals"), F.asc("port_code"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    named = _attach_label(ranked, labels, "port_code", "port_code", "port_name", bounded)
    return named.select("arrival_year", "arrival_month", F.col("rank").cast("int"), "port_code", "port_name",
                        "arrivals")


def arrivals_by_state_visa(latest: DataFrame, labels: DataFrame, bounded: bool) -> DataFrame:
    """Arrivals per destination state and visa category; unlisted states fold into '99'."""
    pre = latest.groupBy("addr_code", "visa_type").agg(F.count(F.lit(1)).alias("n"))
    folded = with_state_code(pre, labels, bounded)
    counts = folded.groupBy("state_code", "visa_type").agg(F.sum("n").cast("bigint").alias("arrivals"))
    named = _attach_label(counts, labels, "address_code", "state_code", "state_name", bounded)
    named = _attach_label(named, labels, "visatype", "visa_type", "visa_category", bounded)
    return named.select("state_code", "state_name", "visa_type", "visa_category", "arrivals")


def state_visit_seasonality(latest: DataFrame, labels: DataFrame, bounded: bool) -> DataFrame:
    """Arrivals per destination state and calendar month with the month's share of the
    state's arrivals in that year; unlisted states fold into '99'.

    Fact rows are counted per (addr_code, year, month) first; the share is a window
    partitioned by state and year over at most twelve aggregated rows.
    """
    pre = (latest.where(F.col("arrival_month").between(1, 12) & (F.col("arrival_year") > 0))
           .groupBy("addr_code", "arrival_year", "arrival_month").agg(F.count(F.lit(1)).alias("n")))
    folded = with_state_code(pre, labels, bounded)
    counts = folded.groupBy("state_code", "arrival_year", "arrival_month").agg(
        F.sum("n").cast("bigint").alias("arrivals"))
    year = Window.partitionBy("state_code", "arrival_year")
    shared = counts.withColumn("year_share", F.col("arrivals") / F.sum("arrivals").over(year))
    named = _attach_label(shared, labels, "address_code", "state_code", "state_name", bounded)
    return named.select("state_code", "state_name", "arrival_year", "arrival_month", "arrivals", "year_share")


def stays(latest: DataFrame) -> DataFrame:
    """Records with both a real arrival and departure date, with ``stay`` in days."""
    return (latest.where(is_real_date("arrival_date") & is_real_date("departure_date"))
            .select("visa_type", F.datediff("departure_date", "arrival_date").alias("stay")))


def stay_length_by_visa(latest: DataFrame) -> DataFrame:
    """Length of stay per visa category: count, mean, interpolated median, range, negatives.

    The exact median keeps one counter per distinct stay value, bounded by the
    day range, not by the number of records.
    """
    return stays(latest).groupBy("visa_type").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("stay").alias("avg_days"),
        F.percentile(F.col("stay"), F.lit(0.5)).alias("median_days"),
        F.min("stay").cast("int").alias("min_days"),
        F.max("stay").cast("int").alias("max_days"),
        F.count(F.when(F.col("stay") < 0, F.lit(1))).alias("negative"),
    )


def latest_log_date(cleaned: DataFrame) -> dt.date | None:
    """The latest file date other than the placeholder (one value)."""
    return cleaned.where(is_real_date("log_date")).agg(F.max("log_date")).first()[0]


def overstay_candidates(latest: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Travellers who left after their admitted-until date, or have not left although it passed."""
    allowed, dep = F.col("date_allowed_stay"), F.col("departure_date")
    departed = is_real_date("departure_date")
    as_of_col = F.lit(as_of) if as_of is not None else F.lit(None).cast("date")
    late_departure = departed & (dep > allowed)
    still_here = ~departed & (allowed < as_of_col)
    return latest.where(is_real_date("date_allowed_stay") & (late_departure | still_here)).select(
        "cicid", "residence_code", "visa_type", "date_allowed_stay",
        departed.alias("departed"),
        F.datediff(F.when(departed, dep).otherwise(as_of_col), allowed).alias("days_over"),
    )


def age_band(age: Column) -> Column:
    return (F.when(age < 0, "invalid").when(age <= 17, "0-17").when(age <= 34, "18-34")
            .when(age <= 54, "35-54").when(age <= 74, "55-74").otherwise("75+"))


def age_band_by_citizenship(latest: DataFrame) -> DataFrame:
    """Travellers per country of citizenship and age band."""
    return (latest.groupBy("citizenship_code", age_band(F.col("age")).alias("age_band"))
            .agg(F.count(F.lit(1)).alias("travellers")))


def gender_mix_by_residence(latest: DataFrame) -> DataFrame:
    """Gender split of arrivals per country of residence."""
    g = F.upper(strip_space(F.col("gender")))
    known = g.isNotNull() & (g != "")
    return latest.groupBy("residence_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(g == "F", 1)).alias("female"),
        F.count(F.when(g == "M", 1)).alias("male"),
        F.count(F.when(known & ~g.isin("F", "M"), 1)).alias("other"),
        F.count(F.when(~known | g.isNull(), 1)).alias("unknown"),
    )


def _flight(c: str = "flight_num") -> Column:
    return strip_leading_zeros(strip_space(F.col(c)))


def airline_flight_volume(latest: DataFrame) -> DataFrame:
    """Records per airline and flight number, flight numbers compared without zero padding."""
    real_day = F.when(is_real_date("arrival_date"), F.col("arrival_date"))
    return (latest.where(F.col("airline").isNotNull() & F.col("flight_num").isNotNull())
            .groupBy("airline", _flight().alias("flight")).agg(
                F.count(F.lit(1)).alias("records"),
                F.count_distinct(real_day).alias("days"),
                F.min(real_day).alias("first_date"),
                F.max(real_day).alias("last_date")))


def port_month_over_month(latest: DataFrame) -> DataFrame:
    """Monthly arrivals per port with the change from the calendar month before."""
    counts = (latest.where(F.col("arrival_month").between(1, 12) & (F.col("arrival_year") > 0))
              .groupBy("port_code", "arrival_year", "arrival_month").agg(F.count(F.lit(1)).alias("arrivals")))
    month_index = F.col("arrival_year") * 12 + F.col("arrival_month")
    w = Window.partitionBy("port_code").orderBy(month_index).rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("arrivals").over(w), F.lit(0)).cast("bigint")
    return counts.select("port_code", "arrival_year", "arrival_month", "arrivals",
                         prev.alias("prev_arrivals")).withColumn("change", F.col("arrivals") - F.col("prev_arrivals"))


def residence_citizenship_mismatch(latest: DataFrame, labels: DataFrame, bounded: bool) -> DataFrame:
    """Travellers whose residence differs from their citizenship, per country pair, with labels."""
    counts = (latest.where(F.col("citizenship_code") != F.col("residence_code"))
              .groupBy("citizenship_code", "residence_code").agg(F.count(F.lit(1)).alias("travellers")))
    named = _attach_label(counts, labels, "country_residence_code", "citizenship_code", "citizenship_country",
                          bounded)
    named = _attach_label(named, labels, "country_residence_code", "residence_code", "residence_country", bounded)
    return named.select("citizenship_code", "citizenship_country", "residence_code", "residence_country",
                        "travellers")


def arrival_mode_share_by_port(latest: DataFrame) -> DataFrame:
    """Arrivals per port split by mode of arrival."""
    mode = F.col("arrival_mode")
    return latest.groupBy("port_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(mode == 1, 1)).alias("air"),
        F.count(F.when(mode == 2, 1)).alias("sea"),
        F.count(F.when(mode == 3, 1)).alias("land"),
        F.count(F.when(mode == 9, 1)).alias("not_reported"),
        F.count(F.when(mode.isNull() | ~mode.isin(1, 2, 3, 9), 1)).alias("other"),
    )


def travellers_present_daily(latest: DataFrame) -> DataFrame:
    """Daily arrivals, departures and the running number of travellers present.

    Every record becomes an arrival and, if it left, a departure, so one pass counts
    both per day. The windows run over those days, whose number is bounded by the
    readable SAS day range (about 210,000); days without events follow the day before.
    """
    arrival, departure = F.col("arrival_date"), F.col("departure_date")
    left = F.when(is_real_date("departure_date") & (departure >= arrival), departure)
    events = latest.where(is_real_date("arrival_date")).select(F.explode(F.array(
        F.struct(arrival.alias("day"), F.lit(1).alias("arrived")), F.struct(left.alias("day"), F.lit(0).alias("arrived")))).alias("event"))
    daily = (events.select("event.*").where(F.col("day").isNotNull()).groupBy("day")
             .agg(F.sum("arrived").alias("arrivals"), F.sum(1 - F.col("arrived")).alias("departures")))
    order = Window.orderBy("day")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.date_sub(F.lead("day").over(order), 1), F.col("day"))
    spans = daily.select("*", until.alias("until"), F.sum(F.col("arrivals") - F.col("departures")).over(running).alias("present"))
    days = spans.withColumn("date", F.explode(F.sequence("day", "until")))
    first = F.col("date") == F.col("day")
    return days.select(F.col("date").alias("day"), F.when(first, F.col("arrivals")).otherwise(0).cast("bigint").alias("arrivals"),
                       F.when(first, F.col("departures")).otherwise(0).cast("bigint").alias("departures"), "present")


def port_traffic_rank(latest: DataFrame) -> DataFrame:
    """Ports ranked by traffic with each port's cumulative share of all arrivals."""
    counts = latest.where(F.col("port_code").isNotNull()).groupBy("port_code").agg(F.count(F.lit(1)).alias("arrivals"))
    order = Window.orderBy(F.desc("arrivals"), F.asc("port_code"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(F.lit(1))
    return counts.select(
        "port_code", "arrivals",
        F.rank().over(Window.orderBy(F.desc("arrivals"))).cast("int").alias("rank"),
        (F.sum("arrivals").over(running) / F.sum("arrivals").over(total)).alias("cumulative_share"),
    )


def visa_class_consistency(latest: DataFrame) -> DataFrame:
    """Class of admission against visa category, marking each class's usual category."""
    counts = latest.groupBy("visatype", "visa_type").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("visatype")
    return counts.withColumn("dominant", F.col("records") == F.max("records").over(w))


def travel_party_groups(latest: DataFrame) -> DataFrame:
    """Groups of at least two travellers on the same flight and day, to the same state, leaving the same day."""
    eligible = latest.where(
        F.col("airline").isNotNull() & F.col("flight_num").isNotNull() & F.col("addr_code").isNotNull()
        & is_real_date("arrival_date") & is_real_date("departure_date"))
    parties = eligible.groupBy("airline", _flight().alias("flight"), "arrival_date", "departure_date", "addr_code").agg(
        F.count(F.lit(1)).alias("travellers"), F.min("age").alias("min_age"), F.max("age").alias("max_age"))
    return parties.where(F.col("travellers") >= 2)


def port_state_flow(latest: DataFrame, top: int = 5) -> DataFrame:
    """For each port, its travellers' top destination states with their share."""
    counts = (latest.where(F.col("port_code").isNotNull() & F.col("addr_code").isNotNull())
              .groupBy("port_code", "addr_code").agg(F.count(F.lit(1)).alias("records")))
    by_port = Window.partitionBy("port_code")
    ranked = counts.select(
        "port_code", "addr_code", "records",
        F.row_number().over(by_port.orderBy(F.desc("records"), F.asc("addr_code"))).cast("int").alias("rank"),
        (F.col("records") / F.sum("records").over(by_port)).alias("share"),
    )
    return ranked.where(F.col("rank") <= top).select("port_code", "rank", "addr_code", "records", "share")


def weekday_arrival_pattern(latest: DataFrame) -> DataFrame:
    """Arrivals per ISO weekday and calendar month, with distinct days and the per-day mean."""
    arrived = latest.where(is_real_date("arrival_date"))
    weekday = ((F.dayofweek("arrival_date") + 5) % 7 + 1).alias("weekday")
    per_day = arrived.groupBy(F.month("arrival_date").alias("month"), weekday, "arrival_date").agg(
        F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("month", "weekday").agg(
        F.sum("n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("days")
    ).withColumn("per_day", F.col("records") / F.col("days"))


def approx_distinct_admissions_by_port(cleaned: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct admission numbers per port (HyperLogLog++, fixed memory per port)."""
    kept = cleaned.where(F.col("port_code").isNotNull() & (F.col("admision_num") != 0))
    counts = kept.groupBy("port_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("admision_num", rsd=relative_sd).alias("_est"))
    return counts.select("port_code", "records",
                         F.least(F.col("_est"), F.col("records")).cast("double").alias("distinct_estimate"))


def approx_stay_quantiles_by_visa(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile stay per visa category from a bounded-size sketch."""
    q = F.percentile_approx("stay", [0.5, 0.9, 0.99], accuracy)
    agg = stays(latest).groupBy("visa_type").agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
    return agg.select("visa_type", "stays", *[F.col("_q")[i].cast("double").alias(n)
                                              for i, n in enumerate(("p50", "p90", "p99"))])


def sample_arrivals_by_port(latest: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable Bernoulli sample, the same fraction from every port.

    Each record is kept when a hash of its id and the seed falls below the
    fraction, so the choice does not depend on partitioning or row order.
    """
    unit = (F.xxhash64(F.lit(seed), F.col("cicid")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")
            / F.lit(float(2 ** 63)))
    return latest.where(unit < fraction).select("cicid", "port_code", "arrival_date", "residence_code", "visa_type")


def late_record_report(cleaned: DataFrame, late_after_days: int = 30) -> DataFrame:
    """How late records reach the file, per arrival month (every received version)."""
    lagged = (cleaned.where(is_real_date("arrival_date") & is_real_date("log_date"))
              .select("arrival_year", "arrival_month", F.datediff("log_date", "arrival_date").alias("lag")))
    return lagged.groupBy("arrival_year", "arrival_month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lag") > late_after_days, 1)).alias("late"),
        F.max("lag").cast("int").alias("max_lag"))


DATE_COLUMNS = ("arrival_date", "departure_date", "log_date", "date_allowed_stay")


def sentinel_date_report(cleaned: DataFrame) -> DataFrame:
    """Placeholder dates per date column and the real date range, in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in DATE_COLUMNS:
        real = F.when(is_real_date(c), F.col(c))
        aggs += [F.count(F.when(F.col(c) == placeholder(), 1)).alias(f"{c}__s"),
                 F.min(real).alias(f"{c}__lo"), F.max(real).alias(f"{c}__hi")]
    one = cleaned.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__s").alias("sentinels"),
                 F.col(f"{c}__lo").alias("earliest"), F.col(f"{c}__hi").alias("latest"))
        for c in DATE_COLUMNS])).alias("r")
    return one.select(stacked, "rows").select("r.*", "rows")


# Coded columns of the cleaned arrivals and the label table each one uses.
CODED_COLUMNS = (
    ("addr_code", "address_code"), ("port_code", "port_code"),
    ("citizenship_code", "country_residence_code"), ("residence_code", "country_residence_code"),
    ("arrival_mode", "flight_mode"), ("visa_type", "visatype"),
    ("arrival_flag", "flag_meaning"), ("departure_flag", "flag_meaning"), ("match_flag", "flag_meaning"),
)


def coded_values(cleaned: DataFrame) -> DataFrame:
    """Distinct ``(column_name, table_name, code)`` of the coded columns with their row counts.

    One scan unpivots the nine columns; the count is a partial aggregate.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("table_name"), F.col(c).cast("string").alias("code"))
        for c, t in CODED_COLUMNS])).alias("p")
    return (cleaned.select(pairs).select("p.*").where(F.col("code").isNotNull())
            .groupBy("column_name", "table_name", "code").agg(F.count(F.lit(1)).alias("rows")))


def unlabeled_codes_report(cleaned: DataFrame, labels: DataFrame, bounded: bool) -> DataFrame:
    """Code values used by arrivals that have no label, per coded column."""
    known = bounded_broadcast(labels.select("table_name", "code"), bounded)
    return (coded_values(cleaned).join(known, ["table_name", "code"], "left_anti")
            .select("column_name", "code", "rows"))
