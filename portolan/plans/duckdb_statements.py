"""DuckDB statements of what the arrival, demographic, airport and temperature jobs
return, written independently of the Spark plans and used to test them.

Each statement reads the raw tables as views named after them.  The shared
common table expressions restate the cleaning rules; query constants are
named after the result they compute.
"""

# Placeholder date for unreadable dates.
_P = "DATE '1000-01-01'"


def _int(col: str, typ: str = "INTEGER") -> str:
    return f"coalesce(CASE WHEN NOT isnan({col}) THEN TRY_CAST(trunc({col}) AS {typ}) END, 0)"


def _sas(col: str) -> str:
    return (f"CASE WHEN {col} IS NOT NULL AND NOT isnan({col}) AND {col} > -103099 AND {col} < 106752 "
            f"THEN DATE '1960-01-01' + CAST(trunc({col}) AS INTEGER) ELSE {_P} END")


def _strict(col: str, fmt: str, shape: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{shape}') "
            f"THEN coalesce(CAST(try_strptime({col}, '{fmt}') AS DATE), {_P}) ELSE {_P} END")


def _title(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split({col}, ' '), "
            f"lambda x: upper(x[1]) || lower(x[2:])), ' ') END")


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


CLEANED_ARRIVALS_CTE = f"""
cleaned AS (
  SELECT CAST(trunc(cicid) AS BIGINT) AS cicid,
    {_int('i94yr')} AS arrival_year, {_int('i94mon')} AS arrival_month,
    {_int('i94cit')} AS citizenship_code, {_int('i94res')} AS residence_code,
    i94port AS port_code, {_sas('arrdate')} AS arrival_date, {_int('i94mode')} AS arrival_mode,
    i94addr AS addr_code, {_sas('depdate')} AS departure_date, {_int('i94bir')} AS age,
    {_int('i94visa')} AS visa_type, "count" AS "count",
    {_strict('dtadfile', '%Y%m%d', '[0-9]{8}')} AS log_date,
    entdepa AS arrival_flag, entdepd AS departure_flag, matflag AS match_flag,
    {_int('biryear')} AS birth_year, {_strict('dtaddto', '%m%d%Y', '[0-9]{8}')} AS date_allowed_stay,
    gender, airline, {_int('admnum', 'BIGINT')} AS admision_num, fltno AS flight_num, visatype
  FROM arrival_records WHERE cicid IS NOT NULL AND NOT isnan(cicid)
)"""

_ALL_COLUMNS = ("cicid, arrival_year, arrival_month, citizenship_code, residence_code, port_code, arrival_date, "
                "arrival_mode, addr_code, departure_date, age, visa_type, count, log_date, arrival_flag, "
                "departure_flag, match_flag, birth_year, date_allowed_stay, gender, airline, admision_num, "
                "flight_num, visatype")

_ROW_ORDER = ", ".join(f'"{c.strip()}" DESC NULLS LAST' for c in _ALL_COLUMNS.split(","))

LATEST_ARRIVALS_CTE = CLEANED_ARRIVALS_CTE + f""",
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY log_date DESC,
      (departure_date <> {_P}) DESC, departure_date DESC, admision_num DESC, {_ROW_ORDER}) AS rn
    FROM cleaned) WHERE rn = 1
)"""

_NUMERIC_TABLES = "('country_residence_code', 'flight_mode', 'visatype')"

LABELS_CTE = f"""
routed AS (
  SELECT CASE sheet WHEN 'I94CIT & I94RES' THEN 'country_residence_code' WHEN 'I94PORT' THEN 'port_code'
    WHEN 'I94MODE' THEN 'flight_mode' WHEN 'I94ADDR' THEN 'address_code' WHEN 'I94VISA' THEN 'visatype'
    WHEN 'Flags Meaning' THEN 'flag_meaning' END AS table_name,
    {_strip('code')} AS code, {_strip('label')} AS label
  FROM label_sheets
),
coded AS (
  SELECT table_name,
    CASE WHEN table_name IN {_NUMERIC_TABLES} THEN
      CASE WHEN TRY_CAST(code AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(code AS DOUBLE))
        AND TRY_CAST(code AS DOUBLE) = floor(TRY_CAST(code AS DOUBLE))
      THEN CAST(TRY_CAST(TRY_CAST(code AS DOUBLE) AS BIGINT) AS VARCHAR) END
    ELSE code END AS code, label
  FROM routed WHERE table_name IS NOT NULL AND code IS NOT NULL AND code <> ''
),
labels AS (
  SELECT table_name, code, max(label) AS label FROM coded WHERE code IS NOT NULL GROUP BY table_name, code
)"""

CLEAN_ARRIVALS_SQL = f"WITH {CLEANED_ARRIVALS_CTE} SELECT * FROM cleaned"

UPSERT_ARRIVALS_SQL = f"WITH {LATEST_ARRIVALS_CTE} SELECT {_ALL_COLUMNS} FROM latest"

LOAD_LABEL_TABLES_SQL = f"WITH {LABELS_CTE} SELECT table_name, code, label FROM labels"

ARRIVALS_BY_COUNTRY_MONTH_SQL = f"""WITH {LATEST_ARRIVALS_CTE}, {LABELS_CTE}
SELECT l.residence_code, lb.label AS residence_country, l.arrival_year, l.arrival_month, count(*) AS arrivals
FROM latest l LEFT JOIN labels lb
  ON lb.table_name = 'country_residence_code' AND CAST(lb.code AS INTEGER) = l.residence_code
GROUP BY l.residence_code, lb.label, l.arrival_year, l.arrival_month"""

ARRIVALS_BY_PORT_DAY_SQL = f"""WITH {LATEST_ARRIVALS_CTE}
SELECT port_code, arrival_date, count(*) AS arrivals, count(*) FILTER (WHERE departure_date <> {_P}) AS departed
FROM latest GROUP BY port_code, arrival_date"""

TOP_PORTS_PER_MONTH_SQL = f"""WITH {LATEST_ARRIVALS_CTE}, {LABELS_CTE},
counts AS (SELECT arrival_year, arrival_month, port_code, count(*) AS arrivals FROM latest
  WHERE port_code IS NOT NULL AND arrival_month BETWEEN 1 AND 12 GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY arrival_year, arrival_month
  ORDER BY arrivals DESC, port_code COLLATE "binary" ASC) AS rank FROM counts)
SELECT r.arrival_year, r.arrival_month, CAST(r.rank AS INTEGER) AS rank, r.port_code, lb.label AS port_name, r.arrivals
FROM ranked r LEFT JOIN labels lb ON lb.table_name = 'port_code' AND lb.code = r.port_code WHERE r.rank <= 10"""

ARRIVALS_BY_STATE_VISA_SQL = f"""WITH {LATEST_ARRIVALS_CTE}, {LABELS_CTE},
folded AS (SELECT coalesce(s.code, '99') AS state_code, l.visa_type FROM latest l
  LEFT JOIN labels s ON s.table_name = 'address_code' AND s.code = l.addr_code)
SELECT f.state_code, sn.label AS state_name, f.visa_type, v.label AS visa_category, count(*) AS arrivals
FROM folded f LEFT JOIN labels sn ON sn.table_name = 'address_code' AND sn.code = f.state_code
LEFT JOIN labels v ON v.table_name = 'visatype' AND CAST(v.code AS INTEGER) = f.visa_type
GROUP BY ALL"""

STATE_VISIT_SEASONALITY_SQL = f"""WITH {LATEST_ARRIVALS_CTE}, {LABELS_CTE},
folded AS (SELECT coalesce(s.code, '99') AS state_code, l.arrival_year, l.arrival_month FROM latest l
  LEFT JOIN labels s ON s.table_name = 'address_code' AND s.code = l.addr_code
  WHERE l.arrival_month BETWEEN 1 AND 12 AND l.arrival_year > 0),
counts AS (SELECT state_code, arrival_year, arrival_month, count(*) AS arrivals FROM folded GROUP BY ALL)
SELECT c.state_code, sn.label AS state_name, c.arrival_year, c.arrival_month, c.arrivals,
  c.arrivals / sum(c.arrivals) OVER (PARTITION BY c.state_code, c.arrival_year) AS year_share
FROM counts c LEFT JOIN labels sn ON sn.table_name = 'address_code' AND sn.code = c.state_code"""

STAY_LENGTH_BY_VISA_SQL = f"""WITH {LATEST_ARRIVALS_CTE},
s AS (SELECT visa_type, departure_date - arrival_date AS stay FROM latest
  WHERE arrival_date <> {_P} AND departure_date <> {_P})
SELECT visa_type, count(*) AS stays, avg(stay) AS avg_days, quantile_cont(stay, 0.5) AS median_days,
  CAST(min(stay) AS INTEGER) AS min_days, CAST(max(stay) AS INTEGER) AS max_days,
  count(*) FILTER (WHERE stay < 0) AS negative
FROM s GROUP BY visa_type"""

OVERSTAY_CANDIDATES_SQL = f"""WITH {LATEST_ARRIVALS_CTE},
as_of_day AS (SELECT max(log_date) AS d FROM cleaned WHERE log_date <> {_P})
SELECT cicid, residence_code, visa_type, date_allowed_stay, departure_date <> {_P} AS departed,
  CAST(CASE WHEN departure_date <> {_P} THEN departure_date - date_allowed_stay
       ELSE (SELECT d FROM as_of_day) - date_allowed_stay END AS INTEGER) AS days_over
FROM latest WHERE date_allowed_stay <> {_P} AND (
  (departure_date <> {_P} AND departure_date > date_allowed_stay)
  OR (departure_date = {_P} AND date_allowed_stay < (SELECT d FROM as_of_day)))"""

AGE_BAND_BY_CITIZENSHIP_SQL = f"""WITH {LATEST_ARRIVALS_CTE}
SELECT citizenship_code, CASE WHEN age < 0 THEN 'invalid' WHEN age <= 17 THEN '0-17' WHEN age <= 34 THEN '18-34'
  WHEN age <= 54 THEN '35-54' WHEN age <= 74 THEN '55-74' ELSE '75+' END AS age_band, count(*) AS travellers
FROM latest GROUP BY ALL"""

GENDER_MIX_BY_RESIDENCE_SQL = f"""WITH {LATEST_ARRIVALS_CTE},
g AS (SELECT residence_code, upper({_strip('gender')}) AS g FROM latest)
SELECT residence_code, count(*) AS records, count(*) FILTER (WHERE g = 'F') AS female,
  count(*) FILTER (WHERE g = 'M') AS male, count(*) FILTER (WHERE g NOT IN ('F', 'M') AND g <> '') AS other,
  count(*) FILTER (WHERE g IS NULL OR g = '') AS unknown
FROM g GROUP BY residence_code"""

ARRIVAL_MODE_SHARE_BY_PORT_SQL = f"""WITH {LATEST_ARRIVALS_CTE}
SELECT port_code, count(*) AS records, count(*) FILTER (WHERE arrival_mode = 1) AS air,
  count(*) FILTER (WHERE arrival_mode = 2) AS sea, count(*) FILTER (WHERE arrival_mode = 3) AS land,
  count(*) FILTER (WHERE arrival_mode = 9) AS not_reported,
  count(*) FILTER (WHERE arrival_mode NOT IN (1, 2, 3, 9)) AS other
FROM latest GROUP BY port_code"""

PORT_TRAFFIC_RANK_SQL = f"""WITH {LATEST_ARRIVALS_CTE},
c AS (SELECT port_code, count(*) AS arrivals FROM latest WHERE port_code IS NOT NULL GROUP BY port_code)
SELECT port_code, arrivals, CAST(rank() OVER (ORDER BY arrivals DESC) AS INTEGER) AS rank,
  sum(arrivals) OVER (ORDER BY arrivals DESC, port_code COLLATE "binary" ASC
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(arrivals) OVER () AS cumulative_share
FROM c"""

VISA_CLASS_CONSISTENCY_SQL = f"""WITH {LATEST_ARRIVALS_CTE},
c AS (SELECT visatype, visa_type, count(*) AS records FROM latest GROUP BY ALL)
SELECT visatype, visa_type, records, records = max(records) OVER (PARTITION BY visatype) AS dominant FROM c"""

RESIDENCE_CITIZENSHIP_MISMATCH_SQL = f"""WITH {LATEST_ARRIVALS_CTE}, {LABELS_CTE},
c AS (SELECT citizenship_code, residence_code, count(*) AS travellers FROM latest
  WHERE citizenship_code <> residence_code GROUP BY ALL),
k AS (SELECT CAST(code AS INTEGER) AS code, label FROM labels WHERE table_name = 'country_residence_code')
SELECT c.citizenship_code, a.label AS citizenship_country, c.residence_code, b.label AS residence_country, c.travellers
FROM c LEFT JOIN k a ON a.code = c.citizenship_code LEFT JOIN k b ON b.code = c.residence_code"""

LATE_RECORD_REPORT_SQL = f"""WITH {CLEANED_ARRIVALS_CTE},
l AS (SELECT arrival_year, arrival_month, log_date - arrival_date AS lag FROM cleaned
  WHERE arrival_date <> {_P} AND log_date <> {_P})
SELECT arrival_year, arrival_month, count(*) AS records, count(*) FILTER (WHERE lag > 30) AS late,
  CAST(max(lag) AS INTEGER) AS max_lag FROM l GROUP BY ALL"""

SENTINEL_DATE_REPORT_SQL = f"""WITH {CLEANED_ARRIVALS_CTE},
u AS (UNPIVOT cleaned ON arrival_date, departure_date, log_date, date_allowed_stay INTO NAME column_name VALUE d)
SELECT column_name, count(*) FILTER (WHERE d = {_P}) AS sentinels, min(d) FILTER (WHERE d <> {_P}) AS earliest,
  max(d) FILTER (WHERE d <> {_P}) AS latest, count(*) AS rows FROM u GROUP BY column_name"""

QUARANTINE_RULES_CTE = f"""
ports AS (SELECT code FROM labels WHERE table_name = 'port_code'),
r AS (SELECT a.*, CASE
    WHEN a.cicid IS NULL OR isnan(a.cicid) THEN 'missing_cicid'
    WHEN a.arrdate IS NULL OR isnan(a.arrdate) OR NOT (a.arrdate > -103099 AND a.arrdate < 106752) THEN 'bad_arrival_date'
    WHEN a.i94port IS NULL OR a.i94port NOT IN (SELECT code FROM ports) THEN 'unknown_port'
    WHEN a.depdate IS NOT NULL AND a.depdate < a.arrdate THEN 'departure_before_arrival' END AS reason
  FROM arrival_records a)"""

QUARANTINE_BAD_ARRIVALS_SQL = f"""WITH {LABELS_CTE}, {QUARANTINE_RULES_CTE}
SELECT cicid, i94port, arrdate, depdate, dtadfile, reason FROM r WHERE reason IS NOT NULL"""

WEEKDAY_ARRIVAL_PATTERN_SQL = f"""WITH {LATEST_ARRIVALS_CTE},
a AS (SELECT arrival_date FROM latest WHERE arrival_date <> {_P})
SELECT CAST(month(arrival_date) AS INTEGER) AS month, CAST(isodow(arrival_date) AS INTEGER) AS weekday,
  count(*) AS records, count(DISTINCT arrival_date) AS days, count(*) / count(DISTINCT arrival_date) AS per_day
FROM a GROUP BY ALL"""

PORT_MONTH_OVER_MONTH_SQL = f"""WITH {LATEST_ARRIVALS_CTE},
c AS (SELECT port_code, arrival_year, arrival_month, count(*) AS arrivals FROM latest
  WHERE arrival_month BETWEEN 1 AND 12 AND arrival_year > 0 GROUP BY ALL)
SELECT c.port_code, c.arrival_year, c.arrival_month, c.arrivals, coalesce(p.arrivals, 0) AS prev_arrivals,
  c.arrivals - coalesce(p.arrivals, 0) AS change
FROM c LEFT JOIN c p ON p.port_code IS NOT DISTINCT FROM c.port_code
  AND p.arrival_year * 12 + p.arrival_month = c.arrival_year * 12 + c.arrival_month - 1"""

PORT_STATE_FLOW_SQL = f"""WITH {LATEST_ARRIVALS_CTE},
c AS (SELECT port_code, addr_code, count(*) AS records FROM latest
  WHERE port_code IS NOT NULL AND addr_code IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY port_code ORDER BY records DESC, addr_code COLLATE "binary") AS rank,
  records / sum(records) OVER (PARTITION BY port_code) AS share FROM c)
SELECT port_code, CAST(rank AS INTEGER) AS rank, addr_code, records, share FROM r WHERE rank <= 5"""

_FLIGHT = ("CASE WHEN regexp_replace(" + _strip("flight_num") + ", '^0+', '') = '' AND " + _strip("flight_num")
           + " <> '' THEN '0' ELSE regexp_replace(" + _strip("flight_num") + ", '^0+', '') END")

AIRLINE_FLIGHT_VOLUME_SQL = f"""WITH {LATEST_ARRIVALS_CTE},
f AS (SELECT airline, {_FLIGHT} AS flight, CASE WHEN arrival_date <> {_P} THEN arrival_date END AS d
  FROM latest WHERE airline IS NOT NULL AND flight_num IS NOT NULL)
SELECT airline, flight, count(*) AS records, count(DISTINCT d) AS days, min(d) AS first_date, max(d) AS last_date
FROM f GROUP BY ALL"""

TRAVEL_PARTY_GROUPS_SQL = f"""WITH {LATEST_ARRIVALS_CTE},
f AS (SELECT airline, {_FLIGHT} AS flight, arrival_date, departure_date, addr_code, age FROM latest
  WHERE airline IS NOT NULL AND flight_num IS NOT NULL AND addr_code IS NOT NULL
    AND arrival_date <> {_P} AND departure_date <> {_P})
SELECT airline, flight, arrival_date, departure_date, addr_code, count(*) AS travellers,
  min(age) AS min_age, max(age) AS max_age FROM f GROUP BY ALL HAVING count(*) >= 2"""

CLEANED_DEMOGRAPHICS_CTE = f"""
demo AS (
  SELECT {_title('city')} AS city, {_title('state')} AS state, median_age,
    CAST(male_population AS INTEGER) AS male_population, CAST(female_population AS INTEGER) AS female_population,
    CAST(total_population AS INTEGER) AS total_population, CAST(number_veterans AS INTEGER) AS number_veterans,
    CAST(foreign_born AS INTEGER) AS foreign_born, average_household_size, upper(state_code) AS state_code,
    race, CAST("count" AS INTEGER) AS "count"
  FROM city_demographics
)"""

CLEAN_DEMOGRAPHICS_SQL = f"WITH {CLEANED_DEMOGRAPHICS_CTE} SELECT * FROM demo"

STATE_POPULATION_SUMMARY_SQL = f"""WITH {CLEANED_DEMOGRAPHICS_CTE},
c AS (SELECT city, state_code, max(total_population) AS t, max(male_population) AS m,
  max(female_population) AS f, max(number_veterans) AS v, max(foreign_born) AS fb FROM demo GROUP BY ALL)
SELECT state_code, count(*) AS cities, CAST(sum(t) AS BIGINT) AS total_population,
  CAST(sum(m) AS BIGINT) AS male_population, CAST(sum(f) AS BIGINT) AS female_population,
  CAST(sum(v) AS BIGINT) AS number_veterans, CAST(sum(fb) AS BIGINT) AS foreign_born,
  CASE WHEN sum(t) <> 0 THEN sum(fb) / sum(t) END AS foreign_born_share
FROM c GROUP BY state_code"""

CLEANED_AIRPORTS_CTE = """
airports AS (
  SELECT ident AS identifier, type AS ship_type, name, elevation_ft, iso_country AS country,
    CASE WHEN iso_region LIKE '%-%' THEN upper(split_part(iso_region, '-', 2)) ELSE iso_region END AS state,
    municipality, gps_code, local_code, coordinates
  FROM airport_codes WHERE iso_country = 'US'
)"""

CLEAN_AIRPORTS_SQL = f"WITH {CLEANED_AIRPORTS_CTE} SELECT * FROM airports"

AIRPORTS_PER_STATE_TYPE_SQL = f"""WITH {CLEANED_AIRPORTS_CTE}
SELECT state, ship_type, count(*) AS airports, avg(elevation_ft) AS avg_elevation_ft,
  max(elevation_ft) AS max_elevation_ft FROM airports GROUP BY ALL"""

ARRIVALS_STATE_AIRPORTS_SQL = f"""WITH {CLEANED_ARRIVALS_CTE}, {CLEANED_AIRPORTS_CTE},
a AS (SELECT addr_code, count(*) AS arrivals FROM cleaned GROUP BY addr_code),
s AS (SELECT state, count(*) AS n FROM airports WHERE state IS NOT NULL GROUP BY state)
SELECT a.addr_code, a.arrivals, coalesce(s.n, 0) AS airports FROM a LEFT JOIN s ON s.state = a.addr_code"""

ARRIVALS_STATE_DEMOGRAPHICS_SQL = f"""WITH {CLEANED_ARRIVALS_CTE}, {CLEANED_DEMOGRAPHICS_CTE},
a AS (SELECT addr_code, count(*) AS arrivals FROM cleaned GROUP BY addr_code),
c AS (SELECT city, state_code, max(total_population) AS t FROM demo GROUP BY ALL),
s AS (SELECT state_code, count(*) AS cities, CAST(sum(t) AS BIGINT) AS population FROM c
  WHERE state_code IS NOT NULL GROUP BY state_code)
SELECT a.addr_code, a.arrivals, s.cities, s.population FROM a LEFT JOIN s ON s.state_code = a.addr_code"""

CLEANED_TEMPERATURES_CTE = f"""
temps AS (
  SELECT {_strict('date', '%Y-%m-%d', '[0-9]{4}-[0-9]{2}-[0-9]{2}')} AS date,
    CAST(AverageTemperature AS DOUBLE) AS avg, CAST(AverageTemperatureUncertainty AS DOUBLE) AS avg_uncertainty,
    {_title('City')} AS city, 'United States' AS country, Latitude AS latitude, Longitude AS longitude
  FROM city_temperatures WHERE Country = 'United States' AND date IS NOT NULL AND City IS NOT NULL
)"""

CLEAN_TEMPERATURES_SQL = f"WITH {CLEANED_TEMPERATURES_CTE} SELECT * FROM temps"

READINGS_CTE = f"""
readings AS (
  SELECT DISTINCT * FROM (
    SELECT {_strict('date', '%Y-%m-%d', '[0-9]{4}-[0-9]{2}-[0-9]{2}')} AS date,
      CAST(AverageTemperature AS DOUBLE) AS avg, CAST(AverageTemperatureUncertainty AS DOUBLE) AS avg_uncertainty,
      {_title('City')} AS city, Country AS country, Latitude AS latitude, Longitude AS longitude
    FROM city_temperatures WHERE Country IS NOT NULL AND date IS NOT NULL AND City IS NOT NULL)
  WHERE date <> {_P} AND avg IS NOT NULL
)"""

TEMPERATURE_MONTHLY_CLIMATOLOGY_SQL = f"""WITH {READINGS_CTE}
SELECT country, city, latitude, longitude, CAST(month(date) AS INTEGER) AS month, count(*) AS readings,
  avg(avg) AS mean_temp, avg(avg_uncertainty) AS mean_uncertainty FROM readings GROUP BY ALL"""

TEMPERATURE_DECADE_TREND_SQL = f"""WITH {READINGS_CTE}
SELECT country, CAST(floor(year(date) / 10) * 10 AS INTEGER) AS decade, count(*) AS readings,
  count(DISTINCT (city, latitude, longitude)) AS series, avg(avg) AS mean_temp FROM readings GROUP BY ALL"""

WARMEST_MONTH_PER_CITY_SQL = f"""WITH {READINGS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY country, city, latitude, longitude, year(date)
  ORDER BY avg DESC, month(date) ASC) AS rn FROM readings)
SELECT country, city, latitude, longitude, CAST(year(date) AS INTEGER) AS year,
  CAST(month(date) AS INTEGER) AS warmest_month, avg AS max_temp FROM r WHERE rn = 1"""

FIRST_ROWS_SQL = f"""WITH {CLEANED_TEMPERATURES_CTE}
SELECT * FROM temps ORDER BY city COLLATE "binary" ASC NULLS FIRST, date ASC NULLS FIRST,
  latitude COLLATE "binary" ASC NULLS FIRST, longitude COLLATE "binary" ASC NULLS FIRST,
  avg ASC NULLS FIRST, avg_uncertainty ASC NULLS FIRST LIMIT 5"""

_RAW_ARRIVAL_COLUMNS = (
    ("cicid", True), ("i94yr", True), ("i94mon", True), ("i94cit", True), ("i94res", True), ("i94port", False),
    ("arrdate", True), ("i94mode", True), ("i94addr", False), ("depdate", True), ("i94bir", True),
    ("i94visa", True), ("count", True), ("dtadfile", False), ("visapost", False), ("occup", False),
    ("entdepa", False), ("entdepd", False), ("entdepu", False), ("matflag", False), ("biryear", True),
    ("dtaddto", False), ("gender", False), ("insnum", False), ("airline", False), ("admnum", True),
    ("fltno", False), ("visatype", False))


def _present(col: str, numeric: bool) -> str:
    return f'("{col}" IS NOT NULL AND NOT isnan("{col}"))' if numeric else f'("{col}" IS NOT NULL)'


COLUMN_PRESENCE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_present(c, n)}) AS present,
  count(*) FILTER (WHERE NOT {_present(c, n)}) AS missing, count(*) AS rows FROM arrival_records"""
    for c, n in _RAW_ARRIVAL_COLUMNS)

NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN NOT isnan("{c}") THEN "{c}" END AS v FROM arrival_records)"""
    for c, n in _RAW_ARRIVAL_COLUMNS if n)

SPARSE_ROW_FILTER_SQL = "SELECT * FROM arrival_records WHERE (" + " + ".join(
    f"CAST({_present(c, n)} AS INTEGER)" for c, n in _RAW_ARRIVAL_COLUMNS) + ") >= 5"

INPUT_ROW_COUNTS_SQL = """
SELECT 'arrival_records' AS table_name, count(*) AS rows, 28 AS columns FROM arrival_records
UNION ALL SELECT 'city_demographics', count(*), 12 FROM city_demographics
UNION ALL SELECT 'airport_codes', count(*), 12 FROM airport_codes
UNION ALL SELECT 'city_temperatures', count(*), 7 FROM city_temperatures
UNION ALL SELECT 'label_sheets', count(*), 3 FROM label_sheets
UNION ALL SELECT 'format_lines', count(*), 3 FROM format_lines"""

KEY_UNIQUENESS_REPORT_SQL = f"""
WITH a AS (SELECT CASE WHEN cicid IS NOT NULL AND NOT isnan(cicid) THEN CAST(CAST(trunc(cicid) AS BIGINT) AS VARCHAR) END AS k,
    cicid IS NULL OR isnan(cicid) AS is_null FROM arrival_records),
b AS (SELECT ident AS k, ident IS NULL AS is_null FROM airport_codes),
c AS (SELECT CASE WHEN code IS NOT NULL THEN concat_ws('|', sheet, {_strip('code')}) END AS k, code IS NULL AS is_null
  FROM label_sheets)
SELECT 'arrival_records' AS table_name, k AS key_value, count(*) AS occurrences FROM a GROUP BY k, is_null
  HAVING is_null OR count(*) > 1
UNION ALL SELECT 'airport_codes', k, count(*) FROM b GROUP BY k, is_null HAVING is_null OR count(*) > 1
UNION ALL SELECT 'label_sheets', k, count(*) FROM c GROUP BY k, is_null HAVING is_null OR count(*) > 1"""

LOAD_RECONCILIATION_SQL = f"""WITH {LATEST_ARRIVALS_CTE}, {LABELS_CTE}, {QUARANTINE_RULES_CTE},
q AS (SELECT count(*) AS n FROM r WHERE reason IS NOT NULL)
SELECT (SELECT count(*) FROM arrival_records) AS raw_rows,
  (SELECT count(*) FROM arrival_records WHERE cicid IS NULL OR isnan(cicid)) AS missing_cicid,
  (SELECT count(*) FROM arrival_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM arrival_records)) AS exact_repeats,
  (SELECT count(*) FROM cleaned) AS cleaned_rows, (SELECT count(*) FROM latest) AS unique_records,
  (SELECT n FROM q) AS quarantined_rows"""

_CODED = (("addr_code", "address_code"), ("port_code", "port_code"),
          ("citizenship_code", "country_residence_code"), ("residence_code", "country_residence_code"),
          ("arrival_mode", "flight_mode"), ("visa_type", "visatype"), ("arrival_flag", "flag_meaning"),
          ("departure_flag", "flag_meaning"), ("match_flag", "flag_meaning"))

_CODED_VALUES = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS table_name, CAST({c} AS VARCHAR) AS code FROM cleaned" for c, t in _CODED)

UNLABELED_CODES_REPORT_SQL = f"""WITH {CLEANED_ARRIVALS_CTE}, {LABELS_CTE},
v AS ({_CODED_VALUES})
SELECT v.column_name, v.code, count(*) AS rows FROM v
WHERE v.code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM labels l WHERE l.table_name = v.table_name AND l.code = v.code)
GROUP BY ALL"""

STAR_ARRIVALS_MODEL_SQL = f"""WITH {CLEANED_ARRIVALS_CTE}, {LABELS_CTE},
s AS (SELECT c.*, coalesce(st.code, '99') AS state_code FROM cleaned c
  LEFT JOIN labels st ON st.table_name = 'address_code' AND st.code = c.addr_code)
SELECT s.cicid, s.arrival_date, s.port_code, p.label AS port_name, ci.label AS citizenship_country,
  re.label AS residence_country, m.label AS mode_name, v.label AS visa_category, fa.label AS arrival_flag_text,
  fd.label AS departure_flag_text, fm.label AS match_flag_text, s.state_code, sn.label AS state_name
FROM s
LEFT JOIN labels p ON p.table_name = 'port_code' AND p.code = s.port_code
LEFT JOIN labels ci ON ci.table_name = 'country_residence_code' AND CAST(ci.code AS INTEGER) = s.citizenship_code
LEFT JOIN labels re ON re.table_name = 'country_residence_code' AND CAST(re.code AS INTEGER) = s.residence_code
LEFT JOIN labels m ON m.table_name = 'flight_mode' AND CAST(m.code AS INTEGER) = s.arrival_mode
LEFT JOIN labels v ON v.table_name = 'visatype' AND CAST(v.code AS INTEGER) = s.visa_type
LEFT JOIN labels fa ON fa.table_name = 'flag_meaning' AND fa.code = s.arrival_flag
LEFT JOIN labels fd ON fd.table_name = 'flag_meaning' AND fd.code = s.departure_flag
LEFT JOIN labels fm ON fm.table_name = 'flag_meaning' AND fm.code = s.match_flag
LEFT JOIN labels sn ON sn.table_name = 'address_code' AND sn.code = s.state_code"""

TRAVELLERS_PRESENT_DAILY_SQL = f"""WITH {LATEST_ARRIVALS_CTE},
a AS (SELECT arrival_date AS day, count(*) AS n FROM latest WHERE arrival_date <> {_P} GROUP BY 1),
d AS (SELECT departure_date AS day, count(*) AS n FROM latest WHERE arrival_date <> {_P}
  AND departure_date <> {_P} AND departure_date >= arrival_date GROUP BY 1),
span AS (SELECT min(day) AS lo, greatest(max(day), (SELECT max(day) FROM d)) AS hi FROM a),
days AS (SELECT CAST(g AS DATE) AS day FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) t(g))
SELECT days.day, coalesce(a.n, 0) AS arrivals, coalesce(d.n, 0) AS departures,
  CAST(sum(coalesce(a.n, 0) - coalesce(d.n, 0)) OVER (ORDER BY days.day) AS BIGINT) AS present
FROM days LEFT JOIN a ON a.day = days.day LEFT JOIN d ON d.day = days.day"""

CITY_CLIMATE_DEMOGRAPHICS_SQL = f"""WITH {CLEANED_DEMOGRAPHICS_CTE}, {CLEANED_TEMPERATURES_CTE},
c AS (SELECT city, state_code, max(total_population) AS total_population FROM demo GROUP BY ALL),
t AS (SELECT city, avg(avg) AS avg_temperature, count(*) AS readings FROM temps
  WHERE avg IS NOT NULL AND date <> {_P} GROUP BY city)
SELECT c.city, c.state_code, c.total_population, t.avg_temperature, coalesce(t.readings, 0) AS readings
FROM c LEFT JOIN t ON t.city = c.city"""

ARRIVALS_VS_DESTINATION_CLIMATE_SQL = f"""WITH {LATEST_ARRIVALS_CTE}, {CLEANED_DEMOGRAPHICS_CTE}, {READINGS_CTE},
clim AS (SELECT city, latitude, longitude, month(date) AS month, avg(avg) AS mean_temp FROM readings
  WHERE country = 'United States' GROUP BY ALL),
sc AS (SELECT DISTINCT state_code, city FROM demo WHERE state_code IS NOT NULL AND city IS NOT NULL),
sm AS (SELECT sc.state_code, clim.month, avg(clim.mean_temp) AS state_mean_temp FROM sc JOIN clim ON clim.city = sc.city
  GROUP BY ALL),
a AS (SELECT addr_code, arrival_month, count(*) AS arrivals FROM latest
  WHERE arrival_month BETWEEN 1 AND 12 AND addr_code IS NOT NULL GROUP BY ALL)
SELECT a.addr_code, a.arrival_month, a.arrivals, sm.state_mean_temp FROM a
LEFT JOIN sm ON sm.state_code = a.addr_code AND sm.month = a.arrival_month"""

CITY_NAME_CONFLICTS_SQL = f"""WITH {CLEANED_DEMOGRAPHICS_CTE}, {CLEANED_TEMPERATURES_CTE},
s AS (SELECT city, count(DISTINCT state_code) AS states FROM demo WHERE city IS NOT NULL GROUP BY city),
t AS (SELECT city, count(DISTINCT (latitude, longitude)) AS series FROM temps WHERE city IS NOT NULL GROUP BY city)
SELECT coalesce(s.city, t.city) AS city, coalesce(s.states, 0) AS states, coalesce(t.series, 0) AS series
FROM s FULL JOIN t ON s.city = t.city WHERE coalesce(s.states, 0) > 1 OR coalesce(t.series, 0) > 1"""

FOREIGN_BORN_SHARE_BY_CITY_SQL = f"""WITH {CLEANED_DEMOGRAPHICS_CTE},
c AS (SELECT city, state_code, max(foreign_born) AS foreign_born, max(total_population) AS total_population
  FROM demo GROUP BY ALL),
k AS (SELECT *, foreign_born / total_population AS share FROM c WHERE city IS NOT NULL AND state_code IS NOT NULL
  AND foreign_born IS NOT NULL AND total_population > 0)
SELECT city, state_code, foreign_born, total_population, share,
  CAST(rank() OVER (PARTITION BY state_code ORDER BY share DESC) AS INTEGER) AS rank_in_state FROM k"""

RACE_COUNTS_PIVOT_SQL = f"""WITH {CLEANED_DEMOGRAPHICS_CTE},
g AS (SELECT city, state_code, race, max("count") AS n FROM demo WHERE race IS NOT NULL AND "count" IS NOT NULL
  GROUP BY ALL)
SELECT city, state_code, map_from_entries(list((race, n))) AS groups,
  arg_min(race, (-n, race)) AS largest_group FROM g GROUP BY city, state_code"""

DEMOGRAPHIC_CONSISTENCY_CHECK_SQL = f"""WITH {CLEANED_DEMOGRAPHICS_CTE},
c AS (SELECT city, state_code, count(*) AS rows,
  bool_or(male_population IS NOT NULL AND female_population IS NOT NULL AND total_population IS NOT NULL
    AND male_population + female_population <> total_population) AS mismatch,
  greatest(count(DISTINCT median_age), count(DISTINCT male_population), count(DISTINCT female_population),
    count(DISTINCT total_population), count(DISTINCT number_veterans), count(DISTINCT foreign_born),
    count(DISTINCT average_household_size)) AS d
  FROM demo GROUP BY city, state_code)
SELECT city, state_code, 'sum_mismatch' AS issue, rows FROM c WHERE mismatch
UNION ALL SELECT city, state_code, 'measure_conflict', rows FROM c WHERE d > 1"""

TEMPERATURE_ANOMALY_SQL = f"""WITH {READINGS_CTE},
b AS (SELECT country, city, latitude, longitude, month(date) AS m, avg(avg) AS base FROM readings
  WHERE date BETWEEN DATE '1951-01-01' AND DATE '1980-12-31' GROUP BY ALL)
SELECT r.country, r.city, r.latitude, r.longitude, r.date, r.avg, r.avg - b.base AS anomaly
FROM readings r LEFT JOIN b ON b.country = r.country AND b.city = r.city AND b.latitude = r.latitude
  AND b.longitude = r.longitude AND b.m = month(r.date)"""

TEMPERATURE_GAP_FILL_SQL = f"""WITH {READINGS_CTE},
m AS (SELECT country, city, latitude, longitude, year(date) * 12 + month(date) - 1 AS t, avg(avg) AS reading
  FROM readings GROUP BY ALL),
span AS (SELECT country, city, latitude, longitude, min(t) AS lo, max(t) AS hi FROM m GROUP BY ALL),
grid AS (SELECT country, city, latitude, longitude, unnest(range(lo, hi + 1)) AS t FROM span),
j AS (SELECT g.*, m.reading,
  (SELECT max(t) FROM m p WHERE p.country = g.country AND p.city = g.city AND p.latitude = g.latitude
     AND p.longitude = g.longitude AND p.t <= g.t) AS bt,
  (SELECT min(t) FROM m n WHERE n.country = g.country AND n.city = g.city AND n.latitude = g.latitude
     AND n.longitude = g.longitude AND n.t >= g.t) AS at
  FROM grid g LEFT JOIN m USING (country, city, latitude, longitude, t))
SELECT j.country, j.city, j.latitude, j.longitude, make_date(CAST(j.t // 12 AS INTEGER), CAST(j.t % 12 + 1 AS INTEGER), 1) AS date,
  coalesce(j.reading, b.reading + (a.reading - b.reading) * (j.t - j.bt) / (j.at - j.bt)) AS avg,
  j.reading IS NULL AS filled
FROM j JOIN m b ON b.country = j.country AND b.city = j.city AND b.latitude = j.latitude AND b.longitude = j.longitude AND b.t = j.bt
JOIN m a ON a.country = j.country AND a.city = j.city AND a.latitude = j.latitude AND a.longitude = j.longitude AND a.t = j.at"""

STREAM_ARRIVALS_PORT_DAY_COUNTS_SQL = f"""WITH {CLEANED_ARRIVALS_CTE}
SELECT port_code, arrival_date, count(*) AS arrivals FROM cleaned GROUP BY ALL"""

STREAM_DROP_REPEATS_SQL = f"WITH {CLEANED_ARRIVALS_CTE} SELECT DISTINCT * FROM cleaned"

STREAM_TEMPERATURE_PARTITIONS_SQL = """SELECT Country AS country, count(*) AS rows FROM city_temperatures
WHERE Country IS NOT NULL AND date IS NOT NULL AND City IS NOT NULL GROUP BY Country"""

PARTITION_TEMPERATURES_BY_COUNTRY_SQL = """SELECT Country AS country, count(*) AS rows FROM city_temperatures
GROUP BY Country"""

ARRIVALS_PER_MONTH_PARTITION_SQL = f"""WITH {CLEANED_ARRIVALS_CTE}
SELECT arrival_year, arrival_month, count(*) AS rows FROM cleaned GROUP BY ALL"""

APPENDED_TWICE_SQL = f"""WITH {CLEANED_ARRIVALS_CTE}
SELECT * FROM cleaned UNION ALL SELECT * FROM cleaned"""

AIRPORT_SURROGATE_IDS_SQL = f"""WITH {CLEANED_AIRPORTS_CTE}
SELECT identifier, row_number() OVER (ORDER BY identifier COLLATE "binary") AS id FROM airports"""

STREAM_VALIDATE_ARRIVALS_SQL = f"""WITH {LABELS_CTE}, {QUARANTINE_RULES_CTE}
SELECT coalesce(reason, 'valid') AS reason, count(*) AS rows FROM r GROUP BY 1"""

WAREHOUSE_ROW_COUNTS_SQL = f"""WITH {CLEANED_ARRIVALS_CTE}, {LABELS_CTE}, {CLEANED_DEMOGRAPHICS_CTE},
{CLEANED_AIRPORTS_CTE}, {CLEANED_TEMPERATURES_CTE}
SELECT 'immigration' AS table_name, count(*) AS rows FROM cleaned
UNION ALL SELECT 'demographic', count(*) FROM demo
UNION ALL SELECT 'airport_code', count(*) FROM airports
UNION ALL SELECT 'global_temperature', count(*) FROM temps
UNION ALL SELECT t.name, (SELECT count(*) FROM labels WHERE table_name = t.name)
FROM (VALUES ('address_code'), ('port_code'), ('country_residence_code'), ('flight_mode'), ('visatype'),
  ('flag_meaning')) t(name)"""

ARRIVALS_PER_STATE_NAME_SQL = f"""WITH {CLEANED_ARRIVALS_CTE}, {LABELS_CTE},
s AS (SELECT coalesce(st.code, '99') AS state_code FROM cleaned c
  LEFT JOIN labels st ON st.table_name = 'address_code' AND st.code = c.addr_code)
SELECT s.state_code, sn.label AS state_name, count(*) AS arrivals FROM s
LEFT JOIN labels sn ON sn.table_name = 'address_code' AND sn.code = s.state_code GROUP BY ALL"""

# A line-by-line walk over each format file: block and comment state carried from line to line.
_UNQUOTED = "regexp_replace(text, '''(?:[^'']|'''')*''', '', 'g')"
_LAST = "(length({s}) - strpos(reverse({s}), '{r}') - 1)"
_FORMAT_WALK_CTE = f"""
lines AS (
  SELECT file, line_no, text, uq,
    row_number() OVER (PARTITION BY file ORDER BY line_no) AS rn,
    regexp_extract(text, '^\\s*value\\s+(\\$?\\w+)', 1) AS start_name,
    contains(uq, ';') AS semi,
    contains(uq, '*/') AS closes,
    contains(uq, '/*') AND (NOT contains(uq, '*/') OR {_LAST.format(s='uq', r='*/')} > {_LAST.format(s='uq', r='/*')})
      AS opens
  FROM (SELECT *, {_UNQUOTED} AS uq FROM format_lines)
),
walk AS (
  SELECT file, rn, line_no, text,
    CASE WHEN start_name <> '' THEN lower(start_name) END AS block,
    start_name <> '' AS in_block_after,
    CASE WHEN start_name <> '' THEN lower(start_name) END AS name_after,
    CASE WHEN opens THEN line_no END AS comment_id,
    opens AS in_comment_after, CASE WHEN opens THEN line_no END AS cid_after
  FROM lines WHERE rn = 1
  UNION ALL
  SELECT l.file, l.rn, l.line_no, l.text,
    CASE WHEN w.in_block_after THEN w.name_after WHEN l.start_name <> '' THEN lower(l.start_name) END,
    CASE WHEN w.in_block_after THEN NOT l.semi ELSE l.start_name <> '' END,
    CASE WHEN w.in_block_after THEN w.name_after WHEN l.start_name <> '' THEN lower(l.start_name) END,
    CASE WHEN w.in_comment_after THEN w.cid_after WHEN l.opens THEN l.line_no END,
    CASE WHEN w.in_comment_after THEN NOT l.closes ELSE l.opens END,
    CASE WHEN w.in_comment_after THEN w.cid_after WHEN l.opens THEN l.line_no END
  FROM walk w JOIN lines l ON l.file = w.file AND l.rn = w.rn + 1
),
visa_comments AS (
  SELECT file, comment_id FROM walk WHERE comment_id IS NOT NULL GROUP BY ALL
  HAVING bool_or(contains(upper(text), 'I94VISA'))
),
entries AS (
  SELECT file, block AS format_name, line_no,
    {_strip("coalesce(nullif(regexp_extract(text, '^\\s*(?:''((?:[^'']|'''')*)''|(\\d+))[ \\t]*=[ \\t]*''((?:[^'']|'''')*)''', 2), ''), regexp_extract(text, '^\\s*(?:''((?:[^'']|'''')*)''|(\\d+))[ \\t]*=[ \\t]*''((?:[^'']|'''')*)''', 1))")} AS code,
    {_strip("replace(regexp_extract(text, '^\\s*(?:''((?:[^'']|'''')*)''|(\\d+))[ \\t]*=[ \\t]*''((?:[^'']|'''')*)''', 3), '''''', '''')")} AS label
  FROM walk WHERE block IS NOT NULL
    AND regexp_matches(text, '^\\s*(?:''((?:[^'']|'''')*)''|(\\d+))[ \\t]*=[ \\t]*''((?:[^'']|'''')*)''')
  UNION ALL
  SELECT w.file, 'i94visa', w.line_no, regexp_extract(w.text, '^\\s*(\\d+)[ \\t]*=[ \\t]*(.*\\S)\\s*$', 1),
    {_strip("regexp_extract(w.text, '^\\s*(\\d+)[ \\t]*=[ \\t]*(.*\\S)\\s*$', 2)")}
  FROM walk w JOIN visa_comments v ON v.file = w.file AND v.comment_id = w.comment_id
  WHERE w.block IS NULL AND regexp_matches(w.text, '^\\s*(\\d+)[ \\t]*=[ \\t]*(.*\\S)\\s*$')
),
parsed AS (
  SELECT file, format_name, code, arg_max(label, line_no) AS label, CAST(max(line_no) AS INTEGER) AS line_no
  FROM entries GROUP BY file, format_name, code
)"""

PARSE_FORMAT_LABELS_SQL = f"WITH RECURSIVE {_FORMAT_WALK_CTE} SELECT * FROM parsed"

LABEL_REVISION_DIFF_SQL = f"""WITH RECURSIVE {_FORMAT_WALK_CTE}, {LABELS_CTE},
text_routed AS (
  SELECT CASE format_name WHEN 'i94cntyl' THEN 'country_residence_code' WHEN '$i94prtl' THEN 'port_code'
    WHEN 'i94model' THEN 'flight_mode' WHEN 'i94addrl' THEN 'address_code' WHEN 'i94visa' THEN 'visatype'
    WHEN '$flagl' THEN 'flag_meaning' END AS table_name, code, label, line_no FROM parsed
),
text_coded AS (
  SELECT table_name,
    CASE WHEN table_name IN {_NUMERIC_TABLES} THEN
      CASE WHEN TRY_CAST(code AS DOUBLE) IS NOT NULL AND TRY_CAST(code AS DOUBLE) = floor(TRY_CAST(code AS DOUBLE))
      THEN CAST(TRY_CAST(TRY_CAST(code AS DOUBLE) AS BIGINT) AS VARCHAR) END
    ELSE code END AS code, label, line_no
  FROM text_routed WHERE table_name IS NOT NULL
),
text_labels AS (SELECT table_name, code, arg_max(label, line_no) AS label FROM text_coded WHERE code IS NOT NULL
  GROUP BY ALL)
SELECT coalesce(w.table_name, t.table_name) AS table_name, coalesce(w.code, t.code) AS code,
  CASE WHEN w.code IS NULL THEN 'added' WHEN t.code IS NULL THEN 'removed' ELSE 'changed' END AS status,
  w.label AS workbook_label, t.label AS text_label
FROM labels w FULL JOIN text_labels t ON w.table_name = t.table_name AND w.code = t.code
WHERE w.code IS NULL OR t.code IS NULL OR w.label IS DISTINCT FROM t.label"""

REQUIRED_COLUMNS_CHECK_SQL = """
WITH req(table_name, column_name) AS (VALUES ('arrival_records', 'cicid'), ('city_demographics', 'city'),
  ('city_demographics', 'state'), ('city_demographics', 'state_code'), ('airport_codes', 'iso_country'),
  ('airport_codes', 'iso_region'), ('city_temperatures', 'Country'), ('city_temperatures', 'date'),
  ('city_temperatures', 'City')),
cols AS (SELECT table_name, column_name FROM information_schema.columns)
SELECT r.table_name, r.column_name, EXISTS (SELECT 1 FROM cols c WHERE c.table_name = r.table_name
  AND c.column_name = r.column_name) AS present FROM req r"""

# Declared keys of the loaded warehouse tables: the loaded immigration table keeps every cleaned
# version of a record, label codes are unique per table by construction, and ids run 1..n.
WAREHOUSE_KEY_REPORT_SQL = f"""WITH {CLEANED_ARRIVALS_CTE}, {LABELS_CTE}, {CLEANED_AIRPORTS_CTE},
keyed AS (
  SELECT 'immigration' AS table_name, 'cicid' AS key_column, CAST(cicid AS VARCHAR) AS key_value FROM cleaned
  UNION ALL SELECT 'airport_code', 'identifier', identifier FROM airports
  UNION ALL SELECT table_name, CASE WHEN table_name IN ('address_code', 'port_code', 'country_residence_code')
    THEN 'code_id' ELSE 'id' END, code FROM labels)
SELECT table_name, key_column, key_value, count(*) AS occurrences FROM keyed
GROUP BY table_name, key_column, key_value HAVING key_value IS NULL OR count(*) > 1"""

# The airport CSV export read back: clean airports, with empty strings back as null.
EXPORTED_AIRPORTS_SQL = f"""WITH {CLEANED_AIRPORTS_CTE}
SELECT identifier, nullif(ship_type, '') AS ship_type, nullif(name, '') AS name, elevation_ft,
  nullif(country, '') AS country, nullif(state, '') AS state, nullif(municipality, '') AS municipality,
  nullif(gps_code, '') AS gps_code, nullif(local_code, '') AS local_code, nullif(coordinates, '') AS coordinates
FROM airports"""
