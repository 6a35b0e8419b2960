"""Each job against an independent DuckDB statement of its result, on whole tables."""

import pytest

from portolan import jobs
from portolan.plans import duckdb_statements as sql
from tests.compare import assert_same, duck

CASES = [
    ("clean_arrivals", jobs.clean_arrivals_job, sql.CLEAN_ARRIVALS_SQL),
    ("upsert_arrivals", jobs.upserted_arrivals, sql.UPSERT_ARRIVALS_SQL),
    ("load_label_tables", jobs.load_label_tables, sql.LOAD_LABEL_TABLES_SQL),
    ("arrivals_by_country_month", jobs.arrivals_by_country_month, sql.ARRIVALS_BY_COUNTRY_MONTH_SQL),
    ("arrivals_by_port_day", jobs.arrivals_by_port_day, sql.ARRIVALS_BY_PORT_DAY_SQL),
    ("top_ports_per_month", jobs.top_ports_per_month, sql.TOP_PORTS_PER_MONTH_SQL),
    ("arrivals_by_state_visa", jobs.arrivals_by_state_visa, sql.ARRIVALS_BY_STATE_VISA_SQL),
    ("state_visit_seasonality", jobs.state_visit_seasonality, sql.STATE_VISIT_SEASONALITY_SQL),
    ("stay_length_by_visa", jobs.stay_length_by_visa, sql.STAY_LENGTH_BY_VISA_SQL),
    ("overstay_candidates", jobs.overstay_candidates, sql.OVERSTAY_CANDIDATES_SQL),
    ("age_band_by_citizenship", jobs.age_band_by_citizenship, sql.AGE_BAND_BY_CITIZENSHIP_SQL),
    ("gender_mix_by_residence", jobs.gender_mix_by_residence, sql.GENDER_MIX_BY_RESIDENCE_SQL),
    ("arrival_mode_share_by_port", jobs.arrival_mode_share_by_port, sql.ARRIVAL_MODE_SHARE_BY_PORT_SQL),
    ("port_traffic_rank", jobs.port_traffic_rank, sql.PORT_TRAFFIC_RANK_SQL),
    ("visa_class_consistency", jobs.visa_class_consistency, sql.VISA_CLASS_CONSISTENCY_SQL),
    ("residence_citizenship_mismatch", jobs.residence_citizenship_mismatch, sql.RESIDENCE_CITIZENSHIP_MISMATCH_SQL),
    ("late_record_report", jobs.late_record_report, sql.LATE_RECORD_REPORT_SQL),
    ("sentinel_date_report", jobs.sentinel_date_report, sql.SENTINEL_DATE_REPORT_SQL),
    ("quarantine_bad_arrivals", jobs.quarantine_bad_arrivals, sql.QUARANTINE_BAD_ARRIVALS_SQL),
    ("weekday_arrival_pattern", jobs.weekday_arrival_pattern, sql.WEEKDAY_ARRIVAL_PATTERN_SQL),
    ("port_month_over_month", jobs.port_month_over_month, sql.PORT_MONTH_OVER_MONTH_SQL),
    ("port_state_flow", jobs.port_state_flow, sql.PORT_STATE_FLOW_SQL),
    ("airline_flight_volume", jobs.airline_flight_volume, sql.AIRLINE_FLIGHT_VOLUME_SQL),
    ("travel_party_groups", jobs.travel_party_groups, sql.TRAVEL_PARTY_GROUPS_SQL),
    ("clean_demographics", jobs.clean_demographics_job, sql.CLEAN_DEMOGRAPHICS_SQL),
    ("state_population_summary", jobs.state_population_summary, sql.STATE_POPULATION_SUMMARY_SQL),
    ("clean_airports", jobs.clean_airports_job, sql.CLEAN_AIRPORTS_SQL),
    ("airports_per_state_type", jobs.airports_per_state_type, sql.AIRPORTS_PER_STATE_TYPE_SQL),
    ("arrivals_state_airports", jobs.arrivals_state_airports, sql.ARRIVALS_STATE_AIRPORTS_SQL),
    ("arrivals_state_demographics", jobs.arrivals_state_demographics, sql.ARRIVALS_STATE_DEMOGRAPHICS_SQL),
    ("clean_temperatures", jobs.clean_temperatures_job, sql.CLEAN_TEMPERATURES_SQL),
    ("temperature_monthly_climatology", jobs.temperature_monthly_climatology,
     sql.TEMPERATURE_MONTHLY_CLIMATOLOGY_SQL),
    ("temperature_decade_trend", jobs.temperature_decade_trend, sql.TEMPERATURE_DECADE_TREND_SQL),
    ("warmest_month_per_city", jobs.warmest_month_per_city, sql.WARMEST_MONTH_PER_CITY_SQL),
    ("first_rows", jobs.first_rows, sql.FIRST_ROWS_SQL),
    ("column_presence_profile", jobs.column_presence_profile, sql.COLUMN_PRESENCE_PROFILE_SQL),
    ("numeric_profile", jobs.numeric_profile, sql.NUMERIC_PROFILE_SQL),
    ("sparse_row_filter", jobs.sparse_row_filter, sql.SPARSE_ROW_FILTER_SQL),
    ("input_row_counts", jobs.input_row_counts, sql.INPUT_ROW_COUNTS_SQL),
    ("key_uniqueness_report", jobs.key_uniqueness_report, sql.KEY_UNIQUENESS_REPORT_SQL),
    ("load_reconciliation", jobs.load_reconciliation, sql.LOAD_RECONCILIATION_SQL),
    ("unlabeled_codes_report", jobs.unlabeled_codes_report, sql.UNLABELED_CODES_REPORT_SQL),
    ("star_arrivals_model", jobs.star_arrivals_model, sql.STAR_ARRIVALS_MODEL_SQL),
    ("travellers_present_daily", jobs.travellers_present_daily, sql.TRAVELLERS_PRESENT_DAILY_SQL),
    ("city_climate_demographics", jobs.city_climate_demographics, sql.CITY_CLIMATE_DEMOGRAPHICS_SQL),
    ("arrivals_vs_destination_climate", jobs.arrivals_vs_destination_climate,
     sql.ARRIVALS_VS_DESTINATION_CLIMATE_SQL),
    ("city_name_conflicts", jobs.city_name_conflicts, sql.CITY_NAME_CONFLICTS_SQL),
    ("foreign_born_share_by_city", jobs.foreign_born_share_by_city, sql.FOREIGN_BORN_SHARE_BY_CITY_SQL),
    ("race_counts_pivot", jobs.race_counts_pivot, sql.RACE_COUNTS_PIVOT_SQL),
    ("demographic_consistency_check", jobs.demographic_consistency_check, sql.DEMOGRAPHIC_CONSISTENCY_CHECK_SQL),
    ("temperature_anomaly", jobs.temperature_anomaly, sql.TEMPERATURE_ANOMALY_SQL),
    ("temperature_gap_fill", jobs.temperature_gap_fill, sql.TEMPERATURE_GAP_FILL_SQL),
    ("assign_surrogate_ids", jobs.assign_surrogate_ids, sql.AIRPORT_SURROGATE_IDS_SQL),
    ("partition_temperatures_by_country", jobs.partition_temperatures_by_country,
     sql.PARTITION_TEMPERATURES_BY_COUNTRY_SQL),
    ("partitioned_arrivals_export", jobs.partitioned_arrivals_export, sql.ARRIVALS_PER_MONTH_PARTITION_SQL),
    ("append_arrivals_table", jobs.append_arrivals_table, sql.APPENDED_TWICE_SQL),
    ("stream_arrivals_port_day_counts", jobs.stream_arrivals_port_day_counts,
     sql.STREAM_ARRIVALS_PORT_DAY_COUNTS_SQL),
    ("stream_drop_repeats", jobs.stream_drop_repeats, sql.STREAM_DROP_REPEATS_SQL),
    ("stream_validate_arrivals", jobs.stream_validate_arrivals, sql.STREAM_VALIDATE_ARRIVALS_SQL),
    ("stream_temperature_partitions", jobs.stream_temperature_partitions, sql.STREAM_TEMPERATURE_PARTITIONS_SQL),
    ("full_warehouse_load", jobs.full_warehouse_load, sql.WAREHOUSE_ROW_COUNTS_SQL),
    ("custom_warehouse_query", jobs.custom_warehouse_query, sql.ARRIVALS_PER_STATE_NAME_SQL),
    ("parse_format_labels", jobs.parse_format_labels, sql.PARSE_FORMAT_LABELS_SQL),
    ("label_revision_diff", jobs.label_revision_diff, sql.LABEL_REVISION_DIFF_SQL),
    ("required_columns_check", jobs.required_columns_check, sql.REQUIRED_COLUMNS_CHECK_SQL),
    ("export_csv_with_header", jobs.export_csv_with_header, sql.EXPORTED_AIRPORTS_SQL),
    ("incremental_month_load", jobs.incremental_month_load, sql.ARRIVALS_PER_MONTH_PARTITION_SQL),
    ("resume_full_load", jobs.resume_full_load, sql.WAREHOUSE_ROW_COUNTS_SQL),
    ("warehouse_key_report", jobs.warehouse_key_report, sql.WAREHOUSE_KEY_REPORT_SQL),
    ("stream_upsert_arrivals", jobs.stream_upsert_arrivals, sql.UPSERT_ARRIVALS_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, sf001, name, job, statement):
    assert_same(job(spark, sf001), duck(sf001), statement)


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement_on_odd_rows(spark, odd, name, job, statement):
    assert_same(job(spark, odd), duck(odd), statement)
