"""Each job against its reference SQL run by DuckDB, on regular and on odd data."""

from __future__ import annotations

import pytest

from meteoflow.plans import dashboard as D
from meteoflow.plans import readings as R
from meteoflow.plans import responses as RSP
from meteoflow.plans import streams as ST
from meteoflow.plans import topic as TP
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("table_scan", D.table_scan, D.TABLE_SCAN_SQL),
    ("convert_units", D.convert_units, D.CONVERT_UNITS_SQL),
    ("dashboard_headline", D.dashboard_headline, D.DASHBOARD_HEADLINE_SQL),
    ("headline_over_events", D.headline_over_events, D.HEADLINE_OVER_EVENTS_SQL),
    ("temperature_by_city", D.temperature_by_city, D.TEMPERATURE_BY_CITY_SQL),
    ("humidity_by_city", D.humidity_by_city, D.HUMIDITY_BY_CITY_SQL),
    ("city_domain", D.city_domain, D.CITY_DOMAIN_SQL),
    ("stack_segments", D.stack_segments, D.STACK_SEGMENTS_SQL),
    ("temperature_series", D.temperature_series, D.TEMPERATURE_SERIES_SQL),
    ("daily_city_stats", R.daily_city_stats, R.DAILY_CITY_STATS_SQL),
    ("hourly_city_rollup", R.hourly_city_rollup, R.HOURLY_CITY_ROLLUP_SQL),
    ("moving_average_temperature", R.moving_average_temperature, R.MOVING_AVERAGE_TEMPERATURE_SQL),
    ("temperature_change", R.temperature_change, R.TEMPERATURE_CHANGE_SQL),
    ("feed_gaps", R.feed_gaps, R.FEED_GAPS_SQL),
    ("resample_hourly", R.resample_hourly, R.RESAMPLE_HOURLY_SQL),
    ("city_extremes", R.city_extremes, R.CITY_EXTREMES_SQL),
    ("top_hottest_readings", R.top_hottest_readings, R.TOP_HOTTEST_READINGS_SQL),
    ("humidity_histogram", R.humidity_histogram, R.HUMIDITY_HISTOGRAM_SQL),
    ("plausibility_flags", R.plausibility_flags, R.PLAUSIBILITY_FLAGS_SQL),
    ("late_readings", R.late_readings, R.LATE_READINGS_SQL),
    ("stale_cities", R.stale_cities, R.STALE_CITIES_SQL),
    ("current_conditions", R.current_conditions, R.CURRENT_CONDITIONS_SQL),
    ("dedupe_readings", R.dedupe_readings, R.DEDUPE_READINGS_SQL),
    ("export_daily_folders", R.export_daily_folders, R.EXPORT_DAILY_FOLDERS_SQL),
    ("temp_humidity_regression", R.temp_humidity_regression, R.TEMP_HUMIDITY_REGRESSION_SQL),
    ("fill_missing_temperatures", R.fill_missing_temperatures, R.FILL_MISSING_TEMPERATURES_SQL),
    ("temperature_outliers", R.temperature_outliers, R.TEMPERATURE_OUTLIERS_SQL),
    ("partition_balance", TP.partition_balance, TP.PARTITION_BALANCE_SQL),
    ("assign_ids", TP.assign_ids, TP.ASSIGN_IDS_SQL),
    ("offset_gaps", TP.offset_gaps, TP.OFFSET_GAPS_SQL),
    ("duplicate_messages", TP.duplicate_messages, TP.DUPLICATE_MESSAGES_SQL),
    ("first_messages", TP.first_messages, TP.FIRST_MESSAGES_SQL),
    ("split_rejects", TP.split_rejects, TP.SPLIT_REJECTS_SQL),
    ("ingest_topic", TP.ingest_topic, TP.INGEST_TOPIC_SQL),
    ("reject_summary", TP.reject_summary, TP.REJECT_SUMMARY_SQL),
    ("throughput_per_minute", TP.throughput_per_minute, TP.THROUGHPUT_PER_MINUTE_SQL),
    ("future_stamped_messages", TP.future_stamped_messages, TP.FUTURE_STAMPED_MESSAGES_SQL),
    ("delivery_lag_by_city", TP.delivery_lag_by_city, TP.DELIVERY_LAG_BY_CITY_SQL),
    ("heavy_hitter_cities", TP.heavy_hitter_cities, TP.HEAVY_HITTER_CITIES_SQL),
    ("topic_table_reconcile", TP.topic_table_reconcile, TP.TOPIC_TABLE_RECONCILE_SQL),
    ("upsert_by_source_position", TP.upsert_by_source_position, TP.UPSERT_BY_SOURCE_POSITION_SQL),
    ("stream_ingest", ST.stream_ingest, ST.STREAM_INGEST_SQL),
    ("stream_reject_counts", ST.stream_reject_counts, ST.STREAM_REJECT_COUNTS_SQL),
    ("stream_lag_alerts", ST.stream_lag_alerts, ST.STREAM_LAG_ALERTS_SQL),
    ("live_summary", ST.live_summary, ST.LIVE_SUMMARY_SQL),
    ("stream_hourly_city_stats", ST.stream_hourly_city_stats, ST.STREAM_HOURLY_CITY_STATS_SQL),
    ("stream_current_conditions", ST.stream_current_conditions, ST.STREAM_CURRENT_CONDITIONS_SQL),
    ("stream_dedupe", ST.stream_dedupe, ST.STREAM_DEDUPE_SQL),
    ("stream_publish_readings", ST.stream_publish_readings, ST.STREAM_PUBLISH_READINGS_SQL),
    ("decode_by_name", TP.decode_by_name, TP.DECODE_BY_NAME_SQL),
    ("classify_responses", RSP.classify_responses, RSP.CLASSIFY_RESPONSES_SQL),
    ("api_error_rates", RSP.api_error_rates, RSP.API_ERROR_RATES_SQL),
    ("key_coverage", RSP.key_coverage, RSP.KEY_COVERAGE_SQL),
    ("condition_counts", RSP.condition_counts, RSP.CONDITION_COUNTS_SQL),
    ("retry_outcomes", RSP.retry_outcomes, RSP.RETRY_OUTCOMES_SQL),
    ("publish_readings", RSP.publish_readings, RSP.PUBLISH_READINGS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    actual = job(spark, data_dir)
    expected_rel = duck(data_dir).execute(sql)
    expected_cols = [d[0] for d in expected_rel.description]
    assert actual.columns == expected_cols, f"{name}: columns {actual.columns} vs {expected_cols}"
    assert_same_rows([tuple(r) for r in actual.collect()], expected_rel.fetchall(), label=f"{name}/{which}")
