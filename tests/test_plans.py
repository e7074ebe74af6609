"""Physical plans: no row-at-a-time Python, pruned scans, pushed filters, segmented windows."""

from __future__ import annotations

import pytest

from meteoflow.plans import dashboard as D
from meteoflow.plans import logs as LG
from meteoflow.plans import readings as R
from meteoflow.plans import responses as RS
from meteoflow.plans import topic as TP

JOBS = [D.dashboard_headline, D.temperature_by_city, D.stack_segments, D.temperature_series, D.city_domain,
        R.daily_city_stats, R.moving_average_temperature, R.fill_missing_temperatures, R.temperature_outliers,
        R.late_readings, R.stratified_sample, TP.delivery_lag_by_city, TP.offset_gaps, TP.first_messages,
        TP.send_log_vs_topic, RS.retry_outcomes, RS.city_name_reconcile, LG.log_error_summary]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_row_at_a_time_python(spark, sf001, job):
    assert "BatchEvalPython" not in _plan(job(spark, sf001))


SEGMENTED = [(D.stack_segments, "CityName"), (D.temperature_series, "CityName"),
             (R.moving_average_temperature, "CityName"), (R.fill_missing_temperatures, "CityName"),
             (R.late_readings, "CityName"), (TP.offset_gaps, "topic"), (RS.retry_outcomes, "city")]


@pytest.mark.parametrize("job,key", SEGMENTED, ids=[j.__name__ for j, _ in SEGMENTED])
def test_row_level_windows_shuffle_on_key_and_segment(spark, sf001, job, key):
    spark.conf.set("spark.meteoflow.scan.rowsPerSegment", "200")
    try:
        plan = _plan(job(spark, sf001))
    finally:
        spark.conf.unset("spark.meteoflow.scan.rowsPerSegment")
    assert f"hashpartitioning({key}" in plan and "_seg" in plan


def test_keys_that_fit_one_segment_need_no_carry_join(spark, sf001):
    plan = _plan(D.temperature_series(spark, sf001))
    assert "hashpartitioning(CityName" in plan and "Join" not in plan


def test_headline_reads_one_column(spark, sf001):
    plan = _plan(D.dashboard_headline(spark, sf001))
    assert "ReadSchema: struct<Temperature:double>" in plan


def test_series_pushes_null_filters_to_parquet(spark, sf001):
    plan = _plan(D.temperature_series(spark, sf001))
    assert "PushedFilters: [IsNotNull(CreationTime), IsNotNull(CityName)]" in plan


def test_decode_parses_each_value_once(spark, sf001):
    from meteoflow.operators.messages import accepted, decode_records
    from meteoflow.sources.tables import read_table
    df = accepted(decode_records(read_table(spark, sf001, "topic_records")))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
