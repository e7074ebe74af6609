"""Jobs over an empty readings table or topic return empty results, or the documented defaults."""

from __future__ import annotations

from meteoflow import schemas
from meteoflow.operators import dashboard as D
from meteoflow.operators import messages as MSG
from meteoflow.operators import readings as R
from meteoflow.operators import topic_stats as TS


def test_headline_on_empty_table(spark):
    empty = spark.createDataFrame([], schemas.READINGS)
    rows = {r["units"]: tuple(r)[1:] for r in D.headline(empty).collect()}
    assert rows == {"Celsius": (0, None, None), "Fahrenheit": (0, None, None)}


def test_headline_on_nan_and_null_only(spark):
    import datetime as dt
    rows = [(1, "A", float("nan"), 1, dt.datetime(2024, 1, 1)), (2, "A", None, 1, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, schemas.READINGS)
    got = {r["units"]: tuple(r)[1:] for r in D.headline(df).collect()}
    assert got == {"Celsius": (0, None, None), "Fahrenheit": (0, None, None)}


def test_ordered_and_grouped_jobs_on_empty_table(spark):
    empty = spark.createDataFrame([], schemas.READINGS)
    for job in (D.temperature_bars, D.humidity_bars, D.stack_segments, D.temperature_series, D.city_domain,
                R.moving_average_temperature, R.temperature_change, R.feed_gaps, R.resample_hourly,
                R.fill_missing_temperatures, R.temperature_outliers, R.late_readings, R.stale_cities,
                R.dedupe_readings, R.hourly_city_rollup):
        assert job(empty).count() == 0, job.__name__


def test_topic_jobs_on_empty_topic(spark):
    empty = spark.createDataFrame([], schemas.TOPIC)
    decoded = MSG.decode_records(empty)
    assert MSG.readings_from_records(decoded).count() == 0
    for job in (TS.offset_gaps, TS.duplicate_messages, TS.partition_balance, TS.first_messages):
        assert job(empty).count() == 0, job.__name__
    for job in (TS.delivery_lag_by_city, TS.throughput_per_minute, TS.reject_summary, TS.heavy_hitter_cities):
        assert job(decoded).count() == 0, job.__name__


def test_fahrenheit_keeps_operation_order(spark):
    import datetime as dt
    # 273.15 K is 31.999999999999943 F in this order of operations, shown as 31.
    df = spark.createDataFrame([(1, "A", 273.15, 1, dt.datetime(2024, 1, 1))], schemas.READINGS)
    got = {r["units"]: (r["max_temperature"], r["min_temperature"]) for r in D.headline(df).collect()}
    assert got["Fahrenheit"] == (31, 31) and got["Celsius"] == (0, 0)
    value = D.convert_units(df, "Fahrenheit").first()["Temperature"]
    assert value == ((273.15 * 9) / 5) - 459.67
