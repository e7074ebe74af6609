"""Streaming jobs run to completion over what the topic (or landed responses) hold now.

Each job reads its source as a stream, runs with ``availableNow`` and a fresh
checkpoint under ``spark.checkpoint.dir``, and returns the table it maintains.
"""

from __future__ import annotations

from threading import Event

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions.timecols import ntz_micros
from meteoflow.plans import responses as response_plans
from meteoflow.plans import topic as topic_plans
from meteoflow.session import new_work_dir
from meteoflow.sources import files
from meteoflow.sources.tables import stream_table
from meteoflow.streaming import jobs as J
from meteoflow.streaming.polling import RoundTransport, read_answers, start_polling
from meteoflow.streaming.retries import start_drop_retries, without_retries


def _topic(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, data_dir, "topic_records", max_files)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_poll(spark: SparkSession, keys: DataFrame, transport: RoundTransport, work: str, rounds: int = 1,
                interval: str = "0 seconds", url: Column | None = None, questions: int = 0) -> DataFrame:
    """Poll an API that runs out of answers until it has none left; returns all answers with their reject reason.

    Called again with the same folder, it goes on behind the last committed rounds. A batch asks
    ``rounds`` rounds, or more if few keys are left, up to about ``questions`` questions.
    """
    ended = Event()
    query = start_polling(spark, lambda: keys, transport, work, f"{work}/checkpoint", rounds, interval, url=url,
                          on_end=ended.set, questions=questions)
    while not ended.wait(0.2) and query.isActive:
        pass
    if ended.is_set():
        query.stop()
    elif query.exception() is not None:
        raise query.exception()
    return read_answers(spark, work)


def stream_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Continuously ingest the topic into the readings table; returns the table."""
    w = work or new_work_dir(spark, "stream_ingest")
    _await(J.start_ingest(_topic(spark, data_dir), f"{w}/readings", f"{w}/quarantine", f"{w}/checkpoint",
                          available_now=True))
    return J.read_ingested(spark, f"{w}/readings")


def live_summary(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per-city summary maintained from the topic stream; returns the latest snapshot."""
    w = work or new_work_dir(spark, "live_summary")
    _await(J.start_live_summary(_topic(spark, data_dir), f"{w}/summary", f"{w}/checkpoint", available_now=True))
    return J.latest_snapshot(spark, f"{w}/summary", J.LIVE_SUMMARY_SCHEMA)


def stream_reject_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    w = work or new_work_dir(spark, "stream_reject_counts")
    _await(J.start_snapshot_query(J.reject_counts_frame(_topic(spark, data_dir)), f"{w}/counts",
                                  f"{w}/checkpoint", "complete", available_now=True))
    return J.latest_snapshot(spark, f"{w}/counts", J.REJECT_COUNTS_SCHEMA)


def stream_hourly_city_stats(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    w = work or new_work_dir(spark, "stream_hourly_city_stats")
    # Week number since 1970, computed without the session time zone.
    bucket = F.floor(ntz_micros("window_start") / F.lit(7 * 86_400 * 1_000_000)).cast("string")
    _await(J.start_keyed_updates(J.hourly_city_stats_frame(_topic(spark, data_dir)), f"{w}/stats",
                                 ["CityName", "window_start"], bucket, f"{w}/checkpoint", J.HOURLY_SCHEMA,
                                 available_now=True))
    return files.read(spark, f"{w}/stats", J.HOURLY_SCHEMA).select(*J.HOURLY_SCHEMA.fieldNames())


def stream_current_conditions(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    w = work or new_work_dir(spark, "stream_current_conditions")
    _await(J.start_small_state_updates(J.current_conditions_frame(_topic(spark, data_dir)), f"{w}/current",
                                       ["CityName"], f"{w}/checkpoint", J.CURRENT_SCHEMA, available_now=True))
    return files.read_current(spark, f"{w}/current", J.CURRENT_SCHEMA)


def stream_dedupe(spark: SparkSession, data_dir: str, work: str | None = None, buckets: int = 16) -> DataFrame:
    w = work or new_work_dir(spark, "stream_dedupe")
    bucket = F.pmod(F.xxhash64("value"), F.lit(buckets))
    _await(J.start_keyed_updates(J.first_copies_frame(_topic(spark, data_dir)), f"{w}/first", ["value"], bucket,
                                 f"{w}/checkpoint", J.DEDUPE_SCHEMA, available_now=True))
    return files.read(spark, f"{w}/first", J.DEDUPE_SCHEMA).select(*J.DEDUPE_SCHEMA.fieldNames())


def stream_dedupe_watermarked(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The topic without producer retries, told by the values of the last ten minutes only."""
    w = work or new_work_dir(spark, "stream_dedupe_watermarked")
    _await(start_drop_retries(_topic(spark, data_dir), w, f"{w}/checkpoint", available_now=True))
    return without_retries(spark, w)


def stream_lag_alerts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    w = work or new_work_dir(spark, "stream_lag_alerts")
    _await(J.start_append(J.lag_alerts_frame(_topic(spark, data_dir)), f"{w}/alerts", f"{w}/checkpoint",
                          available_now=True))
    return spark.read.parquet(f"{w}/alerts")


def stream_windowed_with_watermark(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    w = work or new_work_dir(spark, "stream_windowed_with_watermark")
    _await(J.start_append(J.windowed_stats_frame(_topic(spark, data_dir)), f"{w}/windows", f"{w}/checkpoint",
                          available_now=True))
    return spark.read.parquet(f"{w}/windows")


def stream_publish_readings(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    w = work or new_work_dir(spark, "stream_publish_readings")
    responses = stream_table(spark, data_dir, "api_responses")
    _await(J.start_publish(responses, f"{w}/out", f"{w}/checkpoint", available_now=True))
    return J.read_published(spark, f"{w}/out")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# the final table each stream above maintains; the tests compare the jobs with it.

STREAM_INGEST_SQL = topic_plans.INGEST_TOPIC_SQL

STREAM_REJECT_COUNTS_SQL = topic_plans._DECODED + """
SELECT "partition", coalesce(reason, 'accepted') AS reason, count(*) AS records FROM decoded GROUP BY 1, 2
"""

STREAM_LAG_ALERTS_SQL = topic_plans._DECODED + """
SELECT topic, "partition", "offset", CityName, CreationTime,
       (epoch_us("timestamp") - epoch_us(CreationTime)) / 1e6 AS lag_seconds
FROM decoded
WHERE reason IS NULL AND CreationTime IS NOT NULL AND (epoch_us("timestamp") - epoch_us(CreationTime)) / 1e6 > 600
"""

LIVE_SUMMARY_SQL = topic_plans._DECODED + """
, c AS (SELECT CityName, Temperature AS t, Temperature - 273.15 AS c, ((Temperature * 9) / 5) - 459.67 AS f,
               Humidity FROM decoded WHERE reason IS NULL)
SELECT CityName, count(t) AS item_count, max(t) AS max_kelvin, min(t) AS min_kelvin,
       coalesce(sum(c) FILTER (WHERE c >= 0), 0) AS pos_sum_c, coalesce(sum(c) FILTER (WHERE c < 0), 0) AS neg_sum_c,
       coalesce(sum(f) FILTER (WHERE f >= 0), 0) AS pos_sum_f, coalesce(sum(f) FILTER (WHERE f < 0), 0) AS neg_sum_f,
       CAST(coalesce(sum(Humidity), 0) AS BIGINT) AS humidity_sum
FROM c GROUP BY CityName
"""

STREAM_HOURLY_CITY_STATS_SQL = topic_plans._DECODED + """
SELECT CityName, date_trunc('hour', CreationTime) AS window_start, count(*) AS readings,
       count(Temperature) AS temp_readings, min(Temperature) AS min_k, max(Temperature) AS max_k,
       avg(Temperature) AS mean_k
FROM decoded WHERE reason IS NULL AND CityName IS NOT NULL AND CreationTime IS NOT NULL GROUP BY 1, 2
"""

STREAM_CURRENT_CONDITIONS_SQL = topic_plans._DECODED + """
SELECT CityName, Temperature, Humidity, CreationTime, "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY CityName
                               ORDER BY CreationTime DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM decoded WHERE reason IS NULL AND CityName IS NOT NULL AND CreationTime IS NOT NULL)
WHERE rn = 1
"""

STREAM_DEDUPE_SQL = """
SELECT topic, "partition", "offset", value FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM topic_records WHERE value IS NOT NULL)
WHERE rn = 1
"""

STREAM_PUBLISH_READINGS_SQL = response_plans.PUBLISH_READINGS_SQL
