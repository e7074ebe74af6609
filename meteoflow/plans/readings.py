"""Per-city statistics, series and quality reports over the stored readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow import schemas
from meteoflow.operators import models as M
from meteoflow.operators import readings as R
from meteoflow.session import new_work_dir
from meteoflow.sources import files
from meteoflow.sources.tables import readings


def daily_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_city_stats(readings(spark, data_dir))


def hourly_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_city_rollup(readings(spark, data_dir))


def moving_average_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.moving_average_temperature(readings(spark, data_dir))


def temperature_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.temperature_change(readings(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.feed_gaps(readings(spark, data_dir))


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.resample_hourly(readings(spark, data_dir))


def city_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.city_extremes(readings(spark, data_dir))


def top_hottest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_hottest(readings(spark, data_dir), 10)


def humidity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.humidity_histogram(readings(spark, data_dir))


def approx_distinct_cities_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_cities_daily(readings(spark, data_dir))


def approx_temperature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_quartiles(readings(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 42) -> DataFrame:
    return R.stratified_sample(readings(spark, data_dir), k, seed)


def temp_humidity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.temp_humidity_regression(readings(spark, data_dir))


def city_climate_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return M.climate_clusters(readings(spark, data_dir), k)


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.temperature_forecast(readings(spark, data_dir))


def fill_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fill_missing_temperatures(readings(spark, data_dir))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.temperature_outliers(readings(spark, data_dir))


def plausibility_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.plausibility_flags(readings(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_readings(readings(spark, data_dir))


def stale_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stale_cities(readings(spark, data_dir))


CURRENT_SCHEMA = T.StructType([schemas.READINGS[c] for c in
                               ("CityName", "id", "Temperature", "Humidity", "CreationTime")])


def current_conditions(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Latest reading per city, upserted into a current-state table keyed by city.

    ``state_path`` names the state table; by default a fresh one is made under the
    checkpoint folder. Returns the table's rows after the upsert.
    """
    path = state_path or new_work_dir(spark, "current_conditions")
    latest = R.latest_per_city(readings(spark, data_dir))
    newer = F.struct("CreationTime", "id")
    return files.upsert_snapshot(spark, latest, path, ["CityName"], newer, CURRENT_SCHEMA)


def dedupe_readings(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the readings with replays removed (one row per content, the earliest stored)."""
    path = out_path or new_work_dir(spark, "dedupe_readings")
    R.dedupe_readings(readings(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_daily_folders(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the readings partitioned by day of CreationTime, in few files a day.

    An export replaces the one before it, days without readings now included.
    """
    path = out_path or new_work_dir(spark, "export_daily_folders")
    rows = readings(spark, data_dir).withColumn("day", F.col("CreationTime").cast("date"))
    rows.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "day").parquet(path)
    out = spark.read.parquet(path)
    return out.select("id", "CityName", "Temperature", "Humidity", "CreationTime",
                      F.col("day").cast("date").alias("day"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what each job above returns; the tests compare the jobs with it.

_TIMED = "SELECT * FROM weather_data WHERE CityName IS NOT NULL AND CreationTime IS NOT NULL"

DAILY_CITY_STATS_SQL = f"""
SELECT CityName, CAST(CreationTime AS DATE) AS day, count(*) AS readings, count(Temperature) AS temp_readings,
       min(Temperature - 273.15) AS min_c, max(Temperature - 273.15) AS max_c,
       avg(Temperature - 273.15) AS mean_c, avg(Humidity) AS mean_humidity
FROM ({_TIMED}) GROUP BY 1, 2
"""

HOURLY_CITY_ROLLUP_SQL = f"""
SELECT CASE grouping(CityName, day, hour) WHEN 0 THEN 'hour' WHEN 1 THEN 'day' WHEN 3 THEN 'city' ELSE 'all' END
         AS level,
       CityName, day, hour, count(*) AS readings, avg(Temperature - 273.15) AS mean_c
FROM (SELECT CityName, CAST(CreationTime AS DATE) AS day, CAST(hour(CreationTime) AS INTEGER) AS hour,
             Temperature FROM ({_TIMED}))
GROUP BY ROLLUP (CityName, day, hour)
"""

MOVING_AVERAGE_TEMPERATURE_SQL = f"""
SELECT id, CityName, CreationTime,
       avg(Temperature - 273.15) OVER w AS avg5_c, CAST(count(*) OVER w AS INTEGER) AS window_rows
FROM ({_TIMED}) WHERE Temperature IS NOT NULL
WINDOW w AS (PARTITION BY CityName ORDER BY CreationTime, id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

TEMPERATURE_CHANGE_SQL = f"""
SELECT id, CityName, lag(id) OVER w AS prev_id, Temperature - lag(Temperature) OVER w AS delta_k,
       CAST(epoch(CreationTime) - epoch(lag(CreationTime) OVER w) AS BIGINT) AS gap_seconds
FROM ({_TIMED}) WHERE Temperature IS NOT NULL
WINDOW w AS (PARTITION BY CityName ORDER BY CreationTime, id)
"""

FEED_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT CityName, CreationTime FROM ({_TIMED})),
p AS (SELECT CityName, lag(CreationTime) OVER (PARTITION BY CityName ORDER BY CreationTime) AS gap_start,
             CreationTime AS gap_end FROM t)
SELECT CityName, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM p WHERE epoch(gap_end) - epoch(gap_start) > 3600
"""

RESAMPLE_HOURLY_SQL = f"""
WITH r AS (SELECT *, date_trunc('hour', CreationTime) AS hour FROM ({_TIMED}) WHERE Temperature IS NOT NULL),
last AS (SELECT CityName, hour, Temperature - 273.15 AS c,
                row_number() OVER (PARTITION BY CityName, hour ORDER BY CreationTime DESC, id DESC) AS rn FROM r),
b AS (SELECT CityName, min(hour) AS lo, max(hour) AS hi FROM r GROUP BY 1),
grid AS (SELECT CityName, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM b),
j AS (SELECT g.CityName, g.hour, l.c FROM grid g LEFT JOIN last l ON l.CityName = g.CityName AND l.hour = g.hour
      AND l.rn = 1)
SELECT CityName, hour,
       last_value(c IGNORE NULLS) OVER (PARTITION BY CityName ORDER BY hour
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_c,
       c IS NULL AS filled
FROM j
"""

CITY_EXTREMES_SQL = """
WITH r AS (SELECT * FROM weather_data WHERE CityName IS NOT NULL AND Temperature IS NOT NULL),
hi AS (SELECT CityName, Temperature, id, CreationTime, row_number() OVER (PARTITION BY CityName
         ORDER BY Temperature DESC, CreationTime ASC NULLS LAST, id ASC) AS rn FROM r),
lo AS (SELECT CityName, Temperature, id, CreationTime, row_number() OVER (PARTITION BY CityName
         ORDER BY Temperature ASC, CreationTime ASC NULLS LAST, id ASC) AS rn FROM r)
SELECT hi.CityName, hi.Temperature - 273.15 AS max_c, hi.id AS max_id, hi.CreationTime AS max_at,
       lo.Temperature - 273.15 AS min_c, lo.id AS min_id, lo.CreationTime AS min_at
FROM hi JOIN lo ON hi.CityName = lo.CityName AND hi.rn = 1 AND lo.rn = 1
"""

TOP_HOTTEST_READINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Temperature DESC, id) AS INTEGER) AS rank, id, CityName, Temperature,
       CreationTime
FROM weather_data WHERE Temperature IS NOT NULL AND NOT isnan(Temperature)
ORDER BY Temperature DESC, id LIMIT 10
"""

HUMIDITY_HISTOGRAM_SQL = """
SELECT CityName, CAST(CASE WHEN Humidity < 0 THEN -10 WHEN Humidity > 100 THEN 100 WHEN Humidity = 100 THEN 90
                           ELSE floor(Humidity / 10) * 10 END AS INTEGER) AS band, count(*) AS readings
FROM weather_data WHERE CityName IS NOT NULL AND Humidity IS NOT NULL GROUP BY 1, 2
"""

PLAUSIBILITY_FLAGS_SQL = """
WITH f AS (SELECT *, Temperature IS NOT NULL AND (isnan(Temperature) OR Temperature < 183.15
                                                  OR Temperature > 333.15) AS bt,
                  Humidity IS NOT NULL AND (Humidity < 0 OR Humidity > 100) AS bh FROM weather_data)
SELECT id, CityName, Temperature, Humidity,
       CASE WHEN bt AND bh THEN 'both' WHEN bt THEN 'temperature' ELSE 'humidity' END AS flag
FROM f WHERE bt OR bh
"""

LATE_READINGS_SQL = f"""
WITH n AS (SELECT id, CityName, CreationTime,
                  max(CreationTime) OVER (PARTITION BY CityName ORDER BY id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
           FROM ({_TIMED}))
SELECT id, CityName, CreationTime, newest_before,
       CAST(epoch(newest_before) - epoch(CreationTime) AS BIGINT) AS behind_seconds
FROM n WHERE epoch_us(newest_before) - epoch_us(CreationTime) > 300000000
"""

STALE_CITIES_SQL = f"""
WITH c AS (SELECT CityName, max(CreationTime) AS last_seen FROM ({_TIMED}) GROUP BY 1),
t AS (SELECT max(last_seen) AS latest FROM c)
SELECT CityName, last_seen, CAST(epoch(latest) - epoch(last_seen) AS BIGINT) AS behind_seconds
FROM c, t WHERE epoch_us(latest) - epoch_us(last_seen) > 21600000000
"""

CURRENT_CONDITIONS_SQL = f"""
SELECT CityName, id, Temperature, Humidity, CreationTime FROM (
  SELECT *, row_number() OVER (PARTITION BY CityName ORDER BY CreationTime DESC, id DESC) AS rn FROM ({_TIMED}))
WHERE rn = 1
"""

DEDUPE_READINGS_SQL = """
SELECT id, CityName, Temperature, Humidity, CreationTime, copies FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER w2 AS copies FROM weather_data
  WINDOW w AS (PARTITION BY CityName, Temperature, Humidity, CreationTime ORDER BY id),
         w2 AS (PARTITION BY CityName, Temperature, Humidity, CreationTime))
WHERE rn = 1
"""

EXPORT_DAILY_FOLDERS_SQL = """
SELECT id, CityName, Temperature, Humidity, CreationTime, CAST(CreationTime AS DATE) AS day FROM weather_data
"""

TEMP_HUMIDITY_REGRESSION_SQL = """
WITH r AS (SELECT CityName, Temperature AS x, CAST(Humidity AS DOUBLE) AS y FROM weather_data
           WHERE CityName IS NOT NULL AND Humidity IS NOT NULL AND Temperature IS NOT NULL AND NOT isnan(Temperature))
SELECT CityName, count(*) AS n,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) = 0 THEN avg(y) ELSE regr_intercept(y, x) END AS intercept,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE regr_r2(y, x) END AS r2
FROM r GROUP BY 1
"""

FILL_MISSING_TEMPERATURES_SQL = f"""
WITH r AS (SELECT id, CityName, CreationTime, Temperature, epoch_us(CreationTime) AS m,
                  CASE WHEN Temperature IS NOT NULL AND NOT isnan(Temperature)
                       THEN {{'m': epoch_us(CreationTime), 't': Temperature}} END AS pt
           FROM ({_TIMED})),
n AS (SELECT *, last_value(pt IGNORE NULLS) OVER (PARTITION BY CityName ORDER BY CreationTime, id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b,
                first_value(pt IGNORE NULLS) OVER (PARTITION BY CityName ORDER BY CreationTime, id
                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS a FROM r)
SELECT id, CityName, CreationTime,
       CASE WHEN Temperature IS NULL AND b IS NOT NULL AND a IS NOT NULL THEN
            CASE WHEN a.m = b.m THEN (b.t + a.t) / 2
                 ELSE b.t + (a.t - b.t) * (CAST(m - b.m AS DOUBLE) / CAST(a.m - b.m AS DOUBLE)) END
            ELSE Temperature END AS Temperature,
       Temperature IS NULL AND b IS NOT NULL AND a IS NOT NULL AS filled
FROM n
"""

TEMPERATURE_OUTLIERS_SQL = """
WITH r AS (SELECT id, CityName, Temperature FROM weather_data
           WHERE CityName IS NOT NULL AND Temperature IS NOT NULL AND NOT isnan(Temperature)),
m AS (SELECT CityName, quantile_cont(Temperature, 0.5) AS med FROM r GROUP BY 1),
d AS (SELECT r.*, m.med, abs(r.Temperature - m.med) AS dev FROM r JOIN m USING (CityName)),
a AS (SELECT CityName, quantile_cont(dev, 0.5) AS mad FROM d GROUP BY 1)
SELECT id, CityName, Temperature, med, mad, dev / mad AS score
FROM d JOIN a USING (CityName) WHERE mad > 0 AND dev / mad > 5
"""
