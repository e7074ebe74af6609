"""Dashboard datasets over the stored readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions import units as U
from meteoflow.functions.timecols import floor_ntz
from meteoflow.operators import dashboard as D
from meteoflow.operators import history as H
from meteoflow.session import new_work_dir
from meteoflow.sources.tables import read_table, readings


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored reading, all five columns, as stored."""
    return readings(spark, data_dir).select("id", "CityName", "Temperature", "Humidity", "CreationTime")


def convert_units(spark: SparkSession, data_dir: str, units: str = U.CELSIUS) -> DataFrame:
    """The readings with Temperature in ``units`` (Celsius unless 'Fahrenheit')."""
    return D.convert_units(readings(spark, data_dir), units)


def dashboard_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item count and truncated highest/lowest temperature, recomputed over the whole table."""
    return D.headline(readings(spark, data_dir))


# The five city keys the stand-in readings view cycles through, in order.
STAND_IN_CITIES = ("London", "Prague", "Tokyo", "New York", "Mladá Boleslav")


def events_as_readings(events: DataFrame) -> DataFrame:
    """A stand-in readings view over the shared events table.

    Cycles through five cities by event id and maps the event value into a
    Kelvin range that crosses 0 degrees Celsius.
    """
    cities = F.array(*[F.lit(c) for c in STAND_IN_CITIES])
    return events.select(
        (F.col("event_id") + 1).alias("id"),
        F.element_at(cities, (F.pmod(F.col("event_id"), F.lit(5)) + 1).cast("int")).alias("CityName"),
        (F.col("value") / 8 + 265).alias("Temperature"),
        F.get_json_object("props", "$.k").cast("int").alias("Humidity"),
        floor_ntz(F.col("ts").cast("timestamp_ntz"), 1).alias("CreationTime"))


def dashboard_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Headline numbers of the 30 days ending with each day, from stored daily summaries."""
    path = path or f"{new_work_dir(spark, 'dashboard_history')}/days"
    H.summarize_days(readings(spark, data_dir), path)
    return H.headline_of_ranges(spark, path)


def headline_over_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard headline numbers over the events stand-in view."""
    return D.headline(events_as_readings(read_table(spark, data_dir, "events")))


def temperature_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.temperature_bars(readings(spark, data_dir))


def humidity_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.humidity_bars(readings(spark, data_dir))


def city_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.city_domain(readings(spark, data_dir))


def stack_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.stack_segments(readings(spark, data_dir))


def temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.temperature_series(readings(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what each job above returns; the tests compare the jobs with it.

TABLE_SCAN_SQL = """
SELECT id, CityName, Temperature, Humidity, CreationTime FROM weather_data
"""

CONVERT_UNITS_SQL = """
SELECT id, 'Celsius' AS units, CityName, Temperature - 273.15 AS Temperature, Humidity, CreationTime
FROM weather_data
"""

_HEADLINE_OVER = """
WITH usable AS (
  SELECT Temperature AS k FROM {source} WHERE Temperature IS NOT NULL AND NOT isnan(Temperature)
), conv AS (
  SELECT 'Celsius' AS units, k - 273.15 AS v FROM usable
  UNION ALL SELECT 'Fahrenheit', ((k * 9) / 5) - 459.67 FROM usable
), units AS (SELECT unnest(['Celsius', 'Fahrenheit']) AS units)
SELECT u.units, count(c.v) AS item_count, CAST(trunc(max(c.v)) AS BIGINT) AS max_temperature,
       CAST(trunc(min(c.v)) AS BIGINT) AS min_temperature
FROM units u LEFT JOIN conv c ON c.units = u.units GROUP BY u.units
"""

DASHBOARD_HEADLINE_SQL = _HEADLINE_OVER.format(source="weather_data")

HEADLINE_OVER_EVENTS_SQL = _HEADLINE_OVER.format(source="""(
  SELECT event_id + 1 AS id,
         ['London', 'Prague', 'Tokyo', 'New York', 'Mladá Boleslav'][event_id % 5 + 1] AS CityName,
         value / 8 + 265 AS Temperature,
         CAST(json_extract_string(props, '$.k') AS INTEGER) AS Humidity,
         date_trunc('second', ts) AS CreationTime
  FROM events)""")

TEMPERATURE_BY_CITY_SQL = """
WITH r AS (SELECT CityName, Temperature AS k FROM weather_data
           WHERE Temperature IS NOT NULL AND NOT isnan(Temperature)),
v AS (SELECT CityName, 'Celsius' AS units, k - 273.15 AS v FROM r
      UNION ALL SELECT CityName, 'Fahrenheit', ((k * 9) / 5) - 459.67 FROM r)
SELECT CityName, units,
       coalesce(sum(v) FILTER (WHERE v >= 0), 0) AS stack_top,
       coalesce(sum(v) FILTER (WHERE v < 0), 0) AS stack_bottom,
       greatest(max(v), 0) AS overlay_top, least(min(v), 0) AS overlay_bottom
FROM v GROUP BY CityName, units
"""

HUMIDITY_BY_CITY_SQL = """
SELECT CityName,
       CAST(coalesce(sum(Humidity) FILTER (WHERE Humidity >= 0), 0) AS BIGINT) AS stack_top,
       CAST(coalesce(sum(Humidity) FILTER (WHERE Humidity < 0), 0) AS BIGINT) AS stack_bottom,
       greatest(max(Humidity), 0) AS overlay_top, least(min(Humidity), 0) AS overlay_bottom
FROM weather_data WHERE Humidity IS NOT NULL GROUP BY CityName
"""

CITY_DOMAIN_SQL = """
SELECT CityName, CAST(row_number() OVER (ORDER BY CityName) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT CityName FROM weather_data WHERE CityName IS NOT NULL)
"""

STACK_SEGMENTS_SQL = """
WITH r AS (SELECT id, CityName, Temperature AS k FROM weather_data
           WHERE Temperature IS NOT NULL AND NOT isnan(Temperature)),
v AS (SELECT id, CityName, 'Celsius' AS units, k - 273.15 AS v FROM r
      UNION ALL SELECT id, CityName, 'Fahrenheit', ((k * 9) / 5) - 459.67 FROM r),
s AS (SELECT *, sum(v) OVER (PARTITION BY CityName, units, v < 0 ORDER BY id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y_end FROM v)
SELECT id, units, CityName, y_end - v AS y_start, y_end FROM s
"""

TEMPERATURE_SERIES_SQL = """
SELECT id, CityName,
       row_number() OVER (PARTITION BY CityName ORDER BY CreationTime, id) AS seq,
       CreationTime, Temperature - 273.15 AS Temperature
FROM weather_data
WHERE Temperature IS NOT NULL AND NOT isnan(Temperature) AND CreationTime IS NOT NULL AND CityName IS NOT NULL
"""
