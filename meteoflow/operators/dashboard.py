"""The dashboard's datasets over the stored readings table.

Three headline numbers (count, truncated highest and lowest temperature), the
per-city temperature and humidity bars, the bars' stacked segments, the per-city
temperature lines and the city axis. The bars name no aggregate, so they are
extents of stacked or overlaid rows, never averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import units as U
from meteoflow.functions.timecols import ntz_micros
from meteoflow.operators import ordered

UNITS_COLUMN = "units"


def convert_units(readings: DataFrame, units: str = U.CELSIUS) -> DataFrame:
    """Every reading with Temperature converted from Kelvin to ``units``."""
    chosen = U.normalize_units(units)
    return readings.select("id", F.lit(chosen).alias(UNITS_COLUMN), "CityName",
                           U.convert("Temperature", chosen).alias("Temperature"), "Humidity", "CreationTime")


def _units_rows() -> F.Column:
    return F.explode(F.array(*[F.lit(u) for u in U.UNITS])).alias(UNITS_COLUMN)


def headline(readings: DataFrame) -> DataFrame:
    """Item count and truncated max/min temperature, one row per unit.

    Both conversions are increasing functions of Kelvin, so one pass finds the
    Kelvin extremes and converts them; NaN is skipped like NULL.
    """
    k = U.usable("Temperature")
    agg = readings.agg(F.count(k).alias("item_count"), F.max(k).alias("_kmax"), F.min(k).alias("_kmin"))
    rows = agg.select("*", _units_rows())
    return rows.select(
        UNITS_COLUMN, "item_count",
        U.truncate_toward_zero(U.convert_by_column("_kmax", UNITS_COLUMN)).alias("max_temperature"),
        U.truncate_toward_zero(U.convert_by_column("_kmin", UNITS_COLUMN)).alias("min_temperature"))


def temperature_bars(readings: DataFrame) -> DataFrame:
    """Per (city, unit): stacked and overlaid bar extents of the converted temperatures."""
    k = U.usable("Temperature")
    c = U.to_celsius(k)
    f = U.to_fahrenheit(k)
    per_city = readings.where(k.isNotNull()).groupBy("CityName").agg(
        U.exact_sum(F.when(c >= 0, c)).alias("c_top"), U.exact_sum(F.when(c < 0, c)).alias("c_bottom"),
        U.exact_sum(F.when(f >= 0, f)).alias("f_top"), U.exact_sum(F.when(f < 0, f)).alias("f_bottom"),
        F.max(k).alias("_kmax"), F.min(k).alias("_kmin"))
    rows = per_city.select("*", _units_rows())
    is_c = F.col(UNITS_COLUMN) == F.lit(U.CELSIUS)
    zero = F.lit(0.0)
    return rows.select(
        "CityName", UNITS_COLUMN,
        F.coalesce(F.when(is_c, F.col("c_top")).otherwise(F.col("f_top")), zero).alias("stack_top"),
        F.coalesce(F.when(is_c, F.col("c_bottom")).otherwise(F.col("f_bottom")), zero).alias("stack_bottom"),
        F.greatest(U.convert_by_column("_kmax", UNITS_COLUMN), zero).alias("overlay_top"),
        F.least(U.convert_by_column("_kmin", UNITS_COLUMN), zero).alias("overlay_bottom"))


def city_figures(readings: DataFrame) -> DataFrame:
    """Per (city, unit) all the dashboard's figures in one pass: counts, truncated extremes and stacked bars."""
    k, h = U.usable("Temperature"), F.col("Humidity")
    c, f = U.to_celsius(k), U.to_fahrenheit(k)
    bars = {"c_top": (c, c >= 0), "c_bottom": (c, c < 0), "f_top": (f, f >= 0), "f_bottom": (f, f < 0)}
    per_city = readings.groupBy("CityName").agg(
        F.count(F.lit(1)).alias("readings"), F.count(k).alias("item_count"), F.max(k).alias("_kmax"), F.min(k).alias("_kmin"),
        *(F.coalesce(U.exact_sum(F.when(part, v)), F.lit(0.0)).alias(n) for n, (v, part) in bars.items()),
        F.coalesce(F.sum(F.when(h >= 0, h)), F.lit(0)).cast("long").alias("humidity_top"))
    is_c = F.col(UNITS_COLUMN) == F.lit(U.CELSIUS)
    return per_city.select("*", _units_rows()).select(
        "CityName", UNITS_COLUMN, "readings", "item_count",
        U.truncate_toward_zero(U.convert_by_column("_kmax", UNITS_COLUMN)).alias("max_temperature"),
        U.truncate_toward_zero(U.convert_by_column("_kmin", UNITS_COLUMN)).alias("min_temperature"),
        F.when(is_c, F.col("c_top")).otherwise(F.col("f_top")).alias("stack_top"),
        F.when(is_c, F.col("c_bottom")).otherwise(F.col("f_bottom")).alias("stack_bottom"), "humidity_top")


def humidity_bars(readings: DataFrame) -> DataFrame:
    """Per city: stacked and overlaid bar extents of humidity."""
    h = F.col("Humidity")
    return readings.where(h.isNotNull()).groupBy("CityName").agg(
        F.coalesce(F.sum(F.when(h >= 0, h)), F.lit(0)).cast("long").alias("stack_top"),
        F.coalesce(F.sum(F.when(h < 0, h)), F.lit(0)).cast("long").alias("stack_bottom"),
        F.greatest(F.max(h), F.lit(0)).alias("overlay_top"),
        F.least(F.min(h), F.lit(0)).alias("overlay_bottom"))


def stack_segments(readings: DataFrame) -> DataFrame:
    """Start and end of each reading's segment in the stacked bar, per unit.

    Positive and negative values stack separately from 0 in id order within each
    (city, unit, sign); running sums use :mod:`ordered` so a hot city stays parallel.
    """
    k = U.usable("Temperature")
    rows = readings.where(k.isNotNull()).select("id", "CityName", k.alias("_k"), _units_rows())
    rows = rows.withColumn("_v", U.convert_by_column("_k", UNITS_COLUMN)).withColumn("_neg", F.col("_v") < 0)
    summed = ordered.running_sum(rows, ["CityName", UNITS_COLUMN, "_neg"], [F.col("id").asc()], F.col("id"),
                                 F.col("_v"), "y_end")
    return summed.select("id", UNITS_COLUMN, "CityName",
                         (F.col("y_end") - F.col("_v")).alias("y_start"), "y_end")


def temperature_series(readings: DataFrame) -> DataFrame:
    """Each city's Celsius line: every reading, numbered in (CreationTime, id) order."""
    k = U.usable("Temperature")
    rows = readings.where(k.isNotNull() & F.col("CreationTime").isNotNull() & F.col("CityName").isNotNull())
    rows = rows.select("id", "CityName", "CreationTime", U.to_celsius(k).alias("Temperature"))
    numbered = ordered.row_number(rows, ["CityName"], [F.col("CreationTime").asc(), F.col("id").asc()],
                                  ntz_micros("CreationTime"), "seq", tiebreak=F.col("id"))
    return numbered.select("id", "CityName", "seq", "CreationTime", "Temperature")


def city_domain(readings: DataFrame) -> DataFrame:
    """Distinct non-null city names with their 1-based rank in code-point order.

    Spark compares strings by their UTF-8 bytes, which orders them by code point.
    Numbering uses the segmented scan over a prefix of each name's bytes, so even
    a very large set of names is numbered without a single-task global window.
    """
    names = readings.where(F.col("CityName").isNotNull()).select("CityName").distinct()
    numbered = ordered.row_number(names, [], [F.col("CityName").asc()], ordered.string_position(F.col("CityName")),
                                  "ordinal")
    return numbered.select("CityName", F.col("ordinal").cast("int").alias("ordinal"))


def headline_from_summary(summary: DataFrame) -> DataFrame:
    """The headline numbers from the per-city live summary, without rescanning readings.

    Extremes combine across cities and convert afterwards; conversion keeps order.
    """
    agg = summary.agg(F.coalesce(F.sum("item_count"), F.lit(0)).cast("long").alias("item_count"),
                      F.max("max_kelvin").alias("_kmax"), F.min("min_kelvin").alias("_kmin"))
    rows = agg.select("*", _units_rows())
    return rows.select(
        UNITS_COLUMN, "item_count",
        U.truncate_toward_zero(U.convert_by_column("_kmax", UNITS_COLUMN)).alias("max_temperature"),
        U.truncate_toward_zero(U.convert_by_column("_kmin", UNITS_COLUMN)).alias("min_temperature"))


def temperature_bars_from_summary(summary: DataFrame) -> DataFrame:
    """The per-city temperature bars from the live summary (cities with a temperature only)."""
    rows = summary.where(F.col("item_count") > 0).select("*", _units_rows())
    is_c = F.col(UNITS_COLUMN) == F.lit(U.CELSIUS)
    zero = F.lit(0.0)
    return rows.select(
        "CityName", UNITS_COLUMN,
        F.when(is_c, F.col("pos_sum_c")).otherwise(F.col("pos_sum_f")).alias("stack_top"),
        F.when(is_c, F.col("neg_sum_c")).otherwise(F.col("neg_sum_f")).alias("stack_bottom"),
        F.greatest(U.convert_by_column("max_kelvin", UNITS_COLUMN), zero).alias("overlay_top"),
        F.least(U.convert_by_column("min_kelvin", UNITS_COLUMN), zero).alias("overlay_bottom"))
