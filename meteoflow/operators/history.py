"""The dashboard's headline numbers for ranges of days, from small daily summaries.

A day's summary holds its count and extremes, a quantile sketch of its temperatures and a
sketch of its distinct cities. Summaries merge, so any range of days is answered without
reading readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.functions import units as U
from meteoflow.functions.timecols import ntz_date
from meteoflow.sources import files

# The median's rank is off by less than 0.5 % and the number of cities by about 1 %.
QUANTILE_SKETCH, CITY_SKETCH = 800, 14
DAYS = T.StructType([
    T.StructField("item_count", T.LongType()), T.StructField("max_kelvin", T.DoubleType()),
    T.StructField("min_kelvin", T.DoubleType()), T.StructField("temperatures", T.BinaryType()),
    T.StructField("cities", T.BinaryType()), T.StructField("day", T.DateType())])


def summarize_days(readings: DataFrame, path: str, only: DataFrame | None = None) -> None:
    """Write one summary per day of ``readings`` to the table at ``path``, replacing those days.

    After readings of some days were added, pass them as ``only``: the summaries of their days
    are made anew from ``readings``, all others stay. Repeating that changes nothing.
    """
    day = ntz_date("CreationTime")
    rows = readings.where(F.col("CreationTime").isNotNull()).select(
        day.alias("day"), U.usable("Temperature").alias("kelvin"), "CityName")
    if only is not None:
        rows = rows.join(only.select(day.alias("day")).distinct(), "day", "left_semi")
    days = rows.groupBy("day").agg(
        F.count("kelvin").alias("item_count"), F.max("kelvin").alias("max_kelvin"), F.min("kelvin").alias("min_kelvin"),
        F.kll_sketch_agg_double("kelvin", QUANTILE_SKETCH).alias("temperatures"),
        F.hll_sketch_agg("CityName", CITY_SKETCH).alias("cities"))
    files.replace_partitions(days.select(*DAYS.names), path, ["day"])


def ranges_ending_each_day(days: DataFrame, length: int = 30) -> DataFrame:
    """``from_day`` and ``to_day`` of the ``length`` days that end with each day present."""
    return days.select(F.date_sub("day", length - 1).alias("from_day"), F.col("day").alias("to_day"))


def headline_of_ranges(spark: SparkSession, path: str, ranges: DataFrame | None = None) -> DataFrame:
    """Per range and unit the headline numbers, an approximate median and number of cities.

    ``ranges`` has ``from_day`` and ``to_day``; by default the 30 days ending with each day present.
    """
    days = files.read(spark, path, DAYS)
    ranges = ranges_ending_each_day(days) if ranges is None else ranges
    covered = ranges.distinct().withColumn("day", F.explode(F.sequence("from_day", "to_day"))).join(days, "day")
    merged = covered.groupBy("from_day", "to_day").agg(
        F.sum("item_count").alias("item_count"), F.max("max_kelvin").alias("_kmax"), F.min("min_kelvin").alias("_kmin"),
        F.kll_merge_agg_double(F.when(F.col("item_count") > 0, F.col("temperatures")), QUANTILE_SKETCH).alias("_sketch"),
        F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("cities"))
    median = F.when(F.col("item_count") > 0, F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5)))
    rows = merged.withColumn("_median", median).select("*", F.explode(F.array(*map(F.lit, U.UNITS))).alias("units"))
    shown = lambda kelvin: U.convert_by_column(kelvin, "units")
    return rows.select("to_day", "units", "from_day", "item_count",
                       U.truncate_toward_zero(shown("_kmax")).alias("max_temperature"),
                       U.truncate_toward_zero(shown("_kmin")).alias("min_temperature"),
                       shown("_median").alias("median_temperature"), "cities")
