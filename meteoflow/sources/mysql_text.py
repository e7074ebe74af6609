"""Readings as text files in the default format of MySQL's LOAD DATA.

For clusters that cannot connect to the database: fields are separated by tabs, rows by line
feeds, nothing is quoted, and a backslash escapes what would break a field. Load them with
``LOAD DATA INFILE '...' INTO TABLE weather_data CHARACTER SET utf8mb4``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_INT = 2_147_483_647
MAX_NAME = 255
# Characters that need an escape, the backslash itself first.
ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r", "\0": "\\0", "\x1a": "\\Z"}
NULL = "\\N"


def _escaped(text: Column) -> Column:
    for char, escape in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(escape))
    return text


def lines(readings: DataFrame) -> DataFrame:
    """``id``, ``line`` and ``reason`` per reading.

    ``reason`` names the first column whose value the table cannot hold; such rows have no
    line. NaN is written as NULL, fractions of a second are cut.
    """
    temperature = F.when(~F.isnan("Temperature"), F.col("Temperature"))
    reason = (F.when(~F.col("id").between(1, MAX_INT), "id")
              .when(F.char_length("CityName") > MAX_NAME, "CityName")
              .when(F.abs(temperature) == float("inf"), "Temperature")
              .when(~F.year("CreationTime").between(1000, 9999), "CreationTime"))
    fields = [F.col("id").cast("string"), _escaped(F.col("CityName")), temperature.cast("string"),
              F.col("Humidity").cast("string"), F.left(F.col("CreationTime").cast("string"), F.lit(19))]
    line = F.concat_ws("\t", *(F.coalesce(f, F.lit(NULL)) for f in fields))
    return readings.select("id", F.when(reason.isNull(), line).alias("line"), reason.alias("reason"))


def write_files(readings: DataFrame, path: str) -> DataFrame:
    """Write ``path/lines`` (text) and ``path/rejected`` (Parquet, with reason), replacing earlier files there."""
    rows = lines(readings)
    rows.where("line IS NOT NULL").select("line").write.mode("overwrite").text(f"{path}/lines")
    bad = readings.join(rows.where("reason IS NOT NULL").select("id", "reason"), "id")
    bad.write.mode("overwrite").parquet(f"{path}/rejected")
    return rows
