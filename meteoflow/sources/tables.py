"""Parquet tables of the feed, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow import schemas
from meteoflow.sources import files


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the feed from ``data_dir`` with its declared schema.

    The scan is lazy: Catalyst prunes unused columns and pushes filters into the
    Parquet reader, so callers select only what they need.
    """
    schema = schemas.BY_NAME.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored readings table (``weather_data``)."""
    return read_table(spark, data_dir, "weather_data")


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table of ``data_dir`` as a stream of appended files.

    A table stored as a single ``name.parquet`` file is picked out of its folder
    with a glob filter; a table stored as a folder of files is read whole.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schemas.BY_NAME[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if files.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
