"""Jobs over the producers' and consumers' log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators import logs as L
from meteoflow.session import new_work_dir
from meteoflow.sources import files
from meteoflow.sources.tables import read_table


def replay_send_log(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Recover logged sent messages as typed rows and write them to a table.

    ``<out>/lines`` holds the lines by whether they parsed; ``<out>/_unparsed`` holds the count of
    message lines that did not parse.
    """
    path = out_path or new_work_dir(spark, "replay_send_log")
    parsed = L.sent_messages(read_table(spark, data_dir, "log_lines"))
    parsed.write.mode("overwrite").partitionBy("parsed").parquet(f"{path}/lines")
    lines = files.read(spark, f"{path}/lines", parsed.schema)
    lines.agg(F.count(F.when(~F.col("parsed"), 1)).alias("unparsed_lines")).write.mode("overwrite").parquet(
        f"{path}/_unparsed")
    return lines.where("parsed").drop("parsed")


def log_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.log_error_summary(read_table(spark, data_dir, "log_lines"))
