"""Runs of the whole feed: from the weather API to the topic, and on to the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions.names import request_url
from meteoflow.operators import dashboard as D
from meteoflow.operators import responses as RS
from meteoflow.session import new_work_dir
from meteoflow.sources import files, http
from meteoflow.sources.tables import read_table
from meteoflow.streaming import jobs as J

TOPIC_NAME = "weather.readings"


def completed_runs(spark: SparkSession, out_dir: str) -> int:
    """Runs finished so far. A run is recorded last, so one that broke off is repeated under its number."""
    return len([n for n in files.list_dirs(spark, f"{out_dir}/runs") if n.startswith("batch=")])


def _record_run(spark: SparkSession, out_dir: str, run: int) -> None:
    done = spark.range(1).select(F.current_timestamp().alias("finished_at"), F.lit(run).cast("long").alias("batch"))
    files.replace_partitions(done, f"{out_dir}/runs", ["batch"])


def run_feed(spark: SparkSession, responses: DataFrame, out_dir: str) -> DataFrame:
    """Publish the responses not published yet and store their readings; returns all stored readings.

    Each stage reads what the one before wrote: ``audit``, ``quarantine`` and ``topic``, then
    ``readings`` and ``rejected``. What a run writes lies in partitions of its number, which a
    repetition replaces, so nothing is published or stored twice.
    """
    run = completed_runs(spark, out_dir)
    if run:
        known = spark.read.parquet(f"{out_dir}/audit").where(F.col("batch") < run).select("request_id")
        responses = responses.join(known, "request_id", "left_anti")
    if not responses.isEmpty():
        J.publish_batch(spark, responses, run, out_dir)
        sent = (spark.read.parquet(f"{out_dir}/topic").where(F.col("batch") == run)
                if files.exists(spark, f"{out_dir}/topic/batch={run}") else None)
        if sent is not None:
            # The archive's positions: one partition for every run, request ids as offsets.
            records = sent.select(F.lit(TOPIC_NAME).alias("topic"), F.lit(run).alias("partition"),
                                  F.col("request_id").alias("offset"), F.current_timestamp().alias("timestamp"), "value")
            J.ingest_batch(spark, records, run, f"{out_dir}/readings", f"{out_dir}/rejected", f"{out_dir}/stored")
        _record_run(spark, out_dir, run)
    return J.read_ingested(spark, f"{out_dir}/readings")


def responses_to_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole feed in one run: the dashboard's figures per city, from the landed API responses."""
    out = out_dir or new_work_dir(spark, "responses_to_dashboard")
    return D.city_figures(run_feed(spark, read_table(spark, data_dir, "api_responses"), out))


def poll_round(spark: SparkSession, keys: DataFrame, transport: http.Transport, out_dir: str, partitions: int = 8,
               url: Column | None = None) -> DataFrame:
    """Ask the weather API once for every key, land the answers and publish the usable readings.

    Returns ``city_id, city, status, body, fetched_at, reason``. Answers are landed in
    ``out_dir/answers`` before anything reads them. A round that broke off is completed by
    calling this again with the same folder: keys with a landed answer are not asked again,
    and a completed round asks and publishes nothing.
    """
    address = request_url("city") if url is None else url
    landed = http.ask_once(keys.select("city_id", "city", address.alias("url")), transport, f"{out_dir}/answers", partitions)
    answers = landed.withColumnRenamed("city_id", "request_id")
    if not completed_runs(spark, out_dir):
        J.publish_batch(spark, answers, 0, out_dir)
        _record_run(spark, out_dir, 0)
    return RS.classify(answers).select(F.col("request_id").alias("city_id"), "city", "status", "body", "fetched_at",
                                              "reason")
