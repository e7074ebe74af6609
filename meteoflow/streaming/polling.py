"""The producer as an endless stream: rounds of questions to the weather API.

Spark's micro-batch clock drives the rounds and its checkpoint remembers them: a batch asks the
rounds that follow those of the batch before it. The answers of a batch are landed as one
partition before anything reads them. After a restart Spark repeats the batch that was not
committed; answers that had landed by then are not asked for again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meteoflow.functions.names import request_url
from meteoflow.operators import messages as MSG
from meteoflow.operators import responses as RS
from meteoflow.sources import files
from meteoflow.streaming.jobs import publish_batch

# Takes a request address and the round; returns (status, body), or None if the API has
# nothing further for it. It raises on timeout or connection failure.
RoundTransport = Callable[[str, int], tuple | None]

ANSWERS = T.StructType([
    T.StructField("city_id", T.LongType()), T.StructField("round", T.LongType()), T.StructField("city", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("ended", T.BooleanType())])
# Per key ever asked: whether the API has nothing further for it, its last fetch time, number of answers and last round.
PROGRESS = T.StructType([T.StructField("city_id", T.LongType()), T.StructField("ended", T.BooleanType()),
                         T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("answers", T.LongType()),
                         T.StructField("round", T.LongType())])
ANSWERS_AT_ONCE = 256


def _asker(transport: RoundTransport, first: int, last: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def answers(city_id: int, city: str, url: str, before: dt.datetime) -> Iterator[tuple]:
        before = dt.datetime.min if pd.isna(before) else before
        for n in range(first, last + 1):
            try:
                answer = transport(url, n)
            except Exception:
                answer = None, None
            before = max(before, dt.datetime.now())  # clocks differ and may be set back
            yield city_id, n, city, *(answer or (None, None)), before, answer is None
            if answer is None:
                return

    def frame(rows: list) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=ANSWERS.names).astype({"status": "Int32"})

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for key in zip(batch["city_id"], batch["city"], batch["url"], batch["fetched_at"]):
                for row in answers(*key):
                    rows.append(row)
                    if len(rows) == ANSWERS_AT_ONCE:
                        yield frame(rows)
                        rows = []
        if rows:
            yield frame(rows)

    return ask


def poll_batch(spark: SparkSession, keys: DataFrame, transport: RoundTransport, batch_id: int, out_dir: str,
               rounds: int = 1, partitions: int = 8, questions: int = 0) -> bool:
    """Ask the rounds of one micro-batch, land the answers and publish them; false if no key was left to ask.

    ``keys`` has ``city_id, city, url``. A key that the API had nothing further for is not asked again.
    A batch has ``rounds`` rounds, or more if few keys are left, up to about ``questions`` questions.
    """
    before = files.read(spark, f"{out_dir}/progress/batch={batch_id - 1}", PROGRESS)
    left = keys.join(before, "city_id", "left").where("ended IS NOT TRUE").select("city_id", "city", "url", "fetched_at")
    path = f"{out_dir}/answers/batch={batch_id}"
    some = left.count()
    # Progress written before it noted rounds has the same number of them in every batch.
    earlier, last = before.agg(F.coalesce(F.sum("answers"), F.lit(0)),
                               F.coalesce(F.max("round"), F.lit(batch_id * rounds))).first()
    if some and not files.exists(spark, path):
        asked = left.repartition(partitions).mapInPandas(
            _asker(transport, last + 1, last + max(rounds, questions // some)), ANSWERS)
        files.replace_partitions(asked.withColumn("batch", F.lit(batch_id).cast("long")), f"{out_dir}/answers", ["batch"])
    landed = files.read(spark, path, ANSWERS)
    if some:
        publish_batch(spark, MSG.assign_dense_ids(landed.where("NOT ended"), earlier, order=("round", "city_id"), out="request_id"),
                      batch_id, out_dir)
    now = landed.select("city_id", "ended", "fetched_at", F.when(F.col("ended"), 0).otherwise(1).alias("answers"), "round")
    before.unionByName(now).groupBy("city_id").agg(
        F.max("ended").alias("ended"), F.max("fetched_at").alias("fetched_at"), F.sum("answers").alias("answers"),
        F.max("round").alias("round")).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/progress/batch={batch_id}")
    return some > 0


def start_polling(spark: SparkSession, keys: Callable[[], DataFrame], transport: RoundTransport, out_dir: str,
                  checkpoint: str, rounds: int = 1, interval: str = "15 seconds", partitions: int = 8,
                  url: Column | None = None, on_end: Callable[[], None] = lambda: None,
                  questions: int = 0) -> StreamingQuery:
    """Ask the weather API for every key, ``rounds`` times per ``interval``, and publish the usable answers.

    To catch up with an API that holds many answers, ``questions`` lets a batch ask more rounds while
    few keys are left, up to about that many questions.

    ``keys`` is called for every micro-batch, so changes of the configured keys take effect. ``on_end``
    is called when the API has nothing further for any key; a live API never gets there.
    """
    address = request_url("city") if url is None else url

    def process(_: DataFrame, batch_id: int) -> None:
        if not poll_batch(spark, keys().select("city_id", "city", address.alias("url")), transport, batch_id, out_dir,
                          rounds, partitions, questions):
            on_end()

    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    return clock.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(
        processingTime=interval).start()


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every landed answer as ``city_id, round, city, status, body, fetched_at, reason``."""
    landed = files.read(spark, f"{out_dir}/answers", ANSWERS).where("NOT ended")
    return RS.classify(landed).select("city_id", "round", "city", "status", "body", "fetched_at", "reason")
