"""Watch for messages that were sent but did not reach the topic in time.

Both sides come as one stream. Arrivals are kept as the first and last time per content and
span of time as long as the wait: a sent message arrived in time if the last arrival in its
own span is not before it, or the first one in the next span is not too late. So the state
does not grow with repeated messages, and holds nothing older than what can still be judged.
Messages whose wait is not over at the end of a run are judged when the result is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meteoflow.functions.timecols import micros_to_ntz, ntz_micros
from meteoflow.sources import files

CONTENT = [T.StructField("CityName", T.StringType()), T.StructField("Temperature", T.DoubleType()),
           T.StructField("Humidity", T.IntegerType()), T.StructField("CreationTime", T.StringType())]
_FIELDS = [f.name for f in CONTENT]
SENT = T.StructType([T.StructField("request_id", T.LongType()), *CONTENT, T.StructField("at", T.LongType())])
ARRIVED = T.StructType([*CONTENT, *(T.StructField(n, T.LongType()) for n in ("span", "first", "last"))])
CLOCKS = T.StructType([T.StructField("sent", T.LongType()), T.StructField("arrived", T.LongType())])


def events(sent: DataFrame, arrived: DataFrame) -> DataFrame:
    """Sent messages (``request_id``, content, ``sent_at``) and topic messages (content, ``broker_time``) as one frame.

    Times are zoneless. A topic message has no ``request_id``.
    """
    return sent.select("request_id", *_FIELDS, ntz_micros("sent_at").alias("at"), F.lit(True).alias("is_sent")).unionByName(
        arrived.select(F.lit(None).cast("long").alias("request_id"), *_FIELDS, ntz_micros("broker_time").alias("at"),
                       F.lit(False).alias("is_sent")))


def _undelivered(sent: DataFrame, arrived: DataFrame, wait: int) -> DataFrame:
    """Sent messages without an arrival of equal content within ``wait``; nulls equal each other."""
    rows = sent.withColumn("span", F.floor(F.col("at") / wait))
    for later, in_time in ((0, lambda a: a["last"] >= rows["at"]), (1, lambda a: a["first"] <= rows["at"] + wait)):
        near = arrived.select(F.struct(*_FIELDS).alias("content"), (F.col("span") - later).alias("span"), "first", "last")
        same: Column = rows["span"] == near["span"]
        for c in _FIELDS:
            same = same & rows[c].eqNullSafe(near["content"][c])
        rows = rows.join(near, same & in_time(near), "left_anti")
    return rows.select(*SENT.names)


def _state(spark: SparkSession, out_dir: str, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    return files.latest_batch(spark, f"{out_dir}/recent/{name}", schema, before)


def find_lost_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str, wait: int) -> None:
    """Judge what one micro-batch settles. A replayed batch replaces what it wrote before."""
    batch = batch.persist()
    try:
        clocks = _state(spark, out_dir, "clocks", CLOCKS, batch_id).unionByName(
            batch.select(F.when(F.col("is_sent"), F.col("at")).alias("sent"),
                         F.when(~F.col("is_sent"), F.col("at")).alias("arrived"))).agg(
            F.max("sent").alias("sent"), F.max("arrived").alias("arrived"))
        sent_until, arrived_until = clocks.first()
        # The side that lags behind sets the clock.
        now = min(sent_until, arrived_until) if sent_until is not None and arrived_until is not None else None
        arrived = _state(spark, out_dir, "arrived", ARRIVED, batch_id).unionByName(batch.where("NOT is_sent").select(
            *_FIELDS, F.floor(F.col("at") / wait).alias("span"), F.col("at").alias("first"), F.col("at").alias("last"))
        ).groupBy(*_FIELDS, "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        waiting = _undelivered(_state(spark, out_dir, "sent", SENT, batch_id).unionByName(
            batch.where("is_sent").select(*SENT.names)), arrived, wait).persist()
        over = F.lit(False) if now is None else F.col("at") + wait < now - wait
        files.replace_partitions(waiting.where(over).withColumn("batch", F.lit(batch_id).cast("long")),
                                 f"{out_dir}/lost", ["batch"])
        recent = arrived if now is None else arrived.where((F.col("span") + 1) * wait > now - wait)
        for name, rows in (("sent", waiting.where(~over)), ("arrived", recent), ("clocks", clocks)):
            rows.write.mode("overwrite").parquet(f"{out_dir}/recent/{name}/batch={batch_id}")
        waiting.unpersist()
    finally:
        batch.unpersist()


def start_find_lost(stream: DataFrame, out_dir: str, checkpoint: str, wait_seconds: int = 3600,
                    available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Append messages that did not arrive within ``wait_seconds`` to ``out_dir/lost``; ``stream`` comes from :func:`events`."""
    spark, written = stream.sparkSession, []

    def process(batch: DataFrame, batch_id: int) -> None:
        find_lost_batch(spark, batch, batch_id, out_dir, wait_seconds * 1_000_000)
        written.append([f"{out_dir}/recent/{name}/batch={batch_id}" for name in ("sent", "arrived", "clocks")])
        while len(written) > 2:  # a replayed batch needs the state of the one before
            for path in written.pop(0):
                files.delete_own(spark, path)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def lost_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """All messages lost as of now, should both streams end here."""
    settled = files.read(spark, f"{out_dir}/lost", T.StructType([*SENT.fields, T.StructField("batch", T.LongType())]))
    rows = settled.select(*SENT.names).unionByName(_state(spark, out_dir, "sent", SENT))
    return rows.select("request_id", *_FIELDS, micros_to_ntz("at").alias("sent_at"))
