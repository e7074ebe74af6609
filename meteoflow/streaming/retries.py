"""Drop producer retries from an endless topic, remembering recent values only.

A record is dropped if the copy of its value just before it is at most ``horizon`` older.
Records are grouped by value and by spans of time as long as the horizon. Within a span all
copies are that close, so only its first one can pass, and it does if the last copy in the
span before is too old. A group is thus its first position and last time: it merges across
micro-batches and partitions, however often a value repeats.

Groups of recent spans are the state, written with every micro-batch. A span is judged once
records that old are no longer expected, and forgotten when nothing can refer to it. Spans
still open at the end of a run are judged when the result is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meteoflow import schemas
from meteoflow.sources import files

PASSED = T.StructType([schemas.TOPIC[c] for c in ("topic", "partition", "offset", "value")])
_FIRST = T.StructType([schemas.TOPIC[c] for c in ("timestamp", "partition", "offset", "topic")])
GROUPS = T.StructType([schemas.TOPIC["value"], T.StructField("span", T.LongType()), T.StructField("first", _FIRST),
                       T.StructField("last", T.TimestampType()), T.StructField("judged", T.BooleanType())])


def _groups(records: DataFrame, horizon: int) -> DataFrame:
    span = F.floor(F.unix_micros("timestamp") / F.lit(horizon)).alias("span")
    first = F.struct("timestamp", "partition", "offset", "topic").alias("first")
    return records.where(F.col("value").isNotNull()).select(
        "value", span, first, F.col("timestamp").alias("last"), F.lit(False).alias("judged"))


def _passing(groups: DataFrame, wanted: Column, horizon: int) -> DataFrame:
    """First records of the ``wanted`` groups, unless a copy came shortly before."""
    before = groups.select("value", (F.col("span") + 1).alias("span"), F.unix_micros("last").alias("before"))
    apart = F.unix_micros(F.col("first.timestamp")) - F.col("before")
    return groups.where(wanted).join(before, ["value", "span"], "left").where(
        F.col("before").isNull() | (apart > horizon)).select("first.topic", "first.partition", "first.offset", "value")


def recent_groups(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The state after the latest micro-batch."""
    return files.latest_batch(spark, f"{out_dir}/recent", GROUPS, before)


def drop_retries_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str, horizon: int) -> None:
    """Judge what one micro-batch settles. A replayed batch replaces what it wrote before."""
    groups = recent_groups(spark, out_dir, batch_id).unionByName(_groups(batch, horizon)).groupBy("value", "span").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.bool_or("judged").alias("judged")).persist()
    try:
        newest = groups.agg(F.max(F.unix_micros("last"))).first()[0]
        if newest is None:
            return
        end = (F.col("span") + 1) * horizon
        settled = end <= newest - horizon
        number = F.lit(batch_id).cast("long").alias("batch")
        files.replace_partitions(_passing(groups, settled & ~F.col("judged"), horizon).select("*", number),
                                 f"{out_dir}/passed", ["batch"])
        recent = groups.where(end > newest - 2 * horizon).withColumn("judged", F.col("judged") | settled)
        recent.write.mode("overwrite").parquet(f"{out_dir}/recent/batch={batch_id}")
    finally:
        groups.unpersist()


def start_drop_retries(records: DataFrame, out_dir: str, checkpoint: str, horizon_seconds: int = 600,
                       available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Keep ``out_dir`` at the topic's records without retries; read it with :func:`without_retries`."""
    spark, written = records.sparkSession, []

    def process(batch: DataFrame, batch_id: int) -> None:
        drop_retries_batch(spark, batch, batch_id, out_dir, horizon_seconds * 1_000_000)
        written.append(f"{out_dir}/recent/batch={batch_id}")
        while len(written) > 2:  # a replayed batch needs the state of the one before
            files.delete_own(spark, written.pop(0))

    writer = records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def without_retries(spark: SparkSession, out_dir: str, horizon_seconds: int = 600) -> DataFrame:
    """All records that pass as of now: those settled, and those of spans still open."""
    settled = files.read(spark, f"{out_dir}/passed", T.StructType([*PASSED.fields, T.StructField("batch", T.LongType())]))
    groups = recent_groups(spark, out_dir)
    return settled.select(*PASSED.names).unionByName(_passing(groups, ~F.col("judged"), horizon_seconds * 1_000_000))
