"""Checkpointed streaming jobs over the topic and the landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meteoflow import schemas
from meteoflow.functions import units as U
from meteoflow.functions.timecols import floor_ntz, micros_to_ntz, ntz_micros
from meteoflow.operators import messages as MSG
from meteoflow.operators import responses as RS
from meteoflow.operators import topic_stats as TS
from meteoflow.schemas import READING_COLUMNS
from meteoflow.sources import files
from meteoflow.sources.topic import to_topic_records, write_topic

SUMMARY_REFRESH = "15 seconds"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval) if interval else writer


def _batch_col(batch_id: int) -> F.Column:
    return F.lit(batch_id).cast("long").alias("batch")


# ---------------------------------------------------------------- ingest

INGEST_STATS = T.StructType([T.StructField("accepted", T.LongType()), T.StructField("last_id", T.LongType())])


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str,
                 stats_path: str) -> None:
    """Idempotent ingest of one micro-batch.

    Rows of batch N go to partition ``batch=N`` of the table, replacing whatever a
    failed earlier attempt left there. Ids continue after the last id of batches
    before N (read from the small per-batch stats table), so a replay assigns the
    same ids. Stats are written last: a batch counts as done only once they exist.
    """
    decoded = MSG.decode_records(batch).persist()
    try:
        files.replace_partitions(MSG.quarantine_rows(decoded).withColumn("batch", _batch_col(batch_id)),
                                 quarantine_path, ["batch"])
        base = 0
        if files.exists(spark, stats_path):
            prior = spark.read.parquet(stats_path).where(F.col("batch") < batch_id)
            base = prior.agg(F.coalesce(F.max("last_id"), F.lit(0))).first()[0]
        rows = MSG.readings_from_records(decoded, base).withColumn("batch", _batch_col(batch_id))
        files.replace_partitions(rows, table_path, ["batch"])
        # With its declared schema, as a table without any accepted record has no files yet.
        written = files.read(spark, table_path, rows.schema).where(F.col("batch") == batch_id)
        stats = written.agg(F.count(F.lit(1)).alias("accepted"),
                            F.coalesce(F.max("id"), F.lit(base)).cast("long").alias("last_id"))
        files.replace_partitions(stats.withColumn("batch", _batch_col(batch_id)), stats_path, ["batch"])
    finally:
        decoded.unpersist()


def start_ingest(records: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                 available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Continuously ingest topic records into the readings table at ``table_path``."""
    spark = records.sparkSession
    stats_path = f"{table_path}/_batches"

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, table_path, quarantine_path, stats_path)

    writer = records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The readings table written by :func:`start_ingest`."""
    schema = T.StructType(list(schemas.READINGS.fields) + [T.StructField("batch", T.LongType())])
    return files.read(spark, table_path, schema).select(*READING_COLUMNS)


# ---------------------------------------------------------------- live summary

def summary_aggregates() -> list:
    t = F.col("Temperature")
    c, f = U.to_celsius(t), U.to_fahrenheit(t)
    zero = F.lit(0.0)
    return [
        F.count(t).alias("item_count"), F.max(t).alias("max_kelvin"), F.min(t).alias("min_kelvin"),
        F.coalesce(U.exact_sum(F.when(c >= 0, c)), zero).alias("pos_sum_c"),
        F.coalesce(U.exact_sum(F.when(c < 0, c)), zero).alias("neg_sum_c"),
        F.coalesce(U.exact_sum(F.when(f >= 0, f)), zero).alias("pos_sum_f"),
        F.coalesce(U.exact_sum(F.when(f < 0, f)), zero).alias("neg_sum_f"),
        F.coalesce(F.sum("Humidity"), F.lit(0)).cast("long").alias("humidity_sum"),
    ]


def start_snapshot_query(frame: DataFrame, out_path: str, checkpoint: str, mode: str = "complete",
                         available_now: bool = False, interval: str | None = None,
                         keep: int = 3) -> StreamingQuery:
    """Write each complete result of an aggregating stream as a new numbered snapshot.

    Readers take the newest complete snapshot. Of the snapshots this query run
    wrote, only the newest ``keep`` are kept.
    """
    spark = frame.sparkSession
    written = []

    def process(batch: DataFrame, batch_id: int) -> None:
        target = f"{out_path}/v={batch_id + 1}"
        batch.write.mode("overwrite").parquet(target)
        written.append(target)
        while len(written) > keep:
            files.delete_own(spark, written.pop(0))

    writer = frame.writeStream.outputMode(mode).foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def latest_snapshot(spark: SparkSession, out_path: str, schema: T.StructType) -> DataFrame:
    return files.read_current(spark, out_path, schema)


def live_summary_frame(records: DataFrame) -> DataFrame:
    """Per-city running summary of accepted readings (late and repeated records kept)."""
    acc = MSG.accepted(MSG.decode_records(records))
    return acc.groupBy("CityName").agg(*summary_aggregates())


def start_live_summary(records: DataFrame, out_path: str, checkpoint: str, available_now: bool = False,
                       interval: str = SUMMARY_REFRESH) -> StreamingQuery:
    """The dashboard's per-city summary, refreshed every ``interval``."""
    return start_snapshot_query(live_summary_frame(records), out_path, checkpoint, "complete", available_now,
                                interval)


LIVE_SUMMARY_SCHEMA = T.StructType([
    T.StructField("CityName", T.StringType()), T.StructField("item_count", T.LongType()),
    T.StructField("max_kelvin", T.DoubleType()), T.StructField("min_kelvin", T.DoubleType()),
    *[T.StructField(n, T.DoubleType()) for n in ("pos_sum_c", "neg_sum_c", "pos_sum_f", "neg_sum_f")],
    T.StructField("humidity_sum", T.LongType())])


# ---------------------------------------------------------------- keyed state tables

def start_keyed_updates(frame: DataFrame, out_path: str, keys: list, bucket: F.Column, checkpoint: str,
                        schema: T.StructType, available_now: bool = False,
                        interval: str | None = None) -> StreamingQuery:
    """Merge the rows an aggregating stream updates into a table keyed by ``keys``."""
    spark = frame.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        files.merge_by_key(spark, batch, out_path, keys, bucket, f"{out_path}_staging/b={batch_id}", schema)

    writer = frame.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_small_state_updates(frame: DataFrame, out_path: str, keys: list, checkpoint: str, schema: T.StructType,
                              available_now: bool = False, interval: str | None = None,
                              keep: int = 3) -> StreamingQuery:
    """Upsert the rows an aggregating stream updates into a small keyed state table.

    Suited to state with one row per city: each micro-batch writes the next
    complete snapshot (current rows, replaced by the batch's rows per key);
    readers take the newest complete snapshot. Of the snapshots this query run
    wrote, only the newest ``keep`` are kept.
    """
    spark = frame.sparkSession
    written = []

    def process(batch: DataFrame, batch_id: int) -> None:
        files.upsert_snapshot(spark, batch, out_path, keys, None, schema)
        written.append(files.current_version_path(spark, out_path))
        while len(written) > keep:
            files.delete_own(spark, written.pop(0))

    writer = frame.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def hourly_city_stats_frame(records: DataFrame) -> DataFrame:
    """Per (city, hour of CreationTime) statistics of accepted readings; nothing dropped for lateness."""
    acc = MSG.accepted(MSG.decode_records(records)).where(
        F.col("CityName").isNotNull() & F.col("CreationTime").isNotNull())
    t = F.col("Temperature")
    return acc.groupBy("CityName", floor_ntz("CreationTime", 3600).alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(t).alias("temp_readings"), F.min(t).alias("min_k"),
        F.max(t).alias("max_k"), (U.exact_sum(t) / F.when(F.count(t) > 0, F.count(t))).alias("mean_k"))


HOURLY_SCHEMA = T.StructType([
    T.StructField("CityName", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("readings", T.LongType()), T.StructField("temp_readings", T.LongType()),
    T.StructField("min_k", T.DoubleType()), T.StructField("max_k", T.DoubleType()),
    T.StructField("mean_k", T.DoubleType())])


def current_conditions_frame(records: DataFrame) -> DataFrame:
    """Latest accepted reading per city (by producer time, then broker time, partition, offset)."""
    acc = MSG.accepted(MSG.decode_records(records)).where(
        F.col("CityName").isNotNull() & F.col("CreationTime").isNotNull())
    latest = acc.groupBy("CityName").agg(F.max(F.struct(
        "CreationTime", "timestamp", "partition", "offset", "Temperature", "Humidity")).alias("_r"))
    r = F.col("_r")
    return latest.select("CityName", r["Temperature"].alias("Temperature"), r["Humidity"].alias("Humidity"),
                         r["CreationTime"].alias("CreationTime"), r["partition"].alias("partition"),
                         r["offset"].alias("offset"))


CURRENT_SCHEMA = T.StructType([
    T.StructField("CityName", T.StringType()), T.StructField("Temperature", T.DoubleType()),
    T.StructField("Humidity", T.IntegerType()), T.StructField("CreationTime", T.TimestampNTZType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])


def first_copies_frame(records: DataFrame) -> DataFrame:
    """Per distinct non-null value: its earliest position so far (broker time, partition, offset)."""
    rows = records.where(F.col("value").isNotNull())
    first = rows.groupBy("value").agg(F.min(F.struct("timestamp", "partition", "offset", "topic")).alias("_f"))
    f = F.col("_f")
    return first.select(f["topic"].alias("topic"), f["partition"].alias("partition"), f["offset"].alias("offset"),
                        "value")


DEDUPE_SCHEMA = T.StructType([schemas.TOPIC["topic"], schemas.TOPIC["partition"], schemas.TOPIC["offset"],
                              schemas.TOPIC["value"]])


def reject_counts_frame(records: DataFrame) -> DataFrame:
    decoded = MSG.decode_records(records)
    return decoded.groupBy("partition", F.coalesce("reason", F.lit("accepted")).alias("reason")).agg(
        F.count(F.lit(1)).alias("records"))


REJECT_COUNTS_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()),
                                     T.StructField("reason", T.StringType()),
                                     T.StructField("records", T.LongType())])


# ---------------------------------------------------------------- append-only streams

def lag_alerts_frame(records: DataFrame, threshold_seconds: float = 600.0) -> DataFrame:
    return TS.lag_alerts(MSG.decode_records(records), threshold_seconds)


def start_append(frame: DataFrame, out_path: str, checkpoint: str, available_now: bool = False,
                 interval: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink's log makes each batch land once."""
    writer = frame.writeStream.format("parquet").outputMode("append").option("path", out_path) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def windowed_stats_frame(records: DataFrame, delay: str = "1 hour", window: str = "1 hour") -> DataFrame:
    """Hourly per-city statistics that close after an event-time watermark.

    CreationTime is a zoneless producer time; as event time it is read as UTC. It
    counts up to the broker's time only: a producer whose clock runs ahead would
    otherwise close windows that others still report to.
    The watermark is the latest event time seen minus ``delay``. A window is
    written once the watermark passes its end; a reading older than the
    watermark is dropped (Spark judges each micro-batch's rows against the
    watermark as of the batch before it).
    """
    acc = MSG.accepted(MSG.decode_records(records)).where(
        F.col("CityName").isNotNull() & F.col("CreationTime").isNotNull())
    acc = acc.withColumn("event_time", F.least(F.timestamp_micros(ntz_micros("CreationTime")), "timestamp"))
    t = F.col("Temperature")
    agg = acc.withWatermark("event_time", delay).groupBy("CityName", F.window("event_time", window)).agg(
        F.count(F.lit(1)).alias("readings"), F.count(t).alias("temp_readings"), F.min(t).alias("min_k"),
        F.max(t).alias("max_k"), F.avg(t).alias("mean_k"))
    return agg.select("CityName", micros_to_ntz(F.unix_micros(F.col("window.start"))).alias("window_start"),
                      micros_to_ntz(F.unix_micros(F.col("window.end"))).alias("window_end"),
                      "readings", "temp_readings", "min_k", "max_k", "mean_k")


# ---------------------------------------------------------------- publishing

def publish_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str,
                  kafka_options: dict | None = None, topic: str = "weather.readings") -> None:
    """Audit, quarantine and publish one micro-batch of landed responses.

    The archive of published messages (``<out_dir>/topic``, partition
    ``batch=N``) is replaced on replay, so it holds each message once. With
    ``kafka_options`` the batch is also sent to the Kafka topic, from the written
    archive; a replayed batch is sent again (at-least-once), and consumers that
    need exactly-once read the archive or deduplicate on the request id.
    """
    classified = RS.classify(batch).persist()
    try:
        files.replace_partitions(RS.audit_rows(classified).withColumn("batch", _batch_col(batch_id)),
                                 f"{out_dir}/audit", ["batch"])
        files.replace_partitions(RS.quarantine_rows(classified).withColumn("batch", _batch_col(batch_id)),
                                 f"{out_dir}/quarantine", ["batch"])
        msgs = RS.message_values(RS.messages(classified)).withColumn("batch", _batch_col(batch_id))
        files.replace_partitions(msgs, f"{out_dir}/topic", ["batch"])
    finally:
        classified.unpersist()
    if kafka_options:
        sent = spark.read.parquet(f"{out_dir}/topic").where(F.col("batch") == batch_id)
        write_topic(to_topic_records(sent), topic, fmt="kafka", options=kafka_options)


def start_publish(responses: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False,
                  interval: str | None = None, kafka_options: dict | None = None) -> StreamingQuery:
    """Continuously turn newly landed responses into topic messages with audit and quarantine.

    Messages of micro-batch N are written to partition ``batch=N`` of the topic
    archive, replaced on replay, so each accepted response is written once.
    """
    spark = responses.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        publish_batch(spark, batch, batch_id, out_dir, kafka_options)

    writer = responses.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("CityName", T.StringType()),
        T.StructField("Temperature", T.DoubleType()), T.StructField("Humidity", T.IntegerType()),
        T.StructField("CreationTime", T.StringType()), T.StructField("value", T.BinaryType()),
        T.StructField("batch", T.LongType())])
    return files.read(spark, f"{out_dir}/topic", schema).select(*RS.MESSAGE_COLUMNS)
