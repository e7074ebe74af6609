"""Message topics.

In production a topic is read and written with Spark's Kafka connector
(``format="kafka"``). The same functions accept any file format holding the
Kafka source columns (``topic, partition, offset, timestamp, timestampType, key,
value``), which is how a topic is archived or replayed from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow import schemas

KAFKA_COLUMNS = [f.name for f in schemas.TOPIC.fields]


def read_topic(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
               options: dict | None = None) -> DataFrame:
    """Batch read of a whole topic, from its earliest offsets."""
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("endingOffsets", "latest")
        return spark.read.format("kafka").options(**opts).load().select(*KAFKA_COLUMNS)
    reader = spark.read.format(fmt).schema(schemas.TOPIC).options(**opts)
    return reader.load(path) if path else reader.load()


def read_topic_stream(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
                      options: dict | None = None) -> DataFrame:
    """Streaming read of a topic from its earliest offsets, with a declared schema."""
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        return spark.readStream.format("kafka").options(**opts).load().select(*KAFKA_COLUMNS)
    reader = spark.readStream.format(fmt).schema(schemas.TOPIC).options(**opts)
    return reader.load(path) if path else reader.load()


def to_topic_records(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Shape encoded messages as producer records: no key, the value bytes."""
    return messages.select(F.lit(None).cast("binary").alias("key"), F.col(value_col).alias("value"))


def write_topic(records: DataFrame, topic: str, fmt: str = "kafka", path: str | None = None,
                options: dict | None = None, mode: str = "append") -> None:
    """Publish records (``key``, ``value``) to a topic.

    With Kafka the producer sends each record with no key; with a file format the
    records are appended to ``path`` as an archive of the topic.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        records.select("key", "value").write.format("kafka").option("topic", topic).options(**opts).save()
        return
    (records.withColumn("topic", F.lit(topic)).write.format(fmt).mode(mode)
     .options(**opts).save(path))
