"""Topic records to readings: decode, quarantine, dense ids, and the reverse encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions import messages as msg
from meteoflow.operators.once import evaluate_once
from meteoflow.schemas import READING_FIELDS

# Records per id bucket when numbering a topic: (partition, offset div BUCKET).
ID_BUCKET_OFFSETS = 1 << 20


def decode_records(records: DataFrame, by: str = "position") -> DataFrame:
    """Add the four reading fields and ``reason`` (NULL when accepted) to topic records."""
    out = records
    for stage in msg.decode_stages("value", by=by):
        out = out.withColumns(stage)
    out = out.drop(*[c for c in out.columns if c.startswith(msg.HELPER_PREFIX)])
    return evaluate_once(out, READING_FIELDS + ["reason"])


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull())


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Rejected records with their position, reason and raw value, for the quarantine table."""
    return rejected(decoded).select("topic", "partition", "offset", "timestamp", "reason", "value")


def read_again(decoded: DataFrame) -> DataFrame:
    """The rejected records, read once more with more patience: ``repaired`` and, if so, the four fields.

    Bytes that are not UTF-8 are taken for ISO-8859-1, and the fields are found by name
    among any others. No value is guessed: those that do not convert stay rejected.
    """
    utf8 = F.is_valid_utf8(F.col("_value").cast("string"))
    again = rejected(decoded).drop(*READING_FIELDS).withColumnsRenamed({"reason": "_reason", "value": "_value"}).withColumn(
        "value", F.when(utf8, F.col("_value")).otherwise(F.encode(F.decode("_value", "ISO-8859-1"), "UTF-8")))
    read = decode_records(again, by="name among others")
    return read.withColumn("repaired", F.col("reason").isNull()).drop("reason", "value").withColumnsRenamed(
        {"_reason": "reason", "_value": "value"})


def assign_dense_ids(rows: DataFrame, base=0, order=("partition", "offset"),
                     bucket_size: int = ID_BUCKET_OFFSETS, out: str = "id") -> DataFrame:
    """Number rows 1..n (plus ``base``) densely in ``(partition, offset)`` order.

    A global ``row_number`` would run in one task. Instead rows are counted per
    bucket ``(partition, offset div bucket_size)``; running sums over the
    partitions' totals and, within each partition, over its buckets give each
    bucket its first id; rows are numbered within buckets.
    Bucket boundaries are fixed numbers, so a replayed batch gets the same ids.
    ``base`` is an int (the highest id already used).
    """
    p, o = order
    b = rows.withColumn("_bucket", F.floor(F.col(o) / F.lit(bucket_size)).cast("long"))
    counts = b.groupBy(p, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.unboundedPreceding
    # First id of each topic partition: a running sum over one row per partition.
    totals = counts.groupBy(p).agg(F.sum("_cnt").alias("_ptotal"))
    part_start = totals.select(p, F.coalesce(F.sum("_ptotal").over(Window.orderBy(p).rowsBetween(before, -1)),
                                             F.lit(0)).alias("_pstart"))
    # First id of each bucket: the partition's start plus the buckets before it.
    starts = counts.join(part_start, p).select(
        p, "_bucket", (F.col("_pstart") + F.coalesce(F.sum("_cnt").over(
            Window.partitionBy(p).orderBy("_bucket").rowsBetween(before, -1)), F.lit(0))).alias("_start"))
    local = b.withColumn("_lrn", F.row_number().over(Window.partitionBy(p, "_bucket").orderBy(o)))
    # One row per bucket: offsets / bucket_size rows, which grows with the topic.
    # Adaptive execution broadcasts it when its measured size is small and
    # shuffle-joins it otherwise (buckets are bounded, so neither side skews).
    joined = local.join(starts, [p, "_bucket"], "left")
    base_col = base if not isinstance(base, int) else F.lit(base)
    return joined.withColumn(out, (base_col + F.col("_start") + F.col("_lrn")).cast("long")).drop(
        "_bucket", "_lrn", "_start")


def readings_from_records(decoded: DataFrame, base=0) -> DataFrame:
    """Accepted records as stored readings, with dense ids after ``base``."""
    rows = accepted(decoded).select("partition", "offset", *READING_FIELDS)
    return assign_dense_ids(rows, base).select("id", *READING_FIELDS)


def encode_readings(readings: DataFrame) -> DataFrame:
    """Each reading as a message value: ``id``, ``value`` (UTF-8 JSON bytes)."""
    return readings.select("id", msg.encode_message(msg.message_struct()).alias("value"))
