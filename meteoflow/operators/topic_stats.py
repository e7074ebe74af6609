"""Feed-quality reports over a topic: balance, gaps, duplicates, rates, delivery lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.timecols import floor_instant, instant_micros, lag_seconds, ntz_micros, utc_date
from meteoflow.operators import ordered
from meteoflow.operators.messages import accepted


def partition_balance(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, broker-time range, null values, value bytes."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Maximal runs of absent offsets between each partition's lowest and highest offset.

    A repeated position gives a zero step and no gap, so positions need no
    de-duplication shuffle first.
    """
    offsets = records.select("topic", "partition", "offset")
    prev = ordered.previous_rows(offsets, ["topic", "partition"], [F.col("offset").asc()], F.col("offset"),
                                 ["offset"], 1, "_prev")
    before = F.get(F.col("_prev"), 0)["offset"]
    gaps = prev.where(before.isNotNull() & (F.col("offset") - before > 1))
    return gaps.select("topic", "partition", (before + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"),
                       (F.col("offset") - before - 1).alias("missing"))


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Values held at two or more positions, with the first position and the latest broker time."""
    rows = records.where(F.col("value").isNotNull())
    g = rows.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
        F.max("timestamp").alias("last_timestamp"))
    return g.where(F.col("copies") >= 2).select(
        "value", "copies", F.col("_first")["partition"].alias("first_partition"),
        F.col("_first")["offset"].alias("first_offset"), "last_timestamp")


def throughput_per_minute(decoded: DataFrame) -> DataFrame:
    """Records, accepted records and value bytes per UTC broker minute."""
    return decoded.groupBy(floor_instant("timestamp", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes"))


def reject_summary(decoded: DataFrame) -> DataFrame:
    """Per UTC broker day and reason ('accepted' for valid records): records and value bytes."""
    reason = F.coalesce(F.col("reason"), F.lit("accepted"))
    return decoded.groupBy(utc_date("timestamp").alias("day"), reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes"))


def first_messages(records: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lowest offsets of every partition with key and value as UTF-8 text.

    A per-partition ``row_number() <= n`` is planned with a window group limit, so
    each task forwards at most ``n`` rows per partition to the shuffle.
    """
    w = Window.partitionBy("topic", "partition").orderBy("offset")
    head = records.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return head.select("topic", "partition", "offset",
                       F.try_validate_utf8(F.col("key").cast("string")).alias("key_text"),
                       F.try_validate_utf8(F.col("value").cast("string")).alias("value_text"))


def delivered(decoded: DataFrame) -> DataFrame:
    """Accepted records with a producer time, with ``lag`` = broker time - producer time (s)."""
    rows = accepted(decoded).where(F.col("CreationTime").isNotNull())
    return rows.withColumn("lag", lag_seconds("timestamp", "CreationTime"))


def delivery_lag_by_city(decoded: DataFrame, late_after_seconds: float = 300.0) -> DataFrame:
    """Per city: messages, exact nearest-rank p50 and p95 lag, maximum lag and late count."""
    rows = delivered(decoded).where(F.col("CityName").isNotNull()).select(
        "CityName", "lag", (F.col("partition").cast("double") * F.lit(2.0 ** 40) + F.col("offset")).alias("_pos"))
    # Decoding is the costly part: do it once, then rank and aggregate the narrow result.
    rows = ordered.materialized(rows)
    n = F.col("_n")
    ranks = ordered.values_at_ranks(rows, ["CityName"], "lag", {"p50_lag": F.ceil(n * 0.5),
                                                              "p95_lag": F.ceil(n * 0.95)}, tiebreak="_pos")
    extra = rows.groupBy("CityName").agg(F.max("lag").alias("max_lag"),
                                         F.count(F.when(F.col("lag") > late_after_seconds, 1)).alias("late_messages"))
    return ranks.join(extra, "CityName").select("CityName", F.col("_n").alias("messages"), "p50_lag", "p95_lag",
                                                "max_lag", "late_messages")


def approx_lag_percentiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city: exact message count and approximate p50/p95 lag (rank error about 1/accuracy)."""
    rows = delivered(decoded).where(F.col("CityName").isNotNull())
    agg = rows.groupBy("CityName").agg(F.count(F.lit(1)).alias("messages"),
                                       F.percentile_approx("lag", [0.5, 0.95], accuracy).alias("_p"))
    return agg.select("CityName", "messages", F.col("_p")[0].alias("p50_lag"), F.col("_p")[1].alias("p95_lag"))


def future_stamped(decoded: DataFrame, tolerance_seconds: float = 60.0) -> DataFrame:
    """Accepted messages whose producer time is more than ``tolerance_seconds`` after the broker time."""
    rows = accepted(decoded).where(F.col("CreationTime").isNotNull())
    ahead = (ntz_micros("CreationTime") - instant_micros("timestamp")).cast("double") / F.lit(1e6)
    return rows.select("topic", "partition", "offset", "CityName", "CreationTime", ahead.alias("ahead_seconds")) \
        .where(F.col("ahead_seconds") > tolerance_seconds)


def lag_alerts(decoded: DataFrame, threshold_seconds: float = 600.0) -> DataFrame:
    """Accepted messages delivered more than ``threshold_seconds`` after their producer time."""
    rows = delivered(decoded).where(F.col("lag") > threshold_seconds)
    return rows.select("topic", "partition", "offset", "CityName", "CreationTime", F.col("lag").alias("lag_seconds"))


def heavy_hitter_cities(decoded: DataFrame, share: float = 0.01) -> DataFrame:
    """Cities holding at least ``share`` of accepted messages, with their counts.

    One pass with partial aggregation counts every city exactly; the total is a
    window over that per-city table.
    """
    per_city = accepted(decoded).groupBy("CityName").agg(F.count(F.lit(1)).alias("messages"))
    with_total = per_city.withColumn("_total", F.sum("messages").over(Window.partitionBy()))
    return with_total.where(F.col("messages") >= F.col("_total") * share).select("CityName", "messages")
