"""Landed weather-API responses: validation, publishing, and request-outcome reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import messages as msg
from meteoflow.functions import names as N
from meteoflow.functions.responses import observation_columns, parsed_columns, response_columns
from meteoflow.functions.timecols import ntz_date, ntz_micros
from meteoflow.operators import ordered
from meteoflow.operators.once import evaluate_once

MESSAGE_COLUMNS = ["request_id", "CityName", "Temperature", "Humidity", "CreationTime"]


def classify(responses: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when accepted) and the extracted message fields to each response."""
    # A repeated field name is allowed in JSON; its last value counts.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = responses.withColumns(parsed_columns("body"))
    cols = response_columns("body", "fetched_at")
    out = parsed.withColumns(cols).drop("_doc", "_parsed")
    return evaluate_once(out, list(cols))


def messages(classified: DataFrame) -> DataFrame:
    """Accepted responses as four-field reading messages, keyed by request id."""
    return classified.where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)


def message_values(message_rows: DataFrame) -> DataFrame:
    """Messages with their encoded topic value (UTF-8 JSON, nulls kept)."""
    struct = F.struct("CityName", "Temperature", "Humidity", "CreationTime")
    return message_rows.withColumn("value", msg.encode_message(struct))


def audit_rows(classified: DataFrame) -> DataFrame:
    """Every attempted message: request, outcome and the message text when there is one."""
    struct = F.struct("CityName", "Temperature", "Humidity", "CreationTime")
    text = F.when(F.col("reason").isNull(), F.to_json(struct, {"ignoreNullFields": "false"}))
    return classified.select("request_id", "city", "status", "fetched_at", "reason", text.alias("message"))


def quarantine_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("request_id", "city", "status", "reason", "body")


def api_error_rates(classified: DataFrame) -> DataFrame:
    """Per (city key, day): request outcomes by status class, accepted count, mean call time."""
    s = F.col("status")

    def n(cond):
        return F.count(F.when(cond, 1))

    return classified.groupBy("city", ntz_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), n(s == 200).alias("ok"), n(s == 404).alias("not_found"),
        n(s == 401).alias("unauthorized"), n(s == 429).alias("throttled"),
        n((s >= 500) & (s <= 599)).alias("server_error"), n(s.isNull()).alias("timeouts"),
        n(F.col("reason").isNull()).alias("accepted"), F.avg("elapsed_ms").alias("mean_elapsed_ms"))


def key_coverage(keys: DataFrame, classified: DataFrame) -> DataFrame:
    """Per configured key: requests, accepted responses and the last accepted fetch time.

    The per-key totals have one row per distinct requested string and join to the
    key list on the exact string.
    """
    per_city = classified.groupBy("city").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.max(F.when(F.col("reason").isNull(), F.col("fetched_at"))).alias("last_accepted_at"))
    joined = keys.select("city_id", "city", "active").join(per_city, "city", "left")
    return joined.select("city_id", "city", "active", F.coalesce("requests", F.lit(0)).alias("requests"),
                         F.coalesce("accepted", F.lit(0)).alias("accepted"), "last_accepted_at")


def retry_outcomes(classified: DataFrame, within_seconds: int = 15) -> DataFrame:
    """For each failed request: the next request of the same key if it came within ``within_seconds``."""
    rows = classified.select("request_id", "city", "fetched_at", "status", "reason")
    pos = ntz_micros("fetched_at")
    nxt = ordered.previous_rows(rows, ["city"], [F.col("fetched_at").desc(), F.col("request_id").desc()], -pos,
                                ["request_id", "fetched_at", "status", "reason"], 1, "_next",
                                tiebreak=-F.col("request_id"))
    r = F.get(F.col("_next"), 0)
    gap_us = ntz_micros(r["fetched_at"]) - ntz_micros("fetched_at")
    hit = r.isNotNull() & (gap_us <= F.lit(within_seconds * 1_000_000))
    failed = nxt.where(F.col("reason").isNotNull())
    return failed.select("request_id", "city", "reason",
                         F.when(hit, r["request_id"]).alias("retry_id"),
                         F.when(hit, r["status"]).alias("retry_status"),
                         F.when(hit, r["reason"].isNull()).alias("retry_accepted"),
                         F.when(hit, F.floor(gap_us / 1000)).cast("long").alias("gap_ms"))


def condition_counts(classified: DataFrame) -> DataFrame:
    """Per (city key, day, reported condition): accepted responses."""
    return classified.where(F.col("reason").isNull()).groupBy(
        "city", ntz_date("fetched_at").alias("day"), "condition").agg(F.count(F.lit(1)).alias("responses"))


def city_name_reconcile(classified: DataFrame) -> DataFrame:
    """Per (key asked, name returned): responses, first/last seen and whether the spellings agree.

    Folding runs only on the distinct strings left after aggregation.
    """
    pairs = classified.where(F.col("reason").isNull() & F.col("CityName").isNotNull()).groupBy(
        "city", F.col("CityName").alias("name")).agg(
        F.count(F.lit(1)).alias("responses"), F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"))
    return pairs.select("city", "name", "responses", "first_seen", "last_seen",
                        (N.fold_name(F.col("city")) == N.fold_name(F.col("name"))).alias("same_place"))


def observations(responses: DataFrame) -> DataFrame:
    """Whole weather documents as typed rows, one per place and observation time.

    Takes the accepted responses with an integral ``id`` and ``dt``. Polls between two
    updates return the same observation: the latest response gives the values, and
    ``polls`` counts them. A field that is absent or of another JSON type is NULL.
    """
    accepted = classify(responses).where(F.col("reason").isNull()).select("request_id", "fetched_at", "body")
    fields = observation_columns(F.try_parse_json("body"))
    rows = evaluate_once(accepted.select("request_id", "fetched_at", *(c.alias(n) for n, c in fields.items())),
                         list(fields)).where("place_id IS NOT NULL AND observed_at IS NOT NULL")
    rest = [n for n in fields if n not in ("place_id", "observed_at")]
    latest = rows.groupBy("place_id", "observed_at").agg(
        F.max_by(F.struct(*rest), F.struct("fetched_at", "request_id")).alias("_r"), F.count(F.lit(1)).alias("polls"))
    return latest.select("place_id", "observed_at", "_r.*", "polls")


def request_urls(keys: DataFrame, base: str = N.DEFAULT_BASE_URL) -> DataFrame:
    return keys.select("city_id", "city", N.request_url("city", base).alias("url"))


def alias_edges(classified: DataFrame) -> DataFrame:
    """Distinct (key asked, name returned) pairs of accepted responses."""
    return classified.where(F.col("reason").isNull() & F.col("CityName").isNotNull()).select(
        F.col("city").alias("src"), F.col("CityName").alias("dst")).distinct()
