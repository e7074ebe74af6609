"""Jobs over the message topic: validation, ingest into the readings table, feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow import schemas
from meteoflow.operators import logs as L
from meteoflow.operators import messages as MSG
from meteoflow.operators import ordered
from meteoflow.operators import reconcile as REC
from meteoflow.operators import topic_stats as TS
from meteoflow.schemas import READING_COLUMNS, READING_FIELDS
from meteoflow.session import new_work_dir
from meteoflow.sources import files
from meteoflow.sources.tables import read_table, readings
from meteoflow.sources.topic import to_topic_records, write_topic

TOPIC_NAME = "weather.readings"


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic as archived under ``data_dir``, read with the Kafka source's schema."""
    return read_table(spark, data_dir, "topic_records")


def decoded_topic(spark: SparkSession, data_dir: str, by: str = "position") -> DataFrame:
    return MSG.decode_records(topic_records(spark, data_dir), by=by)


def split_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reason per record (NULL when valid); rejects are written with their raw value to a quarantine table.

    Records are decoded once: the reasons (with the raw value of rejects) are
    written to ``<out>/reasons``, the quarantine table ``<out>/quarantine`` is
    filled from that, and the job returns the written reasons.
    """
    out = out_dir or new_work_dir(spark, "split_rejects")
    decoded = decoded_topic(spark, data_dir)
    raw = F.when(F.col("reason").isNotNull(), F.col("value"))
    (decoded.select("topic", "partition", "offset", "timestamp", "reason", raw.alias("value"))
     .write.mode("overwrite").parquet(f"{out}/reasons"))
    reasons = spark.read.parquet(f"{out}/reasons")
    files.append(reasons.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return reasons.select("topic", "partition", "offset", "reason")


def decode_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    d = decoded_topic(spark, data_dir, by="name")
    return d.select("topic", "partition", "offset", *READING_FIELDS, "reason")


def first_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.first_messages(topic_records(spark, data_dir), 5)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.reject_summary(decoded_topic(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.duplicate_messages(topic_records(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.offset_gaps(topic_records(spark, data_dir))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.partition_balance(topic_records(spark, data_dir))


def throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.throughput_per_minute(decoded_topic(spark, data_dir))


def delivery_lag_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.delivery_lag_by_city(decoded_topic(spark, data_dir))


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.approx_lag_percentiles(decoded_topic(spark, data_dir))


def future_stamped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.future_stamped(decoded_topic(spark, data_dir))


def heavy_hitter_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.heavy_hitter_cities(decoded_topic(spark, data_dir))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate keys for every topic record: 1..n densely in (partition, offset) order."""
    rows = topic_records(spark, data_dir).select(F.col("partition").alias("src_partition"),
                                                 F.col("offset").alias("src_offset"))
    return MSG.assign_dense_ids(rows, 0, order=("src_partition", "src_offset"))


def ingest_records(spark: SparkSession, records: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Decode records, quarantine rejects and append accepted readings to the table at ``table_path``.

    The table is created if absent. New ids continue after the table's highest id,
    densely in (partition, offset) order of the accepted records.
    """
    files.ensure_table(spark, table_path, schemas.READINGS)
    decoded = MSG.decode_records(records).persist()
    try:
        files.append(MSG.quarantine_rows(decoded), quarantine_path)
        current = spark.read.schema(schemas.READINGS).parquet(table_path)
        base = current.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        files.append(MSG.readings_from_records(decoded, base), table_path)
    finally:
        decoded.unpersist()
    return spark.read.schema(schemas.READINGS).parquet(table_path).select(*READING_COLUMNS)


def ingest_topic(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Batch ingest of the whole topic into a readings table; returns the table afterwards."""
    work = new_work_dir(spark, "ingest_topic")
    return ingest_records(spark, topic_records(spark, data_dir), table_path or f"{work}/readings",
                          f"{work}/quarantine")


def ingest_into_table(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Append the topic's accepted records to an existing readings table at ``table_path``."""
    work = new_work_dir(spark, "ingest_into_table")
    return ingest_records(spark, topic_records(spark, data_dir), table_path, f"{work}/quarantine")


def backfill(spark: SparkSession, records: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Append the accepted records that the readings table at ``table_path`` lacks; returns the table.

    A content that the records hold more often than the table is missing the copies
    latest in (partition, offset) order. Rows already stored stay as they are, so
    running it again adds nothing.
    """
    decoded = ordered.materialized(MSG.decode_records(records))
    files.append(MSG.quarantine_rows(decoded), quarantine_path)
    stored = spark.read.schema(schemas.READINGS).parquet(table_path)
    base = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    missing = ordered.materialized(MSG.assign_dense_ids(REC.missing_copies(MSG.accepted(decoded), stored), base))
    files.append(missing.select(*READING_COLUMNS), table_path)
    return spark.read.schema(schemas.READINGS).parquet(table_path).select(*READING_COLUMNS)


class RejectedRecordError(ValueError):
    """A strict load met a record that breaks the message rules."""


def load_strictly(decoded: DataFrame, table_path: str) -> None:
    """Append decoded records to the readings table, or nothing if any of them is rejected.

    The error names the first rejected position and its reason. All rows are written by
    one job, whose files become visible together.
    """
    first = MSG.rejected(decoded).orderBy("partition", "offset").select("partition", "offset", "reason").first()
    if first:
        raise RejectedRecordError(f"partition {first['partition']}, offset {first['offset']}: {first['reason']}")
    spark = decoded.sparkSession
    files.ensure_table(spark, table_path, schemas.READINGS)
    base = spark.read.schema(schemas.READINGS).parquet(table_path).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    files.append(MSG.readings_from_records(decoded, base), table_path)


def strict_ingest(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Load the topic unless a record is bad; per topic partition, what was read, rejected and stored."""
    path = table_path or f"{new_work_dir(spark, 'strict_ingest')}/readings"
    decoded = ordered.materialized(decoded_topic(spark, data_dir).drop("key", "value"))
    try:
        load_strictly(decoded, path)
        loaded = True
    except RejectedRecordError:
        loaded = False
    bad = F.when(F.col("reason").isNotNull(), F.col("offset"))
    return decoded.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.count("reason").alias("rejected"), F.min(bad).alias("first_bad_offset"),
        F.min_by("reason", bad).alias("first_bad_reason")).withColumn(
        "stored", F.when(F.lit(loaded), F.col("records")).otherwise(F.lit(0)).cast("long"))


POSITION_SCHEMA = T.StructType([
    schemas.TOPIC["topic"], schemas.TOPIC["partition"], schemas.TOPIC["offset"],
    *[schemas.READINGS[c] for c in READING_FIELDS]])


def upsert_records(spark: SparkSession, records: DataFrame, table_path: str, staging_path: str) -> None:
    """Merge accepted records into a table keyed by (topic, partition, offset).

    Loading the same records again, in any split or order, changes nothing.
    """
    acc = MSG.accepted(MSG.decode_records(records)).select(*[f.name for f in POSITION_SCHEMA.fields])
    bucket = F.concat_ws("-", F.col("topic"), F.col("partition").cast("string"),
                         F.floor(F.col("offset") / F.lit(MSG.ID_BUCKET_OFFSETS)).cast("string"))
    files.merge_by_key(spark, acc, table_path, ["topic", "partition", "offset"], bucket, staging_path,
                       POSITION_SCHEMA)


def upsert_by_source_position(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Exactly-once load of accepted records keyed by source position; returns the table."""
    work = new_work_dir(spark, "upsert_by_source_position")
    path = table_path or f"{work}/table"
    upsert_records(spark, topic_records(spark, data_dir), path, f"{work}/staging-1")
    return files.read(spark, path, POSITION_SCHEMA)


def republish_table(spark: SparkSession, data_dir: str, topic_path: str | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Encode stored readings as topic messages and write them to the topic with no key."""
    encoded = MSG.encode_readings(readings(spark, data_dir))
    path = topic_path or new_work_dir(spark, "republish_table")
    write_topic(to_topic_records(encoded), TOPIC_NAME, fmt=fmt, path=path)
    return encoded


def topic_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contents whose copy counts differ between accepted topic messages and stored readings."""
    topic_side = MSG.accepted(decoded_topic(spark, data_dir))
    return REC.content_count_diff(topic_side, readings(spark, data_dir), "in_topic", "in_table")


def send_log_vs_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contents whose copy counts differ between producer send logs and accepted topic messages."""
    logged = L.replay_send_log(read_table(spark, data_dir, "log_lines"))
    topic_side = MSG.accepted(decoded_topic(spark, data_dir))
    out = REC.content_count_diff(logged, topic_side, "logged", "in_topic")
    return out.select(*READING_FIELDS, "logged", "in_topic")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what each job above returns; the tests compare the jobs with it.

ASSIGN_IDS_SQL = """
SELECT "partition" AS src_partition, "offset" AS src_offset,
       row_number() OVER (ORDER BY "partition", "offset") AS id
FROM topic_records
"""

PARTITION_BALANCE_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts, count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM topic_records GROUP BY 1, 2
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
"""

FIRST_MESSAGES_SQL = """
SELECT topic, "partition", "offset", try(decode("key")) AS key_text, try(decode(value)) AS value_text
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS rn FROM topic_records)
WHERE rn <= 5
"""

DUPLICATE_MESSAGES_SQL = """
WITH r AS (SELECT value, "timestamp", "partition", "offset",
                  row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn,
                  count(*) OVER (PARTITION BY value) AS copies,
                  max("timestamp") OVER (PARTITION BY value) AS last_timestamp
           FROM topic_records WHERE value IS NOT NULL)
SELECT value, copies, "partition" AS first_partition, "offset" AS first_offset, last_timestamp
FROM r WHERE rn = 1 AND copies >= 2
"""

# Topic records decoded by the message rules, by position (bare NaN and Infinity
# tokens are marked first so the JSON parser accepts them and they fail as values).
_DECODED = r"""
WITH t AS (
  SELECT *, try(decode(value)) AS txt FROM topic_records
), j AS (
  SELECT *, regexp_replace(txt, ':\s*[+-]?(NaN|Infinity)(\s*[,}])', ':"~nonfinite~"\2', 'g') AS jtxt FROM t
), o AS (
  SELECT *, CASE WHEN coalesce(json_valid(jtxt), false) THEN json_type(jtxt) = 'OBJECT' ELSE false END AS is_obj
  FROM j
), k AS (
  SELECT *, CASE WHEN is_obj THEN json_keys(jtxt) END AS ks FROM o
), v AS (
  SELECT *,
    list_transform(range(1, 5), lambda i: CASE WHEN is_obj AND len(ks) = 4 THEN
        CASE json_type(jtxt, '$."' || replace(ks[i], '"', '\"') || '"')
             WHEN 'VARCHAR' THEN json_extract_string(jtxt, '$."' || replace(ks[i], '"', '\"') || '"')
             WHEN 'NULL' THEN NULL
             ELSE CAST(json_extract(jtxt, '$."' || replace(ks[i], '"', '\"') || '"') AS VARCHAR) END END) AS vs
  FROM k
), typed AS (
  SELECT *, vs[1] AS c_t, vs[2] AS t_t, vs[3] AS h_t, vs[4] AS ct_t,
    CASE WHEN regexp_full_match(vs[2], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
         THEN TRY_CAST(trim(vs[2]) AS DOUBLE) END AS t_v,
    CASE WHEN regexp_full_match(vs[3], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
         THEN TRY_CAST(round(TRY_CAST(trim(vs[3]) AS DECIMAL(38,18))) AS INTEGER) END AS h_v,
    CASE WHEN regexp_full_match(vs[4], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN TRY_CAST(vs[4] AS TIMESTAMP) END AS ct_v
  FROM v
), judged AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value' WHEN txt IS NULL THEN 'bad_utf8' WHEN NOT is_obj THEN 'bad_json'
         WHEN len(ks) <> 4 OR len(list_distinct(ks)) <> 4 THEN 'bad_shape'
         WHEN (t_t IS NOT NULL AND (t_v IS NULL OR isinf(t_v) OR isnan(t_v)))
           OR (h_t IS NOT NULL AND h_v IS NULL) OR (ct_t IS NOT NULL AND ct_v IS NULL)
           OR (c_t IS NOT NULL AND length(c_t) > 255) THEN 'bad_value' END AS reason
  FROM typed
), decoded AS (
  SELECT topic, "partition", "offset", "timestamp", value, reason,
         CASE WHEN reason IS NULL THEN c_t END AS CityName, CASE WHEN reason IS NULL THEN t_v END AS Temperature,
         CASE WHEN reason IS NULL THEN h_v END AS Humidity, CASE WHEN reason IS NULL THEN ct_v END AS CreationTime
  FROM judged
)
"""

SPLIT_REJECTS_SQL = _DECODED + """
SELECT topic, "partition", "offset", reason FROM decoded
"""

INGEST_TOPIC_SQL = _DECODED + """
SELECT row_number() OVER (ORDER BY "partition", "offset") AS id, CityName, Temperature, Humidity, CreationTime
FROM decoded WHERE reason IS NULL
"""

REJECT_SUMMARY_SQL = _DECODED + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, coalesce(reason, 'accepted') AS reason,
       count(*) AS records, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM decoded GROUP BY 1, 2
"""

THROUGHPUT_PER_MINUTE_SQL = _DECODED + """
SELECT date_trunc('minute', "timestamp") AS minute, count(*) AS records,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM decoded GROUP BY 1
"""

FUTURE_STAMPED_MESSAGES_SQL = _DECODED + """
SELECT topic, "partition", "offset", CityName, CreationTime,
       (epoch_us(CreationTime) - epoch_us("timestamp")) / 1e6 AS ahead_seconds
FROM decoded
WHERE reason IS NULL AND CreationTime IS NOT NULL AND (epoch_us(CreationTime) - epoch_us("timestamp")) / 1e6 > 60
"""

DELIVERY_LAG_BY_CITY_SQL = _DECODED + """
, lags AS (
  SELECT CityName, (epoch_us("timestamp") - epoch_us(CreationTime)) / 1e6 AS lag
  FROM decoded WHERE reason IS NULL AND CityName IS NOT NULL AND CreationTime IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CityName ORDER BY lag) AS r, count(*) OVER (PARTITION BY CityName) AS n
  FROM lags)
SELECT CityName, max(n) AS messages, max(lag) FILTER (WHERE r = ceil(0.5 * n)) AS p50_lag,
       max(lag) FILTER (WHERE r = ceil(0.95 * n)) AS p95_lag, max(lag) AS max_lag,
       count(*) FILTER (WHERE lag > 300) AS late_messages
FROM ranked GROUP BY CityName
"""

HEAVY_HITTER_CITIES_SQL = _DECODED + """
, c AS (SELECT CityName, count(*) AS messages FROM decoded WHERE reason IS NULL GROUP BY CityName)
SELECT CityName, messages FROM c WHERE messages >= 0.01 * (SELECT sum(messages) FROM c)
"""

TOPIC_TABLE_RECONCILE_SQL = _DECODED + """
, a AS (SELECT CityName, Temperature, Humidity, CreationTime, 1 AS x, 0 AS y FROM decoded WHERE reason IS NULL
        UNION ALL SELECT CityName, Temperature, Humidity, CreationTime, 0, 1 FROM weather_data)
SELECT CityName, Temperature, Humidity, CreationTime, CAST(sum(x) AS BIGINT) AS in_topic,
       CAST(sum(y) AS BIGINT) AS in_table
FROM a GROUP BY ALL HAVING sum(x) <> sum(y)
"""

UPSERT_BY_SOURCE_POSITION_SQL = _DECODED + """
SELECT topic, "partition", "offset", CityName, Temperature, Humidity, CreationTime FROM decoded WHERE reason IS NULL
"""

# The same rules binding fields by name: the four names must be exactly these.
_BY_NAME_VALUES = """[CASE json_type(jtxt, '$.CityName') WHEN 'VARCHAR' THEN json_extract_string(jtxt, '$.CityName')
                          WHEN 'NULL' THEN NULL ELSE CAST(json_extract(jtxt, '$.CityName') AS VARCHAR) END,
                     CASE json_type(jtxt, '$.Temperature') WHEN 'VARCHAR' THEN json_extract_string(jtxt, '$.Temperature')
                          WHEN 'NULL' THEN NULL ELSE CAST(json_extract(jtxt, '$.Temperature') AS VARCHAR) END,
                     CASE json_type(jtxt, '$.Humidity') WHEN 'VARCHAR' THEN json_extract_string(jtxt, '$.Humidity')
                          WHEN 'NULL' THEN NULL ELSE CAST(json_extract(jtxt, '$.Humidity') AS VARCHAR) END,
                     CASE json_type(jtxt, '$.CreationTime') WHEN 'VARCHAR' THEN json_extract_string(jtxt, '$.CreationTime')
                          WHEN 'NULL' THEN NULL ELSE CAST(json_extract(jtxt, '$.CreationTime') AS VARCHAR) END]"""
_POSITIONAL_VALUES = _DECODED[_DECODED.index("list_transform("):_DECODED.index(" AS vs\n")]
_DECODED_BY_NAME = (_DECODED.replace(_POSITIONAL_VALUES, "CASE WHEN is_obj AND len(ks) = 4 THEN " + _BY_NAME_VALUES + " END")
                    .replace("WHEN len(ks) <> 4 OR len(list_distinct(ks)) <> 4 THEN 'bad_shape'",
                             "WHEN len(ks) <> 4 OR len(list_distinct(ks)) <> 4 OR list_sort(ks) <> "
                             "['CityName', 'CreationTime', 'Humidity', 'Temperature'] THEN 'bad_shape'"))

DECODE_BY_NAME_SQL = _DECODED_BY_NAME + """
SELECT topic, "partition", "offset", CityName, Temperature, Humidity, CreationTime, reason FROM decoded
"""
