"""Jobs over the landed weather-API responses and the configured city keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import graph as G
from meteoflow.operators import places as PL
from meteoflow.operators import responses as RS
from meteoflow.session import new_work_dir
from meteoflow.sources import files
from meteoflow.sources.tables import read_table
from meteoflow.sources.topic import to_topic_records, write_topic

TOPIC_NAME = "weather.readings"


def classified_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.classify(read_table(spark, data_dir, "api_responses"))


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every response with its reject reason (NULL when accepted)."""
    return classified_responses(spark, data_dir).select("request_id", "city", "status", "reason")


def publish_classified(spark: SparkSession, classified: DataFrame, out_dir: str, fmt: str = "parquet",
                       topic_options: dict | None = None) -> DataFrame:
    """Audit every attempt, quarantine rejects and publish accepted messages (no key).

    With ``fmt="kafka"`` the messages go to the topic; otherwise they are appended
    to ``out_dir/topic`` in that format. Returns the published message rows.
    """
    classified = classified.persist()
    try:
        files.append(RS.audit_rows(classified), f"{out_dir}/audit")
        files.append(RS.quarantine_rows(classified), f"{out_dir}/quarantine")
        files.append(RS.message_values(RS.messages(classified)), f"{out_dir}/published")
    finally:
        classified.unpersist()
    published = spark.read.parquet(f"{out_dir}/published")
    write_topic(to_topic_records(published), TOPIC_NAME, fmt=fmt, path=f"{out_dir}/topic", options=topic_options)
    return published.select(*RS.MESSAGE_COLUMNS)


def publish_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn landed responses into reading messages, with audit and quarantine."""
    work = out_dir or new_work_dir(spark, "publish_readings")
    return publish_classified(spark, classified_responses(spark, data_dir), work)


def outbound_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The audit table of every attempted message, as written by :func:`publish_readings`."""
    work = out_dir or new_work_dir(spark, "outbound_audit")
    publish_classified(spark, classified_responses(spark, data_dir), work)
    return spark.read.parquet(f"{work}/audit")


def observation_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Keep the API's whole weather documents: writes and returns the table of observations."""
    path = path or f"{new_work_dir(spark, 'observation_table')}/observations"
    RS.observations(read_table(spark, data_dir, "api_responses")).write.parquet(path)
    return spark.read.parquet(path)


def locate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and position of every stored reading, by the places the weather API returned."""
    places = PL.named_places(read_table(spark, data_dir, "api_responses"))
    return PL.locate(read_table(spark, data_dir, "weather_data"), places)


def verify_city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places that answered each configured key, marking those that are not the place meant."""
    return PL.verify_keys(read_table(spark, data_dir, "city_keys"), read_table(spark, data_dir, "api_responses"))


def api_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.api_error_rates(classified_responses(spark, data_dir))


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.key_coverage(read_table(spark, data_dir, "city_keys"), classified_responses(spark, data_dir))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.retry_outcomes(classified_responses(spark, data_dir))


def condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.condition_counts(classified_responses(spark, data_dir))


def city_name_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.city_name_reconcile(classified_responses(spark, data_dir))


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.request_urls(read_table(spark, data_dir, "city_keys"))


def city_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings linked through (key asked, name returned) pairs, grouped transitively."""
    edges = RS.alias_edges(classified_responses(spark, data_dir))
    return G.component_table(G.connected_components(edges))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what each job above returns; the tests compare the jobs with it.

_CLASSIFIED = """
WITH parsed AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
  FROM api_responses
), typed AS (
  SELECT *,
         CASE WHEN is_object THEN json_type(body, '$.main.temp') END AS temp_type,
         CASE WHEN is_object THEN json_type(body, '$.main.humidity') END AS hum_type,
         CASE WHEN is_object THEN json_exists(body, '$.name') END AS has_name
  FROM parsed
), classified AS (
  SELECT *,
         CASE WHEN body IS NULL THEN 'no_response'
              WHEN NOT is_object THEN 'bad_json'
              WHEN NOT has_name OR temp_type IS NULL OR hum_type IS NULL THEN 'bad_shape'
              WHEN temp_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN 'bad_value'
              WHEN hum_type = 'NULL' THEN NULL
              WHEN hum_type IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract_string(body, '$.main.humidity') AS INTEGER) IS NOT NULL THEN NULL
              WHEN hum_type = 'DOUBLE'
                   AND CAST(json_extract(body, '$.main.humidity') AS DOUBLE)
                       = floor(CAST(json_extract(body, '$.main.humidity') AS DOUBLE))
                   AND TRY_CAST(CAST(json_extract(body, '$.main.humidity') AS DOUBLE) AS INTEGER) IS NOT NULL THEN NULL
              ELSE 'bad_value' END AS reason
  FROM typed
)
"""

CLASSIFY_RESPONSES_SQL = _CLASSIFIED + """
SELECT request_id, city, status, reason FROM classified
"""

API_ERROR_RATES_SQL = _CLASSIFIED + """
SELECT city, CAST(fetched_at AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE status = 200) AS ok, count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status = 401) AS unauthorized, count(*) FILTER (WHERE status = 429) AS throttled,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_error,
       count(*) FILTER (WHERE status IS NULL) AS timeouts, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       avg(elapsed_ms) AS mean_elapsed_ms
FROM classified GROUP BY 1, 2
"""

KEY_COVERAGE_SQL = _CLASSIFIED + """
, per_city AS (
  SELECT city, count(*) AS requests, count(*) FILTER (WHERE reason IS NULL) AS accepted,
         max(fetched_at) FILTER (WHERE reason IS NULL) AS last_accepted_at
  FROM classified GROUP BY city)
SELECT k.city_id, k.city, k.active, coalesce(p.requests, 0) AS requests, coalesce(p.accepted, 0) AS accepted,
       p.last_accepted_at
FROM city_keys k LEFT JOIN per_city p ON p.city = k.city
"""

CONDITION_COUNTS_SQL = _CLASSIFIED + """
SELECT city, CAST(fetched_at AS DATE) AS day, json_extract_string(body, '$.weather[0].main') AS condition,
       count(*) AS responses
FROM classified WHERE reason IS NULL GROUP BY 1, 2, 3
"""

RETRY_OUTCOMES_SQL = _CLASSIFIED + """
, nxt AS (
  SELECT request_id, city, reason, fetched_at,
         lead(request_id) OVER w AS n_id, lead(status) OVER w AS n_status, lead(reason) OVER w AS n_reason,
         lead(fetched_at) OVER w AS n_at
  FROM classified WINDOW w AS (PARTITION BY city ORDER BY fetched_at, request_id))
SELECT request_id, city, reason,
       CASE WHEN hit THEN n_id END AS retry_id, CASE WHEN hit THEN n_status END AS retry_status,
       CASE WHEN hit THEN n_reason IS NULL END AS retry_accepted,
       CASE WHEN hit THEN CAST(floor((epoch_us(n_at) - epoch_us(fetched_at)) / 1000) AS BIGINT) END AS gap_ms
FROM (SELECT *, n_id IS NOT NULL AND epoch_us(n_at) - epoch_us(fetched_at) <= 15000000 AS hit FROM nxt)
WHERE reason IS NOT NULL
"""

PUBLISH_READINGS_SQL = _CLASSIFIED + """
SELECT request_id,
       CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name')
            WHEN json_type(body, '$.name') = 'NULL' THEN NULL
            ELSE CAST(json_extract(body, '$.name') AS VARCHAR) END AS CityName,
       CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS Temperature,
       CAST(CAST(json_extract(body, '$.main.humidity') AS DOUBLE) AS INTEGER) AS Humidity,
       strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS CreationTime
FROM classified WHERE reason IS NULL
"""
