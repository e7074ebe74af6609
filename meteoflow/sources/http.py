"""Fetching one current-weather document per city key from an HTTP API.

The fetch runs on the executors with ``mapInPandas``: keys are spread over
``partitions`` tasks (which also bounds concurrent calls), each task calls the
transport for its keys, stamps the fetch time and yields one row per key,
including failed calls. Land the result once and let later steps read the
landed table, since every task retry repeats the calls.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.functions.names import DEFAULT_BASE_URL, request_url
from meteoflow.sources import files

RESPONSE_SCHEMA = "city string, status int, body string, fetched_at timestamp_ntz, elapsed_ms int"

# A transport takes a request address and returns (status, body); it raises on
# timeout or connection failure.
Transport = Callable[[str], tuple]


def urllib_transport(api_key: str, timeout_seconds: float = 10.0) -> Transport:
    """A transport using the standard library; the API key is appended here, never stored."""
    import urllib.error
    import urllib.request

    def call(url: str) -> tuple:
        try:
            with urllib.request.urlopen(f"{url}&appid={api_key}", timeout=timeout_seconds) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return call


ANSWERS = T.StructType([T.StructField("city_id", T.LongType()), T.StructField("city", T.StringType()),
                        T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
                        T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("elapsed_ms", T.IntegerType())])


def ask_once(keys: DataFrame, transport: Transport, path: str, partitions: int = 8) -> DataFrame:
    """Ask for every key (``city_id, city, url``) that has no answer in the table at ``path``; returns that table.

    Every task lands its answers when it is through. If one is lost with its executor, only
    its own keys are asked again.
    """
    spark = keys.sparkSession
    fetch = _fetcher(transport)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for answers in fetch(iter([batch])):
                answers.insert(0, "city_id", batch["city_id"].to_numpy())
                yield answers

    missing = keys.join(files.read(spark, path, ANSWERS).select("city_id"), "city_id", "left_anti")
    if not missing.isEmpty():
        missing.repartition(partitions).mapInPandas(ask, ANSWERS).write.mode("append").parquet(path)
    return files.read(spark, path, ANSWERS)


def _fetcher(transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for city, url in zip(batch["city"], batch["url"]):
                start = time.monotonic()
                try:
                    status, body = transport(url)
                    elapsed = int((time.monotonic() - start) * 1000)
                except Exception:
                    status, body, elapsed = None, None, None
                out.append((city, status, body, dt.datetime.now(), elapsed))
            yield pd.DataFrame(out, columns=["city", "status", "body", "fetched_at", "elapsed_ms"]).astype(
                {"status": "Int32", "elapsed_ms": "Int32"})

    return fetch


def lookup_by_key(keys: DataFrame, transport: Transport, partitions: int = 8,
                  base: str = DEFAULT_BASE_URL) -> DataFrame:
    """One landed response per key: ``city, status, body, fetched_at, elapsed_ms``."""
    requests = keys.select("city", request_url("city", base).alias("url")).repartition(partitions)
    return requests.mapInPandas(_fetcher(transport), RESPONSE_SCHEMA)


def land_responses(keys: DataFrame, transport: Transport, path: str, partitions: int = 8,
                   base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Look up every key once, append the responses to the table at ``path`` and return that table.

    Reading the result again reads the table and calls nothing.
    """
    lookup_by_key(keys, transport, partitions, base).write.mode("append").parquet(path)
    return keys.sparkSession.read.parquet(path)


def active_keys(city_keys: DataFrame) -> DataFrame:
    return city_keys.where(F.col("active"))
