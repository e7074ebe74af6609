"""Parquet tables kept at a path: create, append, replace days or buckets, merge by key.

Spark writes with commit protocols that only publish complete files; these
helpers add the table-level rules (idempotent re-writes, merges) on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging data, superseded snapshots)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: list | None = None) -> None:
    """Create an empty Parquet table with ``schema`` at ``path`` if none is there."""
    if exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The table at ``path``; with a ``schema``, an empty one where nothing has been written yet."""
    if schema is None:
        return spark.read.parquet(path)
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def append(df: DataFrame, path: str, partition_by: list | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list) -> None:
    """Write ``df`` replacing only the partitions it holds (dynamic overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


# Largest number of touched buckets listed in a partition filter.
MAX_LISTED_BUCKETS = 10_000


def merge_by_key(spark: SparkSession, updates: DataFrame, path: str, keys: list, bucket: F.Column,
                 staging: str, schema: T.StructType) -> None:
    """Upsert ``updates`` into the table at ``path`` on ``keys``.

    The table is partitioned by a ``bucket`` column computed from the keys; only
    the buckets that ``updates`` touches are read, merged (an update replaces the
    row with the same key) and rewritten. Re-running the same update changes
    nothing. ``staging`` holds the merged buckets until they are published. A rerun
    that finds them complete there publishes them first, as the table may lack
    buckets that an interrupted run was replacing.
    """
    if exists(spark, f"{staging}/_SUCCESS"):
        replace_partitions(spark.read.parquet(staging), path, ["bucket"])
    upd = updates.withColumn("bucket", bucket).dropDuplicates(keys + ["bucket"])
    upd = upd.select(*[f.name for f in schema.fields], "bucket")
    # Several passes read the updates; keep them for the duration of the merge
    # instead of recomputing them (in a streaming batch, the whole micro-batch).
    upd = upd.persist()
    try:
        if upd.isEmpty():
            return
        if exists(spark, path):
            touched = upd.select("bucket").distinct()
            listed = touched.limit(MAX_LISTED_BUCKETS + 1).collect()
            current = spark.read.parquet(path)
            if len(listed) <= MAX_LISTED_BUCKETS:
                # A short list prunes the untouched bucket folders before reading.
                current = current.where(F.col("bucket").isin([r["bucket"] for r in listed]))
            else:
                # Most buckets are touched: read all and keep rows of touched buckets
                # (adaptive execution picks broadcast or shuffle by measured size).
                current = current.join(touched, "bucket", "left_semi")
            kept = current.join(upd.select(*keys), keys, "left_anti").select(*upd.columns)
            merged = kept.unionByName(upd)
        else:
            merged = upd
        merged.write.mode("overwrite").partitionBy("bucket").parquet(staging)
    finally:
        upd.unpersist()
    replace_partitions(spark.read.parquet(staging), path, ["bucket"])
    delete_own(spark, staging)


def latest_batch(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest complete ``batch=N`` folder under ``path``, of those below ``before`` if given (else empty)."""
    batches = [int(n.split("=", 1)[1]) for n in list_dirs(spark, path) if n.startswith("batch=")]
    for n in sorted((b for b in batches if before is None or b < before), reverse=True):
        if exists(spark, f"{path}/batch={n}/_SUCCESS"):
            return spark.read.schema(schema).parquet(f"{path}/batch={n}")
    return spark.createDataFrame([], schema)


def next_version(spark: SparkSession, path: str) -> int:
    versions = [int(n.split("=", 1)[1]) for n in list_dirs(spark, path) if n.startswith("v=")]
    return max(versions, default=0) + 1


def current_version_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete snapshot of a snapshot table."""
    versions = sorted((int(n.split("=", 1)[1]) for n in list_dirs(spark, path) if n.startswith("v=")), reverse=True)
    for v in versions:
        if exists(spark, f"{path}/v={v}/_SUCCESS"):
            return f"{path}/v={v}"
    return None


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest complete version of a snapshot table (empty if none)."""
    current = current_version_path(spark, path)
    if current is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(current)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next complete version of a snapshot table; returns that version."""
    target = f"{path}/v={next_version(df.sparkSession, path)}"
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def upsert_snapshot(spark: SparkSession, updates: DataFrame, path: str, keys: list, newer: F.Column | None,
                    schema: T.StructType) -> DataFrame:
    """Upsert into a small keyed state table stored as numbered complete snapshots.

    Each commit writes ``v=<n+1>`` holding, per key, the newer of the current row
    and the update (``newer`` orders rows; the larger wins). Readers take the
    newest snapshot with a ``_SUCCESS`` marker, so a failed commit is invisible.
    Suited to state with one row per key, such as the latest reading per city.
    """
    cols = [f.name for f in schema.fields]
    current = read_current(spark, path, schema)
    both = current.select(*cols, F.lit(0).alias("_src")).unionByName(updates.select(*cols, F.lit(1).alias("_src")))
    order = newer if newer is not None else F.col("_src")
    best = both.groupBy(*keys).agg(F.max(F.struct(order.alias("_o"), F.col("_src"), *[F.col(c) for c in cols
                                                                                  if c not in keys])).alias("_b"))
    out = best.select(*keys, *[F.col("_b")[c].alias(c) for c in cols if c not in keys]).select(*cols)
    target = f"{path}/v={next_version(spark, path)}"
    out.write.mode("errorifexists").parquet(target)
    return spark.read.schema(schema).parquet(target)


READINGS_DDL = """CREATE TABLE IF NOT EXISTS {name} (
  id BIGINT NOT NULL, CityName STRING, Temperature DOUBLE, Humidity INT, CreationTime TIMESTAMP_NTZ
) USING parquet LOCATION '{location}'"""


def create_readings_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Register the readings table in the catalog (creating it if absent) at ``location``.

    BI tools and SQL users then query it by name; the files at ``location`` stay
    the source of truth, so another session re-attaches with the same statement.
    """
    spark.sql(READINGS_DDL.format(name=name, location=location))
    return spark.table(name)
