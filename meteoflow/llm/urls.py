"""Allow and block lists for page addresses, matched by a sort-merge range join.

A host is written backwards, ``www.example.com`` as ``com.example.www.``, so that a
rule for a host and its subdomains becomes an interval of keys. Hosts and the
starts of rules are sorted together and swept once. Rules nest like the domains
they are for, so the sweep keeps a stack: at each depth, the rule that started last.
Those whose interval has not ended hold for the host at hand.

Everything is DataFrame operations. Pages are folded to distinct hosts before the
sweep, so a host with very many pages costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "."), F.lit("."))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", page_id: str = "page_id",
          default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decides and its ``verdict``, one row per row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``, with hosts in lower case, and is small
    against the pages: every task of the sweep sorts it in. A rule fits pages of its
    host and all subdomains whose path starts with the rule's. The longest rule wins,
    a block before an allow of the same text. Pages without a rule, null addresses
    included, get ``default``. Repeated rows are judged alike; other columns are ignored.
    """
    spark = pages.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"),
                         path_of(F.col(url)).alias("path"))
    by_host = rules.where("host <> ''").groupBy("host").agg(F.collect_list(F.struct(
        "path", F.concat("host", "path").alias("rule"), "verdict")).alias("rules"))
    starts = by_host.select(host_key(F.col("host")).alias("key"), "rules",
                            F.size(F.split("host", "\\.")).alias("depth"))
    depths = sorted(r["depth"] for r in starts.select("depth").distinct().collect()) or [1]

    hosts = known.select("host").distinct().select(
        F.pmod(F.xxhash64("host"), F.lit(tasks)).cast("int").alias("task"), host_key(F.col("host")).alias("key"), "host",
        F.lit(None).cast(starts.schema["rules"].dataType).alias("rules"), F.lit(None).cast("int").alias("depth"))
    starts = starts.select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), "key",
                           F.lit(None).cast("string").alias("host"), "rules", "depth")
    sweep = Window.partitionBy("task").orderBy("key", F.col("host").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    stack = [F.last(F.when(F.col("depth") == d, F.struct("key", "rules")), ignorenulls=True).over(sweep) for d in depths]
    swept = hosts.unionByName(starts).select("host", "key", F.array(*stack).alias("stack"))
    # An interval ends where its key's last dot would be the next character, a slash.
    open_rules = F.flatten(F.transform(
        F.filter("stack", lambda s: F.col("key") < F.regexp_replace(s["key"], "\\.$", "/")), lambda s: s["rules"]))
    held = swept.where("host IS NOT NULL").select("host", open_rules.alias("rules")).where(F.size("rules") > 0)

    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    longest = F.array_max(F.transform(fitting, lambda r: F.struct(
        F.length(r["rule"]).alias("length"), r["verdict"].alias("verdict"), r["rule"].alias("rule"))))
    return known.join(held, "host", "left").withColumn("best", longest).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
