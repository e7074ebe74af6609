"""Ordered computations per key that stay parallel when one key is hot.

A window such as ``row_number() OVER (PARTITION BY city ORDER BY time)`` runs each
key in one task, so a city holding a third of all rows would hold a third of the
work. Here each key is cut into *segments*: contiguous, deterministic ranges of
its ordering position, sized to hold about ``rows_per_segment`` rows. Every
computation then runs in three steps:

1. a local window over ``(key, segment)`` - an even shuffle, no hot task;
2. a per-segment summary (count, sum, last rows...) and a prefix over the
   summaries of each key - tiny tables, one row per segment;
3. the prefix (the *carry*) joined back to the rows and combined with the local
   result.

The segment of a row is a pure function of its values and of per-key statistics
written once, so recomputing a lost partition gives the same segments.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.units import LARGE
from meteoflow.session import new_work_dir

SEG = "_seg"
ROWS_PER_SEGMENT_CONF = "spark.meteoflow.scan.rowsPerSegment"
DEFAULT_ROWS_PER_SEGMENT = 1_000_000


@dataclass
class Segmented:
    df: DataFrame                  # input rows plus the SEG column
    keys: list                     # key column names
    counts: DataFrame              # rows per key (``_n``)
    single: bool = False           # every key fits in one segment: no carries needed


def _rows_per_segment(df: DataFrame, rows: int | None) -> int:
    if rows:
        return int(rows)
    conf = df.sparkSession.conf.get(ROWS_PER_SEGMENT_CONF, None)
    return int(conf) if conf else DEFAULT_ROWS_PER_SEGMENT


def join_on_keys(left: DataFrame, right: DataFrame, keys: list, how: str = "left") -> DataFrame:
    """Join on ``keys`` (at least one) treating NULL keys as equal; ``right`` brings its other columns."""
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_rk{i}")
    cond = [left[k].eqNullSafe(renamed[f"_rk{i}"]) for i, k in enumerate(keys)]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_rk{i}" for i in range(len(keys))])


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back (cuts lineage).

    Worth it before several passes over an input that is costly to recompute,
    such as decoded messages.
    """
    from meteoflow.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def sized(df: DataFrame) -> DataFrame:
    """A small table written to the work folder and read back.

    Its size is then known, so joins send it to every task if it is small and shuffle by key
    otherwise.
    """
    path = new_work_dir(df.sparkSession, "ordered")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def segment(df: DataFrame, keys: list, position: Column, rows_per_segment: int | None = None,
            refine: bool = True, tiebreak: Column | None = None) -> Segmented:
    """Add SEG, the segment of each row within its key.

    ``position`` is a numeric column that never decreases along the ordering
    (a time in microseconds, an id, an offset). Rows with a NULL position fall in
    segment -1, ahead of all others. Statistics per key are a table of their own, joined to the rows.

    Widths assume positions spread evenly over their range. When a key holds
    more than twice the target, ``refine`` counts the rows of each segment and
    splits every segment holding more than twice the target at approximate
    quantiles of the position - or, when all its rows share one position (a pile
    of copies), at quantiles of ``tiebreak``, the next ordering column.
    """
    rows = _rows_per_segment(df, rows_per_segment)
    d = df.withColumn("_segx", position.cast("double"))
    d = d.withColumn("_tiex", (tiebreak if tiebreak is not None else F.lit(None)).cast("double"))
    stats = sized(d.groupBy(*keys).agg(F.min("_segx").alias("_lo"), F.max("_segx").alias("_hi"),
                                       F.count(F.lit(1)).alias("_n")))
    counts = stats.select(*keys, "_n")
    largest = stats.agg(F.max("_n")).first()[0] or 0
    if largest <= rows:
        # Every key fits in one segment: the per-key window is already bounded.
        return Segmented(d.drop("_segx", "_tiex").withColumn(SEG, F.lit(0).cast("long")), list(keys), counts, single=True)
    span = F.col("_hi") - F.col("_lo")
    width = F.when(span > 0, F.greatest(span * rows / F.col("_n"), F.lit(1e-9))).otherwise(F.lit(1.0))
    widths = stats.select(*keys, "_lo", width.alias("_w"))
    d = join_on_keys(d, widths, keys) if keys else d.crossJoin(F.broadcast(widths))  # one row without keys
    d = d.withColumn(SEG, F.coalesce(F.floor((F.col("_segx") - F.col("_lo")) / F.col("_w")), F.lit(-1)).cast("long"))
    d = d.drop("_lo", "_w")
    if refine and largest > 2 * rows:
        d = _refine(d, keys, rows)
    return Segmented(d.drop("_segx", "_tiex"), list(keys), counts)


_SPLIT = 64          # most boundaries that split a segment in one round


def _refine(d: DataFrame, keys: list, rows: int) -> DataFrame:
    """Split segments holding more than twice ``rows`` rows until none can be split any more.

    Each round counts rows per segment (partial aggregation), takes approximate
    quantiles over the overfull segments only - of the position, or of the
    tie-breaker where every row of the segment has the same position - and gives
    each of their rows a sub-segment: the boundaries below its value plus those at
    or below it, so that a pile of rows at a boundary is set apart from its
    neighbours. Segment ids are scaled so the order of (segment, sub-segment) is
    kept. Only rows equal in both columns stay together.
    """
    spread = F.when(F.col("_lo2") < F.col("_hi2"), F.lit(False)).when(F.col("_lo3") < F.col("_hi3"), F.lit(True))
    value = F.when(F.col("_tie"), F.col("_tiex")).otherwise(F.col("_segx"))
    while True:
        counts = d.groupBy(*keys, SEG).agg(
            F.count(F.lit(1)).alias("_c"), F.min("_segx").alias("_lo2"), F.max("_segx").alias("_hi2"),
            F.min("_tiex").alias("_lo3"), F.max("_tiex").alias("_hi3"))
        over = sized(counts.where(F.col("_c") > 2 * rows).select(*keys, SEG, "_c", spread.alias("_tie")).where(
            F.col("_tie").isNotNull()))
        most = over.agg(F.max("_c")).first()[0]
        if most is None:
            return d
        m = min(_SPLIT, max(2, math.ceil(most / rows)))
        bounds = sized(join_on_keys(d, over.drop("_c"), keys + [SEG], "inner").groupBy(*keys, SEG, "_tie").agg(
            F.percentile_approx(value, [i / m for i in range(1, m)], 10_000).alias("_b")))
        d = join_on_keys(d, bounds, keys + [SEG])
        sub = F.size(F.filter("_b", lambda b: b < value)) + F.size(F.filter("_b", lambda b: b <= value))
        d = d.withColumn(SEG, F.col(SEG) * (2 * _SPLIT) + F.when(F.col("_b").isNotNull(), sub).otherwise(0)).drop("_b", "_tie")


def nearest_valid(df: DataFrame, keys: list, order: list, reverse_order: list, position: Column, value: Column,
                  valid: Column, before_out: str, after_out: str, rows_per_segment: int | None = None,
                  tiebreak: Column | None = None) -> DataFrame:
    """``value`` of the nearest earlier and the nearest later row of the key where ``valid`` holds.

    ``reverse_order`` is ``order`` with every direction flipped. Both directions
    share one segmentation and one shuffle; each uses a running frame (a frame
    reaching to the end of the partition would cost quadratic time).
    """
    s = segment(df.withColumn("_ordv", F.when(valid, value)), keys, position, rows_per_segment, tiebreak=tiebreak)
    running = Window.unboundedPreceding
    local = (s.df.withColumn("_lrn", F.row_number().over(_local_window(keys, order)))
             .withColumn("_lb", F.last("_ordv", ignorenulls=True).over(
                 _local_window(keys, order).rowsBetween(running, -1)))
             .withColumn("_la", F.last("_ordv", ignorenulls=True).over(
                 _local_window(keys, reverse_order).rowsBetween(running, -1))))
    if s.single:
        return (local.withColumn(before_out, F.col("_lb")).withColumn(after_out, F.col("_la"))
                .drop("_ordv", "_lrn", "_lb", "_la", SEG))
    present = F.when(F.col("_ordv").isNotNull(), F.col("_lrn"))
    summary = local.groupBy(*keys, SEG).agg(F.max_by("_ordv", present).alias("_slast"),
                                            F.min_by("_ordv", present).alias("_sfirst"))
    carry = summary.select(
        *keys, SEG,
        F.last("_slast", ignorenulls=True).over(_carry_window(keys).rowsBetween(running, -1)).alias("_cb"),
        F.last("_sfirst", ignorenulls=True).over(
            Window.partitionBy(*keys).orderBy(F.col(SEG).desc()).rowsBetween(running, -1)).alias("_ca"))
    res = _join_carry(local, carry, s)
    return (res.withColumn(before_out, F.coalesce("_lb", "_cb")).withColumn(after_out, F.coalesce("_la", "_ca"))
            .drop("_ordv", "_lrn", "_lb", "_la", "_cb", "_ca", SEG))


def string_position(text: Column, prefix_bytes: int = 6) -> Column:
    """A number that never decreases as strings increase in code-point order.

    Spark orders strings by their UTF-8 bytes; the first ``prefix_bytes`` bytes,
    read as a big-endian number, keep that order (strings sharing a prefix tie,
    which only puts them in the same segment).
    """
    head = F.hex(F.substring(F.encode(text, "UTF-8"), 1, prefix_bytes))
    return F.conv(F.rpad(head, 2 * prefix_bytes, "0"), 16, 10).cast("double")


def _local_window(keys: list, order: list) -> Window:
    return Window.partitionBy(*keys, SEG).orderBy(*order)


def _carry_window(keys: list) -> Window:
    return Window.partitionBy(*keys).orderBy(SEG)


def _join_carry(local: DataFrame, carry: DataFrame, s: Segmented) -> DataFrame:
    return join_on_keys(local, carry, s.keys + [SEG])


def row_number(df: DataFrame, keys: list, order: list, position: Column, out: str,
               rows_per_segment: int | None = None, tiebreak: Column | None = None) -> DataFrame:
    """``out`` = 1..n within each key along ``order``."""
    s = segment(df, keys, position, rows_per_segment, tiebreak=tiebreak)
    local = s.df.withColumn("_lrn", F.row_number().over(_local_window(keys, order)))
    if s.single:
        return local.withColumn(out, F.col("_lrn").cast("long")).drop("_lrn", SEG)
    summary = local.groupBy(*keys, SEG).agg(F.count(F.lit(1)).alias("_cnt"))
    carry = summary.select(*keys, SEG, F.coalesce(
        F.sum("_cnt").over(_carry_window(keys).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_base"))
    res = _join_carry(local, carry, s)
    return res.withColumn(out, (F.col("_base") + F.col("_lrn")).cast("long")).drop("_base", "_lrn", SEG)


def running_sum(df: DataFrame, keys: list, order: list, position: Column, value: Column, out: str,
                scale: int = 10, rows_per_segment: int | None = None) -> DataFrame:
    """``out`` = sum of ``value`` over this row and all earlier rows of its key.

    Summed as DECIMAL(38, scale) so the result does not depend on partitioning.
    Values too large for that are summed as doubles and added.
    """
    zero, none = F.lit(0).cast(f"decimal(38,{scale})"), F.lit(0.0)
    parts = F.struct(F.when(F.abs(value) < LARGE, value).cast(f"decimal(38,{scale})").alias("exact"),
                     F.when(F.abs(value) >= LARGE, value).alias("large"))
    s = segment(df.withColumn("_ordv", parts), keys, position, rows_per_segment)
    so_far = _local_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    local = s.df.withColumns({"_lsum": F.coalesce(F.sum("_ordv.exact").over(so_far), zero),
                              "_llarge": F.coalesce(F.sum("_ordv.large").over(so_far), none)})
    if s.single:
        return local.withColumn(out, F.col("_lsum").cast("double") + F.col("_llarge")).drop(
            "_ordv", "_lsum", "_llarge", SEG)
    summary = local.groupBy(*keys, SEG).agg(F.sum("_ordv.exact").alias("_ssum"), F.sum("_ordv.large").alias("_slarge"))
    before = _carry_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, SEG, F.coalesce(F.sum("_ssum").over(before), zero).alias("_carry"),
                           F.coalesce(F.sum("_slarge").over(before), none).alias("_clarge"))
    res = _join_carry(local, carry, s)
    total = (F.col("_carry") + F.col("_lsum")).cast("double") + F.col("_clarge") + F.col("_llarge")
    return res.withColumn(out, total).drop("_ordv", "_lsum", "_llarge", "_carry", "_clarge", SEG)


def max_before(df: DataFrame, keys: list, order: list, position: Column, value: Column, out: str,
               rows_per_segment: int | None = None) -> DataFrame:
    """``out`` = largest ``value`` among the rows strictly before this one in its key."""
    s = segment(df.withColumn("_ordv", value), keys, position, rows_per_segment)
    local = s.df.withColumn("_lmax", F.max("_ordv").over(
        _local_window(keys, order).rowsBetween(Window.unboundedPreceding, -1)))
    if s.single:
        return local.withColumn(out, F.col("_lmax")).drop("_ordv", "_lmax", SEG)
    summary = local.groupBy(*keys, SEG).agg(F.max("_ordv").alias("_smax"))
    carry = summary.select(*keys, SEG, F.max("_smax").over(
        _carry_window(keys).rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    res = _join_carry(local, carry, s)
    return res.withColumn(out, F.greatest("_lmax", "_carry")).drop("_ordv", "_lmax", "_carry", SEG)


def previous_rows(df: DataFrame, keys: list, order: list, position: Column, fields: list, k: int,
                  out: str, rows_per_segment: int | None = None, tiebreak: Column | None = None) -> DataFrame:
    """``out`` = array of up to ``k`` structs of ``fields`` from the rows just before
    this one in its key, oldest first (empty for the first row).

    For the next rows instead, pass a descending ``order`` and a negated ``position``.
    """
    s = segment(df.withColumn("_ordrow", F.struct(*fields)), keys, position, rows_per_segment, tiebreak=tiebreak)
    wl = _local_window(keys, order)
    local = (s.df.withColumn("_lrn", F.row_number().over(wl))
             .withColumn("_lprev", F.collect_list("_ordrow").over(wl.rowsBetween(-k, -1)))
             .withColumn("_lcnt", F.count(F.lit(1)).over(Window.partitionBy(*keys, SEG))))
    if s.single:
        return local.withColumn(out, F.col("_lprev")).drop("_ordrow", "_lrn", "_lprev", "_lcnt", SEG)
    tail = local.where(F.col("_lrn") > F.col("_lcnt") - k)
    summary = tail.groupBy(*keys, SEG).agg(
        F.sort_array(F.collect_list(F.struct("_lrn", "_ordrow"))).alias("_tail"))
    summary = summary.select(*keys, SEG, F.transform("_tail", lambda x: x["_ordrow"]).alias("_tail"))
    flat = F.flatten(F.collect_list("_tail").over(_carry_window(keys).rowsBetween(-k, -1)))
    carry = summary.select(*keys, SEG, flat.alias("_carry"))
    res = _join_carry(local, carry, s)
    empty = F.filter(F.col("_lprev"), lambda x: F.lit(False))
    full = F.concat(F.coalesce(F.col("_carry"), empty), F.col("_lprev"))
    picked = F.slice(full, F.greatest(F.size(full) - F.lit(k - 1), F.lit(1)), F.lit(k))
    return res.withColumn(out, picked).drop("_ordrow", "_lrn", "_lprev", "_lcnt", "_carry", SEG)


def last_valid_before(df: DataFrame, keys: list, order: list, position: Column, value: Column,
                      valid: Column, out: str, rows_per_segment: int | None = None) -> DataFrame:
    """``out`` = ``value`` of the nearest earlier row of the key where ``valid`` holds.

    For the nearest later row, pass a descending ``order`` and a negated ``position``.
    """
    s = segment(df.withColumn("_ordv", F.when(valid, value)), keys, position, rows_per_segment)
    wl = _local_window(keys, order)
    local = (s.df.withColumn("_lrn", F.row_number().over(wl))
             .withColumn("_llast", F.last("_ordv", ignorenulls=True).over(
                 wl.rowsBetween(Window.unboundedPreceding, -1))))
    if s.single:
        return local.withColumn(out, F.col("_llast")).drop("_ordv", "_lrn", "_llast", SEG)
    summary = local.groupBy(*keys, SEG).agg(
        F.max_by("_ordv", F.when(F.col("_ordv").isNotNull(), F.col("_lrn"))).alias("_slast"))
    carry = summary.select(*keys, SEG, F.last("_slast", ignorenulls=True).over(
        _carry_window(keys).rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    res = _join_carry(local, carry, s)
    return res.withColumn(out, F.coalesce("_llast", "_carry")).drop("_ordv", "_lrn", "_llast", "_carry", SEG)


def values_at_ranks(df: DataFrame, keys: list, value: str, targets: dict,
                    rows_per_segment: int | None = None, materialize: bool = False,
                    tiebreak: str | None = None) -> DataFrame:
    """Exact order statistics per key.

    ``targets`` maps an output name to a Column of the 1-based rank wanted,
    written in terms of ``_n`` (rows of the key). Returns one row per key with
    ``_n`` and one column per target. Rows with a NULL ``value`` are ignored.
    ``tiebreak`` names a numeric column that orders rows of equal value, so a
    pile of equal values can still be spread over several tasks.
    """
    extra = [tiebreak] if tiebreak else []
    data = df.where(F.col(value).isNotNull()).select(*keys, value, *extra)
    if materialize:
        data = materialized(data)
    s = segment(data, keys, F.col(value), rows_per_segment, tiebreak=F.col(tiebreak) if tiebreak else None)
    order = [F.col(value).asc()] + [F.col(c).asc() for c in extra]
    local = s.df.withColumn("_lrn", F.row_number().over(_local_window(keys, order)))
    if s.single:
        ranked = local.withColumn("_rank", F.col("_lrn"))
    else:
        summary = local.groupBy(*keys, SEG).agg(F.count(F.lit(1)).alias("_cnt"))
        carry = summary.select(*keys, SEG, F.coalesce(
            F.sum("_cnt").over(_carry_window(keys).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_base"))
        ranked = _join_carry(local, carry, s).withColumn("_rank", F.col("_base") + F.col("_lrn"))
    # One row without keys.
    ranked = join_on_keys(ranked, s.counts, keys) if keys else ranked.crossJoin(F.broadcast(s.counts))
    wanted = ranked.select(*keys, "_n", "_rank", value,
                           *[c.alias(f"_t_{name}") for name, c in targets.items()])
    hit = F.lit(False)
    for name in targets:
        hit = hit | (F.col("_rank") == F.col(f"_t_{name}"))
    aggs = [F.max(F.when(F.col("_rank") == F.col(f"_t_{name}"), F.col(value))).alias(name) for name in targets]
    return wanted.where(hit).groupBy(*keys).agg(F.first("_n").alias("_n"), *aggs)
