"""Segmented ordered scans equal plain per-key windows, however small the segments."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meteoflow.functions.timecols import ntz_micros
from meteoflow.operators import ordered
from meteoflow.sources.tables import readings
from tests.compare import assert_same_rows

SEGMENT_SIZES = [3, 50, 10_000_000]


@pytest.fixture(scope="module")
def rows(spark, odd):
    r = readings(spark, odd).where(F.col("CreationTime").isNotNull())
    return r.select("id", "CityName", "CreationTime", "Temperature").cache()


def _order():
    return [F.col("CreationTime").asc(), F.col("id").asc()]


@pytest.mark.parametrize("size", SEGMENT_SIZES)
def test_row_number(rows, size):
    got = ordered.row_number(rows, ["CityName"], _order(), ntz_micros("CreationTime"), "rn", size)
    want = rows.withColumn("rn", F.row_number().over(Window.partitionBy("CityName").orderBy(*_order())))
    assert_same_rows(got.select("id", "rn").collect(), want.select("id", "rn").collect(), label="row_number")


@pytest.mark.parametrize("size", SEGMENT_SIZES)
def test_row_number_without_key(rows, size):
    got = ordered.row_number(rows, [], [F.col("id").asc()], F.col("id"), "rn", size)
    want = rows.withColumn("rn", F.row_number().over(Window.orderBy("id")))
    assert_same_rows(got.select("id", "rn").collect(), want.select("id", "rn").collect(), label="global")


@pytest.mark.parametrize("size", SEGMENT_SIZES)
def test_running_sum(rows, size):
    v = F.coalesce(F.col("Temperature"), F.lit(0.0))
    got = ordered.running_sum(rows, ["CityName"], [F.col("id").asc()], F.col("id"), v, "s", rows_per_segment=size)
    w = Window.partitionBy("CityName").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    want = rows.withColumn("s", F.sum(v.cast("decimal(38,10)")).over(w).cast("double"))
    assert_same_rows(got.select("id", "s").collect(), want.select("id", "s").collect(), label="running_sum")


@pytest.mark.parametrize("size", SEGMENT_SIZES)
def test_max_before(rows, size):
    got = ordered.max_before(rows, ["CityName"], [F.col("id").asc()], F.col("id"), F.col("CreationTime"), "m", size)
    w = Window.partitionBy("CityName").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = rows.withColumn("m", F.max("CreationTime").over(w))
    assert_same_rows(got.select("id", "m").collect(), want.select("id", "m").collect(), label="max_before")


@pytest.mark.parametrize("size", SEGMENT_SIZES)
def test_previous_rows(rows, size):
    got = ordered.previous_rows(rows, ["CityName"], _order(), ntz_micros("CreationTime"), ["id"], 4, "p", size)
    w = Window.partitionBy("CityName").orderBy(*_order()).rowsBetween(-4, -1)
    want = rows.withColumn("p", F.collect_list(F.struct("id")).over(w))
    norm = lambda df: [(r["id"], tuple(x["id"] for x in r["p"])) for r in df.select("id", "p").collect()]
    assert sorted(norm(got)) == sorted(norm(want))


@pytest.mark.parametrize("size", SEGMENT_SIZES)
def test_next_valid(rows, size):
    good = F.col("Temperature").isNotNull()
    got = ordered.last_valid_before(rows, ["CityName"], [F.col("CreationTime").desc(), F.col("id").desc()],
                                    -ntz_micros("CreationTime"), F.col("id"), good, "n", size)
    w = Window.partitionBy("CityName").orderBy(*_order()).rowsBetween(1, Window.unboundedFollowing)
    want = rows.withColumn("n", F.first(F.when(good, F.col("id")), ignorenulls=True).over(w))
    assert_same_rows(got.select("id", "n").collect(), want.select("id", "n").collect(), label="next_valid")


@pytest.mark.parametrize("size", SEGMENT_SIZES)
def test_values_at_ranks_is_exact_median(spark, rows, size):
    t = rows.where(F.col("Temperature").isNotNull() & F.col("CityName").isNotNull())
    n = F.col("_n")
    got = ordered.values_at_ranks(t, ["CityName"], "Temperature",
                                  {"lo": F.floor((n + 1) / 2), "hi": F.ceil((n + 1) / 2)}, size)
    got = got.select("CityName", ((F.col("lo") + F.col("hi")) / 2).alias("med"))
    want = t.groupBy("CityName").agg(F.median("Temperature").alias("med"))
    assert_same_rows(got.collect(), want.collect(), label="median")


def test_hot_key_is_spread_over_segments(spark, rows):
    s = ordered.segment(rows, ["CityName"], ntz_micros("CreationTime"), rows_per_segment=100)
    per_key = s.df.groupBy("CityName").agg(F.countDistinct(ordered.SEG).alias("segs"), F.count("*").alias("n"))
    for r in per_key.collect():
        if r["n"] > 1000:
            assert r["segs"] >= r["n"] // 400


@pytest.mark.parametrize("size", [1, 2, 10_000_000])
def test_row_number_by_string_position(spark, size):
    # Made-up names sharing long prefixes, for the test only.
    names = ["", "a", "ab", "abcdefgh", "abcdefgi", "abcdefg", "Zürich", "Zurich", "zebra", "Ärhus", "b" * 300]
    df = spark.createDataFrame([(n,) for n in names], "CityName string")
    got = ordered.row_number(df, [], [F.col("CityName").asc()], ordered.string_position(F.col("CityName")),
                             "rn", size)
    expected = {n: i + 1 for i, n in enumerate(sorted(names, key=lambda x: x.encode("utf-8")))}
    assert {r["CityName"]: r["rn"] for r in got.collect()} == expected


@pytest.mark.parametrize("size", SEGMENT_SIZES)
def test_nearest_valid_both_ways(rows, size):
    good = F.col("Temperature").isNotNull()
    got = ordered.nearest_valid(rows, ["CityName"], _order(), [F.col("CreationTime").desc(), F.col("id").desc()],
                                ntz_micros("CreationTime"), F.col("id"), good, "b", "a", size)
    w = Window.partitionBy("CityName").orderBy(*_order())
    want = (rows.withColumn("b", F.last(F.when(good, F.col("id")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("a", F.first(F.when(good, F.col("id")), ignorenulls=True).over(
                w.rowsBetween(1, Window.unboundedFollowing))))
    assert_same_rows(got.select("id", "b", "a").collect(), want.select("id", "b", "a").collect(), label="nearest")


def test_refined_segments_bound_bunched_values(spark):
    # Made-up heavy-tailed values: most are tiny, a few are huge.
    vals = [(i % 3, float(i % 97) / 1000.0 if i % 50 else float(i) * 1000.0) for i in range(6000)]
    df = spark.createDataFrame(vals, "k int, v double")
    plain = ordered.segment(df, ["k"], F.col("v"), rows_per_segment=100, refine=False)
    fine = ordered.segment(df, ["k"], F.col("v"), rows_per_segment=100, refine=True)
    biggest = lambda s: s.df.groupBy("k", ordered.SEG).count().agg(F.max("count")).first()[0]
    assert biggest(plain) > 1000
    assert biggest(fine) <= 400
    n = F.col("_n")
    got = ordered.values_at_ranks(df, ["k"], "v", {"p": F.ceil(n * 0.95), "q": F.ceil(n * 0.5)}, 100)
    for r in got.collect():
        xs = sorted(v for k, v in vals if k == r["k"])
        assert r["p"] == xs[-(-95 * len(xs) // 100) - 1] and r["q"] == xs[-(-len(xs) // 2) - 1]


def test_pile_of_copies_is_split_by_tiebreak(spark):
    # Made-up rows: one key whose rows mostly share one time, plus a spread.
    vals = [(1, 5_000_000 if i % 10 else i, i) for i in range(5000)] + [(2, i, i) for i in range(300)]
    df = spark.createDataFrame(vals, "k int, t long, id long")
    s = ordered.segment(df, ["k"], F.col("t"), rows_per_segment=100, tiebreak=F.col("id"))
    biggest = s.df.groupBy("k", ordered.SEG).count().agg(F.max("count")).first()[0]
    assert biggest <= 400
    got = ordered.row_number(df, ["k"], [F.col("t").asc(), F.col("id").asc()], F.col("t"), "rn", 100,
                             tiebreak=F.col("id"))
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy("t", "id")))
    assert_same_rows(got.select("id", "k", "rn").collect(), want.select("id", "k", "rn").collect(), label="pile")
