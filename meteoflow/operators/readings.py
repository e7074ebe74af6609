"""Per-city statistics, time-series shaping and quality checks over stored readings.

Aggregations rely on Spark's partial (map-side) aggregation, so a city holding a
large share of rows is combined on every executor before the shuffle. Ordered
computations along a city's time line go through :mod:`meteoflow.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions import units as U
from meteoflow.functions.timecols import floor_ntz, ntz_date, ntz_micros, seconds_between_ntz
from meteoflow.operators import ordered

KEY = "CityName"
TIME = "CreationTime"


def _timed(readings: DataFrame) -> DataFrame:
    return readings.where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull())


def _time_order() -> list:
    return [F.col(TIME).asc(), F.col("id").asc()]


def _time_rank() -> F.Column:
    """One number that orders readings by time, then id (from 0).

    Aggregates ordered by a number keep hash aggregation; by a struct, Spark sorts every row.
    """
    return ntz_micros(TIME).cast("decimal(19,0)") * F.lit("1" + "0" * 19).cast("decimal(20,0)") + F.col("id")


def daily_city_stats(readings: DataFrame) -> DataFrame:
    """Per (city, calendar day): counts, min/max/mean Celsius and mean humidity."""
    c = U.to_celsius("Temperature")
    return _timed(readings).groupBy(KEY, ntz_date(TIME).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count("Temperature").alias("temp_readings"),
        F.min(c).alias("min_c"), F.max(c).alias("max_c"), F.avg(c).alias("mean_c"),
        F.avg("Humidity").alias("mean_humidity"))


def hourly_city_rollup(readings: DataFrame) -> DataFrame:
    """Reading counts and mean Celsius at four levels: city-day-hour, city-day, city, all."""
    rows = _timed(readings).select(KEY, ntz_date(TIME).alias("day"), F.hour(TIME).alias("hour"),
                                   U.to_celsius("Temperature").alias("_c"))
    rolled = rows.rollup(KEY, "day", "hour").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("_c").alias("mean_c"), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "hour").when(F.col("_g") == 1, "day")
             .when(F.col("_g") == 3, "city").otherwise("all"))
    return rolled.select(level.alias("level"), KEY, "day", F.col("hour").cast("int").alias("hour"),
                         "readings", "mean_c")


def moving_average_temperature(readings: DataFrame, window_rows: int = 5) -> DataFrame:
    """Per reading: mean Celsius over it and up to ``window_rows - 1`` readings before it."""
    rows = _timed(readings).where(F.col("Temperature").isNotNull()).select(
        "id", KEY, TIME, U.to_celsius("Temperature").alias("_c"))
    prev = ordered.previous_rows(rows, [KEY], _time_order(), ntz_micros(TIME), ["_c"], window_rows - 1, "_prev",
                                 tiebreak=F.col("id"))
    values = F.concat(F.transform("_prev", lambda r: r["_c"]), F.array("_c"))
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return prev.select("id", KEY, TIME, (total / F.size(values)).alias("avg5_c"),
                       F.size(values).cast("int").alias("window_rows"))


def temperature_change(readings: DataFrame) -> DataFrame:
    """Per reading: the previous reading of its city, the change in Kelvin and seconds elapsed."""
    rows = _timed(readings).where(F.col("Temperature").isNotNull()).select("id", KEY, TIME, "Temperature")
    prev = ordered.previous_rows(rows, [KEY], _time_order(), ntz_micros(TIME),
                                 ["id", TIME, "Temperature"], 1, "_prev", tiebreak=F.col("id"))
    p = F.get(F.col("_prev"), 0)
    return prev.select("id", KEY, p["id"].alias("prev_id"),
                       (F.col("Temperature") - p["Temperature"]).alias("delta_k"),
                       seconds_between_ntz(p[TIME], F.col(TIME)).cast("long").alias("gap_seconds"))


def feed_gaps(readings: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Periods longer than ``threshold_seconds`` between consecutive distinct reading times of a city.

    Repeated times need no de-duplication (a shuffle of every row): they give a
    zero gap, which never passes the threshold.
    """
    times = _timed(readings).select(KEY, TIME, "id")
    prev = ordered.previous_rows(times, [KEY], _time_order(), ntz_micros(TIME), [TIME], 1, "_prev",
                                 tiebreak=F.col("id"))
    start = F.get(F.col("_prev"), 0)[TIME]
    gaps = prev.select(KEY, start.alias("gap_start"), F.col(TIME).alias("gap_end"),
                       seconds_between_ntz(start, F.col(TIME)).cast("long").alias("gap_seconds"))
    return gaps.where(F.col("gap_seconds") > threshold_seconds)


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Regular hourly Celsius series per city, carrying the last value through empty hours.

    Readings collapse to one value per (city, hour) first; the hourly grid of a
    city spans its own first to last hour, so its size follows the time span,
    not the number of readings.
    """
    rows = _timed(readings).where(F.col("Temperature").isNotNull())
    hourly = rows.groupBy(KEY, floor_ntz(TIME, 3600).alias("hour")).agg(
        F.max_by("Temperature", _time_rank()).alias("_last"))
    hourly = hourly.select(KEY, "hour", U.to_celsius("_last").alias("_c"))
    bounds = hourly.groupBy(KEY).agg(F.min("hour").alias("_lo"), F.max("hour").alias("_hi"))
    grid = bounds.select(KEY, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    joined = grid.join(hourly, [KEY, "hour"], "left")
    w = Window.partitionBy(KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(KEY, "hour", F.last("_c", ignorenulls=True).over(w).alias("temp_c"),
                         F.col("_c").isNull().alias("filled"))


def city_extremes(readings: DataFrame) -> DataFrame:
    """Per city: highest and lowest Celsius and the first reading (by time, then id) reaching each."""
    rows = readings.where(F.col(KEY).isNotNull() & F.col("Temperature").isNotNull())
    has_time = F.col(TIME).isNotNull()
    micros = F.coalesce(ntz_micros(TIME), F.lit(0))
    # max(struct) picks the highest value, then (among ties) a present time, the
    # earliest time and the smallest id; min(struct) likewise for the lowest value.
    hi = F.max(F.struct(F.col("Temperature").alias("t"), has_time.alias("p"), (-micros).alias("m"),
                        (-F.col("id")).alias("i"), F.col("id").alias("id"), F.col(TIME).alias("at")))
    lo = F.min(F.struct(F.col("Temperature").alias("t"), (~has_time).alias("p"), micros.alias("m"),
                        F.col("id").alias("id"), F.col(TIME).alias("at")))
    agg = rows.groupBy(KEY).agg(hi.alias("_hi"), lo.alias("_lo"))
    return agg.select(KEY, U.to_celsius(F.col("_hi")["t"]).alias("max_c"), F.col("_hi")["id"].alias("max_id"),
                      F.col("_hi")["at"].alias("max_at"), U.to_celsius(F.col("_lo")["t"]).alias("min_c"),
                      F.col("_lo")["id"].alias("min_id"), F.col("_lo")["at"].alias("min_at"))


def top_hottest(readings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hottest readings (Kelvin), ties by smaller id, ranked 1..n.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its own
    best ``n`` and only those reach the final merge.
    """
    k = U.usable("Temperature")
    top = readings.where(k.isNotNull()).orderBy(F.col("Temperature").desc(), F.col("id").asc()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.col("Temperature").desc(), F.col("id").asc()))
                      .cast("int").alias("rank"), "id", KEY, "Temperature", TIME)


def humidity_histogram(readings: DataFrame) -> DataFrame:
    """Per city: humidity readings per ten-point band (below 0 -> -10, 100 and above -> 90/100)."""
    h = F.col("Humidity")
    band = (F.when(h < 0, -10).when(h > 100, 100).when(h == 100, 90)
            .otherwise(F.floor(h / 10) * 10)).cast("int")
    rows = readings.where(F.col(KEY).isNotNull() & h.isNotNull())
    return rows.groupBy(KEY, band.alias("band")).agg(F.count(F.lit(1)).alias("readings"))


def latest_per_city(readings: DataFrame) -> DataFrame:
    """The newest reading of each city (ties to the largest id), as stored."""
    latest = _timed(readings).withColumn("_rank", _time_rank()).groupBy(KEY).agg(
        *(F.max_by(c, "_rank").alias(c) for c in ("id", "Temperature", "Humidity", TIME)))
    return latest.select(KEY, "id", "Temperature", "Humidity", TIME)


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per identical (city, temperature, humidity, time), the earliest stored, with its copy count.

    Grouping treats NULL as equal to NULL; partial aggregation keeps replay-heavy
    groups cheap.
    """
    # The temperature comes from the row itself, as grouping takes -0.0 for 0.0.
    return readings.groupBy("CityName", F.col("Temperature").alias("_t"), "Humidity", TIME).agg(
        F.min("id").alias("id"), F.min_by("Temperature", "id").alias("Temperature"),
        F.count(F.lit(1)).alias("copies")).select("id", "CityName", "Temperature", "Humidity", TIME, "copies")


def plausibility_flags(readings: DataFrame, kelvin_low: float = 183.15, kelvin_high: float = 333.15,
                       humidity_low: int = 0, humidity_high: int = 100) -> DataFrame:
    """Readings with a temperature (or NaN) or humidity outside the inclusive bounds."""
    t, h = F.col("Temperature"), F.col("Humidity")
    bad_t = t.isNotNull() & (F.isnan(t) | (t < kelvin_low) | (t > kelvin_high))
    bad_h = h.isNotNull() & ((h < humidity_low) | (h > humidity_high))
    flag = F.when(bad_t & bad_h, "both").when(bad_t, "temperature").when(bad_h, "humidity")
    return readings.select("id", KEY, "Temperature", "Humidity", flag.alias("flag")).where(F.col("flag").isNotNull())


def late_readings(readings: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Readings stored after a newer reading of the same city by more than ``threshold_seconds``."""
    rows = _timed(readings).select("id", KEY, TIME)
    newest = ordered.max_before(rows, [KEY], [F.col("id").asc()], F.col("id"), F.col(TIME), "newest_before")
    behind = seconds_between_ntz(F.col(TIME), F.col("newest_before"))
    late = newest.where(F.col("newest_before").isNotNull()
                        & (ntz_micros("newest_before") - ntz_micros(TIME) > F.lit(threshold_seconds * 1_000_000)))
    return late.select("id", KEY, TIME, "newest_before", behind.cast("long").alias("behind_seconds"))


def stale_cities(readings: DataFrame, hours: int = 6) -> DataFrame:
    """Cities whose newest reading is more than ``hours`` behind the table's newest reading."""
    last = _timed(readings).groupBy(KEY).agg(F.max(TIME).alias("last_seen"))
    # One row per city: the table-wide maximum is a window over that small table.
    latest = last.withColumn("_table_latest", F.max("last_seen").over(Window.partitionBy()))
    stale = latest.where(ntz_micros("_table_latest") - ntz_micros("last_seen") > F.lit(hours * 3600 * 1_000_000))
    return stale.select(KEY, "last_seen",
                        seconds_between_ntz("last_seen", "_table_latest").cast("long").alias("behind_seconds"))


def fill_missing_temperatures(readings: DataFrame) -> DataFrame:
    """Fill NULL temperatures by linear interpolation in time between a city's neighbouring readings."""
    rows = _timed(readings).select("id", KEY, TIME, "Temperature")
    good = F.col("Temperature").isNotNull() & ~F.isnan("Temperature")
    point = F.struct(ntz_micros(TIME).alias("m"), F.col("Temperature").alias("t"))
    after = ordered.nearest_valid(rows, [KEY], _time_order(), [F.col(TIME).desc(), F.col("id").desc()],
                                  ntz_micros(TIME), point, good, "_before", "_after", tiebreak=F.col("id"))
    b, a = F.col("_before"), F.col("_after")
    m = ntz_micros(TIME)
    span = (a["m"] - b["m"]).cast("double")
    interp = F.when(span == 0, (b["t"] + a["t"]) / 2).otherwise(
        b["t"] + (a["t"] - b["t"]) * ((m - b["m"]).cast("double") / span))
    can_fill = F.col("Temperature").isNull() & b.isNotNull() & a.isNotNull()
    return after.select("id", KEY, TIME, F.when(can_fill, interp).otherwise(F.col("Temperature")).alias("Temperature"),
                        can_fill.alias("filled"))


def temperature_outliers(readings: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Readings whose robust score |T - median| / MAD within their city exceeds ``threshold``.

    Median and MAD are exact: each is read off a distributed per-city ranking
    (no group is ever collected into one buffer).
    """
    k = U.usable("Temperature")
    rows = readings.where(F.col(KEY).isNotNull() & k.isNotNull()).select("id", KEY, k.alias("Temperature"))
    n = F.col("_n")
    mid = {"_lo": F.floor((n + 1) / 2), "_hi": F.ceil((n + 1) / 2)}
    med = ordered.values_at_ranks(rows, [KEY], "Temperature", mid, tiebreak="id").select(
        KEY, ((F.col("_lo") + F.col("_hi")) / 2).alias("med"))
    dev = rows.join(med, KEY).withColumn("_dev", F.abs(F.col("Temperature") - F.col("med")))
    mad = ordered.values_at_ranks(dev.select(KEY, "_dev", "id"), [KEY], "_dev", mid, tiebreak="id").select(
        KEY, ((F.col("_lo") + F.col("_hi")) / 2).alias("mad"))
    scored = dev.join(mad, KEY).where(F.col("mad") > 0).withColumn(
        "score", F.col("_dev") / F.col("mad"))
    return scored.where(F.col("score") > threshold).select("id", KEY, "Temperature", "med", "mad", "score")


def temp_humidity_regression(readings: DataFrame) -> DataFrame:
    """Per city: least-squares line Humidity = intercept + slope * Temperature, and r squared."""
    k = U.usable("Temperature")
    rows = readings.where(F.col(KEY).isNotNull() & k.isNotNull() & F.col("Humidity").isNotNull()).select(
        KEY, k.alias("x"), F.col("Humidity").cast("double").alias("y"))
    agg = rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("_vx"),
                                F.regr_slope("y", "x").alias("_slope"), F.regr_intercept("y", "x").alias("_icpt"),
                                F.regr_r2("y", "x").alias("_r2"), F.avg("y").alias("_my"))
    flat = F.col("_vx") == 0
    return agg.select(KEY, "n", F.when(flat, F.lit(None)).otherwise(F.col("_slope")).cast("double").alias("slope"),
                      F.when(flat, F.col("_my")).otherwise(F.col("_icpt")).alias("intercept"),
                      F.when(flat, F.lit(None)).otherwise(F.col("_r2")).cast("double").alias("r2"))


def approx_distinct_cities_daily(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: HyperLogLog++ estimate of distinct city names (relative standard error ``rsd``)."""
    return _timed(readings).groupBy(ntz_date(TIME).alias("day")).agg(
        F.approx_count_distinct(KEY, rsd).cast("long").alias("cities"))


def approx_quartiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city: exact count and approximate Celsius quartiles (rank error about 1/accuracy)."""
    k = U.usable("Temperature")
    rows = readings.where(F.col(KEY).isNotNull() & k.isNotNull()).select(KEY, U.to_celsius(k).alias("_c"))
    agg = rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("readings"),
                                F.percentile_approx("_c", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return agg.select(KEY, "readings", F.col("_q")[0].alias("q1_c"), F.col("_q")[1].alias("q2_c"),
                      F.col("_q")[2].alias("q3_c"))


def stratified_sample(readings: DataFrame, k: int = 100, seed: int = 42) -> DataFrame:
    """Up to ``k`` readings per city, each equally likely, the same for the same seed.

    Each row gets a seeded hash as its random key and each city keeps its ``k``
    smallest keys. Spark applies the per-city limit before the shuffle as well
    (window group limit), so at most ``k`` rows per city and task move.
    """
    r = F.xxhash64(F.lit(seed), F.col("id"))
    w = Window.partitionBy(KEY).orderBy(r, F.col("id"))
    ranked = readings.withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("_r") <= k).select("id", KEY, "Temperature", "Humidity", TIME)
