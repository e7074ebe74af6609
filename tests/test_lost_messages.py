"""Lost messages over several micro-batches and restarts against a plain-Python version."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from meteoflow.streaming import lost

COLUMNS = "request_id long, CityName string, Temperature double, Humidity int, CreationTime string, time timestamp_ntz, is_sent boolean"


def _expected(rows, wait=dt.timedelta(hours=1)):
    arrived = {}
    for r in rows:
        if not r[6]:
            arrived.setdefault(r[1:5], []).append(r[5])
    return {r[0] for r in rows if r[6] and not any(r[5] <= t <= r[5] + wait for t in arrived.get(r[1:5], ()))}


def test_messages_that_never_arrive_come_out_once(spark, tmp_path):
    rng, start, rows = random.Random(7), dt.datetime(2024, 3, 1), []
    for i in range(2500):  # made-up messages over 14 hours; contents repeat, also a null one
        at = start + dt.timedelta(seconds=20 * i)
        content = rng.choice([(None,) * 4, ("Rome", 280.0, 40, "x"), (f"c{i}", None, i, None), (f"c{i}", 1.5, None, "y")])
        rows.append((i, *content, at, True))
        delay = rng.choice([0, 1, 1, 3600, 3600.000001, 7200, None, None])
        if delay is not None and content[0] is not None:
            rows.append((None, *content, at + dt.timedelta(seconds=delay), False))
    rows.sort(key=lambda r: r[5])
    folder, out = str(tmp_path / "events"), str(tmp_path / "out")
    edges = [0, 600, 601, 2500, len(rows)]
    for low, high in zip(edges, edges[1:]):  # every part is a micro-batch of a new query
        spark.createDataFrame(rows[low:high], COLUMNS).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(COLUMNS).parquet(folder)
        both = lost.events(stream.where("is_sent").withColumnRenamed("time", "sent_at"),
                           stream.where("NOT is_sent").withColumnRenamed("time", "broker_time"))
        lost.start_find_lost(both, out, f"{out}/checkpoint", available_now=True).awaitTermination()
        got = [r.request_id for r in lost.lost_messages(spark, out).collect()]
        assert len(got) == len(set(got)) and set(got) == _expected(rows[:high])
    waiting = lost._state(spark, out, "sent", lost.SENT)
    assert waiting.count() < 500 and spark.read.parquet(f"{out}/lost").count() > 500
    assert lost._state(spark, out, "arrived", lost.ARRIVED).agg(F.min("last")).first()[0] > 0
