"""The endless poll: every key once a round, over restarts and runs that broke off."""

from __future__ import annotations

import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meteoflow.plans import streams
from meteoflow.streaming import polling


def test_rounds_go_on_behind_the_last_committed_one(spark, tmp_path, monkeypatch):
    calls, out = str(tmp_path / "calls"), str(tmp_path / "out")
    os.mkdir(calls)
    # A made-up API that has this many answers for each city; every call leaves a file.
    known = {"Prague": 5, "Tokyo": 8, "broken": 3, "mute": 0}

    def transport(city, n):
        open(os.path.join(calls, f"{city}-{n}-{random.random()}"), "w").close()
        if n > known[city]:
            return None
        if city == "broken":
            raise TimeoutError
        return (200, json.dumps({"name": city, "main": {"temp": 280 + n, "humidity": 40}})) if n % 3 else (500, None)

    keys = spark.createDataFrame([(1, "Prague"), (2, "Prague"), (3, "broken"), (4, "Tokyo"), (5, "mute")], "city_id long, city string")
    run = lambda: streams.stream_poll(spark, keys, transport, out, rounds=2, url=F.col("city"))
    publish = polling.publish_batch

    def breaks_off(spark, answers, batch_id, out_dir):
        if batch_id == 1:
            raise OSError("made-up failure behind the landing")
        publish(spark, answers, batch_id, out_dir)

    with monkeypatch.context() as m:
        m.setattr(polling, "publish_batch", breaks_off)
        with pytest.raises(Exception, match="made-up failure"):
            run()
    rows = run().collect()
    want = {(i, n) for i, city in enumerate(["Prague", "Prague", "broken", "Tokyo", "mute"], 1) for n in range(1, known[city] + 1)}
    assert len(rows) == len(want) and {(r.city_id, r["round"]) for r in rows} == want
    for r in rows:
        assert r.reason == (None if r.city != "broken" and r["round"] % 3 else "no_response")
        assert r.status == (None if r.city == "broken" else 200 if r["round"] % 3 else 500)
    times = {(r.city_id, r["round"]): r.fetched_at for r in rows}
    assert all(times[i, n] >= times.get((i, n - 1), times[i, n]) for i, n in times)
    # Each question was asked once, also those whose batch broke off after landing; keys at their end only once more.
    asked = Counter(tuple(f.split("-")[:2]) for f in os.listdir(calls))
    assert asked == Counter((city, str(n)) for city in ["Prague", "Prague", "broken", "Tokyo", "mute"]
                            for n in range(1, known[city] + 2))
    # Audit, quarantine and topic hold every answer once, and running again asks nothing.
    audit = spark.read.parquet(f"{out}/audit")
    assert sorted(r.request_id for r in audit.collect()) == list(range(1, len(want) + 1))
    accepted = sum(r.reason is None for r in rows)
    assert spark.read.parquet(f"{out}/topic").count() == accepted
    assert spark.read.parquet(f"{out}/quarantine").count() == len(want) - accepted
    assert run().count() == len(want) and sum(asked.values()) == len(os.listdir(calls))


def test_few_keys_left_are_asked_more_rounds_at_once(spark, tmp_path):
    # A made-up API that has many answers for one city only.
    known, out = {"Prague": 90, "Tokyo": 3, "Brno": 1}, str(tmp_path / "out")
    transport = lambda city, n: (500, None) if n <= known[city] else None
    keys = spark.createDataFrame([(1, "Prague"), (2, "Tokyo"), (3, "Brno")], "city_id long, city string")
    rows = streams.stream_poll(spark, keys, transport, out, rounds=2, url=F.col("city"), questions=60).collect()
    assert sorted((r.city, r["round"]) for r in rows) == sorted((c, n) for c in known for n in range(1, known[c] + 1))
    assert len([f for f in os.listdir(f"{out}/answers") if f.startswith("batch=")]) == 3
