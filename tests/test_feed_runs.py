"""Whole-feed runs, places, load files and windowed retries against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.functions.names import _fold
from meteoflow.operators import dashboard as D
from meteoflow.operators import places as PL
from meteoflow.operators import responses as RS
from meteoflow.plans import feed, topic
from meteoflow.sources import mysql_text
from meteoflow.sources.tables import read_table
from meteoflow.streaming import retries


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_a_rerun_publishes_and_stores_nothing_twice(spark, request, tmp_path, folder):
    data, out = request.getfixturevalue(folder), str(tmp_path)
    responses = read_table(spark, data, "api_responses")
    early = responses.where("request_id % 3 = 0")
    feed.run_feed(spark, early, out)
    stored = feed.run_feed(spark, responses, out)
    sizes = lambda: {n: spark.read.parquet(f"{out}/{n}").count() for n in ("audit", "quarantine", "topic", "readings")}
    before, figures = sizes(), sorted(map(str, D.city_figures(stored).collect()))
    again = D.city_figures(feed.run_feed(spark, responses, out))
    assert sizes() == before and sorted(map(str, again.collect())) == figures
    accepted = RS.classify(responses).where("reason IS NULL").count()
    assert before["audit"] == responses.count() and before["topic"] == accepted
    # The bars agree with those of the separate datasets.
    bars = {(r.CityName, r.units): (r.stack_top, r.stack_bottom) for r in D.temperature_bars(stored).collect()}
    humidity = {r.CityName: r.stack_top for r in D.humidity_bars(stored).collect()}
    for r in again.collect():
        assert (r.stack_top, r.stack_bottom) == pytest.approx(bars.get((r.CityName, r.units), (0.0, 0.0)))
        assert r.humidity_top == humidity.get(r.CityName, 0) and r.item_count <= r.readings


def test_a_run_that_broke_off_is_repeated(spark, sf001, tmp_path, monkeypatch):
    responses, out = read_table(spark, sf001, "api_responses"), str(tmp_path)
    with monkeypatch.context() as m:
        m.setattr(feed, "_record_run", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            feed.run_feed(spark, responses, out)
    stored = feed.run_feed(spark, responses, out)
    assert spark.read.parquet(f"{out}/topic").count() >= stored.count() == stored.select("id").distinct().count() > 0


def test_poll_round_asks_every_key_once(spark, tmp_path):
    calls = str(tmp_path / "calls")
    os.mkdir(calls)

    def transport(city):  # a made-up API; every call leaves a file
        open(os.path.join(calls, f"{os.getpid()}-{random.random()}"), "w").close()
        if city == "broken":
            raise TimeoutError
        return 200, json.dumps({"name": city, "main": {"temp": 280.5, "humidity": 40}})

    keys = spark.createDataFrame([(1, "Prague"), (2, "Prague"), (3, "broken"), (4, "Tokyo")], "city_id long, city string")
    ask = lambda k: feed.poll_round(spark, k, transport, str(tmp_path / "out"), 2, F.col("city"))
    first = sorted(ask(keys.where("city_id > 1")).collect())
    assert len(os.listdir(calls)) == 3
    result = ask(keys)
    rows = sorted(result.collect())
    assert rows == sorted(result.collect()) == sorted(ask(keys).collect()) and rows[1:] == first
    assert len(os.listdir(calls)) == 4
    assert [(r.city_id, r.status, r.reason) for r in rows] == [
        (1, 200, None), (2, 200, None), (3, None, "no_response"), (4, 200, None)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_located_readings(spark, request, folder):
    data = request.getfixturevalue(folder)
    latest, bearers = {}, defaultdict(set)
    for r in RS.classify(read_table(spark, data, "api_responses")).where("reason IS NULL").collect():
        doc = json.loads(r.body)
        if type(doc.get("id")) is not int or not -2 ** 63 <= doc["id"] < 2 ** 63:
            continue
        number = lambda x: float(x) if type(x) in (int, float) else None
        coord, sys_ = (doc.get(k) if isinstance(doc.get(k), dict) else {} for k in ("coord", "sys"))
        country = sys_.get("country") if isinstance(sys_.get("country"), str) else None
        latest[doc["id"]] = max(latest.get(doc["id"], ((dt.datetime.min, 0),)),
                                ((r.fetched_at, r.request_id), (country, number(coord.get("lon")), number(coord.get("lat")))),
                                key=lambda x: x[0])
        if r.CityName is not None and _fold(r.CityName):
            bearers[_fold(r.CityName)].add(doc["id"])
    want = Counter()
    readings = read_table(spark, data, "weather_data")
    for r in readings.collect():
        found = sorted(bearers.get(_fold(r.CityName), ()))
        place = (found[0], *latest[found[0]][1]) if len(found) == 1 else (None,) * 4
        want[r.id, r.CityName, len(found), *place] += 1
    got = PL.locate(readings, PL.named_places(read_table(spark, data, "api_responses")))
    assert Counter(map(tuple, got.collect())) == want


def test_two_places_of_one_name_give_no_position(spark):
    # Made-up responses: two places called Springfield, one spelled in capitals.
    body = lambda i, name: json.dumps({"id": i, "name": name, "main": {"temp": 280, "humidity": 1}, "coord": {"lon": i, "lat": 2},
                                       "sys": {"country": "XA"}})
    responses = spark.createDataFrame(
        [(i, name, 200, body(i, name), dt.datetime(2024, 3, 1), 5) for i, name in
         [(1, "Springfield"), (2, "SPRINGFIELD "), (3, "Ávila")]], schemas.API_RESPONSES)
    readings = spark.createDataFrame([(1, "springfield"), (2, "avila"), (3, None), (4, " "), (5, "Rome")], "id long, CityName string")
    got = sorted(map(tuple, PL.locate(readings, PL.named_places(responses)).collect()))
    none = (None,) * 4
    assert got == [(1, "springfield", 2, *none), (2, "avila", 1, 3, "XA", 3.0, 2.0), (3, None, 0, *none), (4, " ", 0, *none),
                   (5, "Rome", 0, *none)]


def _loaded(raw: bytes) -> list:
    """Rows of a load file as the database reads them."""
    meaning = {"t": "\t", "n": "\n", "r": "\r", "0": "\0", "Z": "\x1a"}
    rows, field, row, text, i = [], "", [], raw.decode(), 0
    while i < len(text):
        c = text[i]
        if c == "\\":
            i += 1
            field = None if text[i] == "N" and field == "" else field + meaning.get(text[i], text[i])
        elif c in "\t\n":
            row.append(field)
            field = ""
            if c == "\n":
                rows.append(tuple(row))
                row = []
        else:
            field += c
        i += 1
    assert not row and not field
    return rows


def test_load_files_give_back_every_value(spark, tmp_path):
    noon, last = dt.datetime(2024, 3, 1, 12, 0, 0, 999999), dt.datetime(9999, 12, 31, 23, 59, 59)
    names = ["a\tb", "line\nbreak\r\n", "back\\slash\\N", "\\N", "", None, "'quo\"ted'", "é🎉", "x" * 255, "\0\x1a", "\\t", " N"]
    rows = [(i + 1, n, 280.15 + i / 7, i, noon) for i, n in enumerate(names)]
    rows += [(50, "nan", float("nan"), None, None), (51, "big", 1.7976931348623157e308, -5, last), (52, "tiny", 5e-324, 0, noon)]
    bad = [(0, "a", 1.0, 1, noon, "id"), (2 ** 31, "a", 1.0, 1, noon, "id"), (60, "é" * 256, float("inf"), 1, noon, "CityName"),
           (61, "a", float("-inf"), 1, noon, "Temperature"), (62, "a", 1.0, 1, dt.datetime(999, 1, 1), "CreationTime")]
    df = spark.createDataFrame(rows + [r[:5] for r in bad], schemas.READINGS)
    for _ in range(2):  # the second run replaces the files of the first
        got = mysql_text.write_files(df, str(tmp_path)).collect()
    loaded = [r for f in (tmp_path / "lines").glob("part-*") for r in _loaded(f.read_bytes())]
    value = lambda t, x: None if x is None else t(x)
    assert {(int(i), n, value(float, t), value(int, h), c) for i, n, t, h, c in loaded} == {
        (i, n, None if t != t else t, h, value(lambda x: x.isoformat(" ", "seconds"), c)) for i, n, t, h, c in rows}
    assert len(loaded) == len(rows) and {r.id: r.reason for r in got if r.reason} == {r[0]: r[5] for r in bad}
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == len(bad)


def _without_retries(records, minutes=10):
    last, passed = {}, set()
    for value, time, partition, offset in sorted((r for r in records if r[0] is not None), key=lambda r: r[1:]):
        if value not in last or time - last[value] > dt.timedelta(minutes=minutes):
            passed.add((partition, offset))
        last[value] = time
    return passed


def test_retries_are_dropped_over_batches_and_a_restart(spark, tmp_path):
    rng, start = random.Random(5), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(3000):  # made-up messages over ten hours; copies lie up to half an hour apart, some exactly ten minutes
        at = start + dt.timedelta(seconds=12 * i)
        value = None if i % 50 == 0 else f"v{rng.randint(0, i // 3)}".encode() if i % 3 else b"hot"
        for copy in range(rng.choice([1, 1, 2, 3])):
            rows.append((value, at, copy, i))
            at += dt.timedelta(seconds=rng.choice([1, 300, 600, 600.000001, 1800]))
    rows.sort(key=lambda r: r[1])
    topic_dir, out = tmp_path / "topic", str(tmp_path / "out")

    def run(part, n):
        data = [("t", p, o, at, 0, None, value) for value, at, p, o in part]
        spark.createDataFrame(data, schemas.TOPIC).coalesce(1).write.mode("append").parquet(str(topic_dir))
        stream = spark.readStream.schema(schemas.TOPIC).parquet(str(topic_dir))
        retries.start_drop_retries(stream, out, f"{out}/checkpoint", available_now=True).awaitTermination()
        got = [(r.partition, r.offset) for r in retries.without_retries(spark, out).collect()]
        assert len(got) == len(set(got)) and set(got) == _without_retries(rows[:n])

    edges = [0, 700, 701, 2500, 4000, len(rows)]
    for low, high in zip(edges, edges[1:]):  # every part is a micro-batch of a new query
        run(rows[low:high], high)
    # The state holds the values of the last three spans at most.
    newest = rows[-1][1]
    state = retries.recent_groups(spark, out)
    assert state.agg(F.min("last")).first()[0] >= newest.replace(tzinfo=None) - dt.timedelta(minutes=30)
    assert state.count() < len(rows) / 10


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_retries_of_the_topic(spark, request, folder):
    from meteoflow.plans.streams import stream_dedupe_watermarked
    data = request.getfixturevalue(folder)
    records = topic.topic_records(spark, data).select("value", "timestamp", "partition", "offset").distinct().collect()
    got = Counter((r.partition, r.offset) for r in stream_dedupe_watermarked(spark, data).collect())
    assert got == Counter(_without_retries([(r.value and bytes(r.value), *r[1:]) for r in records]))
