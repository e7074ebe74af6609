"""Log replay, approximate statistics, sampling, JDBC sync, the API lookup and the models."""

from __future__ import annotations

import ast
import collections
import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest
from meteoflow.plans import logs as LG
from meteoflow.plans import readings as R
from meteoflow.plans import topic as TP
from meteoflow.sources.tables import readings
from tests.compare import assert_same_rows
from tests.reference import decode_message

PREFIX = "WARNING:root:Message to be sent: "


def _logged(data_dir):
    out = []
    for r in pq.read_table(os.path.join(data_dir, "log_lines.parquet")).to_pylist():
        if not r["line"].startswith(PREFIX):
            continue
        try:
            d = ast.literal_eval(r["line"][len(PREFIX):])
        except (ValueError, SyntaxError):
            continue
        if not isinstance(d, dict) or set(d) != {"CityName", "Temperature", "Humidity", "CreationTime"}:
            continue
        ct = d["CreationTime"]
        out.append((r["file"], r["line_no"], d["CityName"], None if d["Temperature"] is None else float(d["Temperature"]),
                    d["Humidity"], None if ct is None else dt.datetime.strptime(ct, "%Y-%m-%d %H:%M:%S")))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_send_log_matches_python_literals(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    got = LG.replay_send_log(spark, data_dir, str(tmp_path / "out")).collect()
    assert_same_rows([tuple(r) for r in got], _logged(data_dir), label="replay")


def test_send_log_vs_topic(spark, odd):
    a = collections.Counter(r[2:] for r in _logged(odd))
    topic = pq.read_table(os.path.join(odd, "topic_records.parquet"), columns=["value"]).to_pylist()
    b = collections.Counter(d[1:] for d in (decode_message(r["value"]) for r in topic) if d[0] is None)
    expected = [k + (a[k], b[k]) for k in set(a) | set(b) if a[k] != b[k]]
    assert_same_rows([tuple(r) for r in TP.send_log_vs_topic(spark, odd).collect()], expected, label="send_log")


def test_approx_distinct_cities_daily(spark, odd):
    exact = collections.defaultdict(set)
    for r in readings(spark, odd).where("CityName IS NOT NULL AND CreationTime IS NOT NULL").collect():
        exact[r["CreationTime"].date()].add(r["CityName"])
    got = {r["day"]: r["cities"] for r in R.approx_distinct_cities_daily(spark, odd).collect()}
    assert set(got) == set(exact)
    for day, names in exact.items():
        assert abs(got[day] - len(names)) <= 0.1 * len(names)


def test_approx_quartiles_within_rank_error(spark, odd):
    values = collections.defaultdict(list)
    for r in readings(spark, odd).where("CityName IS NOT NULL AND Temperature IS NOT NULL").collect():
        if not math.isnan(r["Temperature"]):
            values[r["CityName"]].append(r["Temperature"] - 273.15)
    for r in R.approx_temperature_quartiles(spark, odd).collect():
        xs = sorted(values[r["CityName"]])
        n = len(xs)
        assert r["readings"] == n
        for p, v in ((0.25, r["q1_c"]), (0.5, r["q2_c"]), (0.75, r["q3_c"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= max(1, 0.01 * n)


def test_stratified_sample(spark, odd):
    data = readings(spark, odd)
    sample = R.stratified_sample(spark, odd, k=100, seed=7)
    sizes = {r["CityName"]: r["count"] for r in data.groupBy("CityName").count().collect()}
    got = {r["CityName"]: r["count"] for r in sample.groupBy("CityName").count().collect()}
    assert got == {c: min(100, n) for c, n in sizes.items()}
    assert sample.join(data, ["id"], "left_anti").count() == 0
    assert sample.select("id").distinct().count() == sample.count()
    again = R.stratified_sample(spark, odd, k=100, seed=7)
    assert sorted(r["id"] for r in again.collect()) == sorted(r["id"] for r in sample.collect())
    other = R.stratified_sample(spark, odd, k=100, seed=8)
    assert sorted(r["id"] for r in other.collect()) != sorted(r["id"] for r in sample.collect())


def test_lookup_by_key_lands_one_row_per_key(spark, odd):
    from meteoflow.sources import http
    from meteoflow.sources.tables import read_table

    def transport(url):
        # Made-up answers: a document for most keys, a failure for one.
        q = url.split("?q=", 1)[1]
        if q.startswith("Dorra"):
            raise TimeoutError("made-up timeout")
        return 200, json.dumps({"name": q, "main": {"temp": 280.0, "humidity": 50}})

    keys = http.active_keys(read_table(spark, odd, "city_keys"))
    landed = http.lookup_by_key(keys, transport, partitions=3).collect()
    assert len(landed) == keys.count()
    for r in landed:
        if r["city"].startswith("Dorra"):
            assert r["status"] is None and r["body"] is None
        else:
            assert r["status"] == 200 and json.loads(r["body"])["main"]["temp"] == 280.0
            assert r["fetched_at"] is not None


def test_climate_clusters_assign_every_city(spark, odd):
    got = R.city_climate_clusters(spark, odd, k=3).collect()
    cities = readings(spark, odd).where("CityName IS NOT NULL AND Temperature IS NOT NULL AND Humidity IS NOT NULL")
    assert {r["CityName"] for r in got} <= {r["CityName"] for r in cities.select("CityName").distinct().collect()}
    assert len({r["cluster"] for r in got}) <= 3 and len(got) >= 3


def test_create_readings_table_in_catalog(spark, tiny, tmp_path):
    from meteoflow.sources import files
    location = str(tmp_path / "catalog_readings")
    t = files.create_readings_table(spark, "readings_catalog_test", location)
    assert t.count() == 0 and t.columns == ["id", "CityName", "Temperature", "Humidity", "CreationTime"]
    readings(spark, tiny).write.insertInto("readings_catalog_test")
    again = files.create_readings_table(spark, "readings_catalog_test", location)
    assert again.count() == readings(spark, tiny).count()


def test_outbound_audit_has_every_attempt(spark, odd, tmp_path):
    from meteoflow.plans import responses as P
    audit = P.outbound_audit(spark, odd, str(tmp_path / "audit"))
    raw = spark.read.parquet(f"{odd}/api_responses.parquet")
    assert audit.count() == raw.count()
    ok = audit.where("reason IS NULL")
    assert ok.where("message IS NULL").count() == 0
    assert audit.where("reason IS NOT NULL AND message IS NOT NULL").count() == 0


def test_log_error_summary_on_data(spark, odd):
    from meteoflow.plans import logs as LG2
    rows = pq.read_table(os.path.join(odd, "log_lines.parquet")).to_pylist()
    files = collections.defaultdict(list)
    for r in rows:
        files[r["file"]].append(r)
    expected = []
    for f, rs in files.items():
        rs.sort(key=lambda r: r["line_no"])
        lines = [r["line"] for r in rs]
        types, open_tb = set(), False
        for line in lines:
            if line[:1].isspace():
                continue
            if open_tb:
                types.add(line.split(": ", 1)[0])
            open_tb = line == "Traceback (most recent call last):"
        expected.append((f, len(lines), sum(l.startswith(PREFIX) for l in lines),
                         sum(l.startswith("WARNING:root:Key: ") for l in lines),
                         sum(l.startswith("ERROR:") for l in lines),
                         sum(l == "Traceback (most recent call last):" for l in lines), tuple(sorted(types))))
    got = [tuple(r)[:6] + (tuple(r[6]),) for r in LG2.log_error_summary(spark, odd).collect()]
    assert sorted(got) == sorted(expected)
