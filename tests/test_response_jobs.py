"""Jobs over landed API responses and city keys against plain-Python computations."""

from __future__ import annotations

import collections
import os
import unicodedata
import urllib.parse

import pyarrow.parquet as pq
import pytest

from meteoflow.plans import responses as P
from tests.compare import assert_same_rows
from tests.reference import classify_response


@pytest.fixture(scope="module")
def responses(odd):
    rows = pq.read_table(os.path.join(odd, "api_responses.parquet")).to_pylist()
    for r in rows:
        r["c"] = classify_response(r["body"])
    return rows


def test_api_error_rates(spark, odd, responses):
    groups = collections.defaultdict(list)
    for r in responses:
        groups[(r["city"], r["fetched_at"].date())].append(r)
    expected = []
    for (city, day), rs in groups.items():
        s = [r["status"] for r in rs]
        ms = [r["elapsed_ms"] for r in rs if r["elapsed_ms"] is not None]
        expected.append((city, day, len(rs), s.count(200), s.count(404), s.count(401), s.count(429),
                         sum(1 for x in s if x is not None and 500 <= x <= 599), s.count(None),
                         sum(1 for r in rs if r["c"][0] is None), sum(ms) / len(ms) if ms else None))
    assert_same_rows([tuple(r) for r in P.api_error_rates(spark, odd).collect()], expected, label="error_rates")


def test_key_coverage(spark, odd, responses):
    keys = pq.read_table(os.path.join(odd, "city_keys.parquet")).to_pylist()
    expected = []
    for k in keys:
        rs = [r for r in responses if r["city"] == k["city"]]
        acc = [r for r in rs if r["c"][0] is None]
        expected.append((k["city_id"], k["city"], k["active"], len(rs), len(acc),
                         max((r["fetched_at"] for r in acc), default=None)))
    assert_same_rows([tuple(r) for r in P.key_coverage(spark, odd).collect()], expected, label="coverage")


def test_retry_outcomes(spark, odd, responses):
    by_city = collections.defaultdict(list)
    for r in responses:
        by_city[r["city"]].append(r)
    expected = []
    for rs in by_city.values():
        rs.sort(key=lambda r: (r["fetched_at"], r["request_id"]))
        for i, r in enumerate(rs):
            if r["c"][0] is None:
                continue
            nxt = rs[i + 1] if i + 1 < len(rs) else None
            gap = (nxt["fetched_at"] - r["fetched_at"]).total_seconds() if nxt else None
            if nxt is not None and gap <= 15:
                expected.append((r["request_id"], r["city"], r["c"][0], nxt["request_id"], nxt["status"],
                                 nxt["c"][0] is None, int((nxt["fetched_at"] - r["fetched_at"]).total_seconds() * 1000)))
            else:
                expected.append((r["request_id"], r["city"], r["c"][0], None, None, None, None))
    assert_same_rows([tuple(r) for r in P.retry_outcomes(spark, odd).collect()], expected, label="retries")


def _fold(s):
    s = unicodedata.normalize("NFKD", s.replace("+", " "))
    return " ".join("".join(c for c in s if not unicodedata.combining(c)).lower().split())


def test_city_name_reconcile(spark, odd, responses):
    groups = collections.defaultdict(list)
    for r in responses:
        if r["c"][0] is None and r["c"][1] is not None:
            groups[(r["city"], r["c"][1])].append(r["fetched_at"])
    expected = [(c, n, len(ts), min(ts), max(ts), _fold(c) == _fold(n)) for (c, n), ts in groups.items()]
    assert_same_rows([tuple(r) for r in P.city_name_reconcile(spark, odd).collect()], expected, label="names")


def test_request_urls(spark, odd):
    keys = pq.read_table(os.path.join(odd, "city_keys.parquet")).to_pylist()
    base = "http://weather.invalid/v1/current"
    expected = [(k["city_id"], k["city"], base + "?q=" + urllib.parse.quote(k["city"].replace("+", " ").strip(), safe=""))
                for k in keys]
    assert_same_rows([tuple(r) for r in P.request_urls(spark, odd).collect()], expected, label="urls")


def test_request_url_encoding_rules(spark):
    from meteoflow.functions.names import request_url
    df = spark.createDataFrame([(" New+York ",), ("Mladá Boleslav",), ("a*b~c'd",)], "city string")
    got = [r[0] for r in df.select(request_url("city", "http://x")).collect()]
    assert got == ["http://x?q=New%20York", "http://x?q=Mlad%C3%A1%20Boleslav", "http://x?q=a%2Ab~c%27d"]


def test_city_alias_groups(spark, odd, responses):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in responses:
        if r["c"][0] is None and r["c"][1] is not None:
            a, b = find(r["city"]), find(r["c"][1])
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = collections.defaultdict(list)
    for node in list(parent):
        comps[find(node)].append(node)
    expected = []
    for members in comps.values():
        gid = min(members)
        expected += [(m, gid, len(members)) for m in members]
    assert_same_rows([tuple(r) for r in P.city_alias_groups(spark, odd).collect()], expected, label="aliases")


def test_publish_readings_writes_audit_quarantine_topic(spark, odd, responses, tmp_path):
    out = str(tmp_path / "publish")
    got = P.publish_readings(spark, odd, out).collect()
    accepted = [r for r in responses if r["c"][0] is None]
    assert len(got) == len(accepted)
    assert spark.read.parquet(f"{out}/audit").count() == len(responses)
    assert spark.read.parquet(f"{out}/quarantine").count() == len(responses) - len(accepted)
    topic = spark.read.parquet(f"{out}/topic")
    assert topic.count() == len(accepted) and topic.where("key IS NOT NULL").count() == 0
    by_id = {r["request_id"]: r for r in got}
    for r in accepted:
        g = by_id[r["request_id"]]
        assert (g["CityName"], g["Temperature"], g["Humidity"]) == r["c"][1:]
        assert g["CreationTime"] == r["fetched_at"].strftime("%Y-%m-%d %H:%M:%S")


def test_condition_counts(spark, odd, responses):
    import json
    counts = collections.Counter()
    for r in responses:
        if r["c"][0] is None:
            w = json.loads(r["body"]).get("weather")
            cond = w[0].get("main") if isinstance(w, list) and w and isinstance(w[0], dict) else None
            counts[(r["city"], r["fetched_at"].date(), cond)] += 1
    expected = [k + (n,) for k, n in counts.items()]
    assert_same_rows([tuple(r) for r in P.condition_counts(spark, odd).collect()], expected, label="conditions")


def test_connected_components_on_a_long_shuffled_chain(spark):
    import random

    from meteoflow.operators.graph import connected_components
    # Made-up names, linked in shuffled order, plus a pair, a loner and a broken link.
    names = [f"n{i:04d}" for i in range(1000)]
    random.Random(7).shuffle(names)
    edges = [*zip(names, names[1:]), ("x", "y"), ("z", "z"), ("w", None), (names[5], names[5])]
    labels = {r["node"]: r["component"]
              for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert labels == {**dict.fromkeys(names, "n0000"), "x": "x", "y": "x", "z": "z"}


def test_connected_components_without_links(spark):
    from meteoflow.operators.graph import connected_components
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
