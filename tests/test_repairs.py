"""Repairs of the readings table and of the configured keys against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from meteoflow import schemas
from meteoflow.operators import places as PL
from meteoflow.plans import responses
from meteoflow.sources.tables import read_table
from tests.reference import classify_response, decode_message

FOLDERS = pytest.mark.parametrize("folder", ["sf001", "odd"])


def _read_again(value):
    if value is None:
        return decode_message(None)
    try:
        bytes(value).decode()
    except UnicodeDecodeError:
        value = bytes(value).decode("latin-1").encode()
    return decode_message(value, "name among others")


def _judged(records):
    want = Counter()
    for r in records:
        reason = decode_message(r.value)[0]
        if reason:
            again = _read_again(r.value)
            want[r.topic, r.partition, r.offset, reason, again[0] is None, *again[1:]] += 1
    return want


def test_spellings_with_ties_and_empty_names(spark):
    names = ["Avila", "Ávila", "ávila", "Ávila ", "Ávila", "Avila", None, "", " ", "Rome"]
    rows = spark.createDataFrame([(i, n, None, None, None) for i, n in enumerate(names)], schemas.READINGS)
    got = sorted((r.id, r.CityName, r.stored_name) for r in PL.unify_names(rows).collect())
    assert got == [(i, "Avila" if i < 6 else n, n) for i, n in enumerate(names)]


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    return 6371 * math.acos(max(-1.0, min(1.0, math.sin(lat1) * math.sin(lat2)
                                          + math.cos(lat1) * math.cos(lat2) * math.cos(lon1 - lon2))))


def test_keys_answered_by_another_place(spark):
    # Made-up keys and answers.
    keys = [(1, "Paris", "FR", 48.85, 2.35), (2, "Paris", "us", 33.66, -95.55), (3, "Rome", None, None, 12.5), (4, "Nowhere", "XA", 0.0, 0.0),
            (5, "Pole", "XB", float("nan"), 0.0), (6, "Dateline", "XC", 0.0, 179.9)]

    def body(place, country, lon, lat):
        return json.dumps({"id": place, "name": "n", "main": {"temp": 1, "humidity": 1}, "sys": {"country": country},
                           "coord": {"lon": lon, "lat": lat}})

    answers = [("Paris", body(1, "FR", 2.35, 48.85)), ("Paris", body(1, "fr", 2.4, 48.9)), ("Paris", body(2, "US", -95.55, 33.66)),
               ("Rome", body(3, "IT", 12.5, 41.9)), ("Pole", body(5, "XB", 1, 90)), ("Dateline", body(6, 5, -179.9, "0")),
               ("Dateline", body(7, None, -179.9, 0)), ("Rome", "{"), ("Rome", body("3", "IT", 1, 1)), (None, body(1, "FR", 1, 1))]
    table = spark.createDataFrame([(i, c, 200, b, dt.datetime(2024, 3, 1), 5) for i, (c, b) in enumerate(answers)], schemas.API_RESPONSES)
    got = {(r.city_id, r.place_id): r for r in PL.verify_keys(
        spark.createDataFrame(keys, "city_id long, city string, country string, lat double, lon double"), table).collect()}
    assert {k: (r.responses, r.place_country, r.wrong_place) for k, r in got.items()} == {
        (1, 1): (2, "fr", False), (1, 2): (1, "US", True), (2, 1): (2, "fr", True), (2, 2): (1, "US", False), (3, 3): (1, "IT", False),
        (5, 5): (1, "XB", False), (6, 6): (1, None, False), (6, 7): (1, None, False)}
    assert [got[k].distance_km for k in [(3, 3), (5, 5), (6, 6)]] == [None] * 3
    assert got[1, 1].distance_km == pytest.approx(_km((48.85, 2.35), (48.9, 2.4)))
    assert got[2, 1].distance_km == pytest.approx(_km((33.66, -95.55), (48.9, 2.4)))
    assert got[6, 7].distance_km == pytest.approx(_km((0, 179.9), (0, -179.9)))


@FOLDERS
def test_every_answered_key_is_verified(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = responses.verify_city_keys(spark, data)
    seen = Counter()
    for r in read_table(spark, data, "api_responses").collect():
        if classify_response(r.body)[0] is None and type(json.loads(r.body).get("id")) is int:
            seen[r.city, json.loads(r.body)["id"]] += 1
    keys = read_table(spark, data, "city_keys").collect()
    assert {(r.city_id, r.place_id): r.responses for r in got.collect()} == {
        (k.city_id, place): n for k in keys for (city, place), n in seen.items() if city == k.city}
