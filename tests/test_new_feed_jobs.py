"""Backfill, strict loads and observations, on made-up records and responses."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.operators import messages as MSG
from meteoflow.operators import ordered
from meteoflow.operators import readings as R
from meteoflow.operators import responses as RS
from meteoflow.plans import topic
from meteoflow.sources import files

AT = dt.datetime(2024, 3, 1)


def _value(city, temp=280.5):
    return json.dumps({"CityName": city, "Temperature": temp, "Humidity": 40, "CreationTime": "2024-03-01 00:00:00"})


def _records(spark, values):
    rows = [("t", i % 2, i, AT, 0, None, v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC)


def test_backfill_adds_missing_copies_once(spark, tmp_path):
    table, rejects = str(tmp_path / "readings"), str(tmp_path / "rejects")
    stored = [(7, "A", 280.5, 40, AT), (8, "elsewhere", None, None, None)]
    files.append(spark.createDataFrame(stored, schemas.READINGS), table)
    records = _records(spark, [_value("A"), _value("A"), _value(None), "broken", _value("A")])
    for _ in range(2):
        got = topic.backfill(spark, records, table, rejects).orderBy("id").collect()
        # Offsets 0, 2 and 4 are in partition 0, so the copy at 0 is the one stored.
        assert [(r["id"], r["CityName"]) for r in got] == [
            (7, "A"), (8, "elsewhere"), (9, None), (10, "A"), (11, "A")]


def test_strict_load_is_all_or_nothing(spark, tmp_path):
    table = str(tmp_path / "readings")
    topic.load_strictly(MSG.decode_records(_records(spark, [_value("A"), _value("B")])), table)
    with pytest.raises(topic.RejectedRecordError, match="partition 0, offset 2: bad_json"):
        topic.load_strictly(MSG.decode_records(_records(spark, [_value("C"), "broken", "broken"])), table)
    assert spark.read.parquet(table).count() == 2


def test_observations_keep_the_latest_response_and_only_typed_values(spark):
    doc = {"id": 5, "dt": 1_700_000_000, "name": "A", "main": {"temp": 280, "humidity": 40, "pressure": "high"},
           "weather": [{"main": "Rain"}, {"main": "Mist"}, {"main": "Rain"}, {"main": 3}], "sys": {"country": "NL"}}
    newer = doc | {"name": "B", "weather": "none"}
    bodies = [newer, doc, doc | {"dt": 1_700_000_600}, doc | {"id": "5"}, doc | {"dt": 10**15}]
    rows = [(i, "a", 200, json.dumps(b), AT - dt.timedelta(seconds=i), 1) for i, b in enumerate(bodies)]
    first, second = RS.observations(spark.createDataFrame(rows, schemas.API_RESPONSES)).orderBy("observed_at").collect()
    assert (first["name"], first["polls"], first["conditions"]) == ("B", 2, [])
    assert first["observed_at"] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert (second["conditions"], second["country"], second["temp"], second["pressure"], second["lon"]) == (
        ["Mist", "Rain"], "NL", 280.0, None, None)


def test_a_repeated_field_name_is_still_one_object(spark):
    body = '{"name": "A", "name": "B", "main": {"temp": 280, "humidity": 40}}'
    row = RS.classify(spark.createDataFrame([(1, "a", 200, body, AT, 1)], schemas.API_RESPONSES)).first()
    assert (row["reason"], row["CityName"]) == (None, "B")


@pytest.mark.parametrize("size", [1, 100])
def test_running_sum_of_very_large_values(spark, size):
    rows = spark.createDataFrame([(1, 1, 2.5), (1, 2, 1e40), (1, 3, 1.0), (2, 4, 0.1), (2, 5, 0.2)], "k int, id long, v double")
    got = ordered.running_sum(rows, ["k"], [F.col("id").asc()], F.col("id"), F.col("v"), "s", rows_per_segment=size)
    assert [r["s"] for r in got.orderBy("id").collect()] == pytest.approx([2.5, 1e40, 1e40, 0.1, 0.3])


@pytest.mark.parametrize("job", [R.latest_per_city, R.dedupe_readings, R.resample_hourly])
def test_rows_are_not_sorted_for_aggregation(spark, tiny, job):
    plan = job(spark.read.parquet(f"{tiny}/weather_data.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
