"""Decoding of topic messages, API responses and log lines against plain-Python references."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meteoflow.operators import logs as L
from meteoflow.operators import messages as MSG
from meteoflow.operators import responses as RS
from meteoflow.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.reference import classify_response, decode_message


def _rows(data_dir, name, columns):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet"), columns=columns).to_pylist()


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("by", ["position", "name"])
def test_topic_decoding_matches_reference(spark, request, which, by):
    data_dir = request.getfixturevalue(which)
    got = MSG.decode_records(read_table(spark, data_dir, "topic_records"), by=by).select(
        "partition", "offset", "reason", "CityName", "Temperature", "Humidity", "CreationTime").collect()
    expected = [(r["partition"], r["offset"]) + decode_message(r["value"], by)
                for r in _rows(data_dir, "topic_records", ["partition", "offset", "value"])]
    assert_same_rows([tuple(r) for r in got], expected, label=f"decode/{by}/{which}")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_response_classification_matches_reference(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = RS.classify(read_table(spark, data_dir, "api_responses")).select(
        "request_id", "reason", "CityName", "Temperature", "Humidity").collect()
    expected = [(r["request_id"],) + classify_response(r["body"])
                for r in _rows(data_dir, "api_responses", ["request_id", "body"])]
    assert_same_rows([tuple(r) for r in got], expected, label=f"classify/{which}")


# Made-up message values covering each reject rule, for the test only.
CASES = [
    b'{"CityName":"A","Temperature":280.5,"Humidity":81,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"A","Temperature":null,"Humidity":81,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"A","Temperature":"280.5","Humidity":"81","CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"A","Temperature":280,"Humidity":81.6,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"A","Temperature":280,"Humidity":-81.5,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"A","Humidity":81,"Temperature":280.25,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"a":"A","b":280.5,"c":81,"d":"2024-01-01 00:00:00"}',
    b'{"CityName":"A"}',
    b'{"CityName":"A","Temperature":280.5,"Humidity":81,"CreationTime":"2024-01-01 00:00:00","x":1}',
    b'{"CityName":"A","Temperature":"NaN","Humidity":81,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"A","Temperature":NaN,"Humidity":81,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"A","Temperature":-Infinity,"Humidity":81,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"A","Temperature":1e400,"Humidity":81,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"A","Temperature":280.5,"Humidity":3000000000,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"A","Temperature":280.5,"Humidity":81,"CreationTime":"2024-02-30 00:00:00"}',
    b'{"CityName":"A","Temperature":280.5,"Humidity":81,"CreationTime":""}',
    b'{"CityName":"A","Temperature":true,"Humidity":81,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"A","CityName":"B","Humidity":81,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"' + b"x" * 256 + b'","Temperature":1,"Humidity":1,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"' + b"x" * 255 + b'","Temperature":1,"Humidity":1,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"Mlad\\u00e1","Temperature":1,"Humidity":1,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":',
    b'[1,2]',
    b"{'CityName':'A'}",
    b'<html><body>503</body></html>',
    b'\xff{"CityName":"A"}',
    b'',
    None,
    b'{"CityName":"\xed\xa0\x80","Temperature":1,"Humidity":1,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"\xc0\xaf","Temperature":1,"Humidity":1,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"\xf0\x9f\x8c\xa7","Temperature":1,"Humidity":1,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"A","Temperature":" 280.5 ","Humidity":"81","CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"A","Temperature":"2.8e2","Humidity":"8.1E1","CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"A","Temperature":"280.5d","Humidity":81,"CreationTime":"2024-01-01 00:00:00"}',
    b'{"CityName":"A","Temperature":280.5,"Humidity":81,"CreationTime":"2024-01-01T00:00:00"}',
    b'{"CityName":{"x":1},"Temperature":280.5,"Humidity":81,"CreationTime":"2024-01-01 00:00:00"}',
]


@pytest.mark.parametrize("by", ["position", "name"])
def test_message_rules_on_made_up_values(spark, by):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(CASES)], "offset long, value binary")
    got = MSG.decode_records(df.withColumn("partition", F.lit(0)), by=by).select(
        "offset", "reason", "CityName", "Temperature", "Humidity", "CreationTime").collect()
    expected = [(i,) + decode_message(v, by) for i, v in enumerate(CASES)]
    assert_same_rows([tuple(r) for r in got], expected, label=f"cases/{by}")


def test_fixture_expectations(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(CASES)], "offset long, value binary")
    got = {r["offset"]: r for r in MSG.decode_records(df.withColumn("partition", F.lit(0))).collect()}
    assert (got[3]["Temperature"], got[3]["Humidity"]) == (280.0, 82)      # rounds half away from zero
    assert got[4]["Humidity"] == -82
    assert (got[5]["Temperature"], got[5]["Humidity"]) == (81.0, 280)      # binds by position
    assert got[6]["reason"] is None and got[6]["CityName"] == "A"
    assert [got[i]["reason"] for i in (7, 8, 9, 10, 13, 14, 17)] == [
        "bad_shape", "bad_shape", "bad_value", "bad_value", "bad_value", "bad_value", "bad_shape"]
    assert [got[i]["reason"] for i in (21, 22, 23, 24, 25, 27)] == [
        "bad_json", "bad_json", "bad_json", "bad_json", "bad_utf8", "null_value"]


def _python_dict_literal(d: dict) -> str:
    return repr(d)


def test_send_log_parsing_round_trips_python_repr(spark):
    # Made-up producer log lines, written the way Python prints a dict.
    msgs = [
        {"CityName": "Val d'Tradenlenec", "Temperature": 294.31, "Humidity": 98, "CreationTime": "2024-03-01 00:40:45"},
        {"CityName": 'Say "hi"', "Temperature": None, "Humidity": 20, "CreationTime": "2024-03-01 00:49:52"},
        {"CityName": "Tab\there\\", "Temperature": 1e-05, "Humidity": None, "CreationTime": None},
        {"Humidity": 5, "CityName": "Mladá Boleslav", "CreationTime": "2024-03-01 00:00:01", "Temperature": -3.5},
        {"CityName": "x", "Temperature": 1.0, "Humidity": 1},
    ]
    lines = [(f"p.log", i + 1, "WARNING:root:Message to be sent: " + _python_dict_literal(m))
             for i, m in enumerate(msgs)]
    lines.append(("p.log", 10, "WARNING:root:Key: None, Value: " + repr(msgs[0])))
    lines.append(("p.log", 11, "ERROR:root:boom"))
    df = spark.createDataFrame(lines, "file string, line_no long, line string")
    got = {r["line_no"]: r for r in L.replay_send_log(df).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1]["CityName"] == "Val d'Tradenlenec" and got[1]["Humidity"] == 98
    assert got[2]["CityName"] == 'Say "hi"' and got[2]["Temperature"] is None
    assert got[3]["CityName"] == "Tab\there\\" and got[3]["Temperature"] == 1e-05 and got[3]["CreationTime"] is None
    assert got[4]["CityName"] == "Mladá Boleslav" and got[4]["Temperature"] == -3.5


def test_log_error_summary_finds_exception_types(spark):
    # Made-up log file with two tracebacks, for the test only.
    text = ["WARNING:root:Message to be sent: {'CityName': 'a', 'Temperature': 1.0, 'Humidity': 1, "
            "'CreationTime': '2024-01-01 00:00:00'}",
            "Traceback (most recent call last):", '  File "x.py", line 1, in <module>', "    boom()",
            "KeyError: 'name'", "", "ERROR:root:Failed", "Traceback (most recent call last):",
            '  File "y.py", line 2', "ValueError: bad", "WARNING:root:Key: None, Value: {}"]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(text)], "file string, line_no long, line string")
    r = L.log_error_summary(df).collect()[0]
    assert (r["lines"], r["sent"], r["received"], r["errors"], r["tracebacks"]) == (11, 1, 1, 1, 2)
    assert r["exception_types"] == ["KeyError", "ValueError"]
