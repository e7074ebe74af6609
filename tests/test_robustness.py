"""Inputs that once broke a job: made-up records, tables and batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.functions import units
from meteoflow.operators import messages as MSG
from meteoflow.sources import files, http
from meteoflow.streaming import jobs as J

GOOD = '{"CityName":"A","Temperature":280.5,"Humidity":40,"CreationTime":"2024-03-01 00:00:00"}'


def _records(spark, values):
    rows = [("t", 0, i, dt.datetime(2024, 3, 1), 0, None, v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.BY_NAME["topic_records"])


def test_only_one_json_object_is_a_message(spark):
    bad = [GOOD + " trailing", GOOD + GOOD, GOOD + "," + GOOD, GOOD + "],[" + GOOD, GOOD + ',"x":' + GOOD]
    values = [GOOD, " " + GOOD + " ", GOOD.replace('"A"', '"A]"'), *bad, GOOD.replace('00:00:00"', '00:00:00\\n"')]
    got = [r["reason"] for r in MSG.decode_records(_records(spark, values)).orderBy("offset").collect()]
    assert got == [None, None, None, *["bad_json"] * len(bad), "bad_value"]


def test_ingest_of_batches_without_accepted_records(spark, tmp_path):
    t, q, s = (str(tmp_path / x) for x in ("table", "quarantine", "stats"))
    J.ingest_batch(spark, _records(spark, ["x"]), 0, t, q, s)
    J.ingest_batch(spark, _records(spark, []), 1, t, q, s)
    J.ingest_batch(spark, _records(spark, [GOOD, GOOD.replace("280.5", "1e40")]), 2, t, q, s)
    assert [r["id"] for r in J.read_ingested(spark, t).orderBy("id").collect()] == [1, 2]


def test_exact_sum_of_very_large_values(spark):
    df = spark.createDataFrame([(1, 1e40), (1, 2.5), (2, 0.1), (2, 0.2), (3, None)], "k int, v double")
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(units.exact_sum("v").alias("s")).collect()}
    assert got == {1: 1e40, 2: 0.3, 3: None}


def test_merge_resumes_from_staged_buckets(spark, tmp_path):
    path, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    schema = spark.createDataFrame([], "k int, v int").schema
    # As an interrupted run leaves it: merged rows are staged, the table lacks their bucket.
    spark.createDataFrame([(1, 1, 0), (2, 5, 0)], "k int, v int, bucket int").write.partitionBy("bucket").parquet(staging)
    files.merge_by_key(spark, spark.createDataFrame([(2, 5)], schema), path, ["k"], F.lit(0), staging, schema)
    assert sorted(map(tuple, files.read(spark, path, schema).collect())) == [(1, 1), (2, 5)]


def test_responses_are_landed_once(spark, tmp_path):
    calls = str(tmp_path / "calls")

    def transport(url):
        with open(calls, "a") as f:
            f.write(url + "\n")
        return 200, "{}"

    landed = http.land_responses(spark.createDataFrame([("A",), ("B",)], "city string"), transport, str(tmp_path / "out"))
    assert landed.count() == landed.where("fetched_at IS NOT NULL").count() == 2
    with open(calls) as f:
        assert len(f.readlines()) == 2


def test_very_long_logged_name(spark):
    from meteoflow.operators.logs import SENT_PREFIX, sent_messages
    line = SENT_PREFIX + ("{'CityName': '" + "x" * 20000 + "', 'Temperature': 1.5, 'Humidity': 4, "
                          "'CreationTime': '2024-03-01 00:00:00'}")
    lines = spark.createDataFrame([("f", 1, line)], "file string, line_no long, line string")
    assert sent_messages(lines).select("CityName").first()[0] in ("x" * 20000, None)


def test_body_with_text_behind_the_object(spark):
    from meteoflow.functions.responses import parsed_columns
    body = '{"name":"A","main":{"temp":280.5,"humidity":40},"weather":[]}'
    bodies = [body, body + " x", body + body, body + "," + body, body + "],[" + body]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = [r[0] for r in df.withColumns(parsed_columns()).orderBy("i").select(F.col("_doc").isNotNull()).collect()]
    assert got == [True, False, False, False, False]
