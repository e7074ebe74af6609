"""Streaming jobs: results over several micro-batches, restarts and replays equal the batch results."""

from __future__ import annotations

import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.operators import messages as MSG
from meteoflow.streaming import jobs as J
from tests.compare import assert_same_rows


@pytest.fixture()
def topic_dir(tmp_path, odd):
    """The odd topic as three files in a folder, delivered one file per micro-batch.

    One partition with offsets in file order, so dense ids over batches equal the
    batch ingest's ids.
    """
    rows = pq.read_table(os.path.join(odd, "topic_records.parquet"))
    rows = rows.sort_by([("partition", "ascending"), ("offset", "ascending")])
    import pyarrow as pa
    n = rows.num_rows
    rows = rows.set_column(rows.schema.get_field_index("partition"), "partition",
                           pa.array([0] * n, pa.int32()))
    rows = rows.set_column(rows.schema.get_field_index("offset"), "offset", pa.array(range(n), pa.int64()))
    folder = tmp_path / "topic"
    folder.mkdir()
    step = n // 3 + 1
    for i in range(3):
        pq.write_table(rows.slice(i * step, step), str(folder / f"part-{i}.parquet"))
    return str(folder)


def _stream(spark, folder, max_files=1):
    return spark.readStream.schema(schemas.TOPIC).option("maxFilesPerTrigger", str(max_files)).parquet(folder)


def _batch(spark, folder):
    return spark.read.schema(schemas.TOPIC).parquet(folder)


def _drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_ingest_survives_restart_and_replay(spark, topic_dir, tmp_path):
    work = tmp_path / "ingest"
    table, quarantine, ck = str(work / "readings"), str(work / "quarantine"), str(work / "ck")
    # First run drains the three files, one micro-batch each, then stops.
    _drain(J.start_ingest(_stream(spark, topic_dir), table, quarantine, ck, available_now=True))
    # Replay the last batch: drop its commit so the restart runs it again.
    commits = sorted(glob.glob(os.path.join(ck, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    shutil.move(last, str(tmp_path / "moved-commit"))
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        shutil.move(crc, str(tmp_path / "moved-crc"))
    _drain(J.start_ingest(_stream(spark, topic_dir), table, quarantine, ck, available_now=True))
    got = J.read_ingested(spark, table).collect()
    expected = MSG.readings_from_records(MSG.decode_records(_batch(spark, topic_dir))).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in expected], label="stream_ingest")
    assert len({r["id"] for r in got}) == len(got)


def test_stream_ingest_continues_ids_for_new_files(spark, topic_dir, tmp_path):
    work = tmp_path / "ingest2"
    table, quarantine, ck = str(work / "readings"), str(work / "quarantine"), str(work / "ck")
    files = sorted(glob.glob(os.path.join(topic_dir, "*.parquet")))
    later = tmp_path / "later"
    later.mkdir()
    shutil.move(files[-1], str(later / os.path.basename(files[-1])))
    _drain(J.start_ingest(_stream(spark, topic_dir), table, quarantine, ck, available_now=True))
    first_max = J.read_ingested(spark, table).agg(F.max("id")).first()[0]
    shutil.move(str(later / os.path.basename(files[-1])), files[-1])
    _drain(J.start_ingest(_stream(spark, topic_dir), table, quarantine, ck, available_now=True))
    got = J.read_ingested(spark, table)
    n = got.count()
    assert got.agg(F.min("id"), F.max("id")).first() == (1, n)
    assert got.where(F.col("id") > first_max).count() == n - first_max


def test_live_summary_equals_batch(spark, topic_dir, tmp_path):
    out, ck = str(tmp_path / "summary"), str(tmp_path / "ck")
    _drain(J.start_live_summary(_stream(spark, topic_dir), out, ck, available_now=True))
    got = J.latest_snapshot(spark, out, J.LIVE_SUMMARY_SCHEMA).collect()
    want = J.live_summary_frame(_batch(spark, topic_dir)).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want], label="live_summary")


def test_keyed_streams_equal_batch(spark, topic_dir, tmp_path):
    cases = [
        (J.hourly_city_stats_frame, ["CityName", "window_start"], F.date_format("window_start", "yyyy-MM-dd"),
         J.HOURLY_SCHEMA),
        (J.current_conditions_frame, ["CityName"], F.lit("all"), J.CURRENT_SCHEMA),
        (J.first_copies_frame, ["value"], F.pmod(F.xxhash64("value"), F.lit(8)), J.DEDUPE_SCHEMA),
    ]
    for i, (frame, keys, bucket, schema) in enumerate(cases):
        out, ck = str(tmp_path / f"out{i}"), str(tmp_path / f"ck{i}")
        _drain(J.start_keyed_updates(frame(_stream(spark, topic_dir)), out, keys, bucket, ck, schema,
                                     available_now=True))
        got = spark.read.parquet(out).select(*schema.fieldNames()).collect()
        want = frame(_batch(spark, topic_dir)).select(*schema.fieldNames()).collect()
        assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want], label=frame.__name__)


def test_current_conditions_state_table(spark, topic_dir, tmp_path):
    out, ck = str(tmp_path / "current"), str(tmp_path / "ck")
    _drain(J.start_small_state_updates(J.current_conditions_frame(_stream(spark, topic_dir)), out, ["CityName"], ck,
                                       J.CURRENT_SCHEMA, available_now=True))
    from meteoflow.sources import files
    got = files.read_current(spark, out, J.CURRENT_SCHEMA).collect()
    want = J.current_conditions_frame(_batch(spark, topic_dir)).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want], label="current")
    assert len(files.list_dirs(spark, out)) <= 3


def test_lag_alerts_append_once(spark, topic_dir, tmp_path):
    out, ck = str(tmp_path / "alerts"), str(tmp_path / "ck")
    _drain(J.start_append(J.lag_alerts_frame(_stream(spark, topic_dir)), out, ck, available_now=True))
    _drain(J.start_append(J.lag_alerts_frame(_stream(spark, topic_dir)), out, ck, available_now=True))
    got = spark.read.parquet(out).collect()
    want = J.lag_alerts_frame(_batch(spark, topic_dir)).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want], label="alerts")


def test_publish_stream_equals_batch(spark, odd, tmp_path):
    from meteoflow.operators import responses as RS
    from meteoflow.sources.tables import read_table
    src = tmp_path / "responses"
    src.mkdir()
    t = pq.read_table(os.path.join(odd, "api_responses.parquet"))
    step = t.num_rows // 2 + 1
    for i in range(2):
        pq.write_table(t.slice(i * step, step), str(src / f"part-{i}.parquet"))
    stream = spark.readStream.schema(schemas.API_RESPONSES).option("maxFilesPerTrigger", "1").parquet(str(src))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _drain(J.start_publish(stream, out, ck, available_now=True))
    got = J.read_published(spark, out).collect()
    want = RS.messages(RS.classify(read_table(spark, odd, "api_responses"))).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want], label="publish")


def test_dashboard_numbers_derive_from_live_summary(spark, topic_dir, tmp_path):
    from meteoflow.operators import dashboard as D
    out, ck = str(tmp_path / "summary2"), str(tmp_path / "ck2")
    _drain(J.start_live_summary(_stream(spark, topic_dir), out, ck, available_now=True))
    summary = J.latest_snapshot(spark, out, J.LIVE_SUMMARY_SCHEMA)
    stored = MSG.readings_from_records(MSG.decode_records(_batch(spark, topic_dir)))
    assert_same_rows([tuple(r) for r in D.headline_from_summary(summary).collect()],
                     [tuple(r) for r in D.headline(stored).collect()], label="headline")
    assert_same_rows([tuple(r) for r in D.temperature_bars_from_summary(summary).collect()],
                     [tuple(r) for r in D.temperature_bars(stored).collect()], label="bars")


def test_watermark_drops_readings_for_closed_windows(spark, tmp_path):
    import datetime as dt
    import json as _json

    def record(offset, ct):
        # Made-up topic record: one reading of city A at producer time ``ct``.
        value = _json.dumps({"CityName": "A", "Temperature": 280.0, "Humidity": 50, "CreationTime": ct}).encode()
        return ("t", 0, offset, dt.datetime(2024, 1, 1, 23, 0), 0, None, value)

    folder = tmp_path / "wm"
    folder.mkdir()
    batches = [
        [record(0, "2024-01-01 10:10:00"), record(1, "2024-01-01 12:20:00")],
        [record(2, "2024-01-01 15:00:00")],
        [record(3, "2024-01-01 08:30:00"), record(4, "2024-01-01 14:30:00")],
        [record(5, "2024-01-01 18:00:00")],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.TOPIC).coalesce(1).write.parquet(str(folder / f"b{i}"))
        for f in glob.glob(str(folder / f"b{i}" / "*.parquet")):
            shutil.move(f, str(folder / f"part-{i}.parquet"))
        shutil.rmtree(str(folder / f"b{i}"))
    out, ck = str(tmp_path / "windows"), str(tmp_path / "ck")
    _drain(J.start_append(J.windowed_stats_frame(_stream(spark, str(folder))), out, ck, available_now=True))
    got = {r["window_start"].hour: r["readings"] for r in spark.read.parquet(out).collect()}
    # Late rows are judged against the watermark of the batch before the last
    # one: 12:20 - 1 h = 11:20 when the third file arrives, so 08:30 is dropped.
    assert 8 not in got
    # 14:30 is older than the newest reading but within the delay: counted once
    # 18:00 moves the watermark past the end of its window.
    assert got.get(14) == 1 and got.get(15) == 1 and got.get(10) == 1 and got.get(12) == 1
    assert 18 not in got
