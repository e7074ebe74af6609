"""Results do not depend on the session time zone: zoneless times are read as UTC."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.plans import dashboard as D
from meteoflow.plans import readings as R
from meteoflow.plans import topic as TP
from tests.compare import normalize


def _stable(df):
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, (T.TimestampNTZType, T.DateType)):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return normalize([tuple(r) for r in df.select(*cols).collect()], digits=12)


JOBS = [TP.reject_summary, TP.throughput_per_minute, TP.delivery_lag_by_city, TP.future_stamped_messages,
        R.daily_city_stats, R.resample_hourly, R.hourly_city_rollup, D.temperature_series, TP.ingest_topic]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_any_session_time_zone(spark, odd, job):
    base = _stable(job(spark, odd))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = _stable(job(spark, odd))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == base
