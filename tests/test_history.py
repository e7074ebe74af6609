"""Daily summaries against numbers computed from all readings of a range."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from math import ceil, isnan, trunc

import pytest

from meteoflow.operators import history as H
from meteoflow.plans.dashboard import dashboard_history
from meteoflow.sources.tables import readings as stored


def _check(rows, got, length=30):
    days = defaultdict(list)
    for r in rows:
        if r.CreationTime is not None:
            days[r.CreationTime.date()].append(r)
    assert len(got) == 2 * len(days)
    for r in got:
        assert r.from_day == r.to_day - dt.timedelta(length - 1)
        inside = [x for d, part in days.items() if r.from_day <= d <= r.to_day for x in part]
        shown = (lambda k: k - 273.15) if r.units == "Celsius" else (lambda k: k * 9 / 5 - 459.67)
        values = sorted(shown(x.Temperature) for x in inside if x.Temperature is not None and not isnan(x.Temperature))
        cities, n = len({x.CityName for x in inside} - {None}), len(values)
        assert r.item_count == n and abs(r.cities - cities) <= max(1, 0.05 * cities)
        if not n:
            assert r.max_temperature is r.min_temperature is r.median_temperature is None
            continue
        assert (r.max_temperature, r.min_temperature) == (trunc(values[-1]), trunc(values[0]))
        ranks = [i for i, v in enumerate(values, 1) if v == r.median_temperature]
        assert ranks and min(abs(i - ceil(n / 2)) for i in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ranges_from_daily_summaries(spark, request, folder):
    data = request.getfixturevalue(folder)
    _check(stored(spark, data).collect(), dashboard_history(spark, data).collect())


def test_later_readings_change_only_their_days(spark, sf001, tmp_path):
    path, rows = str(tmp_path / "days"), stored(spark, sf001)
    late = rows.where("id % 7 = 0 AND CreationTime BETWEEN '2024-03-10' AND '2024-03-12'")
    H.summarize_days(rows.join(late, "id", "left_anti"), path)
    times = {p: p.stat().st_mtime_ns for p in (tmp_path / "days").glob("day=*/part-*")}
    for _ in range(2):  # adding them again changes nothing
        H.summarize_days(rows, path, only=late)
        _check(rows.collect(), H.headline_of_ranges(spark, path).collect())
    kept = {p for p in (tmp_path / "days").glob("day=*/part-*") if times.get(p) == p.stat().st_mtime_ns}
    assert {p.parent.name for p in set(times) - kept} == {
        f"day={r.day}" for r in late.selectExpr("CAST(CreationTime AS DATE) AS day").distinct().collect()}
    assert H.headline_of_ranges(spark, str(tmp_path / "none")).count() == 0
