"""Hard negatives against a brute-force version, with ties, odd rows and several cells."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meteoflow.llm import negatives

ROWS = "vec_id long, label string, embedding array<double>, score string, cell string"  # the last two clash


def _expected(rows, anchors):
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] and None not in r[2]
            and all(abs(x) < float("inf") for x in r[2])]
    want = Counter()
    for a, label, v in {r[0]: r[:3] for r in rows if r[0] in anchors}.values():
        scored = sorted((-sum(x * y for x, y in zip(v, r[2])), r[0], r[1] == label) for r in rows
                        if r[0] != a and len(r[2]) == len(v))
        for p, p_id, _ in [s for s in scored if s[2]][:5]:
            inside = [s for s in scored if not s[2] and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            want.update((a, p_id, rank, i, -p, -n) for rank, (n, i, _) in enumerate(inside, 1))
    return want


@pytest.mark.parametrize("anchors_at_once, rows_at_once", [(4096, 16384), (3, 40)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, anchors_at_once, rows_at_once):
    monkeypatch.setattr(negatives, "ANCHORS", anchors_at_once)
    monkeypatch.setattr(negatives, "ROWS", rows_at_once)
    rng = random.Random(6)
    # Few distinct components, so that many scores are equal, some of them zero.
    rows = [(i, rng.choice("abc"), [float(rng.randint(-2, 4)) for _ in range(4)], "s", "c") for i in range(300)]
    rows += [(300 + i, "a", [1.0] * 4, "s", "c") for i in range(60)] + [rows[5], rows[5]]
    rows += [(400, None, [1.0] * 4, "s", "c"), (401, "a", None, "s", "c"), (402, "a", [1.0, None, 1.0, 1.0], "s", "c"),
             (403, "b", [float("nan")] * 4, "s", "c"), (404, "b", [float("inf")] * 4, "s", "c"),
             (None, "b", [2.0] * 4, "s", "c"), (405, "b", [1.0, 2.0], "s", "c"), (406, "c", [1.0, 1.0], "s", "c")]
    anchors = {i for i in range(0, 407, 15)} | {405}
    df = spark.createDataFrame(rows, ROWS)
    got = negatives.hard_negatives(df, F.col("vec_id").isin(*anchors))
    assert Counter(map(tuple, got.collect())) == _expected(rows, anchors)
    assert negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert negatives.hard_negatives(df, F.lit(False)).count() == 0
