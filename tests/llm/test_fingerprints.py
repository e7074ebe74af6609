"""Fingerprints against exact similarities of words weighted by count."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from meteoflow.llm import fingerprints as FP


def test_agreement_estimates_weighted_similarity(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for i in range(150):
        base = rng.choices(words, k=rng.randint(20, 300)) + ["often"] * rng.randint(0, 60)
        texts += [" ".join(base), " ".join(base[rng.randint(0, len(base) // 2):])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.fingerprint for r in FP.fingerprints(docs, samples=24).collect()}
    exact, found = [], []
    for i in range(0, len(texts), 2):
        a, b = Counter(texts[i].split()), Counter(texts[i + 1].split())
        exact.append(sum((a & b).values()) / sum((a | b).values()))
        found.append(np.mean(np.array(got[i]) == got[i + 1]))
    errors = np.array(found) - exact
    assert abs(errors.mean()) < 0.03 and errors.std() < 0.13


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "one", "ONE", "one  ", "word " * 20000, "word " * 19999 + "word", "x" * 100000]
    # The last two columns share names with columns used inside.
    rows = [(i, t, "a", 1) for i, t in [*enumerate(texts), (None, "one")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, one long")
    found = FP.fingerprints(docs)
    got = [(r.doc_id, tuple(r.fingerprint)) for r in found.collect()]
    prints = dict(got)
    assert len(got) == len(prints) == len(texts) + 1
    assert prints[0] == prints[1] == prints[2] == (-1,) * FP.SAMPLES
    assert prints[3] == prints[4] == prints[5] == prints[None] != prints[6] == prints[7]
    same = found.select(FP.likeness("fingerprint", "fingerprint").alias("x"), F.length(FP.as_text("fingerprint")).alias("n"))
    assert {tuple(r) for r in same.collect()} == {(1.0, FP.SAMPLES * FP.TAG_BITS // 4)}
    together = FP.fingerprints(docs.unionByName(docs.where("doc_id = 3"))).where("doc_id = 3").first().fingerprint
    twice = FP.fingerprints(spark.createDataFrame([(3, "one one")], "doc_id long, text string")).first().fingerprint
    assert together == twice
    assert FP.fingerprints(docs.limit(0)).count() == 0
