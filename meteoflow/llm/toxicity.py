"""Toxicity of texts: a linear classifier on character n-grams scaled by naive Bayes.

An n-gram counts as present or absent. Its log-count ratio says how much more often
toxic texts of the sample have it than others. The n-grams whose ratio is surest
become features with that ratio as their value, and a logistic regression weighs
them. Each of its Newton steps is one pass that sums up partitions of the sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.batches import bound_batches, utf8
from meteoflow.llm.fitting import labelled_texts, partition_sums
from meteoflow.llm.letters import letters
from meteoflow.session import checkpoint_root

LENGTH = 5
BUCKETS = 1 << 22


def gram_buckets(text: bytes) -> np.ndarray:
    """Buckets of all letter n-grams of a text, in order, repeats included; word borders are letters too."""
    points = letters(text).astype(np.uint64)
    if len(points) < LENGTH:
        return np.empty(0, np.int32)
    code = np.zeros(len(points) - LENGTH + 1, np.uint64)
    for i in range(LENGTH):
        code = code * np.uint64(0x100000001B3) + points[i:len(points) - LENGTH + 1 + i]
    code = (code ^ code >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return (code >> np.uint64(64 - 22)).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the n-grams that matter, by bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: str | Column) -> Column:
        """Probability that a text is toxic, 0 to 1; a null text counts as empty."""
        buckets, weights, intercept = self.buckets, self.weights, self.intercept
        table: list[np.ndarray] = []

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            if not table:
                place = np.zeros(BUCKETS, np.int16)
                place[buckets] = np.arange(1, len(buckets) + 1)
                table.append(place)
            out = np.empty(len(texts))
            for i, text in enumerate(texts):
                at = table[0][gram_buckets(text.as_py())]
                out[i] = weights[np.unique(at[at > 0]) - 1].sum()
            with np.errstate(over="ignore"):
                return pa.array(1 / (1 + np.exp(-(out + intercept))))

        return toxicity(utf8(text))


def learn_toxicity(docs: DataFrame, labels: DataFrame | None = None, label: str = "toxic",
                   text: str = "text", doc_id: str = "doc_id", per_label: int = 4000, features: int = 1000,
                   ridge: float = 1.0, steps: int = 8) -> ToxicityModel:
    """Fit on about ``per_label`` documents at most of either ``label``, 1 (toxic) and 0.

    ``labels`` has the labels by document id; by default ``docs`` has them itself.
    The sample is weighted to the labels' real shares. Without rows of both labels
    every text scores their share, or 0 if there are none.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    checkpoint_root(spark)

    @F.arrow_udf("array<int>")
    def grams(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(gram_buckets(t.as_py())) for t in texts], pa.list_(pa.int32()))

    labels = (docs if labels is None else labels).where(F.col(label).isin(0, 1))
    sample = labelled_texts(docs, labels, label, text, doc_id, per_label).select(
        F.col("label").alias("toxic"), "weight", grams("text").alias("grams")).checkpoint()
    sizes = {r["toxic"]: r for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n"),
                                                                F.sum("weight").alias("w")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.empty(0, np.int32), np.empty(0), np.inf if 1 in sizes else -np.inf)
    counts = sample.select("toxic", F.explode("grams").alias("gram")).groupBy("gram").agg(
        (F.sum("toxic") + 1).alias("p"), (F.sum(1 - F.col("toxic")) + 1).alias("q"))
    ratio = F.log(F.col("p") / F.lit(float(sizes[1]["n"] + 2))) - F.log(F.col("q") / F.lit(float(sizes[0]["n"] + 2)))
    surest = counts.select("gram", ratio.alias("ratio"), F.abs(ratio / F.sqrt(1 / F.col("p") + 1 / F.col("q"))).alias(
        "sureness")).orderBy(F.desc("sureness"), "gram").limit(features).toPandas().sort_values("gram")
    buckets, ratios = surest["gram"].to_numpy(np.int32), surest["ratio"].to_numpy(float)
    k = len(buckets)
    total = sizes[0]["w"] + sizes[1]["w"]
    beta = np.r_[np.zeros(k), np.log(sizes[1]["w"] / sizes[0]["w"])]
    scale = sum(r["n"] for r in sizes.values()) / total
    for _ in range(steps):
        def add(batch: pa.RecordBatch, beta: np.ndarray = beta) -> dict[str, np.ndarray]:
            x = np.zeros((batch.num_rows, k + 1))
            x[:, k] = 1
            for i, found in enumerate(batch.column("grams")):
                here = np.isin(buckets, found.values.to_numpy(), assume_unique=True)
                x[i, :k][here] = ratios[here]
            y = batch.column("toxic").to_numpy(zero_copy_only=False)
            w = batch.column("weight").to_numpy(zero_copy_only=False) * scale
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            return {"slope": x.T @ (w * (y - p)), "curve": (x * (w * p * (1 - p))[:, None]).T @ x}

        sums = partition_sums(sample, add)
        penalty = np.r_[np.full(k, ridge), 1e-6]
        step = np.linalg.solve(sums["curve"].reshape(k + 1, k + 1) + np.diag(penalty), sums["slope"] - penalty * beta)
        beta = beta + step
        if np.abs(step).max() < 1e-3:
            break
    return ToxicityModel(buckets, beta[:k] * ratios, float(beta[k]))
