"""Quality scores of texts from their statistics, by a kernel method.

Random Fourier features approximate a Gaussian kernel over a text's statistics. A
ridge regression on them is fitted by normal equations, summed up per partition of
a sample. Labelled texts that the regression has not seen then calibrate its
values: rising steps turn a value into the share of good texts around it.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.batches import bound_batches, utf8
from meteoflow.llm.fitting import isotonic, labelled_texts, partition_sums
from meteoflow.session import checkpoint_root

KINDS = ("upper", "lower", "digit", "space", "stop", "symbol", "other")
_KIND = np.full(256, 1, np.uint8)  # bytes of other scripts count as lower-case letters
for _i, _letters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789",
                               b" \t\n\r\x0b\x0c", b".,;:!?'\"()-", b"#*$%&|<>{}[]=+_~^@\\/`")):
    _KIND[list(_letters)] = _i
_KIND[[b for b in range(128) if b not in b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
       b" \t\n\r\x0b\x0c.,;:!?'\"()-#*$%&|<>{}[]=+_~^@\\/`"]] = 6
STATISTICS = len(KINDS) + 9


def statistics(text: bytes) -> np.ndarray:
    """Shares and lengths that describe how a text is written, whatever its language."""
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    if not words:
        return np.zeros(STATISTICS)
    shares = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=len(KINDS)) / len(text)
    n, counts = len(words), Counter(words)
    same = sum(a == b for a, b in zip(words, words[1:])) / n
    pairs = len(set(zip(words, words[1:], words[2:]))) / max(n - 2, 1)
    return np.r_[shares, np.log1p(n), np.log(len(text) / n), np.log1p(n / len(lines)), len(counts) / n,
                 max(counts.values()) / n, same, min(pairs, 1), len(set(lines)) / len(lines),
                 sum(w[-1] in b"!|#*$%&" for w in words) / n]


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random waves, ridge weights and calibration steps."""

    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.spread, -8, 8)
        return np.c_[np.cos(scaled @ self.waves + self.phases) * np.sqrt(2 / len(self.phases)), np.ones(len(stats))]

    def score(self, text: str | Column) -> Column:
        """Probability that a text is good, 0 to 1; a null text counts as empty."""
        model = self

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            stats = np.array([statistics(t.as_py()) for t in texts]).reshape(-1, STATISTICS)
            return pa.array(np.interp(model.features(stats) @ model.weights, *model.steps))

        return quality(utf8(text))


def learn_quality(docs: DataFrame, labels: DataFrame | None = None, label: str = "quality",
                  text: str = "text", doc_id: str = "doc_id", per_label: int = 8000, waves: int = 300,
                  width: float = 4.0, ridge: float = 1e-2) -> QualityModel:
    """Fit on about ``per_label`` documents at most of either ``label``, 1 (good) and 0.

    ``labels`` has the labels by document id; by default ``docs`` has them itself.
    A third of the sample calibrates. The sample is weighted to the labels' real
    shares. Without labelled rows every text scores 0.5.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    checkpoint_root(spark)

    @F.arrow_udf("array<double>")
    def stats(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    labels = (docs if labels is None else labels).where(F.col(label).isin(0, 1))
    sample = labelled_texts(docs, labels, label, text, doc_id, per_label).select(
        F.col("label").alias("good"), "weight", (F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(3)) == 0).alias("calibrates"),
        stats("text").alias("stats")).checkpoint()

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.array(batch.column("stats").to_pylist()).reshape(-1, STATISTICS)
        return x, *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "weight"))

    def moments(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        x, _, w = read(batch)
        return {"n": np.array([w.sum()]), "x": w @ x, "xx": w @ x**2}

    sums = partition_sums(sample, moments)
    rng = np.random.default_rng(7)
    flat = (np.zeros(1), np.full(1, 0.5))
    n = sums.get("n", np.zeros(1))[0]
    mean = sums["x"] / n if n else np.zeros(STATISTICS)
    spread = np.sqrt(np.maximum(sums["xx"] / n - mean**2, 1e-6)) if n else np.ones(STATISTICS)
    model = QualityModel(mean, spread, rng.normal(size=(STATISTICS, waves)) / width,
                         rng.uniform(0, 2 * np.pi, waves), np.zeros(waves + 1), flat)
    if not n:
        return model

    def normal_equations(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        x, y, w = read(batch)
        z = model.features(x)
        return {"zz": (z * w[:, None]).T @ z, "zy": z.T @ (w * y)}

    sums = partition_sums(sample.where("NOT calibrates"), normal_equations)
    if sums:
        zz = sums["zz"].reshape(waves + 1, -1)
        weights = np.linalg.solve(zz + ridge * np.eye(waves + 1) * zz[-1, -1] / waves, sums["zy"])
        model = QualityModel(mean, spread, model.waves, model.phases, weights, flat)

    bins = 1000

    def tally(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        x, y, w = read(batch)
        at = np.clip((model.features(x) @ model.weights + 1) / 3 * bins, 0, bins - 1).astype(int)
        return {"hits": np.bincount(at, w * y, bins), "counts": np.bincount(at, w, bins)}

    sums = partition_sums(sample.where("calibrates"), tally) or partition_sums(sample, tally)
    seen = np.flatnonzero(sums["counts"])
    steps = isotonic((seen + 0.5) / bins * 3 - 1, sums["hits"][seen], sums["counts"][seen])
    return QualityModel(mean, spread, model.waves, model.phases, model.weights, steps)
