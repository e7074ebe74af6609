"""Document fingerprints by consistent weighted sampling.

A text is its words weighted by how often they occur. A sample picks one word: each
word of weight ``w`` has variates ``r`` and ``c`` of the Gamma(2, 1) distribution and a
uniform ``b``, all drawn from a hash of the word and the sample's number. Its weight is
rounded down to a step ``t = floor(ln w / r + b)`` and the word with the smallest
``c / exp(r (t - b + 1))`` is picked. Two texts pick the same word at the same step with a
probability equal to their generalised Jaccard similarity, the sum of the words' smaller
weights over that of their larger ones.

Everything is built-in expressions. Texts are shuffled once at most, by their id: counting
words and finding minima need no further shuffle, and none at all for texts that a join has
already placed by id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLES = 24
# A picked word and step are kept as this many bits of a hash.
TAG_BITS = 24
# Scores are compared as whole numbers of this fraction; they lie between -100 and 4.
SCORE_STEP = 2.0 ** -28
# Variates come from this many equally likely quantiles.
QUANTILE_BITS = 14


def gamma_quantiles(n: int) -> np.ndarray:
    """The middles of ``n`` equally likely parts of the Gamma(2, 1) distribution."""
    x = np.concatenate([np.linspace(0, 1, 1 << 16), np.linspace(1, 40, 1 << 16)[1:]])
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + x) * np.exp(-x), x)


def _table(spark: SparkSession, values: np.ndarray) -> Column:
    """An array constant. As a subquery it is evaluated once and keeps the plan small."""
    return spark.createDataFrame([(values.tolist(),)], "table array<double>").scalar()


def _words(text: Column) -> Column:
    """Lower-cased words between white space, with empty strings where white space repeats."""
    return F.split(F.translate(F.lower(text), "\t\n\x0b\x0c\r", "     "), " ")


def _pick(sample: int, quantiles: Column, logs: Column) -> Column:
    """Score and tag of a word in one sample, packed so that the smallest number wins."""
    drawn = F.xxhash64(F.col("word").bitwiseXOR(F.lit(sample + 1)))
    index = lambda bits: F.shiftrightunsigned(drawn, 64 - bits).bitwiseAND((1 << QUANTILE_BITS) - 1).cast("int")
    r, log_c = F.get(quantiles, index(QUANTILE_BITS)), F.get(logs, index(2 * QUANTILE_BITS))
    b = drawn.bitwiseAND((1 << 32) - 1) * 2.0 ** -32
    step = F.floor(F.col("log_weight") / r + b)
    score = F.floor((log_c - r * (step - b + 1)) / SCORE_STEP)
    tag = F.xxhash64(drawn.bitwiseXOR(step)).bitwiseAND((1 << TAG_BITS) - 1)
    return F.when(F.col("word").isNotNull(), score * (1 << TAG_BITS) + tag)


def fingerprints(docs: DataFrame, text: str = "text", ids: tuple[str, ...] = ("doc_id",), samples: int = SAMPLES,
                 placed: bool = False) -> DataFrame:
    """``ids`` and ``fingerprint`` (array of ``samples`` numbers), one row per id.

    Equal texts have equal fingerprints, also across tables and runs. Texts without words,
    null ones included, have a fingerprint of their own, all -1. Rows that share an id, also a
    null one, are one document, their words taken together. Other columns are ignored. ``placed`` says that
    ``docs`` come from a join on the first of ``ids`` and need no shuffle of their own.
    """
    keys = [f"id{i}" for i in range(len(ids))]
    rows = docs.select(*(F.col(c).alias(k) for c, k in zip(ids, keys)), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = (rows if placed else rows.repartition(keys[0])).select(*keys, F.explode(_words(F.col("text"))).alias("w")).select(
        *keys, F.when(F.col("w") != "", F.xxhash64("w")).alias("word"))
    weighted = words.groupBy(*keys, "word").agg(F.log(F.count(F.lit(1)).cast("double")).alias("log_weight"))
    values = gamma_quantiles(1 << QUANTILE_BITS)
    quantiles, logs = (_table(docs.sparkSession, v) for v in (values, np.log(values)))
    names = [f"s{i}" for i in range(samples)]
    picked = weighted.groupBy(*keys).agg(*(F.min(_pick(i, quantiles, logs)).alias(n) for i, n in enumerate(names)))
    tags = (F.coalesce(F.col(n).bitwiseAND((1 << TAG_BITS) - 1).cast("int"), F.lit(-1)) for n in names)
    return picked.select(*(F.col(k).alias(c) for c, k in zip(ids, keys)), F.array(*tags).alias("fingerprint"))


def likeness(one: Column | str, two: Column | str) -> Column:
    """Share of samples in which two fingerprints agree, an estimate of the texts' similarity."""
    one, two = (F.col(c) if isinstance(c, str) else c for c in (one, two))
    same = F.filter(F.zip_with(one, two, lambda a, b: a == b), lambda agree: agree)
    return F.size(same) / F.size(one)


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint as hexadecimal digits."""
    digits = TAG_BITS // 4
    column = F.col(fingerprint) if isinstance(fingerprint, str) else fingerprint
    return F.array_join(F.transform(column, lambda x: F.lower(F.right(F.hex(x + (1 << TAG_BITS)), F.lit(digits)))), "")
