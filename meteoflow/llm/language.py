"""Language identification by hyperdimensional profiles of letter trigrams.

Every letter has a fixed random vector of +1 and -1. A trigram is the product of
its letters' vectors, rotated by their place in it; a text is the sum of its
trigrams, and a language the sum of its texts' unit vectors. A text is taken for
the language whose profile has the largest cosine with it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.batches import bound_batches, slices, utf8
from meteoflow.llm.fitting import labelled_texts, partition_sums, sized
from meteoflow.llm.letters import SPACE, letters

DIMENSIONS = 512
SEED = 20240301
UNKNOWN = "und"
_LETTERS: dict[int, np.ndarray] = {}


def letter_vector(point: int) -> np.ndarray:
    """The random vector of a letter, the same in every process."""
    if point not in _LETTERS:
        _LETTERS[point] = np.random.default_rng([SEED, point]).choice(np.array([-1, 1], np.int8), DIMENSIONS)
    return _LETTERS[point]


def trigram_vectors(codes: np.ndarray) -> np.ndarray:
    """Vectors of trigrams given as three code points of 21 bits in one integer."""
    points, at = np.unique(np.stack([codes >> 42, codes >> 21 & 0x1FFFFF, codes & 0x1FFFFF]), return_inverse=True)
    base = np.stack([letter_vector(int(p)) for p in points])
    first, second, third = at.reshape(3, -1)
    return (np.roll(base, 2, axis=1)[first] * np.roll(base, 1, axis=1)[second] * base[third]).astype(np.float32)


def text_vectors(texts: list[bytes]) -> np.ndarray:
    """A unit vector for every text; zeros for one without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    codes, rows = [], []
    for i, text in enumerate(texts):
        a = letters(text).astype(np.int64)
        if (a != SPACE).any():
            codes.append(a[:-2] << 42 | a[1:-1] << 21 | a[2:])
            rows.append(np.full(len(codes[-1]), i))
    if not codes:
        return out
    at, grams = pd.factorize(np.concatenate(codes))
    row = np.concatenate(rows)
    for low in range(0, len(grams), 1 << 13):
        part = grams[low:low + (1 << 13)]
        here = (at >= low) & (at < low + len(part)) if len(grams) > len(part) else slice(None)
        counts = np.bincount(row[here] * len(part) + at[here] - low, minlength=len(texts) * len(part))
        out += counts.reshape(len(texts), -1).astype(np.float32) @ trigram_vectors(part)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _small(texts: pa.Array):
    for part in slices(texts):
        for i in range(0, len(part), 256):
            yield part[i:i + 256]


@dataclass(frozen=True)
class LanguageProfiles:
    """Unit vectors of the languages learned; without any, every text is ``und``."""

    names: list[str]
    vectors: np.ndarray

    def predict(self, text: str | Column) -> Column:
        """``struct<lang_pred, score>``: the language and the cosine, cut off at 0.

        ``und`` and 0 for a text that is null or has no letter.
        """
        names, vectors = self.names, self.vectors

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def nearest(texts: pa.Array) -> pa.Array:
            langs, scores = [], []
            for part in _small(texts):
                found = text_vectors(part)
                cosines = found @ vectors.T if names else np.zeros((len(part), 1))
                known = found.any(axis=1) & bool(names)
                best = cosines.argmax(axis=1)
                langs += [names[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores.append(np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64))
            return pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(np.concatenate([np.empty(0), *scores]))], ["lang_pred", "score"])

        return nearest(utf8(text))


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                    per_language: int | None = 2000) -> LanguageProfiles:
    """Profiles of every non-null ``lang``, from about ``per_language`` of its documents at most.

    Without ``per_language``, from all of them.
    """
    bound_batches(docs.sparkSession)
    return _profiles(labelled_texts(docs, docs, lang, text, doc_id, per_language), per_language is None)


def _profiles(labelled: DataFrame, many_parts: bool) -> LanguageProfiles:
    def add(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        sums: dict[str, np.ndarray] = {}
        langs, at = np.array(batch.column("label").to_pylist(), object), 0
        for part in _small(batch.column("text")):
            vectors, here = text_vectors(part).astype(np.float64), langs[at:at + len(part)]
            at += len(part)
            for name in set(here):
                sums[name] = sums.get(name, 0) + vectors[here == name].sum(axis=0)
        return sums

    sums = partition_sums(labelled, add, many_parts)
    names = sorted(n for n, v in sums.items() if v.any())
    vectors = np.array([sums[n] / np.linalg.norm(sums[n]) for n in names], np.float32).reshape(-1, DIMENSIONS)
    return LanguageProfiles(names, vectors)


def in_known_language(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> Column:
    """Whether a text of ``docs`` is in a language that some of them state.

    The text alone decides, whatever its row states. Its cosine must be at least half of what 95 % of
    equally long beginnings of labelled texts reach. That leaves room for unusual texts, and stays
    above what foreign ones reach, even if some of them are labelled wrongly. Profiles and that share
    come from all labelled texts. Null and empty texts, and others without a letter, are in no
    language. Repeated rows are judged alike; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    every = sized(labelled_texts(docs, docs, lang, text, doc_id, None))
    profiles = _profiles(every, many_parts=True)
    only_letters = lambda x: F.btrim(F.regexp_replace(x, "\\P{L}+", " "))
    sizes = [1 << k for k in range(10)]
    labelled = every.select(only_letters(F.substring(F.col("text").cast("string"), 1, 4 * sizes[-1])).alias("text"))
    cuts = labelled.select("text", F.explode(F.array(*map(F.lit, sizes))).alias("size")).where(
        F.length("text") >= F.col("size")).select("size", F.expr("left(text, size)").alias("text"))
    floors = dict(cuts.select("size", profiles.predict("text")["score"].alias("score")).groupBy("size").agg(
        F.percentile_approx("score", F.lit(0.05), F.lit(1000))).collect())
    found, length = profiles.predict(text), F.length(only_letters(F.col(text)))
    floor = F.lit(0.0)
    for size in sizes:
        if size in floors:
            floor = F.when(length >= size, F.lit(floors[size] / 2)).otherwise(floor)
    return (found["lang_pred"] != UNKNOWN) & (found["score"] >= floor)
