"""Fitting small models on labelled rows, all of them or a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.batches import utf8
from meteoflow.session import new_work_dir

# Partitions that sum up a sample.
FIT_PARTS = 8


def sized(rows: DataFrame) -> DataFrame:
    """Rows written as a table, so that joins know their size and broadcast them only if it is small."""
    path = new_work_dir(rows.sparkSession, "fitting")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, text: str, doc_id: str,
                   per_label: int | None) -> DataFrame:
    """About ``per_label`` texts of each non-null label, or all it has: ``doc_id``, ``label``, ``weight``, ``text``.

    Without ``per_label``, every labelled text. ``labels`` has the ids and labels. A hash of the id draws from it before any text is
    read, so only the texts drawn are shuffled. ``weight`` is the number of labels that
    a text stands for. An id counts once, with its smallest label and text; a null id
    never.
    """
    labels = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label")).dropna()
    texts = docs.select(F.col(doc_id).alias("doc_id"), utf8(text).alias("text"))
    if per_label is None:
        every = sized(labels.groupBy("doc_id").agg(F.min("label").alias("label"), F.lit(1.0).alias("weight")))
        return texts.join(every, "doc_id").groupBy("doc_id", "label", "weight").agg(F.min("text").alias("text"))
    rates = sized(labels.groupBy("label").agg((F.lit(float(per_label)) / F.count(F.lit(1))).alias("rate")))
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = sized(labels.join(rates, "label").where(draw < F.col("rate")).groupBy("doc_id").agg(
        F.min(F.struct("label", F.greatest(F.lit(1.0), 1 / F.col("rate")).alias("weight"))).alias("drawn")).select(
        "doc_id", "drawn.*"))
    return texts.join(drawn, "doc_id").groupBy("doc_id", "label", "weight").agg(
        F.min("text").alias("text")).repartition(FIT_PARTS)


def _read_sums(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    total: dict[str, np.ndarray] = {}
    for name, values in zip(batch.column(0).to_pylist(), batch.column(1)):
        values = values.values.to_numpy(zero_copy_only=False)
        total[name] = total[name] + values if name in total else values
    return total


def partition_sums(rows: DataFrame, add: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
                   many_parts: bool = False) -> dict[str, np.ndarray]:
    """Sum ``add(batch)``, arrays by name, over all rows: per partition on the executors, then on the driver.

    With ``many_parts`` the partitions' sums are also added up on the executors, so that the
    driver gets each name about once however many partitions there are.
    """

    def summing(add: Callable[[pa.RecordBatch], dict[str, np.ndarray]]):
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[str, np.ndarray] = {}
            for batch in batches:
                for name, values in add(batch).items():
                    total[name] = total[name] + values if name in total else values
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.string()), pa.array([v.ravel() for v in total.values()], pa.list_(pa.float64()))],
                ["name", "sums"])
        return sums

    parts = rows.mapInArrow(summing(add), "name string, sums array<double>")
    if many_parts:
        parts = parts.repartition("name").mapInArrow(summing(_read_sums), parts.schema)
    total: dict[str, np.ndarray] = {}
    for batch in parts.toArrow().to_batches():
        for name, values in _read_sums(batch).items():
            total[name] = total[name] + values if name in total else values
    return total


def isotonic(scores: np.ndarray, hits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps fitted to the hit rate by score (pool adjacent violators), as points for ``np.interp``."""
    blocks: list[list[float]] = []
    for s, h, n in zip(scores, hits, counts):
        blocks.append([h, n, s, s])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            h, n, _, last = blocks.pop()
            blocks[-1][0] += h
            blocks[-1][1] += n
            blocks[-1][3] = last
    x = [v for b in blocks for v in (b[2], b[3])]
    y = [b[0] / b[1] for b in blocks for _ in range(2)]
    return np.array(x), np.array(y)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from learning: the CRC-32 of its id's text falls on ``fold``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
