"""Hard negatives for training embeddings: rows that score nearly as high as a true match.

Anchors are scored against all rows by inner product, in cells of an anchor block and a row
block. A first pass finds each anchor's best rows of its own label, its positives. A second
one keeps, of every block, the best rows of other labels that lie in the window of a
positive. These are shuffled by anchor and sorted by descending score and id, so that one
iterator opens the windows as positives come by and emits negatives in order. It holds the
open windows only, never an anchor's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.batches import bound_batches
from meteoflow.session import checkpoint_root

# Anchors and rows of one cell. A task holds the anchors of a cell and one batch of its rows.
ANCHORS, ROWS = 4096, 16384
# Scores computed at once.
SCORES = 1 << 20


def first(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Mask of the ``k`` highest allowed scores of every row; ties go to the columns on the left."""
    scores = np.where(allowed, scores, -np.inf)
    if scores.shape[1] <= k:
        return allowed
    least = np.partition(scores, -k, axis=1)[:, -k:].min(axis=1, keepdims=True)
    above, level = scores > least, scores == least
    room = k - above.sum(axis=1, keepdims=True)
    return allowed & (above | (level & (level.cumsum(axis=1) <= room)))


def matrix(lists: pa.Array) -> np.ndarray:
    """The equally long lists of an array, in double precision."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), len(lists[0]))


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.RecordBatch]]:
    """Anchors and rows of every cell of batches sorted by cell, anchors first; rows come batch by batch."""
    cell, anchors = None, []
    for batch in batches:
        keys, is_anchor = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "is_anchor"))
        cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (is_anchor[1:] != is_anchor[:-1])) + 1
        for at, end in zip([0, *cuts], [*cuts, len(keys)]):
            if at == end:
                continue
            if keys[at] != cell:
                cell, anchors = keys[at], []
            if is_anchor[at]:
                anchors.append(batch.slice(at, end - at))
            elif anchors:
                yield pa.Table.from_batches(anchors).combine_chunks(), batch.slice(at, end - at)


def scored(batches: Iterator[pa.RecordBatch],
           pick: Callable[[np.ndarray, np.ndarray, pa.Table], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The pairs of anchor and row that ``pick(scores, same_label, anchors)`` marks in each block of scores."""
    for anchors, rows in cells(batches):
        vectors, row_ids = matrix(rows.column("vector")), rows.column("id").to_numpy()
        step = max(1, SCORES // len(vectors))
        for at in range(0, len(anchors), step):
            part = anchors.slice(at, step)
            ids = part["id"].to_numpy()
            scores = matrix(part["vector"].combine_chunks()) @ vectors.T
            same = part["label"].to_numpy()[:, None] == rows.column("label").to_numpy()
            marked = pick(scores, np.where(ids[:, None] == row_ids, -1, same), part)
            i, j = np.nonzero(marked)
            yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(row_ids[j]), pa.array(scores[i, j])],
                                             ["anchor_id", "id", "score"])


def hard_negatives(rows: DataFrame, is_anchor: Column, vec_id: str = "vec_id", embedding: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, scores as doubles.

    An anchor's positives are its ``positives`` best other rows of the same label. Each gets the
    ``negatives`` best rows of other labels that score ``low`` to ``high`` percent of what it does.
    Higher scores come first, then smaller ids. Ids are whole numbers. Rows with a null id or
    label, or a vector that is null or has a null or non-finite component, take no part; vectors
    of different lengths don't meet. A repeated anchor counts once, other repeated rows as often
    as they come. Other columns are ignored.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    bound_batches(spark)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite)
    rows = rows.select(F.col(vec_id).cast("long").alias("id"), F.xxhash64(label).alias("hash"), F.col(label).alias("label"),
                       F.col(embedding).cast("array<double>").alias("vector"), is_anchor.alias("is_anchor")).where(
        usable).select("id", F.col("hash").alias("label"), "vector", "is_anchor").checkpoint()
    anchors = rows.where("is_anchor").dropDuplicates(["id"])
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    row_blocks, anchor_blocks = max(1, ceil(n_rows / ROWS)), max(1, ceil(n_anchors / ANCHORS))

    def pairs(anchors: DataFrame, pick: Callable) -> DataFrame:
        """Pairs marked in the cells of all anchor blocks and all row blocks, rows ordered by id."""
        block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        sides = anchors.withColumns({"a": block(anchor_blocks), "r": every(row_blocks)}).unionByName(
            rows.withColumns({"r": block(row_blocks), "a": every(anchor_blocks), "is_anchor": F.lit(False)}),
            allowMissingColumns=True)
        cell = (F.size("vector") * anchor_blocks + F.col("a")) * row_blocks + F.col("r")
        return (sides.withColumn("cell", cell.cast("long")).drop("a", "r").repartition("cell")
                .sortWithinPartitions("cell", F.desc("is_anchor"), "id")
                .mapInArrow(lambda batches: scored(batches, pick), "anchor_id long, id long, score double"))

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = pairs(anchors, lambda scores, same, _: first(scores, same == 1, positives)).withColumn(
        "at", F.row_number().over(best)).where(F.col("at") <= positives).drop("at").checkpoint()

    def in_windows(scores: np.ndarray, same: np.ndarray, part: pa.Table) -> np.ndarray:
        marked = np.zeros(scores.shape, bool)
        for level in range(positives):
            at = np.array([x[level] if len(x) > level else np.nan for x in part["levels"].to_pylist()])[:, None]
            inside = (same == 0) & (low * at <= 100 * scores) & (100 * scores <= high * at)
            marked |= first(scores, inside, negatives)
        return marked

    levels = found.groupBy("anchor_id").agg(F.collect_set("score").alias("levels")).withColumnRenamed("anchor_id", "id")
    near = pairs(anchors.join(levels, "id"), in_windows)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for anchor_id, is_negative, score, found_id in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor_id != anchor:
                    anchor, windows = anchor_id, []
                if not is_negative:
                    windows.append([found_id, score, 0])
                    continue
                for window in windows:
                    positive_id, positive_score, rank = window
                    if rank < negatives and low * positive_score <= 100 * score <= high * positive_score:
                        window[2] += 1
                        out.append((anchor, positive_id, rank + 1, found_id, positive_score, score))
            columns = list(zip(*out)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.float64(),
                                                          pa.float64()))],
                ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    keyed = found.withColumn("is_negative", F.lit(False)).unionByName(near.withColumn("is_negative", F.lit(True)))
    # At equal scores positives come first, as their windows must be open by then.
    return (keyed.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "id")
            .select("anchor_id", "is_negative", "score", "id").mapInArrow(
        mine, "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"))
