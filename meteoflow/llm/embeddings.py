"""Near-duplicate vectors by a forest of random projections.

A tree splits the vectors again and again along random directions. The parts overlap
by as much as linked vectors lie apart, so that these still meet in one of them,
however many vectors crowd around a border. A crowd that lies mostly within the
overlap is not split. Vectors are compared only within leaves, by cosine
in double precision; several trees find the pairs that one misses.

Equal vectors are folded into one before the search. A leaf returns a count of links
for each vector and enough links to connect its groups, not a list of pairs. A leaf
too large for one task is cut into blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.graph import connected_components
from meteoflow.session import checkpoint_root

BLOCK = 2000
# Along a random normal direction, vectors at distance r lie r apart in standard deviation.
# A border parts at most 1.2 % of pairs when its overlap is this many times r wide.
DEVIATIONS = 2.5
# Shares of a node's rows below the borders that are tried.
BORDERS = np.linspace(0.1, 0.9, 33)


def grow(sample: np.ndarray, depth: int, overlap: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Directions and borders (lower, upper) of a tree's inner nodes, node ``i`` above ``2i + 1`` and ``2i + 2``.

    Borders lie ``overlap`` apart, where they leave the fewest pairs to compare. If no
    place leaves fewer than the node has, all its rows go on to the first node below.
    """
    nodes = (1 << depth) - 1
    ways = rng.normal(size=(nodes, sample.shape[1])).astype(np.float32)
    borders = np.zeros((nodes, 2), np.float32)
    here = {0: np.arange(len(sample))}
    for i in range(nodes):
        rows = here.pop(i)
        at = sample[rows] @ ways[i]
        if len(rows):
            tried, ranked = np.quantile(at, BORDERS)[:, None] + np.array([-overlap, overlap]) / 2, np.sort(at)
            left = np.searchsorted(ranked, tried[:, 1], side="right") / len(at)
            right = 1 - np.searchsorted(ranked, tried[:, 0]) / len(at)
            pairs = left ** 2 + right ** 2
            borders[i] = tried[pairs.argmin()] if pairs.min() < 1 else np.inf
        here[2 * i + 1], here[2 * i + 2] = rows[at <= borders[i, 1]], rows[at >= borders[i, 0]]
    return ways, borders


def leaves_of(vectors: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the leaves they fall into; a row near a border falls into both sides."""
    ways, borders = tree
    rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    for _ in range(int(log2(len(ways) + 1))):
        at = np.einsum("ij,ij->i", vectors[rows], ways[nodes])
        low, high = at <= borders[nodes, 1], at >= borders[nodes, 0]
        rows, nodes = np.r_[rows[low], rows[high]], np.r_[2 * nodes[low] + 1, 2 * nodes[high] + 2]
    return rows, nodes - len(ways)


def unit(lists: pa.Array) -> np.ndarray:
    """Unit vectors in double precision of a list array whose lists are equally long."""
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def compare_leaf(table: pa.Table, cosine: float) -> pa.Table:
    """Link counts and connecting links of a leaf, or of one pair of its blocks.

    A pair counts only in the first leaf that both vectors fall into.
    """
    table = table.combine_chunks()
    vectors, copies, own = unit(table["embedding"].combine_chunks()), table["copies"].to_numpy(), table["own"].to_numpy()
    leaf, one, two = (table[c][0].as_py() for c in ("leaf", "one", "two"))
    n = len(vectors)
    near = np.empty((n, n), bool)
    for at in range(0, n, 512):
        near[at:at + 512] = vectors[at:at + 512] @ vectors.T >= cosine
    np.fill_diagonal(near, False)
    if one != two:
        near &= own[:, None] != own[None, :]
    some = np.flatnonzero(near.any(axis=1))
    near, ids, copies = near[np.ix_(some, some)], table["vec_id"].to_numpy()[some], copies[some]
    paths = table["leaves"].combine_chunks().take(pa.array(some))
    flat, ends = paths.flatten().to_numpy(), np.cumsum(paths.value_lengths().to_numpy())
    earlier = flat < leaf
    _, column = np.unique(flat[earlier], return_inverse=True)
    met = np.zeros((len(some), column.max(initial=-1) + 1), np.float32)
    met[np.searchsorted(ends, np.flatnonzero(earlier), side="right"), column] = 1
    links = np.array([copies[near[i] & (met @ met[i] == 0)].sum() for i in range(len(some))], np.int64)
    root, left = np.arange(len(some)), np.ones(len(some), bool)
    for i in range(len(some)):
        front = np.array([i]) if left[i] else np.empty(0, int)
        left[front] = False
        while len(front):
            front = np.flatnonzero(near[front].any(axis=0) & left)
            left[front], root[front] = False, i
    return pa.table({"vec_id": ids, "links": links, "root": ids[root]})


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                    cosine: float = 0.98, trees: int = 6, leaf_size: int = 1000,
                    sample_size: int = 20000, seed: int = 11) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id``, one row per row of ``vectors``.

    Vectors are linked if their labels are equal, their lengths too, and their cosine
    is at least ``cosine``; nearly all such pairs are found, and no others. ``n_links``
    counts other rows linked directly, ``component_id`` is the smallest id reachable.
    Rows with a null label, or a vector that is null, empty, zero or has a null or
    non-finite component, link with nothing. The trees are fitted on about
    ``sample_size`` vectors; all are searched. Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"), F.col(label).alias("label"))
    usable = F.coalesce(F.col("label").isNotNull() & F.forall("embedding", finite)
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.select("*", usable.alias("usable"), F.xxhash64("label", "embedding").alias("digest"))
    distinct = rows.where("usable").groupBy("digest", "label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).where("vec_id IS NOT NULL").checkpoint()

    # Trees serve the commonest vector length; vectors of another length share one leaf.
    sizes = distinct.groupBy(F.size("embedding").alias("size"), "label").agg(F.count(F.lit(1)).alias("n"))
    common = sizes.groupBy("size").agg(F.max("n").alias("most"), F.sum("n").alias("n")).orderBy(F.desc("n"), "size").first()
    forest: list[tuple[np.ndarray, np.ndarray]] = []
    length = common["size"] if common else 0
    if common and common["most"] > leaf_size:
        share = min(1.0, sample_size / common["n"])
        drawn = distinct.where((F.size("embedding") == length) & (F.pmod(F.xxhash64("digest"), F.lit(1 << 30)) < int(
            share * (1 << 30)))).select("embedding").toArrow()["embedding"].combine_chunks()
        sample = unit(drawn).astype(np.float32)
        depth = max(1, min(ceil(log2(common["most"] / leaf_size)), int(log2(len(sample) / 16 + 1))))
        rng, overlap = np.random.default_rng(seed), DEVIATIONS * sqrt(max(0.0, 2 - 2 * cosine))
        forest = [grow(sample, depth, overlap, rng) for _ in range(trees)]

    @F.arrow_udf("array<int>")
    def route(lists: pa.Array) -> pa.Array:
        out = np.full(len(lists), None, object)
        fits = np.flatnonzero(lists.value_lengths().to_numpy() == length) if forest else np.empty(0, int)
        found = [[] for _ in fits]
        if len(fits):
            x = unit(lists.take(pa.array(fits))).astype(np.float32)
            for t, tree in enumerate(forest):
                for row, leaf in zip(*leaves_of(x, tree)):
                    found[row].append(t * (len(tree[0]) + 1) + int(leaf))
        for i, leaves in zip(fits, found):
            out[i] = leaves
        return pa.array([x if x is not None else [0] for x in out], pa.list_(pa.int32()))

    placed = distinct.select("vec_id", "label", "embedding", "copies", F.size("embedding").alias("size"),
                             route("embedding").alias("leaves")).withColumn("leaf", F.explode("leaves")).checkpoint()
    group = ["label", "size", "leaf"]
    blocks = placed.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    dealt = placed.join(blocks, group).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "*", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    found = dealt.select(*group, "one", "two", "own", "vec_id", "copies", "embedding", "leaves").groupBy(
        *group, "one", "two").applyInArrow(lambda t: compare_leaf(t, cosine), "vec_id long, links long, root long").checkpoint()

    groups = connected_components(found.where("vec_id <> root"), "vec_id", "root")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = distinct.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "digest", F.col("label").alias("l"), F.col("embedding").alias("e"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    same = (rows["digest"] == known["digest"]) & rows["usable"] & (rows["label"] == known["l"]) & (
        rows["embedding"] == known["e"])
    return rows.join(known, same, "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                                                 F.coalesce("component_id", "vec_id").alias("component_id"))
