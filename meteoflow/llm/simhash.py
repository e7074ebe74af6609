"""Near-duplicate texts by SimHash: 64-bit fingerprints that differ in a few bits.

Fingerprints are compared through an inverted index on their bytes. Two
fingerprints that differ in at most three bits differ in at most three of their
eight bytes, so a tally of the bytes they share at equal positions reaches five.
Postings for single bytes would pair up a 256th of all fingerprints with each
other, so the postings are keyed by five positional bytes at once: a pair meets
in the index exactly if its tally reaches that minimum. Pairs that meet are
verified by their bit distance.

Documents with equal fingerprints are folded into one before the index. Inside a
posting no list of all pairs is made: a group is walked from one fingerprint to
its neighbours, and every fingerprint yields one link to the first of its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.batches import bound_batches, utf8
from meteoflow.operators.graph import connected_components
from meteoflow.session import checkpoint_root, new_work_dir

SEED = 42
HASHES_AT_ONCE = 1 << 16
# Postings up to this size are compared pair by pair.
FEW = 8


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of the lower-cased words' shingles; 0 for a text without words.

    Only A-Z are lower-cased and only ASCII white space separates words. A text of
    fewer words than ``shingle`` has one shingle, all of its words.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` (bigint), one row per row of ``docs``."""
    bound_batches(docs.sparkSession)

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return docs.select(F.col(doc_id).alias("doc_id"), simhash(utf8(text)).alias("fingerprint"))


def byte_sets(distance: int) -> list[int]:
    """Masks of the sets of positional bytes that any ``distance`` differing bits leave whole."""
    return [sum(0xFF << (8 * b) for b in kept) for kept in combinations(range(8), 8 - distance)]


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``src``, ``dst`` between distinct fingerprints, enough to connect every group.

    Fingerprints joined by a chain of pairs at most ``distance`` bits apart are
    connected by the links returned, and every link is such a chain.
    """
    if not 0 < distance <= 3:
        raise ValueError("distance must be 1, 2 or 3: the index keeps at least five of the eight bytes")
    masks = [m - (1 << 64) if m >> 63 else m for m in byte_sets(distance)]
    postings = prints.select(F.explode(F.array(*map(F.lit, masks))).alias("bytes"), "fingerprint").select(
        "bytes", F.col("fingerprint").bitwiseAND(F.col("bytes")).alias("key"), "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = GroupWalk(distance)
        for masks_, found in whole_postings(batches):
            src, dst = linked(masks_, found, distance, walk)
            yield pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))],
                                             ["src", "dst"])

    return (postings.repartition("bytes", "key").sortWithinPartitions("bytes", "key")
            .select("bytes", "fingerprint").mapInArrow(compare, "src long, dst long"))


def whole_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Masks and fingerprints of sorted batches, regrouped so that no posting is cut."""
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        masks, found = (c.to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns)
        if not len(masks):
            continue
        keys = masks & found
        new = np.flatnonzero((masks != masks[-1]) | (keys != keys[-1]))
        cut = new[-1] + 1 if len(new) else 0
        if not cut and kept and (kept[-1][0][-1], kept[-1][1][-1] & masks[0]) != (masks[0], keys[0]):
            yield tuple(map(np.concatenate, zip(*kept)))
            kept = []
        if cut:
            yield tuple(map(np.concatenate, zip(*kept, (masks[:cut], found[:cut]))))
            kept = []
        kept.append((masks[cut:], found[cut:]))
    if kept:
        yield tuple(map(np.concatenate, zip(*kept)))


def linked(masks: np.ndarray, found: np.ndarray, distance: int, walk: GroupWalk) -> tuple[np.ndarray, np.ndarray]:
    """Links inside whole postings."""
    keys = masks & found
    first = np.flatnonzero(np.r_[True, (masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])])
    sizes = np.diff(np.r_[first, len(masks)])
    src, dst = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    left = np.repeat(sizes, sizes) - (np.arange(len(masks)) - np.repeat(first, sizes))  # rows from here to the end
    left[np.repeat(sizes > FEW, sizes)] = 0
    for lag in range(1, FEW):
        a = np.flatnonzero(left > lag)
        near = np.bitwise_count(found[a] ^ found[a + lag]) <= distance
        src.append(found[a[near]])
        dst.append(found[a[near] + lag])
    for at, size in zip(first[sizes > FEW], sizes[sizes > FEW]):
        a, b = walk.links(int(masks[at]), found[at:at + size])
        src.append(a)
        dst.append(b)
    return np.concatenate(src), np.concatenate(dst)


class GroupWalk:
    """Links a large posting in time proportional to its size.

    Members of a posting share all but ``distance`` bytes, so a member is a code of
    8 * ``distance`` bits, and its neighbours are looked up in a table of all codes.
    """

    def __init__(self, distance: int):
        bits = 8 * distance
        self.distance = distance
        self.flips = np.array([sum(1 << b for b in flipped) for n in range(1, distance + 1)
                               for flipped in combinations(range(bits), n)], np.uint32)
        self.open: np.ndarray | None = None

    def links(self, mask: int, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.open is None:
            self.open = np.zeros(1 << (8 * self.distance), bool)
        codes = np.zeros(len(found), np.uint32)
        loose = [b for b in range(8) if not mask >> (8 * b) & 1]
        for i, b in enumerate(loose):
            codes |= ((found >> np.uint64(8 * b)) & np.uint64(0xFF)).astype(np.uint32) << np.uint32(8 * i)
        order = np.argsort(codes)
        codes, found = codes[order], found[order]
        self.open[codes] = True
        src, dst = [], []
        for i, code in enumerate(codes):
            if not self.open[code]:
                continue
            self.open[code] = False
            front, group = np.array([code], np.uint32), []
            while len(front):
                near = (front[:1024, None] ^ self.flips).ravel()
                near = np.unique(near[self.open[near]])
                self.open[near] = False
                group.append(near)
                front = np.concatenate([front[1024:], near])
            members = found[np.searchsorted(codes, np.concatenate(group))]
            src.append(np.full(len(members), found[i]))
            dst.append(members)
        return np.concatenate(src), np.concatenate(dst)


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, one row per row of ``docs``.

    A component is a set of documents connected by fingerprints at most ``distance``
    bits apart; ``component_id`` is its smallest ``doc_id``. Texts without words,
    null ones included, share fingerprint zero. Rows repeated under one id are one
    document; a null id is kept and never names a component that has another id.
    Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, text, doc_id, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(links(distinct.select("fingerprint"), distance))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(ids, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3,
                         distance: int = 3) -> DataFrame:
    """``docs`` with only the smallest-id row of each group of near-duplicates, all columns kept.

    Rows count one by one, also if they share an id or have none; a row without an id
    stays only if its group has no id. Rows are numbered and written first, so that
    every later read sees the same numbers.
    """
    path = new_work_dir(docs.sparkSession, "unique")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    keyed = rows.select(F.col("doc")[text].alias("text"), F.struct(
        F.col("doc")[doc_id].isNull().alias("no_id"), F.col("doc")[doc_id].alias("id"), "row").alias("key"))
    extra = near_duplicates(keyed, "text", "key", shingle, distance).where("doc_id <> component_id").select(
        F.col("doc_id.row").alias("row"))
    return rows.join(extra, "row", "left_anti").select("doc.*")
