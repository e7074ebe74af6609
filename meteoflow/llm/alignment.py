"""Align the tokens of two tokenizers over the same texts.

A text is tokenized as a whole by both. Offsets where tokens of both end cut it into groups;
tokens of one group are linked. All groups of a text are found together, by array operations.

Links are counted per pair of ids over all texts. The commonest pairs, a fixed number, are
sent to every task; the counts of the others reach their texts by a join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.batches import bound_batches, slices, utf8
from meteoflow.llm.packing import ByteBpe
from meteoflow.session import new_work_dir

# A group with more links than this has them counted instead of listed.
MANY_LINKS = 64
# Pairs whose counts are sent to every task, about 30 bytes each.
COMMON_PAIRS = 1 << 17


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that every piece of a SentencePiece model stands for; none for control pieces."""
    def meant(i: int) -> bytes:
        piece = model.id_to_piece(i)
        if model.is_control(i) or model.is_unknown(i):
            return b""
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
    return [meant(i) for i in range(model.get_piece_size())]


class Aligner:
    """Both tokenizers and what their tokens stand for."""

    def __init__(self, byte_bpe: str, pieces: str):
        self.a, self.b = ByteBpe(byte_bpe, plain=True), sentencepiece.SentencePieceProcessor(model_file=pieces)
        bytes_a = [self.a.token_bytes.get(i, b"") for i in range(max(self.a.token_bytes) + 1)]
        self.bytes = bytes_a, piece_bytes(self.b)
        self.sizes = tuple(np.array(list(map(len, t)), np.int64) for t in self.bytes)
        # How an id is written within a group and at the end of its side, for a and then for b.
        self.names = [f"{i}{mark}".encode() for t, last in zip(self.bytes, "|;") for i in range(len(t)) for mark in ("," + last)]

    def align(self, texts: list[bytes]) -> Iterator[tuple]:
        """Per text: tokens of both, groups, links, SHA-256 of the groups, linked pairs and how often each is linked.

        A text that is empty, or that one of the tokenizers does not give back, has no tokens.
        """
        texts = [t.decode("utf-8", "replace") for t in texts]
        for text, ids_b in zip(texts, self.b.encode(texts, num_threads=1)):
            ids_a, spaced = self.a.bpe.encode_to_numpy(" " + text), (" " + text).encode()
            if not text or any(b"".join(map(t.__getitem__, x)) != spaced
                               for t, x in zip(self.bytes, (ids_a.tolist(), ids_b))):
                yield 0, 0, 0, 0, "", [], []
                continue
            a, b = ids_a.astype(np.int64), np.array(ids_b, np.int64)
            ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
            ends = np.zeros((2, len(spaced) + 1), bool)
            ends[0, ends_a] = ends[1, ends_b] = True
            # Whether a token is the last of its group, and where the groups start on both sides.
            last_a, last_b = ends[1, ends_a], ends[0, ends_b]
            from_a, from_b = (np.r_[0, np.flatnonzero(x) + 1] for x in (last_a, last_b))
            group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
            written = np.empty(len(a) + len(b), np.int64)
            written[np.arange(len(a)) + from_b[group_a]] = 2 * a + last_a
            written[np.arange(len(b)) + from_a[group_b + 1]] = 2 * (len(self.bytes[0]) + b) + last_b
            digest = hashlib.sha256(b"".join(map(self.names.__getitem__, written.tolist()))[:-1]).hexdigest()
            size_a, size_b = np.diff(from_a), np.diff(from_b)
            pairs, times = linked_pairs(a, b, from_a, from_b, group_a)
            yield len(a), len(b), len(size_a), int(size_a @ size_b), digest, pairs, times


def linked_pairs(a: np.ndarray, b: np.ndarray, from_a: np.ndarray, from_b: np.ndarray,
                 group_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs ``a << 32 | b`` of ids that share a group, and how often each is linked."""
    size_b = np.diff(from_b)
    many = np.diff(from_a) * size_b > MANY_LINKS
    partners = np.where(many, 0, size_b)[group_a]
    place = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners - from_b[group_a], partners)
    pairs, times = np.unique(np.repeat(a, partners) << 32 | b[place], return_counts=True)
    if not many.any():
        return pairs, times
    found = [(pairs, times)]
    for g in np.flatnonzero(many):
        (x, n), (y, m) = (np.unique(t[f[g]:f[g + 1]], return_counts=True) for t, f in ((a, from_a), (b, from_b)))
        found.append(((x[:, None] << 32 | y).ravel(), np.outer(n, m).ravel()))
    pairs, at = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, at, np.concatenate([t for _, t in found]))
    return pairs, times


ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, "
           "times array<long>")


def align(docs: DataFrame, byte_bpe: str, pieces: str, text: str = "text", doc_id: str = "doc_id",
          common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``, one row per row of ``docs``.

    ``byte_bpe`` is the path of a byte-level BPE ``tokenizer.json`` (side a), ``pieces`` that of a
    SentencePiece model (side b), both readable on the executors. A pair's count is the number of
    rows that link it. ``n_best`` counts the links whose pair is the commonest of its id a, ties
    included; ``count_sum`` adds up the counts over all links. Texts that are null or empty, or
    that a tokenizer does not give back byte by byte, have zeros and an empty ``groups_sha256``.
    Other columns are ignored.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "alignment")
    bound_batches(spark)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_bpe, pieces)
        for batch in batches:
            at = 0
            for part in slices(batch.column(2)):
                columns = zip(*aligner.align(part))
                kinds = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), batch.column(1).slice(at, len(part)),
                     *(pa.array(list(c), k) for c, k in zip(columns, kinds))],
                    ["row", "doc_id", *(c.split()[0] for c in ALIGNED.split(", "))])
                at += len(part)

    kind = docs.schema[doc_id].dataType.simpleString()
    docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), utf8(text).alias("text")
                ).mapInArrow(aligned, f"row long, doc_id {kind}, {ALIGNED}").write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    links = texts.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))

    a = F.shiftright("pair", 32).alias("a")
    counts = links.groupBy("pair").agg(F.count(F.lit(1)).alias("texts")).checkpoint()
    best = counts.groupBy(a).agg(F.max("texts").alias("most"))
    counts = counts.withColumn("a", a).join(best, "a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))
    counts.write.parquet(f"{path}/pairs")
    counts = spark.read.parquet(f"{path}/pairs")
    common = F.broadcast(counts.orderBy(F.desc("texts"), "pair").limit(common_pairs))

    def sums(counted: DataFrame) -> DataFrame:
        return counted.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                          F.sum(F.col("times") * F.col("texts")).alias("count_sum"))

    rare = links.join(common.select("pair"), "pair", "left_anti").join(counts, "pair")
    total = sums(links.join(common, "pair")).unionByName(sums(rare)).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return texts.join(total, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"),
                                                   zero("count_sum"), "groups_sha256")
