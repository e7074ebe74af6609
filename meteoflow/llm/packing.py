"""Pack tokenized documents into sequences of a fixed length: concatenate and cut.

The documents' tokens form one long line, cut every ``length`` tokens, so only the
last sequence can need padding. Two passes place a document on that line. The
first tokenizes each partition once, notes where in its partition each document
starts and keeps the ids in the checkpoint folder. The partitions' totals, summed
up in order, then give each partition its global offset. The second pass cuts
every document at the sequence borders and returns its pieces.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.batches import bound_batches, utf8
from meteoflow.session import checkpoint_root

# How byte-level vocabularies split a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 250_000


def byte_letters() -> dict[str, int]:
    """The letters by which vocabulary files write the 256 bytes: printable ones stand for themselves."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Byte-level BPE of a ``tokenizer.json`` file.

    Strings of special tokens in a text become those tokens, or with ``plain`` ordinary
    text. Ids come as bytes of the type ``kind``. Ids of words seen before come from a table
    of bounded size. ``token_bytes`` maps the ids of ordinary tokens to their bytes.
    """

    def __init__(self, path: str, plain: bool = False):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, added = byte_letters(), {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in added}
        self.token_bytes = {i: word for word, i in ranks.items()}
        self.bpe = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.kind = np.dtype("<u2" if max([*ranks.values(), *added.values()]) < 1 << 16 else "<u4")
        self.words: dict[str, bytes] = {}
        self.special = {} if plain else {word: np.array([i], self.kind).tobytes() for word, i in added.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cuts = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.special else None

    def ids(self, text: str) -> bytes:
        if self.cuts and any(word in text for word in self.special):
            return b"".join(self.special.get(part) or self._ordinary(part) for part in self.cuts.split(text) if part)
        return self._ordinary(text)

    def _ordinary(self, text: str) -> bytes:
        # A single space between two other characters always starts a new word, so
        # such a text is the sum of its parts; any other text is encoded whole.
        first, *rest = text.split(" ")
        if first and first[-1].isspace():
            return self._encode(text)
        found = list(map(self.words.get, rest))
        if None in found:
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
            for i, word in enumerate(rest):
                if found[i] is None:
                    if not word or word[0].isspace() or word[-1].isspace():
                        return self._encode(text)
                    found[i] = self.words[word] = self._encode(" " + word)
        return self._encode(first) + b"".join(found)

    def _encode(self, text: str) -> bytes:
        return np.array(self.bpe.encode_ordinary(text), self.kind).tobytes()


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, text: str = "text",
         doc_id: str = "doc_id") -> DataFrame:
    """Cut the line of all documents' tokens into sequences of ``length``; one row per piece.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json``, readable on the
    executors; strings of its special tokens in a text become those tokens. Each document is its ids followed by ``end_id``; a null or empty text
    is ``end_id`` alone. Columns: ``doc_id``, ``start`` (the document's ids before the
    piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and
    ``ids`` (little-endian unsigned 32-bit). Repeated rows are packed as often as they
    come; other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    bound_batches(spark)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, at = ByteBpe(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], bpe.kind).tobytes()
        for batch in batches:
            ids = [bpe.ids(t.as_py().decode("utf-8", "replace")) + end for t in batch.column(1)]
            counts = np.array([len(x) for x in ids], np.int64) // bpe.kind.itemsize
            starts = at + np.cumsum(counts) - counts
            at += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part), pa.int32()), pa.array(starts), pa.array(counts),
                 pa.array(ids, pa.binary())], ["doc_id", "part", "starts", "doc_tokens", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                yield from cut_rows(batch.slice(at, 256))

    def cut_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, starts, sizes, seqs, offsets, pieces = [], [], [], [], [], []
        for i, (begin, n, raw) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("begin", "doc_tokens", "ids")))):
            ids, at = np.frombuffer(raw, f"<u{len(raw) // n}").astype("<u4"), 0
            while at < n:
                seq, offset = divmod(begin + at, length)
                size = min(length - offset, n - at)
                rows.append(i)
                starts.append(at)
                sizes.append(size)
                seqs.append(seq)
                offsets.append(offset)
                pieces.append(ids[at:at + size].tobytes())
                at += size
        rows = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(rows), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()),
             batch.column("doc_tokens").take(rows), pa.array(seqs, pa.int64()), pa.array(offsets, pa.int64()),
             pa.array(pieces, pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    tokens = docs.select(F.col(doc_id).alias("doc_id"), utf8(text).alias("text")).mapInArrow(
        tokenize, f"doc_id {kind}, part int, starts long, doc_tokens long, ids binary").checkpoint()
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    # One row per partition: few enough to sum up in one task and to send to every task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return (tokens.join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("base") + F.col("starts")).alias("begin"), "doc_tokens", "ids")
            .mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, "
                             "offset long, ids binary"))
