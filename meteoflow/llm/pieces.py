"""SentencePiece encoding and decoding: the likeliest split of a text into pieces.

A piece has a log score, and the best split is the one with the largest sum
(Viterbi). Pieces are looked up in a double-array trie over their bytes. A
character that no piece covers falls back to pieces for its bytes. A space is part
of the piece that follows it, so decoding is joining.

Pieces never reach from a letter into a following space, so a text is the sum of its
words with the spaces before them. New words of a batch are encoded together, one
trie step for all of them at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoflow.llm.batches import slices, utf8

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 200_000
BLOCK_BYTES = 1 << 20  # text encoded at a time


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and ``value`` of a trie: byte ``c`` leads from ``s`` to ``base[s] + c`` if its check is ``s``."""
    children: list[dict[int, int]] = [{}]
    values = [-1]
    for word, value in words.items():
        node = 0
        for c in word:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                values.append(-1)
            node = children[node][c]
        values[node] = value
    base, check, value, taken = {}, {0: 0}, {0: values[0]}, {0}
    single, many = 256, 1  # where to look for a free place next
    todo = [(0, 0)]
    for node, slot in todo:
        keys = children[node]
        if len(keys) == 1:
            while single in taken:
                single += 1
            at = single - next(iter(keys))
        else:
            while any(many + c in taken for c in keys):
                many += 1
            at = many
        base[slot] = at
        for c, child in keys.items():
            taken.add(at + c)
            check[at + c], value[at + c] = slot, values[child]
            if children[child]:
                todo.append((child, at + c))
            else:
                base[at + c] = 0
    arrays = np.zeros((3, max(taken) + 257), np.int32)
    arrays[1:] = -1
    for array, cells in zip(arrays, (base, check, value)):
        array[list(cells)] = list(cells.values())
    return tuple(arrays)


@dataclass
class Pieces:
    """Pieces with log scores; byte pieces cover what no other piece does."""

    pieces: list[bytes]
    scores: np.ndarray
    bytes_: np.ndarray
    trie: tuple[np.ndarray, np.ndarray, np.ndarray]

    @classmethod
    def load(cls, path: str, by_rank: bool = False) -> Pieces:
        """Read a ``.model`` file with byte fallback.

        ``by_rank`` takes the scores from the pieces' order, by Zipf's law, for a file
        whose own scores are not logarithms of frequencies.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, scores, known, raw = [], [], {}, np.zeros(256, np.int32)
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            scores.append(-np.log(len(known) + 2.0) if by_rank else model.get_score(i))
            if model.is_byte(i):
                raw[int(piece[3:5], 16)] = i
                pieces.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                pieces.append(b"")
            else:
                pieces.append(piece.replace(MARKER, " ").encode())
                known[pieces[-1]] = i
        return cls(pieces, np.array(scores, np.float32), raw, double_array(known))

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as 32-bit integers, by Viterbi over all words side by side."""
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        sizes = np.array([len(words[i]) for i in order], np.int64)
        text = np.frombuffer(b"".join(words[i] + b"\0" for i in order), np.uint8)
        first = np.cumsum(sizes + 1) - sizes - 1
        starts_char = (text & 0xC0) != 0x80
        width = np.select([text < 0x80, text < 0xE0, text < 0xF0], [1, 2, 3], 4)  # of the character that starts here
        unknown = self.scores[self.trie[2][self.trie[2] >= 0]].min(initial=0) - np.float32(UNKNOWN_PENALTY)
        best = np.full(len(text), -np.inf, np.float32)
        best[first] = 0
        came, piece = np.zeros(len(text), np.int64), np.full(len(text), -1, np.int32)
        base, check, value = self.trie
        for p in range(int(sizes.max(initial=0))):
            begin = first[:np.searchsorted(-sizes, -p, side="left")] + p
            begin = begin[starts_char[begin]]
            state, at, source = np.zeros(len(begin), np.int32), begin.copy(), begin
            single = np.zeros(len(begin), bool)
            lane = np.arange(len(begin))
            while len(at):
                nxt = base[state] + text[at]
                ok = (check[nxt] == state) & (text[at] != 0)
                lane, at, source, state = lane[ok], at[ok] + 1, source[ok], nxt[ok]
                found = value[state]
                hit = found >= 0
                to, of, ids = at[hit], source[hit], found[hit]
                score = best[of] + self.scores[ids]
                better = score > best[to]
                best[to[better]], came[to[better]], piece[to[better]] = score[better], of[better], ids[better]
                single[lane[hit][to - of == width[of]]] = True
            alone = begin[~single]
            to = alone + width[alone]
            score = best[alone] + unknown
            better = score > best[to]
            best[to[better]], came[to[better]], piece[to[better]] = score[better], alone[better], -1
        # Walk back from all ends at once, marking where pieces end.
        ends, at, low = np.zeros(len(text), bool), first + sizes, first
        while len(at):
            ends[at] = True
            at = came[at]
            more = at > low
            at, low = at[more], low[more]
        ends = np.flatnonzero(ends)
        counts = np.where(piece[ends] >= 0, 1, ends - came[ends])
        ids = np.repeat(piece[ends], counts)
        place = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts - came[ends], counts)
        ids[ids < 0] = self.bytes_[text[place[ids < 0]]]
        cuts = 4 * np.r_[0, np.cumsum(np.bincount(np.searchsorted(first, ends, side="right") - 1, counts, len(words)))]
        raw, out = ids.astype("<i4").tobytes(), [b""] * len(words)
        for i, begin, end in zip(order, cuts.astype(int).tolist(), cuts[1:].astype(int).tolist()):
            out[i] = raw[begin:end]
        return out

    def encoder(self) -> Callable[[Column | str], Column]:
        """Function of a text column: ids as ``array<int>``; none for a null or empty text."""
        model, cache = self, {}

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            parts = []
            for batch in slices(texts, BLOCK_BYTES):
                split = [words_of(t) for t in batch]
                new = [w for w in set().union(*split) if w not in cache]
                here = dict(zip(new, model.encode_words(new)))
                found = [b"".join([cache.get(w) or here[w] for w in words]) for words in split]
                if len(cache) + len(here) > CACHED_WORDS:
                    cache.clear()
                cache.update(here if len(here) <= CACHED_WORDS else {})
                ends = np.cumsum([0, *map(len, found)]) // 4
                parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                      pa.array(np.frombuffer(b"".join(found), np.int32))))
            return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

        return lambda text: encode(utf8(text))

    def decoder(self) -> Callable[[Column | str], Column]:
        """Function of an ids column: the text; empty for null or no ids."""
        pieces = self.pieces

        @F.arrow_udf("string")
        def decode(lists: pa.Array) -> pa.Array:
            ids, at, texts = lists.flatten().to_numpy(), 0, []
            for n in lists.value_lengths().fill_null(0).to_pylist():
                texts.append(b"".join([pieces[i] for i in ids[at:at + n].tolist()])[1:].decode("utf-8", "replace"))
                at += n
            return pa.array(texts, pa.string())

        # With an expression between them, Spark does not chain encoding into decoding and run it twice.
        return lambda ids: decode(F.coalesce(F.col(ids) if isinstance(ids, str) else ids, F.array().cast("array<int>")))


def words_of(text: bytes) -> list[bytes]:
    """A text, with a space put before it, cut before every run of spaces."""
    if not text:
        return []
    words = [b" " + w for w in text.split(b" ")]
    if b" " not in words:
        return words
    out, spaces = [], b""
    for word in words:
        if word == b" ":
            spaces += word
        else:
            out.append(spaces + word)
            spaces = b""
    return out + [spaces] if spaces else out
