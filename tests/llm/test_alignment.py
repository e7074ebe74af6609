"""Token alignment against a brute-force version that walks every text byte by byte."""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter, defaultdict

import pytest

from meteoflow.llm import alignment
from meteoflow.llm.packing import byte_letters


def _paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _expected(rows):
    import sentencepiece
    from tokenizers import Tokenizer
    one, two = Tokenizer.from_file(_paths()[0]), sentencepiece.SentencePieceProcessor(model_file=_paths()[1])
    one.encode_special_tokens = True
    letters = byte_letters()

    def cut(text):
        a = [(i, bytes(letters[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, two.id_to_piece(i)) for i in two.encode(text)]
        b = [(i, bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        if not text or any(b"".join(x for _, x in t) != (" " + text).encode() for t in (a, b)):
            return 0, 0, []
        groups, i, j, at, to = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at <= to and i < len(a):
                groups[-1][0].append(a[i][0])
                at, i = at + len(a[i][1]), i + 1
            else:
                groups[-1][1].append(b[j][0])
                to, j = to + len(b[j][1]), j + 1
            if at == to:
                groups.append(([], []))
        return len(a), len(b), groups[:-1]

    cuts = [(doc_id, *cut(text or "")) for doc_id, text in rows]
    links = [[(x, y) for g in c[3] for x in g[0] for y in g[1]] for c in cuts]
    counts = Counter(pair for pairs in links for pair in set(pairs))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    as_text = lambda groups: ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
    return Counter((doc_id, a, b, len(g), len(pairs), sum(counts[p] == most[p[0]] for p in pairs),
                    sum(counts[p] for p in pairs), hashlib.sha256(as_text(g).encode()).hexdigest() if g else "")
                   for (doc_id, a, b, g), pairs in zip(cuts, links))


@pytest.mark.parametrize("common_pairs", [1, 1 << 17])
def test_alignment_equals_brute_force(spark, common_pairs):
    rng = random.Random(8)
    kinds = ["abcdefgh", "éüßñ", "日本語のはを", "0123456789", ".,;:'\"!?", " \t\n", "🎉👍", "́‍"]
    texts = [None, "", " ", "  two  spaces ", "▁ marked", "<|endoftext|> and <s>", "a\0b", "aaaa" * 700, "don't I'll",
             "x" * 5000 + " end", "naïve café 東京 tower", " leading", "trailing "]
    words = ["the", "of", "training", "data", "Überlegung", "señor", "internationalization", "and"]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    texts += ["".join(rng.choice(rng.choice(kinds)) for _ in range(rng.randint(1, 80))) for _ in range(80)]
    rows = [*enumerate(texts), (17, texts[17]), (None, "no id")]
    # The last two columns share names with results.
    docs = spark.createDataFrame([(*r, "s", "x") for r in rows], "doc_id long, text string, n_a string, pairs string")
    got = alignment.align(docs, *_paths(), common_pairs=common_pairs)
    assert Counter(map(tuple, got.collect())) == _expected(rows)
    assert alignment.align(docs.limit(0), *_paths()).count() == 0


def test_lining_up_costs_little_beside_tokenizing():
    # Made-up rare words: hardly any stretch of text comes twice.
    rng, aligner = random.Random(9), alignment.Aligner(*_paths())
    words = lambda: " ".join("".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(3, 9))) for _ in range(400))
    shares = []
    for _ in range(5):
        texts, times = [words() for _ in range(100)], [time.process_time()]
        aligner.b.encode(texts, num_threads=1)
        for text in texts:
            aligner.a.bpe.encode_to_numpy(" " + text)
        times.append(time.process_time())
        assert len(list(aligner.align([t.encode() for t in texts]))) == 100
        times.append(time.process_time())
        shares.append((times[2] - times[1]) / (times[1] - times[0]))
    assert min(shares) < 3, shares
