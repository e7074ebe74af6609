"""Corpus operators against brute-force versions, round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from meteoflow.llm import (embeddings, language, licenses, packing, pieces, quality_model, quality_rules, simhash,
                           toxicity, urls)
from meteoflow.llm.fitting import labelled_texts

DOCS = "doc_id long, text string, score string, n_words string"  # the last two clash with results


def _words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "One two", "a  b\u00a0c", "###\n###\n###", _words(rng, 20000), "x" * 30000, "é" * 50]
    base = _words(rng, 300)
    texts += [base, base, base + " tail", base.upper()] + [_words(rng, rng.randint(1, 80)) for _ in range(60)]
    texts += ["same line here again now\n" * 4, "cc by general public license, All Rights Reserved. CC-BY"]
    rows = [(i, t, "s", "n") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[10], (None, "no id", "s", "n")], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_rules_equal_plain_counts(docs, empty):
    def counts(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(5)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(covered))

    want = Counter((r.doc_id, *counts(r.text)) for r in docs.collect())
    got = quality_rules.apply_rules(docs)
    assert Counter(map(tuple, got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                         "n_repeat_words").collect())) == want
    assert got.where("kept AND (base_failed OR size(failed_rules) > 0)").count() == 0
    assert quality_rules.apply_rules(empty).count() == 0


def test_fingerprints_equal_a_plain_simhash(docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    for row in simhash.fingerprints(docs).join(docs, "doc_id").collect():
        assert row.fingerprint % (1 << 64) == plain(row.text)


def _groups(prints, distance):
    """Smallest member reachable by steps of at most ``distance`` bits, by comparing all pairs."""
    left, out = sorted(prints), {}
    while left:
        first, front = left[0], [left.pop(0)]
        while front:
            x = front.pop()
            out[x] = first
            near = [y for y in left if (x ^ y).bit_count() <= distance]
            left = [y for y in left if y not in near]
            front += near
    return out


@pytest.mark.parametrize("distance", [1, 3])
def test_links_connect_the_groups_of_all_pairs(spark, distance):
    from meteoflow.operators.graph import connected_components
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(300)}
    centre = rng.getrandbits(64)
    prints |= {centre ^ sum(1 << b for b in rng.sample(range(20), rng.randint(0, 4))) for _ in range(400)}
    signed = {x - (1 << 64) if x >> 63 else x for x in prints} | {0, -1}
    found = simhash.links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), distance)
    got = {r.node: r.component for r in connected_components(found).collect()}
    groups = _groups({x % (1 << 64) for x in signed}, distance)
    members = Counter(groups.values())
    assert {x % (1 << 64) for x in got} == {x for x, g in groups.items() if members[g] > 1}
    assert len({(groups[x % (1 << 64)], c) for x, c in got.items()}) == len(set(got.values())) == sum(
        n > 1 for n in members.values())


def test_near_duplicates_keep_one_of_each_group(docs, empty):
    kept = [r.doc_id for r in simhash.drop_near_duplicates(docs).select("doc_id").collect()]
    assert kept.count(0) == 1 and not {1, 2, 11, 13} & set(kept)  # texts without words; copies of document 10
    assert 10 in kept and None in kept
    assert simhash.drop_near_duplicates(docs).columns == docs.columns
    assert simhash.near_duplicates(empty).count() == 0


def test_near_duplicates_are_dropped_by_row(spark):
    rng = random.Random(8)
    a, b, c, d, e = (_words(rng, 50) for _ in range(5))
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (3, d), (3, e), (4, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(map(tuple, simhash.drop_near_duplicates(docs).collect()))
    assert got == Counter([(1, a), (2, b), (None, c), (3, d), (3, e)])


def test_pieces_restore_every_text_and_split_best(docs, spark):
    model = pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), by_rank=True)
    odd = spark.createDataFrame([(1, "  two  spaces "), (2, "▁ 日本語 🎉\0"), (3, "\n")], "doc_id long, text string")
    for rows in (docs.select("doc_id", "text"), odd):
        rows = rows.withColumn("ids", model.encoder()("text"))
        assert rows.where(model.decoder()("ids") != F.coalesce("text", F.lit(""))).count() == 0
    scores = {p: model.scores[i] for i, p in enumerate(model.pieces) if len(p) > 1 or p in b" abcdefgh"}

    def best(word):
        top = [0.0] + [-1e9] * len(word)
        for end in range(1, len(word) + 1):
            top[end] = max(top[i] + scores.get(word[i:end], -1e9) for i in range(end))
        return top[-1]

    words = [b" " + w.encode() for w in _words(random.Random(5), 200).split()]
    for word, raw in zip(words, model.encode_words(words)):
        assert sum(model.scores[np.frombuffer(raw, "<i4")]) == pytest.approx(best(word), abs=1e-3)


def test_packed_pieces_restore_the_token_line(docs, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    special = ["<|endoftext|>", "<|endoftext|> a<|endoftext|><|endoftext|>b <|endoftext|>", "end <|endoftext|", " a  b "]
    docs = docs.unionByName(docs.sparkSession.createDataFrame([(900 + i, t, "s", "n") for i, t in enumerate(special)], DOCS))
    rows = packing.pack(docs, path, length=64).orderBy("sequence_id", "offset").collect()
    assert {r.sequence_id * 64 + r.offset for r in rows} == {int(x) for x in np.cumsum([0] + [r.length for r in rows])[:-1]}
    assert all(r.offset + r.length <= 64 and len(r.ids) == 4 * r.length for r in rows)
    got, want = Counter(), Counter()
    line = b""
    for r in rows:
        line = line + r.ids if r.start else bytes(r.ids)
        if r.start + r.length == r.doc_tokens:
            got[r.doc_id, line] += 1
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        want[r.doc_id, np.array(ids, "<u4").tobytes()] += 1
    assert got == want
    assert packing.pack(empty, path).count() == 0


def _labelled(spark, n, make, kind):
    rng = random.Random(9)
    return spark.createDataFrame([(i, *make(rng, i)) for i in range(n)], f"doc_id long, text string, label {kind}")


def test_languages_of_held_out_texts(spark, docs, empty):
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "жзийклмн"}
    rows = _labelled(spark, 300, lambda rng, i: (_words(rng, 30, letters[x := sorted(letters)[i % 3]]), x), "string")
    model = language.learn_languages(rows.where("doc_id < 150"), lang="label")
    held = rows.where("doc_id >= 150").withColumn("found", model.predict("text"))
    assert held.where("found.lang_pred = label").count() >= 145
    odd = {r.doc_id: r.found for r in docs.withColumn("found", model.predict("text")).collect()}
    assert all(tuple(odd[i]) == ("und", 0.0) for i in (0, 1, 2, 6)) and odd[7].lang_pred == "aa"
    none = language.learn_languages(empty.withColumn("lang", F.lit("x")))
    assert docs.where(none.predict("text")["lang_pred"] != "und").count() == 0


def test_texts_in_languages_not_learned_are_told_apart(spark):
    # Made-up texts; the languages "aa" and "bb" are learned, texts in other letters are not.
    rows = _labelled(spark, 300, lambda rng, i: (_words(rng, 60, ("abcdefgh", "ijklmnop")[i % 2]), ("aa", "bb")[i % 2]), "string")
    rng = random.Random(4)
    others = [(1000 + i, _words(rng, 40, "жзийклмнопрст" if i % 2 else "のはをにがでと日本語"), None) for i in range(40)]
    short = [(2000 + i, _words(rng, 2 + i % 3, "abcdefgh"), None) for i in range(100)]
    # A few of the others claim a learned language; the last rows are odd ones.
    others[:4] = [(i, text, "aa") for i, text, _ in others[:4]]
    odd = [(3000, None, "aa"), (3001, "", None), (3002, "12 + 3", "bb"), (None, short[0][1], None), short[1], short[1]]
    docs = rows.select("doc_id", "text", F.col("label").alias("lang")).union(
        spark.createDataFrame(others + short + odd, "doc_id long, text string, lang string"))
    kept = [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").select("doc_id").collect()]
    assert sum(i is not None and i < 1000 for i in kept) >= 297
    assert not [i for i in kept if i is not None and (1000 <= i < 2000 or i >= 3000)]
    assert sum(i is not None and i >= 2000 for i in kept) >= 95
    assert kept.count(2001) in (0, 3)
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_known_languages_are_learned_from_every_labelled_text(spark, monkeypatch):
    # Made-up texts of one language, more than a sample would take.
    rng, learned = random.Random(5), []
    docs = spark.createDataFrame([(i, _words(rng, 3), "aa") for i in range(3000)], "doc_id long, text string, lang string")

    def counted(*args):
        learned.append((found := labelled_texts(*args)).count())
        return found

    monkeypatch.setattr(language, "labelled_texts", counted)
    assert docs.where(language.in_known_language(docs)).count() > 2900
    assert learned and set(learned) == {3000}


def test_toxicity_of_held_out_texts(spark, docs, empty):
    rows = _labelled(spark, 600, lambda rng, i: (_words(rng, 60) + " zorkish " * (i % 4 == 0) + _words(rng, 9), int(i % 4 == 0)),
                     "int")
    model = toxicity.learn_toxicity(rows.where("doc_id < 400"), label="label")
    held = rows.where("doc_id >= 400").select("label", model.score("text").alias("p"))
    assert held.where("int(p >= 0.5) = label").count() >= 196
    assert docs.where(~model.score("text").between(0, 1)).count() == 0
    none = toxicity.learn_toxicity(empty.withColumn("toxic", F.lit(1)))
    assert docs.where(none.score("text") > 0).count() == 0


def test_samples_count_an_id_once_and_stand_for_all_labels(spark):
    docs = spark.createDataFrame([(i % 500, f"text {i}", "x") for i in range(1000)] + [(None, "no id", "x")],
                                 "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(450)] + [(7, 1)] * 300 + [(None, 1), (8, None), (9, 0)],
                                   "doc_id int, label int")
    everything = {r.doc_id: r for r in labelled_texts(docs, labels, "label", "text", "doc_id", 1000).collect()}
    assert sorted(everything) == list(range(450)) and everything[9].label == 0 and everything[7].label == 1
    assert all(r.text == min(f"text {i}", f"text {i + 500}").encode() and r.weight == 1 for i, r in everything.items())
    drawn = labelled_texts(docs, labels.where("label = 0"), "label", "text", "doc_id", 100).collect()
    assert 70 <= len(drawn) <= 130 and all(r.weight == pytest.approx(3.51) for r in drawn)
    assert labelled_texts(docs, labels.limit(0), "label", "text", "doc_id", 100).count() == 0


def test_quality_of_held_out_texts(spark, docs, empty):
    rows = _labelled(spark, 600, lambda rng, i: (_words(rng, 60).replace(" ", " ### " if i % 3 == 0 else " "), int(i % 3 > 0)), "int")
    model = quality_model.learn_quality(rows.where("doc_id < 400"), label="label")
    held = rows.where("doc_id >= 400").select("label", model.score("text").alias("p"))
    assert held.where("int(p >= 0.5) = label").count() >= 196
    assert docs.where(~model.score("text").between(0, 1)).count() == 0
    none = quality_model.learn_quality(empty.withColumn("quality", F.lit(1)))
    assert docs.where(none.score("text") != 0.5).count() == 0


def test_license_phrases_and_changed_notices(spark, docs, empty):
    found = {r.doc_id: [(s.label, s.start, s.end) for s in r.spans if s.exact] for r in licenses.scan(docs).collect()}
    last = max(i for i in found if i is not None)
    assert sorted(found[last]) == [("cc-by", 0, 2), ("cc-by", 8, 10), ("gpl", 2, 5), ("reserved", 5, 8)]
    assert not any(v for i, v in found.items() if i != last)
    text = "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"
    spans = licenses.scan(spark.createDataFrame([(1, text)], "doc_id int, text string")).first().spans
    assert [s.label for s in spans] == ["mit"] and 0.75 <= spans[0].covered < 1
    credits = spark.createDataFrame([(1, "CC BY, CC BY, CC BY, CC BY, CC BY")], "doc_id int, text string")
    assert {s.label for s in licenses.scan(credits).first().spans} == {"cc-by"}
    assert licenses.scan(empty).count() == 0


def test_longest_url_rule_wins(spark):
    rules = [("com", "/", "allow"), ("b.com", "/x/", "block"), ("a.b.com", "/x/y", "allow"), ("b.com", "/", "block"),
             ("org", "/x", "block")]
    hosts = ["com", "b.com", "a.b.com", "z.a.b.com", "ab.com", "B.COM", "org", "c.net", "", "b.com.", "com.org"]
    urls_ = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/x/", "/x/y?q=/", "#/x/")] + [None, "b.com/x/", "a://b.com/x/://com/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls_)], "page_id int, url string, host string")
    got = {r.page_id: r for r in urls.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for i, url in enumerate(urls_):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path, host = re.match(r"[^?#]*", rest[len(host):])[0], host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_embedding_links_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    x = np.concatenate([rng.normal(size=(900, 16)), centres[rng.integers(0, 40, 600)] + rng.normal(size=(600, 16)) * 0.1])
    x = np.concatenate([x, np.repeat(x[:1], 50, axis=0)]).astype(np.float32)
    label = rng.integers(0, 2, len(x))
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows += [(5000 + i, v, 0) for i, v in enumerate(odd)] + [(6000, x[0].tolist(), None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    # Small leaves, and blocks smaller than leaves, take every path of the search.
    monkeypatch.setattr(embeddings, "BLOCK", 60)
    got = {r.vec_id: r for r in embeddings.near_duplicates(df, leaf_size=100).collect()}
    links = np.array([got[i].n_links for i in range(len(x))])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.95 * near.sum()
    assert all((got[r[0]].n_links, got[r[0]].component_id) == (0, r[0]) for r in rows[len(x):])
    assert embeddings.near_duplicates(df.limit(0)).count() == 0


def test_embedding_groups_larger_than_a_leaf_keep_their_links(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(size=(3000, 32)), rng.normal(size=32) + rng.normal(size=(2000, 32)) * 0.1]).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    np.fill_diagonal(near, False)
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r.n_links for r in embeddings.near_duplicates(df, leaf_size=200).collect()}
    links = np.array([got[i] for i in range(len(x))])
    assert near.sum() > 1_000_000 and (links <= near.sum(axis=1)).all() and links.sum() >= 0.999 * near.sum()


def test_byte_letters_cover_a_vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        single = {w for w in json.load(f)["model"]["vocab"] if len(w) == 1}
    assert set(packing.byte_letters()) == single and sorted(packing.byte_letters().values()) == list(range(256))
