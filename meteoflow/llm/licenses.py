"""Find license notices in texts by diagonal voting.

Hashes of all word pairs of a text are joined to the places where the templates
have them. A shared pair votes for a diagonal, its place in the text less its place
in the template: an exact copy puts all its votes on one. Diagonals close to each
other are merged, because an added or missing word moves the rest of a notice to
the next one. A merged span counts if its verified words cover enough of the
template; a word pair that the text repeats covers its place there once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.quality_rules import let
from meteoflow.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"

# Phrases that count only word by word, and sentences by which common licenses are granted.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}


def _pairs(words):
    return F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, text: str = "text",
         doc_id: str = "doc_id", coverage: float = 0.75, shift: int = 2) -> DataFrame:
    """Spans of ``docs`` that match a template, and each document's number of words.

    One row per row of ``docs``: ``doc_id``, ``n_words`` and ``spans``, an array of
    ``label``, ``exact`` (a phrase, found word by word), ``start`` and ``end`` (words from 0,
    end excluded) and ``covered`` (share of the template's word pairs found). Templates
    are lower-case words separated by spaces, two at least. ``shift`` is how far
    diagonals may lie apart to be merged. A null text counts as empty; repeated rows
    are scanned one by one; other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = [(i, label, exact, len(t.split()) - 1, t.split()) for i, (t, label, exact) in enumerate(
        [(t, x, True) for t, x in phrases.items()] + [(t, x, False) for t, x in notices.items()])]
    templates = spark.createDataFrame(rows, "template int, label string, exact boolean, pairs int, words array<string>")
    places = templates.select("template", "label", "exact", "pairs", F.posexplode(_pairs(F.col("words"))).alias("pos", "pair"),
                              "words").where("pos < pairs").select(
        "template", "label", "exact", "pairs", "pos", "pair", F.get("words", "pos").alias("one"),
        F.get("words", F.col("pos") + 1).alias("two"))
    known = [r["pair"] for r in places.select("pair").distinct().collect()]

    # Pairs that no template has would find no partner in the join; they are left out before it.
    words = F.filter(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), BETWEEN_WORDS),
                     lambda w: w != "")
    hits = lambda w: F.array_compact(F.transform(_pairs(w), lambda p, i: F.when(p.isin(known), F.struct(
        i.alias("at"), p.alias("pair"), F.get(w, i).alias("one"), F.get(w, i + 1).alias("two")))))
    found = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                        let(words, lambda w: F.struct(F.size(w).alias("n"), hits(w).alias("hits"))).alias("w")).select(
        "row", "doc_id", F.col("w.n").cast("long").alias("n_words"), "w.hits").checkpoint()

    # The templates are a fixed, short list, so their places go to every task.
    votes = found.where(F.size("hits") > 0).select("row", F.inline("hits")).join(
        F.broadcast(places), ["pair", "one", "two"]).groupBy(
        "row", "template", "label", "exact", "pairs", (F.col("at") - F.col("pos")).alias("diagonal")).agg(
        F.collect_set("pos").alias("found"), F.min("at").alias("start"), (F.max("at") + 2).alias("end"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    fresh = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > shift, F.lit(True))
    merged = votes.withColumn("fresh", fresh.cast("int")).withColumn("span", F.sum("fresh").over(order)).groupBy(
        "row", "template", "label", "exact", "pairs", "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("votes"), F.min("start").alias("start"), F.max("end").alias("end"))
    covered = F.least(F.lit(1.0), F.col("votes") / F.col("pairs"))
    spans = merged.where(F.col("votes") >= F.when(F.col("exact"), F.col("pairs")).otherwise(
        coverage * F.col("pairs"))).groupBy("row").agg(F.collect_list(F.struct(
            "label", "exact", F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"),
            covered.alias("covered"))).alias("spans"))
    empty = F.array().cast(spans.schema["spans"].dataType)
    return found.select("row", "doc_id", "n_words").join(spans, "row", "left").select(
        "doc_id", "n_words", F.coalesce("spans", empty).alias("spans"))
