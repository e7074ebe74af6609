"""Corpus jobs over the tables of one folder, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import (alignment, embeddings, language, licenses, packing, pieces, quality_model, quality_rules,
                           simhash, toxicity, urls)
from meteoflow.llm.batches import bound_batches
from meteoflow.llm.fitting import held_out


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: every piece, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(_table(spark, data_dir, "documents"), tokenizer, length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one fold of them in three is not learned from."""
    docs = _table(spark, data_dir, "documents")
    out = held_out(F.col("doc_id"), 3, 1)
    found = language.learn_languages(docs.where(~out)).predict("text")
    return docs.select("doc_id", out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def _scored(docs: DataFrame, out: Column, score: Column) -> DataFrame:
    return docs.select("doc_id", out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; one fold of them in three is not learned from."""
    docs = _table(spark, data_dir, "documents")
    out = held_out(F.col("doc_id"), 3, 1)
    model = quality_model.learn_quality(docs, _table(spark, data_dir, "labels").where(~out))
    return _scored(docs, out, model.score("text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; one fold of them in five is not learned from."""
    docs = _table(spark, data_dir, "documents")
    out = held_out(F.col("doc_id"), 5, 0)
    model = toxicity.learn_toxicity(docs, _table(spark, data_dir, "labels").where(~out))
    return _scored(docs, out, model.score("text"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return quality_rules.apply_rules(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the places of the phrases that count word by word."""
    base = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["start"])
    return licenses.scan(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"))


URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    return urls.judge(_table(spark, data_dir, "pages"),
                      spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; one of each group is kept."""
    return embeddings.near_duplicates(_table(spark, data_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them restores the text."""
    model = pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), by_rank=True)
    bound_batches(spark)
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", model.encoder()("text").alias("ids"))
    return docs.select("doc_id", "ids", F.size("ids").cast("long").alias("n_ids"),
                       (model.decoder()("ids") == F.coalesce("text", F.lit(""))).alias("restored"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
