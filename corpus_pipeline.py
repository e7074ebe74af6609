"""Turn raw documents into packed training sequences.

Each stage reads what the stage before it kept, written as Parquet. Toxic documents
go first, then those in no known language, then all but one of each group of
near-duplicates; the rest is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meteoflow.llm import language, packing, simhash, toxicity
from meteoflow.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5, by a model of the labelled ones among them."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score("text") < 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, by profiles of those that state theirs."""
    return docs.where(language.in_known_language(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: three-word shingles, at most three differing bits."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048, one row per piece of a document."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), length=2048)


STAGES = [("toxicity", drop_toxic), ("language", keep_known_languages), ("near_duplicates", drop_near_duplicates),
          ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the packed sequences."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
