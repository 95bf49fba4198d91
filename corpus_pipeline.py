"""Corpus pipeline: from raw documents to shuffled training shards.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is stored before the next
one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropmart.llm import decontamination, mixing, quality, sharding, similarity
from dropmart.llm.staging import stage

#: Shares of the tokens that go into training. No toxic document does, and junk is never repeated to reach its share.
WEIGHTS = {"good": 0.99, "junk": 0.01, "toxic": 0.0}
AT_MOST = ("junk",)
N_SHARDS = 16
#: Near copies share this part of their shingles of so many words.
NEAR_COPY_WORDS, NEAR_COPY_SIMILARITY = 5, 0.8


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity.one_of_each_group(docs, shingle=NEAR_COPY_WORDS, similarity=NEAR_COPY_SIMILARITY)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return decontamination.without_benchmark_text(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that domains have their target weights; toxic ones all go."""
    return mixing.mix(docs, mixing.labelled_domains(spark.read.parquet(f"{tables_dir}/labels.parquet")), WEIGHTS, at_most=AT_MOST)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its shard and its place in it."""
    return sharding.shuffle_into_shards(docs, N_SHARDS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_each_group),
    ("benchmark text", drop_benchmark_text),
    ("domain weights", mix_domains),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
