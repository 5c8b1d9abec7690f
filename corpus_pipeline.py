"""Prepare a document corpus for training: each stage works on what the one before it kept.

Junk documents go, one document of each group of near-duplicates stays, secrets
are masked, the mix of sources, languages and topics is evened out, and the texts
become tokens. Every stage takes (spark, docs, folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymart.llm import bpe, jobs, mixing, quality, secrets, simhash
from paymart.workspace import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their secrets masked."""
    return secrets.mask_secrets(docs)


def even_out(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample in which sources, languages and topics hold more even shares of the words."""
    return mixing.sample_mix(docs, mixing.plan_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids."""
    return bpe.encode(docs, jobs.vocabulary()).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", even_out),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
