"""Named jobs over a folder of corpus tables: ``documents``, ``labels`` and ``pages``.

Each takes the session and the folder and returns one row per document or page.
Models learn from one part of the rows, told by a checksum of their id, so that
the others show how well they do.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm import bpe, language, minhash, mixing, packing, phrases, quality, repeats, search, secrets, simhash, urls
from paymart.llm.urls import Rule

VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _part(parts: int) -> Column:
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(parts))


def vocabulary(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(docs, _table(spark, folder, "labels"), _part(3) != 1)
    return quality.score(docs, model).select("doc_id", (_part(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn so that sources, languages and topics hold more even shares of the words."""
    docs = _table(spark, folder, "documents")
    return mixing.sample_mix(docs, mixing.plan_mix(docs), report=True)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is text that occurs elsewhere, and what is left without it."""
    return repeats.removal_report(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(docs, _part(4) != 2)
    return language.identify(docs.select("doc_id", "text"), model).select("doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """A fingerprint of each document, and how it responds to an edit of the text."""
    return minhash.fingerprints_with_next(_table(spark, folder, "documents"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of each document, with digests of the tokens and of their decoded text."""
    return bpe.round_trips(_table(spark, folder, "documents"), vocabulary())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return urls.judge(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document, and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match best, for every fiftieth document as a query."""
    return search.top_documents(_table(spark, folder, "documents"), F.col("doc_id") % 50 == 0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and the place in it of each document, or of each piece of a long one."""
    return packing.packing_report(_table(spark, folder, "documents"), vocabulary(WORD_VOCABULARY))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, folder, "documents"))
