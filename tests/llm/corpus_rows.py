"""Small document tables for the corpus tests, with the odd rows that real ones have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that the operators use themselves; documents may have columns of these names too.
CLASHING = ("score", "row", "simhash", "group_print", "_id", "_hash", "_drawn", "token_ids", "copy", "part", "shard", "known", "repeats")


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple], lang: str | None = "en", source: str | None = "web") -> DataFrame:
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [(i, t, lang, source, None if t is None else len(t)) for i, t in pairs]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and very long texts, repeated rows and clashing column names. All texts are made up."""
    long = " ".join(f"word{i % 977} and{i % 31}" for i in range(60_000))
    rows = [
        (1, "a short text about nothing much", "en", "web"),
        (1, "a short text about nothing much", "en", "web"),
        (1, "another text under a repeated id", "en", None),
        (2, None, "en", "web"),
        (3, "", None, "web"),
        (4, " \n\t ", "fr", "books"),
        (None, "a text without an id", None, None),
        (None, None, None, None),
        (5, long, "en", "web"),
        (6, "12345 67890 -- !!", "de", "web"),
        (7, " é ß 漢字 \U0001f600 <|endoftext|> x", "de", "books"),
        (-8, "negative ids are ids too", "en", "web"),
    ]
    full = [(*r, None if r[1] is None else len(r[1]), *("kept" for _ in CLASHING)) for r in rows]
    return spark.createDataFrame(full, SCHEMA + "".join(f", {c} string" for c in CLASHING))


def no_documents(spark: SparkSession, schema: str | StructType = SCHEMA) -> DataFrame:
    return spark.createDataFrame([], schema)
