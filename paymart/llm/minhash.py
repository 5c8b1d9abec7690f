"""MinHash fingerprints of documents, and near-duplicate classes found with them.

A document's signature holds, for each of many hash permutations, the smallest
hash of its word shingles. The share of equal values in two signatures estimates
the Jaccard similarity of their shingle sets.

Near-duplicates: texts that agree in a whole band of their signatures are
candidates, and the Jaccard similarity of their complete shingle sets decides.

Odd input: a null text counts as empty. Empty texts have a fingerprint of their
own, equal among them and unlike any other. A text with fewer words than a
shingle has one shingle of all its words. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.buffers import blocks, mapped, scramble
from paymart.llm.components import connected
from paymart.llm.neighbours import beside_next
from paymart.workspace import checkpoint_root

SHINGLE_WORDS = 5
PERMUTATIONS = 128
#: 32 bands of 4 values: a pair at a similarity of 0.8 is missed once in ten million times.
BANDS = 32
LEAST_SIMILARITY = 0.8

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 2**31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)


def signatures(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """One row of 16-bit values for each text, one value for each permutation.

    Permutation i maps the 32-bit hash x to a*x + b modulo 2**32 with odd a.
    """
    out = np.zeros((len(texts), PERMUTATIONS), np.uint16)
    for block in blocks(texts):
        hashes, offsets = block.shingles(shingle_words)
        full = np.flatnonzero(np.diff(offsets))
        if not len(full):
            continue
        x, at = (hashes >> np.uint64(32)).astype(np.uint32), offsets[full]
        least = np.empty((PERMUTATIONS, len(full)), np.uint32)
        for i in range(PERMUTATIONS):
            np.minimum.reduceat(x * _FACTORS[i] + _SHIFTS[i], at, out=least[i])
        # The smallest of many hashes starts with zeros: scramble before cutting to 16 bits, and leave 0 to empty texts.
        short = (scramble(least.T.astype(np.uint64) + np.uint64(1)) >> np.uint64(48)).astype(np.uint16)
        out[block.first_row + full] = np.maximum(short, 1)
    return out


def as_text(signature_rows: np.ndarray) -> list[str]:
    """Signatures as hexadecimal strings of four digits for each permutation."""
    return [row.astype(">u2").tobytes().hex() for row in signature_rows]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row, the share of permutations with equal values: 0 to 1."""
    return (a == b).mean(axis=1)


def near_duplicate_classes(docs: DataFrame, least_similarity: float = LEAST_SIMILARITY, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns of ``docs`` other than text, and ``class_id``: the smallest
    doc_id reachable over pairs with at least the given Jaccard similarity.

    Copies are one text from the start. In each band, texts are first compared
    with one of them only. Pairs are made afterwards just of texts that are still
    in different classes, so a large group of near copies costs work in
    proportion to its size.
    """
    checkpoint_root(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() not in ("text", "class_id")]
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.struct(*kept).alias("own"), text.alias("text"), F.xxhash64(text).alias("copy"))
    rows = PERMUTATIONS // BANDS

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        bands = signatures(texts, shingle_words).reshape(len(texts), BANDS, rows)
        codes = np.ascontiguousarray(bands).view(np.int64).reshape(len(texts), BANDS) if rows == 4 else None
        sets = [np.unique(h[a:b]).view(np.int64) for block in blocks(texts) for h, o in [block.shingles(shingle_words)] for a, b in zip(o[:-1], o[1:])]
        return pa.RecordBatch.from_arrays([batch.column("copy"), pa.array(list(codes), pa.list_(pa.int64())), pa.array(sets, pa.list_(pa.int64()))], ["copy", "bands", "shingles"])

    texts = keyed.groupBy("copy").agg(F.first("text").alias("text"))
    marked = texts.mapInArrow(mapped(run), "copy long, bands array<long>, shingles array<long>").checkpoint()
    sets = marked.select("copy", "shingles")
    buckets = marked.select("copy", F.posexplode("bands").alias("band", "code"))
    shared = buckets.groupBy("band", "code").agg(F.min("copy").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = buckets.join(shared, ["band", "code"]).select("band", "code", "a", F.col("copy").alias("b")).checkpoint()
    first = _verified(members.select("a", "b"), sets, least_similarity).checkpoint()
    classes = connected(first)
    labelled = members.join(classes, F.col("b") == F.col("node"), "left").select("band", "code", F.col("b").alias("copy"), F.coalesce("root", "b").alias("root"))
    mixed = labelled.groupBy("band", "code").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band", "code")
    apart = labelled.join(mixed, ["band", "code"])
    others = apart.select("band", "code", F.col("copy").alias("b"), F.col("root").alias("other"))
    rest = apart.withColumnRenamed("copy", "a").join(others, ["band", "code"]).where("root < other").select("a", "b")
    roots = connected(first.union(_verified(rest, sets, least_similarity)))
    ids = keyed.select("own", "copy").join(roots, F.col("copy") == F.col("node"), "left").select("own", F.coalesce("root", "copy").alias("class"))
    smallest = ids.groupBy("class").agg(F.min("own.doc_id").alias("class_id"))
    return ids.join(smallest, "class").select("own.*", "class_id")


def _verified(pairs: DataFrame, sets: DataFrame, least_similarity: float) -> DataFrame:
    """The distinct pairs whose shingle sets have at least the given Jaccard similarity."""
    both = (
        pairs.where("a != b").distinct()
        .join(sets.select(F.col("copy").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("copy").alias("b"), F.col("shingles").alias("y")), "b")
        .withColumn("common", F.size(F.array_intersect("x", "y")))
    )
    return both.where(F.col("common") >= least_similarity * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b")


def fingerprints_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited text that ends like another document.

    In descending order of doc_id, the last third of a text's code points is
    replaced by as many (or all) from the start of the next document; the first
    document follows the last. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next. It shows how the
    likeness of fingerprints follows edits of known size.
    """
    return beside_next(docs.select("doc_id", "text"), _compare_with_next, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def _compare_with_next(ids: pa.Array, texts: list[str], following: list[str]) -> pa.RecordBatch:
    edited = [t[: len(t) - len(t) // 3] + n[: len(t) // 3] for t, n in zip(texts, following)]
    own, changed = signatures(pa.array(texts, pa.large_string())), signatures(pa.array(edited, pa.large_string()))
    after = np.concatenate((own[1:], signatures(pa.array(following[-1:], pa.large_string()))))
    for i in np.flatnonzero([a is not b for a, b in zip(texts[1:], following)]):
        after[i] = signatures(pa.array(following[i : i + 1], pa.large_string()))[0]
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(map(len, texts), pa.int64()), pa.array([sha256(e.encode()).hexdigest() for e in edited]), pa.array(as_text(own)), pa.array(as_text(changed)), pa.array(likeness(own, changed)), pa.array(likeness(own, after))],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )
