"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint is the majority vote of the hashes of its word
shingles. Two documents are linked when their fingerprints differ in few bits.

Finding the links: the 64 bits are cut into segments. Two fingerprints within
the distance must be close in at least one segment, so each looks up the
segment values within a small Hamming ball of its own in a table of all
segments, and the complete distance is verified for what it finds. Copies share
a fingerprint and take part once. Where thousands of fingerprints crowd at one
segment value, they meet at the values between them instead of in pairs, which
finds the same links' groups with work in proportion to their number.

Odd input: a null or wordless text has fingerprint 0 and is linked like any
other. Repeated rows and null ids each keep their row in the result. A component
without any id has a null component id. An empty table gives an empty result.
Columns of the input with the name of a result column give way to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.buffers import small_batches
from paymart.llm.components import connected
from paymart.workspace import checkpoint_root

SHINGLE_WORDS = 4
MOST_BITS = 4
SEGMENTS = 3
#: A segment value held by more fingerprints than this is searched by midpoints.
CROWD = 2000
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text, unsigned.

    Letters A-Z count as lower case. Each shingle, repeats included, votes with
    the XXH64 of its words joined by single spaces; a bit is 1 if set in more
    than half of the votes.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    extra = max(len(words) - shingle_words, 0)
    starts = [0, *after[:extra].tolist()]
    ends = (after[len(words) - extra - 1 :] - 1).tolist()
    votes = np.frombuffer(b"".join([xxhash.xxh64_digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends)]), np.uint8)
    total = np.zeros(64, np.int64)
    for part in np.split(votes, range(1 << 17, len(votes), 1 << 17)):
        total += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(total * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns of ``docs`` other than text, and ``simhash`` (its 64 bits as a signed long)."""
    kept = [c for c in docs.columns if c.lower() not in ("text", "simhash")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            values = np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(values)], [*kept, "simhash"])

    schema = docs.select(*kept, F.lit(0).cast("long").alias("simhash")).schema
    return docs.select(*kept, "text").mapInArrow(run, schema)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(positions: range, radius: int) -> list[int]:
    """Every way to flip up to ``radius`` of the bits at the positions, as masks."""
    return [sum(1 << p for p in chosen) for r in range(radius + 1) for chosen in combinations(positions, r)]


def segment_probes(most_bits: int, segments: int) -> list[tuple[int, int, int]]:
    """(segment number, bits of the segment, flips) to look up for each fingerprint.

    The radii of the segments' balls plus one add up to the distance plus one, so
    two fingerprints outside all of the balls differ in more bits than allowed.
    """
    shares = [(most_bits + 1) // segments + (i < (most_bits + 1) % segments) for i in range(segments)]
    widths = [64 // segments + (i < 64 % segments) for i in range(segments)]
    probes, low = [], 0
    for i, (share, width) in enumerate(zip(shares, widths)):
        if share:
            keep = ((1 << width) - 1) << low
            probes += [(i, _signed(keep), _signed(flip)) for flip in _flips(range(low, low + width), share - 1)]
        low += width
    return probes


def fitting_segments(n: int, most_bits: int = MOST_BITS) -> int:
    """The number of segments, up to ``SEGMENTS``, that costs least for n fingerprints.

    Each lookup finds the fingerprints that share the value by chance, which grow
    with n, so a large corpus needs wider segments, with more lookups.
    """
    return min(range(2, SEGMENTS + 1), key=lambda s: len(segment_probes(most_bits, s)) * (1 + n / 2 ** (64 // s)))


def _lookups(prints: DataFrame, probes: list[tuple[int, int, int]], name: str) -> DataFrame:
    each = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.lit(k).cast("long").alias("keep"), F.lit(f).cast("long").alias("flip")) for i, k, f in probes)))
    spread = prints.select(F.col("print").alias(name), each.alias("p"))
    return spread.select(name, F.col("p.i").alias("segment"), F.col(name).bitwiseXOR(F.col("p.flip")).bitwiseAND(F.col("p.keep")).alias("value"))


def links(prints: DataFrame, most_bits: int = MOST_BITS, segments: int = SEGMENTS, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) between the distinct values of column ``print`` whose
    connected components are those of all pairs within ``most_bits`` bits.

    Outside of crowded segment values, every pair within the distance is a link.
    More segments mean fewer lookups per fingerprint and more candidates for each.
    """
    probes = segment_probes(most_bits, segments)
    seen = _lookups(prints, probes, "a")
    table = _lookups(prints, [p for p in probes if p[2] == 0], "b")
    crowded = table.groupBy("segment", "value").count().where(F.col("count") > crowd).select("segment", "value").checkpoint()
    if crowded.isEmpty():
        return _close_pairs(seen, table, most_bits)
    open_table = table.join(crowded, ["segment", "value"], "left_anti")
    dense = seen.join(crowded, ["segment", "value"], "left_semi").select(F.col("a").alias("print")).distinct()
    return _close_pairs(seen, open_table, most_bits).union(_meetings(dense, most_bits))


def _close_pairs(seen: DataFrame, table: DataFrame, most_bits: int) -> DataFrame:
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)
    return seen.join(table, ["segment", "value"]).where(near).select("a", "b")


def _meetings(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links each fingerprint to the smallest one that shares a value between them.

    Two fingerprints within the distance both lie within half of it, rounded up
    for one and down for the other, of some value; those meeting there are linked.
    """
    here, there = most_bits // 2, most_bits - most_bits // 2
    flips = [_signed(f) for f in _flips(range(64), there)]
    near = len(_flips(range(64), here))
    ball = prints.select("print", F.posexplode(F.array(*(F.lit(f).cast("long") for f in flips))).alias("n", "flip"))
    ball = ball.select("print", (F.col("n") < near).alias("inner"), F.col("print").bitwiseXOR(F.col("flip")).alias("value"))
    middle = ball.where("inner").groupBy("value").agg(F.min("print").alias("b"))
    return ball.join(middle, "value").where(F.col("print") != F.col("b")).select(F.col("print").alias("a"), "b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS, segments: int | None = None, crowd: int = CROWD) -> DataFrame:
    """The columns of ``docs`` other than text, ``simhash``, ``component_id`` (the
    smallest doc_id in the group) and ``group_print`` (a number of the group).

    The number of segments follows from that of the fingerprints unless it is
    given; it changes the work, not the groups."""
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs.drop("group_print", "component_id"), shingle_words).checkpoint()
    prints = marked.groupBy(F.col("simhash").alias("print")).agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected(links(prints, most_bits, segments or fitting_segments(prints.count(), most_bits), crowd))
    grouped = prints.join(roots, F.col("print") == F.col("node"), "left").select("print", "first_id", F.coalesce("root", "print").alias("group_print"))
    first = grouped.groupBy("group_print").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(first, "group_print").select(F.col("print").alias("simhash"), "group_print", "component_id")
    return marked.join(groups, "simhash")


def keep_one_per_group(docs: DataFrame, **settings: int) -> DataFrame:
    """The documents without near-duplicates: one of each group stays, that with
    the smallest id. Documents without an id stay only if none of the group has one."""
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    keyed = docs.select(F.struct("*").alias("own"), F.col("doc_id").isNull().alias("no_id"), number.alias("number"), F.xxhash64("text").alias("hash"))
    groups = near_duplicate_groups(keyed.select("own.doc_id", "no_id", "number", "hash", "own.text"), **settings)
    first = groups.groupBy("group_print").agg(F.min(F.struct("no_id", "number", "hash")).alias("first")).select("first.*")
    return keyed.join(first, ["no_id", "number", "hash"], "left_semi").dropDuplicates(["no_id", "number", "hash"]).select("own.*")
