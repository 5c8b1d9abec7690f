"""Phrases of two to four words that occur together far more often than their parts would by chance.

Most runs of words in a corpus occur a few times only, and there are too many of them to
count. So the corpus is read twice:

1. Hashes of all phrases are dealt into partitions. Each keeps a Misra-Gries summary: counters
   for at most so many phrases as exceed the partition's occurrences divided by the
   least frequency asked for. Where more come in, all counters go down by as much as
   leaves that many. No counter then loses as much as that frequency, so every
   frequent phrase keeps one, and summaries of parts of the corpus can be merged.
2. Phrases with a counter high enough, and whose parts have one too, are counted exactly, by
   their texts. A bit filter of bounded size tells tasks which they are; a wrong
   bit costs time and changes no result.

Texts are lower-cased (A to Z) and split into pieces at punctuation and line ends; phrases lie
within a piece. Every language is on its own; a null one is ``und``.

Odd input: null and empty texts have no words. Repeated rows count as often as they occur. Equal
scores are in order of frequency, then of text. Languages without a frequent phrase don't occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.buffers import Sequences, blocks, ranges, small_batches, text_bytes
from paymart.workspace import new_run_dir

LEAST = 30
MOST_WORDS = 4
TOP = 2000
#: A phrase is left out where a longer one around it has at least this share of its occurrences.
WITHIN_PERCENT = 80

#: Words that a task holds at once.
HELD_WORDS = 600_000
#: Occurrences that a hash partition is meant to have.
PART_OCCURRENCES = 16_000_000
#: Bits of the filter in all, and at most for each partition.
FILTER_BITS, PART_BITS = 1 << 29, 1 << 22
_HASHES_PER_ROW = 2048
_MOST_COUNTED = np.uint64(2**32 - 1)

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[ord("A") : ord("Z") + 1] += 32
_LETTERS[[*b".,;:!?\x0b\x0c\r"]] = ord("\n")
_LETTERS[ord("\t")] = ord(" ")


class _Words(NamedTuple):
    """Words of some texts: their bytes, and for each word its place, hash, piece and language."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    piece: np.ndarray
    language: np.ndarray
    names: list[str]

    def seeds(self) -> np.ndarray:
        own = [int.from_bytes(md5(n.encode()).digest()[:8]) for n in self.names]
        return np.array(own, np.uint64)[self.language]


def _words(batches: Iterator[pa.RecordBatch], held: int) -> Iterator[_Words]:
    """The words of all texts, about ``held`` at once."""
    names: dict[str, int] = {}
    parts, count, size, pieces = [], 0, 0, 0

    def joined() -> _Words:
        return _Words(*(np.concatenate(column) for column in zip(*parts)), list(names))

    for batch in small_batches(batches, most_bytes=4 << 20):
        data, offsets = text_bytes(batch.column("text"))
        # Only ASCII characters change, so the texts stay valid.
        plain = np.ascontiguousarray(_LETTERS[data[offsets[0] : offsets[-1]]])
        texts = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(np.ascontiguousarray(offsets - offsets[0])), pa.py_buffer(plain))
        languages = np.array([names.setdefault("und" if n is None else n, len(names)) for n in batch.column("lang").to_pylist()], np.int32)
        for block in blocks(texts):
            n = np.diff(block.word_offsets)
            text = np.repeat(np.arange(block.n_texts), n)
            piece = np.cumsum(block.data == ord("\n"))[block.word_starts] + text + pieces
            parts.append((block.data, block.word_starts + size, block.word_ends + size, block.word_hashes(), piece, languages[block.first_row + text]))
            count, size, pieces = count + len(text), size + len(block.data), pieces + len(block.data) + block.n_texts
            if count >= held:
                yield joined()
                parts, count, size, pieces = [], 0, 0, 0
    if count:
        yield joined()


class _Dealing(NamedTuple):
    """How hashes are dealt into partitions, and where each has its bit in the filter."""

    parts: int
    part_bits: int

    def part(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.parts)) >> np.uint64(32)

    def bit(self, rest: np.ndarray) -> np.ndarray:
        """The place within a partition's bits, from the lower half of a hash."""
        return (rest.astype(np.uint64) * np.uint64(self.part_bits)) >> np.uint64(32)

    def passes(self, known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        at = self.part(hashes) * np.uint64(self.part_bits) + self.bit(hashes & np.uint64(0xFFFFFFFF))
        return (known[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & np.uint8(1) > 0


def _deal_hashes(dealing: _Dealing, held: int):
    """Each task's exact counts of its phrases: for each partition first the occurrences
    (``kind`` 0), then hashes of phrases met once (1) and those met more often with their counts (2)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _words(batches, held):
            seeds, sequences, n = words.seeds(), Sequences(words.hashes), len(words.start)
            found = []
            for length in range(1, min(MOST_WORDS, n) + 1):
                at = np.flatnonzero(words.piece[: n - length + 1] == words.piece[length - 1 :])
                found.append(sequences.hashes(at, at + length) ^ seeds[at])
            hashes = np.concatenate(found)
            del found
            hashes.sort()
            first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
            times = np.diff(np.append(first, len(hashes)))
            bounds = np.searchsorted(dealing.part(hashes), np.arange(dealing.parts + 1, dtype=np.uint64))
            hashes = hashes[first]
            cuts = np.searchsorted(first, bounds)
            rest = hashes.astype(np.uint32)
            rows = [(p, 0, int(n), b"", b"") for p, n in enumerate(np.diff(bounds)) if n]
            for p in range(dealing.parts):
                own, n = rest[cuts[p] : cuts[p + 1]], times[cuts[p] : cuts[p + 1]]
                once, more, n = own[n == 1], own[n > 1], n[n > 1].astype(np.uint32)
                rows += [(p, 1, 0, once[i : i + _HASHES_PER_ROW].tobytes(), b"") for i in range(0, len(once), _HASHES_PER_ROW)]
                rows += [(p, 2, 0, more[i : i + _HASHES_PER_ROW].tobytes(), n[i : i + _HASHES_PER_ROW].tobytes()) for i in range(0, len(more), _HASHES_PER_ROW)]
            for i in range(0, len(rows), 1000):
                part, kind, mass, own, n = zip(*rows[i : i + 1000])
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(kind, pa.int32()), pa.array(mass, pa.int64()), pa.array(own, pa.binary()), pa.array(n, pa.binary())], ["part", "kind", "mass", "hashes", "times"])

    return run


class Summary:
    """Misra-Gries counters of 32-bit keys, for all that occur ``least`` times among ``mass`` occurrences."""

    def __init__(self, mass: int, least: int):
        self.least, self.capacity = least, mass // least + 1
        self.lost = 0  # what a counter can be short of at most
        self.keys, self.times = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0

    def add(self, keys: np.ndarray, times: np.ndarray | int) -> None:
        self._waiting.append(keys.astype(np.uint64) << np.uint64(32) | np.asarray(times, np.uint64))
        self._n_waiting += len(keys)
        if self._n_waiting > max(self.capacity, 1 << 20):
            self._merge()

    def _merge(self) -> None:
        both = np.concatenate([self.keys << np.uint64(32) | self.times, *self._waiting])
        self._waiting, self._n_waiting = [], 0
        if not len(both):
            return
        both.sort()
        keys, times = both >> np.uint64(32), both & _MOST_COUNTED
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        keys, times = keys[first], np.minimum(np.add.reduceat(times, first), _MOST_COUNTED)
        if len(keys) > self.capacity:
            down = np.partition(times, len(times) - self.capacity - 1)[len(times) - self.capacity - 1]
            self.lost += int(down)
            keys, times = keys[times > down], times[times > down] - down
        self.keys, self.times = keys, times

    def frequent(self) -> np.ndarray:
        """The keys that can occur often enough; none that does is missing."""
        self._merge()
        return self.keys[self.times + np.uint64(self.lost) >= self.least]


def _summarise(dealing: _Dealing, least: int):
    """The filter bits of each partition's frequent phrases."""

    def bits(part: int, summary: Summary) -> pa.RecordBatch:
        own = np.zeros(dealing.part_bits, bool)
        own[dealing.bit(summary.frequent())] = True
        return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": pa.array([np.packbits(own).tobytes()], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = -1, 0, None
        for batch in batches:
            for p, kind, n, hashes, times in zip(*(c.to_pylist() for c in batch.columns)):
                if p != part:
                    if summary:
                        yield bits(part, summary)
                    part, mass, summary = p, 0, None
                if kind == 0:
                    mass += n
                    continue
                summary = summary or Summary(mass, least)
                summary.add(np.frombuffer(hashes, np.uint32), np.frombuffer(times, np.uint32) if kind == 2 else 1)
        if summary:
            yield bits(part, summary)

    return run


def _texts(words: _Words, at: np.ndarray, length: np.ndarray) -> pa.Array:
    """The phrases of ``length`` words from each place on, with single spaces."""
    each = ranges(at, length)
    last = np.cumsum(length) - 1
    size = words.end[each] - words.start[each] + 1
    ends = np.cumsum(size)
    data = np.append(words.data, np.uint8(0))[ranges(words.start[each], size)]
    data[ends - 1] = ord(" ")
    offsets = np.concatenate(([0], ends[last]))
    # The space after a phrase's last word is not part of it.
    data = np.delete(data, ends[last] - 1)
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets - np.arange(len(offsets))), pa.py_buffer(data)).cast(pa.string())


def _count_exactly(dealing: _Dealing, held: int, shared):
    """(lang, phrase, words, times) of phrases that pass the filter. A null phrase counts all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(shared.value, np.uint8)
        for words in _words(batches, held):
            seeds, sequences, n = words.seeds(), Sequences(words.hashes), len(words.start)
            total = np.bincount(words.language, minlength=len(words.names))
            yield pa.RecordBatch.from_pydict({"lang": words.names, "phrase": pa.nulls(len(total), pa.string()), "words": pa.array(np.zeros(len(total), np.int32)), "times": pa.array(total)})
            passing = np.ones(n + 1, bool)
            for length in range(1, min(MOST_WORDS, n) + 1):
                # A frequent phrase has frequent parts.
                candidate = passing[: n - length + 1] & passing[1 : n - length + 2] & (words.piece[: n - length + 1] == words.piece[length - 1 :])
                at = np.flatnonzero(candidate)
                hashes = sequences.hashes(at, at + length) ^ seeds[at]
                good = dealing.passes(known, hashes)
                at, hashes = at[good], hashes[good]
                passing = np.zeros(n + 1, bool)
                passing[at] = True
                if not len(at):
                    break
                _, first, times = np.unique(hashes, return_index=True, return_counts=True)
                for i in range(0, len(first), 50_000):
                    own = at[first[i : i + 50_000]]
                    lengths = np.full(len(own), length)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array(words.names, pa.string()).take(pa.array(words.language[own])),
                        "phrase": _texts(words, own, lengths),
                        "words": pa.array(lengths.astype(np.int32)),
                        "times": pa.array(times[i : i + 50_000]),
                    })

    return run


def frequent_phrases(docs: DataFrame, least: int = LEAST, part_occurrences: int = PART_OCCURRENCES, held: int = HELD_WORDS) -> DataFrame:
    """(lang, phrase, words, times) of all phrases of one to four words that occur ``least``
    times or more, and one row per language with a null phrase that counts all its words."""
    spark = docs.sparkSession
    texts = docs.select("lang", "text")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars * MOST_WORDS // 6 // part_occurrences
    part_bits = max(8, min(PART_BITS, 1 << (FILTER_BITS // parts).bit_length() - 1))
    dealing = _Dealing(parts, part_bits)
    dealt = texts.mapInArrow(_deal_hashes(dealing, held), "part int, kind int, mass long, hashes binary, times binary")
    ordered = dealt.repartition("part").sortWithinPartitions("part", "kind")
    known = bytearray(parts * part_bits // 8)
    for row in ordered.mapInArrow(_summarise(dealing, least), "part int, bits binary").toLocalIterator():
        known[row["part"] * part_bits // 8 : (row["part"] + 1) * part_bits // 8] = row["bits"]
    shared = spark.sparkContext.broadcast(bytes(known))
    counted = texts.mapInArrow(_count_exactly(dealing, held, shared), "lang string, phrase string, words int, times long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times")).where(F.col("phrase").isNull() | (F.col("times") >= least))


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, **sizes: int) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    a is how often the phrase occurs, l and r how often the two parts do that it is cut into,
    n the language's words. The score is 2,000,000 a / (l + r), rounded down, at the cut
    where it is lowest, the first such one. A phrase goes where a longer frequent one
    around it has most of its occurrences.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "phrases")
    frequent_phrases(docs, least, **sizes).write.parquet(folder)
    counts = spark.read.parquet(folder)
    frequent = counts.where("phrase is not null")
    candidates = frequent.where("words > 1").withColumnRenamed("times", "a")

    cut = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.withColumn("one", F.expr("substring_index(phrase, ' ', k)")).withColumn("two", F.expr("substring_index(phrase, ' ', k - words)"))
    left = frequent.select("lang", F.col("phrase").alias("one"), F.col("times").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("two"), F.col("times").alias("r"))
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cut.join(left, ["lang", "one"]).join(right, ["lang", "two"]).groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # All shorter phrases within each candidate, as (first word, number of words).
    spans = F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> struct(i, n))))")
    inner = candidates.where("words > 2").withColumn("span", F.explode(spans)).select("lang", F.expr("array_join(slice(split(phrase, ' '), span.i, span.n), ' ')").alias("phrase"), "a")
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    hidden = F.expr(f"100 * cast(around as decimal(20,0)) >= {WITHIN_PERCENT} * cast(a as decimal(20,0))")
    kept = scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(hidden, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("phrase is null").select("lang", F.col("times").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
