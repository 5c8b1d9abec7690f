"""Remove word passages that occur more than once in a corpus, by seed and extend.

A window is a fixed number of consecutive words. Every word covered by a window
whose word sequence also starts anywhere else, in another document or the same
one, is repeated text.

Seeds: each window is represented by the smallest hash among its short word runs
(winnowing), so equal windows have equal seeds. Neighbouring windows with the
same seed form one stretch. Documents are joined on seeds that occur again.

Extension: stretches that are equal as a whole match in full length. Of each set
of equal ones a single one goes on; it is compared window by window, to both
sides of the seed, with the different stretches around the same seed. So a
passage copied to very many documents costs work in proportion to its copies.

Odd input: a null or wordless text has no words. Rows are told apart by a hash
of doc_id and text; repeated rows are copies of each other and get equal
results. Texts shorter than a window are never changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.buffers import Block, Sequences, blocks, ranges, small_batches
from paymart.workspace import checkpoint_root, new_run_dir

WINDOW_WORDS = 35
SEED_WORDS = 8

_STRETCHES = "row long, start int, n int, seed long, whole long, within int"


def _least_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """At each place, the smallest of ``width`` values from there on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _stretches(block: Block, window: int) -> dict[str, np.ndarray]:
    """Stretches of neighbouring windows with one seed.

    ``within`` tells of repeats inside a stretch: 0 none, 1 some of its windows, 2 all.
    """
    counts = np.maximum(np.diff(block.word_offsets) - window + 1, 0)
    at = ranges(block.word_offsets[:-1], counts)
    if not len(at):
        return {}
    words = Sequences(block.word_hashes())
    places = np.arange(len(block.word_starts) - SEED_WORDS + 1)
    runs = words.hashes(places, places + SEED_WORDS)
    least = _least_of_next(runs, window - SEED_WORDS + 1)[at]
    first = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1))))
    n = np.diff(np.append(first, len(at)))
    start, seed = at[first], least[first]
    inner = n + window - SEED_WORDS
    same = runs[ranges(start, inner)] == np.repeat(seed, inner)
    again = np.add.reduceat(same, np.concatenate(([0], np.cumsum(inner)[:-1]))) > 1
    within = np.zeros(len(n), np.int32)
    for i in np.flatnonzero(again & (n > 1)):
        each = np.arange(start[i], start[i] + n[i])
        _, times = np.unique(words.hashes(each, each + window), return_counts=True)
        within[i] = 2 if times.min() > 1 else int(times.max() > 1)
    text = np.searchsorted(block.word_offsets, start, "right") - 1
    return {"text": text, "start": (start - block.word_offsets[text]).astype(np.int32), "n": n.astype(np.int32), "seed": seed.view(np.int64), "whole": words.hashes(start, start + n + window - 1).view(np.int64), "within": within}


def _find_stretches(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("row"))
            for block in blocks(batch.column("text")):
                if found := _stretches(block, window):
                    found["row"] = rows[block.first_row + found.pop("text")]
                    names = ["row", "start", "n", "seed", "whole", "within"]
                    yield pa.RecordBatch.from_arrays([pa.array(found[c]) for c in names], names)

    return run


def _find_windows(window: int):
    """Two hashes of each window of the stretches listed beside a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most_bytes=4 << 20):
            rows, stretches = np.asarray(batch.column("row")), batch.column("stretches").to_pylist()
            for block in blocks(batch.column("text")):
                listed = [(i, s["start"], s["n"]) for i in range(block.n_texts) for s in stretches[block.first_row + i]]
                text, start, n = np.array(listed, np.int64).T
                own = ranges(start, n)
                at = own + np.repeat(block.word_offsets[text], n)
                hashes = block.word_hashes()
                one, two = (Sequences(h).hashes(at, at + window).view(np.int64) for h in (hashes, hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
                yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two), pa.array(np.repeat(rows[block.first_row + text], n)), pa.array(own.astype(np.int32))], ["one", "two", "row", "start"])

    return run


def repeated_stretches(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` (row, text) with ``repeats``: an array of (start, end) in words that
    are repeated text. They can overlap; it is null where nothing repeats."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = new_run_dir(spark, "repeats")
    docs.mapInArrow(_find_stretches(window), _STRETCHES).write.parquet(folder)
    stretches = spark.read.parquet(folder)
    again = stretches.groupBy("seed").agg(F.count(F.lit(1)).alias("times"), F.max("within").alias("most")).where("times > 1 or most > 0").select("seed")
    seeded = stretches.join(again, "seed", "left_semi").checkpoint()
    equal = seeded.groupBy("seed", "whole", "n").agg(F.count(F.lit(1)).alias("times"), F.max("within").alias("within"), F.min(F.struct("row", "start")).alias("one")).checkpoint()
    in_full = seeded.join(equal.where("times > 1").select("seed", "whole", "n"), ["seed", "whole", "n"], "left_semi").union(seeded.where("within = 2").select("seed", "whole", "n", "row", "start", "within"))
    varied = equal.groupBy("seed").agg(F.count(F.lit(1)).alias("kinds"), F.max("within").alias("most")).where("kinds > 1 or most = 1").select("seed")
    open_ones = equal.join(varied, "seed", "left_semi").select("one.row", F.struct("one.start", "n").alias("s")).groupBy("row").agg(F.collect_list("s").alias("stretches"))
    windows = docs.join(open_ones, "row").mapInArrow(_find_windows(window), "one long, two long, row long, start int")
    twice = windows.groupBy("one", "two").count().where("count > 1").select("one", "two")
    matched = windows.join(twice, ["one", "two"], "left_semi").select("row", "start", F.lit(1).alias("n"))
    repeats = in_full.select("row", "start", "n").union(matched).groupBy("row").agg(F.collect_set(F.struct("start", (F.col("start") + F.col("n") + window - 1).alias("end"))).alias("repeats"))
    return docs.join(repeats, "row", "left")


def _kept_words(text: str | None, repeats: list[dict] | None) -> tuple[int, list[bytes]]:
    """How many words a text has, and those outside of the repeats."""
    words = (text or "").encode().split()
    if not repeats:
        return len(words), words
    depth = np.zeros(len(words) + 1, np.int64)
    for r in repeats:
        depth[r["start"]] += 1
        depth[r["end"]] -= 1
    return len(words), [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def removal_report(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 of the words that stay, for each document."""
    return _cleaned(docs, window, False)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and ``text``: the words that stay, joined by single spaces."""
    return _cleaned(docs, window, True)


def _cleaned(docs: DataFrame, window: int, with_text: bool) -> DataFrame:
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [_kept_words(t, r) for t, r in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist())]
            kept = [b" ".join(words) for _, words in found]
            columns = {"doc_id": batch.column("doc_id"), "n_words": pa.array([n for n, _ in found], pa.int64()), "n_removed": pa.array([n - len(words) for n, words in found], pa.int64()), "kept_sha256": pa.array([sha256(k).hexdigest() for k in kept], pa.string())}
            if with_text:
                columns["text"] = pa.array([k.decode() for k in kept], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return repeated_stretches(keyed, window).mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * with_text)
