"""Pack tokenised documents into as few training sequences of a fixed length as possible.

A document is its token ids and an end mark. Only documents longer than a sequence
are cut, into pieces that fill one each. What is packed then is a multiset of
lengths, and there are no more lengths than a sequence has tokens. So the plan is
made from the number of pieces of each length, whatever the size of the corpus:

1. Linear grouping: long pieces, in order of length, form groups of equal numbers,
   and each counts as long as the longest of its group. Which pieces are long enough
   is tried for several lengths, and the plan with the fewest sequences is taken.
2. Few sizes are left, so column generation finds the configurations (how many
   pieces of each group share a sequence) that need the fewest sequences.
3. The real pieces take the places of their group, which leaves some more room.
4. Short pieces, and long ones left over from rounding, go where they fit best.

Spark numbers the pieces of each length, from counts per task, and every piece looks
up its place in the plan. A very common length is spread over all tasks.

Odd input: a null or empty text is an end mark alone. Repeated rows are packed as
often as they occur. No documents need no sequences.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from paymart.llm.bpe import bytes_of_characters
from paymart.llm.buffers import ranges, small_batches
from paymart.workspace import new_run_dir

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces longer than one of these parts of a sequence are grouped, so that at most seven of them fit together.
LONG_PARTS = (1 / 2, 1 / 3, 1 / 5, 1 / 8)
GROUPS = 48
#: Distinct words whose tokens a worker keeps; beyond that it starts anew.
KEPT_WORDS = 600_000
_LETTERS = rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++"  # a to z and those of Western Europe
#: Parts of a text whose tokens don't depend on each other: letters up to punctuation, or all up to white space.
_PARTS = re.compile(_LETTERS + rb"(?=[\s!-&(-/:-@\[-`{-~]|$)|\S+")
_ALL_LETTERS = re.compile(_LETTERS)
#: Stand-ins for the bytes of a word and for its last byte, which vocabularies with word ends tell apart.
_INNER, _LAST = ({b: chr(first + b) for b in range(256)} for first in (0x100, 0x200))


class WordEncoder(dict):
    """Token ids under a vocabulary that ignores case and drops white space, so that words can be
    encoded one by one. As a dictionary, it keeps the ids of the words met so far."""

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._letters = self._letter_words(vocabulary)
        self._marks = [t.content.encode().lower() for t in self._tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        raw = text.encode()
        plain = raw.lower()
        # Strings of added tokens count only in their own case.
        words = raw.split() if any(m in plain for m in self._marks) else _PARTS.findall(plain)
        if len(self) > KEPT_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, words))

    def __missing__(self, word: bytes) -> bytes:
        if self._letters and _ALL_LETTERS.fullmatch(word):
            lower = (word if word.isascii() else word.decode().lower().encode()).decode("latin-1")
            ids = self._letters.encode_ordinary(lower[:-1].translate(_INNER) + _LAST[ord(lower[-1])])
        else:
            ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        self[word] = found = array("I", ids).tobytes()
        return found

    @staticmethod
    def _letter_words(vocabulary: str) -> Encoding | None:
        """A faster encoder for words of letters, where ids follow the order of the merges and
        so serve as ranks. Stand-ins have two bytes each, which have the first ranks and so
        become one before any merge."""
        model = json.loads(vocabulary)["model"]
        suffix = model["end_of_word_suffix"]
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if not suffix or merged != sorted(merged):
            return None
        byte_of = bytes_of_characters()
        ranks = {bytes([b]): len(model["vocab"]) + b for b in range(256)}
        for token, i in model["vocab"].items():
            text = token.removesuffix(suffix)
            if text and all(c in byte_of for c in text):
                last = _LAST if text != token else _INNER
                ranks[("".join(_INNER[byte_of[c]] for c in text[:-1]) + last[byte_of[text[-1]]]).encode()] = i
        return Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})


def cut_documents(docs: DataFrame, vocabulary: str, most: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """The pieces to pack: doc_id, piece (from 0), start and length in tokens, ids_crc32,
    a checksum of the ids, and the ``token_ids`` themselves unless ``with_ids`` is off."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for batch in small_batches(batches, most_bytes=4 << 20):
            ids = [encoder.encode(t or "") + end for t in batch.column("text").to_pylist()]
            n_tokens = np.array([len(i) // 4 for i in ids])
            n_pieces = -(-n_tokens // most)
            row = np.repeat(np.arange(len(ids)), n_pieces)
            piece = ranges(np.zeros(len(ids), int), n_pieces)
            cut = [ids[r][4 * most * p : 4 * most * (p + 1)] for r, p in zip(row.tolist(), piece.tolist())]
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "piece": pa.array(piece.astype(np.int32)),
                "start": pa.array(piece * most),
                "length": pa.array(np.array([len(c) // 4 for c in cut], np.int64)),
                "ids_crc32": pa.array([crc32(c) for c in cut], pa.int64()),
            }
            if with_ids:
                columns["token_ids"] = pa.array([np.frombuffer(c, "<i4") for c in cut], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", token_ids array<int>" * with_ids)


class Places(NamedTuple):
    """Where pieces of one length go: ``count`` of them from number ``first`` on, ``each`` to a
    sequence, from the sequence ``sequence`` on, and there from the token ``offset`` on."""

    length: int
    first: int
    count: int
    sequence: int
    each: int
    offset: int


def _best_pattern(worth: np.ndarray, sizes: np.ndarray, most: int) -> np.ndarray:
    """How many pieces of each size to put together for the greatest worth within ``most`` tokens."""
    room = np.arange(most + 1)[:, None] - sizes
    fits, room = room >= 0, np.maximum(room, 0)
    best, chosen = np.zeros(most + 1), []
    for _ in range(most // sizes.min()):
        value = np.where(fits, best[room] + worth, -1.0)
        pick = value.argmax(axis=1)
        value = value[np.arange(most + 1), pick]
        better = value > best + 1e-12
        chosen.append(np.where(better, pick, -1))
        best = np.where(better, value, best)
    pattern, left = np.zeros(len(sizes), int), most
    for pick in reversed(chosen):
        if pick[left] >= 0:
            pattern[pick[left]] += 1
            left -= sizes[pick[left]]
    return pattern


def configurations(sizes: np.ndarray, numbers: np.ndarray, most: int) -> list[tuple[np.ndarray, int]]:
    """(pieces of each size, times) of the configurations that hold ``numbers`` pieces in the
    fewest sequences, rounded down. Column generation: while prices of the sizes show a
    pattern that is worth more than one sequence, it replaces the one that runs out first.
    Every set of patterns on the way is a valid plan, so an early stop only costs room."""
    basis = np.diag(most // sizes).astype(float)
    times = numbers / np.diag(basis)
    for _ in range(40 * len(sizes)):
        pattern = _best_pattern(np.linalg.solve(basis.T, np.ones(len(sizes))), sizes, most)
        if np.linalg.solve(basis.T, np.ones(len(sizes))) @ pattern < 1 + 1e-7:
            break
        change = np.linalg.solve(basis, pattern.astype(float))
        until = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        out = until.argmin()
        times = np.maximum(times - until[out] * change, 0)
        times[out] = until[out]
        basis[:, out] = pattern
    return [(basis[:, i].astype(int), int(times[i] + 1e-6)) for i in range(len(sizes)) if times[i] + 1e-6 >= 1]


class _Plan:
    """Sequences in runs of equal free room, and the places given so far."""

    def __init__(self, numbers: dict[int, int], most: int):
        self.most, self.places, self.sequences = most, [], 0
        self.left = dict(numbers)  # pieces of each length without a place
        self.given = dict.fromkeys(numbers, 0)
        self.free: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, sequences)
        self.rooms: list[int] = []  # in order

    def put(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.places.append(Places(length, self.given[length], count, sequence, each, offset))
        self.given[length] += count
        self.left[length] -= count

    def add_free(self, room: int, sequence: int, n: int) -> None:
        if room and n:
            if room not in self.free:
                self.free[room] = []
                insort(self.rooms, room)
            self.free[room].append((sequence, n))

    def lay_out(self, pattern: np.ndarray, times: int, groups: list[list[int]]) -> None:
        """Fill ``times`` new sequences with real pieces of the pattern's groups, longest first."""
        runs = [(self.sequences, times, 0)]  # first sequence, sequences, tokens used
        self.sequences += times
        for group, copies in zip(groups, pattern):
            for _ in range(copies):
                filled = []
                for sequence, n, used in runs:
                    for length in group:
                        if (now := min(n, self.left[length])) > 0:
                            self.put(length, now, sequence, 1, used)
                            filled.append((sequence, now, used + length))
                            sequence, n = sequence + now, n - now
                    if n:
                        filled.append((sequence, n, used))
                runs = filled
        for sequence, n, used in runs:
            self.add_free(self.most - used, sequence, n)

    def fit_best(self, length: int) -> None:
        """Put each piece of a length where it leaves the least room, or into a new sequence."""
        while count := self.left[length]:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                room, sequence, n = self.most, self.sequences, -(-count // (self.most // length))
                self.sequences += n
            else:
                room = self.rooms[at]
                sequence, n = self.free[room].pop()
                if not self.free[room]:
                    del self.free[room], self.rooms[at]
            each = room // length
            full = min(n, count // each)
            if full:
                self.put(length, full * each, sequence, each, self.most - room)
                self.add_free(room - each * length, sequence, full)
            if full < n and (rest := min(count - full * each, each)):
                self.put(length, rest, sequence + full, each, self.most - room)
                self.add_free(room - rest * length, sequence + full, 1)
                full += 1
            self.add_free(room, sequence + full, n - full)


def _grouped_plan(numbers: dict[int, int], most: int, long_part: float) -> _Plan:
    plan = _Plan(numbers, most)
    lengths = sorted(numbers, reverse=True)
    if plan.left.get(most):
        plan.fit_best(most)
    long = [n for n in lengths if most * long_part < n < most]
    total, before, last = sum(numbers[n] for n in long), 0, -1
    groups: list[list[int]] = []
    for n in long:  # a length belongs to the group in which its middle piece lies
        group = (2 * before + numbers[n]) * GROUPS // (2 * total)
        if group != last:
            groups.append([])
        groups[-1].append(n)
        last, before = group, before + numbers[n]
    if groups:
        sizes = np.array([g[0] for g in groups])
        for pattern, times in configurations(sizes, np.array([sum(numbers[n] for n in g) for g in groups]), most):
            plan.lay_out(pattern, times, groups)
    for length in lengths:
        plan.fit_best(length)
    return plan


def plan_sequences(numbers: dict[int, int], most: int = SEQUENCE_TOKENS) -> list[Places]:
    """Places for all pieces, from how many there are of each length."""
    fewest = -(-sum(length * n for length, n in numbers.items()) // most)
    best = None
    for part in LONG_PARTS:
        plan = _grouped_plan(numbers, most, part)
        if best is None or plan.sequences < best.sequences:
            best = plan
        if best.sequences == fewest:
            break
    return best.places


def _number_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each length within the task."""
    part, seen = TaskContext.get().partitionId(), np.zeros(0, np.int64)
    for batch in batches:
        length = np.asarray(batch.column("length"))
        if not len(length):
            continue
        order = np.argsort(length, kind="stable")
        n = np.bincount(length, minlength=len(seen))
        seen = np.append(seen, np.zeros(len(n) - len(seen), np.int64))
        number = np.empty(len(length), np.int64)
        number[order] = ranges(seen[n > 0], n[n > 0])
        seen = seen + n
        columns = [*batch.columns, pa.array(np.full(len(length), part, np.int32)), pa.array(number)]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "part", "number"])


def place(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``most``) with ``sequence_id`` and ``offset``."""
    spark = pieces.sparkSession
    folder = new_run_dir(spark, "pieces")
    numbered = pieces.withColumn("part", F.lit(0)).withColumn("number", F.lit(0).cast("long")).schema
    pieces.mapInArrow(_number_lengths, numbered).write.parquet(folder)
    stored = spark.read.parquet(folder)
    counts = stored.groupBy("length", "part").count()
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = np.array(sorted(plan_sequences(total, most)), np.int64).reshape(-1, len(Places._fields))
    shared, names = spark.sparkContext.broadcast(plan), pieces.columns
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, _, sequences, each, offsets = shared.value.T
        start = np.searchsorted(lengths, np.arange(most + 2))  # the places of each length lie together
        for batch in batches:
            length, number = np.asarray(batch.column("length")), np.asarray(batch.column("number")) + np.asarray(batch.column("before"))
            at = np.empty(len(length), np.int64)
            for n in np.unique(length).tolist():
                own = length == n
                at[own] = start[n] + np.searchsorted(firsts[start[n] : start[n + 1]], number[own], "right") - 1
            i = number - firsts[at]
            new = {"sequence_id": sequences[at] + i // each[at], "offset": offsets[at] + i % each[at] * length}
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in names} | {c: pa.array(v) for c, v in new.items()})

    placed = pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    return stored.join(before, ["length", "part"]).mapInArrow(run, placed)


def pack(docs: DataFrame, vocabulary: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of all documents' pieces, each with its sequence and its place there."""
    return place(cut_documents(docs, vocabulary, most), most)


def packing_report(docs: DataFrame, vocabulary: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece goes, with a checksum in place of its token ids."""
    return place(cut_documents(docs, vocabulary, most, with_ids=False), most)
