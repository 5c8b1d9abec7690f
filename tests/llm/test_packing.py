"""Packed sequences: whole, without gaps, as few as a packing piece by piece needs, and with the right tokens."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from corpus_rows import documents, no_documents, odd_documents
from tokenizers import Tokenizer

from paymart.llm import jobs, packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_VOCABULARY)


@pytest.fixture(scope="module")
def whole():
    return Tokenizer.from_file(PATH)


def check_sequences(rows, most):
    """Each sequence is filled from 0 on without gaps and within its length."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= most
    return len(sequences)


def best_fit(lengths, most):
    """Best-fit decreasing, piece by piece."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else most) - n)
    return len(rooms)


def test_words_encode_as_whole_texts(whole):
    encoder = packing.WordEncoder(jobs.vocabulary(jobs.WORD_VOCABULARY))
    draw = random.Random(5)
    pieces = [" ", "  ", "\n", "\x0b", "\x85", "\xa0", "\x1c", "'s", "'LL", ".", ",", ").", "-", "'", "Q", "ab", "xyz", "É", "çÀé", "ß", "×", "e", "́", "ΑΣ", "漢", "1", "23", "½", "_", "<|endoftext|>", "<|EndOfText|>", "<|endof", "text|>", "\x00", "İ", "ß", "​", "\U0001f600"]
    for _ in range(20_000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randint(0, 15)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_of_a_corpus(spark, mid_dir, whole):
    rows = jobs.packed_documents(spark, mid_dir).collect()
    want = {}
    for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect():
        ids = [*whole.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        for i in range(0, len(ids), 2048):
            piece = ids[i : i + 2048]
            want[r["doc_id"], i // 2048] = (i, len(piece), crc32(np.array(piece, "<u4").tobytes()))
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == want
    assert len(rows) == len(want)
    assert check_sequences(rows, 2048) <= best_fit([n for _, n, _ in want.values()], 2048)


@pytest.mark.parametrize("low, high", [(1, 100), (30, 55), (18, 36), (51, 99), (1, 12), (34, 34)])
def test_plans_need_no_more_sequences_than_best_fit(low, high):
    draw = random.Random(low)
    lengths = [draw.randint(low, high) for _ in range(3000)]
    numbers = Counter(lengths)
    rows = []
    given = Counter()
    for p in sorted(packing.plan_sequences(numbers, 100)):
        assert p.first == given[p.length]
        given[p.length] += p.count
        rows += [{"sequence_id": p.sequence + i // p.each, "offset": p.offset + i % p.each * p.length, "length": p.length} for i in range(p.count)]
    assert given == numbers
    assert check_sequences(rows, 100) <= best_fit(lengths, 100)


def test_configurations_beat_best_fit():
    """Two of 34 and one of 32 fill a sequence, which best-fit decreasing misses for lengths around a third."""
    numbers = {40: 3000, 35: 3000, 25: 3000}
    sequences = max(p.sequence + -(-p.count // p.each) for p in packing.plan_sequences(numbers, 100))
    assert sequences == 3000


def test_odd_rows(spark):
    docs, words = odd_documents(spark), jobs.vocabulary(jobs.WORD_VOCABULARY)
    rows = packing.pack(docs, words, 50).collect()
    check_sequences(rows, 50)
    assert sum(r["piece"] == 0 for r in rows) == docs.count()
    assert all(len(r["token_ids"]) == r["length"] for r in rows)
    assert [r["length"] for r in rows if r["doc_id"] == 2] == [1]
    assert packing.pack(no_documents(spark), words).count() == 0


def test_one_length_in_many_tasks(spark):
    docs = documents(spark, {i: "the same words" for i in range(500)}).repartition(7)
    rows = packing.pack(docs, jobs.vocabulary(jobs.WORD_VOCABULARY), 10).collect()
    assert len(rows) == 500
    assert check_sequences(rows, 10) == 250
