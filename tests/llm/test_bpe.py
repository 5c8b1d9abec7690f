"""Tokens and decoded texts against the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random
import tracemalloc
from hashlib import sha256

import pyarrow as pa
import pytest
from corpus_rows import no_documents, odd_documents
from tokenizers import Tokenizer

from paymart.llm import bpe, jobs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)


@pytest.fixture(scope="module")
def whole():
    return Tokenizer.from_file(PATH)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_round_trips_of_a_corpus(spark, whole, folder, request):
    path = request.getfixturevalue(folder)
    want = []
    for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect():
        ids = whole.encode(r["text"] or "", add_special_tokens=False).ids
        want.append((r["doc_id"], len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(whole.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert sorted(map(tuple, jobs.token_round_trips(spark, path).collect()), key=repr) == sorted(want, key=repr)


def test_texts_around_the_cuts(whole):
    codec = bpe.Codec(bpe.read_vocabulary(PATH))
    draw = random.Random(4)
    pieces = [" ", "  ", "\n", "\t", " ", " ", "　", "\x85", "\x1c", "'", "'s", "'LL", "'ve", "'vq", "qz", "Zq", "jq", "xJ", "QQ", "é", "é", "漢", "\U0001f600", "​", "1", "23", "½", "_", "--", "<|endoftext|>", "<|endof", "text|>", "\x00", "ſ"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 25))) for _ in range(20_000)]
    for text, ids in zip(texts, codec.encode(pa.array(texts))):
        assert ids == whole.encode(text, add_special_tokens=False).ids, repr(text)
        assert codec.decode(ids) == whole.decode(ids, skip_special_tokens=False) == text


def test_known_fragments_take_little_memory():
    codec, draw = bpe.Codec(bpe.read_vocabulary(PATH)), random.Random(6)
    texts = pa.array([" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(2000)) for _ in range(20)])
    tracemalloc.start()
    try:
        n_tokens = sum(map(len, codec.encode(texts)))
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert n_tokens > 40_000
    assert held / len(codec._known) < 220


def test_odd_rows(spark):
    docs, vocabulary = odd_documents(spark), bpe.read_vocabulary(PATH)
    encoded = bpe.encode(docs, vocabulary)
    assert encoded.columns == docs.columns
    rows = bpe.decode(encoded, vocabulary).collect()
    assert len(rows) == docs.count()
    assert all(r["decoded"] == (r["text"] or "") and r["score"] == "kept" for r in rows)
    assert bpe.encode(no_documents(spark), vocabulary).count() == 0
