"""Fingerprints of edited texts, and near-duplicate classes against all pairs."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import documents, no_documents, odd_documents

from paymart.llm import jobs, minhash


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_edited_texts(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    found = jobs.document_fingerprints(spark, path).collect()
    assert len(found) == len(rows)
    prints: dict[str, str] = {}
    texts = {sha256(t.encode()).hexdigest(): t for _, t in rows}
    if folder == "odd_dir":  # repeated ids have no order to compare with
        return
    rows.sort(reverse=True)
    by_id = {r["doc_id"]: r for r in found}
    near = []
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        r = by_id[i]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), sha256(edited.encode()).hexdigest())
        near += [(r["near_edited"], jaccard(shingles(text), shingles(edited))), (r["near_next"], jaccard(shingles(text), shingles(following)))]
        assert prints.setdefault(text, r["fingerprint"]) == r["fingerprint"]
    assert len(set(prints.values())) == len(prints) == len(texts)
    error = np.array([a - b for a, b in near])
    assert abs(error.mean()) < 0.01
    assert abs(error).max() < 0.25


def test_likeness_of_equal_and_empty_texts():
    rows = minhash.signatures(pa.array(["a b c d e f", "a  b\nc d e f", "", None, "a b", "g h i j k l"]))
    assert minhash.likeness(rows[[0, 2, 0, 2, 0]], rows[[1, 3, 2, 4, 5]]).tolist() == [1, 1, 0, 0, pytest.approx(0, abs=0.05)]


def test_classes_against_all_pairs(spark):
    draw = random.Random(6)
    rows = []
    for _ in range(25):
        words = [f"t{draw.randint(0, 5000)}" for _ in range(draw.randint(1, 150))]
        for _ in range(draw.randint(1, 8)):
            rows.append((len(rows), " ".join(words)))
            words = list(words)
            words[draw.randrange(len(words))] = f"new{draw.randint(0, 9)}"
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if jaccard(sets[a], sets[b]) >= 0.8:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = {r["doc_id"]: r["class_id"] for r in minhash.near_duplicate_classes(documents(spark, rows)).collect()}
    assert found == dict(enumerate(root))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = minhash.near_duplicate_classes(docs)
    assert found.columns == [c for c in docs.columns if c != "text"] + ["class_id"]
    rows = found.collect()
    assert len(rows) == docs.count()
    assert {r["class_id"] for r in rows if r["doc_id"] in (2, 3)} == {2}
    assert all(r["copy"] == "kept" for r in rows)
    assert minhash.fingerprints_with_next(docs).count() == docs.count()
    assert minhash.fingerprints_with_next(documents(spark, {5: "only one"})).first()["near_next"] == 1
    assert minhash.fingerprints_with_next(no_documents(spark)).count() == 0
    assert minhash.near_duplicate_classes(no_documents(spark)).count() == 0
