"""Repeated passages against a plain search over all windows."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from corpus_rows import documents, no_documents, odd_documents

from paymart.llm import jobs, repeats


def plain_report(rows: list[tuple], window: int = 35) -> list[tuple]:
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + window]) for w in texts for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), words in zip(rows, texts):
        gone = {i + k for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for k in range(window)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


def report(docs, window: int = 35) -> list[tuple]:
    return sorted(map(tuple, repeats.removal_report(docs, window).collect()), key=repr)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_passages_of_a_corpus(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
    found = sorted(map(tuple, jobs.repeated_passages(spark, path).collect()), key=repr)
    assert found == plain_report(rows)
    assert sum(r[2] for r in found) > 0


@pytest.mark.parametrize("seed", range(4))
def test_texts_that_repeat_within_and_across(spark, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(60):
        words: list[str] = []
        for _ in range(draw.randint(0, 6)):
            kind = draw.random()
            if kind < 0.3:
                words += ["a"] * draw.randint(1, 40)
            elif kind < 0.6:
                first = draw.randint(0, 30)
                words += [f"p{j}" for j in range(first, first + draw.randint(5, 40))]
            elif kind < 0.75:
                words += ["x", "y"] * draw.randint(1, 20)
            else:
                words += [draw.choice("abcdefgh") for _ in range(draw.randint(1, 30))]
        rows.append((i, " ".join(words)))
    assert report(documents(spark, rows), 12) == plain_report(rows, 12)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert report(docs) == plain_report([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert report(no_documents(spark)) == []


def test_kept_text(spark):
    shared = " ".join(f"w{i}" for i in range(35))
    rows = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(documents(spark, {1: f"before\n{shared} after", 2: shared, 3: "short  text"})).collect()}
    assert rows == {1: "before after", 2: "", 3: "short text"}
