"""The best matches against BM25 scores of all documents."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from corpus_rows import documents, no_documents, odd_documents
from pyspark.sql import functions as F

from paymart.llm import jobs, search


def words(text: str | None) -> list[str]:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()


def plain_search(rows: list[tuple], k: int = 10) -> dict[tuple, tuple]:
    """{(query, rank): (document, score)} with the documents whose id 50 divides as queries."""
    counts = [Counter(words(t)) for _, t in rows]
    mean = sum(sum(c.values()) for c in counts) / len(rows)
    having = Counter(w for c in counts for w in c)
    queries = defaultdict(set)
    for (i, _), c in zip(rows, counts):
        if i is not None and i % 50 == 0:
            queries[i] |= set(c)
    out = {}
    for q, asked in queries.items():
        found = []
        for (i, _), c in zip(rows, counts):
            norm = search.K1 * (1 - search.B + search.B * sum(c.values()) / mean)
            score = sum(math.log(1 + (len(rows) - having[w] + 0.5) / (having[w] + 0.5)) * c[w] * (search.K1 + 1) / (c[w] + norm) for w in asked if w in c)
            if score > 0:
                found.append((-round(score, 9), i is None, i or 0))
        out |= {(q, rank): (None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(found)[:k], 1)}
    return out


def check(found, want):
    rows = found.collect()
    got = {(r["query_id"], r["rank"]): (r["doc_id"], r["score"]) for r in rows}
    assert len(got) == len(rows)
    assert got.keys() == want.keys()
    for key, (doc, score) in want.items():
        assert got[key][1] == pytest.approx(score, abs=1e-6), key
        ties = {d for (q, _), (d, s) in want.items() if q == key[0] and abs(s - score) < 1e-6}
        assert got[key][0] == doc or got[key][0] in ties, key


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_search_of_a_corpus(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
    check(jobs.similar_documents(spark, path), plain_search(rows))


def test_many_small_shards_and_blocks(spark, monkeypatch):
    draw = random.Random(2)
    rows = [(i, " ".join(f"w{int(draw.paretovariate(0.6)) % 400}" for _ in range(draw.randint(0, 60)))) for i in range(900)]
    monkeypatch.setattr(search, "SHARD_WORDS", 4000)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 7)
    check(search.top_documents(documents(spark, rows), F.col("doc_id") % 50 == 0), plain_search(rows))


def test_skipped_blocks_hold_no_better_document():
    import pyarrow as pa

    texts = pa.array(["rare common"] + ["common"] * 5000 + ["rare rare common"])
    shard = search.Shard(texts, 1.0)
    ids = {w: int(shard.words[i]) for w in ("rare", "common") for i in range(2) if (shard.entries[i + 1] - shard.entries[i] > 2) == (w == "common")}
    import numpy as np

    order = np.argsort([ids["rare"], ids["common"]])
    found = shard.best(np.array([ids["rare"], ids["common"]])[order], np.array([8.0, 0.01])[order], np.arange(5002), 2)
    assert {d for d, _ in found} == {0, 5001}


def test_blocks_below_the_best_documents_are_not_scored(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(search, "COMMON_WORDS", 1)
    shard = search.Shard(pa.array(["Rare common"] * 10 + ["common"] * 5000), 1.0)
    rare = int(np.argmin(np.diff(shard.entries)))
    others = np.setdiff1d(np.arange(shard.n_blocks), np.flatnonzero(shard.texts < 10) // search.BLOCK_DOCS)
    shard.rough[others] = np.nan
    found = shard.best(shard.words[[rare, 1 - rare]], np.array([1.0, 1.2]), np.arange(5010), 10)
    assert len(others) > 70 and [d for d, _ in found] == list(range(10))
    assert found[0][1] == pytest.approx(2.2 * 2.2 / (1 + search.K1 * (1 - search.B + search.B * 2)))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    every = search.top_documents(docs, F.lit(True), 3).collect()
    assert {r["query_id"] for r in every} == {1, 5, 6, 7, -8, None}
    assert search.top_documents(no_documents(spark), F.lit(True)).count() == 0


def test_shards_and_queries_meet_without_copies(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_WORDS", 20)
    found = search.top_documents(documents(spark, [(i, f"one two w{i}") for i in range(60)]), F.col("doc_id") % 50 == 0)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "sequence(" not in plan
