"""Raked weights and the documents drawn by them."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from corpus_rows import no_documents, odd_documents

from paymart.llm import jobs, mixing


def test_raked_weights_have_the_target_shares():
    rng = np.random.default_rng(0)
    cells = [((s, v), float(w)) for (s, v), w in zip([(s, v) for s in "abc" for v in "xy"], rng.integers(1, 1000, 6))]
    targets = [{"a": 0.5, "b": 0.3, "c": 0.2}, {"x": 0.6, "y": 0.4}]
    raked = mixing.rake(cells, targets)
    for i, target in enumerate(targets):
        for name, share in target.items():
            assert sum(w for (c, _), w in zip(cells, raked) if c[i] == name) == pytest.approx(share, abs=1e-4)
    # Scaling rows and columns keeps the cross ratios of the start.
    start = np.array([w for _, w in cells]).reshape(3, 2)
    kept = raked.reshape(3, 2)
    assert kept[0, 0] * kept[1, 1] / (kept[0, 1] * kept[1, 0]) == pytest.approx(start[0, 0] * start[1, 1] / (start[0, 1] * start[1, 0]))


def test_drawn_documents_come_near_the_targets(spark):
    rows = [(i, f"{'some' if i % 3 else 'other'} words of document {i} " * 5, "en" if i % 4 else "de", "big" if i % 10 else "small", 0) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    targets = {"source": {"big": 0.7, "small": 0.3}, "lang": {"en": 0.5, "de": 0.5}}
    mix = mixing.plan_mix(docs, targets, topics=2)
    drawn = mixing.sample_mix(docs, mix).collect()
    for kind, target in targets.items():
        words = Counter()
        for r in drawn:
            words[r[kind]] += len(r["text"].split())
        for name, share in target.items():
            assert words[name] / words.total() == pytest.approx(share, abs=0.06)
    assert drawn == mixing.sample_mix(docs, mix).collect()


def test_every_source_has_its_own_target(spark):
    sizes = {f"host{i}": 40 if i < 300 else 20 for i in range(400)}
    rows = [(j, f"words of page {j} here", "en" if j % 3 else "de", host, 0) for host, n in sizes.items() for j in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    named = {"host0": 0.001, "host399": 0.003}
    report = mixing.sample_mix(docs, mixing.plan_mix(docs, {"source": named}, topics=2), report=True)
    chance = {(r["source"], r["lang"], r["topic"]): r["chance"] for r in report.collect()}
    # The words of host399 weigh six times as much as those of host0, which has twice as many.
    both = [(chance["host399", v, t], chance["host0", v, t]) for s, v, t in chance if s == "host0" and ("host399", v, t) in chance]
    assert both and all(a / b == pytest.approx(6, rel=0.2) for a, b in both)


def test_most_of_a_corpus_stays(spark, mid_dir):
    n = spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    rows = jobs.mixed_documents(spark, mid_dir).collect()
    assert 0.5 * n < len(rows) < n
    assert all(0 < r["chance"] <= 1 for r in rows)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    kept = mixing.sample_mix(docs, mixing.plan_mix(docs))
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert 0 < len(rows) <= docs.count()
    assert all(r["_drawn"] == "kept" for r in rows)
    nothing = no_documents(spark)
    assert mixing.sample_mix(nothing, mixing.plan_mix(nothing)).count() == 0


def test_null_sources_are_a_group_of_their_own(spark):
    rows = [(i, "the same words", lang, source, 0) for i, (source, lang) in enumerate([(None, "en"), ("None", "en"), ("None", None), ("web", "en")] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mix = mixing.plan_mix(docs, {"source": {None: 0.2, "None": 0.4, "web": 0.4}}, topics=2)
    assert mix.gap < 1e-4
    assert {v for v, _ in mix.factors} == {"en", None}
    chance = {(r["source"], r["lang"]): r["chance"] for r in mixing.sample_mix(docs, mix, report=True).collect()}
    assert chance[None, "en"] == pytest.approx(chance["web", "en"] / 2, rel=1e-3)


def test_targets_that_cannot_hold_are_reported(spark):
    """Each source has one language, so their shares can't differ."""
    rows = [(i, "some words", *(("en", "a") if i % 2 else ("de", "b")), 0) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    with pytest.warns(UserWarning, match="can't all be met"):
        mix = mixing.plan_mix(docs, {"source": {"a": 0.7, "b": 0.3}, "lang": {"en": 0.5, "de": 0.5}}, topics=2)
    assert mix.gap == pytest.approx(0.2, abs=0.01)
