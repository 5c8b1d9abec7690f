"""Collocations against counts of every phrase, and summaries that lose no frequent key."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import documents, no_documents, odd_documents

from paymart.llm import jobs, phrases

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").translate(CAPITALS)):
            own = re.findall(r"[^ \t]+", piece)
            words[lang] += len(own)
            counts[lang].update(tuple(own[i : i + n]) for n in range(1, 5) for i in range(len(own) - n + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = set()
        for p, a in candidates.items():
            hidden |= {p[i : i + n] for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * f[p[i : i + n]]}
        scored = []
        for p, a in candidates.items():
            if p not in hidden:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_collocations_of_a_corpus(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{path}/documents.parquet").select("lang", "text").collect()
    want = plain_collocations(rows, 30, 2000)
    assert len(want) > 50
    assert sorted(map(tuple, jobs.word_collocations(spark, path).collect())) == want


def test_many_partitions_and_small_summaries(spark):
    draw = random.Random(3)
    words = ["The", "the", "quick", "fox", "é", "a.b", "x\ty", "end.", "one,", "漢字", "\n", "  "]
    docs = documents(spark, {i: " ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randint(0, 60))) for i in range(600)}).repartition(5)
    want = plain_collocations([(r["lang"], r["text"]) for r in docs.collect()], 7, 40)
    assert len(want) == 40
    found = phrases.collocations(docs, 7, 40, part_occurrences=500, held=300)
    assert sorted(map(tuple, found.collect())) == want


def test_summaries_keep_every_frequent_key():
    draw = np.random.default_rng(8)
    keys = np.concatenate([np.repeat(np.arange(50), draw.integers(25, 40, 50)), draw.integers(50, 2**32 - 1, 3_000_000)]).astype(np.uint32)
    draw.shuffle(keys)
    summary = phrases.Summary(len(keys), 30)
    for part in np.array_split(keys, 40):
        summary.add(part, 1)
    own, times = np.unique(keys, return_counts=True)
    kept = summary.frequent()
    assert summary.lost > 0 and len(summary.keys) <= summary.capacity
    assert set(own[times >= 30].tolist()) <= set(kept.tolist())


def test_odd_rows(spark):
    docs = odd_documents(spark)
    want = plain_collocations([(r["lang"], r["text"]) for r in docs.collect()], 2, 100)
    assert sorted(map(tuple, phrases.collocations(docs, 2, 100).collect())) == want
    assert phrases.collocations(no_documents(spark)).count() == 0
