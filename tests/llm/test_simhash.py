"""Fingerprints bit by bit, and groups against all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from corpus_rows import documents, no_documents, odd_documents

from paymart.llm import jobs, simhash


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], most_bits: int = 4) -> list[int]:
    """The number of the first member of each one's group, over all pairs."""
    root = list(range(len(prints)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= most_bits:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_groups_of_a_corpus(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
    prints = [plain_fingerprint(r["text"]) for r in rows]
    groups = plain_groups(prints)
    ids: dict[int, list[int]] = {}
    for r, g in zip(rows, groups):
        ids.setdefault(g, []).extend([] if r["doc_id"] is None else [r["doc_id"]])
    want = sorted(((r["doc_id"], f"{p:016x}", min(ids[g], default=None)) for r, p, g in zip(rows, prints, groups)), key=repr)
    assert sorted(map(tuple, jobs.simhash_groups(spark, path).collect()), key=repr) == want


@pytest.mark.parametrize(("most_bits", "segments", "crowd"), [(4, 3, 2000), (4, 3, 3), (3, 4, 3), (0, 1, 5), (5, 2, 2000)])
def test_links_of_chosen_fingerprints(spark, most_bits, segments, crowd):
    draw = random.Random(most_bits * 10 + segments)
    values = {0, 2**64 - 1}
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(9):
            values.add(value)
            value ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6)))
    values = sorted(v - (v >> 63 << 64) for v in values)
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "print long"), most_bits, segments, crowd)
    roots = {r["node"]: r["root"] for r in simhash.connected(found).collect()}
    want = plain_groups([v % 2**64 for v in values], most_bits)
    assert [roots.get(v, v) for v in values] == [min(u for u, g in zip(values, want) if g == w) for w in want]


def test_one_of_each_group_stays(spark):
    text = "one two three four five six seven eight nine ten"
    docs = documents(spark, [(4, text), (2, text), (2, text), (None, text), (9, "quite different words stand in this one here"), (None, None), (None, None)])
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in simhash.keep_one_per_group(docs).collect()) == [(0, ""), (2, text), (9, "quite different words stand in this one here")]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    # The five texts without words are one group; the smallest id of it stays.
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in rows) == [(False, i) for i in (-8, 1, 1, 2, 5, 6, 7)] + [(True, 0)]
    assert all(r["_id"] == r["simhash"] == "kept" for r in rows)
    assert simhash.near_duplicate_groups(docs).count() == docs.count()
    assert simhash.keep_one_per_group(no_documents(spark)).count() == 0


def test_a_large_corpus_gets_wider_segments():
    assert [simhash.fitting_segments(n) for n in (0, 1_000_000, 10**9)] == [3, 3, 2]
