"""Shared beginnings of conversations against a trie built conversation by conversation."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from paymart.llm import dialogues

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """conversations: id -> list of (role, text)."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(i)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, m in members.items()
    )


def nodes(result):
    return sorted(tuple(r) for r in result.collect())


@pytest.mark.parametrize("seed, block", [(1, 10**6), (2, 1), (3, 30), (4, 1)])
def test_made_up_conversations(spark, seed, block):
    """Few different turns, so that beginnings, whole conversations and ends in between are shared."""
    draw = random.Random(seed)
    turns = [("user", "a"), ("user", "bb"), ("assistant", ""), ("system", "long text " * 3)]
    conversations = {i: [draw.choice(turns[: draw.choice([1, 4])]) for _ in range(draw.choice([0, 1, 3, 3, 7]))] for i in range(-20, 400)}
    conversations |= {i: [turns[3]] * 5 for i in range(1000, 1300)}  # a third are the same
    rows = [(i, n, *t) for i, c in conversations.items() for n, t in enumerate(c)]
    paths = dialogues.conversation_paths(spark.createDataFrame(rows, SCHEMA))
    empty = spark.createDataFrame([(i, []) for i, c in conversations.items() if not c], "conv_id long, path array<string>")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled"), spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        assert nodes(dialogues.shared_beginnings(paths.union(empty), block)) == plain_trie(conversations)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[0])
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before[1])


def test_odd_rows(spark):
    long = "x" * 100_000
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 5, "user", long), (2, 3, "", ""), (2, None, "user", "first"), (None, 0, "user", "lost"), (3, None, None, None), (4, 1, "user", "a:b"), (5, 1, "user:a", "b")]
    want = {1: [("user", "first"), ("", ""), ("user", long)], 2: [("user", "first"), ("", "")], 3: [("", "")], 4: [("user", "a:b")], 5: [("user:a", "b")]}
    turns = spark.createDataFrame([(*r, "kept", 1) for r in rows], SCHEMA + ", path string, depth int")
    assert nodes(dialogues.shared_beginnings(dialogues.conversation_paths(turns))) == plain_trie(want)


def test_equal_turns_of_one_number(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, 0, "user", "b"), (3, 0, "user", "b"), (3, 0, "user", "a")]
    found = nodes(dialogues.shared_beginnings(dialogues.conversation_paths(spark.createDataFrame(rows, SCHEMA))))
    assert len(found) in (4, 5)  # 2 and 3 are the same whatever the order of their rows
    assert [n for n in found if n[1] == 2 and n[3] == 2]


def test_no_conversations(spark):
    assert dialogues.shared_beginnings(dialogues.conversation_paths(spark.createDataFrame([], SCHEMA))).count() == 0
