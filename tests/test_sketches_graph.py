"""Approximate answers within their bounds, bursts, components and PageRank,
each against a brute-force computation in Python over the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from paymart import jobs
from paymart.operators import graph, reports, sketches
from paymart.sources import tables


def counted(spark, folder):
    ops = tables.operations(spark, folder)
    return [
        r
        for r in ops.collect()
        if r["status"] == "done" and r["account_number_from"] is not None and r["account_number_from"] > 0
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_distinct_within_five_percent(spark, request, folder):
    data = request.getfixturevalue(folder)
    exact = collections.defaultdict(set)
    ops = collections.Counter()
    for r in counted(spark, data):
        if r["transaction_dt"] is not None and r["currency_code"] is not None:
            key = (r["transaction_dt"].date(), r["currency_code"])
            exact[key].add(r["account_number_from"])
            ops[key] += 1
    got = {(r["day"], r["currency_code"]): r for r in jobs.approx_distinct_senders(spark, data).collect()}
    assert set(got) == set(exact)
    for key, senders in exact.items():
        assert got[key]["ops"] == ops[key]
        assert abs(got[key]["approx_senders"] - len(senders)) <= 0.05 * len(senders)


def test_quantiles_within_rank_error(spark, small_dir):
    groups = collections.defaultdict(list)
    for r in counted(spark, small_dir):
        if r["currency_code"] is not None and r["amount"] is not None:
            groups[r["currency_code"]].append(r["amount"])
    for row in jobs.amount_quantiles_approx(spark, small_dir).collect():
        values = sorted(groups[row["currency_code"]])
        n = len(values)
        assert row["ops"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_heavy_hitters_meet_guarantees(spark, small_dir):
    per_day = collections.defaultdict(collections.Counter)
    for r in counted(spark, small_dir):
        if r["transaction_dt"] is not None:
            per_day[r["transaction_dt"].date()][r["account_number_from"]] += 1
    got = {(r["day"], r["sender"]): r for r in jobs.heavy_hitter_senders(spark, small_dir).collect()}
    for day, c in per_day.items():
        total = sum(c.values())
        for sender, n in c.items():
            if n >= 0.01 * total:
                assert (day, sender) in got
            if n < 0.005 * total:
                assert (day, sender) not in got
    for (day, sender), r in got.items():
        assert r["day_ops"] == sum(per_day[day].values())
        assert abs(r["est_ops"] - per_day[day][sender]) <= 0.001 * r["day_ops"]


def test_stratified_sample_bounds(spark, mid_dir):
    ops = tables.operations(spark, mid_dir)
    sizes = {r[0]: r[1] for r in ops.groupBy("currency_code").count().collect()}
    sample = sketches.stratified_sample(ops, seed=7)
    kept = {r[0]: r[1] for r in sample.groupBy("currency_code").count().collect()}
    for key, n in sizes.items():
        k = kept.get(key, 0)
        if n < 100:
            assert k == n
        else:
            assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 3
    # Sampled rows are input rows, never more copies than the input holds.
    assert sample.exceptAll(ops).count() == 0
    # The seed alone chooses them, however the join arranges the rows.
    usual = sorted(map(str, sample.collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(map(str, sketches.stratified_sample(ops, seed=7).collect())) == usual
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not sketches.stratified_sample(ops, seed=8).exceptAll(sample).isEmpty()


def test_velocity_bursts_brute_force(spark):
    # Made-up operations: one sender with a dense run across an hour boundary,
    # repeated rows, fractions of a second, and senders that never qualify.
    base = dt.datetime(2022, 10, 3, 9, 55, 0)
    rows = []
    for i in range(12):
        rows.append(("a", 7, 8, 420, "x", "done", "t", 1, base + dt.timedelta(seconds=50 * i, microseconds=250)))
    rows.append(("a", 7, 8, 420, "x", "done", "t", 1, base + dt.timedelta(seconds=50)))
    rows.append(("b", 7, 8, 420, "x", "Done", "t", 1, base))
    for i in range(9):
        rows.append(("c", 9, 8, 420, "x", "done", "t", 1, base + dt.timedelta(minutes=i)))
    rows.append(("d", 0, 8, 420, "x", "done", "t", 1, base))
    schema = (
        "operation_id string, account_number_from bigint, account_number_to bigint, currency_code bigint, "
        "country string, status string, transaction_type string, amount bigint, transaction_dt timestamp_ntz"
    )
    ops = spark.createDataFrame(rows, schema)
    got = {r["sender"]: (r["max_ops"], r["burst_start"], r["bursts"]) for r in reports.velocity_bursts(ops).collect()}
    by_sender = collections.defaultdict(list)
    for r in rows:
        if r[5] == "done" and r[1] > 0:
            by_sender[r[1]].append(r[8])
    want = {}
    for s, ts in by_sender.items():
        counts = [(sum(1 for u in ts if t <= u < t + dt.timedelta(minutes=10)), t) for t in ts]
        best = max(c for c, _ in counts)
        if best >= 10:
            start = min(t for c, t in counts if c == best)
            want[s] = (best, start, sum(1 for c, _ in counts if c >= 10))
    assert got == want


def _brute_components(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def _links(spark, folder):
    return [
        (r["account_number_from"], r["account_number_to"])
        for r in counted(spark, folder)
        if r["account_number_to"] is not None and r["account_number_to"] > 0
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_components_brute_force(spark, request, folder):
    data = request.getfixturevalue(folder)
    want = _brute_components(_links(spark, data))
    got = {r["account"]: (r["component"], r["size"]) for r in jobs.account_components(spark, data).collect()}
    assert got == want


def test_pagerank_fixed_point(spark, small_dir):
    edges = {(s, r) for s, r in _links(spark, small_dir) if s != r}
    nodes = sorted({x for e in edges for x in e})
    n = len(nodes)
    out = collections.defaultdict(list)
    for s, r in edges:
        out[s].append(r)
    pr = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dangling = sum(pr[v] for v in nodes if not out[v])
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for s, targets in out.items():
            for r in targets:
                new[r] += 0.85 * pr[s] / len(targets)
        done = max(abs(new[v] - pr[v]) for v in nodes) < 1e-15
        pr = new
        if done:
            break
    got = {r["account"]: r["pagerank"] for r in graph.pagerank(tables.operations(spark, small_dir)).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-6
    for v in nodes:
        assert abs(got[v] - pr[v]) <= 1e-3 * pr[v]
