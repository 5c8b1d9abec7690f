"""Streams end with the batch jobs' results, also when stopped part-way and
restarted from their checkpoint with more files arriving in between."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paymart import jobs
from paymart.schemas import CURRENCIES, TRANSACTIONS
from paymart.sources import tables
from paymart.sources.warehouse import Warehouse
from paymart.streaming import incremental

PIECES = 6


def _pieces(spark, folder, table):
    """The table in file order, cut into PIECES consecutive slices."""
    src = tables.read_table(spark, folder, table).withColumn("__seq", F.monotonically_increasing_id())
    piece = F.ntile(PIECES).over(Window.orderBy("__seq"))
    return src.withColumn("__piece", piece)


def _run_in_two_parts(spark, folder, table, start):
    """Land the first half of the pieces, run, land the rest, run again."""
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="stream-")
    folders = incremental.StreamFolders(state)
    wh = Warehouse.fresh(spark, f"test_{table}")
    sliced = _pieces(spark, folder, table).cache()
    result = None
    for part in (range(1, PIECES // 2 + 1), range(PIECES // 2 + 1, PIECES + 1)):
        for p in part:
            sliced.where(F.col("__piece") == p).drop("__seq", "__piece").write.mode("append").parquet(landing)
        result = start(landing, wh, folders)
    return result


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_stream_global_metrics_equals_batch(spark, small_dir):
    cur = tables.currencies(spark, small_dir)
    got = _run_in_two_parts(
        spark, small_dir, "operations",
        lambda landing, wh, f: incremental.stream_global_metrics(spark, landing, cur, wh, f, files_per_batch=1),
    )
    _same(got, jobs.global_metrics(spark, small_dir))


def test_stream_distinct_operations(spark, odd_dir):
    got = _run_in_two_parts(
        spark, odd_dir, "operations",
        lambda landing, wh, f: incremental.stream_distinct_operations(
            spark, landing, f.root + "/distinct", f, files_per_batch=2
        ),
    )
    _same(got, tables.operations(spark, odd_dir).distinct())


def test_stream_hourly_turnover(spark, small_dir):
    got = _run_in_two_parts(
        spark, small_dir, "operations",
        lambda landing, wh, f: incremental.stream_hourly_turnover(spark, landing, wh, f, files_per_batch=2),
    )
    _same(got, incremental.hourly_turnover(tables.operations(spark, small_dir)))
    want = {
        (r[0], r[1]): r[2]
        for r in tables.operations(spark, small_dir)
        .where("status = 'done' AND account_number_from > 0 AND transaction_dt IS NOT NULL AND currency_code IS NOT NULL")
        .groupBy(F.date_format("transaction_dt", "yyyy-MM-dd HH").alias("h"), "currency_code")
        .count()
        .collect()
    }
    assert {(r[0].strftime("%Y-%m-%d %H"), r[2]): r[3] for r in got.collect()} == want


def test_stream_velocity_alerts(spark):
    # Made-up operations: 12 completed rows of one sender inside one
    # ten-minute window, arriving in two files, and 9 rows of another.
    import datetime as dt

    rows = [
        ("x", 5, 6, 420, "c", "done", "t", 1, dt.datetime(2022, 10, 2, 10, 20, 0) + dt.timedelta(seconds=40 * i))
        for i in range(12)
    ] + [("y", 7, 6, 420, "c", "done", "t", 1, dt.datetime(2022, 10, 2, 10, 20, 0)) for _ in range(9)]
    df = spark.createDataFrame(rows, TRANSACTIONS.schema)
    landing = tempfile.mkdtemp(prefix="landing-")
    df.limit(10).write.mode("append").parquet(landing)
    folders = incremental.StreamFolders(tempfile.mkdtemp(prefix="stream-"))
    wh = Warehouse.fresh(spark, "test_alerts")
    incremental.stream_velocity_alerts(spark, landing, wh, folders)
    df.exceptAll(df.limit(10)).write.mode("append").parquet(landing)
    got = incremental.stream_velocity_alerts(spark, landing, wh, folders).collect()
    assert [(r["sender"], r["window_start"], r["ops"]) for r in got] == [
        (5, dt.datetime(2022, 10, 2, 10, 20), 12)
    ]


@pytest.mark.parametrize("spec,table", [(TRANSACTIONS, "operation_lines"), (CURRENCIES, "currency_lines")])
def test_stream_lines_equal_batch_load(spark, small_dir, spec, table):
    schema = tables.read_table(spark, small_dir, table).schema
    got = _run_in_two_parts(
        spark, small_dir, table,
        lambda landing, wh, f: incremental.stream_lines(spark, landing, schema, spec, wh, f, files_per_batch=1),
    )
    want = jobs.load_operation_lines(spark, small_dir) if spec is TRANSACTIONS else jobs.load_currency_lines(spark, small_dir)
    _same(got, want)


def test_stream_survives_a_crash_inside_a_batch(spark, small_dir, monkeypatch):
    """A batch that dies after landing its partial aggregates is replayed on
    restart (same id, same rows) without doubling anything."""
    cur = tables.currencies(spark, small_dir)
    landing = tempfile.mkdtemp(prefix="landing-")
    folders = incremental.StreamFolders(tempfile.mkdtemp(prefix="stream-"))
    wh = Warehouse.fresh(spark, "test_crash")
    sliced = _pieces(spark, small_dir, "operations").cache()
    for p in range(1, PIECES + 1):
        sliced.where(F.col("__piece") == p).drop("__seq", "__piece").write.mode("append").parquet(landing)

    real_land = incremental._land_partials
    crashed = []

    def land_then_crash(part, batch_id, folder):
        days = real_land(part, batch_id, folder)
        if batch_id == 2 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("executor lost")
        return days

    monkeypatch.setattr(incremental, "_land_partials", land_then_crash)
    with pytest.raises(Exception):
        incremental.stream_global_metrics(spark, landing, cur, wh, folders, files_per_batch=1)
    assert crashed == [2]
    got = incremental.stream_global_metrics(spark, landing, cur, wh, folders, files_per_batch=1)
    _same(got, jobs.global_metrics(spark, small_dir))
