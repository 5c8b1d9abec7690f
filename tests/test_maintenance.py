"""Compaction, purge, clustered rewrite and the current-state table against
DuckDB statements and their stated laws."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from support import assert_same_rows, duck
from pyspark.sql import functions as F

from paymart import jobs, workspace
from paymart.plans import daily, history, maintenance
from paymart.schemas import TRANSACTIONS
from paymart.sources import tables
from paymart.sources.warehouse import Warehouse


def _compaction_sql(as_of: dt.date) -> str:
    y, m = as_of.year, as_of.month
    return f"""
    WITH d AS (SELECT CAST(transaction_dt AS DATE) AS day FROM operations WHERE transaction_dt IS NOT NULL),
    t AS (
      SELECT day, CASE WHEN {y} - year(day) >= 2 THEN 'year'
                       WHEN ({12 * y + m}) - (12 * year(day) + month(day)) >= 3 THEN 'month' ELSE 'day' END AS tier
      FROM d
    )
    SELECT tier, CAST(CASE tier WHEN 'year' THEN date_trunc('year', day) WHEN 'month' THEN date_trunc('month', day)
                      ELSE day END AS DATE) AS period,
           count(DISTINCT day) AS days, count(*) AS row_count
    FROM t GROUP BY 1, 2
    """


@pytest.mark.parametrize("as_of", [dt.date(2022, 12, 15), dt.date(2023, 1, 15), dt.date(2025, 3, 1)])
def test_compaction_matches_duckdb(spark, odd_dir, as_of):
    got = jobs.compact_calendar(spark, odd_dir, as_of)
    rel = duck(odd_dir).sql(_compaction_sql(as_of))
    assert_same_rows(got, rel.fetchall(), rel.columns)


def test_compacted_copy_holds_every_row_once(spark, odd_dir):
    folder = workspace.new_run_dir(spark, "test-compact")
    ops = tables.operations(spark, odd_dir)
    maintenance.compact_calendar(ops, TRANSACTIONS, dt.date(2023, 1, 15), folder)
    copy = spark.read.parquet(folder).select(*TRANSACTIONS.columns)
    timed = ops.where(F.col("transaction_dt").isNotNull())
    assert copy.exceptAll(timed).count() == 0 and timed.exceptAll(copy).count() == 0


def test_purge_removes_only_the_range(spark, small_dir):
    wh = Warehouse.fresh(spark, "test_purge")
    daily.create_tables(wh)
    daily.import_days(wh, tables.operations(spark, small_dir), TRANSACTIONS, dt.date(2022, 9, 24), dt.date(2022, 10, 31))
    before = {r[0]: r[1] for r in maintenance.day_counts(wh, TRANSACTIONS.name).collect()}
    tabs = [TRANSACTIONS.name, daily.rejects_table(TRANSACTIONS)]
    first, last = dt.date(2022, 10, 10), dt.date(2022, 10, 12)
    for _ in range(2):
        maintenance.purge_days(wh, tabs, first, last)
        after = {r[0]: r[1] for r in maintenance.day_counts(wh, TRANSACTIONS.name).collect()}
        assert after == {d: n for d, n in before.items() if not first <= d <= last}
    assert wh.scan(daily.rejects_table(TRANSACTIONS), first, last).count() == 0
    maintenance.purge_days(wh, tabs, dt.date(2030, 1, 1), dt.date(2030, 1, 2))
    assert {r[0]: r[1] for r in maintenance.day_counts(wh, TRANSACTIONS.name).collect()} == after


def test_clustered_rewrite_keeps_rows_and_sorts_files(spark, odd_dir):
    wh = Warehouse.fresh(spark, "test_cluster")
    daily.create_tables(wh)
    daily.import_days(wh, tables.operations(spark, odd_dir), TRANSACTIONS, dt.date(2022, 9, 24), dt.date(2022, 10, 31))
    before = wh.scan(TRANSACTIONS.name).collect()
    maintenance.cluster_layout(wh, TRANSACTIONS)
    after = wh.scan(TRANSACTIONS.name)
    assert sorted(map(tuple, after.collect()), key=repr) == sorted(map(tuple, before), key=repr)
    report = maintenance.files_sorted(wh, TRANSACTIONS).collect()
    assert report and all(r["files_sorted"] for r in report)


CURRENT_STATE_SQL = """
WITH v AS (SELECT DISTINCT * FROM operations WHERE operation_id IS NOT NULL),
l AS (SELECT *, max(transaction_dt) OVER (PARTITION BY operation_id) AS lt,
             count(*) OVER (PARTITION BY operation_id) AS versions FROM v),
x AS (SELECT * FROM l WHERE lt IS NULL OR transaction_dt = lt)
SELECT operation_id,
  CASE WHEN count(DISTINCT coalesce(CAST(account_number_from AS VARCHAR), '<n>')) = 1 THEN any_value(account_number_from) END,
  CASE WHEN count(DISTINCT coalesce(CAST(account_number_to AS VARCHAR), '<n>')) = 1 THEN any_value(account_number_to) END,
  CASE WHEN count(DISTINCT coalesce(CAST(currency_code AS VARCHAR), '<n>')) = 1 THEN any_value(currency_code) END,
  CASE WHEN count(DISTINCT coalesce('v' || country, '<n>')) = 1 THEN any_value(country) END,
  CASE WHEN count(DISTINCT coalesce('v' || status, '<n>')) = 1 THEN any_value(status) END,
  CASE WHEN count(DISTINCT coalesce('v' || transaction_type, '<n>')) = 1 THEN any_value(transaction_type) END,
  CASE WHEN count(DISTINCT coalesce(CAST(amount AS VARCHAR), '<n>')) = 1 THEN any_value(amount) END,
  CASE WHEN count(DISTINCT coalesce(CAST(transaction_dt AS VARCHAR), '<n>')) = 1 THEN any_value(transaction_dt) END,
  count(DISTINCT coalesce(CAST(account_number_from AS VARCHAR), '<n>')) > 1
  OR count(DISTINCT coalesce(CAST(account_number_to AS VARCHAR), '<n>')) > 1
  OR count(DISTINCT coalesce(CAST(currency_code AS VARCHAR), '<n>')) > 1
  OR count(DISTINCT coalesce('v' || country, '<n>')) > 1
  OR count(DISTINCT coalesce('v' || status, '<n>')) > 1
  OR count(DISTINCT coalesce('v' || transaction_type, '<n>')) > 1
  OR count(DISTINCT coalesce(CAST(amount AS VARCHAR), '<n>')) > 1
  OR count(DISTINCT coalesce(CAST(transaction_dt AS VARCHAR), '<n>')) > 1 AS conflict,
  any_value(versions) AS versions
FROM x GROUP BY operation_id
"""


def test_current_state_matches_duckdb_and_merge_order(spark, odd_dir):
    got = jobs.current_operation_state(spark, odd_dir)
    rel = duck(odd_dir).sql(CURRENT_STATE_SQL)
    want = rel.fetchall()
    # any_value() picks one of the equal values, so only agreeing columns are compared.
    assert_same_rows(got, want, got.columns)
    ops = tables.operations(spark, odd_dir).withColumn("d", F.col("transaction_dt").cast("date"))
    days = [r[0] for r in ops.select("d").distinct().collect()]
    random.Random(3).shuffle(days)
    wh = Warehouse.fresh(spark, "test_state")
    for d in days + days[:3]:
        part = ops.where(F.col("d").eqNullSafe(F.lit(d))).drop("d")
        history.merge_operations(wh, part)
    one_by_one = history.current_state(wh)
    assert sorted(map(tuple, one_by_one.collect()), key=repr) == sorted(map(tuple, got.collect()), key=repr)


def test_current_state_keeps_conflicts_and_untouched_days(spark):
    # Made-up versions of two operations.
    at = lambda day, hour=1: dt.datetime(2022, 10, day, hour)
    row = lambda i, status, t, amount=1: (i, 1, 2, 420, "c", status, "t", amount, t)
    wh = Warehouse.fresh(spark, "test_state_conflict")
    merges = [
        [row("a", "pending", at(2)), row("b", "done", at(1))],
        [row("a", "done", at(2)), row("a", "new", None)],
        [row("a", None, at(2))],
        [row("a", "late", at(1))],
    ]
    for rows in [*merges, merges[1]]:
        history.merge_operations(wh, spark.createDataFrame(rows, TRANSACTIONS.schema))
    got = {r["operation_id"]: (r["status"], r["amount"], r["transaction_dt"], r["conflict"], r["versions"]) for r in history.current_state(wh).collect()}
    assert got == {"a": (None, 1, at(2), True, 5), "b": ("done", 1, at(1), False, 1)}
    history.merge_operations(wh, spark.createDataFrame([row("a", "final", at(3))], TRANSACTIONS.schema))
    got = {r["operation_id"]: (r["status"], r["conflict"], r["versions"]) for r in history.current_state(wh).collect()}
    assert got == {"a": ("final", False, 6), "b": ("done", False, 1)}
    assert wh.scan(history.STATE).where("p_day = DATE'2022-10-02'").count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_status_history_matches_duckdb(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = jobs.operation_status_history(spark, path)
    assert_same_rows(got, duck(path).sql(history.STATUS_HISTORY_SQL).fetchall(), got.columns)


def test_status_history_of_any_merge_order(spark, odd_dir):
    arrivals = tables.read_table(spark, odd_dir, "operation_arrivals")
    hour = F.pmod(F.hash("arrival_id"), F.lit(4))
    wh = Warehouse.fresh(spark, "test_history")
    for part in (2, 0, 3, 1, 0):
        history.merge_statuses(wh, arrivals.where(hour == part))
    want = jobs.operation_status_history(spark, odd_dir).collect()
    assert sorted(map(tuple, history.status_periods(wh).collect()), key=repr) == sorted(map(tuple, want), key=repr)


def test_compacted_copy_rewrites_only_what_changed(spark, odd_dir):
    ops = spark.read.parquet(f"{odd_dir}/operations.parquet")
    timed = ops.where("transaction_dt is not null")
    copy = maintenance.CompactedCopy(spark, workspace.new_run_dir(spark, "test-copy"))

    def written_by(run: int) -> set:
        return {(r["tier"], str(r["period"])) for r in copy.record().where(F.col("run") == run).collect()}

    def holds(rows) -> bool:
        kept = copy.read().select(*rows.columns)
        return kept.exceptAll(rows).isEmpty() and rows.exceptAll(kept).isEmpty()

    first = copy.update(ops, dt.date(2022, 12, 31))
    assert ("month", "2022-09-01") in written_by(first) and holds(timed)
    assert written_by(copy.update(ops, dt.date(2022, 12, 31))) == set()
    # October is three months back from the next day on; September is stored as a month already.
    assert written_by(copy.update(ops, dt.date(2023, 1, 1))) == {("month", "2022-10-01")}
    assert holds(timed)
    # A repeated row changes its period, whatever the row holds.
    late = ops.unionByName(timed.where("transaction_dt < '2022-10-01'").limit(1))
    assert written_by(copy.update(late, dt.date(2023, 1, 2))) == {("month", "2022-09-01")}
    assert copy.read().count() == timed.count() + 1


def test_compacted_copy_after_a_stopped_run(spark, odd_dir, monkeypatch):
    ops = spark.read.parquet(f"{odd_dir}/operations.parquet")
    copy = maintenance.CompactedCopy(spark, workspace.new_run_dir(spark, "test-copy"))
    copy.update(ops, dt.date(2022, 12, 31))
    before = copy.record().collect()
    write = maintenance._write_periods

    def stops(*args):
        write(*args)
        raise RuntimeError("stopped before the record")

    monkeypatch.setattr(maintenance, "_write_periods", stops)
    with pytest.raises(RuntimeError):
        copy.update(ops, dt.date(2023, 1, 1))
    assert copy.record().collect() == before
    monkeypatch.undo()
    copy.update(ops, dt.date(2023, 1, 1))
    assert copy.read().count() == ops.where("transaction_dt is not null").count()
    copy.update(ops.limit(0), dt.date(2023, 1, 1))
    assert copy.read().count() == 0


def test_versions_and_states_shuffle_whole_rows_once(spark, small_dir, monkeypatch):
    def exchanges(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    rows = tables.operations(spark, small_dir).withColumn("p_day", F.col("transaction_dt").cast("date"))
    sizes = {r["p_day"]: r["count"] for r in rows.groupBy("p_day").count().collect()}
    for most in (max(sizes.values()), 5):
        monkeypatch.setattr(history.layout, "ROWS_PER_FILE", most)
        found = history.distinct_by_file(rows, sizes)
        assert exchanges(found) == 1
        assert found.count() == rows.distinct().count()
    versions = rows.selectExpr(*TRANSACTIONS.columns, "false AS conflict", "1 AS n", "CAST(NULL AS ARRAY<STRUCT<day: DATE, n: BIGINT>>) AS days")
    assert exchanges(history.latest_states(versions)) == 1
