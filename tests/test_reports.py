"""Reports over operations, quotes and the mart against DuckDB statements of
the same rules, on the small data folder and on the folder of odd rows."""

from __future__ import annotations

import pytest
from support import assert_same_rows, duck

from paymart import jobs
from paymart.operators import mart_reports as mr
from paymart.operators import reports as r


def test_top_senders_plan_limits_groups_before_shuffle(spark, small_dir):
    plan = jobs.top_senders_daily(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_mart_day_diff_matches_duckdb(spark, small_dir):
    """A stored mart built from altered operations, plus a row for a day that
    staging does not hold, against the mart of the unaltered operations."""
    import datetime as dt

    import pyarrow as pa

    from paymart.operators.metrics import global_metrics
    from paymart.sources import tables

    ops = tables.operations(spark, small_dir)
    cur = tables.currencies(spark, small_dir)
    altered = ops.where("transaction_dt < '2022-10-05' OR transaction_dt >= '2022-10-06'").selectExpr(
        "operation_id", "account_number_from", "account_number_to", "currency_code", "country", "status",
        "transaction_type",
        "CASE WHEN day(transaction_dt) = 10 THEN amount + 1 ELSE amount END AS amount", "transaction_dt",
    )
    gone = spark.createDataFrame(
        [(1, dt.datetime(2022, 9, 1), 420, None, 3, None, 2)],
        "id BIGINT, date_update TIMESTAMP_NTZ, currency_from BIGINT, amount_total BIGINT, cnt_transactions BIGINT, "
        "avg_transactions_per_account DECIMAL(9,3), cnt_accounts_make_transactions BIGINT",
    )
    stored = global_metrics(altered, cur).unionByName(gone)
    got = mr.mart_day_diff(stored, ops, cur)
    con = duck(small_dir)
    con.register("stored_mart", pa.Table.from_pylist([r.asDict() for r in stored.collect()]))
    rel = con.sql(mr.MART_DAY_DIFF_SQL)
    want = rel.fetchall()
    assert got.columns == rel.columns
    assert {w[2] for w in want} == {"added", "removed", "changed"}
    assert_same_rows(got, want, rel.columns)


def test_mart_day_diff_of_equal_marts_is_empty(spark, small_dir):
    ops = jobs.tables.operations(spark, small_dir)
    cur = jobs.tables.currencies(spark, small_dir)
    assert mr.mart_day_diff(jobs.global_metrics(spark, small_dir), ops, cur).count() == 0
