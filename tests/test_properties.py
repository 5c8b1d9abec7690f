"""Results do not depend on the session time zone or the input partitioning,
and plans read only what they need."""

from __future__ import annotations

import datetime as dt

import pytest

from paymart import jobs
from paymart.operators import metrics, reports
from paymart.plans import daily
from paymart.schemas import TRANSACTIONS
from paymart.sources import tables
from paymart.sources.warehouse import Warehouse
from paymart.streaming import incremental


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


ZONE_SENSITIVE = [
    ("global_metrics", jobs.global_metrics),
    ("velocity_bursts", jobs.velocity_bursts),
    ("hourly_profile", jobs.hourly_profile),
    ("turnover_rolling_7d", jobs.turnover_rolling_7d),
]


@pytest.mark.parametrize("name,job", ZONE_SENSITIVE, ids=[n for n, _ in ZONE_SENSITIVE])
def test_results_ignore_session_time_zone(spark, small_dir, name, job):
    base = _rows(job(spark, small_dir))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kathmandu"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _rows(job(spark, small_dir)) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_hourly_windows_ignore_time_zone(spark, small_dir):
    ops = tables.operations(spark, small_dir)
    base = _rows(incremental.hourly_turnover(ops))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert _rows(incremental.hourly_turnover(ops)) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_results_ignore_input_partitioning(spark, small_dir, parts):
    ops = tables.operations(spark, small_dir)
    cur = tables.currencies(spark, small_dir)
    base = _rows(metrics.global_metrics(ops, cur))
    assert _rows(metrics.global_metrics(ops.repartition(parts), cur.repartition(parts))) == base
    assert _rows(reports.hot_sender_share(ops.repartition(parts))) == _rows(reports.hot_sender_share(ops))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_extract_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(jobs.filter_day(spark, small_dir))
    assert "PushedFilters: [IsNotNull(transaction_dt), GreaterThanOrEqual(transaction_dt" in plan


def test_mart_day_reads_one_staging_partition(spark, small_dir):
    wh = Warehouse.fresh(spark, "test_prune")
    daily.create_tables(wh)
    daily.import_days(wh, tables.operations(spark, small_dir), TRANSACTIONS, dt.date(2022, 10, 8), dt.date(2022, 10, 10))
    scan = wh.scan(TRANSACTIONS.name, dt.date(2022, 10, 9))
    plan = _plan(scan)
    assert "PartitionFilters" in plan and "2022-10-09" in plan
    assert scan.inputFiles() and all("p_day=2022-10-09" in f for f in scan.inputFiles())


@pytest.mark.parametrize(
    "job",
    [jobs.global_metrics, jobs.sender_daily_activity, jobs.account_pair_flows, jobs.unconverted_operations],
)
def test_rate_side_is_broadcast_and_no_python_runs(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
