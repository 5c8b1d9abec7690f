"""Staging after loads of export lines: no row is lost, none that was replaced stays."""

from __future__ import annotations

import datetime as dt

import pytest
from support import assert_same_rows, duck
from pyspark.sql import functions as F

from paymart import jobs
from paymart.operators.reports import LATE_OPERATIONS_SQL
from paymart.plans import daily
from paymart.schemas import TRANSACTIONS
from paymart.sources import delimited, layout, tables
from paymart.sources.warehouse import Warehouse

ONE, TWO = dt.date(2022, 10, 1), dt.date(2022, 10, 2)
SCHEMA = "batch_id long, load_day date, chunk_no int, line_no int, received_at timestamp_ntz, line string"


def line(op: str, day: str, amount: str = "5") -> str:
    """A made-up export line."""
    return f"{op},1,2,420,here,done,transfer,{amount},{day}{' 10:00:00' if day else ''}"


def deliver(spark, *rows):
    """Lines of (batch, load day, text), one chunk for each load day."""
    return spark.createDataFrame([(b, d, 0, i, dt.datetime(2022, 10, 5, b), t) for i, (b, d, t) in enumerate(rows)], SCHEMA)


def staged(wh: Warehouse) -> list[str]:
    return sorted(r["operation_id"] for r in wh.scan(TRANSACTIONS.name).collect())


def test_export_keeps_times_in_any_zone_and_clears_an_empty_day(spark, tmp_path):
    day = dt.date(2022, 3, 13)
    rows = spark.sql("SELECT 'a' operation_id, 1L account_number_from, 2L account_number_to, 420L currency_code, 'c' country, 'done' status, 't' transaction_type, 5L amount, TIMESTAMP_NTZ'2022-03-13 02:30:00.25' transaction_dt")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert delimited.export_day(rows, TRANSACTIONS, day, str(tmp_path)) == 1
        assert [r["line"] for r in delimited.read_exported(spark, str(tmp_path), TRANSACTIONS).collect()] == ["a,1,2,420,c,done,t,5,2022-03-13 02:30:00.25"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert delimited.export_day(rows.limit(0), TRANSACTIONS, day, str(tmp_path)) == 0
    assert delimited.read_exported(spark, str(tmp_path), TRANSACTIONS).count() == 0


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_large_days_have_several_sorted_files(spark, odd_dir, monkeypatch, adaptive):
    from paymart.plans import maintenance

    monkeypatch.setattr(layout, "ROWS_PER_FILE", 40)
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        wh = Warehouse.fresh(spark, "test_files")
        daily.create_tables(wh)
        daily.import_days(wh, tables.operations(spark, odd_dir), TRANSACTIONS)
        for _ in range(2):
            files = wh.scan(TRANSACTIONS.name).groupBy("p_day").agg(F.count_distinct(F.col("_metadata.file_path")).alias("n"), F.count("*").alias("rows")).collect()
            assert max(r["n"] for r in files) > 1
            assert all(r["n"] <= -(-r["rows"] // 40) for r in files)
            assert all(r["files_sorted"] for r in maintenance.files_sorted(wh).collect())
            maintenance.cluster_layout(wh)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_catching_up_equals_a_full_build(spark, small_dir):
    got, want = jobs.catch_up_late_days(spark, small_dir), jobs.lines_to_mart(spark, small_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_late_operations_match_duckdb(spark, folder, request):
    path = request.getfixturevalue(folder)
    rel = duck(path).sql(LATE_OPERATIONS_SQL)
    assert_same_rows(jobs.late_operations(spark, path), rel.fetchall(), rel.columns)


def test_reset_tables_are_empty_and_load_again(spark, small_dir):
    rows = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in jobs.reset_tables(spark, small_dir).collect()}
    assert set(rows) == {"transactions", "currencies", "global_metrics"}
    assert all(n > 0 and left == 0 for n, left in rows.values())
    wh = Warehouse.fresh(spark, "test_reset")
    for _ in range(2):
        daily.reset_tables(wh)
    assert wh.scan(daily.MART).columns[-1] == "p_day"


def test_quarantine_holds_each_refused_row_of_every_day(spark, odd_dir):
    bad = "strlen(operation_id) > 60 OR strlen(country) > 30 OR strlen(status) > 30 OR strlen(transaction_type) > 30"
    want = duck(odd_dir).sql(f"SELECT CAST(transaction_dt AS DATE), count(*) FROM operations WHERE transaction_dt IS NOT NULL AND ({bad}) GROUP BY 1").fetchall()
    got = jobs.reject_quarantine(spark, odd_dir).groupBy("p_day").count().collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert want


def test_table_scan_returns_the_days_rows(spark, odd_dir):
    ok = "coalesce(strlen(operation_id) <= 60, true) AND coalesce(strlen(country) <= 30, true) AND coalesce(strlen(status) <= 30, true) AND coalesce(strlen(transaction_type) <= 30, true)"
    rel = duck(odd_dir).sql(f"SELECT * REPLACE (date_trunc('second', transaction_dt) AS transaction_dt) FROM operations WHERE CAST(transaction_dt AS DATE) BETWEEN '2022-10-09' AND '2022-10-11' AND {ok}")
    assert_same_rows(jobs.table_scan(spark, odd_dir).drop("p_day"), rel.fetchall(), rel.columns)


def test_reject_summary_counts_refused_lines(spark, odd_dir):
    rows = jobs.load_operation_lines(spark, odd_dir).join(tables.operation_lines(spark, odd_dir).select("batch_id", "line_no", "load_day").distinct(), ["batch_id", "line_no"]).collect()
    counted, want = {}, {}
    for r in rows:
        counted[r["load_day"]] = counted.get(r["load_day"], 0) + 1
        if r["rejected_reason"]:
            key = (r["load_day"], r["rejected_reason"], r["rejected_column"])
            want[key] = want.get(key, 0) + 1
    got = {tuple(r)[:3]: (r["rejected_lines"], r["share"]) for r in jobs.reject_summary(spark, odd_dir).collect()}
    assert got == {k: (n, pytest.approx(n / counted[k[0]])) for k, n in want.items()}
