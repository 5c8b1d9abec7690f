"""The nightly refresh of recent days, and what a stop leaves of a day that is being replaced."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from support import duck

from paymart import jobs
from paymart.operators.metrics import GLOBAL_METRICS_SQL
from paymart.plans import daily
from paymart.schemas import CURRENCIES, TRANSACTIONS
from paymart.sources.warehouse import Warehouse

VALID = "coalesce(strlen(operation_id), 0) <= 60 AND coalesce(strlen(country), 0) <= 30 AND coalesce(strlen(status), 0) <= 30 AND coalesce(strlen(transaction_type), 0) <= 30"


def mart_after(con, nights):
    """{day: rows} of the mart, where a day with a NULL measure keeps what the night before gave."""
    mart = {}
    columns = ", ".join(TRANSACTIONS.columns)
    for age in range(1, nights + 1):
        con.execute(f"CREATE OR REPLACE VIEW operations AS SELECT {columns} FROM operation_arrivals WHERE {VALID} AND arrived_at < CAST(transaction_dt AS DATE) + {age}")
        days = {}
        for row in con.execute(GLOBAL_METRICS_SQL).fetchall():
            days.setdefault(row[1].date(), []).append(row)
        mart |= {d: rows for d, rows in days.items() if all(None not in r for r in rows)}
    return mart


def by_day(rows):
    days = {}
    for r in rows:
        days.setdefault(r["date_update"].date(), []).append(tuple(r))
    return {d: sorted(rows) for d, rows in days.items()}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_all_nights_of_a_source(spark, folder, request):
    path = request.getfixturevalue(folder)
    want = mart_after(duck(path), 3)
    assert by_day(jobs.refresh_recent_days(spark, path).collect()) == {d: sorted(r) for d, r in want.items()}


def arrivals(spark):
    """Made up: on the night of the 4th, a row of the 2nd without an amount makes that day fail."""
    rows = [
        (1, "2022-10-02 10:00:00", "2022-10-02 09:00:00", 420, 100),
        (2, "2022-10-03 09:00:00", "2022-10-02 09:30:00", 410, None),
        (3, "2022-10-04 09:00:00", "2022-10-02 08:00:00", 420, 7),
        (4, "2022-10-03 09:00:00", "2022-10-03 09:00:00", 420, 5),
        (5, "2022-10-04 08:00:00", "2022-10-03 08:00:00", 420, 6),
        (6, "2022-10-05 00:00:00", "2022-10-02 08:00:00", 420, 1000),
    ]
    df = spark.createDataFrame(rows, "arrival_id long, arrived_at string, transaction_dt string, currency_code long, amount long")
    one = {"operation_id": F.lit("x"), "account_number_from": F.lit(5), "account_number_to": F.lit(6), "country": F.lit("here"), "status": F.lit("done"), "transaction_type": F.lit("sale")}
    return df.withColumns(one | {c: F.col(c).cast("timestamp_ntz") for c in ("arrived_at", "transaction_dt")})


def quotes(spark):
    rows = [(f"2022-10-0{d} 00:00:00", c, 420, "2.000") for d in (2, 3) for c in (410, 430)]
    df = spark.createDataFrame(rows, "date_update string, currency_code long, currency_code_with long, currency_with_div string")
    return df.withColumns({"date_update": F.col("date_update").cast("timestamp_ntz"), "currency_with_div": F.col("currency_with_div").cast("decimal(5,3)")})


def totals(wh):
    return {(r["date_update"].day, r["currency_from"]): r["amount_total"] for r in wh.scan(daily.MART).collect()}


def test_a_failing_day_does_not_stop_the_others(spark):
    wh = Warehouse.fresh(spark, "nights")
    daily.create_tables(wh)
    ops, cur = arrivals(spark), quotes(spark)
    assert not daily.refresh_recent_days(wh, ops, cur, dt.date(2022, 10, 3), 2).failed
    assert totals(wh) == {(2, 420): 100}
    for _ in range(2):  # repeating the night changes nothing
        report = daily.refresh_recent_days(wh, ops, cur, dt.date(2022, 10, 4), 2)
        assert list(report.failed) == [dt.date(2022, 10, 2)]
        assert totals(wh) == {(2, 420): 100, (3, 420): 5}
    daily.refresh_recent_days(wh, ops, cur, dt.date(2022, 10, 5), 2)
    assert totals(wh) == {(2, 420): 100, (3, 420): 11}

    together = Warehouse.fresh(spark, "nights")
    daily.create_tables(together)
    daily.catch_up_nights(together, ops, cur, dt.date(2022, 10, 3), dt.date(2022, 10, 5), 2)
    assert totals(together) == totals(wh)


def stored(wh, table):
    return {(str(r["p_day"]), r["currency_code"]) for r in wh.scan(table).collect()}


def rows_of_days(spark, currency, days):
    made = quotes(spark).limit(1).withColumn("currency_code", F.lit(currency).cast("long"))
    return made.withColumn("p_day", F.explode(F.array(*[F.lit(d).cast("date") for d in days])))


def test_a_stop_leaves_whole_days(spark, monkeypatch):
    table = CURRENCIES.name
    wh = Warehouse.fresh(spark, "stops")
    wh.create(table, CURRENCIES.schema)
    days = ["2022-10-01", "2022-10-02", "2022-10-03", None]
    assert len(wh.replace_days(table, rows_of_days(spark, 1, days))) == 4
    before = {(str(d), 1) for d in days}

    broken = rows_of_days(spark, 2, days).withColumn("currency_code", F.when(F.col("p_day") == "2022-10-03", F.raise_error(F.lit("stop")).cast("long")).otherwise(2))
    with pytest.raises(Exception, match="stop"):
        wh.replace_days(table, broken)
    assert stored(wh, table) == before

    other = Warehouse(spark, wh.database)  # as a later run would open it
    run, statements = spark.sql, []

    def stop_after_two(text, *args):
        statements.append(text) if "SET LOCATION" in text else None
        if len(statements) == 3:
            raise RuntimeError("stop")
        return run(text, *args)

    monkeypatch.setattr(spark, "sql", stop_after_two)
    with pytest.raises(RuntimeError, match="stop"):
        other.replace_days(table, rows_of_days(spark, 2, days))
    monkeypatch.undo()
    now = stored(wh, table)
    assert sorted(d for d, _ in now) == sorted(map(str, days))  # every day once
    assert sorted(c for _, c in now) == [1, 1, 2, 2]

    other.replace_days(table, rows_of_days(spark, 3, days))
    assert stored(wh, table) == {(str(d), 3) for d in days}
    assert len(other.replaced_folders(table)) >= 4


def test_a_table_can_feed_its_own_replacement(spark):
    table = CURRENCIES.name
    wh = Warehouse.fresh(spark, "own")
    wh.create(table, CURRENCIES.schema)
    wh.replace_days(table, rows_of_days(spark, 1, ["2022-10-01", "2022-10-02"]))
    for n in (2, 3):
        wh.replace_days(table, wh.scan(table).withColumn("currency_code", F.col("currency_code") + 1))
        assert stored(wh, table) == {("2022-10-01", n), ("2022-10-02", n)}
    wh.append(table, rows_of_days(spark, 9, ["2022-10-02", "2022-10-05"]))
    assert stored(wh, table) == {("2022-10-01", 3), ("2022-10-02", 3), ("2022-10-02", 9), ("2022-10-05", 9)}


def test_days_are_gathered_into_few_files(spark):
    table = CURRENCIES.name
    wh = Warehouse.fresh(spark, "files")
    wh.create(table, CURRENCIES.schema)
    many = rows_of_days(spark, 1, [f"2022-10-{d:02}" for d in range(1, 31)]).crossJoin(spark.range(40, numPartitions=16).select("id")).repartition(16)
    for coalesce in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        try:
            wh.replace_days(table, many)
        finally:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        files = wh.scan(table).select("_metadata.file_path").distinct().count()
        assert files == 30
