"""Hand-worked mart rows, reject cases and stateful scenarios on small rows
built here (all rows are made up for these tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paymart.operators.metrics import global_metrics
from paymart.plans import daily, maintenance
from paymart.schemas import CURRENCIES, TRANSACTIONS
from paymart.sources.warehouse import Warehouse

T = dt.datetime
QUOTES = [
    (T(2022, 10, 1), 430, 420, "1.050"),
    (T(2022, 10, 1), 430, 410, "9.000"),
    (T(2022, 10, 1), 420, 430, "0.952"),
    (T(2022, 10, 3), 430, 420, "1.000"),
    (T(2022, 10, 3, 12), 430, 420, "2.000"),
    (T(2022, 10, 4), 420, 420, "1.000"),
    (T(2022, 10, 5), 420, 430, "0.952"),
    (T(2022, 10, 6), 430, 420, "0.500"),
    (T(2022, 10, 7), 430, 420, "1.000"),
]
OPS = [
    ("a1", 1, 420, "done", 100, T(2022, 10, 1)),
    ("a2", 1, 420, "done", -30, T(2022, 10, 1, 12)),
    ("a3", 2, 420, "done", None, T(2022, 10, 1, 23, 59, 59)),
    ("a4", 3, 430, "done", 5, T(2022, 10, 1, 9)),
    ("a4", 3, 430, "done", 5, T(2022, 10, 1, 9)),
    ("a5", 0, 420, "done", 999, T(2022, 10, 1, 9)),
    ("a6", -1, 420, "done", 999, T(2022, 10, 1, 9)),
    ("a7", None, 420, "done", 999, T(2022, 10, 1, 9)),
    ("a8", 4, 420, "Done", 999, T(2022, 10, 1, 9)),
    ("a9", 4, 420, None, 999, T(2022, 10, 1, 9)),
    ("a10", 4, 460, "done", 999, T(2022, 10, 1, 9)),
    ("b1", 1, 420, "done", 10, T(2022, 10, 2)),
    ("c1", 1, 420, "done", 10, T(2022, 10, 3, 9)),
    ("c2", 1, 430, "done", 10, T(2022, 10, 3, 9)),
    ("d1", 1, 420, "done", 10, T(2022, 10, 4, 9)),
    ("e1", 1, 420, "done", 10, T(2022, 10, 5, 9)),
    ("e2", 1, 430, "done", 10, T(2022, 10, 5, 9)),
    ("f1", 1, 430, "done", -5, T(2022, 10, 6, 9)),
    ("g1", 1, 430, "done", None, T(2022, 10, 7, 9)),
]
EXPECTED = {
    (dt.date(2022, 10, 1), 420): (70, 3, "1.500", 2),
    (dt.date(2022, 10, 1), 430): (11, 2, "2.000", 1),
    (dt.date(2022, 10, 3), 420): (20, 2, "2.000", 1),
    (dt.date(2022, 10, 3), 430): (30, 2, "2.000", 1),
    (dt.date(2022, 10, 4), 420): (20, 2, "2.000", 1),
    (dt.date(2022, 10, 5), 420): (10, 1, "1.000", 1),
    (dt.date(2022, 10, 6), 430): (-3, 1, "1.000", 1),
    (dt.date(2022, 10, 7), 430): (None, 1, "1.000", 1),
}


@pytest.fixture()
def golden(spark):
    quotes = spark.createDataFrame(
        [(t, a, b, Decimal(r)) for t, a, b, r in QUOTES], CURRENCIES.schema
    )
    ops = spark.createDataFrame(
        [(i, s, 5, c, None, st, None, a, t) for i, s, c, st, a, t in OPS], TRANSACTIONS.schema
    )
    return ops, quotes


def test_golden_mart_rows(golden):
    ops, quotes = golden
    got = {
        (r["date_update"].date(), r["currency_from"]): (
            r["amount_total"], r["cnt_transactions"], str(r["avg_transactions_per_account"]),
            r["cnt_accounts_make_transactions"],
        )
        for r in global_metrics(ops, quotes).collect()
    }
    assert got == EXPECTED


def _line(*fields):
    return ",".join("" if f is None else str(f) for f in fields)


OK = ["id-1", 7, 8, 420, "usa", "done", "p2p", 100, "2022-10-01 10:00:00"]


def _variant(i, value):
    row = list(OK)
    row[i] = value
    return _line(*row)


REJECT_CASES = [
    (_variant(0, "x" * 60), None, None),
    (_variant(0, "x" * 61), "too_long", "operation_id"),
    (_variant(4, "ж" * 15), None, None),
    (_variant(4, "ж" * 16), "too_long", "country"),
    (_variant(7, "3000000000"), None, None),
    (_variant(7, "abc"), "bad_value", "amount"),
    (_variant(7, "12.7"), "bad_value", "amount"),
    (_variant(7, "12.0"), "bad_value", "amount"),
    (_variant(4, None), None, None),
    (_variant(4, '"a,b"'), None, None),
    (",".join(_variant(4, "x").split(",")[:8]), "field_count", None),
    (_variant(4, "x") + ",extra", "field_count", None),
    (_variant(8, "2022-13-01 00:00:00"), "bad_value", "transaction_dt"),
    (_variant(8, "2022-10-01 23:59:59.6"), None, None),
    (_variant(8, "2022-10-01T23:59:59"), None, None),
    (_variant(2, "1e3"), "bad_value", "account_number_to"),
]


def test_day_with_only_refused_rows_is_emptied(spark, golden):
    ops, _ = golden
    wh = Warehouse.fresh(spark, "refused")
    daily.create_tables(wh)
    day = dt.date(2022, 10, 5)
    daily.import_days(wh, ops, TRANSACTIONS, day)
    assert wh.scan(TRANSACTIONS.name, day).count() == 2
    refused = ops.where(F.col("transaction_dt").cast("date") == F.lit(day)).withColumn("country", F.lit("x" * 31))
    daily.import_days(wh, refused, TRANSACTIONS, day)
    assert wh.scan(TRANSACTIONS.name, day).count() == 0
    assert wh.scan(daily.rejects_table(TRANSACTIONS), day).count() == 2


def test_changed_source_changes_only_its_day(spark, golden):
    ops, _ = golden
    wh = Warehouse.fresh(spark, "changed")
    daily.create_tables(wh)
    daily.import_days(wh, ops, TRANSACTIONS, dt.date(2022, 10, 1), dt.date(2022, 10, 7))
    other = sorted(map(tuple, wh.scan(TRANSACTIONS.name).where("p_day <> DATE'2022-10-03'").collect()))
    changed = ops.withColumn("amount", F.col("amount") + 1)
    daily.import_days(wh, changed, TRANSACTIONS, dt.date(2022, 10, 3))
    assert sorted(map(tuple, wh.scan(TRANSACTIONS.name).where("p_day <> DATE'2022-10-03'").collect())) == other
    assert sorted(r["amount"] for r in wh.scan(TRANSACTIONS.name, dt.date(2022, 10, 3)).collect()) == [11, 11]


def test_guarded_append_adds_only_missing_ids(spark, golden):
    ops, quotes = golden
    wh = Warehouse.fresh(spark, "append")
    daily.create_tables(wh)
    mart = global_metrics(ops, quotes).withColumn("p_day", F.col("date_update").cast("date"))
    stored = mart.where(F.col("currency_from") == 420).withColumn("amount_total", F.lit(0).cast("long"))
    wh.replace_days(daily.MART, stored)
    added = maintenance.append_missing(wh, daily.MART, mart)
    assert added == mart.where(F.col("currency_from") != 420).count()
    after = wh.scan(daily.MART)
    assert after.where((F.col("currency_from") == 420) & (F.col("amount_total") != 0)).count() == 0
    assert after.count() == mart.count()
