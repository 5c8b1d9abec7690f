"""Loads, the daily pipeline and the export, against straightforward Python or
DuckDB statements of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from support import assert_same_rows, duck

from paymart import jobs
from paymart.operators import mart_reports
from paymart.operators.metrics import GLOBAL_METRICS_SQL
from paymart.plans import daily
from paymart.schemas import CURRENCIES, TRANSACTIONS
from paymart.sources import tables
from paymart.sources.warehouse import Warehouse

DAY = dt.date(2022, 10, 9)
INT = re.compile(r"^[+-]?[0-9]+\Z")
TIME = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?\Z")
RATE = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?\Z")


def py_fields(line):
    """Split one line by the export's quoting rule with Python's csv module."""
    row = next(csv.reader(io.StringIO(line), delimiter=",", quotechar='"', doublequote=True, strict=False), [""])
    return [f if f != "" else None for f in row] if row else [None]


def py_parse(line, spec):
    fields = py_fields(line)
    if len(fields) != len(spec.columns):
        return None, "field_count", None
    values = []
    for f, text in zip(spec.schema.fields, fields):
        kind = f.dataType.simpleString()
        if text is None:
            values.append(None)
            continue
        if kind == "bigint":
            ok = INT.match(text) and -(2**63) <= int(text) < 2**63
            if not ok:
                return None, "bad_value", f.name
            values.append(int(text))
        elif kind == "timestamp_ntz":
            m = TIME.match(text)
            try:
                value = dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}") if m else None
            except ValueError:
                value = None
            if value is None:
                return None, "bad_value", f.name
            values.append(value)
        elif kind.startswith("decimal"):
            if not RATE.match(text):
                return None, "bad_value", f.name
            value = Decimal(text).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
            if abs(value) >= 100:
                return None, "bad_value", f.name
            values.append(value)
        else:
            limit = spec.max_bytes.get(f.name)
            if limit is not None and len(text.encode("utf-8")) > limit:
                return None, "too_long", f.name
            values.append(text)
    return values, None, None


def test_load_reconciliation_laws(spark, odd_dir):
    rec = jobs.load_reconciliation(spark, odd_dir).collect()
    for r in rec:
        assert r["counted"] == r["loaded"] + r["rejected"] == r["received"] - r["superseded"]
        assert min(r["received"], r["superseded"], r["loaded"], r["rejected"]) >= 0


def _import_rules_sql(day: dt.date) -> str:
    return f"""
    CREATE VIEW operations AS SELECT * FROM src_ops
    WHERE CAST(transaction_dt AS DATE) = DATE '{day}'
      AND coalesce(strlen(operation_id) <= 60, true) AND coalesce(strlen(country) <= 30, true)
      AND coalesce(strlen(status) <= 30, true) AND coalesce(strlen(transaction_type) <= 30, true);
    CREATE VIEW currencies AS SELECT * FROM src_cur WHERE CAST(date_update AS DATE) = DATE '{day}';
    """


@pytest.mark.parametrize("day", [DAY, dt.date(2022, 10, 15)])
def test_run_day_matches_mart_over_imported_rows(spark, small_dir, day):
    got = jobs.run_day(spark, small_dir, day)
    con = duck(small_dir)
    con.execute("ALTER VIEW operations RENAME TO src_ops; ALTER VIEW currencies RENAME TO src_cur;")
    con.execute(_import_rules_sql(day))
    rel = con.sql(GLOBAL_METRICS_SQL)
    want = rel.fetchall()
    assert_same_rows(got, want, rel.columns)
    if day == dt.date(2022, 10, 15):
        assert want == []


def test_import_is_idempotent_and_keeps_other_days(spark, small_dir):
    wh = Warehouse.fresh(spark, "test_import")
    daily.create_tables(wh)
    ops = tables.operations(spark, small_dir)
    daily.import_transactions_day(wh, ops, DAY)
    other = sorted(map(tuple, wh.scan(TRANSACTIONS.name, DAY).drop("p_day").collect()), key=repr)
    rejects = wh.scan(daily.rejects_table(TRANSACTIONS)).count()
    daily.import_transactions_day(wh, ops, DAY + dt.timedelta(days=1))
    daily.import_transactions_day(wh, ops, DAY + dt.timedelta(days=1))
    again = sorted(map(tuple, wh.scan(TRANSACTIONS.name, DAY).drop("p_day").collect()), key=repr)
    assert other == again
    assert wh.scan(daily.rejects_table(TRANSACTIONS), DAY).count() == rejects
    # An empty extract keeps the stored day.
    daily.import_transactions_day(wh, ops.limit(0), DAY)
    assert wh.scan(TRANSACTIONS.name, DAY).count() == len(other)


def test_backfill_equals_daily_runs(spark, small_dir):
    first, last = dt.date(2022, 10, 13), dt.date(2022, 10, 16)
    got = jobs.backfill_range(spark, small_dir, first, last)
    wh = Warehouse.fresh(spark, "test_daily_runs")
    daily.create_tables(wh)
    ops, cur = tables.operations(spark, small_dir), tables.currencies(spark, small_dir)
    d = first
    while d <= last:
        daily.run_day(wh, ops, cur, d)
        d += dt.timedelta(days=1)
    want = daily.mart_rows(wh, first, last)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _python_loaded(con, table, spec, arrived="true"):
    """Rows that load from the latest deliveries (of those that meet
    ``arrived``), parsed in Python."""
    counted = con.sql(
        f"""
        WITH t AS (SELECT * FROM {table} WHERE {arrived}),
        d AS (SELECT load_day, chunk_no, batch_id, max(received_at) r FROM t GROUP BY ALL),
        w AS (SELECT batch_id FROM (SELECT *, row_number() OVER (PARTITION BY load_day, chunk_no
              ORDER BY r DESC, batch_id DESC) k FROM d) WHERE k = 1)
        SELECT line FROM t WHERE batch_id IN (SELECT batch_id FROM w)
        """
    ).fetchall()
    rows = []
    for (line,) in counted:
        values, reason, _ = py_parse(line, spec)
        if reason is None:
            rows.append(values)
    return rows


def _python_staging(data, arrived="true"):
    """A DuckDB connection with views operations and currencies over the rows
    that load from the lines, parsed in Python."""
    import pandas as pd

    con = duck(data)
    ops = pd.DataFrame(_python_loaded(con, "operation_lines", TRANSACTIONS, arrived), columns=TRANSACTIONS.columns)
    cur = pd.DataFrame(_python_loaded(con, "currency_lines", CURRENCIES, arrived), columns=CURRENCIES.columns)
    for frame, spec in ((ops, TRANSACTIONS), (cur, CURRENCIES)):
        for f in spec.schema.fields:
            if f.dataType.simpleString() == "bigint":
                frame[f.name] = frame[f.name].astype("Int64")
    mem = __import__("duckdb").connect()
    mem.register("ops_df", ops)
    mem.register("cur_df", cur)
    mem.execute(
        "CREATE VIEW operations AS SELECT operation_id, account_number_from, account_number_to, currency_code, "
        "country, status, transaction_type, amount, CAST(transaction_dt AS TIMESTAMP) AS transaction_dt FROM ops_df"
    )
    mem.execute(
        "CREATE VIEW currencies AS SELECT CAST(date_update AS TIMESTAMP) AS date_update, currency_code, "
        "currency_code_with, CAST(currency_with_div AS DECIMAL(5,3)) AS currency_with_div FROM cur_df"
    )
    return mem


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_lines_to_mart_matches_python_load(spark, request, folder):
    data = request.getfixturevalue(folder)
    rel = _python_staging(data).sql(GLOBAL_METRICS_SQL)
    want = [r for r in rel.fetchall() if r[1] is not None]
    assert_same_rows(jobs.lines_to_mart(spark, data), want, rel.columns)


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_mart_day_diff_matches_python_loads(spark, request, folder):
    """The stored mart holds what had arrived by 01:00 after each load day; the
    recomputation holds every delivery."""
    data = request.getfixturevalue(folder)
    first = _python_staging(data, "received_at <= CAST(load_day + 1 AS TIMESTAMP) + INTERVAL 1 HOUR")
    stored = first.sql(f"SELECT * FROM ({GLOBAL_METRICS_SQL}) WHERE date_update IS NOT NULL").arrow()
    now = _python_staging(data)
    now.register("stored_mart", stored)
    rel = now.sql(f"SELECT * FROM ({mart_reports.MART_DAY_DIFF_SQL}) WHERE date_update IS NOT NULL")
    want = rel.fetchall()
    got = jobs.mart_day_diff(spark, data)
    assert got.columns == rel.columns
    assert_same_rows(got, want, rel.columns)
    if folder == "mid_dir":
        assert want
