"""Helpers shared by the tests: DuckDB views over a data folder and a
multiset comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("operations", "currencies", "operation_lines", "currency_lines", "operation_arrivals")


def duck(data_folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(data_folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("val", v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same_rows(spark_df, duck_rows, columns, rel_tol=1e-9):
    """Compare a Spark result with DuckDB rows as multisets, numbers by value."""
    got = sorted(rows_of(spark_df, columns), key=_key)
    want = sorted([tuple(_norm(x) for x in r) for r in duck_rows], key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if a[0] == "num" and b[0] == "num" and a[1] is not None and b[1] is not None:
                assert math.isclose(a[1], b[1], rel_tol=rel_tol, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
