"""Stored sender summaries against distinct counts over the operations themselves."""

from __future__ import annotations

import datetime as dt

import pytest
from support import assert_same_rows, duck

from paymart import jobs
from paymart.plans import senders
from paymart.sources import tables
from paymart.sources.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_active_senders_match_duckdb(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = duck(path).execute(senders.ACTIVE_SENDERS_SQL).fetchall()
    assert_same_rows(jobs.active_senders(spark, path), rows, ["day", "currency_code", "senders_1d", "senders_7d", "senders_30d"])


def test_any_range_of_days(spark, small_dir):
    wh = Warehouse.fresh(spark, "senders")
    senders.summarise_senders(wh, tables.operations(spark, small_dir))
    want = duck(small_dir).execute(
        "SELECT currency_code, count(DISTINCT account_number_from) FROM operations WHERE status = 'done' AND account_number_from > 0"
        " AND CAST(transaction_dt AS DATE) BETWEEN DATE '2022-10-03' AND DATE '2022-10-14' GROUP BY 1"
    ).fetchall()
    assert_same_rows(senders.senders_between(wh, dt.date(2022, 10, 3), dt.date(2022, 10, 14)), want, ["currency_code", "senders"])
