"""The daily mart and its cuts against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest
from support import assert_same_rows, duck

from paymart import jobs
from paymart.operators import metrics
from paymart.operators.rates import RATES_TO_BASE_SQL

CASES = [
    ("global_metrics", jobs.global_metrics, metrics.GLOBAL_METRICS_SQL),
    ("rates_to_base", jobs.rates_to_base, RATES_TO_BASE_SQL),
    ("metrics_monthly", jobs.metrics_monthly, metrics.METRICS_MONTHLY_SQL),
    ("metrics_with_day_totals", jobs.metrics_with_day_totals, metrics.METRICS_WITH_DAY_TOTALS_SQL),
    ("global_metrics_by_country", jobs.global_metrics_by_country, metrics.GLOBAL_METRICS_BY_COUNTRY_SQL),
    ("rates_carried_forward", jobs.rates_carried_forward, metrics.RATES_CARRIED_FORWARD_SQL),
    ("global_metrics_carried_rates", jobs.global_metrics_carried_rates, metrics.GLOBAL_METRICS_CARRIED_RATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, folder, name, job, sql):
    data = request.getfixturevalue(folder)
    got = job(spark, data)
    rel = duck(data).sql(sql)
    assert_same_rows(got, rel.fetchall(), rel.columns)


def test_mart_schema(spark, small_dir):
    df = jobs.global_metrics(spark, small_dir)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("id", "bigint"),
        ("date_update", "timestamp_ntz"),
        ("currency_from", "bigint"),
        ("amount_total", "bigint"),
        ("cnt_transactions", "bigint"),
        ("avg_transactions_per_account", "decimal(9,3)"),
        ("cnt_accounts_make_transactions", "bigint"),
    ]


def test_mart_plan_broadcasts_rates_without_python(spark, small_dir):
    df = jobs.global_metrics(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
