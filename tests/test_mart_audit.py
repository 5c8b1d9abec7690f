"""The audit of a stored mart finds every violation, and nothing in a clean one."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import StructField, StructType

from paymart.operators.mart_reports import mart_integrity_check
from paymart.schemas import GLOBAL_METRICS


def test_nulls_and_repeated_ids(spark):
    day = dt.datetime(2022, 10, 9)
    clean = [(n, day, 400 + n, 10, 2, Decimal("1.000"), 2) for n in (1, 2)]
    broken = [
        (3, day, 430, None, 2, None, 2),
        (4, day, 440, 1, 1, Decimal("1.000"), 1),
        (4, day, 450, None, 1, Decimal("1.000"), 1),
        (None, day, 460, 1, 1, Decimal("1.000"), 1),
        (None, None, 470, 1, 1, Decimal("1.000"), 1),
    ]
    schema = StructType([StructField(f.name, f.dataType) for f in GLOBAL_METRICS.schema.fields])
    found = [(r["id"], r["currency_from"], r["violation"]) for r in mart_integrity_check(spark.createDataFrame(clean + broken, schema)).collect()]
    assert sorted(found, key=repr) == sorted(
        [
            (3, 430, "null:amount_total"),
            (3, 430, "null:avg_transactions_per_account"),
            (4, 440, "duplicate_id"),
            (4, 450, "duplicate_id"),
            (4, 450, "null:amount_total"),
            (None, 460, "null:id"),
            (None, 470, "null:id"),
            (None, 470, "null:date_update"),
        ],
        key=repr,
    )
    assert mart_integrity_check(spark.createDataFrame(clean, schema)).count() == 0
