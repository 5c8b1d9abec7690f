"""Exchange-rate operators: the base-currency rate table and the same-day join."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.columns import BASE_CURRENCY, day_of, day_range

# Quotes into the base currency plus one identity quote per distinct quote time.
RATES_TO_BASE_SQL = """
SELECT date_update, currency_code, currency_with_div
FROM currencies WHERE currency_code_with = 420
UNION ALL
SELECT date_update, CAST(420 AS BIGINT), CAST(1.000 AS DECIMAL(5,3))
FROM (SELECT DISTINCT date_update FROM currencies)
"""


def rates_to_base(currencies: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Rate table into ``base``: every quote into it, repeats and NULLs kept, plus
    ``(t, base, 1.000)`` for each distinct quote time ``t`` (NULL counts once).

    The identity rate is a DECIMAL(5,3) literal: a double literal would turn the
    whole unioned rate column into doubles.
    """
    quotes = currencies.where(F.col("currency_code_with") == F.lit(base)).select(
        "date_update", "currency_code", "currency_with_div"
    )
    identity = (
        currencies.select("date_update")
        .distinct()
        .select(
            "date_update",
            F.lit(base).cast("long").alias("currency_code"),
            F.lit(Decimal("1.000")).cast("decimal(5,3)").alias("currency_with_div"),
        )
    )
    return quotes.unionByName(identity)


def daily_rates(
    currencies: DataFrame,
    first: dt.date | None = None,
    last: dt.date | None = None,
    base: int = BASE_CURRENCY,
) -> DataFrame:
    """Rate rows keyed by calendar day: (day, currency_code, rate).

    Rows whose time or currency is NULL can never match an operation and are
    dropped here. With a day range the quotes are filtered at the scan.
    """
    if first is not None:
        currencies = currencies.where(day_range("date_update", first, last))
    return (
        rates_to_base(currencies, base)
        .where(F.col("date_update").isNotNull() & F.col("currency_code").isNotNull())
        .select(
            day_of("date_update").alias("day"),
            "currency_code",
            F.col("currency_with_div").alias("rate"),
        )
    )


def join_daily_rate(operations: DataFrame, rates: DataFrame) -> DataFrame:
    """Inner join of operations (with ``day`` and ``currency_code``) to day rates.

    No match drops the operation; several rate rows repeat it, once per row.
    The rate side is broadcast: it has the quotes into one currency, so its size
    is bounded by days and currencies and does not follow the operations.
    """
    return operations.join(F.broadcast(rates), ["day", "currency_code"], "inner")


def daily_rate_totals(currencies: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """One row per (day, currency_code) of the rate table: ``rate_rows`` matching
    rate rows (NULL rates included) and ``rate_sum``, the exact sum of their
    non-NULL rates (NULL if none).

    Joining operations to this table instead of to the rate rows keeps each
    operation once: ``amount * rate_sum`` equals the sum of ``amount * rate``
    over its matching rate rows with both sides non-NULL, so reports that count
    operations once still get the mart's turnover.
    """
    return (
        daily_rates(currencies, base=base)
        .groupBy("day", "currency_code")
        .agg(F.count(F.lit(1)).alias("rate_rows"), F.sum("rate").alias("rate_sum"))
    )


def join_rate_totals(operations: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join of operations (with ``day``, ``currency_code``) to
    :func:`daily_rate_totals`; adds ``value = amount * rate_sum`` and keeps every
    operation once. ``rate_rows`` is NULL where no same-day rate exists."""
    return operations.join(F.broadcast(totals), ["day", "currency_code"], "left").withColumn(
        "value", F.col("amount") * F.col("rate_sum")
    )
