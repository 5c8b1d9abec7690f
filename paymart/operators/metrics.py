"""The global_metrics mart and its cuts (by month, with day totals, by country).

Plan of the daily mart::

    Project   id, midnight, currency, round(total), n, n / k, k
    Aggregate by (day, currency): total = sum(amount x rate), n = count, k = distinct senders
    Join      inner on (day, currency), rate side broadcast after a size check
    ├─ operations: status = 'done' and sender > 0, optional day range pushed to the scan
    └─ rates_to_base(currencies)

Spark plans the single distinct count without an Expand: the first partial
aggregate groups by (day, currency, sender), so a dominant sender or currency is
collapsed map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.columns import (
    BASE_CURRENCY,
    completed,
    day_of,
    day_range,
    per_account_ratio,
    round_to_long,
    surrogate_id,
)
from paymart.operators.rates import daily_rates, join_daily_rate

MART_COLUMNS = [
    "id",
    "date_update",
    "currency_from",
    "amount_total",
    "cnt_transactions",
    "avg_transactions_per_account",
    "cnt_accounts_make_transactions",
]

# DuckDB statement of the daily mart over views `operations` and `currencies`.
GLOBAL_METRICS_SQL = """
WITH rates AS (
  SELECT CAST(date_update AS DATE) AS d, currency_code AS ccy, currency_with_div AS rate
  FROM currencies WHERE currency_code_with = 420
  UNION ALL
  SELECT CAST(date_update AS DATE), 420, CAST(1.000 AS DECIMAL(5,3))
  FROM (SELECT DISTINCT date_update FROM currencies)
), ops AS (
  SELECT CAST(transaction_dt AS DATE) AS d, currency_code AS ccy,
         account_number_from AS sender, amount
  FROM operations WHERE status = 'done' AND account_number_from > 0
), g AS (
  SELECT d, ccy, sum(amount * rate) AS total, count(*) AS n, count(DISTINCT sender) AS k
  FROM ops JOIN rates USING (d, ccy) GROUP BY d, ccy
)
SELECT CAST('0x' || substr(md5(CAST(d AS VARCHAR) || '|' || CAST(ccy AS VARCHAR)), 1, 15) AS BIGINT) AS id,
       CAST(d AS TIMESTAMP) AS date_update,
       ccy AS currency_from,
       CAST(round(total) AS BIGINT) AS amount_total,
       n AS cnt_transactions,
       CAST(((2000 * n + k) // (2 * k)) * 0.001 AS DECIMAL(9,3)) AS avg_transactions_per_account,
       k AS cnt_accounts_make_transactions
FROM g
"""


def counted_operations(
    operations: DataFrame, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Completed operations with their day, optionally limited to a day range."""
    ops = operations
    if first is not None:
        ops = ops.where(day_range("transaction_dt", first, last))
    return ops.where(completed()).withColumn("day", day_of("transaction_dt"))


def converted_operations(
    operations: DataFrame,
    currencies: DataFrame,
    first: dt.date | None = None,
    last: dt.date | None = None,
    base: int = BASE_CURRENCY,
) -> DataFrame:
    """Completed operations joined to every same-day rate row of their currency.

    Adds ``rate`` and ``value = amount * rate`` (exact DECIMAL(26,3), NULL when
    either side is NULL). An operation with no same-day rate drops out.
    """
    ops = counted_operations(operations, first, last)
    rates = daily_rates(currencies, first, last, base)
    return join_daily_rate(ops, rates).withColumn("value", F.col("amount") * F.col("rate"))


def _mart_aggregates(sender: str = "account_number_from") -> list:
    return [
        F.sum("value").alias("total"),
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(sender).alias("k"),
    ]


def global_metrics_from(converted: DataFrame) -> DataFrame:
    """Aggregate converted operations into mart rows, one per (day, currency)."""
    return mart_columns(converted.groupBy("day", "currency_code").agg(*_mart_aggregates()))


def mart_columns(agg: DataFrame) -> DataFrame:
    """Mart rows from (day, currency_code, total, n, k) aggregates."""
    return agg.select(
        surrogate_id("day", "currency_code").alias("id"),
        F.col("day").cast("timestamp_ntz").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        round_to_long("total").alias("amount_total"),
        F.col("n").alias("cnt_transactions"),
        per_account_ratio("n", "k").alias("avg_transactions_per_account"),
        F.col("k").alias("cnt_accounts_make_transactions"),
    )


def global_metrics(
    operations: DataFrame,
    currencies: DataFrame,
    first: dt.date | None = None,
    last: dt.date | None = None,
    base: int = BASE_CURRENCY,
) -> DataFrame:
    """Daily per-currency turnover in ``base``, operation count, distinct senders
    and operations per sender; for all days, or for ``first``..``last``."""
    return global_metrics_from(converted_operations(operations, currencies, first, last, base))


# DuckDB statement of the monthly mart.
METRICS_MONTHLY_SQL = GLOBAL_METRICS_SQL.split("), g AS (")[0] + """
), j AS (
  SELECT date_trunc('month', d) AS month, ccy, sender, amount * rate AS v
  FROM ops JOIN rates USING (d, ccy)
), g AS (
  SELECT month, ccy, sum(v) AS total, count(*) AS n, count(DISTINCT sender) AS k
  FROM j GROUP BY month, ccy
)
SELECT CAST(month AS DATE) AS month, ccy AS currency_from, CAST(round(total) AS BIGINT) AS amount_total,
       n AS cnt_transactions, k AS cnt_accounts,
       CAST(((2000 * n + k) // (2 * k)) * 0.001 AS DECIMAL(12,3)) AS avg_transactions_per_account
FROM g
"""


def metrics_monthly(operations: DataFrame, currencies: DataFrame) -> DataFrame:
    """Monthly per-currency mart; senders are distinct over the whole month."""
    conv = converted_operations(operations, currencies).withColumn(
        "month", F.trunc("day", "month")
    )
    agg = conv.groupBy("month", "currency_code").agg(*_mart_aggregates())
    return agg.select(
        "month",
        F.col("currency_code").alias("currency_from"),
        round_to_long("total").alias("amount_total"),
        F.col("n").alias("cnt_transactions"),
        F.col("k").alias("cnt_accounts"),
        per_account_ratio("n", "k", 12).alias("avg_transactions_per_account"),
    )


METRICS_WITH_DAY_TOTALS_SQL = GLOBAL_METRICS_SQL.split("), g AS (")[0] + """
), j AS (SELECT d, ccy, sender, amount * rate AS v FROM ops JOIN rates USING (d, ccy)),
g AS (
  SELECT d, ccy, sum(v) AS total, count(*) AS n, count(DISTINCT sender) AS k FROM j GROUP BY d, ccy
  UNION ALL
  SELECT d, NULL, sum(v), count(*), count(DISTINCT sender) FROM j GROUP BY d
)
SELECT d AS day, ccy AS currency_from, CAST(round(total) AS BIGINT) AS amount_total,
       n AS cnt_transactions, k AS cnt_accounts,
       CAST(((2000 * n + k) // (2 * k)) * 0.001 AS DECIMAL(12,3)) AS avg_transactions_per_account
FROM g
"""


def metrics_with_day_totals(operations: DataFrame, currencies: DataFrame) -> DataFrame:
    """Per (day, currency) mart values plus one all-currency row per day
    (``currency_from`` NULL) whose senders are distinct across currencies.

    Both levels come from one scan through grouping sets; the day total is
    rounded once from the exact sum, not summed from rounded currency totals.
    """
    conv = converted_operations(operations, currencies)
    # One row per (day, currency, sender) first: the grouping sets then expand
    # those reduced rows, not every joined operation.
    reduced = conv.groupBy("day", "currency_code", "account_number_from").agg(
        F.sum("value").alias("part"), F.count(F.lit(1)).alias("rows")
    )
    agg = reduced.groupingSets([["day", "currency_code"], ["day"]], "day", "currency_code").agg(
        F.sum("part").alias("total"),
        F.sum("rows").alias("n"),
        F.count_distinct("account_number_from").alias("k"),
        F.grouping_id().alias("level"),
    )
    return agg.select(
        "day",
        F.when(F.col("level") == 0, F.col("currency_code")).alias("currency_from"),
        round_to_long("total").alias("amount_total"),
        F.col("n").alias("cnt_transactions"),
        F.col("k").alias("cnt_accounts"),
        per_account_ratio("n", "k", 12).alias("avg_transactions_per_account"),
    )


GLOBAL_METRICS_BY_COUNTRY_SQL = """
WITH rates AS (
  SELECT CAST(date_update AS DATE) AS d, currency_code AS ccy, currency_with_div AS rate
  FROM currencies WHERE currency_code_with = 420
  UNION ALL
  SELECT CAST(date_update AS DATE), 420, CAST(1.000 AS DECIMAL(5,3))
  FROM (SELECT DISTINCT date_update FROM currencies)
), ops AS (
  SELECT CAST(transaction_dt AS DATE) AS d, currency_code AS ccy, country,
         account_number_from AS sender, amount
  FROM operations WHERE status = 'done' AND account_number_from > 0
)
SELECT d AS day, country, CAST(round(sum(amount * rate)) AS BIGINT) AS amount_total,
       count(*) AS cnt_transactions, count(DISTINCT sender) AS cnt_accounts,
       count(DISTINCT ccy) AS currencies
FROM ops JOIN rates USING (d, ccy) GROUP BY d, country
"""


def global_metrics_by_country(operations: DataFrame, currencies: DataFrame) -> DataFrame:
    """The daily mart cut by country text (as stored, NULL its own group)."""
    conv = converted_operations(operations, currencies)
    # Two distinct counts make Spark expand its input once per distinct column;
    # reducing to one row per (day, country, sender, currency) first keeps
    # that expansion on the reduced rows, not on every joined operation.
    reduced = conv.groupBy("day", "country", "account_number_from", "currency_code").agg(
        F.sum("value").alias("part"), F.count(F.lit(1)).alias("rows")
    )
    agg = reduced.groupBy("day", "country").agg(
        F.sum("part").alias("total"),
        F.sum("rows").alias("cnt_transactions"),
        F.count_distinct("account_number_from").alias("cnt_accounts"),
        F.count_distinct("currency_code").alias("currencies"),
    )
    return agg.select(
        "day",
        "country",
        round_to_long("total").alias("amount_total"),
        "cnt_transactions",
        "cnt_accounts",
        "currencies",
    )


def rates_carried_forward(
    currencies: DataFrame, last_day: dt.date, base: int = BASE_CURRENCY
) -> DataFrame:
    """For every calendar day up to ``last_day``, each currency's latest known
    rate into ``base``: (day, currency_code, rate, rate_time).

    A quote day covers itself and every following day up to the currency's next
    quote day (or ``last_day``); the covered days are produced with ``sequence``
    and ``explode`` per quote day, so no calendar-by-currency cross join is built.
    """
    quotes = currencies.where(
        (F.col("currency_code_with") == base)
        & (F.col("currency_code") != base)
        & F.col("currency_code").isNotNull()
        & F.col("date_update").isNotNull()
        & F.col("currency_with_div").isNotNull()
    )
    # The day's last quote: greatest time, then greatest rate at that time.
    per_day = quotes.groupBy(day_of("date_update").alias("quote_day"), "currency_code").agg(
        F.max(F.struct("date_update", "currency_with_div")).alias("q")
    )
    w = Window.partitionBy("currency_code").orderBy("quote_day")
    end = F.lit(last_day).cast("date")
    spans = per_day.withColumn(
        "until",
        F.least(F.coalesce(F.date_sub(F.lead("quote_day").over(w), 1), end), end),
    ).where(F.col("quote_day") <= end)
    return spans.select(
        F.explode(F.sequence("quote_day", "until")).alias("day"),
        "currency_code",
        F.col("q.currency_with_div").alias("rate"),
        F.col("q.date_update").alias("rate_time"),
    )


def last_operation_day(operations: DataFrame) -> dt.date | None:
    """Latest day of transaction_dt: one scalar aggregate, pruned to one column."""
    return operations.agg(F.max(day_of("transaction_dt"))).first()[0]


def global_metrics_carried_rates(
    operations: DataFrame, currencies: DataFrame, base: int = BASE_CURRENCY
) -> DataFrame:
    """Daily mart in which every completed operation takes exactly one rate:
    1.000 for the base currency, otherwise its currency's latest known rate."""
    last = last_operation_day(operations)
    # Without a day an operation has no mart row to count in.
    ops = counted_operations(operations).where(F.col("day").isNotNull())
    if last is None:
        carried = rates_carried_forward(currencies, dt.date(1970, 1, 1), base).limit(0)
    else:
        carried = rates_carried_forward(currencies, last, base)
    carried = carried.select("day", "currency_code", F.col("rate").alias("carried_rate"))
    joined = ops.join(F.broadcast(carried), ["day", "currency_code"], "left")
    rate = F.when(F.col("currency_code") == base, F.lit(Decimal("1.000")).cast("decimal(5,3)")).otherwise(
        F.col("carried_rate")
    )
    conv = (
        joined.withColumn("rate", rate)
        .where(F.col("rate").isNotNull())
        .withColumn("value", F.col("amount") * F.col("rate"))
    )
    return global_metrics_from(conv)


# DuckDB statement of the carried-forward rate table: for each calendar day
# from the first quote day to the last operation day, each currency's latest
# quote into 420 up to the end of that day (largest rate among ties).
RATES_CARRIED_FORWARD_SQL = """
WITH q AS (
  SELECT currency_code, date_update, currency_with_div AS rate FROM currencies
  WHERE currency_code_with = 420 AND currency_code <> 420 AND currency_code IS NOT NULL
    AND date_update IS NOT NULL AND currency_with_div IS NOT NULL
), days AS (
  SELECT CAST(d AS DATE) AS day FROM range(
    (SELECT CAST(min(date_update) AS DATE) FROM currencies),
    (SELECT CAST(max(transaction_dt) AS DATE) + 1 FROM operations), INTERVAL 1 DAY) t(d)
), ranked AS (
  SELECT days.day, q.currency_code, q.rate, q.date_update,
         row_number() OVER (PARTITION BY days.day, q.currency_code
                            ORDER BY q.date_update DESC, q.rate DESC) AS k
  FROM days JOIN q ON CAST(q.date_update AS DATE) <= days.day
)
SELECT day, currency_code, rate, date_update AS rate_time FROM ranked WHERE k = 1
"""

GLOBAL_METRICS_CARRIED_RATES_SQL = """
WITH carried AS (""" + RATES_CARRIED_FORWARD_SQL + """), ops AS (
  SELECT CAST(transaction_dt AS DATE) AS d, currency_code AS ccy, account_number_from AS sender, amount
  FROM operations WHERE status = 'done' AND account_number_from > 0 AND transaction_dt IS NOT NULL
), j AS (
  SELECT d, ccy, sender, amount,
         CASE WHEN ccy = 420 THEN CAST(1.000 AS DECIMAL(5,3)) ELSE c.rate END AS rate
  FROM ops LEFT JOIN carried c ON c.day = ops.d AND c.currency_code = ops.ccy
), g AS (
  SELECT d, ccy, sum(amount * rate) AS total, count(*) AS n, count(DISTINCT sender) AS k
  FROM j WHERE rate IS NOT NULL GROUP BY d, ccy
)
SELECT CAST('0x' || substr(md5(CAST(d AS VARCHAR) || '|' || CAST(ccy AS VARCHAR)), 1, 15) AS BIGINT) AS id,
       CAST(d AS TIMESTAMP) AS date_update, ccy AS currency_from,
       CAST(round(total) AS BIGINT) AS amount_total, n AS cnt_transactions,
       CAST(((2000 * n + k) // (2 * k)) * 0.001 AS DECIMAL(9,3)) AS avg_transactions_per_account,
       k AS cnt_accounts_make_transactions
FROM g
"""
