"""Audits and series over the exchange-rate quotes: conflicting quotes,
triangulation through the base currency, daily change and volatility.

The quote table grows with days and currency pairs, not with operations; all
reports here are aggregations and per-currency windows over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.columns import BASE_CURRENCY, day_of

RATE_QUOTE_CONFLICTS_SQL = """
SELECT CAST(date_update AS DATE) AS day, currency_code, currency_code_with, count(*) AS quotes,
       count(DISTINCT date_update) AS times, count(DISTINCT currency_with_div) AS rates,
       min(currency_with_div) AS min_rate, max(currency_with_div) AS max_rate
FROM currencies
WHERE date_update IS NOT NULL AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1 OR currency_code = currency_code_with
"""


def rate_quote_conflicts(currencies: DataFrame) -> DataFrame:
    """Pairs quoted more than once on a day, or quoted into themselves."""
    return (
        currencies.where(
            F.col("date_update").isNotNull()
            & F.col("currency_code").isNotNull()
            & F.col("currency_code_with").isNotNull()
        )
        .groupBy(day_of("date_update").alias("day"), "currency_code", "currency_code_with")
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.count_distinct("date_update").alias("times"),
            F.count_distinct("currency_with_div").alias("rates"),
            F.min("currency_with_div").alias("min_rate"),
            F.max("currency_with_div").alias("max_rate"),
        )
        .where((F.col("quotes") > 1) | (F.col("currency_code") == F.col("currency_code_with")))
    )


def daily_pair_average(currencies: DataFrame) -> DataFrame:
    """(day, currency_code, currency_code_with, avg_rate DOUBLE) over non-NULL quotes.

    Averaged as doubles: a decimal average would be cut to a fixed scale.
    """
    return (
        currencies.where(
            F.col("date_update").isNotNull()
            & F.col("currency_code").isNotNull()
            & F.col("currency_code_with").isNotNull()
            & F.col("currency_with_div").isNotNull()
        )
        .groupBy(day_of("date_update").alias("day"), "currency_code", "currency_code_with")
        .agg(F.avg(F.col("currency_with_div").cast("double")).alias("avg_rate"))
    )


RATE_TRIANGULATION_CHECK_SQL = """
WITH a AS (
  SELECT CAST(date_update AS DATE) AS day, currency_code AS f, currency_code_with AS t,
         CAST(avg(currency_with_div) AS DOUBLE) AS r
  FROM currencies
  WHERE date_update IS NOT NULL AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL
    AND currency_with_div IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT d.day, d.f AS currency_code, d.t AS currency_code_with, d.r AS direct, x.r / y.r AS implied,
       CASE WHEN x.r / y.r <> 0 THEN d.r / (x.r / y.r) - 1 END AS deviation
FROM a d
JOIN a x ON x.day = d.day AND x.f = d.f AND x.t = 420
JOIN a y ON y.day = d.day AND y.f = d.t AND y.t = 420
WHERE d.f <> d.t AND d.f <> 420 AND d.t <> 420 AND y.r > 0
"""


def rate_triangulation_check(currencies: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Each direct cross quote a->b against (a->base) / (b->base) on the same day."""
    avg = daily_pair_average(currencies)
    to_base = avg.where(F.col("currency_code_with") == base).select("day", "currency_code", "avg_rate")
    a_base = to_base.withColumnRenamed("avg_rate", "a_rate")
    b_base = to_base.withColumnRenamed("currency_code", "currency_code_with").withColumnRenamed(
        "avg_rate", "b_rate"
    )
    direct = avg.where(
        (F.col("currency_code") != F.col("currency_code_with"))
        & (F.col("currency_code") != base)
        & (F.col("currency_code_with") != base)
    )
    joined = (
        direct.join(a_base, ["day", "currency_code"])
        .join(b_base, ["day", "currency_code_with"])
        .where(F.col("b_rate") > 0)
    )
    implied = F.col("a_rate") / F.col("b_rate")
    return joined.select(
        "day",
        "currency_code",
        "currency_code_with",
        F.col("avg_rate").alias("direct"),
        implied.alias("implied"),
        F.when(implied != 0, F.col("avg_rate") / implied - 1).alias("deviation"),
    )


def daily_base_rate(currencies: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """(currency_code, day, rate): average of the day's non-NULL quotes into base,
    for every currency other than base."""
    avg = daily_pair_average(currencies)
    return avg.where(
        (F.col("currency_code_with") == base) & (F.col("currency_code") != base)
    ).select("currency_code", "day", F.col("avg_rate").alias("rate"))


_DUCK_DAILY = """
WITH d AS (
  SELECT currency_code, CAST(date_update AS DATE) AS day, CAST(avg(currency_with_div) AS DOUBLE) AS rate
  FROM currencies
  WHERE currency_code_with = 420 AND currency_code <> 420 AND date_update IS NOT NULL
    AND currency_with_div IS NOT NULL
  GROUP BY 1, 2
), l AS (
  SELECT *, lag(day) OVER (PARTITION BY currency_code ORDER BY day) AS prev_day,
         lag(rate) OVER (PARTITION BY currency_code ORDER BY day) AS prev_rate
  FROM d
)
"""

RATE_DAY_CHANGE_SQL = _DUCK_DAILY + """
SELECT currency_code, day, rate, prev_day, prev_rate,
       CASE WHEN prev_rate <> 0 THEN rate / prev_rate - 1 END AS change
FROM l
"""


def rate_day_change(currencies: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Each currency's daily rate into base against its previous quoted day."""
    w = Window.partitionBy("currency_code").orderBy("day")
    daily = daily_base_rate(currencies, base)
    out = daily.select(
        "currency_code",
        "day",
        "rate",
        F.lag("day").over(w).alias("prev_day"),
        F.lag("rate").over(w).alias("prev_rate"),
    )
    return out.withColumn(
        "change", F.when(F.col("prev_rate") != 0, F.col("rate") / F.col("prev_rate") - 1)
    )


RATE_VOLATILITY_SQL = _DUCK_DAILY + """
SELECT currency_code, count(*) AS days, min(day) AS first_day, max(day) AS last_day,
       avg(rate) AS mean_rate, min(rate) AS min_rate, max(rate) AS max_rate,
       stddev_samp(CASE WHEN rate > 0 AND prev_rate > 0 THEN ln(rate / prev_rate) END) AS stddev_return
FROM l GROUP BY 1
"""


def rate_volatility(currencies: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Per currency: quoted days, range and mean of the daily rate, and the sample
    standard deviation of log returns between consecutive quoted days."""
    changes = rate_day_change(currencies, base)
    log_return = F.when(
        (F.col("rate") > 0) & (F.col("prev_rate") > 0), F.log(F.col("rate") / F.col("prev_rate"))
    )
    return changes.groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.avg("rate").alias("mean_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.stddev_samp(log_return).alias("stddev_return"),
    )
