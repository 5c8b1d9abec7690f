"""Stored summaries of senders that count them exactly over any range of days.

A summary is the set of senders of one day and currency as bitmaps, one for each block
of 32,768 account numbers that occurs. Sets of several days or currencies merge by
OR, so weeks, months and totals never read operations again. Bitmaps suit account numbers
that lie close together; each block in use takes up to 4 KB a day before compression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paymart.functions.columns import completed, day_literal, day_of
from paymart.sources.warehouse import Warehouse

SENDERS = "sender_bitmaps"
_SCHEMA = StructType().add("currency_code", "long").add("block", "long").add("senders", "binary")

# DuckDB statement of the distinct senders over 1, 7 and 30 days.
ACTIVE_SENDERS_SQL = """
WITH o AS (
  SELECT DISTINCT CAST(transaction_dt AS DATE) AS day, currency_code, account_number_from AS sender
  FROM operations WHERE status = 'done' AND account_number_from > 0 AND transaction_dt IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM o
), seen AS (
  SELECT days.day, o.day AS active, currency_code, sender, false AS total
  FROM days JOIN o ON o.day BETWEEN days.day - 29 AND days.day WHERE currency_code IS NOT NULL
  UNION ALL
  SELECT days.day, o.day, NULL, sender, true FROM days JOIN o ON o.day BETWEEN days.day - 29 AND days.day
)
SELECT day, currency_code,
       count(DISTINCT sender) FILTER (WHERE active = day) AS senders_1d,
       count(DISTINCT sender) FILTER (WHERE active > day - 7) AS senders_7d,
       count(DISTINCT sender) AS senders_30d
FROM seen GROUP BY day, currency_code, total
"""


def summarise_senders(wh: Warehouse, operations: DataFrame) -> None:
    """Store the senders of completed operations for every day in ``operations``."""
    wh.create(SENDERS, _SCHEMA)
    done = operations.where(completed() & F.col("transaction_dt").isNotNull())
    own = done.select(day_of("transaction_dt").alias("p_day"), "currency_code", F.col("account_number_from").alias("sender")).distinct()
    block, place = F.bitmap_bucket_number("sender"), F.bitmap_bit_position("sender")
    wh.replace_days(SENDERS, own.groupBy("p_day", "currency_code", block.alias("block")).agg(F.bitmap_construct_agg(place).alias("senders")))


def senders_between(wh: Warehouse, first: dt.date, last: dt.date) -> DataFrame:
    """(currency_code, senders): distinct senders from ``first`` to ``last``."""
    blocks = wh.scan(SENDERS, first, last).groupBy("currency_code", "block").agg(F.bitmap_or_agg("senders").alias("senders"))
    return blocks.groupBy("currency_code").agg(F.sum(F.bitmap_count("senders")).alias("senders"))


def active_senders(wh: Warehouse) -> DataFrame:
    """Per day and currency the distinct senders of the 1, 7 and 30 days that end with it.
    Rows without a currency count all of them, those of unknown currency included."""
    stored = wh.scan(SENDERS)
    known = stored.where("currency_code is not null").select("p_day", "currency_code", "block", "senders")
    total = stored.groupBy("p_day", "block").agg(F.bitmap_or_agg("senders").alias("senders"))
    sets = known.unionByName(total.withColumn("currency_code", F.lit(None).cast("long")))
    # Every day on which a block still counts needs a row, also if nobody sent then.
    end = day_literal(max(wh.days(SENDERS), default=dt.date.max))
    spans = sets.groupBy("currency_code", "block").agg(F.min("p_day").alias("low"), F.max("p_day").alias("high"))
    days = spans.select(F.col("currency_code").alias("currency"), F.col("block").alias("b"), F.explode(F.sequence("low", F.least(F.date_add("high", 29), end))).alias("day"))
    same = (F.col("day") == F.col("p_day")) & F.col("currency").eqNullSafe(F.col("currency_code")) & (F.col("b") == F.col("block"))
    # One row per day, so a number of rows is a number of days.
    in_time = Window.partitionBy("currency", "b").orderBy("day")
    counts = {n: F.bitmap_count(F.bitmap_or_agg(F.coalesce("senders", F.lit(b""))).over(in_time.rowsBetween(1 - n, 0))) for n in (1, 7, 30)}
    per_block = days.join(sets, same, "left").select("day", "currency", *[c.alias(f"n{n}") for n, c in counts.items()])
    found = per_block.groupBy("day", "currency").agg(*[F.sum(f"n{n}").alias(f"senders_{n}d") for n in counts])
    return found.where("senders_30d > 0").select("day", F.col("currency").alias("currency_code"), "senders_1d", "senders_7d", "senders_30d")
