"""Reports over the operations table alone: quality, status, type, country,
self-transfers, reversals, hour and amount profiles, sender activity.

Every report is one or two ``groupBy`` aggregations over built-in column
expressions. Spark aggregates partially before each shuffle, so a dominant
sender, currency or country collapses map-side into one row per task before
anything crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.columns import COMPLETED_STATUS, completed, day_of, first_failing
from paymart.schemas import TRANSACTIONS

OPERATION_COLUMNS = TRANSACTIONS.columns


def _is_done(status: str = "status"):
    """Status exactly 'done'; NULL counts as not done."""
    return F.coalesce(F.col(status) == F.lit(COMPLETED_STATUS), F.lit(False))


def counted_with_day(operations: DataFrame) -> DataFrame:
    """Completed operations that have a day, with ``day`` and ``sender`` added."""
    return (
        operations.where(completed() & F.col("transaction_dt").isNotNull())
        .withColumn("day", day_of("transaction_dt"))
        .withColumn("sender", F.col("account_number_from"))
    )


def too_long_column():
    """First text column, in schema order, over its UTF-8 byte limit, else NULL."""
    return first_failing(
        [
            (name, F.coalesce(F.octet_length(F.col(name)) > F.lit(limit), F.lit(False)))
            for name, limit in TRANSACTIONS.max_bytes.items()
        ]
    )


VALIDATE_OPERATIONS_SQL = """
SELECT *, CASE WHEN transaction_dt IS NULL THEN 'no_day' ELSE 'too_long' END AS rejected_reason,
  CASE WHEN transaction_dt IS NULL THEN 'transaction_dt'
       WHEN strlen(operation_id) > 60 THEN 'operation_id'
       WHEN strlen(country) > 30 THEN 'country'
       WHEN strlen(status) > 30 THEN 'status'
       ELSE 'transaction_type' END AS rejected_column
FROM operations
WHERE transaction_dt IS NULL OR strlen(operation_id) > 60 OR strlen(country) > 30
   OR strlen(status) > 30 OR strlen(transaction_type) > 30
"""


def validate_operations(operations: DataFrame) -> DataFrame:
    """Rows the daily import refuses ('too_long') or never extracts ('no_day'),
    with the reason and the failing column; passing rows are left out."""
    long_col = too_long_column()
    no_day = F.col("transaction_dt").isNull()
    reason = F.when(no_day, F.lit("no_day")).when(long_col.isNotNull(), F.lit("too_long"))
    column = F.when(no_day, F.lit("transaction_dt")).otherwise(long_col)
    return operations.select(
        *OPERATION_COLUMNS, reason.alias("rejected_reason"), column.alias("rejected_column")
    ).where(F.col("rejected_reason").isNotNull())


STATUS_BREAKDOWN_SQL = """
SELECT CAST(transaction_dt AS DATE) AS day, status, count(*) AS row_count,
       CAST(sum(amount) AS BIGINT) AS amount_raw, coalesce(status = 'done', false) AS counted
FROM operations WHERE transaction_dt IS NOT NULL GROUP BY 1, 2
"""


def status_breakdown(operations: DataFrame) -> DataFrame:
    """Rows and raw amount per day and status text exactly as stored."""
    return (
        operations.where(F.col("transaction_dt").isNotNull())
        .groupBy(day_of("transaction_dt").alias("day"), "status")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("amount").alias("amount_raw"))
        .withColumn("counted", _is_done())
    )


TYPE_CURRENCY_SUMMARY_SQL = """
SELECT transaction_type, currency_code, count(*) AS ops,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS BIGINT) AS inflow,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS outflow,
       count(DISTINCT account_number_from) AS senders
FROM operations WHERE status = 'done' AND account_number_from > 0 GROUP BY 1, 2
"""


def type_currency_summary(operations: DataFrame) -> DataFrame:
    """Completed operations per transaction type and currency, in original units."""
    amount = F.col("amount")
    return (
        operations.where(completed())
        .groupBy("transaction_type", "currency_code")
        .agg(
            F.count(F.lit(1)).alias("ops"),
            F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0).cast("long")).alias("inflow"),
            F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0).cast("long")).alias("outflow"),
            F.count_distinct("account_number_from").alias("senders"),
        )
    )


COUNTRY_CURRENCY_MATRIX_SQL = """
SELECT country, currency_code, count(*) AS row_count,
       count(*) FILTER (WHERE status = 'done') AS done_count,
       count(DISTINCT account_number_from) AS senders
FROM operations GROUP BY 1, 2
"""


def country_currency_matrix(operations: DataFrame) -> DataFrame:
    """All rows per country text (as stored) and currency."""
    return operations.groupBy("country", "currency_code").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(_is_done()).alias("done_count"),
        F.count_distinct("account_number_from").alias("senders"),
    )


SELF_TRANSFERS_SQL = """
SELECT CAST(transaction_dt AS DATE) AS day, currency_code, count(*) AS row_count,
       count(*) FILTER (WHERE status = 'done') AS done_count, CAST(sum(amount) AS BIGINT) AS amount_raw
FROM operations WHERE account_number_from = account_number_to GROUP BY 1, 2
"""


def self_transfers(operations: DataFrame) -> DataFrame:
    """Operations whose sender is also the receiver, per day and currency."""
    return (
        operations.where(F.col("account_number_from") == F.col("account_number_to"))
        .groupBy(day_of("transaction_dt").alias("day"), "currency_code")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(_is_done()).alias("done_count"),
            F.sum("amount").alias("amount_raw"),
        )
    )


REVERSAL_SUMMARY_SQL = """
SELECT CAST(transaction_dt AS DATE) AS day, currency_code, count(*) AS ops,
       count(*) FILTER (WHERE amount < 0) AS negative_ops,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS negative_amount,
       (count(*) FILTER (WHERE amount < 0)) / count(*) AS negative_share
FROM operations
WHERE status = 'done' AND account_number_from > 0 AND transaction_dt IS NOT NULL
  AND currency_code IS NOT NULL
GROUP BY 1, 2
"""


def reversal_summary(operations: DataFrame) -> DataFrame:
    """Completed operations with negative amounts, per day and currency."""
    amount = F.col("amount")
    agg = (
        counted_with_day(operations)
        .where(F.col("currency_code").isNotNull())
        .groupBy("day", "currency_code")
        .agg(
            F.count(F.lit(1)).alias("ops"),
            F.count_if(amount < 0).alias("negative_ops"),
            F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0).cast("long")).alias(
                "negative_amount"
            ),
        )
    )
    return agg.withColumn("negative_share", F.col("negative_ops") / F.col("ops"))


HOURLY_PROFILE_SQL = """
SELECT currency_code, CAST(hour(transaction_dt) AS INTEGER) AS hour, count(*) AS ops,
       count(*) / sum(count(*)) OVER (PARTITION BY currency_code) AS share
FROM operations
WHERE status = 'done' AND account_number_from > 0 AND transaction_dt IS NOT NULL
  AND currency_code IS NOT NULL
GROUP BY 1, 2
"""


def hourly_profile(operations: DataFrame) -> DataFrame:
    """Completed operations per currency and hour of day, with each hour's share.

    The share's window runs over the aggregated rows (at most 24 per currency).
    """
    agg = (
        counted_with_day(operations)
        .where(F.col("currency_code").isNotNull())
        .groupBy("currency_code", F.hour("transaction_dt").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("ops"))
    )
    per_ccy = Window.partitionBy("currency_code")
    return agg.withColumn("share", F.col("ops") / F.sum("ops").over(per_ccy))


AMOUNT_HISTOGRAM_SQL = """
SELECT currency_code,
       CASE WHEN amount < 0 THEN 'neg' WHEN amount = 0 THEN 'zero' ELSE 'pos' END AS sign,
       CASE WHEN amount = 0 THEN 0 ELSE length(replace(CAST(amount AS VARCHAR), '-', '')) END AS digits,
       count(*) AS ops, CAST(sum(amount) AS BIGINT) AS amount_sum
FROM operations
WHERE status = 'done' AND account_number_from > 0 AND currency_code IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2, 3
"""


def amount_histogram(operations: DataFrame) -> DataFrame:
    """Completed operations per currency, sign and number of digits of the amount."""
    amount = F.col("amount")
    sign = F.when(amount < 0, "neg").when(amount == 0, "zero").otherwise("pos")
    # Digits from the text, so no absolute value can overflow.
    digits = F.when(amount == 0, F.lit(0)).otherwise(
        F.length(F.regexp_replace(amount.cast("string"), "-", ""))
    )
    return (
        operations.where(completed() & F.col("currency_code").isNotNull() & amount.isNotNull())
        .groupBy("currency_code", sign.alias("sign"), digits.cast("int").alias("digits"))
        .agg(F.count(F.lit(1)).alias("ops"), F.sum("amount").alias("amount_sum"))
    )


def _active_days(operations: DataFrame) -> DataFrame:
    """Distinct (day, sender) pairs of completed operations, with the sender's
    first active day. The window is keyed by sender over distinct pairs, so
    even the busiest sender holds at most one row per day."""
    pairs = counted_with_day(operations).select("day", "sender").distinct()
    return pairs.withColumn("first_day", F.min("day").over(Window.partitionBy("sender")))


NEW_AND_RETURNING_SENDERS_SQL = """
WITH p AS (
  SELECT DISTINCT CAST(transaction_dt AS DATE) AS day, account_number_from AS sender
  FROM operations
  WHERE status = 'done' AND account_number_from > 0 AND transaction_dt IS NOT NULL
), f AS (SELECT sender, min(day) AS first_day FROM p GROUP BY sender),
d AS (
  SELECT p.day, count(*) AS active, count(*) FILTER (WHERE p.day = f.first_day) AS new_senders
  FROM p JOIN f USING (sender) GROUP BY p.day
)
SELECT day, active, new_senders, active - new_senders AS returning,
       CAST(sum(new_senders) OVER (ORDER BY day) AS BIGINT) AS cumulative
FROM d
"""


def new_and_returning_senders(operations: DataFrame) -> DataFrame:
    """Per day: active senders, first-timers, returning ones and all seen so far.

    The running total's window has one row per day; the heavy work is the two
    shuffles keyed by (day, sender) and by sender.
    """
    per_day = (
        _active_days(operations)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.count_if(F.col("day") == F.col("first_day")).alias("new_senders"),
        )
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "day",
        "active",
        "new_senders",
        (F.col("active") - F.col("new_senders")).alias("returning"),
        F.sum("new_senders").over(running).cast("long").alias("cumulative"),
    )


SENDER_COHORT_RETENTION_SQL = """
WITH p AS (
  SELECT DISTINCT CAST(transaction_dt AS DATE) AS day, account_number_from AS sender
  FROM operations
  WHERE status = 'done' AND account_number_from > 0 AND transaction_dt IS NOT NULL
), f AS (SELECT sender, min(day) AS cohort_day FROM p GROUP BY sender),
c AS (SELECT cohort_day, count(*) AS cohort_size FROM f GROUP BY cohort_day),
a AS (
  SELECT f.cohort_day, CAST(p.day - f.cohort_day AS INTEGER) AS day_offset, count(*) AS active
  FROM p JOIN f USING (sender) GROUP BY 1, 2
)
SELECT cohort_day, day_offset, cohort_size, active, active / cohort_size AS retention
FROM a JOIN c USING (cohort_day)
"""


def sender_cohort_retention(operations: DataFrame) -> DataFrame:
    """Senders grouped by first active day, and how many are active each later day."""
    per_offset = (
        _active_days(operations)
        .groupBy(
            F.col("first_day").alias("cohort_day"),
            F.datediff("day", "first_day").cast("int").alias("day_offset"),
        )
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # Every sender of a cohort is active on offset 0, so that row is the size.
    cohort = Window.partitionBy("cohort_day")
    size = F.max(F.when(F.col("day_offset") == 0, F.col("active"))).over(cohort)
    return per_offset.withColumn("cohort_size", size).select(
        "cohort_day",
        "day_offset",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


HOT_SENDER_SHARE_SQL = """
WITH c AS (
  SELECT CAST(transaction_dt AS DATE) AS day, account_number_from AS sender, count(*) AS n
  FROM operations WHERE transaction_dt IS NOT NULL AND account_number_from IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, sender) AS place,
         sum(n) OVER (PARTITION BY day) AS row_count, count(*) OVER (PARTITION BY day) AS senders
  FROM c
)
SELECT day, CAST(row_count AS BIGINT) AS row_count, senders, sender AS top_sender, n AS top_rows,
       n / row_count AS share
FROM r WHERE place = 1
"""


def hot_sender_share(operations: DataFrame) -> DataFrame:
    """Per day: the sender with the most rows (ties to the smallest id) and its share.

    Counts per (day, sender) are combined map-side, so the hot sender costs one
    row per task; the day-level step then picks the top with a single ``max``
    over (rows, bitwise-not sender), which orders ties by the smallest sender
    without any overflow.
    """
    per_sender = (
        operations.where(
            F.col("transaction_dt").isNotNull() & F.col("account_number_from").isNotNull()
        )
        .groupBy(day_of("transaction_dt").alias("day"), F.col("account_number_from").alias("sender"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = F.max(F.struct(F.col("n"), F.bitwise_not("sender").alias("inv")))
    per_day = per_sender.groupBy("day").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("senders"), top.alias("top")
    )
    return per_day.select(
        "day",
        "row_count",
        "senders",
        F.bitwise_not("top.inv").alias("top_sender"),
        F.col("top.n").alias("top_rows"),
        (F.col("top.n") / F.col("row_count")).alias("share"),
    )


EXACT_DUPLICATE_ROWS_SQL = """
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
       transaction_type, amount, transaction_dt, count(*) AS copies
FROM operations GROUP BY ALL HAVING count(*) > 1
"""


def exact_duplicate_rows(operations: DataFrame) -> DataFrame:
    """Row values that occur more than once (NULL equal to NULL), with their count."""
    return (
        operations.groupBy(*OPERATION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_OPERATION_IDS_SQL = """
SELECT operation_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))),
                CAST([] AS VARCHAR[])) AS statuses,
       min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
FROM (
  SELECT operation_id, status, transaction_dt, count(*) AS n FROM operations
  WHERE operation_id IS NOT NULL
  GROUP BY operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount, transaction_dt
) GROUP BY operation_id HAVING sum(n) > 1
"""


def duplicate_operation_ids(operations: DataFrame) -> DataFrame:
    """Operation ids in two or more rows: copies, distinct versions, statuses and times.

    First the distinct row values are counted (keyed by all columns), then those
    few versions are grouped by id, so no id's rows are gathered in one place.
    """
    versions = (
        operations.where(F.col("operation_id").isNotNull())
        .groupBy(*OPERATION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy("operation_id")
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.sort_array(F.collect_set("status")).alias("statuses"),
            F.min("transaction_dt").alias("first_dt"),
            F.max("transaction_dt").alias("last_dt"),
        )
        .where(F.col("copies") > 1)
    )


FAN_OUT_SENDERS_SQL = """
SELECT CAST(transaction_dt AS DATE) AS day, account_number_from AS sender,
       count(DISTINCT account_number_to) AS receivers, count(*) AS ops
FROM operations
WHERE status = 'done' AND account_number_from > 0 AND transaction_dt IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT account_number_to) >= 20
"""


def fan_out_senders(operations: DataFrame, min_receivers: int = 20) -> DataFrame:
    """Senders paying at least ``min_receivers`` distinct receivers in one day."""
    return (
        counted_with_day(operations)
        .groupBy("day", "sender")
        .agg(
            F.count_distinct("account_number_to").alias("receivers"),
            F.count(F.lit(1)).alias("ops"),
        )
        .where(F.col("receivers") >= min_receivers)
    )


RECIPROCAL_TRANSFERS_SQL = """
WITH c AS (
  SELECT CAST(transaction_dt AS DATE) AS day, account_number_from AS s, account_number_to AS r
  FROM operations
  WHERE status = 'done' AND account_number_from > 0 AND transaction_dt IS NOT NULL
    AND account_number_to > 0 AND account_number_to <> account_number_from
)
SELECT day, least(s, r) AS account_a, greatest(s, r) AS account_b,
       count(*) FILTER (WHERE s < r) AS ops_ab, count(*) FILTER (WHERE s > r) AS ops_ba
FROM c GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE s < r) > 0 AND count(*) FILTER (WHERE s > r) > 0
"""


def reciprocal_transfers(operations: DataFrame) -> DataFrame:
    """Account pairs that paid each other on the same day.

    Each row is keyed by its unordered pair (least, greatest), so one
    aggregation counts both directions; no self-join of the operations.
    """
    s, r = F.col("account_number_from"), F.col("account_number_to")
    rows = counted_with_day(operations).where((r > 0) & (r != s))
    agg = rows.groupBy(
        "day", F.least(s, r).alias("account_a"), F.greatest(s, r).alias("account_b")
    ).agg(F.count_if(s < r).alias("ops_ab"), F.count_if(s > r).alias("ops_ba"))
    return agg.where((F.col("ops_ab") > 0) & (F.col("ops_ba") > 0))


def _micros(ts: str):
    """Microseconds since 1970-01-01 of a zoneless timestamp (no zone applied)."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)")


def velocity_bursts(operations: DataFrame, window_minutes: int = 10, min_ops: int = 10) -> DataFrame:
    """Senders whose completed operations reach ``min_ops`` within a sliding
    window of ``window_minutes`` ([t, t + window) for each of their rows t).

    A sender can hold a large part of all rows, so rows meet only within a
    minute. The window of t holds the whole minutes from its own on, less the
    rows of its minute before t, plus those of the minute in which it ends that
    come before its end. Rows are counted per time first, so repeats cost nothing.
    Only minutes that reach ``min_ops`` together with all those that the window can
    touch are looked into; they are few.
    """
    minute, span = 60_000_000, window_minutes * 60_000_000
    times = (
        counted_with_day(operations)
        .groupBy("sender", "transaction_dt")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("us", _micros("transaction_dt"))
        .withColumn("minute", F.floor(F.col("us") / minute))
    )
    # At most one row per minute of a sender, however many operations it holds.
    following = Window.partitionBy("sender").orderBy("minute")
    within = lambda minutes: F.sum("n").over(following.rangeBetween(0, minutes))
    whole = (
        times.groupBy("sender", "minute")
        .agg(F.sum("n").alias("n"))
        .select("sender", "minute", within(window_minutes - 1).alias("whole"), within(window_minutes).alias("most"))
        .where(F.col("most") >= min_ops)
    )
    own = F.struct("minute", "us", "transaction_dt", "n", (-F.col("n")).alias("change"))
    end = F.struct(
        (F.col("minute") - window_minutes).alias("minute"),
        (F.col("us") - span).alias("us"),
        F.lit(None).cast("timestamp_ntz").alias("transaction_dt"),
        F.lit(0).cast("long").alias("n"),
        F.col("n").alias("change"),
    )
    events = times.select("sender", F.explode(F.array(own, end)).alias("event")).select("sender", "event.*")
    before = Window.partitionBy("sender", "minute").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    counted = (
        events.join(whole, ["sender", "minute"])
        .withColumn("change", F.coalesce(F.sum("change").over(before), F.lit(0)))
        .where(F.col("n") > 0)
        .withColumn("ops", F.col("whole") + F.col("change"))
    )
    best = F.max(F.struct(F.col("ops"), F.bitwise_not("us").alias("inv"), F.col("transaction_dt")))
    per_sender = counted.groupBy("sender").agg(
        best.alias("best"), F.sum(F.when(F.col("ops") >= min_ops, F.col("n")).otherwise(0)).alias("bursts")
    )
    return per_sender.where(F.col("best.ops") >= min_ops).select(
        "sender",
        F.col("best.ops").alias("max_ops"),
        F.col("best.transaction_dt").alias("burst_start"),
        "bursts",
    )


# DuckDB statements of the pipeline's building blocks.
FILTER_DAY_SQL = "SELECT * FROM operations WHERE CAST(transaction_dt AS DATE) = DATE '2022-10-09'"
FILTER_COMPLETED_SQL = "SELECT * FROM operations WHERE status = 'done' AND account_number_from > 0"
FILTER_BASE_QUOTES_SQL = "SELECT * FROM currencies WHERE currency_code_with = 420"
DISTINCT_RATE_TIMES_SQL = "SELECT DISTINCT date_update FROM currencies"
JOIN_DAILY_RATE_SQL = """
WITH rates AS (
  SELECT CAST(date_update AS DATE) AS day, currency_code, currency_with_div AS rate
  FROM currencies WHERE currency_code_with = 420
  UNION ALL
  SELECT CAST(date_update AS DATE), 420, CAST(1.000 AS DECIMAL(5,3)) FROM (SELECT DISTINCT date_update FROM currencies)
)
SELECT o.*, CAST(o.transaction_dt AS DATE) AS day, r.rate, o.amount * r.rate AS value
FROM operations o JOIN rates r
  ON r.day = CAST(o.transaction_dt AS DATE) AND r.currency_code = o.currency_code
WHERE o.status = 'done' AND o.account_number_from > 0
"""


# --- late arrivals -----------------------------------------------------------

# DuckDB statement of the late arrivals per day and days late.
LATE_OPERATIONS_SQL = """
WITH a AS (
  SELECT *, CAST(transaction_dt AS DATE) AS day FROM operation_arrivals
  WHERE CAST(transaction_dt AS DATE) <= CAST(arrived_at AS DATE)
), f AS (SELECT day, min(arrived_at) AS first_at FROM a GROUP BY day),
l AS (SELECT a.*, (SELECT max(f.day) FROM f WHERE f.day > a.day AND f.first_at < a.arrived_at) AS latest FROM a)
SELECT day, CAST(latest - day AS INTEGER) AS days_late, count(*) AS operations,
       count(*) FILTER (WHERE status = 'done' AND account_number_from > 0) AS completed,
       any_value(n) AS day_operations
FROM l JOIN (SELECT day, count(*) AS n FROM a GROUP BY day) USING (day)
WHERE latest IS NOT NULL GROUP BY 1, 2
"""


def late_operations(arrivals: DataFrame) -> DataFrame:
    """Per day and days late: operations that arrived after some row of a later
    day, to size how many days back the nightly mart must re-run.

    Rows dated after their arrival have a wrong clock and are left out. What a row
    is compared with is the latest day that had begun to arrive before it. That is
    a step function of time with one step per day, cut at midnight so that rows
    find their step by the date they arrived.
    """
    rows = arrivals.withColumn("day", F.to_date("transaction_dt")).where(F.col("day") <= F.to_date("arrived_at"))
    firsts = rows.groupBy("day").agg(F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at"))
    in_turn = Window.orderBy("first_at", "day")
    steps = firsts.select(
        "first_at",
        F.max("day").over(in_turn).alias("begun"),
        F.coalesce(F.lead("first_at").over(in_turn), F.max("last_at").over(Window.partitionBy())).alias("until"),
    )
    steps = steps.withColumn("date", F.explode(F.sequence(F.to_date("first_at"), F.to_date("until"))))
    here = (F.to_date("arrived_at") == F.col("date")) & (F.col("arrived_at") > F.col("first_at")) & (F.col("arrived_at") <= F.col("until"))
    late = rows.join(F.broadcast(steps), here).where(F.col("begun") > F.col("day"))
    counted = late.groupBy("day", F.datediff("begun", "day").alias("days_late")).agg(
        F.count(F.lit(1)).alias("operations"), F.count_if(completed()).alias("completed")
    )
    return counted.join(rows.groupBy("day").agg(F.count(F.lit(1)).alias("day_operations")), "day")
