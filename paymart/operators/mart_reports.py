"""Reports built on the mart or on its rate join: rolling and day-over-day
turnover, shares, top senders, sender and account flows, unconverted
operations, the largest transfers, the mart audit and the drift of a stored
mart from its staging.

Reports over mart rows work on a table of (days x currencies) rows, which stays
small whatever the size of the operations; their windows are keyed by currency
or day. Reports that need operations once each (not once per matching rate
row) join the per-day rate totals instead of the rate rows, a one-to-one
broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.columns import round_to_long
from paymart.operators.metrics import GLOBAL_METRICS_SQL, MART_COLUMNS, converted_operations, global_metrics_from
from paymart.operators.rates import daily_rate_totals, daily_rates, join_rate_totals
from paymart.operators.reports import counted_with_day

# DuckDB CTEs shared by the statements below: the rate table by day (`rates`),
# counted operations with a day (`cnt`) and their same-day rate pairs (`pairs`).
_DUCK_PAIRS = """
rates AS (
  SELECT CAST(date_update AS DATE) AS day, currency_code, currency_with_div AS rate
  FROM currencies WHERE currency_code_with = 420 AND date_update IS NOT NULL AND currency_code IS NOT NULL
  UNION ALL
  SELECT CAST(date_update AS DATE), 420, CAST(1.000 AS DECIMAL(5,3))
  FROM (SELECT DISTINCT date_update FROM currencies) WHERE date_update IS NOT NULL
), cnt AS (
  SELECT *, CAST(transaction_dt AS DATE) AS day, account_number_from AS sender FROM operations
  WHERE status = 'done' AND account_number_from > 0 AND transaction_dt IS NOT NULL
), pairs AS (
  SELECT cnt.*, rates.rate, amount * rates.rate AS value FROM cnt JOIN rates USING (day, currency_code)
)
"""

_DUCK_MART = f"gm AS ({GLOBAL_METRICS_SQL}), m AS (SELECT CAST(date_update AS DATE) AS day, * FROM gm)"


def mart_days(mart: DataFrame) -> DataFrame:
    """Mart rows with ``day`` as a DATE."""
    return mart.withColumn("day", F.col("date_update").cast("date"))


TURNOVER_ROLLING_7D_SQL = f"""
WITH {_DUCK_MART}
SELECT day, currency_from,
  CAST(sum(amount_total) OVER w AS BIGINT) AS amount_7d,
  CAST(sum(cnt_transactions) OVER w AS BIGINT) AS cnt_7d,
  CAST(count(*) OVER w AS INTEGER) AS days_7d
FROM m
WINDOW w AS (PARTITION BY currency_from ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def turnover_rolling_7d(mart: DataFrame) -> DataFrame:
    """Turnover and joined count per currency over the 7 calendar days ending each day."""
    w = (
        Window.partitionBy("currency_from")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    return mart_days(mart).select(
        "day",
        "currency_from",
        F.sum("amount_total").over(w).alias("amount_7d"),
        F.sum("cnt_transactions").over(w).alias("cnt_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_7d"),
    )


TURNOVER_DAY_OVER_DAY_SQL = f"""
WITH {_DUCK_MART}
SELECT a.day, a.currency_from, a.amount_total, b.amount_total AS prev_amount,
  CASE WHEN b.amount_total <> 0 THEN a.amount_total / b.amount_total - 1 END AS change
FROM m a LEFT JOIN m b ON b.currency_from = a.currency_from AND b.day = a.day - 1
"""


def turnover_day_over_day(mart: DataFrame) -> DataFrame:
    """Turnover against the previous calendar day's row of the same currency.

    ``lag`` is used only when the previous row is exactly one day earlier, so a
    gap is never bridged.
    """
    w = Window.partitionBy("currency_from").orderBy("day")
    m = mart_days(mart)
    prev_day = F.lag("day").over(w)
    prev = F.when(prev_day == F.date_sub("day", 1), F.lag("amount_total").over(w))
    out = m.select("day", "currency_from", "amount_total", prev.alias("prev_amount"))
    change = F.when(
        F.col("prev_amount") != 0, F.col("amount_total") / F.col("prev_amount") - F.lit(1.0)
    )
    return out.withColumn("change", change.cast("double"))


CURRENCY_SHARE_OF_DAY_SQL = f"""
WITH {_DUCK_MART}
SELECT day, currency_from,
  CASE WHEN sum(amount_total) OVER (PARTITION BY day) <> 0
       THEN amount_total / sum(amount_total) OVER (PARTITION BY day) END AS share,
  cnt_transactions / sum(cnt_transactions) OVER (PARTITION BY day) AS cnt_share
FROM m
"""


def currency_share_of_day(mart: DataFrame) -> DataFrame:
    """Each currency's share of the day's turnover and joined count."""
    per_day = Window.partitionBy("day")
    day_amount = F.sum("amount_total").over(per_day)
    share = F.when(day_amount != 0, F.col("amount_total") / day_amount)
    return mart_days(mart).select(
        "day",
        "currency_from",
        share.cast("double").alias("share"),
        (F.col("cnt_transactions") / F.sum("cnt_transactions").over(per_day)).alias("cnt_share"),
    )


TOP_SENDERS_DAILY_SQL = f"""
WITH {_DUCK_PAIRS}, s AS (
  SELECT day, currency_code AS currency_from, sender, sum(value) AS turnover, count(*) AS ops
  FROM pairs GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day, currency_from ORDER BY turnover DESC, sender) AS place
  FROM s WHERE turnover IS NOT NULL
)
SELECT day, currency_from, CAST(place AS INTEGER) AS place, sender,
       CAST(turnover AS DECIMAL(38,3)) AS turnover, ops
FROM r WHERE place <= 5
"""


def top_senders_daily(operations: DataFrame, currencies: DataFrame, places: int = 5) -> DataFrame:
    """Per day and currency, the ``places`` senders with the largest turnover.

    Spark turns the ``row_number() <= places`` filter into a group limit that
    keeps only the top rows of each (day, currency) within every task before
    the window's shuffle.
    """
    per_sender = (
        converted_operations(operations, currencies)
        .where(F.col("day").isNotNull())
        .groupBy("day", F.col("currency_code").alias("currency_from"), F.col("account_number_from").alias("sender"))
        .agg(F.sum("value").alias("turnover"), F.count(F.lit(1)).alias("ops"))
        .where(F.col("turnover").isNotNull())
    )
    w = Window.partitionBy("day", "currency_from").orderBy(F.desc("turnover"), F.asc("sender"))
    ranked = per_sender.withColumn("place", F.row_number().over(w)).where(F.col("place") <= places)
    return ranked.select(
        "day",
        "currency_from",
        F.col("place").cast("int"),
        "sender",
        F.col("turnover").cast("decimal(38,3)"),
        "ops",
    )


SENDER_DAILY_ACTIVITY_SQL = f"""
WITH {_DUCK_PAIRS}, keys AS (SELECT DISTINCT day, currency_code FROM rates),
a AS (
  SELECT day, sender, count(*) AS ops, count(DISTINCT currency_code) AS currencies,
         count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM keys k WHERE k.day = cnt.day AND k.currency_code = cnt.currency_code)) AS unconverted
  FROM cnt GROUP BY 1, 2
), t AS (SELECT day, sender, sum(value) AS turnover FROM pairs GROUP BY 1, 2)
SELECT a.*, CAST(t.turnover AS DECIMAL(38,3)) AS turnover FROM a LEFT JOIN t USING (day, sender)
"""


def sender_daily_activity(operations: DataFrame, currencies: DataFrame) -> DataFrame:
    """Per sender and day: completed operations, currencies, unconverted ones and turnover."""
    ops = join_rate_totals(counted_with_day(operations), daily_rate_totals(currencies))
    return ops.groupBy("day", "sender").agg(
        F.count(F.lit(1)).alias("ops"),
        F.count_distinct("currency_code").alias("currencies"),
        F.count_if(F.col("rate_rows").isNull()).alias("unconverted"),
        F.sum("value").cast("decimal(38,3)").alias("turnover"),
    )


UNCONVERTED_OPERATIONS_SQL = f"""
WITH {_DUCK_PAIRS}
SELECT day, currency_code, count(*) AS operations, count(DISTINCT sender) AS senders,
       CAST(sum(amount) AS BIGINT) AS amount_raw
FROM cnt
WHERE currency_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rates r WHERE r.day = cnt.day AND r.currency_code = cnt.currency_code)
GROUP BY 1, 2
"""


def unconverted_operations(operations: DataFrame, currencies: DataFrame) -> DataFrame:
    """Completed operations with no same-day rate row, per day and currency."""
    keys = daily_rates(currencies).select("day", "currency_code").distinct()
    ops = counted_with_day(operations).where(F.col("currency_code").isNotNull())
    missing = ops.join(F.broadcast(keys), ["day", "currency_code"], "left_anti")
    return missing.groupBy("day", "currency_code").agg(
        F.count(F.lit(1)).alias("operations"),
        F.count_distinct("sender").alias("senders"),
        F.sum("amount").alias("amount_raw"),
    )


LARGE_TRANSFERS_SQL = f"""
WITH {_DUCK_PAIRS}, c AS (SELECT * FROM pairs WHERE value IS NOT NULL),
t AS (SELECT min(value) AS v FROM (SELECT value FROM c ORDER BY value DESC LIMIT 100))
SELECT operation_id, account_number_from, currency_code, transaction_dt, amount, rate, value
FROM c WHERE value >= (SELECT v FROM t)
"""


def large_transfers(operations: DataFrame, currencies: DataFrame, top: int = 100) -> DataFrame:
    """Joined (operation, rate) pairs whose value reaches the ``top``-th largest,
    ties at the boundary all kept.

    The boundary comes from a distributed top-``top`` (each task keeps its own
    ``top`` largest values, then they are merged); only that one number goes to
    the driver, and the pairs are then filtered against it.
    """
    candidates = converted_operations(operations, currencies).where(F.col("value").isNotNull())
    best = candidates.select("value").orderBy(F.desc("value")).limit(top)
    row = best.agg(F.min("value").alias("v"), F.count(F.lit(1)).alias("n")).first()
    if row["n"] >= top:
        candidates = candidates.where(F.col("value") >= F.lit(row["v"]))
    return candidates.select(
        "operation_id", "account_number_from", "currency_code", "transaction_dt", "amount", "rate", "value"
    )


ACCOUNT_NET_POSITION_SQL = f"""
WITH {_DUCK_PAIRS}, f AS (
  SELECT sender AS account, day, value AS o, 0 AS i FROM pairs WHERE value IS NOT NULL
  UNION ALL
  SELECT account_number_to, day, 0, value FROM pairs WHERE value IS NOT NULL AND account_number_to > 0
)
SELECT account, day, CAST(sum(o) AS DECIMAL(38,3)) AS outflow, CAST(sum(i) AS DECIMAL(38,3)) AS inflow,
       CAST(sum(i) - sum(o) AS DECIMAL(38,3)) AS net
FROM f GROUP BY 1, 2
"""


def account_net_position(operations: DataFrame, currencies: DataFrame) -> DataFrame:
    """Per account and day: base-currency outflow, inflow and net.

    Each operation contributes once, valued with its day's rate total; sender
    and receiver sides are stacked and aggregated once, so hot receivers
    collapse map-side like hot senders.
    """
    ops = join_rate_totals(counted_with_day(operations), daily_rate_totals(currencies)).where(
        F.col("value").isNotNull()
    )
    zero = F.lit(0).cast("decimal(38,3)")
    out_side = ops.select(
        F.col("sender").alias("account"), "day", F.col("value").alias("o"), zero.alias("i")
    )
    in_side = ops.where(F.col("account_number_to") > 0).select(
        F.col("account_number_to").alias("account"), "day", zero.alias("o"), F.col("value").alias("i")
    )
    agg = out_side.unionByName(in_side).groupBy("account", "day").agg(
        F.sum("o").cast("decimal(38,3)").alias("outflow"),
        F.sum("i").cast("decimal(38,3)").alias("inflow"),
    )
    return agg.withColumn("net", (F.col("inflow") - F.col("outflow")).cast("decimal(38,3)"))


ACCOUNT_PAIR_FLOWS_SQL = f"""
WITH {_DUCK_PAIRS}, o AS (
  SELECT account_number_from, account_number_to, count(*) AS ops,
         min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
  FROM cnt WHERE account_number_to IS NOT NULL GROUP BY 1, 2
), v AS (
  SELECT account_number_from, account_number_to, sum(value) AS value
  FROM pairs WHERE account_number_to IS NOT NULL GROUP BY 1, 2
)
SELECT o.account_number_from, o.account_number_to, o.ops, CAST(v.value AS DECIMAL(38,3)) AS value,
       o.first_dt, o.last_dt
FROM o LEFT JOIN v USING (account_number_from, account_number_to)
"""


def account_pair_flows(operations: DataFrame, currencies: DataFrame) -> DataFrame:
    """Per (sender, receiver): completed operations, base-currency value and time span."""
    ops = counted_with_day(operations).where(F.col("account_number_to").isNotNull())
    ops = join_rate_totals(ops, daily_rate_totals(currencies))
    return ops.groupBy("account_number_from", "account_number_to").agg(
        F.count(F.lit(1)).alias("ops"),
        F.sum("value").cast("decimal(38,3)").alias("value"),
        F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("last_dt"),
    )


MART_OVERCOUNT_SQL = f"""
WITH dist AS (SELECT DISTINCT * FROM operations),
last AS (SELECT operation_id, max(transaction_dt) AS last_dt FROM operations GROUP BY operation_id),
latest AS (
  SELECT dist.* FROM dist LEFT JOIN last USING (operation_id)
  WHERE last_dt IS NULL OR transaction_dt IS NULL OR transaction_dt = last_dt
), sets AS (
  SELECT 'all' AS kind, * FROM operations
  UNION ALL SELECT 'distinct', * FROM dist
  UNION ALL SELECT 'latest', * FROM latest
), {_DUCK_PAIRS.replace("FROM operations", "FROM sets")}
SELECT day, currency_code AS currency_from,
  count(*) FILTER (kind = 'all') AS cnt_transactions,
  count(*) FILTER (kind = 'distinct') AS cnt_distinct,
  count(*) FILTER (kind = 'latest') AS cnt_latest,
  CAST(round(sum(value) FILTER (kind = 'all')) AS BIGINT) AS amount_total,
  CAST(round(sum(value) FILTER (kind = 'distinct')) AS BIGINT) AS amount_distinct,
  CAST(round(sum(value) FILTER (kind = 'latest')) AS BIGINT) AS amount_latest
FROM pairs GROUP BY ALL
"""


def mart_overcount(operations: DataFrame, currencies: DataFrame) -> DataFrame:
    """How much rows sent again and outdated versions of operations inflate the
    mart: count and turnover per day and currency over all rows, over distinct
    rows, and over the latest version of each operation alone.

    Copies become one row with their number, so the join and the sums see each
    distinct row once. Only completed ones are joined to their operation's last
    time, which any later version sets, completed or not.
    """
    last = operations.where("operation_id IS NOT NULL").groupBy("operation_id").agg(F.max("transaction_dt").alias("last_dt"))
    rows = operations.groupBy(*operations.columns).agg(F.count(F.lit(1)).alias("copies"))
    converted = converted_operations(rows.join(last, "operation_id", "left"), currencies)
    latest = F.coalesce(F.col("transaction_dt") >= F.col("last_dt"), F.lit(True))
    return (
        converted.groupBy("day", F.col("currency_code").alias("currency_from"))
        .agg(
            F.sum("copies").alias("cnt_transactions"),
            F.count(F.lit(1)).alias("cnt_distinct"),
            F.count_if(latest).alias("cnt_latest"),
            F.sum(F.col("value") * F.col("copies")).alias("all_value"),
            F.sum("value").alias("distinct_value"),
            F.sum(F.when(latest, F.col("value"))).alias("latest_value"),
        )
        .select(
            "day", "currency_from", "cnt_transactions", "cnt_distinct", "cnt_latest",
            round_to_long("all_value").alias("amount_total"),
            round_to_long("distinct_value").alias("amount_distinct"),
            round_to_long("latest_value").alias("amount_latest"),
        )
    )


MART_INTEGRITY_CHECK_SQL = f"""
WITH {_DUCK_MART.split(', m AS')[0]},
n AS (
  SELECT id, date_update, currency_from, 'null:' || c AS violation
  FROM gm, (VALUES ('id'), ('date_update'), ('currency_from'), ('amount_total'), ('cnt_transactions'),
                   ('avg_transactions_per_account'), ('cnt_accounts_make_transactions')) v(c)
  WHERE (c = 'id' AND id IS NULL) OR (c = 'date_update' AND date_update IS NULL)
     OR (c = 'currency_from' AND currency_from IS NULL) OR (c = 'amount_total' AND amount_total IS NULL)
     OR (c = 'cnt_transactions' AND cnt_transactions IS NULL)
     OR (c = 'avg_transactions_per_account' AND avg_transactions_per_account IS NULL)
     OR (c = 'cnt_accounts_make_transactions' AND cnt_accounts_make_transactions IS NULL)
)
SELECT * FROM n
UNION ALL
SELECT id, date_update, currency_from, 'duplicate_id'
FROM gm WHERE id IN (SELECT id FROM gm WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
"""


def mart_integrity_check(mart: DataFrame, columns: list[str] = MART_COLUMNS) -> DataFrame:
    """One row per violation of the mart's constraints: 'null:<column>' for each
    NULL column of a stored row, 'duplicate_id' for each row whose id is stored
    more than once."""
    nulls = mart.select(
        "id",
        "date_update",
        "currency_from",
        F.explode(
            F.filter(
                F.array(*[F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in columns]),
                lambda v: v.isNotNull(),
            )
        ).alias("violation"),
    )
    repeated = (
        mart.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("id")
    )
    dups = mart.join(repeated, "id", "left_semi").select(
        "id", "date_update", "currency_from", F.lit("duplicate_id").alias("violation")
    )
    return nulls.unionByName(dups)


# Measures of a mart row, in the order the drift report pairs them.
MART_MEASURES = ["amount_total", "cnt_transactions", "avg_transactions_per_account", "cnt_accounts_make_transactions"]

MART_DAY_DIFF_SQL = f"""
WITH {_DUCK_MART.split(', m AS')[0]},
s AS (SELECT *, true AS present FROM stored_mart),
g AS (SELECT *, true AS present FROM gm)
SELECT coalesce(s.date_update, g.date_update) AS date_update,
       coalesce(s.currency_from, g.currency_from) AS currency_from,
       CASE WHEN s.present IS NULL THEN 'added' WHEN g.present IS NULL THEN 'removed' ELSE 'changed' END AS change,
       s.amount_total AS stored_amount_total, g.amount_total,
       (CASE WHEN g.present THEN g.amount_total ELSE 0 END)
         - (CASE WHEN s.present THEN s.amount_total ELSE 0 END) AS amount_change,
       s.cnt_transactions AS stored_cnt_transactions, g.cnt_transactions,
       s.avg_transactions_per_account AS stored_avg_transactions_per_account, g.avg_transactions_per_account,
       s.cnt_accounts_make_transactions AS stored_cnt_accounts_make_transactions, g.cnt_accounts_make_transactions
FROM s FULL JOIN g ON s.date_update = g.date_update AND s.currency_from = g.currency_from
WHERE s.present IS NULL OR g.present IS NULL
   OR s.amount_total IS DISTINCT FROM g.amount_total
   OR s.cnt_transactions IS DISTINCT FROM g.cnt_transactions
   OR s.avg_transactions_per_account IS DISTINCT FROM g.avg_transactions_per_account
   OR s.cnt_accounts_make_transactions IS DISTINCT FROM g.cnt_accounts_make_transactions
"""


def mart_day_diff(stored: DataFrame, operations: DataFrame, currencies: DataFrame) -> DataFrame:
    """(day, currency) rows where a stored mart differs from the mart recomputed
    over the given staging rows, such as after deliveries that came in after
    the mart ran.

    ``change`` is 'added' for a row only the recomputation has, 'removed' for a
    row only the stored mart has, else 'changed'; each measure is given as
    stored and as recomputed (NULLs compare as equal), and ``amount_change`` is
    the recomputed minus the stored turnover, a missing row counting as 0.
    Both marts hold one row per (day, currency), so the full join between them
    is small whatever the size of the staging rows.
    """
    key = ["date_update", "currency_from"]
    s = stored.select(*key, F.lit(True).alias("in_stored"), *[F.col(m).alias(f"stored_{m}") for m in MART_MEASURES])
    g = global_metrics_from(converted_operations(operations, currencies)).select(
        *key, F.lit(True).alias("in_now"), *MART_MEASURES
    )
    both = s.join(g, key, "full")
    same = F.lit(True)
    for m in MART_MEASURES:
        same = same & F.col(f"stored_{m}").eqNullSafe(F.col(m))
    present = F.col("in_stored").isNotNull() & F.col("in_now").isNotNull()

    def amount(flag: str, col: str):
        return F.when(F.col(flag).isNotNull(), F.col(col)).otherwise(F.lit(0))

    return both.where(~(present & same)).select(
        *key,
        F.when(F.col("in_stored").isNull(), "added")
        .when(F.col("in_now").isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        "stored_amount_total",
        "amount_total",
        (amount("in_now", "amount_total") - amount("in_stored", "stored_amount_total")).alias("amount_change"),
        *[c for m in MART_MEASURES[1:] for c in (f"stored_{m}", m)],
    )
