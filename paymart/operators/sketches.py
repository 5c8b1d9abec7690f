"""Approximate and sampled answers with stated error bounds.

Each one is a mergeable aggregate (HyperLogLog++, a quantile sketch) or a
per-row decision, so it runs in the map-side partial aggregation and never
gathers a group in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators.reports import counted_with_day

# Relative standard deviation of the HyperLogLog++ estimate. A bound of 5 %
# on every row is five standard deviations at 1 %.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: the rank error is at most n / accuracy,
# 0.01 % of a group, well inside a 1 % bound.
QUANTILE_ACCURACY = 10_000


def approx_distinct_senders(operations: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day and currency: exact completed-operation count and an
    approximate count of distinct senders (HyperLogLog++, relative error ``rsd``).

    Repeated senders cannot raise the estimate: the sketch registers hold the
    maximum over hashes, so a repeat changes nothing.
    """
    return (
        counted_with_day(operations)
        .where(F.col("currency_code").isNotNull())
        .groupBy("day", "currency_code")
        .agg(
            F.count(F.lit(1)).alias("ops"),
            F.approx_count_distinct("sender", rsd).alias("approx_senders"),
        )
    )


def amount_quantiles_approx(
    operations: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per currency: exact count and approximate 50th, 90th and 99th percentile
    of completed operation amounts; each is an amount of the group."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = (
        operations.where(
            (F.col("status") == "done")
            & (F.col("account_number_from") > 0)
            & F.col("currency_code").isNotNull()
            & F.col("amount").isNotNull()
        )
        .groupBy("currency_code")
        .agg(F.count(F.lit(1)).alias("ops"), q.alias("q"))
    )
    return agg.select(
        "currency_code",
        "ops",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def heavy_hitter_senders(operations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per day, every sender with at least ``min_share`` of the day's completed
    operations, with its count.

    Counts per (day, sender) are exact: Spark combines them map-side, so a hot
    sender becomes one row per task before the shuffle, and the day totals are
    a second, tiny aggregate. Exact counts meet any approximate guarantee.
    """
    per_sender = counted_with_day(operations).groupBy("day", "sender").agg(
        F.count(F.lit(1)).alias("est_ops")
    )
    per_day = per_sender.groupBy("day").agg(F.sum("est_ops").alias("day_ops"))
    return (
        per_sender.join(F.broadcast(per_day), "day")
        .where(F.col("est_ops") >= F.col("day_ops") * F.lit(min_share))
        .select("day", "sender", "est_ops", "day_ops")
    )


def stratified_sample(
    operations: DataFrame,
    stratum: str = "currency_code",
    fraction: float = 0.01,
    keep_below: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Rows of each stratum kept with probability ``fraction``; strata with
    fewer than ``keep_below`` rows are kept whole (NULL is its own stratum).

    The stratum sizes are one aggregate, which Spark broadcasts if it is small;
    each row is then kept or dropped on its own, so nothing is gathered. Its number
    is drawn as the table is read, before the join can change the order of rows, so
    a task that runs again draws the same ones.
    """
    names = operations.columns
    sizes = operations.groupBy(stratum).agg(F.count(F.lit(1)).alias("__n"))
    drawn = operations.withColumn("__draw", F.rand(seed))
    joined = drawn.join(
        sizes, drawn[stratum].eqNullSafe(sizes[stratum]), "inner"
    ).drop(sizes[stratum])
    keep = (F.col("__n") < keep_below) | (F.col("__draw") < F.lit(fraction))
    return joined.where(keep).select(*names)
