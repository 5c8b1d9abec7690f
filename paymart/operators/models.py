"""Learned scores over operations: failure probability, unusual amounts,
a turnover forecast and sender segments.

Training and scoring run as Spark ML pipelines (distributed feature building,
logistic regression and k-means); robust statistics use mergeable quantile
sketches, so no group of rows is ever gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.columns import day_of
from paymart.operators.rates import daily_rate_totals, join_rate_totals
from paymart.operators.reports import counted_with_day
from paymart.workspace import checkpoint_root

# --- failure classifier -----------------------------------------------------

def labelled_operations(operations: DataFrame) -> DataFrame:
    """Operations with status exactly 'failed' (1) or 'done' (0), a time and an amount."""
    label = F.when(F.col("status") == "failed", 1).when(F.col("status") == "done", 0)
    return operations.where(
        F.col("transaction_dt").isNotNull() & F.col("amount").isNotNull() & label.isNotNull()
    ).withColumn("label", label.cast("int"))


def failure_features(operations: DataFrame) -> DataFrame:
    """Model inputs from every column except status: size and sign of the
    amount, hour of day, night flag, day of week, type, currency and whether
    the sender is a system account."""
    amount = F.col("amount").cast("double")
    return operations.select(
        "*",
        F.log1p(F.abs(amount)).alias("f_log_amount"),
        (amount < 0).cast("double").alias("f_negative"),
        F.hour("transaction_dt").cast("string").alias("c_hour"),
        F.dayofweek("transaction_dt").cast("string").alias("c_weekday"),
        F.coalesce(F.col("transaction_type"), F.lit("<null>")).alias("c_type"),
        F.coalesce(F.col("currency_code").cast("string"), F.lit("<null>")).alias("c_currency"),
        (F.coalesce(F.col("account_number_from"), F.lit(0)) <= 0).cast("double").alias("f_system"),
    )


_CATEGORIES = ["c_hour", "c_weekday", "c_type", "c_currency"]


def failure_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in _CATEGORIES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_i" for c in _CATEGORIES], outputCols=[f"{c}_v" for c in _CATEGORIES], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=["f_log_amount", "f_negative", "f_system"] + [f"{c}_v" for c in _CATEGORIES],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_failure_model(operations: DataFrame, train_until: dt.date, model_path: str) -> PipelineModel:
    """Fit on labelled rows of days up to ``train_until`` and save the model."""
    train = failure_features(labelled_operations(operations)).where(
        day_of("transaction_dt") <= F.lit(train_until)
    )
    model = failure_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    return model


def score_failures(operations: DataFrame, model_path: str, first: dt.date, last: dt.date) -> DataFrame:
    """(operation_id, transaction_dt, label, score) for labelled rows of
    ``first``..``last``, scored by the saved model without retraining."""
    model = PipelineModel.load(model_path)
    rows = failure_features(labelled_operations(operations)).where(
        day_of("transaction_dt").between(F.lit(first), F.lit(last))
    )
    return model.transform(rows).select(
        "operation_id",
        "transaction_dt",
        "label",
        vector_to_array("probability")[1].alias("score"),
    )


# --- unusual amounts -------------------------------------------------------

# Minimum operations of a sender in a currency before its amounts are scored.
MIN_HISTORY = 5
# Scale of the median absolute deviation that matches a normal standard deviation.
MAD_TO_SIGMA = 1.4826


def amount_anomaly_scores(operations: DataFrame, currencies: DataFrame) -> DataFrame:
    """Robust z-score of each completed operation's amount within its sender
    and currency: |amount - median| / (1.4826 * MAD), with a floor of one minor
    unit on the scale; NULL when the pair has fewer than ``MIN_HISTORY`` rows.

    Median and MAD come from quantile sketches merged across tasks, so a
    sender with a third of all rows costs no more than any other.
    """
    ops = join_rate_totals(counted_with_day(operations), daily_rate_totals(currencies)).where(
        F.col("amount").isNotNull()
    )
    # One key for both, so that rows without a currency form a pair of their own.
    ops = ops.withColumn("pair", F.struct("sender", "currency_code"))
    med = ops.groupBy("pair").agg(
        F.count(F.lit(1)).alias("history"),
        F.percentile_approx("amount", 0.5, 10_000).alias("median_amount"),
    )
    # Spark broadcasts the pairs if they are few, and splits a hot pair's rows if they are not.
    checkpoint_root(operations.sparkSession)
    dev = ops.join(med, "pair").withColumn("abs_dev", F.abs(F.col("amount") - F.col("median_amount"))).checkpoint()
    mad = dev.groupBy("pair").agg(F.percentile_approx("abs_dev", 0.5, 10_000).alias("mad"))
    scale = F.greatest(F.col("mad") * F.lit(MAD_TO_SIGMA), F.lit(1.0))
    scored = dev.join(mad, "pair")
    return scored.select(
        "operation_id",
        "sender",
        "currency_code",
        "transaction_dt",
        "amount",
        F.col("value").cast("decimal(38,3)").alias("base_value"),
        "history",
        "median_amount",
        "mad",
        F.when(F.col("history") >= MIN_HISTORY, F.col("abs_dev") / scale).alias("score"),
    )


# --- turnover forecast -----------------------------------------------------


def turnover_forecast(mart: DataFrame, horizon: int = 7, level_days: int = 7) -> DataFrame:
    """Per currency, a forecast of daily turnover for the ``horizon`` days after
    the last mart day: the mean over the last ``level_days`` days, in which a day
    without operations counts as 0, times a day-of-week factor (mean of that
    weekday over the mean of all days). All currencies get the same days.

    The mart has one row per day and currency, so every step here works on a
    table of days x currencies rows.
    """
    daily = mart.select(
        F.col("date_update").cast("date").alias("day"),
        "currency_from",
        F.col("amount_total").cast("double").alias("amount"),
    ).where(F.col("amount").isNotNull())
    last_day = daily.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    recent = F.col("day") > F.date_sub(F.lit(last_day), level_days)
    # Days on which no currency has a mart row, for want of quotes, tell nothing about turnover.
    n_days = max(daily.where(recent).select("day").distinct().count(), 1)
    level = daily.groupBy("currency_from").agg((F.sum(F.when(recent, F.col("amount")).otherwise(0.0)) / n_days).alias("level"))
    overall = daily.groupBy("currency_from").agg(
        F.avg("amount").alias("mean_all"), F.count(F.lit(1)).alias("history_days")
    )
    weekday = daily.groupBy("currency_from", F.dayofweek("day").alias("weekday")).agg(
        F.avg("amount").alias("mean_weekday")
    )
    horizon_days = level.select(
        "currency_from",
        "level",
        F.explode(F.sequence(F.date_add(F.lit(last_day), 1), F.date_add(F.lit(last_day), horizon))).alias("day"),
    ).withColumn("weekday", F.dayofweek("day"))
    joined = horizon_days.join(overall, "currency_from").join(weekday, ["currency_from", "weekday"], "left")
    factor = F.when(
        (F.col("mean_all") != 0) & F.col("mean_weekday").isNotNull(), F.col("mean_weekday") / F.col("mean_all")
    ).otherwise(F.lit(1.0))
    return joined.select(
        "currency_from",
        "day",
        F.round(F.col("level") * factor).cast("long").alias("forecast_amount"),
        F.col("level").alias("level"),
        factor.alias("weekday_factor"),
        "history_days",
    )


# --- sender segments -------------------------------------------------------

SEGMENT_FEATURES = ["log_ops", "log_turnover", "currencies", "mean_log_amount", "night_share", "negative_share", "active_days"]


def sender_profiles(operations: DataFrame, currencies: DataFrame) -> DataFrame:
    """Per sender: volume, base-currency turnover, currencies, typical amount,
    share of night-time and of negative operations, and active days."""
    ops = join_rate_totals(counted_with_day(operations), daily_rate_totals(currencies))
    hour, amount = F.hour("transaction_dt"), F.col("amount")
    # Few rows are left per sender before its currencies and days are counted.
    daily = ops.groupBy("sender", "currency_code", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.abs(F.col("value"))).alias("turnover"),
        F.sum(F.log1p(F.abs(amount.cast("double")))).alias("log_amounts"),
        F.count("amount").alias("amounts"),
        F.count_if(amount < 0).alias("negative"),
        F.count_if((hour < 6) | (hour >= 22)).alias("night"),
        F.count("transaction_dt").alias("timed"),
    )
    agg = daily.groupBy("sender").agg(
        F.sum("n").alias("ops"),
        F.sum("turnover").cast("double").alias("turnover"),
        F.count_distinct("currency_code").alias("currencies"),
        F.try_divide(F.sum("log_amounts"), F.sum("amounts")).alias("mean_log_amount"),
        F.try_divide(F.sum("night"), F.sum("timed")).alias("night_share"),
        F.try_divide(F.sum("negative"), F.sum("amounts")).alias("negative_share"),
        F.count_distinct("day").alias("active_days"),
    )
    return agg.select(
        "sender",
        "ops",
        F.log1p(F.col("ops").cast("double")).alias("log_ops"),
        F.log1p(F.coalesce(F.col("turnover"), F.lit(0.0))).alias("log_turnover"),
        F.col("currencies").cast("double").alias("currencies"),
        F.coalesce(F.col("mean_log_amount"), F.lit(0.0)).alias("mean_log_amount"),
        F.coalesce(F.col("night_share"), F.lit(0.0)).alias("night_share"),
        F.coalesce(F.col("negative_share"), F.lit(0.0)).alias("negative_share"),
        F.col("active_days").cast("double").alias("active_days"),
    )


def sender_segments(operations: DataFrame, currencies: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Senders clustered with k-means on standardised behaviour features."""
    checkpoint_root(operations.sparkSession)
    profiles = sender_profiles(operations, currencies).checkpoint()
    assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    return model.transform(profiles).select("sender", F.col("segment").cast("int"), "ops", *SEGMENT_FEATURES)
