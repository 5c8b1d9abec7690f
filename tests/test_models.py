"""Learned scores: held-out quality of the failure model, unusual amounts on
made-up rows, and the shape of forecasts and segments."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from paymart import jobs
from paymart.operators import models
from paymart.schemas import TRANSACTIONS
from paymart.sources import tables


def test_failure_model_holds_out_later_days(spark, mid_dir, tmp_path):
    ops = tables.operations(spark, mid_dir)
    path = str(tmp_path / "model")
    models.train_failure_model(ops, dt.date(2022, 10, 24), path)
    assert PipelineModel.load(path) is not None
    scored = models.score_failures(ops, path, dt.date(2022, 10, 25), dt.date(2022, 10, 31))
    labelled = ops.where(
        F.col("status").isin("failed", "done")
        & F.col("amount").isNotNull()
        & F.col("transaction_dt").between(dt.datetime(2022, 10, 25), dt.datetime(2022, 11, 1))
        & (F.col("transaction_dt") < dt.datetime(2022, 11, 1))
    )
    assert scored.count() == labelled.count()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc >= 0.64


def test_anomaly_scores_flag_an_outlier(spark, small_dir):
    # Made-up operations of one sender: ten ordinary amounts and one far off.
    amounts = [100, 102, 98, 101, 99, 100, 103, 97, 100, 101, 50_000]
    rows = [
        (f"op{i}", 77, 5, 420, "c", "done", "t", a, dt.datetime(2022, 10, 3, 12, i, 0))
        for i, a in enumerate(amounts)
    ]
    ops = spark.createDataFrame(rows, TRANSACTIONS.schema)
    scores = {r["operation_id"]: r["score"] for r in models.amount_anomaly_scores(ops, tables.currencies(spark, small_dir)).collect()}
    assert len(scores) == len(amounts)
    assert scores["op10"] > 100
    assert max(v for k, v in scores.items() if k != "op10") < 3


def test_forecast_covers_next_week(spark, small_dir):
    mart = jobs.global_metrics(spark, small_dir)
    fc = models.turnover_forecast(mart).collect()
    last = {r[0]: r[1] for r in mart.groupBy("currency_from").agg(F.max("date_update").cast("date")).collect()}
    per_ccy = {}
    for r in fc:
        per_ccy.setdefault(r["currency_from"], []).append(r["day"])
    for ccy, days in per_ccy.items():
        assert sorted(days) == [last[ccy] + dt.timedelta(days=i) for i in range(1, 8)]


def test_segments_cover_every_sender(spark, small_dir):
    seg = jobs.sender_segments(spark, small_dir)
    senders = (
        tables.operations(spark, small_dir)
        .where("status = 'done' AND account_number_from > 0 AND transaction_dt IS NOT NULL")
        .select("account_number_from")
        .distinct()
        .count()
    )
    assert seg.count() == senders == seg.select("sender").distinct().count()
    assert seg.where((F.col("segment") < 0) | (F.col("segment") >= 5)).count() == 0
