"""Named jobs: each takes a SparkSession and the folder holding the source
tables (``operations``, ``currencies``, ``operation_lines``, ``currency_lines``
as Parquet) and returns its result as a DataFrame.

Jobs that store tables (imports, mart refreshes, backfills, compaction) build
their warehouse in a fresh folder under ``spark.checkpoint.dir`` and return what
they read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart import workspace
from paymart.operators import graph, mart_reports, metrics, models, quality, rate_reports, reports, sketches
from paymart.functions.columns import BASE_CURRENCY, completed, day_range
from paymart.operators.rates import rates_to_base as _rates_to_base
from paymart.plans import daily, history, maintenance, senders
from paymart.schemas import CURRENCIES, TRANSACTIONS
from paymart.sources import delimited, lines, tables
from paymart.sources.warehouse import Warehouse


def global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-currency mart over all days of the source tables."""
    return metrics.global_metrics(
        tables.operations(spark, data_dir), tables.currencies(spark, data_dir)
    )


def rates_to_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates_to_base(tables.currencies(spark, data_dir))


def metrics_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_monthly(
        tables.operations(spark, data_dir), tables.currencies(spark, data_dir)
    )


def metrics_with_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_with_day_totals(
        tables.operations(spark, data_dir), tables.currencies(spark, data_dir)
    )


def global_metrics_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.global_metrics_by_country(
        tables.operations(spark, data_dir), tables.currencies(spark, data_dir)
    )


def global_metrics_carried_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.global_metrics_carried_rates(
        tables.operations(spark, data_dir), tables.currencies(spark, data_dir)
    )


def rates_carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each currency's latest known rate into 420 for every day up to the last operation day."""
    ops = tables.operations(spark, data_dir)
    last = metrics.last_operation_day(ops)
    carried = metrics.rates_carried_forward(tables.currencies(spark, data_dir), last or dt.date(1970, 1, 1))
    return carried if last is not None else carried.limit(0)


# Reports over operations alone.

def _ops_report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(tables.operations(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _rates_report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(tables.currencies(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _pairs_report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(tables.operations(spark, data_dir), tables.currencies(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _mart_report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(global_metrics(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


validate_operations = _ops_report(reports.validate_operations)
status_breakdown = _ops_report(reports.status_breakdown)
type_currency_summary = _ops_report(reports.type_currency_summary)
country_currency_matrix = _ops_report(reports.country_currency_matrix)
self_transfers = _ops_report(reports.self_transfers)
reversal_summary = _ops_report(reports.reversal_summary)
hourly_profile = _ops_report(reports.hourly_profile)
amount_histogram = _ops_report(reports.amount_histogram)
new_and_returning_senders = _ops_report(reports.new_and_returning_senders)
sender_cohort_retention = _ops_report(reports.sender_cohort_retention)
hot_sender_share = _ops_report(reports.hot_sender_share)
exact_duplicate_rows = _ops_report(reports.exact_duplicate_rows)
duplicate_operation_ids = _ops_report(reports.duplicate_operation_ids)
fan_out_senders = _ops_report(reports.fan_out_senders)
reciprocal_transfers = _ops_report(reports.reciprocal_transfers)

rate_quote_conflicts = _rates_report(rate_reports.rate_quote_conflicts)
rate_triangulation_check = _rates_report(rate_reports.rate_triangulation_check)
rate_day_change = _rates_report(rate_reports.rate_day_change)
rate_volatility = _rates_report(rate_reports.rate_volatility)

top_senders_daily = _pairs_report(mart_reports.top_senders_daily)
sender_daily_activity = _pairs_report(mart_reports.sender_daily_activity)
unconverted_operations = _pairs_report(mart_reports.unconverted_operations)
large_transfers = _pairs_report(mart_reports.large_transfers)
account_net_position = _pairs_report(mart_reports.account_net_position)
account_pair_flows = _pairs_report(mart_reports.account_pair_flows)
mart_overcount = _pairs_report(mart_reports.mart_overcount)

turnover_rolling_7d = _mart_report(mart_reports.turnover_rolling_7d)
turnover_day_over_day = _mart_report(mart_reports.turnover_day_over_day)
currency_share_of_day = _mart_report(mart_reports.currency_share_of_day)


# Stateful jobs: each builds its own warehouse in a fresh folder under
# spark.checkpoint.dir and returns what it reads back from it.

EXAMPLE_DAY = dt.date(2022, 10, 9)
RANGE_FIRST = dt.date(2022, 10, 1)
RANGE_LAST = dt.date(2022, 10, 31)


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    wh = Warehouse.fresh(spark, purpose)
    daily.create_tables(wh)
    return wh


def import_transactions_day(spark: SparkSession, data_dir: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    """Staging day ``day`` of transactions after importing it."""
    wh = _warehouse(spark, "import_transactions")
    daily.import_transactions_day(wh, tables.operations(spark, data_dir), day)
    return wh.scan(TRANSACTIONS.name, day).drop("p_day")


def import_currencies_day(spark: SparkSession, data_dir: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    """Staging day ``day`` of quotes after importing it."""
    wh = _warehouse(spark, "import_currencies")
    daily.import_currencies_day(wh, tables.currencies(spark, data_dir), day)
    return wh.scan(CURRENCIES.name, day).drop("p_day")


def refresh_mart_day(spark: SparkSession, data_dir: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    """Mart day ``day`` rebuilt from that day's staging."""
    wh = _warehouse(spark, "refresh_mart")
    daily.import_transactions_day(wh, tables.operations(spark, data_dir), day)
    daily.import_currencies_day(wh, tables.currencies(spark, data_dir), day)
    return daily.refresh_mart_day(wh, day)


def run_day(spark: SparkSession, data_dir: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    """The daily entry point for ``day``: both imports, then the mart day."""
    wh = _warehouse(spark, "run_day")
    return daily.run_day(wh, tables.operations(spark, data_dir), tables.currencies(spark, data_dir), day)


def backfill_range(
    spark: SparkSession, data_dir: str, first: dt.date = RANGE_FIRST, last: dt.date = RANGE_LAST
) -> DataFrame:
    """Mart rows of every day of ``first``..``last`` after a backfill."""
    wh = _warehouse(spark, "backfill")
    return daily.backfill_range(
        wh, tables.operations(spark, data_dir), tables.currencies(spark, data_dir), first, last
    )


def refresh_recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart after every night on which a day of the source was among the last ones."""
    wh = _warehouse(spark, "recent_days")
    arrivals = tables.read_table(spark, data_dir, "operation_arrivals")
    if span := _nights(arrivals):
        daily.catch_up_nights(wh, arrivals, tables.currencies(spark, data_dir), *span)
    return wh.scan(daily.MART).drop("p_day")


def _nights(arrivals: DataFrame) -> tuple[dt.date, dt.date] | None:
    """The first and last night that import a day of ``arrivals``."""
    day = F.col("transaction_dt").cast("date")
    first, last = arrivals.agg(F.min(day), F.max(day)).first()
    return first and (first + dt.timedelta(1), last + dt.timedelta(daily.RECENT_DAYS))


# Export lines and their loads.

def _load_lines(spark: SparkSession, raw: DataFrame, spec) -> DataFrame:
    wh = Warehouse.fresh(spark, f"lines_{spec.name}")
    lines.load_lines(wh, raw, spec)
    return wh.scan(lines.outcomes_table(spec)).select(*lines.output_columns(spec))


def load_operation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every counted operations export line after loading them."""
    return _load_lines(spark, tables.operation_lines(spark, data_dir), TRANSACTIONS)


def load_currency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every counted quote export line after loading them."""
    return _load_lines(spark, tables.currency_lines(spark, data_dir), CURRENCIES)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.reject_summary(tables.operation_lines(spark, data_dir), TRANSACTIONS)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.load_reconciliation(tables.operation_lines(spark, data_dir), TRANSACTIONS)


def days_to_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.days_to_rebuild(tables.operation_lines(spark, data_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export table and number of mart runs missed, the deliveries and lines
    and the cumulative share of lines a re-run window of that many days covers."""
    parts = [
        lines.delivery_lateness(read(spark, data_dir)).select(F.lit(name).alias("source"), "*")
        for name, read in (("operation_lines", tables.operation_lines), ("currency_lines", tables.currency_lines))
    ]
    return parts[0].unionByName(parts[1])


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.duplicate_deliveries(tables.operation_lines(spark, data_dir))


def lines_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart built from what the operation and quote export lines load."""
    wh = _warehouse(spark, "lines_to_mart")
    daily.load_lines_to_mart(wh, tables.operation_lines(spark, data_dir), tables.currency_lines(spark, data_dir))
    return wh.scan(daily.MART).drop("p_day")


def catch_up_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart after late deliveries: built from the lines that had arrived when
    each day's mart ran, then caught up on just the days the others touch."""
    wh = _warehouse(spark, "catch_up")
    both = [tables.operation_lines(spark, data_dir), tables.currency_lines(spark, data_dir)]
    daily.load_lines_to_mart(wh, *map(lines.delivered_by_mart_run, both))
    daily.load_lines_to_mart(wh, *map(lines.delivered_late, both))
    return wh.scan(daily.MART).drop("p_day")


def mart_day_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows that drifted after late deliveries.

    The mart is published from the lines that had arrived when each day's mart
    ran (01:00 the next day); then every delivery is loaded into staging, as a
    later load would, and the stored mart is compared with a recomputation
    from that staging. The rows returned are the days the mart must rebuild,
    with what each rebuild changes.
    """
    wh = _warehouse(spark, "mart_day_diff")
    op_lines = tables.operation_lines(spark, data_dir)
    cur_lines = tables.currency_lines(spark, data_dir)
    daily.load_lines_to_mart(wh, lines.delivered_by_mart_run(op_lines), lines.delivered_by_mart_run(cur_lines))
    lines.load_lines(wh, op_lines, TRANSACTIONS)
    lines.load_lines(wh, cur_lines, CURRENCIES)
    return mart_reports.mart_day_diff(
        wh.scan(daily.MART).drop("p_day"),
        wh.scan(TRANSACTIONS.name).drop("p_day"),
        wh.scan(CURRENCIES.name).drop("p_day"),
    )


def export_day_csv(spark: SparkSession, data_dir: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    """(p_day, line) read back from the files of one exported day."""
    folder = workspace.new_run_dir(spark, "export")
    delimited.export_day(tables.operations(spark, data_dir), TRANSACTIONS, day, folder)
    return delimited.read_exported(spark, folder, TRANSACTIONS)


def late_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, operations that arrived after rows of a later day, by days late."""
    return reports.late_operations(tables.read_table(spark, data_dir, "operation_arrivals"))


# Maintenance.

def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of staging and mart tables filled with every day, before and after a reset."""
    wh = _warehouse(spark, "reset")
    daily.import_days(wh, tables.operations(spark, data_dir), TRANSACTIONS)
    daily.import_days(wh, tables.currencies(spark, data_dir), CURRENCIES)
    mart = metrics.global_metrics(wh.scan(TRANSACTIONS.name).drop("p_day"), wh.scan(CURRENCIES.name).drop("p_day"))
    wh.replace_days(daily.MART, mart.withColumn("p_day", F.col("date_update").cast("date")))
    names = [TRANSACTIONS.name, CURRENCIES.name, daily.MART]
    before = [wh.scan(t).count() for t in names]
    daily.reset_tables(wh)
    rows = [(t, n, wh.scan(t).count()) for t, n in zip(names, before)]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")


def compact_calendar(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2023, 1, 15)) -> DataFrame:
    """(tier, period, days, row_count) of a compacted copy of operations."""
    folder = workspace.new_run_dir(spark, "compact")
    maintenance.compact_calendar(tables.operations(spark, data_dir), TRANSACTIONS, as_of, folder)
    return maintenance.compaction_summary(spark.read.parquet(folder), TRANSACTIONS)


def compact_calendar_next_day(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2022, 12, 31)) -> DataFrame:
    """(tier, period, row_count, rewritten) of a compacted copy of operations that was
    made as of one day and brought up to date the day after: only periods that
    became due or whose rows changed are written again."""
    copy = maintenance.CompactedCopy(spark, workspace.new_run_dir(spark, "compacted-copy"))
    operations = tables.operations(spark, data_dir)
    copy.update(operations, as_of)
    latest = copy.update(operations, as_of + dt.timedelta(days=1))
    return copy.record().select("tier", "period", "row_count", (F.col("run") == latest).alias("rewritten"))


STAGED_FIRST = dt.date(2022, 9, 24)
STAGED_LAST = dt.date(2022, 10, 31)


def _staged_operations(spark: SparkSession, data_dir: str, purpose: str) -> Warehouse:
    wh = _warehouse(spark, purpose)
    daily.import_days(wh, tables.operations(spark, data_dir), TRANSACTIONS, STAGED_FIRST, STAGED_LAST)
    return wh


def purge_days(
    spark: SparkSession, data_dir: str, first: dt.date = dt.date(2022, 10, 10), last: dt.date = dt.date(2022, 10, 12)
) -> DataFrame:
    """Rows per stored staging day after purging ``first``..``last``."""
    wh = _staged_operations(spark, data_dir, "purge")
    tabs = [TRANSACTIONS.name, daily.rejects_table(TRANSACTIONS)]
    maintenance.purge_days(wh, tabs, first, last)
    return maintenance.day_counts(wh, TRANSACTIONS.name)


def cluster_staging_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """(p_day, row_count, files_sorted) after the clustered rewrite of staging."""
    wh = _staged_operations(spark, data_dir, "cluster")
    maintenance.cluster_layout(wh, TRANSACTIONS)
    return maintenance.files_sorted(wh, TRANSACTIONS)


def current_operation_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per operation_id with its latest version."""
    wh = Warehouse.fresh(spark, "current_state")
    history.merge_operations(wh, tables.operations(spark, data_dir))
    return history.current_state(wh)


def operation_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each operation had each status, late versions in their place."""
    wh = Warehouse.fresh(spark, "status_history")
    history.merge_statuses(wh, tables.read_table(spark, data_dir, "operation_arrivals"))
    return history.status_periods(wh)


def active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct senders over the last 1, 7 and 30 days, per day and currency, from stored summaries."""
    wh = Warehouse.fresh(spark, "senders")
    senders.summarise_senders(wh, tables.operations(spark, data_dir))
    return senders.active_senders(wh)


# Sketches, samples, bursts and graphs.

approx_distinct_senders = _ops_report(sketches.approx_distinct_senders)
amount_quantiles_approx = _ops_report(sketches.amount_quantiles_approx)
heavy_hitter_senders = _ops_report(sketches.heavy_hitter_senders)
stratified_sample = _ops_report(sketches.stratified_sample)
velocity_bursts = _ops_report(reports.velocity_bursts)
account_components = _ops_report(graph.connected_components)
account_pagerank = _ops_report(graph.pagerank)


# Learned scores.

TRAIN_UNTIL = dt.date(2022, 10, 24)
SCORE_FIRST = dt.date(2022, 10, 25)
SCORE_LAST = dt.date(2022, 10, 31)


def failure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure probability of labelled operations of the last week, from a model
    trained on earlier days and saved before scoring."""
    ops = tables.operations(spark, data_dir)
    path = workspace.new_run_dir(spark, "failure-model")
    models.train_failure_model(ops, TRAIN_UNTIL, path)
    return models.score_failures(ops, path, SCORE_FIRST, SCORE_LAST)


amount_anomaly_scores = _pairs_report(models.amount_anomaly_scores)
sender_segments = _pairs_report(models.sender_segments)
turnover_forecast = _mart_report(models.turnover_forecast)


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: operations extracted, loaded and rejected by the daily import,
    quotes loaded, and mart rows built from the loaded rows."""
    return quality.load_row_counts(tables.operations(spark, data_dir), tables.currencies(spark, data_dir))


# Building blocks of the pipeline, each as a query of its own.

def filter_day(spark: SparkSession, data_dir: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    """Operations of one day; the range reaches the scan as pushed filters."""
    return tables.operations(spark, data_dir).where(day_range("transaction_dt", day))


def filter_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed operations: status exactly 'done' and a sender above 0."""
    return tables.operations(spark, data_dir).where(completed())


def filter_base_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes into the base currency."""
    cur = tables.currencies(spark, data_dir)
    return cur.where(cur.currency_code_with == BASE_CURRENCY)


def distinct_rate_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct quote times (full timestamps, NULL once)."""
    return tables.currencies(spark, data_dir).select("date_update").distinct()


def join_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed operations joined to every same-day rate row of their currency,
    with the rate and the converted value."""
    conv = metrics.converted_operations(tables.operations(spark, data_dir), tables.currencies(spark, data_dir))
    return conv.select(*TRANSACTIONS.columns, "day", "rate", "value")


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows of the daily import over every stored day: the raw row,
    the reason and the failing column."""
    wh = _warehouse(spark, "quarantine")
    daily.import_days(wh, tables.operations(spark, data_dir), TRANSACTIONS)
    return wh.scan(daily.rejects_table(TRANSACTIONS))


def table_scan(
    spark: SparkSession, data_dir: str, first: dt.date = dt.date(2022, 10, 9), last: dt.date = dt.date(2022, 10, 11)
) -> DataFrame:
    """Staged operations of ``first``..``last``, read with partition pruning."""
    wh = _staged_operations(spark, data_dir, "scan")
    return wh.scan(TRANSACTIONS.name, first, last)
