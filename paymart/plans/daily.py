"""The daily pipeline: import one day of each source table into staging,
rebuild that day of the mart, and the same for a range of days.

Every step is idempotent: staging, quarantine and mart days are replaced, never
appended to, so a rerun or a resumed backfill ends in the same state. Steps of
one day run in order and any failure raises, so a later step never runs on
the output of a failed one.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.columns import BASE_CURRENCY, day_literal, day_of, day_range, ntz, on_days
from paymart.operators.metrics import global_metrics
from paymart.operators.quality import QUARANTINE_COLUMNS, MartCheckError, classify, violations_by_day
from paymart.schemas import CURRENCIES, GLOBAL_METRICS, REJECTS_SCHEMA, TRANSACTIONS, TableSpec
from paymart.sources import layout
from paymart.sources.lines import load_lines
from paymart.sources.warehouse import Warehouse, scratch_copy

log = logging.getLogger(__name__)

MART = GLOBAL_METRICS.name
#: Days that the nightly job imports again.
RECENT_DAYS = 3


def rejects_table(spec: TableSpec) -> str:
    return f"{spec.name}_rej"


def create_tables(wh: Warehouse) -> None:
    """Create the staging tables, their quarantines and the mart if missing."""
    for spec in (TRANSACTIONS, CURRENCIES):
        wh.create(spec.name, spec.schema)
        wh.create(rejects_table(spec), REJECTS_SCHEMA)
    wh.create(MART, GLOBAL_METRICS.schema)


@dataclass
class DayReport:
    day: dt.date
    table: str
    extracted: int = 0
    loaded: int = 0
    rejected: int = 0
    inserted: int = 0


def _split_counts(classified: DataFrame, by: str) -> dict:
    rows = classified.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("rejected_reason").isNotNull()).alias("bad")
    )
    return {r[by]: (r["n"], r["bad"]) for r in rows.collect()}


def import_days(
    wh: Warehouse, source: DataFrame, spec: TableSpec, first: dt.date | None = None, last: dt.date | None = None
) -> list[DayReport]:
    """Copy days ``first``..``last`` of ``source`` into staging ``spec.name``;
    without ``first``, every day that has rows.

    The extract is one range filter pushed to the source scan. Rows are
    classified once into a scratch copy; each day with source rows then has its
    staging and quarantine partitions replaced in one dynamic overwrite per
    table; a day whose rows were all refused is emptied. A day without source
    rows keeps whatever staging holds for it.
    """
    last = last or first
    extract = source.where(day_range(spec.day_column, first, last) if first else F.col(spec.day_column).isNotNull())
    classified = classify(extract, spec).withColumn("p_day", day_of(spec.day_column))
    with scratch_copy(classified, f"import-{spec.name}") as rows:
        counts = _split_counts(rows, "p_day")
        if not counts:
            log.info("%s: no source rows for %s..%s, staging kept", spec.name, first, last)
            return []
        good = rows.where(F.col("rejected_reason").isNull()).select(*spec.columns, "p_day")
        bad = rows.where(F.col("rejected_reason").isNotNull()).select(*QUARANTINE_COLUMNS, "p_day")
        wh.replace_days(spec.name, layout.by_day(good, spec, {d: n - b for d, (n, b) in counts.items()}), arranged=True)
        # A day whose source rows were all refused loads nothing: empty it.
        wh.drop_days(spec.name, [d for d, (n, b) in counts.items() if n == b])
        # Days with source rows but no rejects must lose their old rejects too.
        clean_days = [d for d, (_, b) in counts.items() if b == 0]
        wh.drop_days(rejects_table(spec), clean_days)
        wh.replace_days(rejects_table(spec), bad)
    reports = [
        DayReport(d, spec.name, extracted=n, loaded=n - b, rejected=b)
        for d, (n, b) in sorted(counts.items())
    ]
    for r in reports:
        log.info("%s %s: extracted %d, loaded %d, rejected %d", r.table, r.day, r.extracted, r.loaded, r.rejected)
    return reports


def import_transactions_day(wh: Warehouse, operations: DataFrame, day: dt.date) -> list[DayReport]:
    return import_days(wh, operations, TRANSACTIONS, day)


def import_currencies_day(wh: Warehouse, currencies: DataFrame, day: dt.date) -> list[DayReport]:
    return import_days(wh, currencies, CURRENCIES, day)


@dataclass
class MartReport:
    """Rows inserted per mart day, and what is wrong with days that keep their stored rows."""

    inserted: dict[dt.date, int]
    failed: dict[dt.date, dict[str, int]]


def _publish_mart(wh: Warehouse, result: DataFrame, days: list[dt.date], go_on: bool = False) -> MartReport:
    """Check the computed mart days and publish them.

    Each day is checked on its own (non-NULL columns, unique id). A failing day keeps
    its stored rows. The days after it are published only if the job is to ``go_on``;
    otherwise the failure is raised once those before it are. A day of ``days`` with no
    result rows is cleared.
    """
    with scratch_copy(result.withColumn("p_day", F.col("date_update").cast("date")), "mart") as rows:
        checks = violations_by_day(rows)
        failed = {d: checks[d][1] for d in sorted(checks) if checks[d][1]}
        first = min(failed, default=None)
        if go_on:
            rows = rows.where(~on_days("p_day", failed))
        elif failed:
            rows = rows.where(F.col("p_day") < day_literal(first))
        wh.replace_days(MART, rows)
        wh.drop_days(MART, [d for d in days if d not in checks and (go_on or not failed or d < first)])
    if failed and not go_on:
        raise MartCheckError(f"mart day {first} fails its checks {failed[first]}; it keeps its stored rows")
    return MartReport({d: n for d, (n, _) in checks.items() if d not in failed}, failed)


def rebuild_mart_days(
    wh: Warehouse, days: Iterable[dt.date | None], base: int = BASE_CURRENCY, go_on: bool = False
) -> MartReport:
    """Rebuild just the given mart days from staging. None, the rows without a day,
    has no mart day. With ``go_on``, a day that fails its checks is reported and
    the others are published."""
    days = sorted(set(days) - {None})
    ops, cur = (wh.scan(t.name).where(on_days("p_day", days)) for t in (TRANSACTIONS, CURRENCIES))
    report = _publish_mart(wh, global_metrics(ops, cur, base=base), days, go_on)
    for day, n in sorted(report.inserted.items()):
        log.info("mart %s: inserted %d", day, n)
    for day, wrong in report.failed.items():
        log.error("mart %s: fails its checks %s, stored rows kept", day, wrong)
    return report


def refresh_mart_days(
    wh: Warehouse, first: dt.date, last: dt.date | None = None, base: int = BASE_CURRENCY, go_on: bool = False
) -> MartReport:
    """Rebuild mart days ``first``..``last``: those that staging or the mart holds."""
    stored = {*wh.days(TRANSACTIONS.name), *wh.days(MART)}
    return rebuild_mart_days(wh, [d for d in stored if first <= d <= (last or first)], base, go_on)


def load_lines_to_mart(wh: Warehouse, operation_lines: DataFrame, currency_lines: DataFrame) -> list[dt.date]:
    """Load export lines, be they of new days or late ones, and rebuild just the
    mart days they touch; returns those days.

    Touched are the lines' load days and every day on which rows of their chunks
    stood in staging before or stand there now.
    """
    touched: set[dt.date | None] = set()
    for lines, spec in ((operation_lines, TRANSACTIONS), (currency_lines, CURRENCIES)):
        report = load_lines(wh, lines, spec)
        touched.update(report.touched, (r["load_day"] for r in report.days))
    rebuild_mart_days(wh, touched)
    return sorted(touched - {None})


def reset_tables(wh: Warehouse) -> None:
    """Empty staging and the mart for a full reload: drop the tables with all
    their rows and create them anew. No other step calls this."""
    for spec in (TRANSACTIONS, CURRENCIES, GLOBAL_METRICS):
        wh.reset(spec.name, spec.schema)


def refresh_mart_day(wh: Warehouse, day: dt.date, base: int = BASE_CURRENCY) -> DataFrame:
    """Rebuild mart day ``day`` and return its stored rows."""
    refresh_mart_days(wh, day, day, base)
    return mart_rows(wh, day, day)


def mart_rows(wh: Warehouse, first: dt.date, last: dt.date) -> DataFrame:
    return wh.scan(MART, first, last).drop("p_day")


def run_day(wh: Warehouse, operations: DataFrame, currencies: DataFrame, day: dt.date) -> DataFrame:
    """Import operations, then currencies, then rebuild the mart, for ``day``."""
    import_transactions_day(wh, operations, day)
    import_currencies_day(wh, currencies, day)
    return refresh_mart_day(wh, day)


def backfill_range(
    wh: Warehouse, operations: DataFrame, currencies: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Import both tables and rebuild the mart for every day of ``first``..``last``.

    Each table is imported with one range-filtered pass and one dynamic
    overwrite (so a day's work is spread over the whole cluster, not one job per
    day), then the mart days are computed together and published in date order.
    The end state equals running :func:`run_day` for each day in order; every
    write replaces whole days, so a rerun after a stop finishes the work without
    doubling any row.
    """
    import_days(wh, operations, TRANSACTIONS, first, last)
    import_days(wh, currencies, CURRENCIES, first, last)
    refresh_mart_days(wh, first, last)
    return mart_rows(wh, first, last)


def refresh_recent_days(
    wh: Warehouse, arrivals: DataFrame, currencies: DataFrame, night: dt.date, days: int = RECENT_DAYS
) -> MartReport:
    """The nightly job: import the last ``days`` days again and rebuild their mart rows.

    ``arrivals`` are operations with the time they reached the source (``arrived_at``);
    the run at 00:00 of ``night`` sees those that were there before. So an operation
    counts if it is up to ``days`` - 1 days late. A day that fails the mart's checks
    keeps its earlier rows and the others go on. Repeating a night changes nothing.
    """
    first, last = night - dt.timedelta(days), night - dt.timedelta(1)
    import_days(wh, arrivals.where(F.col("arrived_at") < ntz(night)), TRANSACTIONS, first, last)
    import_days(wh, currencies, CURRENCIES, first, last)
    return refresh_mart_days(wh, first, last, go_on=True)


def catch_up_nights(
    wh: Warehouse,
    arrivals: DataFrame,
    currencies: DataFrame,
    first_night: dt.date,
    last_night: dt.date,
    days: int = RECENT_DAYS,
    after_each: Callable[[int, MartReport], None] = lambda age, report: None,
) -> list[MartReport]:
    """Do what :func:`refresh_recent_days` would have done on each of many nights.

    A mart day follows from the rows of that day alone. So instead of night by night,
    all days are imported as they were one night later, then two nights later, and so
    on: ``days`` passes over the source, however many nights there are. ``after_each``
    is called with the number of nights and the report when a pass is done.
    """
    reports = []
    for age in range(1, days + 1):
        first, last = first_night - dt.timedelta(age), last_night - dt.timedelta(age)
        seen = F.col("arrived_at") < F.date_add(day_of("transaction_dt"), age).cast("timestamp_ntz")
        import_days(wh, arrivals.where(seen), TRANSACTIONS, first, last)
        import_days(wh, currencies, CURRENCIES, first, last)
        reports.append(refresh_mart_days(wh, first, last, go_on=True))
        after_each(age, reports[-1])
    return reports
