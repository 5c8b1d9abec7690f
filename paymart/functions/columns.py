"""Column expressions shared by the loads, the mart and the reports.

Every helper returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation; nothing here calls back into Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency every turnover is converted into.
BASE_CURRENCY = 420
# The one status text that counts as a completed operation (case and spaces matter).
COMPLETED_STATUS = "done"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def completed(status: str = "status", sender: str = "account_number_from") -> Column:
    """True for completed operations from a positive sender account.

    A NULL status or sender makes the predicate NULL, so ``where`` drops the row.
    """
    return (F.col(status) == F.lit(COMPLETED_STATUS)) & (F.col(sender) > 0)


def day_of(ts: str | Column) -> Column:
    """Calendar day of a zoneless timestamp; NULL stays NULL."""
    return col_of(ts).cast("date")


def ntz(value: dt.date | dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal (Python datetimes would become zoned literals)."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(" ", "seconds")
    else:
        text = value.isoformat() if isinstance(value, dt.date) else value
    return F.lit(text).cast("timestamp_ntz")


def day_literal(day: dt.date) -> Column:
    """A DATE literal of any year (Python dates before the year 1000 would lose their zeros)."""
    return F.lit(day.isoformat()).cast("date")


def day_range(ts: str | Column, first: dt.date, last: dt.date | None = None) -> Column:
    """Half-open timestamp range covering the days first..last.

    Written as a range on the raw column rather than ``cast(ts as date)`` so the
    predicate reaches the Parquet or JDBC scan as pushed filters.
    """
    last = last or first
    c = col_of(ts)
    start = c >= ntz(first)
    return start if last == dt.date.max else start & (c < ntz(last + dt.timedelta(days=1)))


def on_days(day: str | Column, days: Iterable[dt.date | None]) -> Column:
    """Whether a day is one of the given ones; None among them stands for rows without a day."""
    days = set(days)
    known = F.coalesce(col_of(day).isin([day_literal(d) for d in sorted(days - {None})]), F.lit(False))
    return known | col_of(day).isNull() if None in days else known


def whole_seconds(ts: str | Column) -> Column:
    """Cut a TIMESTAMP_NTZ to whole seconds, never rounding up.

    Rebuilt from its fields so it stays zoneless; ``date_trunc`` would return a
    zoned timestamp.
    """
    c = col_of(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c)
    )


def surrogate_id(day: str | Column, currency: str | Column) -> Column:
    """Deterministic BIGINT key: first 15 hex digits of md5('YYYY-MM-DD|currency')."""
    text = F.concat_ws("|", col_of(day).cast("date").cast("string"), col_of(currency).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def round_to_long(value: str | Column) -> Column:
    """Round an exact decimal half away from zero and narrow it to BIGINT.

    Decimal ``round`` is HALF_UP (away from zero); with ANSI mode an overflow
    raises instead of wrapping.
    """
    return F.round(col_of(value), 0).cast("long")


def per_account_ratio(count: str, accounts: str, precision: int = 9) -> Column:
    """count / accounts rounded half away from zero to three places, exactly.

    Integer arithmetic avoids the double rounding of a decimal division:
    floor((2000 n + k) / 2k) is n/k in thousandths, rounded half up, for n, k > 0.
    """
    thousandths = F.expr(f"(`{count}` * 2000 + `{accounts}`) div (2 * `{accounts}`)")
    return (thousandths.cast("decimal(20,0)") * F.lit(Decimal("0.001"))).cast(
        f"decimal({precision},3)"
    )


def first_failing(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first column whose check is true, in the given order, else NULL."""
    expr = None
    for name, failed in reversed(checks):
        branch = F.when(failed, F.lit(name))
        expr = branch if expr is None else branch.otherwise(expr)
    return expr if expr is not None else F.lit(None).cast("string")
