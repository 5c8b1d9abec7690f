"""Stored tables that follow each operation through its versions: its current
state, and the periods of its statuses.

Rows may arrive in any order and more than once. A merge works on the ids that
arrived and the days they touch, gives the same tables in any order of merges,
and changes nothing when it is repeated or rerun after a crash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from paymart.functions.columns import day_of, on_days
from paymart.plans.maintenance import merge_by_key
from paymart.schemas import TRANSACTIONS, TableSpec
from paymart.sources import layout
from paymart.sources.warehouse import Warehouse, scratch_copy

KEY = "operation_id"
VERSIONS = "operation_versions"
STATE = "operation_state"
STATUSES = "operation_statuses"
_DAYS = ArrayType(StructType().add("day", "date").add("n", "long"))


# --- current state -----------------------------------------------------------


def merge_distinct(wh: Warehouse, table: str, rows: DataFrame, days: list, spec: TableSpec = TRANSACTIONS) -> None:
    """Merge rows of ``days`` into a table of distinct rows, partitioned by the day
    of the spec's time column (rows without a time in their own partition)."""
    wh.create(table, spec.schema)
    new = rows.select(*spec.columns).withColumn("p_day", day_of(spec.day_column))
    both = wh.scan(table).where(on_days("p_day", days)).unionByName(new)
    sizes = {r["p_day"]: r["count"] for r in both.groupBy("p_day").count().collect()}
    wh.replace_days(table, distinct_by_file(both, sizes), arranged=True)


def distinct_by_file(rows: DataFrame, sizes: dict) -> DataFrame:
    """The distinct ``rows``, dealt into the files they are stored in. Equal rows belong to
    the same file, so one shuffle does for both."""
    if max(sizes.values(), default=0) <= layout.ROWS_PER_FILE:
        return rows.repartition("p_day").distinct()
    return rows.withColumn("file", layout.file_number(rows, "p_day", sizes, [KEY])).repartition("p_day", "file").distinct()


def latest_states(rows: DataFrame, spec: TableSpec = TRANSACTIONS) -> DataFrame:
    """One row per operation_id, from its rows with the greatest time (or without
    any, if none has one). A column on which they differ is NULL and sets ``conflict``.
    ``days`` are the numbers of versions by day.

    ``rows`` are single versions, whose ``conflict`` is false and ``n`` 1, and can
    also be results of this function, whose ``n`` is 0 and whose ``days`` are those
    to keep: NULL differs from every value, so a column in conflict stays NULL
    whatever is merged with it. All rows of an id are brought together once.
    """
    t = spec.day_column
    others = [c for c in spec.columns if c not in (KEY, t)]
    aggs = [F.count(F.lit(1)).alias("rows"), F.max("conflict").alias("conflict"), F.sum("n").alias("n"), F.max("days").alias("days")]
    for c in others:
        aggs += [F.count(c).alias(f"known_{c}"), F.min(c).alias(f"least_{c}"), F.max(c).alias(f"most_{c}")]
    conflict, values = F.col("conflict"), []
    for c in others:
        same = (F.col(f"known_{c}") == F.col("rows")) & (F.col(f"least_{c}") == F.col(f"most_{c}"))
        agree = (F.col(f"known_{c}") == 0) | same
        conflict = conflict | ~agree
        values.append(F.when(agree, F.col(f"least_{c}")).alias(c))
    # One row per time is left, so the greatest structure is that of the greatest time.
    moments = rows.repartition(KEY).groupBy(KEY, t).agg(*aggs)
    moments = moments.select(KEY, day_of(t).alias("day"), "n", "days", F.struct(t, *values, conflict.alias("conflict")).alias("at"))
    by_day = moments.groupBy(KEY, "day").agg(F.sum("n").alias("n"), F.max("days").alias("days"), F.max("at").alias("at"))
    counted = F.collect_list(F.when(F.col("n") > 0, F.struct("day", "n")))
    latest = by_day.groupBy(KEY).agg(F.max("at").alias("at"), F.max("days").alias("kept"), counted.alias("counted"))
    return latest.select(KEY, "at.*", F.when(F.col("kept").isNull(), F.col("counted")).otherwise(F.concat("kept", "counted")).alias("days"))


def merge_operations(wh: Warehouse, operations: DataFrame, spec: TableSpec = TRANSACTIONS) -> None:
    """Merge operations of any days into the current-state table.

    The distinct versions are stored by day, to tell new ones from repeats. The
    state of an id that arrived follows from its stored state and its versions of
    the days touched; its number of versions is kept for each day, so that
    merging a day again replaces that day's number.
    """
    rows = operations.where(F.col(KEY).isNotNull())
    days = [r[0] for r in rows.select(day_of(spec.day_column)).distinct().collect()]
    if not days:
        return
    merge_distinct(wh, VERSIONS, rows, days, spec)
    wh.create(STATE, _state_schema(spec))
    touched = wh.scan(VERSIONS).where(on_days("p_day", days))
    stored = wh.scan(STATE)
    first = stored.isEmpty()
    if not first:
        ids = rows.select(KEY).distinct()
        touched, stored = (df.join(ids, KEY, "left_semi") for df in (touched, stored))
    versions = touched.select(*spec.columns, F.lit(False).alias("conflict"), F.lit(1).alias("n"), F.lit(None).cast(_DAYS).alias("days"))
    if not first:
        kept = F.filter("days", lambda d: ~on_days(d["day"], days))
        versions = versions.unionByName(stored.select(*spec.columns, "conflict", F.lit(0).alias("n"), kept.alias("days")))
    state = latest_states(versions, spec).withColumn("p_day", day_of(spec.day_column))
    if first:
        wh.replace_days(STATE, state)
        return
    with scratch_copy(state, f"merge-{STATE}") as new:
        merge_by_key(wh, STATE, new, KEY)


def _state_schema(spec: TableSpec) -> StructType:
    return StructType([*spec.schema.fields]).add("conflict", "boolean").add("days", _DAYS)


def current_state(wh: Warehouse, spec: TableSpec = TRANSACTIONS) -> DataFrame:
    """One row per operation_id: its latest version, whether versions of that time
    are in ``conflict``, and its number of distinct ``versions``."""
    total = F.aggregate("days", F.lit(0).cast("long"), lambda n, d: n + d["n"])
    return wh.scan(STATE).select(*spec.columns, "conflict", total.alias("versions"))


# --- status history ----------------------------------------------------------

_STATUS_SCHEMA = (
    StructType()
    .add(KEY, "string")
    .add("transaction_dt", "timestamp_ntz")
    .add("arrived_at", "timestamp_ntz")
    .add("arrival_id", "long")
    .add("status", "string")
)

STATUS_HISTORY_SQL = """
WITH moments AS (
  SELECT operation_id, transaction_dt, status FROM operation_arrivals
  WHERE operation_id IS NOT NULL AND transaction_dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY operation_id, transaction_dt
                             ORDER BY arrived_at DESC NULLS LAST, arrival_id DESC NULLS LAST,
                                      status DESC NULLS LAST) = 1),
changes AS (
  SELECT * FROM moments
  WINDOW w AS (PARTITION BY operation_id ORDER BY transaction_dt)
  QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w)
SELECT operation_id, status, transaction_dt AS valid_from,
       lead(transaction_dt) OVER (PARTITION BY operation_id ORDER BY transaction_dt) AS valid_to
FROM changes
"""


def merge_statuses(wh: Warehouse, arrivals: DataFrame) -> None:
    """Merge arrived operations into the stored statuses: one for each operation and
    time, that of the row which arrived last. Only the days touched are rewritten."""
    wh.create(STATUSES, _STATUS_SCHEMA)
    rows = arrivals.where(F.col(KEY).isNotNull() & F.col("transaction_dt").isNotNull())
    new = rows.select(*_STATUS_SCHEMA.names).withColumn("p_day", day_of("transaction_dt"))
    days = [r[0] for r in new.select("p_day").distinct().collect()]
    last = F.max(F.struct("arrived_at", "arrival_id", "status")).alias("last")
    merged = wh.scan(STATUSES).where(on_days("p_day", days)).unionByName(new).groupBy(KEY, "transaction_dt", "p_day").agg(last)
    wh.replace_days(STATUSES, merged.select(KEY, "transaction_dt", "last.*", "p_day"))


def status_periods(wh: Warehouse) -> DataFrame:
    """(operation_id, status, valid_from, valid_to): successive times with one status
    form a period, which ends where the next begins. The last one has no end."""

    def changes(rows: DataFrame, *keys: str) -> DataFrame:
        in_time = Window.partitionBy(*keys).orderBy("transaction_dt")
        same = (F.row_number().over(in_time) > 1) & F.lag("status").over(in_time).eqNullSafe(F.col("status"))
        return rows.withColumn("same", same).where(~F.col("same")).drop("same")

    # Within days first, so that an operation with very many rows is thinned in many tasks.
    starts = changes(changes(wh.scan(STATUSES), KEY, "p_day"), KEY)
    following = F.lead("transaction_dt").over(Window.partitionBy(KEY).orderBy("transaction_dt"))
    return starts.select(KEY, "status", F.col("transaction_dt").alias("valid_from"), following.alias("valid_to"))
