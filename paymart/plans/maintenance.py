"""Maintenance of stored tables: calendar compaction, purging days, clustered
rewrites, guarded appends and upserts by id.

Each job touches only the days (or id buckets) its input names: days are
replaced or dropped as whole partitions, never edited row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymart import workspace
from paymart.functions.columns import day_of, on_days
from paymart.schemas import TRANSACTIONS, TableSpec
from paymart.sources import layout
from paymart.sources.warehouse import Warehouse, scratch_copy

# --- calendar compaction ---------------------------------------------------


def calendar_tier(day: F.Column, as_of: dt.date) -> tuple[F.Column, F.Column]:
    """(tier, period) of a day against ``as_of``: 'year' two or more calendar
    years back, else 'month' three or more calendar months back, else 'day'."""
    years_back = F.lit(as_of.year) - F.year(day)
    months_back = F.lit(12 * as_of.year + as_of.month) - (12 * F.year(day) + F.month(day))
    tier = F.when(years_back >= 2, "year").when(months_back >= 3, "month").otherwise("day")
    period = (
        F.when(tier == "year", F.trunc(day, "year"))
        .when(tier == "month", F.trunc(day, "month"))
        .otherwise(day)
    )
    return tier, period


def compact_calendar(source: DataFrame, spec: TableSpec, as_of: dt.date, folder: str) -> None:
    """Write a copy of the rows with a time to the new folder ``folder``,
    partitioned by (tier, period).

    Each period is written into as many files as its rows ask for. Rows are dealt
    to them by a hash of the whole row, so a retried task writes the same rows.
    """
    rows = _with_period(source, spec, as_of)
    _write_periods(rows, {r["period"]: r["count"] for r in rows.groupBy("period").count().collect()}, folder)


def _with_period(source: DataFrame, spec: TableSpec, as_of: dt.date) -> DataFrame:
    tier, period = calendar_tier(day_of(spec.day_column), as_of)
    return source.where(F.col(spec.day_column).isNotNull()).select("*", tier.alias("tier"), period.alias("period"))


def _write_periods(rows: DataFrame, sizes: dict[dt.date, int], folder: str) -> None:
    # The copy goes to a new folder; an existing one is refused, never replaced.
    dealt = rows.repartition("tier", "period", layout.file_number(rows, "period", sizes, []))
    dealt.write.partitionBy("tier", "period").parquet(folder)


def compaction_summary(copy: DataFrame, spec: TableSpec) -> DataFrame:
    """(tier, period, days, row_count) of a compacted copy."""
    return copy.groupBy("tier", F.col("period").cast("date").alias("period")).agg(
        F.count_distinct(day_of(spec.day_column)).alias("days"),
        F.count(F.lit(1)).alias("row_count"),
    )


class CompactedCopy:
    """A compacted copy that is kept up to date: each run writes only the periods
    whose rows changed since the run before, or that have just become due.

    Each run has a record of all periods, with their row counts, checksums and the
    run that wrote them. It is written last, so a run that stops halfway changes
    nothing for readers. Files that no record in use points at stay, since others
    may still read them. Only one run may write at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec = TRANSACTIONS):
        self.spark, self.folder, self.spec = spark, folder, spec

    def _runs(self) -> list[int]:
        """Numbers of the runs that were completed."""
        if not workspace.path_exists(self.spark, f"{self.folder}/records"):
            return []
        runs = [int(name) for name in workspace.subfolders(self.spark, f"{self.folder}/records")]
        return sorted(r for r in runs if workspace.path_exists(self.spark, f"{self.folder}/records/{r}/_SUCCESS"))

    def record(self) -> DataFrame:
        """tier, period, row_count, checksum, and the ``run`` that wrote the period."""
        return self.spark.read.parquet(f"{self.folder}/records/{self._runs()[-1]}")

    def update(self, source: DataFrame, as_of: dt.date) -> int:
        """Bring the copy to the rows of ``source`` that have a time, in periods as of
        the given date, and return the number of the run."""
        rows, columns = _with_period(source, self.spec, as_of), source.columns
        # Hashes pass over NULLs, so which columns are NULL is hashed as well. A sum tells repeated rows.
        row_hash = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)).cast("decimal(20,0)")
        found = rows.groupBy("tier", "period").agg(F.count(F.lit(1)).alias("row_count"), F.sum(row_hash).alias("checksum")).collect()
        runs = self._runs()
        written = {tuple(r[:4]): r["run"] for r in self.record().select("tier", "period", "row_count", "checksum", "run").collect()} if runs else {}
        # A run that stopped may have left files under the next number: names are never used twice.
        started = [int(n.split("=")[1]) for n in workspace.subfolders(self.spark, f"{self.folder}/data")] if workspace.path_exists(self.spark, f"{self.folder}/data") else []
        run = max([*runs, *started], default=0) + 1
        changed = {r["period"]: r["row_count"] for r in found if tuple(r) not in written}
        if changed:
            _write_periods(rows.where(F.col("period").isin(list(changed))), changed, f"{self.folder}/data/run={run}")
        record = [(*r, written.get(tuple(r), run)) for r in found]
        schema = "tier string, period date, row_count long, checksum decimal(30,0), run long"
        self.spark.createDataFrame(record, schema).coalesce(1).write.parquet(f"{self.folder}/records/{run}")
        return run

    def read(self) -> DataFrame:
        """The rows of the copy, with ``tier`` and ``period``."""
        paths = [f"{self.folder}/data/run={r['run']}/tier={r['tier']}/period={r['period']}" for r in self.record().collect()]
        schema = f"{self.spec.schema.toDDL()}, run long, tier string, period date"
        reader = self.spark.read.schema(schema).option("basePath", f"{self.folder}/data")
        return (reader.parquet(*paths) if paths else self.spark.createDataFrame([], schema)).drop("run")


# --- purge and clustered rewrite -------------------------------------------


def purge_days(wh: Warehouse, tables: list[str], first: dt.date, last: dt.date) -> None:
    """Drop every stored day from ``first`` to ``last`` of each table."""
    for table in tables:
        wh.drop_days(table, [d for d in wh.days(table) if first <= d <= last])


def day_counts(wh: Warehouse, table: str) -> DataFrame:
    return wh.scan(table).groupBy("p_day").agg(F.count(F.lit(1)).alias("row_count"))


def cluster_layout(wh: Warehouse, spec: TableSpec = TRANSACTIONS) -> None:
    """Rewrite a staging table: rows of a day spread over files by the spec's
    hash keys and each file sorted by (time, id), NULL ids first."""
    sizes = {r["p_day"]: r["count"] for r in wh.scan(spec.name).groupBy("p_day").count().collect()}
    wh.replace_days(spec.name, layout.by_day(wh.scan(spec.name), spec, sizes), arranged=True)


def files_sorted(wh: Warehouse, spec: TableSpec = TRANSACTIONS) -> DataFrame:
    """(p_day, row_count, files_sorted) of a stored table: whether every file's
    rows are in (time, id) order, NULL ids first, checked by comparing each row
    with the one before it in its file (Parquet row index)."""
    t, i = spec.sort_keys
    rows = wh.scan(spec.name).select(
        "p_day",
        t,
        i,
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("pos"),
    )
    w = Window.partitionBy("file").orderBy("pos")
    pt, pi = F.lag(t).over(w), F.lag(i).over(w)
    out_of_order = (pt > F.col(t)) | (
        (pt == F.col(t)) & ((pi.isNotNull() & F.col(i).isNull()) | (pi > F.col(i)))
    )
    flagged = rows.withColumn("bad", F.coalesce(out_of_order, F.lit(False)))
    return flagged.groupBy("p_day").agg(
        F.count(F.lit(1)).alias("row_count"), (F.count_if("bad") == 0).alias("files_sorted")
    )


# --- guarded append and upsert of mart rows --------------------------------


def append_missing(wh: Warehouse, table: str, new_rows: DataFrame, key: str = "id") -> int:
    """Append the rows of ``new_rows`` (with ``p_day``) whose key is not stored.

    Stored rows are never rewritten: only the days present in ``new_rows`` are
    read for their keys, and the new rows are added as new files.
    """
    days = [r[0] for r in new_rows.select("p_day").distinct().collect()]
    stored = wh.scan(table).where(F.col("p_day").isin(days)).select(key)
    missing = new_rows.join(stored, key, "left_anti")
    with scratch_copy(missing, f"append-{table}") as rows:
        n = rows.count()
        if n:
            wh.append(table, rows)
    return n


def merge_by_key(wh: Warehouse, table: str, new_rows: DataFrame, key: str = "id") -> None:
    """Upsert ``new_rows`` (with ``p_day``) by ``key``.

    The days touched are those of the new rows and those holding a stored row
    whose key reappears; only they are rewritten, each as its stored rows
    without the replaced keys plus the new rows. Every other day keeps its files.
    """
    stored = wh.scan(table)
    keys = new_rows.select(key).distinct()
    replaced_days = stored.join(keys, key, "left_semi").select("p_day")
    days = [r[0] for r in new_rows.select("p_day").union(replaced_days).distinct().collect()]
    kept = stored.where(on_days("p_day", days)).join(keys, key, "left_anti")
    merged = kept.unionByName(new_rows.select(*stored.columns))
    written = wh.replace_days(table, merged)
    wh.drop_days(table, [d for d in days if d not in written])
