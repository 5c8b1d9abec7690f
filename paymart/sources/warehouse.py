"""Day-partitioned warehouse tables: staging, quarantine and mart.

A :class:`Warehouse` is one Spark database whose tables are managed Parquet
tables partitioned by ``p_day``. To replace days, their new rows are first written
to a folder of their own inside the table's; then the catalog is pointed at the new
folder, day by day. A stop at any moment therefore leaves each day whole, either old
or new, and a table may be read for its own replacement. Removing days uses
``ALTER TABLE ... DROP PARTITION``, so Spark itself removes the files.

Replaced folders stay if an earlier run made them, since others may still read them;
:meth:`Warehouse.replaced_folders` lists them for the storage's clean-up rules.

Results are first written to a scratch folder under ``spark.checkpoint.dir``
and checked there; only then is the table touched. A failed check therefore
leaves the stored days as they were, and the scratch copy cuts the lineage so
the publish step re-reads files instead of recomputing the job.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import re
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paymart import workspace

_VERSION = "version-"
_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def _day_literal(day: dt.date | None) -> str:
    return f"DATE'{day.isoformat()}'" if day else "null"


def _folder_day(name: str) -> dt.date | None:
    """The day of a partition folder; rows without a day lie in Hive's default partition."""
    value = name.split("=", 1)[1]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else dt.date.fromisoformat(value)


class Warehouse:
    """A database of day-partitioned tables at ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self._db = _ident(database)
        self._made: dict[tuple[str, dt.date | None], str] = {}  # folders of days that this run wrote
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._db}{where}")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """A new, empty warehouse in its own folder under ``spark.checkpoint.dir``."""
        name = f"paymart_{purpose}_{uuid.uuid4().hex[:12]}"
        return cls(spark, name, workspace.new_run_dir(spark, name))

    def name(self, table: str) -> str:
        return f"{self._db}.{_ident(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def create(self, table: str, schema: StructType, partition: str = "p_day") -> None:
        """Create ``table`` (schema columns plus ``partition`` DATE) if missing."""
        cols = ", ".join(f"{_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({cols}, {_ident(partition)} DATE) "
            f"USING parquet PARTITIONED BY ({_ident(partition)})"
        )

    def columns(self, table: str) -> list[str]:
        return self.spark.table(self.name(table)).columns

    def scan(self, table: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """Rows of ``table``, optionally only days ``first``..``last`` (pruned by partition)."""
        df = self.spark.table(self.name(table))
        if first is not None:
            df = df.where(F.col("p_day").between(F.lit(first), F.lit(last or first)))
        return df

    def _partitions(self, table: str) -> set[dt.date | None]:
        return {_folder_day(r[0]) for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()}

    def days(self, table: str) -> list[dt.date]:
        """Stored days of ``table``, from the catalog (no data is read)."""
        return sorted(self._partitions(table) - {None})

    def _location(self, table: str, partition: str = "") -> str:
        """Where the catalog says that a table, or one partition of it, lies."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)} {partition}").where("col_name = 'Location'")
        return rows.first()["data_type"].rstrip("/")

    @contextlib.contextmanager
    def _view(self, df: DataFrame) -> Iterator[str]:
        view = f"paymart_src_{uuid.uuid4().hex}"
        df.createOrReplaceTempView(view)
        try:
            yield view
        finally:
            self.spark.catalog.dropTempView(view)

    def replace_days(self, table: str, df: DataFrame, arranged: bool = False) -> set[dt.date | None]:
        """Replace every day present in ``df`` (which carries ``p_day``) and return
        these days; days absent from ``df`` keep their rows.

        Rows are gathered by day into files of the size that adaptive execution aims
        at, unless ``df`` is ``arranged`` as it is to be stored.
        """
        fields = self.spark.table(self.name(table)).schema.fields
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
        version = f"{self._location(table)}/{_VERSION}{uuid.uuid4().hex}"
        (rows if arranged else rows.hint("rebalance", F.col("p_day"))).write.partitionBy("p_day").parquet(version)
        folders = {_folder_day(f): f"{version}/{f}" for f in workspace.subfolders(self.spark, version)}
        stored = self._partitions(table)
        if new := [d for d in folders if d not in stored]:
            specs = " ".join(f"PARTITION (p_day = {_day_literal(d)}) LOCATION '{folders[d]}'" for d in new)
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {specs}")
        for day in folders.keys() & stored:
            self.spark.sql(f"ALTER TABLE {self.name(table)} PARTITION (p_day = {_day_literal(day)}) SET LOCATION '{folders[day]}'")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        for day, folder in folders.items():
            if replaced := self._made.get((table, day)):
                workspace.delete_own_folder(self.spark, replaced)
            self._made[table, day] = folder
        return set(folders)

    def replaced_folders(self, table: str) -> list[str]:
        """Folders of replaced days that no partition of ``table`` points at any more."""
        root = self._location(table)
        live = {self._location(table, f"PARTITION (p_day = {_day_literal(d)})") for d in self._partitions(table)}
        versions = [f"{root}/{v}" for v in workspace.subfolders(self.spark, root) if v.startswith(_VERSION)]
        return sorted(f for v in versions for f in (f"{v}/{d}" for d in workspace.subfolders(self.spark, v)) if f not in live)

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows (with ``p_day``) without touching stored files."""
        cols = ", ".join(_ident(c) for c in self.columns(table))
        with self._view(df) as view:
            self.spark.sql(f"INSERT INTO {self.name(table)} SELECT {cols} FROM {view}")

    def reset(self, table: str, schema: StructType) -> None:
        """Drop ``table`` with its rows, if it exists, and create it anew."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.create(table, schema)

    def drop_days(self, table: str, days: Iterable[dt.date | None]) -> None:
        """Remove the given days of ``table``; missing days are ignored. None
        stands for the rows without a day."""
        days = set(days)
        if not days:
            return
        specs = ", ".join(f"PARTITION (p_day = {_day_literal(d)})" for d in days)
        self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {specs}")
        for day in days:
            self._made.pop((table, day), None)


@contextlib.contextmanager
def scratch_copy(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Write ``df`` once to a fresh scratch folder and yield it read back.

    The folder is made by this call and removed when the block ends.
    """
    spark = df.sparkSession
    path = workspace.new_run_dir(spark, purpose)
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        workspace.delete_own_folder(spark, path)
