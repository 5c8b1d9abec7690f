"""Streaming loads and marts kept current as rows arrive.

Every stream here reads new files of a landing folder with Structured
Streaming and handles each micro-batch in ``foreachBatch``:

1. What the batch contributes is landed under the stream's state folder: its
   export lines for the line loads, and for the operation marts a partial
   aggregate (per day, currency and sender, or per window and sender), which is
   far smaller than the rows. It is merged with what earlier batches landed for
   the same days, and stored as ``p_day=<day>/batch=<id>``. A micro-batch
   replayed after a failure has the same id and rows, so it starts from the same
   earlier files, replaces its own, and nothing is doubled.
2. The days the batch touched are rebuilt and replaced in the output table, from
   the landed aggregates or the stored outcomes of the lines. Late rows, even days late, therefore
   update their day instead of being dropped, and no event-time state is
   held in memory.

Progress (source offsets and committed batches) lives in the stream's
checkpoint folder; a stopped stream restarted with the same folders resumes
after its last committed batch and ends with the same tables as one
uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from paymart.functions.columns import completed, day_of
from paymart.operators.metrics import converted_operations, mart_columns
from paymart.plans import daily
from paymart.schemas import GLOBAL_METRICS, TRANSACTIONS, TableSpec
from paymart.sources import lines as line_loads
from paymart.sources.warehouse import Warehouse, scratch_copy
from paymart.workspace import delete_own_folder, path_exists


class StreamFolders:
    """Where one stream keeps its progress and its landed raw rows."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.raw = f"{self.root}/raw"


def run(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    folders: StreamFolders,
    handle: Callable[[DataFrame, int], None],
    files_per_batch: int | None = None,
) -> None:
    """Process every file now in ``landing`` (resuming from the checkpoint) and stop."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", folders.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- export lines ------------------------------------------------------------


def stream_lines(
    spark: SparkSession,
    landing: str,
    lines_schema: StructType,
    spec: TableSpec,
    wh: Warehouse,
    folders: StreamFolders,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load export lines as they arrive; returns the outcome of every counted line.

    Each batch parses only its own lines. A delivery that replaces a chunk, even
    days later, replaces its lines; one cut between batches is joined up again.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch belongs to a session of its own; the tables are in this one.
        arrived = f"{folders.raw}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(arrived)
        line_loads.load_lines(wh, spark.read.schema(lines_schema).parquet(arrived), spec)
        # Loaded and stored: a replay of the batch would write its copy anew.
        delete_own_folder(spark, arrived)

    line_loads.create_line_tables(wh, spec)
    run(spark, landing, lines_schema, folders, handle, files_per_batch)
    return wh.scan(line_loads.outcomes_table(spec)).select(*line_loads.output_columns(spec))


# --- operations: marts, windows, alerts, distinct rows -------------------------


#: Measures of the partial aggregates, which add up over batches. The other columns are keys.
MEASURES = ("total", "n", "amount")
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _land_partials(part: DataFrame, batch_id: int, folder: str) -> list:
    """Merge a partial aggregate carrying ``p_day`` with the latest files of its days
    from earlier batches, write folder/p_day=<day>/batch=<id>, and return the days."""
    spark = part.sparkSession
    with scratch_copy(part, "partials") as new:
        days = [r[0] for r in new.select("p_day").distinct().collect()]
        earlier = [f"{folder}/p_day={d}/batch={b[-1]}" for d in days if (b := _batches(spark, folder, d, batch_id))]
        if earlier:
            stored = spark.read.option("basePath", folder).schema(_landed_schema(part.schema)).parquet(*earlier)
            new = stored.drop("batch").unionByName(new)
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in part.schema if f.name in MEASURES]
        merged = new.groupBy(*[c for c in part.columns if c not in MEASURES]).agg(*sums)
        _write_batch(merged, batch_id, folder)
    return days


def _write_batch(rows: DataFrame, batch_id: int, folder: str) -> None:
    """Write rows under folder/p_day=<day>/batch=<id>, in place of an earlier try of the same batch."""
    (
        rows.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("p_day", "batch")
        .parquet(folder)
    )


def _landed_schema(schema: StructType) -> StructType:
    fields = [f for f in schema.fields if f.name != "p_day"]
    return StructType([*fields, StructField("p_day", DateType()), StructField("batch", LongType())])


def _batches(spark: SparkSession, folder: str, day: dt.date | None, below: int) -> list[int]:
    """Earlier batches than ``below`` with files of a day (None: rows without one), in order."""
    path = f"{folder}/p_day={day or NO_DAY}"
    if not path_exists(spark, path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return sorted(b for n in names if n.startswith("batch=") and (b := int(n.split("=", 1)[1])) < below)


def _stream_partials(
    spark: SparkSession,
    landing: str,
    wh: Warehouse,
    folders: StreamFolders,
    table: str,
    partial: Callable[[DataFrame], DataFrame],
    final: Callable[[DataFrame], DataFrame],
    files_per_batch: int | None,
) -> None:
    """Land ``partial(batch)`` (carrying ``p_day``) per micro-batch, then replace
    the touched days of ``table`` with ``final(partials of those days)``.

    Rows only ever arrive, so a day's result only grows: every touched day has
    result rows at least where it had them before, and replacing the days
    present in the result is enough. A replay needs a day's latest files from
    before its batch; this run deletes those it wrote earlier than that.
    """
    written: dict[dt.date, list[int]] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = partial(batch)
        days = _land_partials(part, batch_id, folders.raw)
        if not days:
            return
        paths = [f"{folders.raw}/p_day={d}/batch={batch_id}" for d in days]
        stored = spark.read.option("basePath", folders.raw).schema(_landed_schema(part.schema)).parquet(*paths)
        wh.replace_days(table, final(stored.drop("batch")))
        for d in days:
            own = [*written.get(d, []), batch_id]
            for b in own[:-2]:
                delete_own_folder(spark, f"{folders.raw}/p_day={d}/batch={b}")
            written[d] = own[-2:]

    run(spark, landing, TRANSACTIONS.schema, folders, handle, files_per_batch)


def mart_partials(rows: DataFrame, currencies: DataFrame) -> DataFrame:
    """Per (day, currency, sender): joined rows ``n`` and exact turnover ``total``."""
    conv = converted_operations(rows, currencies)
    return (
        conv.groupBy("day", "currency_code", F.col("account_number_from").alias("sender"))
        .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))
        .withColumn("p_day", F.col("day"))
    )


def mart_from_partials(parts: DataFrame) -> DataFrame:
    """Mart rows (with ``p_day``) from partial aggregates of any number of batches."""
    agg = parts.groupBy("day", "currency_code").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"), F.count_distinct("sender").alias("k")
    )
    return mart_columns(agg).withColumn("p_day", F.col("date_update").cast("date"))


def stream_global_metrics(
    spark: SparkSession,
    landing: str,
    currencies: DataFrame,
    wh: Warehouse,
    folders: StreamFolders,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Daily per-currency mart kept current from an operations stream, with
    the quotes as a static table."""
    wh.create(daily.MART, GLOBAL_METRICS.schema)
    _stream_partials(
        spark, landing, wh, folders, daily.MART,
        lambda batch: mart_partials(batch, currencies), mart_from_partials, files_per_batch,
    )
    return wh.scan(daily.MART).drop("p_day")


def window_start(ts: str, minutes: int) -> F.Column:
    """Start of the fixed window of ``minutes`` (a divisor of 60, or 60) that
    holds ``ts``, built from its fields so it stays zoneless."""
    c = F.col(ts)
    minute = F.floor(F.minute(c) / minutes) * minutes if minutes < 60 else F.lit(0)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), minute, F.lit(0))


def _schema(fields: list[tuple[str, str]]) -> StructType:
    return StructType.fromJson(
        {"type": "struct", "fields": [{"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in fields]}
    )


HOURLY_SCHEMA = _schema(
    [
        ("window_start", "timestamp_ntz"),
        ("window_end", "timestamp_ntz"),
        ("currency_code", "long"),
        ("ops", "long"),
        ("amount_raw", "long"),
        ("senders", "long"),
    ]
)


def _counted_with_time(rows: DataFrame) -> DataFrame:
    return rows.where(completed() & F.col("transaction_dt").isNotNull())


def hourly_partials(rows: DataFrame) -> DataFrame:
    """Per (hour, currency, sender): rows and raw amount."""
    return (
        _counted_with_time(rows)
        .where(F.col("currency_code").isNotNull())
        .groupBy(window_start("transaction_dt", 60).alias("window_start"), "currency_code",
                 F.col("account_number_from").alias("sender"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
        .withColumn("p_day", F.col("window_start").cast("date"))
    )


def hourly_from_partials(parts: DataFrame) -> DataFrame:
    """(window_start, window_end, currency_code, ops, amount_raw, senders, p_day)."""
    return (
        parts.groupBy("window_start", "currency_code")
        .agg(
            F.sum("n").alias("ops"),
            F.sum("amount").alias("amount_raw"),
            F.count_distinct("sender").alias("senders"),
        )
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "currency_code",
            "ops",
            "amount_raw",
            "senders",
            F.col("window_start").cast("date").alias("p_day"),
        )
    )


def hourly_turnover(rows: DataFrame) -> DataFrame:
    """(window_start, window_end, currency_code, ops, amount_raw, senders) per
    hour of completed operations with a time and a currency, over a batch of rows."""
    return hourly_from_partials(hourly_partials(rows)).drop("p_day")


def stream_hourly_turnover(
    spark: SparkSession, landing: str, wh: Warehouse, folders: StreamFolders, files_per_batch: int | None = None
) -> DataFrame:
    """Hourly completed operations per currency, late rows updating their hour."""
    wh.create("hourly_turnover", HOURLY_SCHEMA)
    _stream_partials(
        spark, landing, wh, folders, "hourly_turnover", hourly_partials, hourly_from_partials, files_per_batch
    )
    return wh.scan("hourly_turnover").drop("p_day")


ALERT_SCHEMA = _schema([("sender", "long"), ("window_start", "timestamp_ntz"), ("ops", "long")])
ALERT_MINUTES = 10
ALERT_MIN_OPS = 10


def alert_partials(rows: DataFrame, minutes: int = ALERT_MINUTES) -> DataFrame:
    """Per (sender, fixed window of ``minutes``): completed rows."""
    return (
        _counted_with_time(rows)
        .groupBy(F.col("account_number_from").alias("sender"), window_start("transaction_dt", minutes).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("p_day", F.col("window_start").cast("date"))
    )


def alerts_from_partials(parts: DataFrame, min_ops: int = ALERT_MIN_OPS) -> DataFrame:
    return (
        parts.groupBy("sender", "window_start")
        .agg(F.sum("n").alias("ops"))
        .where(F.col("ops") >= min_ops)
        .withColumn("p_day", F.col("window_start").cast("date"))
    )


def velocity_alerts(rows: DataFrame) -> DataFrame:
    """(sender, window_start, ops) for ten-minute windows holding at least ten
    completed operations of the sender, over a batch of rows."""
    return alerts_from_partials(alert_partials(rows)).drop("p_day")


def stream_velocity_alerts(
    spark: SparkSession, landing: str, wh: Warehouse, folders: StreamFolders, files_per_batch: int | None = None
) -> DataFrame:
    """Alerts for senders with at least 10 completed operations in a ten-minute window."""
    wh.create("velocity_alerts", ALERT_SCHEMA)
    _stream_partials(
        spark, landing, wh, folders, "velocity_alerts", alert_partials, alerts_from_partials, files_per_batch
    )
    return wh.scan("velocity_alerts").drop("p_day")


def stream_distinct_operations(
    spark: SparkSession, landing: str, output: str, folders: StreamFolders, files_per_batch: int | None = None
) -> DataFrame:
    """Each distinct operations row once, however late its repeats arrive.

    Output files live under ``output/p_day=<day>/batch=<id>``. A batch writes
    only its distinct rows that no earlier batch stored for the same day (a
    null-safe anti join against the files of the touched days alone), so the
    output is append-only, and a replayed batch rewrites exactly its own files.
    """
    cols = TRANSACTIONS.columns
    full = _landed_schema(TRANSACTIONS.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*cols).distinct().withColumn("p_day", day_of("transaction_dt"))
        days = [r[0] for r in rows.select("p_day").distinct().collect()]
        earlier = [f"{output}/p_day={d or NO_DAY}/batch={b}" for d in days for b in _batches(spark, output, d, batch_id)]
        if earlier:
            prior = spark.read.option("basePath", output).schema(full).parquet(*earlier)
            match = [rows[c].eqNullSafe(prior[c]) for c in [*cols, "p_day"]]
            rows = rows.join(prior, match, "left_anti")
        _write_batch(rows, batch_id, output)

    run(spark, landing, TRANSACTIONS.schema, folders, handle, files_per_batch)
    if not path_exists(spark, output):
        return spark.createDataFrame([], TRANSACTIONS.schema)
    return spark.read.schema(full).parquet(output).select(*cols)
