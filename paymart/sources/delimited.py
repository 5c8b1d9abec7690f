"""Headerless comma-delimited export of one day of a table.

Lines are built with column expressions (:func:`format_line`) and written by
the executors with Spark's text writer; ``maxRecordsPerFile`` bounds the lines
per file, so a day is cut into bounded pieces without any driver-side loop.
The quoting rule is the one the line loader reads, so an export loads back
unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paymart.functions.columns import day_range
from paymart.functions.parsing import format_line
from paymart.schemas import TableSpec


def day_lines(source: DataFrame, spec: TableSpec, day: dt.date) -> DataFrame:
    """(p_day, line) for every row of ``day``, repeated rows included."""
    fields = [(f.name, f.dataType) for f in spec.schema.fields]
    return source.where(day_range(spec.day_column, day)).select(
        F.lit(day).alias("p_day"), format_line(fields).alias("line")
    )


def default_max_lines(rows: int) -> int:
    """Rows of the day divided by 100, rounded down, plus 1."""
    return rows // 100 + 1


def export_day(
    source: DataFrame, spec: TableSpec, day: dt.date, folder: str, max_lines: int | None = None
) -> int:
    """Write day ``day`` of ``source`` under ``folder/p_day=<day>/`` as text files
    of at most ``max_lines`` lines; returns the number of lines.

    The files of that day are replaced on a rerun, also when the day has no rows
    any more; other days in ``folder`` stay.
    """
    lines = day_lines(source, spec, day).select("line")
    n = lines.count()
    lines.write.mode("overwrite").option("maxRecordsPerFile", max_lines or default_max_lines(n)).text(f"{folder}/p_day={day}")
    return n


def _read_records(spark, folder: str, spec: TableSpec) -> DataFrame:
    text_schema = StructType([StructField(f.name, StringType()) for f in spec.schema.fields])
    return (
        spark.read.schema(text_schema)
        .option("header", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(folder)
    )


def read_exported(spark, folder: str, spec: TableSpec) -> DataFrame:
    """(p_day, line) read back from an export folder.

    Records are read with the same quoting rule (quoted fields may hold
    commas, quotes and line breaks), then turned back into their line text;
    fields are kept as text, so the line is exactly the one written.
    """
    fields = [(f.name, StringType()) for f in spec.schema.fields]
    return _read_records(spark, folder, spec).select(F.col("p_day"), format_line(fields).alias("line"))


def file_line_counts(spark, folder: str, spec: TableSpec) -> DataFrame:
    """Lines (records) per written file, to check the per-file bound."""
    return (
        _read_records(spark, folder, spec)
        .groupBy(F.input_file_name().alias("file"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
