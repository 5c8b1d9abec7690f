"""Reading the source tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("operations", "currencies", "operation_lines", "currency_lines")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "operations")


def currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "currencies")


def operation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "operation_lines")


def currency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "currency_lines")
