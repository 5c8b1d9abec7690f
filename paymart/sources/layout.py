"""How the rows of a stored table are dealt into files.

A day, or another group that is stored together, gets as many files as its row
count asks for, whatever the number of tasks. Rows are dealt by a hash of the
table's key, so equal keys share a file; rows without a key are dealt by all
their values, so they never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.schemas import TableSpec

ROWS_PER_FILE = 2_000_000


def file_number(rows: DataFrame, group: str, sizes: dict, keys: list[str]) -> Column:
    """The number of a row's file within its group; ``sizes`` has the groups' row counts."""
    files = {str(g): -(-n // ROWS_PER_FILE) for g, n in sizes.items() if n > ROWS_PER_FILE}
    if not files:
        return F.lit(0)
    of_group = F.create_map(*(F.lit(x) for pair in files.items() for x in pair))[F.coalesce(F.col(group).cast("string"), F.lit("None"))]
    number = F.xxhash64(*rows.columns)
    for key in keys:
        number = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(number)
    return F.pmod(number, F.coalesce(of_group, F.lit(1)))


def by_day(rows: DataFrame, spec: TableSpec, sizes: dict) -> DataFrame:
    """``rows`` (with ``p_day``) dealt into files of bounded size, each sorted by the
    table's sort keys. To keep that order, write the result without reading it first."""
    keys = [k for k in spec.hash_keys if k != "p_day"]
    return rows.repartition("p_day", file_number(rows, "p_day", sizes, keys)).sortWithinPartitions("p_day", *spec.sort_keys)
