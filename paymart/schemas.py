"""Table specifications: columns, types, length limits, day column and layout keys.

One spec drives validation, storage layout and the typed parsing of export
lines, so the loads stay generic over the tables they move.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    day_column: str
    # Longest allowed value in UTF-8 bytes, per text column.
    max_bytes: dict[str, int] = field(default_factory=dict)
    # Rows of a day are spread over files by these columns ...
    hash_keys: tuple[str, ...] = ()
    # ... and stored in this order within each file.
    sort_keys: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TRANSACTIONS = TableSpec(
    name="transactions",
    schema=StructType(
        [
            StructField("operation_id", StringType()),
            StructField("account_number_from", LongType()),
            StructField("account_number_to", LongType()),
            StructField("currency_code", LongType()),
            StructField("country", StringType()),
            StructField("status", StringType()),
            StructField("transaction_type", StringType()),
            StructField("amount", LongType()),
            StructField("transaction_dt", TimestampNTZType()),
        ]
    ),
    day_column="transaction_dt",
    # Staging limits: varchar(60) for the id, varchar(30) for the other texts.
    max_bytes={"operation_id": 60, "country": 30, "status": 30, "transaction_type": 30},
    hash_keys=("p_day", "operation_id"),
    sort_keys=("transaction_dt", "operation_id"),
)

CURRENCIES = TableSpec(
    name="currencies",
    schema=StructType(
        [
            StructField("date_update", TimestampNTZType()),
            StructField("currency_code", LongType()),
            StructField("currency_code_with", LongType()),
            StructField("currency_with_div", DecimalType(5, 3)),
        ]
    ),
    day_column="date_update",
    hash_keys=("p_day",),
    sort_keys=("date_update",),
)

GLOBAL_METRICS = TableSpec(
    name="global_metrics",
    schema=StructType(
        [
            StructField("id", LongType(), False),
            StructField("date_update", TimestampNTZType(), False),
            StructField("currency_from", LongType(), False),
            StructField("amount_total", LongType(), False),
            StructField("cnt_transactions", LongType(), False),
            StructField("avg_transactions_per_account", DecimalType(9, 3), False),
            StructField("cnt_accounts_make_transactions", LongType(), False),
        ]
    ),
    day_column="date_update",
    hash_keys=("p_day",),
    sort_keys=("date_update",),
    primary_key=("id",),
)

# Quarantine rows keep the raw text, the reason and the first failing column.
REJECTS_SCHEMA = StructType(
    [
        StructField("rejected_data", StringType()),
        StructField("rejected_reason", StringType()),
        StructField("rejected_column", StringType()),
    ]
)
