"""Parsing and formatting of headerless comma-delimited lines, as column
expressions.

Quoting rule shared by the writer and the reader: a field that contains a
comma, a double quote, a line break, or a leading or trailing space is
enclosed in double quotes with inner quotes doubled; an empty field stands
for NULL (so an empty string also reads back as NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType, StringType, TimestampNTZType

from paymart.functions.columns import col_of, first_failing

# One field followed by its comma: a quoted field (quotes doubled inside) or
# a run of anything but commas. A comma is appended to each line so that every
# field, the last included, ends in one.
_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'
# \z, unlike $, does not match before a final line break. There is no year 0.
_INTEGER = r"^[+-]?[0-9]+\z"
_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = F.regexp_replace(F.regexp_replace(field, '^"|"$', ""), '""', '"')
    text = F.when(quoted, body).otherwise(field)
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def split_fields(line: str | Column) -> Column:
    """ARRAY<STRING> of the line's fields, unquoted, empty fields as NULL."""
    raw = F.regexp_extract_all(F.concat(col_of(line), F.lit(",")), F.lit(_FIELD), 1)
    return F.transform(raw, _unquote)


def parse_integer(text: Column) -> tuple[Column, Column]:
    """(value, bad): an optional sign and digits that fit in 64 bits."""
    value = F.when(text.rlike(_INTEGER), text.try_cast("bigint"))
    return value, text.isNotNull() & value.isNull()


def parse_time(text: Column) -> tuple[Column, Column]:
    """(value, bad): ISO date, a space or 'T', hh:mm:ss and an optional fraction,
    naming a real calendar instant. The value is cut to whole seconds."""
    seconds = F.regexp_replace(F.substring(text, 1, 19), "T", " ")
    value = F.when(text.rlike(_TIME), seconds.try_cast("timestamp_ntz"))
    return value, text.isNotNull() & value.isNull()


def parse_rate(text: Column, precision: int = 5, scale: int = 3) -> tuple[Column, Column]:
    """(value, bad): sign, digits and optional fraction, rounded half away from
    zero to ``scale`` places, that fits DECIMAL(precision, scale).

    Rounding half away from zero at ``scale`` places depends only on the next
    digit, so the text is cut to ``scale + 1`` fraction digits before the exact
    decimal cast; no intermediate rounding can change the result.
    """
    cut = F.regexp_extract(text, rf"^[+-]?[0-9]+(\.[0-9]{{1,{scale + 1}}})?", 0)
    exact = F.when(text.rlike(_DECIMAL), cut.try_cast(f"decimal(38,{scale + 1})"))
    rounded = F.round(exact, scale)
    limit = 10 ** (precision - scale)
    fits = F.abs(rounded) < F.lit(limit)
    value = F.when(fits, rounded.cast(f"decimal({precision},{scale})"))
    return value, text.isNotNull() & value.isNull()


def parse_text(text: Column, max_bytes: int | None) -> tuple[Column, Column]:
    """(value, too_long): text kept as written, limited in UTF-8 bytes."""
    if max_bytes is None:
        return text, F.lit(False)
    return text, F.coalesce(F.octet_length(text) > max_bytes, F.lit(False))


def parse_fields(
    df: DataFrame,
    fields: str,
    columns: list[tuple[str, DataType]],
    max_bytes: dict[str, int],
    keep: list[str],
) -> DataFrame:
    """Typed values, rejected_reason and rejected_column from the field array
    column ``fields`` of ``df``; the columns in ``keep`` are carried along.

    Reasons: 'field_count' when the number of fields differs from the schema
    (column NULL); otherwise the first column in schema order that fails:
    'bad_value' for integers, times and decimals that do not parse, 'too_long'
    for text over its byte limit. Rejected rows get NULL values.

    Built in three projections (values and flags, then the verdict, then the
    typed row) so each parse runs once per field rather than once per use.
    """
    arr = F.col(fields)
    values, flags, reasons = [], [], {}
    for i, (name, dtype) in enumerate(columns):
        text = F.get(arr, i)
        if isinstance(dtype, LongType):
            value, bad = parse_integer(text)
            reasons[name] = "bad_value"
        elif isinstance(dtype, TimestampNTZType):
            value, bad = parse_time(text)
            reasons[name] = "bad_value"
        elif isinstance(dtype, DecimalType):
            value, bad = parse_rate(text, dtype.precision, dtype.scale)
            reasons[name] = "bad_value"
        elif isinstance(dtype, StringType):
            value, bad = parse_text(text, max_bytes.get(name))
            reasons[name] = "too_long"
        else:
            raise TypeError(f"no parser for {dtype}")
        values.append(value.alias(f"__v_{name}"))
        flags.append(bad.alias(f"__b_{name}"))
    staged = df.select(*keep, (F.size(arr) == len(columns)).alias("__count_ok"), *values, *flags)

    names = [n for n, _ in columns]
    count_ok = F.col("__count_ok")
    column = F.when(count_ok, first_failing([(n, F.col(f"__b_{n}")) for n in names]))
    verdict = staged.select(
        *keep, "__count_ok", *[f"__v_{n}" for n in names], column.alias("rejected_column")
    )
    reason_by_column = None
    for name in reversed(names):
        branch = F.when(F.col("rejected_column") == name, F.lit(reasons[name]))
        reason_by_column = branch if reason_by_column is None else branch.otherwise(reason_by_column)
    reason = F.when(~count_ok, F.lit("field_count")).otherwise(reason_by_column)
    ok = count_ok & F.col("rejected_column").isNull()
    return verdict.select(
        *keep,
        *[F.when(ok, F.col(f"__v_{n}")).alias(n) for n in names],
        reason.alias("rejected_reason"),
        "rejected_column",
    )


def _needs_quotes(text: Column) -> Column:
    return text.rlike('[,"\\r\\n]') | text.rlike("^ ") | text.rlike(" $")


def format_field(value: Column, dtype: DataType) -> Column:
    """Text of one field; NULL and the empty string become an empty field."""
    if isinstance(dtype, StringType):
        quoted = F.concat(F.lit('"'), F.regexp_replace(value, '"', '""'), F.lit('"'))
        text = F.when(_needs_quotes(value), quoted).otherwise(value)
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(""))


def format_line(columns: list[tuple[str, DataType]]) -> Column:
    """One delimited line holding the columns in the given order."""
    return F.concat_ws(",", *[format_field(F.col(n), t) for n, t in columns])
