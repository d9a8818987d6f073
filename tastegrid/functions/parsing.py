"""Strict parsers for numbers, dates and CSV lines in string columns. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    transform,
    try_to_timestamp,
    unix_seconds,
    when,
)

# Validate with a regex first, because Spark's casts also accept 'NaN', '1d', '2f' and dates without a time.
NUMBER_PATTERN = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
CSV_CELL_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    return F.abs(value) < float("inf")


def to_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing leading and trailing spaces."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & is_finite(value), value)


def parse_utc_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse a valid timestamp as UTC, ignoring the session time zone. The default format is ``yyyy-MM-dd HH:mm:ss``."""
    if pattern:
        return try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return when(text.rlike(DATE_PATTERN), concat(text, lit("Z")).try_cast("timestamp"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def split_csv(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Unlike ``from_csv``, this does not need the field count in advance."""

    def unquote(field: Column) -> Column:
        inner = substr(field, lit(2), length(field) - 2)
        return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(
            field
        )

    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(CSV_CELL_PATTERN), 1), unquote
    )
