"""Column expressions shared by the text operators. All of them run in the JVM."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    reverse,
    size,
    transform,
    try_divide,
    when,
)

from tastegrid.functions.parsing import quote_identifier

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def clean_text_column(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(
        make_valid_utf8(col(quote_identifier(col_name)).cast("string")), lit("")
    )


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def extract_terms(text: Column) -> Column:
    """Extract lower-case alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. ``combine`` must be associative.

    The stride doubles on each pass, which takes O(n log n) steps, whereas appending to an array would take O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        values,
        lambda initial: aggregate(_powers_of_two(size(initial)), initial, scan_step),
    )


def binary_search_floor(sorted_array: Column, value: Column) -> Column:
    """Binary search an ascending array for the last index whose element is at most ``value``, or 0 if there is none."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_array, index + step) <= value, index + step).otherwise(
            index
        )

    return aggregate(reverse(_powers_of_two(size(sorted_array))), lit(0), advance)


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of SQL type ``data_type``. It is parsed once, when the plan is optimised."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _powers_of_two(upper_bound: Column) -> Column:
    powers = typed_literal([1 << exponent for exponent in range(31)], "array<int>")
    return F.slice(
        powers, 1, when(upper_bound > 1, length(F.bin(upper_bound - 1))).otherwise(0)
    )
