"""Find, format and replace text spans using only native column expressions.

A span is a struct of ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``kind``, the matched
``value`` and its ``replacement``. It also stores ``start_byte`` and ``end_byte``, because slicing UTF-8 by code point
requires a scan from the start of the string, which would be quadratic for a long text with many spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tastegrid.llm.expressions import let, prefix_scan


def find_spans(
    text: Column,
    pattern: str,
    kind: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return spans for the leftmost non-overlapping matches of a Java regex, which must not match the empty string.

    Matches whose value fails ``predicate`` are dropped, and the text they cover is not searched again.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                transform(
                    matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)
                ),
                operator.add,
            )

        offsets = zip_with(
            end_offsets(length),
            end_offsets(octet_length),
            lambda end, end_byte: array(end, end_byte),
        )
        return zip_with(
            matches,
            offsets,
            lambda value, offset: _build_span(kind, value, offset[0], offset[1]),
        )

    def matches_to_spans(matches: Column) -> Column:
        return let(
            when(size(matches) > 0, split(text, pattern, -1)),
            lambda gaps: build_spans(matches, gaps),
        )

    spans = let(regexp_extract_all(text, lit(pattern), 0), matches_to_spans)
    return (
        F.filter(spans, lambda span: predicate(span["value"])) if predicate else spans
    )


def drop_nested_spans(spans: Column) -> Column:
    """Sort spans by position and drop those fully contained in another. For identical ranges, keep the first."""

    def drop_contained(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span["end"] > coalesce(get(max_ends, i - 1), lit(0)),
        )

    def compare_spans(left: Column, right: Column) -> Column:
        start_diff = left["start"] - right["start"]
        return when(start_diff != 0, start_diff).otherwise(right["end"] - left["end"])

    return let(
        array_sort(spans, compare_spans),
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest),
            lambda max_ends: drop_contained(ordered, max_ends),
        ),
    )


def between(text: Column, sorted_spans: Column) -> Column:
    """Return the n + 1 text segments before, between and after the n spans from ``drop_nested_spans``."""

    def get_segment(text_bytes: Column, i: Column) -> Column:
        start = coalesce(get(sorted_spans, i - 1)["end_byte"], lit(0))
        end = coalesce(get(sorted_spans, i)["start_byte"], octet_length(text_bytes))
        return substring(text_bytes, start + 1, end - start).cast("string")

    indices = sequence(lit(0), size(sorted_spans))
    return let(
        text.cast("binary"),
        lambda text_bytes: transform(indices, lambda i: get_segment(text_bytes, i)),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Substitute each span with its ``replacement``. Text covered by overlapping spans is removed entirely."""

    def apply_replacements(ordered: Column) -> Column:
        parts = zip_with(
            between(text, ordered),
            ordered["replacement"],
            lambda gap, repl: concat_ws("", gap, repl),
        )
        return array_join(parts, "")

    return let(drop_nested_spans(spans), apply_replacements)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, without exposing the matched values."""
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _build_span(kind: str, value: Column, end: Column, end_byte: Column) -> Column:
    return struct(
        (end - length(value)).alias("start"),
        end.alias("end"),
        lit(kind).alias("kind"),
        value.alias("value"),
        lit(f"[{kind.upper()}]").alias("replacement"),
        (end_byte - octet_length(value)).alias("start_byte"),
        end_byte.alias("end_byte"),
    )
