"""Parses raw review and business JSON lines with explicit schemas."""

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    json_object_keys,
    lit,
    size,
    struct,
    transform,
    when,
)

from tastegrid.errors import InputError
from tastegrid.functions.parsing import quote_identifier, to_number
from tastegrid.settings import RATING_OFFSET

REVIEW_FIELDS = ("review_id", "user_id", "business_id", "rating", "review_date")
BUSINESS_FIELDS = ("business_id", "latitude", "longitude", "categories")
FieldMapping = Mapping[str, str] | None
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


class ParseResult(NamedTuple):
    """Successfully parsed records, and rejected lines with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def parse_review_lines(
    lines: DataFrame, require_review_id: bool = False, renamed: FieldMapping = None
) -> ParseResult:
    """Parse reviews, requiring user and business IDs. The rating and date remain strings, as in a raw dump."""
    required = (
        ("review_id", "user_id", "business_id")
        if require_review_id
        else ("user_id", "business_id")
    )
    return _parse_objects(lines, REVIEW_FIELDS, required, renamed)


def parse_business_lines(
    lines: DataFrame,
    renamed: FieldMapping = None,
    fields: Sequence[str] = BUSINESS_FIELDS,
) -> ParseResult:
    """Parse business records, requiring a business ID. Non-numeric coordinates become null."""
    accepted, rejected = _parse_objects(lines, fields, ("business_id",), renamed)
    coordinates = {name: to_number(col(name)) for name in ("latitude", "longitude")}
    return ParseResult(accepted.withColumns(coordinates), rejected)


def parse_review_dump(lines: DataFrame, renamed: Mapping[str, str]) -> ParseResult:
    """Parse all valid JSON objects, deriving ``centered_rating`` from either rating field (numeric or string)."""
    rating_fields = ("rating", "centered_rating")
    _require_fields(
        lines,
        "reviews",
        [("user_id",), ("business_id",), rating_fields, ("review_date",)],
        renamed,
    )
    accepted, rejected = _parse_objects(
        lines, (*REVIEW_FIELDS, "centered_rating"), (), renamed
    )
    centered_rating = coalesce(
        to_number(col("centered_rating")), to_number(col("rating")) - RATING_OFFSET
    )
    return ParseResult(
        accepted.withColumn("centered_rating", centered_rating).drop("rating"), rejected
    )


def parse_business_dump(lines: DataFrame, renamed: Mapping[str, str]) -> ParseResult:
    _require_fields(lines, "businesses", [(name,) for name in BUSINESS_FIELDS], renamed)
    return parse_business_lines(lines, renamed, (*BUSINESS_FIELDS, "city"))


def _require_fields(
    lines: DataFrame,
    dump_name: str,
    field_groups: Sequence[tuple[str, ...]],
    renamed: Mapping[str, str],
) -> None:
    """Raise unless each renamed field and one field per group appear in some record. The first record usually suffices."""
    missing = {
        tuple(renamed.get(name, name) for name in group)
        for group in (*field_groups, *zip(renamed))
    }
    keys_df = lines.select(json_object_keys("raw_line").alias("keys"))
    while missing:
        record = keys_df.filter(
            arrays_overlap("keys", lit([name for group in missing for name in group]))
        ).first()
        if record is None:
            raise InputError(
                f"no record of {dump_name} has the field(s): {', '.join(sorted(map(' or '.join, missing)))}"
            )
        missing = {group for group in missing if set(group).isdisjoint(record["keys"])}


def _parse_objects(
    lines: DataFrame,
    fields: Sequence[str],
    required: Sequence[str],
    renamed: FieldMapping,
) -> ParseResult:
    """Parse top-level ``fields`` as strings so that integer IDs do not lose precision."""
    record = _parse_single_json_object(
        col("raw_line"), {name: (renamed or {}).get(name, name) for name in fields}
    )
    # The generator blocks predicate pushdown, so each line is parsed once regardless of how many fields are validated.
    parsed_df = lines.select("*", explode(array(record)).alias("record"))
    reason = when(col("record").isNull(), "not_an_object")
    for name in required:
        reason = reason.when(col("record")[name].isNull(), f"no_{name}")
    validated_df = parsed_df.withColumn("reason", reason)
    return ParseResult(
        validated_df.filter("reason is null").select(
            *lines.drop("raw_line").columns, "record.*"
        ),
        validated_df.filter("reason is not null").drop("record"),
    )


def _parse_single_json_object(line: Column, field_mapping: Mapping[str, str]) -> Column:
    """Extract ``field_mapping`` (output name to JSON key) as a struct, or null unless the line is exactly one JSON object.

    ``from_json`` ignores anything after the first value, so the line is wrapped in an array and followed by a random
    sentinel. The sentinel is the second and last element only if the line is a single complete value.
    """
    sentinel = uuid.uuid4().hex
    fields_ddl = ", ".join(
        f"{quote_identifier(key)}: string"
        for key in dict.fromkeys([*field_mapping.values(), sentinel])
    )
    envelope = from_json(
        concat(lit(f'{{"{sentinel}":['), line, lit(f',{{"{sentinel}":""}}]}}')),
        f"`{sentinel}` array<struct<{fields_ddl}>>, broken string",
        STRICT_JSON_OPTIONS,
    )

    def extract_record(parsed: Column) -> Column:
        first = get(parsed[sentinel], 0)
        second = get(parsed[sentinel], 1)
        is_valid = (
            parsed["broken"].isNull()
            & (size(parsed[sentinel]) == 2)
            & first.isNotNull()
            & second[sentinel].isNotNull()
        )
        return when(
            is_valid,
            struct(*(first[key].alias(name) for name, key in field_mapping.items())),
        )

    return transform(array(envelope), extract_record)[0]
