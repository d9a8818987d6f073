"""Item catalog: every item with its raw feature values, parsed once from a wide table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, transform

from tastegrid.errors import InputError, require_columns
from tastegrid.functions.parsing import quote_identifier, to_number
from tastegrid.sources.tables import repartition_if_small
from tastegrid.sources.workspace import Sized, materialize_and_measure

# A column is treated as a feature if more than this fraction of its rows are numeric.
MIN_NUMERIC_FRACTION = Fraction(1, 10_000)


@dataclass(frozen=True)
class ColumnProfile:
    """A table's row count and the count of numeric values in each column, in schema order."""

    rows: int
    numbers: dict[str, int]

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(
            name
            for name, count in self.numbers.items()
            if count > MIN_NUMERIC_FRACTION * self.rows
        )


@dataclass(frozen=True)
class Catalog:
    """Parsed item features.

    ``items`` has ``business_id`` and ``raw``, an array of the ``features`` values with non-numeric values set to 0.
    """

    features: tuple[str, ...]
    items: Sized

    @classmethod
    def select(cls, items_df: DataFrame, features: Sequence[str]) -> "Catalog":
        """Build a catalog from a saved model's feature names. Raises if a column is missing."""
        raw_expr = "transform(numbers, number -> coalesce(number, 0D)) as raw"
        return cls(
            tuple(features),
            materialize_and_measure(
                parse_cells(items_df, features).selectExpr("business_id", raw_expr)
            ),
        )

    @classmethod
    def detect(cls, items_df: DataFrame, exclude: Sequence[str] = ()) -> "Catalog":
        """Build a catalog from the inferred numeric columns, except ``exclude``. Raises if there are none."""
        columns = [name for name in candidate_columns(items_df) if name not in exclude]
        parsed = materialize_and_measure(parse_cells(items_df, columns))
        features = _count_numeric_values(parsed.frame, columns).features
        if not features:
            raise InputError("item_features has no numeric feature column")
        feature_indices = ", ".join(str(columns.index(name)) for name in features)
        raw_expr = f"transform(array({feature_indices}), place -> coalesce(numbers[place], 0D)) as raw"
        return cls(
            features,
            replace(parsed, frame=parsed.frame.selectExpr("business_id", raw_expr)),
        )


def item_ids(items_df: DataFrame) -> DataFrame:
    require_columns(items_df, ["business_id"], "item_features")
    return items_df.select(_item_id())


def candidate_columns(items_df: DataFrame) -> list[str]:
    require_columns(items_df, ["business_id"], "item_features")
    return [name for name in items_df.columns if name != "business_id"]


def parse_cells(items_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``business_id`` and a ``numbers`` array parsed from ``columns``, with null for non-numeric values."""
    require_columns(items_df, ["business_id", *columns], "item_features")
    return repartition_if_small(items_df).select(
        _item_id(), transform(_cells_as_strings(columns), to_number).alias("numbers")
    )


def profile_columns(items_df: DataFrame) -> ColumnProfile:
    columns = candidate_columns(items_df)
    return _count_numeric_values(parse_cells(items_df, columns), columns)


def check_joinable(
    items_df: DataFrame, features: Sequence[str], review_columns: Sequence[str]
) -> None:
    """Raise if a join with reviews would have ambiguous column names or fan out on duplicate join keys."""
    conflicting_columns = [name for name in features if name in review_columns]
    if conflicting_columns:
        raise InputError(
            f"features are named like review columns: {', '.join(conflicting_columns)}"
        )
    duplicate = (
        item_ids(items_df).groupBy("business_id").count().filter("count > 1").first()
    )
    if duplicate:
        raise InputError(
            f"item_features repeats the business_id {duplicate.business_id!r}"
        )


def _count_numeric_values(
    parsed_df: DataFrame, columns: Sequence[str]
) -> ColumnProfile:
    column_stats = (
        parsed_df.selectExpr("posexplode(numbers) as (place, number)")
        .groupBy("place")
        .agg(expr("count(*) as cells"), expr("count(number) as numbers"))
        .collect()
    )
    counts = {columns[row.place]: row.numbers for row in column_stats}
    return ColumnProfile(
        column_stats[0].cells if column_stats else 0,
        {name: counts.get(name, 0) for name in columns},
    )


def _item_id() -> Column:
    """Cast ``business_id`` to a non-null string, since CSV readers parse an empty ID as null."""
    return expr("coalesce(string(business_id), '') as business_id")


def _cells_as_strings(columns: Sequence[str]) -> Column:
    cast_exprs = ", ".join(f"string({quote_identifier(name)})" for name in columns)
    return expr(f"cast(array({cast_exprs}) as array<string>)")
