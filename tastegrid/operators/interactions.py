"""Convert reviews to typed, labelled interactions and aggregate them into user-item histories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tastegrid.errors import require_columns
from tastegrid.functions.parsing import parse_utc_timestamp, to_number
from tastegrid.settings import RATING_OFFSET


def to_interactions(
    reviews: DataFrame, *passthrough_cols: str, date_format: str | None = None
) -> DataFrame:
    """Normalise reviews to string ids, raw and centred ratings (null for NaN), and a timestamp (null if invalid).

    Accepts raw reviews with ``rating`` or prepared reviews with only ``centered_rating``. No rows are dropped.
    """
    rating_col = "centered_rating" if "centered_rating" in reviews.columns else "rating"
    require_columns(
        reviews, ["user_id", "business_id", rating_col, "review_date"], "reviews"
    )
    value = _parse_double(reviews, rating_col)
    rating, centered = (
        (value, value - RATING_OFFSET)
        if rating_col == "rating"
        else (value + RATING_OFFSET, value)
    )
    id_exprs = [
        name if name in reviews.columns else "null"
        for name in ("review_id", "user_id", "business_id")
    ]
    return reviews.select(
        *passthrough_cols,
        *(
            F.expr(f"string({expr}) as {name}")
            for expr, name in zip(id_exprs, ("review_id", "user_id", "business_id"))
        ),
        rating.alias("rating"),
        centered.alias("centered_rating"),
        _parse_timestamp(reviews, "review_date", date_format).alias("review_date"),
    )


def is_positive(threshold: float) -> Column:
    """Return whether the centred rating is strictly above ``threshold``. Null ratings evaluate to false."""
    return F.expr(f"coalesce(centered_rating > {float(threshold)!r}D, false)")


def with_label(interactions: DataFrame, threshold: float) -> DataFrame:
    return interactions.withColumn("label", is_positive(threshold).cast("int"))


def filter_known_items(interactions: DataFrame, items: DataFrame) -> DataFrame:
    """Keep interactions with a non-null ``user_id`` and a ``business_id`` present in ``items``."""
    matched = interactions.filter("user_id is not null").join(
        items.select("business_id"), "business_id", "left_semi"
    )
    return matched.select(*interactions.columns)


def aggregate_history(labelled: DataFrame, *by: str) -> DataFrame:
    """Count reviews and positives per user, item and ``by``, with partial aggregation before the shuffle."""
    return labelled.groupBy("user_id", "business_id", *by).agg(
        F.expr("count(*) as reviews"), F.expr("sum(label) as positives")
    )


def select_positive_rows(interactions: DataFrame, threshold: float) -> DataFrame:
    """Return one row with ``positives`` = 1 for each positive review with a non-null user.

    Building profiles from these rows avoids the shuffle needed to aggregate the history.
    """
    positives = interactions.filter(is_positive(threshold)).filter(
        "user_id is not null"
    )
    return positives.selectExpr("user_id", "business_id", "1L as positives")


def select_dated_positives(interactions: DataFrame, threshold: float) -> DataFrame:
    """Select the ids and date of positive reviews with a non-null user, business and date."""
    required_cols = ["user_id", "business_id", "review_date"]
    return (
        interactions.filter(is_positive(threshold))
        .dropna(subset=required_cols)
        .select("review_id", *required_cols)
    )


def _parse_double(df: DataFrame, column: str) -> Column:
    if dict(df.dtypes)[column] == "string":
        return to_number(col(column))
    return F.expr(f"nanvl(double({column}), null)")


def _parse_timestamp(df: DataFrame, column: str, date_format: str | None) -> Column:
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampType):
        return col(column)
    if isinstance(data_type, TimestampNTZType | DateType):
        return F.expr(
            f"timestamp(concat(string(cast({column} as timestamp_ntz)), 'Z'))"
        )
    return parse_utc_timestamp(col(column), date_format)
