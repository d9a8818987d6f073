"""User profiles: the mean raw features of a user's liked items, weighted by the number of positive reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.operators.catalog import Catalog
from tastegrid.operators.ordering import with_running_sums
from tastegrid.sources.workspace import materialize


def attach_features(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Join the ``raw`` item features to each row, dropping rows whose item is not in the catalogue."""
    return df.join(catalog.items.lookup, "business_id")


def build_mean_profiles(
    history: DataFrame, catalog: Catalog, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return ``by``, ``positives`` and ``raw`` for each group with a positive review of a catalogue item.

    Raw values are averaged; clipping and the log transform are applied later. Sums are partially aggregated before
    the shuffle, so even a very active user contributes only one row per task.
    """
    positives = attach_features(history.filter("positives > 0"), catalog)
    totals = positives.groupBy(*by).agg(
        expr("sum(positives) as positives"),
        expr(f"{_weighted_sums_sql(catalog)} as sums"),
    )
    return totals.selectExpr(
        *by, "positives", "transform(sums, total -> total / positives) as raw"
    )


def build_profiles_as_of(
    cutoffs: DataFrame, dated_history: DataFrame, catalog: Catalog
) -> DataFrame:
    """Build a point-in-time ``raw`` profile per distinct (``user_id``, ``as_of``) from strictly earlier positives.

    Cutoffs and reviews are unioned into one timeline per user, with running sums bucketed by day. The cost is linear
    in both inputs, whereas a range join would pair every cutoff with every review by the same user.
    """
    positives = attach_features(dated_history.filter("positives > 0"), catalog)
    reviews = positives.selectExpr(
        "user_id", "review_date as as_of", "positives", "raw"
    )
    events = reviews.unionByName(
        cutoffs.selectExpr("user_id", "as_of", "0 as positives"),
        allowMissingColumns=True,
    )
    timeline = materialize(
        events.groupBy("user_id", "as_of", expr("positives > 0 as is_review")).agg(
            expr("sum(positives) as positives"),
            expr(f"{_weighted_sums_sql(catalog)} as sums"),
        )
    )
    sum_exprs = {
        f"total_{i}": f"coalesce(sums[{i}], 0D)" for i in range(len(catalog.features))
    }
    running_sums = with_running_sums(
        timeline,
        {"known": "positives"} | sum_exprs,
        keys=["user_id"],
        bucket="unix_seconds(as_of) div 86400",
        order=["as_of", "is_review"],
    )
    mean_expr = (
        f"transform(array({', '.join(sum_exprs)}), total -> total / known) as raw"
    )
    return running_sums.filter("not is_review and known > 0").selectExpr(
        "user_id", "as_of", mean_expr
    )


def _weighted_sums_sql(catalog: Catalog) -> str:
    return f"array({', '.join(f'sum(positives * get(raw, {i}))' for i in range(len(catalog.features)))})"
