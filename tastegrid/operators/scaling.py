"""Fits the feature scaler and measures catalogue drift against a fitted scaler."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from tastegrid.errors import InputError
from tastegrid.functions.vectors import log_compress, vector_literal
from tastegrid.model import Scaler
from tastegrid.operators.catalog import Catalog, parse_cells
from tastegrid.operators.profiles import attach_features

OUTLIER_Z_SCORE = 3


def fit_weighted_scaler(history: DataFrame, catalog: Catalog) -> tuple[Scaler, int]:
    """Fit a scaler on all reviews in ``history`` and return it with the review count. Constant features get scale 1.

    Each item is transformed once and weighted by its review count. The standard deviation is computed in a second
    pass, after the mean, which is numerically stable for nearly constant features.
    """
    weights = history.groupBy("business_id").agg(expr("sum(reviews) as weight"))
    feature_values = (
        attach_features(weights, catalog)
        .selectExpr("weight", "posexplode(raw) as (feature_no, value)")
        .withColumn("value", log_compress(col("value")))
    )
    feature_means = feature_values.groupBy("feature_no").agg(
        expr("sum(weight * value) / sum(weight) as mean")
    )
    stddev_sql = "sqrt(sum(weight * (value - mean) * (value - mean)) / sum(weight))"
    feature_stats = sorted(
        feature_values.join(broadcast(feature_means), "feature_no")
        .groupBy("feature_no")
        .agg(
            expr("if(min(value) = max(value), min(value), min(mean)) as mean"),
            expr(
                f"if(min(value) = max(value) or {stddev_sql} = 0, 1D, {stddev_sql}) as scale"
            ),
            expr("sum(weight) as reviews"),
        )
        .collect()
    )
    if not feature_stats:
        raise InputError(
            "the training join is empty: no user has a positive train review"
        )
    _, mean, scale, review_counts = zip(*feature_stats)
    return Scaler(catalog.features, mean, scale), review_counts[0]


def measure_drift(item_table: DataFrame, scaler: Scaler) -> DataFrame:
    """Return each feature's invalid value counts and the mean, standard deviation and outlier count of its z-scores."""
    feature_no = col("feature_no")
    log_value = log_compress(coalesce("number", lit(0.0)))
    return (
        parse_cells(item_table, scaler.features)
        .selectExpr("posexplode(numbers) as (feature_no, number)")
        .withColumn(
            "z",
            (log_value - vector_literal(scaler.mean)[feature_no])
            / vector_literal(scaler.scale)[feature_no],
        )
        .groupBy("feature_no")
        .agg(
            lit(list(scaler.features))[feature_no].alias("feature"),
            expr("count_if(number is null) as non_numbers"),
            expr("count_if(number < 0) as negatives"),
            expr("avg(z) as z_mean"),
            expr("if(min(z) = max(z), 0D, stddev_pop(z)) as z_deviation"),
            expr(f"count_if(abs(z) > {OUTLIER_Z_SCORE}) as outliers"),
        )
        .drop("feature_no")
    )
