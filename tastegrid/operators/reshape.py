"""DataFrame reshaping helpers shared by reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit


def explode_dimensions(vectors: DataFrame) -> DataFrame:
    """Explode ``vector`` into one (``dim``, ``value``) row per dimension."""
    select_exprs = [
        "posexplode(vector) as (dim, value)" if name == "vector" else name
        for name in vectors.columns
    ]
    return vectors.selectExpr(*select_exprs)


def explode_features(
    df: DataFrame, array_col: str, features: Sequence[str]
) -> DataFrame:
    """Explode ``array_col`` into (``feature``, ``value``) rows. ``features`` names the array elements in order."""
    exploded = df.selectExpr("*", f"posexplode({array_col}) as (feature_no, value)")
    feature = lit(list(features))[col("feature_no")].alias("feature")
    return exploded.select(*df.drop(array_col).columns, feature, "value")


def fill_missing_groups(
    report: DataFrame, group_col: str, groups: Sequence, counts: Sequence[str] = ()
) -> DataFrame:
    """Return one report row for each of ``groups``. Missing groups get 0 in ``counts`` and null elsewhere."""
    data_type = report.schema[group_col].dataType
    expected_groups = report.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(groups))).alias(group_col)
    )
    broadcast_report = broadcast(
        report
    )  # Safe to broadcast: at most one row per group.
    joined = expected_groups.select(col(group_col).cast(data_type)).join(
        broadcast_report, group_col, "left"
    )
    return joined.fillna(0, list(counts)) if counts else joined


def union_with_source(source_col: str, dfs: dict) -> DataFrame:
    """Union DataFrames with the same schema, prepending ``source_col`` with each one's key in ``dfs``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(source).alias(source_col), "*") for source, df in dfs.items()),
    )
