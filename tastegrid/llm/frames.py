"""Helpers for joining small per-document results back to wide rows with minimal shuffling of the text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, struct, xxhash64

from tastegrid.sources.workspace import Sized


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def join_lookup(
    df: DataFrame, join_key: Column, table: Sized, output_col: str
) -> DataFrame:
    """Add the struct ``output_col``: the row of ``table`` whose first column equals ``join_key``, or null if unmatched.

    The table is broadcast if its measured size allows. Otherwise both sides come directly from a shuffle, so adaptive
    query execution can split skewed partitions.
    """
    temp_key_col = unique_column_name(df, f"{output_col}_key")
    key_col, *value_cols = table.frame.columns
    lookup_df = table.lookup.select(
        col(key_col).alias(temp_key_col), struct(key_col, *value_cols).alias(output_col)
    )
    return df.join(lookup_df, join_key == col(temp_key_col), "left").drop(temp_key_col)


def row_key() -> Column:
    """Build a short string key that identifies a document even if its id is null or shared by different texts."""
    return concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64(col("text").cast("string")))
    )
