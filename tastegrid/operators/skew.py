"""Key salting: splits the rows of each hot key into buckets of bounded size and leaves other keys unsplit.

Most joins in this project rely on adaptive query execution (AQE) to handle skew. AQE will not split a join whose
partitioning the next step reuses, and cannot split an aggregation that collects rows, so those steps use this module.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.session import get_block_rows
from tastegrid.sources.workspace import Sized, materialize_and_measure


def find_hot_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> Sized:
    """Return the keys with more than ``max_rows`` rows and the number of salt buckets (``pieces``) each one needs."""
    bucket_counts = df.groupBy(*keys).agg(
        expr(f"int(ceil(count(*) / {max_rows})) as pieces")
    )
    return materialize_and_measure(bucket_counts.filter("pieces > 1"))


def assign_salt(
    df: DataFrame, hot_keys: Sized, hash_columns: Sequence[str]
) -> DataFrame:
    """Add the salt column ``piece``: a hash bucket of ``hash_columns`` for hot keys, and 0 otherwise."""
    return _with_salt(
        df,
        hot_keys,
        f"int(pmod(xxhash64({', '.join(hash_columns)}), coalesce(pieces, 1)))",
    )


def replicate_for_salts(df: DataFrame, hot_keys: Sized) -> DataFrame:
    """Replicate each row once per salt value (``piece``) of its key."""
    return _with_salt(df, hot_keys, "explode(sequence(0, coalesce(pieces, 1) - 1))")


def salted_join(
    facts: DataFrame, dimension: Sized, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with unique keys, broadcasting it if small and salting hot keys otherwise.

    The salted path reads ``facts`` twice.
    """
    if dimension.fits_broadcast:
        return facts.join(dimension.lookup, list(keys), how)
    hot_keys = find_hot_keys(facts, keys, get_block_rows(facts.sparkSession))
    salted = assign_salt(facts, hot_keys, facts.columns)
    replicated = replicate_for_salts(dimension.frame, hot_keys)
    return salted.join(replicated.hint("merge"), [*keys, "piece"], how).drop("piece")


def _with_salt(df: DataFrame, hot_keys: Sized, salt_sql: str) -> DataFrame:
    return df.join(hot_keys.lookup, hot_keys.frame.columns[:-1], "left").selectExpr(
        *df.columns, f"{salt_sql} as piece"
    )
