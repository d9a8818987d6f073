"""Chooses the labelled rows that classifiers learn from."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit

from tastegrid.operators.ordering import sample_distinct
from tastegrid.sources.workspace import materialize_and_measure

FOLDS, HELD_OUT_FOLD = 4, 2


def is_held_out() -> Column:
    """Return whether a document is held out for evaluation: a deterministic quarter of the ids, never a null id."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, lit(False)
    )


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, max_labels: int, seed: int
) -> DataFrame:
    """Sample at most ``max_labels`` ids from ``labels`` and return their rows of ``df``, joined with ``label``.

    Labels other than 0 and 1 are ignored. If an id has conflicting labels, 1 takes precedence.
    """
    valid = labels.select("doc_id", col("label").try_cast("int")).filter(
        "doc_id is not null and label in (0, 1)"
    )
    sampled = sample_distinct(
        valid.groupBy("doc_id").agg(F.max("label").alias("label")),
        "doc_id",
        max_labels,
        seed,
    )
    return df.join(materialize_and_measure(sampled).lookup, "doc_id")
