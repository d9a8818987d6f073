"""Joins user and item vectors to the rows that reference them."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructField, StructType

from tastegrid.kernels.arrays import find_indices, to_blobs, to_matrix, to_vectors
from tastegrid.operators.block_scan import Block
from tastegrid.operators.skew import assign_salt, find_hot_keys
from tastegrid.operators.tiling import stream_cogroups
from tastegrid.session import get_block_rows, get_tile_rows
from tastegrid.sources.workspace import Sized, materialize_and_measure


def pack_vectors(vectors: Sized, dtype: type) -> Sized:
    """Materialize the table with each ``vector`` serialized to binary, avoiding per-element overhead in Spark."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("vector").append_column(
                "vector", to_blobs(to_matrix(batch["vector"], dtype))
            )

    schema = StructType(
        [*vectors.frame.drop("vector").schema, StructField("vector", BinaryType())]
    )
    return replace(
        materialize_and_measure(vectors.frame.mapInArrow(pack_partition, schema)),
        briefly_used=vectors.briefly_used,
    )


def named_vectors(
    rows: DataFrame, group: str, columns: Sequence[str], vectors: DataFrame
) -> DataFrame:
    """Return the ``vectors`` referenced by the key ``columns`` of ``rows``, deduplicated within each ``group``."""
    join_key = vectors.columns[0]
    referenced_keys = rows.selectExpr(
        group, f"explode(array({', '.join(columns)})) as {join_key}"
    ).distinct()
    return referenced_keys.join(vectors.hint("merge"), join_key)


def attach_vectors(
    rows: DataFrame, users: Sized, items: Sized, item_columns: dict[str, str]
) -> DataFrame:
    """Add ``user_vector`` and one item vector per entry of ``item_columns``, which maps id columns to output columns.

    Rows that reference an unknown user or item are dropped.
    """
    if not items.fits_broadcast:
        return _attach_in_blocks(rows, users, items, item_columns)
    joined = rows.join(
        users.lookup.selectExpr("user_id", "vector as user_vector"), "user_id"
    )
    for id_column, vector_column in item_columns.items():
        joined = joined.join(
            items.lookup.selectExpr(
                f"business_id as {id_column}", f"vector as {vector_column}"
            ),
            id_column,
        )
    return joined.select(*rows.columns, "user_vector", *item_columns.values())


def _attach_in_blocks(
    rows: DataFrame, users: Sized, items: Sized, item_columns: dict[str, str]
) -> DataFrame:
    """Partition the rows by user into bounded blocks, and send each block one copy of the vectors it references.

    Chained joins would reshuffle every row along with all the vectors already attached to it.
    """
    spark = rows.sparkSession
    materialized = materialize_and_measure(
        rows.dropna(subset=["user_id", *item_columns])
    )
    num_blocks = max(math.ceil(materialized.rows / get_tile_rows(spark)), 1)
    salted = assign_salt(
        materialized.frame,
        find_hot_keys(materialized.frame, ["user_id"], get_block_rows(spark)),
        rows.columns,
    )
    bucketed = salted.selectExpr(
        *rows.columns, f"int(pmod(xxhash64(user_id, piece), {num_blocks})) as block"
    )
    user_vectors = named_vectors(bucketed, "block", ["user_id"], users.frame)
    item_vectors = named_vectors(bucketed, "block", list(item_columns), items.frame)
    lookups = [
        ("user_id", "user_id", "user_vector"),
        *(("business_id", *names) for names in item_columns.items()),
    ]

    def attach_to_batch(
        vector_block: Block, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        indices = np.stack(
            [
                find_indices(batch[id_column], vector_block.rows[key])
                for key, id_column, _ in lookups
            ]
        )
        is_matched = (indices >= 0).all(axis=0)
        batch = batch.filter(is_matched)
        for (*_, vector_column), matched_indices in zip(
            lookups, indices[:, is_matched]
        ):
            batch = batch.append_column(
                vector_column, to_vectors(vector_block.matrix[matched_indices])
            )
        yield batch

    schema = StructType(
        [
            *rows.schema,
            *(StructField(name, ArrayType(DoubleType())) for *_, name in lookups),
        ]
    )
    vectors = user_vectors.unionByName(item_vectors, allowMissingColumns=True)
    return stream_cogroups(
        vectors, bucketed, ["block"], Block.gather, attach_to_batch, schema, num_blocks
    )
