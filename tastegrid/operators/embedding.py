"""Two-tower inference over Arrow batches: embeds whole tables and scores user-item pairs."""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tastegrid.kernels.arrays import find_indices, to_matrix, to_vectors
from tastegrid.kernels.network import ITEM, USER, Tower
from tastegrid.model import Model, broadcast_parameters
from tastegrid.operators.vector_lookup import attach_vectors
from tastegrid.sources.workspace import Sized


def embed(inputs_df: DataFrame, tower: Tower) -> DataFrame:
    """Replace the tower inputs in each row's ``vector`` with their embedding."""
    layers_bc = broadcast_parameters(inputs_df.sparkSession, *tower)

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embeddings = Tower(*layers_bc.value).embed(to_matrix(batch["vector"]))
            yield batch.drop_columns("vector").append_column(
                "vector", to_vectors(embeddings)
            )

    return inputs_df.mapInArrow(
        embed_batches, _schema_with_array_column(inputs_df.drop("vector"), "vector")
    )


def embed_sized(inputs: Sized, tower: Tower) -> Sized:
    """Apply ``embed`` to a ``Sized`` table. The output size is derived from the input size, so evaluation stays lazy."""
    extra_bytes_per_row = 8 * (len(tower.output_bias) - tower.hidden_weights.shape[1])
    return replace(
        inputs,
        frame=embed(inputs.frame, tower),
        bytes=inputs.bytes + inputs.rows * extra_bytes_per_row,
    )


def score_with_models(
    pairs_df: DataFrame, users: Sized, items: Sized, models: Sequence[Model]
) -> DataFrame:
    """Add ``scores``, one per model, dropping rows whose ``user_id`` or ``business_id`` has no tower inputs.

    Input vectors are joined because they are narrower than embeddings and shared by all models. Within a batch, each
    distinct user and item is embedded once per model.
    """
    towers = [
        tower for model in models for tower in (model.user_tower, model.item_tower)
    ]
    layers_bc = broadcast_parameters(
        pairs_df.sparkSession, *(layer for tower in towers for layer in tower)
    )
    joined_df = pairs_df.join(
        users.lookup.selectExpr("user_id", "vector as user_vector"), "user_id"
    ).join(
        items.lookup.selectExpr("business_id", "vector as item_vector"), "business_id"
    )
    columns = pairs_df.columns

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stride = len(Tower._fields)
        local_towers = [
            Tower(*layers_bc.value[start : start + stride])
            for start in range(0, len(layers_bc.value), stride)
        ]
        for batch in batches:
            user_inputs, user_indices = _deduplicate_vectors(
                batch["user_id"], batch["user_vector"], layers_bc.value[0].dtype
            )
            item_inputs, item_indices = _deduplicate_vectors(
                batch["business_id"], batch["item_vector"], layers_bc.value[0].dtype
            )
            scores = [
                np.einsum(
                    "ij,ij->i",
                    user_tower.embed(user_inputs)[user_indices],
                    item_tower.embed(item_inputs)[item_indices],
                )
                for user_tower, item_tower in zip(local_towers[::2], local_towers[1::2])
            ]
            yield batch.select(columns).append_column(
                "scores", to_vectors(np.column_stack(scores))
            )

    return joined_df.mapInArrow(
        score_batches, _schema_with_array_column(pairs_df, "scores")
    )


def score_with_model(
    pairs_df: DataFrame, users: Sized, items: Sized, model: Model
) -> DataFrame:
    """Add ``score``, the dot product of the user and item embeddings."""
    return score_with_models(pairs_df, users, items, [model]).selectExpr(
        *pairs_df.columns, "scores[0] as score"
    )


def with_margins(
    triples_df: DataFrame, users: Sized, items: Sized, model: Model
) -> DataFrame:
    """Add ``margin``: the user's score for ``business_id`` minus their score for ``negative_id``."""
    weights_bc = broadcast_parameters(triples_df.sparkSession, *model.weights)
    shape = model.shape
    columns = triples_df.columns
    joined_df = attach_vectors(
        triples_df,
        users,
        items,
        {"business_id": "item_vector", "negative_id": "negative_vector"},
    )
    dtype = model.user_tower.output_bias.dtype

    def embed_column(
        batch: pa.RecordBatch, tower_index: int, id_column: str, vector_column: str
    ) -> np.ndarray:
        inputs, inverse_indices = _deduplicate_vectors(
            batch[id_column], batch[vector_column], dtype
        )
        return shape.tower(weights_bc.value[tower_index]).embed(inputs)[inverse_indices]

    def compute_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            user_embeddings = embed_column(batch, USER, "user_id", "user_vector")
            positive_scores = np.einsum(
                "ij,ij->i",
                user_embeddings,
                embed_column(batch, ITEM, "business_id", "item_vector"),
            )
            negative_scores = np.einsum(
                "ij,ij->i",
                user_embeddings,
                embed_column(batch, ITEM, "negative_id", "negative_vector"),
            )
            yield batch.select(columns).append_column(
                "margin", pa.array(positive_scores - negative_scores, pa.float64())
            )

    return joined_df.mapInArrow(
        compute_margins,
        StructType([*triples_df.schema, StructField("margin", DoubleType())]),
    )


def _deduplicate_vectors(
    ids: pa.Array, vectors: pa.Array, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return one vector per distinct ID, and the inverse indices that map each row to its vector."""
    first_indices, inverse_indices = np.unique(
        find_indices(ids, ids), return_inverse=True
    )
    return to_matrix(vectors)[first_indices].astype(dtype, copy=False), inverse_indices


def _schema_with_array_column(df: DataFrame, name: str) -> StructType:
    return StructType([*df.schema, StructField(name, ArrayType(DoubleType()))])
