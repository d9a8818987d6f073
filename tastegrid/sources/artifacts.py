"""Save and load the model artifacts produced by training and used for serving and evaluation.

=========================== ==========================================================
``feature_names.json``      the features in input order, as JSON lines
``model_features.parquet``  the scaler: feature, feature_no, mean, scale
``model_weights.parquet``   one row per unit: tower, layer_no, unit_no, bias, weights
``item_embeddings.parquet`` business_id and vector for the whole catalogue
=========================== ==========================================================
"""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tastegrid.errors import InputError
from tastegrid.kernels.arrays import to_matrix, to_vectors
from tastegrid.kernels.network import TowerShape
from tastegrid.model import Model, Scaler
from tastegrid.session import run_concurrently
from tastegrid.sources import files
from tastegrid.sources.commits import CommitLog
from tastegrid.sources.dataset import Dataset, Tables, table_path
from tastegrid.sources.stored_tables import KeyedTable
from tastegrid.sources.tables import SCHEMAS, local_table, read_table, write_table

# Must match the row order of ``Model.weights``.
TOWER_NAMES = ("item", "user")
MAX_MODEL_ROWS = 100_000
MODEL_MARKER_FILE = "_MODEL"
FEATURE_NAMES_SCHEMA = "feature_no int, feature string"


def save_feature_names(
    spark: SparkSession, features: Sequence[str], folder: str
) -> None:
    with files.replacing(spark, f"{folder}/feature_names.json") as staging_path:
        local_table(spark, list(enumerate(features)), FEATURE_NAMES_SCHEMA).write.json(
            staging_path
        )


def load_feature_names(spark: SparkSession, folder: str) -> tuple[str, ...]:
    names = _collect_model_table(
        spark.read.schema(FEATURE_NAMES_SCHEMA).json(f"{folder}/feature_names.json")
    )
    return tuple(names.sort_by("feature_no")["feature"].to_pylist())


def save_scaler(spark: SparkSession, scaler: Scaler, folder: str) -> DataFrame:
    """Write the scaler parameters and feature order, and return the stored table."""
    rows = list(
        zip(scaler.features, range(len(scaler.features)), scaler.mean, scaler.scale)
    )
    return write_table(
        local_table(spark, rows, SCHEMAS["model_features"]), folder, "model_features"
    )


def load_scaler(spark: SparkSession, source: Tables) -> Scaler:
    scaler_df = read_table(
        spark, resolve_current_version(spark, source), "model_features"
    )
    table = _collect_model_table(scaler_df).sort_by("feature_no").to_pydict()
    if not table["feature"] or table["feature_no"] != list(
        range(len(table["feature"]))
    ):
        raise InputError("model_features must number its features from 0 without gaps")
    return Scaler(tuple(table["feature"]), tuple(table["mean"]), tuple(table["scale"]))


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Write the feature names, scaler and weights at full precision."""
    layers = []
    for name, flat_weights in zip(TOWER_NAMES, model.weights):
        tower = model.shape.tower(flat_weights)
        layers.append(_layer_to_table(name, 1, tower.hidden_weights, tower.hidden_bias))
        layers.append(_layer_to_table(name, 2, tower.output_weights, tower.output_bias))
    weights_df = spark.createDataFrame(
        pa.concat_tables(layers), SCHEMAS["model_weights"]
    )
    run_concurrently(
        spark,
        lambda: write_table(weights_df.coalesce(1), folder, "model_weights"),
        lambda: save_scaler(spark, model.scaler, folder),
        lambda: save_feature_names(spark, model.features, folder),
    )


def load_model(spark: SparkSession, source: Tables) -> Model:
    """Load a saved model. Layer sizes are inferred from the weights table, whose row order does not matter."""
    source = resolve_current_version(spark, source)
    steps = (
        lambda: load_scaler(spark, source),
        lambda: _collect_model_table(read_table(spark, source, "model_weights")),
    )
    scaler, weights_table = run_concurrently(spark, *steps)
    has_user_tower = pc.any(pc.equal(weights_table["tower"], "user")).as_py()
    towers = [
        _parse_tower_layers(weights_table, name)
        for name in TOWER_NAMES[: 2 if has_user_tower else 1]
    ]
    shape = TowerShape(
        len(scaler.features), hidden=len(towers[0][1]), embed=len(towers[0][3])
    )
    expected_shapes = [
        (shape.hidden, shape.inputs),
        (shape.hidden,),
        (shape.embed, shape.hidden),
        (shape.embed,),
    ]
    if any([layer.shape for layer in layers] != expected_shapes for layers in towers):
        raise InputError(
            f"model_weights does not form towers of the widths {tuple(shape)}"
        )
    return Model(
        scaler,
        shape,
        np.stack([np.concatenate(layers, axis=None) for layers in towers]),
    )


def export_artifacts(
    model: Model, item_embeddings: DataFrame, folder: str
) -> DataFrame:
    """Write all artifacts, tag the embeddings with the model fingerprint, and return the stored embeddings."""
    spark = item_embeddings.sparkSession
    save_model(spark, model, folder)
    saved_embeddings = write_table(item_embeddings, folder, "item_embeddings")
    files.write_text(
        spark,
        f"{table_path(folder, 'item_embeddings')}/{MODEL_MARKER_FILE}",
        _compute_fingerprint(model),
    )
    return saved_embeddings


def resolve_current_version(spark: SparkSession, source: Tables) -> Tables:
    """Return the latest committed artifact folder if ``source`` has published versions, otherwise ``source``."""
    folder = Dataset.of(source).folder
    latest_commit = folder and CommitLog(spark, folder).latest()
    return latest_commit.path if latest_commit else source


def check_export(spark: SparkSession, source: Tables, model: Model) -> bool:
    """Whether ``model`` has stored embeddings. Raises if they are another model's, as after an unfinished export."""
    stored_fingerprint = _read_model_marker(spark, source)
    if stored_fingerprint not in (None, _compute_fingerprint(model)):
        raise InputError(
            "item_embeddings were made by another model than the one beside them; export the model again"
        )
    return stored_fingerprint is not None


def load_item_embeddings(spark: SparkSession, source: Tables) -> DataFrame:
    """Load the current item embeddings. Rows upserted after the export have a non-null ``line_id``."""
    merged_table = get_merged_embeddings_table(spark, source)
    if merged_table.exists():
        return merged_table.read()
    return read_table(spark, source, "item_embeddings").selectExpr(
        "*", "bigint(null) as line_id"
    )


def get_merged_embeddings_table(spark: SparkSession, source: Tables) -> KeyedTable:
    """Return the embeddings table with later upserts applied. It is nested in the export, so re-exporting resets it."""
    return KeyedTable(
        spark, f"{Dataset.of(source).path('item_embeddings')}/_merged", ["business_id"]
    )


def is_exported(spark: SparkSession, source: Tables, model: Model) -> bool:
    """Return whether ``source`` contains a completed export matching the model's fingerprint."""
    return _read_model_marker(spark, source) == _compute_fingerprint(model)


def _read_model_marker(spark: SparkSession, source: Tables) -> str | None:
    folder = Dataset.of(source).path("item_embeddings")
    has_marker = folder and files.exists(spark, f"{folder}/{MODEL_MARKER_FILE}")
    return (
        files.read_text(spark, f"{folder}/{MODEL_MARKER_FILE}") if has_marker else None
    )


def _compute_fingerprint(model: Model) -> str:
    return hashlib.sha256(
        repr(model.scaler).encode() + model.weights.astype(np.float64).tobytes()
    ).hexdigest()


def _layer_to_table(
    tower: str, layer_no: int, weights: np.ndarray, bias: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "tower": [tower] * len(bias),
            "layer_no": np.full(len(bias), layer_no, np.int32),
            "unit_no": np.arange(len(bias), dtype=np.int32),
            "bias": bias.astype(np.float64),
            "weights": to_vectors(weights),
        }
    )


def _parse_tower_layers(weights_table: pa.Table, tower: str) -> list[np.ndarray]:
    layers = []
    for layer_no in (1, 2):
        rows = weights_table.filter(
            (pc.field("tower") == tower) & (pc.field("layer_no") == layer_no)
        )
        unit_numbers, first_indices = np.unique(
            rows["unit_no"].to_numpy(), return_index=True
        )
        num_distinct_widths = pc.count_distinct(
            pc.list_value_length(rows["weights"])
        ).as_py()
        if num_distinct_widths != 1 or not np.array_equal(
            unit_numbers, np.arange(len(unit_numbers))
        ):
            raise InputError(
                f"layer {layer_no} of the {tower} tower is incomplete in model_weights"
            )
        layers += [
            to_matrix(rows["weights"].take(first_indices)),
            rows["bias"].to_numpy()[first_indices],
        ]
    return layers


def _collect_model_table(df: DataFrame) -> pa.Table:
    table = df.limit(MAX_MODEL_ROWS + 1).toArrow()
    if len(table) > MAX_MODEL_ROWS:
        raise InputError(f"a model table may have at most {MAX_MODEL_ROWS} rows")
    return table
