"""Test that approximate retrieval does not replicate vectors and returns the same results for any partitioning."""

import pytest

from tastegrid.kernels.network import TowerShape
from tastegrid.model import Model, Scaler
from tastegrid.operators.cell_index import SearchSettings, approximate_top_k
from tastegrid.session import BLOCK_ROWS_KEY, BROADCAST_BYTES_KEY, TILE_ROWS_KEY
from tastegrid.sources.workspace import materialize_and_measure
from tests.helpers import get_final_plan, collect_sorted_rows, session_settings

TOWER_SHAPE = TowerShape(inputs=3, hidden=16, embed=4)
MODEL = Model(
    Scaler(("a", "b", "c"), (0.0,) * 3, (1.0,) * 3),
    TOWER_SHAPE,
    3 * TOWER_SHAPE.random_weights(2, seed=0),
)
PARTITIONED_SEARCH_CONF = {
    BROADCAST_BYTES_KEY: 0,
    BLOCK_ROWS_KEY: 70,
    TILE_ROWS_KEY: 30,
}


def create_vectors(spark, id_column: str, num_rows: int, angle_expr: str = "id"):
    vector_expr = f"array(sin({angle_expr}), cos(2 * {angle_expr}), sin(7 * {angle_expr})) as vector"
    return spark.range(num_rows, numPartitions=2).selectExpr(
        f"id as {id_column}", vector_expr
    )


@pytest.mark.parametrize("users", [0, 1, 300])
def test_partitioned_search_matches_broadcast_without_replicating_vectors(spark, users):
    queries_df = create_vectors(spark, "user", users)
    items = materialize_and_measure(create_vectors(spark, "item", 600, "id % 200"))
    broadcast_df = approximate_top_k(queries_df, items, MODEL, 10, SearchSettings())
    with session_settings(spark, PARTITIONED_SEARCH_CONF):
        partitioned_df = approximate_top_k(
            queries_df, items, MODEL, 10, SearchSettings()
        )
        plan = get_final_plan(partitioned_df)
    assert "Generate" not in plan and "Broadcast" not in plan
    assert partitioned_df.columns == broadcast_df.columns
    rows = collect_sorted_rows(partitioned_df, "user", "rank", "item")
    assert len(rows) == 10 * users
    assert rows == collect_sorted_rows(broadcast_df, "user", "rank", "item")
