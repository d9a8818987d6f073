"""Test that jobs given an artifact directory use the current catalogue rather than the exported snapshot."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tastegrid.plans import serving
from tastegrid.streaming.serving import stream_recommend_requests
from tests.awkward import FEATURES
from tests.compare import assert_same_rows
from tests.helpers import read_input, replace_column, create_data_folder


@pytest.fixture(scope="module")
def stale_export(spark, awkward_data, tmp_path_factory) -> str:
    """Create an export that lacks half the current items, includes a deleted item and has outdated feature values."""
    base_dir = tmp_path_factory.mktemp("stale")
    items = read_input(awkward_data, "item_features")
    stale_items = pa.concat_tables(
        [items[::2], replace_column(items[:1], "business_id", ["closed down"])]
    )
    stale_items = replace_column(stale_items, FEATURES[0], ["77"] * len(stale_items))
    data_dir = create_data_folder(
        awkward_data, base_dir / "data", item_features=stale_items
    )
    serving.export_item_embeddings(spark, data_dir, output_dir=base_dir / "model")
    return str(base_dir / "model")


def test_serving_from_stale_export_returns_exactly_the_current_items(
    spark, awkward_data, stale_export
):
    all_recommendations = serving.recommend_all_users(
        spark, awkward_data, model_dir=stale_export, k=1000
    ).toArrow()
    assert (
        all_recommendations["business_id"]
        .unique()
        .sort()
        .equals(
            read_input(awkward_data, "item_features")["business_id"].unique().sort()
        )
    )
    user_recommendations = serving.recommend_one_user(
        spark, awkward_data, model_dir=stale_export, k=1000
    ).toArrow()
    assert_same_rows(
        user_recommendations,
        all_recommendations.filter(
            pc.field("user_id") == user_recommendations["user_id"][0]
        ),
    )
