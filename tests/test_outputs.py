"""Test job outputs: tables, artifact directories and logs."""

import csv

import numpy as np
import pyarrow.compute as pc
import pytest

from tastegrid.errors import InputError
from tastegrid.plans import (
    diagnostics,
    diagnostics_sql,
    preparation,
    serving,
    serving_sql,
)
from tastegrid.sources.artifacts import load_feature_names, load_model, save_model
from tastegrid.sources.tables import write_table
from tests.awkward import HOT_USER, FEATURES
from tests.compare import assert_same_rows, run_sql
from tests.helpers import read_input, collect_sorted_rows, create_data_folder


def test_overwrite_preserves_old_table_on_failure_and_backs_it_up_on_success(
    spark, tmp_path
):
    stored_df = write_table(spark.range(3), tmp_path, "numbers")
    with pytest.raises(Exception, match="made-up failure"):
        write_table(
            stored_df.selectExpr(
                "if(id < 2, id, raise_error('made-up failure')) as id"
            ),
            tmp_path,
            "numbers",
        )
    assert [path.name for path in tmp_path.iterdir()] == ["numbers.parquet"]

    assert collect_sorted_rows(
        write_table(stored_df.selectExpr("id + 1 as id"), tmp_path, "numbers")
    ) == [(1,), (2,), (3,)]
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert sorted(read_input(backup_dir, "numbers")["id"].to_pylist()) == [0, 1, 2]


def test_training_examples_contain_full_user_and_item_vectors(
    spark, awkward_data, tmp_path
):
    preparation.training_matrix(spark, awkward_data, output_dir=tmp_path)
    examples = read_input(tmp_path, "training_examples").to_pydict()
    users = np.array(examples["user_vector"])
    items = np.array(examples["item_vector"])
    assert users.shape[1] == items.shape[1] == len(FEATURES) + 1
    np.testing.assert_allclose((users * items).sum(axis=1), examples["dot"])


def test_exported_model_round_trips_and_serves_same_recommendations(
    spark, awkward_data, tmp_path
):
    serving.export_item_embeddings(spark, awkward_data, output_dir=tmp_path)
    original = load_model(spark, awkward_data)
    reloaded = load_model(spark, tmp_path)
    assert reloaded.scaler == original.scaler
    assert load_feature_names(spark, tmp_path) == original.features
    np.testing.assert_array_equal(reloaded.weights, original.weights)

    expected = run_sql(serving_sql.RECOMMENDATIONS, awkward_data).filter(
        pc.field("rank") <= 3
    )
    assert_same_rows(
        serving.recommend_all_users(spark, awkward_data, model_dir=tmp_path, k=3),
        expected,
    )
    single_user_df = serving.recommend_one_user(
        spark, awkward_data, model_dir=tmp_path, user_id=HOT_USER, k=3
    )
    assert_same_rows(single_user_df, expected.filter(pc.field("user_id") == HOT_USER))


def test_partial_export_is_rejected_until_rerun(spark, awkward_data, tmp_path):
    serving.export_item_embeddings(spark, awkward_data, output_dir=tmp_path)
    save_model(spark, load_model(spark, tmp_path).blind_to(FEATURES[:1]), tmp_path)
    with pytest.raises(InputError, match="another model"):
        serving.similar_restaurants(spark, awkward_data, model_dir=tmp_path)
    serving.export_item_embeddings(
        spark, awkward_data, model_dir=tmp_path, output_dir=tmp_path
    )
    assert not serving.similar_restaurants(
        spark, awkward_data, model_dir=tmp_path
    ).isEmpty()


def test_training_log_is_idempotent_and_preserves_other_runs(
    spark, awkward_data, tmp_path
):
    run_losses = read_input(awkward_data, "batch_losses").filter(
        pc.field("run_id") == "plateau"
    )
    diagnostics.training_log(spark, awkward_data, output_dir=tmp_path)
    rerun_data = create_data_folder(
        awkward_data, tmp_path / "again", batch_losses=run_losses
    )
    log_df = diagnostics.training_log(spark, rerun_data, output_dir=tmp_path)
    assert_same_rows(log_df, run_sql(diagnostics_sql.METRIC_SERIES, awkward_data))
