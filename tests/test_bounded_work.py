"""Test that task memory, shuffle size and data collected to the driver stay bounded without changing results."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from threading import Event

import numpy as np
import pytest
from pyspark import TaskContext

from tastegrid.kernels.network import TowerShape
from tastegrid.kernels.ranking import Targets, count_higher_ranked, quantize_scores
from tastegrid.kernels.steps import CROSS_ENTROPY, BatchPass, forward_backward_by_item
from tastegrid.operators.block_scan import scan_all
from tastegrid.operators.ordering import with_random_draw
from tastegrid.operators.retrieval import exact_search, top_k
from tastegrid.operators.sampling import NegativeSampler
from tastegrid.operators.shards import Placement
from tastegrid.operators.vector_lookup import pack_vectors
from tastegrid.plans import diagnostics, preparation
from tastegrid.plans.inputs import InputTables
from tastegrid.session import BLOCK_ROWS_KEY, BROADCAST_BYTES_KEY, TILE_ROWS_KEY
from tastegrid.settings import TrainingSettings
from tastegrid.sources.workspace import materialize_and_measure
from tastegrid.streaming.serving import stream_model_updates, stream_recommend_requests
from tests.compare import assert_same_rows
from tests.helpers import (
    get_final_plan,
    collect_sorted_rows,
    session_settings,
    stored_plans,
)

SMALL_TRAINING_SETTINGS = TrainingSettings(
    hidden_dim=16, embed_dim=8, epochs=3, batch_size=64
)
NO_BROADCAST_CONF = {BROADCAST_BYTES_KEY: 0}


@pytest.fixture(scope="module")
def prepared(spark, awkward_data):
    return InputTables(spark, awkward_data).training_data(review_ids=True)


EXAMPLE_BUILDERS = {
    "triples": lambda data: data.triples(SMALL_TRAINING_SETTINGS),
    "labelled rows": lambda data: data.labelled_rows(SMALL_TRAINING_SETTINGS),
    "user ids": lambda data: data.triples(SMALL_TRAINING_SETTINGS, with_profiles=False),
}


@pytest.mark.parametrize("kind", EXAMPLE_BUILDERS)
def test_later_epochs_are_packed_without_reconverting_vectors(spark, prepared, kind):
    examples = EXAMPLE_BUILDERS[kind](prepared)
    with session_settings(spark, NO_BROADCAST_CONF):
        examples.shards(1)
        with stored_plans(spark) as plans:
            examples.shards(2)
    assert plans and "array<float>" not in "".join(plans)


@pytest.fixture
def packed_epochs(monkeypatch) -> list[int]:
    """Record the epochs packed by each call to `Placement.pack`."""
    epochs, original_pack = [], Placement.pack

    def pack_spy(*args):
        shards = original_pack(*args)
        epochs.extend(shards.epochs)
        return shards

    monkeypatch.setattr(Placement, "pack", pack_spy)
    return epochs


def test_only_vector_table_above_broadcast_limit_uses_sort_merge_join(spark, prepared):
    settings = replace(SMALL_TRAINING_SETTINGS, epochs=1)
    baseline_triples = prepared.triples(settings)
    mixed_triples = prepared.triples(settings)
    smaller_table_bytes = min(
        pack_vectors(table, np.float32).bytes
        for table in (prepared.users, prepared.inputs.items)
    )
    with session_settings(
        spark, {BROADCAST_BYTES_KEY: smaller_table_bytes}
    ), stored_plans(spark) as plans:
        shards = mixed_triples.shards(1)
    assert plans[-1].count("SortMergeJoin") == 1
    assert collect_sorted_rows(shards.frame) == collect_sorted_rows(
        baseline_triples.shards(1).frame
    )


def test_packing_next_epoch_does_not_block_slower_run(spark, prepared):
    triples = prepared.triples(SMALL_TRAINING_SETTINGS, runs=2)
    started = Event()
    released = Event()
    original_rows_for = triples.rows_for

    def blocking_rows_for(epochs: range):
        started.set()
        assert released.wait(20)
        return original_rows_for(epochs)

    with session_settings(spark, {TILE_ROWS_KEY: 1}), ThreadPoolExecutor(1) as pool:
        first_epoch_shards = triples.shards(1)
        triples.rows_for = blocking_rows_for
        second_epoch_future = pool.submit(triples.shards, 2)
        assert started.wait(20)
        assert triples.shards(1) is first_epoch_shards
        triples.finished(1)
        released.set()
        assert list(second_epoch_future.result().epochs) == [2]


def create_vectors(spark, id_column: str, num_rows: int):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        f"id as {id_column}", "array(sin(id), cos(id)) as vector"
    )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "tiled"]
)
def test_top_k_limits_query_batch_size_for_large_k(spark, settings):
    def bounded_search(queries, candidates, k, masks):
        if len(queries.rows) * k > 200_000:
            raise MemoryError("too many lists at once")
        return exact_search(queries, candidates, k, masks)

    with session_settings(
        spark, settings | {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}
    ):
        top_k_df = top_k(
            create_vectors(spark, "query", 400),
            materialize_and_measure(create_vectors(spark, "item", 50)),
            10_000,
            search=bounded_search,
        )
        rows = collect_sorted_rows(top_k_df, "query", "rank", "item")
    scores = np.cos(np.arange(400)[:, None] - np.arange(50)).round(6)
    assert [item for *_, item in rows] == np.argsort(
        -scores, axis=1, kind="stable"
    ).ravel().tolist()


def test_task_count_scales_with_tile_count(spark):
    def get_partition_id(queries, candidates, masks):
        return [np.array([TaskContext.get().partitionId()])]

    with session_settings(spark, NO_BROADCAST_CONF | {TILE_ROWS_KEY: 50}):
        scan_inputs = (
            create_vectors(spark, "query", 250),
            materialize_and_measure(create_vectors(spark, "item", 250)),
        )
        partition_ids = collect_sorted_rows(
            scan_all(*scan_inputs, get_partition_id, spark.range(0).schema)
        )
    assert len(set(partition_ids)) == len(partition_ids) >= 25


@pytest.mark.parametrize("scale", [0.0, 1e-3, 1.0, 1e3])
def test_full_ranks_are_exact_for_differences_below_float32_precision(scale):
    rng = np.random.default_rng(5)
    queries = rng.normal(size=(30, 32)) * scale
    candidates = rng.normal(size=(5000, 32))
    candidates[2500:] = candidates[:2500] * (1 + 1e-8 * rng.integers(-1, 2, (2500, 1)))
    query_indices = np.repeat(np.arange(30), 5)
    candidate_indices = rng.integers(0, 5000, 150)
    scores = queries @ candidates.T
    ranks = np.argsort(
        np.argsort(-quantize_scores(scores), axis=1, kind="stable"), axis=1
    )
    targets = Targets(
        query_indices,
        scores[query_indices, candidate_indices],
        candidate_indices,
        np.ones(150, bool),
    )
    assert (
        count_higher_ranked(queries, candidates, targets, []).tolist()
        == ranks[query_indices, candidate_indices].tolist()
    )


@pytest.fixture
def fetches(spark, monkeypatch) -> list[list[str]]:
    """Record the column names of each DataFrame with binary data, such as weights, collected to the driver."""
    dataframe_cls = type(spark.range(0))
    collected_columns = []

    def make_spy(original_method):
        def spy(df):
            if "binary" in dict(df.dtypes).values():
                collected_columns.append(df.columns)
            return original_method(df)

        return spy

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(dataframe_cls, name, make_spy(getattr(dataframe_cls, name)))
    return collected_columns


def test_rows_are_exploded_by_epoch_only_after_last_shuffle(spark, prepared):
    positives_df = materialize_and_measure(
        with_random_draw(prepared.split.positives(), seed=1)
    ).frame
    with session_settings(spark, NO_BROADCAST_CONF):
        triples_df = prepared.sampler.sample_indexes(positives_df, range(3, 9))
        plan = get_final_plan(triples_df)
    assert plan.rindex("Generate") < plan.index("Exchange")
    with session_settings(spark, {BLOCK_ROWS_KEY: 1}):
        partitioned_sampler = NegativeSampler.build(
            prepared.split.train, prepared.sampler.index
        )
    assert collect_sorted_rows(triples_df) == collect_sorted_rows(
        partitioned_sampler.sample_indexes(positives_df, range(3, 9))
    )


def test_streaming_updates_collect_weights_once_per_pass(spark, awkward_data, fetches):
    settings = TrainingSettings(epochs=1, batch_size=4, steps_per_sync=1, workers=2)
    versions = stream_model_updates(spark, awkward_data, settings=settings).collect()
    weight_fetches = [columns for columns in fetches if "vector" not in columns]
    assert (
        len(weight_fetches)
        == len(versions)
        < max(version.steps for version in versions)
    )


def test_streaming_updates_do_not_collect_vector_tables_above_block_size(
    spark, awkward_data, fetches
):
    settings = TrainingSettings(epochs=1, batch_size=16, workers=2)
    expected_df = stream_model_updates(spark, awkward_data, settings=settings)
    fetches.clear()
    with session_settings(spark, {BLOCK_ROWS_KEY: 2}):
        versions_df = stream_model_updates(spark, awkward_data, settings=settings)
    assert fetches and not any("vector" in columns for columns in fetches)
    assert_same_rows(versions_df, expected_df)


def test_examples_are_sharded_by_item_except_for_skewed_items(spark):
    examples_df = spark.range(3000).selectExpr(
        "if(id < 1000, -1, id % 400) as business_id", "id as draw"
    )
    sharded_df = (
        Placement.shuffled(examples_df, SMALL_TRAINING_SETTINGS)
        .by_item()
        .examples.frame
    )
    shard_key_counts = dict(
        sharded_df.select("business_id", "ticket")
        .distinct()
        .groupBy("business_id")
        .count()
        .collect()
    )
    assert shard_key_counts == {-1: 1000} | dict.fromkeys(range(400), 1)


@pytest.mark.parametrize("catalogue", [1, 7, 500])
def test_item_grouped_pass_matches_reference_scores_and_gradients(catalogue):
    rng = np.random.default_rng(6)
    shape = TowerShape(inputs=3, hidden=5, embed=4)
    weights = shape.random_weights(2, 0)
    users = rng.normal(size=(9, 3))
    items = rng.normal(size=(catalogue, 3))
    batch = rng.integers(0, [9, catalogue, 3, 3], (300, 4))
    batch[:, 1].sort()
    reference_grads, grouped_grads = np.ones((2, *weights.shape))
    towers, reference_grad_towers, grouped_grad_towers = (
        [shape.tower(flat) for flat in rows]
        for rows in (weights, reference_grads, grouped_grads)
    )
    reference_pass = BatchPass(towers, users, items, batch, CROSS_ENTROPY)
    reference_pass.backward(1.0, reference_grad_towers)
    np.testing.assert_allclose(
        forward_backward_by_item(towers, users, items, batch, grouped_grad_towers),
        reference_pass.scores,
        atol=1e-12,
    )
    np.testing.assert_allclose(grouped_grads, reference_grads, atol=1e-10)


TRIPLE_JOBS = [
    diagnostics.bpr_loss,
    preparation.export_training_triples,
]


@pytest.mark.parametrize("job", TRIPLE_JOBS)
def test_triples_are_not_shuffled_with_their_vectors(spark, awkward_data, job):
    with session_settings(
        spark, NO_BROADCAST_CONF | {TILE_ROWS_KEY: 40, BLOCK_ROWS_KEY: 20}
    ), stored_plans(spark) as plans:
        result_df = job(spark, awkward_data)
        plans.append(get_final_plan(result_df))
    assert not any(
        "user_vector" in plan.partition("SortMergeJoin")[2] for plan in plans
    )
    assert_same_rows(result_df, job(spark, awkward_data))
