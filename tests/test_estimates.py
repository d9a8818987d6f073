"""Approximate and sampled results match the exact results within their stated tolerances."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.errors import InputError
from tastegrid.kernels.arrays import to_vectors
from tastegrid.operators import clustering
from tastegrid.operators.clustering import assign_clusters, k_means
from tastegrid.plans import (
    diagnostics,
    diagnostics_sql,
    preparation,
    preparation_sql,
    serving,
    serving_sql,
)
from tastegrid.session import BROADCAST_BYTES_KEY, TILE_ROWS_KEY
from tests.compare import assert_same_rows, run_sql
from tests.helpers import read_input, collect_sorted_rows, session_settings


def test_approx_time_cutoffs_are_within_rank_tolerance(spark, any_data):
    dates = run_sql(preparation_sql.TEMPORAL_SPLIT, any_data)["review_date"].to_numpy()
    estimates = preparation.approx_time_cutoff(spark, any_data).toArrow()
    assert estimates["train_percent"].to_pylist() == [50, 60, 70, 80, 90]
    assert set(estimates["row_count"].to_pylist()) == {len(dates)}
    for percent, cutoff in zip(
        estimates["train_percent"].to_numpy(), estimates["cutoff"].to_numpy()
    ):
        assert (
            (dates < cutoff).mean() - 0.001
            <= percent / 100
            <= (dates <= cutoff).mean() + 0.001
        )


def test_approx_monthly_auc_is_close_to_exact_auc(spark, any_data, far_from_utc):
    exact = run_sql(diagnostics_sql.MONTHLY_AUC, any_data)
    assert_same_rows(diagnostics.approx_monthly_auc(spark, any_data), exact, 0.003)


def test_sampled_pairwise_loss_is_close_to_expected_value(spark, any_data):
    expected = (
        run_sql(diagnostics_sql.EXPECTED_PAIRWISE_LOSS, any_data)
        .sort_by("split")
        .to_pylist()
    )
    assert collect_sorted_rows(diagnostics.bpr_loss(spark, any_data)) == [
        (
            row["split"],
            row["triples"],
            pytest.approx(row["loss"], abs=1.5 / math.sqrt(row["triples"])),
        )
        for row in expected
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {BROADCAST_BYTES_KEY: 0, TILE_ROWS_KEY: 100}],
    ids=["broadcast", "tiled"],
)
def test_approx_top_k_returns_k_items_with_exact_scores_and_high_recall(
    spark, sample_data, settings
):
    with session_settings(spark, settings):
        top_k = serving.approx_top_k(spark, sample_data).toArrow().to_pandas()
    exact = run_sql(serving_sql.ALL_SCORES, sample_data).to_pandas()
    joined = top_k.merge(
        exact, on=["user_id", "business_id"], suffixes=("", "_true"), validate="1:1"
    )

    assert sorted(zip(joined.user_id, joined["rank"])) == list(
        product(sorted(set(exact.user_id)), range(1, 11))
    )
    np.testing.assert_allclose(joined.score, joined.score_true, atol=1e-9)
    assert (
        joined.sort_values("rank")
        .groupby("user_id")
        .rank_true.is_monotonic_increasing.all()
    )
    assert 0.93 <= (joined.rank_true <= 10).mean() < 1


def test_clusters_have_low_inertia_and_centroids_match_cluster_means(
    spark, any_data, tmp_path
):
    assigned = (
        serving.cluster_item_embeddings(spark, any_data, output_dir=tmp_path)
        .toArrow()
        .sort_by("business_id")
    )
    embeddings = run_sql(serving_sql.ITEM_EMBEDDINGS, any_data).to_pandas()
    points = embeddings.pivot(
        index="business_id", columns="dim", values="value"
    ).to_numpy()
    labels = assigned["cluster_no"].to_numpy()

    assert set(labels) == set(range(16))
    centroids = np.stack(
        [points[labels == cluster_no].mean(axis=0) for cluster_no in range(16)]
    )
    np.testing.assert_allclose(
        read_input(tmp_path, "cluster_centres")["centre"].to_pylist(),
        centroids,
        atol=1e-9,
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        assigned["squared_distance"],
        distances[np.arange(len(points)), labels],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        assigned["squared_distance"].to_numpy().sum()
        <= 0.65 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(("distinct", "clusters"), [(1, 1), (3, 3), (400, 5)])
def test_k_means_with_duplicates_is_partition_invariant_and_has_no_empty_clusters(
    spark, distinct, clusters
):
    points = np.random.default_rng(0).normal(size=(distinct, 4))[
        np.r_[np.arange(distinct), np.zeros(300, int)]
    ]
    vectors = spark.createDataFrame(
        pa.table({"id": np.arange(len(points)), "vector": to_vectors(points)})
    )
    first, second = (
        collect_sorted_rows(
            assign_clusters(
                vectors, k_means(vectors.repartition(num_partitions), 5, seed=1)
            ),
            "id",
            "cluster_no",
        )
        for num_partitions in (1, 3)
    )
    assert first == second
    assert {cluster_no for _, cluster_no in first} == set(range(clusters))


def test_k_means_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    monkeypatch.setattr(clustering, "SETTLED_SHARE", 0)
    with pytest.raises(InputError, match="not settled"):
        k_means(
            spark.range(5000).selectExpr("array(sin(id), cos(id * id)) as vector"),
            9,
            seed=1,
        )
