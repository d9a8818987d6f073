"""Test the NumPy kernels against naive reference implementations."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.kernels import ranking
from tastegrid.kernels.arrays import (
    deserialize_arrays,
    sum_rows_by_group,
    serialize_arrays,
)
from tastegrid.kernels.network import (
    TowerShape,
    adam_step,
    cross_entropy,
    pairwise_loss,
)
from tastegrid.kernels.ranking import (
    Targets,
    count_higher_ranked,
    build_list_mask,
    top_matches,
)
from tastegrid.kernels.steps import CROSS_ENTROPY, PAIRWISE, BatchPass

given_ranking_cases = given(
    seed=st.integers(0, 2**32),
    queries=st.sampled_from([1, 7, ranking.PATCH_ROWS + 3]),
    candidates=st.sampled_from([1, 9, 300, 2 * ranking.PATCH_COLUMNS + 5]),
    noise=st.sampled_from([0.0, 1e-7, 1.0]),
    hidden_share=st.sampled_from([0.0, 0.3, 0.999]),
)


def generate_ranking_case(seed, queries, candidates, noise, hidden_share):
    """Generate vectors on a coarse grid to make ties common, plus scores, masks and each query's expected ranking."""
    rng = np.random.default_rng(seed)
    query_vectors = rng.integers(-2, 3, (queries, 3)).astype(float)
    candidate_vectors = rng.integers(-2, 3, (candidates, 3)) + noise * rng.normal(
        size=(candidates, 3)
    )
    excluded = rng.random((queries, candidates)) < hidden_share
    scores = query_vectors @ candidate_vectors.T
    rankings = [
        order[~row[order]]
        for order, row in zip(
            np.argsort(-scores.round(6), axis=1, kind="stable"), excluded
        )
    ]
    return (
        query_vectors,
        candidate_vectors,
        scores,
        [build_list_mask(np.arange(queries), *np.nonzero(excluded))],
        rankings,
    )


@pytest.mark.parametrize("k", [1, 10, 100])
@settings(max_examples=30, deadline=None, derandomize=True, database=None)
@given_ranking_cases
def test_top_matches_equal_full_sort(k, **case):
    query_vectors, candidate_vectors, scores, masks, rankings = generate_ranking_case(
        **case
    )
    matches = top_matches(query_vectors, candidate_vectors, k, masks)
    expected = [
        (row, rank, column)
        for row, order in enumerate(rankings)
        for rank, column in enumerate(order[:k], 1)
    ]
    assert list(zip(matches.rows, matches.ranks(), matches.columns)) == expected
    np.testing.assert_allclose(
        matches.scores, scores[matches.rows, matches.columns], atol=1e-12
    )


@pytest.mark.parametrize("scale", [0.0, 1e-3, 1.0, 1e3, 1e30])
def test_pruning_is_exact_for_low_variance_dimensions_and_near_ties(scale):
    rng = np.random.default_rng(3)
    stddevs = 0.8 ** np.arange(32)
    query_vectors = rng.normal(size=(50, 32)) * stddevs * scale
    candidate_vectors = rng.normal(size=(5 * ranking.PATCH_COLUMNS, 32)) * stddevs
    query_vectors[:5, :20] = 0
    candidate_vectors[-ranking.PATCH_COLUMNS :] = candidate_vectors[
        : ranking.PATCH_COLUMNS
    ] * (1 + 1e-8)
    expected = np.argsort(
        -ranking.quantize_scores(query_vectors @ candidate_vectors.T),
        axis=1,
        kind="stable",
    )[:, :10]
    assert (
        top_matches(query_vectors, candidate_vectors, 10).columns.tolist()
        == expected.ravel().tolist()
    )


@settings(max_examples=30, deadline=None, derandomize=True, database=None)
@given_ranking_cases
def test_count_higher_ranked_equals_position_in_full_sort(**case):
    query_vectors, candidate_vectors, scores, masks, rankings = generate_ranking_case(
        **case
    )
    expected = [
        np.arange(len(order))[:: 1 if row % 7 == 0 else len(order) // 2 + 1]
        for row, order in enumerate(rankings)
    ]
    query_indices = np.repeat(
        np.arange(len(query_vectors)), [len(positions) for positions in expected]
    )
    columns = np.concatenate(
        [
            np.array(order, int)[positions]
            for order, positions in zip(rankings, expected)
        ]
    )
    targets = Targets(
        query_indices,
        scores[query_indices, columns],
        columns,
        np.ones(len(query_indices), bool),
    )
    assert (
        count_higher_ranked(query_vectors, candidate_vectors, targets, masks).tolist()
        == np.concatenate(expected).tolist()
    )


def test_losses_match_known_values():
    assert pairwise_loss(np.array([0.0, 2.0, -100.0]))[0] == pytest.approx(
        [0.693147, 0.126928, 18.420681], abs=1e-6
    )
    losses, _ = cross_entropy(
        np.array([2.0, 2.0, 1e4]), np.array([1, 0, 0]), np.array([0, 1, 1])
    )
    assert losses == pytest.approx([0.126928, 2.126928, 1e4], abs=1e-6)


@pytest.mark.parametrize("objective", [PAIRWISE, CROSS_ENTROPY])
@pytest.mark.parametrize("towers", [2, 1])
def test_gradients_match_finite_differences(objective, towers):
    rng = np.random.default_rng(1)
    shape = TowerShape(inputs=3, hidden=5, embed=3)
    weights = shape.random_weights(towers, 0)
    users = rng.normal(size=(4, 3))
    items = rng.normal(size=(4, 3))
    batch = rng.integers(0, 4, (20, 3 if objective is PAIRWISE else 4))

    def forward() -> BatchPass:
        return BatchPass(
            [shape.tower(flat) for flat in weights], users, items, batch, objective
        )

    def compute_numerical_gradient(values: np.ndarray) -> np.ndarray:
        derivatives = np.empty_like(values)
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            loss_plus = forward().loss
            values[index] -= 2e-6
            derivatives[index] = (loss_plus - forward().loss) / 2e-6
            values[index] += 1e-6
        return derivatives

    gradient = np.empty_like(weights)
    user_gradient = forward().backward(1.0, [shape.tower(flat) for flat in gradient])
    np.testing.assert_allclose(gradient, compute_numerical_gradient(weights), atol=1e-6)
    if towers == 1:
        np.testing.assert_allclose(
            user_gradient, compute_numerical_gradient(users), atol=1e-6
        )


def test_adam_step_matches_published_update_rule():
    rng = np.random.default_rng(2)
    weights = rng.normal(size=6)
    first_moment = 0
    second_moment = 0
    state = np.stack([weights, np.zeros(6), np.zeros(6)])
    for step in range(1, 6):
        gradient = rng.normal(size=6)
        adam_step(state, gradient.copy(), step, rate=0.01, decay=0.1)
        gradient = gradient + 0.1 * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights = weights - 0.01 * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        )
    np.testing.assert_allclose(state[0], weights, rtol=1e-12)


def test_initial_weight_range_shrinks_with_fan_in():
    shape = TowerShape(inputs=4, hidden=100, embed=50)
    tower = shape.tower(shape.random_weights(1, seed=0)[0])
    assert [round(np.abs(layer).max(), 1) for layer in tower] == [0.5, 0.5, 0.1, 0.1]


def test_sum_rows_by_group_accumulates_repeated_groups():
    sums = sum_rows_by_group(
        np.array([[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]]), np.array([2, 0, 2]), 3
    )
    assert sums.tolist() == [[3, 4], [0, 0], [6, 8]]


def test_array_serialization_round_trips():
    arrays = [
        np.arange(6, dtype=np.float32).reshape(2, 3),
        np.empty((4, 0)),
        np.array(7),
    ]
    for restored, array in zip(
        deserialize_arrays(serialize_arrays(arrays)), arrays, strict=True
    ):
        np.testing.assert_array_equal(restored, array, strict=True)
