"""Once the top-k lists are full, most later candidates are pruned and the results still match a full sort."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.kernels.arrays import iter_slices
from tastegrid.kernels.ranking import (
    PATCH_COLUMNS,
    build_list_mask,
    quantize_scores,
    top_matches,
)
from tastegrid.operators import retrieval
from tastegrid.operators.block_scan import Block

QUERIES, BATCHES, WIDTH, K = 150, 5, 32, 10


def generate_vectors(seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    stddevs = 0.8 ** np.arange(WIDTH)
    return tuple(
        rng.normal(size=(num_rows, WIDTH)) * stddevs + 0.3
        for num_rows in (QUERIES, BATCHES * PATCH_COLUMNS)
    )


def verify_and_count_full_searches(
    queries, candidates, excluded=False, build_masks=lambda ids: []
) -> int:
    """Check top-k results against a full sort, feeding the lowest ids last. Return the number of unpruned batches."""
    accumulator = retrieval.TopKAccumulator(
        Block(pa.table({"query": range(len(queries))}), queries), K
    )
    with patch.object(retrieval, "top_matches", wraps=top_matches) as search_spy:
        for batch_slice in reversed(list(iter_slices(len(candidates), PATCH_COLUMNS))):
            ids = np.arange(batch_slice.start, batch_slice.stop)
            accumulator.visit(
                Block(pa.table({"item": ids}), candidates[ids]), build_masks(ids)
            )
    query_ids, ranks, items, scores = accumulator.columns()
    exact = np.where(excluded, -np.inf, queries @ candidates.T)
    top_k = np.argsort(-quantize_scores(exact), axis=1, kind="stable")[:, :K]
    expected = [
        (row, position + 1, item)
        for (row, position), item in np.ndenumerate(top_k)
        if exact[row, item] > -np.inf
    ]
    assert list(zip(query_ids.to_pylist(), ranks, items.to_pylist())) == expected
    np.testing.assert_allclose(
        scores, exact[query_ids.to_numpy(), items.to_numpy()], rtol=1e-9
    )
    return search_spy.call_count


@pytest.mark.parametrize("offset", [0, -5, 1e4])
def test_only_first_batch_requires_full_search(offset):
    queries, candidates = generate_vectors()
    assert verify_and_count_full_searches(queries, candidates + offset) == 1


@pytest.mark.parametrize("scale", [0, 1e-200, 1e-7, 1e-5, 1e3, 1e40])
@pytest.mark.parametrize(
    "part", ["one query", "queries", "late candidates", "early candidates"]
)
def test_top_k_is_exact_for_any_vector_magnitude(part, scale):
    queries, candidates = generate_vectors(1)
    late, early = np.split(candidates, [2 * PATCH_COLUMNS])
    parts = {
        "one query": queries[:1],
        "queries": queries,
        "late candidates": late,
        "early candidates": early,
    }
    parts[part] *= scale
    verify_and_count_full_searches(queries, candidates)


def test_outliers_in_later_batches_are_found():
    queries, candidates = generate_vectors(2)
    candidates[:3, -1] += 100
    assert verify_and_count_full_searches(queries, candidates) == 1


def test_ties_are_broken_by_lowest_id_across_batches():
    queries, candidates = generate_vectors(3)
    assert (
        verify_and_count_full_searches(
            queries, np.tile(candidates[:PATCH_COLUMNS], (BATCHES, 1))
        )
        == 1
    )


@pytest.mark.parametrize("requested", [1, 2, 65])
def test_top_k_is_independent_of_query_grouping(requested):
    queries, candidates = generate_vectors(5)
    assert verify_and_count_full_searches(queries[:requested], candidates) == 1


def test_pruned_search_excludes_seen_items_even_if_fewer_than_k_remain():
    queries, candidates = generate_vectors(8)
    seen = np.random.default_rng(8).random((QUERIES, len(candidates))) < 0.1
    seen[0, 4:] = True
    assert (
        verify_and_count_full_searches(
            queries, candidates, seen, lambda ids: [build_seen_mask(seen[:, ids])]
        )
        == 1
    )


def build_seen_mask(seen: np.ndarray):
    return build_list_mask(np.arange(len(seen)), *np.nonzero(seen))


def test_pruned_search_excludes_only_items_reviewed_before_request():
    queries, candidates = generate_vectors(7)
    rng = np.random.default_rng(7)
    user_indices = np.arange(QUERIES) // 5
    as_of = rng.integers(0, 10, QUERIES)
    reviewed_at = rng.integers(0, 20, (user_indices[-1] + 1, len(candidates)))

    def build_masks(ids):
        entries = np.nonzero(reviewed_at[:, ids] < 10)
        return [
            build_list_mask(
                user_indices,
                *entries,
                lambda row, entry: reviewed_at[:, ids][entries][entry] < as_of[row]
            )
        ]

    assert (
        verify_and_count_full_searches(
            queries, candidates, reviewed_at[user_indices] < as_of[:, None], build_masks
        )
        == 1
    )


def test_pruning_handles_scaled_features_with_constant_and_duplicate_columns():
    queries, candidates = (
        np.hstack([matrix, matrix[:, :2], np.zeros((len(matrix), 4))])
        for matrix in generate_vectors(4)
    )
    assert verify_and_count_full_searches(queries, candidates) == 1


def test_pruning_handles_identical_user_profiles():
    queries, candidates = generate_vectors(6)
    queries[10:] = queries[0]
    assert verify_and_count_full_searches(queries, candidates) == 1
