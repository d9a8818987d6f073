"""Find pairs that can still enter full top-k lists, pruning most other pairs without scoring them.

Queries and candidates are transformed to coordinates that preserve their inner products and concentrate most score
variance in a few axes. Similar queries are grouped, and each group's bounding box prunes candidates for all its queries
at once. Low-dimensional sketches bound the remaining pairs. Bounds never underestimate a score, so the result is exact.
"""

from collections.abc import Sequence

import numpy as np

from tastegrid.kernels.arrays import iter_slices
from tastegrid.kernels.ranking import (
    MAX_SKETCH_NORM,
    MAX_PASS_FRACTION,
    PATCH_COLUMNS,
    SKETCH_TOLERANCE,
    ListMask,
    Matches,
    can_sketch,
    score_pairs,
)

QUERY_GROUP_SIZE = 64
BOX_BATCH_SIZE = 64
HEAD_ENERGY = 0.9
# Variances are clamped to at least this fraction of the largest to keep the coordinate transform well conditioned.
MIN_VARIANCE = 1e-6
# Covers the float64 rounding error that mean-centring the candidates adds to a score.
CENTRING_TOLERANCE = 1e-12
# Minimum gap between a query's threshold and its mean score when scaling its sketch, as a fraction of the sketch norm.
MIN_GAP = 0.01


class Screen:
    """A pruning index of grouped queries and the coordinate transform used to compare candidates with them."""

    def __init__(
        self,
        queries: np.ndarray,
        floor: np.ndarray,
        mean: np.ndarray,
        transforms: Sequence[np.ndarray],
        dims: int,
    ):
        self._queries = queries
        self._mean = mean
        self._candidate_map = transforms[1]
        self._head = dims
        self._sketches = _sketches(queries @ transforms[0], dims)
        self._mean_scores = queries @ mean + CENTRING_TOLERANCE * _row_norms(
            queries
        ) * np.linalg.norm(mean)
        groups = _partition_by_widest_axis(
            self._asking(floor)[:, :dims].astype(np.float64), np.arange(len(queries))
        )
        self._order = np.concatenate(groups)
        self._ends = np.cumsum([len(group) for group in groups])

    @classmethod
    def fit(
        cls, queries: np.ndarray, sample: np.ndarray, floor: np.ndarray
    ) -> "Screen | None":
        """Fit the index on a candidate sample, or return None if pruning would not help.

        Bounds are valid for all candidates and tight for those similar to ``sample``.
        """
        mean = sample.mean(axis=0)
        if not (can_sketch(queries) and can_sketch(sample - mean)):
            return None
        scales, axes = _principal_axes(sample - mean)
        weights, rotation = _principal_axes(queries @ (axes * scales))
        dims = int(np.searchsorted(np.cumsum(weights), HEAD_ENERGY * weights.sum())) + 1
        if 2 * dims > len(weights):
            return None
        transforms = (
            (axes * scales) @ (rotation / np.sqrt(weights)),
            (axes / scales) @ (rotation * np.sqrt(weights)),
        )
        return cls(queries, floor, mean, transforms, dims)

    def reaching(
        self,
        candidates: np.ndarray,
        floor: np.ndarray,
        masks: Sequence[ListMask],
        match_budget: int,
    ) -> Matches | None:
        """Return all unmasked pairs that meet their query's score threshold (``floor``).

        Return None if more than ``match_budget`` pairs qualify before masking, or if pruning is ineffective.
        """
        centred = (
            candidates[batch] - self._mean
            for batch in iter_slices(len(candidates), PATCH_COLUMNS)
        )
        candidate_sketches = np.vstack(
            [_sketches(block @ self._candidate_map, self._head) for block in centred]
        )
        if not can_sketch(candidate_sketches):
            return None
        candidate_sketches = np.column_stack(
            [candidate_sketches, np.ones(len(candidate_sketches))]
        ).astype(np.float32)
        signed_parts = np.vstack(
            [np.maximum(candidate_sketches.T, 0), np.minimum(candidate_sketches.T, 0)]
        )
        query_sketches = self._asking(floor)[self._order]
        starts = np.append(0, self._ends[:-1])
        boxes = np.hstack(
            [
                np.maximum.reduceat(query_sketches, starts),
                np.minimum.reduceat(query_sketches, starts),
            ]
        )
        box_hits = (
            row
            for batch in iter_slices(len(boxes), BOX_BATCH_SIZE)
            for row in boxes[batch] @ signed_parts >= 0
        )
        matches = []
        scoring_budget = (
            MAX_PASS_FRACTION * len(query_sketches) * len(candidate_sketches)
        )
        for start, end, passes_box in zip(starts, self._ends, box_hits):
            candidate_idx = np.flatnonzero(passes_box)
            bounds = (
                query_sketches[start:end]
                @ candidate_sketches.take(candidate_idx, axis=0).T
            )
            passing_idx = np.flatnonzero(bounds.max(axis=0) >= 0)
            row_idx, column_idx = np.nonzero(bounds[:, passing_idx] >= 0)
            if (scoring_budget := scoring_budget - len(row_idx)) < 0:
                return None
            rows = self._order[start + row_idx]
            columns = candidate_idx[passing_idx[column_idx]]
            pairs = Matches(
                rows, columns, score_pairs(self._queries, candidates, rows, columns)
            )
            matches.append(pairs.take(pairs.scores >= floor[rows]))
            if (match_budget := match_budget - len(matches[-1].rows)) < 0:
                return None
        pairs = Matches.concat(matches)
        for mask in masks:
            pairs = pairs.take(~mask.hides(pairs.rows, pairs.columns))
        return pairs

    def _asking(self, floor: np.ndarray) -> np.ndarray:
        """Return query sketches with a bias term that subtracts ``floor``, divided by its gap from the mean score."""
        norms = np.maximum(_row_norms(self._sketches), 1 / MAX_SKETCH_NORM)
        # Upper bound on the score magnitude of any candidate that can be sketched.
        max_scores = 2 * MAX_SKETCH_NORM * norms
        gaps = np.clip(floor - self._mean_scores, -max_scores, max_scores)
        gaps -= SKETCH_TOLERANCE * (self._head + 2) * np.abs(gaps)
        scales = np.maximum(gaps, MIN_GAP * norms)
        return (np.column_stack([self._sketches, -gaps]) / scales[:, None]).astype(
            np.float32
        )


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _principal_axes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values relative to the largest, in descending order, and their principal axes as columns."""
    eigenvalues, axes = np.linalg.eigh(vectors.T @ vectors)
    return (
        np.sqrt(np.maximum(eigenvalues[::-1] / (eigenvalues[-1] or 1), MIN_VARIANCE)),
        axes[:, ::-1],
    )


def _sketches(vectors: np.ndarray, dims: int) -> np.ndarray:
    """Return each vector's first ``dims`` components and its residual norm, padded to cover float32 rounding error."""
    padding = SKETCH_TOLERANCE * (dims + 2) * _row_norms(vectors) ** 2
    return np.column_stack(
        [vectors[:, :dims], np.sqrt(_row_norms(vectors[:, dims:]) ** 2 + padding)]
    )


def _partition_by_widest_axis(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Recursively bisect ``rows`` along their first principal axis into groups of at most ``QUERY_GROUP_SIZE``."""
    if len(rows) <= QUERY_GROUP_SIZE:
        return [rows]
    centred = points[rows] - points[rows].mean(axis=0)
    sorted_rows = rows[np.argsort(centred @ _principal_axes(centred)[1][:, 0])]
    return [
        group
        for half in np.array_split(sorted_rows, 2)
        for group in _partition_by_widest_axis(points, half)
    ]
