"""Rank a block of candidates for a block of queries by inner product, one cache-sized tile at a time.

Candidates are sorted by id, and ties go to the lower column index. Masks exclude pairs by setting their scores in a
tile to negative infinity before selection.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from tastegrid.kernels.arrays import iter_slices

# Scores are compared to six decimal places.
QUANTIZATION_SCALE = 1e6
NO_THRESHOLD = np.finfo(np.float64).min
PATCH_ROWS, PATCH_COLUMNS = 240, 2048
# Above this many targets, sorting a query's scores once is cheaper than comparing them with each target.
MAX_COMPARED_TARGETS = 64
COMPARISON_BATCH_SIZE = 128
PAIR_BATCH_SIZE = 256
# Sketches retain the principal directions that explain this fraction of the vectors' energy. The tolerance covers
# float32 rounding error. Exact scoring is the fallback if too many pairs in a tile pass or vectors do not fit float32.
SKETCH_ENERGY = 0.97
SKETCH_TOLERANCE = 2.0**-22
MAX_PASS_FRACTION = 0.02
MAX_SKETCH_NORM = 1e15

Mask = Callable[[np.ndarray, slice, slice], None]


class Matches(NamedTuple):
    """Scored (query, candidate) pairs as parallel arrays."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray

    @classmethod
    def concat(cls, parts: Sequence["Matches"]) -> "Matches":
        empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return cls(*(np.concatenate(arrays) for arrays in zip(empty, *parts)))

    def take(self, index: np.ndarray) -> "Matches":
        return self._make(array[index] for array in self)

    def ranks(self) -> np.ndarray:
        """Return each pair's 1-based rank within its query. Pairs must already be sorted by query and rank."""
        counts = np.bincount(self.rows)
        return (
            np.arange(1, len(self.rows) + 1) - (np.cumsum(counts) - counts)[self.rows]
        )

    def best(self, k: int) -> "Matches":
        """Return the top ``k`` pairs per query, sorted by query and rank."""
        ranked = self.take(
            np.lexsort((self.columns, -quantize_scores(self.scores), self.rows))
        )
        return ranked.take(ranked.ranks() <= k)


class Targets(NamedTuple):
    """Target candidates to rank, sorted by query index (``owners``).

    Each has a score and an insertion index (``places``) in the id-sorted candidate block. ``present`` indicates whether
    the block contains the target.
    """

    owners: np.ndarray
    scores: np.ndarray
    places: np.ndarray
    present: np.ndarray


class ListMask(NamedTuple):
    """An exclusion mask created by ``build_list_mask``. Supports both score tiles and individual pair lookups."""

    owners: np.ndarray
    entry_owners: np.ndarray
    entry_columns: np.ndarray
    first_query: np.ndarray
    end_query: np.ndarray
    applies: Callable[[np.ndarray, np.ndarray], np.ndarray] | None

    def __call__(self, scores: np.ndarray, rows: slice, columns: slice) -> None:
        start, stop = np.searchsorted(
            self.entry_owners, [self.owners[rows.start], self.owners[rows.stop - 1] + 1]
        )
        excluded_columns = self.entry_columns[start:stop]
        entry_idx = start + np.flatnonzero(
            (excluded_columns >= columns.start) & (excluded_columns < columns.stop)
        )
        query_starts = np.maximum(self.first_query[entry_idx], rows.start)
        counts = np.minimum(self.end_query[entry_idx], rows.stop) - query_starts
        query_idx = _concat_ranges(query_starts, counts)
        entry_idx = np.repeat(entry_idx, counts)
        if self.applies:
            applicable = self.applies(query_idx, entry_idx)
            query_idx = query_idx[applicable]
            entry_idx = entry_idx[applicable]
        scores[
            query_idx - rows.start, self.entry_columns[entry_idx] - columns.start
        ] = -np.inf

    def hides(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return whether each (query, candidate) pair is excluded."""
        entry_keys = (self.entry_owners.astype(np.int64) << 32) + self.entry_columns
        lookup_keys = (self.owners[rows].astype(np.int64) << 32) + columns
        order = np.argsort(entry_keys)
        start, end = (
            np.searchsorted(entry_keys[order], lookup_keys, side)
            for side in ("left", "right")
        )
        pair_idx = np.repeat(np.arange(len(rows)), end - start)
        entry_idx = order[_concat_ranges(start, end - start)]
        excluded_idx = (
            pair_idx[self.applies(rows[pair_idx], entry_idx)]
            if self.applies
            else pair_idx
        )
        return np.bincount(excluded_idx, minlength=len(rows)) > 0


class _TopKBuffer:
    """Running top-k matches for a batch of queries. ``floor`` is each query's score threshold for new pairs."""

    def __init__(self, floor: np.ndarray, k: int):
        self.floor = floor.copy()
        self._k = k
        self._best = Matches.concat([])
        self._waiting: list[Matches] = []

    def screen(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of scores that meet the threshold, raising it first if too many pass."""
        passing = (
            None if self.floor.min() == NO_THRESHOLD else scores >= self.floor[:, None]
        )
        if passing is None or np.count_nonzero(passing) > 2 * self._k * len(scores):
            np.maximum(
                self.floor,
                _kth_score_lower_bound(scores, self._k) - 2 / QUANTIZATION_SCALE,
                out=self.floor,
            )
            passing = scores >= self.floor[:, None]
        return np.divmod(np.flatnonzero(passing), scores.shape[1])

    def offer(self, pairs: Matches) -> None:
        self._waiting.append(pairs.take(pairs.scores >= self.floor[pairs.rows]))
        if 2 * sum(len(batch.rows) for batch in self._waiting) > self._k * len(
            self.floor
        ):
            self.settle()

    def settle(self) -> Matches:
        if self._waiting:
            self._best = Matches.concat([self._best, *self._waiting]).best(self._k)
            self._waiting = []
            kth_matches = self._best.take(self._best.ranks() == self._k)
            # Later columns lose ties, so they must reach the next quantized score to qualify.
            self.floor[kth_matches.rows] = (
                quantize_scores(kth_matches.scores) + 0.499
            ) / QUANTIZATION_SCALE
        return self._best


class _MixedPrecisionCounter:
    """Compares candidates with targets in float32, rescoring only near-ties at full precision."""

    def __init__(self, queries: np.ndarray, candidates: np.ndarray, targets: Targets):
        self._exact = (queries, candidates)
        self._targets = targets
        norms = [
            np.sqrt(np.einsum("ij,ij->i", matrix, matrix)) for matrix in self._exact
        ]
        fits_float32 = all(
            row_norms.max(initial=0) < MAX_SKETCH_NORM for row_norms in norms
        )
        self._rough = (
            [matrix.astype(np.float32) for matrix in self._exact]
            if fits_float32
            else None
        )
        error_bound = (
            SKETCH_TOLERANCE
            * (queries.shape[1] + 1)
            * norms[0]
            * norms[1].max(initial=0)
        )
        self._doubt = error_bound[targets.owners] + 2 / QUANTIZATION_SCALE

    def ahead(
        self, target_idx: np.ndarray, rows: slice, columns: slice, masks: Sequence[Mask]
    ) -> np.ndarray | None:
        """Count a tile's candidates that outrank each selected target, or return None to fall back to exact scoring."""
        if not self._rough or len(target_idx) > MAX_COMPARED_TARGETS * PATCH_ROWS:
            return None
        tile = _score_tile(*self._rough, rows, columns, masks)
        counts = np.zeros(len(target_idx), np.int64)
        for batch in iter_slices(len(target_idx), COMPARISON_BATCH_SIZE):
            owners, scores, positions, present = (
                field[target_idx[batch]] for field in self._targets
            )
            candidate_scores = tile[owners - rows.start]
            tolerance = self._doubt[target_idx[batch]]
            is_higher = (
                candidate_scores > (scores + tolerance).astype(np.float32)[:, None]
            )
            near_ties = np.flatnonzero(
                (candidate_scores >= (scores - tolerance).astype(np.float32)[:, None])
                ^ is_higher
            )
            if (
                len(near_ties)
                > MAX_PASS_FRACTION * COMPARISON_BATCH_SIZE * PATCH_COLUMNS
            ):
                return None
            target, column = np.divmod(near_ties, candidate_scores.shape[1])
            column += columns.start
            quantized = quantize_scores(
                np.einsum(
                    "ij,ij->i", self._exact[0][owners[target]], self._exact[1][column]
                )
            )
            outranks = (
                quantized + (column < positions[target])
                > quantize_scores(scores)[target]
            )
            outranks &= ~present[target] | (column != positions[target])
            counts[batch] = np.bitwise_count(np.packbits(is_higher, axis=1)).sum(axis=1)
            counts[batch] += np.bincount(target[outranks], minlength=len(owners))
        return counts


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.rint(scores * QUANTIZATION_SCALE)


def top_matches(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    masks: Sequence[Mask] = (),
    floor: np.ndarray | None = None,
    basis: np.ndarray | None = None,
) -> Matches:
    """Return the exact top ``k`` candidates per query, sorting only scores that meet a rising threshold (``floor``).

    For large blocks, cheap upper bounds prune most pairs after the first tile, and only the remaining pairs are scored.
    Candidates are sketched one tile at a time, so sketch memory does not grow with the candidate count.
    Given a ``floor`` and a ``basis`` from ``fit_sketch_basis``, pruning starts at the first tile for any block size.
    """
    if basis is None and len(candidates) > 2 * PATCH_COLUMNS:
        basis = fit_sketch_basis(queries, candidates)
    floor = np.full(len(queries), NO_THRESHOLD) if floor is None else floor
    query_sketches = _build_upper_bound_sketches(queries, basis)
    has_threshold = (floor > NO_THRESHOLD).all()
    buffers = [
        (rows, _TopKBuffer(floor[rows], k))
        for rows in iter_slices(len(queries), PATCH_ROWS)
    ]
    for columns in iter_slices(len(candidates), PATCH_COLUMNS):
        sketches = (
            _build_upper_bound_sketches(candidates[columns], basis)
            if has_threshold or columns.start
            else None
        )
        for rows, buffer in buffers:
            bounds = (
                None
                if sketches is None
                else _apply_masks(
                    query_sketches[rows] @ sketches.T, rows, columns, masks
                )
            )
            if bounds is not None and (pairs := _prune_by_bounds(bounds, buffer.floor)):
                scores = score_pairs(queries[rows], candidates[columns], *pairs)
            else:
                tile = _score_tile(queries, candidates, rows, columns, masks)
                pairs = buffer.screen(tile)
                scores = tile[pairs]
            buffer.offer(Matches(pairs[0], pairs[1] + columns.start, scores))
    results = ((rows.start, buffer.settle()) for rows, buffer in buffers)
    return Matches.concat(
        [top_k._replace(rows=top_k.rows + offset) for offset, top_k in results]
    )


def count_higher_ranked(
    queries: np.ndarray, candidates: np.ndarray, targets: Targets, masks: Sequence[Mask]
) -> np.ndarray:
    """Count the other candidates that outrank each target. Each query is scored once for all of its targets."""
    counts = np.zeros(len(targets.owners), np.int64)
    target_scores = quantize_scores(targets.scores)
    offsets = np.searchsorted(targets.owners, np.arange(len(queries) + 1))
    use_sort = np.diff(offsets) > MAX_COMPARED_TARGETS
    counter = _MixedPrecisionCounter(queries, candidates, targets)
    for rows in iter_slices(len(queries), PATCH_ROWS):
        target_idx = np.arange(offsets[rows.start], offsets[rows.stop])
        compare_idx = target_idx[~use_sort[targets.owners[target_idx]]]
        for columns in iter_slices(len(candidates), PATCH_COLUMNS):
            if (
                tile_counts := counter.ahead(target_idx, rows, columns, masks)
            ) is not None:
                counts[target_idx] += tile_counts
                continue
            tile = quantize_scores(
                _score_tile(queries, candidates, rows, columns, masks)
            )
            column_idx = np.arange(columns.start, columns.stop)
            for batch in (
                compare_idx[part] for part in iter_slices(len(compare_idx), PATCH_ROWS)
            ):
                adjusted_scores = tile[targets.owners[batch] - rows.start] + (
                    column_idx < targets.places[batch, None]
                )
                counts[batch] += np.count_nonzero(
                    adjusted_scores > target_scores[batch, None], axis=1
                )
            for row in np.flatnonzero(use_sort[rows]):
                # Complex numbers sort by real part, then imaginary part: here by descending score, then column index.
                batch = slice(offsets[rows.start + row], offsets[rows.start + row + 1])
                sorted_keys = np.sort(1j * column_idx - tile[row])
                counts[batch] += np.searchsorted(
                    sorted_keys, 1j * targets.places[batch] - target_scores[batch]
                )
            # A target's recomputed score may round one quantization step higher. Do not count it as outranking itself.
            in_tile = (columns.start <= targets.places[target_idx]) & (
                targets.places[target_idx] < columns.stop
            )
            idx = target_idx[targets.present[target_idx] & in_tile]
            counts[idx] -= (
                tile[
                    targets.owners[idx] - rows.start,
                    targets.places[idx] - columns.start,
                ]
                > target_scores[idx]
            )
    return counts


def build_list_mask(
    owners: np.ndarray,
    entry_owners: np.ndarray,
    entry_columns: np.ndarray,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> ListMask:
    """Build a mask excluding the columns listed for each query's owner. Queries and entries must be sorted by owner.

    The optional ``predicate(query_idx, entry_idx)`` restricts an entry to a subset of its owner's queries.
    """
    query_bounds = (
        np.searchsorted(owners, entry_owners, side) for side in ("left", "right")
    )
    return ListMask(owners, entry_owners, entry_columns, *query_bounds, predicate)


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def _score_tile(
    queries: np.ndarray,
    candidates: np.ndarray,
    rows: slice,
    columns: slice,
    masks: Sequence[Mask],
) -> np.ndarray:
    return _apply_masks(queries[rows] @ candidates[columns].T, rows, columns, masks)


def _apply_masks(
    scores: np.ndarray, rows: slice, columns: slice, masks: Sequence[Mask]
) -> np.ndarray:
    for mask in masks:
        mask(scores, rows, columns)
    return scores


def score_pairs(
    queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Score individual pairs in small batches to limit memory use, since indexing copies both vectors of each pair."""
    scores = np.empty(len(rows))
    for batch in iter_slices(len(rows), PAIR_BATCH_SIZE):
        scores[batch] = np.einsum(
            "ij,ij->i", queries[rows[batch]], candidates[columns[batch]]
        )
    return scores


def fit_sketch_basis(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray | None:
    """Fit the top principal directions on the first ``PATCH_COLUMNS`` queries and candidates.

    Return None if the queries or the sampled candidates cannot be sketched.
    """
    if not (can_sketch(queries) and can_sketch(candidates[:PATCH_COLUMNS])):
        return None
    grams = [
        matrix[:PATCH_COLUMNS].T @ matrix[:PATCH_COLUMNS]
        for matrix in (queries, candidates)
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(gram / (np.trace(gram) or 1) for gram in grams)
    )
    return eigenvectors[
        :, np.cumsum(eigenvalues) > (1 - SKETCH_ENERGY) * eigenvalues.sum()
    ]


def _build_upper_bound_sketches(
    vectors: np.ndarray, basis: np.ndarray | None
) -> np.ndarray | None:
    """Build low-dimensional float32 sketches whose inner products upper-bound the exact ones (after Li et al., 2017).

    A sketch contains a vector's top principal components and its residual norm. By Cauchy-Schwarz, the product of two
    residual norms bounds the residuals' contribution to the inner product.
    """
    if basis is None or not can_sketch(vectors):
        return None
    head = vectors @ basis
    norm_sq = np.einsum("ij,ij->i", vectors, vectors)
    residual_sq = (1 + SKETCH_TOLERANCE * (basis.shape[1] + 1)) * norm_sq - np.einsum(
        "ij,ij->i", head, head
    )
    return np.column_stack([head, np.sqrt(np.maximum(residual_sq, 0))]).astype(
        np.float32
    )


def can_sketch(vectors: np.ndarray) -> bool:
    return (
        0 < np.einsum("ij,ij->i", vectors, vectors).max(initial=0) < MAX_SKETCH_NORM**2
    )


def _prune_by_bounds(
    bounds: np.ndarray, floor: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the row and column indices of bounds that meet ``floor``, or None if too many pass to score one by one."""
    passing = np.flatnonzero(
        bounds
        >= np.maximum(floor, np.finfo(np.float32).min).astype(np.float32)[:, None]
    )
    return (
        np.divmod(passing, bounds.shape[1])
        if len(passing) <= MAX_PASS_FRACTION * bounds.size
        else None
    )


def _kth_score_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's k-th highest score: the k-th largest maximum of disjoint column groups."""
    num_rows, num_columns = scores.shape
    num_groups = min(num_columns, max(128, 4 * k))
    if num_groups < k:
        return np.full(num_rows, -np.inf)
    maxima = (
        scores[:, : num_columns - num_columns % num_groups]
        .reshape(num_rows, -1, num_groups)
        .max(axis=1)
    )
    return np.partition(maxima, num_groups - k, axis=1)[:, num_groups - k]
