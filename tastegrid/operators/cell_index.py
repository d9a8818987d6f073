"""Approximate retrieval with an inverted file (IVF) index: each query probes only its top cells of candidates.

The number of cells to probe depends on the embeddings, so it is calibrated: a sample of the queries is ranked exactly,
and the smallest probe count that reaches the target ``recall`` against that ground truth is used.

When the candidates are too large to broadcast, they are materialized once in *regions* of a few cells, and the queries
once in blocks. Each task keeps one query block and its running top-k in memory while streaming a bounded subset of the
regions. Shuffle and write volume therefore scale with the two tables, not with the number of probes per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tastegrid.kernels.arrays import find_indices, iter_slices, to_matrix
from tastegrid.kernels.network import ITEM, USER, Tower
from tastegrid.kernels.ranking import (
    NO_THRESHOLD,
    Mask,
    Matches,
    fit_sketch_basis,
    top_matches,
)
from tastegrid.model import Model, broadcast_parameters
from tastegrid.operators.block_scan import Block
from tastegrid.operators.clustering import (
    Clusters,
    assign_clusters,
    sample_distinct_vectors,
    fit_initial_centres,
)
from tastegrid.operators.embedding import embed
from tastegrid.operators.ordering import sample_distinct
from tastegrid.operators.retrieval import (
    MAX_RESULT_ROWS_PER_BATCH,
    TopKAccumulator,
    keep_top_k,
    build_ranking_schema,
    with_query_tower,
    top_k,
    top_k_in_broadcast,
)
from tastegrid.operators.tiling import materialize_blocks, stream_block_pairs
from tastegrid.session import get_block_rows, run_concurrently, get_tile_rows
from tastegrid.settings import SEED, K
from tastegrid.sources.workspace import Sized, materialize, materialize_and_measure

# Maximum number of query-centroid scores that a task keeps in memory at once.
MAX_ROUTING_SCORES = 1 << 22
# Number of candidate tiles streamed through each task, so a larger catalog yields more tasks rather than longer ones.
TILES_PER_SHARE = 8


@dataclass(frozen=True)
class SearchSettings:
    """Target ``recall`` against the exact top-k, measured on a random sample of ``calibration_users`` users."""

    recall: float = 0.96
    calibration_users: int = 512
    seed: int = SEED


class Router(NamedTuple):
    """Routes a query to the top ``probes`` cells by centroid score, adding cells until they cover ``k`` candidates."""

    centres: np.ndarray
    sizes: np.ndarray
    probes: int
    k: int

    def preference(self, queries: np.ndarray) -> np.ndarray:
        return np.argsort(-(queries @ self.centres.T), axis=1)

    def route(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of query row indices (ascending) and the cells to probe."""
        cell_order = self.preference(queries)
        cell_offsets = (
            np.cumsum(self.sizes[cell_order], axis=1) - self.sizes[cell_order]
        )
        rows, ranks = np.nonzero(
            (np.arange(len(self.centres)) < self.probes) | (cell_offsets < self.k)
        )
        return rows, cell_order[rows, ranks]

    def search(
        self, queries: Block, candidates: Block, k: int, _: list[Mask]
    ) -> Matches:
        """Search each query's probed cells within a block. Its top cell sets the score threshold for the rest."""
        rows_by_cell = _group_rows_by_cell(candidates)
        results = []
        for batch_slice in iter_slices(
            len(queries.matrix), math.ceil(MAX_ROUTING_SCORES / len(self.centres))
        ):
            batch = queries.matrix[batch_slice]
            matches = _probe_cells(
                batch,
                *self.route(batch),
                candidates.matrix,
                rows_by_cell,
                k,
                np.full(len(batch), NO_THRESHOLD),
            )
            results.append(matches._replace(rows=matches.rows + batch_slice.start))
        return Matches.concat(results)


class _QuerySearchState:
    """Tracks a batch of queries, the cells they probe, and their running top-k over the regions searched so far."""

    def __init__(self, inputs: pa.Table, tower: Tower, router: Router):
        queries = Block.gather(inputs.to_batches(), tower)
        self._matrix = queries.matrix
        self._k = router.k
        self._lists = TopKAccumulator(queries, router.k)
        self._visits = [
            indices.astype(np.min_scalar_type(indices.max()))
            for indices in router.route(self._matrix)
        ]

    def visit(self, region: Block, rows_by_cell: dict[int, np.ndarray]) -> None:
        matches = _probe_cells(
            self._matrix,
            *self._visits,
            region.matrix,
            rows_by_cell,
            self._k,
            self._lists.floor.copy(),
        )
        self._lists.add(matches, region)

    def lists(self) -> list:
        return self._lists.columns()


def approximate_top_k(
    users_df: DataFrame, items: Sized, model: Model, k: int, settings: SearchSettings
) -> DataFrame:
    """Approximate ``top_k`` from user and item tower inputs. Scores are exact, but some top items may be missed.

    The index has about ``sqrt(items.rows) / 2`` cells. Users and items are embedded inside the search tasks.
    """
    spark = users_df.sparkSession
    if not items.rows:
        return top_k(users_df, items, k)
    queries, (centroids, indexed_items) = run_concurrently(
        spark,
        lambda: materialize_and_measure(users_df),
        lambda: _build_index(items, model, settings),
    )
    cell_sizes = np.zeros(len(centroids), np.int64)
    for cell, size in indexed_items.frame.groupBy("cluster_no").count().collect():
        cell_sizes[cell] = size
    router = _calibrate_router(
        Router(centroids, cell_sizes, 1, k),
        queries.frame,
        indexed_items,
        model,
        settings,
    )
    if not indexed_items.fits_broadcast:
        return _search_regions(queries, indexed_items, model, router).drop("cluster_no")
    search = with_query_tower(spark, model.user_tower, router.search)
    return top_k_in_broadcast(
        queries.frame, indexed_items, k, search=search, tower=model.item_tower
    ).drop("cluster_no")


def _build_index(
    items: Sized, model: Model, settings: SearchSettings
) -> tuple[np.ndarray, Sized]:
    """Return the cell centroids, fitted on a sample, and all items with their assigned ``cluster_no``."""
    num_cells = math.ceil(math.sqrt(items.rows) / 2)
    sample_df = embed(
        sample_distinct_vectors(items.frame, num_cells, settings.seed), model.item_tower
    )
    centroids = fit_initial_centres(sample_df, num_cells, settings.seed)
    assigned_df = assign_clusters(
        items.frame, Clusters(centroids, centroids), model.item_tower
    ).drop("squared_distance")
    return centroids, replace(items, frame=materialize(assigned_df))


def _calibrate_router(
    router: Router,
    users_df: DataFrame,
    indexed_items: Sized,
    model: Model,
    settings: SearchSettings,
) -> Router:
    key = users_df.columns[0]
    sample_df = materialize(
        sample_distinct(users_df, key, settings.calibration_users, settings.seed)
    )
    queries = sample_df.toArrow()
    exact_search = with_query_tower(users_df.sparkSession, model.user_tower)
    ground_truth = top_k(
        sample_df, indexed_items, router.k, search=exact_search, tower=model.item_tower
    ).toArrow()
    if not len(ground_truth):
        return router
    cell_ranks = np.argsort(
        router.preference(model.user_tower.embed(to_matrix(queries["vector"]))), axis=1
    )
    required_ranks = cell_ranks[
        find_indices(ground_truth[key], queries[key]),
        ground_truth["cluster_no"].to_numpy(),
    ]
    return router._replace(
        probes=int(np.quantile(required_ranks, settings.recall, method="higher")) + 1
    )


def _search_regions(
    users: Sized, indexed_items: Sized, model: Model, router: Router
) -> DataFrame:
    """Compute ``top_k`` over each user's probed cells without broadcasting the items."""
    spark = users.frame.sparkSession
    shape = model.shape
    queries_df, candidates_df = (
        table.frame.drop("vector") for table in (users, indexed_items)
    )
    schema = build_ranking_schema(queries_df, candidates_df)
    arrow_schema = to_arrow_schema(schema)
    weights_bc = broadcast_parameters(spark, *model.weights)
    batch_size = min(
        math.ceil(MAX_ROUTING_SCORES / len(router.centres)),
        math.ceil(MAX_RESULT_ROWS_PER_BATCH / router.k),
    )

    def init_states(queries: pa.Table) -> list[_QuerySearchState]:
        tower = shape.tower(weights_bc.value[USER])
        return [
            _QuerySearchState(queries[batch_slice], tower, router)
            for batch_slice in iter_slices(len(queries), batch_size)
        ]

    def search(
        states: list[_QuerySearchState], regions: Iterator[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        for region_table in regions:
            region = Block.gather(
                region_table.to_batches(), shape.tower(weights_bc.value[ITEM])
            )
            rows_by_cell = _group_rows_by_cell(region)
            for state in states:
                state.visit(region, rows_by_cell)
            del region
        for state in states:
            yield from pa.table(state.lists(), arrow_schema).to_batches()

    block_dfs = run_concurrently(
        spark,
        lambda: _partition_queries(users, router.k),
        lambda: _assign_regions(indexed_items, router.sizes),
    )
    num_splits = math.ceil(
        indexed_items.rows / (TILES_PER_SHARE * get_tile_rows(spark))
    )
    matches_df = stream_block_pairs(*block_dfs, num_splits, init_states, search, schema)
    return keep_top_k(
        matches_df, queries_df.columns, candidates_df.columns[0], router.k
    )


def _partition_queries(users: Sized, k: int) -> DataFrame:
    """Hash-partition users into blocks of at most about half a tile, or smaller for large ``k``.

    The block count is a multiple of the core count.
    """
    spark = users.frame.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_blocks = num_cores * max(
        math.ceil(2 * users.rows * max(k / K, 1) / (num_cores * get_tile_rows(spark))),
        1,
    )
    return materialize_blocks(
        users.frame,
        f"pmod(xxhash64({users.frame.columns[0]}), {num_blocks})",
        num_blocks,
    )


def _assign_regions(indexed_items: Sized, cell_sizes: np.ndarray) -> DataFrame:
    """Partition items into blocks of consecutive cells. A large cell is split across blocks by a hash of the ID."""
    block_rows = get_block_rows(indexed_items.frame.sparkSession)
    cell_offsets = np.cumsum(cell_sizes) - cell_sizes
    offset_expr, size_expr = (
        f"array({', '.join(map(str, values))})[cluster_no]"
        for values in (cell_offsets, cell_sizes)
    )
    position_expr = (
        f"{offset_expr} + pmod(xxhash64({indexed_items.frame.columns[0]}), {size_expr})"
    )
    return materialize_blocks(
        indexed_items.frame,
        f"({position_expr}) div {block_rows}",
        math.ceil(indexed_items.rows / block_rows),
    )


def _probe_cells(
    queries: np.ndarray,
    query_rows: np.ndarray,
    probed_cells: np.ndarray,
    candidates: np.ndarray,
    rows_by_cell: dict[int, np.ndarray],
    k: int,
    thresholds: np.ndarray,
) -> Matches:
    """Return each query's top ``k`` matches from the ``probed_cells`` that are present in ``rows_by_cell``.

    ``thresholds`` holds the minimum score for each query and is raised in place as matches are found.
    """
    is_present = np.isin(probed_cells, list(rows_by_cell))
    query_rows = query_rows[is_present].astype(np.int64)
    probed_cells = probed_cells[is_present]
    best_matches = Matches.concat([])
    basis = fit_sketch_basis(queries, candidates)
    is_first_probe = np.diff(query_rows, prepend=-1) > 0
    for probe_mask in (is_first_probe, ~is_first_probe):
        partial_matches = [best_matches]
        for cell, query_indices in _group_by_key(
            query_rows[probe_mask], probed_cells[probe_mask]
        ).items():
            candidate_indices = rows_by_cell[cell]
            matches = top_matches(
                queries[query_indices],
                candidates[candidate_indices],
                k,
                floor=thresholds[query_indices],
                basis=basis,
            )
            partial_matches.append(
                Matches(
                    query_indices[matches.rows],
                    candidate_indices[matches.columns],
                    matches.scores,
                )
            )
        best_matches = Matches.concat(partial_matches).best(k)
        kth_matches = best_matches.take(best_matches.ranks() == k)
        thresholds[kth_matches.rows] = kth_matches.scores
    return best_matches


def _group_rows_by_cell(candidates: Block) -> dict[int, np.ndarray]:
    return _group_by_key(
        np.arange(len(candidates.rows)), candidates.rows["cluster_no"].to_numpy()
    )


def _group_by_key(values: np.ndarray, keys: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, offsets = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys, np.split(values[order], offsets[1:])))
