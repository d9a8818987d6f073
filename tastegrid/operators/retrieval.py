"""Exact retrieval by inner product.

Ranks start at 1 and are ordered by descending score, quantized to six decimals, then by ascending candidate id. Scores
are returned at full precision. Exclusions are applied before top-k selection, so a query has fewer than k results only
if too few candidates remain. Query and candidate columns other than ``vector`` are passed through to the result and
must have distinct names.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_list, expr, row_number, struct
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from tastegrid.errors import InputError
from tastegrid.functions.scores import quantize_score
from tastegrid.functions.vectors import dot, vector_literal
from tastegrid.kernels.arrays import find_indices
from tastegrid.kernels.network import Tower
from tastegrid.kernels.ranking import (
    NO_THRESHOLD,
    PATCH_COLUMNS,
    QUANTIZATION_SCALE,
    ListMask,
    Mask,
    Matches,
    Targets,
    count_higher_ranked,
    build_list_mask,
    quantize_scores,
    top_matches,
)
from tastegrid.kernels.screening import Screen
from tastegrid.model import Model, broadcast_parameters
from tastegrid.operators.block_scan import (
    QUERY_CHUNK_SIZE,
    Block,
    Exclusions,
    Kernel,
    copy_arrow_rows,
    flatten,
    scan_all,
    scan_cells,
    scan_with_accumulators,
)
from tastegrid.operators.skew import assign_salt, find_hot_keys
from tastegrid.session import get_block_rows
from tastegrid.settings import K
from tastegrid.sources.workspace import Sized, materialize

# Maximum number of result rows a task builds at a time.
MAX_RESULT_ROWS_PER_BATCH = 1 << 17
# Abort screening a batch once it admits this multiple of the top-k row count, as happens with duplicate vectors.
MAX_ADMISSION_FACTOR = 3
# A full ranking cannot prune any pairs by score bound, so it uses fewer queries per tile.
FULL_RANKING_TILE_SHARE = 0.5

# Takes a query block and a candidate block and returns at most k candidates per query, in rank order.
SearchFn = Callable[[Block, Block, int, list[Mask]], Matches]


class TopKAccumulator:
    """Tracks the running top ``k`` candidates for a block of queries.

    ``floor`` holds the minimum score needed to enter each query's top k. Results are exact unless a custom ``search``
    is provided.
    """

    def __init__(self, queries: Block, k: int, search: SearchFn | None = None):
        self.floor = np.full(len(queries.matrix), NO_THRESHOLD)
        self._queries = queries
        self._k = k
        self._search = search
        self._best, self._listed = Matches.concat([]), []
        self._screen = None
        self._met = 0
        self._screened_from = PATCH_COLUMNS

    def visit(self, candidates: Block, masks: list[ListMask]) -> None:
        if self._search:
            matches = self._search(self._queries, candidates, self._k, masks)
        elif (matches := self._screened(candidates.matrix, masks)) is None:
            matches = top_matches(
                self._queries.matrix, candidates.matrix, self._k, masks, self.floor
            )
        self._met += len(candidates.matrix)
        self.add(matches, candidates)

    def add(self, matches: Matches, candidates: Block) -> None:
        """Merge in matches from ``candidates``. Each candidate row is stored once, and only while in a query's top k."""
        new_indices, positions = np.unique(matches.columns, return_inverse=True)
        candidate_rows = pa.concat_tables(
            [*self._listed, candidates.rows.take(new_indices)]
        )
        id_order = pc.sort_indices(candidate_rows[0]).to_numpy()
        merged = Matches.concat(
            [
                self._best,
                matches._replace(
                    columns=positions + len(candidate_rows) - len(new_indices)
                ),
            ]
        )
        merged = merged._replace(columns=np.argsort(id_order)[merged.columns])
        needs_rerank = (
            np.bincount(matches.rows, minlength=len(self.floor))[merged.rows] > 0
        )
        best = Matches.concat(
            [merged.take(~needs_rerank), merged.take(needs_rerank).best(self._k)]
        )
        best = best.take(np.argsort(best.rows, kind="stable"))
        is_referenced = np.bincount(best.columns, minlength=len(candidate_rows)) > 0
        positions = (np.cumsum(is_referenced) - 1)[best.columns]
        self._best = Matches(
            best.rows.astype(np.int32), positions.astype(np.int32), best.scores
        )
        self._listed = [candidate_rows.take(id_order[is_referenced])]
        kth_matches = best.take(best.ranks() == self._k)
        # Keep the threshold just below the k-th score: a later candidate may win a tie with a lower id.
        self.floor[kth_matches.rows] = kth_matches.scores - 2 / QUANTIZATION_SCALE

    def columns(self) -> list:
        """Return the query columns, ranks, candidate columns and scores."""
        query_rows = self._queries.rows.take(self._best.rows)
        candidate_rows = self._listed[0].take(self._best.columns)
        return [
            *query_rows.columns,
            self._best.ranks().astype(np.int32),
            *candidate_rows.columns,
            self._best.scores,
        ]

    def _screened(
        self, candidates: np.ndarray, masks: list[ListMask]
    ) -> Matches | None:
        """Return the pairs that meet the score thresholds, or None if screening cannot yet find them cheaply."""
        if (
            self._met < max(self._screened_from, len(candidates))
            or len(candidates) < PATCH_COLUMNS
        ):
            return None
        self._screen = self._screen or Screen.fit(
            self._queries.matrix, candidates, self.floor
        )
        max_matches = MAX_ADMISSION_FACTOR * self._k * len(self.floor)
        matches = self._screen and self._screen.reaching(
            candidates, self.floor, masks, max_matches
        )
        if matches is None:
            self._screen, self._screened_from = None, 2 * self._met
        return matches


def exact_search(
    queries: Block, candidates: Block, k: int, masks: list[Mask]
) -> Matches:
    return top_matches(queries.matrix, candidates.matrix, k, masks)


def with_query_tower(
    spark: SparkSession, query_tower: Tower, search: SearchFn | Kernel = exact_search
) -> SearchFn | Kernel:
    """Wrap a search function or kernel so that it first embeds the queries with ``query_tower``.

    Embedding in the ranking task saves a round trip to Python, and tower inputs are smaller to shuffle than embeddings.
    """
    layers = broadcast_parameters(spark, *query_tower)

    def embed_and_search(queries: Block, *args: object) -> Matches | list:
        return search(
            queries._replace(matrix=Tower(*layers.value).embed(queries.matrix)), *args
        )

    return embed_and_search


def top_k(
    queries: DataFrame,
    candidates: Sized,
    k: int = K,
    exclusions: Exclusions | None = None,
    search: SearchFn | None = None,
    tower: Tower | None = None,
    query_tower: Tower | None = None,
) -> DataFrame:
    """Return each query's top ``k`` candidates as query columns, ``rank``, candidate columns and ``score``.

    If provided, ``tower`` embeds the candidates and ``query_tower`` embeds the queries. No task holds more than one
    block of candidates: larger sets are streamed in blocks while each query accumulates its top matches.
    """
    spark = queries.sparkSession
    if not candidates.rows or (
        candidates.fits_broadcast and candidates.rows <= get_block_rows(spark)
    ):
        search = search or exact_search
        search = with_query_tower(spark, query_tower, search) if query_tower else search
        return top_k_in_broadcast(queries, candidates, k, exclusions, search, tower)
    _check_k(k)
    query_metadata = queries.drop("vector")
    candidate_metadata = candidates.frame.drop("vector")
    query_cols = query_metadata.columns
    layers = query_tower and broadcast_parameters(spark, *query_tower)

    def create_accumulator(block: Block) -> TopKAccumulator:
        matrix = Tower(*layers.value).embed(block.matrix) if layers else block.matrix
        return TopKAccumulator(
            Block(copy_arrow_rows(block.rows.select(query_cols)), matrix), k, search
        )

    matches = scan_with_accumulators(
        queries,
        candidates,
        create_accumulator,
        build_ranking_schema(query_metadata, candidate_metadata),
        exclusions,
        _query_batch_size(k),
        tower,
    )
    return keep_top_k(matches, query_cols, candidate_metadata.columns[0], k)


def top_k_in_broadcast(
    queries: DataFrame,
    candidates: Sized,
    k: int = K,
    exclusions: Exclusions | None = None,
    search: SearchFn = exact_search,
    tower: Tower | None = None,
) -> DataFrame:
    """Like ``top_k``, for candidates small enough to broadcast. ``search`` receives all candidates at once."""
    kernel_and_schema = _build_search_kernel(
        queries.drop("vector"), candidates.frame.drop("vector"), k, search
    )
    return scan_all(
        queries,
        candidates,
        *kernel_and_schema,
        exclusions,
        _query_batch_size(k),
        tower=tower,
    )


def top_k_in_cells(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = K,
    exclusions: Exclusions | None = None,
    search: SearchFn = exact_search,
) -> DataFrame:
    """Like ``top_k``, restricted to candidates in the same ``cell`` as the query.

    Either queries or candidates, but not both, may be replicated across cells.
    """
    query_metadata = queries.drop("vector", "cell")
    candidate_metadata = candidates.drop("vector", "cell")
    matches = scan_cells(
        queries,
        candidates,
        *_build_search_kernel(query_metadata, candidate_metadata, k, search),
        exclusions,
        _query_batch_size(k),
    )
    return keep_top_k(matches, query_metadata.columns, candidate_metadata.columns[0], k)


def top_k_excluding_self(vectors: Sized, match_col: str, k: int = K) -> DataFrame:
    """Return the top ``k`` other rows for each row of an (id, ``vector``) table, with their ids in ``match_col``."""
    key = vectors.frame.columns[0]

    def search_excluding_self(
        queries: Block, candidates: Block, limit: int, _: list[Mask]
    ) -> Matches:
        return exact_search(
            queries,
            candidates,
            limit,
            [_build_self_match_mask(queries.rows[key], candidates.rows[match_col])],
        )

    renamed_vectors = replace(
        vectors, frame=vectors.frame.withColumnRenamed(key, match_col)
    )
    return top_k(vectors.frame, renamed_vectors, k, search=search_excluding_self)


def top_k_for_vector(
    query: Sequence[float], candidates: DataFrame, k: int = K
) -> DataFrame:
    """Return the top ``k`` candidates for one query. Each partition is scored locally and contributes its top ``k``."""
    _check_k(k)
    key = candidates.columns[0]
    order = [quantize_score(col("score")).desc(), key]
    top_candidates = (
        candidates.select(key, dot(vector_literal(query), "vector").alias("score"))
        .orderBy(*order)
        .limit(k)
    )
    return top_candidates.select(
        row_number().over(Window.orderBy(*order)).alias("rank"), key, "score"
    )


def keep_top_k(
    scored: DataFrame, keys: Sequence[str], candidate_key: str, k: int = K
) -> DataFrame:
    """Rank scored rows within ``keys`` and keep the top ``k``. Spark limits each group to ``k`` before the shuffle."""
    _check_k(k)
    window = Window.partitionBy(*keys).orderBy(
        quantize_score(col("score")).desc(), candidate_key
    )
    return scored.withColumn("rank", row_number().over(window)).filter(f"rank <= {k}")


def rank_targets(
    targets: DataFrame,
    queries: DataFrame,
    candidates: Sized,
    exclusions: Exclusions | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Add each (query id, candidate id, ``score``) target's ``rank`` among all candidates for its query.

    Targets are grouped by query, so candidates are scored once per query, or once per salted block for hot keys.
    If ``model`` is provided, queries are embedded with its user tower and candidates with its item tower.
    """
    query_key = queries.columns[0]
    candidate_key = candidates.frame.columns[0]
    targets = materialize(targets)
    salted = assign_salt(
        targets,
        find_hot_keys(targets, [query_key], get_block_rows(targets.sparkSession)),
        [candidate_key],
    )
    grouped = salted.groupBy(query_key, "piece").agg(
        collect_list(struct(candidate_key, "score")).alias("targets")
    )

    def kernel(asking: Block, candidate_block: Block, masks: list[Mask]) -> list:
        query_indices, target_rows = flatten(asking.rows["targets"])
        ids = candidate_block.rows[candidate_key]
        positions = np.searchsorted(
            ids.to_numpy(), target_rows[candidate_key].to_numpy()
        )
        block_targets = Targets(
            query_indices,
            target_rows["score"].to_numpy(),
            positions,
            find_indices(target_rows[candidate_key], ids) >= 0,
        )
        num_higher_ranked = count_higher_ranked(
            asking.matrix, candidate_block.matrix, block_targets, masks
        )
        return [
            asking.rows[query_key].take(query_indices),
            target_rows[candidate_key],
            target_rows["score"],
            num_higher_ranked,
        ]

    schema = StructType(
        [
            *targets.select(query_key, candidate_key, "score").schema,
            StructField("ahead", LongType()),
        ]
    )
    count_kernel = (
        with_query_tower(targets.sparkSession, model.user_tower, kernel)
        if model
        else kernel
    )
    query_targets = grouped.join(queries, query_key)
    tower = model and model.item_tower
    partial_counts = scan_all(
        query_targets,
        candidates,
        count_kernel,
        schema,
        exclusions,
        tile_share=FULL_RANKING_TILE_SHARE,
        tower=tower,
    )
    return partial_counts.groupBy(query_key, candidate_key, "score").agg(
        expr("sum(ahead) + 1 as rank")
    )


def _build_search_kernel(
    asking: DataFrame, candidate_metadata: DataFrame, k: int, search: SearchFn
) -> tuple[Kernel, StructType]:
    """Return a kernel that converts ``search`` matches to ranked rows, along with its output schema."""
    _check_k(k)
    query_cols = asking.columns
    candidate_cols = candidate_metadata.columns

    def kernel(queries: Block, candidates: Block, masks: list[Mask]) -> list:
        matches = search(queries, candidates, k, masks)
        return [
            *queries.rows.select(query_cols).take(matches.rows).columns,
            matches.ranks().astype(np.int32),
            *candidates.rows.select(candidate_cols).take(matches.columns).columns,
            matches.scores,
        ]

    return kernel, build_ranking_schema(asking, candidate_metadata)


def build_ranking_schema(
    asking: DataFrame, candidate_metadata: DataFrame
) -> StructType:
    rank = StructField("rank", IntegerType())
    score = StructField("score", DoubleType())
    return StructType([*asking.schema, rank, *candidate_metadata.schema, score])


def _query_batch_size(k: int) -> int:
    return min(max(MAX_RESULT_ROWS_PER_BATCH // k, 1), QUERY_CHUNK_SIZE)


def _build_self_match_mask(
    query_ids: pa.ChunkedArray, candidate_ids: pa.ChunkedArray
) -> Mask:
    """Build a mask that excludes the candidate with the same id as each query."""
    query_indices = np.arange(len(query_ids))
    return build_list_mask(
        query_indices, query_indices, find_indices(query_ids, candidate_ids)
    )


def _check_k(k: int) -> None:
    if k < 1:
        raise InputError(f"k must be at least 1, not {k}")
