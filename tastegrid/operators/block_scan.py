"""Score query vectors against candidate vectors, block by block.

Scores are computed as a matrix product within each task, so the cross join is never materialised as rows. If the
candidates' measured size allows it, they are broadcast to avoid shuffling the queries. Otherwise both sides are
partitioned into tiles. Each task keeps one block of one side in memory and streams the other side in batches.

Both tables have a ``vector`` column, and the first candidate column is the id. If a ``tower`` is given, candidates are
transferred as tower inputs, which have fewer dimensions than embeddings, and are embedded in the receiving task.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.kernels.arrays import find_indices, iter_slices, to_matrix
from tastegrid.kernels.network import EMBED_BATCH_SIZE, Tower
from tastegrid.kernels.ranking import ListMask, Mask, build_list_mask
from tastegrid.model import broadcast_parameters
from tastegrid.operators.skew import assign_salt, find_hot_keys, replicate_for_salts
from tastegrid.operators.tiling import (
    TILE_KEYS,
    stream_cogroups,
    assign_tiles,
    assign_tiles_by_cell,
)
from tastegrid.session import get_block_rows, get_tile_rows
from tastegrid.sources.workspace import Sized, materialize, materialize_and_measure

BUNDLES_PER_BLOCK = 32
QUERY_CHUNK_SIZE = 10_000
ORDERED_COLUMNS = 8
# Limits for a task that keeps its queries in memory: query blocks, query chunks and streamed candidate tiles.
HELD_BLOCKS, HELD_PORTIONS = 2, 16
STREAMED_TILES = 4


@dataclass(frozen=True)
class Exclusions:
    """Distinct pairs to exclude, each identified by a query's ``owner`` key columns and a candidate id.

    If ``pairs`` has a ``since`` column, a pair applies only to queries with a later ``as_of``. Set ``shared`` when an
    owner may have many queries; they are then grouped into bundles that share one copy of the owner's exclusion list.
    """

    pairs: DataFrame
    owner: Sequence[str] = ("user_id",)
    shared: bool = False


class Block(NamedTuple):
    """A block of rows from a vector table, split into the non-vector columns and a matrix of vectors."""

    rows: pa.Table
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        return cls(table.drop_columns("vector"), to_matrix(table["vector"]))

    @classmethod
    def gather(
        cls, batches: Iterable[pa.RecordBatch], tower: Tower | None = None
    ) -> "Block":
        """Combine one or more batches into a block sorted by its first column, embedding with ``tower`` if given.

        The matrix is extended and sorted in place, so a task never holds a second copy or all tower inputs at once.
        """
        metadata_batches, buffer = [], bytearray()
        for batch in filter(len, batches):
            vectors = to_matrix(batch["vector"])
            for rows in iter_slices(len(vectors), EMBED_BATCH_SIZE):
                buffer += (tower.embed(vectors[rows]) if tower else vectors[rows]).data
            metadata_batches.append(copy_arrow_rows(batch.drop_columns("vector")))
        rows = pa.Table.from_batches(metadata_batches)
        order = pc.sort_indices(rows[0]).to_numpy()
        matrix = np.frombuffer(buffer).reshape(len(rows), -1)
        for columns in iter_slices(matrix.shape[1], ORDERED_COLUMNS):
            matrix[:, columns] = matrix[order, columns]
        return cls(rows.take(order), matrix)


class ScanAccumulator(Protocol):
    """Accumulates results for one chunk of queries across candidate blocks."""

    def visit(self, candidates: Block, masks: list[ListMask]) -> None:
        """Update the state with a candidate block. Each block is sorted by id, but blocks may arrive in any order."""

    def columns(self) -> list:
        """Return the output columns. Requires at least one prior call to ``visit``."""


# Takes a query block, a candidate block sorted by id and the applicable masks; returns the output columns.
Kernel = Callable[[Block, Block, list[Mask]], list]
_CandidateLoader = Callable[[Iterable[pa.RecordBatch]], Block]
_BatchProcessor = Callable[[Block, pa.RecordBatch], Iterator[pa.RecordBatch]]
_MaskFactory = Callable[[pa.ChunkedArray], list[ListMask]]


def scan_all(
    queries: DataFrame,
    candidates: Sized,
    kernel: Kernel,
    schema: StructType,
    exclusions: Exclusions | None = None,
    chunk_size: int = QUERY_CHUNK_SIZE,
    tile_share: float = 1,
    tower: Tower | None = None,
) -> DataFrame:
    """Run ``kernel`` over every query-candidate pair exactly once, in chunks of up to about ``chunk_size`` queries.

    ``tile_share`` scales the maximum number of queries per tile. Lower it to keep tasks short with a slow kernel.
    """
    spark = queries.sparkSession
    process_batch = _make_batch_processor(kernel, schema, chunk_size)
    if not candidates.rows:
        return spark.createDataFrame([], schema)
    load_candidates = _make_candidate_loader(spark, tower)
    if candidates.fits_broadcast:
        return _scan_broadcast(
            *_bundle_queries(queries, exclusions),
            candidates,
            tower and load_candidates,
            process_batch,
            schema,
        )
    tiled_queries, tiled_candidates, num_tiles = _assign_tiles(
        queries,
        candidates,
        exclusions,
        tile_share * get_tile_rows(spark),
        get_tile_rows(spark),
    )
    return stream_cogroups(
        tiled_candidates,
        tiled_queries,
        ["tile"],
        load_candidates,
        process_batch,
        schema,
        num_tiles,
    )


def scan_with_accumulators(
    queries: DataFrame,
    candidates: Sized,
    make_accumulator: Callable[[Block], ScanAccumulator],
    schema: StructType,
    exclusions: Exclusions | None = None,
    chunk_size: int = QUERY_CHUNK_SIZE,
    tower: Tower | None = None,
) -> DataFrame:
    """Create an accumulator for each chunk of a tile's queries and stream the tile's candidates through it.

    Each task keeps a bounded number of queries and one batch of candidates in memory, regardless of input size.
    """
    spark = queries.sparkSession
    arrow_schema = to_arrow_schema(schema)
    load_candidates = _make_candidate_loader(spark, tower)

    def init_accumulators(
        batches: Iterable[pa.RecordBatch],
    ) -> list[tuple[ScanAccumulator, _MaskFactory]]:
        return [
            (make_accumulator(block), build_masks)
            for batch in batches
            for block, build_masks in _iter_query_chunks(batch, chunk_size)
        ]

    def process_batch(
        accumulators: list[tuple[ScanAccumulator, _MaskFactory]], batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        block = load_candidates([batch])
        for accumulator, build_masks in accumulators:
            accumulator.visit(block, build_masks(block.rows[0]))
        return iter(())

    def emit_results(
        accumulators: list[tuple[ScanAccumulator, _MaskFactory]],
    ) -> Iterator[pa.RecordBatch]:
        for accumulator, _ in accumulators:
            yield from pa.table(accumulator.columns(), arrow_schema).to_batches()

    max_queries = min(
        HELD_BLOCKS * get_block_rows(spark),
        get_tile_rows(spark),
        HELD_PORTIONS * chunk_size,
    )
    tiled_queries, tiled_candidates, num_tiles = _assign_tiles(
        queries,
        candidates,
        exclusions,
        max_queries,
        STREAMED_TILES * get_tile_rows(spark),
    )
    return stream_cogroups(
        tiled_queries,
        tiled_candidates,
        ["tile"],
        init_accumulators,
        process_batch,
        schema,
        num_tiles,
        emit_results,
    )


def scan_cells(
    queries: DataFrame,
    candidates: DataFrame,
    kernel: Kernel,
    schema: StructType,
    exclusions: Exclusions | None = None,
    chunk_size: int = QUERY_CHUNK_SIZE,
) -> DataFrame:
    """Run ``kernel`` over the query-candidate pairs that share a ``cell``. Oversized cells are split into tiles."""
    tile_rows = get_tile_rows(queries.sparkSession)
    candidate_id = candidates.columns[0]
    tile_key = ("cell", *TILE_KEYS)
    left, right = assign_tiles_by_cell(
        materialize(queries),
        materialize(candidates),
        _key_columns(queries),
        [candidate_id],
        tile_rows,
        tile_rows,
    )
    left = _attach_tile_exclusions(left, right, tile_key, candidate_id, exclusions)
    return stream_cogroups(
        right,
        left,
        tile_key,
        Block.gather,
        _make_batch_processor(kernel, schema, chunk_size),
        schema,
    )


def _assign_tiles(
    queries: DataFrame,
    candidates: Sized,
    exclusions: Exclusions | None,
    max_queries: float,
    max_candidates: int,
) -> tuple[DataFrame, DataFrame, int]:
    """Return both sides with a ``tile`` id column, plus the tile count. The per-tile row limits are approximate."""
    sized_queries = materialize_and_measure(queries)
    candidates_df = materialize(candidates.frame)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    right_blocks = math.ceil(candidates.rows / max_candidates)
    left_blocks = max(math.ceil(sized_queries.rows / max_queries), 1)
    # To use every core, keep splitting the side with the larger blocks, so that the smaller side is replicated.
    while left_blocks * right_blocks < cores:
        left_blocks, right_blocks = (
            (2 * left_blocks, right_blocks)
            if sized_queries.bytes / left_blocks > candidates.bytes / right_blocks
            else (left_blocks, 2 * right_blocks)
        )
    # Split the queries further to use cores that would be idle in the last wave of tasks.
    left_blocks = math.ceil(left_blocks * right_blocks / cores) * cores // right_blocks
    block_counts = {"left_blocks": lit(left_blocks), "right_blocks": lit(right_blocks)}
    queries, exclusions = _bundle_queries(sized_queries.frame, exclusions)
    left, right = assign_tiles(
        queries.withColumns(block_counts),
        candidates_df.withColumns(block_counts),
        _key_columns(queries),
        candidates_df.columns[:1],
    )
    # Each tile runs as its own task, so larger inputs increase task count rather than task duration.
    tile_expr = f"left_block * {right_blocks} + right_block as tile"
    sides = (
        _attach_tile_exclusions(
            left, right, TILE_KEYS, candidates_df.columns[0], exclusions
        ),
        right,
    )
    return (
        *(side.selectExpr("*", tile_expr).drop(*TILE_KEYS) for side in sides),
        left_blocks * right_blocks,
    )


def _scan_broadcast(
    queries: DataFrame,
    exclusions: Exclusions | None,
    candidates: Sized,
    load_candidates: _CandidateLoader | None,
    process_batch: _BatchProcessor,
    schema: StructType,
) -> DataFrame:
    candidates_bc = candidates.shared
    if exclusions:
        queries = _attach_exclusions(queries, exclusions, candidates.frame.columns[0])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_block = (
            load_candidates(candidates_bc.value.to_batches(QUERY_CHUNK_SIZE))
            if load_candidates
            else Block.of(candidates_bc.value)
        )
        for batch in batches:
            yield from process_batch(candidate_block, batch)

    return queries.mapInArrow(scan_partition, schema)


def _make_candidate_loader(
    spark: SparkSession, tower: Tower | None
) -> _CandidateLoader:
    """Return a function that loads a task's candidate batches into a block, embedding them with ``tower`` if given."""
    tower_bc = tower and broadcast_parameters(spark, *tower)
    return lambda batches: Block.gather(batches, tower_bc and Tower(*tower_bc.value))


def _make_batch_processor(
    kernel: Kernel, schema: StructType, chunk_size: int
) -> _BatchProcessor:
    """Return a function that runs ``kernel`` on each chunk of a query batch."""
    arrow_schema = to_arrow_schema(schema)

    def process_batch(
        candidates: Block, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for queries, build_masks in _iter_query_chunks(batch, chunk_size):
            yield from pa.table(
                kernel(queries, candidates, build_masks(candidates.rows[0])),
                arrow_schema,
            ).to_batches()

    return process_batch


def _iter_query_chunks(
    batch: pa.RecordBatch, chunk_size: int
) -> Iterator[tuple[Block, _MaskFactory]]:
    """Yield a batch's queries in chunks of about ``chunk_size``, never splitting a bundle."""
    is_bundled = "members" in batch.column_names
    sizes = (
        pc.list_value_length(batch["members"]).to_numpy()
        if is_bundled
        else np.ones(len(batch), np.int64)
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_size, prepend=-1)
    )
    for start, stop in pairwise([*starts.tolist(), len(batch)]):
        yield _unpack_queries(pa.Table.from_batches([batch[start:stop]]))


def _attach_tile_exclusions(
    queries: DataFrame,
    candidates: DataFrame,
    tile_key: Sequence[str],
    candidate_id: str,
    exclusions: Exclusions | None,
) -> DataFrame:
    """Join each replica of a tiled query to the exclusions for the candidates in its tile."""
    if not exclusions:
        return queries
    block_key = [name for name in tile_key if name != "left_block"]
    pairs_with_block = exclusions.pairs.join(
        candidates.where("left_block = 0").select(candidate_id, *block_key),
        candidate_id,
    )
    return _attach_exclusions(
        queries,
        Exclusions(pairs_with_block, [*exclusions.owner, *block_key]),
        candidate_id,
    )


def _attach_exclusions(
    queries: DataFrame, exclusions: Exclusions, candidate_id: str
) -> DataFrame:
    """Add a ``hidden`` column listing each owner's excluded ids. List length is bounded by the candidate block size."""
    since_field = ", since" if "since" in exclusions.pairs.columns else ""
    entries = expr(f"collect_list(struct({candidate_id} as id{since_field})) as hidden")
    return queries.join(
        exclusions.pairs.groupBy(*exclusions.owner).agg(entries),
        list(exclusions.owner),
        "left",
    )


def _bundle_queries(
    queries: DataFrame, exclusions: Exclusions | None
) -> tuple[DataFrame, Exclusions | None]:
    """If exclusions are shared, group each owner's queries into ``members`` arrays, salting hot keys to bound size."""
    if not exclusions or not exclusions.shared:
        return queries, exclusions
    queries = materialize(queries)
    salted_key = [*exclusions.owner, "piece"]
    hot_keys = find_hot_keys(
        queries,
        exclusions.owner,
        math.ceil(get_block_rows(queries.sparkSession) / BUNDLES_PER_BLOCK),
    )
    members = collect_list(struct(*queries.drop(*salted_key).columns)).alias("members")
    bundles = (
        assign_salt(queries, hot_keys, _key_columns(queries))
        .repartition(*salted_key)
        .groupBy(*salted_key)
        .agg(members)
    )
    pairs = replicate_for_salts(exclusions.pairs, hot_keys).repartition(*salted_key)
    return bundles, Exclusions(pairs, salted_key)


def _unpack_queries(table: pa.Table) -> tuple[Block, _MaskFactory]:
    """Undo ``_bundle_queries`` and ``_attach_exclusions``, returning the flattened queries and their mask factory."""
    queries = table.drop_columns(
        [name for name in ("hidden", "members") if name in table.column_names]
    )
    owners = np.arange(len(table))
    if "members" in table.column_names:
        owners, members = flatten(table["members"])
        names = queries.column_names + members.column_names
        queries = pa.table(queries.take(owners).columns + members.columns, names)
    if "hidden" not in table.column_names:
        return Block.of(queries), lambda _: []
    entry_owners, entries = flatten(copy_arrow_rows(table.select(["hidden"]))["hidden"])
    as_of = (
        queries["as_of"].to_numpy().copy() if "since" in entries.column_names else None
    )

    def build_masks(candidate_ids: pa.ChunkedArray) -> list[ListMask]:
        column_indices = find_indices(entries["id"], candidate_ids)
        in_block = column_indices >= 0
        mask_args = (owners, entry_owners[in_block], column_indices[in_block])
        if as_of is None:
            return [build_list_mask(*mask_args)]
        since = entries["since"].to_numpy()[in_block]
        return [
            build_list_mask(*mask_args, lambda row, entry: since[entry] < as_of[row])
        ]

    return Block.of(queries), build_masks


def copy_arrow_rows(rows: pa.Table | pa.RecordBatch) -> pa.Table | pa.RecordBatch:
    """Copy columns out of a received batch. Its columns share one buffer, so a view would keep the vectors in memory."""
    return rows.take(np.arange(len(rows)))


def flatten(lists: pa.ChunkedArray) -> tuple[np.ndarray, pa.Table]:
    """Explode a list-of-structs column into parent row indices and a table of the struct fields."""
    combined = lists.combine_chunks()
    return pc.list_parent_indices(combined).to_numpy(), pa.Table.from_struct_array(
        combined.flatten()
    )


def _key_columns(queries: DataFrame) -> list[str]:
    return [
        name for name in queries.columns if name not in ("vector", "members", "targets")
    ]
