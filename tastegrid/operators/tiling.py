"""Partitions pairwise computations over two DataFrames into tiles of bounded size."""

import io
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import StructType

from tastegrid.kernels.arrays import to_blobs
from tastegrid.sources.workspace import materialize, materialize_and_measure

TILE_KEYS = ("left_block", "right_block")


def assign_tiles(
    left: DataFrame, right: DataFrame, left_key: Sequence[str], right_key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Hash each side into blocks and replicate it across the other's, so each left-right row pair shares one tile.

    Both inputs must have ``left_blocks`` and ``right_blocks`` columns, which are replaced by ``TILE_KEYS``.
    """
    return _hash_and_replicate(left, left_key, "left", "right"), _hash_and_replicate(
        right, right_key, "right", "left"
    )


def assign_tiles_by_cell(
    left: DataFrame,
    right: DataFrame,
    left_key: Sequence[str],
    right_key: Sequence[str],
    left_block_rows: int,
    right_block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Tile each ``cell`` by its row counts: a small cell is one tile, and a large one is split on either side.

    Cells present on only one side are dropped. Both sides are read twice.
    """

    def count_blocks(df: DataFrame, side: str, block_rows: int) -> DataFrame:
        return df.groupBy("cell").agg(
            expr(f"int(ceil(count(*) / {block_rows})) as {side}_blocks")
        )

    layout = materialize_and_measure(
        count_blocks(left, "left", left_block_rows).join(
            count_blocks(right, "right", right_block_rows), "cell"
        )
    ).lookup
    return assign_tiles(
        left.join(layout, "cell"), right.join(layout, "cell"), left_key, right_key
    )


def apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup both sides by ``keys`` and apply ``func`` to each group. The caller must keep group sizes bounded."""
    # toDF gives the right side new attribute ids, avoiding ambiguous columns when both sides share a source.
    return (
        left.groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
        .applyInArrow(func, schema)
    )


def stream_cogroups(
    build_df: DataFrame,
    probe_df: DataFrame,
    keys: Sequence[str],
    build: Callable[[Iterator[pa.RecordBatch]], Any],
    probe: Callable[[Any, pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: StructType,
    num_partitions: int | None = None,
    finalize: Callable[[Any], Iterator[pa.RecordBatch]] | None = None,
) -> DataFrame:
    """Group by the integer ``keys``, ``build`` state from ``build_df`` and ``probe`` it with each ``probe_df`` batch.

    Unlike a cogroup, this never loads a group's entire probe side or output into memory. With ``num_partitions``, the
    first key is the partition id; otherwise groups are hash partitioned. ``finalize`` emits a group's final rows after
    all its probe batches have been processed.
    """
    tagged_build, tagged_probe = (
        df.select(
            *keys,
            lit(name == "passing").alias("passes"),
            struct(*df.drop(*keys).columns).alias(name),
        )
        for name, df in (("held", build_df), ("passing", probe_df))
    )
    sort_keys = [*keys, "passes"]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            _iter_key_runs(batches, sort_keys), lambda run: run[0][:-1]
        ):
            state = None
            for (*_, is_probe), runs in groupby(group, itemgetter(0)):
                side_batches = (
                    pa.RecordBatch.from_struct_array(
                        rows["passing" if is_probe else "held"]
                    )
                    for _, rows in runs
                )
                if not is_probe:
                    state = build(side_batches)
                elif state is not None:
                    for batch in side_batches:
                        yield from probe(state, batch)
                    if finalize:
                        yield from finalize(state)

    combined = tagged_build.unionByName(tagged_probe, allowMissingColumns=True)
    repartitioned = (
        combined.repartitionById(num_partitions, keys[0])
        if num_partitions
        else combined.repartition(*keys)
    )
    return repartitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        process_partition, schema
    )


def stream_block_pairs(
    build_df: DataFrame,
    probe_df: DataFrame,
    tasks_per_block: int,
    build: Callable[[pa.Table], Any],
    probe: Callable[[Any, Iterator[pa.Table]], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Call ``build`` on each ``build_df`` block and ``probe`` it with the ``probe_df`` blocks in ``tasks_per_block`` tasks.

    Both inputs come from ``materialize_blocks``. Tasks read them in place, so no row is shuffled or written per pair.
    """
    # The lower 33 bits of the id are the row index within the partition.
    is_first_row_sql = f"monotonically_increasing_id() % {1 << 33} = 0 as opens"
    probe_blocks = probe_df.coalesce(tasks_per_block).selectExpr(
        "rows as passing", is_first_row_sql
    )
    pairs = probe_blocks.crossJoin(
        build_df.selectExpr("rows as held").hint("shuffle_replicate_nl")
    )

    def deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for block in chain(batch["held"], batch["passing"]):
                if block.is_valid:
                    yield pa.ipc.open_stream(block.as_buffer()).read_all()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = deserialize_blocks(batches)
        for state in map(build, blocks):
            yield from probe(state, blocks)

    return pairs.selectExpr("if(opens, held, null) as held", "passing").mapInArrow(
        process_partition, schema
    )


def materialize_blocks(df: DataFrame, block_id_sql: str, num_blocks: int) -> DataFrame:
    """Materialize ``df`` as one binary value per partition. ``block_id_sql`` must give ids in [0, ``num_blocks``)."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        sink = io.BytesIO()
        with pa.ipc.new_stream(sink, first_batch.schema) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
        yield pa.record_batch(
            {"rows": to_blobs(np.frombuffer(sink.getbuffer(), np.uint8)[None])}
        )

    return materialize(
        df.repartitionById(num_blocks, expr(f"int({block_id_sql})")).mapInArrow(
            serialize_partition, "rows binary"
        )
    )


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Yield the key values and batch slice for each run of consecutive rows with equal ``keys`` within a batch."""
    for batch in filter(len, batches):
        key_values = np.column_stack(
            [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        )
        boundaries = 1 + np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1))
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield key_values[start].tolist(), batch[start:stop]


def _hash_and_replicate(
    df: DataFrame, key: Sequence[str], side: str, other_side: str
) -> DataFrame:
    return df.selectExpr(
        "* except (left_blocks, right_blocks)",
        f"int(pmod(xxhash64({', '.join(key)}), {side}_blocks)) as {side}_block",
        f"explode(sequence(0, {other_side}_blocks - 1)) as {other_side}_block",
    )
