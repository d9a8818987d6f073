"""Packs training examples into shards that a task can train on without any join.

A shard is the data one worker trains on between two parameter averaging steps. It is stored as one row containing the
integer-encoded examples and the deduplicated user and item vectors they reference. Spark does the sampling, joins and
shuffle and writes the shards to shared storage. Each round is then a plain scan, and a failed task simply rereads its
input. If the item vectors are already broadcast to the executors, a shard can reference them instead of copying them.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from tastegrid.errors import InputError
from tastegrid.kernels.arrays import (
    from_blobs,
    deserialize_arrays,
    find_indices,
    serialize_arrays,
)
from tastegrid.operators.skew import find_hot_keys
from tastegrid.operators.tiling import apply_to_cogroups
from tastegrid.operators.vector_lookup import named_vectors
from tastegrid.settings import TrainingSettings
from tastegrid.sources.workspace import (
    ScratchTable,
    Sized,
    materialize,
    materialize_and_measure,
)

# user_ids is populated only for shards whose user vectors are trainable.
SHARD_SCHEMA = "shard int, user_ids array<string>, arrays binary"
# Maximum fraction of a shard that the co-located examples of one user or item may fill.
MAX_GROUP_SHARE = 1 / 8


class ShardLayout(NamedTuple):
    """Partitioning of an epoch into rounds of ``steps_per_sync`` batches, each split across ``workers`` shards."""

    examples: int
    batch_size: int
    steps_per_sync: int
    workers: int

    @property
    def steps(self) -> int:
        return math.ceil(self.examples / self.batch_size)

    @property
    def rounds(self) -> int:
        return math.ceil(self.steps / self.steps_per_sync)

    @property
    def shards(self) -> int:
        return self.rounds * self.workers

    def batches(self, round_no: int) -> range:
        return range(self.steps)[
            round_no * self.steps_per_sync : (round_no + 1) * self.steps_per_sync
        ]

    def shard_at(self, position: str) -> str:
        """Return a SQL expression that maps an example's position in the epoch to its shard id."""
        return f"int({position} div {self.batch_size * self.steps_per_sync} * {self.workers} + {position} % {self.workers})"


class BroadcastVectors(NamedTuple):
    """A broadcast ``pack_vectors`` table that shards reference by row index."""

    table: Broadcast
    dtype: type

    def at(self, indices: np.ndarray) -> np.ndarray:
        return from_blobs(self.table.value["vector"].take(indices), self.dtype)


class Shard(NamedTuple):
    """A deserialized shard. ``examples`` has one array per packed epoch, and ``users`` is sorted by user id."""

    number: int
    users: np.ndarray
    items: np.ndarray
    examples: list[np.ndarray]

    @classmethod
    def each(
        cls,
        batches: Iterator[pa.RecordBatch],
        shared_items: BroadcastVectors | None = None,
    ) -> Iterator[tuple["Shard", dict]]:
        """Deserialize a task's shards and yield each with the remaining columns of its row."""
        for batch in batches:
            for index in range(len(batch)):
                row = batch.slice(index, 1).to_pylist()[0]
                users, items, *examples = deserialize_arrays(row.pop("arrays"))
                yield cls(
                    row.pop("shard"),
                    users,
                    shared_items.at(items) if shared_items else items,
                    examples,
                ), row


@dataclass(frozen=True)
class Shards:
    """Materialized shards with examples for each of ``epochs``. They omit item vectors if ``shared_items`` is set."""

    table: ScratchTable
    layout: ShardLayout
    epochs: range
    shared_items: BroadcastVectors | None = None

    @property
    def frame(self) -> DataFrame:
        return self.table.frame

    def of_round(self, round_no: int) -> DataFrame:
        return self.frame.filter(f"round_no = {round_no}").drop("round_no")


@dataclass(frozen=True)
class Placement:
    """Materialized examples, each with a shuffle key (``ticket``) whose hash determines its position in an epoch.

    If ``split_users`` is set, positions are fixed across epochs, and only those users span multiple positions.
    """

    examples: Sized
    layout: ShardLayout
    split_users: Sized | None = None

    @classmethod
    def shuffled(cls, examples: DataFrame, settings: TrainingSettings) -> "Placement":
        """Shuffle rows independently by ``draw`` in each epoch, so that any two rows can share a batch."""
        materialized = materialize_and_measure(
            examples.withColumn("ticket", xxhash64("draw"))
        )
        if not materialized.rows:
            raise InputError("there are no examples to train on or to validate with")
        return cls(
            materialized,
            ShardLayout(
                materialized.rows,
                settings.batch_size,
                settings.steps_per_sync,
                settings.workers,
            ),
        )

    def by_user(self) -> "Placement":
        """Co-locate each user's examples in one shard across all epochs, except for hot users that would skew it."""
        examples, hot_users = self._together("user_id")
        return Placement(examples, self.layout, hot_users)

    def by_item(self) -> "Placement":
        """Co-locate each item's examples in one shard per epoch, except for hot items that would skew it."""
        return Placement(self._together("business_id")[0], self.layout)

    def _together(self, key: str) -> tuple[Sized, Sized]:
        """Return the examples with one ``ticket`` per ``key`` value, and the hot keys, whose rows are left unchanged."""
        layout, df = self.layout, self.examples.frame
        rows_per_shard = (
            min(layout.examples, layout.batch_size * layout.steps_per_sync)
            / layout.workers
        )
        hot_keys = find_hot_keys(df, [key], math.ceil(MAX_GROUP_SHARE * rows_per_shard))
        shuffle_key = expr(f"if(pieces is null, xxhash64({key}), ticket)")
        rekeyed = (
            df.join(hot_keys.lookup, key, "left")
            .withColumn("ticket", shuffle_key)
            .select(*df.columns)
        )
        return replace(self.examples, frame=rekeyed), hot_keys

    def pack(
        self,
        examples: DataFrame,
        item_columns: Sequence[str],
        users: Sized | None,
        items: Sized,
        epochs: range,
        dtype: type = np.float32,
        share_items: bool = False,
    ) -> Shards:
        """Pack ``examples``, which must derive from this placement's examples, into shards and write them.

        ``examples`` has ``ticket``, ``epoch``, ``user_id``, the ``item_columns`` (foreign keys to ``items``) and any
        extra integer columns. Without ``users``, user vectors are empty. Both tables are ``pack_vectors`` output of
        ``dtype``. Small tables are broadcast once for all epochs; larger ones are joined so that each shard receives
        only the vectors it references. With ``share_items``, broadcast items are not copied into the shards. If
        ``examples`` already includes the user's ``vector``, the join with ``users`` is skipped.
        """
        layout = self.layout
        item_key = items.frame.columns[0]
        position_sql = f"pmod(xxhash64(ticket{'' if self.split_users else ', epoch'}), {layout.examples})"
        sharded = examples.selectExpr(
            "* except (ticket)", f"{layout.shard_at(position_sql)} as shard"
        )
        use_item_indices = share_items and items.fits_broadcast
        pack_shard = partial(
            _pack_shard,
            item_columns=item_columns,
            epochs=epochs,
            dtype=dtype,
            by_place=use_item_indices,
        )
        lookups = {item_key: (items, item_columns)}
        has_user_vectors = "vector" in examples.columns
        if users and not has_user_vectors:
            lookups["user_id"] = (users, ["user_id"])
        broadcasts = {
            key: table.shared
            for key, (table, _) in lookups.items()
            if table.fits_broadcast
        }
        keys = list(lookups)

        def pack_with_vectors(
            rows: pa.Table, joined_vectors: pa.Table | None
        ) -> pa.Table:
            tables = (
                (
                    broadcasts[key].value
                    if key in broadcasts
                    else joined_vectors.select([key, "vector"])
                )
                for key in keys
            )
            if has_user_vectors:
                return pack_shard(
                    rows.drop_columns("vector"),
                    *tables,
                    rows.select(["user_id", "vector"]),
                )
            return pack_shard(rows, *tables)

        def pack_with_broadcasts(rows: pa.Table) -> pa.Table:
            return pack_with_vectors(rows, None)

        if join_lookups := [
            lookup for key, lookup in lookups.items() if key not in broadcasts
        ]:
            sharded = materialize(sharded)
            vectors = (
                named_vectors(sharded, "shard", columns, table.frame)
                for table, columns in join_lookups
            )
            cogroup_inputs = (
                sharded,
                reduce(
                    lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
                    vectors,
                ),
            )
            repartitioned = (
                df.repartitionById(layout.shards, "shard") for df in cogroup_inputs
            )
            packed = apply_to_cogroups(
                *repartitioned, ["shard"], pack_with_vectors, SHARD_SCHEMA
            )
        else:
            by_shard = sharded.repartitionById(layout.shards, "shard").groupBy("shard")
            packed = by_shard.applyInArrow(pack_with_broadcasts, SHARD_SCHEMA)
        with_round_no = packed.selectExpr(
            "*", f"int(shard div {layout.workers}) as round_no"
        )
        shard_table = ScratchTable(
            with_round_no, "shards", partition_by="round_no", blobs=True
        )
        return Shards(
            shard_table,
            layout,
            epochs,
            BroadcastVectors(items.shared, dtype) if use_item_indices else None,
        )


def _pack_shard(
    rows: pa.Table,
    items: pa.Table,
    users: pa.Table | None = None,
    *,
    item_columns: Sequence[str],
    epochs: range,
    dtype: type,
    by_place: bool,
) -> pa.Table:
    """Serialize ``rows`` and the vectors they reference into one ``SHARD_SCHEMA`` row. Vectors are sorted by key.

    With ``by_place``, store each item's row index in ``items`` instead of its vector.
    """
    user_ids = pc.unique(rows["user_id"]).sort()
    item_ids = pc.unique(
        pa.chunked_array(
            [chunk for name in item_columns for chunk in rows[name].chunks]
        )
    ).sort()
    columns = [
        rows["epoch"].to_numpy(),
        find_indices(rows["user_id"], user_ids),
        *(find_indices(rows[name], item_ids) for name in item_columns),
        *(
            column.to_numpy()
            for column in rows.drop_columns(
                ["shard", "epoch", "user_id", *item_columns]
            ).columns
        ),
    ]
    # Row order after a shuffle is nondeterministic, so sort to make runs reproducible.
    sorted_examples = np.column_stack(columns)[np.lexsort(columns[::-1])]
    epoch_examples = np.split(
        sorted_examples[:, 1:].copy(),
        np.searchsorted(sorted_examples[:, 0], epochs[1:]),
    )
    vectors = [
        (
            np.empty((len(user_ids), 0))
            if users is None
            else _lookup_vectors(user_ids, users, dtype)
        ),
        (
            _find_key_indices(item_ids, items[0])
            if by_place
            else _lookup_vectors(item_ids, items, dtype)
        ),
    ]
    user_id_list = pa.ListArray.from_arrays(
        [0, len(user_ids) if users is None else 0], user_ids
    )
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "user_ids": user_id_list,
            "arrays": [serialize_arrays([*vectors, *epoch_examples])],
        }
    )


def _find_key_indices(ids: pa.Array, keys: pa.ChunkedArray) -> np.ndarray:
    """Return the index of each id's first occurrence in ``keys``. Only ``ids`` is hashed, as it is much smaller."""
    matched_indices = np.flatnonzero(find_indices(keys, ids) >= 0)
    return matched_indices[find_indices(ids, keys.take(matched_indices))]


def _lookup_vectors(ids: pa.Array, table: pa.Table, dtype: type) -> np.ndarray:
    return from_blobs(table["vector"].take(find_indices(ids, table[0])), dtype)
