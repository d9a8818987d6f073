"""Mutable Parquet tables. Each write is an atomic commit, and micro-batch writes are idempotent."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tastegrid.errors import InputError
from tastegrid.session import get_stored_buckets
from tastegrid.sources import files
from tastegrid.sources.commits import Commit, CommitLog
from tastegrid.sources.workspace import materialize_and_measure

BUCKET_COLUMN = "key_bucket"
MOST_CHANGE_SETS = 16
# Rewrite a snapshot only when its change sets reach this fraction of its size in bytes.
REWRITE_SHARE = 0.25
# Maximum number of lookup keys pushed down to the Parquet reader so that it can skip non-matching pages.
MAX_PUSHDOWN_KEYS = 256


class KeyedTable:
    """A merge-on-read table with upserts and deletes by ``key``. A key may have multiple rows, such as a user's list.

    A merge writes only a change set, which reads apply to the latest snapshot with an anti-join. To keep reads fast,
    change sets are periodically compacted into one, or into a new snapshot once they are large. Compacted data is
    partitioned by a hash of the first key column and sorted by key, so that Spark can prune small key lookups.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.spark, self.key = spark, list(key)
        self.log = CommitLog(spark, path)

    def exists(self) -> bool:
        return self.log.count() > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed, as when it is replayed after a restart."""
        committed_ids = (commit.note["batch_id"] for commit in self.log.newest_first())
        return next(
            (
                latest_id >= batch_id
                for latest_id in committed_ids
                if latest_id is not None
            ),
            False,
        )

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._overlay([self._load(commit) for commit in self._layers()])

    def read_for(self, keys: DataFrame) -> DataFrame:
        """Read the current rows matching ``keys``, whose columns must be a prefix of the table's key."""
        lookup_keys = materialize_and_measure(keys.distinct())
        commits = self._layers()
        bucket = self._bucket(commits[0].note["buckets"])
        if lookup_keys.rows <= MAX_PUSHDOWN_KEYS:
            key_rows = lookup_keys.frame.select(self.key[0], bucket).collect()
            pushdown_filter, buckets = col(self.key[0]).isin(
                [row[0] for row in key_rows]
            ), [row[1] for row in key_rows]
        else:
            pushdown_filter, buckets = lit(True), [
                row[0] for row in lookup_keys.frame.select(bucket).distinct().collect()
            ]
        pruned_df = self._overlay(
            [
                self._load(commit, set(buckets)).filter(pushdown_filter)
                for commit in commits
            ]
        )
        return pruned_df.join(lookup_keys.lookup, keys.columns, "left_semi").select(
            *pruned_df.columns
        )

    def read_initial(self) -> DataFrame:
        """Read the table's initial snapshot."""
        return self._load(self.log.get(1))

    def with_stored(self, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the stored rows for the same keys, so that they can be combined before a merge."""
        return (
            rows.unionByName(self.read_for(rows.select(*self.key)))
            if self.exists()
            else rows
        )

    def without_stored(self, rows: DataFrame) -> DataFrame:
        """Filter out ``rows`` whose key already exists in the table."""
        return (
            rows.join(self.read_for(rows.select(*self.key)), self.key, "left_anti")
            if self.exists()
            else rows
        )

    def create(self, rows: DataFrame) -> None:
        self._write(rows, batch_id=None)

    def merge(
        self,
        rows: DataFrame,
        clear: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows for their keys, and delete stored rows for the keys in ``clear``.

        The first merge creates the table. A ``batch_id`` that is already committed is skipped.
        """
        if batch_id is not None and self.has_batch(batch_id):
            return
        if not self.exists():
            self._write(rows, batch_id)
            return
        changes_df = rows.withColumn("_cleared", lit(False))
        if clear is not None:
            tombstones_df = clear.select(*self.key, lit(True).alias("_cleared"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        snapshot, *change_commits = self._layers()
        if len(change_commits) < MOST_CHANGE_SETS:
            self._write(
                changes_df,
                batch_id,
                over=[snapshot, *change_commits],
                partitioned=False,
            )
            return
        compacted_df = self._fold([*map(self._load, change_commits), changes_df])
        snapshot_bytes, *change_bytes = (
            files.size(self.spark, commit.path)
            for commit in (snapshot, *change_commits)
        )
        if sum(change_bytes) < REWRITE_SHARE * snapshot_bytes:
            self._write(compacted_df, batch_id, over=[snapshot])
        else:
            self._write(self._overlay([self._load(snapshot), compacted_df]), batch_id)

    def _layers(self) -> list[Commit]:
        """Return the commits for the latest snapshot and its change sets, oldest first."""
        if not self.exists():
            raise InputError(f"nothing has been written to {self.log.path} yet")
        latest = self.log.latest()
        return [*map(self.log.get, latest.note["over"]), latest]

    def _load(self, commit: Commit, buckets: set[int] | None = None) -> DataFrame:
        schema = StructType.fromJson(commit.note["schema"]).add(
            BUCKET_COLUMN, "integer"
        )
        rows = self.spark.read.schema(schema).parquet(commit.path)
        if buckets is not None and commit.note["buckets"]:
            rows = rows.filter(col(BUCKET_COLUMN).isin(buckets))
        return rows.drop(BUCKET_COLUMN)

    def _write(
        self,
        rows: DataFrame,
        batch_id: int | None,
        over: Sequence[Commit] = (),
        partitioned: bool = True,
    ) -> None:
        buckets = partitioned and (
            over[0].note["buckets"] if over else get_stored_buckets(self.spark)
        )
        metadata = {
            "batch_id": batch_id,
            "over": [commit.number for commit in over],
            "buckets": buckets,
        }
        with self.log.commit(
            metadata | {"schema": rows.schema.jsonValue()}
        ) as commit_dir:
            if partitioned:
                rows = rows.withColumn(BUCKET_COLUMN, self._bucket(buckets)).hint(
                    "rebalance", BUCKET_COLUMN
                )
            partition_columns = [BUCKET_COLUMN] * partitioned
            rows.sortWithinPartitions(*partition_columns, *self.key).write.parquet(
                commit_dir, partitionBy=partition_columns
            )

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(col(self.key[0]).cast("string")), lit(buckets)).cast("int")

    def _fold(self, change_sets: list[DataFrame]) -> DataFrame:
        """Compact change sets, keeping each key's rows from the latest set that contains it."""
        if len(change_sets) == 1:
            return change_sets[0]
        versioned_dfs = (
            rows.withColumn("_set", lit(version))
            for version, rows in enumerate(change_sets)
        )
        latest_version = F.max("_set").over(Window.partitionBy(*self.key))
        changes_df = reduce(DataFrame.unionByName, versioned_dfs).withColumn(
            "_last", latest_version
        )
        return changes_df.filter("_set = _last").drop("_set", "_last")

    def _overlay(self, commit_dfs: list[DataFrame]) -> DataFrame:
        snapshot_df, *change_sets = commit_dfs
        if not change_sets:
            return snapshot_df
        changes_df = self._fold(change_sets)
        unchanged_df = snapshot_df.join(changes_df, self.key, "left_anti").select(
            *snapshot_df.columns
        )
        return unchanged_df.unionByName(
            changes_df.filter("not _cleared").select(*snapshot_df.columns)
        )
