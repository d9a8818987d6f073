"""Change data capture (CDC): computes the changes that a feed of full records makes to a stored table."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tastegrid.operators.businesses import RESTAURANT_COLUMNS
from tastegrid.sources.stored_tables import KeyedTable
from tastegrid.sources.workspace import Sized, materialize, materialize_and_measure

REVIEW_COLUMNS = (
    "review_id",
    "line_id",
    "user_id",
    "business_id",
    "centered_rating",
    "review_date",
)


def get_latest_records(df: DataFrame, key: str, total: str | None = None) -> DataFrame:
    """Deduplicate by ``key``, keeping the record with the highest ``line_id``.

    If given, the ``total`` column is summed over all of the key's records. Map-side aggregation means that each task
    shuffles only one record per key, regardless of the number of duplicates.
    """
    fields = [
        "line_id",
        *(name for name in df.columns if name not in (key, "line_id", total)),
    ]
    sum_exprs = [F.sum(total).alias(total)] if total else []
    grouped_df = df.groupBy(key).agg(F.max(struct(*fields)).alias("record"), *sum_exprs)
    return grouped_df.select("*", "record.*").select(*df.columns)


def build_initial_reviews(interactions_df: DataFrame) -> DataFrame:
    """Deduplicate a review snapshot for the initial load. ``line_id`` is null so that any feed record supersedes it."""
    return (
        interactions_df.withColumn("line_id", lit(None).cast("bigint"))
        .select(*REVIEW_COLUMNS)
        .distinct()
    )


def filter_newer_records(incoming_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the latest incoming record per key, unless the table already has the same or a newer version."""
    (key,) = table.key
    latest_df = materialize(get_latest_records(incoming_df, key))
    stored_df = table.read_for(latest_df.select(key)).selectExpr(
        key, "line_id as stored_line_id"
    )
    joined_df = latest_df.join(stored_df, key, "left")
    return joined_df.filter(
        "stored_line_id is null or line_id > stored_line_id"
    ).select(*incoming_df.columns)


class ReviewStore:
    """Stores the current version of every review, keyed by both review and user so that either lookup is pruned."""

    def __init__(self, folder: str, snapshot_df: DataFrame):
        self.by_id = KeyedTable(
            snapshot_df.sparkSession, f"{folder}/reviews", ["review_id"]
        )
        self.by_user = KeyedTable(
            snapshot_df.sparkSession, f"{folder}/user_reviews", ["user_id", "review_id"]
        )
        if not self.by_id.exists():
            self.by_id.create(build_initial_reviews(snapshot_df))
        if not self.by_user.exists():
            self.by_user.create(self.by_id.read().filter("user_id is not null"))

    def changes(self, incoming_df: DataFrame) -> "ReviewChanges":
        return ReviewChanges(
            self, materialize_and_measure(filter_newer_records(incoming_df, self.by_id))
        )


@dataclass(frozen=True)
class ReviewChanges:
    """Pending review upserts and their target store."""

    reviews: ReviewStore
    changed: Sized

    @cached_property
    def replaced(self) -> DataFrame:
        """The stored review versions that the upserts will overwrite."""
        return materialize(
            self.reviews.by_id.read_for(self.changed.frame.select("review_id"))
        )

    @cached_property
    def users(self) -> Sized:
        """The users referenced by the new or previous version of a changed review."""
        return get_affected_users(self.changed.frame, self.replaced)

    @cached_property
    def current(self) -> DataFrame:
        """All reviews by the affected users, with the changes applied."""
        user_reviews_df = self.reviews.by_user.read_for(self.users.frame)
        unchanged_df = user_reviews_df.join(
            self.changed.lookup.select("review_id"), "review_id", "left_anti"
        )
        return unchanged_df.unionByName(self.changed.frame)

    def merge(self, batch_id: int | None = None) -> None:
        """Upsert into both tables. ``by_id`` is last so that a retry after a partial failure finds the same changes."""
        self.reviews.by_user.merge(self.changed.frame, self.replaced, batch_id)
        self.reviews.by_id.merge(self.changed.frame, batch_id=batch_id)


def get_affected_users(new_df: DataFrame, old_df: DataFrame) -> Sized:
    """Return the distinct non-null user IDs across both DataFrames."""
    return materialize_and_measure(
        new_df.select("user_id").union(old_df.select("user_id")).dropna().distinct()
    )


def compare_lists(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two recommendation snapshots, returning both ranks, the ``action`` and the new ``score`` per user and item."""
    old_df = before_df.selectExpr("user_id", "business_id", "rank as old_rank")
    new_df = after_df.selectExpr("user_id", "business_id", "rank as new_rank", "score")
    action_expr = """case when old_rank is null then 'entered' when new_rank is null then 'left'
                     when old_rank = new_rank then 'kept' else 'moved' end as action"""
    return old_df.join(new_df, ["user_id", "business_id"], "full").selectExpr(
        "* except (score)", action_expr, "score"
    )


def compare_restaurants(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two restaurant snapshots, returning the ``action`` and new values for every restaurant in either."""
    value_columns = RESTAURANT_COLUMNS[1:]
    old_df, new_df = (
        df.select("business_id", struct(*value_columns).alias(name))
        for df, name in ((before_df, "old"), (after_df, "new"))
    )
    action_expr = """case when old is null then 'inserted' when new is null then 'deleted'
                     when old <=> new then 'unchanged' else 'updated' end as action"""
    return old_df.join(new_df, "business_id", "full").selectExpr(
        "business_id", action_expr, "new.*"
    )


def with_site_action(after_df: DataFrame, before_df: DataFrame) -> DataFrame:
    """Add ``action`` to sites: 'inserted' if not in ``before_df``, 'moved' if the coordinates changed, else 'kept'."""
    old_df = before_df.selectExpr(
        "business_id", "latitude as old_latitude", "longitude as old_longitude"
    )
    action_expr = """case when old_latitude is null then 'inserted'
                     when latitude = old_latitude and longitude = old_longitude then 'kept'
                     else 'moved' end as action"""
    return after_df.join(old_df, "business_id", "left").selectExpr(
        "business_id", action_expr, *after_df.columns[1:]
    )
