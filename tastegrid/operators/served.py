"""Attributes users' likes to the ranked lists previously served to them.

A range join on user and time would pair every list of a highly active user with every one of their reviews. These
operators avoid that by merging both into one timeline and computing running counts over it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.operators.metrics import with_hit_ranks
from tastegrid.operators.ordering import with_running_sums
from tastegrid.sources.workspace import materialize

ATTRIBUTION_WINDOW_DAYS = 30
DAY_MICROS = 86_400_000_000
PAIR_KEYS = ["user_id", "business_id"]


def explode_distinct_entries(lists: DataFrame) -> DataFrame:
    """Return one row per list and distinct id in ``business_ids``, with its first 1-based position as ``original_rank``."""
    entries = lists.selectExpr(
        "*", "posexplode(business_ids) as (place, business_id)"
    ).filter("business_id is not null")
    keys = lists.drop("business_ids").columns
    return entries.groupBy(*keys, "business_id").agg(
        expr("min(place) + 1 as original_rank")
    )


def explode_top_k_entries(lists: DataFrame, k: int) -> DataFrame:
    """Explode the first ``k`` distinct ids in each row's ``business_ids``. Supports streaming DataFrames.

    ``rank`` has no gaps; ``original_rank`` also counts nulls and duplicates.
    """
    top_k_sql = f"slice(array_distinct(array_compact(business_ids)), 1, {k})"
    return lists.selectExpr(
        "*", f"posexplode({top_k_sql}) as (place, business_id)"
    ).selectExpr(
        *lists.drop("business_ids").columns,
        "place + 1 as rank",
        "business_id",
        "int(array_position(business_ids, business_id)) as original_rank",
    )


def compute_list_hits(
    lists: DataFrame, likes: DataFrame, k: int, days: int = ATTRIBUTION_WINDOW_DAYS
) -> DataFrame:
    """Return ``list_id``, ``relevant`` and ``hit_ranks`` for each list whose user liked an item in the next ``days``."""
    window = days * DAY_MICROS
    intervals = materialize(_build_relevance_intervals(likes, window))
    list_events = lists.filter("user_id is not null").selectExpr(
        "*", "unix_micros(served_at) as moment"
    )
    deltas = intervals.selectExpr(
        "user_id", "stack(2, opens, 1, closes, -1) as (moment, change)"
    )
    counts = _running_count(deltas, list_events, ["user_id"]).selectExpr(
        "user_id", "moment", "total as relevant"
    )

    periods_sql = f"explode(sequence({_period_index_sql('opens', window)}, {_period_index_sql('closes', window)})) as period"
    hits = (
        explode_top_k_entries(list_events, k)
        .selectExpr("*", f"{_period_index_sql('moment', window)} as period")
        .join(intervals.selectExpr("*", periods_sql), [*PAIR_KEYS, "period"])
        .filter("opens <= moment and moment < closes")
    )
    evaluated = (
        list_events.join(counts, ["user_id", "moment"])
        .filter("relevant > 0")
        .select("list_id", "relevant")
    )
    return with_hit_ranks(evaluated, hits, ["list_id"])


def match_entries(
    entries: DataFrame, likes: DataFrame, days: int = ATTRIBUTION_WINDOW_DAYS
) -> DataFrame:
    """Return entries liked by their user within ``days`` after ``served_at``, with ``first_liked_at`` and ``matches``.

    A running count of likes per user-item pair is looked up at both bounds of each entry's attribution window. The
    difference is the number of matches, and the first like after the lower bound is the earliest match.
    """
    bounds_sql = f"explode(array(unix_micros(served_at), unix_micros(served_at) + {days * DAY_MICROS}L)) as moment"
    bounds = entries.selectExpr("list_id", "rank", *PAIR_KEYS, bounds_sql)
    counts = _running_count(
        likes.selectExpr("*", "unix_micros(review_date) as moment", "1 as change"),
        bounds,
        PAIR_KEYS,
    )
    matched = (
        bounds.join(counts, [*PAIR_KEYS, "moment"])
        .groupBy("list_id", "rank", *PAIR_KEYS)
        .agg(expr("min(total) as earlier"), expr("max(total) - min(total) as matches"))
        .filter("matches > 0")
    )
    next_likes = counts.filter("change > 0").selectExpr(
        *PAIR_KEYS,
        "total - change as earlier",
        "timestamp_micros(moment) as first_liked_at",
    )
    hits = materialize(matched).join(next_likes, [*PAIR_KEYS, "earlier"])
    return hits.select("list_id", "rank", *PAIR_KEYS, "first_liked_at", "matches")


def _running_count(
    deltas: DataFrame, query_times: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the net ``change`` and its inclusive running ``total`` per ``keys`` and ``moment`` in either input."""
    events = deltas.select(*keys, "moment", "change").union(
        query_times.selectExpr(*keys, "moment", "0")
    )
    timeline = materialize(
        events.groupBy(*keys, "moment").agg(expr("sum(change) as change"))
    )
    return materialize(
        with_running_sums(
            timeline, {"total": "change"}, keys, f"moment div {DAY_MICROS}", ["moment"]
        )
    )


def _build_relevance_intervals(likes: DataFrame, window: int) -> DataFrame:
    """Build each user-item pair's disjoint intervals [``opens``, ``closes``) in which a like follows within ``window``.

    Likes in the same period of length ``window`` have overlapping intervals, so only the first and last are needed.
    """
    periods = likes.groupBy(
        *PAIR_KEYS,
        expr(f"{_period_index_sql('unix_micros(review_date)', window)} as period"),
    ).agg(
        expr("min(unix_micros(review_date)) as earliest"),
        expr("max(unix_micros(review_date)) as closes"),
    )
    previous_end_sql = (
        "lag(closes) over (partition by user_id, business_id order by period)"
    )
    return periods.selectExpr(
        *PAIR_KEYS,
        f"greatest(earliest - {window}L, {previous_end_sql}) as opens",
        "closes",
    )


def _period_index_sql(micros_sql: str, period_micros: int) -> str:
    return f"({micros_sql} - pmod({micros_sql}, {period_micros}L)) div {period_micros}L"
