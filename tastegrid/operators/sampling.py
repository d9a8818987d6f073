"""Seeded negative sampling and batch shuffling for pairwise training."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from tastegrid.operators.ordering import (
    with_shuffled_position,
    with_sorted_position,
    with_random_draw,
)
from tastegrid.operators.skew import find_hot_keys
from tastegrid.session import get_block_rows, enable_skew_join_optimization
from tastegrid.sources.workspace import Sized, materialize_and_measure

MAX_LISTED_ITEMS = 4096


def index_items(items: DataFrame) -> DataFrame:
    """Assign each distinct ``business_id`` a zero-based ``item_index`` in id order."""
    return with_sorted_position(
        items.select("business_id").distinct(), ["business_id"], "item_index"
    )


@dataclass(frozen=True)
class NegativeSampler:
    """Samples uniformly from the items a user has not liked, with one equi-join and no rejection sampling.

    A user's eligible negatives are numbered as slots 0, 1, ... in index order. A *gap* is the range of slots between
    two consecutive positives; within it, the item index is the slot plus a constant ``shift``. Sampling picks a slot
    and looks up its gap.

    Most users' gaps fit in one small row of ``lists``, which is joined before rows are exploded by epoch, so shuffle
    size does not grow with the number of epochs. Users with too many positives for that are stored in ``gaps``. Their
    slots are bucketed into as many zones as they have positives and the join key is (user, zone), so each sample
    joins to about two gaps and a hot user's samples are spread over many keys.
    """

    index: Sized
    lists: Sized
    gaps: Sized | None

    @classmethod
    def build(cls, history: DataFrame, index: Sized) -> "NegativeSampler":
        """Build a sampler for users with a positive in ``history``, over the catalogue indexed by ``index_items``."""
        positives = history.filter("positives > 0")
        indexed_positives = positives.join(index.lookup, "business_id").select(
            "user_id", "item_index"
        )
        hot_users = find_hot_keys(
            positives,
            ["user_id"],
            min(get_block_rows(history.sparkSession), MAX_LISTED_ITEMS),
        )
        if not hot_users.rows:
            return cls(
                index,
                materialize_and_measure(_lists(indexed_positives, index.rows)),
                None,
            )
        regular_df, hot_df = (
            indexed_positives.join(hot_users.lookup, "user_id", how)
            for how in ("left_anti", "left_semi")
        )
        return cls(
            index,
            materialize_and_measure(_lists(regular_df, index.rows)),
            materialize_and_measure(
                _find_negative_ranges(materialize_and_measure(hot_df).frame, index.rows)
            ),
        )

    @property
    def is_empty(self) -> bool:
        """Whether no user has both a positive item and an eligible negative."""
        return not any(table and table.rows for table in (self.lists, self.gaps))

    def sample(self, df: DataFrame, epochs: range) -> DataFrame:
        """Repeat each row once per epoch, replacing ``draw`` with ``epoch`` and a newly sampled ``negative_id``.

        Rows are dropped for users with no positives or no eligible negatives.
        """
        id_lookup = self.index.lookup.selectExpr(
            "item_index as negative_index", "business_id as negative_id"
        )
        return (
            self.sample_indexes(df, epochs)
            .join(id_lookup, "negative_index")
            .drop("negative_index")
        )

    def sample_indexes(self, df: DataFrame, epochs: range) -> DataFrame:
        """Like ``sample``, but return ``negative_index`` instead of ``negative_id``."""
        list_samples = self._draw_from_lists(df, epochs)
        return (
            list_samples.unionByName(self._draw_from_zones(df, epochs))
            if self.gaps
            else list_samples
        )

    def _draw_from_lists(self, df: DataFrame, epochs: range) -> DataFrame:
        slots_expr = f"transform(sequence({epochs[0]}, {epochs[-1]}), epoch -> pmod(xxhash64(draw, epoch), allowed))"
        binary_search_step = "(shift, stride) -> if(get(gap_starts, shift + stride - 1) <= slot, shift + stride, shift)"
        negatives_expr = f"transform({slots_expr}, slot -> slot + aggregate(strides, 0, {binary_search_step}))"
        passthrough_cols = [name for name in df.columns if name != "draw"]
        enable_skew_join_optimization(df.sparkSession)
        return (
            df.join(self.lists.frame.hint("merge"), "user_id")
            .selectExpr(
                *passthrough_cols,
                f"posexplode({negatives_expr}) as (epoch_no, negative_index)",
            )
            .selectExpr(
                f"epoch_no + {epochs[0]} as epoch", *passthrough_cols, "negative_index"
            )
        )

    def _draw_from_zones(self, df: DataFrame, epochs: range) -> DataFrame:
        users = replace(
            self.gaps, frame=self.gaps.frame.filter("first_slot = 0 and zone = 0")
        )
        sampled_slots = (
            df.join(users.lookup.select("user_id", "allowed", "zone_width"), "user_id")
            .selectExpr("*", explode_epochs_sql(epochs))
            .selectExpr("*", "pmod(xxhash64(draw, epoch), allowed) as slot")
            .selectExpr(
                "* except (draw, allowed, zone_width)", "slot div zone_width as zone"
            )
        )
        passthrough_cols = [name for name in df.columns if name != "draw"]
        return (
            sampled_slots.join(
                self.gaps.lookup.drop("allowed", "zone_width"), ["user_id", "zone"]
            )
            .filter("slot between first_slot and last_slot")
            .selectExpr("epoch", *passthrough_cols, "slot + shift as negative_index")
        )


def shuffle_into_batches(
    df: DataFrame, epochs: range, batch_size: int, seed: int
) -> DataFrame:
    """Repeat and reshuffle the rows for each epoch, assigning ``batch_no`` and ``slot_no``.

    Only the last batch of an epoch can be smaller than ``batch_size``.
    """
    draws = materialize_and_measure(with_random_draw(df, seed))
    epoch_rows = draws.frame.selectExpr("*", explode_epochs_sql(epochs)).withColumn(
        "draw", xxhash64("epoch", "draw")
    )
    batch_exprs = (
        f"int(position div {batch_size}) as batch_no",
        f"int(position % {batch_size}) as slot_no",
    )
    return with_shuffled_position(epoch_rows, draws.rows, ["epoch"]).selectExpr(
        "epoch", *batch_exprs, *df.columns
    )


def explode_epochs_sql(epochs: range) -> str:
    """Return a SQL expression that explodes each row into one row per ``epoch``."""
    return f"explode(sequence({epochs[0]}, {epochs[-1]})) as epoch"


def _lists(positives: DataFrame, num_items: int) -> DataFrame:
    """Return one row per user with the first slot of the gap after each positive and the binary search strides."""
    return (
        positives.groupBy("user_id")
        .agg(expr("sort_array(collect_list(item_index)) as liked"))
        .selectExpr(
            "user_id",
            f"{num_items}L - size(liked) as allowed",
            "transform(liked, (item_index, earlier) -> item_index - earlier) as gap_starts",
            "transform(sequence(length(bin(size(liked))) - 1, 0), bit -> shiftleft(1, bit)) as strides",
        )
        .filter("allowed > 0")
    )


def _find_negative_ranges(positives: DataFrame, num_items: int) -> DataFrame:
    """Return one row per overlapping (gap, zone) pair. Positives are sorted within fixed-size pages of the index."""
    paged = positives.selectExpr(
        "*", f"item_index div {get_block_rows(positives.sparkSession)} as page"
    )
    user_window = "over (partition by user_id order by page)"
    page_stats = (
        paged.groupBy("user_id", "page")
        .agg(expr("count(*) as size"), expr("min(item_index) as lowest"))
        .selectExpr(
            "user_id",
            "page",
            f"sum(size) {user_window} - size as liked_before",
            f"lead(lowest, 1, {num_items}L) {user_window} as next_page_index",
            "sum(size) over (partition by user_id) as liked",
        )
    )
    page_window = "over (partition by user_id, page order by item_index)"
    ranked_positives = paged.join(page_stats, ["user_id", "page"]).selectExpr(
        "user_id",
        "item_index",
        f"liked_before + row_number() {page_window} as rank",
        f"coalesce(lead(item_index) {page_window}, next_page_index) as next_index",
        f"{num_items} - liked as allowed",
        f"{num_items} div liked as zone_width",
    )
    next_gap = "named_struct('first_slot', item_index + 1 - rank, 'last_slot', next_index - 1 - rank, 'shift', rank)"
    leading_gap = "named_struct('first_slot', 0L, 'last_slot', if(rank = 1, item_index, 0) - 1, 'shift', 0L)"
    return (
        ranked_positives.selectExpr(
            "user_id",
            "allowed",
            "zone_width",
            f"inline(array({next_gap}, {leading_gap}))",
        )
        .filter("first_slot <= last_slot")
        .selectExpr(
            "*",
            "explode(sequence(first_slot div zone_width, last_slot div zone_width)) as zone",
        )
    )
