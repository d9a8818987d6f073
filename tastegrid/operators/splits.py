"""Splits interactions into train and test sets by time or by stratified random sampling."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.operators.ordering import with_shuffled_position, with_random_draw
from tastegrid.operators.quantiles import QuantileLevel, compute_time_quantiles
from tastegrid.operators.reshape import union_with_source
from tastegrid.operators.skew import salted_join
from tastegrid.sources.workspace import (
    ScratchTable,
    Sized,
    materialize,
    materialize_and_measure,
)

_IS_RELEVANT = "test_positives > 0 and train_reviews = 0"


@dataclass(frozen=True)
class TimeSplit:
    """Labelled interactions in ``rows``, with ``split`` set to 'train' at or before ``cutoff`` and 'test' after it.

    ``keys`` identify a user. A union of several splits has an extra key that identifies the source split.
    """

    rows: DataFrame
    cutoff: Fraction | None
    keys: tuple[str, ...] = ("user_id",)
    table: ScratchTable | None = None

    def close(self) -> None:
        """Delete the scratch table backing ``rows``. Aggregates that are already materialized remain usable."""
        if self.table:
            self.table.close()

    @cached_property
    def pairs(self) -> DataFrame:
        """One row per user-item pair with its train and test review and positive counts. Sufficient for most jobs."""
        counts = (
            expr(
                f"count_if(split = '{split_name}'{condition}) as {split_name}_{metric}"
            )
            for split_name in ("train", "test")
            for metric, condition in (("reviews", ""), ("positives", " and label = 1"))
        )
        return materialize(self.rows.groupBy(*self.keys, "business_id").agg(*counts))

    @property
    def train(self) -> DataFrame:
        """Review and positive counts per user-item pair in the train period."""
        return self._history("train")

    @property
    def test(self) -> DataFrame:
        """Review and positive counts per user-item pair in the test period."""
        return self._history("test")

    @property
    def relevant(self) -> DataFrame:
        """Ground-truth user-item pairs: liked in the test period and not reviewed in the train period."""
        return self.pairs.filter(_IS_RELEVANT).select(*self.keys, "business_id")

    @cached_property
    def users(self) -> Sized:
        """Users with a profile (at least one train positive) and their train positive, seen and relevant counts."""
        totals = self.pairs.groupBy(*self.keys).agg(
            expr("sum(train_positives) as positives"),
            expr("count_if(train_reviews > 0) as seen"),
            expr(f"count_if({_IS_RELEVANT}) as relevant"),
        )
        return materialize_and_measure(totals.filter("positives > 0"))

    @property
    def evaluated_users(self) -> DataFrame:
        return self.users.frame.filter("relevant > 0")

    @property
    def training_rows(self) -> DataFrame:
        """The ids and label of every train row whose user has a profile."""
        return self.of_profiled_users(self.side("train"))

    def side(self, split_name: str) -> DataFrame:
        """Return the ids and label of every row in the given split, including duplicates."""
        return self.rows.filter(f"split = '{split_name}'").drop("review_date", "split")

    def positives(self, split_name: str = "train") -> DataFrame:
        return self.side(split_name).filter("label = 1").drop("label")

    def of_profiled_users(self, df: DataFrame) -> DataFrame:
        return salted_join(df, self.users, self.keys, "left_semi").select(*df.columns)

    def _history(self, split_name: str) -> DataFrame:
        counts = (
            f"{split_name}_reviews as reviews",
            f"{split_name}_positives as positives",
        )
        return self.pairs.filter(f"{split_name}_reviews > 0").selectExpr(
            *self.keys, "business_id", *counts
        )


def split_by_time(
    labelled: DataFrame, train_fraction: QuantileLevel, end_fraction: QuantileLevel = 1
) -> TimeSplit:
    """Split at the exact ``train_fraction`` date quantile, dropping undated rows and those after ``end_fraction``."""
    return build_rolling_splits(labelled, [(train_fraction, end_fraction)])[0]


def build_rolling_splits(
    labelled: DataFrame, periods: Sequence[tuple[QuantileLevel, QuantileLevel]]
) -> list[TimeSplit]:
    """Build one split per (train fraction, end fraction) pair, computing all quantiles in the same passes."""
    columns = [
        name for name in labelled.columns if name not in ("rating", "centered_rating")
    ]
    table = ScratchTable(labelled.select(*columns), "labelled")
    dated = table.frame.filter("review_date is not null")
    levels = sorted({level for period in periods for level in period})
    cutoffs = dict(zip(levels, compute_time_quantiles(dated, "review_date", levels)))

    def build_cutoff_filter(level: QuantileLevel) -> str:
        return f"unix_micros(review_date) <= {math.floor(cutoffs[level] or 0)}L"

    def build_split(
        train_fraction: QuantileLevel, end_fraction: QuantileLevel
    ) -> TimeSplit:
        df = dated.filter(build_cutoff_filter(end_fraction)).selectExpr(
            "*", f"if({build_cutoff_filter(train_fraction)}, 'train', 'test') as split"
        )
        return TimeSplit(df, cutoffs[train_fraction], table=table)

    return [build_split(*period) for period in periods]


def union_splits(column: str, splits: dict[int, TimeSplit]) -> TimeSplit:
    """Union several splits, identified by ``column``, so that downstream passes process them together."""
    return TimeSplit(
        union_with_source(column, {name: split.rows for name, split in splits.items()}),
        None,
        (column, "user_id"),
    )


def stratify_by_label(
    examples: DataFrame, test_fraction: float, seed: int
) -> DataFrame:
    """Add ``side``, set to 'test' for exactly ``ceil(test_fraction * rows)`` random rows, stratified by label."""
    randomized = materialize(with_random_draw(examples, seed))
    counts = randomized.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    negative_quota, positive_quota = _allocate_by_largest_remainder(
        [count * Fraction(str(test_fraction)) for count in counts]
    )
    split_sql = f"if(position < if(label = 1, {positive_quota}L, {negative_quota}L), 'test', 'train') as side"
    return with_shuffled_position(randomized, max(counts), ["label"]).selectExpr(
        *examples.columns, split_sql
    )


def _allocate_by_largest_remainder(exact_quotas: Sequence[Fraction]) -> list[int]:
    quotas = [math.floor(quota) for quota in exact_quotas]
    by_remainder = sorted(
        range(len(exact_quotas)), key=lambda index: quotas[index] - exact_quotas[index]
    )
    for index in by_remainder[: math.ceil(sum(exact_quotas)) - sum(quotas)]:
        quotas[index] += 1
    return quotas
