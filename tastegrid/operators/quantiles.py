"""Exact quantiles of a timestamp column, without sorting it or collecting its distinct values.

Each pass builds a histogram and keeps only the bins that contain a target rank: days first, then seconds, then finer.
Histogram size is bounded by the time range, not the row count. Whole-second timestamps need at most two passes.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

BIN_WIDTHS_MICROS = (86_400_000_000, 1_000_000, 1_000, 1)

# Floats are interpreted by their decimal representation, so 0.8 is exactly 4/5.
QuantileLevel = float | Fraction


class _SearchRange(NamedTuple):
    """Inclusive bounds ``low`` and ``high`` on a target value, and its zero-based ``rank`` within them."""

    low: int
    high: int
    rank: int


def compute_time_quantiles(
    df: DataFrame, column: str, levels: Sequence[QuantileLevel]
) -> list[Fraction | None]:
    """Return linearly interpolated quantiles as exact epoch microseconds, or None for each if there are no values."""
    micros_df = df.selectExpr(f"unix_micros({column}) as micros").filter(
        "micros is not null"
    )
    bins = _compute_histogram(micros_df, BIN_WIDTHS_MICROS[0])
    if not len(bins):
        return [None] * len(levels)
    positions = [Fraction(str(level)) * (int(bins[:, 2].sum()) - 1) for level in levels]
    ranks = {
        rank
        for position in positions
        for rank in (math.floor(position), math.ceil(position))
    }
    search_ranges = {
        rank: _narrow_search_range(
            _SearchRange(int(bins[0, 0]), int(bins[-1, 1]), rank), bins
        )
        for rank in ranks
    }
    for bin_width in BIN_WIDTHS_MICROS[1:]:
        unresolved = {
            rank: bounds
            for rank, bounds in search_ranges.items()
            if bounds.low < bounds.high
        }
        if not unresolved:
            break
        predicates = {
            f"micros between {bounds.low} and {bounds.high}"
            for bounds in unresolved.values()
        }
        bins = _compute_histogram(
            micros_df.filter(" or ".join(sorted(predicates))), bin_width
        )
        search_ranges |= {
            rank: _narrow_search_range(bounds, bins)
            for rank, bounds in unresolved.items()
        }

    def interpolate(position: Fraction) -> Fraction:
        lower = search_ranges[math.floor(position)].low
        upper = search_ranges[math.ceil(position)].low
        return lower + (position % 1) * (upper - lower)

    return [interpolate(position) for position in positions]


def as_timestamp(micros: Fraction | None) -> Column:
    """Convert epoch microseconds to a timestamp column, rounded to the nearest millisecond."""
    millis = "null" if micros is None else math.floor(micros / 1000 + Fraction(1, 2))
    return expr(f"timestamp_millis(bigint({millis}))")


def _compute_histogram(micros_df: DataFrame, bin_width: int) -> np.ndarray:
    """Return one (min, max, count) row per non-empty bin, in chronological order."""
    bins = micros_df.groupBy(expr(f"micros - pmod(micros, {bin_width}L) as start")).agg(
        expr("min(micros) as low"),
        expr("max(micros) as high"),
        expr("count(*) as count"),
    )
    return np.array([row[1:] for row in sorted(bins.collect())], np.int64).reshape(
        -1, 3
    )


def _narrow_search_range(bounds: _SearchRange, bins: np.ndarray) -> _SearchRange:
    bins_in_range = bins[(bins[:, 0] >= bounds.low) & (bins[:, 1] <= bounds.high)]
    cumulative_counts = np.cumsum(bins_in_range[:, 2])
    bin_index = np.searchsorted(cumulative_counts, bounds.rank, "right")
    low, high, count = map(int, bins_in_range[bin_index])
    rank = bounds.rank - (int(cumulative_counts[bin_index]) - count)
    if rank == 0:
        return _SearchRange(low, low, 0)
    return (
        _SearchRange(high, high, 0)
        if rank == count - 1
        else _SearchRange(low, high, rank)
    )
