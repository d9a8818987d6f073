"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that give every source its target word count, entropy balancing picks those with the smallest
KL divergence from using each document once. The solution is an exponential tilt,

    rate = min(max_copies, exp(source tilt * document size)),

so long documents absorb most of the adjustment and few documents are dropped or repeated. The tilts minimise a convex
dual whose gradient and Hessian are sums over documents, so each Newton step is one aggregation over a size histogram.

Rates are rounded to integer copy counts by Pareto order sampling (Rosén, 1997), which stops at the target. The
resulting plan holds a few values per source, enough to compute each document's copy count without shuffling the texts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    floor,
    lit,
    log,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tastegrid.errors import InputError
from tastegrid.llm.expressions import WORD_PATTERN, typed_literal, clean_text_column
from tastegrid.llm.frames import join_lookup, unique_column_name
from tastegrid.operators.ordering import with_running_sums
from tastegrid.session import get_block_rows
from tastegrid.sources.tables import local_table
from tastegrid.sources.workspace import (
    Sized,
    materialize,
    measure_size,
    materialize_and_measure,
)

# The solver keeps a few values per source on the driver. Exceeding this limit raises an error rather than truncating.
MAX_SOURCES = 100_000
MAX_NEWTON_STEPS = 200
# Maximum relative error between a source's expected word count and its target.
TOLERANCE = 1e-7
# Low enough that every sampling rate underflows to 0.
MIN_TILT = -1000.0
MIN_BUCKETS_PER_UNIT = 256


@dataclass(frozen=True)
class MixSettings:
    """Configuration for the target source mix.

    ``weights`` maps sources to weights; unlisted sources get weight 0. A sequence is assigned cyclically to the
    sources in code point order, nulls last. The total target is ``budget`` times the corpus word count, and no
    document is used more than ``max_copies`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5.0, 2.0, 1.0)
    budget: float = 1.5
    max_copies: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_copies < 1:
            raise InputError(
                "a mix needs weights and a budget of 0 or more, and max_copies of 1 or more"
            )

    def weights_of(self, sources: Sequence[str | None]) -> np.ndarray:
        if isinstance(self.weights, Mapping):
            return np.array([self.weights.get(source, 0) for source in sources], float)
        return np.array(
            [weight for _, weight in zip(sources, cycle(self.weights))], float
        )


def assign_copies(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Add each row's word count (``size``), ``rate`` and ``copies``, plus its source's ``source_size`` and ``target``.

    ``copies`` is ``rate`` rounded down or up, and each source ends up within half a document of its target. Null is
    treated as its own source, and documents with no words get no copies. Sampling depends only on the seed, id and
    size, so it is deterministic; rows with the same source, id and size are rounded together, like one longer document.
    """
    mix_col = unique_column_name(docs, "mix")
    planned_df = _with_mix(docs, settings, mix_col)
    return planned_df.withColumns(
        {name: col(mix_col)[name] for name in planned_df.schema[mix_col].dataType.names}
    ).drop(mix_col)


def mix_documents(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Repeat each row by its ``assign_copies`` count, adding a 1-based ``copy`` index."""
    mix_col = unique_column_name(docs, "mix")
    copy_indices = F.slice(
        sequence(lit(1), lit(settings.max_copies)), 1, col(mix_col)["copies"]
    )
    return (
        _with_mix(docs, settings, mix_col)
        .withColumn("copy", explode(copy_indices))
        .drop(mix_col)
    )


def allocate_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_copies: int
) -> np.ndarray:
    """Allocate ``total`` by weight, capping sources at ``max_copies`` times their size and redistributing the excess."""
    capacities = sizes * float(max_copies)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        targets = np.where(
            is_capped,
            capacities,
            (
                weights * (total - capacities[is_capped].sum()) / uncapped_weight
                if uncapped_weight
                else 0.0
            ),
        )
        if not (targets > capacities).any():
            return targets
        is_capped |= targets > capacities


def _with_mix(docs: DataFrame, settings: MixSettings, output_col: str) -> DataFrame:
    source = col("source").cast("string")
    size = regexp_count(clean_text_column(), lit(WORD_PATTERN)).cast("long")
    plan = _build_sampling_plan(
        materialize(docs.select("doc_id", source.alias("source"), size.alias("size"))),
        settings,
    )
    plan_col = unique_column_name(docs, "source_plan")
    size_col = unique_column_name(docs, "size")
    joined_df = join_lookup(
        docs.withColumn(size_col, size), _source_key(source), plan, plan_col
    )
    rate = _sampling_rate(joined_df[plan_col]["tilt"], joined_df[size_col], settings)
    priority = _sampling_priority(rate, joined_df[size_col], settings)
    rounds_up = coalesce(
        (priority <= joined_df[plan_col]["cutoff"])
        | (priority == joined_df[plan_col]["closer"]),
        lit(False),
    )
    mix_struct = struct(
        joined_df[size_col].alias("size"),
        joined_df[plan_col]["source_size"].alias("source_size"),
        joined_df[plan_col]["target"].alias("target"),
        rate.alias("rate"),
        (floor(rate) + rounds_up.cast("int")).cast("int").alias("copies"),
    )
    return joined_df.withColumn(output_col, mix_struct).drop(plan_col, size_col)


def _build_sampling_plan(doc_sizes: DataFrame, settings: MixSettings) -> Sized:
    """Return one row per source with its target, its tilt and the priorities that determine which rates round up."""
    spark = doc_sizes.sparkSession
    size_counts = materialize_and_measure(
        doc_sizes.groupBy("source", "size").agg(count("*").alias("documents"))
    )
    totals = size_counts.frame.groupBy("source").agg(
        F.expr("sum(size * documents) words"), F.expr("sum(documents) rows")
    )
    source_stats = sorted(
        totals.take(MAX_SOURCES + 1), key=lambda row: (row.source is None, row.source)
    )
    if len(source_stats) > MAX_SOURCES:
        raise InputError(f"a mix can have at most {MAX_SOURCES} sources")
    names = [row.source for row in source_stats]
    sizes = np.array([row.words for row in source_stats], np.int64)
    targets = allocate_capped_targets(
        sizes,
        settings.weights_of(names),
        settings.budget * sizes.sum(),
        settings.max_copies,
    )
    rows = list(zip(names, range(len(names)), sizes.tolist(), targets.tolist()))
    source_lookup = local_table(
        spark, rows, "source string, source_no int, source_size long, target double"
    )
    source_lookup = measure_size(
        source_lookup.withColumn("source", _source_key(col("source")))
    )

    def with_source_no(df: DataFrame) -> DataFrame:
        return join_lookup(df, _source_key(col("source")), source_lookup, "own").select(
            *df.columns, "own.source_no"
        )

    histogram = materialize(
        with_source_no(size_counts.frame).coalesce(
            size_counts.rows // get_block_rows(spark) + 1
        )
    )
    tilts = _solve_tilts(histogram, sizes, targets, settings)
    rate = _sampling_rate(_lookup_by_source(tilts), col("size"), settings)
    (guaranteed_words,) = _sum_by_source(
        histogram, len(names), floor(rate) * col("size")
    )
    priorities = with_source_no(doc_sizes).select(
        "source_no",
        "size",
        _sampling_priority(rate, col("size"), settings).alias("priority"),
    )
    cutoffs = _compute_priority_cutoffs(
        priorities,
        _lookup_by_source(targets - guaranteed_words),
        max((row.rows for row in source_stats), default=0),
    )
    plan = source_lookup.frame.withColumn("tilt", _lookup_by_source(tilts)).join(
        cutoffs, "source_no", "left"
    )
    return materialize_and_measure(
        plan.select("source", "source_size", "target", "tilt", "cutoff", "closer")
    )


def _solve_tilts(
    histogram: DataFrame, sizes: np.ndarray, targets: np.ndarray, settings: MixSettings
) -> np.ndarray:
    """Solve for the tilts with Newton's method on the dual. Sources are disjoint, so the Hessian is diagonal.

    The rate cap makes the gradient non-smooth, so a step that leaves the bracketing interval falls back to bisection.
    """
    low = np.log(np.clip(targets / np.maximum(sizes, 1), np.finfo(float).tiny, 1))
    high = np.full(len(sizes), math.log(settings.max_copies))
    tilts = np.select(
        [targets <= 0, targets >= settings.max_copies * sizes], [MIN_TILT, high], 0.0
    )
    size = col("size").cast("double")
    for _ in range(MAX_NEWTON_STEPS):
        rate = _sampling_rate(_lookup_by_source(tilts), size, settings)
        is_uncapped = _lookup_by_source(tilts) * size <= math.log(settings.max_copies)
        expected_words, hessian_diag = _sum_by_source(
            histogram, len(sizes), rate * size, when(is_uncapped, rate * size * size)
        )
        gradient = expected_words - targets
        unconverged = np.abs(gradient) > TOLERANCE * targets
        if not unconverged.any():
            return tilts
        low = np.where(gradient < 0, tilts, low)
        high = np.where(gradient > 0, tilts, high)
        with np.errstate(divide="ignore", invalid="ignore"):
            newton_tilts = tilts - gradient / hessian_diag
        tilts = np.where(
            unconverged,
            np.where(
                (low <= newton_tilts) & (newton_tilts <= high),
                newton_tilts,
                (low + high) / 2,
            ),
            tilts,
        )
    raise InputError(f"the mix did not converge in {MAX_NEWTON_STEPS} steps")


def _compute_priority_cutoffs(
    priorities: DataFrame, remaining_words: Column, max_source_rows: int
) -> DataFrame:
    """Find each source's last priority that fits in ``remaining_words``, and the later one that best fills the gap."""
    num_buckets = max(
        MIN_BUCKETS_PER_UNIT, max_source_rows // get_block_rows(priorities.sparkSession)
    )
    size_by_priority = materialize(
        priorities.dropna()
        .groupBy("source_no", "priority")
        .agg(F.sum("size").alias("size"))
    )
    running_totals = with_running_sums(
        size_by_priority,
        {"so_far": "size"},
        ["source_no"],
        f"floor(priority * {num_buckets})",
        ["priority"],
    )
    within_budget = running_totals.filter(col("so_far") <= remaining_words).groupBy(
        "source_no"
    )
    within_budget = materialize_and_measure(
        within_budget.agg(
            F.max("priority").alias("cutoff"), F.max("so_far").alias("filled")
        )
    )
    gap = remaining_words - coalesce("filled", lit(0))
    abs_error = F.abs(col("size") - gap)
    reduces_error = (abs_error < gap) & coalesce(
        col("priority") > col("cutoff"), lit(True)
    )
    best_priority = F.min(when(reduces_error, struct(abs_error, "priority")))[
        "priority"
    ]
    candidates = size_by_priority.join(within_budget.lookup, "source_no", "left")
    return candidates.groupBy("source_no").agg(
        F.max("cutoff").alias("cutoff"), best_priority.alias("closer")
    )


def _sum_by_source(
    histogram: DataFrame, num_sources: int, *exprs: Column
) -> np.ndarray:
    sums = np.zeros((len(exprs), num_sources))
    agg_exprs = (coalesce(F.sum(expr * col("documents")), lit(0)) for expr in exprs)
    for source_no, *values in histogram.groupBy("source_no").agg(*agg_exprs).collect():
        sums[:, source_no] = values
    return sums


def _sampling_rate(tilt: Column, size: Column, settings: MixSettings) -> Column:
    is_capped = tilt * size >= math.log(settings.max_copies)
    return (
        when(size == 0, 0.0)
        .when(is_capped, float(settings.max_copies))
        .otherwise(exp(tilt * size))
    )


def _sampling_priority(rate: Column, size: Column, settings: MixSettings) -> Column:
    """Return logit(uniform draw) - logit(fractional part of the rate). Lower values round up first; nulls never do."""
    draw = (
        shiftrightunsigned(xxhash64(lit(settings.seed), "doc_id", size), 12) + 0.5
    ) / float(2**52)
    fraction = rate - floor(rate)
    return when(fraction > 0, log(draw / (1 - draw)) - log(fraction / (1 - fraction)))


def _lookup_by_source(values: np.ndarray) -> Column:
    return typed_literal(values.tolist(), "array<double>")[col("source_no")]


def _source_key(source: Column) -> Column:
    """Build a null-safe join key that treats null as its own source."""
    return coalesce(concat(lit("="), source), lit("null"))
