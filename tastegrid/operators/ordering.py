"""Running sums, row positions and seeded shuffles over groups of any size.

A plain window processes each group in a single task. These operators split groups into order-preserving buckets:
one window runs within each bucket, and a second window over the bucket totals computes each bucket's offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tastegrid.session import get_block_rows
from tastegrid.sources.workspace import materialize

ROWS_PER_BUCKET = 2048
MAX_BUCKET_BITS = 20
OVERSAMPLING_FACTOR = 4


def with_running_sums(
    df: DataFrame,
    sum_exprs: Mapping[str, str],
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
) -> DataFrame:
    """Add running sums partitioned by ``keys``, up to and including the current row.

    ``sum_exprs`` maps output column names to the SQL expressions to sum. ``bucket`` is a SQL expression that must be
    non-decreasing in ``order``. Keys must not be null. ``df`` is read twice.
    """
    bucketed = df.selectExpr("*", f"{bucket} as _bucket")
    bucket_keys = ["_bucket", *keys]
    partition_clause = f"partition by {', '.join(keys)}" if keys else ""
    offset_window = f"over ({partition_clause} order by _bucket rows between unbounded preceding and 1 preceding)"
    bucket_window = f"over (partition by {', '.join(bucket_keys)} order by {', '.join(order)} rows unbounded preceding)"
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(
            *(
                F.expr(f"sum({expr}) as _total_{name}")
                for name, expr in sum_exprs.items()
            )
        )
        .selectExpr(
            *bucket_keys,
            *(
                f"sum(_total_{name}) {offset_window} as _start_{name}"
                for name in sum_exprs
            ),
        )
    )
    local_sums = bucketed.selectExpr(
        "*",
        *(
            f"sum({expr}) {bucket_window} as _within_{name}"
            for name, expr in sum_exprs.items()
        ),
    )
    total_exprs = (
        f"coalesce(_start_{name}, 0) + _within_{name} as {name}" for name in sum_exprs
    )
    return local_sums.join(offsets, bucket_keys).selectExpr(*df.columns, *total_exprs)


def with_sorted_position(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row index, sorted ascending by the ``order`` columns, which must uniquely identify a row."""
    # Range bounds are sampled; materialize to keep them consistent across both reads and any task retries.
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    numbered = with_running_sums(
        partitioned, {"_count": "1"}, keys=[], bucket="_range", order=order
    )
    return numbered.selectExpr(*df.columns, f"_count - 1 as {output_col}")


def with_random_draw(df: DataFrame, seed: int) -> DataFrame:
    """Add ``draw``, a pseudorandom 64-bit integer that depends only on the seed and the row's values.

    Unlike ``rand``, it is deterministic across partitioning and task retries. Duplicate rows get independent draws:
    they are counted, then exploded back into numbered copies, one block per task.
    """
    block_size = get_block_rows(df.sparkSession)
    blocks = (
        df.groupBy(*df.columns)
        .agg(F.expr("count(*) as _copies"))
        .selectExpr("*", f"explode(sequence(0L, _copies - 1, {block_size}L)) as _first")
        .repartition(*df.columns, "_first")
    )
    copies = blocks.selectExpr(
        "*",
        f"explode(sequence(_first, least(_first + {block_size}, _copies) - 1)) as _copy",
    )
    return copies.selectExpr(
        *df.columns, f"xxhash64({seed}L, {', '.join(df.columns)}, _copy) as draw"
    )


def with_shuffled_position(
    df: DataFrame, max_group_size: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Replace ``draw`` with ``position``, the row's zero-based index in a random ordering of its ``keys`` group.

    ``max_group_size`` only determines the number of buckets and does not affect the result.
    """
    bucket_bits = min(
        (max_group_size // ROWS_PER_BUCKET + 1).bit_length(), MAX_BUCKET_BITS
    )
    passthrough_cols = [name for name in df.columns if name != "draw"]
    order = ["draw", *(name for name in passthrough_cols if name not in keys)]
    numbered = with_running_sums(
        df, {"_count": "1"}, keys, f"shiftright(draw, {64 - bucket_bits})", order
    )
    return numbered.selectExpr(*passthrough_cols, "_count - 1 as position")


def sample_distinct(
    df: DataFrame, key_expr: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` distinct values of the SQL expression ``key_expr``, returning one row for each.

    All values are returned if there are fewer. A hash threshold prefilters to a small multiple of ``sample_size``
    values, so the final sort does not grow with the table.
    """
    hashed = df.selectExpr(
        "*", f"shiftrightunsigned(xxhash64({seed}L, {key_expr}), 1) as _draw"
    )
    (distinct_count,) = hashed.selectExpr("approx_count_distinct(_draw)").first()
    threshold = min(
        2**63 - 1, 2**63 * OVERSAMPLING_FACTOR * sample_size // max(distinct_count, 1)
    )
    return (
        hashed.filter(f"_draw <= {threshold}L")
        .dropDuplicates(["_draw"])
        .orderBy("_draw")
        .limit(sample_size)
        .drop("_draw")
    )
