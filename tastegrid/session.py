"""SparkSession setup and configuration limits for task and broadcast sizes."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.tastegrid.broadcastBytes"
BLOCK_ROWS_KEY = "spark.tastegrid.blockRows"
TILE_ROWS_KEY = "spark.tastegrid.tileRows"
STORED_BUCKETS_KEY = "spark.tastegrid.storedBuckets"
FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    FORCE_SKEW_JOIN_KEY: "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any session with AQE enabled."""
    builder = SparkSession.builder.appName("tastegrid").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization even if it adds a shuffle, unless the session explicitly disables this."""
    spark.conf.set(FORCE_SKEW_JOIN_KEY, spark.conf.get(FORCE_SKEW_JOIN_KEY, "true"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so their Spark jobs can use otherwise idle cores.

    Returns results in input order. The steps inherit the caller's job group and scheduler pool.
    """
    *background_steps, last_step = steps
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step))
            for step in background_steps
        ]
        result = last_step()
        return [*(future.result() for future in futures), result]


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. Tables whose measured size exceeds it are shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(128 << 20)))


def get_block_rows(spark: SparkSession) -> int:
    """Return the number of rows per block when splitting a large table or a hot key."""
    return int(spark.conf.get(BLOCK_ROWS_KEY, "32768"))


def get_tile_rows(spark: SparkSession) -> int:
    """Return the number of vectors per side that one task multiplies. Larger tiles use more memory but shuffle less."""
    return int(spark.conf.get(TILE_ROWS_KEY, "131072"))


def get_stored_buckets(spark: SparkSession) -> int:
    """Return the number of bucket partitions to use for the next full write of a keyed table."""
    return int(spark.conf.get(STORED_BUCKETS_KEY, "16"))
