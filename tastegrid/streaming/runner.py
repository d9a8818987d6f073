"""Writes a stream to tables with exactly-once semantics.

Spark's checkpoint records the files in each micro-batch and replays an incomplete batch after a restart. The tables
track their last committed batch ID, so replays are idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastegrid.sources.dataset import Tables
from tastegrid.sources.stored_tables import KeyedTable
from tastegrid.sources.tables import read_stream

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
NO_BATCH_ID = -1

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Runner:
    """Runs streaming queries with a configurable trigger and batch size.

    If ``poll_seconds`` is set, the query polls for new files at that interval until stopped; otherwise it processes
    the available files and terminates. ``files_per_batch`` limits the size of a micro-batch; 0 means no limit.
    """

    files_per_batch: int = 0
    poll_seconds: int = 0

    def read(self, spark: SparkSession, data: Tables, name: str) -> DataFrame:
        return read_stream(spark, data, name, self.files_per_batch)

    def run(
        self,
        stream_df: DataFrame,
        folder: str,
        batch_handler: BatchHandler,
        mode: str = "append",
    ) -> None:
        """Call ``batch_handler`` with each micro-batch and its ID. The state store defaults to off-heap RocksDB."""
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", f"{folder}/checkpoint"
        )
        conf = stream_df.sparkSession.conf
        conf.set(
            STATE_STORE_PROVIDER_KEY,
            conf.get(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER),
        )
        writer.foreachBatch(batch_handler).trigger(**trigger).start().awaitTermination()

    def keep(
        self,
        table: KeyedTable,
        stream_df: DataFrame,
        folder: str,
        batch_handler: BatchHandler,
        mode: str = "append",
    ) -> DataFrame:
        """Run a stream that writes to ``table`` and return the table's rows. Create it empty if no data has arrived."""
        self.run(stream_df, folder, batch_handler, mode)
        if not table.exists():
            batch_handler(
                stream_df.sparkSession.createDataFrame([], stream_df.schema),
                NO_BATCH_ID,
            )
        return table.read()
