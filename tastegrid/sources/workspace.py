"""Persists intermediate results to the cluster's shared storage so that they survive executor loss."""

import atexit
import math
import shutil
import tempfile
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tastegrid.errors import InputError
from tastegrid.functions.parsing import quote_identifier
from tastegrid.session import (
    get_block_rows,
    get_broadcast_bytes,
    enable_skew_join_optimization,
)
from tastegrid.sources.files import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MIN_ROWS_PER_TASK = 1024


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without and gets a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise InputError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tastegrid-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return ManagedFolder(spark, get_shared_folder(spark), purpose).path


class ScratchTable:
    """A temporary Parquet table in the shared directory, deleted when closed.

    Unlike a checkpoint, it supports column and partition pruning on later reads. Set ``blobs`` for a few very large
    rows to write each row to its own uncompressed file.
    """

    def __init__(
        self,
        rows: DataFrame,
        purpose: str,
        partition_by: str | None = None,
        blobs: bool = False,
    ):
        spark = rows.sparkSession
        self._folder = ManagedFolder(spark, get_shared_folder(spark), purpose)
        options = {"maxRecordsPerFile": 1, "compression": "none"} if blobs else {}
        rows.write.options(**options).parquet(
            self._folder.path, partitionBy=partition_by
        )
        self.frame = spark.read.schema(rows.schema).parquet(self._folder.path)

    def close(self) -> None:
        self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage.

    Besides avoiding recomputation, this turns an aggregate into a plain join input. Adaptive query execution splits
    skewed join partitions only when both sides come directly from a shuffle.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class Sized:
    """A DataFrame with its measured size, so that broadcast decisions do not rely on optimizer estimates."""

    frame: DataFrame
    rows: int
    bytes: int
    briefly_used: bool = False

    @property
    def fits_broadcast(self) -> bool:
        spark = self.frame.sparkSession
        return self.bytes <= get_broadcast_bytes(spark) and not (
            self.briefly_used and self.rows > get_block_rows(spark)
        )

    def for_brief_use(self) -> "Sized":
        """Return a copy for small lookups, such as a micro-batch. It is not broadcast if it exceeds one block of rows."""
        return replace(self, briefly_used=True)

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame hinted as the right side of a join: broadcast if small, otherwise sort-merge with skew handling."""
        if self.fits_broadcast:
            return broadcast(self.frame)
        enable_skew_join_optimization(self.frame.sparkSession)
        return self.frame.hint("merge")

    @cached_property
    def shared(self) -> Broadcast:
        """A cached broadcast variable for Python tasks, holding an Arrow table sorted by its first column."""
        if not self.fits_broadcast:
            raise ValueError(f"a table of {self.bytes} bytes is too large to broadcast")
        return self.frame.sparkSession.sparkContext.broadcast(
            self.frame.toArrow().sort_by(self.frame.columns[0])
        )

    def spread(self) -> DataFrame:
        """Repartition for compute-heavy work if needed. Large tables already have enough partitions."""
        spark = self.frame.sparkSession
        cores = spark.sparkContext.defaultParallelism
        if not MIN_ROWS_PER_TASK < self.rows < cores * get_block_rows(spark):
            return self.frame
        return self.frame.repartition(
            min(cores, math.ceil(self.rows / MIN_ROWS_PER_TASK))
        )


def measure_size(df: DataFrame) -> Sized:
    """Measure the row count and byte size of a DataFrame that is cheap to recompute."""
    return Sized(df, *df.select(*_size_aggregates(df)).first())


def materialize_and_measure(df: DataFrame) -> Sized:
    """Materialize ``df`` and measure its size in a single pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *_size_aggregates(df)))
    return Sized(materialized_df, observation.get["rows"], observation.get["bytes"])


def _size_aggregates(df: DataFrame) -> list[Column]:
    row_bytes = " + ".join(
        [
            "16L",
            *(
                _value_bytes_sql(quote_identifier(field.name), field.dataType)
                for field in df.schema
            ),
        ]
    )
    return [expr("count(*) as rows"), expr(f"coalesce(sum({row_bytes}), 0) as bytes")]


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"32 + 8 * coalesce(array_size({value}), 0)"
    if isinstance(data_type, ArrayType):
        element_bytes = _value_bytes_sql("element", data_type.elementType)
        return f"32 + coalesce(aggregate({value}, 0L, (total, element) -> total + {element_bytes}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_bytes_sql(
                        f"{value}.{quote_identifier(field.name)}", field.dataType
                    )
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, AtomicType):
        return "8"
    raise TypeError(f"cannot measure {value} of type {data_type.simpleString()}")
