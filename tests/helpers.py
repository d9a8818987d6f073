"""Shared test utilities."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tastegrid.session import BLOCK_ROWS_KEY, BROADCAST_BYTES_KEY, TILE_ROWS_KEY
from tastegrid.sources import files

# Disable broadcasts and use tiny blocks so that small tables exercise the large-data code paths.
LARGE_DATA_CONF = {
    BROADCAST_BYTES_KEY: 0,
    BLOCK_ROWS_KEY: 8,
    TILE_ROWS_KEY: 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
NON_UTC_CONF = {"spark.sql.session.timeZone": "America/Los_Angeles"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_at_commit(path_part: str, sealed: bool = False) -> Iterator[None]:
    """Simulate a crash at the first commit whose path contains ``path_part``.

    The data is already written at that point; the commit marker is written only if ``sealed`` is true.
    """
    original_write_text = files.write_text

    def write_text_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if sealed or path_part not in path:
            original_write_text(spark, path, text)
        if path_part in path:
            raise Stopped(path)

    with patch.object(files, "write_text", write_text_or_fail):
        yield


def read_input(folder: str, name: str) -> pa.Table:
    return pq.read_table(f"{folder}/{name}.parquet")


def create_data_folder(base: str, folder: Path, **tables: pa.Table) -> str:
    """Create a data folder with the given ``tables`` and symlinks to the remaining tables in ``base``."""
    folder.mkdir(parents=True, exist_ok=True)
    for path in Path(base).glob("*.parquet"):
        if path.stem not in tables:
            (folder / path.name).symlink_to(path)
    for name, table in tables.items():
        (folder / f"{name}.parquet").mkdir()
        pq.write_table(table, folder / f"{name}.parquet" / "part-0.parquet")
    return str(folder)


def replace_column(table: pa.Table, name: str, values: Sequence) -> pa.Table:
    return table.set_column(
        table.column_names.index(name), name, pa.array(values, table[name].type)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the total number of rows output by its Parquet scans."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return sum_scan_rows(fresh_df._jdf.queryExecution().executedPlan())


@contextmanager
def stored_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed or written inside the ``with`` block."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    with (
        patch.object(
            df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        ),
        patch.object(
            df_class, "write", property(lambda df: original_write(record_plan(df)))
        ),
    ):
        yield plans


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
