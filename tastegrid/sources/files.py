"""Utilities for small marker files and directories on any file system in the cluster's Hadoop configuration."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

REPLACED_FOLDER = "_replaced"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or directory in bytes."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    staging_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _move(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a file written by ``write_text``."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedFolder:
    """A uniquely named directory. This is the only kind of path that this package deletes."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` when the block succeeds.

    Existing data at ``path`` stays readable until then and is backed up under a sibling ``_replaced`` directory.
    """
    parent, _, name = path.rpartition("/")
    staging_dir = ManagedFolder(spark, parent, f"_draft-{name}")
    backup_path = (
        f"{parent}/{REPLACED_FOLDER}/{datetime.now(UTC):%Y%m%d-%H%M%S-%f}/{name}"
    )
    try:
        yield staging_dir.path
        if exists(spark, path):
            _move(spark, path, backup_path)
        _move(spark, staging_dir.path, path)
    finally:
        staging_dir.remove()


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, destination = _resolve_path(spark, target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(_resolve_path(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
