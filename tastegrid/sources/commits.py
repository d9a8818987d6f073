"""Append-only commit log for atomically publishing versioned folders.

A writer writes data to a new folder, then commits a manifest that points to it. Readers see only committed folders, so
partial writes are never visible. Nothing is overwritten or deleted. Only one writer at a time is supported.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tastegrid.sources import files


@dataclass(frozen=True)
class Commit:
    """A committed folder with its version number and writer-supplied metadata."""

    number: int
    path: str
    note: dict


class CommitLog:
    """The commit log for one path. Versions are consecutive from 1, so finding them needs no directory listing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._known = 0
        self._read: dict[int, Commit] = {}

    def count(self) -> int:
        stride = 1
        while stride:
            if files.exists(self.spark, self._note_path(self._known + stride)):
                self._known, stride = self._known + stride, stride * 2
            else:
                stride //= 2
        return self._known

    def newest_first(self) -> Iterator[Commit]:
        """Lazily read commits from newest to oldest."""
        return map(self.get, range(self.count(), 0, -1))

    def latest(self) -> Commit | None:
        return next(self.newest_first(), None)

    def get(self, version: int) -> Commit:
        if version not in self._read:
            manifest = json.loads(files.read_text(self.spark, self._note_path(version)))
            self._read[version] = Commit(
                version, f"{self.path}/{manifest['folder']}", manifest["note"]
            )
        return self._read[version]

    @contextmanager
    def commit(self, metadata: dict) -> Iterator[str]:
        """Yield a new folder path and commit it with ``metadata`` if the block succeeds."""
        version = self.count() + 1
        folder = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{folder}"
        if self.count() >= version:
            raise OSError(f"another job has written to {self.path} in the meantime")
        files.write_text(
            self.spark,
            self._note_path(version),
            json.dumps({"folder": folder, "note": metadata}),
        )

    def _note_path(self, version: int) -> str:
        return f"{self.path}/{version:010d}.json"
