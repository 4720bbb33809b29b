"""Pending writes, staged next to their table until they are swapped in.

A write that fails during staging leaves the table unchanged. Once staging completes, a manifest describes the swap
and its file name tracks the state, so any later run can resume it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillbook.storage import files

WRITING = "writing"
READY = "ready"
CLEARED = "cleared"
DONE = "done"


class PartitionSwap(NamedTuple):
    """The staged schema as DDL, and the partition directories to replace and populate. `replaced=None` replaces all."""

    columns: str
    replaced: list[str] | None
    filled: list[str]


@dataclass
class PendingWrite:
    spark: SparkSession
    folder: str
    state: str = WRITING

    @property
    def rows(self) -> str:
        return f"{self.folder}/rows"

    def commit(self, swap: PartitionSwap) -> None:
        self.state = READY
        files.write_text(self.spark, f"{self.folder}/{READY}", json.dumps(swap))

    def swap(self) -> PartitionSwap:
        return PartitionSwap(
            *json.loads(files.read_text(self.spark, f"{self.folder}/{self.state}"))
        )

    def advance(self, state: str) -> None:
        files.rename(
            self.spark, f"{self.folder}/{self.state}", f"{self.folder}/{state}"
        )
        self.state = state


@contextmanager
def new_write(spark: SparkSession, parent: str) -> Iterator[PendingWrite]:
    """Yield a pending write in a new staging directory, deleted on exit unless its swap is incomplete."""
    write = PendingWrite(spark, f"{parent}/{uuid.uuid4().hex}")
    try:
        yield write
    finally:
        if write.state in (WRITING, DONE):
            fs, jvm_path = files.hadoop_path(spark, write.folder)
            fs.delete(jvm_path, True)


def find_interrupted_writes(spark: SparkSession, parent: str) -> list[PendingWrite]:
    manifests = [
        path.split("/")
        for path in files.glob_paths(spark, parent, f"*/{{{READY},{CLEARED}}}")
    ]
    return [
        PendingWrite(spark, f"{parent}/{write_id}", state)
        for write_id, state in manifests
    ]
