"""File system operations that Spark does not expose, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    sc = spark.sparkContext
    jvm_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(sc._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its own directory."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of a directory's direct children, or nothing if it does not exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    if fs.exists(jvm_path):
        yield from (status.getPath().getName() for status in fs.listStatus(jvm_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.createNewFile(jvm_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jvm_path = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.rename(jvm_path, hadoop_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, relative to `folder`."""
    escaped = _GLOB_CHARACTER.sub(r"\\\g<0>", folder)
    fs, jvm_path = hadoop_path(spark, f"{escaped}/{pattern}")
    matches = [status.getPath().toString() for status in fs.globStatus(jvm_path) or ()]
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in matches]


def move_into(spark: SparkSession, source: str, target: str) -> None:
    """Recursively move the contents of `source` into `target` without overwriting. Safe to retry if interrupted."""
    fs, jvm_path = hadoop_path(spark, target)
    if not fs.exists(jvm_path):
        rename(spark, source, target)
    elif fs.getFileStatus(jvm_path).isDirectory():
        for name in list(list_names(spark, source)):
            move_into(spark, f"{source}/{name}", f"{target}/{name}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, jvm_path = hadoop_path(spark, temp_path)
    with closing(fs.create(jvm_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
