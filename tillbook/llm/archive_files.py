"""Archive file I/O through Spark, which supports any storage system the cluster can access."""

from __future__ import annotations

import io
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.storage import files

Parser = Callable[[BinaryIO], Iterator[dict]]

_BATCH_BYTES = 4 << 20
_GZIP_MAGIC = b"\x1f\x8b"


def read_records(
    spark: SparkSession, path: str, parse: Parser, fields: dict[str, pa.DataType]
) -> DataFrame:
    """Read the records of all plain or gzipped files at `path`, adding `file` and `problem` columns.

    Each file (conventionally 100 MB to 1 GB for these formats) is read by one task and decompressed as a stream. If a
    read or parse error occurs, the file's last row reports it and the rest of the file is skipped.
    """
    schema = pa.schema({"file": pa.string(), **fields, "problem": pa.string()})

    def parse_file(content: pa.Buffer) -> Iterator[dict]:
        codec = "gzip" if content[:2].to_pybytes() == _GZIP_MAGIC else None
        try:
            yield from parse(
                io.BufferedReader(pa.input_stream(content, compression=codec))
            )
        except (OSError, ValueError) as error:
            yield {"problem": f"unreadable from here: {error}"}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in parse_file(content.as_buffer()):
                    rows.append(record | {"file": file})
                    buffered_bytes += 512 + len(record.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(read_partition, from_arrow_schema(schema))


def read_block(stream: BinaryIO, declared_length: int, is_http: bool) -> dict:
    """Read a record's `http_headers` and `payload` in chunks, since a corrupt declared length may be huge."""
    chunks, remaining = [], declared_length
    while remaining > 0 and (chunk := stream.read(min(remaining, _BATCH_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    block = b"".join(chunks)
    offset = _body_offset(block) if is_http and block.startswith(b"HTTP/") else 0
    return {
        "http_headers": block[:offset],
        "payload": block[offset:],
        "problem": "truncated" if remaining else None,
    }


def _body_offset(response: bytes) -> int:
    stream = io.BytesIO(response)
    while stream.readline().strip(b"\r\n"):
        pass
    return stream.tell()


def gzip_member(record: bytes, level: int = 1) -> bytes:
    """Compress a record as its own gzip member, so readers can seek to it, in the format `write_members` expects.

    Spark's text writer always appends a line separator. A gzip member ends with the high byte of its uncompressed size,
    which is 0 below 16 MB, so that byte is omitted and the writer's NUL separator restores it. If the byte is non-zero,
    an empty member is appended to provide the trailing 0.
    """
    member = zlib.compress(record, level, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def write_members(members_df: DataFrame, folder: str, suffix: str) -> None:
    """Write a single column of `gzip_member` values as one file per partition. Fails if `folder` already exists."""
    members_df.toDF("member").selectExpr("string(member)").write.text(
        folder, compression="none", lineSep="\0"
    )
    spark = members_df.sparkSession
    for name in list(files.list_names(spark, folder)):
        if name.endswith(".txt"):
            files.rename(
                spark,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix('.txt')}{suffix}",
            )
