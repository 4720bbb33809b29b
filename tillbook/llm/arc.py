"""Reader for ARC versions 1 and 2, the web archive format that preceded WARC (Burner and Kahle, 1996)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.archive_files import read_block, read_records

# Old crawlers left spaces in URLs and content types, so anchor on the IP address and date rather than split on spaces.
_COMMON_FIELDS_PATTERN = rb"(?>(?P<url>\S.*?) (?P<ip_address>[0-9A-Fa-f.:-]++) (?P<archive_date>\d{8,17}) )(?P<content_type>.*)"
_V2_FIELDS_PATTERN = (
    rb" (?P<result_code>\d++|-) (?P<checksum>\S++) (?P<location>\S++) (?:\d++|-) \S++"
)
_LENGTH_PATTERN = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_PATTERN),
    2: re.compile(_COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_PATTERN),
}

_TEXT_FIELDS = (
    "url",
    "ip_address",
    "archive_date",
    "content_type",
    "result_code",
    "checksum",
    "location",
)
_FIELDS = {
    "offset": pa.int64(),
    "version": pa.int32(),
    **dict.fromkeys(_TEXT_FIELDS, pa.string()),
    "http_headers": pa.binary(),
    "payload": pa.binary(),
}


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped ARC files at `path` into one row per record, including `filedesc` records.

    Each `filedesc` sets the version of subsequent header lines. Content is read by its declared length, regardless of
    what it contains. `offset` is in uncompressed bytes, and `-` fields become null. Malformed data is preserved: bytes
    found in place of a header yield a row with `problem` set to "no header", and incomplete records get "truncated".
    """
    return read_records(spark, path, _parse_records, _FIELDS)


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    version, offset, unparsed = 1, 0, bytearray()
    while True:
        line = stream.readline()
        is_filedesc = line.startswith(b"filedesc:")
        if is_filedesc:
            version = 2 if _HEADER_PATTERNS[2].fullmatch(line) else 1
        header = _HEADER_PATTERNS[version].fullmatch(line)
        if line and not header:
            unparsed += line
            continue
        if unparsed.strip():
            yield {
                "offset": offset,
                "version": version,
                "payload": bytes(unparsed),
                "problem": "no header",
            }
        if not line:
            return

        offset += len(unparsed)
        unparsed.clear()
        fields = {
            name: _decode_field(value)
            for name, value in header.groupdict().items()
            if value != b"-"
        }
        block = read_block(stream, int(header["length"]), is_http=not is_filedesc)
        yield {"offset": offset, "version": version, **fields, **block}
        offset += len(line) + len(block["http_headers"]) + len(block["payload"])


def _decode_field(field: bytes) -> str:
    try:
        return field.decode()
    except UnicodeDecodeError:
        return field.decode("latin-1")
