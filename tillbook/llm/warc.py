"""Convert legacy ARC archives to WARC 1.1, deduplicate payloads, and read WARC files."""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    rpad,
    sha2,
    struct,
    when,
)

from tillbook.llm.arc import read_arc
from tillbook.llm.archive_files import (
    gzip_member,
    read_block,
    read_records,
    write_members,
)
from tillbook.llm.frames import map_texts
from tillbook.operators.joins import join_dimension
from tillbook.storage.scratch import stage

# Maps record columns to WARC header fields.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "truncated": "WARC-Truncated",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
    "arc_file": "ARC-File",
    "arc_offset": "ARC-Offset",
    "arc_problem": "ARC-Problem",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_payload_bytes: int = 100,
    precedence: Column | None = None,
) -> None:
    """Convert the ARC files at `source` to deduplicated `.warc.gz` files in the new directory `target`."""
    write_warc(
        deduplicate_responses(
            from_arc(read_arc(spark, source)), min_payload_bytes, precedence
        ),
        target,
    )


def from_arc(records: DataFrame) -> DataFrame:
    """Convert each row from `read_arc` to the equivalent WARC record.

    `filedesc` records map to `warcinfo`, HTTP and DNS responses to `response`, other content to `resource`, and
    unparseable records to `metadata`. The id is a name-based UUID derived from file and offset, so it is deterministic
    across task retries and reruns. Invalid dates fall back to the Unix epoch.
    """
    url = col("url")
    is_http = length("http_headers") > 0
    record_type = (
        when(col("archive_date").isNull(), "metadata")
        .when(url.startswith("filedesc:"), "warcinfo")
        .when(is_http | url.startswith("dns:"), "response")
        .otherwise("resource")
    )
    name_hash = sha2(concat_ws("#", "file", "offset"), 256)
    uuid = regexp_replace(
        name_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    date = regexp_replace(
        rpad("archive_date", 14, "0"),
        "(....)(..)(..)(..)(..)(..)",
        "$1-$2-$3T$4:$5:$6Z",
    )
    declared_type = coalesce(
        nullif("content_type", lit("no-type")), lit("application/octet-stream")
    )
    http_headers, payload = (
        coalesce(name, lit(b"")) for name in ("http_headers", "payload")
    )
    is_capture = record_type.isin("response", "resource")
    return records.select(
        record_type.alias("record_type"),
        uuid.alias("record_id"),
        when(date.try_cast("timestamp").isNotNull(), date)
        .otherwise(_UNKNOWN_DATE)
        .alias("date"),
        when(is_capture, replace(url, lit(" "), lit("%20"))).alias("target_uri"),
        nullif("ip_address", lit("0.0.0.0")).alias("ip_address"),
        when(col("problem") == "truncated", "unspecified").alias("truncated"),
        when(is_capture, _digest(payload)).alias("payload_digest"),
        when(is_http, "application/http;msgtype=response")
        .otherwise(declared_type)
        .alias("content_type"),
        *[col(name).alias(f"arc_{name}") for name in ("file", "offset", "problem")],
        http_headers.alias("http_headers"),
        payload.alias("payload"),
    )


def deduplicate_responses(
    records: DataFrame, min_payload_bytes: int = 100, precedence: Column | None = None
) -> DataFrame:
    """Replace untruncated responses that duplicate a payload of at least `min_payload_bytes` with `revisit` records.

    The first response ordered by `precedence` (date by default), then id, is kept. Revisits retain their HTTP headers.
    Only digests are grouped, using partial aggregation, so this scales to any number of duplicates per payload.
    """
    is_complete_response = (col("record_type") == "response") & col(
        "truncated"
    ).isNull()
    is_eligible = is_complete_response & (length("payload") >= min_payload_bytes)
    reference_cols = {
        "refers_to": "record_id",
        "refers_to_uri": "target_uri",
        "refers_to_date": "date",
    }
    sort_key = col("date") if precedence is None else precedence
    first_record = F.min(struct(sort_key.alias("rank"), *reference_cols.values()))
    originals_df = (
        records.filter(is_eligible)
        .groupBy("payload_digest")
        .agg(
            count("*").alias("copies"),
            *[
                first_record[field].alias(name)
                for name, field in reference_cols.items()
            ],
        )
    )
    joined_df = join_dimension(
        records.drop(*reference_cols),
        stage(originals_df.filter("copies > 1").drop("copies")),
        ["payload_digest"],
    )

    is_duplicate = is_eligible & (col("refers_to") != col("record_id"))
    return joined_df.withColumns(
        {
            "record_type": when(is_duplicate, "revisit").otherwise(col("record_type")),
            "payload": when(is_duplicate, lit(b"")).otherwise(col("payload")),
            "profile": when(is_duplicate, _REVISIT_PROFILE),
            **{name: when(is_duplicate, col(name)) for name in reference_cols},
        }
    )


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write records to a new directory, one gzip member per record.

    Null headers are omitted, line breaks in header values become spaces, and non-WARC columns are ignored.
    """
    block = concat(*(coalesce(name, lit(b"")) for name in ("http_headers", "payload")))
    with_digest_df = records.withColumn("block_digest", _digest(block))
    fields = {
        header: col(name)
        for name, header in _HEADERS.items()
        if name in with_digest_df.columns
    }
    header_lines = [
        concat(lit(f"{header}: "), regexp_replace(value.cast("string"), "[\r\n]", " "))
        for header, value in (fields | {"Content-Length": length(block)}).items()
    ]
    terminator = lit(b"\r\n\r\n")
    record = concat(
        concat_ws("\r\n", lit("WARC/1.1"), *header_lines).cast("binary"),
        terminator,
        block,
        terminator,
    )
    members = map_texts(
        record, lambda batch: pa.array(map(gzip_member, batch.to_pylist())), pa.binary()
    )
    write_members(with_digest_df.select(members), output_dir, ".warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path`, returning one row per record.

    Records that are truncated or do not match their SHA-256 block digest are flagged in `problem`.
    """
    fields = dict.fromkeys(_HEADERS, pa.string()) | {
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
    expected_digest = col("block_digest")
    is_corrupt = expected_digest.rlike("^sha256:[0-9a-f]{64}$") & (
        expected_digest != _digest(concat("http_headers", "payload"))
    )
    problem = coalesce("problem", when(is_corrupt, "wrong digest"))
    return read_records(spark, path, _parse_records, fields).withColumn(
        "problem", problem
    )


def list_captures(records: DataFrame, name: Column) -> DataFrame:
    """Return the `name`, full payload size, hex payload digest and record type of each response and revisit.

    For a revisit, the size and digest come from the original response, and `refers_to` holds that response's name.
    All three are null if the original is missing from `records`.
    """
    captures_df = stage(
        records.filter(col("record_type").isin("response", "revisit")).select(
            coalesce("refers_to", "record_id").alias("holder"),
            "record_type",
            name.alias("name"),
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
        )
    )
    is_revisit = col("record_type") == "revisit"
    responses_df = (
        captures_df.filter(~is_revisit)
        .drop("record_type")
        .withColumnRenamed("name", "original")
    )
    resolved_df = join_dimension(
        captures_df.select("holder", "record_type", "name"), responses_df, ["holder"]
    )
    original_name = when(is_revisit, col("original")).alias("refers_to")
    return resolved_df.select(
        "name", "payload_bytes", "payload_digest", "record_type", original_name
    )


def _digest(content: Column) -> Column:
    return concat(lit("sha256:"), sha2(content, 256))


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    header_to_column = {header.lower(): name for name, header in _HEADERS.items()} | {
        "content-length": "length"
    }
    while version_line := stream.readline():
        if not version_line.strip():
            continue
        record = {}
        while line := stream.readline().rstrip(b"\r\n"):
            header, _, value = line.decode(errors="replace").partition(":")
            record[header_to_column.get(header.lower(), header)] = value.strip()
        if not version_line.startswith(b"WARC/") or "length" not in record:
            raise ValueError("not a WARC record")
        is_http = record.get("content_type", "").startswith("application/http")
        yield record | read_block(stream, int(record["length"]), is_http)
