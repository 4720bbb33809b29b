"""Tests for ARC and WARC processing. All crawl data, including the corrupt records, is synthetic."""

import gzip
import hashlib
import uuid
import zlib

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.support import assert_same_rows, collect_tuples
from tillbook.llm.arc import read_arc
from tillbook.llm.warc import (
    convert_archives,
    from_arc,
    list_captures,
    read_warc,
    deduplicate_responses,
    write_warc,
)

HTTP = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
BINARY_PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://inner.example/ 1.1.1.1 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n"
)


def make_arc_record(url, content, version=1, date="19961104142103", kind="text/html"):
    v2_fields = " 200 fac069150613fe55 - 209 crawl.arc" * (version == 2)
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def start(version):
    return make_arc_record(
        "filedesc://crawl.arc",
        b"%d 0 Test\nURL IP-address ...\n" % version,
        version,
        kind="text/plain",
    )


def write_arc_files(tmp_path, *contents):
    (tmp_path / "arc").mkdir()
    for i, content in enumerate(contents):
        (tmp_path / "arc" / f"{i}.arc").write_bytes(content)
    return str(tmp_path / "arc")


def iter_gzip_members(path):
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(remaining)
        assert decompressor.eof
        remaining = decompressor.unused_data


def test_parses_v1_and_v2_arc_headers(spark, tmp_path):
    arc_v1 = start(1) + make_arc_record(
        "http://a.example/two words",
        HTTP + BINARY_PAYLOAD,
        kind="text/html; charset=latin-1",
    )
    arc_v2 = start(2) + make_arc_record(
        "http://b.example/é", b"HTTP/1.0 200 OK\n\nbody\r\n\r\n", 2
    )
    df = read_arc(
        spark, write_arc_files(tmp_path, gzip.compress(arc_v1) + gzip.compress(arc_v2))
    ).filter("url LIKE 'http%'")
    assert collect_tuples(
        df,
        "offset",
        "version",
        "url",
        "content_type",
        "result_code",
        "location",
        "payload",
    ) == [
        (
            len(start(1)),
            1,
            "http://a.example/two words",
            "text/html; charset=latin-1",
            None,
            None,
            BINARY_PAYLOAD,
        ),
        (
            len(arc_v1 + start(2)),
            2,
            "http://b.example/é",
            "text/html",
            "200",
            None,
            b"body\r\n\r\n",
        ),
    ]


def test_from_arc_derives_types_dates_and_ids_and_preserves_corrupt_records(
    spark, tmp_path
):
    content = (
        start(1)
        + make_arc_record(
            "dns:a.example", b"A 192.0.2.1", date="199611041421", kind="text/dns"
        )
        + b"garbage\n"
    )
    content += make_arc_record(
        "ftp://a.example/a b", b"", date="19961399000000", kind="no-type"
    )
    content += make_arc_record("http://a/", HTTP + b"cut")[:-2]
    warc_df = from_arc(read_arc(spark, write_arc_files(tmp_path, content)))
    assert collect_tuples(
        warc_df, "record_type", "date", "target_uri", "content_type", "arc_problem"
    ) == [
        ("warcinfo", "1996-11-04T14:21:03Z", None, "text/plain", None),
        ("response", "1996-11-04T14:21:00Z", "dns:a.example", "text/dns", None),
        (
            "metadata",
            "1970-01-01T00:00:00Z",
            None,
            "application/octet-stream",
            "no header",
        ),
        (
            "resource",
            "1970-01-01T00:00:00Z",
            "ftp://a.example/a%20b",
            "application/octet-stream",
            None,
        ),
        (
            "response",
            "1996-11-04T14:21:03Z",
            "http://a/",
            "application/http;msgtype=response",
            "truncated",
        ),
    ]
    ids = collect_tuples(warc_df, "record_id")
    assert (
        ids == collect_tuples(warc_df, "record_id")
        and len({uuid.UUID(record_id.strip("<>")) for record_id, in ids}) == 5
    )


def test_conversion_preserves_and_deduplicates_payloads(spark, tmp_path, as_if_large):
    payloads = {
        "late": BINARY_PAYLOAD,
        "early": BINARY_PAYLOAD,
        "small": b"x" * 99,
        "twin": b"x" * 99,
        "none": b"",
    }
    payloads["huge"] = b"large " * 3_000_000
    records = [
        make_arc_record(url, HTTP + body, date=f"{1996 + (url != 'early')}0101")
        for url, body in payloads.items()
    ]
    source = write_arc_files(tmp_path, records[0], b"".join(records[1:]), b"")
    target = tmp_path / "warc"
    convert_archives(spark, source, str(target))

    warc_df = read_warc(spark, str(target))
    types = {
        url: ("revisit", "early") if url == "late" else ("response", None)
        for url in payloads
    }
    expected = [
        (url, len(body), hashlib.sha256(body).hexdigest(), *types[url])
        for url, body in payloads.items()
    ]
    assert_same_rows(list_captures(warc_df, col("target_uri")), expected)
    assert set(collect_tuples(warc_df, "problem", "http_headers")) == {(None, HTTP)}

    members = [
        member
        for path in target.glob("part-*.warc.gz")
        for member in iter_gzip_members(path)
        if member
    ]
    assert (
        len(members) == 6 and sum(BINARY_PAYLOAD in member for member in members) == 1
    )
    for member in members:
        header, _, block = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"\r\nContent-Length: %d" % (len(block) - 4)
        )
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(warc_df, str(target))


def test_deduplication_handles_ties_and_column_name_collisions(spark, tmp_path):
    warc_df = from_arc(
        read_arc(
            spark,
            write_arc_files(
                tmp_path, make_arc_record("http://a/", HTTP + BINARY_PAYLOAD) * 3
            ),
        )
    )
    extra_columns_df = warc_df.selectExpr(
        "*", "1 AS refers_to", "1 AS profile", "1 AS first"
    )
    rows = sorted(
        collect_tuples(
            deduplicate_responses(extra_columns_df), "record_id", "refers_to"
        )
    )
    assert [refers_to for _, refers_to in rows] == [None, rows[0][0], rows[0][0]]


def test_reports_corrupt_files(spark, tmp_path):
    bad_digest_record = (
        b"WARC/1.0\r\nwarc-block-digest: sha256:%s\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        % (b"0" * 64)
    )
    folder = write_arc_files(
        tmp_path,
        bad_digest_record,
        b"not an archive",
        gzip.compress(bad_digest_record)[:-20],
    )
    problems = collect_tuples(read_warc(spark, folder), "problem")
    assert sorted(problem.split(":")[0] for problem, in problems) == [
        "unreadable from here"
    ] * 2 + ["wrong digest"]
