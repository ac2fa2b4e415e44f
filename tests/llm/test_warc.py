"""Tests for WARC archives and derived records. All pages and corrupt inputs are synthetic."""

import gzip
import json
import uuid
import zlib
from base64 import b32encode
from hashlib import sha1, sha256

import pytest
from pyspark.sql.functions import coalesce, col

from shipshelf.llm import jobs, warc
from shipshelf.llm.derivatives import derive_records
from shipshelf.llm.payloads import extract_page_content
from tests.llm.support import random_text, table
from tests.support.tables import at, records

RECORD_SCHEMA = "headers array<struct<name string, value string>>, block binary, page string, head string"
FETCH_SCHEMA = "fetch_id bigint, url string, fetched_at timestamp, status int, content_type string, body binary"
PAGE = (
    """<html lang=de><title>A &amp; B</title><script>x = "</p>"</script><!-- <p>no -->
<p class="a>b">Größe <b>2</b>
 &lt; 3<br><a href='/x?a=1&amp;b=2'>next</a>""".encode()
)
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nSet-Cookie: a=1\r\nset-cookie: b=2;\r\n  path=/\r\n\r\n"


def warc_digest(content: bytes) -> str:
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def make_raw_record(
    block: bytes, warc_type: str = "response", name: str = "1"
) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{name}>\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_response_yields_two_linked_records_preserving_headers_and_digests(spark):
    source_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2026-03-01T00:00:00Z",
        "WARC-Target-URI": "https://example.org/",
        "WARC-Block-Digest": "sha256:" + sha256(b"something else").hexdigest(),
        "warc-payload-digest": warc_digest(PAGE),
        "Crawler-Note": "kept",
    }
    response_df = table(
        spark, RECORD_SCHEMA, [(list(source_headers.items()), HTTP_HEADERS + PAGE)]
    )
    conversion, metadata = derive_records(response_df).sort("warc_type").collect()
    assert conversion.block.decode() == "A & B\nGröße 2 < 3\nnext"
    for record in (conversion, metadata):
        expected_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{record.warc_type} <urn:test:1>")
        assert dict(record.headers).items() >= {
            ("WARC-Record-ID", f"<{expected_id.urn}>"),
            ("WARC-Refers-To", "<urn:test:1>"),
            ("WARC-Refers-To-Date", "2026-03-01T00:00:00Z"),
            ("WARC-Target-URI", "https://example.org/"),
            ("WARC-Block-Digest", warc_digest(record.block)),
            ("Source-Block-Digest", source_headers["WARC-Block-Digest"]),
            ("Source-Payload-Digest", warc_digest(PAGE)),
            ("Content-Length", str(len(record.block))),
        }
    parsed = json.loads(metadata.block)
    assert (
        dict(metadata.headers)["WARC-Concurrent-To"]
        == parsed["page"].pop("text_record_id")
        == conversion.record_id
    )
    assert [tuple(field.values()) for field in parsed["source"]["headers"]] == list(
        source_headers.items()
    )
    assert (
        parsed["source"]["block_digest_holds"],
        parsed["source"]["payload_digest_holds"],
    ) == (False, True)
    assert [field["value"] for field in parsed["http"]["headers"]] == [
        "text/html",
        "a=1",
        "b=2; path=/",
    ]
    assert parsed["page"] == {
        "title": "A & B",
        "language": "de",
        "charset": "utf-8",
        "links": ["/x?a=1&b=2"],
    }


def test_decodes_payloads_or_reports_failure_reason(spark):
    gzipped = gzip.compress(b"<p>packed")
    chunked = b"4\r\n%b\r\n%x;x=1\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:4],
        len(gzipped) - 4,
        gzipped[4:],
    )
    cases = [
        (chunked, None, "gzip,Chunked", "packed"),
        (zlib.compress(b"wrapped"), None, "deflate", "wrapped"),
        (zlib.compress(b"bare", wbits=-15), None, "deflate", "bare"),
        (b"<p>joined already", None, "chunked", "joined already"),
        (b"<meta charset=latin1>caf\xe9", "text/html; charset=nonsense", None, "café"),
        (b"<b> \xff", "text/plain", None, "<b> �"),
        (b"<a '" * 50_000 + b"<script>never closed", None, None, "<a '" * 50_000),
        (b"GIF89a", "image/gif", None, "not text"),
        (gzipped[:-9], None, "gzip", "unreadable coding"),
        (b"x", None, "br", "unreadable coding"),
    ]
    rows = [(index, *case) for index, case in enumerate(cases)]
    payloads_df = table(spark, "at int, body binary, type string, codings string", rows)
    pages_df = payloads_df.withColumn(
        "page", extract_page_content(col("body"), col("type"), col("codings"))
    )
    assert records(pages_df.select("at", coalesce("page.text", "page.problem"))) == [
        (index, case[-1]) for index, case in enumerate(cases)
    ]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_byte_for_byte(spark, spread_out, tmp_path, compression):
    bodies = [
        bytes(range(256)),
        b"",
        None,
        b"\r\n\r\n" + make_raw_record(b"inner") * 2,
        b"x" * 3_000_000,
    ]
    fetches = [
        (i, "https://example.org/WARC/1.1\né", at(), 200, None, body)
        for i, body in enumerate(bodies)
    ]
    written_df = warc.build_response_records(
        table(spark, FETCH_SCHEMA, [*fetches, ()]).coalesce(2)
    )
    warc.write_records(written_df, str(tmp_path / "archives"), compression)
    read_df = warc.read_records(spark, str(tmp_path / "archives"))
    assert (
        records(read_df.filter("complete"), "headers", "block") == records(written_df)
        and read_df.count() == 6
    )
    assert records(read_df.select(warc.get_header("WARC-Date")).distinct()) == [
        (None,),
        ("2026-03-01T00:00:00Z",),
    ]


def test_each_record_is_an_independent_gzip_member(spark, tmp_path):
    bodies = [random_text(i, i).encode() for i in range(600)] + [
        b"x" * (1 << 24),
        b"after the long one",
    ]
    fetches_df = table(
        spark,
        FETCH_SCHEMA,
        [(i, None, at(), 200, None, body) for i, body in enumerate(bodies)],
    )
    warc.write_records(
        warc.build_response_records(fetches_df.coalesce(1)), str(tmp_path / "archives")
    )
    (archive,) = (tmp_path / "archives").glob("part-*.warc.gz")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
        assert decompressor.eof
    assert members.pop(-2) == b"" and all(
        member.startswith(b"WARC/1.1\r\n") for member in members
    )
    assert [member.split(b"\r\n\r\n")[2:] for member in members] == [
        [body, b""] for body in bodies
    ]
    assert warc.read_records(spark, str(archive.parent)).filter(
        "complete"
    ).count() == len(bodies)


def test_input_without_records_writes_empty_output_with_success_marker(spark, tmp_path):
    warc.write_records(
        table(spark, RECORD_SCHEMA, [([], None)]), str(tmp_path / "archives")
    )
    assert (tmp_path / "archives" / "_SUCCESS").exists()
    assert records(warc.read_records(spark, str(tmp_path / "archives"))) == []


def test_job_reads_crawl_and_writes_conversion_and_metadata_archives(spark, tmp_path):
    truncated = make_raw_record(HTTP_HEADERS + b"cut off", name="2")[:-8]
    members = [
        make_raw_record(b"software: x", "warcinfo"),
        make_raw_record(HTTP_HEADERS + PAGE),
        b"noise",
        truncated,
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    crawl_path = str(tmp_path / "crawl.warc.gz")
    output_path = str(tmp_path / "derived")
    assert records(warc.read_records(spark, crawl_path), "complete") == [
        (False,),
        (True,),
        (True,),
    ]
    assert jobs.archive_derivatives(spark, crawl_path, output_path).count() == 4
    conversions_df = warc.read_records(spark, f"{output_path}/conversion")
    texts_df = conversions_df.select(
        warc.get_header("WARC-Refers-To"), col("block").cast("string")
    )
    assert records(texts_df) == [
        ("<urn:test:1>", "A & B\nGröße 2 < 3\nnext"),
        ("<urn:test:2>", "cut"),
    ]
    assert warc.read_records(spark, f"{output_path}/metadata").count() == 2


def test_handles_edge_case_rows(spark):
    headers = [("WARC-Type", "response"), (None, None), None]
    messages = [
        b"HTTP/1.0 404\nServer: caf\xe9\n\nbare feeds",
        b"HTTP/1.1 200 OK\r\nContent-Type: image/png",
    ]
    blocks = [None, b"no http", b"no http", *messages]
    df = table(
        spark,
        RECORD_SCHEMA,
        [
            (None, HTTP_HEADERS),
            ([], HTTP_HEADERS),
            *[(headers, block) for block in blocks],
        ],
    )
    derived = derive_records(df).collect()
    texts = [bytes(row.block) for row in derived if row.warc_type == "conversion"]
    assert sorted(texts) == [b"", b"bare feeds", b"no http", b"no http"]
    assert len(derived) == 9 and len({row.record_id for row in derived}) == 7
    assert all(row.refers_to and row.source_digest for row in derived)
    assert sum('"value":"café"' in row.block.decode() for row in derived) == 1
    assert records(derive_records(df.limit(0))) == []
