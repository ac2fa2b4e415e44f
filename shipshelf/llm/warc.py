"""Read, build and write WARC records (ISO 28500) as DataFrame rows.

A record has two columns: ``headers``, an ordered array of field names and values, and ``block``, its content as
bytes.
"""

import gzip
import re
import uuid
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    convert_timezone,
    date_format,
    decode,
    format_string,
    get,
    instr,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    try_validate_utf8,
    unix_seconds,
    when,
    xxhash64,
)

from shipshelf.llm.tables import configure_arrow_batch_size
from shipshelf.sources.folders import Folder

VERSION = "WARC/1.1"
CRLF = "\r\n"
# Archive file extension for each compression codec.
SUFFIXES = {"gzip": ".warc.gz", "none": ".warc"}

_RECORD_START = b"WARC/1."
_HEAD = re.compile(rb"WARC/1\.\d\r\n(?:[^\r\n]+\r\n)*")
_CONTENT_LENGTH = re.compile(rb"\nContent-Length:[ \t]*(\d{1,15})", re.IGNORECASE)
_BATCH_BYTES = 1 << 21


def get_header(name: str, headers: Column | str = "headers") -> Column:
    """Return the value of the first header matching ``name`` case-insensitively, or null."""
    return get(
        F.filter(headers, lambda field: lower(field["name"]) == name.lower()), 0
    )["value"]


def fields(header_values: Mapping[str, Column]) -> Column:
    """Build an array of headers, dropping null values and replacing line breaks in values with spaces."""
    headers = array(
        *[
            struct(lit(name).alias("name"), value.alias("value"))
            for name, value in header_values.items()
        ]
    )
    non_null = F.filter(headers, lambda field: field["value"].isNotNull())
    return transform(
        non_null,
        lambda field: field.withField(
            "value", regexp_replace(field.value, "[\r\n]+", " ")
        ),
    )


def parse_headers(header_text: Column) -> Column:
    """Parse the headers after the start line. Folded lines are joined, and lines without a colon are skipped."""
    lines = regexp_extract_all(
        regexp_replace(header_text, r"\r?\n[ \t]+", " "),
        lit(r"\n([^:\r\n]+:[^\r\n]*)"),
        1,
    )

    def parse_field(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(
            trim(substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    return transform(lines, parse_field)


def decode_header_bytes(header_bytes: Column) -> Column:
    """Decode header bytes as UTF-8, falling back to Latin-1 if they are invalid."""
    return coalesce(
        try_validate_utf8(header_bytes.cast("string")),
        decode(header_bytes.cast("binary"), "ISO-8859-1"),
    )


def digest(content: Column) -> Column:
    """Compute the conventional WARC digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    groups = regexp_extract_all(F.sha1(content), lit(".{10}"), 0)
    digits = array_join(
        transform(groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    base32 = translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )
    return concat(lit("sha1:"), base32)


def digest_matches(expected: Column, content: Column) -> Column:
    """Check ``content`` against the ``expected`` digest. Null if the digest is missing or its algorithm is unknown."""
    expected = lower(expected)
    return (
        when(expected.rlike("^sha1:[a-z2-7]{32}$"), lower(digest(content)))
        .when(expected.startswith("sha1:"), concat(lit("sha1:"), F.sha1(content)))
        .when(
            expected.rlike("^sha256:[0-9a-f]{64}$"),
            concat(lit("sha256:"), sha2(content, 256)),
        )
    ) == expected


def record_id(name: Column) -> Column:
    """Derive a deterministic version 5 UUID from ``name``, so that task retries produce the same id."""

    def format_uuid(sha1: Column) -> Column:
        variant = translate(substring(sha1, 17, 1), "0123456789abcdef", "89ab" * 4)
        parts = [
            substring(sha1, start, size)
            for start, size in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        ]
        return format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
        )

    hashed = F.sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    return transform(array(hashed), format_uuid)[0]


def build_response_records(fetches: DataFrame) -> DataFrame:
    """Build one WARC response record per fetched page.

    ``fetches`` has ``fetch_id``, ``url``, ``fetched_at``, ``status``, ``content_type`` and ``body``. A null body is
    treated as empty, and headers with null values are omitted.
    """
    body = coalesce(col("body").cast("binary"), lit(b""))
    http_headers = fields(
        {
            "Content-Type": col("content_type"),
            "Content-Length": F.length(body).cast("string"),
        }
    )
    block = _serialize_message(
        concat_ws(" ", lit("HTTP/1.1"), "status", lit("")), http_headers, body
    )
    fetched_at_utc = convert_timezone(
        None, lit("UTC"), col("fetched_at").cast("timestamp_ntz")
    )
    warc_headers = {
        "WARC-Type": lit("response"),
        "WARC-Record-ID": record_id(
            concat_ws(" ", "fetch_id", "url", unix_seconds("fetched_at"))
        ),
        "WARC-Date": date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": col("url"),
        "WARC-Block-Digest": digest(col("block")),
        "WARC-Payload-Digest": digest(body),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length("block").cast("string"),
    }
    return fetches.withColumn("block", block).select(
        fields(warc_headers).alias("headers"), "block"
    )


def write_records(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records to a new directory, one archive per partition. Spark's committer makes retries safe.

    With "gzip", each record is a separate gzip member, so that an index can point to its offset. The ``_SUCCESS``
    marker is written only after all archives have been renamed. Rows with a null block are skipped.
    """
    if compression not in SUFFIXES:
        raise ValueError(f"the compression must be one of {list(SUFFIXES)}")
    serialized = _serialize_message(lit(VERSION), col("headers"), col("block"))
    line_sep = CRLF * 2
    if compression == "gzip":
        configure_arrow_batch_size(records.sparkSession)
        serialized = arrow_udf(_gzip_without_last_byte, "binary")(serialized)
        line_sep = "\0"
    writer = (
        records.filter(col("block").isNotNull()).select(serialized.cast("string")).write
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(
        path, "none", line_sep
    )
    output_dir = Folder(records.sparkSession, path)
    for (name,) in output_dir.find("part-*.txt"):
        output_dir.rename(name, name.removesuffix(".txt") + SUFFIXES[compression])
    output_dir.mark("_SUCCESS")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read uncompressed or gzipped WARC 1.0 or 1.1 files from any file system, in batches of a few megabytes.

    Bytes between records are skipped. A truncated record keeps its partial block and has ``complete`` set to false.
    Uncompressed files are split across tasks at anything that looks like a record start, so archives whose blocks
    contain nested archives should be gzipped.
    """
    configure_arrow_batch_size(spark)
    chunks = spark.read.text(path, lineSep=_RECORD_START.decode())
    split_id = xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
        "split"
    )
    records = chunks.select(split_id, col("value").cast("binary")).mapInArrow(
        _record_batches, "head binary, block binary, complete boolean"
    )
    return records.select(
        parse_headers(decode_header_bytes(col("head"))).alias("headers"),
        "block",
        "complete",
    )


def _serialize_message(start_line: Column, headers: Column, content: Column) -> Column:
    lines = transform(
        headers, lambda field: concat_ws(": ", field["name"], field["value"])
    )
    return concat(concat_ws(CRLF, start_line, lines, lit(CRLF)).cast("binary"), content)


def _gzip_without_last_byte(messages: pa.Array) -> pa.Array:
    """Gzip each record and strip the trailing zero byte, which Spark's mandatory line separator restores.

    A gzip member ends in the most significant byte of its uncompressed size. If that is nonzero (from 16 MiB), an
    empty member is appended.
    """
    members = [
        gzip.compress(message + b"\r\n\r\n", 6, mtime=0)
        for message in messages.to_pylist()
    ]
    empty_member = gzip.compress(b"", mtime=0)
    return pa.array(
        [(member + empty_member if member[-1] else member)[:-1] for member in members],
        pa.binary(),
    )


def _record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        row
        for batch in batches
        for row in zip(batch["split"].to_pylist(), batch["value"].to_pylist())
    )
    records, buffered_bytes = [], 0
    for _, rows in groupby(chunks, itemgetter(0)):
        for header_bytes, block, complete in _reassemble_records(
            _RECORD_START + chunk for _, chunk in rows
        ):
            records.append({"head": header_bytes, "block": block, "complete": complete})
            buffered_bytes += len(header_bytes) + len(block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records)
                records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _reassemble_records(chunks: Iterator[bytes]) -> Iterator[tuple[bytes, bytes, bool]]:
    """Reassemble records from chunks split at the record marker. Only Content-Length tells where a block ends."""
    for chunk in chunks:
        if not _HEAD.match(chunk):
            continue
        while b"\r\n\r\n" not in chunk and (next_chunk := next(chunks, None)):
            chunk += next_chunk
        header_bytes, _, rest = chunk.partition(b"\r\n\r\n")
        length_match = _CONTENT_LENGTH.search(header_bytes)
        length = (
            int(length_match[1])
            if length_match
            else len(rest.removesuffix(b"\r\n\r\n"))
        )
        block = bytearray(rest)
        while len(block) < length and (next_chunk := next(chunks, None)):
            block += next_chunk
        yield header_bytes, bytes(block[:length]), length_match is not None and len(
            block
        ) >= length
