"""Derive metadata records and plain-text conversion records from WARC responses.

No shuffle is needed: each response is parsed, converted and linked within its input partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    sha1,
    struct,
    substring,
    substring_index,
    to_json,
    when,
)

from shipshelf.llm.payloads import extract_page_content
from shipshelf.llm.tables import configure_arrow_batch_size
from shipshelf.llm.warc import (
    CRLF,
    digest,
    digest_matches,
    fields,
    decode_header_bytes,
    get_header,
    parse_headers,
    record_id,
)


def derive_records(records: DataFrame) -> DataFrame:
    """Emit a ``metadata`` record for each response, plus a ``conversion`` record if its payload is readable text.

    The metadata is JSON containing the response's WARC and HTTP headers in order, its digests and their validation
    results, and the page's title, language and links. The conversion is the page's visible text in UTF-8. Both
    reference the response by record ID, target URI and date, and include its digests. The metadata links to the
    conversion through ``WARC-Concurrent-To``. Their IDs are derived from the response's, so reruns are deterministic.

    Returns ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, ``block_digest``, ``source_digest`` (of the
    payload), and the record itself in ``headers`` and ``block``. Records of other types or with null headers are
    skipped. A null block or empty page yields empty text; long pages are not truncated. Missing IDs and digests are
    computed, and other missing fields are omitted. Responses are not deduplicated. Other columns are ignored, and
    empty input returns no rows.
    """
    configure_arrow_batch_size(records.sparkSession)
    responses = _with_page_content(
        _split_http_message(
            records.filter(lower(get_header("WARC-Type")) == "response")
        )
    )
    fingerprint = concat(to_json("headers"), sha1("block"))
    responses = responses.withColumns(
        {
            "refers_to": coalesce(get_header("WARC-Record-ID"), record_id(fingerprint)),
            "source_block_digest": coalesce(
                get_header("WARC-Block-Digest"), digest(col("block"))
            ),
            "source_digest": coalesce(
                get_header("WARC-Payload-Digest"), digest(col("payload"))
            ),
            "target_uri": get_header("WARC-Target-URI"),
            "date": get_header("WARC-Date"),
        }
    )
    responses = responses.withColumn(
        "text_id", when(col("page.text").isNotNull(), _derived_id("conversion"))
    )
    metadata = _build_derived_record(
        "metadata",
        _derived_id("metadata"),
        "application/json",
        _metadata(),
        col("text_id"),
    )
    conversion = _build_derived_record(
        "conversion",
        col("text_id"),
        "text/plain; charset=utf-8",
        col("page.text"),
        lit(None),
    )
    source_cols = [
        "refers_to",
        "target_uri",
        "date",
        "source_digest",
        "source_block_digest",
    ]
    derived = responses.select(
        *source_cols, inline(array(metadata, conversion))
    ).filter(col("block").isNotNull())
    warc_headers = {
        "WARC-Type": col("warc_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Refers-To-Target-URI": col("target_uri"),
        "WARC-Refers-To-Date": col("date"),
        "WARC-Concurrent-To": col("concurrent_to"),
        "WARC-Block-Digest": col("block_digest"),
        "Source-Block-Digest": col("source_block_digest"),
        "Source-Payload-Digest": col("source_digest"),
        "Content-Type": col("content_type"),
        "Content-Length": length("block").cast("string"),
    }
    output_cols = [
        "warc_type",
        "record_id",
        "refers_to",
        "target_uri",
        "block_digest",
        "source_digest",
    ]
    with_digest = derived.withColumn("block_digest", digest(col("block")))
    return with_digest.select(
        *output_cols, fields(warc_headers).alias("headers"), "block"
    )


def _split_http_message(responses: DataFrame) -> DataFrame:
    """Split each block into its HTTP ``head`` and ``payload``. A non-HTTP block is treated entirely as payload."""
    responses = responses.select("headers", coalesce("block", lit(b"")).alias("block"))
    message = col("block").cast("string")
    head = col("head")
    header_section = substring_index(substring_index(message, CRLF * 2, 1), "\n\n", 1)
    parsed = responses.withColumn(
        "head", when(message.startswith("HTTP/"), header_section)
    )
    separator_length = when(
        substring("block", octet_length(head) + 1, 1) == lit(b"\n"), 2
    ).otherwise(4)
    payload = substring(
        "block",
        coalesce(octet_length(head) + separator_length, lit(0)) + 1,
        length("block"),
    )
    parsed = parsed.withColumns({"head": decode_header_bytes(head), "payload": payload})
    return parsed.withColumn("http", parse_headers(head))


def _with_page_content(responses: DataFrame) -> DataFrame:
    encodings = concat_ws(
        ",",
        get_header("Content-Encoding", "http"),
        get_header("Transfer-Encoding", "http"),
    )
    return responses.withColumn(
        "page",
        extract_page_content(
            col("payload"), get_header("Content-Type", "http"), encodings
        ),
    )


def _metadata() -> Column:
    source = struct(
        col("refers_to").alias("record_id"),
        "headers",
        col("source_block_digest").alias("block_digest"),
        digest_matches(get_header("WARC-Block-Digest"), col("block")).alias(
            "block_digest_holds"
        ),
        col("source_digest").alias("payload_digest"),
        digest_matches(get_header("WARC-Payload-Digest"), col("payload")).alias(
            "payload_digest_holds"
        ),
    )
    status = regexp_extract("head", r"^\S+ +([0-9]{3})", 1).try_cast("int")
    http = struct(
        status.alias("status"),
        col("http").alias("headers"),
        length("payload").alias("payload_length"),
    )
    page = col("page").withField("text_record_id", col("text_id")).dropFields("text")
    return to_json(
        struct(source.alias("source"), http.alias("http"), page.alias("page"))
    )


def _derived_id(warc_type: str) -> Column:
    return record_id(concat_ws(" ", lit(warc_type), "refers_to"))


def _build_derived_record(
    warc_type: str,
    identifier: Column,
    content_type: str,
    content: Column,
    concurrent_to: Column,
) -> Column:
    return struct(
        lit(warc_type).alias("warc_type"),
        identifier.alias("record_id"),
        lit(content_type).alias("content_type"),
        content.cast("binary").alias("block"),
        concurrent_to.cast("string").alias("concurrent_to"),
    )
