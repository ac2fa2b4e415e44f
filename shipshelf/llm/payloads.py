"""Extract the text, title and links from HTTP payloads."""

import codecs
import re
import zlib
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# A payload that would decompress beyond this size is treated as a decompression bomb and reported as unreadable.
MAX_DECOMPRESSED_BYTES = 1 << 27

_CONTENT_SCHEMA = "struct<text string, title string, language string, charset string, links array<string>, problem string>"
_CONTENT_ARROW_TYPE = pa.struct(
    {name: pa.string() for name in ("text", "title", "language", "charset")}
    | {"links": pa.list_(pa.string()), "problem": pa.string()}
)

# The HTML elements that begin a new line of text.
_BLOCK_ELEMENTS = (
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li "
    "main nav ol option p pre section table td th title tr ul"
).split()
# A tag never matches past the next '<', so malformed markup is still parsed in linear time.
_TAG_REST = r"""(?:[^<>"']++|"[^<"]*+"|'[^<']*+'|["'])*+>"""
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|svg)\b.*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_BLOCK_TAG = re.compile(rf"</?(?:{'|'.join(_BLOCK_ELEMENTS)})\b{_TAG_REST}", re.I)
_TAG = re.compile(rf"<[/!?]?[A-Za-z]{_TAG_REST}")
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.I)
_LANGUAGE = re.compile(r"""<html\b[^<>]*?\slang\s*=\s*["']?([\w-]+)""", re.I)
_LINK = re.compile(
    r"""<a(?=\s)[^<>]*?\shref\s*=\s*(?:"([^<"]*)"|'([^<']*)'|([^\s<>]+))""", re.I
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""")
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)(?:[ \t;][^\r\n]*)?\r?\n")
# Number of leading bytes that browsers scan for a page's charset declaration.
_CHARSET_SNIFF_BYTES = 1024


def extract_page_content(
    body: Column, content_type: Column, encodings: Column
) -> Column:
    """Return a struct of ``text``, ``title``, ``language``, ``charset`` and ``links``, or ``problem`` on failure.

    ``encodings`` lists the payload's content and transfer encodings in the order they were applied.
    """

    @arrow_udf(_CONTENT_SCHEMA)
    def parse_payloads(
        bodies: pa.Array, content_types: pa.Array, encoding_headers: pa.Array
    ) -> pa.Array:
        rows = zip(
            bodies.to_pylist(),
            content_types.fill_null("").to_pylist(),
            encoding_headers.fill_null("").to_pylist(),
        )
        return pa.array([_parse_payload(*row) for row in rows], _CONTENT_ARROW_TYPE)

    return parse_payloads.asNondeterministic()(body, content_type, encodings)


def _parse_payload(body: bytes | None, content_type: str, encodings: str) -> dict:
    media_type = content_type.partition(";")[0].strip().lower()
    if (
        media_type
        and not media_type.startswith("text/")
        and media_type != "application/xhtml+xml"
    ):
        return {"problem": "not text"}
    try:
        body = _decode_body(body or b"", re.findall(r"[\w-]+", encodings.lower()))
    except (ValueError, zlib.error):
        return {"problem": "unreadable coding"}
    charset, text = _decode_text(body, content_type)
    if media_type and "html" not in media_type:
        return {"text": text, "charset": charset, "links": []}
    visible_html = _HIDDEN_CONTENT.sub("", text)
    title = _TITLE.search(visible_html)
    language = _LANGUAGE.search(visible_html)
    lines = unescape(_TAG.sub("", _BLOCK_TAG.sub("\0", visible_html))).split("\0")
    return {
        "text": "\n".join(
            filter(None, map(_normalize_whitespace, filter(None, lines)))
        ),
        "title": title and _normalize_whitespace(unescape(title[1])),
        "language": language and language[1],
        "charset": charset,
        "links": [unescape("".join(groups)) for groups in _LINK.findall(visible_html)],
    }


def _normalize_whitespace(line: str) -> str:
    """Trim and collapse whitespace. Space is the only printable whitespace, so most lines can skip the split."""
    return (
        line.strip()
        if line.isprintable() and "  " not in line
        else " ".join(line.split())
    )


def _decode_body(body: bytes, encodings: list[str]) -> bytes:
    for coding in reversed(encodings):
        if coding == "chunked":
            body = _dechunk_body(body)
        elif coding in ("gzip", "x-gzip", "deflate"):
            # Many servers send raw deflate data without the required zlib header.
            has_header = coding != "deflate" or int.from_bytes(body[:2]) % 31 == 0
            decompressor = zlib.decompressobj(
                32 + zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
            )
            body = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
            if not decompressor.eof:
                raise ValueError("the compressed data is cut off or too large")
        elif coding != "identity":
            raise ValueError(f"unknown coding {coding}")
    return body


def _dechunk_body(body: bytes) -> bytes:
    """Decode a chunked body. Unchunked bodies are returned as is, since some crawlers dechunk but keep the header."""
    chunks, offset = [], 0
    while match := _CHUNK_HEADER.match(body, offset):
        offset = min(match.end() + int(match[1], 16), len(body))
        chunks.append(body[match.end() : offset])
    return b"".join(chunks) if chunks else body


def _decode_text(body: bytes, content_type: str) -> tuple[str, str]:
    """Return the charset and decoded text, trying the header's charset, then the page's, then UTF-8."""
    for charset in _CHARSET.findall(
        f"{content_type.lower()} {body[:_CHARSET_SNIFF_BYTES].lower().decode('latin-1')}"
    ):
        try:
            text = (
                body.decode(charset, "replace")
                .encode(errors="replace")
                .decode("utf-8-sig")
            )
        except (LookupError, UnicodeError):
            continue
        return codecs.lookup(charset).name, text
    return "utf-8", body.decode("utf-8-sig", "replace")
