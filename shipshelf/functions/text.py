"""Helpers for trimming, truncating, matching and formatting strings."""

import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    replace,
    substring,
    translate,
    when,
)

ASCII_WHITESPACE = " \t\n\v\f\r"
# The characters with the Unicode property White_Space.
UNICODE_WHITESPACE = ASCII_WHITESPACE + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def strip(text: Column, characters: str = ASCII_WHITESPACE) -> Column:
    """Trim ``characters`` from both ends of ``text``."""
    return btrim(text, lit(characters))


def ascii_lower(text: Column) -> Column:
    """Convert the ASCII letters in ``text`` to lowercase.

    Spark's built-in ``lower`` and ``upper`` take many seconds to build Unicode tables on first use in each JVM.
    """
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def upper(text: Column) -> Column:
    """Convert ``text`` to uppercase, using the Unicode tables only for non-ASCII text."""
    is_ascii = octet_length(text).eqNullSafe(length(text))
    return when(
        is_ascii, translate(text, string.ascii_lowercase, string.ascii_uppercase)
    ).otherwise(F.upper(text))


def cut(text: Column, max_length: int) -> Column:
    """Truncate ``text`` to ``max_length`` code points."""
    return substring(text, 1, max_length)


def or_blank(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def contains_any_term(text: Column, terms: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of the literal ASCII ``terms``, ignoring case."""
    return text.rlike("(?i)" + "|".join(map(re.escape, terms)))


def truncate_bytes(text: Column, max_bytes: int, suffix: str) -> Column:
    """Limit ``text`` to ``max_bytes`` of UTF-8, appending ``suffix`` if truncated. A split character becomes U+FFFD."""
    truncated = make_valid_utf8(
        substring(text.cast("binary"), 1, max_bytes).cast("string")
    )
    return when(
        octet_length(text) > max_bytes, concat(truncated, lit(suffix))
    ).otherwise(text)


def markdown_row(*cells: Column) -> Column:
    """Format a Markdown table row, escaping pipes and replacing line breaks with spaces."""
    escaped = [
        replace(translate(cell.cast("string"), "\r\n", "  "), lit("|"), lit(r"\|"))
        for cell in cells
    ]
    return concat(lit("| "), concat_ws(" | ", *map(or_blank, escaped)), lit(" |"))


def markdown_table(headings: Sequence[str], rows: Column) -> Column:
    """Build a Markdown table from an array of rows formatted by ``markdown_row``."""
    header = f"| {' | '.join(headings)} |\n|{'---|' * len(headings)}"
    return concat_ws("\n", lit(header), rows)
