"""Helpers for parsing unvalidated JSON.

A ``variant`` field preserves information that a typed field loses: a missing field is SQL null while a JSON null
is not, numbers are distinct from numeric strings, and decimals keep their original precision.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    is_variant_null,
    json_array_length,
    lit,
    parse_json,
    regexp_replace,
    regexp_substr,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from shipshelf.functions.conditions import is_true

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Keep null fields and write timestamps as ISO-8601 in UTC with microsecond precision.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,4})?\s*\z"
_ISO_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9:]{2,5})?)?\z"
# Defaults for the optional parts of an ISO-8601 timestamp: time of day, seconds and UTC offset.
_ISO_DEFAULTS = (
    (r"\A.{10}\z", "$0T00:00"),
    (r"\A.{16}(?!:)", "$0:00"),
    (r"\A.{19}[.0-9]*\z", "$0Z"),
)


def parse_document(text: Column, schema: str) -> Column:
    """Parse ``text`` with a struct or array ``schema``, returning null unless it is one complete document of that type.

    On its own, ``from_json`` returns partial results for malformed JSON, ignores trailing content, and accepts
    an object as a single-element array.
    """
    opening_bracket = "[" if schema.lstrip().startswith("array") else "{"
    return when(
        _starts_with_bracket(text, opening_bracket) & _is_single_json_value(text),
        from_json(text, schema, STRICT_JSON_OPTIONS),
    )


def parse_list(text: Column, schema: str) -> Column:
    """Apply ``parse_array_elements`` if ``text`` is one complete JSON document; otherwise return null."""
    return when(_is_single_json_value(text), parse_array_elements(text, schema))


def parse_array_elements(text: Column, schema: str) -> Column:
    """Parse each element of a JSON array with the struct ``schema``, returning null if ``text`` is not an array.

    Non-object elements become null, whereas ``from_json`` would return null for the whole array. To parse a nested
    array this way, declare its field as a string.
    """

    def parse_element(element: Column) -> Column:
        return when(
            _starts_with_bracket(to_json(element), "{"),
            from_json(to_json(element), schema, STRICT_JSON_OPTIONS),
        )

    structs, variants = (
        from_json(text, f"array<{element_type}>", STRICT_JSON_OPTIONS)
        for element_type in (schema, "variant")
    )
    return when(
        _starts_with_bracket(text, "["),
        coalesce(structs, transform(variants, parse_element)),
    )


def parse_variant_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Parse a JSON object with ``parse_document``, reading ``field_names`` as variants.

    Values that a variant cannot represent, such as objects with duplicate keys, are read as empty objects so that
    they still count as present.
    """
    field_names = list(field_names)
    variant_schema, string_schema = (
        f"struct<{', '.join(f'{name} {data_type}' for name in field_names)}>"
        for data_type in ("variant", "string")
    )

    def fill_unparsed_fields(parsed: Column) -> Column:
        raw_fields = from_json(text, string_schema, STRICT_JSON_OPTIONS)
        placeholder = parse_json(lit("{}"))
        fields = [
            coalesce(
                parsed[name], when(raw_fields[name].isNotNull(), placeholder)
            ).alias(name)
            for name in field_names
        ]
        return when(
            parsed.isNull() | try_parse_json(text).isNotNull(), parsed
        ).otherwise(struct(*fields))

    return transform(array(parse_document(text, variant_schema)), fill_unparsed_fields)[
        0
    ]


def is_present(field: Column) -> Column:
    """Check whether a variant field is present and not JSON null."""
    return field.isNotNull() & ~is_variant_null(field)


def is_string(field: Column) -> Column:
    """Check whether a variant field is a JSON string."""
    return is_true(schema_of_variant(field) == "STRING")


def is_number(field: Column) -> Column:
    """Check whether a variant field is a JSON number."""
    return is_true(schema_of_variant(field).rlike("^(BIGINT|DECIMAL|DOUBLE)"))


def as_text(field: Column) -> Column:
    """Cast a variant field to a string, returning null if it is missing or JSON null."""
    return try_variant_get(field, "$", "string")


def as_integer(field: Column, absent: int | None = None) -> Column:
    """Cast a number or integer string to bigint, truncating a number's fractional part.

    Missing fields default to ``absent``. Other values, and those that overflow 64 bits, become null.
    """
    value = when(
        schema_of_variant(field) != "BOOLEAN", try_variant_get(field, "$", "bigint")
    )
    return when(field.isNull(), absent).otherwise(value)


def as_decimal(
    field: Column, decimal_type: str = "decimal(38,18)", absent: int | None = None
) -> Column:
    """Cast a number or numeric string to ``decimal_type``, rounding half away from zero.

    Missing fields default to ``absent``. Other values, and those that overflow the type, become null.
    """
    numeric_text = regexp_substr(as_text(field), lit(_DECIMAL_PATTERN))
    return when(field.isNull(), lit(absent).cast(decimal_type)).otherwise(
        numeric_text.try_cast(decimal_type)
    )


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date or timestamp, assuming UTC if it has no offset. Any other text becomes null."""
    normalized = text
    for pattern, replacement in _ISO_DEFAULTS:
        normalized = regexp_replace(normalized, pattern, replacement)
    return when(text.rlike(_ISO_TIME_PATTERN), normalized.try_cast("timestamp"))


def _starts_with_bracket(text: Column, bracket: str) -> Column:
    return text.rlike(rf"\A\s*{re.escape(bracket)}")


def _is_single_json_value(text: Column) -> Column:
    """Check whether ``text`` is one well-formed JSON value with no trailing content.

    The text is wrapped in both an object and an array. The object's last field is only parsed if any trailing content
    is valid inside an object, while the array has exactly one element only if there is no such content.
    """
    envelope = concat(lit('{"content":'), text, lit(',"complete":true}'))
    is_complete = from_json(envelope, "complete boolean", STRICT_JSON_OPTIONS).complete
    return is_complete & (json_array_length(concat(lit("["), text, lit("]"))) == 1)
