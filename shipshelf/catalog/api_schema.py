"""Validation of JSON objects against the schemas published by the catalogue API."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    is_variant_null,
    lit,
    signum,
    struct,
    transform,
    try_variant_get,
    upper,
    when,
)

from shipshelf.functions.conditions import first_match, translate
from shipshelf.functions.documents import (
    as_text,
    is_number,
    is_string,
    parse_variant_fields,
)

ROOT_PATH = "$"

_DECIMAL_TYPE = "decimal(38,18)"
# RFC 3339 date-time, including the UTC offset.
_DATE_TIME_PATTERN = r"(?i)\A[0-9]{4}(-[0-9]{2}){2}T[0-9]{2}(:[0-9]{2}){2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


@dataclass(frozen=True)
class Field:
    """A string, date-time, number or integer field. ``low`` and ``high`` bound the numeric value or string length."""

    name: str
    kind: str
    low: int | None = None
    high: int | None = None
    required: bool = False
    nullable: bool = False


def with_violations(
    df: DataFrame, schema_name_col: str, schemas: Mapping[str, Sequence[Field]]
) -> DataFrame:
    """Validate ``body`` against the schema named in ``schema_name_col``, adding a ``violations`` array of (field, rule).

    Each row's schema fields are packed into an array, so the rule expressions are built once rather than per field.
    """
    parsed_body = col("sent")
    fields_by_schema = {
        name: array(*[_pair_schema_with_value(f, parsed_body[f.name]) for f in fields])
        for name, fields in schemas.items()
    }
    field_results = transform(
        transform(translate(col(schema_name_col), fields_by_schema), _with_size),
        _validate_field,
    )
    root_type_violation = array(
        struct(lit(ROOT_PATH).alias("field"), lit("type").alias("rule"))
    )
    violations = when(parsed_body.isNull(), root_type_violation).otherwise(
        F.filter(field_results, lambda result: result.rule.isNotNull())
    )
    field_names = dict.fromkeys(
        field.name for fields in schemas.values() for field in fields
    )
    return (
        df.withColumn("sent", parse_variant_fields(col("body"), field_names))
        .withColumn("violations", violations)
        .drop("sent")
    )


def _pair_schema_with_value(field: Field, value: Column) -> Column:
    schema = struct(
        *[
            lit(attr_value).alias(attr_name)
            for attr_name, attr_value in asdict(field).items()
        ]
    )
    return struct(schema.alias("schema"), value.alias("value"))


def _with_size(field: Column) -> Column:
    """Add ``size``, the string length or numeric value used for bounds checks. It is null on a JSON type mismatch."""
    value = field.value
    # A number that overflows the decimal type counts as an integer and exceeds every bound, so only its sign matters.
    clamped_value = (signum(try_variant_get(value, "$", "double")) * 1e19).cast(
        _DECIMAL_TYPE
    )
    length = when(is_string(value), F.length(as_text(value)))
    number = when(
        is_number(value),
        coalesce(try_variant_get(value, "$", _DECIMAL_TYPE), clamped_value),
    )
    return field.withField(
        "size",
        when(field.schema.kind.isin("string", "date-time"), length).otherwise(number),
    )


def _validate_field(field: Column) -> Column:
    """Return the field's name and first violated rule (null if valid). Expects the output of ``_with_size``."""
    schema, size = field.schema, field.size
    violation_conditions = {
        "type": size.isNull() | ((schema.kind == "integer") & (size % 1 != 0)),
        "min": size < schema.low,
        "max": size > schema.high,
        "format": (schema.kind == "date-time")
        & _parse_timestamp(as_text(field.value)).isNull(),
    }
    violated_rule = (
        when(field.value.isNull(), when(schema.required, "required"))
        .when(is_variant_null(field.value), when(~schema.nullable, "type"))
        .otherwise(first_match(violation_conditions))
    )
    return struct(schema["name"].alias("field"), violated_rule.alias("rule"))


def _parse_timestamp(text: Column) -> Column:
    return when(text.rlike(_DATE_TIME_PATTERN), upper(text).try_cast("timestamp"))
