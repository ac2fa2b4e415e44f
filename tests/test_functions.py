"""Unit tests for column expressions. All secrets and malformed JSON are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit, parse_json, timestamp_micros

from shipshelf.catalog import display
from shipshelf.changes.file_types import analysis_type, selection_type
from shipshelf.functions import documents, times
from shipshelf.functions.redaction import redact
from shipshelf.functions.text import truncate_bytes, markdown_row
from shipshelf.previews.lifecycle import ttl_micros
from tests.support.tables import records


def check(spark, column_fn, cases: dict) -> None:
    """Assert that ``column_fn`` maps each input string in ``cases`` to its expected value."""
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(records(df.select("text", column_fn(col("text")).alias("result"))))
        == cases
    )


def test_parse_document_accepts_only_well_formed_json_objects(spark):
    valid = [' {"a": 1} ', "{}", '{"a": "mistyped"}', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "null",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        "{'a': 1}",
    ]
    invalid += ['{"a": NaN}', '{"b": [{]}']
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    schema = "struct<a int, b array<struct<c int>>>"
    check(spark, lambda text: documents.parse_document(text, schema).isNotNull(), cases)


def test_as_integer_distinguishes_missing_from_null_and_truncates(spark):
    values = {
        "2.9": 2,
        "-2.9": -2,
        "1e2": 100,
        '"7"': 7,
        '"7.5"': None,
        "null": None,
        "true": None,
        "1e19": None,
    }
    cases = {f'{{"n": {literal}}}': value for literal, value in values.items()}
    cases |= {"{}": 1, "[]": 1, '{"n": 2, "n": 3}': 3}
    schema = "struct<n variant>"
    check(
        spark,
        lambda text: documents.as_integer(
            documents.parse_document(text, schema).n, absent=1
        ),
        cases,
    )


def test_as_decimal_rounds_without_floating_point_error(spark):
    values = {"1.005": "1.01", "-1.005": "-1.01", '"1.5e1"': "15.00"}
    values |= {"999.995": None, '"NaN"': None, '"1e-999999999"': None}
    cases = {literal: value and Decimal(value) for literal, value in values.items()}
    check(
        spark,
        lambda text: documents.as_decimal(parse_json(text), "decimal(5,2)"),
        cases,
    )


def test_iso_timestamp_defaults_to_utc(spark, spread_out):
    noon = datetime(2026, 2, 9, 12, tzinfo=UTC)
    inputs = [
        "2026-02-09T12:00:00Z",
        "2026-02-09T12:00",
        "2026-02-09T14:00+02:00",
        "2026-02-09 12:00:00.000",
    ]
    cases = dict.fromkeys(inputs, noon) | {
        "2026-02-09": noon.replace(hour=0),
        "2026": None,
        "2026-13-01": None,
    }
    check(spark, documents.iso_timestamp, cases)


def test_timestamps_are_floored_in_utc(spark, spread_out):
    seconds = {"1999999": 1, "-1": -1, "-1000000": -1, None: None}
    check(spark, lambda text: times.floor_to_units(text.cast("bigint")), seconds)
    days = {"-1": date(1969, 12, 31), "0": date(1970, 1, 1)}
    check(
        spark, lambda text: times.utc_day(timestamp_micros(text.cast("bigint"))), days
    )


def test_redaction_removes_only_secrets_and_is_idempotent(spark):
    cases = {
        "db://shop:fake:1@host/a": "db://shop:[REDACTED]@host/a",
        "MyToken=fake2&x=1 SECRET=fake3": "MyToken=[REDACTED] SECRET=[REDACTED]",
        "Authorization: bearer fake4": "Authorization: bearer [REDACTED]",
        "https://wiki:8443/a@b token= blank": "https://wiki:8443/a@b token= blank",
        None: None,
    }
    check(spark, redact, cases)
    check(spark, lambda text: redact(redact(text)), cases)


def test_truncate_bytes_replaces_split_multibyte_character(spark):
    check(
        spark,
        lambda text: truncate_bytes(text, 4, "…"),
        {"abcd": "abcd", "abcde": "abcd…", "a🛒": "a�…", "🛒a": "🛒…"},
    )


def test_markdown_row_sanitizes_cells(spark):
    check(
        spark,
        lambda text: markdown_row(text, lit(2)),
        {"a|b\nc": r"| a\|b c | 2 |", None: "|  | 2 |"},
    )


def test_selection_type_classifies_file_paths(spark):
    cases = {
        "x/Versions/1.py": "database-migration",
        "api/openapi.json": "api-contract",
        "package.json": "frontend",
        "frontend.py": "backend",
        "docs/x.py": "docs",
        "cmd": "docs",
        "README": "other",
    }
    check(spark, selection_type, cases)


def test_analysis_type_classifies_file_paths(spark):
    cases = {
        "a.sql": "database-migration",
        "src/a.ts": "backend",
        "a.ts": "other",
        "A.PY": "other",
        "k8s/a": "infrastructure",
    }
    check(spark, analysis_type, cases)


def test_ttl_micros_parses_durations(spark):
    check(
        spark,
        ttl_micros,
        {
            "48h": 48 * 3600 * 10**6,
            "0m": 0,
            "2d": None,
            "48H": None,
            "h": None,
            "1h\n": None,
        },
    )


def test_discounts_are_exact_and_zero_published_price_falls_back_to_list_price(spark):
    price = lit(Decimal("10.10"))
    cases = {"5": Decimal("9.60"), "105": Decimal("-0.51"), None: Decimal("10.10")}
    check(
        spark,
        lambda text: display.discounted_price(price, text.cast("decimal(5,2)")),
        cases | {"100": 0},
    )
    published_cases = cases | {"100": Decimal("10.10")}
    check(
        spark,
        lambda text: display.published_price(price, text.cast("decimal(5,2)")),
        published_cases,
    )


def test_rating_stars_rounds_and_clamps(spark):
    cases = {
        "2.50": "★★★☆☆",
        "2.49": "★★☆☆☆",
        "9": "★★★★★",
        "-1": "☆☆☆☆☆",
        None: "☆☆☆☆☆",
    }
    check(spark, lambda text: display.rating_stars(text.cast("decimal(12,2)")), cases)
