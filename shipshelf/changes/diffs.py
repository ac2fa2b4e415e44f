"""Parse raw ``git diff`` output: the per-file statistics in ``numstat`` and the patch in ``diff_text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    arrays_overlap,
    arrays_zip,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    transform,
    try_add,
    when,
)

from shipshelf.changes import file_types
from shipshelf.changes.file_types import (
    API_CONTRACT,
    BACKEND,
    FRONTEND,
    MIGRATION,
    SELECTION_RULES,
)
from shipshelf.functions.arrays import or_empty, sorted_set
from shipshelf.functions.conditions import first_match, is_true
from shipshelf.functions.text import ascii_lower, truncate_bytes, contains_any_term

# Patch size limit, and the marker appended to truncated patches.
MAX_PATCH_BYTES = 65_536
TRUNCATION_MARKER = "\n... (diff truncated)\n"

# File types that can break a preview, keyed by flag column name.
IMPACT_FLAGS = {
    "has_database_migration": MIGRATION,
    "has_api_contract": API_CONTRACT,
    "has_backend": BACKEND,
    "has_frontend": FRONTEND,
}

# Captures a numstat line's additions, deletions ('-' for binary files) and path. Only LF terminates a line.
_NUMSTAT_LINE_PATTERN = r"(?md)^([0-9]+|-)\t([0-9]+|-)\t(.*)$"
# Captures the +/- prefix and route of an added or removed HTTP route declaration.
_ROUTE_LINE_PATTERN = r"""(?md)^([+-])[ \t]*@app\.route\(['"]([^'"\n]+)['"]"""
# Matches any character other than Unicode whitespace.
_NON_WHITESPACE_PATTERN = r"(?U)\S"


def changed_paths(numstat: Column) -> Column:
    """Extract the changed file paths from ``numstat``, in line order."""
    return _extract_numstat_field(numstat, 3)


def path_types(numstat: Column) -> Column:
    """Classify each path in ``numstat`` for test selection, in line order."""
    return transform(
        changed_paths(ascii_lower(numstat)),
        lambda path: file_types.classify(path, SELECTION_RULES),
    )


def parse_changed_files(pushes: DataFrame) -> DataFrame:
    """Return one classified row per valid numstat line. Skipped lines still count toward ``line_no``."""
    lines = pushes.select(
        "deployment_id", posexplode(split("numstat", "\n")).alias("index", "line")
    )
    additions, deletions, path = (
        regexp_extract("line", _NUMSTAT_LINE_PATTERN, group) for group in (1, 2, 3)
    )
    files = lines.filter(col("line").rlike(_NUMSTAT_LINE_PATTERN)).select(
        "deployment_id",
        (col("index") + 1).alias("line_no"),
        path.alias("path"),
        _parse_line_count(additions).alias("additions"),
        _parse_line_count(deletions).alias("deletions"),
        ((additions == "-") | (deletions == "-")).alias("is_binary"),
    )
    return files.withColumn("type", file_types.selection_type(col("path")))


def change_contexts(pushes: DataFrame, patch_bytes: int = MAX_PATCH_BYTES) -> DataFrame:
    """Summarize each push: commits, classified files, totals, impact flags and patch, truncated to ``patch_bytes``."""
    if patch_bytes < 0:
        raise ValueError(f"the patch limit must not be negative, but is {patch_bytes}")
    numstat = col("numstat")
    diff = col("diff_text")
    parsed_pushes = pushes.withColumns(
        {
            "path": changed_paths(numstat),
            "type": path_types(numstat),
            "additions": transform(
                _extract_numstat_field(numstat, 1), _parse_line_count
            ),
            "deletions": transform(
                _extract_numstat_field(numstat, 2), _parse_line_count
            ),
        }
    )
    return parsed_pushes.select(
        "deployment_id",
        "preview",
        "pr_number",
        "base_sha",
        "head_sha",
        arrays_zip("path", "type", "additions", "deletions").alias("files"),
        size("path").cast("bigint").alias("file_count"),
        _sum_counts("additions"),
        _sum_counts("deletions"),
        array_join(sorted_set(col("type")), ",").alias("types"),
        *[
            array_contains("type", file_type).alias(flag)
            for flag, file_type in IMPACT_FLAGS.items()
        ],
        when(
            diff.rlike(_NON_WHITESPACE_PATTERN),
            truncate_bytes(diff, patch_bytes, TRUNCATION_MARKER),
        ).alias("diff_patch"),
    )


def extract_route_changes(pushes: DataFrame) -> DataFrame:
    """Return one row per push and HTTP route whose declaration was added, removed or edited."""
    route_lines = pushes.select(
        "deployment_id",
        is_true(contains_any_term(col("numstat"), ["openapi."])).alias("spec_touched"),
        regexp_extract_all("diff_text", lit(_ROUTE_LINE_PATTERN), 0).alias("lines"),
    ).select("deployment_id", "spec_touched", explode("lines").alias("line"))
    line = col("line")
    routes = route_lines.groupBy(
        "deployment_id",
        "spec_touched",
        regexp_extract(line, _ROUTE_LINE_PATTERN, 2).alias("route"),
    ).agg(
        count_if(line.startswith("+")).alias("added_lines"),
        count_if(line.startswith("-")).alias("removed_lines"),
    )
    change_type = first_match(
        {"added": col("removed_lines") == 0, "removed": col("added_lines") == 0},
        "edited",
    )
    return routes.select(
        "deployment_id",
        "route",
        "added_lines",
        "removed_lines",
        change_type.alias("change"),
        "spec_touched",
    )


def derive_test_requirements(pushes: DataFrame) -> DataFrame:
    """Derive each push's test requirements from its changed files and routes.

    A migration requires fresh test data. A change to the API spec or to a route in the code requires contract tests.
    A change to a route or to any file type in ``IMPACT_FLAGS`` requires regression tests.
    """
    types = col("types")
    touches_route = col("touches_route")
    derived_columns = {
        "types": path_types(col("numstat")),
        "touches_route": is_true(col("diff_text").rlike(_ROUTE_LINE_PATTERN)),
    }
    has_impact = arrays_overlap(types, lit(list(IMPACT_FLAGS.values())))
    return pushes.withColumns(derived_columns).select(
        "deployment_id",
        "preview",
        array_contains(types, MIGRATION).alias("requires_test_data"),
        (array_contains(types, API_CONTRACT) | touches_route).alias(
            "requires_contract_tests"
        ),
        (has_impact | touches_route).alias("requires_regression_tests"),
    )


def _extract_numstat_field(numstat: Column, group: int) -> Column:
    return or_empty(regexp_extract_all(numstat, lit(_NUMSTAT_LINE_PATTERN), group))


def _parse_line_count(text: Column) -> Column:
    return when(text == "-", 0).otherwise(text.try_cast("bigint"))


def _sum_counts(column: str) -> Column:
    return aggregate(
        column, lit(0).cast("bigint"), lambda total, count: try_add(total, count)
    ).alias(column)
