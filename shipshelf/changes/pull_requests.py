"""Parse the code host's raw pull request API responses: metadata, paginated file listings and comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    nullif,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from shipshelf.changes import file_types
from shipshelf.functions.arrays import (
    flatten_arrays,
    count_where,
    first_where,
    explode_with_position,
    or_empty,
)
from shipshelf.functions.conditions import first_match
from shipshelf.functions.documents import iso_timestamp, parse_document, parse_list
from shipshelf.functions.text import cut, markdown_row, markdown_table, or_blank
from shipshelf.operators.ranking import first_per_group, last_per_group

# Truncation limits, in code points, for a pull request description and a file's patch.
MAX_BODY_LENGTH = 500
MAX_PATCH_LENGTH = 300
# Heading used to identify an existing analysis comment.
ANALYSIS_HEADING = "## 🔍 PR Diff Analysis"

# Sort key for a pull request's pushes.
PUSH_ORDER = ("pushed_at", "deployment_id")

METADATA_SCHEMA = """struct<
    number string, title string, user struct<login string>, base struct<ref string>,
    head struct<ref string, sha string>, body string, state string, created_at string>"""
ENTRY_SCHEMA = "struct<filename string, status string, additions bigint, deletions bigint, patch string>"
_FILENAME_SCHEMA = "struct<filename string>"

TYPE_COUNT_COLUMNS = {
    "migration_files": file_types.MIGRATION,
    "contract_files": file_types.API_CONTRACT,
    "backend_files": file_types.BACKEND,
    "frontend_files": file_types.FRONTEND,
    "infrastructure_files": file_types.INFRASTRUCTURE,
    "docs_files": file_types.DOCS,
    "other_files": file_types.OTHER,
}
_NO_IMPACT_TYPES = (file_types.DOCS, file_types.OTHER)


def get_first_push_per_commit(pushes: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the first push that deployed each ``commit_sha``."""
    commits = pushes.select(col("head_sha").alias("commit_sha"), *PUSH_ORDER, *columns)
    return first_per_group(commits, ["commit_sha"], PUSH_ORDER).select(
        "commit_sha", *columns
    )


def head_branch(pr_json: Column) -> Column:
    """Extract the source branch from raw pull request metadata, or null if it can't be parsed."""
    return parse_document(pr_json, "struct<head struct<ref string>>")["head"].ref


def with_metadata(pushes: DataFrame) -> DataFrame:
    """Parse ``pr_json`` into pull request metadata as of each push; ``readable`` flags successfully parsed rows."""
    return pushes.withColumn(
        "pr", parse_document(col("pr_json"), METADATA_SCHEMA)
    ).select(
        "pr_number",
        "deployment_id",
        "pr.title",
        col("pr.user.login").alias("author"),
        col("pr.base.ref").alias("base_branch"),
        col("pr.head.ref").alias("head_branch"),
        col("pr.head.sha").alias("head_sha"),
        "pr.state",
        iso_timestamp(col("pr.created_at")).alias("created_at"),
        cut(or_blank(col("pr.body")), MAX_BODY_LENGTH).alias("body"),
        "pushed_at",
        "pr_json",
        col("pr.number").isNotNull().alias("readable"),
    )


def get_latest_metadata(metadata: DataFrame) -> DataFrame:
    """Return the latest readable ``with_metadata`` row for each pull request.

    The filter is applied after ranking so that each response is parsed only once.
    """
    latest_metadata = last_per_group(
        metadata.drop("pr_json"), ["pr_number"], ["readable", *PUSH_ORDER]
    )
    return latest_metadata.filter("readable").drop("readable")


def parse_file_listings(
    pushes: DataFrame, max_patch_length: int = MAX_PATCH_LENGTH
) -> DataFrame:
    """Explode each push's file listing into one row per entry, stopping at the first empty page."""
    pages = _with_parsed_pages(pushes, ENTRY_SCHEMA)
    entries = flatten_arrays(F.slice("pages", 1, col("pages_read")))
    return explode_with_position(pages, entries, "file", "deployment_id").select(
        "deployment_id",
        "position",
        "file.filename",
        "file.status",
        "file.additions",
        "file.deletions",
        cut(or_blank(col("file.patch")), max_patch_length).alias("patch"),
    )


def find_unreadable_pages(pushes: DataFrame) -> DataFrame:
    """Return the pages that ``parse_file_listings`` skips because they are not complete JSON arrays."""
    pages = _with_parsed_pages(pushes, _FILENAME_SCHEMA)
    raw_parsed_pairs = F.slice(arrays_zip("file_pages", "pages"), 1, col("pages_read"))
    return (
        explode_with_position(pages, raw_parsed_pairs, "pair", "deployment_id")
        .filter(col("pair.pages").isNull())
        .select(
            "deployment_id",
            col("position").alias("page_no"),
            col("pair.file_pages").alias("page"),
        )
    )


def find_comment_by_prefix(comments: Column, prefix: str) -> Column:
    """Return the first comment whose body starts with ``prefix``, or null if there is none."""
    return first_where(comments, lambda comment: comment.body.startswith(prefix))


def analyze_pushes(pushes: DataFrame) -> DataFrame:
    """Return each push's file counts by type, analysis comment and comment action (post or update)."""
    filenames_by_page = transform(
        "file_pages", lambda page: parse_list(page, _FILENAME_SCHEMA).filename
    )
    classified_pushes = (
        pushes.withColumn(
            "names", array_distinct(array_compact(flatten_arrays(filenames_by_page)))
        )
        .withColumn("types", transform("names", file_types.analysis_type))
        .withColumn(
            "earlier", find_comment_by_prefix(col("comments"), ANALYSIS_HEADING)
        )
    )
    return classified_pushes.select(
        "deployment_id",
        "preview",
        "pushed_at",
        *[
            _count_files_of_type(file_type).alias(column)
            for column, file_type in TYPE_COUNT_COLUMNS.items()
        ],
        col("earlier.id").alias("comment_id"),
        first_match({"post": col("earlier").isNull()}, otherwise="update").alias(
            "action"
        ),
        _render_analysis_comment(col("names"), col("types")).alias("comment_body"),
    )


def _with_parsed_pages(pushes: DataFrame, schema: str) -> DataFrame:
    """Add parsed ``pages`` (null where malformed) and ``pages_read``, the page count before the first empty page."""
    parsed_df = pushes.withColumn(
        "pages",
        or_empty(transform("file_pages", lambda page: parse_list(page, schema))),
    )
    first_empty_pos = nullif(
        array_position(transform("pages", lambda page: array_size(page)), 0), lit(0)
    )
    return parsed_df.withColumn(
        "pages_read", coalesce(first_empty_pos - 1, size("pages")).cast("int")
    )


def _count_files_of_type(file_type: str) -> Column:
    return count_where(col("types"), lambda x: x == file_type).cast("bigint")


def _render_analysis_comment(filenames: Column, types: Column) -> Column:
    rows = zip_with(
        filenames,
        types,
        lambda name, file_type: markdown_row(format_string("`%s`", name), file_type),
    )
    impacts = sort_array(array_except(types, lit(list(_NO_IMPACT_TYPES))))
    impact_text = when(size(impacts) > 0, array_join(impacts, ", ")).otherwise("none")
    return concat_ws(
        "\n\n",
        lit(ANALYSIS_HEADING),
        markdown_table(["File", "Type"], rows),
        concat(lit("**Impacts:** "), impact_text),
    )
