"""Jobs that process pushes. Input tables are read from ``source``; any output is written under ``output``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shipshelf.changes import diffs, pull_requests
from shipshelf.changes.pull_requests import PUSH_ORDER
from shipshelf.operators.ranking import last_per_group
from shipshelf.sources.folders import resolve_output_folder
from shipshelf.sources.raw_files import read_numstat_files
from shipshelf.sources.stored import append_new, upsert
from shipshelf.sources.tables import read_table


def changed_file_types(spark: SparkSession, source: str) -> DataFrame:
    """Parse raw diff statistics into one classified row per changed file."""
    return diffs.parse_changed_files(read_table(spark, source, "pr_pushes"))


def numstat_file_types(spark: SparkSession, folder: str) -> DataFrame:
    """Classify changed files from the raw diff statistics in ``folder``, one ``<deployment_id>.numstat`` per push."""
    return diffs.parse_changed_files(read_numstat_files(spark, folder))


def change_context_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    patch_bytes: int = diffs.MAX_PATCH_BYTES,
) -> DataFrame:
    """Summarize each push's diff: totals, file types, impact flags and a size-limited patch.

    The full records, including commits and files, are upserted into ``change_contexts`` by ``deployment_id``.
    """
    contexts = diffs.change_contexts(
        read_table(spark, source, "pr_pushes"), patch_bytes
    )
    stored_contexts = upsert(
        contexts,
        resolve_output_folder(spark, output) / "change_contexts",
        ["deployment_id"],
    )
    return stored_contexts.drop("pr_number", "base_sha", "head_sha", "files")


def diff_route_changes(spark: SparkSession, source: str) -> DataFrame:
    """Find HTTP routes added or removed in diffs; these require contract tests even if the API spec is unchanged."""
    return diffs.extract_route_changes(read_table(spark, source, "pr_pushes"))


def change_requirements(spark: SparkSession, source: str) -> DataFrame:
    """Determine whether each push's files and routes require fresh test data, contract tests or regression tests."""
    return diffs.derive_test_requirements(read_table(spark, source, "pr_pushes"))


def pr_info_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert each pull request's latest metadata into ``pull_requests``, even if pushes arrive out of order.

    Responses that can't be parsed are appended to ``pull_request_quarantine``.
    """
    output_folder = resolve_output_folder(spark, output)
    metadata = pull_requests.with_metadata(read_table(spark, source, "pr_pushes"))
    malformed_df = metadata.filter(~col("readable")).select(
        "deployment_id", "pr_number", "pushed_at", "pr_json"
    )
    append_new(
        malformed_df, output_folder / "pull_request_quarantine", ["deployment_id"]
    )
    latest_metadata = pull_requests.get_latest_metadata(metadata)
    return upsert(
        latest_metadata,
        output_folder / "pull_requests",
        ["pr_number"],
        version=PUSH_ORDER,
    ).drop("pushed_at")


def pr_file_listing(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten each push's paginated file listing into one table. Malformed pages go to ``page_quarantine``."""
    pushes = read_table(spark, source, "pr_pushes")
    quarantine_folder = resolve_output_folder(spark, output) / "page_quarantine"
    append_new(
        pull_requests.find_unreadable_pages(pushes),
        quarantine_folder,
        ["deployment_id", "page_no"],
    )
    return pull_requests.parse_file_listings(pushes)


def pr_diff_analysis(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Classify each push's listed files and render an analysis comment to post or to replace an existing one.

    ``diff_analyses`` stores all analyses; ``analysis_comments`` stores the comment for each preview's latest push.
    """
    output_folder = resolve_output_folder(spark, output)
    analyses = pull_requests.analyze_pushes(read_table(spark, source, "pr_pushes"))
    analyses = upsert(analyses, output_folder / "diff_analyses", ["deployment_id"])
    comments = analyses.select(
        "preview", *PUSH_ORDER, "comment_id", "action", "comment_body"
    )
    latest_comments = last_per_group(comments, ["preview"], PUSH_ORDER)
    upsert(
        latest_comments,
        output_folder / "analysis_comments",
        ["preview"],
        version=PUSH_ORDER,
    )
    return analyses.drop("preview", "pushed_at")
