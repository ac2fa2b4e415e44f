"""Triage summaries that help an engineer or agent start debugging a failed test suite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, transform

from shipshelf.changes.pull_requests import get_first_push_per_commit, head_branch
from shipshelf.functions.arrays import sorted_set
from shipshelf.functions.redaction import redact
from shipshelf.operators.joins import lookup_join
from shipshelf.operators.ranking import top_n_per_group
from shipshelf.plans.policy import skipped_suites
from shipshelf.results.logs import LINE_KEY, concat_lines, filter_test_lines
from shipshelf.results.runs import FAILED

MAX_OUTPUT_LINES = 10

_EXECUTION_KEY = ["preview", "correlation_id", "suite"]
_LINE_ORDER = ["logged_at", *LINE_KEY]


def build_failed_suite_briefs(
    runs: DataFrame,
    plans: DataFrame,
    pushes: DataFrame,
    log_lines: DataFrame,
    max_lines: int = MAX_OUTPUT_LINES,
) -> DataFrame:
    """Return one row per run and failed suite with its failed tests, pull request, test plan and log tail.

    Unmatched lookups yield nulls, so no failure is dropped. Test names and log output are redacted.
    """
    failures = _explode_failed_suites(runs)
    commits = get_first_push_per_commit(
        pushes.withColumn("branch", head_branch(col("pr_json"))), "pr_number", "branch"
    )
    plan_details = plans.select(
        "plan_name",
        col("confidence").alias("plan_confidence"),
        col("rationale").alias("plan_rationale"),
        skipped_suites().alias("plan_skips"),
    )
    enriched_failures = lookup_join(
        lookup_join(failures, commits, ["commit_sha"]), plan_details, ["plan_name"]
    )
    return lookup_join(
        enriched_failures,
        _collect_output_tail(log_lines, failures, max_lines),
        _EXECUTION_KEY,
    ).select(
        "run_name",
        "suite",
        "preview",
        "failed_tests",
        "pr_number",
        "branch",
        *plan_details.columns,
        "output"
    )


def _explode_failed_suites(runs: DataFrame) -> DataFrame:
    suite_failures = F.filter("failures", lambda result: result.suite == col("suite"))
    return (
        runs.withColumn(
            "failures", F.filter("results", lambda result: result.status == FAILED)
        )
        .withColumn("suite", explode(sorted_set(col("failures.suite"))))
        .withColumn(
            "failed_tests", sorted_set(transform(suite_failures["name"], redact))
        )
    )


def _collect_output_tail(
    log_lines: DataFrame, failures: DataFrame, max_lines: int
) -> DataFrame:
    redacted_df = filter_test_lines(log_lines).select(
        *_EXECUTION_KEY, *_LINE_ORDER, redact(col("line")).alias("line")
    )
    failure_lines = lookup_join(
        redacted_df,
        failures.select(_EXECUTION_KEY).distinct(),
        _EXECUTION_KEY,
        "left_semi",
    ).distinct()
    tail_lines = top_n_per_group(
        failure_lines,
        _EXECUTION_KEY,
        [desc(column) for column in _LINE_ORDER],
        max_lines,
    )
    return tail_lines.groupBy(_EXECUTION_KEY).agg(
        concat_lines(*_LINE_ORDER).alias("output")
    )
