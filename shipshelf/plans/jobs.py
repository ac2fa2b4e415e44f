"""Test plan jobs. Each reads its tables from the ``source`` folder and writes any output tables under ``output``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from shipshelf.plans import history, policy, selection
from shipshelf.plans.policy import CONFIDENCE_THRESHOLD, extract_plans
from shipshelf.results.runs import extract_runs
from shipshelf.sources.folders import resolve_output_folder
from shipshelf.sources.stored import upsert
from shipshelf.sources.tables import read_table, read_tables


def derive_test_plan(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Derive the required suites from each push's file types and upsert them, with reasons, into ``derived_plans``."""
    plans = selection.derive_plans_from_pushes(read_table(spark, source, "pr_pushes"))
    stored = upsert(
        plans, resolve_output_folder(spark, output) / "derived_plans", ["deployment_id"]
    )
    return stored.withColumns(
        {name: array_join(col(name).suite, ",") for name in ("must_run", "can_skip")}
    )


def plan_validation(
    spark: SparkSession, source: str, threshold: int = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Validate every test plan and return its verdict and the suites selected to run."""
    return policy.validate_plans(
        extract_plans(read_table(spark, source, "test_resources")), threshold
    )


def plan_compliance(
    spark: SparkSession, source: str, threshold: int = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Check that every finished run executed the suites that its plan selected, to detect untested changes."""
    resources = read_table(spark, source, "test_resources")
    return policy.check_compliance(
        extract_plans(resources), extract_runs(resources), threshold
    )


def current_plans(spark: SparkSession, source: str) -> DataFrame:
    """Find each preview's latest plan and check whether it has expired or been invalidated by a newer commit."""
    resources, pushes = read_tables(spark, source, "test_resources", "pr_pushes")
    return policy.get_latest_plans(extract_plans(resources), pushes)


def skipped_suite_savings(
    spark: SparkSession, source: str, threshold: int = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Report which suites accepted plans skipped for each preview, why, and how much test time that saved."""
    resources = read_table(spark, source, "test_resources")
    return policy.compute_savings(
        extract_plans(resources), extract_runs(resources), threshold
    )


def plan_comments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    threshold: int = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Build a pull request comment explaining each preview's latest test plan and upsert it into ``plan_comments``."""
    comments = policy.build_plan_comments(
        extract_plans(read_table(spark, source, "test_resources")), threshold
    )
    return upsert(
        comments,
        resolve_output_folder(spark, output) / "plan_comments",
        ["preview"],
        version=policy.PLAN_ORDER,
    )


def strategy_resolution(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Resolve which suites each deployment runs. ``strategy_decisions`` also records rejections and fallbacks."""
    updates, resources = read_tables(spark, source, "preview_updates", "test_resources")
    decisions = policy.resolve_strategies(updates, extract_plans(resources))
    stored = upsert(
        decisions,
        resolve_output_folder(spark, output) / "strategy_decisions",
        ["deployment_id"],
    )
    return stored.drop("plan_name", "reason")


def selection_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest the file-type rules on past runs to measure the time they would save and the failures they would miss."""
    resources, pushes = read_tables(spark, source, "test_resources", "pr_pushes")
    return selection.backtest(extract_runs(resources), pushes)


def pattern_recent_failures(
    spark: SparkSession, source: str, previews: int = history.RECENT_PREVIEWS
) -> DataFrame:
    """Report, per file pattern and suite, whether the most recent pull requests that touched the pattern failed."""
    return history.recent_failures(
        read_table(spark, source, "reconcile_events"), previews
    )


def path_failure_history(spark: SparkSession, source: str) -> DataFrame:
    """Match each push's changed files to the earlier test outcomes recorded under the same path prefixes."""
    return history.path_history(
        *read_tables(spark, source, "pr_pushes", "reconcile_events")
    )


def plan_confidence_adjustment(
    spark: SparkSession, source: str, threshold: int = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Lower each plan's confidence for the suites that were flaky just before it was created."""
    resources, events = read_tables(spark, source, "test_resources", "reconcile_events")
    return history.adjust_confidence(
        extract_plans(resources), events, threshold=threshold
    )


def plan_pattern_confidence(
    spark: SparkSession, source: str, threshold: int = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Adjust each plan's confidence by the outcomes of the last three pull requests that touched its file patterns."""
    resources, events = read_tables(spark, source, "test_resources", "reconcile_events")
    return history.adjust_confidence_by_pattern(
        extract_plans(resources), events, threshold
    )
