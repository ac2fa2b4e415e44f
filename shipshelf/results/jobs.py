"""Test result jobs. Each reads its tables from the ``source`` folder and writes any output under ``output``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shipshelf.functions.times import utc_day
from shipshelf.operators.concurrent import run_concurrently
from shipshelf.plans.policy import extract_plans
from shipshelf.results import contract_tests, logs, resources, runs
from shipshelf.sources.folders import Folder, materialize, resolve_output_folder
from shipshelf.sources.raw_files import read_pod_logs, read_resource_lists
from shipshelf.sources.stored import StoredTable, upsert
from shipshelf.sources.tables import read_table


def _read_runs(spark: SparkSession, source: str) -> DataFrame:
    return runs.extract_runs(read_table(spark, source, "test_resources"))


def _store_checks(
    lines: DataFrame, folder: Folder, times_may_change: bool = False
) -> DataFrame:
    checks = logs.checks(lines).withColumn("day", utc_day(col("logged_at")))
    table = StoredTable(
        folder / "checks", checks.schema, logs.LINE_KEY, partition_by=["day", "suite"]
    )
    if times_may_change:
        checks = materialize(checks)
        existing_checks = table.read().join(
            checks.select("pod").distinct(), "pod", "left_semi"
        )
        checks = checks.join(existing_checks, table.keys, "left_anti")
    table.append_new(checks)
    # Empty partition values are read back as null. The suite is never null, so restore the empty string.
    return table.read().drop("day").fillna("", ["suite"])


def suite_log_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse test job logs in all runner formats into the ``checks`` table, partitioned by day and suite."""
    return _store_checks(
        read_table(spark, source, "log_lines"), resolve_output_folder(spark, output)
    )


def suite_log_file_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse plain text logs, one ``<preview>/<job>/<pod>.log`` per pod, into the ``checks`` table.

    Lines without a timestamp use the file's modification time, which changes as the file grows.
    """
    return _store_checks(
        read_pod_logs(spark, folder),
        resolve_output_folder(spark, output),
        times_may_change=True,
    )


def suite_totals_crosscheck(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each test job's parsed check counts with its reported totals to detect missing log lines."""
    return logs.reconcile_totals(read_table(spark, source, "log_lines"))


def suite_results_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Summarize the five suites per test cycle and upsert each preview's latest into ``results_comments`` as Markdown."""
    cycles = materialize(logs.summarize_cycles(read_table(spark, source, "log_lines")))
    comments_folder = resolve_output_folder(spark, output) / "results_comments"
    upsert(
        logs.results_comments(cycles),
        comments_folder,
        ["preview"],
        version=["started_at", "correlation_id"],
    )
    return cycles.drop("started_at")


def status_mismatch_tally(spark: SparkSession, source: str) -> DataFrame:
    """Count failed checks by expected and actual HTTP status."""
    return logs.count_status_mismatches(read_table(spark, source, "log_lines"))


def job_log_tails(
    spark: SparkSession, source: str, lines: int = logs.TAIL_LINES
) -> DataFrame:
    """Return the tail of each pod's log in line order, for troubleshooting."""
    return logs.get_log_tails(read_table(spark, source, "log_lines"), lines)


def frequent_error_signatures(
    spark: SparkSession, source: str, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent error signatures across all preview logs."""
    return logs.find_frequent_error_signatures(
        read_table(spark, source, "log_lines"), min_share
    )


def contract_result_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the verdict and step counts for each contract test result document.

    Individual steps are written to ``contract_steps`` and malformed documents to ``contract_quarantine``.
    """
    folder = resolve_output_folder(spark, output)
    results = materialize(contract_tests.parse_results(_read_runs(spark, source)))
    steps = contract_tests.explode_steps(results)
    StoredTable(folder / "contract_steps", steps.schema, ["run_name"]).replace_keys(
        steps, outdated=results
    )
    malformed = results.filter(col("verdict") == contract_tests.UNREADABLE).select(
        "run_name", "unreadable_json"
    )
    StoredTable(
        folder / "contract_quarantine", malformed.schema, ["run_name"]
    ).replace_keys(malformed, results)
    return contract_tests.count_steps_by_outcome(results)


def contract_operation_failures(spark: SparkSession, source: str) -> DataFrame:
    """Return the schema violation count and most frequent failure message for each API operation."""
    return contract_tests.summarize_operation_failures(
        contract_tests.parse_results(_read_runs(spark, source))
    )


def run_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Compute each test run's phase, result counts and slowest test."""
    return runs.summarize_runs(_read_runs(spark, source))


def failed_tests_tally(spark: SparkSession, source: str) -> DataFrame:
    """Count how often each test failed across all runs."""
    return runs.count_test_failures(_read_runs(spark, source))


def suite_pass_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute pass rates by suite for each run, across all runs, and overall."""
    return runs.compute_pass_rates(_read_runs(spark, source))


def flaky_tests(spark: SparkSession, source: str) -> DataFrame:
    """Classify tests as flaky, always failing, failing on specific commits or never failing."""
    return runs.classify_test_reliability(_read_runs(spark, source))


def results_by_status(
    spark: SparkSession, source: str, status: str = runs.FAILED
) -> DataFrame:
    """List individual test results with the given ``status`` across all runs, including their durations."""
    return runs.explode_results(_read_runs(spark, source)).filter(
        col("status") == status
    )


def resource_list_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load exported JSON resource lists into ``test_plans``, ``test_runs`` and the flattened ``test_results``.

    Resources exported more than once are deduplicated, keeping the most advanced state.
    """
    exported_resources = materialize(read_resource_lists(spark, folder))
    output_folder = resolve_output_folder(spark, output)
    load_tasks = [
        partial(
            resources.store_plans, extract_plans(exported_resources), output_folder
        ),
        partial(
            resources.store_runs, runs.extract_runs(exported_resources), output_folder
        ),
    ]
    _, results = run_concurrently(spark, load_tasks)
    return results


def suite_breakage_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Find the commits that broke and fixed each suite in each pull request, and the time to fix."""
    return runs.find_breakage_episodes(_read_runs(spark, source))
