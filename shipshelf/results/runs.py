"""Transformations and metrics for test runs. Each run has a results array in which a retried test appears twice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from shipshelf.functions.arrays import (
    count_where,
    last_element,
    length,
    explode_with_position,
    select_fields,
    sorted_set,
)
from shipshelf.functions.conditions import first_match
from shipshelf.functions.text import or_blank
from shipshelf.functions.times import seconds_between
from shipshelf.operators.ordered import count_before, last_before, scan

# Test suites in execution order.
SUITES = ("smoke", "migration", "contract", "regression", "e2e")

# Test result statuses.
SUCCEEDED = "Succeeded"
FAILED = "Failed"
SKIPPED = "Skipped"
PENDING = "Pending"


def extract_runs(resources: DataFrame) -> DataFrame:
    """Select the test runs from exported resources, renaming ``name`` to ``run_name``."""
    return resources.filter(col("kind") == "TestRun").select(
        col("name").alias("run_name"),
        "preview",
        "correlation_id",
        "commit_sha",
        "created_at",
        "plan_name",
        "finished_at",
        "results",
        "contract_json",
    )


def count_with_status(results: Column, status: str) -> Column:
    """Count a run's ``results`` with the given ``status``."""
    return count_where(results.status, lambda result_status: result_status == status)


def was_executed(status: Column) -> Column:
    """Return whether the test ran to completion, i.e. succeeded or failed."""
    return status.isin(SUCCEEDED, FAILED)


def executed_suites(results: Column) -> Column:
    """Return the sorted, distinct suites with at least one completed test."""
    return sorted_set(
        F.filter(results, lambda result: was_executed(result.status)).suite
    )


def get_suite_executions(runs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per run and executed ``suite``, passing through the run's ``keep_cols``.

    ``failed`` is true if any test in the suite failed. ``seconds`` is the total duration of all its results, while
    ``executed_seconds`` covers only completed tests. Each run is a single row, so no shuffle is needed.
    """
    pruned = runs.select(
        *keep_cols,
        select_fields("results", "suite", "status", "duration_seconds").alias(
            "results"
        ),
    )
    suites = pruned.withColumn("suite", explode(executed_suites(col("results"))))
    suite_results = suites.select(
        *keep_cols,
        "suite",
        F.filter("results", lambda r: r.suite == col("suite")).alias("own"),
    )
    return suite_results.select(
        *keep_cols,
        "suite",
        (count_with_status(col("own"), FAILED) > 0).alias("failed"),
        _total_seconds(col("own")).alias("seconds"),
        _total_seconds(F.filter("own", lambda r: was_executed(r.status))).alias(
            "executed_seconds"
        ),
    )


def explode_results(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per result, labelled 'suite: name'."""
    exploded = explode_with_position(
        runs, "results", "result", "run_name", "preview", "commit_sha", "created_at"
    )
    suite = col("result.suite")
    name = col("result.name")
    return exploded.select(
        "run_name",
        "position",
        "preview",
        "commit_sha",
        col("created_at").alias("started_at"),
        suite.alias("suite"),
        name.alias("test_name"),
        "result.status",
        "result.duration_seconds",
        concat(or_blank(suite), lit(": "), or_blank(name)).alias("label"),
    )


def summarize_runs(runs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each run's phase, result counts by status, slowest test (the last one on ties) and ``keep_cols``."""
    results = col("results")
    runs_with_counts = runs.withColumns(
        {
            "passed": count_with_status(results, SUCCEEDED),
            "failed": count_with_status(results, FAILED),
            "skipped": count_with_status(results, SKIPPED),
            "slowest_seconds": array_max(results.duration_seconds),
        }
    ).withColumn(
        "unfinished", length(results) - col("passed") - col("failed") - col("skipped")
    )
    phase_rules = {
        PENDING: count_with_status(results, PENDING) == length(results),
        "Running": col("unfinished") > 0,
        SUCCEEDED: col("failed") == 0,
        FAILED: col("passed") == 0,
    }
    slowest = last_element(
        F.filter(
            results, lambda result: result.duration_seconds == col("slowest_seconds")
        )
    )
    return runs_with_counts.select(
        "run_name",
        "preview",
        *keep_cols,
        first_match(phase_rules, otherwise="PartiallyFailed").alias("phase"),
        "passed",
        "failed",
        "skipped",
        "unfinished",
        slowest["suite"].alias("slowest_suite"),
        slowest["name"].alias("slowest_name"),
        "slowest_seconds",
    )


def count_test_failures(runs: DataFrame) -> DataFrame:
    """Return each failing test's failure count, number of affected runs and previews, and latest failure time."""
    per_preview = (
        explode_results(runs)
        .filter(col("status") == FAILED)
        .groupBy("label", "preview")
        .agg(
            count("*").alias("failures"),
            count_distinct("run_name").alias("runs"),
            F.max("started_at").alias("last_failed_at"),
        )
    )
    return per_preview.groupBy("label").agg(
        F.sum("failures").alias("failures"),
        F.sum("runs").alias("runs"),
        count("*").alias("previews"),
        F.max("last_failed_at").alias("last_failed_at"),
    )


def compute_pass_rates(runs: DataFrame) -> DataFrame:
    """Compute the percentage of results that succeeded per run and suite, per suite, and overall."""
    results = runs.select(
        "run_name", inline(select_fields("results", "suite", "status"))
    ).fillna("", ["suite"])
    totals = results.rollup("suite", "run_name").agg(
        count("*").alias("total"), count_if(col("status") == SUCCEEDED).alias("passed")
    )
    scope = first_match(
        {"all": col("suite").isNull(), "suite": col("run_name").isNull()},
        otherwise="run",
    )
    pass_rate = col("passed") / col("total") * 100
    return totals.select(
        scope.alias("scope"),
        "run_name",
        "suite",
        "total",
        "passed",
        pass_rate.alias("pass_rate"),
    )


def classify_test_reliability(runs: DataFrame) -> DataFrame:
    """Classify each test's reliability. A test is flaky if it both passed and failed on the same commit.

    ``flips`` counts the status changes between consecutive executions within a preview.
    """
    test_keys = ["suite", "name"]
    order_cols = ["started_at", "run_name", "position"]
    is_failure = col("bad")
    executions = (
        explode_results(runs)
        .filter(was_executed(col("status")))
        .withColumnRenamed("test_name", "name")
        .dropna(subset=test_keys)
        .select(
            *test_keys,
            "preview",
            "commit_sha",
            *order_cols,
            (col("status") == FAILED).alias("bad"),
        )
    )
    history = scan(
        executions, [*test_keys, "preview"], order_cols, was_bad=last_before(is_failure)
    )
    per_commit = history.groupBy(*test_keys, "commit_sha").agg(
        count_if(~is_failure).alias("passed"),
        count_if(is_failure).alias("failed"),
        count_if(is_failure != col("was_bad")).alias("flips"),
    )
    passed, failed = col("passed"), col("failed")
    per_test = per_commit.groupBy(*test_keys).agg(
        F.sum(passed).alias("passed"),
        F.sum(failed).alias("failed"),
        count_if(col("commit_sha").isNotNull() & (passed > 0) & (failed > 0)).alias(
            "mixed_commits"
        ),
        F.sum("flips").alias("flips"),
    )
    verdict_rules = {
        "stable": failed == 0,
        "always_fails": passed == 0,
        "flaky": col("mixed_commits") > 0,
    }
    return per_test.withColumn(
        "verdict", first_match(verdict_rules, otherwise="commit_dependent")
    )


def _total_seconds(results: Column) -> Column:
    durations = array_compact(results.duration_seconds)
    return aggregate(
        durations, lit(0).cast("bigint"), lambda total, seconds: total + seconds
    )


def find_breakage_episodes(runs: DataFrame) -> DataFrame:
    """Find streaks of consecutive failures per preview and suite, with the passing executions before and after.

    This is a gaps-and-islands grouping: an episode's failures and the pass that ends it share the same count of
    preceding passes.
    """
    order_cols = ["created_at", "run_name"]
    failed = col("failed")
    executions = scan(
        get_suite_executions(runs, "preview", "commit_sha", *order_cols).drop(
            "seconds", "executed_seconds"
        ),
        ["preview", "suite"],
        order_cols,
        episode=count_before(~failed),
        last_good=last_before(when(~failed, struct("commit_sha"))),
    )
    run_struct = struct(*order_cols, "commit_sha", "last_good")
    episodes = executions.groupBy("preview", "suite", "episode").agg(
        count_if(failed).alias("red_runs"),
        F.min(when(failed, run_struct)).alias("broken"),
        F.min(when(~failed, run_struct)).alias("fixed"),
    )
    return episodes.filter(col("red_runs") > 0).select(
        "preview",
        "suite",
        col("broken.run_name").alias("broken_run"),
        col("broken.commit_sha").alias("broken_commit"),
        col("broken.created_at").alias("broken_at"),
        "red_runs",
        col("broken.last_good.commit_sha").alias("last_good_commit"),
        col("fixed.run_name").alias("fixed_run"),
        col("fixed.commit_sha").alias("fixed_commit"),
        seconds_between(col("broken.created_at"), col("fixed.created_at")).alias(
            "repair_seconds"
        ),
    )
