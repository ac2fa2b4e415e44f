"""Status and feedback latency per push, derived from environments, test plans, runs and failure reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shipshelf.changes.pull_requests import head_branch
from shipshelf.functions.conditions import first_match
from shipshelf.functions.times import seconds_between
from shipshelf.operators.joins import lookup_join, union_by_name
from shipshelf.operators.ranking import last_per_group
from shipshelf.previews.lifecycle import get_live_environments
from shipshelf.previews.updates import UPDATE_ORDER
from shipshelf.results.runs import FAILED, count_with_status, summarize_runs


def build_status_board(
    updates: DataFrame, pushes: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each live environment with its pull request, URL, expiry and the status of its cycle's latest test run."""
    pull_requests = pushes.select(
        "deployment_id", "pr_number", head_branch(col("pr_json")).alias("branch")
    )
    run_summaries = (
        summarize_runs(runs, "correlation_id", "created_at")
        .withColumnRenamed("phase", "test_phase")
        .drop("preview")
    )
    latest_runs = last_per_group(
        run_summaries, ["correlation_id"], ["created_at", "run_name"]
    )
    environments = get_live_environments(updates).join(
        pull_requests, "deployment_id", "left"
    )
    return lookup_join(environments, latest_runs, ["correlation_id"]).select(
        "deployment_id",
        "preview",
        "pr_number",
        "branch",
        "phase",
        "url",
        "resource_tier",
        "expires_at",
        "run_name",
        "test_phase",
        "passed",
        "failed",
    )


def compute_feedback_times(
    pushes: DataFrame, updates: DataFrame, resources: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compute each push's verdict and the latency to its environment, test plan, test results and failure report."""
    environments = updates.groupBy("deployment_id").agg(
        F.min(struct(*UPDATE_ORDER, "correlation_id")).correlation_id.alias(
            "correlation_id"
        ),
        F.min(when(col("phase") == "Running", col("observed_at"))).alias("running_at"),
    )
    run = struct(
        "created_at",
        "name",
        "finished_at",
        count_with_status(col("results"), FAILED).alias("failed"),
    )
    milestones = [
        resources.select(
            "correlation_id",
            when(col("kind") == "TestPlan", col("produced_at")).alias("planned_at"),
            when(col("kind") == "TestRun", run).alias("run"),
        ),
        reports.select("correlation_id", "detected_at"),
    ]
    cycles = (
        union_by_name(milestones)
        .groupBy("correlation_id")
        .agg(
            F.max("planned_at").alias("planned_at"),
            F.max("run").alias("run"),
            F.min("detected_at").alias("reported_at"),
        )
    )
    latency_end_cols = {
        "running_seconds": "running_at",
        "plan_seconds": "planned_at",
        "tested_seconds": "run.finished_at",
        "report_seconds": "reported_at",
    }
    verdict_conditions = {
        "failed": col("reported_at").isNotNull() | (col("run.failed") > 0),
        "untested": col("run").isNull(),
        "unfinished": col("run.finished_at").isNull(),
    }
    return lookup_join(
        pushes.join(environments, "deployment_id", "left"), cycles, ["correlation_id"]
    ).select(
        "deployment_id",
        "preview",
        *[
            seconds_between(col("pushed_at"), col(end_col)).alias(metric)
            for metric, end_col in latency_end_cols.items()
        ],
        coalesce("run.failed", lit(0)).cast("bigint").alias("failed_tests"),
        first_match(verdict_conditions, otherwise="passed").alias("verdict"),
    )
