"""Acceptance rules for test plans, and the fallbacks used when no plan is accepted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shipshelf.changes.pull_requests import PUSH_ORDER
from shipshelf.functions.arrays import first_where, select_fields, sorted_set
from shipshelf.functions.conditions import first_match, is_true, translate
from shipshelf.functions.text import (
    markdown_row,
    markdown_table,
    null_if_empty,
    or_blank,
)
from shipshelf.functions.times import micros_between
from shipshelf.operators.joins import lookup_join, union_by_name
from shipshelf.operators.ranking import last_per_group
from shipshelf.previews.updates import get_first_updates
from shipshelf.results.runs import SUITES, executed_suites, get_suite_executions

# Minimum confidence, in percent, for a plan to be accepted.
CONFIDENCE_THRESHOLD = 70
# Defaults for the test strategy settings that a deployment's spec leaves unset.
STRATEGY_DEFAULTS = {
    "mode": "FullSuite",
    "threshold": CONFIDENCE_THRESHOLD,
    "timeout_seconds": 60,
    "fallback": "Full",
}
# The suites that each fallback runs when planning times out; any other fallback runs all suites.
FALLBACK_SUITES = {"Skip": "", "Error": "", "Smoke": "smoke"}

ALL_SUITES = ",".join(sorted(SUITES))
PLAN_ORDER = ("created_at", "plan_name")


def extract_plans(resources: DataFrame) -> DataFrame:
    """Extract the test plans from exported resources, renaming ``name`` to ``plan_name``."""
    return resources.filter(col("kind") == "TestPlan").select(
        col("name").alias("plan_name"),
        "preview",
        "correlation_id",
        "commit_sha",
        "created_at",
        "produced_by",
        "produced_at",
        "expires_at",
        "confidence",
        "must_run",
        "should_run",
        "can_skip",
        "rationale",
    )


def _suite_names(col_name: str) -> Column:
    return sorted_set(col(col_name).suite)


def _prune_to_suite_fields(plans: DataFrame) -> DataFrame:
    return plans.withColumns(
        {
            name: select_fields(name, "suite")
            for name in ("must_run", "should_run", "can_skip")
        }
    )


def _conflicting_suites() -> Column:
    return array_intersect(_suite_names("must_run"), _suite_names("can_skip"))


def _planned_suites() -> Column:
    return sort_array(array_union(_suite_names("must_run"), _suite_names("should_run")))


def _effective_suites() -> Column:
    """Return the suites to run given the plan's ``verdict``, or null while it is pending."""
    return translate(
        col("verdict"), {"Accepted": _planned_suites(), "Rejected": lit(sorted(SUITES))}
    )


def skipped_suites() -> Column:
    """Return the sorted suites that are in ``can_skip`` but not in ``should_run``."""
    return array_except(_suite_names("can_skip"), _suite_names("should_run"))


def _skip_reason(suite: Column) -> Column:
    return or_blank(
        first_where(col("can_skip"), lambda entry: entry.suite == suite).reason
    )


def _rejection_reason(has_conflict: Column, threshold: Column) -> Column:
    """Return the reason for rejecting a plan, or null if it passes validation."""
    confidence = coalesce("confidence", lit(0))
    low_confidence_reason = format_string(
        "confidence %d%% < threshold %d%%", confidence, threshold
    )
    return when(has_conflict, "conflict").when(
        confidence < threshold, low_confidence_reason
    )


def _with_verdict(plans: DataFrame, threshold: int) -> DataFrame:
    is_produced = col("produced_at").isNotNull()
    with_reason = plans.withColumn(
        "reason",
        when(
            is_produced,
            _rejection_reason(size(_conflicting_suites()) > 0, lit(threshold)),
        ),
    )
    verdict = first_match(
        {"Pending": ~is_produced, "Rejected": col("reason").isNotNull()},
        otherwise="Accepted",
    )
    return with_reason.withColumn("verdict", verdict)


def validate_plans(
    plans: DataFrame, threshold: int = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Accept each produced plan unless it has conflicting suites or low confidence. Rejected plans run all suites."""
    return _with_verdict(_prune_to_suite_fields(plans), threshold).select(
        "plan_name",
        "preview",
        "verdict",
        "reason",
        array_join(_conflicting_suites(), ",").alias("conflicts"),
        or_blank(array_join(_effective_suites(), ",")).alias("selected"),
    )


def check_compliance(
    plans: DataFrame, runs: DataFrame, threshold: int = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Compare each finished run with its plan's selection and list the ``missing`` and ``surplus`` suites."""
    selections = _with_verdict(_prune_to_suite_fields(plans), threshold).select(
        "plan_name", _effective_suites().alias("selected")
    )
    finished_runs = runs.dropna(subset=["finished_at"]).withColumn(
        "executed", executed_suites(col("results"))
    )
    missing = array_except("selected", "executed")
    surplus = array_except("executed", "selected")
    verdict_conditions = {
        "no_plan": missing.isNull(),
        "incomplete": size(missing) > 0,
        "exceeded": size(surplus) > 0,
    }
    return lookup_join(finished_runs, selections, ["plan_name"]).select(
        "run_name",
        "preview",
        "plan_name",
        missing.alias("missing"),
        surplus.alias("surplus"),
        first_match(verdict_conditions, otherwise="followed").alias("verdict"),
    )


def get_latest_plans(plans: DataFrame, pushes: DataFrame) -> DataFrame:
    """Return each preview's latest plan and whether it is stale, pending, expired or current as of the last push."""
    latest_plans = plans.groupBy("preview").agg(
        F.max(struct(*PLAN_ORDER, "commit_sha", "produced_at", "expires_at")).alias(
            "plan"
        ),
        (count("*") - 1).alias("older_plans"),
    )
    latest_pushes = last_per_group(
        pushes.select("preview", "head_sha", *PUSH_ORDER), ["preview"], PUSH_ORDER
    )
    state_conditions = {
        "Stale": col("plan.commit_sha") != col("head_sha"),
        "Pending": col("plan.produced_at").isNull(),
        "Expired": col("plan.expires_at") < pushes.agg(F.max("pushed_at")).scalar(),
    }
    return latest_plans.join(latest_pushes, "preview", "left").select(
        "preview",
        "plan.plan_name",
        "plan.commit_sha",
        "head_sha",
        "older_plans",
        first_match(state_conditions, otherwise="Current").alias("state"),
    )


def compute_savings(
    plans: DataFrame, runs: DataFrame, threshold: int = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Count accepted plans' skips by preview, suite and reason, and estimate the time saved from mean suite durations."""
    accepted_plans = _with_verdict(plans, threshold).filter(
        col("verdict") == "Accepted"
    )
    skip_counts = (
        accepted_plans.select(
            "preview", "can_skip", explode(skipped_suites()).alias("suite")
        )
        .groupBy("preview", "suite", _skip_reason(col("suite")).alias("reason"))
        .agg(count("*").alias("skips"))
    )
    mean_durations = (
        get_suite_executions(runs)
        .groupBy("suite")
        .agg(avg("executed_seconds").alias("mean_seconds"))
    )
    return lookup_join(skip_counts, mean_durations, ["suite"]).select(
        "preview",
        "suite",
        "reason",
        "skips",
        (col("skips") * col("mean_seconds")).alias("saved_seconds"),
    )


def build_plan_comments(
    plans: DataFrame, threshold: int = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Build a Markdown ``comment_body`` for each preview's latest plan, explaining its skipped suites or its verdict."""
    skip_rows = transform(
        skipped_suites(), lambda suite: markdown_row(suite, _skip_reason(suite))
    )
    skip_table = when(
        size(skip_rows) > 0, markdown_table(["Skipped suite", "Reason"], skip_rows)
    )
    verdict_messages = {
        "Accepted": coalesce(skip_table, lit("The plan names no suite to skip.")),
        "Rejected": format_string(
            "All suites run, since the plan was rejected: %s.", "reason"
        ),
        "Pending": "The plan has not been made yet.",
    }
    body = concat_ws(
        "\n\n",
        lit("### Test strategy"),
        regexp_replace(null_if_empty(col("rationale")), "(?m)^", "> "),
        concat(lit("Confidence: **"), "confidence", lit("%**")),
        translate(col("verdict"), verdict_messages),
    )
    latest_plans = _with_verdict(
        last_per_group(plans, ["preview"], PLAN_ORDER), threshold
    )
    return latest_plans.select(
        "preview", *PLAN_ORDER, "verdict", body.alias("comment_body")
    )


def resolve_strategies(updates: DataFrame, plans: DataFrame) -> DataFrame:
    """Resolve each deployment's ``suites``, the ``source`` of that decision, and any ``reason`` for not using a plan.

    Manual mode uses the named plan without validation. Auto mode uses the cycle's latest plan if it was produced
    within the timeout and is accepted. Any other mode runs all suites.
    """
    mode, fallback = col("mode"), col("fallback")
    latency_micros = micros_between(col("created_at"), col("produced_at"))
    timed_out = (mode == "Auto") & ~is_true(
        latency_micros <= col("timeout_seconds").cast("bigint") * 1_000_000
    )
    plan_missing = (mode == "Manual") & col("plan_name").isNull()
    rejection_reason = when(
        mode == "Auto", _rejection_reason(col("has_conflict"), col("threshold"))
    )
    source_conditions = {
        "Error": plan_missing | (timed_out & (fallback == "Error")),
        "Manual": mode == "Manual",
        "Timeout": timed_out,
        "Rejected": rejection_reason.isNotNull(),
        "Agent": mode == "Auto",
    }
    suites = (
        when(plan_missing, "")
        .when(timed_out, translate(fallback, FALLBACK_SUITES))
        .when(col("source").isin("Manual", "Agent"), col("chosen"))
    )
    reason = (
        when(
            plan_missing,
            format_string("there is no plan '%s'", or_blank(col("wanted"))),
        )
        .when(
            timed_out,
            format_string(
                "no plan within %d seconds, fallback %s", "timeout_seconds", "fallback"
            ),
        )
        .otherwise(rejection_reason)
    )
    deployments = _deployments_with_plans(updates, plans)
    return deployments.withColumn(
        "source", first_match(source_conditions, otherwise="FullSuite")
    ).select(
        "deployment_id",
        "preview",
        "source",
        coalesce(suites, lit(ALL_SUITES)).alias("suites"),
        "plan_name",
        reason.alias("reason"),
    )


def _deployments_with_plans(updates: DataFrame, plans: DataFrame) -> DataFrame:
    """Apply strategy defaults to each deployment and look up its plan, using a single join for both modes."""
    strategy = col("strategy")
    settings = {
        name: coalesce(strategy[name], lit(default))
        for name, default in STRATEGY_DEFAULTS.items()
    }
    deployments = get_first_updates(
        updates, "preview", "correlation_id", "spec.strategy"
    ).withColumns(settings)
    join_key = translate(
        col("mode"), {"Manual": strategy.manual_plan, "Auto": col("correlation_id")}
    )
    plan_summaries = _prune_to_suite_fields(plans).select(
        *PLAN_ORDER,
        "correlation_id",
        "produced_at",
        "confidence",
        (size(_conflicting_suites()) > 0).alias("has_conflict"),
        array_join(_planned_suites(), ",").alias("chosen"),
    )
    by_name = plan_summaries.withColumns(
        {"mode": lit("Manual"), "wanted": col("plan_name")}
    )
    by_cycle = last_per_group(
        plan_summaries, ["correlation_id"], PLAN_ORDER
    ).withColumns({"mode": lit("Auto"), "wanted": col("correlation_id")})
    plan_lookup = union_by_name([by_name, by_cycle]).drop("correlation_id")
    return lookup_join(
        deployments.withColumn("wanted", join_key), plan_lookup, ["mode", "wanted"]
    )
