"""Change risk and plan confidence adjustments based on historical test outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    explode,
    forall,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from shipshelf.audit.events import (
    ERROR,
    EVENT_ORDER,
    FINISHED,
    FLAKINESS_THRESHOLD,
    is_suite_finish,
    newest_first,
    is_unsuccessful,
)
from shipshelf.changes.diffs import changed_paths
from shipshelf.functions.arrays import count_where, sorted_set
from shipshelf.operators.joins import join_on_prefix, lookup_join, union_by_name
from shipshelf.operators.ordered import (
    ScanFn,
    count_before,
    apply_ordered,
    last_before,
    scan_in_slices,
)
from shipshelf.operators.ranking import last_per_group, top_n_per_group
from shipshelf.plans.policy import CONFIDENCE_THRESHOLD
from shipshelf.sources.folders import materialize

RECENT_PREVIEWS = 3
HISTORY_EVENTS = 10
# Adjustments to a plan's confidence, in percentage points.
FAILURE_PENALTY = 10
STABILITY_BONUS = 5


def _explode_patterns(events: DataFrame) -> DataFrame:
    return events.withColumn("pattern", explode(sorted_set(col("file_patterns")))).drop(
        "file_patterns"
    )


def recent_failures(
    events: DataFrame, num_previews: int = RECENT_PREVIEWS
) -> DataFrame:
    """Summarize the latest outcomes of the last ``num_previews`` previews for each file pattern and suite."""
    group_keys = ["pattern", "suite"]
    finish_events = events.filter(is_suite_finish()).select(
        "file_patterns",
        col("test_suite").alias("suite"),
        "preview",
        *EVENT_ORDER,
        is_unsuccessful().alias("failed"),
    )
    latest_outcomes = last_per_group(
        _explode_patterns(finish_events), [*group_keys, "preview"], EVENT_ORDER
    )
    delta = (
        when(col("failed_previews") > 0, -FAILURE_PENALTY)
        .when(col("recent_previews") == num_previews, STABILITY_BONUS)
        .otherwise(0)
    )
    return (
        top_n_per_group(latest_outcomes, group_keys, newest_first(), num_previews)
        .groupBy(*group_keys)
        .agg(
            F.count("*").cast("int").alias("recent_previews"),
            count_if("failed").cast("int").alias("failed_previews"),
            F.max("occurred_at").alias("last_seen_at"),
        )
        .withColumn("confidence_delta", delta)
    )


def path_history(pushes: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize the test outcomes before each push for every pattern that is a prefix of one of its changed paths.

    To avoid joining pushes to events, both are unioned into one timeline per pattern and scanned for running totals.
    """
    finish_events = events.filter(col("type") == FINISHED).select(
        "file_patterns",
        "event_id",
        col("occurred_at").alias("at"),
        is_unsuccessful().alias("failed"),
    )
    outcomes = materialize(_explode_patterns(finish_events.distinct()).drop("event_id"))
    paths = pushes.select(
        "deployment_id",
        "pushed_at",
        explode(array_distinct(changed_paths(col("numstat")))).alias("path"),
    )
    matches = (
        join_on_prefix(paths, "path", outcomes, "pattern")
        .groupBy("pattern", col("pushed_at").alias("at"), "deployment_id")
        .agg(F.count("*").alias("matching_paths"))
    )
    failed = col("failed")
    is_outcome = failed.isNotNull()
    timeline = scan_in_slices(
        union_by_name([outcomes, matches]),
        ["pattern"],
        ["at", is_outcome],
        earlier_runs=count_before(is_outcome),
        earlier_failures=count_before(failed),
        last_failure_at=last_before(when(failed, col("at"))),
    )
    return timeline.filter(~is_outcome & (col("earlier_runs") > 0)).select(
        "deployment_id",
        "pattern",
        "matching_paths",
        "earlier_runs",
        "earlier_failures",
        "last_failure_at",
    )


def adjust_confidence(
    plans: DataFrame,
    events: DataFrame,
    history_size: int = HISTORY_EVENTS,
    threshold: int = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Lower each plan's confidence for every suite that was flaky in its preview's preceding ``history_size`` events.

    Plans and events are unioned into one timeline per preview, and events are assigned round-robin to the
    ``history_size`` slots of a ring buffer. The latest event in each slot gives a plan its history without a join.
    """
    is_event = col("event_id").isNotNull()
    outcome = struct(
        when(is_suite_finish(), col("test_suite")).alias("suite"),
        is_unsuccessful().alias("failed"),
    )
    slots = {
        f"place_{slot}": last_before(
            when(col("earlier_events") % history_size == slot, col("outcome"))
        )
        for slot in range(history_size)
    }

    def with_history(timeline: DataFrame, scanner: ScanFn) -> DataFrame:
        numbered = scanner(timeline.distinct(), earlier_events=count_before(is_event))
        plan_cols = ["plan_name", "preview", "confidence"]
        return (
            scanner(numbered, **slots)
            .filter(~is_event)
            .select(*plan_cols, array(*slots).alias("history"))
        )

    def is_flaky(suite: Column) -> Column:
        failure_flags = F.filter("history", lambda event: event.suite == suite).failed
        return (
            count_where(failure_flags, lambda failed: failed) / size(failure_flags)
            > FLAKINESS_THRESHOLD
        )

    scored_plans = plans.dropna(subset=["confidence"]).select(
        "preview", col("created_at").alias("occurred_at"), "plan_name", "confidence"
    )
    timeline = union_by_name(
        [events.select("preview", *EVENT_ORDER, outcome.alias("outcome")), scored_plans]
    )
    penalized_confidence = col("confidence").cast("bigint") - FAILURE_PENALTY * col(
        "flaky_suites"
    )
    return (
        apply_ordered(
            timeline,
            ["preview"],
            ["occurred_at", asc_nulls_first("event_id")],
            with_history,
        )
        .withColumn(
            "flaky_suites", count_where(sorted_set(col("history.suite")), is_flaky)
        )
        .withColumn(
            "adjusted_confidence",
            least(greatest(penalized_confidence, lit(0)), lit(100)).cast("int"),
        )
        .withColumn("meets_threshold", col("adjusted_confidence") >= threshold)
        .drop("history")
    )


def adjust_confidence_by_pattern(
    plans: DataFrame, events: DataFrame, threshold: int = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Adjust each plan's confidence by the outcomes of the most recent previews that touched its cycle's file patterns.

    Plans and outcomes are unioned into one timeline per pattern, which avoids joining each plan to its history.
    """
    scored_plans = plans.dropna(subset=["confidence"])
    patterns = _explode_patterns(
        events.select("correlation_id", "file_patterns")
    ).distinct()
    # A plan has a null event ID, so it sorts before events with the same timestamp.
    plan_patterns = lookup_join(scored_plans, patterns, ["correlation_id"], "inner")
    plan_patterns = plan_patterns.select(
        "pattern", "plan_name", col("created_at").alias("occurred_at")
    )
    outcome = struct(
        "preview", ((col("type") == ERROR) | is_unsuccessful()).alias("failed")
    ).alias("own")
    terminal_events = events.filter(col("type").isin(FINISHED, ERROR))
    outcomes = _explode_patterns(
        terminal_events.select("file_patterns", *EVENT_ORDER, outcome)
    )
    failure_flags = array(
        *[col(f"recent_{rank}.failed") for rank in range(RECENT_PREVIEWS)]
    )
    count_exprs = {
        "patterns": F.count("*"),
        "failing_patterns": count_if(array_contains(failure_flags, True)),
        "stable_patterns": count_if(forall(failure_flags, lambda failed: ~failed)),
    }
    pattern_counts = (
        apply_ordered(
            union_by_name([plan_patterns, outcomes]),
            ["pattern"],
            EVENT_ORDER,
            _with_recent_previews,
        )
        .dropna(subset=["plan_name"])
        .groupBy("plan_name")
        .agg(*[count.cast("int").alias(name) for name, count in count_exprs.items()])
    )
    all_stable = col("stable_patterns") == col("patterns")
    delta = (
        when(col("failing_patterns") > 0, -FAILURE_PENALTY)
        .when(all_stable, STABILITY_BONUS)
        .otherwise(0)
    )
    adjusted = least(
        greatest(col("confidence").cast("bigint") + delta, lit(0)), lit(100)
    ).cast("int")
    return scored_plans.join(pattern_counts, "plan_name", "left").select(
        "plan_name",
        "preview",
        "confidence",
        *[coalesce(name, lit(0)).alias(name) for name in count_exprs],
        delta.alias("confidence_delta"),
        adjusted.alias("adjusted_confidence"),
        (adjusted >= threshold).alias("meets_threshold"),
    )


def _with_recent_previews(timeline: DataFrame, scanner: ScanFn) -> DataFrame:
    """Add ``recent_0``, ``recent_1``, etc.: the latest outcomes of the most recently seen previews before each row.

    The columns form a move-to-front list: an outcome moves its preview to rank 0 and shifts every preview that was
    ahead of it down by one rank.
    """
    incoming = col("own")
    for rank in range(RECENT_PREVIEWS):
        timeline = scanner(timeline, **{f"recent_{rank}": last_before(incoming)})
        previous = col(f"recent_{rank}")
        incoming = when(
            incoming.isNotNull() & (previous.preview != col("own.preview")), previous
        )
    return timeline
