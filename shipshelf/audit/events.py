"""Timelines, durations and failure counts computed from audit events, which may be late or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from shipshelf.functions.times import seconds_between, utc_day
from shipshelf.operators.joins import union_by_name
from shipshelf.operators.ordered import count_before, last_before, scan
from shipshelf.operators.ranking import top_n_per_group
from shipshelf.results.runs import FAILED, SUCCEEDED, count_with_status

STARTED = "TestStarted"
FINISHED = "TestFinished"
ERROR = "Error"

EVENT_ORDER = ("occurred_at", "event_id")
RECENT_EVENTS_LIMIT = 20
# A suite is flaky if its failure rate exceeds this threshold.
FLAKINESS_THRESHOLD = 0.3
DAYS_PER_WEEK = 7
# Theta sketches of this size are exact up to 2 ** 14 distinct previews, with a standard error of 0.8% above that.
_SKETCH_BITS = 14


def is_unsuccessful() -> Column:
    """Return a predicate for events whose ``outcome`` is anything other than success, including null."""
    return ~col("outcome").eqNullSafe(SUCCEEDED)


def is_suite_finish() -> Column:
    """Return a predicate for finish events with a non-null ``test_suite``."""
    return (col("type") == FINISHED) & col("test_suite").isNotNull()


def newest_first() -> list[Column]:
    """Return the sort expressions for reverse chronological order."""
    return [desc(column) for column in EVENT_ORDER]


def find(
    events: DataFrame,
    preview: str | None = None,
    event_type: str | None = None,
    suite: str | None = None,
    correlation_id: str | None = None,
) -> DataFrame:
    """Return the events that match all the given filters. Filters set to None are ignored."""
    filters = {
        "preview": preview,
        "type": event_type,
        "test_suite": suite,
        "correlation_id": correlation_id,
    }
    for column, value in filters.items():
        if value is not None:
            events = events.filter(col(column) == value)
    return events


def build_timeline(distinct_events: DataFrame) -> DataFrame:
    """Number each preview's events chronologically and add the seconds elapsed since the previous event."""
    detail_cols = ["type", "test_suite", "outcome", "correlation_id"]
    ordered_events = scan(
        distinct_events.select("preview", *EVENT_ORDER, *detail_cols),
        ["preview"],
        EVENT_ORDER,
        earlier=count_before(),
        previous_at=last_before(col("occurred_at")),
    )
    position = (col("earlier") + 1).alias("position")
    gap_seconds = seconds_between(col("previous_at"), col("occurred_at")).alias(
        "gap_seconds"
    )
    return ordered_events.select(
        "event_id", "preview", position, "occurred_at", gap_seconds, *detail_cols
    )


def get_recent_events(events: DataFrame, limit: int = RECENT_EVENTS_LIMIT) -> DataFrame:
    """Return the latest ``limit`` distinct events per preview. Position 1 is the most recent."""
    distinct_events = events.select(
        "preview", *EVENT_ORDER, "type", "test_suite", "outcome"
    ).distinct()
    return top_n_per_group(distinct_events, ["preview"], newest_first(), limit)


def compute_flakiness(events: DataFrame, keys: list[str]) -> DataFrame:
    """Compute pass/fail counts, failure rate and a flaky flag per ``keys`` and suite. Expects deduplicated ``events``."""
    fail_rate = col("failed") / (col("passed") + col("failed"))
    return (
        events.filter(is_suite_finish())
        .groupBy(*keys, col("test_suite").alias("suite"))
        .agg(
            count_if(~is_unsuccessful()).alias("passed"),
            count_if(is_unsuccessful()).alias("failed"),
        )
        .withColumns({"fail_rate": fail_rate, "flaky": fail_rate > FLAKINESS_THRESHOLD})
    )


def count_errors(events: DataFrame) -> DataFrame:
    """Count errors and affected reconcile cycles per preview and outcome, with first and last occurrence times."""
    return (
        find(events, event_type=ERROR)
        .select(
            "preview",
            coalesce("outcome", lit("Unknown")).alias("outcome"),
            "correlation_id",
            *EVENT_ORDER,
        )
        .distinct()
        .groupBy("preview", "outcome")
        .agg(
            count("*").alias("errors"),
            count_distinct("correlation_id").alias("cycles"),
            *_time_range_aggregates("occurred_at"),
            F.max(struct(*EVENT_ORDER)).event_id.alias("last_event_id"),
        )
    )


def find_previews_touching_path(events: DataFrame, path: str) -> DataFrame:
    """Count events and errors per preview, among events whose ``file_patterns`` contain an exact match for ``path``."""
    return (
        events.filter(array_contains("file_patterns", path))
        .select("preview", "type", *EVENT_ORDER)
        .distinct()
        .groupBy("preview")
        .agg(
            count("*").alias("events"),
            count_if(col("type") == ERROR).alias("errors"),
            *_time_range_aggregates("occurred_at"),
        )
    )


def pair_suite_events(events: DataFrame) -> DataFrame:
    """Pair each suite start with the finish that directly follows it in the same cycle, or with nulls if none does."""
    partition_cols = ["preview", "correlation_id", "test_suite"]
    suite_events = events.filter(col("type").isin(STARTED, FINISHED)).dropna(
        subset=partition_cols
    )
    events_with_next = scan(
        suite_events.select(*partition_cols, *EVENT_ORDER, "type", "outcome"),
        partition_cols,
        newest_first(),
        distinct=True,
        following=last_before(struct("type", "occurred_at", "outcome")),
    )
    finish_event = when(col("following.type") == FINISHED, col("following"))
    return events_with_next.filter(col("type") == STARTED).select(
        col("event_id").alias("start_event_id"),
        "preview",
        col("test_suite").alias("suite"),
        col("occurred_at").alias("started_at"),
        finish_event.occurred_at.alias("finished_at"),
        finish_event.outcome.alias("outcome"),
        seconds_between(col("occurred_at"), finish_event.occurred_at).alias(
            "duration_seconds"
        ),
    )


def estimate_failing_previews(events: DataFrame) -> DataFrame:
    """Estimate the number of distinct previews that failed each suite, per day and over a trailing 7-day window.

    Events are aggregated in a single pass into one theta sketch per day and suite. Weekly estimates union those sketches.
    """
    daily_sketches = (
        events.filter(is_suite_finish() & is_unsuccessful())
        .groupBy(
            utc_day(col("occurred_at")).alias("failed_on"),
            col("test_suite").alias("suite"),
        )
        .agg(theta_sketch_agg(xxhash64("preview"), _SKETCH_BITS).alias("previews"))
    )
    is_same_day = col("day") == col("failed_on")

    def estimate_distinct_count(sketches: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketches, _SKETCH_BITS))

    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1)))
        )
        .withColumn("day", date_add("failed_on", "age"))
        .groupBy("day", "suite")
        .agg(
            estimate_distinct_count(when(is_same_day, col("previews"))).alias(
                "previews_day"
            ),
            estimate_distinct_count(col("previews")).alias("previews_week"),
        )
        .filter(col("previews_day") > 0)
    )


def cycles(resources: DataFrame, events: DataFrame, reports: DataFrame) -> DataFrame:
    """Count the plans, runs, events and failure reports of each reconcile cycle.

    The three inputs are unioned and aggregated once, which avoids counts inflated by join fan-out.
    """
    is_run = col("kind") == "TestRun"
    distinct_events = events.select("correlation_id", "type", *EVENT_ORDER).distinct()
    metric_dfs = [
        resources.select(
            "correlation_id",
            col("created_at").alias("at"),
            (col("kind") == "TestPlan").alias("plans"),
            is_run.alias("runs"),
            when(is_run, count_with_status(col("results"), FAILED)).alias(
                "failed_tests"
            ),
        ),
        distinct_events.select(
            "correlation_id",
            col("occurred_at").alias("at"),
            lit(1).alias("events"),
            (col("type") == ERROR).alias("errors"),
        ),
        reports.select(
            "correlation_id", col("detected_at").alias("at"), lit(1).alias("reports")
        ),
    ]
    count_cols = ["plans", "runs", "failed_tests", "events", "errors", "reports"]
    totals = [
        coalesce(F.sum(col(name).cast("int")), lit(0)).alias(name)
        for name in count_cols
    ]
    return (
        union_by_name(metric_dfs)
        .dropna(subset=["correlation_id"])
        .groupBy("correlation_id")
        .agg(*totals, *_time_range_aggregates("at"))
    )


def _time_range_aggregates(time_col: str) -> list[Column]:
    return [F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at")]
