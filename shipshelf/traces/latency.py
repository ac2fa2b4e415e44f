"""Latency analysis of traced requests."""

from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    get,
    inline,
    lit,
    pandas_udf,
    percentile_approx,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from shipshelf.functions.arrays import explode_with_position, select_fields, or_empty
from shipshelf.functions.conditions import all_of
from shipshelf.functions.text import contains_any_term
from shipshelf.functions.times import to_micros
from shipshelf.operators.joins import union_by_name
from shipshelf.operators.ordered import count_before, last_before, scan_in_slices
from shipshelf.results.logs import LINE_KEY
from shipshelf.traces.browse import UNKNOWN
from shipshelf.traces.tags import origin_tag

QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

SLOW = timedelta(seconds=5)
TIMEOUT_DELAY = timedelta(seconds=30)
TIMEOUT_TERMS = ("timeout", "timed out")

# Event types on a preview's timeline, in tie-breaking order for equal timestamps.
_OPENS, _TIMEOUT, _CLOSES = range(3)


def compute_percentiles(traces: DataFrame) -> DataFrame:
    """Return the span count, approximate duration percentiles and maximum duration for each operation."""
    percentiles = percentile_approx(
        "duration_us", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        traces.select(inline(select_fields("spans", "operation", "duration_us")))
        .dropna(subset=["duration_us"])
        .groupBy(coalesce("operation", lit(UNKNOWN)).alias("operation"))
        .agg(
            count("*").alias("spans"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("duration_us").alias("max_us"),
        )
    )


def find_critical_paths(traces: DataFrame) -> DataFrame:
    """Return the spans on each trace's critical path, with their self time (duration minus that of the next span).

    The path begins at the earliest root span and always follows the child that ends last. Ties are broken by the
    smallest span ID, and duplicate span IDs keep the first occurrence.
    """
    paths = (
        traces.select("trace_id", timed_spans().alias("spans"))
        .withColumn("indexes", critical_path_indexes(col("spans")))
        .select(
            "trace_id",
            transform("indexes", lambda index: get("spans", index)).alias("path"),
        )
    )

    def build_path_entry(span: Column, depth: Column) -> Column:
        self_time_us = span.duration_us - coalesce(
            get("path", depth + 1).duration_us, lit(0)
        )
        span_fields = [
            span[field].alias(field)
            for field in ("span_id", "operation", "duration_us")
        ]
        return struct(depth.alias("depth"), *span_fields, self_time_us.alias("own_us"))

    return paths.select("trace_id", inline(transform("path", build_path_entry)))


def timed_spans(*extra_fields: str) -> Column:
    """Return the spans with a non-null ID, start and duration, including parent ID, operation and ``extra_fields``."""
    required = ["span_id", "start_us", "duration_us"]
    spans = select_fields("spans", *required, "parent_id", "operation", *extra_fields)
    return or_empty(
        F.filter(
            spans, lambda span: all_of(span[field].isNotNull() for field in required)
        )
    )


def critical_path_indexes(spans: Column) -> Column:
    """Return the indexes in ``spans`` of the spans on the critical path.

    Uses a pandas UDF because Spark's array functions have no hash lookup and would be quadratic in the span count.
    """

    def find_path(span_ids, parent_ids, starts, durations) -> list[int]:
        index_by_id = {}
        for index, span_id in enumerate(span_ids):
            index_by_id.setdefault(span_id, index)
        successors = {}
        for span_id, index in index_by_id.items():
            parent_id = parent_ids[index] if parent_ids[index] in index_by_id else None
            start = int(starts[index])
            sort_key = (
                start if parent_id is None else -start - int(durations[index]),
                span_id,
            )
            successors[parent_id] = min(successors.get(parent_id, sort_key), sort_key)
        path, current_id = [], None
        while current_id in successors:
            _, current_id = successors[current_id]
            path.append(index_by_id[current_id])
        return path

    @pandas_udf("array<int>")
    def find_paths(
        span_ids: pd.Series,
        parent_ids: pd.Series,
        starts: pd.Series,
        durations: pd.Series,
    ) -> pd.Series:
        return pd.Series(
            list(map(find_path, span_ids, parent_ids, starts, durations)), dtype=object
        )

    return find_paths(spans.span_id, spans.parent_id, spans.start_us, spans.duration_us)


def find_slow_spans_with_timeouts(
    traces: DataFrame,
    log_lines: DataFrame,
    slow_threshold: timedelta = SLOW,
    delay: timedelta = TIMEOUT_DELAY,
) -> DataFrame:
    """Return the slow spans whose preview logged a timeout during the span or up to ``delay`` after it.

    Avoids a range join, since a busy preview may have many overlapping spans and log lines. Instead, span boundaries
    and timeouts are unioned into one timeline, and a running timeout count is differenced between the two boundaries.
    """
    slow_traces = traces.where(
        array_max("spans.duration_us") >= to_micros(slow_threshold)
    ).select(
        "trace_id",
        origin_tag(col("processes"), "preview").alias("preview"),
        select_fields("spans", "operation", "start_us", "duration_us").alias("spans"),
    )
    slow_spans = (
        explode_with_position(slow_traces, "spans", "span", "trace_id", "preview")
        .select("trace_id", "position", "preview", "span.*")
        .where(col("duration_us") >= to_micros(slow_threshold))
        .dropna(subset=["preview", "start_us"])
    )
    span_columns = ["trace_id", "position", "preview", "operation", "duration_us"]
    start = col("start_us")
    event_type = col("mark")
    boundaries = create_map(
        lit(_OPENS), start, lit(_CLOSES), start + col("duration_us") + to_micros(delay)
    )
    timeouts = (
        log_lines.where(contains_any_term(col("line"), TIMEOUT_TERMS))
        .select(
            *LINE_KEY,
            "preview",
            lit(_TIMEOUT).alias("mark"),
            unix_micros("logged_at").alias("at"),
        )
        .distinct()
        .drop(*LINE_KEY)
    )
    timeline = scan_in_slices(
        union_by_name(
            [
                slow_spans.select(
                    *span_columns, explode(boundaries).alias("mark", "at")
                ),
                timeouts,
            ]
        ),
        ["preview"],
        [desc("at"), desc("mark")],
        later_timeouts=count_before(event_type == _TIMEOUT),
        next_timeout=last_before(when(event_type == _TIMEOUT, col("at"))),
    )
    return (
        timeline.where(event_type != _TIMEOUT)
        .groupBy(*span_columns)
        .agg(
            (F.max("later_timeouts") - F.min("later_timeouts")).alias("timeout_lines"),
            timestamp_micros(F.min("next_timeout")).alias("first_logged_at"),
        )
        .where(col("timeout_lines") > 0)
    )
