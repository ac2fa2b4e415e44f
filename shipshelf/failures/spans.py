"""Collect trace spans as evidence for failure reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    concat_ws,
    exists,
    format_string,
    inline,
    lit,
    transform,
    unix_micros,
    url_encode,
    when,
)

from shipshelf.failures.capture import evidence_id
from shipshelf.functions.conditions import first_match
from shipshelf.functions.redaction import redact
from shipshelf.functions.times import to_micros
from shipshelf.operators.joins import broadcast_if_small, lookup_join
from shipshelf.traces.latency import SLOW, critical_path_indexes, timed_spans
from shipshelf.traces.tags import has_error_tag, origin_tag

LOOKBACK = timedelta(hours=1)
EVIDENCE_TYPE = "TraceSpan"


def collect_span_evidence(
    failures: DataFrame,
    traces: DataFrame,
    lookback: timedelta = LOOKBACK,
    slow_threshold: timedelta = SLOW,
) -> DataFrame:
    """Return the slow, failed or critical-path spans that started within ``lookback`` before each stored failure.

    Each span becomes an evidence item for the failure's report, labelled with the first matching ``reason``.
    Duplicate span ids within a trace are resolved by keeping the first occurrence.
    """

    def replace_tags_with_error_flag(span: Column) -> Column:
        return span.withField("raised", has_error_tag(span)).dropFields("tags")

    def is_in_lookback(span: Column) -> Column:
        return span.start_us.between(
            col("failed_us") - to_micros(lookback), col("failed_us")
        )

    def with_reason(span: Column, index: Column) -> Column:
        reasons = {
            "slow": span.duration_us >= to_micros(slow_threshold),
            "exception": span.raised,
            "critical_path": array_contains("path", index),
        }
        is_eligible = is_in_lookback(span) & (
            array_position("ids", span.span_id) == index + 1
        )
        return span.withField("reason", when(is_eligible, first_match(reasons)))

    failure_times = broadcast_if_small(
        failures.select(
            "report_name", "preview", unix_micros("occurred_at").alias("failed_us")
        )
    )
    preview = origin_tag(col("processes"), "preview")
    spans = transform(timed_spans("tags"), replace_tags_with_error_flag)
    preview_traces = traces.select(
        "trace_id", preview.alias("preview"), spans.alias("spans")
    )
    recent_traces = lookup_join(
        preview_traces, failure_times, ["preview"], "inner"
    ).filter(exists("spans", is_in_lookback))
    with_critical_path = recent_traces.withColumns(
        {"path": critical_path_indexes(col("spans")), "ids": col("spans.span_id")}
    )
    evidence_spans = F.filter(
        transform("spans", with_reason), lambda span: span.reason.isNotNull()
    )
    raw_message = concat_ws(
        " ",
        "reason",
        lit("span"),
        "operation",
        format_string("took %d us", "duration_us"),
    )
    content = {
        "type": lit(EVIDENCE_TYPE),
        "resource": concat_ws("/", url_encode("trace_id"), "span_id"),
        "message": redact(raw_message),
    }
    return with_critical_path.select(
        "report_name", "trace_id", inline(evidence_spans)
    ).select(
        *["report_name", "trace_id", "span_id", "reason", "operation", "duration_us"],
        *[value.alias(name) for name, value in content.items()],
        (content["message"] != raw_message).alias("redacted"),
        first_match(
            {"medium": col("reason") == "critical_path"}, otherwise="high"
        ).alias("relevance"),
        evidence_id(*content.values()).alias("evidence_id"),
    )
