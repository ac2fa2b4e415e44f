"""Summaries, details and search over traces."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    get,
    lit,
    struct,
    when,
    zip_with,
)

from shipshelf.functions.arrays import (
    flatten_arrays,
    length,
    explode_with_position,
    sorted_set,
)
from shipshelf.functions.conditions import all_of
from shipshelf.functions.times import to_micros
from shipshelf.operators.ranking import top_n_per_group
from shipshelf.traces import tags

UNKNOWN = "?"
HTTP_STATUS_TAG = "http.status_code"
# Log fields to include in span details.
LOG_KEYS = ("message", "error", "event")

SEARCH_LIMIT = 10
LOOKBACK = timedelta(hours=1)


def summarize_traces(traces: DataFrame) -> DataFrame:
    """Return each trace's span count, error flag and origin, and the start and duration of its first listed span."""
    spans = col("spans")
    origin = {
        name: tags.origin_tag(col("processes"), name) for name in tags.ORIGIN_TAGS
    }
    origin["pr_number"] = origin["pr_number"].try_cast("bigint")
    return traces.select(
        "trace_id",
        length(spans.start_us).alias("span_count"),
        coalesce(get(spans.start_us, 0), lit(0)).alias("start_us"),
        _micros_to_millis(get(spans.duration_us, 0)).alias("duration_ms"),
        tags.has_error(spans).alias("has_error"),
        *[value.alias(name) for name, value in origin.items()],
    )


def explode_spans(traces: DataFrame) -> DataFrame:
    """Return one row per span with its service, duration, error flag, HTTP status and log messages."""
    span = col("span")
    status = tags.span_tag(span, HTTP_STATUS_TAG)
    log_fields = F.filter(
        flatten_arrays(span.logs.fields),
        lambda field: field.key.isin(*LOG_KEYS) & field.value.isNotNull(),
    )
    return explode_with_position(
        traces, "spans", "span", "trace_id", "processes"
    ).select(
        "trace_id",
        "position",
        "span.span_id",
        coalesce(
            tags.lookup_service(span.process_id, col("processes")), lit(UNKNOWN)
        ).alias("service"),
        coalesce(span.operation, lit(UNKNOWN)).alias("operation"),
        _micros_to_millis(span.duration_us).alias("duration_ms"),
        tags.is_truthy(tags.span_tag(span, tags.ERROR_TAG)).alias("is_error"),
        when(tags.is_truthy(status), status.value).alias("http_status"),
        log_fields.value.alias("log_values"),
    )


def summarize_services(traces: DataFrame) -> DataFrame:
    """Return each service's trace and span counts, and its earliest and latest span start times."""
    spans = zip_with(
        "spans.process_id",
        "spans.start_us",
        lambda process_id, start: struct(
            tags.lookup_service(process_id, col("processes")).alias("service"),
            start.alias("start_us"),
        ),
    )
    traces_with_services = traces.select(
        spans.alias("spans"), _services().alias("services")
    )
    start_times = F.filter(
        "spans", lambda span: span.service == col("service")
    ).start_us
    return (
        traces_with_services.withColumn("service", explode("services"))
        .select("service", start_times.alias("starts"))
        .groupBy("service")
        .agg(
            count("*").alias("traces"),
            F.sum(length(col("starts"))).alias("spans"),
            F.min(array_min("starts")).alias("first_start_us"),
            F.max(array_max("starts")).alias("last_start_us"),
        )
    )


def search(
    traces: DataFrame,
    tag_filter: Mapping[str, str],
    service: str | None = None,
    limit: int = SEARCH_LIMIT,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return the latest traces that match all tags in ``tag_filter``, for each service or only for ``service``.

    ``lookback`` is measured from the service's latest trace, whether or not it matches. ``limit`` is applied
    before the lookback filter, so that only a few rows per service reach the join.
    """
    spans = col("spans")

    def has_tag(key: str, value: str) -> Column:
        return tags.any_span_tag(spans, key, lambda tag: tag.value == value)

    service_traces = traces.select(
        _services().alias("services"),
        "trace_id",
        tags.trace_start(spans).alias("start_us"),
        length(spans.start_us).alias("span_count"),
        all_of(has_tag(key, value) for key, value in tag_filter.items()).alias(
            "matches"
        ),
    ).withColumn("service", explode("services"))
    if service is not None:
        service_traces = service_traces.filter(col("service") == service)
    latest_starts = service_traces.groupBy("service").agg(
        F.max("start_us").alias("newest_us")
    )
    return (
        top_n_per_group(
            service_traces.filter("matches"),
            ["service"],
            [desc_nulls_last("start_us"), "trace_id"],
            limit,
        )
        .join(latest_starts, "service")
        .filter(col("start_us") >= col("newest_us") - to_micros(lookback))
        .select("service", "trace_id", "position", "start_us", "span_count")
    )


def _services() -> Column:
    return sorted_set(col("processes.service"))


def _micros_to_millis(microseconds: Column) -> Column:
    return coalesce(microseconds, lit(0)) / 1000
