"""Trace jobs. Each reads its tables from the ``source`` folder and writes any output tables under ``output``."""

from collections.abc import Collection, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shipshelf.operators.ranking import last_per_group
from shipshelf.sources.folders import resolve_output_folder
from shipshelf.sources.raw_files import read_trace_lists
from shipshelf.sources.stored import upsert
from shipshelf.sources.tables import read_table, read_tables
from shipshelf.traces import browse, calls, latency
from shipshelf.traces.tags import ERROR_TAG


def trace_summaries(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert each trace's span count, duration, error flag and origin into ``trace_summaries``."""
    summaries = browse.summarize_traces(read_table(spark, source, "traces"))
    return upsert(
        summaries,
        resolve_output_folder(spark, output) / "trace_summaries",
        ["trace_id"],
    )


def trace_file_summaries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert summaries of JSON trace files into ``trace_summaries``, keeping the duplicate with the most spans."""
    summaries = last_per_group(
        browse.summarize_traces(read_trace_lists(spark, folder)),
        ["trace_id"],
        ["span_count"],
    )
    return upsert(
        summaries,
        resolve_output_folder(spark, output) / "trace_summaries",
        ["trace_id"],
        version=["span_count"],
    )


def trace_span_details(
    spark: SparkSession, source: str, trace_ids: Collection[str] | None = None
) -> DataFrame:
    """Flatten all or selected traces into one row per span with service, duration, error flag, status and messages."""
    traces = read_table(spark, source, "traces")
    return browse.explode_spans(
        traces
        if trace_ids is None
        else traces.filter(traces.trace_id.isin(list(trace_ids)))
    )


def trace_service_directory(spark: SparkSession, source: str) -> DataFrame:
    """List all services that have traces, with their volume and period of activity."""
    return browse.summarize_services(read_table(spark, source, "traces"))


def trace_error_search(
    spark: SparkSession,
    source: str,
    service: str | None = None,
    limit: int = browse.SEARCH_LIMIT,
    lookback_seconds: float = browse.LOOKBACK.total_seconds(),
    tag_filter: Mapping[str, str] | None = None,
) -> DataFrame:
    """Find each service's latest traces matching ``tag_filter`` (default: errors), looking back from its last trace."""
    required_tags = {ERROR_TAG: "true"} if tag_filter is None else tag_filter
    lookback = timedelta(seconds=lookback_seconds)
    return browse.search(
        read_table(spark, source, "traces"), required_tags, service, limit, lookback
    )


def trace_critical_path(spark: SparkSession, source: str) -> DataFrame:
    """Traverse each trace's span tree to any depth to find the critical path that determines its latency."""
    return latency.find_critical_paths(read_table(spark, source, "traces"))


def span_latency_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and tail latency of every traced operation, as a baseline for detecting slow spans."""
    return latency.compute_percentiles(read_table(spark, source, "traces"))


def slow_span_timeouts(
    spark: SparkSession,
    source: str,
    slow_seconds: float = latency.SLOW.total_seconds(),
    delay_seconds: float = latency.TIMEOUT_DELAY.total_seconds(),
) -> DataFrame:
    """Find slow spans that coincide with a timeout in their preview's logs, which indicates a latency failure."""
    traces, log_lines = read_tables(spark, source, "traces", "log_lines")
    slow_threshold = timedelta(seconds=slow_seconds)
    delay = timedelta(seconds=delay_seconds)
    return latency.find_slow_spans_with_timeouts(
        traces, log_lines, slow_threshold, delay
    )


def service_call_graph(spark: SparkSession, source: str) -> DataFrame:
    """Build the service call graph from all traces, with call counts, failures and durations per edge."""
    return calls.build_call_graph(read_table(spark, source, "traces"))
