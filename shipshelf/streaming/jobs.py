"""Streaming jobs. Each streams one table's files from ``source`` and maintains a view in a folder under ``output``.

A job processes the available files, ``files_per_batch`` at a time, and returns the view. When restarted with the same
``output``, it resumes from its checkpoint. Given a trigger interval ``every``, such as '1 minute', it keeps running.
"""

from pyspark.sql import DataFrame, SparkSession

from shipshelf.sources.folders import resolve_output_folder
from shipshelf.sources.tables import read_table, stream_table
from shipshelf.streaming.activity import RecentEventsView, SessionView, SuitePairView
from shipshelf.streaming.evidence import EvidenceStore
from shipshelf.streaming.provisioning import ProvisioningTimeoutView
from shipshelf.streaming.rates import SuiteCountsView, TraceErrorRateView
from shipshelf.streaming.stock import OrderStockView


def stream_suite_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Count the passed and failed checks of each suite in five-minute windows as test logs stream in."""
    view = SuiteCountsView(resolve_output_folder(spark, output) / "suite_counts")
    return view.follow(stream_table(spark, source, "log_lines", files_per_batch), every)


def stream_trace_error_rate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Compute the trace error rate over a sliding ten-minute window.

    ``lateness`` sets a watermark delay, such as '3 days'. This bounds state, but later traces may be dropped.
    """
    view = TraceErrorRateView(
        resolve_output_folder(spark, output) / "trace_error_rate", lateness
    )
    return view.follow(stream_table(spark, source, "traces", files_per_batch), every)


def stream_reconcile_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Group each preview's audit events into activity sessions."""
    view = SessionView(resolve_output_folder(spark, output) / "reconcile_sessions")
    return view.follow(
        stream_table(spark, source, "reconcile_events", files_per_batch), every
    )


def stream_suite_pairs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Match suite starts with their finishes, and flag the jobs that miss the 300-second deadline."""
    view = SuitePairView(resolve_output_folder(spark, output) / "suite_pairs")
    return view.follow(
        stream_table(spark, source, "reconcile_events", files_per_batch), every
    )


def stream_event_retention(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Maintain a view of each preview's last seven days of audit events, expiring older ones as event time advances."""
    view = RecentEventsView(resolve_output_folder(spark, output) / "event_retention")
    return view.follow(
        stream_table(spark, source, "reconcile_events", files_per_batch), every
    )


def stream_provisioning_timeouts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Alert on environments still provisioning 15 minutes after creation, even if they send no further updates."""
    view = ProvisioningTimeoutView(
        resolve_output_folder(spark, output) / "provisioning_timeouts"
    )
    return view.follow(
        stream_table(spark, source, "preview_updates", files_per_batch), every
    )


def stream_evidence_dedup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Ingest failure reports into the evidence store, deduplicating items per preview."""
    view = EvidenceStore(resolve_output_folder(spark, output) / "evidence_store")
    return view.follow(
        stream_table(spark, source, "failure_reports", files_per_batch), every
    )


def stream_order_stock(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
) -> DataFrame:
    """Reserve stock as order requests stream in, keeping every product's remaining stock current."""
    view = OrderStockView(
        resolve_output_folder(spark, output) / "order_stock",
        read_table(spark, source, "products"),
    )
    return view.follow(
        stream_table(spark, source, "write_requests", files_per_batch), every
    )
