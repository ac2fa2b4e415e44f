"""Counts and rates over event-time windows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, timestamp_micros, trunc, window

from shipshelf.functions.times import window_start, utc_day
from shipshelf.results.logs import FAIL, LINE_KEY, PASS, filter_test_lines
from shipshelf.sources.folders import Folder
from shipshelf.sources.stored import StoredTable
from shipshelf.streaming.runner import LiveView, store_batch_and_read_slots
from shipshelf.traces.tags import has_error, trace_start

COUNT_WINDOW = timedelta(minutes=5)
RATE_WINDOW = "10 minutes"
RATE_SLIDE = "1 minute"


class SuiteCountsView(LiveView):
    """Passed and failed check counts per suite in five-minute tumbling windows, from deduplicated log lines."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._checks = StoredTable(
            folder / "seen_checks",
            "pod string, line_no int, window_start timestamp, suite string, status string, day date",
            LINE_KEY,
            ["day"],
        )
        self._windows = _window_table(
            folder, "suite string, passed bigint, failed bigint", "suite"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        checks = filter_test_lines(stream).filter(col("status").isNotNull())
        log_time = col("logged_at")
        windowed = checks.withColumns(
            {
                "window_start": window_start(log_time, COUNT_WINDOW),
                "day": utc_day(log_time),
            }
        )
        return windowed.select(self._checks.schema.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        checks = store_batch_and_read_slots(self._checks, batch, *self._windows.keys)
        status = col("status")
        counts = [
            count_if(status == PASS).alias("passed"),
            count_if(status == FAIL).alias("failed"),
        ]
        self._windows.upsert(
            _with_week(checks.groupBy(self._windows.keys).agg(*counts))
        )

    def read(self) -> DataFrame:
        return self._windows.read().drop("week")


class TraceErrorRateView(LiveView):
    """The trace error rate over ten-minute windows that slide every minute.

    Traces are never duplicated, so this uses Spark's stateful aggregation, with one state row per window. ``lateness``
    sets a watermark delay, such as '3 days': older state is evicted, and traces arriving later may be dropped.
    """

    output_mode = "update"

    def __init__(self, folder: Folder, lateness: str | None = None):
        super().__init__(folder)
        self._lateness = lateness
        self._windows = _window_table(
            folder, "traces bigint, failing bigint, error_rate double"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        spans = col("spans")
        outcomes = stream.select(
            timestamp_micros(trace_start(spans)).alias("at"),
            has_error(spans).alias("failed"),
        )
        return (
            (
                outcomes.withWatermark("at", self._lateness)
                if self._lateness
                else outcomes
            )
            .groupBy(window("at", RATE_WINDOW, RATE_SLIDE))
            .agg(count("*").alias("traces"), count_if("failed").alias("failing"))
            .select(col("window.start").alias("window_start"), "traces", "failing")
            .withColumn("error_rate", col("failing") / col("traces"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._windows.upsert(_with_week(batch))

    def read(self) -> DataFrame:
        return self._windows.read().drop("week")


def _window_table(folder: Folder, columns_ddl: str, *keys: str) -> StoredTable:
    """Define a table of window aggregates. Row count grows with time, not traffic, so weekly partitions stay small."""
    schema = f"window_start timestamp, {columns_ddl}, week date"
    return StoredTable(folder / "windows", schema, ["window_start", *keys], ["week"])


def _with_week(windows: DataFrame) -> DataFrame:
    return windows.withColumn("week", trunc(utc_day(col("window_start")), "week"))
