"""Audit log jobs. Input tables are read from the ``source`` folder, and any writes go under ``output``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shipshelf.audit import archive, events
from shipshelf.sources.folders import resolve_output_folder
from shipshelf.sources.tables import read_table, read_tables


def _events(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "reconcile_events")


def event_timeline(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    preview: str | None = None,
    event_type: str | None = None,
    suite: str | None = None,
    correlation_id: str | None = None,
) -> DataFrame:
    """Append new, deduplicated events to the ``reconcile_events`` archive and return each preview's timeline.

    The optional filters narrow the result. Positions and gaps are still computed over the full timeline.
    """
    folder = resolve_output_folder(spark, output)
    archive.EVENTS_ARCHIVE.add(folder, _events(spark, source).distinct())
    timeline = events.build_timeline(
        events.find(archive.EVENTS_ARCHIVE.table(folder).read(), preview)
    )
    return events.find(
        timeline, event_type=event_type, suite=suite, correlation_id=correlation_id
    )


def recent_preview_events(
    spark: SparkSession, source: str, limit: int = events.RECENT_EVENTS_LIMIT
) -> DataFrame:
    """List each preview's latest events, which are used to build its next test plan."""
    return events.get_recent_events(_events(spark, source), limit)


def suite_flakiness(
    spark: SparkSession, source: str, limit: int = events.RECENT_EVENTS_LIMIT
) -> DataFrame:
    """Compute each suite's failure rate over each preview's latest events."""
    return events.compute_flakiness(
        events.get_recent_events(_events(spark, source), limit), ["preview"]
    )


def preview_error_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count errors per preview and outcome."""
    return events.count_errors(_events(spark, source))


def previews_touching_path(
    spark: SparkSession, source: str, path: str = "db/migrations/"
) -> DataFrame:
    """Find the previews whose changes touched ``path``, with their event and error counts."""
    return events.find_previews_touching_path(_events(spark, source), path)


def suite_durations(spark: SparkSession, source: str) -> DataFrame:
    """Compute the duration of each suite execution by pairing its start and finish events."""
    return events.pair_suite_events(_events(spark, source))


def daily_failing_previews(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how many distinct previews failed each suite per day and over the trailing week."""
    return events.estimate_failing_previews(_events(spark, source))


def cycle_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Count plans, runs, events and failure reports per reconcile cycle. Zero counts show which are missing."""
    return events.cycles(
        *read_tables(
            spark, source, "test_resources", "reconcile_events", "failure_reports"
        )
    )


def retention_purge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    event_days: float = archive.EVENT_RETENTION_DAYS,
    report_days: float = archive.REPORT_RETENTION_DAYS,
) -> DataFrame:
    """Archive new audit events and failure reports, purge expired rows, and return daily kept and purged counts."""
    folder = resolve_output_folder(spark, output)
    retention = {
        archive.EVENTS_ARCHIVE: timedelta(event_days),
        archive.REPORTS_ARCHIVE: timedelta(report_days),
    }
    reports = read_table(spark, source, "failure_reports")
    archive.load(
        folder,
        {
            archive.EVENTS_ARCHIVE: _events(spark, source).distinct(),
            archive.REPORTS_ARCHIVE: reports,
        },
        retention,
    )
    return archive.purge_expired_rows(folder, retention)


def archive_purge(
    spark: SparkSession,
    output: str,
    event_days: float = archive.EVENT_RETENTION_DAYS,
    report_days: float = archive.REPORT_RETENTION_DAYS,
) -> DataFrame:
    """Purge expired rows from the archives under ``output`` without loading new data, and return daily counts."""
    retention = {
        archive.EVENTS_ARCHIVE: timedelta(event_days),
        archive.REPORTS_ARCHIVE: timedelta(report_days),
    }
    return archive.purge_expired_rows(resolve_output_folder(spark, output), retention)
