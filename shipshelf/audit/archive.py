"""Archive tables for audit events and failure reports, partitioned by day and subject to a retention period."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
)

from shipshelf.functions.times import to_micros, utc_day
from shipshelf.operators.concurrent import run_concurrently
from shipshelf.operators.joins import union_by_name
from shipshelf.sources.folders import Folder, materialize
from shipshelf.sources.schemas import TABLE_SCHEMAS
from shipshelf.sources.stored import StoredTable

# Default retention periods for audit events and failure reports.
EVENT_RETENTION_DAYS = 7
REPORT_RETENTION_DAYS = 30


@dataclass(frozen=True)
class ArchiveTable:
    """An input table archived under the same name, partitioned by the UTC date of its ``time`` column."""

    name: str
    key: str
    time: str

    def table(self, folder: Folder) -> StoredTable:
        return StoredTable(
            folder / self.name,
            f"{TABLE_SCHEMAS[self.name]}, day date",
            [self.key],
            ["day"],
        )

    def add(self, folder: Folder, deduplicated_df: DataFrame) -> None:
        """Append the rows that are not already in the archive."""
        self.table(folder).append_new(
            deduplicated_df.withColumn("day", utc_day(col(self.time)))
        )


EVENTS_ARCHIVE = ArchiveTable("reconcile_events", key="event_id", time="occurred_at")
REPORTS_ARCHIVE = ArchiveTable("failure_reports", key="name", time="detected_at")


def has_expired(time_col: str, now_us: int, retention: timedelta) -> Column:
    """Return a predicate for rows older than ``retention``. The condition on ``day`` enables partition pruning."""
    cutoff = timestamp_micros(lit(now_us - to_micros(retention)))
    return (col("day") <= utc_day(cutoff)) & (col(time_col) < cutoff)


def load(
    folder: Folder,
    batches: Mapping[ArchiveTable, DataFrame],
    retention: Mapping[ArchiveTable, timedelta],
) -> None:
    """Append deduplicated ``batches`` to their archives. Expired rows are skipped if the archive already exists."""
    timestamp_dfs = [
        archive.table(folder).read().select(unix_micros(archive.time).alias("time"))
        for archive in retention
    ]
    latest_us = union_by_name(timestamp_dfs).agg(F.max("time")).first()[0]

    def append_batch(archive: ArchiveTable) -> None:
        batch = batches[archive]
        if latest_us is not None and archive.table(folder).exists():
            batch = batch.filter(
                unix_micros(archive.time) >= latest_us - to_micros(retention[archive])
            )
        archive.add(folder, batch)

    run_concurrently(
        folder.spark, [partial(append_batch, archive) for archive in batches]
    )


def purge_expired_rows(
    folder: Folder, retention: Mapping[ArchiveTable, timedelta]
) -> DataFrame:
    """Delete rows older than their archive's ``retention`` and return kept and purged counts per table and day.

    Age is relative to the latest timestamp across all archives, not wall-clock time. Rows exactly at the cutoff are kept.
    """

    def count_rows_by_day(count_col: str) -> DataFrame:
        return union_by_name(
            archive.table(folder)
            .read()
            .groupBy(lit(archive.name).alias("table_name"), "day")
            .agg(
                count("*").alias(count_col),
                F.max(unix_micros(archive.time)).alias("newest"),
            )
            for archive in retention
        )

    counts_before = materialize(count_rows_by_day("stored"))
    latest_us = counts_before.agg(F.max("newest")).first()[0]
    if latest_us is not None:
        delete_tasks = [
            partial(
                archive.table(folder).delete,
                has_expired(archive.time, latest_us, retention_period),
            )
            for archive, retention_period in retention.items()
        ]
        run_concurrently(folder.spark, delete_tasks)
    retained_count = coalesce("kept", lit(0))
    return counts_before.join(
        count_rows_by_day("kept"), ["table_name", "day"], "left"
    ).select(
        "table_name",
        "day",
        retained_count.alias("kept"),
        (col("stored") - retained_count).alias("purged"),
    )
