"""Cascading deletes that purge the records of deleted previews before their retention period ends."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count, lit, struct, when

from shipshelf.operators.concurrent import run_concurrently
from shipshelf.operators.joins import broadcast_if_small, lookup_join, union_by_name
from shipshelf.previews.updates import UPDATE_ORDER, is_deletion
from shipshelf.sources.folders import Folder, materialize
from shipshelf.sources.stored import StoredTable

# Key columns that uniquely identify a row within a preview, for each working table.
RECORD_KEYS = {
    "test_resources": ("name",),
    "reconcile_events": ("event_id",),
    "log_lines": ("pod", "line_no"),
    "failure_reports": ("name",),
}
# Tables that preview deletes cascade to, mapped to their removed-row count column. Failure reports are retained.
REMOVED_COUNTS = {
    "test_resources": "resources_removed",
    "reconcile_events": "events_removed",
    "log_lines": "lines_removed",
}


def get_deletion_times(updates: DataFrame) -> DataFrame:
    """Return each preview's ``deleted_at``: its latest update time if all its deployments are deleted, else null."""
    latest_update = F.max(struct(*UPDATE_ORDER, is_deletion().alias("deleted"))).alias(
        "last"
    )
    deployments = updates.groupBy("preview", "deployment_id").agg(latest_update)
    deleted_at = when(bool_and("last.deleted"), F.max("last.observed_at"))
    return deployments.groupBy("preview").agg(deleted_at.alias("deleted_at"))


def tear_down(
    updates: DataFrame, source_tables: Mapping[str, DataFrame], folder: Folder
) -> DataFrame:
    """Sync the working tables in ``folder`` with ``source_tables``, purging the rows of deleted previews.

    Those rows are deleted if an earlier run stored them and are otherwise never written. The tables are bucketed by
    preview, so a teardown rewrites only the affected buckets. Returns per-preview row counts read back from storage.
    """
    deletion_times = materialize(get_deletion_times(updates))
    deleted_previews = broadcast_if_small(deletion_times.dropna().select("preview"))

    def sync_table(name: str) -> DataFrame:
        source_df = source_tables[name]
        table = StoredTable(
            folder / name, source_df.schema, ["preview", *RECORD_KEYS[name]]
        )
        if name not in REMOVED_COUNTS:
            table.append_new(source_df.distinct())
            return _flag_for_count(table.read(), "reports_kept")
        table.delete_matching(deleted_previews)
        table.append_new(
            lookup_join(
                source_df, deleted_previews, ["preview"], "left_anti"
            ).distinct()
        )
        removed_keys = (
            source_df.select(table.keys)
            .distinct()
            .join(table.read(), table.keys, "left_anti")
        )
        return union_by_name(
            [
                _flag_for_count(removed_keys, REMOVED_COUNTS[name]),
                _flag_for_count(table.read(), "rows_kept"),
            ]
        )

    flagged_dfs = run_concurrently(
        folder.spark, [partial(sync_table, name) for name in RECORD_KEYS]
    )
    count_aggs = [
        count(name).alias(name)
        for name in (*REMOVED_COUNTS.values(), "rows_kept", "reports_kept")
    ]
    return (
        union_by_name([deletion_times, *flagged_dfs])
        .groupBy("preview")
        .agg(F.max("deleted_at").alias("deleted_at"), *count_aggs)
    )


def _flag_for_count(df: DataFrame, flag_col: str) -> DataFrame:
    return df.select("preview", lit(True).alias(flag_col))
