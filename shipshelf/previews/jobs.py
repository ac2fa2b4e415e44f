"""Preview environment jobs. Each reads its tables from the ``source`` folder and writes any output under ``output``."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shipshelf.previews import admission, capacity, lifecycle, progress, teardown
from shipshelf.previews.state import EnvironmentStateView
from shipshelf.results.runs import extract_runs
from shipshelf.sources.folders import materialize, resolve_output_folder
from shipshelf.sources.stored import StoredTable, write_table
from shipshelf.sources.tables import read_table, read_tables


def _updates(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "preview_updates")


def preview_admission(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply spec defaults to each requested environment, then admit or reject it.

    The full specs are written to ``preview_specs``; rejected specs are quarantined in the ``admitted=false`` partition.
    """
    evaluated_specs = admission.evaluate_admission(_updates(spark, source))
    return write_table(
        evaluated_specs,
        resolve_output_folder(spark, output) / "preview_specs",
        partition_by=["admitted"],
    ).select(
        "deployment_id",
        "spec.resource_tier",
        "spec.replicas",
        "spec.ttl",
        "spec.requires_approval",
        "spec.enrichment.data_enabled",
        "spec.enrichment.tests_enabled",
        "errors",
        "admitted",
        "warning",
    )


def preview_state_upsert(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the change feed into the current-state table ``environments``.

    The feed is split into ``batches`` ranges of consecutive resource versions, each committed separately.
    """
    if batches < 1:
        raise ValueError(f"there must be at least one batch, not {batches}")
    updates = _updates(spark, source)
    version = col("resource_version")
    environments = EnvironmentStateView(
        resolve_output_folder(spark, output) / "environments"
    )
    min_version, max_version = updates.agg(F.min(version), F.max(version)).first()
    if min_version is not None:
        boundaries = sorted(
            {
                min_version + (max_version + 1 - min_version) * batch // batches
                for batch in range(batches + 1)
            }
        )
        for start, end in pairwise(boundaries):
            environments.merge(updates.filter(version.between(start, end - 1)))
    return environments.read()


def phase_durations(spark: SparkSession, source: str) -> DataFrame:
    """Measure how long each deployment spent in each lifecycle phase."""
    return lifecycle.compute_phase_durations(_updates(spark, source))


def deployment_notifications(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return notifications for user-visible status changes and append the new ones to ``notification_outbox``.

    Only changes after a deployment's latest outbox entry are appended, so late-arriving updates never cause duplicates.
    """
    notifications = materialize(lifecycle.build_notifications(_updates(spark, source)))
    folder = resolve_output_folder(spark, output) / "notification_outbox"
    outbox = StoredTable(
        folder, notifications.schema, ["deployment_id", "resource_version"]
    )
    outbox.append_new(
        lifecycle.get_unsent_notifications(
            notifications, outbox.read(outbox.partitions_of(notifications))
        )
        if outbox.exists()
        else notifications
    )
    return notifications


def spec_generations(spark: SparkSession, source: str) -> DataFrame:
    """List every version of each deployment's spec and the settings it changed, such as an extended TTL."""
    return lifecycle.get_spec_changes(_updates(spark, source))


def preview_expiry(spark: SparkSession, source: str) -> DataFrame:
    """Flag live environments that have exceeded their TTL or are stuck in provisioning."""
    return lifecycle.get_expiry_status(_updates(spark, source))


def preview_teardown_cascade(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the working tables and cascade preview deletes to plans, runs, events and logs. Retain failure reports."""
    source_tables = {
        name: read_table(spark, source, name) for name in teardown.RECORD_KEYS
    }
    return teardown.tear_down(
        _updates(spark, source),
        source_tables,
        resolve_output_folder(spark, output) / "preview_records",
    )


def preview_status_board(spark: SparkSession, source: str) -> DataFrame:
    """List live environments with their pull request, phase, URL, expiry and test status."""
    updates, pushes, resources = read_tables(
        spark, source, "preview_updates", "pr_pushes", "test_resources"
    )
    return progress.build_status_board(updates, pushes, extract_runs(resources))


def tier_capacity_peaks(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily peaks of concurrent environments and their total CPU and memory limits."""
    return capacity.compute_daily_peaks(_updates(spark, source))


def tier_usage(spark: SparkSession, source: str) -> DataFrame:
    """Sum the CPU and memory requests and limits of live environments by tier."""
    return capacity.compute_current_usage(_updates(spark, source))


def push_feedback_times(spark: SparkSession, source: str) -> DataFrame:
    """Measure the latency from each push to its environment, test plan, test results and failure report."""
    tables = read_tables(
        spark,
        source,
        "pr_pushes",
        "preview_updates",
        "test_resources",
        "failure_reports",
    )
    return progress.compute_feedback_times(*tables)
