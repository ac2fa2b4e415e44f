"""Diagnostics for deployments that failed or timed out in provisioning, whether or not an error was reported."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    lit,
    sort_array,
    struct,
    transform,
)

from shipshelf.audit.events import ERROR, EVENT_ORDER
from shipshelf.failures.capture import (
    APPLICATION_JOB,
    CYCLE_KEY,
    evidence_id,
    report_name,
)
from shipshelf.functions.arrays import or_empty, sorted_set
from shipshelf.functions.conditions import first_match
from shipshelf.functions.redaction import redact
from shipshelf.operators.joins import KeyFilter, lookup_join
from shipshelf.operators.ranking import last_per_group, top_n_per_group
from shipshelf.previews.lifecycle import get_projected_timeouts
from shipshelf.previews.updates import (
    UPDATE_ORDER,
    latest_update_time,
    is_deletion,
    is_provisioning,
    preview_namespace,
)
from shipshelf.results.logs import LINE_KEY

MIGRATION_JOB = "db-migrate"
MAX_APPLICATION_LOG_LINES = 30
# Initial troubleshooting commands to run in a failed deployment's namespace.
DEBUG_COMMANDS = (
    "kubectl get pods",
    "kubectl get events",
    f"kubectl logs job/{MIGRATION_JOB}",
)
# Maps each diagnostics array column to the evidence type it holds.
EVIDENCE_TYPES = {
    "pod_logs": "PodLog",
    "migration_logs": "JobLog",
    "errors": "ReconcileEvent",
}

_LINE_ORDER = ("logged_at", *LINE_KEY)


def find_failed_deployments(updates: DataFrame) -> DataFrame:
    """Return failed or timed-out deployments with a ``reason`` and their first update's cycle, time and version."""
    flagged = updates.withColumns(
        {"provisioning": is_provisioning(), "deleted": is_deletion()}
    )
    timed_out = get_projected_timeouts(flagged).filter(
        col("deadline") < latest_update_time(updates)
    )
    first_update = F.min(struct(*UPDATE_ORDER, *CYCLE_KEY))
    has_failed = bool_or(col("phase") == "Failed")
    reason = first_match(
        {
            "ProvisioningTimeout": col("timed_out_at").isNotNull(),
            "Failed": col("failed"),
        }
    )
    return (
        updates.groupBy("deployment_id")
        .agg(first_update.alias("first"), has_failed.alias("failed"))
        .join(
            timed_out.select("deployment_id", "timed_out_at"), "deployment_id", "left"
        )
        .select("deployment_id", "first.*", reason.alias("reason"))
        .dropna(subset=["reason"])
    )


def collect_diagnostics(
    failures: DataFrame, log_lines: DataFrame, events: DataFrame
) -> DataFrame:
    """Enrich the materialized ``failures`` with their cycles' redacted logs and errors, plus debug commands."""
    failed_cycle_filter = KeyFilter(failures, CYCLE_KEY)

    def extract_entries(
        df: DataFrame, text_col: str, order_by: Sequence[str]
    ) -> DataFrame:
        filtered = failed_cycle_filter.narrow(df.dropna(subset=[text_col]))
        redacted = filtered.select(
            *CYCLE_KEY, *order_by, redact(col(text_col)).alias("text")
        )
        return redacted.distinct()

    def collect_by_cycle(
        df: DataFrame, order_by: Sequence[str], output_col: str
    ) -> DataFrame:
        return df.groupBy(CYCLE_KEY).agg(
            sort_array(collect_list(struct(*order_by, "text")))["text"].alias(
                output_col
            )
        )

    app_logs = extract_entries(
        log_lines.filter(col("job") == APPLICATION_JOB), "line", _LINE_ORDER
    )
    migration_logs = extract_entries(
        log_lines.filter(col("job") == MIGRATION_JOB), "line", _LINE_ORDER
    )
    app_log_tail = top_n_per_group(
        app_logs,
        CYCLE_KEY,
        [desc(column) for column in _LINE_ORDER],
        MAX_APPLICATION_LOG_LINES,
    )
    for entries_by_cycle in (
        collect_by_cycle(app_log_tail, _LINE_ORDER, "pod_logs"),
        collect_by_cycle(migration_logs, _LINE_ORDER, "migration_logs"),
        collect_by_cycle(
            extract_entries(
                events.filter(col("type") == ERROR), "message", EVENT_ORDER
            ),
            EVENT_ORDER,
            "errors",
        ),
    ):
        failures = lookup_join(failures, entries_by_cycle, CYCLE_KEY)
    commands = [
        concat_ws(" -n ", lit(command), preview_namespace(col("preview")))
        for command in DEBUG_COMMANDS
    ]
    non_null_arrays = {name: or_empty(col(name)) for name in EVIDENCE_TYPES}
    return failures.withColumns(non_null_arrays | {"debug_commands": array(*commands)})


def reports(diagnostics: DataFrame) -> DataFrame:
    """Build one report per preview, with its latest failed deployment's diagnostics as evidence sorted by id."""

    def to_evidence_items(column_name: str) -> Column:
        evidence_type = lit(EVIDENCE_TYPES[column_name])
        resource = lit(column_name)
        return transform(
            column_name,
            lambda text: struct(
                evidence_id(evidence_type, resource, text).alias("id"),
                evidence_type.alias("type"),
                text.alias("message"),
            ),
        )

    evidence = sorted_set(concat(*map(to_evidence_items, EVIDENCE_TYPES))).alias(
        "evidence"
    )
    latest = last_per_group(diagnostics, ["preview"], UPDATE_ORDER)
    return latest.select(
        report_name(), "deployment_id", *CYCLE_KEY, *UPDATE_ORDER, "reason", evidence
    )
