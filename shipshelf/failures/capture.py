"""Capture evidence from a failed preview before it is lost in environment teardown.

Text from unrelated cycles is filtered out on read. The rest is redacted immediately, so that secrets never reach
shuffle files, ids or tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bool_or,
    col,
    concat,
    desc,
    explode,
    inline,
    lit,
    sha2,
    to_json,
)

from shipshelf.audit.events import ERROR, EVENT_ORDER
from shipshelf.failures.levels import is_included_at_level, parse_level
from shipshelf.functions.conditions import first_match, is_true
from shipshelf.functions.redaction import redact
from shipshelf.operators.joins import KeyFilter, union_by_name
from shipshelf.operators.ranking import last_per_group, top_n_per_group
from shipshelf.results.logs import LINE_KEY, TAIL_LINES
from shipshelf.results.runs import FAILED
from shipshelf.sources.folders import materialize

APPLICATION_JOB = "backend"
REPORT_SUFFIX = "-failure"
CYCLE_KEY = ["preview", "correlation_id"]

_CONTENT_COLUMNS = ["type", "resource", "message"]


def redacted_lines(log_lines: DataFrame) -> DataFrame:
    """Redact and deduplicate log lines; ``redacted`` flags those that contained a secret."""
    line = col("line")
    redacted_df = log_lines.withColumn("clean", redact(line)).withColumn(
        "redacted", is_true(col("clean") != line)
    )
    return redacted_df.withColumn("line", col("clean")).drop("clean").distinct()


def get_latest_failures(events: DataFrame) -> DataFrame:
    """Return one report header per preview, from its latest error event with a ``correlation_id``."""
    errors = events.filter((col("type") == ERROR) & col("correlation_id").isNotNull())
    return last_per_group(
        errors.select(*CYCLE_KEY, *EVENT_ORDER, "file_patterns"),
        ["preview"],
        EVENT_ORDER,
    ).select(report_name(), *CYCLE_KEY, *EVENT_ORDER, "file_patterns")


def collect_evidence(
    failures: DataFrame,
    events: DataFrame,
    log_lines: DataFrame,
    resources: DataFrame,
    updates: DataFrame,
    pushes: DataFrame,
    level: str | None = None,
) -> DataFrame:
    """Return the deduplicated evidence included at ``level`` for the cycles in the materialized ``failures``.

    Each item's id is a hash of its redacted content, so it is stable across reports and reruns.
    """
    cycle_filter = KeyFilter(failures, CYCLE_KEY)

    def extract_evidence(
        df: DataFrame,
        evidence_type: Column,
        resource_col: str,
        message_col: str,
        *extra_cols: str
    ) -> DataFrame:
        return cycle_filter.confirm(
            _items(
                cycle_filter.narrow(df),
                evidence_type,
                resource_col,
                message_col,
                *CYCLE_KEY,
                *extra_cols,
            )
        )

    log_type = first_match(
        {"PodLog": col("job") == APPLICATION_JOB}, otherwise="JobLog"
    )
    log_evidence = extract_evidence(
        log_lines, log_type, "pod", "line", *LINE_KEY
    ).distinct()
    failed_tests = resources.select(
        *CYCLE_KEY, inline(F.filter("results", lambda result: result.status == FAILED))
    )
    deployments = materialize(
        cycle_filter.confirm(
            cycle_filter.narrow(updates).select(*CYCLE_KEY, "deployment_id").distinct()
        )
    )
    candidate_pushes = KeyFilter(deployments, ["deployment_id"]).narrow(pushes)
    patterns = failures.withColumn("pattern", explode("file_patterns"))
    sources = [
        extract_evidence(events, lit("ReconcileEvent"), "type", "message"),
        top_n_per_group(
            log_evidence, ["preview", "pod"], [desc("line_no")], TAIL_LINES
        ),
        extract_evidence(failed_tests, lit("TestResult"), "suite", "name"),
        extract_evidence(updates, lit("PreviewCondition"), "preview", "phase"),
        _items(
            candidate_pushes, lit("GitDiff"), "head_sha", "diff_text", "deployment_id"
        ).join(deployments, "deployment_id"),
        _items(patterns, lit("ChangedFile"), "pattern", "pattern", "preview"),
    ]
    return (
        union_by_name(
            source.filter("has_message").select(
                report_name(), *_CONTENT_COLUMNS, "redacted"
            )
            for source in sources
        )
        .filter(is_included_at_level(col("type"), lit(parse_level(level))))
        .groupBy("report_name", evidence_id(*_CONTENT_COLUMNS).alias("evidence_id"))
        .agg(
            *[any_value(column).alias(column) for column in _CONTENT_COLUMNS],
            bool_or("redacted").alias("redacted"),
        )
        .select("report_name", *_CONTENT_COLUMNS, "redacted", "evidence_id")
    )


def evidence_id(*content_cols: Column | str) -> Column:
    """Hash an evidence item's type, resource and redacted message into a deterministic id."""
    return concat(lit("ev-"), sha2(to_json(array(*content_cols)), 256))


def report_name() -> Column:
    """Derive the failure report name from ``preview``. Each preview has a single report."""
    return concat("preview", lit(REPORT_SUFFIX)).alias("report_name")


def _items(
    df: DataFrame,
    evidence_type: Column,
    resource_col: str,
    message_col: str,
    *extra_cols: str
) -> DataFrame:
    redacted_df = df.withColumn("clean", redact(col(message_col)))
    return redacted_df.select(
        *extra_cols,
        evidence_type.alias("type"),
        col(resource_col).alias("resource"),
        col(message_col).isNotNull().alias("has_message"),
        col("clean").alias("message"),
        (col("clean") != col(message_col)).alias("redacted"),
    )
