"""Failure analysis jobs. Each reads its tables from the ``source`` folder and writes any output under ``output``."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shipshelf.failures import (
    briefs,
    capture,
    comments,
    deployments,
    diagnoses,
    evidence,
    language_model,
    provenance,
    rules,
    spans,
)
from shipshelf.failures.language_model import CallPolicy, ChatEndpoint
from shipshelf.failures.levels import is_included_at_level, parse_level
from shipshelf.functions.documents import LOSSLESS_JSON_OPTIONS
from shipshelf.functions.times import utc_day
from shipshelf.operators.concurrent import run_concurrently
from shipshelf.operators.joins import union_by_name
from shipshelf.plans.policy import extract_plans
from shipshelf.previews.updates import UPDATE_ORDER
from shipshelf.results.logs import LINE_KEY
from shipshelf.results.runs import extract_runs
from shipshelf.sources.folders import materialize, resolve_output_folder
from shipshelf.sources.stored import StoredTable, append_new, upsert, write_table
from shipshelf.sources.tables import read_table, read_tables


def _read_reports(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "failure_reports")


def _capture_latest_failures(
    spark: SparkSession, source: str, level: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the report headers and evidence items for each preview's latest failure."""
    events = read_table(spark, source, "reconcile_events")
    evidence_tables = read_tables(
        spark, source, "log_lines", "test_resources", "preview_updates", "pr_pushes"
    )
    failures = materialize(capture.get_latest_failures(events))
    headers = failures.drop("file_patterns").withColumn(
        "level", lit(parse_level(level))
    )
    return headers, capture.collect_evidence(
        failures, events, *evidence_tables, level=level
    )


def log_redaction(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all log lines to ``redacted_lines`` with secrets redacted, and return the lines that contained one."""
    lines = capture.redacted_lines(read_table(spark, source, "log_lines"))
    lines = lines.withColumn("day", utc_day(col("logged_at")))
    stored_lines = append_new(
        lines,
        resolve_output_folder(spark, output) / "redacted_lines",
        LINE_KEY,
        partition_by=["day"],
    )
    return stored_lines.filter("redacted").select(
        *LINE_KEY, "preview", col("line").alias("redacted_line")
    )


def failure_report_capture(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    level: str | None = None,
) -> DataFrame:
    """Collect redacted evidence for each preview's latest failure from events, logs, results, phases and changes.

    ``captured_reports`` has one row per preview. Evidence items may not fit in a single row, so they are stored in
    ``captured_evidence``, with each bucket sorted by report and id. Rows in both tables are replaced by report name.
    """
    headers, items = _capture_latest_failures(spark, source, level)
    folder = resolve_output_folder(spark, output)
    report_key = ["report_name"]
    evidence_table = StoredTable(
        folder / "captured_evidence",
        items.schema,
        report_key,
        sort_by=[*report_key, "evidence_id"],
    )
    evidence_table.replace_keys(items, outdated=headers)
    upsert(headers, folder / "captured_reports", report_key)
    return evidence_table.read()


def trace_evidence_capture(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    lookback_seconds: float = spans.LOOKBACK.total_seconds(),
    slow_seconds: float = spans.SLOW.total_seconds(),
) -> DataFrame:
    """Collect the slow, failing and critical spans in the lookback window before each preview's latest failure.

    They are stored as TraceSpan items in ``captured_spans``; the report's other items are in ``captured_evidence``.
    """
    events, traces = read_tables(spark, source, "reconcile_events", "traces")
    failures = materialize(capture.get_latest_failures(events))
    thresholds = timedelta(seconds=lookback_seconds), timedelta(seconds=slow_seconds)
    span_evidence = materialize(
        spans.collect_span_evidence(failures, traces, *thresholds)
    )
    items = span_evidence.select(
        "report_name",
        "type",
        "resource",
        "message",
        "redacted",
        "evidence_id",
        "relevance",
    )
    spans_table = StoredTable(
        resolve_output_folder(spark, output) / "captured_spans",
        items.schema,
        ["report_name"],
    )
    spans_table.replace_keys(items, outdated=failures)
    return span_evidence.drop("type", "resource", "redacted", "relevance")


def failed_deployment_diagnostics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Collect the redacted logs and errors of every deployment that failed or timed out in provisioning.

    They are upserted into ``deployment_diagnostics`` with debug commands. ``deployment_reports`` holds the latest
    report for each preview.
    """
    updates, lines, events = read_tables(
        spark, source, "preview_updates", "log_lines", "reconcile_events"
    )
    diagnostics = deployments.collect_diagnostics(
        materialize(deployments.find_failed_deployments(updates)), lines, events
    )
    folder = resolve_output_folder(spark, output)
    stored_diagnostics = upsert(
        diagnostics, folder / "deployment_diagnostics", ["deployment_id"]
    )
    upsert(
        deployments.reports(stored_diagnostics),
        folder / "deployment_reports",
        ["report_name"],
        version=UPDATE_ORDER,
    )
    return stored_diagnostics.select(
        "deployment_id", "preview", "reason", *deployments.EVIDENCE_TYPES
    )


def evidence_by_level(spark: SparkSession, source: str) -> DataFrame:
    """Filter each report's evidence to each level, so that diagnoses can be compared across levels."""
    return evidence.build_bundles_by_level(_read_reports(spark, source))


def evidence_triage(
    spark: SparkSession,
    source: str,
    relevance: str | None = None,
    redacted: bool | None = None,
) -> DataFrame:
    """Rank each report's evidence by descending relevance, optionally filtering on ``relevance`` and ``redacted``."""
    items = evidence.rank_evidence(_read_reports(spark, source))
    for column, value in (("relevance", relevance), ("redacted", redacted)):
        if value is not None:
            items = items.filter(col(column) == value)
    return items


def rule_diagnosis(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    level: str | None = None,
) -> DataFrame:
    """Run rule-based diagnosis on every report, using its evidence at ``level``.

    Writes one JSON line per report to ``rule_diagnoses``, including the suggested fix and debug command.
    """
    diagnosed = rules.diagnose(_read_reports(spark, source), level)
    folder = (
        resolve_output_folder(spark, output) / "rule_diagnoses" / parse_level(level)
    )
    diagnosed.write.mode("overwrite").options(**LOSSLESS_JSON_OPTIONS).json(folder.path)
    return (
        spark.read.schema(diagnosed.schema).json(folder.path).drop(*rules.ADVICE_FIELDS)
    )


def last_failure_diagnosis(
    spark: SparkSession, source: str, level: str | None = None
) -> DataFrame:
    """Run rule-based diagnosis on each preview's latest failure, using events, logs, results, changes and traces."""
    headers, items = _capture_latest_failures(spark, source, level)
    span_items = spans.collect_span_evidence(
        headers, read_table(spark, source, "traces")
    ).select(items.columns)
    span_items = span_items.filter(
        is_included_at_level(col("type"), lit(parse_level(level)))
    )
    return rules.diagnose_captured(headers, union_by_name([items, span_items]))


def rule_accuracy_by_level(spark: SparkSession, source: str) -> DataFrame:
    """Score the rules against the confirmed causes at every evidence level, to see which evidence is worth keeping."""
    return rules.compute_accuracy_by_level(_read_reports(spark, source))


def chat_model_diagnosis(
    spark: SparkSession,
    source: str,
    base_url: str,
    model: str,
    output: str | None = None,
    key_variable: str | None = None,
    tasks: int = CallPolicy.tasks,
) -> DataFrame:
    """Diagnose every report with a language model, at each evidence level, in both grounded and freeform mode.

    The redacted evidence is sent to the chat-completions API at ``base_url`` from at most ``tasks`` concurrent tasks.
    Responses are cached in ``model_answers``, so a rerun only sends uncached prompts.
    """
    endpoint = ChatEndpoint(base_url, model, key_variable)
    cache_folder = resolve_output_folder(spark, output) / "model_answers"
    return language_model.diagnose(
        _read_reports(spark, source),
        endpoint,
        model,
        cache_folder,
        CallPolicy(tasks=tasks),
    )


def diagnosis_grounding(spark: SparkSession, source: str) -> DataFrame:
    """Check that every stored diagnosis cites only evidence from its own report."""
    return diagnoses.check_grounding(_read_reports(spark, source))


def diagnosis_scoring(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute accuracy by engine, mode and evidence level. Write individual scores to ``diagnosis_scores`` as CSV."""
    scores = diagnoses.score_diagnoses(_read_reports(spark, source))
    scores.write.csv(
        (resolve_output_folder(spark, output) / "diagnosis_scores").path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return diagnoses.accuracy(scores)


def failure_analysis_comments(spark: SparkSession, source: str) -> DataFrame:
    """Extract the analysis from each raw agent response, and rate the failure's risk for its pull-request comment."""
    return comments.extract_agent_analyses(_read_reports(spark, source))


def rule_failure_comments(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert a rule-based comment explaining each preview's latest failure into ``failure_comments``."""
    table_folder = resolve_output_folder(spark, output) / "failure_comments"
    return upsert(
        comments.build_rule_based_comments(_read_reports(spark, source)),
        table_folder,
        ["preview"],
        version=comments.REPORT_ORDER,
    )


def troubleshooting_briefs(
    spark: SparkSession, source: str, lines: int = briefs.MAX_OUTPUT_LINES
) -> DataFrame:
    """Collect the failed tests, pull request, test plan and log tail for every failed suite in every run."""
    resources, pushes, logs = read_tables(
        spark, source, "test_resources", "pr_pushes", "log_lines"
    )
    return briefs.build_failed_suite_briefs(
        extract_runs(resources), extract_plans(resources), pushes, logs, lines
    )


def failure_pattern_cube(spark: SparkSession, source: str) -> DataFrame:
    """Count failure patterns across pull requests by category and component, with all subtotals."""
    return diagnoses.build_pattern_cube(_read_reports(spark, source))


def provenance_edges(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each report's provenance graph to ``provenance_nodes`` and ``provenance_edges``, and return the edges."""
    reports = _read_reports(spark, source)
    folder = resolve_output_folder(spark, output)
    writes = [
        partial(
            write_table, provenance.build_nodes(reports), folder / "provenance_nodes"
        ),
        partial(
            write_table, provenance.build_edges(reports), folder / "provenance_edges"
        ),
    ]
    _, edges = run_concurrently(spark, writes)
    return edges


def provenance_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Trace every diagnosis back to the evidence, the commit and the pull request that it derives from."""
    return provenance.build_lineage(_read_reports(spark, source))


def failure_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster failures into incidents, linking them directly or transitively by shared high-relevance evidence."""
    return provenance.cluster_incidents(_read_reports(spark, source))
