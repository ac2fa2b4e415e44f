"""Readers for the raw files produced by the delivery tools. Each returns the columns of an input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    inline,
    lit,
    map_entries,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    transform,
    try_variant_get,
    url_decode,
)

from shipshelf.functions.documents import STRICT_JSON_OPTIONS
from shipshelf.operators.ordered import count_before, scan
from shipshelf.sources.schemas import PLANNED_TESTS, TABLE_SCHEMAS

_LOG_PATH = r"([^/]+)/([^/]+)/([^/]+)\.log\z"
_TIMESTAMP_PREFIX = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+(?:Z|[+-][0-9:]+)) "

_KEY_VALUES = "array<struct<key string, value string>>"
_TAGS = "array<struct<key string, type string, value string>>"
# A trace may use either the traces table schema or the camelCase schema of a tracing server's query API.
_TRACE_DOCUMENT = f"""
    trace_id string, traceID string, processes variant,
    spans array<struct<
        span_id string, spanID string, parent_id string, references array<struct<refType string, spanID string>>,
        process_id string, processID string, operation string, operationName string,
        start_us bigint, startTime bigint, duration_us bigint, duration bigint,
        tags {_TAGS}, logs array<struct<fields {_KEY_VALUES}>>>>"""

# A resource may use either the test_resources table schema or the nested schema of the cluster API.
_RESOURCE_DOCUMENT = f"""{TABLE_SCHEMAS["test_resources"]},
    metadata struct<name string, creationTimestamp timestamp>,
    spec struct<
        previewRef struct<name string>, testPlanRef struct<name string>, correlationID string, commitSHA string,
        startedAt timestamp, generatedBy string, generatedAt timestamp, expiresAt timestamp, confidence int,
        mustRun {PLANNED_TESTS}, shouldRun {PLANNED_TESTS}, canSkip {PLANNED_TESTS}, rationale string>,
    status struct<
        finishedAt timestamp, results array<struct<suite string, name string, status string, durationSeconds int>>>"""
# Maps table columns to their source fields in the nested schema.
_RESOURCE_FIELDS = {
    "name": ["metadata.name"],
    "preview": ["spec.previewRef.name"],
    "correlation_id": ["spec.correlationID"],
    "commit_sha": ["spec.commitSHA"],
    "created_at": ["spec.startedAt", "metadata.creationTimestamp"],
    "produced_by": ["spec.generatedBy"],
    "produced_at": ["spec.generatedAt"],
    "expires_at": ["spec.expiresAt"],
    "confidence": ["spec.confidence"],
    "must_run": ["spec.mustRun"],
    "should_run": ["spec.shouldRun"],
    "can_skip": ["spec.canSkip"],
    "rationale": ["spec.rationale"],
    "plan_name": ["spec.testPlanRef.name"],
    "finished_at": ["status.finishedAt"],
    "results": ["status.results"],
}


def read_resource_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``test_resources`` from JSON files of the form ``{"items": [...]}``."""
    resources = _read_lists(spark, folder, "items", _RESOURCE_DOCUMENT)
    coalesced_cols = {
        column: coalesce(
            column,
            *[col(field).cast(resources.schema[column].dataType) for field in fields],
        )
        for column, fields in _RESOURCE_FIELDS.items()
    }
    return resources.withColumns(coalesced_cols).drop("metadata", "spec", "status")


def read_trace_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``traces`` from JSON files of the form ``{"data": [...]}``."""
    process_array = try_variant_get(
        "processes",
        "$",
        f"array<struct<process_id string, service string, tags {_KEY_VALUES}>>",
    )
    process_map = try_variant_get(
        "processes", "$", f"map<string, struct<serviceName string, tags {_KEY_VALUES}>>"
    )
    processes_from_map = transform(
        map_entries(process_map),
        lambda entry: struct(
            entry.key.alias("process_id"),
            entry.value.serviceName.alias("service"),
            entry.value.tags.alias("tags"),
        ),
    )
    return _read_lists(spark, folder, "data", _TRACE_DOCUMENT).select(
        coalesce("trace_id", "traceID").alias("trace_id"),
        transform("spans", _normalize_span).alias("spans"),
        coalesce(process_array, processes_from_map).alias("processes"),
    )


def read_pod_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``log_lines`` from text files named ``<preview>/<job>/<pod>.log`` at any depth under ``folder``.

    A line may start with an ISO-8601 timestamp and a space; otherwise the file's modification time is used. Large
    files are read in parallel splits, with line numbers continuing across splits.
    """
    raw_lines = spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter="*.log"
    ).select(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_modification_time",
        monotonically_increasing_id().alias("read_order"),
    )
    numbered_lines = scan(
        raw_lines,
        ["file_path"],
        ["file_block_start", "read_order"],
        earlier_lines=count_before(),
    )
    preview, job, pod = (_extract_path_part(_LOG_PATH, group) for group in (1, 2, 3))
    line_timestamp = regexp_extract("value", _TIMESTAMP_PREFIX, 1).try_cast("timestamp")
    return numbered_lines.select(
        preview.alias("preview"),
        lit(None).cast("string").alias("correlation_id"),
        job.alias("job"),
        pod.alias("pod"),
        (col("earlier_lines") + 1).cast("int").alias("line_no"),
        coalesce(line_timestamp, "file_modification_time").alias("logged_at"),
        regexp_replace("value", _TIMESTAMP_PREFIX, "").alias("line"),
    )


def read_numstat_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``deployment_id`` and ``numstat`` from ``git diff --numstat`` output in ``<deployment_id>.numstat`` files."""
    files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.numstat"
    )
    return files.select("value", "_metadata.file_path").select(
        _extract_path_part(r"([^/]+)\.numstat\z", 1)
        .cast("bigint")
        .alias("deployment_id"),
        col("value").alias("numstat"),
    )


def _read_lists(
    spark: SparkSession, folder: str, array_field: str, element_schema: str
) -> DataFrame:
    """Read one JSON document per file and explode ``array_field`` into rows. A malformed file fails the job."""
    options = {
        **STRICT_JSON_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "recursiveFileLookup": "true",
    }
    documents = (
        spark.read.schema(f"{array_field} array<struct<{element_schema}>>")
        .options(**options)
        .json(folder)
    )
    return documents.select(inline(array_compact(array_field)))


def _extract_path_part(pattern: str, group: int) -> Column:
    """Extract a regex group from the ``file_path`` URI and URL-decode it, preserving literal plus signs."""
    return url_decode(
        replace(regexp_extract("file_path", pattern, group), lit("+"), lit("%2B"))
    )


def _normalize_span(span: Column) -> Column:
    parent_refs = F.filter(span["references"], lambda ref: ref.refType == "CHILD_OF")
    return struct(
        coalesce(span.span_id, span.spanID).alias("span_id"),
        coalesce(span.parent_id, get(parent_refs, 0).spanID).alias("parent_id"),
        coalesce(span.process_id, span.processID).alias("process_id"),
        coalesce(span.operation, span.operationName).alias("operation"),
        coalesce(span.start_us, span.startTime).alias("start_us"),
        coalesce(span.duration_us, span.duration).alias("duration_us"),
        span.tags.alias("tags"),
        span.logs.alias("logs"),
    )
