"""Parse and aggregate logs from test jobs and application pods.

Lines are keyed by ``pod`` and ``line_no`` and may be duplicated. Each function projects the few values it needs
before deduplicating, to minimize the amount of text shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    format_string,
    get,
    left,
    length,
    lit,
    max_by,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    when,
)

from shipshelf.functions.conditions import any_of, first_match
from shipshelf.functions.text import (
    markdown_row,
    markdown_table,
    null_if_empty,
    or_blank,
    strip,
)
from shipshelf.operators.ranking import last_per_group, top_n_per_group
from shipshelf.operators.skew import apply_by_group_size
from shipshelf.results.runs import FAILED, SKIPPED, SUCCEEDED, SUITES

LINE_KEY = ("pod", "line_no")
TEST_JOB_SUFFIX = "-tests"
TAIL_LINES = 100
MIN_SIGNATURE_SHARE = 0.005
PASS = "PASS"
FAIL = "FAIL"

# Patterns for test runner output. Leading and trailing whitespace is ignored.
_STATUS_SUFFIX = r"(?::| \s*+\S)"
_CHECK_PREFIX = r"\A(PASS|FAIL):? *"
_NAME_DELIMITER = ": | — "
_PASSED_AND_FAILED = r"(?:Results: )?([0-9]{1,9}) passed, ([0-9]{1,9}) failed"
_PASSED_OF_TOTAL = r"([0-9]{1,9})/([0-9]{1,9}) request\(s\) passed"
_TOTALS_LINE = rf"\A\s*+(?:{_PASSED_AND_FAILED}|{_PASSED_OF_TOTAL})\s*+\z"
_STATUS_MISMATCH = r"expected ([0-9]{3}) got ([0-9]{3})(?![0-9])"
_ERROR_LINE = rf"\A\s*+(?:FAIL{_STATUS_SUFFIX}|ERROR|Traceback)"

# Each block is a bitmap stored in a bigint, with one bit per line.
_LINES_PER_BLOCK = 64


def parse_check_status(line: Column) -> Column:
    """Return 'PASS' or 'FAIL' if ``line`` reports a check; null otherwise, including near matches such as 'PASSED'."""
    patterns = {status: rf"\A\s*+{status}{_STATUS_SUFFIX}" for status in (PASS, FAIL)}
    # The substring check is much cheaper than the regex and rules out most lines.
    return first_match(
        {
            status: line.contains(status) & line.rlike(pattern)
            for status, pattern in patterns.items()
        }
    )


def filter_test_lines(lines: DataFrame) -> DataFrame:
    """Filter to test job log lines and add the ``suite`` and check ``status`` columns."""
    job = col("job")
    return lines.filter(job.endswith(TEST_JOB_SUFFIX)).withColumns(
        {
            "suite": left(job, length(job) - len(TEST_JOB_SUFFIX)),
            "status": parse_check_status(col("line")),
        }
    )


def checks(lines: DataFrame) -> DataFrame:
    """Return one row per check reported by a test job, with its status, name and detail."""
    check_lines = filter_test_lines(lines).filter(col("status").isNotNull())
    columns = [*LINE_KEY, "preview", "logged_at", "suite", "status"]
    message, suite = col("rest"), col("suite")
    has_suite_prefix = any_of(
        message.startswith(concat(suite, lit(delimiter))) for delimiter in " :"
    )
    without_suite = when(
        has_suite_prefix, substr(message, length(suite) + 1)
    ).otherwise(message)
    return (
        check_lines.select(
            *columns,
            regexp_replace(strip(col("line")), _CHECK_PREFIX, "").alias("rest"),
        )
        .distinct()
        .select(*columns, split(without_suite, _NAME_DELIMITER, 2).alias("parts"))
        .select(
            *columns,
            null_if_empty(strip(get("parts", 0))).alias("name"),
            null_if_empty(strip(get("parts", 1))).alias("detail"),
        )
    )


def reconcile_totals(lines: DataFrame) -> DataFrame:
    """Compare each test pod's parsed check counts with its last reported totals; a mismatch indicates missing lines."""

    def extract_count(pattern: str, group: int) -> Column:
        return regexp_extract("totals_line", pattern, group).try_cast("bigint")

    passed = coalesce(
        extract_count(_PASSED_AND_FAILED, 1), extract_count(_PASSED_OF_TOTAL, 1)
    )
    failed = coalesce(
        extract_count(_PASSED_AND_FAILED, 2),
        extract_count(_PASSED_OF_TOTAL, 2) - passed,
    )
    reported_counts = {"reported_passed": passed, "reported_failed": failed}
    line = col("line")
    parsed_lines = (
        filter_test_lines(lines)
        .withColumn(
            "totals_line",
            when(line.contains("passed") & line.rlike(_TOTALS_LINE), line),
        )
        .withColumns(
            reported_counts
            | {"totals_at": when(col("totals_line").isNotNull(), col("line_no"))}
        )
    )
    last_totals = {name: max_by(name, "totals_at") for name in reported_counts} | {
        "totals_at": F.max("totals_at")
    }
    verdict_conditions = {
        "no_totals": col("totals_at").isNull(),
        "match": (col("passed") == col("reported_passed"))
        & (col("failed") == col("reported_failed")),
    }
    return _count_checks_per_pod(parsed_lines, ["job"], last_totals).select(
        "pod",
        "job",
        "passed",
        "failed",
        *reported_counts,
        first_match(verdict_conditions, otherwise="mismatch").alias("verdict"),
    )


def summarize_cycles(lines: DataFrame) -> DataFrame:
    """Return one row per test cycle with each suite's status and counts, an ``overall`` verdict and ``started_at``.

    If a suite was retried, only its most recently started pod is used.
    """
    cycle_keys = ["preview", "correlation_id"]
    is_known_job = col("job").isin([suite + TEST_JOB_SUFFIX for suite in SUITES])
    cycle_lines = filter_test_lines(
        lines.filter(is_known_job & col("correlation_id").isNotNull())
    )
    pod_counts = _count_checks_per_pod(
        cycle_lines, [*cycle_keys, "suite"], {"logged_at": F.min("logged_at")}
    )
    attempt = struct("logged_at", "pod", "passed", "failed")
    cycles = pod_counts.groupBy(*cycle_keys).agg(
        F.min("logged_at").alias("started_at"),
        *[F.max(when(col("suite") == suite, attempt)).alias(suite) for suite in SUITES],
    )
    suite_cols = []
    for suite in SUITES:
        latest_attempt = col(suite)
        suite_cols += [
            first_match(
                {SKIPPED: latest_attempt.isNull(), FAILED: latest_attempt.failed > 0},
                SUCCEEDED,
            ).alias(f"{suite}_status"),
            coalesce(latest_attempt.passed, lit(0)).alias(f"{suite}_passed"),
            coalesce(latest_attempt.failed, lit(0)).alias(f"{suite}_failed"),
        ]
    overall = first_match(
        {FAILED: any_of(col(suite).failed > 0 for suite in SUITES)}, otherwise=SUCCEEDED
    )
    return cycles.select(
        *cycle_keys, *suite_cols, overall.alias("overall"), "started_at"
    )


def results_comments(cycles: DataFrame) -> DataFrame:
    """Render each preview's latest cycle from ``summarize_cycles`` as a Markdown ``comment_body``."""
    rows = [
        markdown_row(
            lit(suite),
            *[col(f"{suite}_{field}") for field in ("status", "passed", "failed")],
        )
        for suite in SUITES
    ]
    table = markdown_table(["Suite", "Status", "Passed", "Failed"], array(*rows))
    body = format_string("## Test results: %s\n\n%s", "overall", table)
    latest_cycles = last_per_group(
        cycles, ["preview"], ["started_at", "correlation_id"]
    )
    return latest_cycles.select(
        "preview", "started_at", "correlation_id", body.alias("comment_body")
    )


def count_status_mismatches(lines: DataFrame) -> DataFrame:
    """Count failed checks by suite and by expected and actual HTTP status."""
    line = col("line")
    group_keys = ["suite", "expected", "actual"]
    expected, actual = (
        regexp_extract(line, _STATUS_MISMATCH, group).cast("int") for group in (1, 2)
    )
    return (
        filter_test_lines(lines)
        .filter((col("status") == FAIL) & line.rlike(_STATUS_MISMATCH))
        .select(
            *LINE_KEY,
            "preview",
            "logged_at",
            "suite",
            expected.alias("expected"),
            actual.alias("actual"),
        )
        .distinct()
        .groupBy(*group_keys)
        .agg(
            count("*").alias("failures"),
            count_distinct("preview").alias("previews"),
            F.max("logged_at").alias("last_seen_at"),
        )
    )


def concat_lines(*order: str) -> Column:
    """Aggregate ``line`` values into a newline-delimited string sorted by ``order``. Groups must be bounded in size."""
    lines = collect_list(struct(*order, or_blank(col("line")).alias("line")))
    return array_join(sort_array(lines).line, "\n")


def get_log_tails(lines: DataFrame, limit: int = TAIL_LINES) -> DataFrame:
    """Return each pod's last ``limit`` lines as text, along with its line count and number of missing lines."""

    def aggregate_tails(df: DataFrame) -> DataFrame:
        tail_lines = top_n_per_group(df.distinct(), ["pod"], [desc("line_no")], limit)
        return tail_lines.groupBy("pod").agg(
            F.min("line_no").alias("first_line_no"),
            concat_lines("line_no").alias("tail"),
        )

    lines_with_bounds = lines.withColumns(
        {"lowest": col("line_no"), "highest": col("line_no").cast("bigint")}
    )
    min_max_aggs = {"lowest": F.min("lowest"), "highest": F.max("highest")}
    missing_count = col("highest") - col("lowest") + 1 - col("line_count")
    counts = _count_per_pod(
        lines_with_bounds, [], {"line_count": lit(True)}, min_max_aggs
    )
    tails = apply_by_group_size(
        lines.select(*LINE_KEY, "line"),
        ["pod"],
        small=aggregate_tails,
        large=aggregate_tails,
    )
    return counts.select(
        "pod", "line_count", missing_count.alias("missing_lines")
    ).join(tails, "pod")


def find_frequent_error_signatures(
    lines: DataFrame, min_share: float = MIN_SIGNATURE_SHARE
) -> DataFrame:
    """Find error signatures (messages with numbers masked) that account for at least ``min_share`` of all error lines.

    Deduplication requires a shuffle anyway and exact counts add little to that cost, so no approximate sketch is used.
    """
    counts = (
        lines.filter(col("line").rlike(_ERROR_LINE))
        .select(
            *LINE_KEY,
            regexp_replace(strip(col("line")), "[0-9]+", "#").alias("signature"),
        )
        .distinct()
        .groupBy("signature")
        .agg(count("*").alias("estimated_lines"))
    )
    counts_with_total = counts.withColumn(
        "total_lines", counts.agg(F.sum("estimated_lines")).scalar()
    )
    return counts_with_total.filter(
        col("estimated_lines") / col("total_lines") >= min_share
    )


def _count_checks_per_pod(
    lines: DataFrame, keys: list[str], extra_aggs: dict[str, Column]
) -> DataFrame:
    return _count_per_pod(
        lines,
        keys,
        {"passed": col("status") == PASS, "failed": col("status") == FAIL},
        extra_aggs,
    )


def _count_per_pod(
    lines: DataFrame,
    keys: list[str],
    conditions: dict[str, Column],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    """Count the distinct lines matching each of ``conditions``, grouped by ``keys`` and pod.

    Each block of lines is encoded as a bitmap. Duplicates set the same bit, and each task shuffles one row per
    block instead of one per line. ``extra_aggs`` are applied twice: to the lines, then to the per-block results.
    """
    bit_offset = pmod("line_no", lit(_LINES_PER_BLOCK))
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    aliased_aggs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return (
        lines.groupBy(*keys, "pod", col("line_no") - bit_offset)
        .agg(
            *[
                bit_or(when(condition, bit_mask).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ],
            *aliased_aggs,
        )
        .groupBy(*keys, "pod")
        .agg(
            *[F.sum(bit_count(name)).alias(name) for name in conditions], *aliased_aggs
        )
    )
