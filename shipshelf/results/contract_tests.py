"""Parse and summarize contract test results, which report whether each API operation conforms to its schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from shipshelf.functions.arrays import (
    flatten_arrays,
    count_where,
    explode_with_position,
)
from shipshelf.functions.conditions import first_match, is_true
from shipshelf.functions.documents import parse_array_elements, parse_document

RESULT_SCHEMA = "struct<success boolean, inProgress boolean, testCaseResults string>"
CASE_SCHEMA = "struct<operationName string, testStepResults string>"
STEP_SCHEMA = "struct<success boolean, message string>"

UNKNOWN_OPERATION = "?"
DEFAULT_FAILURE_MESSAGE = "schema violation"

UNREADABLE = "unreadable"
FINAL_VERDICTS = ("passed", "failed")


def parse_results(runs: DataFrame) -> DataFrame:
    """Parse each run's result document into a ``verdict`` and a flat ``steps`` array, skipping runs without one.

    The verdict uses the document's top-level success flag, even if the step results contradict it.
    """
    document = col("document")
    verdict_conditions = {
        UNREADABLE: document.isNull(),
        "in_progress": ~is_true(~document.inProgress),
        "passed": document.success,
    }
    return (
        runs.filter(col("contract_json").isNotNull())
        .withColumn("document", parse_document(col("contract_json"), RESULT_SCHEMA))
        .select(
            "run_name",
            "preview",
            first_match(verdict_conditions, otherwise="failed").alias("verdict"),
            flatten_arrays(
                transform(
                    parse_array_elements(document.testCaseResults, CASE_SCHEMA),
                    _parse_case_steps,
                )
            ).alias("steps"),
            when(document.isNull(), col("contract_json")).alias("unreadable_json"),
        )
    )


def explode_steps(results: DataFrame) -> DataFrame:
    """Return one row per step with its operation, success flag, message and run verdict."""
    steps = explode_with_position(results, "steps", "step", "run_name", "verdict")
    return steps.select("run_name", "verdict", "position", "step.*")


def count_steps_by_outcome(results: DataFrame) -> DataFrame:
    """Return each run's verdict and step counts by outcome. The counts are null unless the verdict is final."""
    is_final = col("verdict").isin(*FINAL_VERDICTS)
    total = size("steps")
    passed = count_where(col("steps"), lambda step: step.success)
    counts = {
        "total_steps": total,
        "passed_steps": passed,
        "failed_steps": total - passed,
    }
    return results.select(
        "run_name",
        "preview",
        "verdict",
        *[when(is_final, n.cast("bigint")).alias(name) for name, n in counts.items()]
    )


def summarize_operation_failures(results: DataFrame) -> DataFrame:
    """Return failure counts and the most frequent failure message per operation across finished runs."""
    is_failed = ~col("success")
    # Avoid filtering on the verdict: predicate pushdown would repeat the parsing for each condition it depends on.
    steps = results.select(
        "run_name", inline(when(col("verdict").isin(*FINAL_VERDICTS), col("steps")))
    )
    # Passed steps need no run or message, so partial aggregation leaves one row per operation before the shuffle.
    step_counts = steps.groupBy(
        "operation",
        when(is_failed, col("run_name")).alias("failed_run"),
        when(is_failed, coalesce("message", lit(DEFAULT_FAILURE_MESSAGE))).alias(
            "complaint"
        ),
    ).count()
    totals = step_counts.groupBy("operation").agg(
        F.sum("count").alias("steps"),
        F.sum(when(col("failed_run").isNotNull(), col("count")).otherwise(0)).alias(
            "failed_steps"
        ),
        count_distinct("failed_run").alias("failed_runs"),
    )
    sort_key = when(col("complaint").isNotNull(), struct(-col("times"), "complaint"))
    top_messages = (
        step_counts.groupBy("operation", "complaint")
        .agg(F.sum("count").alias("times"))
        .groupBy("operation")
        .agg(F.min(sort_key).complaint.alias("top_message"))
    )
    return totals.join(top_messages, "operation")


def _parse_case_steps(case: Column) -> Column:
    operation = coalesce(case.operationName, lit(UNKNOWN_OPERATION))
    return transform(
        parse_array_elements(case.testStepResults, STEP_SCHEMA),
        lambda step: struct(
            operation.alias("operation"),
            is_true(step.success).alias("success"),
            step.message.alias("message"),
        ),
    )
