"""Build pull request comments about failures from an agent's raw JSON-RPC reply or a rule-based diagnosis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    size,
    transform,
    when,
)

from shipshelf.failures.rules import with_diagnosis
from shipshelf.functions.arrays import flatten_arrays, last_element, sorted_set
from shipshelf.functions.conditions import first_match
from shipshelf.functions.documents import parse_array_elements, parse_document
from shipshelf.functions.redaction import redact
from shipshelf.functions.text import markdown_row, markdown_table, null_if_empty
from shipshelf.operators.ranking import last_per_group

REPORT_ORDER = ("detected_at", "report_name")

PART_SCHEMA = "struct<kind string, text string>"
MESSAGE_SCHEMA = "struct<parts string>"
REPLY_SCHEMA = f"""struct<
    error string, result struct<status struct<state string, message {MESSAGE_SCHEMA}>, artifacts string>>"""

# Failures in these suites put API clients or data at risk.
HIGH_RISK_SUITES = ("contract", "migration")


def risk_level(failed_suite: Column, category: Column) -> Column:
    """Derive a failure's risk level from its suite and root cause category."""
    risk_conditions = {
        "HIGH": failed_suite.isin(*HIGH_RISK_SUITES),
        "INFO": category == "infrastructure",
        "LOW": category == "test-reliability",
    }
    return first_match(risk_conditions, otherwise="MEDIUM")


def extract_agent_analyses(reports: DataFrame) -> DataFrame:
    """Return the agent's reply status, its analysis text and the failure's risk level for each report.

    The text comes from the reply's artifacts, falling back to its status message. The risk level is based on the
    latest stored diagnosis.
    """
    reply = col("reply")
    phase_conditions = {
        "Missing": col("agent_reply").isNull(),
        "Failed": reply.isNull()
        | reply.error.isNotNull()
        | (reply.result.status.state == "failed"),
    }
    phase = first_match(phase_conditions, otherwise="Succeeded")
    artifacts = parse_array_elements(reply.result.artifacts, MESSAGE_SCHEMA)
    text = coalesce(
        _extract_message_text(artifacts),
        _extract_message_text(array(reply.result.status.message)),
    )
    return reports.withColumn(
        "reply", parse_document(col("agent_reply"), REPLY_SCHEMA)
    ).select(
        col("name").alias("report_name"),
        "preview",
        phase.alias("phase"),
        when(phase == "Succeeded", text).alias("analysis"),
        risk_level(col("failed_suite"), last_element(col("diagnoses.category"))).alias(
            "risk_level"
        ),
    )


def build_rule_based_comments(reports: DataFrame) -> DataFrame:
    """Render a Markdown ``comment_body`` for each preview's latest failure, without using an agent.

    The comment includes the risk level, the rule-based diagnosis, its redacted supporting evidence and the next step.
    """
    renamed_reports = reports.withColumnRenamed("name", "report_name")
    latest_reports = with_diagnosis(
        last_per_group(renamed_reports, ["preview"], REPORT_ORDER)
    )
    evidence_rows = sorted_set(
        transform(
            "support", lambda item: markdown_row(item["type"], redact(item.message))
        )
    )
    body = concat_ws(
        "\n\n",
        format_string("## Failure analysis: %s risk", "risk_level"),
        concat(lit("**Failed suite:** "), null_if_empty(col("failed_suite"))),
        format_string("**Likely cause (%s):** %s", "category", "probable_cause"),
        when(
            size("support") > 0, markdown_table(["Evidence", "Message"], evidence_rows)
        ),
        format_string("**Next step:** %s\n\n`%s`", "suggested_fix", "debug_command"),
    )
    reports_with_risk = latest_reports.withColumn(
        "risk_level", risk_level(col("failed_suite"), col("category"))
    )
    return reports_with_risk.select(
        "preview", *REPORT_ORDER, "category", "risk_level", body.alias("comment_body")
    )


def _extract_message_text(messages: Column) -> Column:
    parts = flatten_arrays(
        transform(
            messages, lambda message: parse_array_elements(message.parts, PART_SCHEMA)
        )
    )
    texts = F.filter(
        parts, lambda part: (part.kind == "text") & part.text.isNotNull()
    ).text
    return when(array_size(texts) > 0, array_join(texts, "\n"))
