"""Rule-based diagnosis. Rules cite only the evidence they match, so they cannot fabricate citations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    exists,
    lit,
    struct,
    when,
)

from shipshelf.failures.diagnoses import UNKNOWN
from shipshelf.failures.levels import (
    INVALID,
    filter_evidence_by_level,
    parse_level,
    explode_levels,
)
from shipshelf.functions.arrays import select_fields, sorted_set
from shipshelf.functions.conditions import all_of, any_of, first_match, translate
from shipshelf.functions.text import contains_any_term
from shipshelf.operators.joins import union_by_name
from shipshelf.previews.updates import preview_namespace

# Diagnosis fields that describe the failure, and those that describe its remediation.
FINDING_FIELDS = ("component", "severity", "probable_cause")
ADVICE_FIELDS = ("suggested_fix", "debug_command")


@dataclass(frozen=True)
class EvidencePattern:
    """Matches evidence whose message contains any of ``terms``, optionally restricted to ``types``."""

    terms: Sequence[str]
    types: Sequence[str] = ()

    def shown_by(self, item: Column) -> Column:
        contains_term = contains_any_term(item.message, self.terms)
        return (
            item["type"].isin(*self.types) & contains_term
            if self.types
            else contains_term
        )


@dataclass(frozen=True)
class Rule:
    """A diagnosis that applies when a report's evidence matches every pattern in ``signs``."""

    category: str
    signs: Sequence[EvidencePattern]
    component: str
    severity: str
    probable_cause: str
    suggested_fix: str
    debug_command: str

    def applies(self, evidence: Column) -> Column:
        return all_of(exists(evidence, pattern.shown_by) for pattern in self.signs)

    def support(self, evidence: Column) -> Column:
        return F.filter(
            evidence,
            lambda item: any_of(pattern.shown_by(item) for pattern in self.signs),
        )


# The first matching rule is used. The last rule has no patterns and acts as the fallback.
RULES = (
    Rule(
        "infrastructure",
        [EvidencePattern(("evicted", "notready", "oomkilled"))],
        component="infrastructure",
        severity="critical",
        probable_cause="The cluster withdrew a node, a pod or its memory.",
        suggested_fix="Deploy again, and choose a larger resource tier if it recurs.",
        debug_command="kubectl get events --field-selector type=Warning",
    ),
    Rule(
        "database",
        [EvidencePattern(("deadlock", "foreign key", "relation", "column"))],
        component="database",
        severity="critical",
        probable_cause="A statement clashed with the database's schema, constraints or locks.",
        suggested_fix="Check that the migrations have run and that the queries match them.",
        debug_command="kubectl logs job/db-migrate",
    ),
    Rule(
        "configuration",
        [EvidencePattern(("not set", "configmap"))],
        component="backend",
        severity="warning",
        probable_cause="A setting that the preview needs is missing.",
        suggested_fix="Add the setting that the evidence names to the preview's spec.",
        debug_command="kubectl get configmaps",
    ),
    Rule(
        "observability",
        [
            EvidencePattern(("slow",), types=("TraceSpan",)),
            EvidencePattern(("timeout",), types=("PodLog", "JobLog")),
        ],
        component="backend",
        severity="warning",
        probable_cause="A slow call made a request time out.",
        suggested_fix="Follow the slow trace's critical path to the call that takes the time.",
        debug_command="kubectl top pods",
    ),
    Rule(
        "application",
        [EvidencePattern(("traceback", "exception", "assertionerror"))],
        component="backend",
        severity="critical",
        probable_cause="The application raised an error or gave a wrong result.",
        suggested_fix="Compare the place of the error with the files that the push has changed.",
        debug_command="kubectl logs deployment/backend",
    ),
    Rule(
        "test-reliability",
        [EvidencePattern(("flaky", "retry"))],
        component="tests",
        severity="info",
        probable_cause="A test gives different results for the same code.",
        suggested_fix="Run the suite again, and make the test independent of timing and order.",
        debug_command="kubectl get jobs",
    ),
    Rule(
        UNKNOWN,
        [],
        component=UNKNOWN,
        severity="info",
        probable_cause="The evidence matches no rule.",
        suggested_fix="Read the evidence by hand, the most relevant items first.",
        debug_command="kubectl describe pods",
    ),
)


def with_diagnosis(reports: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the diagnosis from the first rule matching a report's ``evidence``, with the matched items in ``support``."""
    evidence = col("evidence")
    supporting_items = translate(
        col("category"), {rule.category: rule.support(evidence) for rule in rules}
    )
    return (
        reports.withColumn(
            "category",
            first_match({rule.category: rule.applies(evidence) for rule in rules}),
        )
        .withColumns(_diagnosis_columns(rules) | {"support": supporting_items})
        .withColumn("evidence_refs", sorted_set(col("support.id")))
    )


def diagnose(
    reports: DataFrame, level: str | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Diagnose each report using only the evidence included at ``level``."""
    filtered = reports.withColumn(
        "evidence",
        filter_evidence_by_level(_select_evidence_fields(), lit(parse_level(level))),
    )
    diagnosed = with_diagnosis(filtered, rules).withColumnRenamed("name", "report_name")
    return diagnosed.select(
        "report_name", "category", "evidence_refs", *FINDING_FIELDS, *ADVICE_FIELDS
    )


def diagnose_captured(
    headers: DataFrame, items: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Diagnose reports whose evidence is stored as one row per item and can therefore be arbitrarily large.

    Each result includes the number of supporting items and one example.
    """
    item = struct("evidence_id", "type", "message")
    category = col("category")

    def aggregate_matches(rule: Rule) -> Column:
        supporting_item = when(
            any_of(pattern.shown_by(item) for pattern in rule.signs), item
        )
        return struct(
            all_of(bool_or(pattern.shown_by(item)) for pattern in rule.signs).alias(
                "applies"
            ),
            count(supporting_item).alias("supporting_items"),
            F.min(supporting_item).alias("example"),
        ).alias(rule.category)

    rule_results = (
        union_by_name([headers.select("report_name", "preview"), items])
        .groupBy("report_name")
        .agg(
            F.max("preview").alias("preview"),
            count("evidence_id").alias("items"),
            *map(aggregate_matches, rules)
        )
    )
    return (
        rule_results.withColumn(
            "category",
            first_match({rule.category: col(rule.category).applies for rule in rules}),
        )
        .withColumn(
            "winner",
            translate(category, {rule.category: col(rule.category) for rule in rules}),
        )
        .withColumns(_diagnosis_columns(rules))
        .select(
            "report_name",
            "category",
            *FINDING_FIELDS,
            *ADVICE_FIELDS,
            "items",
            "winner.supporting_items",
            "winner.example.*"
        )
    )


def compute_accuracy_by_level(
    reports: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Compute rule accuracy by evidence level and confirmed category; a null category marks a level's total."""
    labeled = reports.dropna(subset=["true_category"]).withColumn(
        "evidence", _select_evidence_fields()
    )
    reports_by_level = explode_levels(labeled).filter(col("level") != INVALID)
    category = col("category")
    return (
        with_diagnosis(reports_by_level, rules)
        .withColumns(
            {
                "hit": category == col("true_category"),
                "undiagnosed": category == UNKNOWN,
            }
        )
        .groupingSets([["level", "true_category"], ["level"]], "level", "true_category")
        .agg(
            count("*").alias("reports"),
            count_if("hit").alias("hits"),
            count_if("undiagnosed").alias("undiagnosed"),
        )
        .withColumn("accuracy", col("hits") / col("reports"))
    )


def _diagnosis_columns(rules: Sequence[Rule]) -> dict[str, Column]:
    """Look up the diagnosis fields by the ``category`` column, scoping the debug command to ``preview``'s namespace."""
    columns = {
        field: translate(
            col("category"), {rule.category: getattr(rule, field) for rule in rules}
        )
        for field in (*FINDING_FIELDS, *ADVICE_FIELDS)
    }
    return columns | {
        "debug_command": concat(
            columns["debug_command"], lit(" -n "), preview_namespace(col("preview"))
        )
    }


def _select_evidence_fields() -> Column:
    return select_fields("evidence", "id", "type", "message")
