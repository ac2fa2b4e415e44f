"""Validation, scoring and aggregation of the diagnoses stored in failure reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    size,
    when,
)

from shipshelf.failures.levels import normalize_level
from shipshelf.functions.arrays import explode_with_position, select_fields, sorted_set
from shipshelf.functions.conditions import is_true

GROUNDED = "grounded"
FREEFORM = "freeform"
DEFAULT_ENGINE = "rule"
UNKNOWN = "unknown"


def explode_diagnoses(reports: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per ``diagnosis``, with its ``position``, ``cited`` ids and the report's ``known`` ids."""
    with_known_ids = reports.withColumns(
        {"report_name": col("name"), "known": sorted_set(col("evidence.id"))}
    )
    diagnoses = select_fields(
        "diagnoses", "engine", "mode", "level", "category", "component", "evidence_refs"
    )
    exploded = explode_with_position(
        with_known_ids, diagnoses, "diagnosis", "report_name", "known", *extra_cols
    )
    return exploded.withColumns(
        {
            "mode": coalesce("diagnosis.mode", lit(GROUNDED)),
            "cited": sorted_set(col("diagnosis.evidence_refs")),
        }
    )


def validate_citations() -> dict[str, Column]:
    """Derive ``kept_refs``, ``unknown_refs`` and ``grounded`` from the ``mode``, ``cited`` and ``known`` columns.

    Unknown citations are stripped, except in freeform mode. A diagnosis that cites nothing is not grounded.
    """
    unknown_refs = array_except("cited", "known")
    return {
        "kept_refs": when(col("mode") == FREEFORM, col("cited")).otherwise(
            array_intersect("cited", "known")
        ),
        "unknown_refs": unknown_refs,
        "grounded": (size("cited") > 0) & (size(unknown_refs) == 0),
    }


def check_grounding(reports: DataFrame) -> DataFrame:
    """Check whether each diagnosis cites only evidence from its own report."""
    validation_cols = validate_citations()
    return (
        explode_diagnoses(reports)
        .withColumns(validation_cols)
        .select("report_name", "position", "mode", *validation_cols)
    )


def score_diagnoses(reports: DataFrame) -> DataFrame:
    """Score each diagnosis against its report's confirmed cause, skipping reports without one."""
    labeled = explode_diagnoses(
        reports.dropna(subset=["true_category"]), "true_category", "true_component"
    )
    category_hit = is_true(col("diagnosis.category") == col("true_category"))
    return labeled.select(
        "report_name",
        "position",
        coalesce("diagnosis.engine", lit(DEFAULT_ENGINE)).alias("engine"),
        "mode",
        normalize_level(col("diagnosis.level")).alias("level"),
        "diagnosis.category",
        "true_category",
        "diagnosis.component",
        "true_component",
        category_hit.alias("category_hit"),
        is_true(
            category_hit & (col("diagnosis.component") == col("true_component"))
        ).alias("full_hit"),
        validate_citations()["grounded"].alias("grounded"),
    )


def accuracy(scores: DataFrame) -> DataFrame:
    """Aggregate the output of ``score_diagnoses`` by engine, mode and evidence level."""
    totals = scores.groupBy("engine", "mode", "level").agg(
        count("*").alias("diagnoses"),
        count_if("category_hit").alias("category_hits"),
        count_if("full_hit").alias("full_hits"),
        count_if(~col("grounded")).alias("ungrounded"),
    )
    numerators = {"accuracy": "category_hits", "ungrounded_rate": "ungrounded"}
    return totals.withColumns(
        {
            rate_col: col(count_col) / col("diagnoses")
            for rate_col, count_col in numerators.items()
        }
    )


def build_pattern_cube(reports: DataFrame) -> DataFrame:
    """Count diagnoses by category and component, with all subtotals; null marks a subtotal."""
    diagnoses = select_fields("diagnoses", "category", "component", "severity")
    return (
        reports.select("name", "preview", "detected_at", inline(diagnoses))
        .fillna(UNKNOWN, ["category", "component"])
        .cube("category", "component")
        .agg(
            count("*").alias("diagnoses"),
            count_if(col("severity") == "critical").alias("critical"),
            count_distinct("name").alias("reports"),
            count_distinct("preview").alias("previews"),
            F.max("detected_at").alias("last_detected_at"),
        )
    )
