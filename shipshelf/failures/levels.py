"""Cumulative evidence levels, from logs only (C1) to all evidence plus a provenance graph (C5)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from shipshelf.functions.arrays import or_empty
from shipshelf.functions.conditions import translate
from shipshelf.functions.text import null_if_empty, upper

LEVELS = ("C1", "C2", "C3", "C4", "C5")
ALL_TYPES_LEVEL = "C4"
GRAPH_LEVEL = "C5"
INVALID = "invalid"
# The lowest level that includes each evidence type. Unlisted types default to ALL_TYPES_LEVEL.
MIN_LEVEL_BY_TYPE = {
    "PodLog": "C1",
    "JobLog": "C1",
    "KubernetesEvent": "C2",
    "TestResult": "C3",
}


def parse_level(level: str | None) -> str:
    """Parse a user-supplied level case-insensitively, defaulting to the highest."""
    normalized = (level or GRAPH_LEVEL).upper()
    if normalized not in LEVELS:
        raise ValueError(f"the evidence levels are {', '.join(LEVELS)}, not {level!r}")
    return normalized


def normalize_level(level: Column) -> Column:
    """Uppercase a stored level, defaulting to the highest if null or empty. The result is not validated."""
    return coalesce(upper(null_if_empty(level)), lit(GRAPH_LEVEL))


def is_included_at_level(evidence_type: Column, level: Column) -> Column:
    """Check whether an evidence type is included at ``level``, which must be valid."""
    return (
        coalesce(translate(evidence_type, MIN_LEVEL_BY_TYPE), lit(ALL_TYPES_LEVEL))
        <= level
    )


def filter_evidence_by_level(evidence: Column, level: Column) -> Column:
    """Return the ``evidence`` items included at ``level``, which must be valid. The result is never null."""
    return or_empty(
        F.filter(
            evidence,
            lambda item: item.isNotNull() & is_included_at_level(item["type"], level),
        )
    )


def explode_levels(reports: DataFrame) -> DataFrame:
    """Explode each report into one row per ``level`` up to its captured level, with that level's ``evidence``.

    A report with an unknown captured level yields a single row with level 'invalid' and no evidence.
    """
    captured_level = normalize_level(col("level"))
    level = col("level")
    available_levels = F.filter(
        lit(list(LEVELS)), lambda candidate: candidate <= captured_level
    )
    levels = when(captured_level.isin(*LEVELS), available_levels).otherwise(
        lit([INVALID])
    )
    evidence = or_empty(
        when(level != INVALID, filter_evidence_by_level(col("evidence"), level))
    )
    return reports.withColumn("level", explode(levels)).withColumn("evidence", evidence)
