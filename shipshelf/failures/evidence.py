"""Views of the evidence in stored reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shipshelf.failures.levels import GRAPH_LEVEL, explode_levels
from shipshelf.functions.arrays import explode_with_position, select_fields, sorted_set
from shipshelf.functions.conditions import first_match
from shipshelf.functions.text import contains_any_term

RELEVANCE_LEVELS = ("high", "medium", "low")
# Keywords used to infer the relevance of an unrated message; defaults to low if none match.
RELEVANCE_TERMS = {
    "high": (
        "evicted",
        "pending",
        "notready",
        "traceback",
        "assertionerror",
        "exception",
        "timeout",
        "at limit",
    ),
    "medium": ("backoff", "back-off", "exit code"),
}


def build_bundles_by_level(reports: DataFrame) -> DataFrame:
    """Return each report's evidence ids at every level up to its captured level."""
    bundles = explode_levels(
        reports.withColumn("evidence", select_fields("evidence", "id", "type"))
    ).select(
        col("name").alias("report_name"),
        "level",
        sorted_set(col("evidence.id")).alias("evidence_ids"),
    )
    return bundles.withColumns(
        {"item_count": size("evidence_ids"), "has_graph": col("level") == GRAPH_LEVEL}
    )


def relevance(item: Column) -> Column:
    """Return an item's stored relevance if valid, otherwise infer it from the message."""
    keyword_matches = {
        level: contains_any_term(item.message, terms)
        for level, terms in RELEVANCE_TERMS.items()
    }
    return when(item.relevance.isin(*RELEVANCE_LEVELS), item.relevance).otherwise(
        first_match(keyword_matches, otherwise="low")
    )


def rank_evidence(reports: DataFrame) -> DataFrame:
    """Deduplicate each report's evidence by id, keeping the first occurrence, and rank it by descending relevance.

    Ranking uses array functions within each report's row to avoid a shuffle.
    """

    def to_rated_item(item: Column, index: Column) -> Column:
        return struct(
            item.id.alias("evidence_id"),
            index.alias("index"),
            item["type"].alias("type"),
            relevance(item).alias("relevance"),
            item.redacted.eqNullSafe(True).alias("redacted"),
        )

    def is_first_occurrence(item: Column, index: Column) -> Column:
        return item.evidence_id.isNotNull() & ~item.evidence_id.eqNullSafe(
            get("by_id", index - 1).evidence_id
        )

    def with_sort_key(item: Column) -> Column:
        return struct(
            array_position(lit(list(RELEVANCE_LEVELS)), item.relevance).alias("rank"),
            item.alias("item"),
        )

    items = select_fields("evidence", "id", "type", "message", "relevance", "redacted")
    with_sorted_items = reports.withColumns(
        {
            "report_name": col("name"),
            "by_id": sort_array(transform(items, to_rated_item)),
        }
    )
    ranked = sort_array(
        transform(F.filter("by_id", is_first_occurrence), with_sort_key)
    ).item
    return explode_with_position(
        with_sorted_items, ranked, "item", "report_name"
    ).select(
        "report_name",
        "item.evidence_id",
        "item.type",
        "item.relevance",
        "item.redacted",
        "position",
    )
