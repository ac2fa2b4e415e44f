"""Truncate and reseed a working copy table, cascading to its dependent tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json, when

from shipshelf.catalog.intake import build_id_reset_records
from shipshelf.catalog.quality import ENFORCED_CHECKS, FOREIGN_KEYS
from shipshelf.catalog.working_copy import WorkingCopy
from shipshelf.functions.conditions import first_match
from shipshelf.functions.documents import LOSSLESS_JSON_OPTIONS
from shipshelf.operators.joins import union_by_name
from shipshelf.operators.ordered import with_global_row_number
from shipshelf.sources.schemas import CATALOG_TABLES

SEED_QUARANTINE_TABLE = "seed_quarantine"


def get_cascade_tables(table: str) -> list[str]:
    """Return ``table`` and all tables that reference it directly or transitively, parents before children."""
    if table not in CATALOG_TABLES:
        raise ValueError(f"the tables are {', '.join(CATALOG_TABLES)}, not {table!r}")
    cascade_tables = [table]
    for child in CATALOG_TABLES:
        if any(
            parent in cascade_tables for parent in FOREIGN_KEYS.get(child, {}).values()
        ):
            cascade_tables.append(child)
    return cascade_tables


def reset(catalog: WorkingCopy, table: str) -> None:
    """Truncate ``table`` and its dependent tables in one commit, restarting their ids at 1."""
    tables = get_cascade_tables(table)
    catalog.commit(
        replace={name: catalog.read(name).limit(0) for name in tables}
        | build_id_reset_records(catalog, tables)
    )


def reseed(catalog: WorkingCopy, table: str) -> DataFrame:
    """Reset and reload ``table`` and its dependents from the source in one commit, returning each source row's outcome.

    Accepted rows are renumbered from 1 in source id order, and foreign keys are remapped to match. Rejected rows are
    written to the ``seed_quarantine`` table with their ``reason``.
    """
    validated_tables = {}
    seeded_tables = {}
    rejected_dfs = []
    for name in get_cascade_tables(table):
        validated_tables[name] = validated_df = _validate_seed_rows(
            catalog, name, validated_tables
        )
        foreign_key_cols = {
            column: col("parent_id") for column in FOREIGN_KEYS.get(name, {})
        }
        accepted_df = validated_df.filter(col("reason").isNull()).withColumns(
            {"id": col("new_id"), **foreign_key_cols}
        )
        seeded_tables[name] = catalog.fitted(name, accepted_df)
        row_json = to_json(
            struct(*catalog.original(name).columns), LOSSLESS_JSON_OPTIONS
        ).alias("row")
        rejected_dfs.append(
            validated_df.dropna(subset=["reason"]).select(
                "table_name", "reason", row_json
            )
        )
    catalog.commit(
        replace=seeded_tables
        | build_id_reset_records(catalog, list(seeded_tables))
        | {SEED_QUARANTINE_TABLE: union_by_name(rejected_dfs)}
    )
    output_cols = [
        "table_name",
        col("id").alias("source_id"),
        "new_id",
        "parent_id",
        "reason",
    ]
    return union_by_name(
        validated_df.select(output_cols) for validated_df in validated_tables.values()
    )


def _validate_seed_rows(
    catalog: WorkingCopy, table: str, validated_tables: dict[str, DataFrame]
) -> DataFrame:
    """Return the source rows of ``table`` with a ``reason`` if rejected, or else ``new_id`` and ``parent_id``."""
    source_df = catalog.original(table).withColumns(
        {"table_name": lit(table), "parent_id": lit(None).cast("bigint")}
    )
    rejection_rules = {
        column: ~expr(check) for column, check in ENFORCED_CHECKS.get(table, {}).items()
    }
    for column, parent in FOREIGN_KEYS.get(table, {}).items():
        id_mapping = (
            validated_tables[parent].select("id", "new_id")
            if parent in validated_tables
            else catalog.read(parent).select("id", "id")
        )
        source_df = source_df.drop("parent_id").join(
            id_mapping.toDF(column, "parent_id"), column, "left"
        )
        rejection_rules["reference"] = (
            col(column).isNotNull() & col("parent_id").isNull()
        )
    is_accepted = col("reason").isNull()
    numbered_df = with_global_row_number(
        source_df.withColumn("reason", first_match(rejection_rules).cast("string")),
        [is_accepted.desc(), "id"],
    )
    return numbered_df.withColumns(
        {
            "new_id": when(is_accepted, col("position")),
            "parent_id": when(is_accepted, col("parent_id")),
        }
    )
