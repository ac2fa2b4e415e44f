"""Versioned schema migrations for the catalogue.

Version 1 creates the four tables. Each migration commits its tables together with the resulting schema version, so an
interrupted run resumes from the last committed version.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shipshelf.catalog.working_copy import COLUMN_DEFAULTS, WorkingCopy
from shipshelf.sources.schemas import CATALOG_TABLES
from shipshelf.sources.tables import read_validated_table

VERSION_TABLE = "schema_version"


@dataclass(frozen=True)
class Migration:
    """A reversible change to one table."""

    table: str
    up: Callable[[DataFrame], DataFrame]
    down: Callable[[DataFrame], DataFrame]


def add_column(table: str, column: str) -> Migration:
    """Build a migration that adds a column and backfills existing rows with its default value."""
    return Migration(
        table,
        up=lambda df: df.withColumn(column, expr(COLUMN_DEFAULTS[column])),
        down=lambda df: df.drop(column),
    )


# Maps each version to the migration that upgrades to it from the previous version.
MIGRATIONS = {2: add_column("products", "featured")}
FIRST_VERSION = 1
LATEST_VERSION = max(MIGRATIONS)


def schema_version(catalog: WorkingCopy) -> int:
    """Return the recorded schema version, or 0 if the tables have not been created yet."""
    return (
        catalog.read(VERSION_TABLE).first().version
        if catalog.holds(VERSION_TABLE)
        else 0
    )


def migrate(catalog: WorkingCopy, target_version: int = LATEST_VERSION) -> None:
    """Create and load any missing tables, then migrate up or down to ``target_version``."""
    if not FIRST_VERSION <= target_version <= LATEST_VERSION:
        raise ValueError(
            f"the schema versions are {FIRST_VERSION} to {LATEST_VERSION}, not {target_version}"
        )
    current_version = schema_version(catalog)
    if current_version < FIRST_VERSION:
        missing_tables = [table for table in CATALOG_TABLES if not catalog.holds(table)]
        current_version = FIRST_VERSION
        _commit_version(
            catalog,
            current_version,
            {
                table: read_validated_table(catalog.folder.spark, catalog.source, table)
                for table in missing_tables
            },
        )
    for version in range(current_version + 1, target_version + 1):
        migration = MIGRATIONS[version]
        _commit_version(
            catalog,
            version,
            {migration.table: migration.up(catalog.read(migration.table))},
        )
    for version in range(current_version, target_version, -1):
        migration = MIGRATIONS[version]
        _commit_version(
            catalog,
            version - 1,
            {migration.table: migration.down(catalog.read(migration.table))},
        )


def _commit_version(
    catalog: WorkingCopy, version: int, tables: dict[str, DataFrame]
) -> None:
    version_df = catalog.folder.spark.sql(
        "SELECT :version AS version", args={"version": version}
    )
    catalog.commit(replace={**tables, VERSION_TABLE: version_df})
