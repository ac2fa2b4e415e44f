"""Named snapshots of the catalogue, so that every test suite can start from the same data."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from shipshelf.catalog.working_copy import WorkingCopy
from shipshelf.operators.joins import union_by_name
from shipshelf.sources.revisions import RevisionStore
from shipshelf.sources.schemas import CATALOG_TABLES

# Constraints on checkpoint names.
NAME_PATTERN = re.compile("[a-z0-9]([-a-z0-9]*[a-z0-9])?")
MAX_NAME_LENGTH = 48
# Labels the working copy when listed with checkpoints. It is not a valid checkpoint name, so it can't collide.
WORKING_COPY_LABEL = "working copy"

# Expression summed per table as a simple checksum for comparing snapshots.
_SUM_EXPRESSIONS = {
    "categories": "0",
    "products": "stock",
    "reviews": "rating",
    "shop_orders": "quantity",
}


class CheckpointStore:
    """Manages the checkpoints of a working copy. Partially written checkpoints are never listed or restored."""

    def __init__(self, catalog: WorkingCopy):
        self._catalog = catalog
        self._folder = catalog.folder / "checkpoints"

    def names(self) -> list[str]:
        """Return the sorted names of all complete checkpoints."""
        return [
            name
            for (name,) in self._folder.find("*")
            if _is_valid_name(name) and _is_complete(self._open(name))
        ]

    def tables(self, name: str) -> dict[str, DataFrame]:
        """Return a checkpoint's four catalogue tables."""
        state = self.state(name)
        return {table: state[table] for table in CATALOG_TABLES}

    def state(self, name: str) -> dict[str, DataFrame]:
        """Return a checkpoint's catalogue tables and the metadata that must stay consistent with them.

        The metadata includes the schema version and the request ledgers.
        """
        checkpoint = self._open(name)
        if not _is_complete(checkpoint):
            raise LookupError(f"there is no checkpoint {name!r}")
        return {table: checkpoint.read(table) for table in checkpoint.names()}

    def save(self, name: str) -> None:
        """Save the full state. An existing checkpoint with this name is replaced only once the new one is complete."""
        self._open(name).become(self._catalog.state())

    def restore(self, name: str) -> None:
        """Roll back to a checkpoint in a single commit. Requests processed since then are treated as new again."""
        self._catalog.revert(self.state(name))

    def apply(self, save: str | None = None, restore: str | None = None) -> list[str]:
        """Optionally save or restore a checkpoint (not both), then return all checkpoint names."""
        if save is not None and restore is not None:
            raise ValueError(
                "a checkpoint can be saved or restored, but not both in one call"
            )
        if save is not None:
            self.save(save)
        if restore is not None:
            self.restore(restore)
        return self.names()

    def totals(self, label: str = WORKING_COPY_LABEL) -> DataFrame:
        """Return each table's ``row_count`` and ``total`` for every checkpoint and the working copy (named ``label``)."""
        tables_by_state = {name: self.tables(name) for name in self.names()} | {
            label: self._catalog.tables()
        }
        return union_by_name(
            df.agg(
                lit(state_name).alias("state"),
                lit(table).alias("table_name"),
                count("*").alias("row_count"),
                coalesce(F.sum(expr(_SUM_EXPRESSIONS[table])), lit(0)).alias("total"),
            )
            for state_name, tables in tables_by_state.items()
            for table, df in tables.items()
        )

    def _open(self, name: str) -> RevisionStore:
        if not _is_valid_name(name):
            rule = f"match {NAME_PATTERN.pattern} and have at most {MAX_NAME_LENGTH} characters"
            raise ValueError(f"a checkpoint name must {rule}: {name!r}")
        return RevisionStore(self._folder / name)


def _is_valid_name(name: str) -> bool:
    return len(name) <= MAX_NAME_LENGTH and NAME_PATTERN.fullmatch(name) is not None


def _is_complete(checkpoint: RevisionStore) -> bool:
    return all(checkpoint.has(table) for table in CATALOG_TABLES)
