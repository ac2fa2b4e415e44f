"""A writable copy of the catalogue for jobs to modify."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from shipshelf.sources.folders import Folder
from shipshelf.sources.revisions import RevisionStore
from shipshelf.sources.schemas import CATALOG_TABLES
from shipshelf.sources.tables import read_table

# SQL default expressions for columns omitted on insert. Unlisted columns default to null.
COLUMN_DEFAULTS = {
    "stock": "0",
    "discount_pct": "0",
    "featured": "false",
    "author": "'anonymous'",
    "quantity": "1",
    "status": "'pending'",
    "created_at": "current_timestamp()",
}


class WorkingCopy:
    """A copy-on-write layer over the catalogue tables in ``source``; changes are only ever written to ``folder``.

    A table is copied on its first write. Auxiliary tables, such as request ledgers, can be stored here too, and
    each commit is atomic across all its tables.
    """

    def __init__(self, source: str, folder: Folder):
        self.source = source
        self.folder = folder
        self._revisions = RevisionStore(folder / "revisions")

    def holds(self, table: str) -> bool:
        """Return whether ``table`` has been written to the working copy."""
        return self._revisions.has(table)

    def read(self, table: str) -> DataFrame:
        return (
            self._revisions.read(table) if self.holds(table) else self.original(table)
        )

    def original(self, table: str) -> DataFrame:
        """Read an unmodified catalogue table from the source."""
        return read_table(self.folder.spark, self.source, table)

    def tables(self) -> dict[str, DataFrame]:
        """Return the four catalogue tables, keyed by name."""
        return {table: self.read(table) for table in CATALOG_TABLES}

    def state(self) -> dict[str, DataFrame]:
        """Return a snapshot of all catalogue and auxiliary tables, keyed by name."""
        return self.tables() | {
            table: self.read(table) for table in self._revisions.names()
        }

    def revert(self, snapshot: Mapping[str, DataFrame]) -> None:
        """Roll back to ``snapshot`` in a single commit, dropping any tables it doesn't contain."""
        self._revisions.become(snapshot)

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Overwrite some tables and append to others. Appends to a catalogue table are conformed to its schema."""
        replace = dict(replace or {})
        append = dict(append or {})
        for table in append.keys() & set(CATALOG_TABLES):
            append[table] = self.fitted(table, append[table])
            if not self.holds(table):
                replace[table] = self.original(table).unionByName(append.pop(table))
        self._revisions.commit(replace, append)

    def fitted(self, table: str, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the current schema of ``table``, filling missing columns with their defaults."""
        return df.select(
            *[
                _column_or_default(df, f.name).cast(f.dataType).alias(f.name)
                for f in self.read(table).schema
            ]
        )


def _column_or_default(df: DataFrame, column: str) -> Column:
    return (
        col(column)
        if column in df.columns
        else expr(COLUMN_DEFAULTS.get(column, "null"))
    )
