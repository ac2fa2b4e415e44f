"""Atomic multi-table commits, stored as numbered revisions of plain Parquet folders."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shipshelf.operators.concurrent import run_concurrently
from shipshelf.sources.folders import Folder

_COMPLETE = "_COMPLETE"
_ADDED_SUFFIX = ".added"
_DROPPED_SUFFIX = ".dropped"


class RevisionStore:
    """A set of tables whose changes are committed atomically.

    Revision ``n`` contains ``n/<table>`` for each replaced table, ``n/<table>.added`` for each append, and an
    ``n/<table>.dropped`` marker for each dropped table. A revision becomes visible once its commit marker, written
    last, exists. Committed files are immutable, so writes never affect readers. Concurrent writers are not supported.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._paths: dict[str, list[str]] = {}
        self._schemas: dict[str, StructType] = {}
        entries = [
            (revision, entry)
            for revision, entry in folder.find("*/*")
            if revision.isdigit()
        ]
        committed_revisions = {
            revision for revision, entry in entries if entry == _COMPLETE
        }
        for revision, entry in entries:
            if revision in committed_revisions and entry != _COMPLETE:
                self._include(folder / revision, entry)
        self._last_number = max((int(revision) for revision, _ in entries), default=0)

    def has(self, table: str) -> bool:
        return table in self._paths

    def names(self) -> list[str]:
        return list(self._paths)

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of ``table``. Later revisions don't affect the returned DataFrame."""
        spark = self.folder.spark
        paths = self._paths[table]
        if table not in self._schemas:
            self._schemas[table] = spark.read.parquet(paths[0]).schema
        return spark.read.schema(self._schemas[table]).parquet(*paths)

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        drop: Collection[str] = (),
    ) -> None:
        """Commit a single revision that replaces, appends to and drops the given tables."""
        self._last_number += 1
        revision = self.folder / f"{self._last_number:08d}"
        entries = dict(replace or {})
        for table, df in (append or {}).items():
            entries[table + _ADDED_SUFFIX if self.has(table) else table] = df
        write_tasks = [
            partial(df.write.parquet, (revision / entry).path)
            for entry, df in entries.items()
        ]
        run_concurrently(self.folder.spark, write_tasks)
        for table in drop:
            revision.mark(table + _DROPPED_SUFFIX)
        revision.mark(_COMPLETE)
        for table in drop:
            self._include(revision, table + _DROPPED_SUFFIX)
        for entry, df in entries.items():
            self._include(revision, entry)
            if not entry.endswith(_ADDED_SUFFIX):
                self._schemas[entry] = df.schema

    def become(self, tables: Mapping[str, DataFrame]) -> None:
        """Commit a single revision that creates or replaces ``tables`` and drops all others."""
        self.commit(replace=tables, drop=self._paths.keys() - tables.keys())

    def _include(self, revision: Folder, entry: str) -> None:
        if entry.endswith(_DROPPED_SUFFIX):
            del self._paths[entry.removesuffix(_DROPPED_SUFFIX)]
            return
        table = entry.removesuffix(_ADDED_SUFFIX)
        existing_paths = (
            self._paths.get(table, []) if entry.endswith(_ADDED_SUFFIX) else []
        )
        self._paths[table] = [*existing_paths, (revision / entry).path]
