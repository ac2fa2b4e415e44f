"""Run ad-hoc Spark SQL reads and writes against a working copy of the catalogue."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from shipshelf.catalog.intake import get_id_high_water_mark
from shipshelf.catalog.quality import new_breaches
from shipshelf.catalog.working_copy import COLUMN_DEFAULTS, WorkingCopy
from shipshelf.operators.ordered import with_global_row_number
from shipshelf.sources.folders import Folder, materialize, get_shared_folder
from shipshelf.sources.schemas import CATALOG_TABLES

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_WRITE_TARGET_PATTERN = r"\b(?:into|overwrite|table)\s+`?(?=(\w+))"
# Statements that Spark doesn't support on Parquet tables, mapped to their workarounds.
_UNSUPPORTED_STATEMENT_HINTS = {
    r"(update|delete|merge)\b": "write INSERT OVERWRITE <table> SELECT ... FROM <table>_before",
    r"truncate\b.*\b(identity|cascade)\b": "run the job catalog_reset",
}


def split_statements(script: str) -> list[str]:
    """Split ``script`` on semicolons outside quotes and comments."""
    fragments = re.findall(
        f"(?:{_QUOTED_PATTERN}|{_COMMENT_PATTERN}|[^;])+", script, re.DOTALL
    )
    return [
        fragment.strip() for fragment in fragments if _strip_comments(fragment).strip()
    ]


def run_script(catalog: WorkingCopy, script: str) -> DataFrame:
    """Run the statements in ``script`` in order, with earlier writes visible, and return the last result.

    Tables that the script only reads are exposed as views and are not copied. Write targets are staging tables,
    committed atomically to the working copy once every statement has succeeded. Nothing is committed if the changes
    would introduce a primary key, foreign key, not-null or rating range violation.

    Spark can't overwrite a table that it is reading. To update or delete rows, overwrite ``<table>`` from the view
    ``<table>_before``, a snapshot of the table before the script ran.
    """
    statements = split_statements(script)
    if not statements:
        raise ValueError("the script has no statement")
    for statement in statements:
        for pattern, hint in _UNSUPPORTED_STATEMENT_HINTS.items():
            if re.match(
                pattern, _strip_comments(statement).strip(), re.IGNORECASE | re.DOTALL
            ):
                raise ValueError(
                    f"this statement is not supported; {hint} instead: {statement}"
                )
    write_targets = _find_write_targets(*statements)
    with _isolated_session(catalog.folder.spark) as session:
        snapshot = WorkingCopy(
            catalog.source, Folder(session, catalog.folder.path)
        ).tables()
        for table, df in snapshot.items():
            # Without a filter, Spark would let an INSERT into the view write to its underlying files.
            read_only_df = df.filter(lit(True))
            read_only_df.createTempView(f"{table}_before")
            if table in write_targets:
                _create_table(table, df)
            else:
                read_only_df.createTempView(table)
        for statement in statements:
            result = session.sql(statement)
            for table in _find_write_targets(statement):
                _assign_missing_ids(session, table, catalog)
        if write_targets:
            staged_tables = {table: session.table(table) for table in write_targets}
            if violation := new_breaches(snapshot, staged_tables).first():
                raise ValueError(
                    f"nothing is committed, since id {violation.id} breaks the rule {violation.rule}"
                )
            result = materialize(result)
            catalog.commit(replace=staged_tables)
    return result


def _strip_comments(sql: str) -> str:
    return re.sub(_COMMENT_PATTERN, " ", sql, flags=re.DOTALL)


def _find_write_targets(*statements: str) -> set[str]:
    targets = {
        name
        for sql in statements
        for name in re.findall(_WRITE_TARGET_PATTERN, _strip_comments(sql).lower())
    }
    return targets & set(CATALOG_TABLES)


@contextmanager
def _isolated_session(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield a session with a temporary database that inherits the config of ``spark`` but not its temp views."""
    session = spark.newSession()
    database = f"catalog_{uuid.uuid4().hex}"
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value and session.conf.isModifiable(key):
            session.conf.set(key, value)
    location = (
        (get_shared_folder(spark) / database)
        .uri()
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    session.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    try:
        session.catalog.setCurrentDatabase(database)
        yield session
    finally:
        session.sql(f"DROP DATABASE {database} CASCADE")


def _create_table(table: str, df: DataFrame) -> None:
    columns_ddl = ", ".join(
        (
            f"`{name}` {dtype} DEFAULT {COLUMN_DEFAULTS[name]}"
            if name in COLUMN_DEFAULTS
            else f"`{name}` {dtype}"
        )
        for name, dtype in df.dtypes
    )
    df.sparkSession.sql(f"CREATE TABLE {table} ({columns_ddl}) USING parquet")
    df.write.insertInto(table)


def _assign_missing_ids(
    session: SparkSession, table: str, catalog: WorkingCopy
) -> None:
    """Assign sequential ids to rows inserted with a null id."""
    df = session.table(table)
    null_id_df = df.filter(col("id").isNull())
    if not null_id_df.isEmpty():
        max_id = greatest(
            df.agg(F.max("id")).scalar(), lit(get_id_high_water_mark(catalog, table))
        )
        new_id_df = with_global_row_number(null_id_df, df.columns).withColumn(
            "id", max_id + col("position")
        )
        updated_df = df.filter(col("id").isNotNull()).unionByName(
            new_id_df.drop("position")
        )
        materialize(updated_df).write.insertInto(table, overwrite=True)
