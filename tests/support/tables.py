"""Helpers for building small input tables and comparing results."""

import math
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import shipshelf
from shipshelf.operators.skew import LARGE_GROUP_CONF
from shipshelf.sources.schemas import TABLE_SCHEMAS

START = datetime(2026, 3, 1, tzinfo=UTC)

# Force small tables through the same execution paths as large ones, and expose any time zone dependence.
DISTRIBUTED_SETTINGS = {
    LARGE_GROUP_CONF: "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def get_dataset_path(scale_factor: str) -> str:
    """Return the directory of the supplied test dataset for a scale factor such as 'sf0.01'."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def at(seconds: float = 0, days: float = 0) -> datetime:
    return START + timedelta(days=days, seconds=seconds)


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``. Omitted columns and fields are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_source(source_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every input table to ``source_dir`` as Parquet. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def load_library_sql(query_name: str) -> str:
    """Return the text of the named SQL query bundled with the library."""
    (path,) = Path(shipshelf.__file__).parent.glob(f"*/sql/{query_name}.sql")
    return path.read_text(encoding="utf-8")


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``source_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in (Path(source_dir, f"{name}.parquet") for name in TABLE_SCHEMAS):
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def records(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples of ``columns`` (all columns by default), sorted with nulls first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    values = [
        [_normalize_value(value) for value in table[name].to_pylist()]
        for name in columns or table.column_names
    ]
    return sorted(zip(*values), key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats are compared with a small relative tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for row, expected_row in zip(records(actual), records(expected)):
        assert all(
            map(_values_equal, row, expected_row)
        ), f"found {row!r:.700}, expected {expected_row!r:.700}"
    assert actual.num_rows == expected.num_rows


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        value = float(f"{value:.9g}")
    return (value is not None, repr(value) if isinstance(value, list | dict) else value)


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12)
    return type(found) is type(wanted) and found == wanted
