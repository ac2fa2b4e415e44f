"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shipshelf.llm.tables import CORPUS_SCHEMAS
from tests.support.tables import load_library_sql

# Column names that could collide with those the operators use internally.
CONFLICTING_COLUMNS = "count copies size key row rank position weight target epoch spans path root p item text_hash a.b".split()


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        str(word_id).translate(str.maketrans("0123456789", "kaletirons"))
        for word_id in word_ids
    )


def table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema), schema)


def documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples, adding ``CONFLICTING_COLUMNS``."""
    docs = table(spark, "doc_id bigint, text string, source string", rows)
    n_chars = length("text").cast("long").alias("n_chars")
    docs = docs.select("doc_id", "text", lit("xx").alias("lang"), "source", n_chars)
    return docs.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def run_corpus_sql(name: str, source: str) -> pa.Table:
    """Run one of the package's plain SQL statements in DuckDB over the corpus tables in ``source``."""
    with duckdb.connect() as connection:
        for path in (
            Path(source, f"{table_name}.parquet") for table_name in CORPUS_SCHEMAS
        ):
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(load_library_sql(name)))
