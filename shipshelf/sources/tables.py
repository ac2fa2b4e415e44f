"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet`` in a common source folder."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shipshelf.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order of ``names``."""
    return [read_table(spark, source, name) for name in names]


def read_validated_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table, raising ``ValueError`` if its files' merged schema differs from the declared schema."""
    df = spark.read.option("mergeSchema", True).parquet(f"{source}/{name}.parquet")
    actual_schema = df.schema.simpleString()
    expected_schema = StructType.fromDDL(TABLE_SCHEMAS[name]).simpleString()
    if actual_schema != expected_schema:
        raise ValueError(
            f"table {name} has the schema {actual_schema}, but {expected_schema} is declared"
        )
    return df


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int = 0
) -> DataFrame:
    """Read an input table as a file stream, oldest files first. By default, a micro-batch processes all new files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a plain path to be a folder, so use a glob to support single-file tables too.
    escaped_source = re.sub(r"([\\*?\[\]{}])", r"\\\1", source)
    return reader.parquet(f"{escaped_source}/{{{name}.parquet}}")
