"""Corpus table schemas and DataFrame utilities shared across operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from shipshelf.operators.joins import broadcast_if_small
from shipshelf.operators.ranking import last_per_group
from shipshelf.sources.folders import materialize, get_shared_folder

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

# Writes a DataFrame to storage and returns a DataFrame that reads it back.
PersistFn = Callable[[DataFrame], DataFrame]


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read all columns of a corpus table. Text columns are cast to string because all-null columns may be untyped."""
    df = spark.read.parquet(f"{source_dir}/{table_name}.parquet")
    string_cols = [
        field.name
        for field in StructType.fromDDL(CORPUS_SCHEMAS[table_name])
        if field.dataType == StringType()
    ]
    return df.withColumns(
        {
            column: col(column).cast("string")
            for column in string_cols
            if column in df.columns
        }
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_CONF, str(ARROW_BATCH_BYTES))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[PersistFn]:
    """Yield a function that persists intermediate results as Parquet in the shared folder, to survive executor loss.

    The tables are deleted when the context exits, so any result used afterwards must be materialized first.
    """
    table_ids = count()
    with get_shared_folder(spark).temporary_child() as temp_dir:

        def persist(df: DataFrame) -> DataFrame:
            path = (temp_dir / f"table-{next(table_ids)}").path
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield persist


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom value in (0, 1) derived only from ``seed`` and ``keys``, so it is stable across retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / float(1 << 52)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows for model training, selected by a hash of ``key``."""
    random_value = uniform(0, key)
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(random_value < fraction)
        .orderBy(random_value, *df.columns)
        .limit(max_rows)
    )


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_col`` for each key.

    Only the key column is shuffled to detect duplicates, so a table with unique keys avoids a full shuffle.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys_df = df.groupBy(key).count().filter(col("count") > 1).select(key)
    if not duplicate_keys_df.count():
        return df
    duplicate_keys_df = broadcast_if_small(materialize(duplicate_keys_df))
    duplicates_df = df.join(duplicate_keys_df, key, "left_semi").select(
        key, order_col, struct("*").alias("row")
    )
    deduplicated_df = last_per_group(
        duplicates_df.withColumn("rest", xxhash64(to_json("row"))),
        [key],
        [order_col, "rest"],
    )
    return (
        df.join(duplicate_keys_df, key, "left_anti")
        .unionByName(deduplicated_df.select("row.*"))
        .to(df.schema)
    )
