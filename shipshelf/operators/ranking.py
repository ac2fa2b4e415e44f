"""Top-N selection over a whole table or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

Order = Sequence[Column | str]


def top_n(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, with a 1-based ``position``.

    The limit is applied first, so only those rows reach the single-partition window.
    """
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int, rank: str = "position"
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, numbered from 1 in the column named by ``rank``.

    Spark also applies limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` before the shuffle, so each
    task shuffles at most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= limit)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group by ``order``."""
    return top_n_per_group(df, keys, order, 1, rank="_rank").drop("_rank")


def last_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row of each group with the greatest values in the ``order`` columns."""
    return first_per_group(df, keys, [desc(name) for name in order])
