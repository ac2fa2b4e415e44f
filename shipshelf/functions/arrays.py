"""Helpers for array columns where both the array and its elements may be null."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    flatten,
    get,
    lit,
    posexplode,
    sort_array,
    try_element_at,
)


def or_empty(values: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def length(values: Column) -> Column:
    """Return the array size, or 0 for a null array."""
    return coalesce(array_size(values), lit(0))


def count_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that match ``predicate``."""
    return length(F.filter(values, predicate))


def first_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that matches ``predicate``, or null if there is none."""
    return get(F.filter(values, predicate), 0)


def last_element(values: Column) -> Column:
    """Return the last element, or null if there is none."""
    return try_element_at(values, lit(-1))


def sorted_set(values: Column) -> Column:
    """Return the distinct non-null elements in ascending order. The result is never null."""
    return sort_array(array_distinct(array_compact(or_empty(values))))


def flatten_arrays(arrays: Column) -> Column:
    """Flatten nested arrays in order, skipping null arrays. The result is never null."""
    return flatten(array_compact(or_empty(arrays)))


def select_fields(array_col: str, *fields: str) -> Column:
    """Project an array of structs to ``fields`` so that Spark can prune the other fields on read."""
    return arrays_zip(*[col(array_col)[field].alias(field) for field in fields])


def explode_with_position(
    df: DataFrame, values: Column | str, element_col: str, *keep_cols: Column | str
) -> DataFrame:
    """Explode an array into one row per element, with ``keep_cols``, a 1-based ``position`` and ``element_col``."""
    exploded = df.select(*keep_cols, posexplode(values).alias("position", element_col))
    return exploded.withColumn("position", col("position") + 1)
