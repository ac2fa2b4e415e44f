"""First-come, first-served allocation of limited stock to requests."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, first, lit, shiftright, when
from pyspark.sql.types import LongType, StructField, StructType

from shipshelf.operators.joins import union_by_name
from shipshelf.operators.ordered import (
    ROW_COL,
    SLICE_COL,
    preceding_window,
    sort_into_slices,
)
from shipshelf.operators.skew import apply_by_group_size
from shipshelf.sources.folders import materialize


def reserve_stock(requests: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add ``accepted`` and ``stock_after`` to requests for a positive ``quantity`` of the item identified by ``key``.

    Every request must include its item's opening ``stock``, and the ``order`` columns must be non-null and free of
    ties. A request is accepted if the remaining stock covers it. A rejected request consumes no stock, so this is
    not a running sum: with a stock of 5, requests for 3, 4 and 2 are accepted, rejected and accepted.

    If an item has too many requests for one task, they are split into slices, which are processed in parallel once
    each slice's opening stock is known.
    """
    small_fn, large_fn = (
        partial(fn, key=key, order=order)
        for fn in (_allocate_within_partitions, _allocate_large_groups)
    )
    return apply_by_group_size(requests, [key], small_fn, large_fn).drop("stock")


def _allocate_within_partitions(
    requests: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Allocate each item's ``stock`` to its requests within each partition, streaming one Arrow batch at a time."""

    def add_stock_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_item, remaining = None, 0
        for batch in batches:
            levels = []
            for item, stock, requested in zip(
                *(batch[name].to_pylist() for name in (key, "stock", "quantity"))
            ):
                if item != current_item:
                    current_item, remaining = item, stock
                levels.append(remaining)
                if requested <= remaining:
                    remaining -= requested
            yield batch.append_column("level", pa.array(levels, pa.int64()))

    quantity = col("quantity")
    level = col("level")
    is_accepted = quantity <= level
    return (
        requests.sortWithinPartitions(key, *order)
        .mapInArrow(
            add_stock_levels,
            StructType([*requests.schema, StructField("level", LongType())]),
        )
        .withColumns(
            {
                "accepted": is_accepted,
                "stock_after": when(is_accepted, level - quantity).otherwise(level),
            }
        )
        .drop("level")
    )


def _allocate_large_groups(
    requests: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Compute the opening stock of every slice, then allocate within all slices in parallel.

    Each iteration resolves an item or halves its stock, so a 32-bit stock takes at most 32 iterations, and usually
    two. The requests are shuffled only once; the iterations shuffle one row per item and slice.
    """
    sliced = sort_into_slices(requests, [key, *order]).drop(ROW_COL)
    quantities = sliced.select(key, SLICE_COL, *order, "quantity")
    unresolved = sliced.select(key, SLICE_COL, "stock").distinct()
    resolved = []
    while not resolved or not unresolved.isEmpty():
        estimates = materialize(
            _estimate_opening_stock(quantities, unresolved, key, order)
        )
        resolved.append(
            estimates.filter(col("correction").isNull()).select(key, SLICE_COL, "stock")
        )
        unresolved = estimates.dropna(subset=["correction"]).select(
            key, SLICE_COL, col("correction").alias("stock")
        )
    return _allocate_within_partitions(
        _join_slice_stats(sliced.drop("stock"), union_by_name(resolved), key),
        key,
        order,
    ).drop(SLICE_COL)


def _estimate_opening_stock(
    requests: DataFrame, unresolved: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Estimate each unresolved slice's opening ``stock`` from the item's remaining stock, and verify the estimate.

    The estimate assumes that requests for at most half the stock are accepted and larger ones rejected, which
    reduces to a running sum. It holds up to the first slice with an unexpected closing stock, where a large request
    was accepted or a small one rejected. Either case leaves less than half the stock. Later slices get that
    remainder as ``correction``.
    """
    quantity = col("quantity")
    stock = col("stock")
    window = preceding_window([key], [SLICE_COL])
    estimates = (
        _join_slice_stats(requests, unresolved, key)
        .groupBy(key, SLICE_COL, "stock")
        .agg(
            F.sum(when(quantity <= shiftright(stock, 1), quantity).otherwise(0)).alias(
                "demand"
            )
        )
        .withColumn("stock", stock - coalesce(F.sum("demand").over(window), lit(0)))
    )
    mismatched_closing = when(col("closing") != stock - col("demand"), col("closing"))
    return (
        _allocate_within_partitions(
            _join_slice_stats(requests, estimates, key), key, order
        )
        .groupBy(*estimates.columns)
        .agg(F.min("stock_after").alias("closing"))
        .withColumn(
            "correction", first(mismatched_closing, ignorenulls=True).over(window)
        )
    )


def _join_slice_stats(sliced: DataFrame, slice_stats: DataFrame, key: str) -> DataFrame:
    """Broadcast-join ``slice_stats`` to avoid shuffling the slices.

    ``slice_stats`` has at most one row per partition plus one per large item.
    """
    return sliced.join(broadcast(slice_stats), [key, SLICE_COL])
