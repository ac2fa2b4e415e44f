"""Row numbers, running totals and previous values over groups that may be too large for one task.

A window function sends a whole group to one task, which suits all but the largest groups. Those are
range-partitioned instead, which splits them into consecutive, evenly sized slices. Each slice is scanned
independently and then merged with the aggregates of the preceding slices.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from shipshelf.operators.ranking import Order
from shipshelf.operators.skew import apply_by_group_size
from shipshelf.sources.folders import materialize

# Columns added by ``sort_into_slices``. Both increase with the sort order.
SLICE_COL = "_slice"
ROW_COL = "_row"

# monotonically_increasing_id() stores the partition ID in its upper bits and the row offset in this many lower bits.
_ROW_BITS = 33

# ``scanner(rows, **columns)`` is a ``scan`` with its grouping keys and sort order already bound.
ScanFn = Callable[..., DataFrame]


@dataclass(frozen=True)
class Running:
    """A running aggregate over the rows that precede the current row in its group.

    ``over`` aggregates values over a window, ``summarize`` aggregates a whole slice, and ``merge`` combines the
    result for the preceding slices with the result for the current slice. Either input to ``merge`` may be null.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column) -> Running:
    """Sum ``value`` over the preceding rows, defaulting to 0."""
    return Running(
        value,
        over=lambda column, window: coalesce(F.sum(column).over(window), lit(0)),
        summarize=F.sum,
        merge=lambda carry_over, current: coalesce(carry_over + current, current),
    )


def count_before(condition: Column | None = None) -> Running:
    """Count the preceding rows, or only those that meet ``condition`` if given."""
    return sum_before(lit(1) if condition is None else condition.cast("int"))


def last_before(value: Column) -> Running:
    """Take the last non-null ``value`` of the preceding rows. Wrap it in a struct to include nulls."""
    return Running(
        value,
        over=lambda column, window: last(column, ignorenulls=True).over(window),
        summarize=lambda column: max_by(column, when(column.isNotNull(), col(ROW_COL))),
        merge=lambda carry_over, current: coalesce(current, carry_over),
    )


def preceding_window(keys: Sequence[str], order: Order) -> WindowSpec:
    """Return a window over all rows before the current row in its group."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    distinct: bool = False,
    **columns: Running,
) -> DataFrame:
    """Add the running aggregates ``columns`` to ``rows``, grouped by ``keys`` and sorted by ``order``.

    With ``distinct``, rows are deduplicated first, which needs no extra shuffle for small groups.
    """
    return apply_ordered(
        rows,
        keys,
        order,
        lambda df, scanner: scanner(df.distinct() if distinct else df, **columns),
    )


def apply_ordered(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    transform: Callable[[DataFrame, ScanFn], DataFrame],
) -> DataFrame:
    """Apply a multi-step ``transform`` within the groups of ``keys``.

    ``transform`` receives a DataFrame and the ``ScanFn`` suited to the size of its groups.
    """
    scan_small, scan_large = (
        partial(scan_fn, keys=keys, order=order)
        for scan_fn in (_scan_in_windows, scan_in_slices)
    )
    return apply_by_group_size(
        rows,
        keys,
        lambda df: transform(df, scan_small),
        lambda df: transform(df, scan_large),
    )


def detect_changes(
    value: Column, rows: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Return the distinct rows that start a group or whose non-null ``value`` differs from the previous row's.

    Adds ``position``, the 1-based row number among the group's returned rows, and ``before``, the previous value.
    """

    def number_changes(df: DataFrame, scanner: ScanFn) -> DataFrame:
        changes = scanner(df.distinct(), before=last_before(value)).filter(
            ~value.eqNullSafe(col("before"))
        )
        return scanner(changes, position=count_before())

    return apply_ordered(rows, keys, order, number_changes).withColumn(
        "position", col("position") + 1
    )


def scan_in_slices(
    rows: DataFrame, keys: Sequence[str], order: Order, **columns: Running
) -> DataFrame:
    """Run a range-partitioned ``scan`` over groups of any size. With empty ``keys``, the whole table is one group."""
    sliced = sort_into_slices(rows, [*keys, *order])
    scanned = _scan_in_windows(sliced, [SLICE_COL, *keys], [ROW_COL], **columns)
    # Only a slice's first group can start in an earlier slice, so there is at most one carry-over row per partition.
    carry_over = broadcast(_compute_carry_over(sliced, keys, columns))
    join_condition = [
        col(name).eqNullSafe(col(f"_carried.{name}")) for name in [SLICE_COL, *keys]
    ]
    merged_cols = {
        name: spec.merge(col(f"_carried.{name}"), col(name))
        for name, spec in columns.items()
    }
    return (
        scanned.join(carry_over, join_condition, "left")
        .withColumns(merged_cols)
        .drop(SLICE_COL, ROW_COL, "_carried")
    )


def with_global_row_number(rows: DataFrame, order: Order) -> DataFrame:
    """Sort the whole table and add a 1-based row number as ``position``.

    Only the row count of each partition is collected, to compute its starting offset.
    """
    sliced = sort_into_slices(rows, order)
    sizes = dict(sliced.groupBy(SLICE_COL).count().collect())
    offsets = accumulate(
        (sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))), initial=1
    )
    # Passing the list as a JSON string takes one JVM call instead of one per partition.
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[col(SLICE_COL)]
    return sliced.withColumn("position", offset + col(ROW_COL) % (1 << _ROW_BITS)).drop(
        SLICE_COL, ROW_COL
    )


def sort_into_slices(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort ``rows`` into one slice per partition.

    The result is materialized because each evaluation would recompute the partition boundaries.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {SLICE_COL: spark_partition_id(), ROW_COL: monotonically_increasing_id()}
        )
    )


def _scan_in_windows(
    rows: DataFrame, keys: Sequence[str], order: Order, **columns: Running
) -> DataFrame:
    window = preceding_window(keys, order)
    return rows.withColumns(
        {name: spec.over(spec.value, window) for name, spec in columns.items()}
    )


def _compute_carry_over(
    sliced: DataFrame, keys: Sequence[str], columns: dict[str, Running]
) -> DataFrame:
    """For each slice that continues a group, compute the aggregates over that group's preceding slices."""
    slice_aggregates = sliced.groupBy(SLICE_COL, *keys).agg(
        *[spec.summarize(spec.value).alias(name) for name, spec in columns.items()]
    )
    window = preceding_window(keys, [SLICE_COL])
    running_cols = [
        spec.over(col(name), window).alias(name) for name, spec in columns.items()
    ]
    return (
        slice_aggregates.select(
            SLICE_COL,
            *keys,
            *running_cols,
            count("*").over(window).alias("_earlier_slices"),
        )
        .filter(col("_earlier_slices") > 0)
        .select(struct(SLICE_COL, *keys, *columns).alias("_carried"))
    )
