"""Stock reservation for streaming orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from shipshelf.catalog.decisions import filter_well_formed_orders
from shipshelf.catalog.requests import RECEIPT_ORDER
from shipshelf.functions.conditions import is_true
from shipshelf.functions.times import utc_day
from shipshelf.operators.joins import lookup_join, union_by_name
from shipshelf.operators.reservation import reserve_stock
from shipshelf.sources.folders import Folder, materialize
from shipshelf.sources.stored import StoredTable
from shipshelf.streaming.runner import LiveView

_TOTAL_COLUMNS = ("accepted", "refused", "units_sold")


class OrderStockView(LiveView):
    """Accepted and refused order counts and remaining stock per product, with opening stock from ``products``.

    Orders are processed in order of receipt. When one arrives late, subsequent decisions for its product are
    retracted and recomputed. Earlier decisions are neither read nor changed.

    Decision and stock rows record the ID of the batch that wrote them; decisions keep their prior outcome in ``was``.
    A replayed batch skips products whose stock it already updated and retracts the same decisions for the rest.
    """

    def __init__(self, folder: Folder, products: DataFrame):
        super().__init__(folder)
        self._opening_stock = products.select(col("id").alias("product_id"), "stock")
        self._decisions = StoredTable(
            folder / "decisions",
            """request_id bigint, received_at timestamp, product_id bigint, quantity bigint, accepted boolean,
            stock_after bigint, was boolean, batch_id bigint, day date""",
            ["request_id"],
            ["day"],
        )
        self._stock = StoredTable(
            folder / "stock",
            """product_id bigint, accepted bigint, refused bigint, units_sold bigint, remaining_stock int,
            batch_id bigint""",
            ["product_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        orders = filter_well_formed_orders(stream)
        return orders.select(
            *RECEIPT_ORDER,
            "product_id",
            "quantity",
            utc_day(col("received_at")).alias("day"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        orders = materialize(batch.distinct())
        current_batch_id = lit(batch_id).cast("bigint")
        if not (days := self._decisions.partitions_of(orders)):
            return
        totals = materialize(self._standing(orders, current_batch_id))
        was_accepted = when(col("batch_id") == current_batch_id, col("was")).otherwise(
            col("accepted")
        )
        history = (
            self._decisions.read()
            .filter(col("day") >= min(days))
            .select(*orders.columns, was_accepted.alias("was"))
        )
        pending = lookup_join(
            union_by_name([orders, history]),
            totals.select("product_id", "since"),
            ["product_id"],
            "inner",
        )
        pending = pending.filter(col("received_at") >= col("since"))
        pending = materialize(
            pending.groupBy(orders.columns).agg(F.max("was").alias("was"))
        )

        rolled_back = materialize(_apply_decisions(totals, pending, col("was"), -1))
        stock = rolled_back.select("product_id", col("remaining_stock").alias("stock"))
        decisions = reserve_stock(
            lookup_join(pending, stock, ["product_id"], "inner"),
            "product_id",
            RECEIPT_ORDER,
        )
        decisions = materialize(decisions.withColumn("batch_id", current_batch_id))
        self._decisions.upsert(decisions)
        self._stock.upsert(
            _apply_decisions(rolled_back, decisions, col("accepted"), 1).withColumn(
                "batch_id", current_batch_id
            )
        )

    def read(self) -> DataFrame:
        return self._stock.read().drop("batch_id")

    def _standing(self, orders: DataFrame, current_batch_id: Column) -> DataFrame:
        """Return prior totals for products this batch has yet to update, with their first order time as ``since``."""
        return (
            orders.groupBy("product_id")
            .agg(F.min("received_at").alias("since"))
            .join(self._opening_stock, "product_id")
            .join(
                self._stock.read(self._stock.partitions_of(orders)),
                "product_id",
                "left",
            )
            .filter(~col("batch_id").eqNullSafe(current_batch_id))
            .select(
                "product_id",
                "since",
                *_TOTAL_COLUMNS,
                coalesce("remaining_stock", "stock").alias("remaining_stock"),
            )
        )


def _apply_decisions(
    totals: DataFrame, decisions: DataFrame, accepted: Column, sign: int
) -> DataFrame:
    """Add ``decisions`` to the per-product ``totals``, or retract them when ``sign`` is -1."""
    units_sold = when(accepted, col("quantity")).otherwise(0)
    deltas = [
        is_true(accepted).cast("bigint"),
        is_true(~accepted).cast("bigint"),
        units_sold,
        -units_sold,
    ]
    changes = decisions.select("product_id", *[sign * delta for delta in deltas])
    return (
        totals.select("product_id", *_TOTAL_COLUMNS, "remaining_stock")
        .union(changes)
        .groupBy("product_id")
        .agg(
            *[F.sum(name).alias(name) for name in (*_TOTAL_COLUMNS, "remaining_stock")]
        )
        .withColumn("remaining_stock", col("remaining_stock").cast("int"))
    )
