"""Apply write requests to a working copy of the catalogue with exactly-once semantics.

Each run evaluates the requests not yet recorded in any ledger. It then atomically appends the results to its ledger,
writes rejected requests to the ``quarantine`` table, and applies accepted requests to the catalogue. Each intake
function returns its full ledger, including earlier runs.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from shipshelf.catalog import decisions
from shipshelf.catalog.decisions import CREATED, DELETED, BAD_REQUEST
from shipshelf.catalog.requests import (
    CREATE_CATEGORY,
    CREATE_ORDER,
    CREATE_PRODUCT,
    CREATE_REVIEW,
    DELETE_PRODUCT,
    RECEIPT_ORDER,
)
from shipshelf.catalog.working_copy import WorkingCopy
from shipshelf.functions.conditions import translate
from shipshelf.operators.joins import lookup_join, union_by_name
from shipshelf.operators.ordered import with_global_row_number
from shipshelf.sources.folders import materialize

CATEGORY_LEDGER = "category_requests"
PRODUCT_LEDGER = "product_requests"
REVIEW_LEDGER = "review_requests"
ORDER_LEDGER = "order_requests"
DELETION_LEDGER = "deletion_requests"
REPLAY_LEDGER = "replayed_requests"
LEDGERS = (
    CATEGORY_LEDGER,
    PRODUCT_LEDGER,
    REVIEW_LEDGER,
    ORDER_LEDGER,
    DELETION_LEDGER,
    REPLAY_LEDGER,
)
QUARANTINE_TABLE = "quarantine"
# Suffix of an empty marker table indicating that source ids no longer count towards a table's high-water mark.
ID_RESETS_TABLE = "_ids_restarted"

NEW_ORDER_STATUS = "pending"
TABLE_BY_ROUTE = {
    CREATE_CATEGORY: "categories",
    CREATE_PRODUCT: "products",
    CREATE_REVIEW: "reviews",
    CREATE_ORDER: "shop_orders",
}


def add_categories(catalog: WorkingCopy, requests: DataFrame) -> DataFrame:
    """Append submitted categories that have all required fields and an unused slug."""
    evaluated_df = decisions.evaluate_category_requests(
        _filter_unprocessed_requests(catalog, requests, CREATE_CATEGORY),
        catalog.read("categories"),
    )
    return _insert(catalog, CATEGORY_LEDGER, evaluated_df, CREATE_CATEGORY)


def add_products(catalog: WorkingCopy, requests: DataFrame) -> DataFrame:
    """Append submitted products that pass the required field, column type and category foreign key checks."""
    evaluated_df = decisions.evaluate_product_requests(
        _filter_unprocessed_requests(catalog, requests, CREATE_PRODUCT),
        catalog.read("categories"),
    )
    return _insert(catalog, PRODUCT_LEDGER, evaluated_df, CREATE_PRODUCT)


def add_reviews(catalog: WorkingCopy, requests: DataFrame) -> DataFrame:
    """Append submitted reviews that reference an existing product and have a rating from 1 to 5."""
    evaluated_df = decisions.evaluate_review_requests(
        _filter_unprocessed_requests(catalog, requests, CREATE_REVIEW),
        catalog.read("products"),
    )
    return _insert(catalog, REVIEW_LEDGER, evaluated_df, CREATE_REVIEW)


def place_orders(catalog: WorkingCopy, requests: DataFrame) -> DataFrame:
    """Append orders with sufficient stock, and decrement the stock in the same commit."""
    products = catalog.read("products")
    evaluated_df = decisions.evaluate_order_requests(
        _filter_unprocessed_requests(catalog, requests, CREATE_ORDER), products
    )
    evaluated_df = _with_new_ids(catalog, evaluated_df, CREATE_ORDER)
    orders = _build_new_rows(evaluated_df, CREATE_ORDER)
    return _commit(
        catalog,
        ORDER_LEDGER,
        evaluated_df,
        replace={"products": _update_stock(products, orders)},
        append={"shop_orders": orders},
    )


def delete_products(catalog: WorkingCopy, requests: DataFrame) -> DataFrame:
    """Delete the requested products that have no orders, cascading to their reviews."""
    products = catalog.read("products")
    reviews = catalog.read("reviews")
    unprocessed_df = _filter_unprocessed_requests(catalog, requests, DELETE_PRODUCT)
    evaluated_df = materialize(
        decisions.evaluate_deletion_requests(
            unprocessed_df, products, reviews, catalog.read("shop_orders")
        )
    )
    updated_tables = {
        "products": _exclude_deleted_products(products, "id", evaluated_df),
        "reviews": _exclude_deleted_products(reviews, "product_id", evaluated_df),
    }
    return _commit(catalog, DELETION_LEDGER, evaluated_df, replace=updated_tables)


def replay(catalog: WorkingCopy, requests: DataFrame) -> DataFrame:
    """Apply interleaved order, review and deletion requests in receipt order."""
    products = catalog.read("products")
    reviews = catalog.read("reviews")
    unprocessed_df = _filter_unprocessed_requests(
        catalog, requests, CREATE_ORDER, CREATE_REVIEW, DELETE_PRODUCT
    )
    evaluated_df = decisions.evaluate_mixed_requests(
        unprocessed_df, products, catalog.read("shop_orders")
    )
    evaluated_df = _with_new_ids(catalog, evaluated_df, CREATE_ORDER, CREATE_REVIEW)
    orders = _build_new_rows(evaluated_df, CREATE_ORDER)
    reviews = reviews.unionByName(
        catalog.fitted("reviews", _build_new_rows(evaluated_df, CREATE_REVIEW))
    )
    updated_tables = {
        "products": _exclude_deleted_products(
            _update_stock(products, orders), "id", evaluated_df
        ),
        "reviews": _exclude_deleted_products(reviews, "product_id", evaluated_df),
    }
    return _commit(
        catalog,
        REPLAY_LEDGER,
        evaluated_df,
        replace=updated_tables,
        append={"shop_orders": orders},
    )


def get_product_states(catalog: WorkingCopy) -> DataFrame:
    """Return each source product's current deletion flag, stock, order count and review count."""
    states = (
        catalog.original("products")
        .select("id")
        .join(catalog.read("products"), "id", "left")
    )
    states = states.select(
        col("id").alias("product_id"), col("stock").isNull().alias("deleted"), "stock"
    )
    for table, count_col in (
        ("shop_orders", "order_count"),
        ("reviews", "review_count"),
    ):
        counts = (
            catalog.read(table).groupBy("product_id").agg(count("*").alias(count_col))
        )
        states = states.join(counts, "product_id", "left").fillna(0, [count_col])
    return states


def get_id_high_water_mark(catalog: WorkingCopy, table: str) -> int:
    """Return the highest id issued for ``table``. Ids of deleted rows are reused only after a reset."""
    id_dfs = (
        []
        if catalog.holds(table + ID_RESETS_TABLE)
        else [catalog.original(table).select("id")]
    )
    if catalog.holds(table):
        id_dfs.append(catalog.read(table).select("id"))
        is_target_table = translate(col("route"), TABLE_BY_ROUTE) == table
        ledgers_with_ids = [
            ledger for ledger in _read_ledgers(catalog) if "new_id" in ledger.columns
        ]
        id_dfs += [
            ledger.filter(is_target_table).select(col("new_id").alias("id"))
            for ledger in ledgers_with_ids
        ]
    return union_by_name(id_dfs).agg(greatest(F.max("id"), lit(0))).first()[0]


def build_id_reset_records(
    catalog: WorkingCopy, tables: Collection[str]
) -> dict[str, DataFrame]:
    """Build the records to commit to reset the id sequences of ``tables``. Requests remain marked as processed."""
    records = {
        table + ID_RESETS_TABLE: catalog.folder.spark.range(0) for table in tables
    }
    retained_id = when(
        ~translate(col("route"), TABLE_BY_ROUTE).isin(*tables), col("new_id")
    )
    for ledger in LEDGERS:
        if catalog.holds(ledger) and "new_id" in catalog.read(ledger).columns:
            records[ledger] = catalog.read(ledger).withColumn("new_id", retained_id)
    return records


def _read_ledgers(catalog: WorkingCopy) -> list[DataFrame]:
    return [catalog.read(ledger) for ledger in LEDGERS if catalog.holds(ledger)]


def _filter_unprocessed_requests(
    catalog: WorkingCopy, requests: DataFrame, *routes: str
) -> DataFrame:
    unprocessed_df = requests.filter(col("route").isin(*routes)).distinct()
    if ledgers := _read_ledgers(catalog):
        processed_ids = union_by_name(
            ledger.filter(col("route").isin(*routes)).select("request_id")
            for ledger in ledgers
        )
        unprocessed_df = unprocessed_df.join(processed_ids, "request_id", "left_anti")
    return unprocessed_df


def _with_new_ids(
    catalog: WorkingCopy, evaluated_df: DataFrame, *routes: str
) -> DataFrame:
    """Assign each accepted request a ``new_id``, increasing in receipt order.

    Only accepted requests are sorted. Their raw ``body`` is set to null first, as the cleaned values replace it.
    Rejected requests keep their ``body``.
    """
    is_created = col("status") == CREATED
    high_water_mark = translate(
        col("route"),
        {
            route: get_id_high_water_mark(catalog, TABLE_BY_ROUTE[route])
            for route in routes
        },
    )
    evaluated_df = materialize(
        evaluated_df.withColumn("body", when(~is_created, col("body")))
    )
    accepted_df = with_global_row_number(
        evaluated_df.filter(is_created), RECEIPT_ORDER
    ).withColumn("new_id", high_water_mark + col("position"))
    return union_by_name(
        [accepted_df.drop("position"), evaluated_df.filter(~is_created)]
    )


def _build_new_rows(evaluated_df: DataFrame, route: str) -> DataFrame:
    new_rows = evaluated_df.filter((col("status") == CREATED) & (col("route") == route))
    new_rows = new_rows.withColumnsRenamed(
        {"new_id": "id", "received_at": "created_at"}
    )
    return (
        new_rows.withColumn("status", lit(NEW_ORDER_STATUS))
        if route == CREATE_ORDER
        else new_rows
    )


def _update_stock(products: DataFrame, orders: DataFrame) -> DataFrame:
    remaining_stock = orders.groupBy(col("product_id").alias("id")).agg(
        F.min("stock_after").alias("left")
    )
    return (
        products.join(remaining_stock, "id", "left")
        .withColumn("stock", coalesce("left", "stock"))
        .select(products.columns)
    )


def _exclude_deleted_products(
    df: DataFrame, product_id_col: str, evaluated_df: DataFrame
) -> DataFrame:
    deleted_ids = evaluated_df.filter(col("status") == DELETED).select(
        col("product_id").alias(product_id_col)
    )
    return lookup_join(df, deleted_ids, [product_id_col], "left_anti").select(
        df.columns
    )


def _insert(
    catalog: WorkingCopy, ledger: str, evaluated_df: DataFrame, route: str
) -> DataFrame:
    evaluated_df = _with_new_ids(catalog, evaluated_df, route)
    return _commit(
        catalog,
        ledger,
        evaluated_df,
        append={TABLE_BY_ROUTE[route]: _build_new_rows(evaluated_df, route)},
    )


def _commit(
    catalog: WorkingCopy,
    ledger: str,
    evaluated_df: DataFrame,
    replace: Mapping[str, DataFrame] | None = None,
    append: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    if not catalog.holds(ledger) or not evaluated_df.isEmpty():
        rejected_df = evaluated_df.filter(col("status") >= BAD_REQUEST).select(
            "request_id", "received_at", "route", "product_id", "body", "status"
        )
        catalog.commit(
            replace,
            {**(append or {}), ledger: evaluated_df, QUARANTINE_TABLE: rejected_df},
        )
    return catalog.read(ledger)
