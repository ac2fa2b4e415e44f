"""Validate write requests, assigning each an HTTP status and the cleaned values to store if it is accepted.

Each ``evaluate_*`` function takes deduplicated requests for its own route and preserves their columns. The result is
equivalent to processing them sequentially in receipt order. A body that is not a JSON object is treated as empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from shipshelf.catalog.requests import (
    CREATE_CATEGORY,
    CREATE_ORDER,
    CREATE_PRODUCT,
    CREATE_REVIEW,
    DELETE_PRODUCT,
    RECEIPT_ORDER,
    parse_body_fields,
)
from shipshelf.functions.conditions import is_true
from shipshelf.functions.documents import as_decimal, as_integer, as_text, is_present
from shipshelf.functions.text import (
    UNICODE_WHITESPACE,
    cut,
    null_if_empty,
    or_blank,
    strip,
)
from shipshelf.operators.joins import lookup_join, union_by_name
from shipshelf.operators.reservation import reserve_stock
from shipshelf.sources.folders import materialize

# HTTP status codes returned by the API.
CREATED = 201
DELETED = 204
BAD_REQUEST = 400
NOT_FOUND = 404
OUT_OF_STOCK = 409
INTERNAL_SERVER_ERROR = 500

# Submitted strings are truncated to these lengths, in code points.
MAX_NAME_LENGTH = 100
MAX_AUTHOR_LENGTH = 50
MAX_COMMENT_LENGTH = 500

DEFAULT_AUTHOR = "anonymous"


def _receipt_order_key() -> Column:
    return struct(*RECEIPT_ORDER)


def _clean_label(field: Column) -> Column:
    return cut(strip(or_blank(as_text(field)), UNICODE_WHITESPACE), MAX_NAME_LENGTH)


def _with_body_values(
    requests: DataFrame, routes: tuple[str, ...], value_cols: dict[str, Column]
) -> DataFrame:
    """Add ``value_cols``, whose expressions read the parsed body from the temporary ``sent`` struct."""
    return (
        requests.withColumn("sent", parse_body_fields(*routes))
        .withColumns(value_cols)
        .drop("sent")
    )


def _review_values() -> dict[str, Column]:
    return {
        "rating": as_integer(col("sent.rating"), absent=0),
        "author": cut(
            coalesce(as_text(col("sent.author")), lit(DEFAULT_AUTHOR)),
            MAX_AUTHOR_LENGTH,
        ),
        "comment": null_if_empty(cut(as_text(col("sent.comment")), MAX_COMMENT_LENGTH)),
    }


def _order_values() -> dict[str, Column]:
    return {"quantity": as_integer(col("sent.quantity"), absent=1)}


def _review_status(product_exists: Column) -> Column:
    rating = col("rating")
    return (
        when(rating.isNull(), INTERNAL_SERVER_ERROR)
        .when(~rating.between(1, 5), BAD_REQUEST)
        .when(~product_exists, NOT_FOUND)
        .otherwise(CREATED)
    )


def _order_rejection_status(product_exists: Column) -> Column:
    """Return the error status for an order rejected before the stock check, or null otherwise."""
    quantity = col("quantity")
    return (
        when(quantity.isNull(), INTERNAL_SERVER_ERROR)
        .when((coalesce("product_id", lit(0)) == 0) | (quantity < 1), BAD_REQUEST)
        .when(~product_exists, NOT_FOUND)
    )


def _with_stock(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``stock`` of each request's product, which is null if and only if the product does not exist."""
    return requests.join(
        products.select(col("id").alias("product_id"), "stock"), "product_id", "left"
    )


def _reserve_stock_for_pending_orders(validated_df: DataFrame) -> DataFrame:
    """Reserve stock for the requests that have no ``status`` yet."""
    validated_df = materialize(validated_df)
    pending_orders = validated_df.filter(col("status").isNull()).drop("status")
    processed_orders = reserve_stock(
        pending_orders, "product_id", RECEIPT_ORDER
    ).withColumns(
        {
            "status": when(col("accepted"), CREATED).otherwise(OUT_OF_STOCK),
            "stock_after": col("stock_after").cast("int"),
        }
    )
    return union_by_name(
        [
            processed_orders.drop("accepted"),
            validated_df.filter(col("status").isNotNull()).drop("stock"),
        ]
    )


def filter_well_formed_orders(requests: DataFrame) -> DataFrame:
    """Filter requests from any route to the orders that specify a product and a positive ``quantity``."""
    orders = _with_body_values(
        requests.filter(col("route") == CREATE_ORDER), (CREATE_ORDER,), _order_values()
    )
    return orders.filter(_order_rejection_status(product_exists=lit(True)).isNull())


def evaluate_category_requests(requests: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``name``, ``slug`` and ``status``, accepting the earliest valid request for each unused slug."""
    value_cols = {
        "name": _clean_label(col("sent.name")),
        "slug": _clean_label(col("sent.slug")),
    }
    cleaned_df = _with_body_values(requests, (CREATE_CATEGORY,), value_cols)
    has_required_fields = (col("name") != "") & (col("slug") != "")
    first_request_per_slug = (
        cleaned_df.groupBy("slug")
        .agg(
            F.min(when(has_required_fields, _receipt_order_key())).request_id.alias(
                "claimed_by"
            )
        )
        .join(categories, "slug", "left_anti")
    )
    status = (
        when(~has_required_fields, BAD_REQUEST)
        .when(col("claimed_by") == col("request_id"), CREATED)
        .otherwise(INTERNAL_SERVER_ERROR)
    )
    return (
        lookup_join(cleaned_df, first_request_per_slug, ["slug"])
        .withColumn("status", status)
        .drop("claimed_by")
    )


def evaluate_product_requests(requests: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``status`` and, for accepted requests, the product's columns. Numbers may be sent as numeric strings."""
    category_id = as_decimal(col("sent.category_id"))
    value_cols = {
        "name": _clean_label(col("sent.name")),
        "description": as_text(col("sent.description")),
        "category_id": when(category_id % 1 == 0, category_id.try_cast("bigint")),
        "price": as_decimal(col("sent.price"), "decimal(10,2)"),
        "stock": as_decimal(col("sent.stock"), "decimal(38,28)", absent=0).try_cast(
            "int"
        ),
        "discount_pct": as_decimal(col("sent.discount_pct"), "decimal(5,2)", absent=0),
    }
    presence_flags = {
        "has_price": is_present(col("sent.price")),
        "has_category": is_present(col("sent.category_id")),
    }
    category_lookup = categories.select(
        col("id").alias("category_id"), lit(True).alias("category_exists")
    )
    cleaned_df = _with_body_values(
        requests, (CREATE_PRODUCT,), value_cols | presence_flags
    ).join(category_lookup, "category_id", "left")
    status = (
        when((col("name") == "") | ~col("has_price"), BAD_REQUEST)
        .when(
            col("price").isNull()
            | col("stock").isNull()
            | col("discount_pct").isNull(),
            INTERNAL_SERVER_ERROR,
        )
        .when(
            col("has_category") & col("category_exists").isNull(), INTERNAL_SERVER_ERROR
        )
        .otherwise(CREATED)
    )
    product_cols = [
        when(col("status") == CREATED, col(name)).alias(name) for name in value_cols
    ]
    return cleaned_df.withColumn("status", status).select(
        *requests.columns, "status", *product_cols
    )


def evaluate_review_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``rating``, ``author``, ``comment`` and ``status``."""
    cleaned_df = _with_stock(
        _with_body_values(requests, (CREATE_REVIEW,), _review_values()), products
    )
    return cleaned_df.withColumn(
        "status", _review_status(col("stock").isNotNull())
    ).drop("stock")


def evaluate_order_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``quantity``, ``status`` and, for orders that reach the stock check, ``stock_after``."""
    cleaned_df = _with_stock(
        _with_body_values(requests, (CREATE_ORDER,), _order_values()), products
    )
    return _reserve_stock_for_pending_orders(
        cleaned_df.withColumn(
            "status", _order_rejection_status(col("stock").isNotNull())
        )
    )


def evaluate_deletion_requests(
    requests: DataFrame, products: DataFrame, reviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add ``status`` and ``reviews_deleted``. A product's first deletion request succeeds unless it has orders."""
    target_products = (
        requests.groupBy("product_id")
        .agg(F.min(_receipt_order_key()).request_id.alias("first_request"))
        .join(products.select(col("id").alias("product_id")), "product_id", "left_semi")
        .join(
            orders.groupBy("product_id").agg(count("*").alias("orders")),
            "product_id",
            "left",
        )
        .join(
            reviews.groupBy("product_id").agg(count("*").alias("reviews")),
            "product_id",
            "left",
        )
    )
    status = (
        when(col("orders") > 0, INTERNAL_SERVER_ERROR)
        .when(col("first_request") == col("request_id"), DELETED)
        .otherwise(NOT_FOUND)
    )
    deleted_review_count = coalesce(when(status == DELETED, col("reviews")), lit(0))
    return lookup_join(requests, target_products, ["product_id"]).select(
        *requests.columns,
        status.alias("status"),
        deleted_review_count.alias("reviews_deleted")
    )


def evaluate_mixed_requests(
    requests: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Evaluate interleaved order, review and deletion requests, adding the order and review columns.

    The request types interact only through each product's deletion time. A product with no existing orders is
    deleted if a deletion request precedes the first order that its initial stock can fill; later requests then treat
    it as not found. Product id 0 means no product.
    """
    is_order, is_review, is_deletion = (
        col("route") == route for route in (CREATE_ORDER, CREATE_REVIEW, DELETE_PRODUCT)
    )
    value_cols = {
        name: when(is_order, value) for name, value in _order_values().items()
    }
    value_cols |= {
        name: when(is_review, value) for name, value in _review_values().items()
    }
    cleaned_df = _with_body_values(requests, (CREATE_ORDER, CREATE_REVIEW), value_cols)
    cleaned_df = materialize(_with_stock(cleaned_df, products.filter(col("id") != 0)))
    deletions = (
        cleaned_df.filter(
            col("stock").isNotNull()
            & (is_deletion | col("quantity").between(1, col("stock")))
        )
        .groupBy("product_id")
        .agg(
            F.min(_receipt_order_key()).alias("deleted_at"),
            min_by(is_deletion, _receipt_order_key()).alias("deletion_is_first"),
        )
        .filter("deletion_is_first")
        .join(orders.select("product_id").distinct(), "product_id", "left_anti")
        .select("product_id", "deleted_at")
    )
    product_exists = col("stock").isNotNull() & ~is_true(
        _receipt_order_key() > col("deleted_at")
    )
    status = (
        when(is_order, _order_rejection_status(product_exists))
        .when(is_review, _review_status(product_exists))
        .when(~product_exists, NOT_FOUND)
        .when(_receipt_order_key() == col("deleted_at"), DELETED)
        .otherwise(INTERNAL_SERVER_ERROR)
    )
    validated_df = (
        lookup_join(cleaned_df, deletions, ["product_id"])
        .withColumn("status", status)
        .drop("deleted_at")
    )
    return _reserve_stock_for_pending_orders(validated_df)
