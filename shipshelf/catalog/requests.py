"""Routes, body parsing and published schemas for raw catalogue API requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shipshelf.catalog.api_schema import Field, with_violations
from shipshelf.functions.documents import parse_variant_fields

# Routes that modify the catalogue.
CREATE_CATEGORY = "POST /api/categories"
CREATE_PRODUCT = "POST /api/products"
CREATE_REVIEW = "POST /api/products/{id}/reviews"
CREATE_ORDER = "POST /api/orders"
DELETE_PRODUCT = "DELETE /api/products/{id}"

# Sort key that defines the request processing order.
RECEIPT_ORDER = ("received_at", "request_id")

# Published request body schema for each route.
BODY_FIELDS = {
    CREATE_CATEGORY: (
        Field("name", "string", 1, 100, required=True),
        Field("slug", "string", 1, 100, required=True),
    ),
    CREATE_PRODUCT: (
        Field("name", "string", 1, 100, required=True),
        Field("price", "number", 0, required=True),
        Field("stock", "integer", 0),
        Field("discount_pct", "number", 0, 100),
        Field("category_id", "integer", 1, nullable=True),
        Field("description", "string", nullable=True),
    ),
    CREATE_REVIEW: (
        Field("rating", "integer", 1, 5, required=True),
        Field("author", "string", high=50),
        Field("comment", "string", high=500, nullable=True),
    ),
    CREATE_ORDER: (
        Field("product_id", "integer", 1, required=True),
        Field("quantity", "integer", 1),
    ),
}


def parse_body_fields(*routes: str) -> Column:
    """Parse ``body`` into a struct with one variant per field of ``routes``, or null if it is not a JSON object."""
    return parse_variant_fields(
        col("body"),
        dict.fromkeys(field.name for route in routes for field in BODY_FIELDS[route]),
    )


def with_schema_violations(requests: DataFrame) -> DataFrame:
    """Return the deduplicated requests that have a body schema, with a ``violations`` array of (field, rule)."""
    return with_violations(
        requests.filter(col("route").isin(*BODY_FIELDS)).distinct(),
        "route",
        BODY_FIELDS,
    )
