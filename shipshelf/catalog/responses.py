"""Catalogue API response objects and their published schemas."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    element_at,
    get_json_object,
    lit,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
)

from shipshelf.catalog import display
from shipshelf.catalog.api_schema import Field, with_violations
from shipshelf.catalog.browse import aggregate_ratings, with_category_name
from shipshelf.functions.documents import LOSSLESS_JSON_OPTIONS
from shipshelf.operators.joins import union_by_name

_ID = Field("id", "integer", 1, required=True)
_CREATED_AT = Field("created_at", "date-time", required=True)
_DESCRIPTION = Field("description", "string", nullable=True)
_CATEGORY_NAME = Field("category_name", "string", nullable=True)

# Published schema for each response type.
RESPONSE_FIELDS = {
    "Category": (
        _ID,
        Field("name", "string", 1, 100, required=True),
        Field("slug", "string", 1, 100, required=True),
        Field("product_count", "integer", 0, required=True),
    ),
    "Product": (
        _ID,
        Field("name", "string", 1, required=True),
        _DESCRIPTION,
        Field("price", "number", 0, required=True),
        Field("stock", "integer", 0, required=True),
        Field("discount_pct", "number", 0, 100, required=True),
        _CREATED_AT,
        _CATEGORY_NAME,
        Field("avg_rating", "number", 1, 5, nullable=True),
        Field("review_count", "integer", 0),
    ),
    "DiscountedProduct": (
        _ID,
        Field("name", "string", required=True),
        _DESCRIPTION,
        Field("price", "number", required=True),
        Field("stock", "integer", 1, required=True),
        Field("discount_pct", "number", required=True),
        Field("discounted_price", "number", required=True),
        _CATEGORY_NAME,
    ),
    "Review": (
        _ID,
        Field("author", "string", required=True),
        Field("rating", "integer", 1, 5, required=True),
        Field("comment", "string", nullable=True),
        _CREATED_AT,
    ),
    "Order": (
        _ID,
        Field("product_id", "integer", required=True, nullable=True),
        Field("product_name", "string", nullable=True),
        Field("quantity", "integer", 1, required=True),
        Field("status", "string", required=True),
        _CREATED_AT,
    ),
}


def render_responses(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Render every catalogue object the API can return as a ``schema_name`` and a JSON ``body``."""
    categories, products, reviews = (
        tables[name] for name in ("categories", "products", "reviews")
    )
    product_counts = products.groupBy(col("category_id").alias("id")).agg(
        count("*").alias("product_count")
    )
    product_names = products.select(
        col("id").alias("product_id"), col("name").alias("product_name")
    )
    categorized_products = with_category_name(products, categories)
    discount = col("discount_pct")
    rated_products = categorized_products.join(
        aggregate_ratings(reviews), "id", "left"
    ).fillna(0, ["review_count"])
    in_stock = categorized_products.filter((col("stock") > 0) & (discount >= 0))
    dfs_by_schema = {
        "Category": categories.join(product_counts, "id", "left").fillna(
            0, ["product_count"]
        ),
        "Product": rated_products.withColumn(
            "discount_pct", display.discount_or_zero(discount)
        ),
        "DiscountedProduct": in_stock.withColumn(
            "discounted_price", display.published_price(col("price"), discount)
        ),
        "Review": reviews.join(product_names, "product_id", "left_semi"),
        "Order": tables["shop_orders"].join(product_names, "product_id", "left"),
    }
    return union_by_name(
        df.select(lit(name).alias("schema_name"), _serialize_body(name))
        for name, df in dfs_by_schema.items()
    )


def recorded(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses recorded as JSON Lines, with one subfolder per schema (e.g. ``Product``)."""
    lines = spark.read.text(f"{folder}/{{{','.join(RESPONSE_FIELDS)}}}").filter(
        col("value").rlike(r"\S")
    )
    schema_name = element_at(split("_metadata.file_path", "/"), -2)
    return lines.select(schema_name.alias("schema_name"), col("value").alias("body"))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Validate responses, adding ``id``, ``violations`` (sorted, comma-separated 'field:rule') and ``passed``."""
    labels = transform(
        "violations", lambda violation: concat_ws(":", violation.field, violation.rule)
    )
    return with_violations(responses, "schema_name", RESPONSE_FIELDS).select(
        "schema_name",
        get_json_object("body", "$.id").try_cast("bigint").alias("id"),
        array_join(sort_array(labels), ",").alias("violations"),
        (size("violations") == 0).alias("passed"),
        "body",
    )


def totals(results: DataFrame) -> DataFrame:
    """Count the responses that passed and failed validation for each schema."""
    passed = col("passed")
    return results.groupBy("schema_name").agg(
        count_if(passed).alias("passed"), count_if(~passed).alias("failed")
    )


def _serialize_body(schema_name: str) -> Column:
    return to_json(
        struct(*[field.name for field in RESPONSE_FIELDS[schema_name]]),
        LOSSLESS_JSON_OPTIONS,
    ).alias("body")
