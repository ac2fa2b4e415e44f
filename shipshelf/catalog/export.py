"""Export the full catalogue as JSON, for test generators and other tools that can't read tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, lit, struct, to_json

from shipshelf.catalog.browse import build_product_pages
from shipshelf.functions.documents import LOSSLESS_JSON_OPTIONS
from shipshelf.operators.concurrent import run_concurrently
from shipshelf.operators.joins import union_by_name
from shipshelf.operators.ordered import with_global_row_number
from shipshelf.operators.ranking import Order
from shipshelf.sources.folders import Folder


def export_json(tables: Mapping[str, DataFrame], folder: Folder) -> DataFrame:
    """Write one JSON Lines folder per section, and return each record's section, id, position and JSON string.

    Reading a section's files in filename order yields its records sorted by position.
    """
    products = tables["products"]
    categories = tables["categories"]
    product_names = products.select(
        col("id").alias("product_id"), col("name").alias("product_name")
    )
    reviews = (
        tables["reviews"]
        .join(product_names, "product_id")
        .select(
            "id",
            "product_id",
            "product_name",
            "author",
            "rating",
            "comment",
            "created_at",
        )
    )
    oldest_first = [asc_nulls_last("created_at"), "id"]
    sections = {
        "products": (build_product_pages(products, categories), oldest_first),
        "categories": (categories, ["name", "id"]),
        "reviews": (reviews, oldest_first),
        "total_orders": (
            tables["shop_orders"].agg(count("*").alias("total_orders")),
            ["total_orders"],
        ),
    }
    export_tasks = [
        partial(_export_section, folder, section, df, order)
        for section, (df, order) in sections.items()
    ]
    return union_by_name(run_concurrently(folder.spark, export_tasks))


def _export_section(
    folder: Folder, section: str, objects: DataFrame, order: Order
) -> DataFrame:
    numbered_df = with_global_row_number(objects, order)
    numbered_df.drop("position").write.mode("overwrite").options(
        **LOSSLESS_JSON_OPTIONS
    ).json((folder / section).path)
    return numbered_df.select(
        lit(section).alias("section"),
        (col("id") if "id" in objects.columns else lit(0)).alias("id"),
        "position",
        to_json(struct(*objects.columns), LOSSLESS_JSON_OPTIONS).alias("doc"),
    )
