"""Customer-facing catalogue queries: listings, rankings, search, detail pages and product cards."""

import re
from collections.abc import Collection, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_first,
    explode,
    lit,
    sort_array,
    struct,
)

from shipshelf.catalog import display
from shipshelf.functions.arrays import explode_with_position
from shipshelf.functions.conditions import all_matches, first_match
from shipshelf.operators.joins import lookup_join
from shipshelf.operators.ordered import (
    ScanFn,
    count_before,
    apply_ordered,
    with_global_row_number,
)
from shipshelf.operators.ranking import top_n, top_n_per_group

# Default row limits for the shop's listings.
PAGE_SIZE = 50
TOP_RATED_LIMIT = 10
RELATED_LIMIT = 5


def _newest_first() -> list[Column]:
    """Return sort expressions for ``created_at`` descending with nulls first, breaking ties by ``id``."""
    return [desc_nulls_first("created_at"), asc("id")]


def _price_columns() -> list[Column]:
    price = col("price")
    discount = col("discount_pct")
    return [
        display.discounted_price(price, discount).alias("discounted_price"),
        display.published_price(price, discount).alias("published_price"),
    ]


def _discount_column() -> Column:
    return display.discount_or_zero(col("discount_pct")).alias("discount_pct")


def aggregate_ratings(reviews: DataFrame) -> DataFrame:
    """Compute the average rating and review count of each reviewed product, keyed by product ``id``."""
    return reviews.groupBy(col("product_id").alias("id")).agg(
        display.mean_rating(col("rating")).alias("avg_rating"),
        count("*").alias("review_count"),
    )


def _filter_by_ids(
    df: DataFrame, id_col: str, ids: Collection[int] | None
) -> DataFrame:
    return df if ids is None else df.filter(col(id_col).isin(list(ids)))


def with_category_name(
    products: DataFrame, categories: DataFrame, output_col: str = "category_name"
) -> DataFrame:
    """Add each row's category name, or null if ``category_id`` is null or has no match."""
    category_names = categories.select(
        col("id").alias("category_id"), col("name").alias(output_col)
    )
    return products.join(category_names, "category_id", "left")


def build_product_pages(
    products: DataFrame,
    categories: DataFrame,
    product_ids: Collection[int] | None = None,
) -> DataFrame:
    """Return products in the API's single-product format, optionally filtered by ``product_ids``."""
    return with_category_name(
        _filter_by_ids(products, "id", product_ids), categories
    ).select(
        "id",
        "name",
        "description",
        "price",
        "stock",
        _discount_column(),
        "created_at",
        "category_name",
    )


def count_by_category(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Return every category with its product count, numbered in name order."""
    product_counts = products.groupBy(col("category_id").alias("id")).count()
    categories_with_counts = categories.join(product_counts, "id", "left").select(
        "id", "name", "slug", coalesce("count", lit(0)).alias("product_count")
    )
    return with_global_row_number(categories_with_counts, ["name", "id"]).withColumn(
        "position", col("position").cast("int")
    )


def get_latest_products(
    products: DataFrame,
    categories: DataFrame,
    reviews: DataFrame,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return the latest products with their category and ratings. Only these products' reviews are aggregated."""
    latest_products = top_n(products, _newest_first(), limit)
    product_reviews = reviews.join(
        latest_products.select(col("id").alias("product_id")), "product_id", "left_semi"
    )
    return (
        with_category_name(latest_products, categories)
        .join(aggregate_ratings(product_reviews), "id", "left")
        .select(
            "id",
            "position",
            "name",
            "description",
            "price",
            "stock",
            _discount_column(),
            "created_at",
            "category_name",
            "avg_rating",
            coalesce("review_count", lit(0)).alias("review_count"),
        )
    )


def get_top_rated_products(
    products: DataFrame,
    categories: DataFrame,
    reviews: DataFrame,
    limit: int = TOP_RATED_LIMIT,
) -> DataFrame:
    """Return the top reviewed products by average rating, then review count. ``limit`` is capped at ``PAGE_SIZE``."""
    if limit < 0:
        raise ValueError(f"the limit must not be negative, but is {limit}")
    rated_products = products.select("id", "name", "price", "category_id").join(
        aggregate_ratings(reviews), "id"
    )
    top_rated = top_n(
        rated_products,
        [desc("avg_rating"), desc("review_count"), "id"],
        min(limit, PAGE_SIZE),
    )
    return with_category_name(top_rated, categories, "category").select(
        "id", "position", "name", "price", "category", "avg_rating", "review_count"
    )


def get_discounted_products(
    products: DataFrame, categories: DataFrame, min_discount: float | Decimal = 0
) -> DataFrame:
    """Return in-stock products discounted by at least ``min_discount`` percent, ranked by descending discount."""
    offers = products.filter(
        (col("stock") > 0) & (col("discount_pct") >= Decimal(str(min_discount)))
    )
    offers = with_category_name(offers, categories).select(
        "id",
        "name",
        "price",
        "stock",
        "discount_pct",
        *_price_columns(),
        "category_name",
    )
    return with_global_row_number(offers, [desc("discount_pct"), "id"]).select(
        "id", "position", *offers.columns[1:]
    )


def search(
    products: DataFrame,
    categories: DataFrame,
    searches: Sequence[str],
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Search product and category names, returning the first ``limit`` products by name for each query.

    Queries match case-insensitive substrings and support the SQL LIKE wildcards '_' (one character) and '%' (zero or
    more characters). All queries are evaluated in a single pass.
    """
    queries = [text.strip() for text in searches]
    if isinstance(searches, str) or not queries or not all(queries):
        raise ValueError("searches must be a list of texts that are not blank")
    patterns = {query: _search_pattern(query) for query in queries}
    match_conditions = {
        query: col("name").rlike(pattern) | col("category").rlike(pattern)
        for query, pattern in patterns.items()
    }
    matches = with_category_name(products, categories, "category").select(
        explode(all_matches(match_conditions)).alias("query"),
        "id",
        "name",
        "price",
        "category",
        "stock",
    )
    return top_n_per_group(matches, ["query"], ["name", "id"], limit).select(
        "query", "id", "position", "name", "price", "category", "stock"
    )


def _search_pattern(query: str) -> str:
    """Convert a search query to a regular expression, using atomic groups to prevent catastrophic backtracking."""
    first_segment, *remaining_segments = (
        ".".join(map(re.escape, segment.split("_"))) for segment in query.split("%")
    )
    return (
        "(?ius)"
        + first_segment
        + "".join(f"(?>.*?{segment})" for segment in remaining_segments)
    )


def get_related_products(
    products: DataFrame,
    product_ids: Collection[int] | None = None,
    limit: int = RELATED_LIMIT,
) -> DataFrame:
    """For each product (or only ``product_ids``), return the latest other in-stock products in the same category.

    Each category is first reduced to ``limit + 1`` candidates. The extra one allows for excluding the product itself.
    """
    in_stock = products.filter((col("stock") > 0) & col("category_id").isNotNull())
    candidate_struct = struct(
        "position",
        col("id").alias("related_id"),
        col("name").alias("related_name"),
        *_price_columns(),
    )
    candidates_by_category = (
        top_n_per_group(in_stock, ["category_id"], _newest_first(), limit + 1)
        .groupBy("category_id")
        .agg(sort_array(collect_list(candidate_struct)).alias("short_list"))
    )
    requested_products = _filter_by_ids(products, "id", product_ids).select(
        col("id").alias("product_id"), "category_id"
    )
    related = F.slice(
        F.filter(
            "short_list", lambda candidate: candidate.related_id != col("product_id")
        ),
        1,
        limit,
    )
    pairs = explode_with_position(
        lookup_join(
            requested_products, candidates_by_category, ["category_id"], "inner"
        ),
        related,
        "other",
        "product_id",
    )
    return pairs.select(
        "product_id",
        "other.related_id",
        "position",
        "other.related_name",
        "other.discounted_price",
        "other.published_price",
    )


def get_product_details(
    products: DataFrame,
    categories: DataFrame,
    reviews: DataFrame,
    product_ids: Collection[int] | None = None,
) -> DataFrame:
    """Return each product (or only ``product_ids``) with one row per review, numbered newest first.

    A product with no reviews gets a single row with position 0.
    """
    product_reviews = _filter_by_ids(reviews, "product_id", product_ids).filter(
        col("product_id").isNotNull()
    )
    product_pages = build_product_pages(
        products, categories, product_ids
    ).withColumnRenamed("id", "product_id")
    product_cols = ["name", "price", "stock", "discount_pct", "category_name"]

    def rank_and_join_reviews(df: DataFrame, scan_fn: ScanFn) -> DataFrame:
        # Unlike a single outer join, an inner join lets Spark split skewed review partitions across tasks.
        return scan_fn(df, newer=count_before()).join(
            product_pages.select("product_id", *product_cols), "product_id"
        )

    reviewed = apply_ordered(
        product_reviews, ["product_id"], _newest_first(), rank_and_join_reviews
    ).select(
        "product_id",
        (col("newer") + 1).alias("position"),
        *product_cols,
        col("id").alias("review_id"),
        "author",
        "rating",
        "comment",
        col("created_at").alias("reviewed_at"),
    )
    unreviewed = product_pages.join(
        product_reviews.select("product_id").distinct(), "product_id", "left_anti"
    ).select("product_id", lit(0).alias("position"), *product_cols)
    return reviewed.unionByName(unreviewed, allowMissingColumns=True)


def get_latest_orders(
    orders: DataFrame, products: DataFrame, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest orders with their product name, which is null if the product no longer exists."""
    latest_orders = top_n(orders, _newest_first(), limit)
    product_names = products.select(
        col("id").alias("product_id"), col("name").alias("product_name")
    )
    # The preserved side of an outer join can't be broadcast, so pre-filter the products with a semi join.
    return latest_orders.join(
        product_names.join(latest_orders, "product_id", "left_semi"),
        "product_id",
        "left",
    ).select(
        "id",
        "position",
        "product_id",
        "product_name",
        "quantity",
        "status",
        "created_at",
    )


def _with_section(products: DataFrame, categories: DataFrame) -> DataFrame:
    return with_category_name(products, categories).withColumn(
        "section", display.section_label(col("category_name"))
    )


def build_product_cards(
    products: DataFrame,
    categories: DataFrame,
    reviews: DataFrame,
    style: display.CardStyle = display.CardStyle(),
) -> DataFrame:
    """Build each product's card: section, final price, discount badge, stock band and star rating."""
    products_with_section = _with_section(products, categories)
    section_sizes = products_with_section.groupBy("section").agg(
        count("*").alias("section_size")
    )
    discount = col("discount_pct")
    return lookup_join(
        products_with_section.join(aggregate_ratings(reviews), "id", "left"),
        section_sizes,
        ["section"],
    ).select(
        col("id").alias("product_id"),
        "section",
        "section_size",
        display.discounted_price(col("price"), discount).alias("final_price"),
        display.discount_badge(discount, style.badge_truncated).alias("badge_pct"),
        (display.discount_or_zero(discount) >= display.HIGH_DISCOUNT_THRESHOLD).alias(
            "badge_high"
        ),
        display.stock_band(col("stock"), style.low_below, style.overdrawn_is_red).alias(
            "stock_band"
        ),
        display.rating_stars(col("avg_rating")).alias("stars"),
    )


def get_low_stock_products(
    products: DataFrame,
    categories: DataFrame,
    threshold: int = display.LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Return out-of-stock and low-stock products with their alert type. Products with negative stock are excluded."""
    low_stock_products = products.filter(
        (col("stock") >= 0) & (col("stock") < threshold)
    )
    alert = first_match({"out_of_stock": col("stock") == 0}, otherwise="low_stock")
    return _with_section(low_stock_products, categories).select(
        col("id").alias("product_id"), "name", "section", "stock", alert.alias("alert")
    )
