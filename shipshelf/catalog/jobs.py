"""Catalogue jobs. Each reads its tables from the ``source`` folder and writes any output under ``output``."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, size

from shipshelf.catalog import (
    browse,
    display,
    intake,
    migrations,
    quality,
    reset,
    responses,
)
from shipshelf.catalog.checkpoints import CheckpointStore
from shipshelf.catalog.export import export_json
from shipshelf.catalog.requests import with_schema_violations
from shipshelf.catalog.sql_session import run_script
from shipshelf.catalog.working_copy import WorkingCopy
from shipshelf.operators.concurrent import run_concurrently
from shipshelf.sources.database import ROWS_PER_TASK, Connection, read_database_table
from shipshelf.sources.folders import Folder, resolve_output_folder
from shipshelf.sources.schemas import CATALOG_TABLES
from shipshelf.sources.stored import write_table
from shipshelf.sources.tables import read_table, read_tables

# One example per search type: plain, padded uppercase, single-character wildcard and multi-character wildcard.
EXAMPLE_SEARCHES = ("lamp", " CAFÉ ", "st_el", "100%")


def _read_catalog_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {table: read_table(spark, source, table) for table in CATALOG_TABLES}


def _load_working_copy_and_requests(
    spark: SparkSession, source: str, output: str | None
) -> tuple[WorkingCopy, DataFrame]:
    return WorkingCopy(source, resolve_output_folder(spark, output)), read_table(
        spark, source, "write_requests"
    )


def _write_and_profile_tables(
    table_reader: Callable[[str], DataFrame], folder: Folder
) -> DataFrame:
    """Write the four catalogue tables concurrently, then read them back and return their profile."""

    def copy_table(table: str) -> DataFrame:
        return write_table(table_reader(table), folder / f"{table}.parquet")

    written_dfs = run_concurrently(
        folder.spark, [partial(copy_table, table) for table in CATALOG_TABLES]
    )
    return quality.table_profile(dict(zip(CATALOG_TABLES, written_dfs)))


def category_product_counts(spark: SparkSession, source: str) -> DataFrame:
    """List all categories by name with their product counts, including empty categories."""
    return browse.count_by_category(
        *read_tables(spark, source, "categories", "products")
    )


def product_listing(
    spark: SparkSession, source: str, limit: int = browse.PAGE_SIZE
) -> DataFrame:
    """List the latest products with category name, average rating and review count."""
    return browse.get_latest_products(
        *read_tables(spark, source, "products", "categories", "reviews"), limit
    )


def top_rated_products(
    spark: SparkSession, source: str, limit: int = browse.TOP_RATED_LIMIT
) -> DataFrame:
    """Rank reviewed products by average rating."""
    return browse.get_top_rated_products(
        *read_tables(spark, source, "products", "categories", "reviews"), limit
    )


def discounted_products(
    spark: SparkSession, source: str, min_discount: float = 0
) -> DataFrame:
    """List in-stock products discounted by at least ``min_discount``, with their discounted price."""
    return browse.get_discounted_products(
        *read_tables(spark, source, "products", "categories"), min_discount
    )


def product_search(
    spark: SparkSession, source: str, searches: Sequence[str] = EXAMPLE_SEARCHES
) -> DataFrame:
    """Search product and category names by keyword, returning one page of results per search."""
    return browse.search(
        *read_tables(spark, source, "products", "categories"), searches
    )


def related_products(
    spark: SparkSession, source: str, product_ids: Collection[int] | None = None
) -> DataFrame:
    """For each product, recommend the five latest other in-stock products in the same category."""
    return browse.get_related_products(
        read_table(spark, source, "products"), product_ids
    )


def product_details(
    spark: SparkSession, source: str, product_ids: Collection[int] | None = None
) -> DataFrame:
    """Return each product with its category and all its reviews, newest first."""
    return browse.get_product_details(
        *read_tables(spark, source, "products", "categories", "reviews"), product_ids
    )


def latest_orders(
    spark: SparkSession, source: str, limit: int = browse.PAGE_SIZE
) -> DataFrame:
    """List the latest orders with their product names."""
    return browse.get_latest_orders(
        *read_tables(spark, source, "shop_orders", "products"), limit
    )


def storefront_cards(
    spark: SparkSession,
    source: str,
    low_below: int | None = None,
    style: str = "storefront",
) -> DataFrame:
    """Build each product's card: section, final price, discount badge, stock band and stars.

    In the 'catalogue' style, stock is low at 10 or below and red at 0 or below, and badge percentages are truncated.
    """
    if style not in display.CARD_STYLES:
        raise ValueError(
            f"the styles are {', '.join(display.CARD_STYLES)}, not {style!r}"
        )
    card_style = display.CARD_STYLES[style]
    card_style = (
        card_style if low_below is None else replace(card_style, low_below=low_below)
    )
    return browse.build_product_cards(
        *read_tables(spark, source, "products", "categories", "reviews"), card_style
    )


def stock_alerts(
    spark: SparkSession, source: str, low_below: int = display.LOW_STOCK_THRESHOLD
) -> DataFrame:
    """List sold-out and low-stock products for restocking."""
    return browse.get_low_stock_products(
        *read_tables(spark, source, "products", "categories"), low_below
    )


def catalog_stats(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the catalogue in one row: row counts, stock alerts, average rating and category names."""
    return quality.headline_figures(*read_tables(spark, source, *CATALOG_TABLES))


def catalog_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Check whether the catalogue has sufficient data coverage for testing."""
    return quality.coverage(
        *read_tables(spark, source, "categories", "products", "reviews")
    )


def catalog_constraint_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count violations of each key, foreign key and range constraint. Violating rows are listed in ``violations``."""
    tables = _read_catalog_tables(spark, source)
    violations = write_table(
        quality.violations(tables), resolve_output_folder(spark, output) / "violations"
    )
    return quality.violation_summary(tables, violations)


def request_contract_violations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List each request body field that violates the published API schema.

    The requests are written to ``checked_requests``, partitioned by ``conforming``.
    """
    validated_df = with_schema_violations(read_table(spark, source, "write_requests"))
    validated_df = validated_df.withColumn("conforming", size("violations") == 0)
    written_df = write_table(
        validated_df,
        resolve_output_folder(spark, output) / "checked_requests",
        partition_by=["conforming"],
    )
    violations = written_df.filter(~col("conforming")).select(
        "request_id", "route", inline("violations")
    )
    return violations.select("request_id", "field", "route", "rule")


def response_contract_check(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    recorded: str | None = None,
) -> DataFrame:
    """Validate the API responses for the full catalogue against the published schemas.

    If ``recorded`` is set, responses are instead read as JSON Lines from that folder, one subfolder per schema.
    Results are written to ``checked_responses``, partitioned by ``passed``, and totals to ``response_totals``.
    """
    responses_df = (
        responses.recorded(spark, recorded)
        if recorded
        else responses.render_responses(_read_catalog_tables(spark, source))
    )
    folder = resolve_output_folder(spark, output)
    written_df = write_table(
        responses.validate_responses(responses_df),
        folder / "checked_responses",
        partition_by=["passed"],
    )
    write_table(responses.totals(written_df), folder / "response_totals")
    return written_df.drop("body")


def category_intake(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean submitted categories, append those with an unused slug to the working copy, and return request results."""
    ledger = intake.add_categories(
        *_load_working_copy_and_requests(spark, source, output)
    )
    return ledger.select("request_id", "status", "name", "slug", "new_id")


def product_intake(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate submitted products, append the valid ones to the working copy, and return request results."""
    ledger = intake.add_products(
        *_load_working_copy_and_requests(spark, source, output)
    )
    return ledger.select(
        "request_id",
        "status",
        "name",
        "description",
        "category_id",
        "price",
        "stock",
        "discount_pct",
        "new_id",
    )


def review_intake(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate submitted reviews, append the valid ones to the working copy, and return request results."""
    ledger = intake.add_reviews(*_load_working_copy_and_requests(spark, source, output))
    return ledger.select(
        "request_id", "product_id", "status", "rating", "author", "comment", "new_id"
    )


def order_intake(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reserve stock in receipt order, commit the orders and stock to the working copy, and return request results."""
    ledger = intake.place_orders(
        *_load_working_copy_and_requests(spark, source, output)
    )
    return ledger.select(
        "request_id", "product_id", "quantity", "status", "stock_after"
    )


def product_delete_cascade(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Delete products and their reviews from the working copy unless they have orders, and return request results."""
    ledger = intake.delete_products(
        *_load_working_copy_and_requests(spark, source, output)
    )
    return ledger.select("request_id", "product_id", "status", "reviews_deleted")


def catalog_request_replay(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replay the log of orders, reviews and deletions on the working copy, and return each product's final state."""
    catalog, requests = _load_working_copy_and_requests(spark, source, output)
    intake.replay(catalog, requests)
    return intake.get_product_states(catalog)


def catalog_schema_migration(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    version: int = migrations.LATEST_VERSION,
) -> DataFrame:
    """Create any missing working tables, migrate up or down to a schema version, and profile the columns."""
    catalog = WorkingCopy(source, resolve_output_folder(spark, output))
    migrations.migrate(catalog, version)
    return quality.column_profile(catalog.tables())


def catalog_checkpoint(
    spark: SparkSession,
    source: str,
    output: str,
    save: str | None = None,
    restore: str | None = None,
) -> DataFrame:
    """Save or restore a named snapshot of the working copy, and list all snapshots."""
    snapshot_names = CheckpointStore(
        WorkingCopy(source, resolve_output_folder(spark, output))
    ).apply(save, restore)
    return spark.createDataFrame([(name,) for name in snapshot_names], "name string")


def catalog_checkpoint_totals(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Compute row counts and totals for every table in each snapshot and in the working copy, for comparison."""
    return CheckpointStore(
        WorkingCopy(source, resolve_output_folder(spark, output))
    ).totals()


def catalog_reset(
    spark: SparkSession, source: str, output: str, table: str
) -> DataFrame:
    """Truncate a working copy table and its dependent tables, restart their ids at 1, and profile the tables."""
    catalog = WorkingCopy(source, resolve_output_folder(spark, output))
    reset.reset(catalog, table)
    return quality.table_profile(catalog.tables())


def catalog_reset_reseed(
    spark: SparkSession, source: str, output: str | None = None, table: str = "products"
) -> DataFrame:
    """Reset a table and its dependents, reseed them from the source with new ids, and return each row's outcome."""
    return reset.reseed(
        WorkingCopy(source, resolve_output_folder(spark, output)), table
    )


def catalog_sql(
    spark: SparkSession, source: str, script: str, output: str | None = None
) -> DataFrame:
    """Run SQL statements that read or write the working copy, and return the result of the last statement."""
    return run_script(WorkingCopy(source, resolve_output_folder(spark, output)), script)


def catalog_publish(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the working copy as plain tables to the ``published`` folder, and profile them.

    That folder can be used as the ``source`` of the other catalogue jobs.
    """
    catalog = WorkingCopy(source, resolve_output_folder(spark, output))
    return _write_and_profile_tables(catalog.read, catalog.folder / "published")


def catalog_json_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export products, categories, reviews and the order count as JSON, each to its own folder under ``export``."""
    return export_json(
        _read_catalog_tables(spark, source),
        resolve_output_folder(spark, output) / "export",
    )


def catalog_extract(
    spark: SparkSession,
    url: str,
    output: str | None = None,
    properties: Mapping[str, str] | None = None,
    table_names: Mapping[str, str] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Extract the catalogue from a JDBC database to the ``extract`` folder, and profile the extracted tables.

    That folder can be used as the ``source`` of the other catalogue jobs. Use ``table_names`` to map tables that are
    named differently in the database, e.g. {"shop_orders": "orders"}.
    """
    connection = Connection(url, properties or {}, table_names or {})
    table_reader = partial(
        read_database_table, spark, connection, rows_per_task=rows_per_task
    )
    return _write_and_profile_tables(
        table_reader, resolve_output_folder(spark, output) / "extract"
    )
