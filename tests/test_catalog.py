"""The catalogue jobs' parameters, and what they leave in storage."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from shipshelf.catalog import intake, jobs, migrations
from shipshelf.catalog.checkpoints import WORKING_COPY_LABEL, CheckpointStore
from shipshelf.catalog.requests import (
    CREATE_ORDER,
    CREATE_PRODUCT,
    CREATE_REVIEW,
    DELETE_PRODUCT,
)
from shipshelf.catalog.sql_session import split_statements
from shipshelf.catalog.working_copy import WorkingCopy
from shipshelf.sources.schemas import CATALOG_TABLES
from shipshelf.sources.tables import read_table
from tests.support.faults import Stopped, stop_after_write
from tests.support.tables import (
    assert_same_rows,
    at,
    make_dataframe,
    records,
    write_source,
)

INTAKE_FUNCTIONS = [
    intake.add_categories,
    intake.add_products,
    intake.add_reviews,
    intake.place_orders,
    intake.delete_products,
    intake.replay,
]


@pytest.fixture
def shop(tmp_path) -> str:
    """Three products with a stock of 5 and one review each. The third was ordered."""
    return write_source(
        tmp_path / "shop",
        products=[
            {"id": n, "name": f"p{n}", "price": Decimal(1), "stock": 5}
            for n in (1, 2, 3)
        ],
        reviews=[
            {"id": n, "product_id": n, "author": "a", "rating": n} for n in (1, 2, 3)
        ],
        shop_orders=[{"id": 8, "product_id": 3, "quantity": 1, "status": "cancelled"}],
    )


def calls(spark, *requests: tuple, first: int = 1):
    """Requests, one second apart, from triples of route, product and body."""
    rows = [
        {
            "request_id": n,
            "received_at": at(n),
            "route": route,
            "product_id": product,
            "body": json.dumps(body),
        }
        for n, (route, product, body) in enumerate(requests, start=first)
    ]
    return make_dataframe(spark, "write_requests", rows)


def test_top_rated_limit_is_bounded(spark, tmp_path):
    source = write_source(
        tmp_path,
        products=[
            {"id": n, "name": "p", "price": Decimal(1), "stock": 1} for n in range(60)
        ],
        reviews=[
            {"id": n, "product_id": n, "author": "a", "rating": 5} for n in range(60)
        ],
    )
    assert [
        jobs.top_rated_products(spark, source, limit).count() for limit in (0, 3, 500)
    ] == [0, 3, 50]
    with pytest.raises(ValueError, match="negative"):
        jobs.top_rated_products(spark, source, -1)


@pytest.mark.parametrize("searches", [["lamp", " \t"], [], "lamp"])
def test_blank_or_malformed_searches_are_refused(spark, shop, searches):
    with pytest.raises(ValueError, match="blank"):
        jobs.product_search(spark, shop, searches)


def test_a_backslash_in_a_search_is_no_escape(spark, shop):
    assert records(
        jobs.product_search(spark, shop, ["p\\", "\\p1", "P1"]), "query", "id"
    ) == [("P1", 1)]


@pytest.mark.parametrize("job", [jobs.product_details, jobs.related_products])
def test_single_products_get_their_part_of_the_whole_answer(spark, rough_source, job):
    whole = job(spark, rough_source).filter(col("product_id").isin(1, 65))
    assert whole.count() > 0
    assert_same_rows(job(spark, rough_source, [1, 65, 85]), whole)


def test_orders_are_stored_with_the_stock_that_they_leave(spark, shop, folder):
    catalog = WorkingCopy(shop, folder)
    ledger = intake.place_orders(
        catalog, calls(spark, *[(CREATE_ORDER, 1, {"quantity": n}) for n in (3, 4, 2)])
    )
    assert records(ledger, "request_id", "status", "stock_after") == [
        (1, 201, 2),
        (2, 409, 2),
        (3, 201, 0),
    ]
    assert records(catalog.read("shop_orders"))[1:] == [
        (9, 1, 3, "pending", at(1)),
        (10, 1, 2, "pending", at(3)),
    ]
    assert records(catalog.read("products"), "id", "stock") == [(1, 0), (2, 5), (3, 5)]
    assert records(catalog.read(intake.QUARANTINE_TABLE), "request_id", "status") == [
        (2, 409)
    ]


def test_deletion_takes_reviews_along_and_spares_ordered_products(spark, shop, folder):
    catalog = WorkingCopy(shop, folder)
    ledger = intake.delete_products(
        catalog, calls(spark, *[(DELETE_PRODUCT, n, None) for n in (1, 1, 3)])
    )
    assert records(ledger, "request_id", "status", "reviews_deleted") == [
        (1, 204, 1),
        (2, 404, 0),
        (3, 500, 0),
    ]
    for table in ("products", "reviews"):
        assert_same_rows(catalog.read(table), catalog.original(table).filter("id != 1"))


def test_replay_lets_the_earlier_of_order_and_deletion_win(spark, shop, folder):
    catalog = WorkingCopy(shop, folder)
    requests = calls(
        spark,
        (CREATE_ORDER, 1, {"quantity": 6}),
        (CREATE_REVIEW, 1, {"rating": 4}),
        (DELETE_PRODUCT, 1, None),
        (CREATE_ORDER, 1, {}),
        (CREATE_ORDER, 2, {}),
        (DELETE_PRODUCT, 2, None),
        (CREATE_REVIEW, 2, {"rating": 5}),
    )
    statuses = [
        status
        for _, status in records(
            intake.replay(catalog, requests), "request_id", "status"
        )
    ]
    assert statuses == [409, 201, 204, 404, 201, 500, 201]
    assert records(catalog.read("reviews"), "product_id", "rating") == [
        (2, 2),
        (2, 5),
        (3, 3),
    ]
    assert intake.place_orders(catalog, requests).isEmpty()
    assert records(catalog.read("products"), "id", "stock") == [(2, 4), (3, 5)]


def test_the_id_of_a_deleted_product_is_not_issued_again(spark, shop, folder):
    catalog = WorkingCopy(shop, folder)
    submission = (CREATE_PRODUCT, None, {"name": "new", "price": 1})
    migrations.migrate(catalog)
    intake.add_products(catalog, calls(spark, submission))
    intake.delete_products(catalog, calls(spark, (DELETE_PRODUCT, 4, None), first=2))
    intake.add_products(catalog, calls(spark, submission, first=3))
    remaining = catalog.read("products").filter("name = 'new'")
    assert records(remaining, "id", "created_at", "featured") == [(5, at(3), False)]


@pytest.mark.side_by_side
@pytest.mark.parametrize("take_in", INTAKE_FUNCTIONS)
def test_stopped_and_repeated_intakes_equal_one_clean_run(
    spark, rough_source, folder, take_in
):
    folder = folder / take_in.__name__
    requests = read_table(spark, rough_source, "write_requests")
    clean = WorkingCopy(rough_source, folder / "clean")
    expected = take_in(clean, requests)

    def reopened() -> WorkingCopy:
        return WorkingCopy(rough_source, folder / "disturbed")

    take_in(reopened(), requests.filter(col("received_at") < at(days=1)))
    with stop_after_write(2, folder), pytest.raises(Stopped):
        take_in(reopened(), requests)
    take_in(reopened(), requests)
    assert_same_rows(
        take_in(reopened(), requests).drop("new_id"), expected.drop("new_id")
    )
    for table in (*CATALOG_TABLES, intake.QUARANTINE_TABLE):
        rows = reopened().read(table)
        assert_same_rows(rows.drop("id"), clean.read(table).drop("id"))
        assert rows.select(rows.columns[0]).distinct().count() == rows.count()


def test_migration_goes_up_and_down_without_loss(spark, shop, folder):
    with stop_after_write(6, folder), pytest.raises(Stopped):
        jobs.catalog_schema_migration(spark, shop, folder.path)
    assert migrations.schema_version(WorkingCopy(shop, folder)) == 1
    profile = records(jobs.catalog_schema_migration(spark, shop, folder.path))
    assert ("products", "featured", 9, 3, 0) in profile
    assert records(jobs.catalog_schema_migration(spark, shop, folder.path)) == profile
    catalog = WorkingCopy(shop, folder)
    migrations.migrate(catalog, 1)
    for table, rows in catalog.tables().items():
        assert_same_rows(rows, catalog.original(table))


def test_migration_refuses_input_of_another_schema(spark, shop, folder):
    other = folder / "source"
    for table in CATALOG_TABLES:
        rows = read_table(spark, shop, table)
        rows = (
            rows.withColumn("stock", col("stock").cast("bigint"))
            if table == "products"
            else rows
        )
        rows.write.parquet((other / f"{table}.parquet").path)
    with pytest.raises(ValueError, match="products"):
        jobs.catalog_schema_migration(spark, other.path, (folder / "copy").path)
    assert not (folder / "copy").exists()


def test_restoring_a_checkpoint_brings_back_every_row(spark, rough_source, folder):
    catalog = WorkingCopy(rough_source, folder)
    checkpoints = CheckpointStore(catalog)
    checkpoints.save("seed")
    catalog.commit(
        replace={"reviews": catalog.read("reviews").limit(1)},
        append={"products": catalog.read("products")},
    )
    checkpoints.save("changed")
    for name in ("seed", "half-written"):
        with stop_after_write(3, folder), pytest.raises(Stopped):
            checkpoints.save(name)
    with pytest.raises(LookupError):
        checkpoints.restore("half-written")
    names = jobs.catalog_checkpoint(spark, rough_source, folder.path, restore="seed")
    assert records(names) == [("changed",), ("seed",)]
    for table, rows in WorkingCopy(rough_source, folder).tables().items():
        assert_same_rows(rows, catalog.original(table))


def test_totals_show_how_the_working_copy_differs_from_a_checkpoint(
    spark, shop, folder
):
    jobs.catalog_checkpoint(spark, shop, folder.path, save="seed")
    jobs.catalog_sql(spark, shop, "TRUNCATE TABLE reviews", folder.path)
    totals = jobs.catalog_checkpoint_totals(spark, shop, folder.path)
    assert totals.count() == 8
    assert records(totals.filter("table_name = 'reviews'")) == [
        ("seed", "reviews", 3, 6),
        (WORKING_COPY_LABEL, "reviews", 0, 0),
    ]


@pytest.mark.parametrize("name", ["", "Upper", "-a", "a-", "a/../b", "a\n", "a" * 49])
def test_invalid_checkpoint_names_are_refused(shop, folder, name):
    with pytest.raises(ValueError, match="name"):
        CheckpointStore(WorkingCopy(shop, folder)).apply(save=name)


def test_saving_and_restoring_in_one_call_is_refused(shop, folder):
    with pytest.raises(ValueError, match="both"):
        CheckpointStore(WorkingCopy(shop, folder)).apply(save="a", restore="b")


def test_a_restore_takes_the_schema_version_and_the_ledgers_back_too(
    spark, shop, folder
):
    catalog = WorkingCopy(shop, folder)
    order = calls(spark, (CREATE_ORDER, 1, {"quantity": 2}))
    migrations.migrate(catalog, 1)
    CheckpointStore(catalog).save("seeded")
    migrations.migrate(catalog, 2)
    intake.place_orders(catalog, order)
    CheckpointStore(catalog).restore("seeded")

    catalog = WorkingCopy(shop, folder)
    assert migrations.schema_version(catalog) == 1 and not catalog.holds(
        intake.ORDER_LEDGER
    )
    migrations.migrate(catalog, 2)
    assert records(
        intake.place_orders(catalog, order), "status", "stock_after", "new_id"
    ) == [(201, 3, 9)]
    assert records(catalog.read("products").filter("id = 1"), "stock", "featured") == [
        (3, False)
    ]
    assert records(catalog.read("shop_orders"), "id") == [(8,), (9,)]


def test_a_reset_cascades_and_the_next_id_is_one(spark, shop, folder):
    product = (CREATE_PRODUCT, None, {"name": "new", "price": 1})
    intake.add_products(WorkingCopy(shop, folder), calls(spark, product))
    jobs.catalog_reset(spark, shop, folder.path, "shop_orders")
    assert [rows.count() for rows in WorkingCopy(shop, folder).tables().values()] == [
        0,
        4,
        3,
        0,
    ]
    assert (
        records(jobs.catalog_reset(spark, shop, folder.path, "categories"), "row_count")
        == [(0,)] * 4
    )
    intake.add_products(WorkingCopy(shop, folder), calls(spark, product, product))
    assert records(WorkingCopy(shop, folder).read("products"), "id") == [(1,)]
    with pytest.raises(ValueError, match="orders"):
        jobs.catalog_reset(spark, shop, folder.path, "orders")


def test_reseeding_renumbers_rows_and_references_also_after_a_stop(
    spark, tmp_path, folder
):
    reviews = [(1, 30, 5), (2, 20, 5), (3, 20, 6), (4, None, 1)]
    source = write_source(
        tmp_path,
        categories=[{"id": 7}],
        products=[
            {"id": 10, "category_id": 7},
            {"id": 20, "category_id": 8},
            {"id": 30},
        ],
        reviews=[
            dict(zip(("id", "product_id", "rating"), review)) for review in reviews
        ],
    )
    with stop_after_write(2, folder), pytest.raises(Stopped):
        jobs.catalog_reset_reseed(spark, source, folder.path)
    assert records(jobs.catalog_reset_reseed(spark, source, folder.path)) == [
        ("products", 10, 1, 7, None),
        ("products", 20, None, None, "reference"),
        ("products", 30, 2, None, None),
        ("reviews", 1, 1, 2, None),
        ("reviews", 2, None, None, "reference"),
        ("reviews", 3, None, None, "rating"),
        ("reviews", 4, 2, None, None),
    ]
    catalog = WorkingCopy(source, folder)
    assert records(catalog.read("reviews"), "id", "product_id") == [(1, 2), (2, None)]
    assert records(catalog.read("seed_quarantine"), "reason") == [
        ("rating",),
        ("reference",),
        ("reference",),
    ]


def test_the_two_card_styles_differ_in_bands_and_badges(spark, tmp_path):
    products = [
        {"id": stock, "stock": stock, "discount_pct": Decimal("29.50")}
        for stock in (-1, 0, 4, 10, 11)
    ]
    source = write_source(tmp_path, products=products)
    styles = [
        ("storefront", 30, "orange red orange green green"),
        ("catalogue", 29, "red red orange orange green"),
    ]
    for style, badge, bands in styles:
        cards = records(
            jobs.storefront_cards(spark, source, style=style),
            "product_id",
            "badge_pct",
            "stock_band",
        )
        assert [card[1:] for card in cards] == [(badge, band) for band in bands.split()]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("script", "complaint"),
    [
        (
            "INSERT INTO products (id, name, price) VALUES (1, 'again', 1)",
            "id is unique",
        ),
        (
            "INSERT INTO products (id, name) VALUES (4, 'priceless')",
            "price IS NOT NULL",
        ),
        (
            "INSERT INTO reviews (id, product_id, rating) VALUES (4, 1, 6)",
            "rating BETWEEN",
        ),
        (
            "INSERT INTO reviews (id, product_id, rating) VALUES (4, 99, 5)",
            "product_id is in products",
        ),
        ("TRUNCATE TABLE products", "product_id is in products"),
        ("TRUNCATE shop_orders RESTART IDENTITY CASCADE", "catalog_reset"),
        ("-- tidy up\ndelete FROM reviews", "INSERT OVERWRITE"),
        ("UPDATE products SET stock = 0", "INSERT OVERWRITE"),
    ],
)
def test_a_script_that_breaks_the_schema_or_is_unsupported_commits_nothing(
    spark, shop, folder, script, complaint
):
    with pytest.raises(ValueError, match=complaint):
        jobs.catalog_sql(spark, shop, script, folder.path)
    assert not folder.exists()


def test_sql_statements_see_earlier_writes_and_leave_the_source_alone(
    spark, shop, folder
):
    script = """
        ALTER TABLE products ADD COLUMN featured BOOLEAN DEFAULT false;
        INSERT INTO products (id, name, price) VALUES (4, 'a;b', 9.99); -- it's the last one; really
        TRUNCATE TABLE shop_orders;
        SELECT name, stock, featured, created_at IS NULL AS undated, (SELECT count(*) FROM shop_orders) AS orders
        FROM products WHERE id > 2;
    """
    rows = jobs.catalog_sql(spark, shop, script, folder.path)
    assert records(rows) == [("a;b", 0, False, False, 0), ("p3", 5, False, True, 0)]
    assert read_table(spark, shop, "shop_orders").count() == 1
    assert spark.catalog.currentDatabase() == "default"
    assert [database.name for database in spark.catalog.listDatabases()] == ["default"]


def test_sql_can_overwrite_a_table_from_its_earlier_state(spark, shop):
    script = "INSERT OVERWRITE reviews SELECT * FROM reviews_before WHERE rating > 1; SELECT id FROM reviews"
    assert records(jobs.catalog_sql(spark, shop, script)) == [(2,), (3,)]


def test_sql_writes_reach_the_working_copy_with_new_ids(spark, shop, folder):
    jobs.catalog_sql(
        spark,
        shop,
        "INSERT INTO TABLE reviews (product_id, rating) VALUES (1, 4), (1, 5)",
        folder.path,
    )
    added = jobs.catalog_sql(
        spark, shop, "SELECT id, author, rating FROM reviews WHERE id > 3", folder.path
    )
    assert records(added) == [(4, "anonymous", 4), (5, "anonymous", 5)]
    assert [
        table for table in CATALOG_TABLES if WorkingCopy(shop, folder).holds(table)
    ] == ["reviews"]
    jobs.catalog_publish(spark, shop, folder.path)
    assert records(
        jobs.catalog_stats(spark, (folder / "published").path), "total_reviews"
    ) == [(5,)]


@pytest.mark.parametrize(
    "script",
    [
        "TRUNCATE TABLE reviews; TABLE nowhere",
        "INSERT INTO IDENTIFIER('reviews') SELECT * FROM reviews",
    ],
)
def test_a_failing_script_changes_nothing(spark, shop, folder, script):
    with pytest.raises(AnalysisException, match="NOT_FOUND|UNSUPPORTED_INSERT"):
        jobs.catalog_sql(spark, shop, script, folder.path)
    assert WorkingCopy(shop, folder).read("reviews").count() == 3


def test_statements_are_split_outside_quotes_and_comments():
    assert split_statements("a 'x\\';' `;`; /* ; */ b;; -- done") == [
        "a 'x\\';' `;`",
        "/* ; */ b",
    ]


def test_json_export_keeps_values_and_order(spark, source, folder):
    tables = {
        table: pq.read_table(f"{source}/{table}.parquet").to_pylist()
        for table in CATALOG_TABLES
    }
    names = {
        table: {row["id"]: row["name"] for row in tables[table]}
        for table in ("categories", "products")
    }
    for product in tables["products"]:
        product["discount_pct"] = product["discount_pct"] or 0
        product["category_name"] = names["categories"].get(product.pop("category_id"))
    expected = {
        "products": tables["products"],
        "categories": tables["categories"],
        "reviews": [
            row | {"product_name": names["products"][row["product_id"]]}
            for row in tables["reviews"]
            if row["product_id"] in names["products"]
        ],
        "total_orders": [{"total_orders": len(tables["shop_orders"])}],
    }
    expected["categories"].sort(key=lambda row: (row["name"], row["id"]))
    for section in ("products", "reviews"):
        expected[section].sort(
            key=lambda row: (
                row["created_at"] is None,
                row["created_at"] or at(),
                row["id"],
            )
        )

    def parse(text: str) -> dict:
        fields = json.loads(text, parse_float=Decimal)
        if fields.get("created_at"):
            fields["created_at"] = datetime.fromisoformat(fields["created_at"])
        return fields

    jobs.catalog_json_export(spark, source, folder.path)
    exported = records(
        jobs.catalog_json_export(spark, source, folder.path),
        "section",
        "position",
        "id",
        "doc",
    )
    for section, objects in expected.items():
        returned = [
            (position, id_, parse(doc))
            for name, position, id_, doc in exported
            if name == section
        ]
        assert returned == [
            (position, fields.get("id", 0), fields)
            for position, fields in enumerate(objects, start=1)
        ]
        files = sorted(Path(folder.path, "export", section).glob("part-*.json"))
        assert [
            parse(line.decode())
            for file in files
            for line in file.read_bytes().splitlines()
        ] == objects


def test_violating_rows_and_requests_are_stored(spark, rough_source, folder):
    report = jobs.catalog_constraint_report(spark, rough_source, folder.path)
    listed = spark.read.parquet((folder / "violations").path)
    assert listed.distinct().count() == report.groupBy().sum("violations").first()[0]
    violations = jobs.request_contract_violations(spark, rough_source, folder.path)
    violating = spark.read.parquet(
        (folder / "checked_requests" / "conforming=false").path
    )
    assert records(violating, "request_id") == records(
        violations.select("request_id").distinct()
    )
    assert not spark.read.parquet(
        (folder / "checked_requests" / "conforming=true").path
    ).isEmpty()
