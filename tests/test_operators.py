"""Tests that the distributed operators match brute-force implementations, including on skewed data."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    last,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from shipshelf.operators.components import connected_components
from shipshelf.operators.concurrent import run_concurrently
from shipshelf.operators.joins import KeyFilter, join_on_prefix, lookup_join
from shipshelf.operators.ordered import (
    count_before,
    last_before,
    scan,
    scan_in_slices,
    sum_before,
    with_global_row_number,
)
from shipshelf.operators.reservation import reserve_stock
from shipshelf.operators.skew import LARGE_GROUP_CONF, apply_by_group_size
from tests.support.tables import assert_same_rows, records, settings

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def skewed(spark):
    choice = random.Random(7).choice
    keys = ["hot"] * 6 + ["a", "z", None]
    rows = [
        (choice(keys), choice([None, 1, 1, 2]), n, choice([None, -3, 5, n]))
        for n in range(600)
    ]
    return spark.createDataFrame(rows, "key string, time int, id int, value int")


@pytest.mark.parametrize(
    ("method", "keys", "large_from"),
    [
        (scan, ["key"], 1),
        (scan, ["key"], 200),
        (scan, ["key"], 10_000),
        (scan_in_slices, [], 1),
    ],
)
def test_scan_matches_window_functions(spark, skewed, method, keys, large_from):
    order = [desc_nulls_first("time"), "id"]
    value = col("value")
    sparse_id = when(value == 5, col("id")) * when(col("id") % 40 == 0, 1)
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with settings(spark, {LARGE_GROUP_CONF: str(large_from)}):
        result = method(
            skewed,
            keys,
            order,
            seen=count_before(),
            positive=count_before(value > 0),
            total=sum_before(value),
            nearest=last_before(sparse_id),
        )
    expected = skewed.withColumns(
        {
            "seen": count("*").over(window),
            "positive": count_if(value > 0).over(window),
            "total": coalesce(F.sum(value).over(window), lit(0)),
            "nearest": last(sparse_id, ignorenulls=True).over(window),
        }
    )
    assert_same_rows(result, expected)


def test_rows_are_routed_by_group_size(spark, skewed):
    def tag_branch(name: str):
        return lambda df: df.withColumn("way", lit(name))

    with settings(spark, {LARGE_GROUP_CONF: "200"}):
        routed = apply_by_group_size(
            skewed, ["key"], tag_branch("small"), tag_branch("large")
        )
    assert_same_rows(
        routed,
        skewed.withColumn("way", when(col("key") == "hot", "large").otherwise("small")),
    )


def test_scan_splits_hot_key_across_partitions(spark):
    single_key_df = spark.range(100_000).withColumn("key", (col("id") < 0).cast("int"))
    result = scan(single_key_df, ["key"], ["id"], earlier=count_before())
    partition_counts = (
        result.filter(col("earlier") == col("id")).groupBy(spark_partition_id()).count()
    )
    sizes = [size for _, size in records(partition_counts)]
    assert sum(sizes) == 100_000
    assert max(sizes) < 45_000


def test_global_row_number_matches_window_row_number(skewed):
    order = [desc_nulls_first("time"), "id"]
    expected = skewed.withColumn("position", row_number().over(Window.orderBy(*order)))
    assert_same_rows(with_global_row_number(skewed, order), expected)


def test_lookup_join_against_aggregate_allows_aqe_skew_join(spark):
    df = spark.range(0, 60_000, 1, 8).withColumn("key", col("id") % 2 * col("id"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        joined = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_prefix_join_matches_brute_force(spark):
    rng = random.Random(3)
    texts, prefixes = (
        [None, *("".join(rng.choices("ab/🛒", k=rng.randint(0, 6))) for _ in range(80))]
        for _ in range(2)
    )
    joined = join_on_prefix(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "text",
        spark.createDataFrame([(prefix,) for prefix in prefixes], "prefix string"),
        "prefix",
    )
    pairs = [
        (text, prefix) for text in texts for prefix in set(prefixes) if text and prefix
    ]
    expected = [(text, prefix) for text, prefix in pairs if text.startswith(prefix)]
    assert records(joined, "text", "prefix") == sorted(expected)


@pytest.mark.parametrize("large_from", [1, 50, 10_000])
def test_reserve_stock_matches_sequential_processing(spark, large_from):
    rng = random.Random(5)
    cases = {
        "simple": (5, [3, 4, 2]),
        "overdrawn": (-2, [1] * 9),
        "plenty": (2**31 - 1, [7] * 30 + [2**63 - 1] * 3 + [2**30] * 3),
        "just_too_large": (
            100,
            [
                quantity
                for remaining in range(100, 60, -1)
                for quantity in (1, remaining)
            ],
        ),
        "halving": (
            2**20,
            [
                quantity
                for power in range(19, 9, -1)
                for quantity in [2**power + 1, *[1] * 20]
            ],
        ),
        "busy": (400, [rng.choice([1, 2, 3, 9, 40, 250]) for _ in range(300)]),
    }
    requests, expected = [], []
    for item, (stock, quantities) in cases.items():
        remaining = stock
        for position, quantity in enumerate(quantities):
            accepted = quantity <= remaining
            remaining -= quantity if accepted else 0
            requests.append((item, position, quantity, stock))
            expected.append((item, position, accepted, remaining))
    rng.shuffle(requests)
    requests_df = spark.createDataFrame(
        requests, "item string, turn int, quantity bigint, stock int"
    )
    with settings(
        spark,
        {
            LARGE_GROUP_CONF: str(large_from),
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    ):
        result = reserve_stock(requests_df, "item", ["turn"])
        assert records(result, "item", "turn", "accepted", "stock_after") == sorted(
            expected
        )


def test_reserve_stock_splits_hot_key_across_partitions(spark):
    requests_df = spark.range(100_000).withColumns(
        {"item": lit(1), "quantity": lit(3), "stock": lit(200_000)}
    )
    result = reserve_stock(requests_df, "item", ["id"])
    partition_counts = (
        result.filter(col("accepted") == (col("id") < 66_666))
        .groupBy(spark_partition_id())
        .count()
    )
    sizes = [size for _, size in records(partition_counts)]
    assert sum(sizes) == 100_000
    assert max(sizes) < 25_000


def test_connected_components_match_brute_force(spark):
    rng = random.Random(11)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2500, leaf) for leaf in range(2400, 2600)),
        (3000, 3000),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        records(
            connected_components(spark.createDataFrame(edges, "one int, other int"))
        )
        == expected
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])


@pytest.mark.parametrize("most_broadcast", [999, 1000])
def test_key_filter_prefilters_without_shuffle_or_false_negatives(
    spark, most_broadcast
):
    df = spark.range(0, 20_000, 1, 5).withColumn("home", spark_partition_id())
    key_filter = KeyFilter(spark.range(0, 20_000, 20), ["id"], most_broadcast)
    candidates = key_filter.narrow(df)
    assert (
        candidates.count() < 1400
        and candidates.filter(col("home") != spark_partition_id()).isEmpty()
    )
    assert records(key_filter.confirm(candidates), "id") == [
        (key,) for key in range(0, 20_000, 20)
    ]
