"""Tests for mixing sources according to target weights."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from shipshelf.llm import jobs
from shipshelf.llm.mixing import build_mix, plan_mix
from shipshelf.llm.tables import uniform
from tests.llm.support import documents, random_text
from tests.support.tables import assert_same_rows, get_dataset_path, records


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"Z": 10, "a": 50, "b": 100, None: 240}
    docs = documents(
        spark,
        [(i, "word " * size, source) for i, (source, size) in enumerate(sizes.items())],
    )
    # Of the 600-word budget, Z is capped at 20, then a at 100; b and null split the remaining 480 in a 1:5 ratio.
    targets = dict(records(plan_mix(docs, (5, 2, 1), total=1.5), "source", "target"))
    assert targets == pytest.approx({"Z": 20, "a": 100, "b": 80, None: 400})


def test_partial_epoch_fills_remaining_budget_in_sampling_key_order(spark):
    docs = documents(
        spark, [(i, random_text(i, 1 + i % 30), "ab"[i % 5 == 0]) for i in range(1500)]
    )
    quality = 1.0 + col("doc_id") % 3
    plan = plan_mix(
        docs, {"a": 1, "b": 1}, total=0.9, most_epochs=4, quality=quality
    ).collect()
    sampling_keys = dict(
        records(docs.select("doc_id", -log(uniform(0, "doc_id", "text")) / quality))
    )
    for source, full_epochs in (("a", 0), ("b", 2)):
        sorted_rows = sorted(
            (row for row in plan if row.source == source),
            key=lambda row: sampling_keys[row.doc_id],
        )
        remaining = sorted_rows[0].target - full_epochs * sorted_rows[0].source_size
        for row in sorted_rows:
            assert (row.copies, row.taken) == (
                full_epochs + (row.size / 2 <= remaining),
                row.copies * row.size,
            )
            remaining -= row.size


def test_symbol_heavy_documents_are_sampled_less_often(spark):
    docs = documents(
        spark,
        [(i, "buy!! now$$" if i % 2 else "plain words", "a") for i in range(2000)],
    )
    sample_counts = dict(
        records(plan_mix(docs, [1], total=0.2).groupBy(col("doc_id") % 2).sum("copies"))
    )
    assert (
        sample_counts[0] + sample_counts[1] == 400
        and sample_counts[0] > 10 * sample_counts[1] > 0
    )


def test_job_meets_targets_regardless_of_partitioning(spark, spread_out):
    source = get_dataset_path("sf0.01")
    plan = jobs.source_mix(spark, source)
    source_stats = (
        plan.groupBy("source", "source_size", "target")
        .agg(F.sum("size"), F.sum("taken"), F.max("size"))
        .collect()
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        1.5 * sum(row.source_size for row in source_stats)
    )
    for _, source_size, target, size, sampled_size, max_doc_size in source_stats:
        assert (
            size == source_size
            and target <= 2 * size
            and abs(sampled_size - target) <= max_doc_size / 2
        )
    repartitioned_df = spark.read.parquet(f"{source}/documents.parquet").repartition(7)
    assert_same_rows(
        plan,
        plan_mix(repartitioned_df, jobs.MIX_WEIGHTS, jobs.MIX_TOTAL, jobs.MIX_EPOCHS),
    )


def test_edge_cases(spark):
    rows = [
        (1, None, "none"),
        (2, "", "a"),
        (3, "x y\x0bz", "a"),
        (3, "x y\x0bz", "a"),
        (None, "x", "a"),
    ]
    docs = documents(spark, [*rows, (4, "x " * 300_000, None), (5, "x", "unnamed")])
    weights = {"none": 1, "a": 1, None: 1}
    assert records(
        plan_mix(docs, weights, total=9),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    ) == [
        (None, 1, 5, 10.0, 2),
        (1, 0, 0, 0.0, 0),
        (2, 0, 5, 10.0, 0),
        (3, 2, 5, 10.0, 4),
        (3, 2, 5, 10.0, 4),
        (4, 300_000, 300_000, 600_000.0, 600_000),
        (5, 1, 1, 0.0, 0),
    ]
    mix = build_mix(docs, weights, total=9)
    assert mix.columns == docs.columns
    assert records(mix, "doc_id", "epoch") == [
        (doc_id, epoch) for doc_id in (2, 3, 4) for epoch in (1, 2)
    ]
    assert records(build_mix(documents(spark, []), [1])) == []
