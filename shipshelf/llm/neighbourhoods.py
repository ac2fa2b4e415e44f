"""Compute exact similarity edges within groups of candidate near duplicates, without materializing a row per pair.

Each group is split into blocks, and each pair of blocks is compared with one matrix product in its own task. That would
be quadratic for a very large set of near duplicates, so multi-block groups are first reduced in two exact ways:

- Twins, texts that differ only in shingles no other text has, are collapsed into one representative.
- Jaccard distance is a metric, so all texts within half the maximum distance of the group's centroid are connected to
  each other. Edges within this core are only counted, and core texts are compared only with the texts outside it.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from shipshelf.llm import shingles
from shipshelf.llm.tables import PersistFn
from shipshelf.llm.twins import TwinGroups
from shipshelf.llm.words import make_text_udf
from shipshelf.operators.joins import broadcast_if_small, union_by_name
from shipshelf.operators.ordered import scan_in_slices, sum_before
from shipshelf.operators.ranking import top_n_per_group

# A block holds roughly ``BLOCK_WORDS`` words and at most ``BLOCK_TEXTS`` texts.
BLOCK_WORDS = 1 << 18
BLOCK_TEXTS = 512

# Number of members sampled to pick a centroid's shingles by majority vote. Any centroid gives the same edges.
_CENTROID_SAMPLE_SIZE = 15


def compute_exact_edges(
    members: DataFrame,
    threshold: float,
    shingle_words: int,
    block_words: int,
    persist: PersistFn,
) -> DataFrame:
    """Compare ``members``, which have ``doc_id``, ``text``, ``n_words``, ``copies`` and their group's ``root``.

    Returns persisted rows, at least one for each connected member: ``links`` counts edges to other members and their
    copies, and ``least`` is the minimum id reachable through those edges.
    """

    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        ids, blocks, copies = (
            tile[name].to_numpy() for name in ("doc_id", "block", "copies")
        )
        adjacency = (
            shingles.exact_similarities(tile["text"].combine_chunks(), shingle_words)
            >= threshold
        )
        _, low, high = key
        pair_mask = ids[:, None] != ids if low == high else blocks[:, None] != blocks
        return pa.table(
            {
                "doc_id": ids,
                "least": min_component_ids(ids, adjacency),
                "links": (adjacency & pair_mask) @ copies,
            }
        )

    def compare_block_pairs(assignments: DataFrame) -> DataFrame:
        tiles = assignments.withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        tiles = tiles.select(
            "root", "low", "high", "block", "doc_id", "copies", "text"
        ).groupBy("root", "low", "high")
        return tiles.applyInArrow(
            compare_tile, "doc_id bigint, least bigint, links bigint"
        )

    members = persist(
        members.withColumn("load", greatest("n_words", lit(block_words // BLOCK_TEXTS)))
    )
    large_groups = persist(
        members.groupBy("root")
        .agg(F.sum("load").alias("load"))
        .filter(col("load") > block_words)
    )
    large_groups = broadcast_if_small(large_groups.select("root"))
    single_blocks = members.join(large_groups, "root", "left_anti").withColumns(
        {"block": lit(0), "other": lit(0)}
    )
    if large_groups.isEmpty():
        return persist(compare_block_pairs(single_blocks))
    twin_groups = TwinGroups(
        _with_core_membership(
            members.join(large_groups, "root", "left_semi"),
            threshold,
            shingle_words,
            persist,
        ),
        persist,
    )
    representatives = persist(twin_groups.representatives())
    assignments = union_by_name(
        [single_blocks, _assign_block_pairs(representatives, block_words, persist)]
    )
    edges = persist(
        union_by_name(
            [
                compare_block_pairs(assignments),
                _build_core_edges(representatives.filter("core"), persist),
            ]
        )
    )
    return union_by_name([edges, persist(twin_groups.further_links(edges, threshold))])


def min_component_ids(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's connected component. ``adjacency`` must be symmetric with a true diagonal."""
    while not np.array_equal(
        min_ids := np.where(adjacency, ids, ids.max()).min(axis=1), ids
    ):
        ids = min_ids
    return ids


def _with_core_membership(
    members: DataFrame, threshold: float, shingle_words: int, persist: PersistFn
) -> DataFrame:
    """Add each text's ``n_shingles``, its ``edits`` relative to the group centroid, and a ``core`` membership flag."""

    @arrow_udf("array<bigint>")
    def compute_centroid(texts: pa.Array) -> pa.Array:
        return shingles.majority_shingles(texts, shingle_words)

    sample = top_n_per_group(
        members, ["root"], [xxhash64("doc_id")], _CENTROID_SAMPLE_SIZE
    )
    centroids = persist(
        sample.groupBy("root").agg(
            compute_centroid(collect_list("text")).alias("centre")
        )
    )
    difference_udf = make_text_udf(
        partial(shingles.differences_from, size=shingle_words),
        shingles.DIFFERENCE_SCHEMA,
    )
    with_differences = members.join(centroids, "root").withColumn(
        "difference", difference_udf("text", "centre")
    )
    # Texts on the core boundary are compared explicitly, so floating-point error cannot create a false edge.
    is_core = col("difference.similarity") > (1 + threshold) / 2 + 1e-12
    return persist(
        with_differences.select(
            *members.columns,
            "difference.n_shingles",
            "difference.edits",
            is_core.alias("core"),
        )
    )


def _build_core_edges(core: DataFrame, persist: PersistFn) -> DataFrame:
    totals = persist(
        core.groupBy("root").agg(
            F.min("doc_id").alias("least"), F.sum("copies").alias("total")
        )
    )
    edge_count = (col("total") - col("copies")).alias("links")
    return core.join(broadcast_if_small(totals), "root").select(
        "doc_id", "least", edge_count
    )


def _assign_block_pairs(
    members: DataFrame, block_words: int, persist: PersistFn
) -> DataFrame:
    """Assign each text a ``block``, with one row per ``other`` block to compare with. Core blocks have negative ids."""
    loads = members.select("doc_id", "root", "core", "load")
    assignments = scan_in_slices(
        loads, ["root", "core"], ["doc_id"], ahead=sum_before(col("load"))
    )
    block_index = floor(col("ahead") / block_words)
    assignments = persist(
        assignments.select(
            "doc_id",
            "root",
            when(col("core"), -1 - block_index).otherwise(block_index).alias("block"),
        )
    )
    block_ranges = persist(
        assignments.groupBy("root").agg(
            F.min("block").alias("first"), F.max("block").alias("last")
        )
    )
    assignments = assignments.join(broadcast_if_small(block_ranges), "root").filter(
        col("last") >= 0
    )
    other_blocks = sequence(when(col("block") < 0, 0).otherwise(col("first")), "last")
    return assignments.join(members.drop("root"), "doc_id").withColumn(
        "other", explode(other_blocks)
    )
