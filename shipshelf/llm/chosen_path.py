"""A similarity self-join on word shingles using the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

1. Exact duplicates are collapsed into one representative, which is reduced to MinHash tokens and a bit sketch.
2. Each repetition starts with all documents in one bucket. A bucket is split by sampling a few token positions:
   documents that share the token at a sampled position form a child bucket. The collision probability of two
   documents equals their similarity.
3. Buckets are split recursively until they are small, then their sketches are compared by brute force. A large bucket
   of mostly similar documents would not shrink, so those documents go directly to the exact comparison.
4. Enough independent repetitions are run to find a pair at the threshold with the target recall. All repetitions
   share the same shuffles.
5. Each connected component of candidates forms a neighbourhood, within which shingle sets are compared exactly.
   Both comparisons return one row per document, never one per pair.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    size,
    struct,
    xxhash64,
)

from shipshelf.llm import shingles
from shipshelf.llm.arrays import flatten_list_array
from shipshelf.llm.neighbourhoods import (
    BLOCK_WORDS,
    compute_exact_edges,
    min_component_ids,
)
from shipshelf.llm.shingles import SKETCH_BITS, SKETCH_LONGS, NUM_MINHASHES
from shipshelf.llm.tables import (
    PersistFn,
    deduplicate_by_key,
    scratch_tables,
    configure_arrow_batch_size,
)
from shipshelf.llm.words import make_text_udf
from shipshelf.operators.components import connected_components
from shipshelf.operators.joins import (
    KeyFilter,
    broadcast_if_small,
    lookup_join,
    union_by_name,
)
from shipshelf.sources.folders import materialize

# Buckets with at most this many documents are compared by brute force.
SMALL_BUCKET_SIZE = 1000


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    recall: float = 0.999,
    small_bucket: int = SMALL_BUCKET_SIZE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``class_id`` (the minimum id in its connected component) and
    ``n_links`` (the number of documents linked to it, including exact duplicates). There are no false positives,
    and each true link is found with a probability of at least ``recall``.

    Text is split on whitespace and compared in lowercase. A text shorter than one shingle is linked only to its exact
    duplicates, and null or empty texts are never linked. Texts are never truncated. Rows with a null id are dropped,
    and rows that share an id are deduplicated by keeping the text that sorts last. Other columns are ignored, and
    empty input produces no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    configure_arrow_batch_size(docs.sparkSession)
    texts = deduplicate_by_key(
        docs.select(col("doc_id").cast("bigint"), "text"), "doc_id", "text"
    )
    compute_signatures = partial(
        shingles.signatures, size=shingle_size, orders=shingles.probing_orders()
    )
    with scratch_tables(docs.sparkSession) as persist:
        signatures = texts.select(
            "doc_id",
            make_text_udf(compute_signatures, shingles.SIGNATURE_SCHEMA)("text").alias(
                "signature"
            ),
        )
        signatures = persist(signatures.select("doc_id", "signature.*"))
        signature_aggs = [
            any_value(name).alias(name) for name in ("n_words", "tokens", "sketch")
        ]
        by_digest = signatures.filter(col("n_words") > 0).groupBy("digest")
        unique_docs = persist(
            by_digest.agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                *signature_aggs
            )
        )

        candidate_edges = _find_candidate_edges(
            unique_docs, threshold, recall, small_bucket, persist
        )
        members = _members(
            connected_components(candidate_edges), unique_docs, texts, persist
        )
        exact_edges = compute_exact_edges(
            members, threshold, shingle_size, block_words, persist
        )

        clusters = connected_components(exact_edges.select("doc_id", "least")).toDF(
            "doc_id", "root"
        )
        link_counts = exact_edges.groupBy("doc_id").agg(F.sum("links").alias("links"))
        n_links = coalesce("links", lit(0)) + col("copies") - 1
        assignments = (
            unique_docs.join(link_counts, "doc_id", "left")
            .join(clusters, "doc_id", "left")
            .filter(n_links > 0)
        )
        assignments = assignments.select(
            "digest", coalesce("root", "doc_id").alias("root"), n_links.alias("links")
        )
        return materialize(
            lookup_join(
                signatures.select("doc_id", "digest"), assignments, ["digest"]
            ).select(
                "doc_id",
                coalesce("root", "doc_id").alias("class_id"),
                coalesce("links", lit(0)).alias("n_links"),
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the minimum id in each cluster from ``cluster_near_duplicates``, with all its columns.

    Rows with a null id are dropped, and rows that share an id are deduplicated.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicates = (
        cluster_near_duplicates(docs, **options)
        .filter(col("doc_id") != col("class_id"))
        .select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicates), "doc_id", "left_anti").to(
        docs.schema
    )


def branching_factor(threshold: float) -> int:
    """Return how many positions to sample so that a similar pair shares at least 1.5 child buckets on average."""
    return math.ceil(1.5 / threshold)


def required_repetitions(threshold: float, recall: float) -> int:
    """Return the number of repetitions needed to find a pair at the threshold with probability ``recall``."""
    # A pair is missed if every branch separates it, either now or at a deeper level. The limit covers any path length.
    miss_probability = 0.0
    for _ in range(NUM_MINHASHES):
        miss_probability = (
            1 - threshold + threshold * miss_probability
        ) ** branching_factor(threshold)
    repetitions = 1
    while miss_probability**repetitions > (1 - recall) / 2:
        repetitions += 1
    return repetitions


def _find_candidate_edges(
    unique_docs: DataFrame,
    threshold: float,
    recall: float,
    small_bucket: int,
    persist: PersistFn,
) -> DataFrame:
    """Return edges that connect, directly or transitively, the candidate near-duplicates found along any path."""
    children = _split_buckets(
        unique_docs,
        [lit(seed) for seed in range(required_repetitions(threshold, recall))],
        branching_factor(threshold),
    )
    min_estimate = _min_similarity_estimate(threshold, recall)
    leaves = []
    edges = []
    for depth in range(1, NUM_MINHASHES + 1):
        large_buckets = persist(
            children.groupBy("path")
            .count()
            .filter(col("count") > small_bucket)
            .select("path")
        )
        if not large_buckets.count():
            leaves.append(children)
            break
        large_buckets = broadcast_if_small(large_buckets)
        leaves.append(children.join(large_buckets, "path", "left_anti"))
        # At the maximum depth (one split per MinHash token), all remaining large buckets are compared exactly.
        pivot_threshold = (
            1 / branching_factor(threshold) if depth < NUM_MINHASHES else -1.0
        )
        with_density = persist(
            _with_bucket_density(
                persist(children.join(large_buckets, "path", "left_semi")),
                pivot_threshold,
                persist,
            )
        )
        # Potential matches of a document removed from a dense bucket must join its neighbourhood, but also remain in
        # the bucket for further splitting.
        near_pivot = with_density.filter(
            col("dense") & (col("likeness") >= pivot_threshold - (1 - min_estimate))
        )
        edges.append(near_pivot.select("doc_id", col("pivot").alias("least")))
        remaining = with_density.filter(
            ~col("dense") | (col("likeness") < pivot_threshold)
        )
        children = _split_buckets(remaining, [col("path")], branching_factor(threshold))
    buckets = (
        union_by_name(leaves)
        .select("path", struct("doc_id", "sketch").alias("text"))
        .repartition("path")
    )
    buckets = (
        buckets.groupBy("path")
        .agg(collect_list("text").alias("texts"))
        .filter(size("texts") > 1)
    )
    brute_force = partial(_compare_sketches, least_estimate=min_estimate)
    return union_by_name(
        [buckets.mapInArrow(brute_force, "doc_id bigint, least bigint"), *edges]
    )


def _split_buckets(
    docs: DataFrame, buckets: Sequence[Column], num_branches: int
) -> DataFrame:
    """Assign each document to one child per sampled position in each of its ``buckets``, seeded by the bucket path."""
    child_paths = []
    for path, branch in product(buckets, range(num_branches)):
        position = (
            (pmod(path, lit(NUM_MINHASHES)) * num_branches + branch) % NUM_MINHASHES
        ).cast("int")
        child_paths.append(xxhash64(path, position, col("tokens")[position]))
    return docs.select(
        "doc_id", "tokens", "sketch", explode(array(*child_paths)).alias("path")
    )


def _with_bucket_density(
    docs: DataFrame, pivot_threshold: float, persist: PersistFn
) -> DataFrame:
    """Add a random ``pivot`` per bucket, each document's estimated similarity to it (``likeness``) and a ``dense`` flag.

    A bucket is dense if most of its documents have a similarity of at least ``pivot_threshold`` to the pivot.
    """
    pivot = min_by(struct("doc_id", "sketch"), xxhash64("doc_id", "path")).alias(
        "pivot"
    )
    with_pivot = docs.join(
        broadcast_if_small(persist(docs.groupBy("path").agg(pivot))), "path"
    )
    doc_sketch = col("sketch")
    pivot_sketch = col("pivot.sketch")
    hamming_distance = sum(
        bit_count(doc_sketch[i].bitwiseXOR(pivot_sketch[i]))
        for i in range(SKETCH_LONGS)
    )
    with_similarity = with_pivot.withColumns(
        {
            "likeness": 1 - 2 * hamming_distance / SKETCH_BITS,
            "pivot": col("pivot.doc_id"),
        }
    )
    is_dense = 2 * count_if(col("likeness") >= pivot_threshold) > count("*")
    return with_similarity.join(
        broadcast_if_small(
            persist(with_similarity.groupBy("path").agg(is_dense.alias("dense")))
        ),
        "path",
    )


def _min_similarity_estimate(threshold: float, recall: float) -> float:
    """Return the minimum estimated similarity for a candidate pair.

    A pair at the threshold falls below it with probability at most ``(1 - recall) / 2``. Bucket splitting uses the
    other half of the allowed false negative rate.
    """
    stddev = math.sqrt((1 - threshold**2) / SKETCH_BITS)
    return threshold - stddev * (math.sqrt(-2 * math.log((1 - recall) / 2)) + 0.5)


def _compare_sketches(
    batches: Iterator[pa.RecordBatch], least_estimate: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, offsets = flatten_list_array(batch["texts"])
        doc_ids = members.field("doc_id").to_numpy()
        sketches = (
            members.field("sketch").flatten().to_numpy().reshape(-1, SKETCH_LONGS)
        )
        component_ids = doc_ids.copy()
        for bucket in map(slice, offsets[:-1], offsets[1:]):
            adjacency = (
                shingles.estimate_similarities(sketches[bucket]) >= least_estimate
            )
            component_ids[bucket] = min_component_ids(doc_ids[bucket], adjacency)
        yield pa.record_batch({"doc_id": doc_ids, "least": component_ids}).filter(
            component_ids != doc_ids
        )


def _members(
    components: DataFrame, unique_docs: DataFrame, texts: DataFrame, persist: PersistFn
) -> DataFrame:
    """Return the documents that have a candidate match, each with its text and the ``root`` of its neighbourhood."""
    members = components.toDF("doc_id", "root").union(
        components.select("root", "root").distinct()
    )
    members = persist(
        members.join(unique_docs.select("doc_id", "copies", "n_words"), "doc_id")
    )
    return members.join(KeyFilter(members, ["doc_id"]).narrow(texts), "doc_id")
