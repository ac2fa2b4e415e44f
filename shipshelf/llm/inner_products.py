"""Exact top-k maximum inner product search, based on FEXIPRO (Li et al., 2017).

Vectors are sorted by descending norm and split into blocks. The blocks are searched in waves of increasing size, and
after each wave a query's k-th best score so far becomes its score threshold (the ``bar`` column). Two Cauchy-Schwarz
bounds then prune the search:

- A query skips a block, or part of one, if its norm times the largest vector norm there is below its threshold.
- In the SVD basis, the leading coordinates account for most of each inner product. A pair is not scored if that
  partial inner product, plus the product of the two tail norms, is below the threshold.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
)
from pyspark.sql.types import IntegralType

from shipshelf.llm.arrays import expand_ranges, flatten_list_array
from shipshelf.llm.tables import deduplicate_by_key, scratch_tables
from shipshelf.operators.ordered import with_global_row_number
from shipshelf.operators.ranking import top_n_per_group
from shipshelf.sources.folders import materialize

# Each task compares at most BLOCK_ROWS vectors with roughly QUERY_ROWS queries.
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
# Fraction of the sum of singular values covered by the partial inner products.
HEAD_ENERGY_FRACTION = 0.8

# Each wave multiplies the total number of searched blocks by this factor.
_WAVE_GROWTH_FACTOR = 8
# Within a block, score thresholds are updated after each tile of this many vectors.
_TILE_ROWS = 256
_PAIR_BATCH_SIZE = 4096
# Bounds are widened by this fraction of the product of the two norms, which far exceeds any floating-point error.
_EPSILON = 1e-9


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own: bool = False,
    block_rows: int = BLOCK_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, or all vectors if there are fewer.

    Both inputs need an integer ``vec_id`` and a numeric array ``embedding``; other columns are ignored. With
    ``skip_own``, the vector with the query's own id is excluded. Returns ``query_id``, a 1-based ``rank``, ``vec_id``
    and ``score``. Ties are broken by the smaller id. If both inputs hold integers the scores are exact integers, which
    must fit in 64 bits; otherwise they are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the greatest vector. Shorter vectors are zero-padded. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    match_schema = f"query_id bigint, vec_id bigint, score {score_type}"
    top_k = spark.createDataFrame([], f"{match_schema}, rank int").limit(0)
    with scratch_tables(spark) as persist:
        queries = persist(_filter_valid_vectors(queries, score_type)).withColumnRenamed(
            "vec_id", "query_id"
        )
        vectors = with_global_row_number(
            _filter_valid_vectors(vectors, score_type), [desc("norm"), "vec_id"]
        )
        vectors = vectors.withColumn("block", floor((col("position") - 1) / block_rows))
        num_blocks = -(-vectors.count() // block_rows)
        num_groups = -(-queries.count() // query_rows)
        basis = spark.sparkContext.broadcast(_compute_svd_basis(vectors))

        def search(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            return _search_block(query_table, vector_table, *basis.value, k, skip_own)

        start = 0
        while num_groups and start < num_blocks:
            end = min(max(start * _WAVE_GROWTH_FACTOR, 1), num_blocks)
            wave = vectors.filter(col("block").between(start, end - 1))
            grouped_queries = _assign_queries_to_blocks(
                _with_score_thresholds(queries, top_k, k), wave, num_groups
            ).groupBy("block", "group")
            replicated_vectors = wave.withColumn(
                "group", explode(sequence(lit(0), lit(num_groups - 1)))
            )
            matches = grouped_queries.cogroup(
                replicated_vectors.groupBy("block", "group")
            ).applyInArrow(search, match_schema)
            candidates = top_k.drop("rank").unionByName(matches)
            top_k, start = (
                persist(
                    top_n_per_group(
                        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
                    )
                ),
                end,
            )
        return materialize(top_k.select("query_id", "rank", "vec_id", "score"))


def _filter_valid_vectors(rows: DataFrame, kind: str) -> DataFrame:
    rows = rows.select(
        col("vec_id").cast("bigint"), col("embedding").cast(f"array<{kind}>")
    )
    norm = sqrt(
        aggregate("embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    finite = rows.withColumn("norm", norm).filter(col("norm") < float("inf"))
    return deduplicate_by_key(finite, "vec_id", "embedding")


def _compute_svd_basis(vectors: DataFrame) -> tuple[np.ndarray, int]:
    """Return the right singular vectors by descending singular value, and how many the partial inner products use."""
    width = max(vectors.agg(F.max(size("embedding"))).first()[0] or 0, 1)
    partial_grams = vectors.select("embedding").mapInArrow(
        partial(_gram_cells, width=width), "cell bigint, value double"
    )
    cells = partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.bincount(
        cells["cell"].to_numpy(), cells["value"].to_numpy(), width * width
    ).reshape(width, width)
    rotation, eigenvalues, _ = np.linalg.svd(gram.astype(float), hermitian=True)
    cumulative_energy = np.cumsum(np.sqrt(eigenvalues))
    return (
        rotation,
        int(
            np.searchsorted(
                cumulative_energy, HEAD_ENERGY_FRACTION * cumulative_energy[-1]
            )
        )
        + 1,
    )


def _gram_cells(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((width, width))
    for batch in batches:
        matrix = _to_padded_matrix(batch["embedding"], width).astype(float)
        gram += matrix.T @ matrix
    cells = np.flatnonzero(gram)
    yield pa.record_batch({"cell": cells, "value": gram.ravel()[cells]})


def _with_score_thresholds(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    thresholds = top_k.filter(col("rank") == k).select(
        "query_id", col("score").cast("double").alias("bar")
    )
    return queries.join(thresholds, "query_id", "left").fillna({"bar": float("-inf")})


def _assign_queries_to_blocks(
    queries: DataFrame, wave: DataFrame, num_groups: int
) -> DataFrame:
    """Pair each query with every block in the wave whose largest norm could reach the query's score threshold."""
    blocks = (
        wave.groupBy("block")
        .agg(F.max("norm").alias("longest"))
        .agg(collect_list(struct("block", "longest")))
    )
    candidate_blocks = F.filter(
        "blocks",
        lambda block: block.longest * col("norm") * (1 + _EPSILON) >= col("bar"),
    )
    group = pmod(F.hash("query_id"), lit(num_groups)).alias("group")
    with_blocks = queries.withColumn("blocks", blocks.scalar())
    return with_blocks.select(
        *queries.columns, group, explode(candidate_blocks.block).alias("block")
    )


def _search_block(
    query_table: pa.Table,
    vector_table: pa.Table,
    rotation: np.ndarray,
    head: int,
    k: int,
    skip_own: bool,
) -> pa.Table:
    """Return each query's top ``k`` vectors in one block, limited to those that meet its score threshold."""
    vector_table = vector_table.sort_by("position")
    queries, vectors = (
        _to_padded_matrix(table["embedding"].combine_chunks(), len(rotation))
        for table in (query_table, vector_table)
    )
    # Ties go to the smaller id, so only the first k duplicates of a vector can rank, plus one in case of a self-match.
    candidate_indices = _capped_duplicate_indices(vectors, k + 1)
    vector_table, vectors = (
        vector_table.take(candidate_indices),
        vectors[candidate_indices],
    )
    query_heads, vector_heads = (
        _head_with_tail_norm(matrix @ rotation, head) for matrix in (queries, vectors)
    )
    query_ids, query_norms, thresholds = (
        query_table[name].to_numpy().copy() for name in ("query_id", "norm", "bar")
    )
    vector_ids, vector_norms = (
        vector_table[name].to_numpy() for name in ("vec_id", "norm")
    )
    query_indices = np.empty(0, np.int64)
    match_ids = np.empty(0, np.int64)
    scores = np.empty(0, vectors.dtype)
    for start in range(0, len(vector_ids), _TILE_ROWS):
        norm_bounds = query_norms * vector_norms[start]
        active = np.flatnonzero(norm_bounds * (1 + _EPSILON) >= thresholds)
        if not len(active):
            break
        pair_bounds = query_heads[active] @ vector_heads[start : start + _TILE_ROWS].T
        rows, columns = np.nonzero(
            pair_bounds >= (thresholds - _EPSILON * norm_bounds)[active, None]
        )
        rows, columns = active[rows], start + columns
        exact_scores = _products(queries, rows, vectors, columns)
        is_match = (exact_scores >= thresholds[rows]) & ~(
            skip_own & (query_ids[rows] == vector_ids[columns])
        )
        query_indices = np.append(query_indices, rows[is_match])
        match_ids = np.append(match_ids, vector_ids[columns[is_match]])
        scores = np.append(scores, exact_scores[is_match])
        order = np.lexsort((match_ids, -scores, query_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        kth = order[ranks == k - 1]
        top_k = order[ranks < k]
        thresholds[query_indices[kth]] = scores[kth]
        query_indices = query_indices[top_k]
        match_ids = match_ids[top_k]
        scores = scores[top_k]
    return pa.table(
        {"query_id": query_ids[query_indices], "vec_id": match_ids, "score": scores}
    )


def _capped_duplicate_indices(matrix: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the sorted indices of the first ``max_copies`` occurrences of each distinct row."""
    rows = matrix.view(f"V{matrix.shape[1] * matrix.itemsize}").ravel()
    order = np.argsort(rows, kind="stable")
    return np.sort(
        order[
            np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
            < max_copies
        ]
    )


def _head_with_tail_norm(rotated: np.ndarray, head: int) -> np.ndarray:
    """Append the tail norm to the leading coordinates. The inner product of two such rows upper-bounds the full one."""
    return np.column_stack(
        [rotated[:, :head], np.linalg.norm(rotated[:, head:], axis=1)]
    )


def _products(
    queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows), vectors.dtype)
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = (queries[rows[batch]] * vectors[columns[batch]]).sum(axis=1)
    return products


def _to_padded_matrix(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """Zero-pad or truncate each embedding to ``width`` columns. Truncated values would only be multiplied by zero."""
    values, offsets = flatten_list_array(embeddings)
    values = values.to_numpy()
    rows, value_indices = expand_ranges(
        offsets[:-1], np.minimum(offsets[1:], offsets[:-1] + width)
    )
    matrix = np.zeros((len(embeddings), width), values.dtype)
    matrix[rows, value_indices - offsets[rows]] = values[value_indices]
    return matrix
