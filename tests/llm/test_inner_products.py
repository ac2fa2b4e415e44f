"""Tests for exact top-k inner product search."""

import numpy as np
import pyarrow as pa
import pytest

from shipshelf.llm import inner_products, jobs
from shipshelf.llm.inner_products import top_inner_products
from tests.llm.support import run_corpus_sql, table
from tests.support.tables import assert_same_rows, get_dataset_path, records


def make_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    if kind == "tied":
        return rng.integers(-1, 2, (300, 3))
    if kind == "huge":
        return 2**29 + rng.integers(0, 3, (300, 6))
    skewed = (
        rng.normal(size=(300, 12)) * 0.7 ** np.arange(12) * rng.lognormal(size=(300, 1))
    )
    return skewed if kind == "real" else (100 * skewed).astype(int)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "kind, block_rows",
    [("tied", 30), ("skewed", 30), ("skewed", 1000), ("real", 100), ("huge", 280)],
)
def test_search_matches_brute_force(spark, kind, block_rows):
    matrix = make_vectors(kind)
    element_type = "double" if kind == "real" else "bigint"
    vectors = table(
        spark,
        f"vec_id bigint, embedding array<{element_type}>",
        list(enumerate(matrix.tolist())),
    )
    actual = records(
        top_inner_products(
            vectors.filter("vec_id % 7 = 0"),
            vectors,
            5,
            True,
            block_rows,
            query_rows=16,
        )
    )
    expected = []
    for query_id in range(0, 300, 7):
        scores = (matrix * matrix[query_id]).sum(axis=1).tolist()
        ranked_ids = sorted(
            (vec_id for vec_id in range(300) if vec_id != query_id),
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:5], 1)
        ]
    assert actual == expected


def test_bounds_prune_most_pairs_before_full_scoring(monkeypatch):
    matrix = np.tile(make_vectors("real"), (20, 1)) * np.random.default_rng(1).uniform(
        0.5, 1, (6000, 12)
    )
    matrix = matrix[np.argsort(-np.linalg.norm(matrix, axis=1))]
    columns = {"embedding": matrix.tolist(), "norm": np.linalg.norm(matrix, axis=1)}
    candidates = pa.table({"vec_id": range(6000), "position": range(6000), **columns})
    queries = pa.table(
        {"query_id": range(6000), "bar": [-np.inf] * 6000, **columns}
    ).take(np.arange(0, 6000, 100))
    pair_counts = []
    original_products = inner_products._products
    monkeypatch.setattr(
        inner_products,
        "_products",
        lambda *args: pair_counts.append(len(args[1])) or original_products(*args),
    )
    inner_products._search_block(
        queries,
        candidates,
        np.linalg.svd(matrix, full_matrices=False)[2].T,
        5,
        10,
        False,
    )
    assert len(pair_counts) < 6000 / 256 / 2 and sum(pair_counts[1:]) < 0.01 * 60 * 6000


def test_job_matches_reference_sql(spark):
    source = get_dataset_path("sf0.1")
    assert_same_rows(
        jobs.nearest_embeddings(spark, source),
        run_corpus_sql("top_inner_products", source),
    )


def test_edge_cases(spark, tmp_path):
    invalid_rows = [
        (20, None),
        (40, [1.0, None]),
        (60, [1.0, float("nan")]),
        (80, [float("inf"), 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 7.0]),
        (4, [0.1, 0.0]),
        (4, [0.5, 0.0]),
        *invalid_rows,
    ]
    vectors = table(
        spark, "vec_id bigint, embedding array<float>, norm string, block string", rows
    )
    vectors.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = records(jobs.nearest_embeddings(spark, str(tmp_path)))
    assert actual == [(0, 1, 1, 2048), (0, 2, 4, 2048), (0, 3, 2, 0), (0, 4, 3, -64)]
    assert records(top_inner_products(vectors, vectors.limit(0), 3)) == []
    assert records(top_inner_products(vectors.limit(0), vectors, 3)) == []


def test_duplicate_vectors_are_scored_only_if_they_can_reach_top_k(spark, monkeypatch):
    original_products = inner_products._products

    def guarded_products(
        queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        assert len(rows) <= 4 * len(queries)
        return original_products(queries, rows, vectors, columns)

    duplicates_df = table(
        spark,
        "vec_id bigint, embedding array<bigint>",
        [(n, [3, 4] if n else [0, 1]) for n in range(900)],
    )
    actual = records(
        top_inner_products(duplicates_df, duplicates_df, 2, skip_own=True),
        "query_id",
        "vec_id",
    )
    assert actual == [
        (query_id, vec_id)
        for query_id in range(900)
        for vec_id in [n for n in (1, 2, 3) if n != query_id][:2]
    ]

    monkeypatch.setattr(inner_products, "_products", guarded_products)
    rows = [
        dict(query_id=n, vec_id=n, position=n, embedding=[3, 4], norm=5.0, bar=0.0)
        for n in range(900)
    ]
    block = pa.Table.from_pylist(rows)
    assert (
        len(inner_products._search_block(block, block, np.eye(2), 1, 2, True)) == 1800
    )
