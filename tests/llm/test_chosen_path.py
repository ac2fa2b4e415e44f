"""Tests for near-duplicate detection with the Chosen Path similarity join."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shipshelf.llm import jobs, shingles
from shipshelf.llm.chosen_path import (
    drop_near_duplicates,
    required_repetitions,
    cluster_near_duplicates,
)
from tests.llm.support import run_corpus_sql, documents, random_text
from tests.support.tables import assert_same_rows, get_dataset_path, records


def brute_force_clusters(
    texts: list[str], threshold: float
) -> list[tuple[int, int, int]]:
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    cluster_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if (
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j])
            >= threshold
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            low, high = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return list(zip(range(len(texts)), cluster_ids, degrees))


def edited(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_texts() -> list[str]:
    """Generate small and large near-duplicate clusters, a chain of cumulative edits, and texts sharing only a passage."""
    rng = Random(0)
    texts = [
        edited(random_text(seed // 3, 150), rng.randint(0, 3), rng)
        for seed in range(90)
    ]
    texts += [edited(random_text(-1.5, 200), rng.randint(0, 4), rng) for _ in range(70)]
    for _ in range(25):
        texts.append(edited(texts[-1], 3, rng))
    texts += [
        f"{random_text(-2.5, 50)} {random_text(1000 + seed // 2, 60)} {seed}"
        for seed in range(80)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "threshold, options",
    [(0.8, {}), (0.6, {}), (1.0, {}), (0.8, {"small_bucket": 25, "block_words": 4000})],
    ids=["usual", "low", "copies", "deep"],
)
def test_clusters_and_link_counts_match_brute_force(spark, threshold, options):
    texts = make_near_duplicate_texts()
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), threshold, **options
    )
    assert records(clusters_df) == brute_force_clusters(texts, threshold)


def test_large_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    exact_similarities = shingles.exact_similarities

    def guarded_similarities(texts: pa.Array, size: int) -> np.ndarray:
        if len(texts) > 2:
            raise RuntimeError(
                "the flood, or what shares a bucket with it, has been compared"
            )
        return exact_similarities(texts, size)

    monkeypatch.setattr(shingles, "exact_similarities", guarded_similarities)
    page = random_text(0, 200)
    near_duplicates = [f"{page} visitor {i}" for i in range(3000)]
    partial_overlaps = [
        f"{page[i : i + 50]} {random_text(i, 30, 10**9)}" for i in range(1, 600)
    ]
    actual = records(
        cluster_near_duplicates(
            documents(spark, list(enumerate(near_duplicates + partial_overlaps)))
        )
    )
    assert actual == [
        (doc_id, 0, 2999) if doc_id < 3000 else (doc_id, doc_id, 0)
        for doc_id in range(3599)
    ]


def fill_template(template: str, slots: tuple[int, ...], value: str) -> str:
    return " ".join(
        value if position in slots else word
        for position, word in enumerate(template.split())
    )


def test_template_variants_are_compared_once_and_match_brute_force(spark, monkeypatch):
    exact_similarities = shingles.exact_similarities

    def guarded_similarities(texts: pa.Array, size: int) -> np.ndarray:
        if len(texts) > 12:
            raise RuntimeError("twins have been compared one by one")
        return exact_similarities(texts, size)

    monkeypatch.setattr(shingles, "exact_similarities", guarded_similarities)
    template = random_text(0, 104, 10**12)
    # Variants of a two-slot layout are near-duplicates of each other; those of a three-slot layout are not.
    layouts = [(20,), (50,), (20, 50), (22, 80), (20, 50, 80), (10, 35, 65)]
    texts = [
        fill_template(template, slots, f"name-{i}-{n}")
        for n in range(40)
        for i, slots in enumerate(layouts)
    ]
    # These variants are linked only through the unmodified template, and the next two share an edit.
    texts += [f"{template} {random_text(seed, 20, 10**12)}" for seed in range(1, 30)]
    texts += [
        fill_template(template, (20, 50, 80), "same"),
        fill_template(template, (20, 50), "same"),
        template,
        *texts[:9],
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), block_words=8000
    )
    assert records(clusters_df) == brute_force_clusters(texts, 0.8)


def test_pairs_exactly_at_threshold_reach_target_recall(spark):
    texts = [random_text(seed, 54, 10**12).split() for seed in range(1500)]
    # The prefixes have 50, 40 and 31 shingles: Jaccard similarity is 0.8 for the first two and 0.775 for the last two.
    rows = list(
        enumerate(" ".join(words[:size]) for words in texts for size in (54, 44, 35))
    )
    link_counts = dict(
        records(
            cluster_near_duplicates(documents(spark, rows), recall=0.99),
            "doc_id",
            "n_links",
        )
    )
    assert np.mean([link_counts[3 * i] for i in range(1500)]) >= 0.99
    assert not any(link_counts[3 * i + 2] for i in range(1500))


def test_job_matches_reference_sql(spark):
    source = get_dataset_path("sf0.01")
    assert_same_rows(
        jobs.near_duplicate_classes(spark, source),
        run_corpus_sql("jaccard_classes", source),
    )


def test_edge_cases(spark):
    long_text = random_text(1, 300_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "Two words"),
        (6, "two\nwords"),
        (7, "two words more"),
    ]
    docs = documents(
        spark,
        [
            *rows,
            (None, "two words"),
            (8, "a"),
            (8, "a"),
            (8, "b"),
            (9, long_text),
            (-9, long_text + " end"),
        ],
    )
    assert records(cluster_near_duplicates(docs)) == [
        (-9, -9, 1),
        *[(doc_id, doc_id, 0) for doc_id in (1, 2, 3, 4)],
        (5, 5, 1),
        (6, 5, 1),
        (7, 7, 0),
        (8, 8, 0),
        (9, -9, 1),
    ]
    assert records(cluster_near_duplicates(documents(spark, []))) == []


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            (3, random_text(0, 99)),
            (2, random_text(0, 100)),
            (1, random_text(1, 100)),
            (1, random_text(1, 100)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and records(
        deduplicated_df, "doc_id"
    ) == [(1,), (2,)]


def test_higher_recall_requires_more_repetitions():
    assert [required_repetitions(0.8, recall) for recall in (0.8, 0.99, 0.999)] == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("size", [9, 100, 5000])
def test_sketches_approximate_exact_similarity(size):
    words = random_text(0, size, 10**12).split()
    texts = pa.array([" ".join(words), " ".join(words[: 4 + (size - 4) * 4 // 5])])
    sketches = (
        shingles.signatures(texts, 5, shingles.probing_orders())
        .field("sketch")
        .to_pylist()
    )
    exact = shingles.exact_similarities(texts, 5)
    assert shingles.estimate_similarities(np.array(sketches)) == pytest.approx(
        exact, abs=0.08
    )
