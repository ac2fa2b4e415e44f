"""Tests for importance resampling."""

import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from shipshelf.llm import jobs
from shipshelf.llm.importance import hashed_ngrams, resample
from shipshelf.llm.tables import read_corpus_table
from tests.llm.support import documents, random_text
from tests.support.tables import get_dataset_path, records


def test_log_weights_equal_target_to_raw_log_likelihood_ratio(spark):
    texts = [random_text(seed, 20 + seed, 20 * (seed + 1)) for seed in range(30)]
    buckets = 64
    ngrams = [hashed_ngrams(pa.array([text]), buckets)[1].tolist() for text in texts]
    assert [len(doc_ngrams) for doc_ngrams in ngrams] == [
        2 * len(text.split()) - 1 for text in texts
    ]
    raw_counts, target_counts = (
        Counter(ngram for doc_ngrams in corpus for ngram in doc_ngrams)
        for corpus in (ngrams, ngrams[:8])
    )

    def log_ratio(ngram: int) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + buckets)
        return math.log(
            (target_counts[ngram] + buckets * raw_prob)
            / (target_counts.total() + buckets)
            / raw_prob
        )

    docs = documents(spark, list(enumerate(texts)))
    weights = dict(
        records(
            resample(docs, docs.filter("doc_id < 8"), 5, buckets),
            "doc_id",
            "log_weight",
        )
    )
    assert weights == pytest.approx(
        {
            doc_id: sum(map(log_ratio, doc_ngrams))
            for doc_id, doc_ngrams in enumerate(ngrams)
        }
    )


def test_documents_are_sampled_in_proportion_to_weight(spark):
    docs = documents(spark, [(i, "tea" if i % 2 else "coffee") for i in range(20_000)])
    target_df = documents(
        spark, [(i, "tea" if i % 4 else "coffee") for i in range(20_000)]
    )
    sampled = records(
        resample(docs, target_df, 1000, buckets=64).filter("selected"), "doc_id"
    )
    assert len(sampled) == 1000 and sum(
        doc_id % 2 for (doc_id,) in sampled
    ) == pytest.approx(745, abs=45)


def test_held_out_documents_are_selected_by_quality(spark):
    docs, labels = (
        read_corpus_table(spark, get_dataset_path("sf0.1"), name)
        for name in ("documents", "labels")
    )
    target_df = docs.join(
        labels.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id", "left_semi"
    )
    held_out_df = resample(docs, target_df, 8500).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    selection_rates = dict(
        records(held_out_df.groupBy("quality").agg(avg(col("selected").cast("int"))))
    )
    assert selection_rates[1] > 0.95 and selection_rates[0] < 0.2


def test_job_ranks_every_document(spark):
    ranked_df = jobs.quality_resample(spark, get_dataset_path("sf0.001"), share=0.25)
    assert records(ranked_df, "rank", "selected") == [
        (rank, rank <= 50) for rank in range(1, 201)
    ]


def test_edge_cases(spark):
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "a b"),
            (3, "a"),
            (3, "a"),
            (4, random_text(0, 300_000)),
        ],
    )
    sampled = records(
        resample(docs, docs.filter("doc_id = 3"), 99),
        "doc_id",
        "log_weight",
        "rank",
        "selected",
    )
    assert [row[0] for row in sampled] == [None, 1, 2, 3, 3, 4] and all(
        row[3] for row in sampled
    )
    assert (
        sampled[1][1] == sampled[2][1] == 0
        and sampled[3][1] > 0
        and sampled[4][2] == sampled[3][2] + 1
    )
    empty_target_weights = records(resample(docs, docs.limit(0), 1), "log_weight")
    assert [weight for (weight,) in empty_target_weights] == pytest.approx(
        [0] * 6, abs=1e-6
    )
    assert records(resample(docs.limit(0), docs, 1)) == []
