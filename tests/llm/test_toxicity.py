"""Tests for the toxicity classifier chain. The abusive words in the small test corpora are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from shipshelf.llm import jobs, toxicity
from shipshelf.llm.tables import read_corpus_table
from tests.llm.support import documents, random_text, table
from tests.support.tables import get_dataset_path, records

CATEGORIES = ("insult", "threat", "toxic")
EXAMPLE_SCHEMA = "text string, insult int, threat boolean, toxic int"


@pytest.fixture(scope="module")
def chain(spark) -> toxicity.ClassifierChain:
    rng = Random(0)
    rows = [(None, 1, True, 1), ("grumph", None, False, 0)]
    for seed in range(600):
        insult = rng.random() < 0.15
        threat = rng.random() < 0.1
        text = f"{random_text(seed, 40)} {'Grumph!' * insult} {'zwack' * threat}"
        rows += [(text, int(insult), threat, int(insult or threat))] * (1 + seed % 2)
    return toxicity.fit_chain(
        table(spark, EXAMPLE_SCHEMA, rows), CATEGORIES, most_examples=500
    )


def test_predicts_each_category_and_last_classifier_uses_earlier_predictions(
    spark, chain
):
    texts = [
        f"{random_text(-1, 30)} {words}"
        for words in ("", "grumph", "ZWACK", "grumph, zwack")
    ]
    scores = records(
        toxicity.score_toxicity(documents(spark, list(enumerate(texts))), chain)
    )
    assert [
        (rejected, *(round(p) for p in probabilities))
        for _, rejected, *probabilities in scores
    ] == [
        (False, 0, 0, 0),
        (True, 1, 0, 1),
        (True, 0, 1, 1),
        (True, 1, 1, 1),
    ]
    assert [len(weights) - len(chain.weights[0]) for weights in chain.weights] == [
        0,
        1,
        2,
    ]
    assert min(chain.weights[-1][4:6]) > 1


def test_out_of_fold_predictions_have_no_label_leakage():
    """Each example has a unique word and a random label, so a model can memorize the labels but not generalize."""
    labels = np.random.default_rng(0).integers(0, 2, 400)
    indices = np.arange(400)
    features = toxicity.Features(indices, indices, np.ones(400), np.zeros((400, 3)))
    dense = features.dense([])
    in_sample = (
        features.logits(
            toxicity._fit_logistic(features, dense, labels, indices >= 0, indices >= 0),
            dense,
        )
        > 0
    )
    out_of_fold = (
        toxicity._predict_out_of_fold(
            features, dense, labels, indices % 5, np.ones((400, 5), bool)
        )
        > 0.5
    )
    assert np.mean(in_sample == labels) == 1 and np.mean(out_of_fold == labels) < 0.6


def test_classifies_held_out_documents_accurately(spark):
    docs_df, labels_df = (
        read_corpus_table(spark, get_dataset_path("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = toxicity.fit_chain(
        toxicity.build_training_examples(docs_df, labels_df.filter("doc_id % 5 > 0"))
    )
    scored_df = toxicity.score_toxicity(docs_df, model).join(
        labels_df.filter("doc_id % 5 = 0"), "doc_id"
    )
    rejection_rates = dict(
        records(scored_df.groupBy("toxic").agg(avg(col("rejected").cast("int"))))
    )
    assert rejection_rates[1] > 0.8 and rejection_rates[0] < 0.01


def test_job_scores_every_document(spark):
    scores_df = jobs.toxicity_scores(spark, get_dataset_path("sf0.001"))
    assert scores_df.columns == ["doc_id", "rejected", "p_spam", "p_insult", "p_toxic"]
    assert records(scores_df, "doc_id") == [(doc_id,) for doc_id in range(200)]


def test_handles_edge_case_rows(spark, chain):
    long_text = random_text(0, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "zwack"),
        (3, "zwack"),
        (3, "ok"),
        (None, "ok"),
        (4, long_text),
        (5, f"{long_text} zwack"),
    ]
    docs_df = documents(spark, rows)
    clean_df = toxicity.drop_toxic(docs_df, chain)
    assert clean_df.columns == docs_df.columns and records(clean_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert records(toxicity.score_toxicity(docs_df.filter("doc_id < 3"), chain)) == [
        (i, False, 0, 0, 0) for i in (1, 2)
    ]
    assert records(toxicity.score_toxicity(docs_df.limit(0), chain)) == []
    assert (
        toxicity.drop_toxic(
            docs_df, toxicity.fit_chain(table(spark, EXAMPLE_SCHEMA, []), CATEGORIES)
        ).count()
        == 8
    )
