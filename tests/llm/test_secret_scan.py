"""Tests for secret detection. All credentials are synthetic."""

import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest

from shipshelf.llm import crf, jobs
from shipshelf.llm.tables import read_corpus_table
from tests.llm.support import documents, table
from tests.support.tables import get_dataset_path, records

BOUNDS = np.array([0, 1, 7, 10, 15])


@pytest.fixture(scope="module")
def corpus(spark):
    return read_corpus_table(spark, get_dataset_path("sf0.01"), "documents")


def path_scores(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple[int, ...], float]:
    return {
        tags: emissions[range(len(tags)), tags].sum()
        + sum(transitions[step] for step in pairwise([0, *tags, 0]))
        for tags in product(range(3), repeat=len(emissions))
    }


@pytest.mark.parametrize("seed", range(12))
def test_decode_returns_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    model = crf.Crf(rng.normal(-seed / 4, 2, (1, 15, 2)), rng.normal(0, 1.5, (3, 3)))
    feature_codes = [np.arange(15)]
    paths = [
        path_scores(model.emissions(feature_codes)[start:end], model.transitions)
        for start, end in pairwise(BOUNDS)
    ]
    decoded = model.decode(feature_codes, np.repeat(range(4), np.diff(BOUNDS)))
    assert decoded.tolist() == [
        tag for scores in paths for tag in max(scores, key=scores.get)
    ]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(15, 3))
    transitions = rng.normal(size=(3, 3))
    log_partition = 0
    marginals = np.zeros((15, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(BOUNDS):
        paths = path_scores(emissions[start:end], transitions)
        log_partition += (
            sequence_log_partition := np.logaddexp.reduce(list(paths.values()))
        )
        for tags, score in paths.items():
            marginals[range(start, end), tags] += np.exp(score - sequence_log_partition)
            np.add.at(
                transition_counts,
                ([0, *tags], [*tags, 0]),
                np.exp(score - sequence_log_partition),
            )
    for actual, expected in zip(
        crf.forward_backward(emissions, transitions, BOUNDS),
        (log_partition, marginals, transition_counts),
    ):
        assert actual == pytest.approx(expected)


def test_job_counts_and_hashes_base_spans_without_tagging_clean_documents(
    spark, corpus
):
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    texts = dict(records(corpus, "doc_id", "text"))
    for row in jobs.secret_spans(spark, get_dataset_path("sf0.01")).collect():
        text, spans = texts.pop(row.doc_id), []
        for kind, (pattern, group, min_length) in rules.items():
            rule_spans = [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            ]
            assert row[f"n_{kind}"] == len(rule_spans)
            spans += rule_spans
        base_spans = [
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert set(base_spans) <= set(row.spans.split(",")) and bool(
            row.n_tagged
        ) == bool(base_spans)
    assert not texts
