"""Tests for detecting benchmark contamination in training text."""

import math
from collections import Counter

import numpy as np
import pytest

from shipshelf.llm import jobs
from shipshelf.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from shipshelf.llm.tables import read_corpus_table
from shipshelf.llm.wand import BlockMaxIndex
from tests.llm.support import documents, random_text, table
from tests.support.tables import get_dataset_path, records

ITEM_SCHEMA = "item_id bigint, question string, answer string, item string"


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 1.0])
def test_index_search_matches_brute_force(threshold):
    rng = np.random.default_rng(0)
    frequency = 0.9 / np.arange(1, 301) ** 0.7
    weights = (rng.random((1001, 300)) < frequency) * rng.random((1001, 300))
    weights /= weights.sum(axis=1, keepdims=True)
    query_matrix = np.vstack([rng.random((600, 300)) < 3 * frequency, weights[:50] > 0])
    entries, hashes = np.nonzero(weights)
    index = BlockMaxIndex(hashes, entries, weights[entries, hashes], threshold)
    queries, terms = np.nonzero(query_matrix)
    matches = {
        (query, entry): score
        for query, entry, score in index.search(queries, index.terms_of(terms))
    }
    scores = query_matrix @ weights.T
    assert matches.keys() == set(
        map(tuple, np.argwhere(scores >= threshold - 1e-9).tolist())
    )
    assert np.allclose(list(matches.values()), [scores[pair] for pair in matches])


def test_score_is_normalized_by_item_bm25_self_score(spark):
    texts = [random_text(seed, 20 + seed).split() for seed in range(20)]
    doc_freq = Counter(word for words in texts for word in set(words))
    avg_length = np.mean(list(map(len, texts)))
    length_norm = 1.2 * (0.25 + 0.75 * len(texts[0]) / avg_length)
    weights = {
        word: math.log(1 + (20.5 - doc_freq[word]) / (doc_freq[word] + 0.5))
        * term_freq
        / (term_freq + length_norm)
        for word, term_freq in Counter(texts[0]).items()
    }
    items = table(
        spark,
        ITEM_SCHEMA,
        [
            (i, " ".join(words[:15]), " ".join(words[15:]))
            for i, words in enumerate(texts)
        ],
    )
    (leak,) = find_leaks(
        documents(spark, [(1, " ".join(texts[0][:12]))]), items
    ).collect()
    assert leak.score == pytest.approx(
        sum(weights[word] for word in set(texts[0][:12])) / sum(weights.values())
    )
    assert (leak.item_id, leak.question_overlap, leak.answer_overlap) == (0, 0.8, 0)


@pytest.mark.side_by_side
@pytest.mark.parametrize("shard_words", [10**6, 700])
def test_detects_quotes_at_any_offset_and_ignores_unordered_word_overlap(
    spark, shard_words
):
    rows = [
        (seed, random_text(seed, 25), random_text(seed + 0.5, 6)) for seed in range(40)
    ] + [(40, random_text(40, 400), "yes")]
    quotes = [f"{question} {answer}" for _, question, answer in rows]
    texts = [
        f"{random_text(100 + i, 5 * i)} {quote} {random_text(200 + i, 300)}"
        for i, quote in enumerate(quotes)
    ]
    texts += [
        "“" + quotes[0].upper().replace(" ", ",\n"),
        rows[1][1],
        rows[2][2],
        " ".join(sorted(quotes[3].split())),
    ]
    leaks = find_leaks(
        documents(spark, list(enumerate(texts))),
        table(spark, ITEM_SCHEMA, rows),
        shard_words=shard_words,
    )
    assert records(
        leaks, "doc_id", "item_id", "question_overlap", "answer_overlap"
    ) == [
        *[(i, i, 1, 1) for i in range(41)],
        (41, 0, 1, 1),
        (42, 1, 1, 0),
    ]


def test_items_are_split_at_question_mark_or_by_length(spark):
    items = table(
        spark,
        "item_id bigint, text string",
        enumerate(["Who? Why?\nSo.", "a b c d e f?", "a", "", None]),
    )
    assert records(split_question_answer(items)) == [
        (0, "Who? Why?", "\nSo."),
        (1, "a b c d", "e f?"),
        (2, "a", ""),
        (3, "", ""),
        (4, None, None),
    ]


def test_job_flags_documents_containing_benchmark_items(spark):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.casefold()))

    source = get_dataset_path("sf0.01")
    items = [
        normalize(text)
        for (text,) in records(read_corpus_table(spark, source, "benchmark"), "text")
    ]
    texts = records(read_corpus_table(spark, source, "documents"), "doc_id", "text")
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in texts
    ]
    assert (
        records(jobs.benchmark_contamination(spark, source), "doc_id", "contaminated")
        == expected
    )


def test_edge_cases(spark):
    quote = random_text(1, 30)
    items = table(
        spark,
        ITEM_SCHEMA,
        [(None, quote, None), (None, quote, None), (2, None, None), (3, "", "?")],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, quote),
        (3, quote),
        (3, "clean"),
        (None, quote),
        (None, "clean"),
    ]
    docs = documents(spark, [*rows, (4, f"{random_text(2, 300_000)} {quote}")])
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert records(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, "clean"),
    ]
    report = records(contamination_report(docs, items), "doc_id", "n_items")
    assert report == [
        (None, 0),
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 1),
        (3, 1),
        (4, 1),
    ]
    assert (
        records(find_leaks(docs, items.limit(0)))
        == records(find_leaks(docs.limit(0), items))
        == []
    )
