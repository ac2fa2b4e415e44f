"""Tests for tokenization, word hashing and the DataFrame helpers shared by the operators."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shipshelf.llm.tables import bounded_sample, deduplicate_by_key, scratch_tables
from shipshelf.llm.words import PUNCTUATION_TOKEN_TABLE, Words
from shipshelf.sources.folders import get_shared_folder
from tests.llm.support import documents
from tests.support.tables import records

TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from([*"a\0é😀., \n\x0b ", "aaaaaaaa"])).map("".join)
)


def decode_words(words: Words) -> list[str]:
    return [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]


@given(TEXTS)
@settings(database=None, deadline=None)
def test_words_and_hashes_match_whitespace_tokenization(texts):
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    words = Words(batch)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    tokens = sum(expected, [])
    assert decode_words(words) == tokens and words.counts.tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )
    starts = words.windows(2)
    bigrams = [tuple(tokens[i : i + 2]) for i in starts]
    fingerprints = words.fingerprints(starts, starts + 2)
    assert (
        len(set(zip(bigrams, fingerprints)))
        == len(set(bigrams))
        == len(set(fingerprints))
    )


def test_punctuation_is_dropped_or_tokenized_separately():
    texts = pa.array(["“Größe”: A_b==1"])
    assert decode_words(Words.normalized(texts)) == ["größe", "a", "b", "1"]
    assert decode_words(Words(texts, PUNCTUATION_TOKEN_TABLE))[-5:] == [
        "_",
        "b",
        "=",
        "=",
        "1",
    ]


def test_deduplicate_by_key_keeps_one_row_per_id(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (1, "b"), (1, None), (2, None), (None, "c")]
    )
    deduped_df = deduplicate_by_key(docs_df, "doc_id", "text")
    assert deduped_df.columns == docs_df.columns and records(
        deduped_df, "doc_id", "text"
    ) == [(1, "b"), (2, None)]


def test_bounded_sample_has_requested_size_and_is_deterministic(spark):
    samples = [
        records(bounded_sample(spark.range(0, 5000, 1, num_partitions), "id", 300))
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 300


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        assert materialize(spark.range(3)).count() == 3
        paths_before_exit = set(get_shared_folder(spark).find("*/table-0"))
    assert len(paths_before_exit - set(get_shared_folder(spark).find("*/table-0"))) == 1
