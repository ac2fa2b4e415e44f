"""Tests for substring deduplication."""

from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shipshelf.llm import jobs, occurrences, recompression, substrings
from shipshelf.llm.substrings import remove_duplicate_substrings
from shipshelf.llm.words import Words
from tests.llm.support import run_corpus_sql, documents, random_text
from tests.support.tables import assert_same_rows, get_dataset_path, records


def brute_force_deduplicate(
    rows: list[tuple[int, str]], window: int
) -> list[tuple[int, list[str]]]:
    seen, deduplicated = set(), []
    for doc_id, text in sorted(rows):
        words, removed = text.split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append(
            (doc_id, [word for index, word in enumerate(words) if index not in removed])
        )
    return deduplicated


def make_overlapping_texts(seed: int) -> list[tuple[int, str]]:
    """Generate texts with unordered IDs from random words, repeating patterns and excerpts of varying length."""
    rng = Random(seed)
    texts = [random_text(seed, 300).split()]
    for _ in range(80):
        words = []
        for _ in range(rng.randint(0, 6)):
            excerpt = rng.choice(texts)[rng.randint(0, 60) :][
                : rng.choice([4, 19, 20, 21, 45, 50, 200])
            ]
            periodic_words = random_text(
                rng.randint(0, 5), rng.randint(1, 4)
            ).split() * rng.randint(1, 30)
            random_words = random_text(rng.random(), 40, rng.choice([3, 5000])).split()
            words += rng.choice([excerpt, excerpt, periodic_words, random_words])
        texts.append(rng.choice([words, words, words, texts[-1]]))
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.side_by_side
@pytest.mark.parametrize("window", [1, 5, 12, 20, 50])
def test_deduplication_matches_brute_force(spark, window):
    rows = make_overlapping_texts(window)
    actual = records(
        remove_duplicate_substrings(documents(spark, rows), window), "doc_id", "text"
    )
    assert [
        (doc_id, text.split()) for doc_id, text in actual
    ] == brute_force_deduplicate(rows, window)


def test_partition_processed_in_multiple_batches_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(occurrences, "_RECORDS_AT_ONCE", 1)
    session = spark.newSession()
    rows = make_overlapping_texts(7)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    actual = records(
        remove_duplicate_substrings(documents(session, rows)), "doc_id", "text"
    )
    assert [
        (doc_id, text.split()) for doc_id, text in actual
    ] == brute_force_deduplicate(rows, 20)


def test_job_matches_reference_sql(spark):
    source = get_dataset_path("sf0.01")
    digests_df = jobs.deduplicated_substrings(spark, source).drop("text")
    assert_same_rows(digests_df, run_corpus_sql("words_without_repeats", source))


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 200_000, 10**9)
    rows = [
        (1, " a b\tc"),
        (2, "x\n a  b c\r\ny z "),
        (3, None),
        (4, ""),
        (5, "A b c"),
        (None, "a b c"),
    ]
    rows += [(6, "a b"), (6, "a b"), (7, "p"), (7, "q"), (8, long_text), (9, long_text)]
    actual = records(remove_duplicate_substrings(documents(spark, rows), 3))
    assert actual[:7] == [
        (1, 3, 0, " a b\tc"),
        (2, 5, 3, "x\n y z "),
        (3, 0, 0, None),
        (4, 0, 0, ""),
        (5, 3, 0, "A b c"),
        (6, 2, 0, "a b"),
        (7, 1, 0, "q"),
    ]
    assert actual[8:] == [(9, 200_000, 200_000, "")]
    assert records(remove_duplicate_substrings(documents(spark, []))) == []


def test_interior_symbols_are_independent_of_surrounding_text():
    passage = random_text(0, 1000)
    symbols = []
    for seed in (1, 2):
        words = Words(
            pa.array(
                [f"{random_text(seed, 17 * seed)} {passage} {random_text(-seed, 30)}"]
            )
        )
        symbols.append(
            {
                symbol
                for ids, _, _ in recompression.iter_long_symbols(words, 20)
                for symbol in ids.tolist()
            }
        )
    assert len(symbols[0] & symbols[1]) > 0.6 * len(symbols[0])


def test_adjacent_windows_share_anchors():
    words = Words(pa.array([random_text(0, 20_000)]))
    keys, _ = recompression.find_anchors(words, words.windows(20), 20)
    assert len(set(keys.tolist())) < len(keys) / 5


def test_hot_key_is_sent_to_its_partition_once_per_batch():
    packed = occurrences.pack_records(
        16, key=np.full(1600, 7), check=0, doc=np.arange(1600), start=0, size=1
    )
    assert (
        max(map(len, packed["records"].to_pylist()))
        < 150 * occurrences.RECORD_DTYPE.itemsize
    )


def test_long_run_of_identical_windows_is_shuffled_as_two_records():
    packed = occurrences.pack_records(
        16, key=np.full(100_000, 7), check=0, doc=1, start=np.arange(100_000), size=1
    )
    unpacked = np.frombuffer(
        b"".join(packed["records"].to_pylist()), occurrences.RECORD_DTYPE
    )
    assert sorted(unpacked[["start", "size"]].tolist()) == [(0, 1), (1, 99_999)]


def test_task_emits_one_row_per_partition_and_partition_count_depends_on_input(
    spark, monkeypatch
):
    session, shuffles = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", "600")

    def spy_on_shuffle(packed, partitions, least_state):
        shuffles.append((packed, partitions))
        return occurrences.stretches_from(packed, partitions, least_state)

    monkeypatch.setattr(substrings, "stretches_from", spy_on_shuffle)
    remove_duplicate_substrings(
        documents(
            session, [(seed, random_text(seed, 100_000)) for seed in range(4)]
        ).coalesce(1)
    )
    packed_df, num_partitions = shuffles[0]
    assert packed_df.count() == num_partitions == spark.sparkContext.defaultParallelism


def test_earliest_record_per_key_and_checksum_retains_its_key():
    rng = np.random.default_rng(0)
    key = rng.integers(1, 200, 1000)
    check = rng.integers(0, 3, 1000)
    doc = rng.integers(-5, 5, 1000)
    start = 2 * rng.permutation(1000)
    packed = occurrences.pack_records(
        300, key=key, check=check, doc=doc, start=start, size=1
    )
    unpacked = np.frombuffer(
        b"".join(packed["records"].to_pylist()), occurrences.RECORD_DTYPE
    )
    earliest = {
        record[:2]: record
        for record in sorted(zip(key, check, doc, start), reverse=True)
    }
    actual = unpacked[unpacked["state"] != occurrences.REPEAT]
    assert len(unpacked) == 1000 and sorted(
        actual[["key", "check", "doc", "start"]].tolist()
    ) == sorted(earliest.values())


@pytest.mark.parametrize("window", [1, 11, 20, 50, 200])
def test_equal_windows_have_equal_anchors_including_at_batch_boundaries(window):
    anchor_by_ngram = {}
    for text in [
        "a " * 300,
        "a b " * 150,
        "b " + "a " * 300 + "b",
        *(text for _, text in make_overlapping_texts(window)),
    ]:
        words = Words(pa.array([text]))
        tokens = text.split()
        for start, key in enumerate(
            recompression.find_anchors(words, words.windows(window), window)[0].tolist()
        ):
            assert (
                anchor_by_ngram.setdefault(tuple(tokens[start : start + window]), key)
                == key
            )


def test_words_digest_normalizes_whitespace(spark):
    cases = {
        None: "",
        " \n": "",
        "\t a \r\n\v\f     b\n": "a b",
        "\x1cé\xa0\x85 \x00": "\x1cé\xa0\x85 \x00",
    }
    digests_df = documents(spark, list(enumerate(cases))).select(
        "doc_id", substrings.words_digest("text").alias("sha")
    )
    assert records(digests_df) == [
        (i, sha256(text.encode()).hexdigest()) for i, text in enumerate(cases.values())
    ]
