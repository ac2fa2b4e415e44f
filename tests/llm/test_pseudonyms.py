"""Tests for format-preserving pseudonymization. All PII is synthetic or taken from published examples."""

import re
from datetime import date, timedelta
from ipaddress import IPv4Address

import pytest

from shipshelf.llm import dates, jobs
from shipshelf.llm.feistel import Permutation
from shipshelf.llm.pseudonyms import pseudonymize, restore
from shipshelf.llm.tables import read_corpus_table
from tests.llm.support import documents, random_text
from tests.support.tables import get_dataset_path, records, settings

KEY = "made-up key"
VALID_PII = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "3782-822463-10005",
    "GB82 WEST 1234 5698 7654 32",
    "192.0.2.17",
    "078-05-1120",
    "2024-02-29",
    "29.02.2024",
    "02/29/2024",
    "+1 (202) 555-0143",
    "202.555.0143",
    "+44 20 7946 0958",
    "+44 (0)20 7946 0958",
    "+55 (11) 5555-0143",
    "25/12/1984",
    "25-12-1984",
    "2001:db8:85a3::8a2e:370:7334",
    "2223 0031 2200 3222",
    "BE68 5390 0754 7034",
    "Zoé.Doe42@example.org",
]
INVALID_PII = "4111111111111112 GB83WEST12345698765432 192.0.2.256 1.2.3.4.5 666-05-1120 2023-02-29 +1-22 4.0".split()
INVALID_PII += [
    "31 April 1984",
    "31/04/1984",
    "2001::db8::1",
    "2000:13:55:36",
    "30 février 2024",
    "10.1.2.2024",
]


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    docs = documents(
        spark,
        [(i, f"see {value}, then") for i, value in enumerate(VALID_PII + INVALID_PII)],
    )
    texts = [text for _, text in records(pseudonymize(docs, KEY), "doc_id", "text")]
    return {
        value: text.removeprefix("see ").removesuffix(", then")
        for value, text in zip(VALID_PII + INVALID_PII, texts)
    }


@pytest.mark.parametrize("size", [2, 3, 10, 64, 1001])
def test_permutation_is_bijective_and_shift_has_no_fixed_points(size):
    permutation = Permutation(b"key", "tweak", size)
    shifted = [permutation.shift(number, 1) for number in range(size)]
    assert (
        sorted(map(permutation.encrypt, range(size)))
        == sorted(shifted)
        == list(range(size))
    )
    assert all(
        new != old and permutation.shift(new, -1) == old
        for old, new in enumerate(shifted)
    )


def test_permutation_depends_on_key_and_tweak():
    permutations = {
        tuple(map(Permutation(key, tweak, 50).encrypt, range(50)))
        for key in (b"a", b"b")
        for tweak in "xy"
    }
    assert len(permutations) == 4


def test_replaces_only_valid_pii_and_preserves_format(pseudonyms):
    def get_format(value: str) -> list:
        return [
            (char.isdigit(), char.isupper()) if char.isalnum() else char
            for char in value
        ]

    assert all(
        pseudonyms[value] != value
        and get_format(pseudonyms[value]) == get_format(value)
        for value in VALID_PII
    )
    assert [pseudonyms[value] for value in INVALID_PII] == INVALID_PII


def test_pseudonyms_pass_checksum_and_format_validation(pseudonyms):
    card = pseudonyms["4111111111111111"]
    iban = pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert (
        sum(map(int, card[1::2] + "".join(str(2 * int(digit)) for digit in card[::2])))
        % 10
        == 0
    )
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert IPv4Address(pseudonyms["192.0.2.17"]) and pseudonyms[
        "Zoé.Doe42@example.org"
    ].endswith("@example.org")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    day = date.fromisoformat(pseudonyms["2024-02-29"])
    assert [pseudonyms["29.02.2024"], pseudonyms["02/29/2024"]] == [
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    ]
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.findall(r"\d\d+", pseudonyms["+1 (202) 555-0143"]) == pseudonyms[
        "202.555.0143"
    ].split(".")


def test_pseudonyms_are_independent_of_adjacent_text(spark, pseudonyms):
    phrases = [
        ("BE68 5390 0754 7034", "EUR 20"),
        ("GB82 WEST 1234 5698 7654 32", "EUR 20"),
        ("in 2024", "4111 1111 1111 1111"),
        ("2223 0031 2200 3222", "2027"),
        ("+44 20 7946 0958", "12345 Town"),
        ("+44 20 7946 0958", "29.02.2024"),
        ("+44 20 7946 0958", "192.0.2.17"),
        ("+44 20 7946 0958", "4111 1111 1111 1111"),
    ]
    docs = documents(spark, list(enumerate(map(" ".join, phrases))))
    pseudonymized_df = pseudonymize(docs, KEY)
    expected = [
        " ".join(pseudonyms.get(part, part) for part in phrase) for phrase in phrases
    ]
    assert records(pseudonymized_df, "doc_id", "text") == list(enumerate(expected))
    assert records(restore(pseudonymized_df, KEY), "text") == records(docs, "text")
    assert (
        pseudonyms["+44 (0)20 7946 0958"].replace("(0)", "")
        == pseudonyms["+44 20 7946 0958"]
    )


def test_date_pseudonyms_are_consistent_across_formats_and_round_trip(spark):
    def format_variants(day: date) -> list[str]:
        return [
            day.isoformat(),
            f"{day.day} {day:%B %Y}",
            f"{day:%B} {day.day}, {day.year}",
            f"{day:%d/%m/%Y}",
        ]

    texts = [
        "; ".join(format_variants(date(1984, 1, 1) + timedelta(offset)))
        for offset in range(366)
    ]
    pseudonymized_df = pseudonymize(documents(spark, list(enumerate(texts))), KEY)
    for text, count in records(pseudonymized_df, "text", "n_pseudonyms"):
        assert (
            count == 4
            and text.split("; ")[:3]
            == format_variants(date.fromisoformat(text[:10]))[:3]
        )
    assert records(restore(pseudonymized_df, KEY), "doc_id", "text") == list(
        enumerate(texts)
    )


def test_date_pseudonyms_are_consistent_across_languages_and_zero_padding(spark):
    def format_variants(
        day: date, width: int = 1, month_format: str = "%b"
    ) -> list[str]:
        german, french, spanish = (
            names[day.month - 1]
            for names in (
                dates.GERMAN_MONTHS,
                dates.FRENCH_MONTHS,
                dates.SPANISH_MONTHS,
            )
        )
        months = [
            f" {day:{month_format}} ",
            f". {german} ",
            f" {french} ",
            f" de {spanish} de ",
        ]
        textual = [
            f"{day:{month_format}} {day.day}, ",
            *(f"{day.day}{month}" for month in months),
        ]
        numeric = [
            f"{day.month:0{width}}/{day.day:0{width}}/",
            f"{day.day:0{width}}.{day.month:0{width}}.",
        ]
        return [
            day.isoformat(),
            *(f"{prefix}{day.year}" for prefix in textual + numeric),
        ]

    days = [date(1984, 1, 1) + timedelta(offset) for offset in range(366)]
    pseudonymized_df = pseudonymize(
        documents(
            spark,
            [
                (doc_id, "; ".join(format_variants(day)))
                for doc_id, day in enumerate(days)
            ],
        ),
        KEY,
    )
    for doc_id, text, count in records(
        pseudonymized_df, "doc_id", "text", "n_pseudonyms"
    ):
        # Ambiguous formats: 10/10 is treated as zero-padded, and "May" as a full month name.
        width, month_format = len(str(min(days[doc_id].day, days[doc_id].month))), (
            "%B" if days[doc_id].month == 5 else "%b"
        )
        assert count == 8 and text.split("; ") == format_variants(
            date.fromisoformat(text[:10]), width, month_format
        )
    for doc_id, text in records(restore(pseudonymized_df, KEY), "doc_id", "text"):
        assert {dates.parse_date(part).day for part in text.split("; ")} == {
            days[doc_id]
        }


@pytest.mark.parametrize(
    "text",
    [
        "3.07.2024",
        "03 July 2024",
        "3. Juli 2024",
        "3 juillet 2024",
        "3 de julio de 2024",
    ],
)
def test_parsed_date_preserves_original_format(text):
    parsed = dates.parse_date(text)
    assert (parsed.day, str(parsed)) == (date(2024, 7, 3), text)


def test_phone_match_does_not_consume_day_of_following_date(spark, pseudonyms):
    phone = "+44 20 7946 0958"
    day = date.fromisoformat(pseudonyms["2024-02-29"])
    pseudonymized_df = pseudonymize(
        documents(spark, [(1, f"{phone} 29 February 2024")]), KEY
    )
    assert records(pseudonymized_df, "text") == [
        (f"{pseudonyms[phone]} {day.day} {day:%B %Y}",)
    ]


def test_restore_requires_correct_key(spark):
    docs = documents(
        spark,
        [
            (1, "; ".join(VALID_PII + INVALID_PII + VALID_PII)),
            (2, "at 2024-02-29T10:00:00"),
        ],
    )
    pseudonymized_df = pseudonymize(docs, KEY)
    assert records(pseudonymized_df, "doc_id", "n_pseudonyms") == [
        (1, 2 * len(VALID_PII)),
        (2, 1),
    ]
    assert (
        records(restore(pseudonymized_df, KEY), "text")
        == records(docs, "text")
        != records(restore(pseudonymized_df, "other"), "text")
    )


def test_job_reads_key_from_session_config(spark):
    source = get_dataset_path("sf0.01")
    with settings(spark, {jobs.PSEUDONYM_KEY_CONF: KEY}):
        pseudonymized_df = jobs.pseudonymized_documents(spark, source)
    originals = records(read_corpus_table(spark, source, "documents"), "doc_id", "text")
    assert (
        records(restore(pseudonymized_df, KEY), "doc_id", "text")
        == originals
        != records(pseudonymized_df, "doc_id", "text")
    )
    with pytest.warns(UserWarning, match="anyone can undo"):
        jobs.pseudonymized_documents(spark, source)


def test_edge_cases(spark, pseudonyms):
    ip = "192.0.2.17"
    long_text = random_text(0, 200_000) + " " + "7" * 100_000
    docs = documents(
        spark,
        [(1, None), (2, ""), (None, ip), (3, ip), (3, ip), (4, f"{long_text} {ip}")],
    )
    pseudonymized_df = pseudonymize(docs, KEY)
    pseudonym = pseudonyms[ip]
    assert pseudonymized_df.columns == [*docs.columns, "n_pseudonyms"]
    assert records(pseudonymized_df, "doc_id", "text", "n_pseudonyms") == [
        (None, pseudonym, 1),
        (1, None, 0),
        (2, "", 0),
        *[(3, pseudonym, 1)] * 2,
        (4, f"{long_text} {pseudonym}", 1),
    ]
    assert records(pseudonymize(docs.limit(0), KEY)) == []
