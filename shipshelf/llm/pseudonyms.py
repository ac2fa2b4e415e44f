"""Format-preserving pseudonymization of PII.

A pseudonym is computed by a keyed permutation over all valid values of the same format. Equal values therefore get the
same pseudonym in every document and distinct values never collide, with no lookup table and no shuffle. Anyone with
the key can reverse the replacement. Spark extracts the candidates and reassembles the texts; only the candidates are
sent to Python.
"""

import re
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    split,
    when,
    zip_with,
)

from shipshelf.llm.arrays import to_list_array, flatten_list_array
from shipshelf.llm.feistel import Permutation
from shipshelf.llm.formats import FORMATS, ShiftFn

# A candidate must not be part of a longer word or number, though it may be followed by a time of day.
_PII_CANDIDATE_PATTERN = rf"(?U)(?<![0-9A-Za-z])(?:{'|'.join(pattern for pattern, _ in FORMATS.values())})(?!(?!T\d\d:)[0-9A-Za-z])"


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and count them in ``n_pseudonyms``, keeping all rows and columns.

    ``FORMATS`` defines the supported PII types. Candidates that fail validation, such as a card number with a wrong
    check digit or February 30, are left unchanged. A valid candidate always changes, and keeps its length unless it is
    a date with a month name or without leading zeros.

    Null or empty texts are unchanged and have no pseudonyms. Each row is processed independently and in full,
    regardless of its id. An existing ``n_pseudonyms`` column is overwritten, and empty input gives an empty result.
    """
    return _shift_values(docs, key, 1)


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key.

    Dates are restored to the same day, and keep their original formatting unless the pseudonym is ambiguous:
    12.11.1987 doesn't show whether the date was zero-padded, and May doesn't show whether the month was abbreviated.
    """
    return _shift_values(docs, key, -1)


def _shift_values(docs: DataFrame, key: str, step: int) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    secret = sha256(key.encode()).digest()

    def shift(tweak: str, domain_size: int, index: int) -> int:
        return Permutation(secret, tweak, domain_size).shift(index, step)

    @arrow_udf("array<struct<value string, changed boolean>>")
    def replace_candidates(candidates: pa.Array) -> pa.Array:
        values, offsets = flatten_list_array(candidates)
        encoded = values.dictionary_encode()
        pairs = [
            (new := _pseudonymize_value(old, shift), new != old)
            for old in encoded.dictionary.to_pylist()
        ]
        pairs = pa.array(
            pairs, pa.struct({"value": pa.string(), "changed": pa.bool_()})
        )
        return to_list_array(pairs.take(encoded.indices), offsets)

    text = col("text")
    replacements = replace_candidates(
        when(
            text.rlike("[0-9@]"),
            regexp_extract_all(text, lit(_PII_CANDIDATE_PATTERN), 0),
        )
    )
    num_changed = size(array_remove(replacements["changed"], False))
    segments = zip_with(
        split(text, _PII_CANDIDATE_PATTERN),
        replacements["value"],
        lambda prefix, value: concat_ws("", prefix, value),
    )
    rewritten = when(num_changed > 0, array_join(segments, "")).otherwise(text)
    return docs.withColumns({"text": rewritten, "n_pseudonyms": num_changed})


def _pseudonymize_value(value: str, shift: ShiftFn) -> str:
    for pattern, replace in FORMATS.values():
        if re.fullmatch(pattern, value):
            return replace(value, shift) or value
    return value
