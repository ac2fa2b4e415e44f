"""Vectorized tokenization of text batches into flat arrays, avoiding per-word Python loops."""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shipshelf.llm.arrays import GOLDEN_GAMMA, expand_ranges, group_offsets, mix64

# Approximate bytes of text a task processes at a time, to keep its arrays small. A single text is never split.
SLICE_BYTES = 1 << 19

# Tokenizer byte classes: separator, word character, or single-byte token.
GAP, LETTER, MARK = 0, 1, 2
WHITESPACE_TOKEN_TABLE = bytes(
    GAP if bytes([byte]).isspace() else LETTER for byte in range(256)
)
ALPHANUMERIC_TOKEN_TABLE = bytes(
    LETTER if byte > 127 or bytes([byte]).isalnum() else GAP for byte in range(256)
)
PUNCTUATION_TOKEN_TABLE = bytes(
    ALPHANUMERIC_TOKEN_TABLE[byte] or MARK * WHITESPACE_TOKEN_TABLE[byte]
    for byte in range(256)
)

# Unicode ranges for Latin-1, general and CJK punctuation and spaces.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Words:
    """The words of ``texts``, indexed across the batch. Text ``i`` spans the words ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are the words' byte offsets in the UTF-8 buffer ``data``, where text ``i`` starts at
    ``offsets[i]`` and is followed by a space. A null text has no words.
    """

    def __init__(self, texts: pa.Array, token_table: bytes = WHITESPACE_TOKEN_TABLE):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(padded).to_numpy(), dtype=np.int64)]
        )
        self.data = (
            padded.buffers()[2][: self.offsets[-1]].to_pybytes() if len(texts) else b""
        ) + b" " * 8
        byte_classes = np.frombuffer(
            bytes([GAP]) + self.data.translate(token_table), np.uint8
        )
        before = byte_classes[:-1]
        after = byte_classes[1:]
        if MARK in token_table:
            is_boundary = (before != LETTER) | (after != LETTER)
            self.starts = np.flatnonzero(is_boundary & (after != GAP))
            self.ends = np.flatnonzero(is_boundary & (before != GAP))
        else:
            self.starts, self.ends = (
                np.flatnonzero(before != after).reshape(-1, 2).T.copy()
            )
        self.bounds = np.searchsorted(self.starts, self.offsets)

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts`` into lowercase words without punctuation."""
        return cls(
            pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
            ALPHANUMERIC_TOKEN_TABLE,
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across machines."""
        return hash_bytes(self.data, self.starts, self.ends)

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words that lies within a single text."""
        return expand_ranges(self.bounds[:-1], self.bounds[1:] - size + 1)[1]

    def fingerprints(
        self, starts: np.ndarray, ends: np.ndarray, base: int = int(GOLDEN_GAMMA)
    ) -> np.ndarray:
        """Compute a polynomial rolling hash of each word span ``[start, end)``. ``base`` must be odd."""
        powers, inverse_powers = (
            np.full(len(self) + 1, pow(base, sign, 1 << 64), np.uint64).cumprod()
            for sign in (1, -1)
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * powers[:-1], out=prefix_sums[1:])
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def hash_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash variable-length ranges of ``data`` in 8-byte chunks. ``data`` must end in eight bytes of padding."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_ranges = np.flatnonzero(sizes > 8)
    range_ids, chunk_ids = expand_ranges(
        np.ones_like(long_ranges), (sizes[long_ranges] + 7) // 8
    )
    range_ids = long_ranges[range_ids]
    offsets = starts[range_ids] + 8 * chunk_ids
    np.add.at(
        hashes,
        range_ids,
        mix64(
            (
                chunks[offsets]
                & _LOW_BYTE_MASKS[np.minimum(ends[range_ids] - offsets, 8)]
            )
            ^ mix64(chunk_ids)
        ),
    )
    return hashes


def compute_slices(texts: pa.Array) -> list[slice]:
    """Split a batch at text boundaries into slices of about ``SLICE_BYTES``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return [
        slice(*bounds)
        for bounds in pairwise(
            group_offsets((np.cumsum(sizes) - sizes) // SLICE_BYTES).tolist()
        )
    ]


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into non-empty slices whose ``text`` column holds about ``SLICE_BYTES``."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in compute_slices(batch["text"]))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF. It must take Arrow arrays, texts first, and return one value per row."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = compute_slices(columns[0]) or [slice(0, 0)]
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    # Mark the UDF nondeterministic so that the optimizer doesn't evaluate it again for a filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()
