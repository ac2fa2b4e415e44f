"""MinHash tokens, sketches and exact Jaccard similarities for sets of word shingles."""

from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shipshelf.llm.arrays import (
    distinct,
    expand_ranges,
    group_offsets,
    mix64,
    to_list_array,
    group_start_mask,
)
from shipshelf.llm.words import Words

# Number of MinHash values per text. The sketch stores one bit of each value; the tokens store 32 bits of each of the
# first NUM_MINHASHES values.
SKETCH_BITS = 512
SKETCH_LONGS = SKETCH_BITS // 64
NUM_MINHASHES = 64
SIGNATURE_SCHEMA = (
    "struct<digest binary, n_words bigint, tokens array<int>, sketch array<bigint>>"
)
DIFFERENCE_SCHEMA = "struct<n_shingles bigint, edits array<bigint>, similarity double>"

_SHINGLE_BATCH_SIZE = 2048


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every ``size``-word shingle. A shorter, non-empty text yields one shingle."""
    counts = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    text_idx, starts = expand_ranges(words.bounds[:-1], words.bounds[:-1] + counts)
    return text_idx, words.fingerprints(
        starts, np.minimum(starts + size, words.bounds[1:][text_idx])
    )


def probing_orders() -> np.ndarray:
    """Return each bin's probe sequence over all bins, used to fill empty bins during densification."""
    return (
        mix64(np.arange(SKETCH_BITS**2))
        .reshape(SKETCH_BITS, SKETCH_BITS)
        .argsort(axis=1)
        .astype(np.int16)
    )


def signatures(texts: pa.Array, size: int, orders: np.ndarray) -> pa.StructArray:
    """Compute a ``SIGNATURE_SCHEMA`` struct for each text. Texts with the same word sequence have the same digest."""
    words = Words(pc.utf8_lower(texts))
    minhashes = _compute_minhashes(*shingle_hashes(words, size), len(texts), orders)
    bits = mix64(minhashes + np.arange(SKETCH_BITS, dtype=np.uint64)) >> 63 == 1
    row_offsets = np.arange(len(texts) + 1)
    digests = [
        blake2b(words.hashes[start:end], digest_size=16).digest()
        for start, end in pairwise(words.bounds)
    ]
    fields = {
        "digest": pa.array(digests, pa.binary()),
        "n_words": pa.array(words.counts),
        "tokens": to_list_array(
            minhashes[:, :NUM_MINHASHES].astype(np.int32).ravel(),
            row_offsets * NUM_MINHASHES,
        ),
        "sketch": to_list_array(
            np.packbits(bits).view(np.int64), row_offsets * SKETCH_LONGS
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def estimate_similarities(sketches: np.ndarray) -> np.ndarray:
    """Estimate pairwise Jaccard similarities. The sketch bits of unequal MinHash values differ with probability 1/2."""
    hamming_distances = np.zeros((len(sketches), len(sketches)), np.int16)
    for column in sketches.view(np.uint64).T:
        hamming_distances += np.bitwise_count(column[:, None] ^ column)
    return 1 - hamming_distances * np.float32(2 / SKETCH_BITS)


def exact_similarities(texts: pa.Array, size: int) -> np.ndarray:
    """Compute pairwise Jaccard similarities from incidence matrix products. Every text must have at least one word."""
    text_idx, hashes = shingle_hashes(Words(pc.utf8_lower(texts)), size)
    order = np.argsort(hashes, kind="stable")
    order = order[group_start_mask(hashes[order], text_idx[order])]
    text_idx = text_idx[order]
    doc_freqs = np.diff(group_offsets(hashes[order]))
    set_sizes = np.bincount(text_idx, minlength=len(texts))
    text_idx = text_idx[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    column_idx = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    intersection_sizes = np.zeros((len(texts), len(texts)))
    for start, end in pairwise(group_offsets(column_idx // _SHINGLE_BATCH_SIZE)):
        incidence = np.zeros((len(texts), _SHINGLE_BATCH_SIZE), np.float32)
        incidence[text_idx[start:end], column_idx[start:end] % _SHINGLE_BATCH_SIZE] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, set_sizes)
    return intersection_sizes / (set_sizes[:, None] + set_sizes - intersection_sizes)


def majority_shingles(groups: pa.Array, size: int) -> pa.Array:
    """For each group, return the sorted hashes of the shingles that occur in more than half of its texts."""
    majority_hashes = []
    for texts in groups:
        hashes, doc_freqs = np.unique(
            np.concatenate(_shingle_sets(texts.values, size)), return_counts=True
        )
        majority_hashes.append(hashes[2 * doc_freqs > len(texts)])
    return pa.array(majority_hashes, pa.list_(pa.int64()))


def differences_from(texts: pa.Array, centres: pa.Array, size: int) -> pa.StructArray:
    """Compare each text's shingles with its entry in ``centres``, returning a ``DIFFERENCE_SCHEMA`` struct per text.

    Every text must have at least one word, and every centre must be a list of distinct hashes. ``edits`` is the sorted
    symmetric difference of the two sets, and ``similarity`` is their Jaccard similarity.
    """
    set_sizes, edits, similarities = [], [], []
    for shingles, centre in zip(_shingle_sets(texts, size), centres):
        set_sizes.append(len(shingles))
        edits.append(
            np.setxor1d(shingles, centre.values.to_numpy(), assume_unique=True)
        )
        total_size = len(shingles) + len(centre)
        similarities.append(
            (total_size - len(edits[-1])) / (total_size + len(edits[-1]))
        )
    fields = (
        pa.array(set_sizes, pa.int64()),
        pa.array(edits, pa.list_(pa.int64())),
        pa.array(similarities, pa.float64()),
    )
    return pa.StructArray.from_arrays(fields, ["n_shingles", "edits", "similarity"])


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    text_idx, hashes = shingle_hashes(Words(pc.utf8_lower(texts)), size)
    return [
        distinct(hashes[start:end].view(np.int64))
        for start, end in pairwise(group_offsets(text_idx))
    ]


def _compute_minhashes(
    text_idx: np.ndarray, hashes: np.ndarray, texts: int, orders: np.ndarray
) -> np.ndarray:
    """Compute MinHash values using densified one-permutation hashing.

    Each bin holds its minimum hash. An empty bin copies the value of the first non-empty bin in its probe sequence.
    """
    flat_idx = text_idx * SKETCH_BITS + (hashes % SKETCH_BITS).astype(np.int64)
    minhashes = np.full(texts * SKETCH_BITS, np.iinfo(np.uint64).max, hashes.dtype)
    np.minimum.at(minhashes, flat_idx, hashes)
    is_filled = np.zeros(len(minhashes), bool)
    is_filled[flat_idx] = True
    empty_idx = np.flatnonzero(
        ~is_filled & np.repeat(np.bincount(text_idx, minlength=texts) > 0, SKETCH_BITS)
    )
    num_probed = 0
    while len(empty_idx):
        bins = empty_idx % SKETCH_BITS
        probes = (empty_idx - bins)[:, None] + orders[
            bins, num_probed : 2 * num_probed + 4
        ]
        source_idx = probes[np.arange(len(empty_idx)), is_filled[probes].argmax(axis=1)]
        minhashes[empty_idx] = minhashes[source_idx]
        empty_idx = empty_idx[~is_filled[source_idx]]
        num_probed = 2 * num_probed + 4
    return minhashes.reshape(texts, SKETCH_BITS)
