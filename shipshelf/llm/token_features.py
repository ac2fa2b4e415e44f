"""Feature extraction for the secret tagger: token shape, neighbouring tokens and file-level features.

A token is an alphanumeric sequence or a single punctuation character, so most secrets span several tokens.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shipshelf.llm.words import Words, hash_bytes

# Character classes used for token shapes. Hexadecimal letters have their own classes.
_CHAR_CLASSES = (
    b"abcdef",
    b"ghijklmnopqrstuvwxyz",
    b"ABCDEF",
    b"GHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    range(128, 256),
)
_CLASS_BITS = bytes(
    sum(1 << bit for bit, members in enumerate(_CHAR_CLASSES) if byte in members)
    for byte in range(256)
)
_CASE_TABLE = bytes(
    bytes([byte]).isupper() + 2 * bytes([byte]).isdigit() for byte in range(256)
)
_CODE_PUNCTUATION_TABLE = bytes(byte in b"=:;{}" for byte in range(256))
# Maps a length to one of 12 buckets. Each listed length starts a new bucket.
_LENGTH_CLASS = np.searchsorted(
    [2, 3, 5, 7, 9, 12, 16, 20, 24, 32, 48], np.arange(49), "right"
).astype(np.uint16)


def extract_feature_codes(tokens: Words, file_names: pa.Array) -> list[np.ndarray]:
    """Return one array per feature template, with a 16-bit feature code for each token."""
    starts = tokens.starts
    lengths = tokens.ends - tokens.starts
    class_bits = np.bitwise_or.reduceat(
        _translate_bytes(tokens, _CLASS_BITS), starts
    ).astype(np.uint16)
    length_bucket = _length_class(lengths)
    transition_bucket = _case_transition_bucket(tokens)
    # Merge the hex and non-hex letter classes so that rare shapes share features with similar, common ones.
    coarse_class_bits = (class_bits | (class_bits & 0b1010) >> 1) & 0b110101
    adjoins_previous = starts == np.roll(tokens.ends, 1)
    punctuation = np.where(
        class_bits == 0, np.frombuffer(tokens.data, np.uint8)[starts], 0
    ).astype(np.uint16)
    shape = (
        np.where(class_bits == 0, 1024 + punctuation, length_bucket * 64 + class_bits)
        * 2
        + adjoins_previous
    )
    token_hash = hash_bytes(tokens.data.lower(), starts, tokens.ends).astype(np.uint16)

    long_idx = np.flatnonzero(lengths >= 16)
    prefix_hash = np.zeros_like(token_hash)
    prefix_hash[long_idx] = hash_bytes(
        tokens.data, starts[long_idx], starts[long_idx] + 4
    ).astype(np.uint16)
    extension_hash, is_code = _file_features(tokens, file_names)
    return [
        np.zeros_like(token_hash),
        shape,
        class_bits * 4 + transition_bucket,
        coarse_class_bits * 4 + transition_bucket,
        coarse_class_bits * 12 + length_bucket,
        length_bucket * 4 + transition_bucket,
        prefix_hash,
        token_hash,
        _run_shape(tokens, class_bits, adjoins_previous) * 4
        + (class_bits == 0) * np.uint16(2)
        + adjoins_previous,
        *(_neighbour_codes(shape, tokens, offset) for offset in (-2, -1, 1, 2)),
        *(
            _neighbour_codes(token_hash, tokens, offset)
            for offset in (-4, -3, -2, -1, 1)
        ),
        _neighbour_codes(punctuation, tokens, -1) * 256
        + punctuation * 2
        + adjoins_previous,
        _neighbour_codes(punctuation, tokens, -1) * 128
        + _neighbour_codes(punctuation, tokens, 1),
        np.repeat(extension_hash, tokens.counts) * 64 + coarse_class_bits,
        np.repeat(is_code, tokens.counts) * np.uint16(64) + coarse_class_bits,
    ]


def _translate_bytes(tokens: Words, table: bytes) -> np.ndarray:
    return np.frombuffer(tokens.data.translate(table), np.uint8)


def _length_class(lengths: np.ndarray) -> np.ndarray:
    return _LENGTH_CLASS.take(lengths, mode="clip")


def _case_transition_bucket(tokens: Words) -> np.ndarray:
    """Bucket each token by its number of transitions between lowercase, uppercase and digits: 0-1, 2-3, 4-7 or 8+."""
    cases = _translate_bytes(tokens, _CASE_TABLE)
    is_word_char = _translate_bytes(tokens, _CLASS_BITS) > 0
    transitions = np.flatnonzero(
        (cases[1:] != cases[:-1]) & is_word_char[1:] & is_word_char[:-1]
    )
    counts = np.bincount(
        np.searchsorted(tokens.ends, transitions, "right"), minlength=len(tokens)
    )
    return (counts > 1).astype(np.uint16) + (counts > 3) + (counts > 7)


def _run_shape(
    tokens: Words, class_bits: np.ndarray, adjoins_previous: np.ndarray
) -> np.ndarray:
    """Return the shape code of the whitespace-delimited run that contains each token."""
    run_starts = np.flatnonzero(~adjoins_previous)
    counts = np.diff(run_starts, append=len(tokens))
    length_bucket = _length_class(
        tokens.ends[run_starts + counts - 1] - tokens.starts[run_starts]
    )
    return np.repeat(
        length_bucket * 64 + np.bitwise_or.reduceat(class_bits, run_starts), counts
    )


def _neighbour_codes(codes: np.ndarray, tokens: Words, offset: int) -> np.ndarray:
    """Return the code of the token at relative position ``offset``, or 0 if that position is outside the text."""
    shifted = np.roll(codes, -offset)
    for step in range(abs(offset)):
        boundary_idx = (
            tokens.bounds[:-1] + step if offset < 0 else tokens.bounds[1:] - 1 - step
        )
        shifted[boundary_idx[tokens.counts > step]] = 0
    return shifted


def _file_features(
    tokens: Words, file_names: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's file extension hash and whether its punctuation suggests source code or a config file."""
    extensions = pc.replace_substring_regex(
        pc.utf8_lower(file_names), r"(?s)^.*?(\.[a-z0-9]+)?$", r"\1"
    )
    extension_words = Words(extensions)
    extension_hash = (
        hash_bytes(
            extension_words.data,
            extension_words.offsets[:-1],
            extension_words.offsets[1:] - 1,
        )
        % 1024
    )
    punctuation_counts = np.diff(
        np.searchsorted(
            np.flatnonzero(
                _translate_bytes(tokens, _CODE_PUNCTUATION_TABLE).view(bool)
            ),
            tokens.offsets,
        )
    )
    return extension_hash.astype(np.uint16), (punctuation_counts >= 3) & (
        punctuation_counts * 30 >= tokens.counts
    )
