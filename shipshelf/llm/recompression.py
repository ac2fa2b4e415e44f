"""Recompression (Jeż, 2015): compress texts level by level into fewer, longer symbols.

Level 0 has one symbol per word. Each level first replaces every run of a repeated symbol (block compression), then
partitions the symbols into left and right sets and replaces every adjacent left-right pair (pair compression). Merges
depend only on neighbouring symbols, so identical passages compress to the same symbols except at their boundaries.

A symbol's name is a hash of the symbols it replaces, and its side is a hash of its name and the level. Names are
therefore consistent across all tasks in a cluster without a shared dictionary.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shipshelf.llm.arrays import GOLDEN_GAMMA, group_offsets, mix64, group_start_mask
from shipshelf.llm.words import Words


class Symbols(NamedTuple):
    """Texts flattened into one symbol sequence. Symbol ``i`` covers the words in ``[bounds[i], bounds[i + 1])``."""

    names: np.ndarray
    bounds: np.ndarray
    opens_text: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Symbols":
        is_text_start = np.zeros(len(words) + 1, bool)
        is_text_start[words.bounds] = True
        return cls(words.hashes, np.arange(len(words) + 1), is_text_start[:-1])


def compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """Replace each run of a repeated symbol with a single symbol.

    Returns the compressed symbols, a mask of the input symbols that start an output symbol, and the output indices of
    the compressed runs.
    """
    start_mask = group_start_mask(symbols.names) | symbols.opens_text
    merged_idx = np.flatnonzero(~start_mask)
    if not len(merged_idx):
        return symbols, start_mask, merged_idx
    output_idx = merged_idx - np.arange(1, len(merged_idx) + 1)
    offsets = group_offsets(output_idx)
    run_idx = output_idx[offsets[:-1]]
    names = symbols.names[start_mask]
    names[run_idx] = mix64(names[run_idx] ^ mix64(offsets[1:] - offsets[:-1] + 1))
    return (
        Symbols(
            names,
            symbols.bounds[np.append(start_mask, True)],
            symbols.opens_text[start_mask],
        ),
        start_mask,
        run_idx,
    )


def left_symbol_mask(symbols: Symbols, level: int) -> np.ndarray:
    """Return a mask of left symbols, using the top bit of each name multiplied by a level-specific odd constant."""
    return (symbols.names * pow(int(GOLDEN_GAMMA), level, 1 << 64)).view(np.int64) >= 0


def compress_pairs(
    symbols: Symbols, is_left: np.ndarray
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """Replace each adjacent left-right pair with a single symbol. Return values mirror those of ``compress_runs``."""
    start_mask = np.ones(len(is_left) + 1, bool)
    start_mask[1:-1] = ~is_left[:-1] | is_left[1:] | symbols.opens_text[1:]
    start_idx = np.flatnonzero(start_mask)
    right_idx = np.flatnonzero(~start_mask)
    pair_idx = right_idx - np.arange(1, len(right_idx) + 1)
    names = symbols.names.take(start_idx[:-1])
    names[pair_idx] = mix64(
        names.take(pair_idx) * GOLDEN_GAMMA + symbols.names.take(right_idx)
    )
    return (
        Symbols(
            names,
            symbols.bounds.take(start_idx),
            symbols.opens_text.take(start_idx[:-1]),
        ),
        start_mask[:-1],
        pair_idx,
    )


def iter_long_symbols(
    words: Words, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Compress until every text is a single symbol.

    Yields the names, starts and ends of each step's new symbols that cover at least ``min_words`` words.
    """

    def select_long_symbols(
        symbols: Symbols, new_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = symbols.bounds.take(new_idx)
        ends = symbols.bounds[1:].take(new_idx)
        long_idx = np.flatnonzero(ends - starts >= min_words)
        return symbols.names[new_idx[long_idx]], starts[long_idx], ends[long_idx]

    symbols, level = Symbols.of(words), 0
    while not symbols.opens_text.all():
        level += 1
        symbols, _, run_idx = compress_runs(symbols)
        if len(run_idx):
            yield select_long_symbols(symbols, run_idx)
        symbols, _, pair_idx = compress_pairs(symbols, left_symbol_mask(symbols, level))
        yield select_long_symbols(symbols, pair_idx)


def find_anchors(
    words: Words, window_starts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor key and anchor start position for each window of ``size`` words.

    A window's interior is what remains after each step drops the boundary symbols that could merge with words outside
    the window, so it depends only on the window's own words. The anchor is the longest symbol in the interior.
    Identical windows therefore have identical anchors, and most adjacent windows share one. Each level drops at least
    one word from each end; these words are included in the key to make it more selective. A window with an empty
    interior is its own anchor.
    """
    symbols = Symbols.of(words)
    num_levels = _levels_for(size)
    if not len(window_starts):
        return words.hashes[:0], window_starts
    # An empty interior stays empty, even when its indices go out of bounds and are clipped.
    first = window_starts
    last = window_starts + (size - 1)
    for level in range(1, num_levels + 1):
        symbols, start_mask, _ = compress_runs(symbols)
        counts = np.cumsum(start_mask)
        first = counts.take(first, mode="clip")
        last = counts.take(last, mode="clip") - 2
        is_left = left_symbol_mask(symbols, level)
        symbols, start_mask, _ = compress_pairs(symbols, is_left)
        counts = np.cumsum(start_mask) - is_left
        first = counts.take(first, mode="clip")
        last = counts.take(last, mode="clip") - 1
    anchor_idx = -1 - window_starts
    has_interior = first <= last
    anchor_idx[has_interior] = _find_longest_symbol(
        symbols, first[has_interior], last[has_interior]
    )
    offsets = group_offsets(anchor_idx)
    anchor_idx = anchor_idx[offsets[:-1]]
    starts = window_starts[offsets[:-1]]
    ends = starts + size
    names = np.zeros(len(starts), np.uint64)
    has_interior = anchor_idx >= 0
    anchor_idx = anchor_idx[has_interior]
    starts[has_interior], ends[has_interior] = (
        symbols.bounds[anchor_idx] - num_levels,
        symbols.bounds[anchor_idx + 1] + num_levels,
    )
    names[has_interior] = symbols.names[anchor_idx]
    return np.repeat(
        names ^ words.fingerprints(starts, ends), np.diff(offsets)
    ), np.repeat(starts, np.diff(offsets))


def _levels_for(size: int) -> int:
    """Return the number of levels that reduces a window to about six symbols.

    Each level drops roughly three symbols and shrinks the remainder by a quarter.
    """
    num_levels = 0
    while (size := (size - 3) * 0.75) >= 6:
        num_levels += 1
    return num_levels


def _find_longest_symbol(
    symbols: Symbols, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the index of the longest symbol in each range ``[first, last]``.

    Ties are broken by the name's high bits, then by the lowest index.
    """
    inverted_lengths = (255 - np.minimum(np.diff(symbols.bounds), 255)).astype(
        np.uint64
    )
    sort_keys = (
        inverted_lengths << 56
        | symbols.names >> 40 << 32
        | np.arange(len(inverted_lengths), dtype=np.uint64)
    )
    # Sparse table for range minimum queries: row k holds the minimum of the 2 ** k keys starting at each index.
    # Any range is covered by two such intervals.
    distances = last - first
    rows = np.log2(np.arange(distances.max(initial=0) + 1) + 1).astype(np.int64)
    table = np.tile(sort_keys, (rows[-1] + 1, 1))
    for row in range(rows[-1]):
        np.minimum(
            table[row, : -(1 << row)],
            table[row, 1 << row :],
            out=table[row + 1, : -(1 << row)],
        )
    left_offsets = rows * len(sort_keys)
    right_offsets = left_offsets + 1 - (1 << rows)
    return (
        np.minimum(
            table.take(first + left_offsets[distances]),
            table.take(last + right_offsets[distances]),
        ).view(np.int64)
        & 0xFFFFFFFF
    )
