"""An inverted index that returns every entry above a score threshold, using block-max WAND (Ding and Suel, 2011).

All posting lists share the same block boundaries, and each block stores its maximum weight. For each query, blocks
whose maxima sum to less than the threshold are pruned. In the remaining blocks, WAND pivoting skips entries whose score
upper bound is too low. Queries are processed in batches, so that each step is one vectorized operation.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shipshelf.llm.arrays import distinct, expand_ranges, group_offsets

BLOCK_ENTRIES = 4

_BOUNDS_BATCH_SIZE = 1 << 17
# Subtracted from the threshold so that floating-point error in summed weights doesn't drop matches.
_EPSILON = 1e-9


class BlockMaxIndex:
    """An inverted index built from postings, given as parallel arrays of term hashes, entry ids and weights.

    An entry's score for a query is the sum of its weights for the query's distinct terms.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        threshold: float,
    ):
        self.threshold = threshold - _EPSILON
        self.block_count = int(entries.max(initial=0)) // BLOCK_ENTRIES + 1
        self.entry_count = self.block_count * BLOCK_ENTRIES
        self.vocabulary = pa.array(distinct(hashes))
        postings = self.terms_of(hashes) * self.entry_count + entries
        order = np.argsort(postings)
        self.postings = postings[order]
        self.weights = weights[order]
        self.block_bounds = group_offsets(self.postings // BLOCK_ENTRIES)
        self.blocks = self.postings[self.block_bounds[:-1]] // BLOCK_ENTRIES
        self.maxima = np.maximum.reduceat(self.weights, self.block_bounds[:-1])
        self._set_aside_common_terms()

    def terms_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map term hashes to term ids, using -1 for out-of-vocabulary terms."""
        return (
            pc.index_in(hashes, self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query, entry, score) that reaches the threshold, given parallel arrays of query and term ids."""
        pairs = distinct(queries << 32 | terms)
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        for start, end in pairwise(
            group_offsets(queries // max(_BOUNDS_BATCH_SIZE // self.block_count, 1))
        ):
            candidate_queries, candidate_blocks = self._live_blocks(
                queries[start:end], terms[start:end]
            )
            candidates, term_indices = expand_ranges(
                np.searchsorted(queries, candidate_queries),
                np.searchsorted(queries, candidate_queries, "right"),
            )
            block_keys = (
                terms[term_indices] * self.block_count + candidate_blocks[candidates]
            )
            blocks = np.searchsorted(self.blocks, block_keys)
            present = self.blocks.take(blocks, mode="clip") == block_keys
            for candidate, entry, score in self._pivot(
                candidates[present], blocks[present]
            ):
                yield int(candidate_queries[candidate]), entry, score

    def _set_aside_common_terms(self) -> None:
        """Precompute a baseline bound per block from its most frequent terms, to avoid scanning their posting lists.

        The baseline is at most half of the threshold.
        """
        terms, blocks = np.divmod(self.blocks, self.block_count)
        lengths = np.bincount(terms)[terms]
        order = np.lexsort((-lengths, blocks))
        in_baseline = np.zeros(len(terms), bool)
        in_baseline[order] = (
            _grouped_cumsum(self.maxima[order], group_offsets(blocks[order]))
            <= self.threshold / 2
        )
        in_baseline &= lengths >= max(self.block_count / 2, 4)
        self.granted = np.bincount(
            blocks[in_baseline], self.maxima[in_baseline], self.block_count
        )
        self.listed_blocks, self.listed_maxima = (
            blocks[~in_baseline],
            self.maxima[~in_baseline],
        )
        self.list_bounds = np.searchsorted(
            terms[~in_baseline], np.arange(len(self.vocabulary) + 1)
        )

    def _live_blocks(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (query, block) pairs whose score upper bound reaches the threshold."""
        pair_indices, list_indices = expand_ranges(
            self.list_bounds[terms], self.list_bounds[terms + 1]
        )
        flat_indices = ((queries - queries[0]) * self.block_count)[
            pair_indices
        ] + self.listed_blocks[list_indices]
        upper_bounds = np.bincount(
            flat_indices,
            self.listed_maxima[list_indices],
            (queries[-1] - queries[0] + 1) * self.block_count,
        )
        rows, blocks = np.nonzero(
            upper_bounds.reshape(-1, self.block_count) + self.granted >= self.threshold
        )
        return queries[0] + rows, blocks

    def _pivot(
        self, candidates: np.ndarray, blocks: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND on each candidate (query, block) pair, with one cursor per query term in the block."""
        cursors = self.block_bounds[blocks]
        while len(candidates):
            order = np.argsort(
                candidates * BLOCK_ENTRIES + self.postings[cursors] % BLOCK_ENTRIES,
                kind="stable",
            )
            candidates = candidates[order]
            blocks = blocks[order]
            cursors = cursors[order]
            offsets = group_offsets(candidates)
            positions = self.postings[cursors] % BLOCK_ENTRIES
            # The pivot is the first entry where the cumulative sum of the cursors' block maxima reaches the threshold.
            meets_threshold = (
                _grouped_cumsum(self.maxima[blocks], offsets) >= self.threshold
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, positions, BLOCK_ENTRIES), offsets[:-1]
            ).repeat(np.diff(offsets))
            active = pivots < BLOCK_ENTRIES
            candidates = candidates[active]
            blocks = blocks[active]
            cursors = cursors[active]
            targets = self.blocks[blocks] * BLOCK_ENTRIES + pivots[active]
            before_pivot = self.postings[cursors] < targets
            cursors[before_pivot] = np.searchsorted(
                self.postings, targets[before_pivot]
            )
            hits = np.flatnonzero(self.postings.take(cursors, mode="clip") == targets)
            group_starts = group_offsets(candidates[hits])[:-1]
            scores = np.add.reduceat(self.weights[cursors[hits]], group_starts)
            matches = hits[group_starts[scores >= self.threshold]]
            entries = targets[matches] % self.entry_count
            yield from zip(
                candidates[matches].tolist(),
                entries.tolist(),
                scores[scores >= self.threshold].tolist(),
            )
            cursors[hits] += 1
            active = cursors < self.block_bounds[blocks + 1]
            candidates = candidates[active]
            blocks = blocks[active]
            cursors = cursors[active]


def _grouped_cumsum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.cumsum(values)
    return sums - np.repeat((sums - values)[offsets[:-1]], np.diff(offsets))
