"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO (begin, inside, outside) tagging.

All sequences in a batch are stored in flat arrays and processed together, one timestep at a time. Each sequence is
implicitly padded with an OUTSIDE token at both ends.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shipshelf.llm.arrays import group_offsets
from shipshelf.llm.fitting import minimize

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
# Each feature template maps a token to a code in [0, NUM_FEATURE_CODES).
NUM_FEATURE_CODES = 1 << 16


@dataclass(frozen=True)
class Crf:
    """``weights[template, code]`` scores BEGIN and INSIDE relative to OUTSIDE; ``transitions[a, b]`` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, codes: Sequence[np.ndarray]) -> np.ndarray:
        """Return the emission score of each tag at each token, summed over all feature templates."""
        scores = np.zeros((len(codes[0]), 3), self.weights.dtype)
        scores[:, BEGIN:] = sum(
            table.take(code, axis=0) for table, code in zip(self.weights, codes)
        )
        return scores

    def decode(
        self, codes: Sequence[np.ndarray], sequence_ids: np.ndarray
    ) -> np.ndarray:
        """Return the most probable tags. ``sequence_ids`` holds each token's sequence ID, in ascending order.

        On an optimal path, every span tagged as a secret scores at least as high as it would if tagged OUTSIDE. Prefix
        sums of each token's maximum gain identify where such spans can occur. This prunes nearly all tokens as
        OUTSIDE, so Viterbi only runs on the short segments that remain.
        """
        scores = self.emissions(codes)
        transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_gains = np.maximum(
            *(scores[:, tag] + transitions[:, tag].max() for tag in (BEGIN, INSIDE))
        )
        prefix_sums = np.append(0, np.cumsum(max_gains))
        max_span_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        candidates = np.flatnonzero(
            max_span_gain + transitions[BEGIN:, OUTSIDE].max() > 0
        )
        tags = np.zeros(len(scores), np.int8)
        tags[candidates] = viterbi(
            scores[candidates],
            transitions,
            group_offsets(
                candidates - np.arange(len(candidates)), sequence_ids[candidates]
            ),
        )
        return tags


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags for the non-empty sequences delimited by ``offsets``."""
    timesteps = _timestep_indices(offsets)[1:]
    last_indices = offsets[1:] - 1
    path_scores = scores.astype(float)
    backpointers = np.zeros(scores.shape, np.int8)
    path_scores[offsets[:-1]] += transitions[OUTSIDE]
    for indices in timesteps:
        candidate_scores = path_scores[indices - 1, None, :] + transitions.T
        backpointers[indices] = candidate_scores.argmax(axis=2)
        path_scores[indices] += candidate_scores.max(axis=2)
    tags = np.zeros(len(scores), np.int8)
    tags[last_indices] = (path_scores[last_indices] + transitions[:, OUTSIDE]).argmax(
        axis=1
    )
    for indices in reversed(timesteps):
        tags[indices - 1] = backpointers[indices, tags[indices]]
    return tags


def forward_backward(scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray):
    """Run forward-backward and return the log partition function, tag marginals and expected transition counts."""
    timesteps = _timestep_indices(offsets)
    max_scores = np.maximum.reduce(list(scores.T))
    factors = np.exp(scores - max_scores[:, None])
    transition_factors = np.exp(transitions)
    factors[offsets[1:] - 1] *= transition_factors[:, OUTSIDE]
    forward = [np.tile(np.eye(3)[OUTSIDE], (len(offsets) - 1, 1))]
    scaled_factors = []
    log_partition = max_scores.sum()
    for indices in timesteps:
        incoming = forward[-1][: len(indices)] @ transition_factors
        step_factors = factors.take(indices, axis=0)
        normalizers = (incoming * step_factors) @ np.ones(3)
        scaled_factors.append(step_factors / normalizers[:, None])
        forward.append(incoming * scaled_factors[-1])
        log_partition += np.log(normalizers).sum()
    marginals = np.zeros_like(factors)
    expected_counts = np.zeros((3, 3))
    backward = np.ones((len(offsets) - 1, 3))
    for indices in reversed(timesteps):
        marginals[indices] = forward.pop() * backward[: len(indices)]
        weighted_backward = scaled_factors.pop() * backward[: len(indices)]
        expected_counts += transition_factors * (
            forward[-1][: len(indices)].T @ weighted_backward
        )
        backward[: len(indices)] = weighted_backward @ transition_factors.T
    expected_counts[:, OUTSIDE] += marginals[offsets[1:] - 1].sum(axis=0)
    return log_partition, marginals, expected_counts


def fit_crf(
    codes: Sequence[np.ndarray],
    sequence_ids: np.ndarray,
    tags: np.ndarray,
    l2_penalty: float = 0.3,
    iterations: int = 60,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized likelihood of ``tags``. Only observed feature codes get weights."""
    observed_codes, dense_codes = zip(
        *(np.unique(code, return_inverse=True) for code in codes)
    )
    table_ends = np.cumsum([len(values) for values in observed_codes])
    offsets = group_offsets(sequence_ids)
    one_hot_tags = np.eye(3)[tags]
    padded_tags = np.insert(tags, offsets, OUTSIDE)
    true_counts = np.bincount(
        3 * padded_tags[:-1] + padded_tags[1:], minlength=9
    ).reshape(3, 3)

    def unpack(params: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        return np.split(params[9:].reshape(-1, 2), table_ends[:-1]), params[:9].reshape(
            3, 3
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        tables, transitions = unpack(params)
        scores = np.zeros_like(one_hot_tags)
        scores[:, BEGIN:] = sum(
            table.take(code, axis=0) for table, code in zip(tables, dense_codes)
        )
        log_partition, marginals, expected_counts = forward_backward(
            scores, transitions, offsets
        )
        errors = (marginals - one_hot_tags).T[BEGIN:].copy()
        gradients = [
            np.column_stack([np.bincount(code, error) for error in errors]).ravel()
            for code in dense_codes
        ]
        loss = (
            log_partition
            - np.vdot(scores, one_hot_tags)
            - np.vdot(transitions, true_counts)
            + l2_penalty / 2 * params @ params
        )
        return (
            loss,
            np.concatenate([(expected_counts - true_counts).ravel(), *gradients])
            + l2_penalty * params,
        )

    tables, transitions = unpack(
        minimize(objective, 9 + 2 * table_ends[-1], iterations)
    )
    weights = np.zeros((len(codes), NUM_FEATURE_CODES, 2), np.float32)
    for template, (values, table) in enumerate(zip(observed_codes, tables)):
        weights[template, values] = table
    return Crf(weights, transitions)


def _timestep_indices(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep across all sequences, longest sequence first."""
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    return [
        starts[:num_active] + step
        for step, num_active in enumerate(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
    ]
