"""A linear-chain conditional random field (Lafferty et al. 2001), batched over sequences.

Each token has one feature per slot, given as a row index into the weight matrix. Tokens are
stored in flat arrays, with a boolean mask marking sequence starts. The implicit tag before and
after each sequence is ``OUTSIDE``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
N_TAGS = 3


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission weights per (feature, tag) and transition weights per tag pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, slots: Iterable[np.ndarray]) -> np.ndarray:
        return sum(self.weights.take(features, axis=0) for features in slots)

    def decode(self, emissions: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the most probable tags using Viterbi decoding.

        If a token's ``OUTSIDE`` score leads by more than any possible transition gain, it is
        ``OUTSIDE`` on the best path. Such tokens are pruned, and only the segments between them
        are searched.
        """
        two_step_scores = self.transitions[:, :, None] + self.transitions[None, :, :]
        max_gains = (two_step_scores - two_step_scores[:, [OUTSIDE]]).max(axis=(0, 2))
        upper_bounds = np.maximum(
            *(emissions[:, tag] + max_gains[tag] for tag in (BEGIN, INSIDE))
        )
        is_candidate = upper_bounds > emissions[:, OUTSIDE]
        is_segment_start = is_start | ~np.roll(is_candidate, 1)
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        tags[is_candidate] = self._viterbi(
            emissions[is_candidate], is_segment_start[is_candidate]
        )
        return tags

    def _viterbi(self, emissions: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        best_scores = self._with_edges(emissions, is_start)
        backpointers = np.zeros(best_scores.shape, np.int8)
        timesteps = _indices_by_timestep(is_start)
        for idx in timesteps:
            path_scores = best_scores[idx - 1, :, None] + self.transitions
            backpointers[idx] = path_scores.argmax(axis=1)
            best_scores[idx] += path_scores.max(axis=1)
        tags = best_scores.argmax(axis=1)
        for idx in reversed(timesteps):
            tags[idx - 1] = backpointers[idx, tags[idx]]
        return tags

    def expectations(
        self, emissions: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts via forward-backward."""

        def normalize(rows: np.ndarray) -> np.ndarray:
            return rows / (rows @ np.ones(N_TAGS))[:, None]

        scores = self._with_edges(emissions, is_start)
        exp_scores = np.exp(scores - scores.max(axis=1)[:, None])
        exp_trans = np.exp(self.transitions)
        forward = exp_scores.copy()
        backward = np.ones_like(exp_scores)
        pair_sums = np.zeros_like(exp_trans)
        timesteps = _indices_by_timestep(is_start)
        for idx in timesteps:
            forward[idx] = normalize(forward[idx - 1] @ exp_trans * exp_scores[idx])
        for idx in reversed(timesteps):
            alpha = forward[idx - 1]
            weighted_beta = normalize(backward[idx] * exp_scores[idx])
            backward[idx - 1] = weighted_beta @ exp_trans.T
            pair_sums += (
                alpha / np.einsum("ti,ti->t", alpha, backward[idx - 1])[:, None]
            ).T @ weighted_beta
        return normalize(forward * backward), pair_sums * exp_trans

    def _with_edges(self, emissions: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        scores = emissions.astype(float)
        scores[is_start] += self.transitions[OUTSIDE]
        scores[np.roll(is_start, -1)] += self.transitions[:, OUTSIDE]
        return scores


def fit_crf(
    slots: np.ndarray,
    tags: np.ndarray,
    is_start: np.ndarray,
    n_features: int,
    l2_penalty: float = 0.1,
    iterations: int = 50,
    learning_rate: float = 0.25,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with Adam."""
    active_features, compact_ids = np.unique(slots, return_inverse=True)
    observed = np.eye(N_TAGS)[tags]
    is_end = np.roll(is_start, -1)
    observed_pairs = observed[~is_end].T @ observed[~is_start]
    # The last N_TAGS rows hold the transition weights.
    params, moment1, moment2 = np.zeros((3, len(active_features) + N_TAGS, N_TAGS))
    for iteration in range(1, iterations + 1):
        model = LinearChainCRF(*np.split(params, [len(active_features)]))
        expected, expected_pairs = model.expectations(
            model.emissions(compact_ids), is_start
        )
        errors, pair_errors = expected - observed, expected_pairs - observed_pairs
        pair_errors[OUTSIDE] += errors[is_start].sum(axis=0)
        pair_errors[:, OUTSIDE] += errors[is_end].sum(axis=0)
        tag_grads = [
            np.bincount(compact_ids.ravel(), np.tile(error, len(slots)))
            for error in errors.T
        ]
        gradient = (
            np.vstack([np.column_stack(tag_grads), pair_errors]) + l2_penalty * params
        )
        moment1 = 0.8 * moment1 + 0.2 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        scale = np.sqrt(moment2 / (1 - 0.9**iteration)) + 1
        params = params - learning_rate * moment1 / (1 - 0.8**iteration) / scale
    weights = np.zeros((n_features, N_TAGS), np.float32)
    weights[active_features] = params[: len(active_features)]
    return LinearChainCRF(weights, params[len(active_features) :])


def _indices_by_timestep(is_start: np.ndarray) -> list[np.ndarray]:
    """Group token indices across sequences by timestep, starting from each second token."""
    timesteps = []
    idx = np.flatnonzero(is_start)
    has_next = np.append(~is_start[1:], False)
    while len(idx := idx[has_next[idx]] + 1):
        timesteps.append(idx)
    return timesteps
