"""A linear-chain conditional random field, vectorised across sequences and evaluated one time step at a time."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ledgerloom.llm.batches import sizes_to_offsets, expand_group_indices

_FORBIDDEN_SCORE = -1e4


@dataclass(frozen=True)
class _Steps:
    """Tokens packed in time-major order, longest sequence first, so each step continues a prefix of the previous one."""

    tokens: np.ndarray
    slices: list[slice]

    @classmethod
    def of(cls, starts: np.ndarray, lengths: np.ndarray) -> "_Steps":
        batch_sizes = np.bincount(lengths)[::-1].cumsum()[-2::-1]
        position, rank = expand_group_indices(batch_sizes)
        tokens = starts[np.argsort(-lengths, kind="stable")][rank] + position
        return cls(
            tokens,
            [
                slice(*bounds)
                for bounds in pairwise(sizes_to_offsets(batch_sizes).tolist())
            ],
        )

    def links(self) -> list[tuple[slice, slice]]:
        """Return aligned slices of previous and current tokens for each step after the first."""
        return [
            (slice(prev.start, prev.start + step.stop - step.start), step)
            for prev, step in pairwise(self.slices)
        ]


def _emission_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = weights.take(features[0], axis=0)
    for feature_ids in features[1:]:
        scores += weights.take(feature_ids, axis=0)
    return scores


def viterbi(
    weights: np.ndarray,
    transitions: np.ndarray,
    features: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    """Decode the highest-scoring label sequences, returning one label per token.

    ``features`` has one column per token, holding row indices into ``weights``. Sequences begin at the offsets in
    ``starts``, and their first label is always 0.
    """
    steps = _Steps.of(starts, np.diff(starts, append=features.shape[1]))
    scores = _emission_scores(weights, features).take(steps.tokens, axis=0).T.copy()
    scores[1:, steps.slices[0]] = _FORBIDDEN_SCORE
    links = steps.links()
    for prev, step in links:
        scores[:, step] += (
            (scores[:, prev] - scores[0, prev])[:, None] + transitions[:, :, None]
        ).max(axis=0)
    labels = np.zeros(features.shape[1], np.int64)
    for prev, step in reversed(links):
        labels[steps.tokens[step]] = best_labels = scores[:, step].argmax(axis=0)
        scores[:, prev] += transitions.take(best_labels, axis=1)
    return labels


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, steps: _Steps
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = np.zeros_like(exp_emissions)
    backward = np.ones_like(exp_emissions)
    expected_counts = np.zeros_like(exp_transitions)
    forward[steps.slices[0], 0] = 1
    for prev, step in steps.links():
        unnormalised = forward[prev] @ exp_transitions * exp_emissions[step]
        forward[step] = unnormalised / unnormalised.sum(axis=1, keepdims=True)
    for prev, step in reversed(steps.links()):
        message = exp_emissions[step] * backward[step]
        scale = (forward[prev] @ exp_transitions * message).sum(axis=1, keepdims=True)
        backward[prev] = message @ exp_transitions.T / scale
        expected_counts += forward[prev].T @ (message / scale) * exp_transitions
    return forward * backward, expected_counts


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    starts: np.ndarray,
    allowed: np.ndarray,
    num_buckets: int,
    tolerance: float = 5e-4,
    batch_size: int = 128,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and transition scores to maximise the likelihood of ``labels`` using mini-batch AdaGrad.

    ``allowed`` is a mask of valid label transitions. The other arrays use the same layout as in ``viterbi``. Training
    stops when an epoch reduces the expected number of label errors by at most ``tolerance`` per sequence.
    """
    weights = np.zeros((num_buckets, len(allowed)))
    transitions = np.where(allowed, 0, _FORBIDDEN_SCORE)
    weight_sq_grads = np.ones_like(weights)
    transition_sq_grads = np.ones_like(transitions)
    lengths = np.diff(starts, append=len(labels))
    rng = np.random.default_rng(0)
    epoch_error, improvement = np.inf, np.inf
    while improvement > tolerance * len(starts):
        prev_error, epoch_error = epoch_error, 0.0
        order = rng.permutation(np.flatnonzero(lengths > 1))
        for batch_indices in (
            order[offset : offset + batch_size]
            for offset in range(0, len(order), batch_size)
        ):
            steps = _Steps.of(starts[batch_indices], lengths[batch_indices])
            batch_features, targets = features[:, steps.tokens], labels[steps.tokens]
            errors, transition_grad = _forward_backward(
                _emission_scores(weights, batch_features), transitions, steps
            )
            errors[np.arange(len(targets)), targets] -= 1
            epoch_error += np.abs(errors).sum() / 2
            for prev, step in steps.links():
                np.subtract.at(transition_grad, (targets[prev], targets[step]), 1)
            rows, inverse = np.unique(batch_features.ravel(), return_inverse=True)
            weight_grad = np.column_stack(
                [
                    np.bincount(inverse, np.tile(error, len(batch_features)))
                    for error in errors.T
                ]
            )
            weight_sq_grads[rows] += weight_grad**2
            weights[rows] -= 0.5 * weight_grad / np.sqrt(weight_sq_grads[rows])
            transition_sq_grads += transition_grad**2
            transitions -= 0.5 * transition_grad / np.sqrt(transition_sq_grads)
        improvement = prev_error - epoch_error
    return weights.astype(np.float32), transitions.astype(np.float32)
