"""A linear-chain conditional random field (CRF) with boolean labels."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

_ITERATIONS = 80


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores label sequences by summing feature `weights` for True items and `transitions[prev][next]`."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, items: Sequence[Sequence[str]]) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to False."""
        (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = self.transitions
        neg_score, pos_score, backpointers = 0.0, 0.0, []
        for t, features in enumerate(items):
            if t:
                backpointers.append(
                    (
                        pos_score + pos_to_neg > neg_score + neg_to_neg,
                        pos_score + pos_to_pos > neg_score + neg_to_pos,
                    )
                )
                neg_score, pos_score = max(
                    neg_score + neg_to_neg, pos_score + pos_to_neg
                ), max(neg_score + neg_to_pos, pos_score + pos_to_pos)
            pos_score += sum(map(self.weights.get, features, repeat(0.0)))
        labels = [pos_score > neg_score] if items else []
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def fit_crf(
    feature_names: Sequence[str],
    feature_ids: np.ndarray,
    item_ids: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    l2: float,
) -> ChainCrf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood of `labels` with Rprop (sign-based adaptive steps).

    Items are indexed consecutively across sequences of the given `lengths`. Item `item_ids[i]` has the
    feature `feature_names[feature_ids[i]]`.
    """
    starts = np.cumsum(lengths) - lengths
    timestep_indices = [
        starts[lengths > t] + t for t in range(1, lengths.max(initial=0))
    ]
    non_initial_idx = np.concatenate([starts[:0], *timestep_indices])
    observed_counts = np.bincount(
        2 * labels[non_initial_idx - 1] + labels[non_initial_idx], minlength=4
    )

    params = np.zeros(len(feature_names) + 4)
    step_sizes = np.full(len(feature_names) + 4, 0.05)
    direction = 0.0
    for _ in range(_ITERATIONS):
        scores = np.bincount(item_ids, params[feature_ids], len(labels))
        marginals, expected_counts = _compute_marginals(
            scores, params[-4:].reshape(2, 2), timestep_indices, non_initial_idx
        )
        gradient = np.append(
            np.bincount(
                feature_ids, (labels - marginals)[item_ids], len(feature_names)
            ),
            observed_counts - expected_counts.ravel(),
        )
        gradient_sign = np.sign(gradient - l2 * params)
        sign_agreement = gradient_sign * direction
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        direction = np.where(sign_agreement < 0, 0.0, gradient_sign)
        params += direction * step_sizes
    return ChainCrf(
        dict(zip(feature_names, params.tolist())), params[-4:].reshape(2, 2).tolist()
    )


def _compute_marginals(
    scores: np.ndarray,
    transitions: np.ndarray,
    timestep_indices: list[np.ndarray],
    non_initial_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of True and the expected transition counts, using forward-backward.

    `timestep_indices` holds the item indices at each sequence position from the second onwards;
    `non_initial_idx` is their concatenation.
    """

    def normalize_rows(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    emissions = normalize_rows(np.exp(np.outer(scores.clip(-200, 200), [-0.5, 0.5])))
    transition_potentials = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for idx in timestep_indices:
        forward[idx] = normalize_rows(
            forward[idx - 1] @ transition_potentials * emissions[idx]
        )
    for idx in reversed(timestep_indices):
        backward[idx - 1] = normalize_rows(
            backward[idx] * emissions[idx] @ transition_potentials.T
        )
    prefix = forward[non_initial_idx - 1]
    suffix = backward[non_initial_idx] * emissions[non_initial_idx]
    expected_counts = (
        (
            prefix
            / (prefix @ transition_potentials * suffix).sum(axis=1, keepdims=True)
        ).T
        @ suffix
        * transition_potentials
    )
    return normalize_rows(forward * backward)[:, 1], expected_counts
