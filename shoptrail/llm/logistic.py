"""Logistic regression with an L1 penalty, for a bounded sample with sparse features."""

from collections.abc import Sequence
from math import copysign, inf, log

import numpy as np

_MAX_SWEEPS = 100
_TOLERANCE = 1e-2

# Zero-weight columns are outside the active set and are only rechecked at this sweep interval.
_SWEEPS_PER_ACTIVE_SET_UPDATE = 10

# A design matrix column, stored as the row indices and values of its nonzero entries.
SparseColumn = tuple[np.ndarray, np.ndarray]


def sigmoid(margin):
    """Convert log odds of any magnitude to a probability without overflow."""
    return (1 + np.tanh(margin / 2)) / 2


def fit_lasso(
    columns: Sequence[SparseColumn],
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: float | Sequence[float],
) -> tuple[float, list[float], np.ndarray]:
    """Fit the rows in `train_mask` by coordinate descent. Return the intercept, weights and log odds for all rows.

    `penalty` is either a scalar or one value per column. The intercept is not penalized.
    """
    num_positives = int((labels & train_mask).sum())
    if not num_positives:
        return -inf, [0.0] * len(columns), np.full(len(labels), -inf)
    penalties = [0.0, *np.broadcast_to(penalty, len(columns))]
    columns = [(np.arange(len(labels)), np.ones(len(labels))), *columns]
    weights = [log(num_positives / (train_mask.sum() - num_positives + 1))] + [0.0] * (
        len(columns) - 1
    )
    margins = np.full(len(labels), weights[0])
    for sweep in range(_MAX_SWEEPS):
        is_full_sweep = sweep % _SWEEPS_PER_ACTIVE_SET_UPDATE == 0
        largest_step = 0.0
        for index, (rows, values) in enumerate(columns):
            if not (is_full_sweep or weights[index]):
                continue
            probs = sigmoid(margins[rows])
            inputs = values * train_mask[rows]
            gradient = inputs @ (probs - labels[rows])
            hessian = inputs**2 @ (probs * (1 - probs)) + 1e-9
            unpenalized = weights[index] - gradient / hessian
            soft_thresholded = copysign(
                max(abs(unpenalized) - penalties[index] / hessian, 0.0), unpenalized
            )
            # Clip the Newton step, which overshoots when probabilities are near 0 or 1.
            step = float(min(max(soft_thresholded - weights[index], -1.0), 1.0))
            weights[index] += step
            margins[rows] += step * values
            largest_step = max(largest_step, abs(step))
        if is_full_sweep and largest_step < _TOLERANCE:
            break
    return weights[0], weights[1:], margins
