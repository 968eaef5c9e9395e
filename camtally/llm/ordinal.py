"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 200
_HISTORY_SIZE = 10
_RELATIVE_TOLERANCE = 1e-8


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    n_columns: int


def fit_cumulative_logit(
    features: SparseMatrix, ranks: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds of ``P(rank > k) = sigmoid(x @ weights - thresholds[k])``.

    ``ranks`` must contain every integer from 0 to its maximum. All thresholds share one weight
    vector, regularized by ``l2_penalty``. They are parameterized as the first threshold and the
    logarithms of the gaps between them, so they are always increasing.
    """
    row, column, value, n_weights = features
    n_thresholds = int(ranks.max(initial=0))
    if n_thresholds == 0:
        return np.zeros(n_weights), np.zeros(0)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = np.exp(params[n_weights + 1 :])
        return params[:n_weights], np.cumsum([params[n_weights], *gaps])

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        score = np.bincount(row, value * weights[column], len(ranks))
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        # For numerical stability, use the identity
        # sigmoid(a) - sigmoid(b) = sigmoid(a) * sigmoid(-b) * (1 - exp(b - a)).
        upper_loss = np.logaddexp(0, score - cutpoints[ranks + 1])
        lower_loss = np.logaddexp(0, cutpoints[ranks] - score)
        gaps = np.diff(thresholds)
        interior_counts = np.bincount(ranks)[1:-1]
        loss = (
            upper_loss.sum()
            + lower_loss.sum()
            - interior_counts @ np.log(-np.expm1(-gaps))
        )

        p_above = -np.expm1(-upper_loss)
        p_below = -np.expm1(-lower_loss)
        threshold_grad = (
            np.bincount(ranks, p_below)[1:] - np.bincount(ranks, p_above)[:-1]
        )
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1]
        increment_grad[1:] = (
            increment_grad[1:] - interior_counts / np.expm1(gaps)
        ) * gaps
        weight_grad = (
            np.bincount(column, value * (p_above - p_below)[row], n_weights)
            + l2_penalty * weights
        )
        return loss + l2_penalty / 2 * weights @ weights, np.concatenate(
            [weight_grad, increment_grad]
        )

    with np.errstate(all="ignore"):
        return unpack_params(
            _minimize(loss_and_grad, np.zeros(n_weights + n_thresholds))
        )


def _minimize(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize the loss using L-BFGS with a backtracking line search."""
    loss, grad = loss_and_grad(params)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(grad, history)
        while True:
            new_loss, new_grad = loss_and_grad(params + step)
            if new_loss <= loss + 1e-4 * grad @ step:
                break
            step /= 2
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        params = params + step
        improvement = loss - new_loss
        loss = new_loss
        grad = new_grad
        if improvement <= _RELATIVE_TOLERANCE * loss:
            break
    return params


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / max(1.0, np.linalg.norm(grad))
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ grad / (step @ grad_diff))
        grad = grad - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    grad = grad * (step @ grad_diff / (grad_diff @ grad_diff))
    for step, grad_diff in history:
        grad = grad + (alphas.pop() - grad_diff @ grad / (step @ grad_diff)) * step
    return grad
