"""Numerical optimization helpers for fitting small models to bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10


def minimize(
    objective: Objective, initial_params: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search.

    ``objective`` must return the loss and its gradient for the given parameters.
    """
    params = initial_params
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
            if np.abs(step).max() < 1e-10:
                return params
        grad_delta = trial[1] - gradient
        if _dot(step, grad_delta) > 0:
            history.append((step, grad_delta))
        improvement = loss - trial[0]
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-6 * abs(loss):
            break
    return params


def log_sum_exp(values: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-sum-exp along the last axis."""
    max_values = values.max(axis=-1)
    return max_values + np.log(np.exp(values - max_values[..., None]).sum(axis=-1))


def log_softmax(values: np.ndarray) -> np.ndarray:
    """Convert logits to log probabilities along the last axis."""
    return values - log_sum_exp(values)[..., None]


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.sqrt(_dot(gradient, gradient)), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _dot(grad_delta, direction) / _dot(step, grad_delta)
        ) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    return float((a * b).sum())
