"""L-BFGS optimization and logistic regression for small models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimise(objective: Objective, x0: np.ndarray, steps: int, tolerance: float = 1e-4):
    """Minimize an objective returning (value, gradient) by L-BFGS with backtracking line search."""
    x, history = x0, deque(maxlen=10)
    value, gradient = objective(x)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            new_value, new_gradient = objective(x + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            break
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        improvement = value - new_value
        x = x + step
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * abs(value):
            break
    return x


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, l2: float
):
    """Fit logistic regression weights with L2 regularization towards ``prior``.

    The first feature is the intercept. Any other feature with a negative weight is excluded and the
    model is refit.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        delta = weights - prior
        loss = (
            np.logaddexp(0, logits).sum() - logits @ labels + l2 / 2 * (delta @ delta)
        )
        return loss, features.T @ (sigmoid(logits) - labels) + l2 * delta

    weights = minimise(objective, prior, steps=100, tolerance=1e-8)
    active = np.r_[True, weights[1:] >= 0]
    return (
        weights
        if active.all()
        else fit_logistic(features * active, labels, prior * active, l2)
    )


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, float(np.abs(gradient).max()))
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append((step @ gradient) / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result = gradient * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result = result + (alpha - (grad_diff @ result) / (step @ grad_diff)) * step
    return result
