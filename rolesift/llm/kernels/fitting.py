"""Optimisation of smooth loss functions over a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

LBFGS_HISTORY_SIZE = 6
TOLERANCE = 1e-6


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``loss_fn`` must return the loss and its gradient."""
    x, (loss, gradient) = x0, loss_fn(x0)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        step = -_lbfgs_direction(gradient, history)
        new_loss, new_gradient = loss_fn(x + step)
        while (
            new_loss > loss + 1e-4 * (gradient @ step)
            and np.abs(step).max() > TOLERANCE
        ):
            step /= 2
            new_loss, new_gradient = loss_fn(x + step)
        grad_delta = new_gradient - gradient
        improvement = loss - new_loss
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= TOLERANCE * max(abs(loss), 1):
            break
    return x


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    l2_penalty: np.ndarray | float,
):
    """Fit a weighted, L2-regularised logistic regression without an intercept and return its coefficients."""

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        l2_gradient = l2_penalty * coefficients
        loss = (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + l2_gradient @ coefficients / 2
        )
        return loss, (weights * (sigmoid(logits) - labels)) @ features + l2_gradient

    return minimise_lbfgs(loss_and_gradient, np.zeros(features.shape[1]), steps=300)


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
