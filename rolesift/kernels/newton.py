"""Fit a small logistic regression from pattern counts, so that thousands can be trained in parallel tasks."""

from __future__ import annotations

import numpy as np

STEP_TOLERANCE = 1e-7
SWEEP_TOLERANCE = 1e-3
MAX_SWEEPS = 200
MIN_CURVATURE = 1e-12


def fit_logistic(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    reg_param: float,
    l1_ratio: float,
    max_iterations: int,
) -> tuple[np.ndarray, float, list[float]]:
    """Minimise the objective of ``settings.Training`` and return the coefficients, intercept and objective history.

    Row i of ``features`` represents ``totals[i]`` examples, of which ``positives[i]`` have label 1. Both
    classes must be present. Uses the proximal Newton method (Friedman, Hastie and Tibshirani, 2010).
    """
    # Fix the summation order so that the result is deterministic regardless of row order after a shuffle.
    order = np.lexsort([totals, *features.T])
    features = features[order]
    positives = positives[order]
    totals = totals[order]
    n = totals.sum()
    row_weights = totals / n
    positive_weights = positives / n

    # Column 0 is the unpenalised intercept. The others are the standardised non-constant features.
    has_variance = np.ptp(features, axis=0) > 0
    mean = row_weights @ features
    design = np.column_stack(
        [np.ones(len(features)), features[:, has_variance] - mean[has_variance]]
    )
    std = np.sqrt(totals @ design[:, 1:] ** 2 / (n - 1))
    design[:, 1:] /= std
    penalties = reg_param * (np.arange(design.shape[1]) > 0)
    l1 = penalties * l1_ratio
    l2 = penalties * (1 - l1_ratio)

    def objective(beta: np.ndarray) -> float:
        margins = design @ beta
        return (
            row_weights @ np.logaddexp(0, margins)
            - positive_weights @ margins
            + l1 @ abs(beta)
            + l2 @ beta**2 / 2
        )

    beta = np.zeros(design.shape[1])
    beta[0] = np.log(positives.sum() / (n - positives.sum()))
    history = [float(objective(beta))]
    for _ in range(max_iterations):
        probability = (1 + np.tanh(design @ beta / 2)) / 2
        gradient = (row_weights * probability - positive_weights) @ design + l2 * beta
        hessian = (
            design.T * (row_weights * probability * (1 - probability))
        ) @ design + np.diag(l2 + MIN_CURVATURE)
        step = _minimise_quadratic(beta, gradient, hessian, l1) - beta
        while (loss := objective(beta + step)) > history[-1] and abs(
            step
        ).max() > STEP_TOLERANCE:
            step /= 2
        if abs(step).max() <= STEP_TOLERANCE:
            break
        beta += step
        history.append(float(loss))

    coefficients = np.zeros(features.shape[1])
    coefficients[has_variance] = beta[1:] / std
    return coefficients, float(beta[0] - coefficients @ mean), history


def _minimise_quadratic(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise the L1-penalised quadratic approximation around ``start`` by coordinate descent."""
    beta = start.copy()
    current_gradient = gradient.copy()
    for _ in range(MAX_SWEEPS):
        previous_beta = beta.copy()
        for i, row in enumerate(hessian):
            rho = beta[i] * row[i] - current_gradient[i]
            updated = (rho - min(max(rho, -l1[i]), l1[i])) / row[i]
            current_gradient += row * (updated - beta[i])
            beta[i] = updated
        if abs(beta - previous_beta).max() <= SWEEP_TOLERANCE * abs(beta - start).max():
            break
    return beta
