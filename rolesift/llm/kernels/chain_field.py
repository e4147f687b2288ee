"""A linear-chain conditional random field (Lafferty et al., 2001) with the tags clean and toxic.

Sequences are concatenated into flat arrays, and ``is_start`` marks the first token of each. With two tags, a
forward-backward message is a single number: the odds of toxic versus clean.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rolesift.llm.kernels.fitting import minimise_lbfgs

# Probabilities already saturate in double precision beyond this score.
MAX_SCORE = 60
CONVERGENCE_TOLERANCE = 1e-10


class Transitions(NamedTuple):
    """The odds of each tag transition, relative to clean-to-clean."""

    enter: float
    leave: float
    stay: float


def forward_backward(
    scores: np.ndarray, is_start: np.ndarray, transitions: Transitions
) -> tuple[np.ndarray, ...]:
    """Return each token's forward and backward odds (both including the token) and its marginal toxic probability."""
    odds = np.exp(np.clip(scores, -MAX_SCORE, MAX_SCORE), dtype=np.float64)
    forward = _forward_pass(odds, is_start, transitions)
    transposed = Transitions(transitions.leave, transitions.enter, transitions.stay)
    backward = _forward_pass(odds[::-1], np.roll(is_start, -1)[::-1], transposed)[::-1]
    marginal_odds = forward * backward / odds
    return forward, backward, marginal_odds / (1 + marginal_odds)


def log_loss(
    scores, is_start, transition_scores, tags, weights
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``tags`` and its gradients with respect to token and transition scores.

    ``weights`` assigns each token the weight of its sequence.
    """
    scores, transition_scores = (
        np.clip(values, -MAX_SCORE, MAX_SCORE) for values in (scores, transition_scores)
    )
    transitions = Transitions(*np.exp(transition_scores))
    forward, backward, marginals = forward_backward(scores, is_start, transitions)
    curr = np.flatnonzero(~is_start)
    prev = curr - 1
    expected = (
        np.stack([backward[curr], forward[prev], forward[prev] * backward[curr]])
        * np.c_[list(transitions)]
    )
    expected = expected @ (weights[curr] / (1 + expected.sum(axis=0)))
    observed = np.bincount(2 * tags[prev] + tags[curr], weights[curr], minlength=4)[1:]
    log_partition = weights @ np.log1p(
        forward * np.where(np.roll(is_start, -1), 1, transitions.leave)
    )
    loss = log_partition - (weights * tags) @ scores - observed @ transition_scores
    return loss, weights * (marginals - tags), expected - observed


def fit(
    features, is_start, tags, weights, l2_penalty: float, steps: int
) -> tuple[np.ndarray, float, Transitions]:
    """Fit the feature weights, bias and transitions. ``features`` has one column of feature indices per token."""
    num_features = int(features.max()) + 1
    # Diagonal preconditioning makes rare and common features converge at similar rates.
    curvature = np.where(tags, 0.1, 0.001 * weights)
    feature_curvature = sum(
        np.bincount(row, curvature, minlength=num_features) for row in features
    )
    scales = 1 / np.sqrt(
        np.concatenate([feature_curvature, np.full(4, curvature.sum())]) + l2_penalty
    )

    def objective(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
        params = scaled_params * scales
        scores = sum(params[row] for row in features) + params[num_features]
        loss, token_grad, transition_grad = log_loss(
            scores, is_start, params[-3:], tags, weights
        )
        feature_grad = sum(
            np.bincount(row, token_grad, minlength=num_features) for row in features
        )
        l2_grad = l2_penalty * params
        l2_grad[num_features] = 0
        return (
            loss + l2_grad @ params / 2,
            (
                np.concatenate([feature_grad, [token_grad.sum()], transition_grad])
                + l2_grad
            )
            * scales,
        )

    initial_params = np.zeros(num_features + 4)
    initial_params[num_features] = np.log(
        (weights @ tags + 1) / (weights @ (1 - tags) + 1)
    )
    params = minimise_lbfgs(objective, initial_params / scales, steps) * scales
    return (
        params[:num_features],
        params[num_features],
        Transitions(*np.exp(params[-3:])),
    )


def _forward_pass(
    odds: np.ndarray, is_start: np.ndarray, transitions: Transitions
) -> np.ndarray:
    """Solve the forward recurrence for all tokens at once, recomputing only those whose predecessor changed."""

    def compute_message(prev_odds: np.ndarray) -> np.ndarray:
        return (transitions.enter + prev_odds * transitions.stay) / (
            1 + prev_odds * transitions.leave
        )

    has_next = ~np.roll(is_start, -1)
    result = odds
    for _ in range(3):
        previous = result
        result = odds * np.where(is_start, 1, compute_message(np.roll(result, 1)))
    changed = np.flatnonzero(np.abs(result - previous) > CONVERGENCE_TOLERANCE * result)
    while len(changed := changed[has_next[changed]] + 1):
        previous = result[changed]
        result[changed] = odds[changed] * compute_message(result[changed - 1])
        changed = changed[
            np.abs(result[changed] - previous) > CONVERGENCE_TOLERANCE * previous
        ]
    return result
