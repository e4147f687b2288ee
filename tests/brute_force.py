"""Brute-force reference implementations that share no code with the library."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np


def best_segmentation(text: str, lexicon: dict[str, int]) -> list[str]:
    """Find the most likely segmentation of a short text by exhaustive search."""
    total = sum(lexicon.values()) or 1

    def iter_segmentations(units: list[str]):
        if not units:
            yield []
        for size in range(len(units), 0, -1):
            if size == 1 or "".join(units[:size]) in lexicon:
                yield from (
                    ["".join(units[:size]), *rest]
                    for rest in iter_segmentations(units[size:])
                )

    scored = [
        (sum(math.log(lexicon.get(token, 1) / total) for token in tokens), tokens)
        for tokens in iter_segmentations(re.findall(r"[A-Za-z0-9]+|.", text, re.DOTALL))
    ]
    best_score = max(score for score, _ in scored)
    return next(tokens for score, tokens in scored if score >= best_score - 1e-9)


def encode_binary_features(
    tokens: list[str] | None, keywords: list[str], num_features: int = 20
) -> list[int]:
    token_set = set(tokens or [])
    return [int(keyword in token_set) for keyword in keywords] + [0] * (
        num_features - len(keywords)
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def objective(
    features, labels, coefficients, intercept, reg_param=0.3, l1_ratio=0.01
) -> float:
    margins = features @ coefficients + intercept
    scaled = coefficients * features.std(axis=0, ddof=1)
    loss = np.mean(np.logaddexp(0, margins) - labels * margins)
    return loss + reg_param * (
        l1_ratio * abs(scaled).sum() + (1 - l1_ratio) / 2 * (scaled**2).sum()
    )


def minimize_objective(
    features, labels, reg_param=0.3, l1_ratio=0.01
) -> tuple[np.ndarray, float]:
    """Return the coefficients and intercept that minimize ``objective``, using proximal gradient descent."""
    mean = features.mean(axis=0)
    std = features.std(axis=0, ddof=1)
    std[std == 0] = np.inf
    scaled = (features - mean) / std
    step_size = 1 / (
        np.linalg.norm(np.column_stack([scaled, np.ones(len(labels))]), 2) ** 2
        / len(labels)
        / 4
        + reg_param
    )
    weights = np.zeros(features.shape[1])
    intercept = 0.0
    while True:
        error = sigmoid(scaled @ weights + intercept) - labels
        new_weights = weights - step_size * (
            error @ scaled / len(labels) + reg_param * (1 - l1_ratio) * weights
        )
        new_weights = np.sign(new_weights) * np.maximum(
            abs(new_weights) - step_size * reg_param * l1_ratio, 0
        )
        if abs(new_weights - weights).max(initial=0) + abs(error.mean()) < 1e-8:
            return weights / std, intercept - weights @ (mean / std)
        weights = new_weights
        intercept = intercept - step_size * error.mean()


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return the probability that a positive example scores higher than a negative one, counting ties as half."""
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def normalized_tfidf_matrix(
    token_lists: list[list[str]], idf: dict[str, float]
) -> np.ndarray:
    """Return one L2-normalized TF-IDF row per token list, leaving all-zero rows unchanged."""
    term_indices = {term: index for index, term in enumerate(idf)}
    matrix = np.zeros((len(token_lists), len(idf)))
    for row, tokens in enumerate(token_lists):
        for term, count in Counter(tokens).items():
            if term in idf:
                matrix[row, term_indices[term]] = count * idf[term]
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def min_component_ids(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the minimum ID in its connected component."""
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
