"""Naive reference implementations of the corpus operators. They share no code with the operators under test."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from tests import brute_force


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_distance: int = 4) -> list[int]:
    """Return the smallest list index in each fingerprint's connected component."""
    points = np.array(fingerprints, np.uint64)
    adjacency = (
        np.flatnonzero(np.bitwise_count(points ^ point) <= max_distance)
        for point in points
    )
    component_ids = brute_force.min_component_ids(
        [(a, b) for a, neighbours in enumerate(adjacency) for b in neighbours]
    )
    return [int(component_ids[i]) for i in range(len(fingerprints))]


def cosines(matrix: np.ndarray) -> np.ndarray:
    """Return pairwise cosine similarities between rows, with the diagonal offset to exclude self-matches."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(matrix))


def validate_and_compute_recall(
    rows: list, exact_scores: np.ndarray, query_ids: range
) -> float:
    """Validate the ranks, ordering and scores of search results, and return recall@5."""
    rows = sorted(rows)
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert [row.score for row in rows] == pytest.approx(
        [exact_scores[row.query_id, row.vec_id] for row in rows], abs=1e-12
    )
    ground_truth = {
        (query_id, int(vec_id))
        for query_id in query_ids
        for vec_id in np.argsort(-exact_scores[query_id].round(12), kind="stable")[:5]
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )
