"""Vectorised union-find for computing connected components within a task."""

from __future__ import annotations

import numpy as np


class UnionFind:
    """Disjoint sets of nodes indexed from 0. Each set's root is its lowest index."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of nodes."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left, right = (
                np.minimum(left, right)[is_disjoint],
                np.maximum(left, right)[is_disjoint],
            )
            np.minimum.at(self._parents, right, left)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return the root of each node's set, applying path compression."""
        roots = self._parents[nodes]
        while not np.array_equal(parents := self._parents[roots], roots):
            self._parents[nodes] = roots = parents
        return roots
