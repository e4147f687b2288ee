"""A branch-and-bound tree over sparse vectors that prunes most dot products with a probe (query vector).

Similar items share a subtree. Each subtree has two upper bounds on the dot product: one from its maximum value
per term (Turtle and Flood, 1995), and one from its centroid and radius (Ram and Gray, 2012).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 8
KMEANS_ITERATIONS = 3
MIN_SPLIT_FRACTION = 1 / 8


class SparseVectors(NamedTuple):
    """Vectors in CSR format, with row offsets in ``bounds``. All indices in ``columns`` are below ``width``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(self.size), np.diff(self.bounds))

    def take(self, indices: np.ndarray) -> SparseVectors:
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        offsets = np.append(0, np.cumsum(sizes))
        entries = np.repeat(self.bounds[indices] - offsets[:-1], sizes) + np.arange(
            offsets[-1]
        )
        return SparseVectors(
            offsets, self.columns[entries], self.values[entries], self.width
        )

    def narrowed(self) -> tuple[np.ndarray, SparseVectors]:
        """Return the column indices in use and the vectors reindexed to those columns."""
        is_used = np.bincount(self.columns) > 0
        terms = np.flatnonzero(is_used)
        return terms, self._replace(
            columns=(np.cumsum(is_used) - 1)[self.columns], width=len(terms)
        )

    def dense(self) -> np.ndarray:
        matrix = np.zeros((self.size, self.width))
        matrix[self.rows(), self.columns] = self.values
        return matrix

    def mean(self) -> np.ndarray:
        return np.bincount(self.columns, self.values, self.width) / self.size

    def dot(self, point: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows(), self.values * point[self.columns], self.size)

    def squared_distances(self, point: np.ndarray) -> np.ndarray:
        partial_sums = np.bincount(
            self.rows(),
            self.values * (self.values - 2 * point[self.columns]),
            self.size,
        )
        return partial_sums + point @ point


class Tree:
    """A subtree over the items indexed by ``members``. A node with at most ``leaf_items`` items is a leaf."""

    def __init__(
        self, items: SparseVectors, leaf_items: int, members: np.ndarray | None = None
    ):
        self.members = np.arange(items.size) if members is None else members
        self.children = []
        if len(self.members) <= leaf_items:
            return
        self.terms, vectors = items.take(self.members).narrowed()
        clusters = [np.arange(vectors.size)]
        while len(clusters) < FAN_OUT and len(clusters[-1]) > leaf_items:
            largest = clusters.pop()
            clusters = sorted(
                [
                    *clusters,
                    *(
                        largest[split]
                        for split in _bisect_vectors(vectors.take(largest))
                    ),
                ],
                key=len,
            )
        # Ties are broken by lowest item index, so visit those items first.
        clusters.sort(key=lambda cluster: cluster[0])
        self.children = [
            Tree(items, leaf_items, self.members[cluster]) for cluster in clusters
        ]
        self.outlines = np.zeros((2, len(clusters), vectors.width))
        self.radii = np.zeros(len(clusters))
        for i, cluster in enumerate(map(vectors.take, clusters)):
            np.maximum.at(self.outlines[0, i], cluster.columns, cluster.values)
            self.outlines[1, i] = centroid = cluster.mean()
            self.radii[i] = np.sqrt(
                max(cluster.squared_distances(centroid).max(), 0)
                + 1e-12 * (centroid @ centroid)
            )

    def leaves(self) -> Iterator[Tree]:
        if not self.children:
            yield self
        for child in self.children:
            yield from child.leaves()

    def nearest_leaves(
        self, probes: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, Tree]]:
        """Greedily route each dense probe in ``rows`` to a leaf, following the highest centroid dot product."""
        if not self.children:
            yield rows, self
            return
        best_children = self._products(probes, rows)[1].argmax(axis=1)
        for i in np.unique(best_children):
            yield from self.children[i].nearest_leaves(probes, rows[best_children == i])

    def open_leaves(
        self,
        probes: np.ndarray,
        rows: np.ndarray,
        should_visit: Callable[[np.ndarray, Tree, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[np.ndarray, Tree]]:
        """Yield ``(rows, leaf)`` pairs, pruning rows whose upper bounds fail ``should_visit`` at any level."""
        if not self.children:
            yield rows, self
            return
        for child, upper_bounds in zip(
            self.children, self._products(probes, rows)[0].T
        ):
            if len(active_rows := rows[should_visit(rows, child, upper_bounds)]):
                yield from child.open_leaves(probes, active_rows, should_visit)

    def _products(
        self, probes: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the dot product's upper bound and mean per probe and child. Probes must be non-negative."""
        projected = probes.take(rows, axis=0).take(self.terms, axis=1)
        term_max_products, centroid_products = projected @ self.outlines.mT
        norms = np.sqrt(np.einsum("ij,ij->i", projected, projected))
        return (
            np.minimum(
                term_max_products, centroid_products + np.outer(norms, self.radii)
            ),
            centroid_products,
        )


def _bisect_vectors(vectors: SparseVectors) -> tuple[np.ndarray, np.ndarray]:
    """Split by 2-means, seeded with two distant vectors. ``MIN_SPLIT_FRACTION`` sets the minimum cluster size."""
    centroid_a = vectors.take(
        vectors.squared_distances(vectors.mean()).argmax(keepdims=True)
    ).mean()
    centroid_b = vectors.take(
        vectors.squared_distances(centroid_a).argmax(keepdims=True)
    ).mean()
    min_size = max(int(vectors.size * MIN_SPLIT_FRACTION), 1)
    for _ in range(KMEANS_ITERATIONS):
        margins = (
            vectors.dot(centroid_a - centroid_b)
            - (centroid_a @ centroid_a - centroid_b @ centroid_b) / 2
        )
        split_index = (
            np.count_nonzero(margins < 0) if np.ptp(margins) else vectors.size // 2
        )
        split_index = np.clip(split_index, min_size, vectors.size - min_size)
        cluster_b, cluster_a = map(
            np.sort, np.split(np.argsort(margins, kind="stable"), [split_index])
        )
        centroid_b = vectors.take(cluster_b).mean()
        centroid_a = vectors.take(cluster_a).mean()
    return cluster_b, cluster_a
