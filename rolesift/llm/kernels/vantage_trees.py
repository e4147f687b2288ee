"""Vantage-point trees (Yianilos, 1993) for finding all pairs of 64-bit fingerprints within a Hamming distance.

Each node partitions its points by Hamming distance from a vantage point. By the triangle inequality, two points
within ``reach`` of each other differ by at most ``reach`` in that distance. Extending the inner branch ``reach``
past the split radius therefore keeps every matching pair within one branch, so branches need no cross-comparison.

Over all 64 bits, distances concentrate around 32 and a four-bit overlap contains 38% of the points, so a single
tree would prune almost nothing. Instead, the bits are divided into bands, with one tree per band. A matching pair
differs by at most one bit in some band, and a one-bit overlap is cheap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rolesift.kernels.groups import UnionFind

ALL_BITS = (1 << 64) - 1
VANTAGE_TRIALS = 4
LEAF_POINTS = 384
PAIRS_PER_TILE = 1 << 18
# Maximum fraction of points in either branch. A split is worthwhile if less than this fraction of pairs remains.
MAX_REMAINING_PAIR_FRACTION = 0.9


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with ``reach`` as the maximum distance for a candidate pair."""

    mask: int
    reach: int


class Split(NamedTuple):
    """Split rule for one tree node. Fields may also be arrays, giving one node per point."""

    vantage: np.uint64
    mask: np.uint64
    inner_up_to: int
    outer_above: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks selecting the points in the inner and outer branches."""
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distances <= self.inner_up_to, distances > self.outer_above


def build_band_metrics(max_distance: int) -> list[HammingMetric]:
    """Build disjoint bit bands such that any pair within ``max_distance`` is within ``reach`` in at least one."""
    quotient, remainder = divmod(max_distance + 1, 2)
    thresholds = [1] * quotient + [0] * remainder
    bands = np.array_split(np.arange(64), len(thresholds))
    return [
        HammingMetric(sum(1 << int(bit) for bit in band), threshold)
        for band, threshold in zip(bands, thresholds)
    ]


def find_split(
    points: np.ndarray,
    band_metric: HammingMetric,
    max_distance: int,
    force: bool = False,
) -> Split | None:
    """Find the split with the fewest candidate pairs, falling back to all 64 bits if the band separates poorly."""
    num_points = len(points)
    vantages = points[
        np.arange(VANTAGE_TRIALS) * (num_points - 1) // (VANTAGE_TRIALS - 1)
    ]
    best_split = None
    best_cost = np.inf if force else MAX_REMAINING_PAIR_FRACTION
    for mask, overlap in (band_metric, HammingMetric(ALL_BITS, max_distance)):
        for vantage in vantages:
            distances = np.bitwise_count((points ^ vantage) & np.uint64(mask))
            cdf = np.cumsum(np.bincount(distances, minlength=65 + overlap)) / num_points
            inner, outer = cdf[overlap:], 1 - cdf[:65]
            costs = np.where(
                np.maximum(inner, outer) <= MAX_REMAINING_PAIR_FRACTION,
                inner**2 + outer**2,
                np.inf,
            )
            radius = int(costs.argmin())
            if costs[radius] < best_cost:
                best_split = Split(vantage, np.uint64(mask), radius + overlap, radius)
                best_cost = costs[radius]
        if best_cost < MAX_REMAINING_PAIR_FRACTION:
            break
    return best_split


class ShardForest:
    """Upper levels of the trees, built from a sample. Each leaf is a shard, and shards overlap at every boundary.

    The largest leaf is split while it has more than ``shard_points`` sample points. Above ``most_points``, it is
    split even if that adds comparisons. The forest is capped at ``most_nodes`` nodes.
    """

    def __init__(
        self,
        sample: np.ndarray,
        max_distance: int,
        shard_points: float,
        most_points: float,
        most_nodes: int,
    ):
        metrics = build_band_metrics(max_distance)
        tree_ids, splits = list(range(len(metrics))), {}
        leaf_heap = [(-len(sample), root, sample) for root in tree_ids]
        while (
            leaf_heap
            and -leaf_heap[0][0] > shard_points
            and len(tree_ids) + 2 <= most_nodes
        ):
            _, node, points = heapq.heappop(leaf_heap)
            if split := find_split(
                points, metrics[tree_ids[node]], max_distance, len(points) > most_points
            ):
                splits[node] = (len(tree_ids), split)
                for branch in split.branches(points):
                    heapq.heappush(
                        leaf_heap, (-int(branch.sum()), len(tree_ids), points[branch])
                    )
                    tree_ids.append(tree_ids[node])

        self.roots = len(metrics)
        self.trees = np.array(tree_ids, np.int32)
        self.first_children = np.zeros(len(tree_ids), np.int32)
        self.splits = np.zeros((len(Split._fields), len(tree_ids)), np.uint64)
        for node, (first_child, split) in splits.items():
            self.first_children[node], self.splits[:, node] = first_child, np.array(
                split, np.uint64
            )

    def route(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Route points through all trees level by level, yielding (tree ids, shard ids, points) at the leaves."""
        nodes = np.repeat(np.arange(self.roots, dtype=np.int32), len(points))
        points = np.tile(points, self.roots)
        while len(nodes):
            is_leaf = self.first_children[nodes] == 0
            if is_leaf.any():
                yield self.trees[nodes[is_leaf]], nodes[is_leaf], points[is_leaf]
            nodes, points = nodes[~is_leaf], points[~is_leaf]
            inner, outer = Split(*self.splits[:, nodes]).branches(points)
            children = self.first_children[nodes]
            nodes = np.concatenate([children[inner], children[outer] + 1])
            points = np.concatenate([points[inner], points[outer]])


def leaves(
    points: np.ndarray, band_metric: HammingMetric, max_distance: int
) -> Iterator[np.ndarray]:
    """Build a shard's subtree depth first and yield the point indices in each leaf."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        if len(indices) > LEAF_POINTS and (
            split := find_split(points[indices], band_metric, max_distance)
        ):
            stack += [indices[branch] for branch in split.branches(points[indices])]
        else:
            yield indices


def cluster_points(
    points: np.ndarray, band_metric: HammingMetric, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each point's connected component, using the matching pairs found in this shard.

    Pairs are merged with union-find one tile at a time, so a dense cluster never has all its pairs in memory.
    """
    union_find = UnionFind(len(points))
    for indices in leaves(points, band_metric, max_distance):
        leaf_points = points[indices]
        tile_rows = max(PAIRS_PER_TILE // len(indices), 1)
        for start in range(0, len(leaf_points), tile_rows):
            is_match = (
                np.bitwise_count(
                    leaf_points[start : start + tile_rows, None] ^ leaf_points[start:]
                )
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
            union_find.link(
                indices[start + left[left < right]],
                indices[start + right[left < right]],
            )
    return union_find.roots(np.arange(len(points)))
