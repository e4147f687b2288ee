"""Inverted file (IVF) search over unit vectors with adaptive dimension sampling (Gao and Long, 2023).

After a random rotation, the first d of D dimensions account for about d / D of any squared distance. A candidate is
scanned one block of dimensions at a time, and pruned once its partial distance rejects the hypothesis that it is
as close as the current k-th best. Candidates that pass every test are scored exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rolesift.llm.kernels.batches import offsets, concat_ranges, iter_key_runs

TILE_VALUES = 1 << 21
TILE_ROWS = 512
KMEANS_ITERATIONS = 10
# While more than this fraction of a tile's pairs remains, a dense matrix product is faster than gathering each pair.
DENSE_FRACTION_THRESHOLD = 0.1
# Allows for rounding error in single-precision distances, so that ties are never pruned.
ROUNDING_TOLERANCE = 1e-5
SHARD_PROBES_TYPE = pa.list_(
    pa.struct([("shard", pa.int32()), ("lists", pa.list_(pa.int32()))])
)


class Vectors:
    """Double-precision vectors and their norms. Scaling by powers of two is exact and prevents overflow."""

    def __init__(self, lists: pa.Array | pa.ChunkedArray, dimensions: int):
        flat = (
            lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        ).flatten()
        values = flat.to_numpy().astype(np.float64).reshape(-1, dimensions)
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values**2).sum(axis=1))

    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def cosines(
        self, rows: np.ndarray, other: Vectors, other_rows: np.ndarray
    ) -> np.ndarray:
        return (self.values[rows] * other.values[other_rows]).sum(axis=1) / (
            self.norms[rows] * other.norms[other_rows]
        )


class TopK:
    """The running top ``k`` candidates per query, ordered by descending score and then ascending id."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.ids = np.zeros((len(query_ids), k), np.int64)

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored (query row, candidate id) pairs into the top ``k``, excluding self-matches."""
        is_eligible = (ids != self.query_ids[query_rows]) & (
            scores >= self.scores[query_rows, -1]
        )
        affected_rows = np.unique(query_rows[is_eligible])
        query_rows = np.concatenate(
            [np.repeat(affected_rows, self.k), query_rows[is_eligible]]
        )
        ids = np.concatenate([self.ids[affected_rows].ravel(), ids[is_eligible]])
        scores = np.concatenate(
            [self.scores[affected_rows].ravel(), scores[is_eligible]]
        )
        order = np.lexsort((ids, -scores, query_rows))
        top = order[
            np.searchsorted(query_rows[order], affected_rows)[:, None]
            + np.arange(self.k)
        ]
        self.ids[affected_rows], self.scores[affected_rows] = ids[top], scores[top]

    def table(self) -> pa.Table:
        is_found = self.scores > -np.inf
        query_ids = np.broadcast_to(self.query_ids[:, None], is_found.shape)[is_found]
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self.ids[is_found],
                "score": self.scores[is_found],
            }
        )


@dataclass(frozen=True)
class IvfCentroids:
    """The centroids of the inverted lists."""

    centres: np.ndarray

    @classmethod
    def fit(cls, unit_vecs: np.ndarray, num_lists: int) -> IvfCentroids:
        """Fit spherical k-means on a shuffled sample, counting duplicate vectors only once."""
        unit_vecs = unit_vecs[
            np.sort(np.unique(_row_keys(unit_vecs), return_index=True)[1])
        ].astype(np.float32)
        model = cls(unit_vecs[:num_lists])
        columns = np.ascontiguousarray(unit_vecs.T)
        for _ in range(KMEANS_ITERATIONS):
            sums, assignments = 1e-3 * model.centres, model.nearest(unit_vecs)
            sums += np.stack(
                [np.bincount(assignments, column, len(sums)) for column in columns],
                axis=1,
            )
            model = cls(sums / np.linalg.norm(sums, axis=1, keepdims=True))
        return model

    def closeness(self, unit_vecs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield cosine similarities to all centroids, one tile of rows at a time."""
        step = max(TILE_VALUES // len(self.centres), 1)
        return (
            unit_vecs[i : i + step].astype(np.float32) @ self.centres.T
            for i in range(0, len(unit_vecs), step)
        )

    def nearest(self, unit_vecs: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [tile.argmax(axis=1) for tile in self.closeness(unit_vecs)]
        )

    def assign(self, vectors: pa.Array) -> pa.Array:
        """Assign each vector to the inverted list with the nearest centroid."""
        return pa.array(
            self.nearest(Vectors(vectors, self.centres.shape[1]).units()), pa.int32()
        )

    def orders(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Yield all list ids for each vector, ordered from nearest to farthest centroid."""
        for tile in self.closeness(Vectors(vectors, self.centres.shape[1]).units()):
            yield from np.argsort(-tile, axis=1, kind="stable")

    def visits(
        self,
        list_sizes: np.ndarray,
        shard_rows: int,
        probes: int,
        k: int,
        queries: pa.Array,
    ) -> pa.Array:
        """Return the shards each query is routed to and the lists to probe in each, nearest first.

        Lists are concatenated and split into equal-sized shards. A query scans more than ``probes`` lists
        if those contain too few rows.
        """
        bounds, routes = offsets(list_sizes), []
        first_shards = bounds[:-1] // shard_rows
        shard_counts = np.where(
            list_sizes > 0, (bounds[1:] - 1) // shard_rows - first_shards + 1, 0
        )
        for order in self.orders(queries):
            probed = order[
                : max(probes, np.searchsorted(np.cumsum(list_sizes[order]), k + 1) + 1)
            ]
            shards = concat_ranges(first_shards[probed], shard_counts[probed])
            lists_by_shard = defaultdict(list)
            for shard, list_id in zip(
                shards.tolist(), np.repeat(probed, shard_counts[probed]).tolist()
            ):
                lists_by_shard[shard].append(list_id)
            routes.append(list(lists_by_shard.items()))
        return pa.array(routes, SHARD_PROBES_TYPE)


class Scanner:
    """A shard scanner with a seeded rotation and per-block thresholds, as fractions of the squared distance bound.

    Each test prunes a true neighbour about as often as a standard normal variable exceeds ``caution * sqrt(2)``.
    """

    def __init__(
        self, dimensions: int, block_dimensions: int, caution: float, seed: int
    ):
        self.dimensions = dimensions
        self.rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((dimensions, dimensions))
        )
        self.cuts = np.arange(block_dimensions, dimensions, block_dimensions)
        dims_read = np.append(self.cuts, dimensions)
        self.limits = np.minimum(
            dims_read
            / dimensions
            * (1 + caution * np.sqrt(1 / dims_read - 1 / dimensions)) ** 2,
            1,
        )

    def blocks(self, vectors: Vectors) -> list[np.ndarray]:
        """Rotate the unit vectors and split them into contiguous column blocks."""
        rotated = vectors.units() @ self.rotation
        return [
            np.ascontiguousarray(block, np.float32)
            for block in np.split(rotated, self.cuts, axis=1)
        ]

    def scan(self, shard: pa.Table, shard_queries: pa.Table, k: int) -> pa.Table:
        """Return the top ``k`` neighbours in a shard for each query routed to it."""
        top_k = TopK(shard_queries["query_id"].to_numpy(), k)
        if not len(shard) or not len(shard_queries):
            return top_k.table()
        shard = self._first_copies(
            shard.sort_by([("list", "ascending"), ("vec_id", "ascending")]), k + 1
        )
        ids = shard["vec_id"].to_numpy()
        list_ids = shard["list"].to_numpy()
        candidates, queries = (
            Vectors(table["embedding"], self.dimensions)
            for table in (shard, shard_queries)
        )
        candidate_blocks = self.blocks(candidates)
        query_blocks = self.blocks(queries)

        for list_id, rows in self._turns(shard_queries["lists"].combine_chunks()):
            list_start, list_stop = np.searchsorted(list_ids, [list_id, list_id + 1])
            for start in range(list_start, list_stop, TILE_ROWS):
                tile, max_distances = (
                    slice(start, min(start + TILE_ROWS, list_stop)),
                    2 - 2 * top_k.scores[rows, -1],
                )
                query_tile = [block[rows] for block in query_blocks]
                candidate_tile = [block[tile] for block in candidate_blocks]
                if np.isfinite(max_distances).all():
                    left, right = self.survivors(
                        query_tile, candidate_tile, max_distances
                    )
                else:
                    left, right = _find_initial_candidates(
                        query_tile,
                        candidate_tile,
                        top_k.query_ids[rows, None] == ids[tile],
                        k,
                    )
                top_k.offer(
                    rows[left],
                    ids[start + right],
                    queries.cosines(rows[left], candidates, start + right),
                )
        return top_k.table()

    def survivors(
        self, queries: list, candidates: list, max_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs that pass every pruning test against their query's maximum squared distance."""
        limits = (np.outer(self.limits, max_distances) + ROUNDING_TOLERANCE).astype(
            np.float32
        )
        stages = zip(queries, candidates, limits)
        distances = 0
        passed = True
        for query_block, candidate_block, limit in stages:
            distances += _squared_distances(query_block, candidate_block)
            passed &= distances <= limit[:, None]
            if np.count_nonzero(passed) <= DENSE_FRACTION_THRESHOLD * passed.size:
                break
        pairs = np.flatnonzero(passed)
        (left, right), distances = np.divmod(pairs, passed.shape[1]), distances.take(
            pairs
        )
        for query_block, candidate_block, limit in stages:
            diffs = query_block.take(left, axis=0) - candidate_block.take(right, axis=0)
            distances += np.einsum("ij,ij->i", diffs, diffs)
            remaining = np.flatnonzero(distances <= limit[left])
            left = left[remaining]
            right = right[remaining]
            distances = distances[remaining]
        return left, right

    def _first_copies(self, shard: pa.Table, max_ids: int) -> pa.Table:
        """Keep rows with the ``max_ids`` lowest ids per distinct vector. Tie-breaking would always exclude the rest."""
        values = Vectors(shard["embedding"], self.dimensions).values
        _, group_ids = np.unique(_row_keys(values), return_inverse=True)
        order = np.argsort(group_ids, kind="stable")
        group_ids = group_ids[order]
        ids = shard["vec_id"].to_numpy()[order]
        id_ranks = np.cumsum(np.append(False, ids[1:] != ids[:-1]))
        return shard.take(
            np.sort(
                order[
                    id_ranks - id_ranks[np.searchsorted(group_ids, group_ids)] < max_ids
                ]
            )
        )

    def _turns(self, probed_lists: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield list ids with tiles of query rows. Each query's nearest list comes first, to tighten its bound."""
        list_ids = probed_lists.flatten().to_numpy()
        rows = probed_lists.value_parent_indices().to_numpy()
        sort_keys = (np.diff(rows, prepend=-1) == 0).astype(np.int64) << 32 | list_ids
        order = np.argsort(sort_keys, kind="stable")
        tile_size = max(TILE_VALUES // (TILE_ROWS * self.dimensions), 1)
        for run_start, run_stop in iter_key_runs(sort_keys[order]):
            for start in range(run_start, run_stop, tile_size):
                yield list_ids[order[run_start]], rows[
                    order[start : min(start + tile_size, run_stop)]
                ]


def compare_all(
    batches: Iterator[pa.RecordBatch], probes: pa.Table, dimensions: int, k: int
):
    """Yield a partition's exact top ``k`` neighbours by brute force for the small query set ``probes``."""
    queries = Vectors(probes["embedding"], dimensions)
    top_k = TopK(probes["vec_id"].to_numpy(), k)
    for batch in batches:
        candidates = Vectors(batch["embedding"], dimensions)
        cosines = queries.units() @ candidates.units().T
        kth = max(len(batch) - k - 1, 0)
        for row, mask in enumerate(
            cosines >= np.partition(cosines, kth, axis=1)[:, kth, None] - 1e-12
        ):
            right = np.flatnonzero(mask)
            left = np.full(len(right), row)
            top_k.offer(
                left,
                batch["vec_id"].to_numpy()[right],
                queries.cosines(left, candidates, right),
            )
    yield from top_k.table().to_batches()


def _find_initial_candidates(
    queries: list, candidates: list, is_self: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest candidates in a tile, including ties, to initialise the pruning bound."""
    distances = np.where(
        is_self, np.inf, _squared_distances(np.hstack(queries), np.hstack(candidates))
    )
    kth = min(k, distances.shape[1]) - 1
    return np.nonzero(
        distances
        <= np.partition(distances, kth, axis=1)[:, kth, None] + ROUNDING_TOLERANCE
    )


def _squared_distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    distances = -2 * queries @ candidates.T
    distances += np.einsum("ij,ij->i", queries, queries)[:, None]
    distances += np.einsum("ij,ij->i", candidates, candidates)
    return distances


def _row_keys(values: np.ndarray) -> np.ndarray:
    """View each row as a single binary key, which sorts much faster than comparing element by element."""
    return values.view(f"V{values[0].nbytes}").ravel()
