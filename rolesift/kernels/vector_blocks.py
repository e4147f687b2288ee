"""Similarity search between two tiles of sparse vectors: indexed items and probes (query vectors).

Both sides are Arrow tables with ``term_ids`` and ``values``. Probes have an ``id`` and must be non-negative, and
items have a ``match_id``. Dot products are computed only for leaves of the item tree that cannot be pruned, and
are reduced locally, so that the task emits only the relevant pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from rolesift.kernels.ceiling_tree import SparseVectors, Tree
from rolesift.kernels.groups import UnionFind

LEAF_ITEMS = 32
BLOCK_CELLS = 1 << 22
TIE_DECIMALS = 9
# Bounds and dot products are summed in different orders, so scale bounds up to allow for floating-point error.
BOUND_SLACK = 1 + 1e-13

# When IDF weights are given, values are term counts and a product is the cosine similarity of the TF-IDF vectors.
Idf = Sequence[float] | None


class Tile:
    """Items sorted by ascending ``match_id`` and indexed by a search tree."""

    def __init__(self, items: pa.Table, idf: Idf = None, leaf_items: int | None = None):
        self.idf, items = idf, items.sort_by("match_id")
        self.vectors = _to_sparse_vectors(items, idf)
        self.items = items.drop_columns(["term_ids", "values"])
        self.tree = Tree(self.vectors, leaf_items or LEAF_ITEMS)

    def best_matches(
        self,
        probes: pa.Table,
        k: int,
        probe_columns: list[str],
        item_columns: list[str],
    ) -> pa.Table:
        """Return each probe's top ``k`` matches with a positive dot product.

        The result has the requested columns from both sides, ``product`` and ``ranking``. Products are compared
        to nine decimal places, and ties are broken by lowest ``match_id``.
        """
        vectors, inverse = _deduplicate_vectors(_to_sparse_vectors(probes, self.idf))
        products = np.zeros((vectors.size, k))
        matches = np.zeros((vectors.size, k), np.int64)
        for indices, block in self._blocks(vectors):
            products[indices], matches[indices] = self._best(block, k)
        row, rank = np.nonzero(products[inverse] > 0)
        result = {name: probes[name].take(row) for name in probe_columns}
        result |= {
            name: self.items[name].take(matches[inverse[row], rank])
            for name in item_columns
        }
        return pa.table(
            result
            | {
                "product": products[inverse[row], rank],
                "ranking": (rank + 1).astype(np.int32),
            }
        )

    def items_within_reach(self, probes: pa.Table) -> pa.Table:
        """Return the (``id``, ``match_id``) pairs whose dot product is positive and at least the probe's ``floor``."""
        thresholds = np.maximum(probes["floor"].to_numpy() - 10.0**-TIE_DECIMALS, 0)
        pairs = [np.empty((2, 0), np.int64)]
        for indices, block in self._blocks(_to_sparse_vectors(probes, self.idf)):
            pairs += [
                np.stack([indices[rows], items])
                for rows, items in self._above(block, thresholds[indices])
            ]
        row, column = np.hstack(pairs)
        return pa.table(
            {
                "id": probes["id"].take(row),
                "match_id": self.items["match_id"].take(column),
            }
        )

    def spanning_links(self, probes: pa.Table, threshold: float) -> pa.Table:
        """Return edges (``node``, ``anchor``) that span the connected components of the similarity graph.

        A probe and an item are connected if their dot product is at least ``threshold``. At most one edge is
        emitted per vector. A probe skips subtrees whose items are all in its component already.
        """
        vectors, inverse = _deduplicate_vectors(_to_sparse_vectors(probes, self.idf))
        components = UnionFind(len(self.items) + vectors.size)
        for indices, block in self._blocks(vectors):
            self._link(block, len(self.items) + indices, components, threshold)
        ids = np.append(self.items["match_id"].to_numpy(), probes["id"].to_numpy())
        roots = components.roots(
            np.append(self.tree.members, len(self.items) + inverse)
        )
        is_linked = (roots < len(self.items)) & (roots != np.arange(len(ids)))
        return pa.table({"node": ids[is_linked], "anchor": ids[roots[is_linked]]})

    def leaf_products(
        self, probes: np.ndarray, rows: np.ndarray, leaf: Tree
    ) -> np.ndarray:
        """Compute dot products between the selected rows of dense probes and the items in a leaf."""
        terms, items = self.vectors.take(leaf.members).narrowed()
        return probes.take(rows, axis=0).take(terms, axis=1) @ items.dense().T

    def _blocks(self, probes: SparseVectors) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        probes = probes._replace(width=max(probes.width, self.vectors.width))
        block_size = max(BLOCK_CELLS // probes.width, 1)
        for start in range(0, probes.size if self.vectors.size else 0, block_size):
            indices = np.arange(start, min(start + block_size, probes.size))
            yield indices, probes.take(indices).dense()

    def _best(self, probes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Find each probe's top ``k`` matches, searching its nearest leaf first to set a pruning threshold."""
        products = np.zeros((len(probes), k))
        matches = np.zeros((len(probes), k), np.int64)
        all_rows = np.arange(len(probes))
        initial_leaf_ids = np.zeros(len(probes), np.int64)

        def should_visit(
            rows: np.ndarray, subtree: Tree, upper_bounds: np.ndarray
        ) -> np.ndarray:
            bound = _ranking_scores(upper_bounds * BOUND_SLACK)
            cutoff = _ranking_scores(products[rows, -1])
            return (upper_bounds > 0) & (
                (bound > cutoff)
                | (bound == cutoff) & (subtree.members[0] < matches[rows, -1])
            )

        def update_top_k(rows: np.ndarray, leaf: Tree) -> None:
            block = self.leaf_products(probes, rows, leaf)
            # Filter first: ranking costs far more than multiplying, and most leaves do not improve the top k.
            can_improve = should_visit(rows, leaf, block.max(axis=1))
            rows, (columns, top_values) = rows[can_improve], _highest(
                block[can_improve], k
            )
            candidates = np.hstack([matches[rows], leaf.members[columns]])
            values = np.hstack([products[rows], top_values])
            top_k = np.lexsort((candidates, -_ranking_scores(values)))[:, :k]
            matches[rows], products[rows] = (
                np.take_along_axis(array, top_k, axis=1)
                for array in (candidates, values)
            )

        for rows, leaf in self.tree.nearest_leaves(probes, all_rows):
            initial_leaf_ids[rows] = leaf.members[0]
            update_top_k(rows, leaf)
        for rows, leaf in self.tree.open_leaves(probes, all_rows, should_visit):
            if len(unscored_rows := rows[initial_leaf_ids[rows] != leaf.members[0]]):
                update_top_k(unscored_rows, leaf)
        return products, matches

    def _above(
        self, probes: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        def should_visit(
            rows: np.ndarray, _: Tree, upper_bounds: np.ndarray
        ) -> np.ndarray:
            return upper_bounds * BOUND_SLACK > thresholds[rows]

        for rows, leaf in self.tree.open_leaves(
            probes, np.arange(len(probes)), should_visit
        ):
            row, column = np.nonzero(
                self.leaf_products(probes, rows, leaf) > thresholds[rows, None]
            )
            yield rows[row], leaf.members[column]

    def _link(
        self,
        probes: np.ndarray,
        probe_nodes: np.ndarray,
        components: UnionFind,
        threshold: float,
    ) -> None:
        def should_visit(
            rows: np.ndarray, subtree: Tree, upper_bounds: np.ndarray
        ) -> np.ndarray:
            roots = components.roots(subtree.members)
            is_connected = (components.roots(probe_nodes[rows]) == roots[0]) & (
                roots == roots[0]
            ).all()
            return (upper_bounds * BOUND_SLACK >= threshold) & ~is_connected

        for rows, leaf in self.tree.open_leaves(
            probes, np.arange(len(probes)), should_visit
        ):
            row, column = np.nonzero(
                self.leaf_products(probes, rows, leaf) >= threshold
            )
            components.link(probe_nodes[rows[row]], leaf.members[column])


def assign_cells(items: pa.Table, max_cell_size: int) -> pa.Table:
    """Cluster similar items into cells of at most ``max_cell_size`` and append the cell ID as ``cell``."""
    cells = np.zeros(len(items), np.int64)
    for cell_id, leaf in enumerate(
        Tree(_to_sparse_vectors(items, None), max_cell_size).leaves()
    ):
        cells[leaf.members] = cell_id
    return items.append_column("cell", pa.array(cells))


def _to_sparse_vectors(vectors: pa.Table, idf: Idf) -> SparseVectors:
    terms, values = (vectors[name].combine_chunks() for name in ("term_ids", "values"))
    columns = terms.flatten().to_numpy()
    offsets = np.append(0, np.cumsum(terms.value_lengths().to_numpy()))
    raw = SparseVectors(
        offsets,
        columns,
        values.flatten().to_numpy().astype(np.float64),
        int(columns.max(initial=0)) + 1,
    )
    if idf is None:
        return raw
    weights = raw.values * np.take(idf, columns)
    norms = np.sqrt(np.bincount(raw.rows(), weights**2))
    return raw._replace(values=weights / np.where(norms > 0, norms, 1)[raw.rows()])


def _deduplicate_vectors(vectors: SparseVectors) -> tuple[SparseVectors, np.ndarray]:
    """Return the distinct vectors and each input's index among them, so that duplicates are scored only once."""
    entries = np.split(
        np.column_stack([vectors.columns, vectors.values]), vectors.bounds[1:]
    )[:-1]
    index_by_key = {}
    inverse = np.array(
        [
            index_by_key.setdefault(vector.tobytes(), len(index_by_key))
            for vector in entries
        ],
        np.int64,
    )
    return vectors.take(np.unique(inverse, return_index=True)[1]), inverse


def _ranking_scores(products: np.ndarray) -> np.ndarray:
    """Round dot products for ranking. Non-positive products get a negative score."""
    return products.round(TIE_DECIMALS) - (products <= 0)


def _highest(block: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top ``k`` positive entries.

    Values are padded with 0, and ties are broken by lowest column index.
    """
    scores = _ranking_scores(block)
    rows = np.arange(len(block))
    columns = np.empty((len(block), k), np.int64)
    values = np.empty((len(block), k))
    for rank in range(k):
        best_columns = columns[:, rank] = scores.argmax(axis=1)
        values[:, rank] = np.where(
            scores[rows, best_columns] >= 0, block[rows, best_columns], 0
        )
        scores[rows, best_columns] = -1
    return columns, values
