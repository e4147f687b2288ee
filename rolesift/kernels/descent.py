"""Beam search over a tree of cluster leaders held entirely in a task's memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rolesift.kernels.term_sums import chunk_batches
from rolesift.kernels.vector_blocks import TIE_DECIMALS, Idf, Tile

CHUNK_BYTES = 16 << 20

# A level's leader items with their parent ``cell``, and the sampling threshold: items with a lower ``lot`` are leaders.
Level = tuple[pa.Table, float]


def descend(
    batches: Iterable[pa.RecordBatch],
    levels: Sequence[Level],
    beam: int,
    idf: Idf,
    leaf_items: int,
) -> Iterator[pa.RecordBatch]:
    """Replicate each vector to its top ``beam`` cells in the last level, overwriting its ``cell`` column.

    A vector with a ``lot`` (sampling value) stays in its own cell at levels where it is a leader.
    """
    level_tiles = [
        {cell: Tile(group, idf, leaf_items) for cell, group in _group_by_cell(leaders)}
        for leaders, _ in levels
    ]
    for chunk in chunk_batches(batches, CHUNK_BYTES // beam):
        frontier = chunk.combine_chunks().append_column(
            "row", pa.array(np.arange(len(chunk)))
        )
        for tiles, (_, leader_threshold) in zip(level_tiles, levels):
            frontier = _descend_level(frontier, tiles, beam, leader_threshold)
        yield from frontier.drop_columns("row").to_batches()


def _descend_level(
    frontier: pa.Table, tiles: dict[int, Tile], beam: int, leader_threshold: float
) -> pa.Table:
    indexed = frontier.append_column("visit", pa.array(np.arange(len(frontier))))
    searches = (
        (tiles[cell], probes)
        for cell, probes in _group_by_cell(indexed)
        if cell in tiles
    )
    matches = [
        tile.best_matches(probes, beam, ["row", "visit"], ["match_id"])
        for tile, probes in searches
    ]
    if not matches:
        return frontier[:0]
    row, frontier_index, leader, product = (
        column.to_numpy() for column in pa.concat_tables(matches).columns[:4]
    )
    order = np.lexsort((leader, -product.round(TIE_DECIMALS), row))
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(row[order], row[order]) < beam
    ]
    frontier, cell = frontier.take(frontier_index[top_indices]), pa.array(
        leader[top_indices], frontier["cell"].type
    )
    if "lot" in frontier.column_names:
        cell = pc.if_else(
            pc.less(frontier["lot"], leader_threshold).fill_null(False),
            frontier["id"],
            cell,
        )
    return frontier.set_column(frontier.column_names.index("cell"), "cell", cell)


def _group_by_cell(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    cells = table["cell"].to_numpy()
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return (
        (cell, table.take(indices))
        for cell, indices in zip(unique_cells.tolist(), np.split(order, starts[1:]))
    )
