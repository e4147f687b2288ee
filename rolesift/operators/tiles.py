"""Co-locate sparse vectors so that tasks can compare and reduce them without materialising all pairs.

Probes (``id``, ``term_ids``, ``values``) are query vectors matched against items (``match_id``, ``term_ids``,
``values``). Items are broadcast if they fit the broadcast limit. Otherwise both sides are cogrouped by ``cell``,
and each cell is split into tiles small enough for one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from rolesift.functions.values import descending_score_key
from rolesift.kernels.vector_blocks import Idf, Tile
from rolesift.operators.skew import lookup, top_k_per_group
from rolesift.runtime import checkpoint, fits_broadcast

VECTOR_COLUMNS = ["id", "term_ids", "values"]
TILE_ROWS = 20_000


class TileReducer(NamedTuple):
    """A reduce function over an item tile and a probe tile, with its output schema and item index builder."""

    function: Callable[[Tile, pa.Table], pa.Table]
    schema: StructType | str
    index: Callable[[pa.Table], Tile] = Tile


def reduce_with_broadcast_items(
    probes: DataFrame, items: DataFrame, reducer: TileReducer
) -> DataFrame:
    """Reduce each batch of probes against all items. The caller must check that the items fit the broadcast limit."""
    item_index = reducer.index(items.toArrow())
    reduce = reducer.function

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from reduce(item_index, pa.table(batch)).combine_chunks().to_batches()

    return probes.mapInArrow(reduce_batches, reducer.schema)


def within_cells(
    probes: DataFrame, items: DataFrame, reducer: TileReducer
) -> DataFrame:
    """Reduce checkpointed probes against the checkpointed items of the same ``cell``, tile by tile.

    A probe may have rows in several cells, and produces results for every item tile in those cells.
    """

    def count_tiles(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / TILE_ROWS).alias(output_col))

    tile_counts = checkpoint(
        count_tiles(probes, "probe_tile").join(count_tiles(items, "item_tile"), "cell")
    )

    def group_by_tile(
        df: DataFrame, key: str, tile_col: str, other_tile_col: str
    ) -> GroupedData:
        """Hash each row into one tile on its own side, and replicate it for each tile on the other side."""
        assigned = lookup(df, tile_counts, "cell", key).withColumn(
            tile_col, pmod(xxhash64(key), tile_col)
        )
        replicated = assigned.withColumn(
            other_tile_col, explode(sequence(lit(0), col(other_tile_col) - 1))
        )
        # toDF assigns new attribute ids, which avoids an ambiguous cogroup when both sides come from one table.
        return replicated.toDF(*replicated.columns).groupBy(
            "cell", "probe_tile", "item_tile"
        )

    reduce = reducer.function
    build_index = reducer.index
    tiles = group_by_tile(probes, "id", "probe_tile", "item_tile").cogroup(
        group_by_tile(items, "match_id", "item_tile", "probe_tile")
    )
    return tiles.applyInArrow(
        lambda probe_tile, item_tile: reduce(build_index(item_tile), probe_tile),
        reducer.schema,
    )


def reduce_with_bounded_items(
    probes: DataFrame, items: DataFrame, reducer: TileReducer
) -> DataFrame:
    """Reduce probes against a bounded number of checkpointed items, which may still be too wide to broadcast."""
    if fits_broadcast(items):
        return reduce_with_broadcast_items(probes, items, reducer)
    return within_cells(
        _assign_single_cell(probes), _assign_single_cell(items), reducer
    )


def _assign_single_cell(vectors: DataFrame) -> DataFrame:
    return checkpoint(vectors.withColumn("cell", lit(0)))


class TopKSearch(NamedTuple):
    """A search for each probe's ``k`` items with the highest positive dot product; the lower ``match_id`` wins ties.

    Each result has the probe's ``carry`` columns, the item's columns other than its vector and cell, ``product``
    and ``ranking``. With ``idf``, values are term counts and products are cosine similarities of TF-IDF vectors.
    """

    k: int
    idf: Idf = None
    carry: Sequence[str] = ("id",)
    leaf_items: int | None = None

    def of_shared(self, probes: DataFrame, items: DataFrame) -> DataFrame:
        """Search items that fit the broadcast limit, using ``reduce_with_broadcast_items``."""
        return reduce_with_broadcast_items(probes, items, self._reducer(probes, items))

    def in_cells(self, probes: DataFrame, items: DataFrame) -> DataFrame:
        """Search using ``within_cells``, and keep each probe's top ``k`` matches across all tiles."""
        return self.best_of(within_cells(probes, items, self._reducer(probes, items)))

    def of_few(self, probes: DataFrame, items: DataFrame) -> DataFrame:
        """Search a bounded number of items, choosing the strategy as in ``reduce_with_bounded_items``."""
        if fits_broadcast(items):
            return self.of_shared(probes, items)
        return self.in_cells(_assign_single_cell(probes), _assign_single_cell(items))

    def best_of(self, matches: DataFrame) -> DataFrame:
        """Merge the results of searches over disjoint items into each probe's top ``k``."""
        return top_k_per_group(
            matches, ["id"], [descending_score_key("product"), "match_id"], self.k
        )

    def _reducer(self, probes: DataFrame, items: DataFrame) -> TileReducer:
        probe_schema = probes.select(*self.carry).schema
        item_schema = items.drop("term_ids", "values", "cell").schema
        reduce = partial(
            Tile.best_matches,
            k=self.k,
            probe_columns=probe_schema.names,
            item_columns=item_schema.names,
        )
        schema = (
            StructType([*probe_schema, *item_schema])
            .add("product", "double")
            .add("ranking", "integer")
        )
        return TileReducer(
            reduce, schema, partial(Tile, idf=self.idf, leaf_items=self.leaf_items)
        )
