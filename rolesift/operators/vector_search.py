"""Exact similarity search over sparse vectors.

Probes (query vectors) and items both have ``id``, ``term_ids`` and ``values``. Probe values must be non-negative.
Items must be stored or checkpointed and have bigint ids.

Candidates are pruned using upper bounds. Items that fit the broadcast limit are indexed in a single
``ceiling_tree``. Larger inputs are clustered into cells, each bounded by the per-term maximum over its items.
A probe is then routed only to the cells whose upper bound is high enough, and searches a tree in each.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from rolesift.functions.values import deterministic_uniform
from rolesift.kernels.vector_blocks import Tile, assign_cells
from rolesift.operators.tiles import (
    VECTOR_COLUMNS,
    TopKSearch,
    TileReducer,
    reduce_with_bounded_items,
    reduce_with_broadcast_items,
    within_cells,
)
from rolesift.runtime import checkpoint, fits_broadcast

# Target cell size. Shuffling a copy of a probe to a cell costs about as much as searching this many items.
CELL_ITEMS = 2000
# Clustering runs on a sample in a single task; these set the per-cell and maximum total sample sizes.
SAMPLE_PER_CELL = 64
MAX_SAMPLE_SIZE = 100_000


def best_matches(
    probes: DataFrame, items: DataFrame, k: int, leaf_items: int | None = None
) -> DataFrame:
    """Return the top ``k`` items by positive dot product for each probe; ties go to the lower item id.

    ``leaf_items`` is the number of items scored in one batch without further pruning. It only affects performance.

    Returns:
        The probe's ``id``, the item's id as ``match_id``, any additional item columns, ``product`` and ``ranking``.
    """
    items = items.withColumnRenamed("id", "match_id")
    search = TopKSearch(k, leaf_items=leaf_items)
    if fits_broadcast(items):
        return search.of_shared(probes, items)

    items = _assign_cells(items)
    upper_bounds = _cell_upper_bounds(items)
    best_cells = TopKSearch(1, carry=VECTOR_COLUMNS).of_few(probes, upper_bounds)
    first_pass_probes = checkpoint(
        best_cells.select(*VECTOR_COLUMNS, col("match_id").alias("cell"))
    )
    first_pass_matches = checkpoint(search.in_cells(first_pass_probes, items))

    # The k-th best product in a probe's top-ranked cell is the lower bound used to prune the remaining cells.
    lower_bounds = first_pass_matches.filter(col("ranking") == k).select(
        "id", col("product").alias("floor")
    )
    bounded_probes = (
        first_pass_probes.withColumnRenamed("cell", "first_cell")
        .join(lower_bounds, "id", "left")
        .fillna({"floor": 0.0})
    )
    second_pass_probes = (
        _route_probes_to_cells(bounded_probes, upper_bounds)
        .filter("cell != first_cell")
        .select(*VECTOR_COLUMNS, "cell")
    )
    return search.best_of(
        first_pass_matches.union(search.in_cells(checkpoint(second_pass_probes), items))
    )


def spanning_links(probes: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    """Return sparse edges (``node``, ``anchor``) that preserve the connectivity of pairs with product >= ``threshold``."""
    items = items.withColumnRenamed("id", "match_id")
    reducer = TileReducer(
        partial(Tile.spanning_links, threshold=threshold), "node bigint, anchor bigint"
    )
    if fits_broadcast(items):
        return reduce_with_broadcast_items(probes, items, reducer)
    items = _assign_cells(items)
    routed_probes = _route_probes_to_cells(
        probes.withColumn("floor", lit(float(threshold))), _cell_upper_bounds(items)
    )
    return within_cells(checkpoint(routed_probes), items, reducer)


def _assign_cells(items: DataFrame) -> DataFrame:
    """Cluster a sample into similarly sized cells, then assign each item the ``cell`` of its nearest sampled item."""
    item_count = max(items.count(), 1)
    fraction = min(SAMPLE_PER_CELL / CELL_ITEMS, MAX_SAMPLE_SIZE / item_count, 1)
    cell_size = max(round(CELL_ITEMS * fraction), 1)
    sample = items.filter(deterministic_uniform(0, "cell", "match_id") < fraction)
    sample = sample.select("match_id", "term_ids", "values")
    schema = StructType([*sample.schema]).add("cell", "long")
    clustered_sample = sample.groupBy().applyInArrow(
        lambda table: assign_cells(table, cell_size), schema
    )

    clipped_values = transform("values", lambda value: greatest(value, lit(0)))
    item_probes = items.select("match_id", "term_ids", clipped_values).toDF(
        *VECTOR_COLUMNS
    )
    assignments = TopKSearch(1).of_few(
        item_probes, checkpoint(clustered_sample.withColumnRenamed("cell", "home"))
    )
    assignments = assignments.selectExpr("id AS match_id", "home AS cell")
    return checkpoint(items.join(assignments, "match_id", "left").fillna({"cell": -1}))


def _cell_upper_bounds(items: DataFrame) -> DataFrame:
    """Return a vector of per-term maximums for each cell, with the cell id as ``match_id``."""
    entries = items.select(
        "cell", inline(arrays_zip("term_ids", "values")).alias("term_id", "value")
    )
    max_values = (
        entries.filter(col("value") > 0)
        .groupBy("cell", "term_id")
        .agg(F.max("value").alias("value"))
    )
    cell_entries = max_values.groupBy("cell").agg(
        collect_list(struct("term_id", "value")).alias("entries")
    )
    return checkpoint(
        cell_entries.selectExpr(
            "cell AS match_id", "entries.term_id AS term_ids", "entries.value AS values"
        )
    )


def _route_probes_to_cells(probes: DataFrame, upper_bounds: DataFrame) -> DataFrame:
    """Replicate each probe to every ``cell`` whose dot product upper bound is at least the probe's ``floor``."""
    probes = checkpoint(probes)
    schema = StructType([probes.schema["id"], upper_bounds.schema["match_id"]])
    candidate_cells = reduce_with_bounded_items(
        probes, upper_bounds, TileReducer(Tile.items_within_reach, schema)
    )
    return candidate_cells.withColumnRenamed("match_id", "cell").join(probes, "id")
