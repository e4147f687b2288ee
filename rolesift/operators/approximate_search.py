"""Approximate nearest neighbour search between two large datasets, using cluster pruning (Chierichetti et al., 2007).

A random sample of items are cluster leaders, and every item is assigned to the cell of its nearest leader. The
leaders form a tree. Each probe (query vector) runs a beam search down the tree and is compared only with items in
the cells it reaches, so its cost is logarithmic in the number of items.

Levels whose leaders fit within the broadcast limit are traversed map-side. Only levels that exceed the limit
shuffle the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    size,
    when,
    xxhash64,
    zip_with,
)

from rolesift.functions.values import array_literal, deterministic_uniform
from rolesift.functions.vectors import l2_normalise
from rolesift.kernels.descent import Level, descend
from rolesift.operators.skew import top_k_per_group
from rolesift.operators.tiles import VECTOR_COLUMNS, TopKSearch
from rolesift.runtime import checkpoint, collect_if_small, materialize_to_parquet

# Each extra level reshuffles both sides, so let cells grow to this multiple of their target size before adding one.
CELL_GROWTH = 16
# Leaders are mutually dissimilar and items within a cell are all similar, so small leaves would prune nothing.
LEAF_ITEMS = 1024
LEADER_ROW_BYTES = 128


@dataclass(frozen=True)
class LeaderTreeConfig:
    """Parameters for building and searching the leader tree.

    Attributes:
        cell_items: the target number of items per cell on the last level.
        fan_out: the maximum average number of child leaders per cell.
        beam: the number of cells a probe visits per level. Higher values improve recall but cost more.
        seed: the random seed for sampling leaders.
    """

    cell_items: int = 250
    fan_out: int = 1024
    beam: int = 6
    seed: int = 42

    def level_sizes(self, items: int) -> list[float]:
        """Return the expected number of leaders per level, or an empty list if a probe would visit every cell."""
        num_cells = items / self.cell_items
        if num_cells <= self.beam:
            return []
        depth = max(1, math.ceil(math.log(num_cells / CELL_GROWTH, self.fan_out)))
        return [
            min(num_cells, self.fan_out**depth) ** (level / depth)
            for level in range(1, depth + 1)
        ]


def approximate_matches(
    probes: DataFrame,
    items: DataFrame,
    k: int,
    idf: Sequence[float],
    tree: LeaderTreeConfig = LeaderTreeConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest items for each probe.

    Both inputs have ``id``, ``term_ids`` and term counts as ``values``.

    Returns:
        The probe's ``id``, the item's id as ``match_id``, their exact TF-IDF cosine as ``product``, and ``ranking``.
    """
    downcast_ids = {
        "term_ids": col("term_ids").cast(
            "array<smallint>" if len(idf) <= 1 << 15 else "array<int>"
        )
    }
    probes = probes.withColumns(downcast_ids)
    items = items.withColumns(downcast_ids)
    probes = checkpoint(probes)
    items = _select_candidate_items(items, k, tree.seed)
    matches = checkpoint(_search_tree(probes, items, k, idf, tree))
    # A probe that shares no terms with any leader gets no matches. Fall back to the top-weighted items per term.
    unmatched = checkpoint(
        probes.filter(size("term_ids") > 0).join(
            matches.filter("ranking = 1"), "id", "left_anti"
        )
    )
    if unmatched.isEmpty():
        return matches
    return matches.union(
        TopKSearch(k, idf).of_few(
            unmatched, _top_items_per_term(items, unmatched, k, idf)
        )
    )


def _top_items_per_term(
    items: DataFrame, probes: DataFrame, k: int, idf: Sequence[float]
) -> DataFrame:
    """Return the top ``k`` items by normalised TF-IDF for each probe term. Vocabulary size bounds the result size."""
    probe_terms = probes.select(explode("term_ids").alias("term_id")).distinct()
    scores = zip_with(
        "term_ids",
        "values",
        lambda term_id, tf: tf * get(array_literal(idf, "double"), term_id),
    )
    weighted = items.withColumn("scores", scores).withColumn(
        "shares", l2_normalise("scores")
    )
    entries = weighted.select(
        "id", inline(arrays_zip("term_ids", "shares")).alias("term_id", "share")
    )
    top_entries = top_k_per_group(
        entries.join(broadcast(probe_terms), "term_id"),
        ["term_id"],
        [desc("share"), "id"],
        k,
    )
    return checkpoint(
        _as_matches(items.join(broadcast(top_entries.select("id")), "id", "left_semi"))
    )


def _search_tree(
    probes: DataFrame,
    items: DataFrame,
    k: int,
    idf: Sequence[float],
    tree: LeaderTreeConfig,
) -> DataFrame:
    num_items, num_distinct = items.agg(count("*"), count("lot")).first()

    sample_rates = [
        leader_count / num_distinct for leader_count in tree.level_sizes(num_items)
    ]
    root = lit(0).cast(items.schema["id"].dataType)

    broadcast_levels = []
    while sample_rates:
        leaders = _route_to_cells(
            items.filter(col("lot") < sample_rates[0]).withColumn("cell", root),
            broadcast_levels,
            1,
            idf,
        )
        if (
            collected := collect_if_small(_as_matches(leaders), LEADER_ROW_BYTES)
        ) is None:
            break
        sample_rate = sample_rates.pop(0)
        if len(collected):
            broadcast_levels.append((collected, sample_rate))

    search = TopKSearch.of_few
    make_searcher = partial(TopKSearch, leaf_items=LEAF_ITEMS)
    routed_probes = probes
    if broadcast_levels:
        routed_probes = checkpoint(
            _route_to_cells(
                probes.withColumn("cell", root), broadcast_levels, tree.beam, idf
            )
        )
        items = materialize_to_parquet(
            _route_to_cells(items.withColumn("cell", root), broadcast_levels, 1, idf)
        )
        search = TopKSearch.in_cells
    for sample_rate in sample_rates:
        is_leader = col("lot") < sample_rate
        leaders = checkpoint(_as_matches(items.filter(is_leader)))
        if leaders.isEmpty():
            continue
        # Each visited cell yields a full beam of candidates, so join the vector back only to the selected cells.
        selected_cells = search(
            make_searcher(tree.beam, idf), routed_probes, leaders
        ).select("id", col("match_id").alias("cell"))
        routed_probes = checkpoint(probes.join(selected_cells, "id"))
        # Assign each leader to its own cell so that every cell has a leader on the next level.
        assigned_cell = when(is_leader, col("id")).otherwise(col("match_id"))
        items = search(make_searcher(1, idf, [*VECTOR_COLUMNS, "lot"]), items, leaders)
        items = materialize_to_parquet(
            items.select(*VECTOR_COLUMNS, "lot", assigned_cell.alias("cell"))
        )
        search = TopKSearch.in_cells
    return search(make_searcher(k, idf), routed_probes, _as_matches(items))


def _route_to_cells(
    vectors: DataFrame, levels: list[Level], beam: int, idf: Sequence[float]
) -> DataFrame:
    """Route vectors from the root ``cell`` through ``levels`` to their ``beam`` nearest cells, without a shuffle."""
    if not levels:
        return vectors
    broadcast_levels = vectors.sparkSession.sparkContext.broadcast(levels)
    route_batches = partial(descend, beam=beam, idf=idf, leaf_items=LEAF_ITEMS)
    return vectors.mapInArrow(
        lambda batches: route_batches(batches, broadcast_levels.value),
        vectors.schema.toNullable(),
    )


def _select_candidate_items(items: DataFrame, k: int, seed: int) -> DataFrame:
    """Select the items an exact search could return. Each vector's first copy gets a random ``lot`` for leader sampling.

    Ties between identical vectors are broken by lowest id, so only the first ``k`` copies can appear in a probe's
    top ``k``. Dropping the rest does not affect the results and prevents heavily reposted items from skewing a cell.
    """
    # Sorting by a hash first is much faster than comparing arrays.
    fingerprinted = items.select(
        *VECTOR_COLUMNS, xxhash64("term_ids", "values").alias("fingerprint")
    )
    first_copies = top_k_per_group(
        fingerprinted, ["fingerprint", "term_ids", "values"], ["id"], k
    )
    sample_key = when(col("ranking") == 1, deterministic_uniform(seed, "leader", "id"))
    return materialize_to_parquet(
        first_copies.select(*VECTOR_COLUMNS, sample_key.alias("lot"))
    ).filter(size("term_ids") > 0)


def _as_matches(items: DataFrame) -> DataFrame:
    return items.drop("lot").withColumnRenamed("id", "match_id")
