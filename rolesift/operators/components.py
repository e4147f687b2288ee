"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each edge points from a ``node`` to an ``anchor`` with a lower id. Both steps preserve the components and
shorten long paths by a constant factor. Neither builds adjacency lists, so even a high-degree node with a
third of all edges does not cause skew.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from rolesift.operators.skew import lookup
from rolesift.runtime import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum id in its component as ``anchor``. The root nodes themselves are omitted."""
    links = _deduplicate_and_checkpoint(
        links.selectExpr(
            "greatest(node, anchor) AS node", "least(node, anchor) AS anchor"
        )
    )
    steps = cycle([_large_star, _small_star])
    while not _is_star_forest(links):
        links = _deduplicate_and_checkpoint(next(steps)(links))
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum anchor of its current anchor, if there is one."""
    joined = lookup(
        links,
        _get_min_anchors(links).toDF("anchor", "lowest"),
        "anchor",
        "node",
        "left",
    )
    return joined.select("node", coalesce("lowest", "anchor").alias("anchor"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its anchors to the minimum of those anchors."""
    min_anchors = _get_min_anchors(links)
    anchor_links = lookup(links, min_anchors, "node", "anchor").select(
        "anchor", "lowest"
    )
    return min_anchors.union(anchor_links).toDF("node", "anchor")


def _get_min_anchors(links: DataFrame) -> DataFrame:
    return checkpoint(links.groupBy("node").agg(F.min("anchor").alias("lowest")))


def _deduplicate_and_checkpoint(links: DataFrame) -> DataFrame:
    return checkpoint(links.filter("node != anchor").distinct())


def _is_star_forest(links: DataFrame) -> bool:
    """Check for convergence: every node has exactly one anchor, and no anchor has an anchor of its own."""
    endpoints = links.selectExpr(
        "stack(2, node, true, anchor, false) AS (id, is_node)"
    ).groupBy("id")
    return (
        endpoints.agg(expr("some(is_node) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
