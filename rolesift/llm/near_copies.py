"""Near-duplicate detection with SimHash fingerprints and vantage-point trees.

Fingerprints are deduplicated first, so a text with a million copies becomes one point. The upper tree levels, built
from a sample, partition the points into overlapping shards. Each shard builds its subtree, compares the points in
each leaf, and emits one edge per matched point instead of every pair. The sample only affects shard balance: every
pair within the distance threshold is found regardless of which points are sampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, xxhash64

from rolesift.llm.frames import skew_join_groups, sample_rows
from rolesift.llm.kernels.batches import make_arrow_udf
from rolesift.llm.kernels.fingerprints import fingerprints
from rolesift.llm.kernels.vantage_trees import (
    ShardForest,
    cluster_points,
    build_band_metrics,
)
from rolesift.operators.components import connected_components
from rolesift.operators.skew import first_row_per_group
from rolesift.runtime import broadcast_if_small, checkpoint, get_parallelism

SMALLEST_SHARD = 4096
MAX_SHARD_SIZE = 1 << 21
# The upper tree levels are built from one in every DOWNSAMPLE_FACTOR fingerprints, capped at MAX_SAMPLE_SIZE.
DOWNSAMPLE_FACTOR = 16
MAX_SAMPLE_SIZE = 1 << 20
# Bounds the size of the forest sent to every task (40 bytes per node).
MAX_NODES = 1 << 20


@dataclass(frozen=True)
class SimHash:
    """Match texts whose word-shingle fingerprints differ in at most ``max_distance`` bits.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle is treated as a
    single shingle. Null or blank texts have fingerprint 0, which matches like any other. Texts are never truncated.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "A shingle needs a word, and the distance must be from 0 to 63."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the 64-bit SimHash fingerprint of ``text`` as a bigint."""
        return make_arrow_udf(
            partial(fingerprints, shingle_words=self.shingle_words), "bigint"
        )(text)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.

        Columns other than ``doc_id`` and ``text`` are ignored. Duplicate rows produce duplicate results. Rows with a
        null id can connect other rows but never supply the component id. Empty input returns no rows.
        """
        return self.components(
            docs.select("doc_id", self.fingerprint("text").alias("fingerprint"))
        )

    def components(self, doc_fingerprints: DataFrame) -> DataFrame:
        """Like ``find``, but takes precomputed ``doc_id`` and ``fingerprint`` rows."""
        grouped = self._grouped(doc_fingerprints.select("doc_id", "fingerprint"))
        return grouped.select("doc_id", "fingerprint", "component_id")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per component, keeping the smallest ``doc_id`` and all its columns."""
        # Include a text hash in the join key to distinguish rows with duplicate or null ids.
        join_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")
        grouped = self._grouped(
            docs.select(
                "doc_id", join_key, self.fingerprint("text").alias("fingerprint")
            )
        )
        duplicates = grouped.filter("group_size > 1 OR is_linked")
        duplicates = checkpoint(
            duplicates.selectExpr(
                "key", "root", "doc_id <=> component_id AS stays"
            ).distinct()
        )

        keyed_docs = docs.select(join_key, struct("*").alias("row"))
        unique_docs = keyed_docs.join(
            broadcast_if_small(duplicates.select("key")), "key", "left_anti"
        )
        canonical_docs = first_row_per_group(
            keyed_docs.join(broadcast_if_small(duplicates.filter("stays")), "key"),
            ["root"],
            ["key"],
        )
        return unique_docs.select("row.*").union(canonical_docs.select("row.*"))

    def _grouped(self, doc_fingerprints: DataFrame) -> DataFrame:
        """Add ``component_id``, its ``root`` fingerprint, ``is_linked`` and ``group_size`` (rows per fingerprint)."""
        doc_fingerprints = checkpoint(doc_fingerprints)
        points = doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("own_id"), count("*").alias("group_size")
        )
        points = checkpoint(points)
        root_edges = connected_components(self._links(points.select("fingerprint")))
        members = root_edges.union(
            root_edges.select("anchor", "anchor").distinct()
        ).toDF("fingerprint", "root")
        members = checkpoint(members.join(points.drop("group_size"), "fingerprint"))
        roots = members.groupBy("root").agg(
            F.min("own_id").alias("component_id"), count("*").alias("group_size")
        )
        assignments = skew_join_groups(members, checkpoint(roots), "root").select(
            "fingerprint", "root", "component_id"
        )
        points = points.join(assignments, "fingerprint", "left").selectExpr(
            "fingerprint",
            "group_size",
            "root IS NOT NULL AS is_linked",
            "coalesce(root, fingerprint) AS root",
            "coalesce(component_id, own_id) AS component_id",
        )
        return skew_join_groups(doc_fingerprints, checkpoint(points), "fingerprint")

    def _links(self, points: DataFrame) -> DataFrame:
        """Return edges (``node``, ``anchor``) with the same connected components as the set of all matching pairs."""
        forest = self._forest(points)
        max_distance = self.max_distance

        def assign_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for trees, shards, routed_points in forest.route(
                    batch["fingerprint"].to_numpy().view(np.uint64)
                ):
                    yield pa.record_batch(
                        {
                            "tree": trees,
                            "shard": shards,
                            "fingerprint": routed_points.view(np.int64),
                        }
                    )

        def build_edges(shard: pa.Table) -> pa.Table:
            nodes = np.sort(shard["fingerprint"].to_numpy())
            band_metric = build_band_metrics(max_distance)[shard["tree"][0].as_py()]
            roots = nodes[
                cluster_points(nodes.view(np.uint64), band_metric, max_distance)
            ]
            return pa.table(
                {"node": nodes[nodes != roots], "anchor": roots[nodes != roots]}
            )

        shards = points.mapInArrow(
            assign_shards, "tree int, shard int, fingerprint bigint"
        )
        # Shards are small but compute-heavy, so repartition explicitly to stop AQE from coalescing them by size.
        shards = shards.repartition(get_parallelism(points.sparkSession), "shard")
        return shards.groupBy("shard").applyInArrow(
            build_edges, "node bigint, anchor bigint"
        )

    def _forest(self, points: DataFrame) -> ShardForest:
        total = points.count()
        sampled = sample_rows(
            points,
            "fingerprint",
            min(total // DOWNSAMPLE_FACTOR, MAX_SAMPLE_SIZE),
            self.seed,
            total,
        )
        sample = sampled.toArrow()["fingerprint"].to_numpy().view(np.uint64)
        sample_rate = len(sample) / max(total, 1)
        shard_size = min(
            max(total / get_parallelism(points.sparkSession), SMALLEST_SHARD),
            MAX_SHARD_SIZE,
        )
        return ShardForest(
            sample,
            self.max_distance,
            shard_size * sample_rate,
            MAX_SHARD_SIZE * sample_rate,
            MAX_NODES,
        )
