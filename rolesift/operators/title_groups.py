"""Group titles into families (variants of the same job title) and clusters (broad fields of work)."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    size,
    zip_with,
)

from rolesift.functions.values import array_literal
from rolesift.functions.vectors import from_mllib_vector, to_mllib_vector
from rolesift.operators.components import connected_components
from rolesift.operators.postings import class_order
from rolesift.operators.profiles import TitleProfiles
from rolesift.operators.skew import add_monotonic_id, lookup
from rolesift.operators.tiles import VECTOR_COLUMNS
from rolesift.operators.vector_search import spanning_links
from rolesift.runtime import checkpoint


def find_title_families(profiles: TitleProfiles, min_shared: int = 10) -> DataFrame:
    """Return the ``family_title`` and ``family_size`` of each title that has keywords.

    A title has an edge to every frequent title with which it shares at least ``min_shared`` keywords. A family is
    a connected component of this graph, named after its member with the most postings.
    """
    # With binary keyword vectors, the dot product of two titles is the number of keywords that they share.
    vectors = profiles.lists.filter("has_keywords").selectExpr(
        "title",
        "n_postings",
        "is_frequent",
        "keyword_ids AS term_ids",
        "array_repeat(1, size(keyword_ids)) AS values",
    )
    titles = add_monotonic_id(vectors, class_order(), "id")
    eligible = titles.filter(size("term_ids") >= min_shared)
    edges = spanning_links(
        eligible.select(*VECTOR_COLUMNS),
        eligible.filter("is_frequent").select(*VECTOR_COLUMNS),
        min_shared,
    )

    with_root = titles.join(
        connected_components(edges).toDF("id", "root"), "id", "left"
    )
    members = checkpoint(
        with_root.select("id", "title", coalesce("root", "id").alias("root"))
    )
    families = members.groupBy("root").agg(
        expr("min_by(title, id) AS family_title"), expr("count(*) AS family_size")
    )
    return lookup(members, checkpoint(families), "root", "id").select(
        "title", "family_title", "family_size"
    )


def compute_title_clusters(
    profiles: TitleProfiles,
    max_clusters: int = 20,
    max_iterations: int = 30,
    seed: int = 42,
) -> DataFrame:
    """Cluster titles by k-means on unit vectors, returning ``cluster_id`` and ``squared_distance`` to the centroid.

    Titles with no positive score cannot be normalised and are excluded.
    """
    vocab_size = len(profiles.vocabulary.terms)
    weights = to_mllib_vector(vocab_size, col("term_ids"), col("scores")).alias(
        "weights"
    )
    # The seed selects initial centroids by row position, so row order must not depend on file read order.
    ordered = profiles.vectors.repartition("title").sortWithinPartitions("title")
    weighted = ordered.filter(array_max("scores") > 0).select("title", weights)
    vectors = checkpoint(
        Normalizer(inputCol="weights", outputCol="features")
        .transform(weighted)
        .drop("weights")
    )
    if vectors.isEmpty():
        return vectors.selectExpr(
            "title", "0 AS cluster_id", "0.0D AS squared_distance"
        )
    model = KMeans(
        k=max_clusters, maxIter=max_iterations, seed=seed, predictionCol="cluster_id"
    ).fit(vectors)
    assigned = model.transform(vectors)

    # The final assignment can shift the centroids, so recompute them from the cluster members.
    centroids = np.zeros((max_clusters, vocab_size))
    for cluster_id, centroid in (
        assigned.groupBy("cluster_id").agg(Summarizer.mean(col("features"))).collect()
    ):
        centroids[cluster_id] = centroid.toArray()
    return assigned.select(
        "title", "cluster_id", _squared_distance(centroids).alias("squared_distance")
    )


def _squared_distance(centroids: np.ndarray) -> Column:
    """Compute the squared distance from sparse ``features`` x to their centroid m as |m|^2 + sum(x * (x - 2m))."""
    centroid = get(array_literal(centroids.tolist(), "array<double>"), "cluster_id")
    squared_norm = get(
        array_literal((centroids**2).sum(axis=1).tolist(), "double"), "cluster_id"
    )
    summands = zip_with(
        *from_mllib_vector("features"),
        lambda index, x: x * (x - 2 * get(centroid, index)),
    )
    return greatest(aggregate(summands, squared_norm, lambda acc, x: acc + x), lit(0.0))
