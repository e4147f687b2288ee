"""Shared DataFrame helpers for corpus operators: unique column names, bounded sampling and skew-aware joins."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, lit

from rolesift.functions.values import deterministic_uniform
from rolesift.runtime import checkpoint, get_parallelism

MAX_HOT_KEYS_PER_TASK = 4
MIN_HOT_KEY_ROWS = 64


def null_to_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return coalesce(column, lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sample_rows(
    df: DataFrame, key: str, max_rows: int, seed: int, total_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` of ``total_rows``, in an order determined only by ``seed`` and ``key``.

    Rows are prefiltered within each partition, so little more than the sample itself is transferred.
    """
    random_value = deterministic_uniform(seed, "sample", key)
    return (
        df.filter(is_sample_candidate(random_value, max_rows, total_rows))
        .orderBy(random_value)
        .limit(max_rows)
    )


def is_sample_candidate(
    random_value: Column, max_rows: int, total_rows: Column | int
) -> Column:
    """Check whether a uniform random value could plausibly be among the ``max_rows`` lowest of ``total_rows``."""
    return random_value * total_rows < max_rows + 6 * math.sqrt(max_rows) + 6


def sample_by_label(
    docs: DataFrame, labels: DataFrame, per_label: int, seed: int
) -> tuple[DataFrame, list[int]]:
    """Return a stratified sample of up to ``per_label`` documents each for labels 0 and 1, and the class totals.

    Other labels, including null, and labels without a document are ignored. An id with several labels gets the
    highest. Sorting by ``lot`` gives a deterministic pseudorandom order derived from the texts.
    """
    valid = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    valid = checkpoint(
        valid.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    totals = list(
        valid.agg(*(count_if(col("label") == label) for label in (0, 1))).first()
    )
    negatives, positives = (
        sample_rows(
            valid.filter(col("label") == label),
            "doc_id",
            per_label,
            seed,
            totals[label],
        )
        for label in (0, 1)
    )
    sampled = docs.select("doc_id", "text").join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    sampled = sampled.groupBy("doc_id", "label").agg(
        F.max(null_to_empty()).alias("text")
    )
    return (
        sampled.withColumn(
            "lot", deterministic_uniform(seed, "order", "text", "label")
        ),
        totals,
    )


def find_hot_keys(groups: DataFrame) -> DataFrame:
    """Filter materialised ``groups`` to those whose ``group_size`` would cause skew, at most four per task."""
    total_rows = groups.agg(F.sum("group_size")).first()[0] or 0
    threshold = total_rows / (
        MAX_HOT_KEYS_PER_TASK * get_parallelism(groups.sparkSession)
    )
    return groups.filter(col("group_size") > max(threshold, MIN_HOT_KEY_ROWS))


def skew_join_groups(df: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
    """Join each row to its group's narrow summary row. Hot keys use a broadcast join to avoid a shuffle."""
    hot_groups = broadcast(find_hot_keys(groups))
    return (
        df.join(hot_groups, join_key, "left_anti")
        .join(groups, join_key)
        .unionByName(df.join(hot_groups, join_key))
    )
