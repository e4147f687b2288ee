"""Sample training and test examples for any number of title classifiers at once.

Every random value is a hash of the seed and a key, so sampling is deterministic across retries and input orderings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from rolesift.functions.values import deterministic_uniform
from rolesift.operators.skew import lookup, add_row_index
from rolesift.runtime import checkpoint
from rolesift.settings import Training

SAMPLE_KEY_MARGIN = 100


def split_name(training: Training, *keys: str) -> Column:
    """Assign ``train`` or ``test`` deterministically from the key columns."""
    return when(
        deterministic_uniform(training.seed, "split", *keys) < training.train_share,
        "train",
    ).otherwise("test")


def build_example_pool(postings: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the postings eligible for sampling: those whose title ``has_keywords`` in ``TitleProfiles.titles``."""
    return lookup(
        postings,
        titles.filter("has_keywords").select("title"),
        "title",
        "posting_id",
        "left_semi",
    )


def sample_for_target(
    pool: DataFrame, titles: DataFrame, target: str, training: Training = Training()
) -> DataFrame:
    """Sample examples for one target by filtering ``pool``, which preserves its columns and avoids a shuffle.

    Each non-target posting gets a uniform sample key, and those with the lowest keys become negatives.
    ``titles`` is ``TitleProfiles.titles``.
    """
    is_target = col("title") == target
    sample_key = deterministic_uniform(training.seed, "negative", "posting_id")
    counts = titles.filter("has_keywords").agg(
        F.sum(when(is_target, col("n_postings"))).alias("positives"),
        F.sum(when(is_target, 0).otherwise(col("n_postings"))).alias("others"),
    )
    n_others, n_neg = (
        counts.withColumn("title", lit(target))
        .select("others", _negative_count(training))
        .first()
    )
    cutoff = (
        _nth_smallest(
            pool.filter(~is_target).select(sample_key.alias("lot")), n_neg, n_others
        )
        if n_neg
        else -1
    )
    examples = pool.filter(is_target | (sample_key <= cutoff))
    examples = examples.withColumns(
        {"target": lit(target), "flag": is_target.cast("int")}
    )
    return with_split(examples, training)


def with_split(examples: DataFrame, training: Training) -> DataFrame:
    """Add ``split_name``, the train/test assignment of each (target, posting) pair."""
    return examples.withColumn(
        "split_name", split_name(training, "target", "posting_id")
    )


def sample_examples(
    pool: DataFrame, targets: DataFrame, training: Training = Training()
) -> DataFrame:
    """For each target ``title``, take its n postings as positives and sample negatives (1 to n by default).

    To avoid a cross join of postings and targets, the pool is indexed once, each target samples row indices
    from other titles, and a single join resolves all sampled indices to postings.

    Returns:
        ``target``, ``posting_id``, ``flag`` (1 for the target's own postings, else 0) and ``split_name``.
    """
    indexed, pool_size = add_row_index(
        pool.select("title", "posting_id"), ["title", "posting_id"], "place"
    )
    sample_sizes = checkpoint(
        _compute_sample_sizes(indexed, pool_size, training).join(
            targets, "title", "left_semi"
        )
    )
    target_postings = lookup(
        indexed, sample_sizes, "title", "posting_id"
    ).withColumnRenamed("title", "target")

    positives = target_postings.select("target", "posting_id", lit(1).alias("flag"))
    sampled = _sample_negative_indices(target_postings, training.seed).join(
        indexed, "place"
    )
    negatives = sampled.select("target", "posting_id", lit(0).alias("flag"))
    return with_split(positives.unionByName(negatives), training)


def _compute_sample_sizes(
    indexed: DataFrame, pool_size: int, training: Training
) -> DataFrame:
    """Compute each title's ``first`` row index and its counts of ``positives``, ``others`` and ``negatives``."""
    title_ranges = indexed.groupBy("title").agg(
        F.min("place").alias("first"), count("*").alias("positives")
    )
    counts = title_ranges.withColumn("others", pool_size - col("positives"))
    return counts.withColumn("negatives", _negative_count(training))


def _negative_count(training: Training) -> Column:
    """Return the number of negatives to sample for a ``title``, based on ``positives`` and capped at ``others``."""
    if training.negative_share is None:
        return least(
            floor(
                deterministic_uniform(training.seed, "size", "title") * col("positives")
            )
            + 1,
            "others",
        )
    return least(ceil(training.negative_share * col("positives")), "others")


def _nth_smallest(sample_keys: DataFrame, n: int, total: int) -> float:
    """Return the n-th smallest of ``total`` uniform sample keys, collecting only those near n / total.

    About 20 * sqrt(n) keys are collected. The probability that the result is not among them is below 1e-20.
    """
    margin = 10 * math.sqrt(n) + SAMPLE_KEY_MARGIN
    low = (n - margin) / total
    high = (n + margin) / total
    key = col("lot")
    n_below, nearby = sample_keys.agg(
        count_if(key < low), collect_list(when(key.between(low, high), key))
    ).first()
    return sorted(nearby)[n - n_below - 1]


def _sample_negative_indices(target_postings: DataFrame, seed: int) -> DataFrame:
    """Return the row index (``place``) of each ``target``'s negatives, chosen by stratified sampling.

    For a target with n negatives, the indices outside its own range are split into n equal strata, and its first n
    postings each sample from one stratum. The negatives are therefore distinct and follow the title distribution,
    and the work for a large target is spread over the same partitions as its postings.
    """
    stratum = col("place") - col("first")
    width = try_divide("others", "negatives")
    low = floor(stratum * width)
    high = floor((stratum + 1) * width)
    sampled_index = low + floor(
        deterministic_uniform(seed, "negative", "posting_id") * (high - low)
    )
    sampled = target_postings.filter(stratum < col("negatives")).withColumn(
        "pick", sampled_index
    )
    return sampled.selectExpr(
        "target", "if(pick < first, pick, pick + positives) AS place"
    )
