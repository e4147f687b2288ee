"""Encode texts as binary keyword features for the title classifiers.

A training example has two possible encodings. With ``target``, the feature slots are the keywords of the target
title, exactly as when a resume is scored. With ``own``, they are the keywords of the posting's own title, so a
slot represents different words across negative examples. ``compute_encoding_skew`` measures the effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    expr,
    size,
    try_divide,
)

from rolesift.functions.values import array_literal
from rolesift.operators.postings import assign_class_ids
from rolesift.operators.profiles import TitleProfiles
from rolesift.operators.skew import lookup
from rolesift.operators.tally import count_terms_with_doc_freq
from rolesift.operators.tfidf import get_top_terms
from rolesift.runtime import checkpoint, materialize_to_parquet
from rolesift.settings import Limits

ENCODINGS = ("target", "own")


def add_keyword_features(df: DataFrame, tokens: str, width: int) -> DataFrame:
    """Replace ``keywords`` and the tokens column with ``features``: ``width`` binary keyword presence indicators.

    The tokens are scanned once with a hash-based intersection, so each slot only searches the few matches. The
    per-slot expressions are unrolled because Spark generates code for that form but interprets lambdas.
    """
    indicators_sql = ", ".join(
        f"if(array_contains(_hits, get(keywords, {slot})), 1, 0)"
        for slot in range(width)
    )
    return (
        df.withColumn("_hits", array_intersect(tokens, "keywords"))
        .withColumn(
            "features",
            expr(f"array({indicators_sql})") if width else array_literal([], "int"),
        )
        .drop("_hits", "keywords", tokens)
    )


def encode_postings(
    words: DataFrame, lists: DataFrame, width: int, by: str = "title"
) -> DataFrame:
    """Replace each posting's ``words`` with ``features``, using the keywords of the title in column ``by``.

    Args:
        lists: materialized or checkpointed rows of ``title`` and ``keywords``; extra columns are passed through.
            Postings whose title has no keywords in this table are dropped.
    """
    non_empty_lists = lists.filter(size("keywords") > 0).withColumnRenamed("title", by)
    return add_keyword_features(
        lookup(words, non_empty_lists, by, "posting_id"), "words", width
    )


def map_words_to_ids(words: DataFrame, profiles: TitleProfiles) -> DataFrame:
    """Replace each posting's ``words`` with the ids of its in-vocabulary words, for comparison with ``keyword_ids``.

    Ids are much smaller than strings, which reduces shuffle size in joins.
    """
    return (
        profiles.vocabulary.count_words(words)
        .drop("tfs")
        .withColumnRenamed("term_ids", "words")
    )


def encode_by_own_title(
    words: DataFrame, profiles: TitleProfiles, numbered: bool = False
) -> DataFrame:
    """Apply ``encode_postings`` with the keywords of each posting's own title, adding ``class_id`` if ``numbered``."""
    keyword_lists = profiles.lists.selectExpr(
        "title", "n_postings", "keyword_ids AS keywords"
    )
    keyword_lists = (
        assign_class_ids(keyword_lists) if numbered else keyword_lists
    ).drop("n_postings")
    return encode_postings(
        map_words_to_ids(words, profiles), keyword_lists, profiles.limits.keywords
    )


def compute_encoding_skew(words: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Compute each frequent title's mean active feature count for positives, and for negatives under both encodings.

    The number of active features in a group of postings equals the sum of the keywords' document frequencies in
    that group. A single aggregation therefore covers all targets, without comparing any posting to a target.
    """
    term_counts = materialize_to_parquet(count_terms_with_doc_freq(words, ["title"]))
    profiles = TitleProfiles(term_counts, limits)
    weights = profiles.vocabulary.weigh(term_counts)
    doc_freqs = weights.groupBy("term").agg(F.sum("n_holders").alias("all_holders"))
    hits = checkpoint(
        get_top_terms(weights, ["title"], limits.keywords)
        .join(
            broadcast(doc_freqs), "term"
        )  # Safe to broadcast: one row per vocabulary word.
        .groupBy("title")
        .agg(
            F.sum("n_holders").alias("own_hits"), F.sum("all_holders").alias("all_hits")
        )
        .join(profiles.titles, "title")
    )
    total_postings, total_hits = hits.agg(
        F.sum("n_postings"), F.sum("own_hits")
    ).first()
    own_hits = col("own_hits")
    num_negatives = (total_postings or 0) - col("n_postings")
    return hits.filter("is_frequent").select(
        col("title").alias("target"),
        num_negatives.alias("n_negatives"),
        (own_hits / col("n_postings")).alias("positive_hits"),
        try_divide((total_hits or 0) - own_hits, num_negatives).alias(
            "negative_own_hits"
        ),
        try_divide(col("all_hits") - own_hits, num_negatives).alias(
            "negative_target_hits"
        ),
    )
