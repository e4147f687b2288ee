"""Reports on model bank scores for recruiters and model maintainers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    arrays_zip,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    inline,
    percentile_approx,
    transform,
    try_divide,
)

from rolesift.functions.values import array_literal, descending_score_key
from rolesift.operators.bank import Bank
from rolesift.operators.matching import Matcher, latest_requests
from rolesift.operators.segmentation import Segmenter
from rolesift.operators.skew import top_k_per_group
from rolesift.runtime import create_local_df

SHORTLIST_SIZE = 50
PERCENTILES = (25, 50, 75, 90, 99)
PERCENTILE_ACCURACY = 1000


def shortlist(
    resumes: DataFrame, matcher: Matcher, size: int = SHORTLIST_SIZE
) -> DataFrame:
    """Return each role's top accepted candidates based on their latest resume, breaking ties by ``candidate_id``."""
    scored = matcher.add_margins(resumes.filter(col("candidate_id").isNotNull()))
    latest = latest_requests(
        scored.select("candidate_id", "request_id", "received_at", "margins")
    )
    accepted = matcher.bank.scores(latest, ["candidate_id", "request_id"]).filter(
        "prediction = 1"
    )
    top_candidates = top_k_per_group(
        accepted, ["role_name"], [descending_score_key("margin"), "candidate_id"], size
    )
    return top_candidates.select(
        "role_name", "ranking", "candidate_id", "request_id", "probability"
    )


def match_reasons(resumes: DataFrame, matcher: Matcher) -> DataFrame:
    """Return each accepted request-role pair with the role's ``found_keywords`` in the resume, highest gain first."""
    accepted = _score_with_ranked_keywords(resumes, matcher).filter("prediction = 1")
    found_keywords = transform(
        array_intersect("best_first", "term_ids"),
        lambda term_id: _lookup_keyword(matcher.bank, term_id),
    )
    return accepted.select(
        "request_id", "role_name", "margin", found_keywords.alias("found_keywords")
    )


def keyword_gaps(resumes: DataFrame, matcher: Matcher) -> DataFrame:
    """Return rejections that one more keyword would flip, with the highest-``gain`` ``missing_keyword``."""
    scores = _score_with_ranked_keywords(resumes, matcher)
    near_threshold = scores.filter("prediction = 0 AND margin + get(gains, 0) > 0")
    gaps = near_threshold.withColumn(
        "missing", get(array_except("best_first", "term_ids"), 0)
    ).select(
        "request_id",
        "role_name",
        "margin",
        _lookup_keyword(matcher.bank, col("missing")).alias("missing_keyword"),
        expr("get(gains, int(array_position(best_first, missing)) - 1)").alias("gain"),
    )
    return gaps.filter("margin + gain > 0")


def _score_with_ranked_keywords(resumes: DataFrame, matcher: Matcher) -> DataFrame:
    """Return scores with the resume's ``term_ids`` and the role's ranked term IDs (``best_first``) and ``gains``."""
    bank = matcher.bank
    term_to_id = {term: term_id for term_id, term in enumerate(bank.terms)}
    return bank.scores(
        matcher.requests(resumes, "term_ids"),
        ["request_id", "term_ids"],
        best_first=bank.each(
            lambda model: [term_to_id[term] for term in model.gains()], "array<int>"
        ),
        gains=bank.each(lambda model: list(model.gains().values()), "array<double>"),
    )


def _lookup_keyword(bank: Bank, term_id: Column) -> Column:
    return get(array_literal(bank.terms, "string"), term_id)


def overlap(resumes: DataFrame, matcher: Matcher) -> DataFrame:
    """For each pair of roles, count the requests accepted by each and by both, and compute the Jaccard similarity.

    Requests are pre-aggregated by distinct set of matched roles, so pairs are generated only once per set.
    """
    role_sets = matcher.match(resumes).groupBy("matched_roles").count()
    role = explode("matched_roles")
    cooccurrences = (
        role_sets.withColumn("role_a", role)
        .withColumn("role_b", role)
        .filter("role_a <= role_b")
    )
    zero_counts = [
        (*pair, 0)
        for pair in combinations_with_replacement(sorted(matcher.bank.names), 2)
    ]
    counts = (
        create_local_df(
            resumes.sparkSession,
            zero_counts,
            "role_a string, role_b string, count bigint",
        )
        .unionByName(cooccurrences.drop("matched_roles"))
        .groupBy("role_a", "role_b")
        .agg(F.sum("count").alias("n_both"))
    )
    # A role paired with itself gives the total number of requests it accepts.
    role_total = expr("max(if(role_a = role_b, n_both, NULL))")
    n_a = role_total.over(Window.partitionBy("role_a"))
    n_b = role_total.over(Window.partitionBy("role_b"))
    pairs = counts.select(
        "role_a", "role_b", n_a.alias("n_a"), n_b.alias("n_b"), "n_both"
    ).filter("role_a < role_b")
    return pairs.withColumn("jaccard", expr("try_divide(n_both, n_a + n_b - n_both)"))


def compute_supply_and_demand(
    postings: DataFrame, resumes: DataFrame, matcher: Matcher
) -> DataFrame:
    """For each role, compare the number of matching cleaned postings and titles with that of matching candidates."""
    role = explode(matcher.bank.matched_roles()).alias("role_name")
    openings = matcher.add_margins(postings, "description").select("title", role)
    applicants = matcher.add_margins(
        resumes.filter(col("candidate_id").isNotNull())
    ).select("candidate_id", role)
    demand = openings.groupBy("role_name").agg(
        count("*").alias("n_postings"), count_distinct("title").alias("n_titles")
    )
    supply = applicants.groupBy("role_name").agg(
        count_distinct("candidate_id").alias("n_candidates")
    )
    joined = (
        matcher.bank.roles(postings.sparkSession)
        .join(demand, "role_name", "left")
        .join(supply, "role_name", "left")
    )
    return joined.fillna(0).withColumn(
        "candidates_per_posting", try_divide("n_candidates", "n_postings")
    )


def find_verdict_changes(
    resumes: DataFrame,
    bank: Bank,
    base_segmenter: Segmenter,
    domain_segmenter: Segmenter,
) -> DataFrame:
    """Return the matches that are ``gained`` or ``lost`` when resumes are tokenised with a different lexicon.

    Both segmenters run in a single scan, and only the changed verdicts are shuffled.
    """
    base_scored = (
        Matcher(base_segmenter, bank)
        .add_margins(resumes)
        .withColumnRenamed("margins", "base_margins")
    )
    scored = Matcher(domain_segmenter, bank).add_margins(base_scored)
    margins = bank.per_role(
        scored,
        ["request_id"],
        base_margin=col("base_margins"),
        domain_margin=col("margins"),
    )
    changed = margins.filter("(base_margin > 0) != (domain_margin > 0)").distinct()
    return changed.withColumn(
        "outcome", expr("if(domain_margin > 0, 'gained', 'lost')")
    )


def score_percentiles(
    resumes: DataFrame, matcher: Matcher, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return each role's ``probability`` at the given percentiles (``pct``), accurate to 0.1 percentile points."""
    quantiles = [pct / 100 for pct in percentiles]
    scores = matcher.scores(resumes)
    summary = scores.groupBy("role_name").agg(
        count("*").alias("n_requests"),
        percentile_approx("probability", quantiles, PERCENTILE_ACCURACY).alias(
            "probability"
        ),
    )
    points = inline(
        arrays_zip(array_literal(percentiles, "int").alias("pct"), "probability")
    )
    return summary.select("role_name", "n_requests", points).select(
        "role_name", "pct", "n_requests", "probability"
    )
