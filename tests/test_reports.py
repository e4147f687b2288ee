"""Tests for reports, using synthetic datasets small enough to verify by hand."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.ml.feature import HashingTF

from rolesift.operators import match_reports, tfidf
from rolesift.operators.bank import Bank, RoleModel
from rolesift.operators.encoding import compute_encoding_skew
from rolesift.operators.lexicon_mining import find_compound_candidates
from rolesift.operators.matching import Matcher
from rolesift.operators.profiles import TERM_COUNTS_SCHEMA, compute_keyword_drift
from rolesift.operators.segmentation import Segmenter
from rolesift.runtime import create_local_df
from rolesift.settings import Limits
from rolesift.sources.data_folder import SCHEMAS
from tests.support import collect_sorted_tuples

LEXICON = "word string, freq bigint"
BANK = Bank(
    [
        RoleModel("back", ["java", "sql"], [2.0, 1.0], -1.0),
        RoleModel("front", ["js"], [2.0], -1.0),
        RoleModel("unwanted", ["cobol"], [2.0], -1.0),
    ]
)
JUNE = datetime(2025, 6, 30, 23, tzinfo=UTC)
JULY = datetime(2025, 7, 1, tzinfo=UTC)
RESUMES = [
    (1, 10, JUNE, "java sql"),
    (2, 10, JULY, "js"),
    (3, 20, JUNE, "java js"),
    (3, 20, JUNE, "java js"),
    (4, 30, JUNE, "java sql"),
    (5, None, JUNE, "java sql"),
]
POSTINGS = [
    ("back", JUNE, ["java", "java", "sql", "team"]),
    ("back", JULY, ["go", "go", "go", "java"]),
    ("front", JUNE, ["js", "css", "team"]),
    ("front", JUNE, ["js", "java"]),
    ("ops", JUNE, ["linux", "team"]),
]
LIMITS = Limits(keywords=2, min_documents=1, frequent_above=1)


@pytest.fixture(scope="module")
def matcher(spark):
    return Matcher(Segmenter(create_local_df(spark, [], LEXICON)), BANK)


@pytest.fixture(scope="module")
def resumes(spark):
    return create_local_df(spark, RESUMES, SCHEMAS["resumes"])


@pytest.fixture(scope="module")
def words(spark):
    return create_local_df(
        spark, POSTINGS, "title string, crawled_at timestamp, words array<string>"
    )


def test_shortlist_ranks_known_candidates_by_latest_resume(matcher, resumes):
    assert collect_sorted_tuples(
        match_reports.shortlist(resumes, matcher).drop("probability")
    ) == [
        ("back", 1, 30, 4),
        ("back", 2, 20, 3),
        ("front", 1, 10, 2),
        ("front", 2, 20, 3),
    ]


def test_overlap_counts_each_request_once(matcher, resumes):
    assert collect_sorted_tuples(match_reports.overlap(resumes, matcher)) == [
        ("back", "front", 4, 2, 1, 0.2),
        ("back", "unwanted", 4, 0, 0, 0.0),
        ("front", "unwanted", 2, 0, 0, 0.0),
    ]


def test_supply_counts_candidates_and_demand_counts_postings_and_titles(
    spark, matcher, resumes
):
    rows = [("dev", "java"), ("dev", "java sql"), ("dba", "sql")]
    postings = create_local_df(spark, rows, "title string, description string")
    assert collect_sorted_tuples(
        match_reports.compute_supply_and_demand(postings, resumes, matcher)
    ) == [
        ("back", 2, 1, 3, 1.5),
        ("front", 0, 0, 2, None),
        ("unwanted", 0, 0, 0, None),
    ]


def test_adding_compound_gains_compound_match_and_loses_component_match(spark):
    base_entries = [("产品", 5), ("经理", 5)]
    base_segmenter, domain_segmenter = (
        Segmenter(create_local_df(spark, entries, LEXICON))
        for entries in (base_entries, [*base_entries, ("产品经理", 5)])
    )
    bank = Bank(
        [
            RoleModel("part", ["产品"], [3.0], -1.0),
            RoleModel("whole", ["产品经理"], [1.5], -1.0),
        ]
    )
    resumes = create_local_df(
        spark,
        [(1, "产品经理"), (1, "产品经理"), (2, "产品")],
        "request_id bigint, resume_text string",
    )
    assert collect_sorted_tuples(
        match_reports.find_verdict_changes(
            resumes, bank, base_segmenter, domain_segmenter
        )
    ) == [
        (1, "part", 2.0, -1.0, "lost"),
        (1, "whole", -1.0, 0.5, "gained"),
    ]


def test_keyword_drift_compares_consecutive_half_years(words):
    # With three titles, IDF is ln(2) for a term unique to one title, ln(4/3) for java and 0 for team.
    assert sorted(compute_keyword_drift(words, LIMITS).collect()) == [
        ("back", date(2025, 1, 1), ["sql", "java"], None, None),
        ("back", date(2025, 7, 1), ["go", "java"], ["go"], ["sql"]),
        ("front", date(2025, 1, 1), ["js", "css"], None, None),
    ]


def test_encoding_skew_compares_active_features_of_negatives_under_both_encodings(
    words,
):
    # Keywords by title: [go, java], [js, css], [linux, team]. Own-title keyword hits per posting: 1, 2, 2, 1, 2.
    assert collect_sorted_tuples(compute_encoding_skew(words, LIMITS)) == [
        ("back", 3, 1.5, 5 / 3, 1 / 3),
        ("front", 3, 1.5, 5 / 3, 0.0),
    ]


def test_compound_candidates_are_high_lift_bigrams_not_in_lexicon(spark):
    token_lists = [["data", "lake", "，", "big", "data"]] * 2 + [
        ["machine", "learning", "big"]
    ] * 2
    tokens_df = create_local_df(
        spark, [(tokens,) for tokens in token_lists], "tokens array<string>"
    )
    candidates_df = find_compound_candidates(
        tokens_df,
        create_local_df(spark, [("machinelearning", 1)], LEXICON),
        min_pairs=2,
        min_lift=2,
    )
    # Out of 14 words, "data" and "big" occur 4 times each and the others twice each.
    assert collect_sorted_tuples(candidates_df) == [
        ("data", "lake", 2, 3.5),
        ("learning", "big", 2, 3.5),
    ]


def test_colliding_terms_share_hash_bucket_and_weight(spark, monkeypatch):
    monkeypatch.setattr(tfidf, "HASH_BUCKETS", 2)
    get_bucket = HashingTF(numFeatures=2).indexOf
    (a, b, *_), (c, *_) = (
        [letter for letter in "abcdefghijkl" if get_bucket(letter) == bucket_id]
        for bucket_id in (0, 1)
    )
    counts = create_local_df(
        spark, [("x", a, 1), ("x", b, 3), ("x", c, 2), ("y", c, 4)], TERM_COUNTS_SCHEMA
    )
    assert collect_sorted_tuples(tfidf.compute_hashed_tfidf(counts, "title")) == [
        ("x", 0, 4, pytest.approx(4 * math.log(3 / 2))),
        ("x", 1, 2, 0.0),
        ("y", 1, 4, 0.0),
    ]
    assert collect_sorted_tuples(
        tfidf.group_terms_by_bucket(counts.filter("title = 'x'"))
    ) == [(0, [b, a], 4, 0.75), (1, [c], 2, 1.0)]
