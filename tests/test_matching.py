"""Tests for scoring, using two models small enough to verify by hand."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array_max, array_min

from rolesift.operators import match_reports
from rolesift.operators.bank import Bank, RoleModel
from rolesift.operators.matching import Matcher, score_vectors
from rolesift.operators.segmentation import Segmenter
from tests.support import get_executed_plan, collect_sorted_tuples

FRONTEND = RoleModel("frontend", ["js", "css", "api"], [3.0, 1.0, 0.0], -2.0)
BACKEND = RoleModel("backend", ["java", "api", "sql"], [2.0, 1.0, 1.0], -2.0)

# Synthetic cases: (resume text, expected BACKEND margin, expected matched roles).
CASES = [
    ("java sql", 1.0, ["backend"]),
    ("api sql", 0.0, []),
    ("java java java", 0.0, []),
    ("java api sql js", 2.0, ["frontend", "backend"]),
    ("javascript JAVA", -2.0, []),
    ("", -2.0, []),
    (None, -2.0, []),
]


@pytest.fixture(scope="module")
def matcher(spark):
    return Matcher(
        Segmenter(spark.createDataFrame([], "word string, freq bigint")),
        Bank([FRONTEND, BACKEND]),
    )


@pytest.fixture(scope="module")
def resumes(spark):
    rows = [(request_id, None, text) for request_id, (text, _, _) in enumerate(CASES)]
    return spark.createDataFrame(
        rows * 2, "request_id bigint, candidate_id bigint, resume_text string"
    )


def test_screen_counts_exact_tokens_once_and_rejects_zero_margin(matcher, resumes):
    verdicts = (
        matcher.screen(resumes)
        .filter("role_name = 'backend'")
        .orderBy("request_id")
        .collect()
    )
    assert [row.margin for row in verdicts] == [margin for _, margin, _ in CASES]
    assert [(round(row.probability, 6), row.verdict) for row in verdicts[:2]] == [
        (0.731059, "suitable"),
        (0.5, "not suitable"),
    ]


def test_matched_roles_follow_bank_order_not_margin(matcher, resumes):
    matches = matcher.match(resumes).orderBy("request_id").collect()
    assert [row.matched_roles for row in matches] == [roles for _, _, roles in CASES]


def test_score_vectors_returns_expected_text_margins(matcher, resumes):
    features = matcher.features(resumes).filter("role_name = 'backend'")
    scores = score_vectors(features, Bank([BACKEND]), key="request_id").orderBy(
        "request_id"
    )
    assert [row.margin for row in scores.collect()] == [
        margin for _, margin, _ in CASES
    ]


def test_reports_list_matched_and_missing_keywords(matcher, resumes):
    assert collect_sorted_tuples(
        match_reports.match_reasons(resumes, matcher).drop("margin")
    ) == [
        (0, "backend", ["java", "sql"]),
        (3, "backend", ["java", "api", "sql"]),
        (3, "frontend", ["js", "api"]),
    ]
    gaps = match_reports.keyword_gaps(resumes, matcher).filter("role_name = 'backend'")
    assert collect_sorted_tuples(gaps["request_id", "missing_keyword", "gain"]) == [
        (1, "java", 2.0),
        (2, "api", 1.0),
    ]


def test_all_models_are_scored_in_one_pass_without_join(matcher, resumes):
    plan = get_executed_plan(matcher.add_margins(resumes))
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "Join" not in plan
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_text_and_vector_margins_are_exactly_equal(
    spark, request, matcher, resumes, broadcasts
):
    models = [
        RoleModel("even", ["java", "sql"], [0.8, 0.2], -1.0),
        RoleModel("rising", ["sql", "js", "api"], [0.1, 0.2, 0.3], -0.6),
        RoleModel("falling", ["api", "js", "api", None], [0.3, 0.2, 0.1, 9.0], -0.6),
    ]
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    scorer = Matcher(matcher.segmenter, Bank(models))
    vectors = scorer.features(resumes).selectExpr(
        "struct(request_id, role_name AS own) AS key", "features"
    )
    vector_scores = score_vectors(vectors, scorer.bank, "key").filter(
        "key.own = role_name"
    )
    text_scores = collect_sorted_tuples(
        scorer.scores(resumes)["request_id", "role_name", "margin", "prediction"]
    )
    assert text_scores == collect_sorted_tuples(
        vector_scores.select("key.request_id", "role_name", "margin", "prediction")
    )
    assert [row[1:] for row in text_scores if row[0] == 3] == [
        ("even", 0, 0),
        ("falling", 0, 0),
        ("rising", 2**-53, 1),
    ]


def test_bank_too_large_to_inline_falls_back_to_join(spark):
    bank = Bank(
        [
            RoleModel(f"role {i}", [f"word {i}", "any"], [2.0, 0.5], -1.0)
            for i in range(5000)
        ]
    )
    tokens_df = spark.createDataFrame(
        [(["word 4999", "any", "word 7"],), (None,)], "tokens array<string>"
    )
    scored_df = bank.add_margins(tokens_df).select(
        bank.matched_roles(), array_max("margins"), array_min("margins")
    )
    assert collect_sorted_tuples(scored_df) == [
        (["role 7", "role 4999"], 1.5, -0.5),
        ([], -1.0, -1.0),
    ]
    assert "Join" in get_executed_plan(scored_df)
