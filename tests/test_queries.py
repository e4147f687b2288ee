"""Tests that compare every query expressible in SQL against its reference SQL statement."""

from __future__ import annotations

import re

import pytest

from rolesift import Bank, Matcher, Segmenter, TitleProfiles, words_of_postings
from rolesift.plans import sql
from rolesift.plans.catalog import QUERIES
from tests import made_up
from tests.support import DuckDBQueryRunner, assert_tables_equal, get_physical_plan

SQL_QUERIES = [name for name in QUERIES if sql.has_sql_file(name)]
SIZE_DEPENDENT_QUERIES = [
    "ingest_posting_tsv",
    "segment_postings",
    "suggest_domain_terms",
    "half_year_keyword_drift",
    "match_resumes_to_roles",
    "own_keyword_features",
    "upsert_recrawled_postings",
    "suggest_titles_for_resumes",
    "nearest_frequent_title",
    "title_families",
]
VOCABULARY_OR_MODEL_QUERIES = [
    "build_title_keywords",
    "title_weight_vectors",
    "own_keyword_features",
    "suggest_titles_for_resumes",
    "match_resumes_to_roles",
    "resume_keyword_features",
    "role_overlap",
]


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> DuckDBQueryRunner:
    return DuckDBQueryRunner(
        made_up.write_tables(
            tmp_path_factory.mktemp("empty"), {"role_models": made_up.role_models()}
        )
    )


@pytest.fixture(scope="module")
def barren(tmp_path_factory) -> DuckDBQueryRunner:
    return DuckDBQueryRunner(
        made_up.write_tables(
            tmp_path_factory.mktemp("barren"), made_up.make_insufficient_data_tables()
        )
    )


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_sql_on_provided_tables(spark, given, name):
    assert_tables_equal(QUERIES[name](spark, given.folder), given.table(name))


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_sql_on_edge_cases(spark, awkward, name):
    result = QUERIES[name](spark, awkward.folder)
    assert len(awkward.table(name)) > 0
    assert_tables_equal(result, awkward.table(name))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )


@pytest.mark.parametrize("name", VOCABULARY_OR_MODEL_QUERIES)
def test_query_matches_sql_without_vocabulary_lexicon_or_models(spark, barren, name):
    assert_tables_equal(QUERIES[name](spark, barren.folder), barren.table(name))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty, name):
    result = QUERIES[name](spark, empty.folder)
    if name in SQL_QUERIES:
        assert_tables_equal(result, empty.table(name))
    elif name == "tune_role_regularization":
        assert {(row.log_loss, row.is_best) for row in result.collect()} == {
            (None, False)
        }
    else:
        assert result.collect() == []


def test_generated_sql_statement_is_self_contained(awkward):
    result = DuckDBQueryRunner(awkward.folder).connection.sql(
        sql.build_statement("refresh_title_keywords")
    )
    assert_tables_equal(
        result.arrow().read_all(), awkward.table("refresh_title_keywords")
    )


def test_public_api_matches_query_results(spark, awkward):
    table_names = "postings", "base_lexicon", "role_models", "resumes"
    postings, lexicon, role_models, resumes = (
        spark.read.parquet(awkward.path(name)) for name in table_names
    )
    segmenter = Segmenter(lexicon)
    profiles = TitleProfiles.from_words(words_of_postings(postings, segmenter))
    matcher = Matcher(segmenter, Bank.from_table(role_models, "screen"))

    assert_tables_equal(
        profiles.keywords["title", "term", "score", "ranking"],
        awkward.table("build_title_keywords"),
    )
    assert_tables_equal(matcher.screen(resumes), awkward.table("screen_resumes"))
