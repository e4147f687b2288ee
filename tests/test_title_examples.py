"""Tests that encoding training examples for title classifiers avoids unnecessary scans and ranking."""

from __future__ import annotations

import pytest

from rolesift.operators.profiles import TitleProfiles
from rolesift.operators.title_training import build_encoded_examples
from rolesift.settings import Limits
from rolesift.sources.inputs import materialize_words
from tests.support import get_physical_plan, make_random_postings, collect_sorted_tuples

LIMITS = Limits(frequent_above=10)


@pytest.fixture(scope="module")
def words(spark):
    """Return tokenized postings for 5 titles with 11 postings each and 15 titles with 10 each."""
    return materialize_words(
        make_random_postings(spark, postings=205, titles=20, length=8, kinds=60)
    )


def test_positive_and_negative_examples_are_encoded_in_single_scan(words):
    profiles = TitleProfiles.from_words(words, LIMITS)
    examples_df = build_encoded_examples(words, profiles, "target")
    assert get_physical_plan(examples_df).count("FileScan") == 1

    keywords_by_title = dict(collect_sorted_tuples(profiles.lists["title", "keywords"]))
    postings_by_id = {row[0]: row for row in words.collect()}
    rows = examples_df.collect()
    assert len(rows) > sum(row.flag for row in rows) == 55
    for row in rows:
        posting = postings_by_id[row.posting_id]
        assert row.flag == (posting.title == row.target)
        assert row.features == [
            int(keyword in posting.words) for keyword in keywords_by_title[row.target]
        ]


def test_training_skips_keyword_ranking_for_rare_titles(words, monkeypatch):
    expected = collect_sorted_tuples(
        TitleProfiles.from_words(words, LIMITS).lists.filter("is_frequent")
    )
    monkeypatch.setattr(
        TitleProfiles,
        "lists",
        property(lambda _: pytest.fail("All titles were ranked.")),
    )
    profiles = TitleProfiles.from_words(words, LIMITS)
    assert (
        build_encoded_examples(words, profiles, "target")
        .select("target")
        .distinct()
        .count()
        == 5
    )
    assert collect_sorted_tuples(profiles.frequent_lists) == expected
