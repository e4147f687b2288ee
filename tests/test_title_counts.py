"""Tests that per-title term counts are independent of input layout and keep shuffle volume low."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa

from rolesift.kernels import term_sums
from rolesift.operators.profiles import TERM_COUNTS_SCHEMA, TitleProfiles
from rolesift.settings import Limits
from tests.support import measured, make_random_postings, collect_sorted_tuples


def test_term_counts_are_shuffled_as_vectors_instead_of_per_word_rows(spark):
    words_df = make_random_postings(
        spark, postings=400, titles=100, length=60, kinds=200
    )
    with measured(spark) as metrics:
        profiles = TitleProfiles.from_words(words_df, Limits(vocabulary=50))
        assert profiles.lists.count() == 100
    assert 0 < metrics.rows_shuffled < 2000

    counts = Counter(
        (row.title, word) for row in words_df.collect() for word in row.words
    )
    expected = {
        pair: tf for pair, tf in counts.items() if pair[1] in profiles.vocabulary.terms
    }
    assert {
        (row.title, row.term): row.tf for row in profiles.weights.collect()
    } == expected


def test_vocabulary_includes_rare_term_when_frequent_terms_are_below_min_documents(
    spark,
):
    rows = [("a", [*"pqrstu" * 5, "shared"]), ("b", ["shared"]), ("c", [])]
    words_df = spark.createDataFrame(rows, "title string, words array<string>")
    profiles = TitleProfiles.from_words(words_df, Limits(vocabulary=1, min_documents=2))
    keywords_df = profiles.lists["title", "n_postings", "has_words", "keywords"]
    assert collect_sorted_tuples(keywords_df) == [
        ("a", 1, True, ["shared"]),
        ("b", 1, True, ["shared"]),
        ("c", 1, False, []),
    ]


def test_fully_retracted_terms_and_titles_are_dropped(spark):
    retained = [("a", "", 1), ("a", "x", 2)]
    retracted = [("b", "", 1), ("b", "x", 1), ("a", "y", 3)]
    rows = [
        *retracted,
        *retained,
        *((title, term, -tf) for title, term, tf in retracted),
    ]
    profiles = TitleProfiles(
        spark.createDataFrame(rows, TERM_COUNTS_SCHEMA), Limits(min_documents=1)
    )
    assert collect_sorted_tuples(
        profiles.vocabulary.table["term", "total_count", "doc_freq"]
    ) == [("x", 2, 1)]
    assert collect_sorted_tuples(profiles.titles["title", "n_postings"]) == [("a", 1)]


def test_term_counts_are_aggregated_across_chunks_and_batches(monkeypatch):
    monkeypatch.setattr(term_sums, "CHUNK_BYTES", 1)
    rows = [
        ("a", ["x", None, "x"]),
        ("a", ["y"]),
        ("a", ["x"]),
        ("b", None),
        ("c", [None]),
    ]
    schema = pa.schema(
        {"key": pa.string(), "terms": pa.list_(pa.string()), "tf": pa.int64()}
    )
    batches = [
        pa.record_batch([[key], [terms], [1]], schema=schema) for key, terms in rows
    ]
    summed = term_sums.add_neighbours(
        term_sums.vectorise_chunks(batches, pa.array([None, "x"]))
    )
    expected = {"key": ["a", "c"], "places": [[0, 1], [0]], "tfs": [[1, 3], [1]]}
    assert pa.Table.from_batches(summed).to_pydict() == expected
