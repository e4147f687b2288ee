"""Tests for keyword profiles on a small dataset, checked against hand-computed values and MLlib."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import IDF, CountVectorizer, StringIndexer
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import collect_list, flatten, size

from rolesift.functions.text import extract_words
from rolesift.functions.vectors import from_mllib_vector, to_mllib_vector
from rolesift.operators.encoding import encode_postings
from rolesift.operators.postings import (
    clean_text_rows,
    assign_class_ids,
    concat_descriptions_by_title,
)
from rolesift.operators.profiles import TitleProfiles, create_weight_views
from rolesift.operators.tally import count_terms_with_doc_freq
from rolesift.settings import Limits
from tests.support import get_executed_plan, collect_sorted_tuples

# Synthetic postings, small enough to verify by hand.
POSTINGS = [
    (0, "backend", "3y", "[java sql java team"),
    (1, "backend", "1y", "['java' api team 3d"),
    (2, "backend", "5y", "[sql api team"),
    (3, "frontend", "2y", "[css js api team"),
    (4, "frontend", "1y", "[js js team"),
    (5, "dba", "3y", "[sql sql backup team"),
    (6, "intern", "0y", "[2024 007"),
    (7, "dba", None, "[sql tuning"),
]


@pytest.fixture(scope="module")
def postings(spark):
    return spark.createDataFrame(
        POSTINGS,
        "posting_id bigint, title string, education string, description string",
    )


@pytest.fixture(scope="module")
def words(postings):
    return clean_text_rows(postings).select(
        "posting_id", "title", extract_words("description").alias("words")
    )


@pytest.fixture(scope="module")
def profiles(words):
    return TitleProfiles.from_words(
        words, Limits(keywords=3, min_documents=1, frequent_above=2)
    )


def test_ranking_breaks_ties_by_ascending_term_and_includes_zero_weights(profiles):
    assert collect_sorted_tuples(profiles.numbered_lists()) == [
        ("backend", 0, ["java", "api", "sql"]),
        ("dba", 2, ["backup", "sql", "team"]),
        ("frontend", 1, ["js", "css", "api"]),
    ]
    assert profiles.keywords_of("dba") == ["backup", "sql", "team"]
    assert collect_sorted_tuples(
        profiles.lists.filter("is_frequent")["title", "keywords"]
    ) == [("backend", ["java", "api", "sql"])]


def test_min_doc_freq_applies_before_vocabulary_size_limit(words):
    def get_vocabulary_terms(**limits) -> list[str]:
        return TitleProfiles.from_words(words, Limits(**limits)).vocabulary.terms

    assert get_vocabulary_terms(vocabulary=4, min_documents=1) == [
        "team",
        "sql",
        "api",
        "java",
    ]
    assert get_vocabulary_terms(vocabulary=4, min_documents=2) == ["team", "sql", "api"]
    assert get_vocabulary_terms(min_documents=4) == []


def test_tfidf_weights_and_class_ids_match_mllib(words, profiles):
    documents = (
        words.groupBy("title")
        .agg(flatten(collect_list("words")).alias("words"))
        .filter(size("words") > 0)
    )
    vectorizer = CountVectorizer(inputCol="words", outputCol="counts").fit(documents)
    counts = vectorizer.transform(documents)
    expected = {
        (row.title, vectorizer.vocabulary[term_id]): score
        for row in IDF(inputCol="counts", outputCol="weights")
        .fit(counts)
        .transform(counts)
        .collect()
        for term_id, score in zip(row.weights.indices, row.weights.values)
    }
    assert {
        (row.title, row.term): row.score for row in profiles.weights.collect()
    } == pytest.approx(expected)
    labels = StringIndexer(inputCol="title", outputCol="id").fit(words).labels
    assert [
        row.title
        for row in assign_class_ids(profiles.titles).orderBy("class_id").collect()
    ] == labels


def test_counts_term_frequency_doc_frequency_and_rows(spark):
    df = spark.createDataFrame(
        [(["b", "a", "b"],), (["b"],), ([],)], "words array<string>"
    )
    assert set(collect_sorted_tuples(count_terms_with_doc_freq(df, by=[]))) == {
        ("a", 1, 1),
        ("b", 3, 2),
        ("", 2, 2),
        (None, 1, 0),
    }


def test_decoding_mllib_vectors_preserves_zero_weights(spark, profiles):
    vectors = spark.createDataFrame(
        [(Vectors.sparse(7, {0: 0.0, 3: 2.5}),), (Vectors.dense(0, 4),)], ["vector"]
    )
    term_ids, values = from_mllib_vector("vector")
    rows = vectors.select(
        profiles.vocabulary.decode(term_ids, values),
        to_mllib_vector(7, term_ids, values),
    ).collect()
    assert [tuple(row) for row in rows] == [
        ({"team": 0.0, "java": 2.5}, Vectors.sparse(7, {0: 0.0, 3: 2.5})),
        ({"team": 0.0, "sql": 4.0}, Vectors.sparse(7, {0: 0.0, 1: 4.0})),
    ]


def test_encoding_pads_features_and_drops_titles_without_keywords(words, profiles):
    features = dict(
        encode_postings(words, profiles.lists, 4)["posting_id", "features"].collect()
    )
    assert features == {
        0: [1, 0, 1, 0],
        1: [1, 1, 0, 0],
        2: [0, 1, 1, 0],
        3: [1, 1, 1, 0],
        4: [1, 0, 0, 0],
        5: [1, 1, 1, 0],
    }


def test_create_weight_views_is_idempotent(spark, profiles):
    for _ in range(2):
        create_weight_views(profiles)
    assert collect_sorted_tuples(
        spark.sql("SELECT * FROM title_weights")
    ) == collect_sorted_tuples(profiles.weights["title", "term", "score"])


def test_ranking_prunes_before_shuffle_without_python_udfs(profiles):
    plan = get_executed_plan(profiles.keywords)
    assert "Partial" in plan and "WindowGroupLimit" in plan and "Python" not in plan


@pytest.mark.parametrize("length", [1, 5, 18, 1000])
def test_description_chunks_concatenate_to_full_text_per_title(postings, length):
    expected_texts = {
        "backend": "java sql java teamjava api team 3dsql api team",
        "frontend": "css js api teamjs js team",
        "dba": "sql sql backup team",
        "intern": "2024 007",
    }
    assert set(
        collect_sorted_tuples(concat_descriptions_by_title(postings, length))
    ) == {
        (title, start // length + 1, text[start : start + length])
        for title, text in expected_texts.items()
        for start in range(0, len(text), length)
    }


@pytest.mark.parametrize(
    "limits", [{"keywords": 0}, {"vocabulary": 0}, {"vocabulary": 10**7}]
)
def test_invalid_limits_raise(limits):
    with pytest.raises(ValueError):
        Limits(**limits)
