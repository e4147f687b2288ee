"""Tests for language identification on held-out texts in synthetic languages."""

from __future__ import annotations

import random

import pytest

from rolesift.llm.language import LanguageModel
from rolesift.runtime import create_local_df
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (lang, prose(rng, 100, lang))
        for lang in ["north"] * 90 + ["south"] * 60 + ["east"] * 3
    ]
    rows += [
        (None, "no language"),
        ("digits", "123"),
        ("north", None),
        *[rows[0]] * 100,
    ]
    return with_conflicting_columns(create_local_df(spark, rows, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def model(labelled) -> LanguageModel:
    return LanguageModel.fit(labelled)


def verdicts(spark, model: LanguageModel, texts: list[str | None]) -> list:
    return (
        model.identify(with_conflicting_columns(make_documents_df(spark, texts)))
        .orderBy("doc_id")
        .drop("text")
        .collect()
    )


def test_identifies_held_out_texts_regardless_of_case_and_symbols(spark, model):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 40
    texts = [prose(rng, rng.randint(8, 300), lang) for lang in languages]
    rows = verdicts(
        spark, model, texts + [text.upper().replace(" ", " $$$ 12 ") for text in texts]
    )
    assert [row.detected_lang for row in rows] == languages * 2
    assert all(0.5 < row.score <= 1 for row in rows)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = verdicts(spark, model, [None, "", " 12 + ½ = 🚀 _", "́"])
    assert {(row.best_lang, row.detected_lang, row.score, row.key) for row in rows} == {
        ("und", "und", 0, "mine")
    }


def test_low_margin_is_undetermined_and_ties_use_most_frequent_language(spark, model):
    rows = verdicts(spark, model, ["x", "ένα κείμενο σε άγνωστη γλώσσα", "𠮷"])
    assert [(row.best_lang, row.detected_lang, row.margin) for row in rows] == [
        ("north", "und", 0)
    ] * 3


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(2)
    (row,) = verdicts(
        spark, model, [prose(rng, 30_000, "north") + " " + prose(rng, 120_000, "south")]
    )
    assert row.detected_lang == "south"


def test_dictionaries_are_bounded_and_independent_of_partitioning(labelled, model):
    assert list(model.dictionaries) == ["north", "south", "east"]
    assert LanguageModel.fit(labelled.repartition(5)) == model
    assert {
        len(content)
        for content in LanguageModel.fit(labelled, 1000).dictionaries.values()
    } == {1000}
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageModel.fit(labelled, most_languages=2)


def test_handles_single_language_and_empty_models(spark, model):
    for dictionaries, expected in [
        ({"north": model.dictionaries["north"]}, ("north", 1)),
        ({}, ("und", 0)),
    ]:
        (row,) = verdicts(spark, LanguageModel(dictionaries), ["some words"])
        assert (row.detected_lang, row.score) == expected
