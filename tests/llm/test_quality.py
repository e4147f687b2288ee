"""Tests for quality ranking on held-out texts and for the quantile-based threshold."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rolesift.llm.quality import QualityModel
from rolesift.runtime import create_local_df
from tests.llm.corpora import make_documents_df, prose, with_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, label int"


def make_corrupted_text(rng: random.Random, corruption_rate: float) -> str:
    """Generate synthetic text in which each word is corrupted with probability `corruption_rate`."""
    return " ".join(
        f"{word.upper()}$$$" if rng.random() < corruption_rate else word
        for word in prose(rng, 400).split()
    )


def make_corpus(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    junk_generators = [
        lambda: make_corrupted_text(rng, 0.9),
        lambda: f"{prose(rng, 2)} " * 80,
        lambda: prose(rng, 90).replace(" ", " | "),
    ]
    labels = [int(i % 5 > 0) for i in range(count)]
    return [
        prose(rng, rng.randint(20, 400)) if label else rng.choice(junk_generators)()
        for label in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    texts, labels = make_corpus(0, 300)
    edge_case_labels = [(0, 0), (300, 0), (301, None), (None, 1), (999, 1)]
    docs = with_conflicting_columns(make_documents_df(spark, [*texts, None, ""]))
    return QualityModel.from_labels(
        docs,
        create_local_df(spark, [*enumerate(labels), *edge_case_labels], LABELS_SCHEMA),
    )


def test_classifies_held_out_texts(spark, model):
    texts, labels = make_corpus(1, 300)
    assert [
        row.predicted
        for row in model.score(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ] == labels


@pytest.mark.parametrize("quantile", [0, 0.1, 0.6, 1])
def test_threshold_matches_requested_strength_quantile(spark, model, quantile):
    rows = (
        model.score(make_documents_df(spark, make_corpus(2, 200)[0]), quantile)
        .orderBy("strength")
        .collect()
    )
    assert [row.score for row in rows] == sorted(row.score for row in rows)
    assert np.mean([row.predicted for row in rows]) == pytest.approx(
        1 - quantile, abs=0.011
    )


def test_pairwise_preference_model_ranks_texts_by_corruption_rate(spark):
    rng = random.Random(3)
    corruption_rates = [rng.random() for _ in range(200)]
    pairs = [
        tuple(sorted(rng.sample(range(200), 2), key=corruption_rates.__getitem__))
        for _ in range(2000)
    ]
    pairs = create_local_df(
        spark,
        [*pairs, (None, 1), (1, 999), (1, 1)],
        "winner_id bigint, loser_id bigint",
    )
    model = QualityModel.from_preferences(
        make_documents_df(
            spark, [make_corrupted_text(rng, rate) for rate in corruption_rates]
        ),
        pairs,
    )
    held_out_df = make_documents_df(
        spark, [make_corrupted_text(rng, rate) for rate in (0, 0.2, 0.4, 0.6, 0.8, 1)]
    )
    assert [
        row.doc_id for row in model.score(held_out_df).orderBy("strength").collect()
    ] == [5, 4, 3, 2, 1, 0]


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    clean_text = prose(random.Random(4), 200)
    texts = [None, "", " \n", clean_text, clean_text, clean_text + " KA$$$" * 500_000]
    rows = (
        model.score(with_conflicting_columns(make_documents_df(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows] == [0, 0, 0, 1, 1, 0]
    assert [row.score for row in rows[:4]] == [0, 0, 0, rows[4].score] and rows[
        0
    ].key == "mine"


def test_single_class_labels_yield_no_training_pairs_and_all_texts_pass(spark):
    docs = make_documents_df(spark, make_corpus(5, 10)[0])
    scored_df = QualityModel.from_labels(
        docs, create_local_df(spark, [(1, 1), (2, 1)], LABELS_SCHEMA)
    ).score(docs)
    assert {(row.score, row.predicted) for row in scored_df.collect()} == {(0.5, 1)}
