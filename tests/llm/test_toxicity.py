"""Test the linear-chain CRF against brute-force enumeration, and the toxicity tagger on held-out texts."""

from __future__ import annotations

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from rolesift.llm.kernels.chain_field import Transitions, forward_backward, log_loss
from rolesift.llm.kernels.span_labels import compute_duplicate_weights, infer_spans
from rolesift.llm.toxicity import ToxicityModel
from rolesift.runtime import create_local_df
from tests.llm.corpora import (
    INSULTS,
    make_documents_df,
    insulting,
    prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

LABELS_SCHEMA = "doc_id bigint, label int"
SEQUENCE_LENGTHS = [1, 9, 2, 6]
SEQUENCE_START_MASK = np.concatenate(
    [np.arange(size) == 0 for size in SEQUENCE_LENGTHS]
)
INSULT_PATTERN = re.compile(
    rf"(?:{'|'.join(INSULTS)})(?: (?:{'|'.join(INSULTS)}))*", re.IGNORECASE
)


def tag_sequence_probabilities(
    scores: np.ndarray, transition_scores: np.ndarray
) -> dict[tuple, float]:
    """Return the probability of every possible tag sequence for one input sequence."""
    transitions = [0, *transition_scores]
    potentials = {
        tags: np.exp(
            scores @ tags + sum(transitions[2 * a + b] for a, b in pairwise(tags))
        )
        for tags in product([0, 1], repeat=len(scores))
    }
    return {
        tags: value / sum(potentials.values()) for tags, value in potentials.items()
    }


def make_corpus(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    labels = [int(i % 6 == 0) for i in range(count)]
    return [
        (insulting if label else prose)(rng, rng.randint(10, 200)) for label in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts, labels = make_corpus(0, 400)
    edge_case_labels = [(0, 1), (400, 0), (401, None), (None, 1), (999, 1)]
    docs_df = with_conflicting_columns(make_documents_df(spark, [*texts, None, ""]))
    return ToxicityModel.fit(
        docs_df,
        create_local_df(spark, [*enumerate(labels), *edge_case_labels], LABELS_SCHEMA),
    )


@pytest.mark.parametrize(
    "move_scores", [[0.3, -1.0, 0.5], [-6.0, -5.0, 0.1]], ids=["loose", "sticky"]
)
def test_marginals_and_loss_match_brute_force(move_scores):
    rng = np.random.default_rng(0)
    move_scores = np.array(move_scores)
    scores = rng.normal(size=len(SEQUENCE_START_MASK))
    tags = rng.integers(0, 2, len(SEQUENCE_START_MASK))
    weights = np.repeat([1.0, 2.0, 3.0, 4.0], SEQUENCE_LENGTHS)
    expected_marginals, expected_loss = [], 0
    for indices in np.split(
        np.arange(len(SEQUENCE_START_MASK)), np.cumsum(SEQUENCE_LENGTHS)[:-1]
    ):
        probs = tag_sequence_probabilities(scores[indices], move_scores)
        expected_marginals.extend(
            sum(prob * np.array(tag_sequence) for tag_sequence, prob in probs.items())
        )
        expected_loss -= weights[indices[0]] * np.log(probs[tuple(tags[indices])])
    assert forward_backward(
        scores, SEQUENCE_START_MASK, Transitions(*np.exp(move_scores))
    )[2] == pytest.approx(expected_marginals)

    loss, *gradients = log_loss(scores, SEQUENCE_START_MASK, move_scores, tags, weights)
    perturbed = np.concatenate([scores, move_scores]) + 1e-6 * np.eye(len(scores) + 3)
    finite_diffs = [
        (log_loss(point[:-3], SEQUENCE_START_MASK, point[-3:], tags, weights)[0] - loss)
        / 1e-6
        for point in perturbed
    ]
    assert loss == pytest.approx(expected_loss)
    assert np.concatenate(gradients) == pytest.approx(finite_diffs, abs=1e-3)


def test_classifies_held_out_texts_and_locates_toxic_spans(spark, model):
    texts, labels = make_corpus(1, 200)
    rows = model.score(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    assert [row.predicted for row in rows] == labels
    assert [[span[:2] for span in row.spans] for row in rows] == [
        [match.span() for match in INSULT_PATTERN.finditer(text)] for text in texts
    ]


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(2)
    long_text = "🚀 " + prose(rng, 100_000)
    texts = [
        None,
        "",
        "?!",
        "x" * 500_000,
        long_text,
        long_text,
        long_text + (" ka " + INSULTS[0].upper()) * 1500,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    rows = model.score(docs_df).orderBy("doc_id").drop("text").collect()
    assert [row.predicted for row in rows] == [0] * 6 + [1]
    assert (
        all(0 <= row.score <= 1 and row.key == "mine" for row in rows)
        and rows[4].score == rows[5].score
    )
    assert [texts[-1][start:end] for start, end, _ in rows[-1].spans] == [
        INSULTS[0].upper()
    ] * 1500

    non_toxic_df = model.drop_toxic(docs_df)
    assert non_toxic_df.columns == docs_df.columns and non_toxic_df.count() == 6


def test_scoring_is_one_pass_without_a_shuffle(spark, model):
    plan = get_executed_plan(model.score(make_documents_df(spark, ["a"])))
    assert plan.count("in_slices(") == 1 and "Exchange" not in plan


def test_span_inference_ignores_benign_words_in_toxic_near_duplicates():
    texts, labels = make_corpus(3, 400)
    toxic_text = insulting(random.Random(4), 300)
    texts, labels = texts + [f"{toxic_text} {i}" for i in range(60)], np.array(
        labels + [1] * 60
    )
    spans = infer_spans(texts, labels, compute_duplicate_weights(texts))
    assert {
        text[start:end].lower()
        for text, doc_spans in zip(texts, spans)
        for start, end in doc_spans
    } == set(INSULTS)


def test_infers_spans_from_few_toxic_examples():
    texts, labels = make_corpus(6, 42)
    spans = infer_spans(texts, np.array(labels), compute_duplicate_weights(texts))
    assert [int(bool(doc_spans)) for doc_spans in spans] == labels


def test_learns_multiword_toxic_phrases_from_annotated_spans(spark):
    rng = random.Random(5)
    phrases = ["soggy turnip", "soggy ground", "fresh turnip"]
    texts = [f"{prose(rng, 8)} {phrases[i % 3]} {prose(rng, 8)}" for i in range(300)]
    spans = [
        (doc_id, *match.span())
        for doc_id, text in enumerate(texts)
        for match in re.finditer(phrases[0], text)
    ]
    model = ToxicityModel.fit(
        make_documents_df(spark, texts),
        create_local_df(
            spark,
            [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(300)],
            LABELS_SCHEMA,
        ),
        create_local_df(spark, spans, "doc_id bigint, start int, end int"),
    )
    rows = (
        model.score(make_documents_df(spark, [f"Ka {phrase} ri" for phrase in phrases]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.predicted, [span[:2] for span in row.spans]) for row in rows] == [
        (1, [(3, 15)]),
        (0, []),
        (0, []),
    ]
