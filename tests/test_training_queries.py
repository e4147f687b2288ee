"""Tests for sampling and training queries, validated against reference solutions and held-out metrics."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from rolesift.plans import scoring, streams, training
from tests import brute_force
from tests.support import DuckDBQueryRunner


def check_examples(examples: pd.DataFrame, tables: DuckDBQueryRunner) -> None:
    """Assert each target has all N of its postings as positives, 1 to N distinct negatives and a roughly 70/30 split."""
    titles = pd.Series(tables.mapping("own_keyword_features", "posting_id", "title"))
    assert not examples.duplicated(["target", "posting_id"]).any()
    assert set(examples.split_name) == {"train", "test"}
    for target, rows in examples.groupby("target"):
        assert list(rows.flag) == list(titles[rows.posting_id] == target)
        assert rows.flag.sum() == (titles == target).sum()
        assert 1 <= (rows.flag == 0).sum() <= rows.flag.sum()
        for _, class_rows in rows.groupby("flag"):
            assert abs(
                (class_rows.split_name == "train").sum() - 0.7 * len(class_rows)
            ) <= 2.5 * math.sqrt(len(class_rows))


def check_predictions(rows: pd.DataFrame, features: np.ndarray) -> None:
    train_mask = (rows.split_name == "train").to_numpy()
    if rows.flag[train_mask].nunique() < 2:
        assert rows.probability.isna().all() and rows.prediction.isna().all()
        return
    coefficients, intercept = brute_force.minimize_objective(
        features[train_mask], rows.flag.to_numpy()[train_mask]
    )
    expected = brute_force.sigmoid(features @ coefficients + intercept)
    assert rows.probability.to_numpy() == pytest.approx(expected, rel=1e-3)
    assert list(rows.prediction) == list(rows.probability > 0.5)


def build_top_title_training_data(
    tables: DuckDBQueryRunner,
) -> tuple[str, list[str], np.ndarray, np.ndarray]:
    target = min(tables.rows("frequent_titles"), key=lambda row: row["class_id"])[
        "title"
    ]
    keywords = tables.mapping("title_keyword_profiles", "title", "keywords")[target]
    words = tables.mapping("posting_words", "posting_id", "words")
    postings = tables.rows("own_keyword_features")
    features = np.array(
        [
            brute_force.encode_binary_features(words.get(row["posting_id"]), keywords)
            for row in postings
        ]
    )
    return (
        target,
        keywords,
        features,
        np.array([int(row["title"] == target) for row in postings]),
    )


def get_bank_roles(tables: DuckDBQueryRunner) -> list[str]:
    models = sorted(
        tables.rows("role_models"),
        key=lambda row: (row["role_order"], row["role_name"]),
    )
    return [row["role_name"] for row in models if row["model_kind"] == "bank"]


def test_training_sets_are_valid_for_every_frequent_title(spark, tables):
    examples = training.title_training_sets(spark, tables.folder).toPandas()
    assert set(examples.target) == {
        row["title"] for row in tables.rows("frequent_titles")
    }
    check_examples(examples, tables)


def test_ninth_title_classifier_is_trained_on_own_keyword_features(spark, tables):
    rows = training.train_title_classifier(spark, tables.folder).toPandas()
    frequent_titles = sorted(
        tables.rows("frequent_titles"), key=lambda row: row["class_id"]
    )
    assert set(rows.target) == {frequent_titles[:9][-1]["title"]}
    check_examples(rows, tables)
    features = tables.mapping("own_keyword_features", "posting_id", "features")
    check_predictions(
        rows, np.array([features[posting_id] for posting_id in rows.posting_id])
    )


def test_frequent_title_classifiers_are_trained_on_target_keywords(spark, tables):
    examples = training.train_frequent_title_classifiers(
        spark, tables.folder
    ).toPandas()
    assert set(examples.target) == {
        row["title"] for row in tables.rows("frequent_titles")
    }
    check_examples(examples, tables)
    keywords = tables.mapping("title_keyword_profiles", "title", "keywords")
    words = tables.mapping("posting_words", "posting_id", "words")
    for target, rows in examples.groupby("target"):
        check_predictions(
            rows,
            np.array(
                [
                    brute_force.encode_binary_features(
                        words.get(posting_id), keywords[target]
                    )
                    for posting_id in rows.posting_id
                ]
            ),
        )


def test_published_models_minimize_training_objective(spark, given):
    examples = (
        training.train_frequent_title_classifiers(spark, given.folder)
        .where("split_name = 'train'")
        .toPandas()
    )
    published_models = {
        row.target: row
        for row in training.publish_title_models(spark, given.folder).collect()
    }
    keywords = given.mapping("title_keyword_profiles", "title", "keywords")
    words = given.mapping("posting_words", "posting_id", "words")
    assert published_models.keys() == set(examples.target)
    for target, rows in examples.groupby("target"):
        model = published_models[target]
        labels = rows.flag.to_numpy()
        assert model[1:4] == (labels.sum(), (1 - labels).sum(), keywords[target])
        if not (model.n_positive and model.n_negative):
            assert model[4:] == (None, None, None)
            continue
        features = np.array(
            [
                brute_force.encode_binary_features(
                    words.get(posting_id), keywords[target]
                )
                for posting_id in rows.posting_id
            ]
        )
        (coefficients, intercept), base_rate, history = (
            brute_force.minimize_objective(features, labels),
            labels.mean(),
            model[-1],
        )
        assert [*model.coefficients, model.intercept] == pytest.approx(
            [*coefficients, intercept], abs=1e-4
        )
        assert history == sorted(history, reverse=True)
        assert history[0] == pytest.approx(
            -base_rate * math.log(base_rate) - (1 - base_rate) * math.log(1 - base_rate)
        )
        assert history[-1] == pytest.approx(
            brute_force.objective(features, labels, coefficients, intercept)
        )


def test_no_single_title_dominates_top_resume_matches(spark, given):
    top_matches = (
        training.match_resumes_to_titles(spark, given.folder)
        .where("ranking = 1")
        .toPandas()
    )
    resume_texts = given.mapping("requests", "request_id", "resume_text")
    assert top_matches.target.value_counts(normalize=True).max() < 0.3
    assert all(resume_texts[request_id] for request_id in top_matches.request_id)


def test_classifier_errors_count_misclassified_test_rows(spark, awkward):
    test_df = (
        training.train_frequent_title_classifiers(spark, awkward.folder)
        .where("split_name = 'test'")
        .toPandas()
    )
    assert sorted(
        training.title_classifier_errors(spark, awkward.folder).collect()
    ) == [
        (target, True, (rows.prediction != rows.flag).sum(), len(rows))
        for target, rows in test_df.groupby("target")
    ]


def test_coefficients_match_reference_solution(spark, tables):
    target, keywords, features, labels = build_top_title_training_data(tables)
    coefficients, intercept = brute_force.minimize_objective(features, labels)
    rows = (
        training.title_classifier_coefficients(spark, tables.folder)
        .orderBy("slot_no")
        .collect()
    )
    assert [row[:3] for row in rows] == [
        (target, slot, term) for slot, term in enumerate([None, *keywords])
    ]
    assert [row.coefficient for row in rows] == pytest.approx(
        [intercept, *coefficients], rel=2e-3, abs=2e-4
    )


def test_objective_decreases_from_label_entropy_to_minimum(spark, tables):
    _, _, features, labels = build_top_title_training_data(tables)
    history = (
        training.title_classifier_objective_history(spark, tables.folder)
        .orderBy("iteration")
        .toPandas()
    )
    base_rate = labels.mean()
    assert list(history.iteration) == list(range(len(history))) and len(history) <= 101
    assert history.objective.is_monotonic_decreasing
    assert history.objective.iloc[0] == pytest.approx(
        -base_rate * math.log(base_rate) - (1 - base_rate) * math.log(1 - base_rate)
    )
    minimum = brute_force.objective(
        features, labels, *brute_force.minimize_objective(features, labels)
    )
    assert history.objective.iloc[-1] == pytest.approx(minimum)


def test_resume_screening_matches_reference_model(spark, tables):
    target, keywords, features, labels = build_top_title_training_data(tables)
    coefficients, intercept = brute_force.minimize_objective(features, labels)
    tokens = tables.mapping("segment_resumes", "request_id", "tokens")
    rows = training.screen_resumes_with_fitted_model(spark, tables.folder).toPandas()
    resume_features = np.array(
        [
            brute_force.encode_binary_features(tokens[request_id], keywords)
            for request_id in rows.request_id
        ]
    )
    assert sorted(rows.request_id) == sorted(tokens) and set(rows.target) == {target}
    assert list(rows.n_present) == list(resume_features.sum(axis=1))
    expected = brute_force.sigmoid(resume_features @ coefficients + intercept)
    assert rows.probability.to_numpy() == pytest.approx(expected, rel=1e-3)
    assert list(rows.verdict) == [
        "suitable" if probability > 0.5 else "not suitable"
        for probability in rows.probability
    ]


def test_cross_validation_matches_refitting_every_fold(spark, tables):
    samples = [
        row for row in tables.rows("role_samples") if row["role_name"] is not None
    ]
    folds = np.array([row["sample_id"] % 3 for row in samples])
    result = scoring.tune_role_regularization(spark, tables.folder).toPandas()
    assert set(result.role_name) == {
        row["role_name"] for row in tables.rows("role_models")
    }
    for role, rows in result.groupby("role_name"):
        assert sorted(rows.penalty) == [0.003, 0.03, 0.3]
        keywords = [
            slot["keyword"]
            for slot in tables.rows("role_model_slots")
            if slot["role_name"] == role
        ]
        features = np.array(
            [
                brute_force.encode_binary_features(
                    row["tokens"], keywords, len(keywords)
                )
                for row in samples
            ]
        )
        labels = np.array([int(row["role_name"] == role) for row in samples])
        if any(len(set(labels[folds != fold])) < 2 for fold in range(3)):
            assert rows.log_loss.isna().all() and not rows.is_best.any()
            continue
        for row in rows.itertuples():
            margins = np.empty(len(samples))
            for fold in range(3):
                held_out = folds == fold
                coefficients, intercept = brute_force.minimize_objective(
                    features[~held_out], labels[~held_out], row.penalty
                )
                margins[held_out] = features[held_out] @ coefficients + intercept
            assert row.log_loss == pytest.approx(
                np.mean(np.logaddexp(0, margins) - labels * margins), rel=1e-4
            )
        assert list(
            rows.sort_values(["log_loss", "penalty"], ascending=[True, False]).is_best
        ) == [True, False, False]


def test_role_bank_meets_metric_thresholds_on_test_split(spark, tables):
    labels = {
        row["sample_id"]: row["role_name"]
        for row in tables.rows("role_samples")
        if row["role_name"] is not None
    }
    result = training.train_role_bank(spark, tables.folder).toPandas()
    assert set(result.role_name) == set(get_bank_roles(tables))
    assert (result.groupby("sample_id").split_name.nunique() == 1).all()
    n_evaluated_roles = 0
    for role, rows in result.groupby("role_name"):
        assert sorted(rows.sample_id) == sorted(labels)
        assert list(rows.flag) == [
            labels[sample_id] == role for sample_id in rows.sample_id
        ]
        assert abs((rows.split_name == "train").mean() - 0.7) <= 2.5 / math.sqrt(
            len(rows)
        )
        assert rows.probability.isna().all() == (
            rows[rows.split_name == "train"].flag.nunique() < 2
        )
        test_df = rows[rows.split_name == "test"]
        if min(test_df.flag.sum(), (test_df.flag == 0).sum()) >= 50:
            n_evaluated_roles += 1
            assert list(rows.prediction) == list(rows.probability > 0.5)
            assert (
                brute_force.roc_auc(
                    test_df.flag.to_numpy(), test_df.probability.to_numpy()
                )
                >= 0.88
            )
            assert (test_df.prediction == test_df.flag).groupby(
                test_df.flag
            ).mean().mean() >= 0.75
            assert test_df.probability.mean() == pytest.approx(
                test_df.flag.mean(), abs=0.05
            )
    assert n_evaluated_roles


def test_portable_bank_beats_all_negative_baseline_on_test_split(spark, given):
    portable_df = (
        training.train_portable_role_bank(spark, given.folder)
        .where("split_name = 'test'")
        .toPandas()
    )
    assert set(portable_df.role_name) == set(get_bank_roles(given))
    assert not portable_df.duplicated(["role_name", "sample_id"]).any()
    assert (
        portable_df.prediction != portable_df.flag
    ).sum() < 0.75 * portable_df.flag.sum()
    assert list(portable_df.prediction) == list(portable_df.probability > 0.5)

    standard_df = (
        training.train_role_bank(spark, given.folder)
        .where("split_name = 'test'")
        .toPandas()
    )
    portable_preds, standard_preds = (
        rows[rows.flag == 1].groupby("role_name").prediction
        for rows in (portable_df, standard_df)
    )
    assert (portable_preds.mean() >= standard_preds.mean() - 0.05)[
        portable_preds.size() >= 50
    ].all()


def test_streaming_with_saved_bank_agrees_with_deployed_bank(spark, given):
    deployed_matches = given.mapping(
        "match_resumes_to_roles", "request_id", "matched_roles"
    )
    rows = streams.stream_match_with_saved_bank(spark, given.folder).collect()
    stream_matches = {row.request_id: row.matched_roles for row in rows}
    roles = get_bank_roles(given)
    assert sorted(row.request_id for row in rows) == sorted(
        given.table("resumes")["request_id"].to_pylist()
    )
    assert all(
        row.matched_roles
        == [role for role in roles if role in stream_matches[row.request_id]]
        for row in rows
    )
    for role in roles:
        matched_preds = [
            role in stream_matches[request_id]
            for request_id in deployed_matches
            if role in deployed_matches[request_id]
        ]
        unmatched_preds = [
            role in stream_matches[request_id]
            for request_id in deployed_matches
            if role not in deployed_matches[request_id]
        ]
        if (
            given.table("role_samples")["role_name"].to_pylist().count(role) >= 150
            and len(matched_preds) >= 20
        ):
            assert np.mean(matched_preds) - np.mean(unmatched_preds) >= 0.3


def test_trained_bank_agrees_with_deployed_bank(spark, tables):
    roles = get_bank_roles(tables)
    deployed_matches = tables.mapping(
        "match_resumes_to_roles", "request_id", "matched_roles"
    )
    resume_texts = tables.mapping("requests", "request_id", "resume_text")
    rows = training.match_resumes_with_trained_bank(spark, tables.folder).collect()
    assert sorted(row.request_id for row in rows) == sorted(deployed_matches)
    probabilities_by_text = {}
    for row in rows:
        assert row.matched_roles == [
            role
            for role, probability in zip(roles, row.probabilities, strict=True)
            if (probability or 0) > 0.5
        ]
        assert (
            probabilities_by_text.setdefault(
                resume_texts[row.request_id] or "", row.probabilities
            )
            == row.probabilities
        )
    for role_index, role in enumerate(roles):
        matched_probs = [
            row.probabilities[role_index]
            for row in rows
            if role in deployed_matches[row.request_id]
        ]
        unmatched_probs = [
            row.probabilities[role_index]
            for row in rows
            if role not in deployed_matches[row.request_id]
        ]
        assert min(len(matched_probs), len(unmatched_probs)) < 20 or np.mean(
            matched_probs
        ) > np.mean(unmatched_probs)
