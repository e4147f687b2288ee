"""Tests for model training jobs: saved artifacts, reruns and recovery after an interruption."""

from __future__ import annotations

import json
import math
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel

from rolesift.jobs import title_classifiers
from rolesift.jobs.role_banks import deploy_titles, train_bank, train_mllib_bank
from rolesift.jobs.scoring import match_titles
from rolesift.jobs.title_classifiers import (
    load_classifier,
    publish_titles,
    get_published_model_path,
    saved_classifiers,
    train_title,
    train_titles,
)
from rolesift.operators.logistic import add_feature_vector, fit_each
from rolesift.settings import Limits, Training
from rolesift.sources.models import load_bank
from rolesift.sources.tables import read_table
from tests import brute_force
from tests.made_up import WORDS_BY_DOMAIN
from tests.support import assert_tables_equal, collect_sorted_tuples


@pytest.fixture(scope="module")
def corpus(spark, awkward) -> tuple:
    """Return the leading positional arguments shared by the title classifier training jobs."""
    return spark, awkward.path("postings"), awkward.path("base_lexicon")


@pytest.fixture(scope="module")
def classifiers(corpus, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("classifiers"))
    train_titles(*corpus, output_dir)
    return output_dir


def test_title_model_is_saved_with_keywords_and_reports(
    spark, awkward, corpus, tmp_path
):
    result = train_title(*corpus, str(tmp_path), place=1)
    (model,) = load_bank(spark, f"{tmp_path}/model").models
    (report_dir,) = tmp_path.glob("report/v*")
    report = json.loads((report_dir / "report.json").read_text())
    mllib_model = LogisticRegressionModel.load(str(report_dir / "mllib"))
    test_rows = result.predictions.filter("split_name = 'test'").collect()

    assert model.name == "前端"
    assert (
        model.keywords
        == awkward.mapping("title_keyword_profiles", "title", "keywords")["前端"]
    )
    assert (report["coefficients"], report["intercept"]) == (
        model.coefficients,
        model.intercept,
    )
    assert (list(mllib_model.coefficients), mllib_model.intercept) == (
        model.coefficients,
        model.intercept,
    )
    assert report["objective_history"][-1] < report["objective_history"][0]
    assert collect_sorted_tuples(result.errors) == [
        (
            "前端",
            True,
            sum(row.prediction != row.flag for row in test_rows),
            len(test_rows),
        )
    ]
    with pytest.raises(FileExistsError):
        train_title(*corpus, str(tmp_path))


def test_no_model_is_saved_if_training_set_lacks_a_class(spark, corpus, tmp_path):
    for job in (train_title, train_titles):
        result = job(*corpus, str(tmp_path), training=Training(train_share=1e-9))
        assert collect_sorted_tuples(
            result.predictions["probability", "prediction"].distinct()
        ) == [(None, None)]
        assert collect_sorted_tuples(
            result.errors["is_fitted", "n_wrong"].distinct()
        ) == [(False, None)]
    assert not (tmp_path / "model").exists()
    with pytest.raises(KeyError):
        load_classifier(spark, str(tmp_path), "前端")


def test_training_resumes_without_refitting(
    awkward, corpus, tmp_path, monkeypatch, classifiers
):
    fit_log = []

    def fit_and_interrupt_once(patterns_df, *args):
        if fit_log and "stop" not in fit_log:
            fit_log.append("stop")
            raise InterruptedError
        fit_log.extend({row.target for row in patterns_df.collect()})
        return fit_each(patterns_df, *args)

    monkeypatch.setattr(title_classifiers, "fit_each", fit_and_interrupt_once)
    with pytest.raises(InterruptedError):
        train_titles(*corpus, str(tmp_path), targets_per_wave=1)
    resumed_df, uninterrupted_df = (
        train_titles(*corpus, output_dir).predictions
        for output_dir in (str(tmp_path), classifiers)
    )

    assert sorted(fit_log) == sorted(
        ["stop", *(row["title"] for row in awkward.rows("frequent_titles"))]
    )
    assert_tables_equal(resumed_df, uninterrupted_df.toArrow())
    with pytest.raises(ValueError, match="other inputs or settings"):
        train_titles(*corpus, str(tmp_path), limits=Limits(keywords=5))


@pytest.mark.parametrize("broadcasts", [True, False])
def test_resumes_are_matched_to_top_scoring_titles(
    spark, awkward, tmp_path, request, classifiers, broadcasts
):
    models = [
        load_classifier(spark, classifiers, row["title"])
        for row in awkward.rows("frequent_titles")
    ]
    fits = saved_classifiers(spark, classifiers).collect()
    prior_log_odds = {
        fit.target: math.log(fit.n_positive / fit.n_negative) for fit in fits
    }
    expected = {}
    for request_id, tokens in awkward.mapping(
        "segment_resumes", "request_id", "tokens"
    ).items():
        weights = {
            model.name: [
                weight for word, weight in model.gains().items() if word in tokens
            ]
            for model in models
        }
        margins = {
            model.name: sum(weights[model.name])
            + model.intercept
            - prior_log_odds[model.name]
            for model in models
        }
        matched_titles = sorted(
            (name for name in margins if margins[name] > 0),
            key=lambda name: -margins[name],
        )
        for rank, name in enumerate(
            matched_titles[:2] if any(weights.values()) else [], 1
        ):
            expected[request_id, rank, name] = brute_force.sigmoid(margins[name])

    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    matches_df = match_titles(
        spark,
        awkward.path("resumes"),
        awkward.path("base_lexicon"),
        classifiers,
        str(tmp_path),
        2,
    )
    assert {row[:3]: row.probability for row in matches_df.collect()} == pytest.approx(
        expected
    )


def test_title_ranks_first_for_own_keywords_and_empty_text_matches_nothing(
    spark, awkward, tmp_path, classifiers
):
    titles = [row["title"] for row in awkward.rows("frequent_titles")]
    texts = [
        "，".join(load_classifier(spark, classifiers, title).keywords)
        for title in titles
    ] + [None, "", "？"]
    requests_df = spark.createDataFrame(
        list(enumerate(texts)), "request_id bigint, resume_text string"
    )
    requests_df.write.parquet(f"{tmp_path}/in")
    matches_df = match_titles(
        spark,
        f"{tmp_path}/in",
        awkward.path("base_lexicon"),
        classifiers,
        f"{tmp_path}/out",
        1,
    )
    # Two titles name the same job and differ only by a leading space, so no text can distinguish them.
    assert collect_sorted_tuples(
        matches_df.selectExpr("request_id", "trim(target)")
    ) == list(enumerate(map(str.strip, titles)))


def test_published_classifiers_load_in_mllib_and_require_replace_to_overwrite(
    spark, tmp_path, classifiers
):
    publish_dir = str(tmp_path / "published models")
    features_df = add_feature_vector(
        spark.createDataFrame([([1.0] * 20,)], "features array<double>")
    )
    rows = publish_titles(spark, classifiers, publish_dir).collect()
    assert (
        len({row.target for row in rows})
        == len(rows)
        == saved_classifiers(spark, classifiers).count()
    )
    for row in rows:
        model_dir = get_published_model_path(spark, publish_dir, row.target)
        mllib_model = LogisticRegressionModel.load(model_dir)
        classifier = load_classifier(spark, classifiers, row.target)
        metadata = json.loads(
            next(Path(model_dir, "metadata").glob("part-*")).read_text()
        )
        scored = mllib_model.transform(features_df).first()
        assert [*mllib_model.coefficients, mllib_model.intercept] == [
            *row.coefficients,
            row.intercept,
        ]
        assert (metadata["keywords"], metadata["objective_history"]) == (
            classifier.keywords,
            row.objective_history,
        )
        expected_probability = brute_force.sigmoid(
            sum(classifier.coefficients) + classifier.intercept
        )
        assert (scored.probability[1], scored.prediction) == (
            pytest.approx(expected_probability),
            1,
        )
    with pytest.raises(FileExistsError):
        publish_titles(spark, classifiers, publish_dir)
    assert sorted(
        publish_titles(spark, classifiers, publish_dir, replace=True).collect()
    ) == sorted(rows)


def test_selected_classifiers_are_deployed_as_bank(spark, tmp_path, classifiers):
    titles = ["测试", "前端"]
    deploy_titles(spark, classifiers, titles, str(tmp_path))
    assert load_bank(spark, str(tmp_path)).models == [
        load_classifier(spark, classifiers, title) for title in titles
    ]


def test_bank_training_has_no_test_set_leakage(spark, awkward, tmp_path):
    roles = ["testing", "backend"]
    result = train_bank(spark, awkward.path("role_samples"), f"{tmp_path}/all", roles)
    samples_df = spark.read.parquet(awkward.path("role_samples"))
    train_df = samples_df.join(
        result.predictions.filter("split_name = 'train'"), "sample_id", "left_semi"
    )
    train_df.write.parquet(f"{tmp_path}/samples")
    train_bank(spark, f"{tmp_path}/samples", f"{tmp_path}/train", roles)

    full_bank, train_only_bank = (
        load_bank(spark, f"{tmp_path}/{name}/model") for name in ("all", "train")
    )
    assert full_bank.names == roles
    for model, retrained in zip(full_bank.models, train_only_bank.models):
        assert (model.gains(), model.intercept) == (
            pytest.approx(retrained.gains()),
            pytest.approx(retrained.intercept),
        )
    assert all(
        row.n_wrong < 0.1 * row.n_total
        for row in read_table(spark, f"{tmp_path}/all/errors").collect()
    )


def test_mllib_bank_is_accurate_and_loads_as_standard_pipeline_model(
    spark, awkward, tmp_path
):
    result = train_mllib_bank(
        spark,
        awkward.path("role_samples"),
        str(tmp_path),
        ["testing", "unheard of", "product"],
    )
    errors = {row.role_name: row for row in result.errors.collect()}
    assert not errors.pop("unheard of").is_fitted
    assert errors.keys() == {"testing", "product"}
    assert all(row.n_wrong < 0.1 * row.n_total for row in errors.values())

    tokens_df = spark.createDataFrame(
        [(domain, words[:12]) for domain, words in WORDS_BY_DOMAIN.items()],
        ["field", "token"],
    )
    first_model = PipelineModel.load(str(next(tmp_path.glob("model/*/role-000"))))
    assert collect_sorted_tuples(
        first_model.transform(tokens_df).filter("prediction = 1").select("field")
    ) == [("testing",)]
