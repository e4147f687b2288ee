"""Tests for scoring with multiple MLlib pipelines that share their leading stages."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizerModel

from rolesift.operators.mllib_bank import add_outcomes


def test_identical_stages_run_once_and_differently_fitted_stages_run_separately(
    spark, monkeypatch
):
    rows = [
        (0, ["a", "b"], 1),
        (1, ["a"], 1),
        (2, ["c"], 0),
        (3, ["b", "c"], 0),
        (4, ["c", "c"], 0),
    ]
    samples = spark.createDataFrame(
        rows, "id int, token array<string>, label int"
    ).coalesce(1)
    vectorizer = CountVectorizerModel.from_vocabulary(
        ["a", "b", "c"], "token", "counts"
    )
    pipeline = Pipeline(
        stages=[
            vectorizer,
            IDF(inputCol="counts", outputCol="features"),
            LogisticRegression(maxIter=2),
        ]
    )
    models = {
        "all": pipeline.fit(samples),
        "some": pipeline.fit(samples.filter("id < 3")),
    }
    expected = {
        (row.id, role): row.probability[1]
        for role in models
        for row in models[role].transform(samples).collect()
    }

    calls = []
    original_transform = CountVectorizerModel._transform
    monkeypatch.setattr(
        CountVectorizerModel,
        "_transform",
        lambda *args: calls.append(1) or original_transform(*args),
    )
    scored_rows = (
        add_outcomes(samples, models).selectExpr("id", "inline(outcomes)").collect()
    )
    assert {
        (row.id, row.role_name): row.probability for row in scored_rows
    } == pytest.approx(expected)
    assert len(calls) == 1
