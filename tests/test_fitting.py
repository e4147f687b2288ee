"""Tests for training example sampling and logistic regression fitting, checked against a brute-force minimiser."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, count, desc, lit

from rolesift.kernels.newton import fit_logistic
from rolesift.operators import logistic
from rolesift.operators.logistic import count_patterns, fit_each, fit_single_model
from rolesift.operators.sampling import sample_examples, sample_for_target
from rolesift.settings import Training
from tests import brute_force
from tests.support import get_executed_plan, collect_sorted_tuples


def make_classification_data(
    seed: int, size: int = 400
) -> tuple[np.ndarray, np.ndarray]:
    """Generate random binary features and labels, including one constant and one duplicate feature."""
    rng = np.random.default_rng(seed)
    features = (rng.random((size, 8)) < 0.3).astype(int)
    features[:, 6], features[:, 7] = 1, features[:, 0]
    return features, (
        rng.random(size) < brute_force.sigmoid(features @ [2, -2, 1, 0, 0, 0, -1, 0])
    ).astype(int)


def examples(spark, **datasets):
    rows = [
        (name, features.tolist(), int(label))
        for name, dataset in datasets.items()
        for features, label in zip(*dataset)
    ]
    return spark.createDataFrame(rows, "model string, features array<int>, flag int")


@pytest.mark.parametrize(
    ("penalty", "l1_share"), [(0.3, 0.01), (0.003, 0.01), (0.1, 0.9), (0.05, 0.0)]
)
def test_newton_solver_converges_to_minimum(penalty, l1_share):
    features, labels = make_classification_data(1)
    coefficients, intercept, history = fit_logistic(
        features, labels, np.ones(len(labels)), penalty, l1_share, 100
    )
    expected, expected_intercept = brute_force.minimize_objective(
        features, labels, penalty, l1_share
    )
    assert [*coefficients, intercept] == pytest.approx(
        [*expected, expected_intercept], abs=1e-4
    )
    final_objective = brute_force.objective(
        features, labels, coefficients, intercept, penalty, l1_share
    )
    assert history == sorted(history, reverse=True) and history[-1] == pytest.approx(
        final_objective
    )


def test_fits_two_perfectly_separable_examples():
    features = np.array([[0], [1]])
    labels = np.array([0, 1])
    coefficients, *_ = fit_logistic(features, labels, np.ones(2), 0.003, 0.01, 100)
    assert coefficients == pytest.approx(
        brute_force.minimize_objective(features, labels, 0.003)[0], rel=1e-4
    )


def test_fit_on_pattern_counts_matches_mllib_on_all_rows(spark):
    train_df = examples(spark, only=make_classification_data(2))
    estimator = LogisticRegression(
        labelCol="flag", regParam=0.3, elasticNetParam=0.01, tol=1e-10
    )
    expected = estimator.fit(
        train_df.withColumn("features", array_to_vector("features"))
    )
    model = fit_single_model(count_patterns(train_df))
    assert [*model.coefficients, model.intercept] == pytest.approx(
        [*expected.coefficients, expected.intercept], abs=1e-4
    )
    assert model.summary.objectiveHistory[-1] == pytest.approx(
        expected.summary.objectiveHistory[-1]
    )
    assert fit_single_model(count_patterns(train_df.where("flag = 1"))) is None


def test_intercept_equals_log_odds_for_constant_features(spark):
    model = fit_single_model(
        count_patterns(examples(spark, only=(np.ones((4, 2), int), [1, 0, 0, 0])))
    )
    assert [*model.coefficients, model.intercept] == pytest.approx([0, 0, -np.log(3)])


@pytest.mark.parametrize("task_patterns", [1 << 20, 30])
def test_single_task_and_distributed_group_fits_match(
    spark, monkeypatch, task_patterns
):
    monkeypatch.setattr(logistic, "TASK_PATTERNS", task_patterns)
    datasets = {
        "large": make_classification_data(3),
        "small": make_classification_data(4, 25),
    }
    patterns = count_patterns(
        examples(
            spark, **datasets, one_flag=(make_classification_data(5)[0], [1] * 400)
        ),
        ["model"],
    )
    fits = {row.model: row for row in fit_each(patterns, ["model"], 2**8).collect()}
    assert fits.pop("one_flag") == ("one_flag", 400, 0, None, None, None)
    assert fits.keys() == datasets.keys()
    for name, fit in fits.items():
        expected, intercept = brute_force.minimize_objective(*datasets[name])
        assert [*fit.coefficients, fit.intercept] == pytest.approx(
            [*expected, intercept], abs=1e-4
        )
        assert [fit.n_negative, fit.n_positive] == list(np.bincount(datasets[name][1]))
        assert fit.objective_history[-1] == pytest.approx(
            brute_force.objective(*datasets[name], expected, intercept)
        )


@pytest.fixture
def pool(spark):
    return spark.range(6000).selectExpr(
        "id * 7 AS posting_id", "string(if(id % 3 = 0, 0, id % 200)) AS title"
    )


def test_sampling_depends_on_seed_not_row_order(pool):
    targets = pool.select("title").distinct()
    sampled_rows = collect_sorted_tuples(sample_examples(pool, targets))
    assert sampled_rows == collect_sorted_tuples(
        sample_examples(
            pool.repartition(5).sortWithinPartitions(desc("posting_id")), targets
        )
    )
    assert sampled_rows != collect_sorted_tuples(
        sample_examples(pool, targets, Training(seed=1))
    )


def test_negative_samples_have_uniformly_distributed_sizes_and_span_all_titles(
    pool, no_broadcasts
):
    sampled_pdf = (
        sample_examples(pool, pool.select("title").distinct())
        .join(pool, "posting_id")
        .toPandas()
    )
    small_targets_pdf = sampled_pdf[sampled_pdf.target != "0"]
    negative_ratios = small_targets_pdf.groupby("target").flag.agg(
        lambda labels: (labels == 0).sum() / labels.sum()
    )
    assert negative_ratios.between(
        0, 1, inclusive="right"
    ).all() and negative_ratios.mean() == pytest.approx(0.5, abs=0.08)
    assert (
        small_targets_pdf[small_targets_pdf.flag == 0].title == "0"
    ).mean() == pytest.approx(1 / 3, abs=0.03)
    assert list(sampled_pdf.flag) == list(sampled_pdf.title == sampled_pdf.target)
    assert not sampled_pdf.duplicated(["target", "posting_id"]).any()


def test_negative_share_sets_negative_count(pool):
    sampled_df = sample_examples(
        pool, pool.select("title").distinct(), Training(negative_share=1.0)
    ).distinct()
    assert collect_sorted_tuples(
        sampled_df.groupBy("target").avg("flag").drop("target").distinct()
    ) == [(0.5,)]


def sizes(pool):
    return pool.groupBy("title").agg(
        count("*").alias("n_postings"), lit(True).alias("has_keywords")
    )


@pytest.mark.parametrize(("title", "size"), [("7", 20), ("0", 2020)])
def test_single_target_sample_has_exact_negative_count_without_shuffle(
    pool, title, size
):
    sampled_df = sample_for_target(
        pool, sizes(pool), title, Training(negative_share=1.0)
    )
    assert collect_sorted_tuples(
        sampled_df.groupBy("flag", col("title") == title).count()
    ) == [(0, False, size), (1, True, size)]
    assert "Exchange" not in get_executed_plan(sampled_df)
    assert collect_sorted_tuples(sampled_df) == collect_sorted_tuples(
        sample_for_target(
            pool.repartition(5), sizes(pool), title, Training(negative_share=1)
        )
    )


@pytest.mark.parametrize("others", [0, 2])
def test_sampling_uses_all_negatives_when_too_few_are_available(spark, others):
    pool = spark.range(900).selectExpr(
        "id AS posting_id", f"if(id < {others}, chr(97 + id * 25), 'main') AS title"
    )
    targets = spark.createDataFrame([("main",)], "title string")
    for sampled_df in (
        sample_examples(pool, targets),
        sample_for_target(pool, sizes(pool), "main"),
    ):
        assert collect_sorted_tuples(
            sampled_df.where("flag = 0").select("posting_id")
        ) == [(posting_id,) for posting_id in range(others)]
