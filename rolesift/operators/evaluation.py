"""Evaluate models on labelled samples with ``sample_id``, ``role_name`` and ``tokens`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    rint,
    when,
)

from rolesift.operators.bank import Bank
from rolesift.operators.skew import add_running_totals
from rolesift.runtime import checkpoint

CUTOFF_DECIMALS = 6
OUTCOME_CONDITIONS = {
    "true_pos": "accepted AND positive",
    "false_pos": "accepted AND NOT positive",
    "false_neg": "NOT accepted AND positive",
    "true_neg": "NOT accepted AND NOT positive",
    "n_wrong": "accepted != positive",
    "n_total": "accepted IS NOT NULL",
}


def filter_labelled_samples(samples: DataFrame) -> DataFrame:
    """Keep samples with a non-null ``role_name`` and rename that column to ``label``."""
    return samples.filter(col("role_name").isNotNull()).withColumnRenamed(
        "role_name", "label"
    )


def count_held_out_errors(predictions: DataFrame, model_col: str) -> DataFrame:
    """Return each model's ``is_fitted`` flag and its ``n_wrong`` and ``n_total`` counts on the test split."""
    is_fitted = count("prediction") > 0
    is_test = col("split_name") == "test"
    return predictions.groupBy(model_col).agg(
        is_fitted.alias("is_fitted"),
        when(is_fitted, count_if(is_test & (col("prediction") != col("flag")))).alias(
            "n_wrong"
        ),
        count_if(is_test).alias("n_total"),
    )


def compute_confusion_counts(samples: DataFrame, bank: Bank) -> DataFrame:
    """Compute each model's confusion matrix counts, plus ``n_wrong`` and ``n_total``."""
    counts = [
        count_if(expr(condition)).alias(name)
        for name, condition in OUTCOME_CONDITIONS.items()
    ]
    per_model = _score_labelled_samples(samples, bank).groupBy("role_name").agg(*counts)
    return (
        bank.roles(samples.sparkSession).join(per_model, "role_name", "left").fillna(0)
    )


def compute_threshold_curves(samples: DataFrame, bank: Bank) -> DataFrame:
    """Compute each model's precision, recall and false positive rate at every threshold (``margin >= cutoff``)."""
    cutoff_counts = checkpoint(
        _score_labelled_samples(samples, bank)
        .groupBy("role_name", F.round("margin", CUTOFF_DECIMALS).alias("cutoff"))
        .agg(count("*").alias("n"), count_if("positive").alias("hits"))
    )
    totals = cutoff_counts.groupBy("role_name").agg(
        expr("sum(hits) AS positives"), expr("sum(n - hits) AS negatives")
    )
    # Each block spans one unit of margin, so it contains at most a million cutoffs.
    blocked = cutoff_counts.withColumn("block", rint(-col("cutoff")))
    curves = add_running_totals(
        blocked,
        "role_name",
        "block",
        desc("cutoff"),
        n_accepted=col("n"),
        found=col("hits"),
    )
    return curves.join(
        broadcast(totals), "role_name"
    ).selectExpr(  # Safe to broadcast: one row per model.
        "role_name",
        "cutoff",
        "n_accepted",
        "found / n_accepted AS precision_rate",
        "try_divide(found, positives) AS recall_rate",
        "try_divide(n_accepted - found, negatives) AS false_alarm_rate",
    )


def _score_labelled_samples(samples: DataFrame, bank: Bank) -> DataFrame:
    """Return the ``margin``, prediction (``accepted``) and ground truth (``positive``) per labelled sample and model."""
    scores = bank.scores(bank.add_margins(filter_labelled_samples(samples)), ["label"])
    return scores.selectExpr(
        "role_name",
        "margin",
        "prediction = 1 AS accepted",
        "label = role_name AS positive",
    )
