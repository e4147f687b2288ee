"""Tune the regularization penalty for refitting keyword models, using cross-validation on labelled samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    every,
    explode,
    expr,
    pmod,
    row_number,
    when,
)

from rolesift.functions import linear
from rolesift.functions.values import array_literal
from rolesift.operators.bank import Bank
from rolesift.operators.encoding import add_keyword_features
from rolesift.operators.evaluation import filter_labelled_samples
from rolesift.operators.logistic import count_patterns, fit_each
from rolesift.operators.tfidf import count_vectors
from rolesift.runtime import checkpoint
from rolesift.settings import Training

PENALTIES = (0.003, 0.03, 0.3)
LOSS_DECIMALS = 12


def cross_validate(
    samples: DataFrame,
    bank: Bank,
    penalties: Sequence[float] = PENALTIES,
    num_folds: int = 3,
    training: Training = Training(),
) -> DataFrame:
    """Compute the validation ``log_loss`` per refitted model and ``penalty``, flagging each model's lowest as ``is_best``.

    The samples are scanned once; all fits and losses are computed from per-fold pattern counts.
    The loss is null if a training set is missing either class. Ties go to the higher penalty.
    """
    num_features = max((len(model.keywords) for model in bank.models), default=0)
    penalty_col = explode(array_literal(penalties, "double"))
    model_keys = ["role_name", "fold", "penalty"]

    validation_counts = checkpoint(
        _count_patterns_by_fold(samples, bank, num_folds, num_features)
    )
    train_counts = _sum_training_folds(validation_counts, num_folds).withColumn(
        "penalty", penalty_col
    )
    models = checkpoint(
        fit_each(train_counts, model_keys, 2**num_features, training).select(
            *model_keys, "coefficients", "intercept"
        )
    )

    # Safe to broadcast: there is one row per role, fold and penalty, regardless of the sample count.
    scored = validation_counts.withColumn("penalty", penalty_col).join(
        broadcast(models), model_keys, "left"
    )
    losses = (
        scored.withColumn("margin", linear.margin(num_features))
        .groupBy("role_name", "penalty")
        .agg(_mean_log_loss())
    )

    param_grid = bank.roles(samples.sparkSession).withColumn("penalty", penalty_col)
    rank_window = Window.partitionBy("role_name").orderBy(
        asc_nulls_last("log_loss"), desc("penalty")
    )
    is_best = (row_number().over(rank_window) == 1) & col("log_loss").isNotNull()
    return param_grid.join(losses, ["role_name", "penalty"], "left").withColumn(
        "is_best", is_best
    )


def _count_patterns_by_fold(
    samples: DataFrame, bank: Bank, num_folds: int, num_features: int
) -> DataFrame:
    """Apply ``count_patterns`` to the labelled samples, grouped by model and ``fold``."""
    samples_with_fold = filter_labelled_samples(samples).withColumn(
        "fold", pmod("sample_id", num_folds).cast("int")
    )
    # Scan each sample's tokens once for the whole model bank, so each model only compares integer term ids.
    term_vectors = count_vectors(samples_with_fold, "tokens", bank.terms)
    term_ids = {term: index for index, term in enumerate(bank.terms)}
    keyword_ids = bank.each(
        lambda model: [term_ids.get(keyword) for keyword in model.keywords],
        "array<int>",
    )
    examples = bank.per_role(
        term_vectors, ["label", "fold", "term_ids"], keywords=keyword_ids
    )
    labelled = examples.withColumn("flag", expr("int(label = role_name)"))
    return count_patterns(
        add_keyword_features(labelled, "term_ids", num_features), ["role_name", "fold"]
    )


def _sum_training_folds(pattern_counts: DataFrame, num_folds: int) -> DataFrame:
    """For each ``fold``, sum the pattern counts of all other folds."""
    other_folds = explode(
        array_remove(array_literal(range(num_folds), "int"), col("fold"))
    )
    return (
        pattern_counts.withColumn("fold", other_folds)
        .groupBy("role_name", "fold", "features")
        .agg(
            F.sum("n_positive").alias("n_positive"),
            F.sum("n_examples").alias("n_examples"),
        )
    )


def _mean_log_loss() -> Column:
    """Compute mean log loss from pattern counts and ``margin``, rounded so equal fits tie in any summation order."""
    positives = col("n_positive")
    negatives = expr("n_examples - n_positive")
    margin = col("margin")
    mean = F.sum(
        positives * linear.log_loss(margin) + negatives * linear.log_loss(-margin)
    ) / F.sum("n_examples")
    return when(every(margin.isNotNull()), F.round(mean, LOSS_DECIMALS)).alias(
        "log_loss"
    )
