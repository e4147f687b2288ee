"""Train a model bank: one binary classifier per role on the TF-IDF weights of labelled token lists.

Each model is multinomial naive Bayes on TF-IDF weights (Rennie, Shih, Teevan and Karger, 2003),
whose log-odds are then calibrated by logistic regression (Platt, 1999). Both steps need only counts, so
training takes two passes over the samples, regardless of the number of roles.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rolesift.functions.text import drop_empty_tokens
from rolesift.operators.bank import Bank, RoleModel
from rolesift.operators.logistic import count_patterns, fit_each
from rolesift.operators.tally import count_terms_with_doc_freq
from rolesift.operators.tfidf import Vocabulary
from rolesift.runtime import checkpoint
from rolesift.settings import BANK_LIMITS, Limits, Training

SMOOTHING = 1.0
# Calibration quantises raw log-odds of any magnitude to integers with at most this many significant bits.
LOG_ODDS_BITS = 10
DISTINCT_LOG_ODDS = sys.float_info.max_exp << LOG_ODDS_BITS
CALIBRATION_TRAINING = Training(penalty=1e-4, l1_share=0.0)


def fit_bank(
    samples: DataFrame, roles: Sequence[str], limits: Limits = BANK_LIMITS
) -> Bank:
    """Fit one model per role on ``label`` and ``tokens``. A role lacking positives or negatives stays unfitted."""
    return _calibrate(_fit_naive_bayes(samples, roles, limits), samples)


def _fit_naive_bayes(samples: DataFrame, roles: Sequence[str], limits: Limits) -> Bank:
    """Fit one-vs-rest models whose margin is the log-likelihood ratio of a role against all other labels."""
    words = samples.select("label", drop_empty_tokens("tokens").alias("words"))
    term_counts = checkpoint(count_terms_with_doc_freq(words, ["label"]))
    vocabulary = Vocabulary.over_rows(term_counts, limits)

    # One row of weights per role plus a final row for all other labels, so the matrix is about the size of the bank.
    role_to_index = {role: index for index, role in enumerate(roles)}
    role = when(col("label").isin(list(roles)), col("label")).alias("role")
    sums = vocabulary.weigh(
        term_counts.groupBy(role, "term").agg(F.sum("tf").alias("tf"))
    )
    sums = sums.select("role", "term_id", "score").toArrow().to_pydict()
    weights = np.zeros((len(roles) + 1, len(vocabulary.terms)))
    weights[
        [role_to_index.get(name, len(roles)) for name in sums["role"]], sums["term_id"]
    ] = sums["score"]

    role_weights = weights[:-1]
    rest_weights = weights.sum(axis=0) - weights[:-1]
    coefficients = (
        _smoothed_log_probs(role_weights) - _smoothed_log_probs(rest_weights)
    ) * vocabulary.idf
    return Bank(
        [
            RoleModel(
                name, vocabulary.terms, row.tolist(), intercept=0.0, counts_repeats=True
            )
            for name, row in zip(roles, coefficients)
        ]
    )


def _smoothed_log_probs(weights: np.ndarray) -> np.ndarray:
    smoothed = weights + SMOOTHING
    return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))


def _calibrate(raw_bank: Bank, samples: DataFrame) -> Bank:
    """Apply Platt scaling to each model's margin so that its probabilities match the observed role frequency."""
    bin_width = f"pow(2, greatest(0, floor(log2(abs(margin))) + 1 - {LOG_ODDS_BITS}))"
    examples = raw_bank.scores(raw_bank.add_margins(samples), ["label"]).selectExpr(
        "role_name",
        "int(label = role_name) AS flag",
        f"array(rint(margin / {bin_width}) * {bin_width}) AS features",
    )
    fits = fit_each(
        count_patterns(examples, ["role_name"]),
        ["role_name"],
        DISTINCT_LOG_ODDS,
        CALIBRATION_TRAINING,
    )
    params = {
        fit.role_name: (*fit.coefficients, fit.intercept)
        for fit in fits.filter("intercept IS NOT NULL").collect()
    }
    models = []
    for model in raw_bank.models:
        slope, offset = params.get(model.name, (0.0, None))
        models.append(
            replace(
                model,
                coefficients=[slope * value for value in model.coefficients],
                intercept=offset,
            )
        )
    return Bank(models)
