"""Column expressions for a binary linear classifier: margin, probability, prediction and loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, greatest, lit, log1p, when


def margin(max_features: int) -> Column:
    """Compute the dot product of ``features`` and ``coefficients``, summed in index order, plus ``intercept``.

    The sum is unrolled to ``max_features`` terms, because Spark generates code for that form but interprets lambdas.
    """
    products = [
        f"coalesce(get(features, {i}) * get(coefficients, {i}), 0)"
        for i in range(max_features)
    ]
    return expr(" + ".join(products) or "0") + col("intercept")


def probability(margin: Column) -> Column:
    """Apply the logistic function, which saturates at exactly 0 or 1 for extreme margins."""
    return 1 / (1 + exp(-margin))


def prediction(margin: Column) -> Column:
    """Return 1 for a strictly positive margin, so a probability of exactly 0.5 predicts the negative class."""
    return (margin > 0).cast("int")


def verdict(
    prediction: Column,
    positive_label: str = "suitable",
    negative_label: str = "not suitable",
) -> Column:
    """Map a binary prediction to a text label."""
    return when(prediction == 1, positive_label).otherwise(negative_label)


def log_loss(margin: Column) -> Column:
    """Compute ``-ln(probability)`` without overflow. Pass the negated margin for a negative example."""
    return greatest(-margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
