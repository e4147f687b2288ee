"""Logistic regression training on binary keyword features.

Examples with identical features are interchangeable, so the data is read once and aggregated to counts per
feature pattern. Twenty binary features allow about a million patterns regardless of the number of examples, and
every optimiser iteration runs on those counts.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rolesift.kernels.newton import fit_logistic
from rolesift.runtime import checkpoint, create_local_df, get_parallelism
from rolesift.settings import Training

VECTOR_COLUMN = "vector_col"  # Input column of saved title classifiers; downstream users must populate it.
TASK_PATTERNS = 1 << 20
CONVERGENCE_TOLERANCE = 1e-9
FIT_FIELDS = {
    "n_positive": ("bigint", pa.int64()),
    "n_negative": ("bigint", pa.int64()),
    "coefficients": ("array<double>", pa.list_(pa.float64())),
    "intercept": ("double", pa.float64()),
    "objective_history": ("array<double>", pa.list_(pa.float64())),
}
FIT_SCHEMA = ", ".join(f"{name} {dtype}" for name, (dtype, _) in FIT_FIELDS.items())


def count_patterns(examples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate rows of ``features`` and ``flag`` to ``n_positive`` and ``n_examples`` per distinct feature vector."""
    return examples.groupBy(*by, "features").agg(
        F.sum("flag").alias("n_positive"), count("*").alias("n_examples")
    )


def add_feature_vector(df: DataFrame) -> DataFrame:
    """Add ``features`` as the dense MLlib vector expected by models from ``fit_single_model``."""
    return df.withColumn(VECTOR_COLUMN, array_to_vector("features"))


def fit_single_model(
    patterns: DataFrame, training: Training = Training()
) -> LogisticRegressionModel | None:
    """Run one distributed MLlib fit on ``count_patterns`` output. Return ``None`` if either class is missing."""
    weights_by_label = expr(
        "stack(2, 1, double(n_positive), 0, double(n_examples - n_positive)) AS (flag, weight)"
    )
    weighted = checkpoint(
        patterns.select("features", weights_by_label).filter("weight > 0")
    )
    totals = weighted.selectExpr(
        "min(flag) < max(flag)", "sum(weight)", "sum(weight * weight)"
    )
    has_both_classes, n, sum_squared_weights = totals.first()
    if not has_both_classes:
        return None

    # MLlib uses reliability weights rather than frequency weights, which inflates all its standard deviations by the
    # same factor. Scaling the L1 and L2 penalties to compensate recovers the objective of the unaggregated examples.
    std_inflation = math.sqrt((n - 1) / (n - sum_squared_weights / n))
    l1 = training.penalty * training.l1_share / std_inflation
    l2 = training.penalty * (1 - training.l1_share) / std_inflation**2
    estimator = LogisticRegression(
        featuresCol=VECTOR_COLUMN,
        labelCol="flag",
        weightCol="weight",
        regParam=l1 + l2,
        elasticNetParam=l1 / (l1 + l2) if training.penalty else 0.0,
        maxIter=training.max_iterations,
        tol=CONVERGENCE_TOLERANCE,
    )
    return estimator.fit(add_feature_vector(weighted))


def fit_each(
    patterns: DataFrame,
    by: Sequence[str],
    max_patterns: int,
    training: Training = Training(),
) -> DataFrame:
    """Fit one model per group of ``count_patterns`` output, in parallel.

    Args:
        by: the grouping columns. A column named ``penalty`` overrides ``training.penalty``.
        max_patterns: an upper bound on the rows per group. Groups of up to ``TASK_PATTERNS`` rows are fitted in one
            task. If the bound is higher, group sizes are computed and oversized groups use ``fit_single_model``.

    Returns:
        The ``by`` and ``FIT_FIELDS`` columns. The last three are null if the group is missing either class.
    """
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in patterns.select(*by).dtypes
    )
    schema = f"{key_schema}, {FIT_SCHEMA}"
    if max_patterns <= TASK_PATTERNS:
        return _fit_grouped_models(patterns, by, schema, training)

    patterns = remaining = checkpoint(patterns)
    large_fits = []
    class_counts = F.sum("n_positive"), expr("sum(n_examples - n_positive)")
    group_sizes = patterns.groupBy(*by).agg(*class_counts, count("*").alias("count"))
    for group in (
        group_sizes.filter(col("count") > TASK_PATTERNS).drop("count").collect()
    ):
        in_group = reduce(
            operator.and_, (col(name).eqNullSafe(group[name]) for name in by)
        )
        penalty = group["penalty"] if "penalty" in by else training.penalty
        model = fit_single_model(
            patterns.filter(in_group), replace(training, penalty=penalty)
        )
        result = model and (
            model.coefficients.toArray().tolist(),
            model.intercept,
            model.summary.objectiveHistory,
        )
        large_fits.append((*group, *(result or ())))
        remaining = remaining.filter(~in_group)
    return _fit_grouped_models(remaining, by, schema, training).union(
        create_local_df(patterns.sparkSession, large_fits, schema)
    )


def _fit_grouped_models(
    patterns: DataFrame, by: Sequence[str], schema: str, training: Training
) -> DataFrame:
    default_penalty = training.penalty
    l1_ratio = training.l1_share
    max_iterations = training.max_iterations
    result_schema = pa.schema({name: dtype for name, (_, dtype) in FIT_FIELDS.items()})

    def fit_group(group: pa.Table) -> pa.Table:
        positives = group["n_positive"].to_numpy()
        totals = group["n_examples"].to_numpy()
        result = [positives.sum(), (totals - positives).sum()]
        if all(result):
            features = (
                group["features"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(group), -1)
            )
            penalty = (
                group["penalty"][0].as_py() if "penalty" in by else default_penalty
            )
            result += fit_logistic(
                features, positives, totals, penalty, l1_ratio, max_iterations
            )
        keys = group.select(by)[:1]
        row = keys.to_pylist()[0] | dict(zip(result_schema.names, result))
        return pa.Table.from_pylist([row], pa.schema([*keys.schema, *result_schema]))

    return (
        patterns.repartition(get_parallelism(patterns.sparkSession), *by)
        .groupBy(*by)
        .applyInArrow(fit_group, schema)
    )
