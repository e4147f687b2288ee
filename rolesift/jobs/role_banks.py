"""Jobs that populate model directories by training one model per role or deploying existing models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, inline

from rolesift.functions.text import drop_empty_tokens
from rolesift.functions.values import array_literal
from rolesift.jobs.title_classifiers import TrainingResult, load_classifier
from rolesift.operators.bank import Bank
from rolesift.operators.evaluation import filter_labelled_samples
from rolesift.operators.mllib_bank import (
    OUTCOME_SCHEMA,
    TOKEN_COLUMN,
    add_outcomes,
    fit_mllib_bank,
)
from rolesift.operators.role_training import fit_bank
from rolesift.operators.sampling import split_name
from rolesift.runtime import checkpoint
from rolesift.settings import BANK_LIMITS, MLLIB_BANK_TRAINING, Limits, Training
from rolesift.sources.inputs import read_texts
from rolesift.sources.models import (
    check_overwrite_allowed,
    load_bank,
    load_mllib_bank,
    load_mllib_classifier,
    save_bank,
    save_mllib_bank,
)
from rolesift.sources.tables import read_table

PREDICTION_COLUMNS = [
    "role_name",
    "sample_id",
    "int(label = role_name) AS flag",
    "split_name",
    "probability",
    "prediction",
]


def train_bank(
    spark: SparkSession,
    samples: str,
    output: str,
    roles: Sequence[str],
    replace: bool = False,
    limits: Limits = BANK_LIMITS,
    training: Training = Training(),
) -> TrainingResult:
    """Train one binary classifier per role from labelled token lists.

    ``<output>/model`` contains a manifest in the order of ``roles`` and a directory per role with its vocabulary and
    weights. ``<output>/errors`` contains each role's test errors. Only the seed and the training fraction are used
    from ``training``.
    """
    check_overwrite_allowed(spark, f"{output}/model", replace)
    samples_df = _split_samples(spark, samples, training)
    save_bank(
        spark,
        fit_bank(samples_df.filter("split_name = 'train'"), roles, limits),
        f"{output}/model",
        replace,
    )

    bank = load_bank(spark, f"{output}/model")
    sample_columns = ["sample_id", "label", "split_name"]
    scores_df = bank.scores(
        checkpoint(bank.add_margins(samples_df).select(*sample_columns, "margins")),
        sample_columns,
    )
    return TrainingResult.report(
        scores_df.selectExpr(*PREDICTION_COLUMNS), "role_name", output
    )


def train_mllib_bank(
    spark: SparkSession,
    samples: str,
    output: str,
    roles: Sequence[str],
    replace: bool = False,
    limits: Limits = BANK_LIMITS,
    training: Training = MLLIB_BANK_TRAINING,
) -> TrainingResult:
    """Like ``train_bank``, but save MLlib models that any Spark program can load without this library.

    Each model reads the ``token`` column. Training takes one pass over the samples per role and iteration, so prefer
    ``train_bank`` unless the models need to be portable.
    """
    check_overwrite_allowed(spark, f"{output}/model", replace)
    samples_df = _split_samples(spark, samples, training)
    models = fit_mllib_bank(
        samples_df.filter("split_name = 'train'"), roles, limits, training
    )
    save_mllib_bank(spark, models, f"{output}/model", replace)

    saved_models = load_mllib_bank(spark, f"{output}/model")
    tokens_df = samples_df.select(
        "sample_id",
        "label",
        "split_name",
        drop_empty_tokens("tokens").alias(TOKEN_COLUMN),
    )
    scored_df = checkpoint(add_outcomes(tokens_df, saved_models).drop(TOKEN_COLUMN))
    unfitted = array_literal(
        [{"role_name": role} for role in roles if role not in saved_models],
        OUTCOME_SCHEMA,
    )
    predictions_df = scored_df.select(
        "*", inline(concat("outcomes", unfitted))
    ).selectExpr(*PREDICTION_COLUMNS)
    return TrainingResult.report(predictions_df, "role_name", output)


def deploy_models(
    spark: SparkSession,
    role_models: str,
    model: str,
    kind: str = "bank",
    replace: bool = False,
) -> None:
    """Save the keyword models of one kind, ``bank`` or ``screen``, from a table to a model directory."""
    save_bank(
        spark, Bank.from_table(read_table(spark, role_models), kind), model, replace
    )


def deploy_titles(
    spark: SparkSession,
    classifiers: str,
    titles: Sequence[str],
    model: str,
    replace: bool = False,
) -> None:
    """Save selected classifiers from the output of ``train_titles`` to a model directory, in the order given."""
    save_bank(
        spark,
        Bank([load_classifier(spark, classifiers, title) for title in titles]),
        model,
        replace,
    )


def import_classifier(
    spark: SparkSession,
    source: str,
    role: str,
    slots: Sequence[str],
    model: str,
    replace: bool = False,
) -> None:
    """Import an MLlib logistic regression over binary keyword features, with its keywords, into a model directory."""
    save_bank(spark, Bank([load_mllib_classifier(source, role, slots)]), model, replace)


def _split_samples(spark: SparkSession, samples: str, training: Training) -> DataFrame:
    return filter_labelled_samples(read_texts(spark, samples)).withColumn(
        "split_name", split_name(training, "sample_id")
    )
