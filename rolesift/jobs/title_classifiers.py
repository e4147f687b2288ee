"""Train, evaluate and save keyword classifiers for a single title or for all frequent titles."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from rolesift.functions.values import array_literal
from rolesift.operators.bank import Bank, RoleModel
from rolesift.operators.evaluation import count_held_out_errors
from rolesift.operators.logistic import FIT_SCHEMA, count_patterns, fit_each
from rolesift.operators.postings import class_order
from rolesift.operators.profiles import TitleProfiles
from rolesift.operators.skew import lookup
from rolesift.operators.title_training import (
    build_encoded_examples,
    build_examples_for_title,
    predict,
)
from rolesift.runtime import checkpoint, run_concurrently, create_local_df
from rolesift.settings import FEATURED_CLASS, Limits, Training
from rolesift.sources import files
from rolesift.sources.inputs import materialize_words, read_segmented_postings
from rolesift.sources.mllib_classifiers import (
    classifier_folder,
    read_classifiers,
    write_classifier,
    write_classifiers,
)
from rolesift.sources.models import check_overwrite_allowed, load_bank, save_bank
from rolesift.sources.tables import (
    current_folder,
    latest_version,
    live_versions,
    new_version,
    write_table,
)

log = logging.getLogger(__name__)

CLASSIFIER_SCHEMA = f"target string, keywords array<string>, {FIT_SCHEMA}"
EXAMPLE_SCHEMA = "target string, posting_id bigint, flag int, split_name string, features array<int>, wave int"
TARGET_SCHEMA = "target string, keywords array<string>, wave int"
TARGETS_PER_WAVE = 10_000
MAX_WAVES = 16


class TrainingResult(NamedTuple):
    """The saved models' predictions for all examples, and the persisted output of ``count_held_out_errors``."""

    predictions: DataFrame
    errors: DataFrame

    @classmethod
    def report(cls, predictions: DataFrame, by: str, output: str) -> TrainingResult:
        """Write each model's incorrect and total test prediction counts to the ``<output>/errors`` table."""
        return cls(
            predictions,
            write_table(count_held_out_errors(predictions, by), f"{output}/errors"),
        )


def train_title(
    spark: SparkSession,
    postings: str,
    lexicon: str,
    output: str,
    place: int = FEATURED_CLASS,
    encoding: str = "target",
    replace: bool = False,
    format: str = "parquet",
    limits: Limits = Limits(),
    training: Training = Training(),
) -> TrainingResult:
    """Train, save and evaluate a classifier for a single title from raw postings.

    ``place`` is the target's zero-based rank among frequent titles by descending size. The last title is used if
    it is out of range. The model and its keywords are written to ``<output>/model``, and the test errors to
    ``<output>/errors``. ``<output>/report`` contains the coefficients, intercept, objective history and a copy
    of the model in MLlib format. If either class is missing from the training split, no model is saved and all
    predictions are null.
    """
    check_overwrite_allowed(spark, f"{output}/model", replace)
    words = materialize_words(read_segmented_postings(spark, postings, lexicon, format))
    profiles = TitleProfiles.from_words(words, limits, stored=True)
    frequent_titles = profiles.lists.filter("is_frequent").orderBy(*class_order())
    title, keywords = (
        frequent_titles.select("title", "keywords").take(place + 1) or [(None, [])]
    )[-1]
    if title is None:
        examples = create_local_df(spark, [], EXAMPLE_SCHEMA)
    else:
        examples = checkpoint(
            build_examples_for_title(words, profiles, title, encoding, training)
        )

    patterns = count_patterns(examples.filter("split_name = 'train'"), ["target"])
    fits = (
        fit_each(patterns, ["target"], 2**limits.keywords, training)
        .filter("intercept IS NOT NULL")
        .collect()
    )

    def evaluate_model(
        coefficients: Sequence[float], intercept: float | None
    ) -> TrainingResult:
        weights = {
            "coefficients": array_literal(coefficients, "double"),
            "intercept": lit(intercept).cast("double"),
        }
        return TrainingResult.report(
            predict(examples.withColumns(weights), limits.keywords), "target", output
        )

    if not fits:
        log.warning(
            "No model was saved: there is no frequent title, or its train rows lack a flag."
        )
        return evaluate_model([], None)
    fit = {"target": title, "keywords": keywords} | fits[0].asDict()
    model = RoleModel(title, keywords, fit["coefficients"], fit["intercept"])
    save_bank(spark, Bank([model]), f"{output}/model", replace)
    (saved,) = load_bank(spark, f"{output}/model").models
    steps = partial(evaluate_model, saved.coefficients, saved.intercept), partial(
        _log_fit_summary, spark, fit, output
    )
    return run_concurrently(spark, *steps)[0]


def _log_fit_summary(spark: SparkSession, fit: dict, output: str) -> None:
    with new_version(spark, f"{output}/report") as folder:
        files.write_json(spark, f"{folder}/report.json", fit)
        write_classifier(
            create_local_df(spark, [tuple(fit.values())], CLASSIFIER_SCHEMA),
            f"{folder}/mllib",
        )
    log.info("Fitted %s", fit)


def train_titles(
    spark: SparkSession,
    postings: str,
    lexicon: str,
    output: str,
    encoding: str = "target",
    format: str = "parquet",
    targets_per_wave: int = TARGETS_PER_WAVE,
    limits: Limits = Limits(),
    training: Training = Training(),
) -> TrainingResult:
    """Train, save and evaluate a classifier for every frequent title.

    Each run needs its own output folder. Examples are persisted first, partitioned into waves (batches of
    targets), and models are saved after each wave. An interrupted run resumes from the first unsaved wave.
    ``<output>/errors`` lists each target's test errors and flags targets that could not be fitted.
    """
    settings = (
        {"postings": postings, "lexicon": lexicon, "encoding": encoding}
        | asdict(limits)
        | asdict(training)
    )
    if not latest_version(spark, f"{output}/examples"):
        words = materialize_words(
            read_segmented_postings(spark, postings, lexicon, format)
        )
        profiles = TitleProfiles.from_words(words, limits, stored=True)
        targets = profiles.frequent_lists
        examples = build_encoded_examples(words, profiles, encoding, training)
        num_waves = min(1 + targets.count() // targets_per_wave, MAX_WAVES)
        _TrainingInputs(
            settings,
            num_waves,
            targets.select(col("title").alias("target"), "keywords"),
            examples,
        ).save(output)

    inputs = _TrainingInputs.load(spark, output)
    if inputs.settings != settings:
        raise ValueError(
            f"{output} holds a run with other inputs or settings; choose a new output folder."
        )
    last_saved = latest_version(spark, f"{output}/models")
    for wave in range(last_saved.number + 1 if last_saved else 0, inputs.waves):
        in_wave = col("wave") == wave
        patterns = count_patterns(
            inputs.examples.filter(in_wave & (col("split_name") == "train")), ["target"]
        )
        fits = fit_each(patterns, ["target"], 2**limits.keywords, training)
        with new_version(spark, f"{output}/models", wave, whole=False) as folder:
            inputs.targets.filter(in_wave).drop("wave").join(
                fits, "target", "left"
            ).write.parquet(folder)

    weights = saved_classifiers(spark, output).select(
        "target", "coefficients", "intercept"
    )
    examples_with_weights = lookup(inputs.examples, weights, "target", "posting_id")
    return TrainingResult.report(
        predict(examples_with_weights, limits.keywords), "target", output
    )


class _TrainingInputs(NamedTuple):
    """Inputs that ``train_titles`` persists before fitting, so that a resumed run uses the same examples."""

    settings: dict
    waves: int
    targets: DataFrame
    examples: DataFrame

    def save(self, output: str) -> None:
        spark = self.targets.sparkSession
        wave = pmod(xxhash64("target"), self.waves)
        with new_version(spark, f"{output}/examples") as folder:
            files.write_json(
                spark,
                f"{folder}/run.json",
                {"settings": self.settings, "waves": self.waves},
            )
            run_concurrently(
                spark,
                lambda: self.targets.withColumn("wave", wave)
                .write.partitionBy("wave")
                .parquet(f"{folder}/targets"),
                lambda: self.examples.withColumn("wave", wave)
                .write.partitionBy("wave")
                .parquet(f"{folder}/rows"),
            )

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> _TrainingInputs:
        folder = current_folder(spark, f"{output}/examples")
        return cls(
            **files.read_json(spark, f"{folder}/run.json"),
            targets=spark.read.schema(TARGET_SCHEMA).parquet(f"{folder}/targets"),
            examples=spark.read.schema(EXAMPLE_SCHEMA).parquet(f"{folder}/rows"),
        )


def saved_classifiers(spark: SparkSession, output: str) -> DataFrame:
    """Read the models saved by ``train_titles``. Targets that could not be fitted have null weights."""
    folders = [version.folder for version in live_versions(spark, f"{output}/models")]
    if not folders:
        raise FileNotFoundError(f"{output} holds no title classifiers.")
    return spark.read.schema(CLASSIFIER_SCHEMA).parquet(*folders)


def load_classifier(spark: SparkSession, output: str, title: str) -> RoleModel:
    """Load a title's model and ordered keywords from the output of ``train_titles``."""
    row = (
        saved_classifiers(spark, output)
        .filter((col("target") == title) & col("intercept").isNotNull())
        .first()
    )
    if row is None:
        raise KeyError(f"{output} holds no fitted classifier for {title!r}.")
    return RoleModel(title, row.keywords, row.coefficients, row.intercept)


def publish_titles(
    spark: SparkSession, classifiers: str, model: str, replace: bool = False
) -> DataFrame:
    """Publish the classifiers from ``train_titles`` in MLlib format, for services that do not use this library.

    Each model is written to its own folder (see ``get_published_model_path``), with its ordered keywords and
    objective history in the metadata. Models read binary keyword features from ``vector_col``. Return all targets
    joined with the model values read back after publishing, which are null for targets that could not be fitted.
    """
    check_overwrite_allowed(spark, model, replace)
    trained = saved_classifiers(spark, classifiers)
    with new_version(spark, model) as root:
        write_classifiers(trained.filter("intercept IS NOT NULL"), root)
    published = read_classifiers(spark, root).select(
        "target", "coefficients", "intercept", "objective_history"
    )
    return trained.select("target", "n_positive", "n_negative", "keywords").join(
        published, "target", "left"
    )


def get_published_model_path(spark: SparkSession, model: str, title: str) -> str:
    """Return the path that ``publish_titles`` wrote for a title, for use with ``LogisticRegressionModel.load``."""
    return classifier_folder(current_folder(spark, model), title)
