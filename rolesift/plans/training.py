"""Query plans for training sets, title classifiers and the role model bank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from rolesift.functions.linear import verdict
from rolesift.jobs import scoring
from rolesift.jobs.role_banks import train_bank, train_mllib_bank
from rolesift.jobs.title_classifiers import (
    TrainingResult,
    publish_titles,
    train_title,
    train_titles,
)
from rolesift.operators.bank import Bank
from rolesift.operators.encoding import encode_by_own_title, compute_encoding_skew
from rolesift.operators.matching import Matcher
from rolesift.operators.postings import drop_incomplete
from rolesift.operators.profiles import TitleProfiles
from rolesift.operators.sampling import sample_examples, build_example_pool
from rolesift.operators.title_training import fit_top_title
from rolesift.plans.context import QueryContext
from rolesift.runtime import checkpoint, run_concurrently, create_local_df
from rolesift.settings import Training
from rolesift.sources.flat_files import write_csv
from rolesift.sources.models import load_bank


def own_keyword_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each posting as 20 binary features indicating which of its own title's keywords it contains.

    Feature i corresponds to the keyword at rank i. Postings whose title has no keywords are dropped.
    """
    words = QueryContext(spark, data_dir).kept_words()
    encoded = encode_by_own_title(words, TitleProfiles.from_words(words, stored=True))
    return encoded.select("posting_id", "title", "features")


def title_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled train and test sets for each frequent title from its postings and sampled negatives.

    A title with p postings gets between 1 and p negatives. Each example goes to the train set with probability 0.7.
    """
    ctx = QueryContext(spark, data_dir)
    profiles = ctx.profiles()
    posting_keys = checkpoint(
        drop_incomplete(ctx.table("postings")).select("posting_id", "title")
    )
    return sample_examples(
        build_example_pool(posting_keys, profiles.titles), profiles.frequent
    )


def encoding_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each frequent title, compare its negatives encoded with their own keywords and with the target's.

    A large gap between ``negative_own_hits`` and ``negative_target_hits`` indicates training-serving skew for a
    classifier trained with the ``own`` encoding.
    """
    return compute_encoding_skew(QueryContext(spark, data_dir).words())


def train_title_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the ninth most frequent title's classifier from CSV postings, using the ``own`` encoding.

    Returns the saved model's prediction for every train and test example. If there are fewer than nine
    frequent titles, the last one is used.
    """
    ctx = QueryContext(spark, data_dir)
    csv_dir = ctx.scratch("postings-csv")
    output_dir = ctx.scratch("classifier")
    write_csv(ctx.texts("postings"), csv_dir, header=True)
    return train_title(
        spark,
        csv_dir,
        ctx.path("base_lexicon"),
        output_dir,
        encoding="own",
        format="csv",
    ).predictions


def train_frequent_title_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier for each frequent title, and return its predictions on its examples.

    Features use the same encoding as scoring. Predictions are null for a title whose train set is missing a class.
    """
    ctx = QueryContext(spark, data_dir)
    return _run_title_training(ctx, ctx.scratch("classifiers")).predictions


def title_classifier_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frequent title's misclassified and total test counts, and whether its classifier was fitted."""
    ctx = QueryContext(spark, data_dir)
    return _run_title_training(ctx, ctx.scratch("classifiers")).errors


def publish_title_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each frequent title's classifier as an MLlib model and read it back, with its objective history.

    ``n_positive`` and ``n_negative`` count its training rows. If either is 0, nothing is published for the title.
    """
    ctx = QueryContext(spark, data_dir)
    model_dir = ctx.scratch("classifiers")
    _run_title_training(ctx, model_dir)
    return publish_titles(spark, model_dir, ctx.scratch("published"))


def match_resumes_to_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the frequent titles' classifiers and return up to five top-scoring positive matches per request.

    Each title is trained with as many negatives as it has postings. A text without keywords produces no rows.
    """
    ctx = QueryContext(spark, data_dir)
    lexicon_path = ctx.path("base_lexicon")
    model_dir = ctx.scratch("classifiers")
    _run_title_training(ctx, model_dir, Training(negative_share=1.0))
    return scoring.match_titles(
        spark, ctx.path("resumes"), lexicon_path, model_dir, ctx.scratch("matches")
    )


def title_classifier_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword coefficients of the most frequent title's classifier; slot 0 is the intercept.

    The model is fitted on all postings, without sampling or a test split.
    """
    rows = []
    if fit := fit_top_title(QueryContext(spark, data_dir).kept_words()):
        weights = [
            (None, fit.model.intercept),
            *zip(fit.keywords, fit.model.coefficients),
        ]
        rows = [
            (fit.target, slot_no, term, coefficient)
            for slot_no, (term, coefficient) in enumerate(weights)
        ]
    return create_local_df(
        spark, rows, "target string, slot_no int, term string, coefficient double"
    )


def title_classifier_objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial and per-iteration training objective of the most frequent title's classifier.

    The initial value is the label entropy. If the objective is still decreasing at the end, more iterations are needed.
    """
    rows = []
    if fit := fit_top_title(QueryContext(spark, data_dir).kept_words()):
        rows = [
            (fit.target, iteration, objective)
            for iteration, objective in enumerate(fit.objective_history)
        ]
    return create_local_df(
        spark, rows, "target string, iteration int, objective double"
    )


def screen_resumes_with_fitted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the most frequent title's classifier, then return its verdict for each request.

    ``n_present`` is the number of the classifier's keywords found in the resume.
    """
    ctx = QueryContext(spark, data_dir)
    fit = fit_top_title(ctx.kept_words())
    bank = load_bank(spark, ctx.model_folder(Bank([fit.model] if fit else [])))
    requests = Matcher(ctx.segmenter, bank).requests(ctx.texts("resumes"), "term_ids")
    return bank.scores(requests, ["request_id", "term_ids"]).select(
        "request_id",
        col("role_name").alias("target"),
        size("term_ids").alias("n_present"),
        "probability",
        verdict(col("prediction")).alias("verdict"),
    )


def train_role_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a text model for each role in the bank, and return predictions on all labelled samples.

    Only the names of the deployed models are used. All roles share one split and are fitted on its train set only.
    """
    ctx = QueryContext(spark, data_dir)
    return _run_bank_training(ctx, ctx.scratch("bank")).predictions


def train_portable_role_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an MLlib model per bank role for use outside this library, and return the predictions."""
    ctx = QueryContext(spark, data_dir)
    return train_mllib_bank(
        spark, ctx.path("role_samples"), ctx.scratch("bank"), ctx.bank("bank").names
    ).predictions


def match_resumes_with_trained_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model bank, then return each request's probabilities and matching roles.

    Both lists are in bank order. The probability is null for a role that could not be fitted.
    """
    ctx = QueryContext(spark, data_dir)
    bank_dir = ctx.scratch("bank")
    dict_dir, _ = run_concurrently(
        spark, ctx.dictionary_folder, lambda: _run_bank_training(ctx, bank_dir)
    )
    resumes_path = ctx.path("resumes")
    lexicon_path = ctx.path("base_lexicon")
    matches = scoring.match(
        spark,
        resumes_path,
        lexicon_path,
        f"{bank_dir}/model",
        ctx.scratch("matches"),
        dict_dir,
    )
    return matches.drop("candidate_id")


def _run_title_training(
    data: QueryContext, output: str, training: Training = Training()
) -> TrainingResult:
    return train_titles(
        data.spark,
        data.path("postings"),
        data.path("base_lexicon"),
        output,
        training=training,
    )


def _run_bank_training(data: QueryContext, output: str) -> TrainingResult:
    return train_bank(
        data.spark, data.path("role_samples"), output, roles=data.bank("bank").names
    )
