"""Scoring and evaluation queries for the deployed keyword models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolesift.jobs import scoring
from rolesift.operators import evaluation, match_reports, matching, tuning
from rolesift.operators.bank import explode_model_slots
from rolesift.operators.postings import clean_text_rows
from rolesift.plans.context import QueryContext
from rolesift.runtime import run_concurrently
from rolesift.sources.models import load_bank


def role_model_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployed model's keywords in feature order, with their coefficients.

    A keyword listed twice occupies two feature slots. Missing coefficients default to 0.
    """
    return explode_model_slots(QueryContext(spark, data_dir).table("role_models"))


def screen_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request with the screening model and write the predictions to a table.

    Resumes are segmented with the base lexicon. The margin is the intercept plus the coefficients of the keywords
    that appear as whole tokens. A request matches only if its margin is above 0.
    """
    ctx = QueryContext(spark, data_dir)
    model_dir = ctx.model_folder(ctx.bank("screen"))
    return scoring.screen(
        spark,
        ctx.path("resumes"),
        ctx.path("base_lexicon"),
        model_dir,
        ctx.scratch("verdicts"),
    )


def match_resumes_to_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's matching roles in the deployed model bank, in bank order, and write them to a table.

    Segmentation includes the domain dictionaries. Roles are scored independently, so any number of them may match.
    """
    ctx = QueryContext(spark, data_dir)
    output_dir = ctx.scratch("matches")
    model_dir, dictionary_dir = run_concurrently(
        spark, lambda: ctx.model_folder(ctx.bank("bank")), ctx.dictionary_folder
    )
    matches = scoring.match(
        spark,
        ctx.path("resumes"),
        ctx.path("base_lexicon"),
        model_dir,
        output_dir,
        dictionary_dir,
    )
    return matches.drop("probabilities")


def score_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score precomputed feature vectors with the saved screening model; invalid vectors get a null score.

    A vector is valid if its length matches the model's feature count and all elements are finite. Values other than
    0 and 1 are used as is.
    """
    ctx = QueryContext(spark, data_dir)
    model_dir = ctx.model_folder(ctx.bank("screen"))
    return matching.score_vectors(
        ctx.table("feature_vectors"), load_bank(spark, model_dir)
    )


def resume_keyword_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each request as a keyword feature vector for the screening model."""
    ctx = QueryContext(spark, data_dir)
    return ctx.screen_matcher().features(ctx.texts("resumes"))


def resume_role_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin, probability and prediction for every request and every role in the model bank."""
    ctx = QueryContext(spark, data_dir)
    return ctx.bank_matcher().scores(ctx.texts("resumes"))


def shortlist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 candidates for each role, scored on their latest resume.

    Only candidates who match the role are listed. Anonymous requests are excluded.
    """
    ctx = QueryContext(spark, data_dir)
    return match_reports.shortlist(ctx.texts("resumes"), ctx.bank_matcher())


def explain_role_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request and matching role, list the role's keywords found in the resume, highest weight first."""
    ctx = QueryContext(spark, data_dir)
    return match_reports.match_reasons(ctx.texts("resumes"), ctx.bank_matcher())


def resume_keyword_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the roles that a request would match with one more keyword, along with the missing keyword."""
    ctx = QueryContext(spark, data_dir)
    return match_reports.keyword_gaps(ctx.texts("resumes"), ctx.bank_matcher())


def role_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each pair of roles matches the same requests, to find models that cannot distinguish them."""
    ctx = QueryContext(spark, data_dir)
    return match_reports.overlap(ctx.texts("resumes"), ctx.bank_matcher())


def role_supply_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of matching postings with the number of matching candidates for each role.

    A candidate counts towards a role if any of their resumes matches it.
    """
    ctx = QueryContext(spark, data_dir)
    return match_reports.compute_supply_and_demand(
        clean_text_rows(ctx.texts("postings")), ctx.texts("resumes"), ctx.bank_matcher()
    )


def domain_term_verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the predictions, across all deployed models, that rolling out the domain dictionaries would change.

    For example, a match is ``lost`` when one of the model's keywords becomes part of a new compound token.
    """
    ctx = QueryContext(spark, data_dir)
    bank, base_segmenter, domain_segmenter = run_concurrently(
        spark, ctx.bank, lambda: ctx.segmenter, ctx.domain_segmenter
    )
    return match_reports.find_verdict_changes(
        ctx.texts("resumes"), bank, base_segmenter, domain_segmenter
    )


def approx_role_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each role's score percentiles over all requests, for setting thresholds by acceptance rate."""
    ctx = QueryContext(spark, data_dir)
    return match_reports.score_percentiles(ctx.texts("resumes"), ctx.bank_matcher())


def role_model_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's confusion matrix counts on the labelled samples."""
    ctx = QueryContext(spark, data_dir)
    return evaluation.compute_confusion_counts(ctx.texts("role_samples"), ctx.bank())


def role_threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's precision, recall and false positives at every threshold.

    The thresholds are the distinct margins of the labelled samples, rounded to 6 decimals.
    """
    ctx = QueryContext(spark, data_dir)
    return evaluation.compute_threshold_curves(ctx.texts("role_samples"), ctx.bank())


def tune_role_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated loss of refitting each deployed model with three penalties, and flag the best.

    Samples are assigned to folds by ``sample_id`` modulo 3.
    """
    ctx = QueryContext(spark, data_dir)
    return tuning.cross_validate(ctx.texts("role_samples"), ctx.bank())
