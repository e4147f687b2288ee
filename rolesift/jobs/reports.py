"""Reporting jobs for any model directory, whether its models were deployed from a table or trained by this library."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rolesift.operators import evaluation, match_reports
from rolesift.sources.inputs import load_matcher, read_texts
from rolesift.sources.models import load_bank
from rolesift.sources.tables import write_table

MATCH_REPORTS = {
    "shortlists": match_reports.shortlist,
    "reasons": match_reports.match_reasons,
    "near-misses": match_reports.keyword_gaps,
    "overlap": match_reports.overlap,
    "percentiles": match_reports.score_percentiles,
}


class EvaluationResult(NamedTuple):
    """Each model's confusion counts at its own threshold and metrics at all thresholds, read back from storage."""

    outcomes: DataFrame
    curves: DataFrame


def report_matches(
    spark: SparkSession,
    report: str,
    resumes: str,
    lexicon: str,
    model: str,
    output: str,
    dictionaries: str | None = None,
) -> DataFrame:
    """Score résumés and write the selected report to the table ``output``.

    ``shortlists`` lists each role's top candidates, ``reasons`` the keywords behind each match, and ``near-misses``
    the rejections that would match with one more keyword. ``overlap`` shows which roles match the same résumés, and
    ``percentiles`` shows each role's score distribution.
    """
    matcher = load_matcher(spark, lexicon, model, dictionaries)
    return write_table(
        MATCH_REPORTS[report](read_texts(spark, resumes), matcher), output
    )


def evaluate_models(
    spark: SparkSession, samples: str, model: str, output: str
) -> EvaluationResult:
    """Evaluate the models in a directory on held-out labelled token lists.

    Each model's confusion counts are written to ``<output>/outcomes``. Its precision, recall and false
    positives at every threshold are written to ``<output>/curves``.
    """
    samples_df = read_texts(spark, samples)
    bank = load_bank(spark, model)
    return EvaluationResult(
        write_table(
            evaluation.compute_confusion_counts(samples_df, bank), f"{output}/outcomes"
        ),
        write_table(
            evaluation.compute_threshold_curves(samples_df, bank), f"{output}/curves"
        ),
    )
