"""Queries that export files for use outside the cluster and read them back as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from rolesift.jobs import exports
from rolesift.plans.context import QueryContext
from rolesift.settings import FEATURED_CLASS


def frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the titles with enough postings to train a classifier, and their counts, to CSV.

    A frequent title has at least one keyword and more than 100 complete postings.
    """
    ctx = QueryContext(spark, data_dir)
    return exports.export_title_counts(
        spark, ctx.path("postings"), ctx.path("base_lexicon"), ctx.scratch("titles")
    )


def export_title_postings_csv(
    spark: SparkSession, data_dir: str, class_id: int = FEATURED_CLASS
) -> DataFrame:
    """Export one title's cleaned postings to CSV files that round-trip losslessly."""
    ctx = QueryContext(spark, data_dir)
    return exports.export_postings(
        spark, ctx.path("postings"), ctx.scratch("postings-csv"), class_id
    )


def export_keyword_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each title's keywords as a text line in the quoted format used by deployed models."""
    ctx = QueryContext(spark, data_dir)
    lines = exports.export_keywords(
        spark, ctx.path("postings"), ctx.path("base_lexicon"), ctx.scratch("lists")
    )
    return _with_leading_number(lines, "\t", "class_id")


def export_training_lines(
    spark: SparkSession, data_dir: str, class_id: int = FEATURED_CLASS
) -> DataFrame:
    """Export one title's positives and all candidate negatives as labelled text lines for external training tools.

    Each line contains the posting id, class id, binary label and the 20 binary features from ``own_keyword_features``.
    """
    ctx = QueryContext(spark, data_dir)
    postings_path = ctx.path("postings")
    lexicon_path = ctx.path("base_lexicon")
    lines = exports.export_examples(
        spark, postings_path, lexicon_path, ctx.scratch("examples"), class_id
    )
    return _with_leading_number(lines, ",", "posting_id")


def _with_leading_number(lines: DataFrame, separator: str, name: str) -> DataFrame:
    return lines.select(
        substring_index("line_text", separator, 1).cast("bigint").alias(name),
        "line_text",
    )
