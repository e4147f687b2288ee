"""Streaming ingestion and profiling of job postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rolesift.functions.text import strip_list_formatting
from rolesift.operators.profiles import (
    TERM_COUNTS_SCHEMA,
    TitleProfiles,
    add_title_tallies,
    count_terms_by_title,
)
from rolesift.operators.segmentation import Segmenter, words_of_postings
from rolesift.runtime import materialize_to_parquet
from rolesift.settings import Limits
from rolesift.sources import crawler
from rolesift.sources.tables import write_table
from rolesift.streaming.sinks import AppendOnlyTable, MergeOnReadTable

RECORDS_SCHEMA = ", ".join(
    f"{name} string"
    for name in [*crawler.FIELDS, "raw_record", "source_file", "status"]
)


def ingest_export_stream(
    exports: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Ingest each file from ``crawler.read_export_stream`` once, cleaning the descriptions of accepted records.

    Each micro-batch is read as a static table, so large files are split across tasks as in a batch load. Accepted
    and rejected records share one table, so each file is parsed once and both sets are committed together.
    """

    def load_batch(batch_df: DataFrame) -> DataFrame:
        cleaned = when(
            col("status") == "accepted", strip_list_formatting("description")
        ).otherwise(col("description"))
        return crawler.read_export_batch(batch_df).withColumn("description", cleaned)

    return crawler.accepted(
        _records_table(output).follow(exports, load_batch, output, every), "source_file"
    )


def read_loaded_postings(spark: SparkSession, output: str) -> DataFrame:
    """Read the records accepted so far by ``ingest_export_stream``, with their ``source_file``."""
    return crawler.accepted(_records_table(output).read(spark), "source_file")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the records rejected so far by ``ingest_export_stream``, with the rejection ``reason``."""
    return crawler.rejected(_records_table(output).read(spark))


def count_streaming_words(
    postings: DataFrame, segmenter: Segmenter, output: str, every: str | None = None
) -> None:
    """Maintain running counts of all words per title, so that initially rare words are not undercounted later."""
    table = _word_counts_table(output)
    table.follow(
        postings,
        lambda batch_df: count_terms_by_title(words_of_postings(batch_df, segmenter)),
        output,
        every,
    )


def publish_keywords(
    spark: SparkSession, output: str, limits: Limits = Limits()
) -> DataFrame:
    """Write keywords for all postings counted so far to ``<output>/keywords``. Safe to call while the stream runs.

    A single new posting can change every weight, so keywords are computed on demand rather than per batch.
    """
    keywords = TitleProfiles(
        materialize_to_parquet(_word_counts_table(output).read(spark)), limits
    ).keywords
    return write_table(
        keywords.select("title", "term", "tf", "score", "ranking"), f"{output}/keywords"
    )


def _records_table(output: str) -> AppendOnlyTable:
    return AppendOnlyTable(f"{output}/records", RECORDS_SCHEMA)


def _word_counts_table(output: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        f"{output}/word_counts", TERM_COUNTS_SCHEMA, add_title_tallies
    )
