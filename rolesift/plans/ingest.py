"""Queries that ingest, clean and validate postings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rolesift.jobs.ingest import create_store, load_exports, merge_recrawls
from rolesift.operators.postings import (
    clean_text_rows,
    count_titles,
    assign_class_ids,
    find_duplicate_keys,
    concat_descriptions_by_title,
)
from rolesift.plans.context import QueryContext
from rolesift.sources.deliveries import audit_deliveries
from rolesift.sources.tables import write_table

CHECKED_KEYS = [
    "resumes.request_id",
    "posting_recrawls.posting_id",
    "posting_files.file_name",
    "base_lexicon.word",
]


def ingest_posting_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete, well-formed records from the crawler's CSV exports and quarantine the rest.

    Archived exports are restored as files before loading. A valid record has exactly four fields, none of
    them empty. Duplicates are retained, including those from a file that was delivered twice.
    """
    ctx = QueryContext(spark, data_dir)
    return load_exports(
        spark, ctx.export_folder("csv"), ctx.scratch("loaded"), "csv"
    ).accepted


def ingest_posting_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete, well-formed records from the crawler's TSV exports and quarantine the rest.

    The CSV rules apply, except that every line is a record and quotes are treated as literal characters.
    """
    ctx = QueryContext(spark, data_dir)
    return load_exports(
        spark, ctx.export_folder("tsv"), ctx.scratch("loaded"), "tsv"
    ).accepted


def audit_posting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that a load would accept or reject per delivered file, with rejection reasons.

    ``n_multiline`` counts the accepted records with an embedded newline, which a line-based reader would
    split incorrectly.
    """
    return audit_deliveries(QueryContext(spark, data_dir).texts("posting_files"))


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete postings, strip the crawler's list formatting and write the result to a table.

    A posting is incomplete if any column is null or empty. The first character and all ASCII quotes are removed
    from each description; the row is retained even if this leaves the description empty.
    """
    ctx = QueryContext(spark, data_dir)
    cleaned = clean_text_rows(ctx.table("postings")).select(
        "posting_id", "title", "education", "description"
    )
    return write_table(cleaned, ctx.scratch("cleaned"))


def index_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete postings per title and assign class ids, starting at 0 for the most frequent.

    Class ids are contiguous. Titles with equal counts are sorted by code point.
    """
    title_counts = count_titles(
        clean_text_rows(QueryContext(spark, data_dir).table("postings"))
    )
    return assign_class_ids(title_counts).select("title", "class_id", "n_postings")


def title_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each title's descriptions into one document, split into numbered chunks that fit in a row.

    Descriptions are joined without a separator in ascending ``posting_id`` order and split every 100,000 code points.
    """
    return concat_descriptions_by_title(QueryContext(spark, data_dir).table("postings"))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the input tables that would inflate counts or cause join fan-out."""
    ctx = QueryContext(spark, data_dir)

    def find_duplicates(key_name: str) -> DataFrame:
        table, column = key_name.split(".")
        return find_duplicate_keys(ctx.table(table), column).select(
            lit(key_name).alias("key_name"), "*"
        )

    return reduce(DataFrame.union, map(find_duplicates, CHECKED_KEYS))


def upsert_recrawled_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge re-crawled updates, inserts and deletes into the stored postings and return the result.

    The most recently crawled version is used. ``origin`` indicates whether a posting was kept, updated or inserted.
    """
    ctx = QueryContext(spark, data_dir)
    store_dir = ctx.scratch("store")
    create_store(spark, ctx.path("postings"), store_dir)
    return merge_recrawls(spark, ctx.path("posting_recrawls"), store_dir)
