"""Jobs that ingest crawler exports, clean postings, and merge re-crawls into the posting store."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rolesift.operators.postings import clean_text_rows
from rolesift.operators.recrawls import PostingStore, get_active_postings
from rolesift.runtime import checkpoint, run_concurrently
from rolesift.sources import crawler
from rolesift.sources.inputs import read_postings
from rolesift.sources.posting_store import load_store, save_store
from rolesift.sources.tables import read_table, write_table


class LoadResult(NamedTuple):
    """The accepted and quarantined records of a load, read back from storage."""

    accepted: DataFrame
    quarantine: DataFrame

    @classmethod
    def write(
        cls,
        accepted_df: DataFrame,
        rejected_df: DataFrame,
        output: str,
        table_name: str,
    ) -> LoadResult:
        """Write accepted records to ``<output>/<table_name>`` and rejected records to ``<output>/quarantine``."""
        tables = run_concurrently(
            accepted_df.sparkSession,
            lambda: write_table(accepted_df, f"{output}/{table_name}"),
            lambda: write_table(rejected_df, f"{output}/quarantine"),
        )
        return cls(*tables)


def load_exports(
    spark: SparkSession, exports: str, output: str, kind: str = "csv"
) -> LoadResult:
    """Load a directory of the crawler's ``csv`` or ``tsv`` exports.

    Accepted records are written to ``<output>/postings``. Malformed and incomplete records go to
    ``<output>/quarantine`` with a rejection reason. Reruns overwrite both tables, so the job is idempotent.
    """
    # Rebalance so that the many small export files do not produce many small output files.
    records_df = checkpoint(
        crawler.read_records(spark, exports, kind).hint("rebalance")
    )
    return LoadResult.write(
        crawler.accepted(records_df), crawler.rejected(records_df), output, "postings"
    )


def write_clean_postings(
    spark: SparkSession, postings: str, output: str, format: str = "parquet"
) -> DataFrame:
    """Drop incomplete postings, strip the crawler's list formatting, and write the result to ``output``.

    The table is for external consumers. Jobs in this library expect raw postings and do their own cleaning.
    """
    return write_table(clean_text_rows(read_postings(spark, postings, format)), output)


def create_store(spark: SparkSession, postings: str, store: str) -> DataFrame:
    """Copy a postings table into a store that re-crawls can be merged into."""
    saved_store = save_store(
        PostingStore.from_first_crawl(read_table(spark, postings)), store
    )
    return get_active_postings(saved_store.versions)


def merge_recrawls(
    spark: SparkSession, recrawls: str, store: str, compact: bool = False
) -> DataFrame:
    """Merge updated, new and withdrawn postings into a store, and return its active postings.

    Only the changes are written, unless ``compact`` is set, which rewrites the whole store. Readers see the
    previous version until the job finishes.
    """
    merged_store = load_store(spark, store).merge(read_table(spark, recrawls)).store
    return get_active_postings(
        save_store(
            merged_store.compacted() if compact else merged_store, store
        ).versions
    )
