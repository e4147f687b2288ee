"""Schemas and a reader for the input tables, stored in one directory as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rolesift.sources.splits import repartition_table_if_skewed

_POSTING_FIELDS_DDL = "title string, education string, description string, city string, crawled_at timestamp"

SCHEMAS = {
    "postings": f"posting_id bigint, {_POSTING_FIELDS_DDL}",
    "posting_recrawls": f"recrawl_id bigint, posting_id bigint, {_POSTING_FIELDS_DDL}, withdrawn boolean",
    "posting_files": "file_id bigint, file_name string, file_text string",
    "resumes": "request_id bigint, candidate_id bigint, received_at timestamp, resume_text string",
    "role_samples": "sample_id bigint, role_name string, tokens array<string>",
    "feature_vectors": "vector_id bigint, features array<double>",
    "base_lexicon": "word string, freq bigint",
    "domain_dict_lines": "file_name string, line_no bigint, line_text string",
    "role_models": (
        "role_name string, model_kind string, role_order bigint, "
        "keyword_list string, coefficients array<double>, intercept double"
    ),
    "documents": "doc_id bigint, text string, lang string, source string",
}


@dataclass(frozen=True)
class DataFolder:
    """Reads the tables in a data directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table without repartitioning it."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def texts(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if needed for expensive per-row processing."""
        return repartition_table_if_skewed(self.table(name), self.path(name))
