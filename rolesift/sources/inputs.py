"""Load job inputs from their paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from rolesift.operators.lexicon import upsert_domain_words
from rolesift.operators.matching import Matcher, RoleMatcher, to_requests
from rolesift.operators.mllib_bank import TOKEN_COLUMN, MllibMatcher
from rolesift.operators.recrawls import get_active_postings
from rolesift.operators.segmentation import Segmenter, words_of_postings
from rolesift.runtime import run_concurrently, materialize_to_parquet
from rolesift.settings import RequestColumns
from rolesift.sources import crawler
from rolesift.sources.dictionaries import read_dictionaries
from rolesift.sources.flat_files import read_csv_by_header
from rolesift.sources.models import is_linear_bank, load_bank, load_mllib_bank
from rolesift.sources.posting_store import is_store, load_store
from rolesift.sources.splits import (
    repartition_csv_if_skewed,
    repartition_table_if_skewed,
)
from rolesift.sources.tables import current_folder, read_table

POSTING_FORMATS = ("parquet", "csv", "crawler-csv", "crawler-tsv")


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if needed for expensive per-row processing."""
    folder = current_folder(spark, path)
    return repartition_table_if_skewed(spark.read.parquet(folder), folder)


def read_requests(
    spark: SparkSession, path: str, columns: RequestColumns = RequestColumns()
) -> DataFrame:
    """Read a Parquet table of resumes, or any other keyed texts, as scoring requests."""
    return to_requests(read_texts(spark, path), columns)


def read_postings(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read raw postings, which must have ``title`` and ``description`` columns.

    Args:
        format: ``parquet`` for a table or a posting store. ``csv`` for files with arbitrary columns and a header
            using English or crawler column names. ``crawler-csv`` or ``crawler-tsv`` for the accepted records
            of the crawler's four-column exports.
    """
    if format == "parquet":
        postings = (
            get_active_postings(load_store(spark, path).versions)
            if is_store(spark, path)
            else read_texts(spark, path)
        )
    elif format == "csv":
        postings = repartition_csv_if_skewed(
            read_csv_by_header(spark, path).withColumnsRenamed(
                crawler.HEADER_TO_COLUMN
            ),
            path,
        )
    elif format in POSTING_FORMATS:
        records = crawler.read_records(
            spark, path, kind=format.removeprefix("crawler-")
        )
        postings = repartition_csv_if_skewed(crawler.accepted(records), path)
    else:
        raise ValueError(
            f"Postings come as one of {POSTING_FORMATS}, not as {format!r}."
        )
    if missing_columns := [
        name for name in ("title", "description") if name not in postings.columns
    ]:
        raise ValueError(
            f"The postings at {path} lack {missing_columns}; their columns are {postings.columns}."
        )
    return postings


def read_segmented_postings(
    spark: SparkSession, path: str, lexicon_path: str, format: str = "parquet"
) -> DataFrame:
    """Read complete postings and add their ``words``. Every action reruns segmentation; see ``materialize_words``."""
    inputs = run_concurrently(
        spark,
        lambda: read_postings(spark, path, format),
        lambda: load_segmenter(spark, lexicon_path),
    )
    return words_of_postings(*inputs)


def materialize_words(words: DataFrame) -> DataFrame:
    """Materialize ``posting_id``, ``title`` and ``words`` for a job that reads them several times.

    Postings without an ID column, such as crawler exports, get a surrogate ID that is valid only for this run.
    """
    has_id = "posting_id" in words.columns
    posting_id = (
        col("posting_id").cast("bigint") if has_id else monotonically_increasing_id()
    )
    return materialize_to_parquet(
        words.select(posting_id.alias("posting_id"), "title", "words")
    )


def load_segmenter(
    spark: SparkSession, lexicon_path: str, dictionaries: str | None = None
) -> Segmenter:
    """Build a segmenter from a lexicon table, upserting words from the ``dictionaries`` directory if given."""
    lexicon = read_table(spark, lexicon_path)
    if dictionaries is not None:
        lexicon = upsert_domain_words(
            lexicon, read_dictionaries(spark, dictionaries).filter("reason IS NULL")
        )
    return Segmenter(lexicon)


def load_matcher(
    spark: SparkSession,
    lexicon_path: str,
    model_dir: str,
    dictionaries: str | None = None,
) -> Matcher:
    """Build a matcher from the model bank in ``model_dir`` and a segmenter from ``load_segmenter``."""
    inputs = run_concurrently(
        spark,
        lambda: load_segmenter(spark, lexicon_path, dictionaries),
        lambda: load_bank(spark, model_dir),
    )
    return Matcher(*inputs)


def load_any_matcher(
    spark: SparkSession,
    lexicon_path: str,
    model_dir: str,
    dictionaries: str | None = None,
    roles: Sequence[str] | None = None,
    token_column: str = TOKEN_COLUMN,
) -> RoleMatcher:
    """Like ``load_matcher``, but also supports MLlib models; see ``load_mllib_bank`` for ``roles``."""
    if roles is None and is_linear_bank(spark, model_dir):
        return load_matcher(spark, lexicon_path, model_dir, dictionaries)
    inputs = run_concurrently(
        spark,
        lambda: load_segmenter(spark, lexicon_path, dictionaries),
        lambda: load_mllib_bank(spark, model_dir, roles),
    )
    return MllibMatcher(*inputs, token_column)
