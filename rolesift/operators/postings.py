"""Cleaning of crawled postings, and title-level aggregations that do not need segmentation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    collect_list,
    count,
    desc,
    greatest,
    least,
    length,
    sort_array,
    struct,
    substr,
)

from rolesift.functions.text import strip_list_formatting
from rolesift.operators.skew import (
    add_quantile_block,
    add_row_index,
    add_running_totals,
)

TEXT_CHUNK_LENGTH = 100_000


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or an empty string in any column, including columns that no job uses."""
    for name, dtype in df.dtypes:
        column = col(f"`{name}`")
        df = df.filter(column != "" if dtype == "string" else column.isNotNull())
    return df


def clean_text_rows(df: DataFrame, text_column: str = "description") -> DataFrame:
    """Drop incomplete rows and strip the crawler's list formatting from the text, which may leave it empty."""
    return drop_incomplete(df).withColumn(
        text_column, strip_list_formatting(text_column)
    )


def count_titles(postings: DataFrame) -> DataFrame:
    """Count the postings per ``title`` as ``n_postings``."""
    return postings.groupBy("title").agg(count("*").alias("n_postings"))


def class_order() -> list[Column]:
    """Return the sort order for class IDs: descending posting count, then title by code point."""
    return [desc("n_postings"), asc("title")]


def assign_class_ids(title_counts: DataFrame) -> DataFrame:
    """Add ``class_id`` to rows of ``title`` and ``n_postings``, starting at 0 for the most frequent title."""
    indexed, _ = add_row_index(title_counts, class_order(), "class_id")
    return indexed


def get_top_titles(title_counts: DataFrame, limit: int) -> list[str]:
    """Return the first ``limit`` titles in class order, without assigning class IDs to all titles."""
    return [
        row.title for row in title_counts.orderBy(*class_order()).limit(limit).collect()
    ]


def concat_descriptions_by_title(
    postings: DataFrame, chunk_length: int = TEXT_CHUNK_LENGTH
) -> DataFrame:
    """Concatenate each title's cleaned descriptions in ``posting_id`` order, in chunks of ``chunk_length`` code points.

    Each description is assigned its offset in the concatenated text and split at chunk boundaries, so no task
    has to hold more than one chunk of a title's text.
    """
    cleaned = clean_text_rows(add_quantile_block(postings, "posting_id", "block"))
    with_offsets = add_running_totals(
        cleaned, "title", "block", "posting_id", end=length("description")
    )
    spans = (
        with_offsets.selectExpr(
            "title", "description", "end", "end - length(description) AS start"
        )
        .filter("start < end")
        .selectExpr(
            "*",
            f"explode(sequence(start div {chunk_length}, (end - 1) div {chunk_length})) AS piece",
        )
    )
    slice_start = greatest("start", col("piece") * chunk_length)
    slice_end = least("end", (col("piece") + 1) * chunk_length)
    fragment = substr(
        "description",
        (slice_start - col("start") + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    fragments = sort_array(collect_list(struct("start", fragment.alias("text"))))
    return spans.groupBy("title", (col("piece") + 1).cast("int").alias("piece_no")).agg(
        array_join(fragments["text"], "").alias("piece_text")
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return ``key_value`` (as a string) and ``n_rows`` for each non-null key that appears in more than one row."""
    duplicates = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    return duplicates.select(col(key).cast("string").alias("key_value"), "n_rows")
