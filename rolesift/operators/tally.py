"""Compute the term counts that downstream steps need in a single pass over a corpus.

A term count table (``tally``) has one row per group and ``term``, with the number of occurrences as ``tf``. Each task
pre-aggregates before the shuffle, and the shuffle key includes the term, so a large group is spread over all tasks.

The same pass counts the input rows using two row markers that cannot collide with a word: the empty string for a row
that has words, and null for a row that has none. Term count tables can be added and subtracted.

With many small groups the table is nearly as large as the text, and too costly to shuffle. Such groups are counted from
bags of words instead: rows of a string ``key``, a ``terms`` array, and the ``tf`` that each array element contributes.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    size,
    sort_array,
    when,
)

from rolesift.kernels.term_sums import add_neighbours, tally_chunks, vectorise_chunks

NON_EMPTY_ROW_MARKER = ""
ROW_MARKERS = [None, NON_EMPTY_ROW_MARKER]


def count_terms_by_group(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the terms in ``words`` per group. The arrays must not contain nulls or empty strings."""
    terms = rows.select(*by, explode(_words_and_row_marker()).alias("term"))
    return terms.groupBy(*by, "term").agg(count("*").alias("tf"))


def count_terms_with_doc_freq(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count terms as in ``count_terms_by_group``, adding ``n_holders``, the number of rows containing each term."""
    # In a sorted array, a word's first occurrence is the one that differs from its predecessor.
    ordered = rows.select(*by, sort_array("words").alias("words"))
    predecessors = array_prepend("words", None).alias("previous")
    terms = ordered.select(
        *by, inline(arrays_zip(_words_and_row_marker().alias("term"), predecessors))
    )
    is_first = ~col("term").eqNullSafe(col("previous"))
    return terms.groupBy(*by, "term").agg(
        count("*").alias("tf"), count_if(is_first).alias("n_holders")
    )


def merge_term_counts(term_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum a union of term counts, or roll them up to coarser groups. Negative counts retract rows."""
    return (
        term_counts.groupBy(*by, "term").agg(F.sum("tf").alias("tf")).filter("tf != 0")
    )


def drop_row_markers(tally: DataFrame) -> DataFrame:
    """Drop both row markers, leaving only word counts."""
    return tally.filter(col("term") != NON_EMPTY_ROW_MARKER)


def bags_of_words(rows: DataFrame, key: str) -> DataFrame:
    """Convert rows with ``words`` to bags whose totals match ``count_terms_by_group``."""
    return rows.select(
        col(key).alias("key"), _words_and_row_marker().alias("terms"), expr("1L AS tf")
    )


def bags_of_tally(tally: DataFrame, key: str) -> DataFrame:
    """Convert a term count table, or a union of them, to bags."""
    return tally.select(col(key).alias("key"), array("term").alias("terms"), "tf")


def partial_term_counts(bags: DataFrame) -> DataFrame:
    """Pre-aggregate bags into partial term counts by ``key`` within each partition, without a shuffle."""
    return bags.mapInArrow(tally_chunks, "key string, term string, tf bigint")


def get_most_frequent_terms(
    bags: DataFrame, max_terms: int, min_count: int
) -> list[str]:
    """Return the top ``max_terms`` words with at least ``min_count`` occurrences, by descending count, then by word."""
    totals = merge_term_counts(
        drop_row_markers(bags.select(explode("terms").alias("term"), "tf")), by=[]
    )
    ranked = totals.filter(col("tf") >= min_count).orderBy(desc("tf"), "term")
    return [row.term for row in ranked.limit(max_terms).collect()]


def aggregate_bags(bags: DataFrame, terms: Sequence[str | None]) -> DataFrame:
    """Aggregate bags into one sparse vector per ``key``: ascending indices into ``terms`` (``places``) and ``tfs``.

    Each task shuffles only one row per key and input chunk, so even a very large group adds little shuffle cost.
    """
    vocabulary = pa.array(terms, pa.string())
    schema = "key string, places array<int>, tfs array<bigint>"
    partial_vectors = bags.mapInArrow(
        lambda batches: vectorise_chunks(batches, vocabulary), schema
    )
    return (
        partial_vectors.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(add_neighbours, schema)
    )


def _words_and_row_marker() -> Column:
    return concat("words", array(when(size("words") > 0, NON_EMPTY_ROW_MARKER)))
