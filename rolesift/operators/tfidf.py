"""Build a vocabulary from term counts, and compute TF-IDF weights with a vocabulary or feature hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    get,
    inline,
    log,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    unwrap_udt,
    zip_with,
)

from rolesift.functions.text import drop_empty_tokens
from rolesift.functions.values import array_literal, descending_score_key
from rolesift.functions.vectors import from_mllib_vector
from rolesift.kernels.term_sums import count_term_frequencies
from rolesift.operators.skew import top_k_per_group
from rolesift.operators.tally import NON_EMPTY_ROW_MARKER, count_terms_with_doc_freq
from rolesift.runtime import create_local_df, materialize_to_parquet
from rolesift.settings import Limits

HASH_BUCKETS = 1 << 18
VOCABULARY_SCHEMA = (
    "term string, term_id int, total_count bigint, doc_freq bigint, idf double"
)


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent terms that meet a minimum document frequency.

    ``Limits`` bounds its size, so it is safe to broadcast. ``Limits.min_documents`` applies first and
    ``Limits.vocabulary`` second; ties go to the term that sorts first.

    Attributes:
        terms: sorted by descending count. A term's index in this list is its ``term_id``.
        idf: for each term ``ln((documents + 1) / (doc_freq + 1))``, which is 0 if every document contains it.
        table: the vocabulary as a DataFrame, with each term's ``total_count`` and ``doc_freq``.
    """

    terms: list[str]
    idf: list[float]
    table: DataFrame

    @classmethod
    def over_groups(cls, term_counts: DataFrame, limits: Limits) -> Vocabulary:
        """Build a vocabulary treating each group in ``term_counts``, such as a title, as one document."""
        return cls._choose(term_counts, count("*"), limits)

    @classmethod
    def over_rows(cls, term_counts: DataFrame, limits: Limits) -> Vocabulary:
        """Build a vocabulary treating each input row of ``count_terms_with_doc_freq`` as one document."""
        return cls._choose(term_counts, F.sum("n_holders"), limits)

    @classmethod
    def _choose(
        cls, term_counts: DataFrame, doc_freq: Column, limits: Limits
    ) -> Vocabulary:
        statistics = term_counts.groupBy("term").agg(
            F.sum("tf").alias("total_count"), doc_freq.alias("doc_freq")
        )
        eligible = statistics.filter(
            col("term").isNotNull() & (col("doc_freq") >= limits.min_documents)
        )
        # NON_EMPTY_ROW_MARKER sorts first; its document frequency is the number of documents.
        order = col("term") != NON_EMPTY_ROW_MARKER, desc("total_count"), "term"
        rows = eligible.orderBy(*order).limit(1 + limits.vocabulary).collect()
        selected = rows[1:]
        idf = [
            math.log((rows[0].doc_freq + 1) / (row.doc_freq + 1)) for row in selected
        ]
        entries = [
            (row.term, index, row.total_count, row.doc_freq, idf[index])
            for index, row in enumerate(selected)
        ]
        return cls(
            [row.term for row in selected],
            idf,
            create_local_df(term_counts.sparkSession, entries, VOCABULARY_SCHEMA),
        )

    def weigh(self, counts: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``term_id`` and the TF-IDF ``score`` to rows of ``term`` and ``tf``. Zero scores are kept."""
        joined = counts.join(
            broadcast(self.table.select("term", "term_id", "idf")), "term", how
        )
        return joined.withColumn("score", col("tf") * col("idf")).drop("idf")

    def count_words(self, df: DataFrame) -> DataFrame:
        """Replace ``words`` with the ``count_vectors`` columns using Arrow batches, which is faster on a corpus."""
        terms = pa.array(self.terms, pa.string())

        @arrow_udf("term_ids array<int>, tfs array<int>")
        def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for word_lists in batches:
                yield count_term_frequencies(word_lists, terms)

        return (
            df.withColumn("words", count_terms("words"))
            .select("*", "words.term_ids", "words.tfs")
            .drop("words")
        )

    def scores(self, term_ids: Column | str, tfs: Column | str) -> Column:
        """Return the TF-IDF values of a sparse count vector."""
        return zip_with(term_ids, tfs, self.score)

    def score(self, term_id: Column, tf: Column) -> Column:
        """Return the TF-IDF value of a single term count."""
        return tf * get(array_literal(self.idf, "double"), term_id)

    def term(self, term_id: Column) -> Column:
        """Look up the term for ``term_id``."""
        return get(array_literal(self.terms, "string"), term_id)

    def decode(self, term_ids: Column | str, values: Column | str) -> Column:
        """Convert a sparse vector to a map from term to value."""
        return map_from_arrays(transform(term_ids, self.term), values)


def count_vectors(
    df: DataFrame, tokens: str, terms: Sequence[str], binary: bool = False
) -> DataFrame:
    """Add a sparse count vector of each row's tokens: ``term_ids`` (ascending indices into ``terms``) and ``tfs``.

    With ``binary`` every count is 1. A null array yields an empty vector. No shuffle is needed.
    """
    if not terms:
        return df.withColumns(
            {"term_ids": array_literal([], "int"), "tfs": array_literal([], "int")}
        )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(terms), "_tokens", "_counts", binary=binary
    )
    vectorized = vectorizer.transform(
        df.withColumn("_tokens", coalesce(tokens, array_literal([], "string")))
    )
    vector = unwrap_udt("_counts")
    vector_cols = {
        "term_ids": vector["indices"],
        "tfs": vector["values"].cast("array<int>"),
    }
    return vectorized.withColumns(vector_cols).drop("_tokens", "_counts")


def get_top_terms(weights: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` highest-scoring vocabulary terms per group with their ``ranking``, breaking ties by term."""
    return top_k_per_group(weights, by, [descending_score_key("score"), "term"], k)


def compute_row_tfidf(
    df: DataFrame, key: str, tokens: str, limits: Limits = Limits()
) -> DataFrame:
    """Compute ``term``, ``tf`` and ``score``, treating each row as a document. Null and empty tokens are ignored.

    Only per-term aggregates are shuffled; rows are scored in their existing partitions.
    """
    term_counts = count_terms_with_doc_freq(
        df.select(drop_empty_tokens(tokens).alias("words")), by=[]
    )
    vocabulary = Vocabulary.over_rows(term_counts, limits)
    entry = inline(arrays_zip("term_ids", "tfs")).alias("term_id", "tf")
    entries = count_vectors(df, tokens, vocabulary.terms).select(key, entry)
    term_id = col("term_id")
    tf = col("tf").cast("bigint")
    return entries.select(
        key,
        vocabulary.term(term_id).alias("term"),
        tf.alias("tf"),
        vocabulary.score(term_id, tf).alias("score"),
    )


def add_hash_bucket(df: DataFrame) -> DataFrame:
    """Add each term's ``bucket_no`` using MLlib's hash, which is standard MurmurHash3, unlike SQL's ``hash``."""
    hasher = HashingTF(numFeatures=HASH_BUCKETS, inputCol="_term", outputCol="_hashed")
    hashed = hasher.transform(df.withColumn("_term", array("term")))
    buckets, _ = from_mllib_vector("_hashed")
    return hashed.select(*df.columns, buckets[0].alias("bucket_no"))


def compute_hashed_tfidf(counts: DataFrame, doc_col: str) -> DataFrame:
    """Compute TF-IDF over hash buckets instead of a vocabulary: ``bucket_no``, ``tf`` and ``score`` per document."""
    hashed = materialize_to_parquet(
        add_hash_bucket(counts)
        .groupBy(doc_col, "bucket_no")
        .agg(F.sum("tf").alias("tf"))
    )
    n_documents = hashed.agg(count_distinct(doc_col)).scalar()
    doc_freqs = hashed.groupBy("bucket_no").agg(count("*").alias("doc_freq"))
    idf = doc_freqs.select(
        "bucket_no", log((n_documents + 1) / (col("doc_freq") + 1)).alias("idf")
    )
    with_idf = hashed.join(
        broadcast(idf), "bucket_no"
    )  # Broadcasts at most HASH_BUCKETS rows of two numbers.
    return with_idf.select(
        doc_col, "bucket_no", "tf", (col("tf") * col("idf")).alias("score")
    )


def group_terms_by_bucket(counts: DataFrame) -> DataFrame:
    """Return each hash bucket's ``terms`` by descending count, with its ``total_count`` and ``top_share``.

    ``counts`` must have one row per ``term``.
    """
    by_count_desc = sort_array(collect_list(struct(-col("tf"), "term")))
    return (
        add_hash_bucket(counts)
        .groupBy("bucket_no")
        .agg(
            by_count_desc["term"].alias("terms"),
            F.sum("tf").alias("total_count"),
            (F.max("tf") / F.sum("tf")).alias("top_share"),
        )
    )
