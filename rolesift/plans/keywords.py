"""Queries for vocabularies, TF-IDF weights and keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from rolesift.functions.text import extract_words
from rolesift.jobs.keywords import build_keyword_state, build_keywords, refresh_keywords
from rolesift.operators import profiles, tfidf
from rolesift.operators.postings import clean_text_rows
from rolesift.operators.tally import count_terms_by_group, drop_row_markers
from rolesift.plans.context import QueryContext

TOP_WEIGHTS_SQL = """
    WITH strongest AS (
        SELECT title, term, score, rint(score * 1e9) AS merit FROM title_weights
        ORDER BY merit DESC, title, term LIMIT 10
    )
    SELECT row_number() OVER (ORDER BY merit DESC, title, term) AS ranking, title, term, score FROM strongest
"""


def build_title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top 20 keywords for each job title from raw postings and write them to a table.

    Each title's postings form one document. Terms are scored by count times inverse document frequency. Only terms
    in ``title_vocabulary`` are ranked, including those with a score of 0. Ties are broken by ascending term.
    """
    ctx = QueryContext(spark, data_dir)
    return build_keywords(
        spark, ctx.path("postings"), ctx.path("base_lexicon"), ctx.scratch("keywords")
    )


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 400 most frequent terms used by at least ten titles, with their inverse document frequency.

    ``idf`` is ``ln((m + 1) / (doc_freq + 1))``, where m is the number of titles with at least one word.
    """
    return QueryContext(spark, data_dir).profiles().vocabulary.table


def title_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and TF-IDF score of each vocabulary term for every title that uses it."""
    return (
        QueryContext(spark, data_dir)
        .profiles()
        .weights.select("title", "term", "tf", "score")
    )


def title_weight_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's weights as a sparse vector and as a term-to-score map.

    A title with only out-of-vocabulary words gets empty arrays and an empty map.
    """
    return profiles.decode_vectors(QueryContext(spark, data_dir).profiles())


def title_keyword_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's class id and its keywords in feature order."""
    return QueryContext(spark, data_dir).profiles().numbered_lists()


def top_weights_from_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL views ``title_weight_maps`` and ``title_weights``, and return the ten highest weights."""
    profiles.create_weight_views(QueryContext(spark, data_dir).profiles())
    return spark.sql(TOP_WEIGHTS_SQL)


def max_term_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vocabulary term's highest score and the corresponding title."""
    return profiles.get_top_title_per_term(QueryContext(spark, data_dir).profiles())


def keyword_rank_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the keywords to one row per title, with a count column and a term column for each rank."""
    return profiles.pivot_keywords(QueryContext(spark, data_dir).profiles())


def hashed_title_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF over all of each title's terms using feature hashing, which needs no vocabulary.

    A term's bucket is the low 18 bits of its MurmurHash3, as in MLlib's ``HashingTF``.
    """
    term_counts = profiles.count_terms_by_title(QueryContext(spark, data_dir).words())
    return tfidf.compute_hashed_tfidf(drop_row_markers(term_counts), "title")


def hashed_bucket_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the terms in each hash bucket, for interpreting hashed weights and detecting collisions.

    ``top_share`` is the top term's fraction of the bucket's occurrences; it is 1 when there is no collision.
    """
    term_counts = count_terms_by_group(QueryContext(spark, data_dir).words(), by=[])
    return tfidf.group_terms_by_bucket(drop_row_markers(term_counts))


def sample_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF with each segmented sample posting as a separate document.

    Punctuation tokens count as terms, and unlabelled samples are included. The default vocabulary limits apply.
    """
    return tfidf.compute_row_tfidf(
        QueryContext(spark, data_dir).texts("role_samples"), "sample_id", "tokens"
    )


def spaced_text_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract keywords per language and source from ``documents``, whose space-delimited text needs no lexicon."""
    documents = clean_text_rows(
        QueryContext(spark, data_dir)
        .texts("documents")
        .select("lang", "source", "text"),
        "text",
    )
    words = documents.select(
        concat_ws(":", "lang", "source").alias("title"),
        extract_words("text").alias("words"),
    )
    keywords = profiles.TitleProfiles.from_words(words).keywords
    return keywords.select(col("title").alias("class_name"), "term", "score", "ranking")


def refresh_title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build keyword state, apply re-crawls incrementally and return the keywords with their previous rankings.

    The result matches a full rebuild on the merged postings, but only changed postings are re-segmented.
    """
    ctx = QueryContext(spark, data_dir)
    state_dir = ctx.scratch("keyword-state")
    build_keyword_state(
        spark, ctx.path("postings"), ctx.path("base_lexicon"), state_dir
    )
    return refresh_keywords(spark, ctx.path("posting_recrawls"), state_dir)


def half_year_keyword_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute keyword drift between half-years for each frequent title, to help detect stale models.

    ``gained`` and ``lost`` are relative to the title's previous row, and are null in its first row.
    """
    return profiles.compute_keyword_drift(QueryContext(spark, data_dir).words())


def approx_term_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's count and approximate distinct title count, as a cheap way to choose vocabulary limits.

    The term count is exact. The title count has a relative standard error of 2.5%.
    """
    return profiles.estimate_titles_per_term(QueryContext(spark, data_dir).words())
