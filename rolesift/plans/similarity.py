"""Similarity search and clustering queries for titles, postings and resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolesift.operators import similarity, title_groups
from rolesift.operators.profiles import TitleProfiles
from rolesift.plans.context import QueryContext


def suggest_titles_for_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five frequent titles most similar to each request.

    Titles are ranked by exact cosine similarity of the TF-IDF vectors, which must be above 0.
    """
    ctx = QueryContext(spark, data_dir)
    return similarity.recommend_titles(
        ctx.texts("resumes"), ctx.segmenter, ctx.profiles()
    )


def approx_postings_for_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten similar postings for each request using approximate nearest neighbour search.

    The cosine similarities are exact, but a few of a request's true top ten may be missed.
    """
    ctx = QueryContext(spark, data_dir)
    words = ctx.kept_words()
    vocabulary = TitleProfiles.from_words(words, stored=True).vocabulary
    return similarity.find_similar_postings(
        ctx.texts("resumes"), ctx.segmenter, words, vocabulary
    )


def nearest_frequent_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each title that is too rare for a classifier to its nearest frequent title as a fallback.

    Titles are compared by cosine similarity of their TF-IDF weights, not by spelling.
    """
    return similarity.find_nearest_frequent_titles(
        QueryContext(spark, data_dir).profiles()
    )


def title_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group variants of the same job title into families by the keywords they share with frequent titles.

    A title is linked to a frequent title if they share at least ten keywords. Each connected component is a family,
    named after the title with the most postings.
    """
    return title_groups.find_title_families(QueryContext(spark, data_dir).profiles())


def cluster_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all titles into at most 20 job categories, as candidates for new roles.

    Uses k-means on L2-normalized TF-IDF vectors. Titles are weighted equally regardless of posting count.
    """
    return title_groups.compute_title_clusters(QueryContext(spark, data_dir).profiles())
