"""Similarity search over titles, postings and resumes using weighted term vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    explode,
    log,
    size,
    sort_array,
)

from rolesift.functions.linear import probability
from rolesift.functions.vectors import l2_normalise
from rolesift.operators.approximate_search import approximate_matches
from rolesift.operators.matching import deduplicate_requests
from rolesift.operators.postings import class_order
from rolesift.operators.profiles import TitleProfiles
from rolesift.operators.segmentation import Segmenter
from rolesift.operators.skew import add_monotonic_id
from rolesift.operators.tfidf import Vocabulary, count_vectors
from rolesift.operators.tiles import VECTOR_COLUMNS
from rolesift.operators.vector_search import best_matches
from rolesift.runtime import checkpoint
from rolesift.settings import MAX_VOCABULARY_SIZE

# With few classifiers per leaf, a bound prunes too little to justify computing it.
CLASSIFIERS_PER_LEAF = 256


def recommend_titles(
    resumes: DataFrame, segmenter: Segmenter, profiles: TitleProfiles, k: int = 5
) -> DataFrame:
    """Return each request's top ``k`` frequent titles by positive cosine similarity, then by most postings."""
    vocabulary = profiles.vocabulary
    counts = _vectorize_requests(resumes, segmenter, vocabulary.terms)
    weighted = counts.withColumn("scores", vocabulary.scores("term_ids", "tfs"))
    probes = weighted.select("request_id", "term_ids", l2_normalise("scores")).toDF(
        *VECTOR_COLUMNS
    )
    matches = best_matches(probes, _frequent_title_vectors(profiles.vectors), k)
    return matches.selectExpr(
        "id AS request_id", "ranking", "title", "product AS similarity"
    )


def find_nearest_frequent_titles(profiles: TitleProfiles) -> DataFrame:
    """Map each rare title with keywords to its nearest frequent title, or null if no cosine similarity is positive."""
    vectors = checkpoint(profiles.vectors)
    rare_titles = vectors.filter("has_keywords AND NOT is_frequent")
    probes = rare_titles.select("title", "term_ids", l2_normalise("scores")).toDF(
        *VECTOR_COLUMNS
    )
    matches = best_matches(probes, _frequent_title_vectors(vectors), 1)
    nearest = matches.selectExpr(
        "id AS title", "title AS nearest_title", "product AS similarity"
    )
    return rare_titles.select("title").join(nearest, "title", "left")


def find_similar_postings(
    resumes: DataFrame,
    segmenter: Segmenter,
    posting_words: DataFrame,
    vocabulary: Vocabulary,
    k: int = 10,
) -> DataFrame:
    """Return the approximate ``k`` nearest postings for each request, with their exact cosine ``similarity``."""
    probes = _vectorize_requests(resumes, segmenter, vocabulary.terms).toDF(
        *VECTOR_COLUMNS
    )
    items = vocabulary.count_words(posting_words.select("posting_id", "words")).toDF(
        *VECTOR_COLUMNS
    )
    matches = approximate_matches(probes, items, k, vocabulary.idf)
    return matches.selectExpr(
        "id AS request_id", "match_id AS posting_id", "product AS similarity", "ranking"
    )


def find_top_classifiers(
    resumes: DataFrame, segmenter: Segmenter, models: DataFrame, k: int = 5
) -> DataFrame:
    """Return up to ``k`` title classifiers with the highest positive margin per request, from any number of models.

    ``models`` has ``target``, distinct ``keywords``, ``coefficients``, ``intercept``, and the training example counts
    ``n_positive`` and ``n_negative``. The prior log-odds are subtracted from the intercept; otherwise a classifier
    trained on few negatives would rank first for every text. A text without any keyword matches no title.

    A margin is the dot product of a model's weights with a text's binary keyword vector, extended with a constant 1
    for the intercept. This lets a vector search find the top models.
    """
    fitted = add_monotonic_id(models.filter("intercept IS NOT NULL"), ["target"], "id")
    terms = _sorted_keywords(fitted)
    with_intercept = array_append("term_ids", len(terms)).alias("term_ids")

    # Term ids follow sorted term order, so sorting the pairs by keyword aligns the coefficients with the ids.
    pairs = arrays_zip(
        "keywords", F.slice("coefficients", 1, size("keywords")).alias("coefficient")
    )
    adjusted_intercept = col("intercept") - log(col("n_positive") / col("n_negative"))
    weights = array_append(sort_array(pairs)["coefficient"], adjusted_intercept).alias(
        "values"
    )
    items = checkpoint(
        count_vectors(fitted, "keywords", terms).select(
            "id", with_intercept, weights, "target"
        )
    )

    binary_vectors = _vectorize_requests(resumes, segmenter, terms, binary=True).filter(
        size("term_ids") > 0
    )
    probes = binary_vectors.select(
        "request_id", with_intercept, array_append("tfs", 1)
    ).toDF(*VECTOR_COLUMNS)
    return best_matches(probes, items, k, CLASSIFIERS_PER_LEAF).select(
        col("id").alias("request_id"),
        "ranking",
        "target",
        probability(col("product")).alias("probability"),
    )


def _sorted_keywords(models: DataFrame) -> list[str]:
    keywords = (
        models.select(explode("keywords"))
        .distinct()
        .limit(MAX_VOCABULARY_SIZE + 1)
        .collect()
    )
    if len(keywords) > MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"The classifiers must draw on one vocabulary of at most {MAX_VOCABULARY_SIZE} words."
        )
    return sorted(keyword for (keyword,) in keywords)


def _vectorize_requests(
    resumes: DataFrame, segmenter: Segmenter, terms: list[str], binary: bool = False
) -> DataFrame:
    """Return ``request_id``, ``term_ids`` and ``tfs`` for each distinct request."""
    counts = count_vectors(
        segmenter.tokens(resumes, "resume_text", among=terms), "tokens", terms, binary
    )
    return deduplicate_requests(counts.select("request_id", "term_ids", "tfs"))


def _frequent_title_vectors(vectors: DataFrame) -> DataFrame:
    """Return the frequent titles in ``TitleProfiles.vectors`` as unit vectors, with ids in class order."""
    frequent = vectors.filter("is_frequent").withColumn(
        "values", l2_normalise("scores")
    )
    frequent = frequent.select("title", "n_postings", "term_ids", "values")
    return add_monotonic_id(checkpoint(frequent), class_order(), "id").drop(
        "n_postings"
    )
