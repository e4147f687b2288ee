"""TF-IDF keyword profiles for job titles, treating all postings of a title as one document.

A title's text is never collected into one partition. Words are counted within the input partitions, and only the
counts of the most frequent terms are shuffled, as one sparse vector per title.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_contains,
    array_except,
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    expr,
    get,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from rolesift.functions.values import (
    array_literal,
    descending_score_key,
    utc_half_year_start,
)
from rolesift.operators.postings import assign_class_ids
from rolesift.operators.skew import first_row_per_group, lookup
from rolesift.operators.tally import (
    NON_EMPTY_ROW_MARKER,
    ROW_MARKERS,
    merge_term_counts,
    bags_of_tally,
    bags_of_words,
    get_most_frequent_terms,
    partial_term_counts,
    aggregate_bags,
    count_terms_by_group,
)
from rolesift.operators.tfidf import Vocabulary, get_top_terms
from rolesift.runtime import checkpoint, materialize_to_parquet
from rolesift.settings import Limits

TERM_COUNTS_SCHEMA = "title string, term string, tf bigint"
# Number of frequent terms considered per vocabulary slot, since some may fall below the minimum document frequency.
CANDIDATES_PER_VOCABULARY_SLOT = 2


def count_terms_by_title(words: DataFrame) -> DataFrame:
    """Count terms per title from rows of ``title`` and ``words``."""
    return count_terms_by_group(words, ["title"])


def partial_term_counts_by_title(words: DataFrame) -> DataFrame:
    """Compute partial term counts that sum to ``count_terms_by_title``, without a shuffle."""
    return partial_term_counts(bags_of_words(words, "title")).withColumnRenamed(
        "key", "title"
    )


def add_title_tallies(stacked: DataFrame) -> DataFrame:
    """Sum a union of term counts by title and term."""
    return merge_term_counts(stacked, ["title"])


class _TitleCountVectors(NamedTuple):
    """Materialised sparse count vectors (``title``, ``places``, ``tfs``) and the term list that ``places`` indexes."""

    vectors: DataFrame
    terms: list[str | None]

    @classmethod
    def of(cls, bags: DataFrame, words: list[str]) -> _TitleCountVectors:
        terms = [*ROW_MARKERS, *words]
        return cls(
            materialize_to_parquet(
                aggregate_bags(bags, terms).withColumnRenamed("key", "title")
            ),
            terms,
        )

    def tally(self) -> DataFrame:
        entries = self.vectors.select(
            "title", inline(arrays_zip("places", "tfs")).alias("place", "tf")
        )
        return entries.select(
            "title",
            get(array_literal(self.terms, "string"), "place").alias("term"),
            "tf",
        )


class TitleProfiles:
    """The vocabulary, TF-IDF weights and keywords of all titles. Each property is computed lazily.

    Args:
        corpus: materialised rows of ``title`` and ``words``, one per posting, or a materialised union of
            per-title term counts.
    """

    def __init__(self, corpus: DataFrame, limits: Limits = Limits()):
        self._bags = (bags_of_words if "words" in corpus.columns else bags_of_tally)(
            corpus, "title"
        )
        self.limits = limits

    @classmethod
    def from_words(
        cls, words: DataFrame, limits: Limits = Limits(), stored: bool = False
    ) -> TitleProfiles:
        """Build profiles from one row of ``title`` and ``words`` per posting.

        Unless ``stored`` is true, the input is materialised first so that it is evaluated only once.
        """
        return cls(
            words if stored else materialize_to_parquet(words.select("title", "words")),
            limits,
        )

    @property
    def vocabulary(self) -> Vocabulary:
        """The terms eligible to be keywords."""
        return self._counted[0]

    @cached_property
    def weights(self) -> DataFrame:
        """``title``, ``term``, ``term_id``, ``tf`` and ``score`` for each vocabulary term of each title."""
        vocabulary, counts = self._counted
        return vocabulary.weigh(counts.tally())

    @cached_property
    def keywords(self) -> DataFrame:
        """The top-scoring rows of ``weights`` per title, with their ``ranking``."""
        return get_top_terms(self.weights, ["title"], self.limits.keywords)

    @cached_property
    def titles(self) -> DataFrame:
        """Every ``title`` with its ``n_postings`` and the flags ``has_words``, ``has_keywords`` and ``is_frequent``.

        A title is frequent if it has keywords and enough postings to train a classifier. Checkpointed.
        """
        return checkpoint(self._summaries.drop("entries"))

    @cached_property
    def frequent(self) -> DataFrame:
        """``titles`` filtered to frequent titles."""
        return self.titles.filter("is_frequent")

    @cached_property
    def lists(self) -> DataFrame:
        """``titles`` with their ``keywords`` in feature order (possibly empty) and ``keyword_ids``. Checkpointed."""
        return self._with_lists(self._summaries)

    @cached_property
    def frequent_lists(self) -> DataFrame:
        """``lists`` for frequent titles only, which avoids ranking the terms of the many rare titles. Checkpointed."""
        return self._with_lists(self._summaries.filter("is_frequent"))

    @cached_property
    def vectors(self) -> DataFrame:
        """The ``titles`` that have words, with sparse weight vectors of ascending ``term_ids`` and their ``scores``."""
        vector_columns = {
            "term_ids": col("entries.term_id"),
            "scores": col("entries.score"),
        }
        return (
            self._summaries.filter("has_words")
            .withColumns(vector_columns)
            .drop("entries")
        )

    def numbered_lists(self) -> DataFrame:
        """Return ``title``, ``class_id`` and ``keywords`` for titles that have keywords."""
        return (
            assign_class_ids(self.lists)
            .filter("has_keywords")
            .select("title", "class_id", "keywords")
        )

    def numbered_frequent(self) -> DataFrame:
        """Return ``title``, ``class_id`` and ``n_postings`` for frequent titles, without indexing rarer titles."""
        above_threshold = self.titles.filter(
            col("n_postings") > self.limits.frequent_above
        )
        return (
            assign_class_ids(above_threshold)
            .filter("is_frequent")
            .select("title", "class_id", "n_postings")
        )

    def keywords_of(self, title: str) -> list[str]:
        """Return one title's keywords in rank order, without ranking the terms of other titles."""
        ranked = self.weights.filter(col("title") == title).orderBy(
            descending_score_key("score"), "term"
        )
        return [row.term for row in ranked.limit(self.limits.keywords).collect()]

    @cached_property
    def _counted(self) -> tuple[Vocabulary, _TitleCountVectors]:
        """The vocabulary and count vectors covering all its terms.

        Terms are selected by descending count, so rarer terms can be ignored if the most frequent candidates fill
        the vocabulary. Otherwise, it is rebuilt from the counts of all terms.
        """
        max_candidates = CANDIDATES_PER_VOCABULARY_SLOT * self.limits.vocabulary
        candidates = get_most_frequent_terms(
            self._bags, max_candidates, self.limits.min_documents
        )
        counts = _TitleCountVectors.of(self._bags, candidates)
        vocabulary = Vocabulary.over_groups(counts.tally(), self.limits)
        if (
            len(vocabulary.terms) == self.limits.vocabulary
            or len(candidates) < max_candidates
        ):
            return vocabulary, counts
        full_vocabulary = Vocabulary.over_groups(
            merge_term_counts(partial_term_counts(self._bags), ["key"]), self.limits
        )
        return full_vocabulary, (
            counts
            if full_vocabulary.terms == vocabulary.terms
            else _TitleCountVectors.of(self._bags, full_vocabulary.terms)
        )

    @cached_property
    def _summaries(self) -> DataFrame:
        """``titles`` with ``entries``: the ``term_id``, ``tf`` and ``score`` of each vocabulary term, sorted by ID."""
        vocabulary, counts = self._counted
        term_to_id = {term: term_id for term_id, term in enumerate(vocabulary.terms)}
        index_to_term_id = array_literal(
            [term_to_id.get(term) for term in counts.terms], "int"
        )

        def build_entry(index: Column, tf: Column) -> Column:
            term_id = get(index_to_term_id, index)
            return struct(
                term_id.alias("term_id"),
                tf.alias("tf"),
                vocabulary.score(term_id, tf).alias("score"),
            )

        # Row markers have the lowest indices, so they come first in each vector.
        n_markers = len(ROW_MARKERS)
        n_postings_sql = " + ".join(
            f"if(get(places, {i}) < {n_markers}, get(tfs, {i}), 0)"
            for i in range(n_markers)
        )
        has_keywords = exists(
            "places", lambda index: get(index_to_term_id, index).isNotNull()
        )
        return counts.vectors.select(
            "title",
            expr(n_postings_sql).alias("n_postings"),
            array_contains("places", ROW_MARKERS.index(NON_EMPTY_ROW_MARKER)).alias(
                "has_words"
            ),
            has_keywords.alias("has_keywords"),
            (has_keywords & (expr(n_postings_sql) > self.limits.frequent_above)).alias(
                "is_frequent"
            ),
            F.filter(
                zip_with("places", "tfs", build_entry),
                lambda entry: entry["term_id"].isNotNull(),
            ).alias("entries"),
        )

    def _with_lists(self, summaries: DataFrame) -> DataFrame:
        ranked = summaries.withColumn("entries", self._keyword_entries())
        keyword_columns = {
            "keywords": col("entries.term"),
            "keyword_ids": col("entries.term_id"),
        }
        return checkpoint(ranked.withColumns(keyword_columns).drop("entries"))

    def _keyword_entries(self) -> Column:
        """Return ``term`` and ``term_id`` of the top-scoring ``entries``, breaking ties by term."""

        def to_sort_key(entry: Column) -> Column:
            term = self.vocabulary.term(entry["term_id"]).alias("term")
            return struct(
                descending_score_key(entry["score"]).alias("order"),
                term,
                entry["term_id"].alias("term_id"),
            )

        return F.slice(
            sort_array(transform("entries", to_sort_key)), 1, self.limits.keywords
        )


def _top_terms_agg(k: int) -> Column:
    """Aggregate weighted counts to the ``term`` and ``term_id`` of the top ``k`` scores, breaking ties by term."""
    return F.slice(
        sort_array(
            collect_list(struct(descending_score_key("score"), "term", "term_id"))
        ),
        1,
        k,
    )


def decode_vectors(profiles: TitleProfiles) -> DataFrame:
    """Return each title's sparse vector, its ``vector_size`` and the equivalent ``weights`` map keyed by term."""
    vocabulary = profiles.vocabulary
    size = lit(len(vocabulary.terms))
    weights = vocabulary.decode("term_ids", "scores")
    return profiles.vectors.select(
        "title",
        size.alias("vector_size"),
        "term_ids",
        "scores",
        weights.alias("weights"),
    )


def create_weight_views(
    profiles: TitleProfiles,
    map_view: str = "title_weight_maps",
    flat_view: str = "title_weights",
) -> None:
    """Register temp views of the weights: one with a map per title, one exploded to ``title``, ``term``, ``score``."""
    weight_maps = decode_vectors(profiles).select("title", "weights")
    weight_maps.createOrReplaceTempView(map_view)
    weight_maps.select(
        "title", explode("weights").alias("term", "score")
    ).createOrReplaceTempView(flat_view)


def get_top_title_per_term(profiles: TitleProfiles) -> DataFrame:
    """Return each vocabulary term's ``max_score`` and the corresponding ``title``, breaking ties by ascending title."""
    top_titles = first_row_per_group(
        profiles.weights, ["term"], [desc("score"), "title"]
    )
    return top_titles.select("term", col("score").alias("max_score"), "title")


def pivot_keywords(profiles: TitleProfiles) -> DataFrame:
    """Return one row per title that has keywords, with columns ``rank_N`` (1 or null) and ``term_N`` per rank N."""
    columns = []
    for rank in range(1, profiles.limits.keywords + 1):
        columns.append(f"if(size(keywords) >= {rank}, 1L, NULL) AS rank_{rank}")
        columns.append(f"get(keywords, {rank - 1}) AS term_{rank}")
    return profiles.lists.filter("has_keywords").selectExpr("title", *columns)


def compute_keyword_drift(words: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return each frequent title's ``keywords`` per UTC half-year, and those ``gained`` and ``lost``.

    Changes are relative to the title's previous row. The vocabulary and its weights are computed on the whole
    corpus, so a term's rank changes only with the title's own usage.
    """
    group_columns = ["title", "half_start"]
    term_counts = materialize_to_parquet(
        count_terms_by_group(
            words.withColumn("half_start", utc_half_year_start("crawled_at")),
            group_columns,
        )
    )
    profiles = TitleProfiles(term_counts, limits)
    weights = lookup(
        profiles.vocabulary.weigh(term_counts),
        profiles.frequent.select("title"),
        "title",
        "term",
        "left_semi",
    )
    keyword_lists = weights.groupBy(*group_columns).agg(
        _top_terms_agg(limits.keywords)["term"].alias("keywords")
    )
    previous_keywords = lag("keywords").over(
        Window.partitionBy("title").orderBy("half_start")
    )
    return keyword_lists.withColumns(
        {
            "gained": sort_array(array_except("keywords", previous_keywords)),
            "lost": sort_array(array_except(previous_keywords, "keywords")),
        }
    )


def estimate_titles_per_term(
    words: DataFrame, relative_error: float = 0.025
) -> DataFrame:
    """Return each term's exact ``total_count`` and its ``approx_titles``. Each task shuffles one sketch per term."""
    terms = words.select("title", explode("words").alias("term"))
    return terms.groupBy("term").agg(
        count("*").alias("total_count"),
        approx_count_distinct("title", relative_error).alias("approx_titles"),
    )
