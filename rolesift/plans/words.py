"""Query plans for lexicon loading, word segmentation and lexicon mining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolesift.jobs.lexicons import load_dictionaries, refit_lexicon
from rolesift.operators import lexicon_mining
from rolesift.operators.matching import deduplicate_requests
from rolesift.operators.postings import clean_text_rows
from rolesift.operators.segmentation import Segmenter
from rolesift.plans.context import QueryContext
from rolesift.sources.tables import write_table


def load_domain_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the domain dictionary files, keeping each word's highest count and quarantining invalid lines.

    A valid line is a word and a positive count of 1 to 12 digits, separated by ASCII whitespace.
    """
    ctx = QueryContext(spark, data_dir)
    return load_dictionaries(
        spark, ctx.dictionary_folder(), ctx.scratch("domain")
    ).accepted


def merge_lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the domain words into the base lexicon and write the result to a separate table.

    A domain count overrides the base count even if it is lower. ``origin`` is base, domain or both.
    """
    ctx = QueryContext(spark, data_dir)
    return write_table(ctx.merged_lexicon(), ctx.scratch("lexicon"))


def segment_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each cleaned description into its most likely token sequence.

    Nothing is dropped or normalised, so concatenating the tokens reproduces the description.
    """
    ctx = QueryContext(spark, data_dir)
    return ctx.segmenter.tokens(
        clean_text_rows(ctx.texts("postings")), "description"
    ).select("posting_id", "tokens")


def segment_resumes_with_domain_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each request with the domain dictionaries added, so that domain terms are not split.

    Resumes are not cleaned and their tokens are not filtered. Null text produces an empty list.
    """
    ctx = QueryContext(spark, data_dir)
    requests = deduplicate_requests(ctx.table("resumes"))
    return (
        ctx.domain_segmenter()
        .tokens(requests, "resume_text")
        .select("request_id", "tokens")
    )


def segment_unlisted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each cleaned description, merging single characters into new words discovered in the corpus.

    The postings are scanned three times: to generate candidates, check which are used, and segment with those added.
    """
    ctx = QueryContext(spark, data_dir)
    postings = clean_text_rows(ctx.texts("postings"))
    lexicon = lexicon_mining.with_discovered_words(
        postings, "description", ctx.table("base_lexicon")
    )
    return (
        Segmenter(lexicon)
        .tokens(postings, "description")
        .select("posting_id", "tokens")
    )


def discover_unlisted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover likely out-of-vocabulary words in the postings, with counts suitable for adding to the lexicon.

    The segmenter uses each of them once they are added. Words already listed with a count of 0 are excluded.
    """
    ctx = QueryContext(spark, data_dir)
    lexicon = ctx.table("base_lexicon")
    discovered_words = lexicon_mining.discover_words(
        clean_text_rows(ctx.texts("postings")), "description", lexicon
    )
    return discovered_words.join(lexicon, "word", "left_anti")


def posting_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's tokens without digits or punctuation, dropping postings that have none.

    Stop words and case are preserved. These words are the input to all keyword profiles and title classifiers.
    """
    return (
        QueryContext(spark, data_dir)
        .words()
        .filter("size(words) > 0")
        .select("posting_id", "title", "words")
    )


def unlisted_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the out-of-vocabulary words in the postings, with their usage counts."""
    ctx = QueryContext(spark, data_dir)
    return lexicon_mining.find_oov_words(ctx.words(), ctx.table("base_lexicon"))


def suggest_domain_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigram collocations as candidates for the domain dictionaries.

    A bigram must occur at least 10 times, be at least 20 times more frequent than expected by chance, and not
    already be in the merged lexicon.
    """
    known_terms = QueryContext(spark, data_dir).merged_lexicon()
    return lexicon_mining.find_compound_candidates(
        segment_postings(spark, data_dir), known_terms
    )


def refit_lexicon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the lexicon on the postings, save it, and return each word's old and new frequency.

    Each of three iterations segments the postings and sets every word's frequency to its occurrence count plus 1.
    """
    ctx = QueryContext(spark, data_dir)
    refitted = refit_lexicon(
        spark, ctx.path("postings"), ctx.path("base_lexicon"), ctx.scratch("lexicon")
    )
    return refitted.selectExpr("word", "old_freq", "freq AS new_freq")
