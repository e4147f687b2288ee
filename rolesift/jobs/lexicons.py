"""Jobs that build and refine lexicons. Any lexicon written here can be passed to the other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolesift.jobs.ingest import LoadResult
from rolesift.operators.lexicon import aggregate_dictionary_words, upsert_domain_words
from rolesift.operators.lexicon_mining import refit_counts, with_discovered_words
from rolesift.operators.postings import clean_text_rows
from rolesift.sources.dictionaries import read_dictionaries
from rolesift.sources.inputs import read_postings
from rolesift.sources.tables import read_table, write_table


def load_dictionaries(
    spark: SparkSession, dictionaries: str, output: str
) -> LoadResult:
    """Load dictionary files into ``<output>/lexicon``, writing invalid lines to ``<output>/quarantine``."""
    parsed_df = read_dictionaries(spark, dictionaries)
    rejected_df = parsed_df.filter("reason IS NOT NULL").select(
        "source_file", "line_text", "reason"
    )
    return LoadResult.write(
        aggregate_dictionary_words(parsed_df), rejected_df, output, "lexicon"
    )


def extend_lexicon(
    spark: SparkSession, lexicon: str, dictionaries: str, output: str
) -> DataFrame:
    """Upsert a directory of dictionaries into a lexicon, and write the result to a separate table."""
    domain_words_df = aggregate_dictionary_words(read_dictionaries(spark, dictionaries))
    return write_table(
        upsert_domain_words(read_table(spark, lexicon), domain_words_df), output
    )


def refit_lexicon(
    spark: SparkSession,
    postings: str,
    lexicon: str,
    output: str,
    passes: int = 3,
    format: str = "parquet",
) -> DataFrame:
    """Write a lexicon with frequencies re-estimated from the postings, keeping the previous values in ``old_freq``."""
    cleaned_df = clean_text_rows(read_postings(spark, postings, format))
    return write_table(
        refit_counts(cleaned_df, "description", read_table(spark, lexicon), passes),
        output,
    )


def grow_lexicon(
    spark: SparkSession,
    postings: str,
    lexicon: str,
    output: str,
    format: str = "parquet",
) -> DataFrame:
    """Write a lexicon extended with likely out-of-vocabulary words discovered in the postings."""
    cleaned_df = clean_text_rows(read_postings(spark, postings, format))
    return write_table(
        with_discovered_words(cleaned_df, "description", read_table(spark, lexicon)),
        output,
    )
