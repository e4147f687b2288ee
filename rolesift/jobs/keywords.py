"""Jobs that build keywords for all titles and update them incrementally as postings are re-crawled.

A keyword state is a posting store whose versions also contain the ``lexicon``, the term counts (``tally``) and
the ``keywords``. All four are committed atomically, so an interrupted job cannot leave counts and postings out of sync.
The term counts are a union of partial counts. Each refresh appends a delta, and compaction aggregates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rolesift.operators.profiles import (
    TERM_COUNTS_SCHEMA,
    TitleProfiles,
    add_title_tallies,
    partial_term_counts_by_title,
)
from rolesift.operators.recrawls import PostingStore, get_active_postings
from rolesift.operators.segmentation import Segmenter, words_of_postings
from rolesift.runtime import DENSE_CODEC, run_concurrently, write_parquet
from rolesift.settings import Limits
from rolesift.sources.inputs import read_segmented_postings
from rolesift.sources.posting_store import load_store, new_store_version, write_postings
from rolesift.sources.tables import latest_version, read_table, write_table

KEYWORD_COLUMNS = ["title", "term", "score", "ranking"]


def build_keywords(
    spark: SparkSession,
    postings: str,
    lexicon: str,
    output: str,
    limits: Limits = Limits(),
    format: str = "parquet",
) -> DataFrame:
    """Write the most distinctive terms for each title to the table ``output``.

    Incomplete postings are dropped, and the rest are cleaned and segmented. All postings of a title are treated as one
    document. The output columns are ``title``, ``term``, the TF-IDF ``score`` and a 1-based ``ranking``.
    """
    profiles = TitleProfiles.from_words(
        read_segmented_postings(spark, postings, lexicon, format), limits
    )
    return write_table(profiles.keywords.select(*KEYWORD_COLUMNS), output)


def build_keyword_state(
    spark: SparkSession,
    postings: str,
    lexicon: str,
    state: str,
    limits: Limits = Limits(),
) -> DataFrame:
    """Build keywords and save them with the postings, lexicon and term counts that ``refresh_keywords`` needs."""
    store = PostingStore.from_first_crawl(read_table(spark, postings))
    counts_df = partial_term_counts_by_title(
        read_segmented_postings(spark, postings, lexicon)
    )
    return _write_state(state, store, read_table(spark, lexicon), counts_df, limits)


def refresh_keywords(
    spark: SparkSession,
    recrawls: str,
    state: str,
    compact: bool = False,
    limits: Limits = Limits(),
) -> DataFrame:
    """Apply re-crawls to a keyword state, and return the updated keywords with their ``previous_ranking``.

    Only added and replaced posting versions are segmented. Their term counts are applied as a delta to the
    stored counts, so the resulting vocabulary and weights are identical to those of a full rebuild.
    """
    merged = load_store(spark, state).merge(read_table(spark, recrawls))
    version_dir = _get_latest_state_folder(spark, state)
    lexicon = spark.read.parquet(f"{version_dir}/lexicon")
    prev_df = read_current_keywords(spark, state).select(
        "title", "term", col("ranking").alias("previous_ranking")
    )

    segmenter = Segmenter(lexicon)
    added_counts_df = partial_term_counts_by_title(
        words_of_postings(get_active_postings(merged.added), segmenter)
    )
    removed_counts_df = partial_term_counts_by_title(
        words_of_postings(get_active_postings(merged.replaced), segmenter)
    )
    delta_df = add_title_tallies(
        added_counts_df.unionByName(removed_counts_df.withColumn("tf", -col("tf")))
    )
    counts_df = (
        spark.read.schema(TERM_COUNTS_SCHEMA)
        .parquet(f"{version_dir}/tally")
        .unionByName(delta_df)
    )

    store, counts_df = (
        (merged.store.compacted(), add_title_tallies(counts_df))
        if compact
        else (merged.store, counts_df)
    )
    return _write_state(state, store, lexicon, counts_df, limits).join(
        prev_df, ["title", "term"], "left"
    )


def read_current_keywords(spark: SparkSession, state: str) -> DataFrame:
    """Read the keywords from the latest version of a keyword state."""
    return spark.read.parquet(f"{_get_latest_state_folder(spark, state)}/keywords")


def _get_latest_state_folder(spark: SparkSession, state: str) -> str:
    latest = latest_version(spark, state)
    if latest is None:
        raise FileNotFoundError(f"{state} holds no keyword state.")
    return latest.folder


def _write_state(
    state: str,
    store: PostingStore,
    lexicon: DataFrame,
    counts_df: DataFrame,
    limits: Limits,
) -> DataFrame:
    with new_store_version(store, state) as version_dir:

        def write_keywords() -> DataFrame:
            profiles = TitleProfiles(
                write_parquet(counts_df, f"{version_dir}/tally", DENSE_CODEC), limits
            )
            return write_parquet(
                profiles.keywords.select(*KEYWORD_COLUMNS), f"{version_dir}/keywords"
            )

        keywords_df, _, _ = run_concurrently(
            counts_df.sparkSession,
            write_keywords,
            lambda: write_postings(store, version_dir),
            lambda: write_parquet(lexicon, f"{version_dir}/lexicon"),
        )
    return keywords_df
