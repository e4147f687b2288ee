"""Tests for the shuffle cost of building and storing keyword state."""

from __future__ import annotations

from rolesift.jobs.keywords import build_keyword_state, build_keywords
from tests.support import assert_tables_equal, measured, make_random_postings


def test_build_keyword_state_does_not_shuffle_postings_or_word_counts(spark, tmp_path):
    postings_path = f"{tmp_path}/postings"
    lexicon_path = f"{tmp_path}/lexicon"
    postings_df = make_random_postings(
        spark, postings=20_000, titles=20, length=20, kinds=50
    ).selectExpr(
        "posting_id",
        "title",
        "concat('[', array_join(words, ' ')) AS description",
        "now() AS crawled_at",
    )
    postings_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        postings_path
    )
    spark.createDataFrame([("word", 1)], "word string, freq bigint").write.parquet(
        lexicon_path
    )

    with measured(spark) as metrics:
        keywords_df = build_keyword_state(
            spark, postings_path, lexicon_path, f"{tmp_path}/state"
        )
    assert 0 < metrics.rows_shuffled < 20_000 and keywords_df.count() == 20 * 20
    assert_tables_equal(
        keywords_df,
        build_keywords(
            spark, postings_path, lexicon_path, f"{tmp_path}/keywords"
        ).toArrow(),
    )
