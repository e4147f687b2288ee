"""Tests for merging re-crawls into stored postings and keywords: incremental runs, idempotency and recovery."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import pmod

from rolesift.jobs import keywords
from rolesift.jobs.ingest import create_store, merge_recrawls
from rolesift.sources.posting_store import load_store
from rolesift.sources.tables import live_versions, superseded_folders
from tests.support import assert_tables_equal, get_executed_plan


@pytest.fixture(scope="module")
def recrawl_halves(spark, awkward, tmp_path_factory) -> list[str]:
    recrawls = spark.read.parquet(awkward.path("posting_recrawls"))
    paths = [str(tmp_path_factory.mktemp("recrawls") / "half") for _ in range(2)]
    for batch_index, path in enumerate(paths):
        recrawls.filter(pmod("recrawl_id", 2) == batch_index).write.parquet(path)
    return paths


@pytest.fixture
def refreshed_keywords(awkward):
    return awkward.table("refresh_title_keywords").drop_columns("previous_ranking")


def test_merge_recrawls_is_order_independent_and_idempotent(
    spark, awkward, tmp_path, recrawl_halves, refreshed_keywords
):
    store_path = f"{tmp_path}/the team's store"
    create_store(spark, awkward.path("postings"), store_path)
    for batch_index in (1, 0, 1):
        merged_df = merge_recrawls(spark, recrawl_halves[batch_index], store_path)

    assert_tables_equal(merged_df, awkward.table("upsert_recrawled_postings"))
    keywords_df = keywords.build_keywords(
        spark, store_path, awkward.path("base_lexicon"), f"{tmp_path}/keywords"
    )
    assert_tables_equal(keywords_df, refreshed_keywords)
    assert [
        table for table in spark.catalog.listTables() if not table.isTemporary
    ] == []


def test_merge_does_not_rewrite_or_shuffle_base_table(
    spark, awkward, tmp_path, no_broadcasts
):
    base_files = create_store(
        spark, awkward.path("postings"), str(tmp_path)
    ).inputFiles()
    merged_df = merge_recrawls(spark, awkward.path("posting_recrawls"), str(tmp_path))

    store = load_store(spark, str(tmp_path))
    assert sorted(store.base.inputFiles()) == sorted(base_files)
    assert store.changes.count() <= len(
        {row["posting_id"] for row in awkward.rows("posting_recrawls")}
    )
    plan = get_executed_plan(merged_df)
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1


def test_compaction_merges_changes_into_base_table(
    spark, awkward, tmp_path, recrawl_halves
):
    store_path = str(tmp_path)
    create_store(spark, awkward.path("postings"), store_path)
    merge_recrawls(spark, recrawl_halves[0], store_path)
    pre_compaction_folders = [
        version.folder for version in live_versions(spark, store_path)
    ]
    assert superseded_folders(spark, store_path) == []

    compacted_df = merge_recrawls(spark, recrawl_halves[1], store_path, compact=True)
    assert_tables_equal(compacted_df, awkward.table("upsert_recrawled_postings"))
    assert load_store(spark, store_path).changes is None
    assert superseded_folders(spark, store_path) == pre_compaction_folders


def test_incremental_refresh_matches_full_build_and_is_idempotent(
    spark, awkward, tmp_path, recrawl_halves, refreshed_keywords
):
    state_path = str(tmp_path)
    keywords.build_keyword_state(
        spark, awkward.path("postings"), awkward.path("base_lexicon"), state_path
    )
    for batch_index, compact in [(0, False), (1, True), (0, False)]:
        refreshed_df = keywords.refresh_keywords(
            spark, recrawl_halves[batch_index], state_path, compact
        )
    assert all(row.ranking == row.previous_ranking for row in refreshed_df.collect())
    assert_tables_equal(
        keywords.read_current_keywords(spark, state_path), refreshed_keywords
    )


def test_interrupted_refresh_preserves_previous_state_and_can_be_retried(
    spark, awkward, tmp_path, monkeypatch, refreshed_keywords
):
    state_path = str(tmp_path)
    original_write_postings = keywords.write_postings
    keywords.build_keyword_state(
        spark, awkward.path("postings"), awkward.path("base_lexicon"), state_path
    )

    def write_then_interrupt(*args):
        original_write_postings(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keywords, "write_postings", write_then_interrupt)
        keywords.refresh_keywords(spark, awkward.path("posting_recrawls"), state_path)
    assert load_store(spark, state_path).changes is None
    assert_tables_equal(
        keywords.read_current_keywords(spark, state_path),
        awkward.table("build_title_keywords"),
    )

    keywords.refresh_keywords(spark, awkward.path("posting_recrawls"), state_path)
    assert_tables_equal(
        keywords.read_current_keywords(spark, state_path), refreshed_keywords
    )
