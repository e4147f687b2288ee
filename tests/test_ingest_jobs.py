"""Tests for the posting and lexicon ingestion jobs: stored output and downstream compatibility."""

from __future__ import annotations

from collections import Counter

import pytest

from rolesift.jobs.ingest import load_exports, write_clean_postings
from rolesift.jobs.keywords import build_keywords
from rolesift.jobs.lexicons import grow_lexicon, load_dictionaries, refit_lexicon
from rolesift.settings import Limits
from rolesift.sources.deliveries import restore_deliveries
from rolesift.sources.flat_files import write_csv
from rolesift.sources.inputs import read_segmented_postings
from rolesift.sources.tables import read_table
from tests.support import assert_tables_equal, collect_sorted_tuples


def test_load_exports_is_idempotent_and_records_rejection_reasons(
    spark, awkward, tmp_path
):
    restore_deliveries(
        spark.read.parquet(awkward.path("posting_files")), f"{tmp_path}/in", "csv"
    )
    for _ in range(2):
        load_exports(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    assert_tables_equal(
        read_table(spark, f"{tmp_path}/out/postings"),
        awkward.table("ingest_posting_csv"),
    )
    rejected = read_table(spark, f"{tmp_path}/out/quarantine").collect()
    statuses = [
        row["status"] for row in awkward.rows("export_records") if row["is_csv"]
    ]
    assert Counter(row.reason for row in rejected) == Counter(
        status for status in statuses if status != "accepted"
    )
    assert "5,a,b,c,d" in {row.raw_record for row in rejected}


def test_write_clean_postings_preserves_all_columns(spark, awkward, tmp_path):
    write_clean_postings(spark, awkward.path("postings"), str(tmp_path))
    stored_df = read_table(spark, str(tmp_path))
    assert stored_df.columns == awkward.table("postings").column_names
    assert_tables_equal(
        stored_df.drop("city", "crawled_at"), awkward.table("clean_postings")
    )


def test_keywords_can_be_built_from_csv(spark, awkward, tmp_path):
    write_csv(
        spark.read.parquet(awkward.path("postings")), f"{tmp_path}/csv", header=True
    )
    keywords_df = build_keywords(
        spark,
        f"{tmp_path}/csv",
        awkward.path("base_lexicon"),
        f"{tmp_path}/out",
        format="csv",
    )
    assert_tables_equal(keywords_df, awkward.table("build_title_keywords"))


def test_csv_input_accepts_crawler_headers_and_extra_columns(spark, awkward, tmp_path):
    # Synthetic export. Row 2 is missing only the unused salary field, and row 3 has too few fields.
    lines = [",岗位名,薪资,经验与学历,工作描述"]
    lines += [
        '1,dba,9k,3y,"[sql, backup"',
        "2,dba,,3y,[tuning",
        "3,dba",
        "4,web,8k,1y,[css",
    ]
    (tmp_path / "in.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    paths = f"{tmp_path}/in.csv", awkward.path("base_lexicon"), f"{tmp_path}/out"
    keywords_df = build_keywords(spark, *paths, Limits(min_documents=1), format="csv")
    assert collect_sorted_tuples(keywords_df["title", "term"]) == [
        ("dba", "backup"),
        ("dba", "sql"),
        ("web", "css"),
    ]


def test_missing_title_column_raises(spark, awkward, tmp_path):
    with pytest.raises(ValueError, match="lack.*title"):
        build_keywords(
            spark, awkward.path("resumes"), awkward.path("base_lexicon"), str(tmp_path)
        )


def test_malformed_dictionary_lines_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic dictionary with two malformed lines.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "terms.dict").write_bytes(
        "产品经理 \t 20\r\n\n产品\n经理 0\n产品经理 3".encode("utf-8-sig")
    )
    loaded = load_dictionaries(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert collect_sorted_tuples(loaded.accepted) == [("产品经理", 20, 2)]
    assert collect_sorted_tuples(loaded.quarantine["line_text", "reason"]) == [
        ("产品", "not two fields"),
        ("经理 0", "bad count"),
    ]


def test_extended_and_refitted_lexicon_segments_new_word_as_one_token(spark, tmp_path):
    # Synthetic postings whose last word is missing from the lexicon.
    postings_path = f"{tmp_path}/postings"
    lexicon_path = f"{tmp_path}/lexicon"
    posting_rows = [("pm", "[" + "产品，" * 60 + "区块链")] * 5
    spark.createDataFrame(
        posting_rows, "title string, description string"
    ).write.parquet(postings_path)
    spark.createDataFrame([("产品", 1000)], "word string, freq bigint").write.parquet(
        f"{tmp_path}/base"
    )

    grow_lexicon(spark, postings_path, f"{tmp_path}/base", lexicon_path)
    refitted_df = refit_lexicon(
        spark, postings_path, lexicon_path, output=lexicon_path, passes=1
    )
    assert read_segmented_postings(spark, postings_path, lexicon_path).first().words[
        -2:
    ] == ["产品", "区块链"]
    assert {("产品", 301), ("区块链", 6)} <= set(
        collect_sorted_tuples(refitted_df["word", "freq"])
    )
