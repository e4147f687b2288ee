"""Tests that streams match the batch result after restarting from a simulated crash that loses the last commit."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rolesift.jobs import role_banks, scoring, watch
from rolesift.sources import crawler, files
from rolesift.sources.deliveries import restore_deliveries, restored_file_id
from rolesift.sources.dictionaries import restore_dictionaries
from rolesift.sources.tables import live_versions, read_table
from rolesift.streaming.postings import read_quarantine
from rolesift.streaming.resumes import read_candidates
from rolesift.streaming.sinks import STREAM_DEFAULTS, AppendOnlyTable, MergeOnReadTable
from tests.support import assert_tables_equal, collect_sorted_tuples


def write_input_batches(rows: pa.Table, timestamp_col: str, input_dir: Path):
    """Write a table to a directory in two batches. Every second row arrives late, so duplicates span both."""
    input_dir.mkdir()
    yield
    sorted_rows = rows.sort_by([(timestamp_col, "descending")])
    for batch_id in range(2):
        pq.write_table(
            sorted_rows.take(list(range(batch_id, len(rows), 2))),
            input_dir / f"{batch_id}.parquet",
        )
        yield


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written, forcing a replay."""
    for commit in sorted(
        output_dir.glob("progress/commits/[0-9]*"), key=lambda path: int(path.name)
    )[-1:]:
        commit.unlink()
        commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("result", "kind", "query"),
    [
        ("verdicts", "screen", "stream_screen_resumes"),
        ("answers", "bank", "stream_match_resumes"),
        ("daily-counts", "bank", "stream_daily_role_matches"),
        ("candidates", "bank", "stream_candidate_roles"),
    ],
)
@pytest.mark.parametrize("broadcasts", [True, False])
def test_resume_streams_recover_from_checkpoint(
    spark, awkward, tmp_path, request, result, kind, query, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    role_banks.deploy_models(
        spark, awkward.path("role_models"), f"{tmp_path}/model", kind
    )
    restore_dictionaries(
        spark.read.parquet(awkward.path("domain_dict_lines")),
        f"{tmp_path}/dictionaries",
    )
    paths = (
        f"{tmp_path}/in",
        awkward.path("base_lexicon"),
        f"{tmp_path}/model",
        f"{tmp_path}/out",
    )
    dictionaries_dir = f"{tmp_path}/dictionaries" if kind == "bank" else None
    for _ in write_input_batches(
        awkward.table("resumes"), "received_at", tmp_path / "in"
    ):
        delete_last_commit(tmp_path / "out")
        actual = watch.watch_resumes(spark, *paths, result, dictionaries_dir).toArrow()
    assert_tables_equal(actual, awkward.table(query))
    assert all(spark.conf.get(name, None) is None for name in STREAM_DEFAULTS)


def test_saved_mllib_models_match_batch_scoring_for_restarted_stream_and_single_text(
    spark, awkward, tmp_path
):
    role_banks.train_mllib_bank(
        spark, awkward.path("role_samples"), str(tmp_path), ["testing", "backend"]
    )
    scorer_paths = (awkward.path("base_lexicon"), f"{tmp_path}/model")
    output_dir = tmp_path / "out"
    matches_df = scoring.match_supplied(
        spark, awkward.path("resumes"), *scorer_paths, f"{tmp_path}/batch"
    )
    expected_roles = dict(matches_df["request_id", "matched_roles"].collect())
    for _ in write_input_batches(
        awkward.table("resumes"), "received_at", tmp_path / "in"
    ):
        delete_last_commit(output_dir)
        actual_df = watch.watch_resumes(
            spark, f"{tmp_path}/in", *scorer_paths, str(output_dir)
        )
    request_ids = sorted(awkward.table("resumes")["request_id"].to_pylist())
    assert sorted(actual_df["request_id", "matched_roles"].collect()) == [
        (key, expected_roles[key]) for key in request_ids
    ]

    text = next(
        row["resume_text"]
        for row in awkward.rows("resumes")
        if expected_roles[row["request_id"]] == ["backend"]
    )
    predictions = scoring.try_text(spark, text, *scorer_paths).collect()
    assert [
        (row.role_name, row.probability > 0.5, row.verdict) for row in predictions
    ] == [
        ("testing", False, "not suitable"),
        ("backend", True, "suitable"),
    ]


def test_running_stream_ingests_new_files_and_allows_concurrent_reads(
    spark, awkward, tmp_path
):
    role_banks.deploy_models(spark, awkward.path("role_models"), f"{tmp_path}/model")
    (tmp_path / "in").mkdir()
    pq.write_table(awkward.table("resumes"), tmp_path / "in" / ".draft")
    paths = (
        f"{tmp_path}/in",
        awkward.path("base_lexicon"),
        f"{tmp_path}/model",
        f"{tmp_path}/out",
    )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            watch.watch_resumes, spark, *paths, "candidates", every="100 milliseconds"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            assert read_candidates(spark, f"{tmp_path}/out").isEmpty()
            (tmp_path / "in" / ".draft").rename(tmp_path / "in" / "0.parquet")
            # The first call may return based on a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            rows_while_running = collect_sorted_tuples(
                read_candidates(spark, f"{tmp_path}/out")
            )
        finally:
            query.stop()
    assert len(rows_while_running) == len(awkward.table("latest_requests"))
    assert collect_sorted_tuples(future.result()) == rows_while_running


def test_word_counts_recover_from_checkpoint(spark, awkward, tmp_path):
    for _ in write_input_batches(
        awkward.table("postings"), "crawled_at", tmp_path / "in"
    ):
        delete_last_commit(tmp_path / "out")
        actual_df = watch.watch_postings(
            spark, f"{tmp_path}/in", awkward.path("base_lexicon"), f"{tmp_path}/out"
        )
    assert_tables_equal(actual_df, awkward.table("stream_title_keywords"))


def test_exports_are_ingested_exactly_once_across_restarts(spark, awkward, tmp_path):
    archive_df = spark.read.parquet(awkward.path("posting_files"))
    for file_filter in ("false", "file_id < 1", "file_id >= 1"):
        restore_deliveries(archive_df.filter(file_filter), f"{tmp_path}/in", "csv")
        delete_last_commit(tmp_path / "out")
        loaded_df = watch.watch_exports(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", files_per_batch=1
        )
        actual = loaded_df.select(restored_file_id(), *crawler.FIELDS).toArrow()
    assert_tables_equal(actual, awkward.table("stream_ingest_posting_files"))
    statuses = [
        row["status"] for row in awkward.rows("export_records") if row["is_csv"]
    ]
    rejected = [status for status in statuses if status != "accepted"]
    assert sorted(
        row.reason for row in read_quarantine(spark, f"{tmp_path}/out").collect()
    ) == sorted(rejected)


def test_stream_splits_large_export_with_special_characters_in_file_name(
    spark, tmp_path, monkeypatch
):
    record_counts = {"large [1] 50%.csv": 400, "sm{a,}ll*.csv": 2, "small.csv": 1}
    (tmp_path / "in").mkdir()
    for name, count in record_counts.items():
        records = "".join(f'{label},a,b,"[two\r\nlines"\n' for label in range(count))
        (tmp_path / "in" / name).write_bytes(f"label,a,b,c\n{records}".encode())
    split_counts = []
    original_parser = crawler.records_of_lines

    def count_splits_and_parse(lines_df):
        split_counts.append(
            lines_df.select("_metadata.file_block_start").distinct().count()
        )
        return original_parser(lines_df)

    monkeypatch.setattr(crawler, "WHOLE_FILE_BYTES", 200)
    monkeypatch.setattr(crawler, "records_of_lines", count_splits_and_parse)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3001")
    try:
        loaded_df = watch.watch_exports(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (str(label), "two\nlines")
        for count in record_counts.values()
        for label in range(count)
    ]
    assert (
        collect_sorted_tuples(loaded_df["row_label", "description"]) == sorted(expected)
        and split_counts[0] > 2
    )


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_merge_on_read_table_compacts_deltas_and_ignores_replayed_batches(
    spark, tmp_path
):
    table = MergeOnReadTable(str(tmp_path), "id bigint, n bigint", add_up, 2)
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 5):
        table.merge(spark.range(2).selectExpr("id", "1L AS n"), batch_id)
        assert collect_sorted_tuples(table.read(spark)) == [
            (0, batch_id + 1),
            (1, batch_id + 1),
        ]
        assert len({Path(file).parent for file in table.read(spark).inputFiles()}) <= 2
    with pytest.raises(ValueError):
        read_table(spark, str(tmp_path))


def test_small_deltas_are_compacted_without_rewriting_large_base(spark, tmp_path):
    table = MergeOnReadTable(str(tmp_path), "id bigint, n bigint", add_up, 3)
    table.merge(spark.range(100_000).selectExpr("id", "1L AS n"), 0)
    for batch_id in range(1, 10):
        table.merge(
            spark.range(0, 1, numPartitions=1).selectExpr("id", "1L AS n"), batch_id
        )
        versions = live_versions(spark, table.path)
        assert len(versions) <= 4 and versions[-1].number == 0
    assert collect_sorted_tuples(table.read(spark).groupBy("n").count()) == [
        (1, 99_999),
        (10, 1),
    ]


def test_append_does_not_scan_entire_commit_log(spark, tmp_path, monkeypatch):
    table = AppendOnlyTable(str(tmp_path), "id bigint")
    batch_df = spark.range(1)
    table.merge(batch_df, 0)
    (log_entry,) = tmp_path.glob("_log/*.json")
    for index in range(1, 1000):
        log_entry.with_stem(f"{index:010d}").write_bytes(log_entry.read_bytes())

    locate_calls, original_locate = [], files._locate
    monkeypatch.setattr(
        files,
        "_locate",
        lambda *args: locate_calls.append(args) or original_locate(*args),
    )
    monkeypatch.delattr(files, "list_names")
    assert table.merge(batch_df, 1000) and len(locate_calls) < 50
    assert log_entry.with_stem(f"{1000:010d}").exists()
