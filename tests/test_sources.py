"""Tests for lossless reading and writing of exports, tables and models."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from rolesift.jobs.watch import watch_exports
from rolesift.operators.bank import Bank, RoleModel
from rolesift.sources import crawler, splits
from rolesift.sources.data_folder import SCHEMAS
from rolesift.sources.deliveries import (
    audit_deliveries,
    restore_deliveries,
    restored_file_id,
)
from rolesift.sources.dictionaries import read_dictionaries, restore_dictionaries
from rolesift.sources.flat_files import write_csv
from rolesift.sources.inputs import read_postings
from rolesift.sources.models import load_bank, save_bank
from rolesift.sources.tables import new_version, read_table, write_table
from tests.support import get_physical_plan, collect_sorted_tuples

MODEL = RoleModel("产品/'经理'", ["产品", None, "\n"], [0.1, 0.2, -1 / 3], -0.5)
CONTROL_CHARS = ["\0", "\x1a", "\x85", "\u2028"]


def make_random_export(
    rng: random.Random, file_format: str, num_records: int
) -> tuple[str, list[list[str]]]:
    """Generate an export that includes malformed records, and return its text and expected records."""
    fragments = ["a", "岗", " ", "#", "\\", "\\N", '"', ",", "🚀", *CONTROL_CHARS]
    fragments += ["\n", "\r\n", "\ra", "\r", "\t"] if file_format == "csv" else []

    def make_random_field() -> str:
        return "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 3, 3, 4, 4])))

    records = [
        [make_random_field() for _ in range(rng.choice([2, 4, 4, 5]))]
        for _ in range(num_records)
    ]
    text = rng.choice(["", "\ufeff"]) + rng.choice(["", "", "\n", "\r\n", "\r\n\n"])
    for record in [["", "岗位名", "经验与学历", "工作描述"], *records]:
        line = io.StringIO()
        csv.writer(
            line, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
        text += line.getvalue()[:-2] if file_format == "csv" else "\t".join(record)
        text += "".join(
            rng.choices(
                ["\n", "\r\n"] + (["\r"] if file_format == "tsv" else []),
                k=rng.choice([1, 1, 2]),
            )
        )
    normalized_records = [
        [value.replace("\r\n", "\n") for value in record] for record in records
    ]
    return rng.choice([text, text.rstrip("\r\n")]), normalized_records


@pytest.mark.parametrize("kind", ["csv", "tsv"])
def test_parsed_exports_and_audit_counts_match_written_records(spark, tmp_path, kind):
    rng = random.Random(5)
    exports = [make_random_export(rng, kind, rng.randrange(6)) for _ in range(300)]
    exports.append(
        make_random_export(rng, kind, 200_000)
    )  # Spans several read buffers, and two input splits for TSV.
    archive = [
        (file_id, f"x.{kind}", text) for file_id, (text, _) in enumerate(exports)
    ]
    deliveries_df = spark.createDataFrame(archive, SCHEMAS["posting_files"])
    expected_records = [
        (
            file_id,
            (
                "malformed"
                if len(record) != 4
                else "accepted" if all(record) else "incomplete"
            ),
            record,
        )
        for file_id, (_, records) in enumerate(exports)
        for record in records
    ]
    expected_counts = Counter(
        (file_id, status) for file_id, status, _ in expected_records
    )

    input_dir = tmp_path / "drop folder"
    restore_deliveries(deliveries_df, str(input_dir), kind)
    actual = crawler.read_records(spark, str(input_dir), kind).select(
        restored_file_id(), "status", *crawler.FIELDS
    )
    actual = actual.collect()
    assert (input_dir / f"7.{kind}").read_bytes() == exports[7][0].encode()
    assert Counter(row[:2] for row in actual) == expected_counts
    assert sorted(row[2:] for row in actual if row.status == "accepted") == sorted(
        tuple(record) for _, status, record in expected_records if status == "accepted"
    )
    for row in audit_deliveries(deliveries_df).collect():
        assert row[3:6] == tuple(
            expected_counts[row.file_id, status]
            for status in ("malformed", "incomplete", "accepted")
        )


def test_split_read_of_large_exports_matches_whole_file_read(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(8)
    texts = [
        make_random_export(rng, "csv", num_records)[0]
        for num_records in [*range(30), 3000]
    ]
    # Synthetic edge cases: a multiline value that resembles records and spans several splits, and unusual file endings.
    texts += [
        '"la\nbel",a,b,c\n1,a,b,"'
        + "2,a,b,c\r\n\n" * 3000
        + '"\n3,5" disk,b,c\n4,a,b,"c\r\r\n"'
    ]
    texts += [
        prefix + "label,a,b,c\r\n" * 20 + "1,a,b,c\r"
        for prefix in ("", "\ufeff", "\ufeff\r\n")
    ]
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
    whole_file_rows = collect_sorted_tuples(crawler.read_records(spark, str(tmp_path)))

    monkeypatch.setattr(crawler, "WHOLE_FILE_BYTES", 200)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    try:
        split_rows = collect_sorted_tuples(crawler.read_records(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(whole_file_rows) > 3400 and split_rows == whole_file_rows


@pytest.mark.parametrize("kind", ["csv", "tsv"])
def test_malformed_records_are_detected_despite_column_pruning(spark, tmp_path, kind):
    text = ",岗位名,经验与学历,工作描述\n1,a,b,c\n2,a,b,c,d\n3,a,b\n,,,\n"
    (tmp_path / f"1.{kind}").write_text(
        text if kind == "csv" else text.replace(",", "\t")
    )
    records_df = crawler.read_records(spark, str(tmp_path), kind)
    statuses = "accepted", "malformed", "incomplete"
    assert [
        records_df.filter(col("status") == status).count() for status in statuses
    ] == [1, 2, 1]


def test_carriage_returns_and_leading_empty_lines_in_batch_stream_and_audit(
    spark, tmp_path
):
    descriptions = {
        'label,a,b,c\n1,a,b,"[c\r"\n': "[c\r",
        'label,a,b,c\n1,a,b,"\r"\r\n': "\r",
        "\r\nlabel,a,b,c\r\n1,a,b,[c\r\n": "[c",
        "label,a,b,c\r\n1,a,b,[c\rd\r\n": "[c\rd",
        "\ufeff\nlabel,a,b,c\n1,a,b,[c\r": "[c\r",
        'label,a,b,c\n1,a,b,"[c\r\r\n"': "[c\r\n",
    }
    archive = [(file_id, "x.csv", text) for file_id, text in enumerate(descriptions)]
    deliveries_df = spark.createDataFrame(archive, SCHEMAS["posting_files"])
    restore_deliveries(deliveries_df, f"{tmp_path}/in", "csv")

    batch_df = crawler.read_records(spark, f"{tmp_path}/in").select(
        restored_file_id(), "status", "description"
    )
    stream_df = watch_exports(spark, f"{tmp_path}/in", f"{tmp_path}/out").select(
        restored_file_id(), "description"
    )
    assert collect_sorted_tuples(batch_df) == [
        (key, "accepted", value) for key, value in enumerate(descriptions.values())
    ]
    assert collect_sorted_tuples(stream_df) == [
        (key, value[1:]) for key, value in enumerate(descriptions.values())
    ]
    assert collect_sorted_tuples(
        audit_deliveries(deliveries_df)["n_records", "n_accepted"]
    ) == [(1, 1)] * len(archive)


def test_similar_dictionary_file_names_do_not_collide(spark, tmp_path):
    names = ["x" * 300 + "a", "x" * 300 + "b", "词", "典"]
    lines_df = spark.createDataFrame(
        [(name, "bad line") for name in names], "file_name string, line_text string"
    )
    restore_dictionaries(lines_df.coalesce(1), f"{tmp_path}/in")
    assert read_dictionaries(spark, f"{tmp_path}/in").select(
        "source_file"
    ).distinct().count() == len(names)


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_values(spark, tmp_path, header):
    rng = random.Random(6)
    fragments = [
        "a",
        " ",
        "\t",
        ",",
        '"',
        "'",
        "\\",
        "\\N",
        "\r",
        "\n",
        "#",
        "\ufeff",
        "\xa0",
        "🚀",
        "null",
        *CONTROL_CHARS,
    ]
    values = ["".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(900)]
    values += [None, ""] * 20 + ["长" * 50_000]
    timestamp = datetime(2025, 6, 30, 23, 59, 59, 999_999, UTC)
    rows = [
        (key, value, timestamp, rng.choice(values)) for key, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        rows, "id bigint, first string, at timestamp, last string"
    )
    assert collect_sorted_tuples(
        write_csv(df, str(tmp_path / "csv"), header)
    ) == collect_sorted_tuples(df)
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(df, str(tmp_path / "csv"), header)


@pytest.mark.parametrize("format", ["parquet", "csv"])
def test_only_unsplittable_input_is_repartitioned(spark, tmp_path, monkeypatch, format):
    cores = spark.sparkContext.defaultParallelism
    if cores <= splits.MAX_SKEW_RATIO:
        pytest.skip("With so few cores, one task is never too few.")
    monkeypatch.setattr(splits, "MIN_SPLIT_BYTES", 1)
    postings_df = spark.range(0, 100 * cores, numPartitions=cores).selectExpr(
        "'a' AS title", "'b' AS description"
    )
    for file_count in (1, cores):
        postings_df.coalesce(file_count).write.save(
            f"{tmp_path}/{file_count}", format, header=True
        )
        loaded_df = read_postings(spark, f"{tmp_path}/{file_count}", format)
        assert ("Exchange" in get_physical_plan(loaded_df)) == (file_count == 1)


def test_table_supports_self_overwrite_and_survives_interrupted_write(spark, tmp_path):
    path = str(tmp_path)
    (tmp_path / "notes.txt").write_text("not ours")
    first_version_df = write_table(spark.range(3), path)
    write_table(read_table(spark, path).filter("id > 0"), path)
    with pytest.raises(InterruptedError), new_version(spark, path) as version_dir:
        spark.range(50).write.parquet(version_dir)
        raise InterruptedError
    assert collect_sorted_tuples(read_table(spark, path)) == [(1,), (2,)]
    assert (
        collect_sorted_tuples(write_table(spark.range(1), path))
        == collect_sorted_tuples(read_table(spark, path))
        == [(0,)]
    )
    assert first_version_df.count() == 3 and (tmp_path / "notes.txt").exists()


def test_bank_round_trips_and_requires_replace_to_overwrite(spark, tmp_path):
    models = [MODEL, RoleModel("a", [], [], None)]
    save_bank(spark, Bank(models), str(tmp_path))
    with pytest.raises(FileExistsError):
        save_bank(spark, Bank(models[::-1]), str(tmp_path))
    assert load_bank(spark, str(tmp_path)).models == models
    save_bank(spark, Bank(models[::-1]), str(tmp_path), replace=True)
    assert load_bank(spark, str(tmp_path)).models == models[::-1]


def test_load_bank_raises_if_model_in_manifest_is_missing(spark, tmp_path):
    Path(tmp_path, "manifest.json").write_text(
        '[{"role": "testing", "folder": "role-000"}]'
    )
    with pytest.raises(FileNotFoundError, match="testing"):
        load_bank(spark, str(tmp_path))
