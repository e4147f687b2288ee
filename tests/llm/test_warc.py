"""Test that archives round-trip losslessly through WARC files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rolesift.llm.kernels.warc_files import DIGEST_BYTES, parse_payload_digest
from rolesift.llm.warc import Archive, extract_header_field, parse_page_id
from rolesift.runtime import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import get_executed_plan, collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages. One payload looks like a WARC record, and one URL attempts header injection.
LARGE = "é" * 50
SMALL = "x" * 99
TRICKY = "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n\0" * 100_000
ROWS = [
    (7, "http://example.org/7", LARGE),
    (-3, "http://example.org/ü", LARGE),
    (9, "http://example.org/\r\nWARC-Type: forged", LARGE),
    (9, "http://example.org/\r\nWARC-Type: forged", LARGE),
    (None, "http://example.org/none", LARGE),
    (1, "", SMALL),
    (2, None, SMALL),
    (4, "http://example.org/4", None),
    (5, "http://example.org/5", ""),
    (6, "http://example.org/6", TRICKY),
]


def record(warc_type: str, block: bytes, *fields: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type:  {warc_type}",
        *fields,
        f"content-length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode("latin-1") + block + b"\r\n\r\n"


def payload_digest_header(payload: bytes, algorithm: str = "sha1") -> str:
    return f"WARC-Payload-Digest: {algorithm}:{base64.b32encode(hashlib.new(algorithm, payload).digest()).decode()}"


def summary(archive: Archive) -> list[tuple]:
    id_cols = [
        parse_page_id(extract_header_field(name))
        for name in ("WARC-Record-ID", "WARC-Refers-To")
    ]
    return collect_sorted_tuples(
        archive.records().select(*id_cols, extract_header_field("WARC-Type"), "payload")
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Archive:
    pages_df = with_conflicting_columns(create_local_df(spark, ROWS, PAGES_SCHEMA))
    return Archive.of_pages(
        pages_df, str(tmp_path_factory.mktemp("warc") / "an archive's folder")
    )


def test_large_duplicate_payloads_become_revisits_of_lowest_page_id(archive):
    expected = [
        (
            page_id,
            *((-3, "revisit") if page_id in (7, 9) else (None, "response")),
            (html or "").encode(),
        )
        for page_id, _, html in ROWS
    ]
    assert summary(archive) == sorted(expected, key=repr)


def test_payloads_are_deduplicated_by_digest(archive):
    payloads = {(html or "").encode() for *_, html in ROWS}
    assert collect_sorted_tuples(archive.payloads()) == sorted(
        ((hashlib.sha256(payload).hexdigest(), payload) for payload in payloads),
        key=repr,
    )


def test_exported_files_are_valid_warc_and_round_trip(spark, archive, tmp_path):
    archive.export(f"{tmp_path}/files")
    records = sorted(row.record for row in archive.records().collect())
    for raw_record in records:
        header, block = raw_record.split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
        assert header.startswith(b"WARC/1.1\r\n") and block.startswith(b"HTTP/1.1 200")
        assert block[int(fields[b"Content-Length"]) :] == b"\r\n\r\n"
    exported_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in Path(tmp_path, "files").glob("*.gz")
    )
    assert len(exported_bytes) == sum(map(len, records))

    reimported = Archive.of_files(spark, f"{tmp_path}/files", f"{tmp_path}/again")
    assert collect_sorted_tuples(reimported.records()) == collect_sorted_tuples(
        archive.records()
    )


def test_third_party_records_are_reconstructed_byte_for_byte(spark, tmp_path):
    content_type = "Content-Type: application/http"
    image = bytes(range(256))
    records = [
        record(
            "warcinfo", b"software: made up\r\n\r\n", "X-Note: caf\xe9,", "\tfolded"
        ),
        record("request", b"GET / HTTP/1.1\r\n\r\n", content_type),
        record(
            "response",
            b"HTTP/1.1 200 OK\r\n\r\n" + image,
            content_type,
            "WARC-Payload-Digest: sha1:AAAA",
        ),
        record("resource", image),
        record("revisit", b"", f"WARC-Payload-Digest: sha256:{'0' * 64}"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))
    )
    archive = Archive.of_files(spark, f"{tmp_path}/in", f"{tmp_path}/archive")
    payloads = [b"software: made up\r\n\r\n", b"", image, image, None]
    assert dict(archive.records()["record", "payload"].collect()) == dict(
        zip(records, payloads)
    )
    assert archive.payloads().count() == 3


@pytest.mark.parametrize("algorithm", DIGEST_BYTES)
def test_hex_and_base32_digests_parse_to_same_value(algorithm):
    hex_digest = hashlib.new(algorithm, b"text").hexdigest()
    base32_header = payload_digest_header(b"text", algorithm)
    variants = [
        base32_header,
        base32_header.rstrip("=").lower(),
        f"WARC-Payload-Digest: {algorithm}:{hex_digest}".upper(),
    ]
    assert {parse_payload_digest(field.encode()) for field in variants} == {
        f"{algorithm}:{hex_digest}"
    }
    assert (
        parse_payload_digest(
            f"WARC-Payload-Digest: {algorithm}:{hex_digest[1:]}".encode()
        )
        is None
    )


def test_revisits_resolve_payloads_across_digest_algorithms(
    spark, tmp_path, no_broadcasts
):
    chunks = b"2\r\nab\r\n1\r\nc\r\n0\r\n\r\n"
    content_type = "Content-Type: application/http"
    chunked_response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunks
    payloads = {
        record("resource", b"page", payload_digest_header(b"page")): b"page",
        record("revisit", b"", payload_digest_header(b"page", "sha256")): b"page",
        record(
            "resource", b"lo", payload_digest_header(b"long"), "WARC-Truncated: length"
        ): b"lo",
        record("revisit", b"", payload_digest_header(b"long")): None,
        record(
            "response", chunked_response, content_type, payload_digest_header(b"abc")
        ): chunks,
        **{
            record(
                "revisit", b"", payload_digest_header(b"page"), f"X-Visit: {i}"
            ): b"page"
            for i in range(200)
        },
    }
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, payloads)))
    archive = Archive.of_files(spark, f"{tmp_path}/a.warc.gz", f"{tmp_path}/archive")
    assert collect_sorted_tuples(archive.records()["record", "payload"]) == sorted(
        payloads.items(), key=repr
    )


def test_gzip_files_are_streamed_with_line_endings_preserved(spark, tmp_path):
    rng = random.Random(0)
    bodies = [
        b"".join(rng.choices([b"\r\n", b"\r", b"\n", b"\xff"], k=rng.randrange(9000)))
        for _ in range(300)
    ]
    records = [record("resource", body, payload_digest_header(body)) for body in bodies]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "by-record.warc.gz").write_bytes(
        b"".join(gzip.compress(raw_record, 1) for raw_record in records[:150])
    )
    (tmp_path / "in" / "at-once.warc.gz").write_bytes(
        gzip.compress(b"".join(records[150:]), 1)
    )
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    try:
        archive = Archive.of_files(spark, f"{tmp_path}/in", f"{tmp_path}/archive")
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert sorted(row.record for row in archive.records().collect()) == sorted(records)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        # Files that are deliberately corrupted for the test.
        (record("resource", b"text")[:-6], "truncated"),
        (b"<html>", "malformed"),
        (
            record("resource", b"text", f"WARC-Payload-Digest: sha256:{'0' * 64}"),
            "does not match",
        ),
        (
            record("resource", b"")
            + record("resource", b"text", payload_digest_header(b"test")),
            "Record 2 of .* does not match",
        ),
    ],
    ids=["truncated", "malformed", "wrong digest", "wrong digest in base 32"],
)
def test_rejects_corrupt_files(spark, tmp_path, content, complaint):
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(Exception, match=complaint):
        Archive.of_files(spark, f"{tmp_path}/a.warc", f"{tmp_path}/archive")
    with pytest.raises(FileNotFoundError):
        Archive(spark, f"{tmp_path}/archive").payloads()


def test_detects_payload_corruption_on_disk(spark, tmp_path):
    archive = Archive.of_pages(
        create_local_df(spark, ROWS[:1], PAGES_SCHEMA), str(tmp_path)
    )
    (file,) = tmp_path.glob("payloads/*.parquet")
    pq.write_table(
        pq.read_table(file).set_column(
            1, "payload", pa.array([b"corrupted for the test"])
        ),
        file,
    )
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="does not match"):
        archive.records().collect()


def test_does_not_overwrite_existing_archive(spark, archive):
    with pytest.raises(FileExistsError):
        Archive.of_pages(create_local_df(spark, [], PAGES_SCHEMA), archive.folder)


def test_resolves_skewed_payload_and_uses_bucketed_scan(spark, tmp_path, no_broadcasts):
    rows = [
        (page_id, None, LARGE if page_id % 3 == 0 else str(page_id))
        for page_id in range(900)
    ]
    archive = Archive.of_pages(
        create_local_df(spark, rows, PAGES_SCHEMA), str(tmp_path)
    )
    expected_revisits = [
        (page_id, 0, "revisit", LARGE.encode()) for page_id in range(3, 900, 3)
    ]
    assert (
        sorted(row for row in summary(archive) if row[2] == "revisit")
        == expected_revisits
    )
    assert "Bucketed: true" in get_executed_plan(archive.records())
    assert archive.records().count() == 900
