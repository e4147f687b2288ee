"""A content-addressed web archive (WARC, ISO 28500).

An archive is a directory with two tables. ``payloads`` stores deduplicated payloads, keyed by SHA-256 digest.
``headers`` stores the raw header bytes and payload digest of every record. Joining the two reconstructs the
original records byte for byte. Payloads are bucketed by digest, so they are shuffled once on write and never on
read. The manifest is written last as a commit marker: an archive without one is incomplete.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    lit,
    nullif,
    octet_length,
    pmod,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha2,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rolesift.llm.frames import find_hot_keys, skew_join_groups, null_to_empty
from rolesift.llm.kernels.warc_files import BLANK_LINE, RECORD_SCHEMA, split_files
from rolesift.operators.skew import lookup
from rolesift.runtime import (
    PARTITIONS_SETTING,
    checkpoint,
    materialize_to_parquet,
    get_parallelism,
)
from rolesift.sources import files
from rolesift.sources.buckets import MAX_BUCKETS, read_bucketed, write_bucketed

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
UNKNOWN_TIME = datetime.fromtimestamp(0, UTC)


def extract_header_field(name: str, header_col: str = "header") -> Column:
    """Extract a named field from a record's header, or null if it is missing or empty."""
    return nullif(
        regexp_extract(
            col(header_col).cast("string"), rf"(?i)\n{name}:[ \t]*([^\r]*)", 1
        ),
        lit(""),
    )


def parse_page_id(record_id: Column) -> Column:
    """Parse the page id from a record id generated by ``Archive.of_pages``, or return null."""
    return regexp_extract(record_id, r":page:(-?\d+)>$", 1).try_cast("bigint")


@dataclass(frozen=True)
class Archive:
    """An archive stored in ``folder``. The ``of_`` methods write a new one and fail if the directory is not empty."""

    spark: SparkSession
    folder: str

    @classmethod
    def of_pages(
        cls,
        pages: DataFrame,
        output_dir: str,
        crawl_name: str = "crawl",
        captured_at: datetime = UNKNOWN_TIME,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> Archive:
        """Archive one record per row of ``pages`` (``page_id``, ``url``, ``html``); other columns are ignored.

        The payload is the full HTML in UTF-8, or empty if it is null. Among pages with identical payloads of at
        least ``min_revisit_bytes``, the smallest id becomes a response record and the rest become revisit records.
        Duplicate rows produce duplicate records. A page without an id is always a response, and a missing URL
        defaults to ``about:blank``. Empty input produces an empty archive.
        """
        payload = null_to_empty("html").cast("binary")
        captures = pages.select(
            "page_id",
            "url",
            payload.alias("payload"),
            sha2(payload, 256).alias("digest"),
        )
        metadata = materialize_to_parquet(
            captures.withColumn("size", octet_length("payload")).drop("payload")
        )
        digest_groups = metadata.groupBy("digest").agg(
            F.min("page_id").alias("first_id"), count("*").alias("group_size")
        )
        is_revisit = (
            (col("size") >= min_revisit_bytes) & (col("page_id") != col("first_id"))
        ).eqNullSafe(True)
        headers = skew_join_groups(
            metadata, checkpoint(digest_groups), "digest"
        ).select(
            _build_warc_header(crawl_name, captured_at, is_revisit)
            .cast("binary")
            .alias("header"),
            format_string(HTTP_HEADER_TEMPLATE, "size")
            .cast("binary")
            .alias("http_header"),
            "digest",
            (~is_revisit).alias("holds_payload"),
        )
        return cls(pages.sparkSession, output_dir)._store(
            headers, captures.select("digest", "payload")
        )

    @classmethod
    def of_files(cls, spark: SparkSession, input_path: str, output_dir: str) -> Archive:
        """Archive every record of the plain or gzipped WARC files at ``input_path``.

        ``*.gz`` files are streamed record by record, regardless of size; any other file is loaded whole by one task.
        The job fails on a malformed record, or on a complete record with a mismatched MD5, SHA-1, SHA-256 or SHA-512.
        A revisit is resolved to a payload by its declared digest, and gets none if several distinct payloads match.
        """
        records = _read_file_chunks(spark, input_path).mapInArrow(
            split_files, from_arrow_schema(RECORD_SCHEMA)
        )
        records = materialize_to_parquet(
            records.withColumn("digest", sha2("body", 256))
        )
        payload_records = records.where("holds_payload")
        revisits = _resolve_revisit_digests(
            records.where("NOT holds_payload").drop("body", "digest"), payload_records
        )
        headers = payload_records.drop("body").unionByName(revisits).drop("declared")
        return cls(spark, output_dir)._store(
            headers, payload_records.selectExpr("digest", "body AS payload")
        )

    def headers(self) -> DataFrame:
        """Read each record's ``header``, ``http_header``, payload ``digest`` and ``holds_payload`` flag."""
        schema = (
            "header binary, http_header binary, digest string, holds_payload boolean"
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/headers")

    def payloads(self) -> DataFrame:
        """Read the bucketed table of ``digest`` and ``payload``."""
        num_buckets = files.read_json(self.spark, f"{self.folder}/manifest.json")[
            "buckets"
        ]
        return read_bucketed(
            self.spark,
            f"{self.folder}/payloads",
            "digest",
            num_buckets,
            "digest string, payload binary",
        )

    def records(self) -> DataFrame:
        """Reconstruct each ``record`` as bytes, with its ``header`` and full ``payload``, including for revisits.

        Payloads are validated against their digests, and a corrupt or missing payload fails the job. Only a revisit
        may reference a payload outside the archive, in which case ``payload`` is null.
        """
        is_external = col("payload").isNull() & ~col("holds_payload")
        is_valid = is_external | (sha2("payload", 256) == col("digest"))
        validated = self._joined().withColumn(
            "payload",
            when(is_valid, col("payload")).otherwise(_raise_corrupt_payload("digest")),
        )
        body = when(col("holds_payload"), col("payload")).otherwise(lit(b""))
        record = concat("header", "http_header", body, lit(BLANK_LINE))
        return validated.select("header", "payload", record.alias("record"))

    def export(self, output_dir: str, records_per_file: int = 20_000) -> None:
        """Write the records to a new directory as standard gzipped WARC files, using Spark's default file names."""
        without_terminator = col("record").substr(
            lit(1), octet_length("record") - len(BLANK_LINE)
        )
        writer = (
            self.records()
            .select(without_terminator.cast("string"))
            .write.option("maxRecordsPerFile", records_per_file)
        )
        writer.text(output_dir, compression="gzip", lineSep=BLANK_LINE.decode())

    def _store(self, headers: DataFrame, payloads: DataFrame) -> Archive:
        if files.list_names(self.spark, self.folder):
            raise FileExistsError(self.folder)
        headers.write.parquet(f"{self.folder}/headers", compression="zstd")
        # With one bucket per shuffle partition, the deduplication shuffle also partitions the payloads by bucket.
        num_buckets = min(int(self.spark.conf.get(PARTITIONS_SETTING)), MAX_BUCKETS)
        deduplicated = payloads.dropDuplicates(["digest"])
        write_bucketed(
            deduplicated,
            f"{self.folder}/payloads",
            "digest",
            num_buckets,
            compression="zstd",
        )
        files.write_json(
            self.spark, f"{self.folder}/manifest.json", {"buckets": num_buckets}
        )
        return self

    def _joined(self) -> DataFrame:
        """Join headers to payloads, salting the few hot digests to spread them across tasks."""
        headers = self.headers()
        payloads = self.payloads()
        digest_counts = checkpoint(
            headers.groupBy("digest").agg(count("*").alias("group_size"))
        )
        num_salts = ceil(
            col("group_size") / max(headers.count(), 1) * get_parallelism(self.spark)
        )
        hot_keys = broadcast(
            find_hot_keys(digest_counts).select("digest", num_salts.alias("parts"))
        )
        salted_headers = headers.join(hot_keys, "digest").withColumn(
            "part", pmod(xxhash64("header"), "parts")
        )
        replicated_payloads = payloads.join(hot_keys, "digest").withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        )
        hot_records = salted_headers.join(
            replicated_payloads, ["digest", "parts", "part"], "left"
        ).drop("parts", "part")
        return (
            headers.join(hot_keys, "digest", "left_anti")
            .join(payloads, "digest", "left")
            .unionByName(hot_records)
        )


def _read_file_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read files as ``path`` and ``content`` chunks, keeping each file's chunks in order within one task.

    Gzip files are not splittable, so Spark's text reader can decompress each in one task and chunk it at blank lines.
    """
    gzip_chunks = spark.read.text(
        path, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.gz"
    )
    gzip_chunks = gzip_chunks.select(
        "_metadata.file_path", concat(col("value").cast("binary"), lit(BLANK_LINE))
    )
    other_files = (
        spark.read.format("binaryFile")
        .load(path)
        .where(~col("_metadata.file_name").endswith(".gz"))
    )
    return other_files.select("path", "content").union(gzip_chunks)


def _resolve_revisit_digests(
    revisits: DataFrame, payload_records: DataFrame
) -> DataFrame:
    """Resolve each ``declared`` digest to a SHA-256 ``digest``, falling back to the declared value if unknown."""
    digest_map = payload_records.where("declared NOT LIKE 'sha256:%'").groupBy(
        "declared"
    )
    digest_map = digest_map.agg(
        when(F.min("digest") == F.max("digest"), F.min("digest")).alias("digest")
    )
    revisits = lookup(revisits, checkpoint(digest_map), "declared", "header", "left")
    return revisits.withColumn(
        "digest", coalesce("digest", regexp_replace("declared", "^sha256:", ""))
    )


def _raise_corrupt_payload(digest_col: str) -> Column:
    return raise_error(
        concat(lit("A payload is missing or does not match its digest "), digest_col)
    )


def _build_warc_header(
    crawl_name: str, captured_at: datetime, is_revisit: Column
) -> Column:
    def format_record_id(page_id_col: str) -> Column:
        return format_string(
            "<urn:rolesift:%s:page:%s>", lit(quote(crawl_name)), page_id_col
        )

    target_uri = coalesce(nullif("url", lit("")), lit("about:blank"))
    for character in "\r\n\t ":
        target_uri = replace(target_uri, lit(character), lit(quote(character)))
    http_header_length = octet_length(format_string(HTTP_HEADER_TEMPLATE, "size"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id("page_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, format_record_id("first_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (
            http_header_length + when(is_revisit, 0).otherwise(col("size"))
        ).cast("string"),
    }
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))
