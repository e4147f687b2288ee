"""Audit and restore archived export deliveries, stored as ``file_id``, ``file_name`` and the full ``file_text``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    col,
    size,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from rolesift.sources import files
from rolesift.sources.crawler import FIELDS, normalize_export_text


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Count the records that loading each CSV or TSV delivery would accept and reject.

    The counts depend only on file structure, so the files are not restored. Each file's text is masked so that
    commas appear only between fields and line breaks (LF) only between records.
    """
    is_csv = col("file_name").endswith(".csv")
    text = normalize_export_text("file_text")
    masked_text = when(is_csv, _mask_quoted(text)).otherwise(
        translate(text, '\t\r,"', ",\nxx")
    )
    lines = deliveries.filter(is_csv | col("file_name").endswith(".tsv")).withColumn(
        "lines", array_remove(split(masked_text, "\n"), "")
    )

    def classify_record(record: Column) -> Column:
        fields = split(record, ",")
        return (
            when(size(fields) != len(FIELDS), "malformed")
            .when(
                array_contains(fields, "") | array_contains(fields, '""'), "incomplete"
            )
            .when(record.contains('"/"'), "multiline")
            .otherwise("plain")
        )

    def count_outcome(outcome: str) -> Column:
        return (size("outcomes") - size(array_remove("outcomes", outcome))).cast(
            "bigint"
        )

    return lines.withColumn(
        "outcomes", transform(F.slice("lines", 2, size("lines")), classify_record)
    ).select(
        "file_id",
        "file_name",
        size("outcomes").cast("bigint").alias("n_records"),
        count_outcome("malformed").alias("n_malformed"),
        count_outcome("incomplete").alias("n_incomplete"),
        (count_outcome("plain") + count_outcome("multiline")).alias("n_accepted"),
        count_outcome("multiline").alias("n_multiline"),
    )


def _mask_quoted(text: Column) -> Column:
    """Replace non-empty quoted content with ``/`` if it contains a line break, and with ``x`` otherwise."""

    def mask(part: Column, index: Column) -> Column:
        return (
            when((index % 2 == 0) | (part == ""), part)
            .when(part.contains("\n"), "/")
            .otherwise("x")
        )

    return array_join(transform(split(text, '"'), mask), '"')


def restore_deliveries(deliveries: DataFrame, folder: str, extension: str) -> int:
    """Restore deliveries with the given extension to a landing directory and return the file count.

    Executors write each file byte for byte to a temporary path and rename it to ``<file_id>.<extension>``
    once it is complete, so task retries are safe.
    """
    files.make_folder(deliveries.sparkSession, folder)
    folder_uri = files.to_uri(deliveries.sparkSession, folder).replace(
        "s3a://", "s3://", 1
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = pyarrow.fs.FileSystem.from_uri(folder_uri)
        for batch in batches:
            for file_id, text in zip(batch["file_id"], batch["file_text"]):
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, f"{path}/{file_id}.{extension}")
            yield batch.select(["file_id"])

    matching_deliveries = deliveries.filter(col("file_name").endswith(f".{extension}"))
    return matching_deliveries.mapInArrow(write_files, "file_id bigint").count()


def restored_file_id() -> Column:
    """Extract the restored delivery's ``file_id`` from a record's ``source_file``."""
    return substring_index("source_file", ".", 1).cast("bigint").alias("file_id")
