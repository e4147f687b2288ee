"""Read crawler exports: CSV or TSV files with a header and four fields, which may contain malformed records."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    expr,
    from_csv,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    when,
)

from rolesift.operators.skew import lookup
from rolesift.runtime import checkpoint
from rolesift.sources.large_exports import (
    QUOTED_RUNS,
    with_line_positions,
    records_of_lines,
)

# Export headers in file order, mapped to column names. The first column is unnamed in the file.
HEADER_TO_COLUMN = {
    "_c0": "row_label",
    "岗位名": "title",
    "经验与学历": "education",
    "工作描述": "description",
}
FIELDS = list(HEADER_TO_COLUMN.values())
EXPORT_SCHEMA = ", ".join(
    f"`{header}` string" for header in [*HEADER_TO_COLUMN, "raw_record"]
)
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# A CSV export up to this size is parsed in memory by a single task, which avoids a shuffle.
WHOLE_FILE_BYTES = 128 * 1024 * 1024
CSV_FIELD = rf"{QUOTED_RUNS}[^,\n]*+"
CSV_RECORD = f"{CSV_FIELD}(?:,{CSV_FIELD})*+"
NO_QUOTE = "\ufffe"  # A Unicode noncharacter.
TSV_OPTIONS = {
    "sep": "\t",
    "quote": NO_QUOTE,
    "escape": NO_QUOTE,
    "columnNameOfCorruptRecord": "raw_record",
}


def read_records(spark: SparkSession, folder: str, kind: str = "csv") -> DataFrame:
    """Read all records from a directory of ``csv`` (RFC 4180) or ``tsv`` (unquoted) exports.

    Each row has ``FIELDS``, ``source_file`` and a ``status``: ``malformed`` if the field count is not four
    (``raw_record`` then holds the raw text), ``incomplete`` if a field is empty, and ``accepted`` otherwise.
    """
    if kind not in ("csv", "tsv"):
        raise ValueError(f"Exports are csv or tsv, not {kind!r}.")
    return _with_status(
        _read_csv_records(spark, folder)
        if kind == "csv"
        else _read_tsv_records(spark, folder)
    )


def read_export_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``path`` and ``length`` of existing and new CSV exports in a directory."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(
        folder, "binaryFile", FILE_SCHEMA, pathGlobFilter="*.csv"
    ).select("path", "length")


def read_export_batch(exports: DataFrame) -> DataFrame:
    """Like ``read_records``, for one ``read_export_stream`` micro-batch of at most ``files_per_batch`` files."""
    # Escape characters in file names that Spark would interpret as glob patterns.
    file_sizes = {
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path): size
        for path, size in exports.collect()
    }
    all_small = all(size <= WHOLE_FILE_BYTES for size in file_sizes.values())
    return _with_status(
        _read_csv_records(exports.sparkSession, list(file_sizes), all_small)
    )


def accepted(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` followed by ``FIELDS`` from the well-formed, complete records."""
    return records.filter(col("status") == "accepted").select(*extra_columns, *FIELDS)


def rejected(records: DataFrame) -> DataFrame:
    """Return the malformed and incomplete records, with ``status`` renamed to ``reason``."""
    return records.filter(col("status") != "accepted").withColumnRenamed(
        "status", "reason"
    )


def normalize_export_text(text: str) -> Column:
    """Strip the byte order mark from an export's text and convert CRLF to LF."""
    return replace(regexp_replace(text, r"\A\uFEFF", ""), lit("\r\n"), lit("\n"))


def _with_status(records: DataFrame) -> DataFrame:
    is_complete = expr(" AND ".join(f"{field} != ''" for field in FIELDS))
    status = (
        when(col("raw_record").isNotNull(), "malformed")
        .when(is_complete, "accepted")
        .otherwise("incomplete")
    )
    return records.withColumn("status", status)


def _read_csv_records(
    spark: SparkSession, paths: str | list[str], all_small: bool = False
) -> DataFrame:
    """Split each file into records and fields before unquoting. Large files are processed by multiple tasks.

    Spark's CSV reader supports only one line ending per file. If a file mixes LF and CRLF, a quoted CR cannot be
    distinguished from part of a line ending. The reader also cannot split a file with quoted line breaks.
    """
    is_large = col("_metadata.file_size") > WHOLE_FILE_BYTES
    records = _split_files_into_records(
        spark.read.text(paths, wholetext=True, pathGlobFilter="*.csv").filter(~is_large)
    )
    if all_small:
        return _parse_csv_fields(records)
    lines = spark.read.text(paths, lineSep="\n", pathGlobFilter="*.csv").filter(
        is_large
    )
    return _parse_csv_fields(
        records if lines.isEmpty() else records.union(records_of_lines(lines))
    )


def _split_files_into_records(exports: DataFrame) -> DataFrame:
    """Split files read directly with ``wholetext`` into records, as ``records_of_lines`` does for lines."""
    lines = array_remove(
        regexp_extract_all(normalize_export_text("value"), lit(CSV_RECORD), 0), ""
    )
    source_file = col("_metadata.file_name").alias("source_file")
    return (
        exports.select(source_file, posexplode(lines).alias("place", "line"))
        .filter("place > 0")
        .drop("place")
    )


def _parse_csv_fields(records: DataFrame) -> DataFrame:
    fields = regexp_extract_all(concat("line", lit(",")), lit(f"({CSV_FIELD}),"))

    def parse_field(index: int) -> Column:
        field = get("fields", index)
        unquoted = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
            field
        )

    raw_record = when(F.size("fields") != len(FIELDS), col("line")).alias("raw_record")
    values = [parse_field(index).alias(name) for index, name in enumerate(FIELDS)]
    return records.withColumn("fields", fields).select(
        *values, raw_record, "source_file"
    )


def _read_tsv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse TSV files line by line, because Spark's CSV reader silently skips records of only tabs and spaces.

    A large file is read in several splits. Its header is the line with the lowest ``position``.
    """
    lines = checkpoint(
        with_line_positions(
            spark.read.text(folder, pathGlobFilter="*.tsv").filter("value != ''")
        )
    )
    header_positions = checkpoint(
        lines.groupBy("file_path").agg(F.min("position").alias("header"))
    )
    body = lookup(lines, header_positions, "file_path", "position").filter(
        "position != header"
    )
    record = from_csv("value", EXPORT_SCHEMA, TSV_OPTIONS).alias("record")
    return (
        body.select(record, "source_file")
        .select("record.*", "source_file")
        .withColumnsRenamed(HEADER_TO_COLUMN)
    )
