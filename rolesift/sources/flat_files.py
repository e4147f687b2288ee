"""CSV and text files for use outside the cluster. Output directories must not already exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Escape quotes by doubling them and preserve whitespace. If unset, charToEscapeQuoteEscaping defaults to NUL,
# which strips NUL characters from values.
RFC_4180_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Spark reads an unquoted empty field as nullValue and then converts that string to null. The default nullValue
# is the empty string, which would convert "" to null as well.
NULL_SENTINEL = "\uffff\ufffe"


def write_csv(df: DataFrame, folder: str, header: bool) -> DataFrame:
    """Write ``df`` as UTF-8 CSV that round-trips losslessly, and read it back."""
    df.write.options(
        **RFC_4180_OPTIONS,
        lineSep="\n",
        header=header,
        timestampFormat=TIMESTAMP_FORMAT,
    ).csv(folder)
    return read_csv(df.sparkSession, folder, df.schema, header)


def read_csv(
    spark: SparkSession, folder: str, schema: StructType | str, header: bool
) -> DataFrame:
    """Read CSV files in the ``write_csv`` format, failing on a header mismatch or malformed record."""
    # Set lineSep explicitly so that Spark does not infer it from an embedded line break and then rewrite such breaks.
    reader = spark.read.schema(schema).options(
        **RFC_4180_OPTIONS, multiLine=True, lineSep="\n", header=header
    )
    return reader.options(
        nullValue=NULL_SENTINEL, mode="FAILFAST", enforceSchema=False
    ).csv(folder)


def read_csv_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header, with every column as a string. Empty and missing fields are null."""
    return spark.read.options(**RFC_4180_OPTIONS, multiLine=True, header=True).csv(path)


def write_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write a single string column as UTF-8 text files and read it back as ``line_text``."""
    lines.write.text(folder)
    return lines.sparkSession.read.text(folder).toDF("line_text")
