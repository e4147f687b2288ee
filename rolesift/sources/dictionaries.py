"""Dictionary files: UTF-8 text with a word and its count on each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, left, lit, regexp_replace, sha2

from rolesift.operators.lexicon import parse_dictionary_lines

MAX_NAME_PREFIX_LENGTH = 150


def read_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory recursively and apply ``parse_dictionary_lines``, keeping each line's ``source_file``."""
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return parse_dictionary_lines(
        lines.selectExpr("_metadata.file_path AS source_file", "value AS line_text")
    )


def restore_dictionaries(lines: DataFrame, folder: str) -> None:
    """Write archived lines (``file_name``, ``line_text``) as text files, partitioned by dictionary.

    A text reader would treat an embedded LF as a line ending and a leading U+FEFF as a byte order mark. Replacing
    the LF with a space and prefixing U+FEFF with one preserves the line's fields. Each partition name ends in a
    hash of the dictionary name, so that truncated or sanitised names do not collide.
    """
    line = regexp_replace("line_text", r"\n|\A(?=\uFEFF)", " ")
    name_prefix = regexp_replace(
        left("file_name", lit(MAX_NAME_PREFIX_LENGTH)), r"[^\w.]", "-"
    )
    partition_name = concat_ws("-", name_prefix, sha2("file_name", 256))
    lines.select(partition_name.alias("file_name"), line).write.partitionBy(
        "file_name"
    ).text(folder)
