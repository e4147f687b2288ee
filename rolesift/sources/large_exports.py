"""Split CSV files of any size into records, using multiple tasks per file even when values contain line breaks.

A line alone does not show whether it starts inside quotes, so both initial states are tracked. Its ``ends`` column
holds the final quote state (1 for inside, 0 for outside) when starting outside and when starting inside. Composing
these transitions across the lines of each split, then across the splits of each file, resolves the actual state.
"""

from __future__ import annotations

from codecs import BOM_UTF8

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    octet_length,
    sort_array,
    struct,
    when,
)

from rolesift.operators.skew import lookup, add_running_totals
from rolesift.runtime import checkpoint, materialize_to_parquet

QUOTED_RUNS = r'(?:"[^"]*+")*+'
# Matches zero or more complete fields followed by an unclosed quote.
UNCLOSED_QUOTE_PATTERN = rf'\A(?:{QUOTED_RUNS}(?!")[^,]*+,)*+{QUOTED_RUNS}"'


def with_line_positions(lines: DataFrame) -> DataFrame:
    """Add file metadata and a ``position`` that increases across splits to lines read directly from text files."""
    return lines.selectExpr(
        "value",
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_name AS source_file",
        "array(_metadata.file_block_start, monotonically_increasing_id()) AS position",
    )


def records_of_lines(lines: DataFrame) -> DataFrame:
    """Assemble raw LF-delimited lines into records with ``source_file`` and ``line`` columns, skipping the header.

    CRLF is treated as LF, and empty lines outside quotes are dropped. All lines are shuffled once; only those of
    multiline records are shuffled again.
    """
    lines = _with_file_boundaries(_with_quote_state(with_line_positions(lines)))
    is_multiline = col("begins_inside") + col("ends_inside") > 0
    fragments = add_running_totals(
        lines.filter(is_multiline),
        "file_path",
        "offset",
        "position",
        record=1 - col("begins_inside"),
    )
    text = array_join(
        sort_array(collect_list(struct("position", "value")))["value"], "\n"
    )
    assembled = fragments.groupBy("file_path", "source_file", "header", "record")
    assembled = assembled.agg(
        F.min("position").alias("position"), text.alias("value")
    ).drop("record")
    records = assembled.union(lines.filter(~is_multiline).select(*assembled.columns))
    return records.filter("value != '' AND position != header").select(
        "source_file", col("value").alias("line")
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add each line's split ``offset`` and its 0/1 quote state flags, ``begins_inside`` and ``ends_inside``."""
    end_states = array(
        *(
            concat(lit(prefix), "value").rlike(UNCLOSED_QUOTE_PATTERN).cast("int")
            for prefix in ("", '"')
        )
    )
    split = struct("file_path", col("position")[0].alias("offset"))
    lines = lines.withColumns({"ends": end_states, "split": split})
    lines = materialize_to_parquet(
        _propagate_quote_state(lines, Window.partitionBy("split").orderBy("position"))
    )

    splits = lines.groupBy("split").agg(max_by("ends", "position").alias("ends"))
    splits = _propagate_quote_state(
        splits, Window.partitionBy("split.file_path").orderBy("split.offset")
    )
    lines = lookup(
        lines,
        checkpoint(splits.selectExpr("split", "begins[0] AS start")),
        "split",
        "position",
    )
    return lines.selectExpr(
        "*",
        "split.offset",
        "begins[start] AS begins_inside",
        "ends[start] AS ends_inside",
    )


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the ``ends`` transitions from the start of the window, and add ``begins`` for both initial states.

    Each row either resets the quote state to a constant, toggles it, or leaves it unchanged.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    if_outside = col("ends")[0]
    if_inside = col("ends")[1]
    df = df.withColumn(
        "swaps", count(when(if_outside > if_inside, 1)).over(running_window)
    )
    last_reset = last(
        when(if_outside == if_inside, if_outside + col("swaps")), ignorenulls=True
    )
    end_states = [
        ((coalesce("settled", lit(initial_state)) + col("swaps")) % 2).cast("int")
        for initial_state in (0, 1)
    ]
    df = (
        df.withColumn("settled", last_reset.over(running_window))
        .withColumn("ends", array(*end_states))
        .drop("swaps", "settled")
    )
    return df.withColumn(
        "begins", coalesce(lag("ends").over(window), expr("array(0, 1)"))
    )


def _with_file_boundaries(lines: DataFrame) -> DataFrame:
    """Add the file's ``header`` position and strip the CR from each CRLF, preserving a bare CR at end of file."""
    # The reader strips each line's LF (the last line may have none) and the byte order mark, if present.
    size_diff = F.sum(octet_length("value") + 1) - F.max("file_size")
    boundaries = lines.groupBy("file_path").agg(
        F.min(when(~col("value").isin("", "\r"), col("position"))).alias("header"),
        when(size_diff % len(BOM_UTF8) != 0, F.max("position")).alias("unended"),
    )
    lines = lookup(lines, checkpoint(boundaries), "file_path", "position")
    has_crlf = col("value").endswith("\r") & ~col("position").eqNullSafe(col("unended"))
    without_cr = left("value", length("value") - 1)
    return lines.withColumn("value", when(has_crlf, without_cr).otherwise(col("value")))
