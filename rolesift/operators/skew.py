"""Skew-resistant joins, rankings and running totals that stay parallel when most rows share one key."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from rolesift.functions.values import array_literal
from rolesift.runtime import checkpoint, fits_broadcast, get_parallelism

SortOrder = Sequence[Column | str]


def lookup(
    rows: DataFrame, details: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``details``, a stored or checkpointed table with one row per key, to rows whose keys may be skewed.

    ``details`` is broadcast if its measured size fits the limit. Otherwise the join is salted: a key with
    more than one task's share of the rows is split by a hash of ``spread_by``, and its ``details`` row is
    replicated for each salt value.
    """
    if fits_broadcast(details):
        return rows.join(broadcast(details), key, how)
    hot_keys = broadcast(_find_hot_keys(rows, key))
    n_salts = coalesce("_parts", lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_part", pmod(xxhash64(key, spread_by), n_salts)
    )
    replicated = details.join(hot_keys, key, "left").withColumn(
        "_part", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [key, "_part"], how)
        .drop("_part")
    )


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys with more than one task's share of the rows, and their salt counts as ``_parts``.

    There are always fewer such keys than tasks.
    """
    key_counts = checkpoint(rows.groupBy(key).count())
    fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
    salt_counts = key_counts.select(
        key, ceil(fraction * get_parallelism(rows.sparkSession)).alias("_parts")
    )
    return checkpoint(salt_counts.filter("_parts > 1"))


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per value of a numeric ``key`` in a batch or streaming DataFrame.

    Spark partially deduplicates batch input before the shuffle, but not streams, where all duplicates of
    a row would go to one task. For streams, each Arrow batch is therefore deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    if rows.isStreaming:
        rows = rows.mapInArrow(deduplicate_batches, rows.schema)
    return rows.dropDuplicates([key])


def top_k_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``ranking``.

    For ``k`` up to 1000 Spark drops all other rows before the shuffle, so a large group shuffles at most
    ``k`` rows per input partition.
    """
    ranking = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("ranking", ranking).filter(col("ranking") <= k)


def first_row_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(rows, by, order, 1).drop("ranking")


def add_monotonic_id(rows: DataFrame, order: SortOrder, id_col: str) -> DataFrame:
    """Add a non-consecutive bigint id that increases with ``order``. The checkpoint keeps it stable across retries."""
    return checkpoint(
        rows.orderBy(*order).withColumn(id_col, monotonically_increasing_id())
    )


def add_row_index(
    rows: DataFrame, order: SortOrder, index_col: str
) -> tuple[DataFrame, int]:
    """Add a consecutive 0-based index, and return the result with its row count. ``order`` must have no ties.

    An unpartitioned window would run in one task. Instead the rows are range-partitioned, and each
    partition's indices are offset by the number of rows in the preceding partitions.
    """
    position_cols = {
        "_range": spark_partition_id(),
        index_col: monotonically_increasing_id(),
    }
    ordered = checkpoint(rows.orderBy(*order).withColumns(position_cols))
    partition_stats = sorted(
        ordered.groupBy("_range").agg(F.min(index_col), count("*")).collect()
    )

    partition_offsets, total = {}, 0
    for partition_id, first_id, size in partition_stats:
        partition_offsets[partition_id] = total - first_id
        total += size
    offsets = [
        partition_offsets.get(partition_id)
        for partition_id in range(max(partition_offsets, default=0) + 1)
    ]
    indexed = ordered.withColumn(
        index_col, col(index_col) + get(array_literal(offsets, "bigint"), "_range")
    )
    return indexed.drop("_range"), total


def add_quantile_block(rows: DataFrame, column: str, block_col: str) -> DataFrame:
    """Bucket a numeric column into ascending quantile blocks of roughly equal size, one per task."""
    n_tasks = get_parallelism(rows.sparkSession)
    quantiles = rows.approxQuantile(
        column, [i / n_tasks for i in range(1, n_tasks + 1)], 0.25 / n_tasks
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    return (
        Bucketizer(splits=splits, inputCol=column, outputCol=block_col)
        .transform(rows)
        .withMetadata(block_col, {})
    )


def add_running_totals(
    rows: DataFrame, by: str, block_col: str, order: Column | str, **totals: Column
) -> DataFrame:
    """Add running sums within each group, up to and including the current row.

    ``block_col`` must increase with ``order``. Each window then covers one block rather than the whole
    group, and is offset by the sums of the group's preceding blocks.
    """
    prior_blocks = (
        Window.partitionBy(by)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    current_block = (
        Window.partitionBy(by, block_col)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_sums = rows.groupBy(by, block_col).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offsets = block_sums.withColumns(
        {name: coalesce(F.sum(name).over(prior_blocks), lit(0)) for name in totals}
    )
    return rows.join(offsets, [by, block_col]).withColumns(
        {
            name: col(name) + F.sum(value).over(current_block)
            for name, value in totals.items()
        }
    )
