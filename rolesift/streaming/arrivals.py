"""Parquet streaming sources: live from a landing folder, or replayed from a stored table for a backfill."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from rolesift.runtime import new_scratch_folder

FILES_PER_BATCH = 10_000
BACKFILL_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``folder`` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Replay a stored table as several micro-batches, repartitioning it first if it has too few files."""
    df = spark.read.schema(schema).parquet(path)
    file_count = len(df.inputFiles())
    if file_count <= BACKFILL_BATCHES:
        path = new_scratch_folder(spark, "replay")
        file_count = BACKFILL_BATCHES * spark.sparkContext.defaultParallelism
        df.repartition(file_count).write.parquet(path)
    return read_parquet_stream(spark, path, schema, backfill_batch_size(file_count))


def backfill_batch_size(file_count: int) -> int:
    """Return the number of files per batch, chosen so that even a small backfill checkpoints several times."""
    return min(max(1, math.ceil(file_count / BACKFILL_BATCHES)), FILES_PER_BATCH)
