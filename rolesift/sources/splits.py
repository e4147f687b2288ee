"""Repartition skewed input so that expensive per-row work, such as segmentation, is not limited to a few tasks.

Spark splits input by size, but cannot split a Parquet row group or a CSV file with quoted line breaks.
Input that is already well partitioned, as any large table is, passes through without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, try_divide

from rolesift.runtime import get_parallelism
from rolesift.sources import files

MIN_SPLIT_BYTES = 4 * 1024 * 1024  # Spark's default minimum split size.
# A shuffle is worthwhile once the largest partition exceeds this multiple of the average load per core.
MAX_SKEW_RATIO = 2


def repartition_table_if_skewed(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df``, read directly from the Parquet table at ``path``, if its splits would leave cores idle."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    file_count, total_bytes = files.get_file_count_and_size(spark, path)
    if file_count >= num_cores:
        return df
    is_small = total_bytes < num_cores * MIN_SPLIT_BYTES / MAX_SKEW_RATIO
    # Counting rows reads only the Parquet footers.
    split_sizes = df.groupBy(spark_partition_id()).agg(count("*").alias("size"))
    return df.repartition(num_cores) if is_small or _is_skewed(split_sizes) else df


def repartition_csv_if_skewed(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df``, read directly from the CSV files at ``path``, if one file is disproportionately large."""
    spark = df.sparkSession
    file_sizes = (
        spark.read.format("binaryFile").load(path).select(col("length").alias("size"))
    )
    return df.repartition(get_parallelism(spark)) if _is_skewed(file_sizes) else df


def _is_skewed(sizes: DataFrame) -> bool:
    ((max_fraction,),) = sizes.agg(try_divide(F.max("size"), F.sum("size"))).collect()
    return (
        max_fraction or 0
    ) * sizes.sparkSession.sparkContext.defaultParallelism > MAX_SKEW_RATIO
