"""Read and write Parquet directories bucketed by a join key to avoid a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rolesift.sources import files

MAX_BUCKETS = 100_000  # Spark's own default limit.


def write_bucketed(
    df: DataFrame, folder: str, key: str, buckets: int, **options: str
) -> None:
    """Write ``df`` to a new directory, bucketed and sorted by ``key``.

    If ``df`` is already partitioned by ``key`` into ``buckets`` partitions, each bucket is a single file.
    """
    spark = df.sparkSession
    with _temporary_table_name(spark) as table_name:
        writer = df.write.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=files.qualify_path(spark, folder),
            **options,
        )


def read_bucketed(
    spark: SparkSession, folder: str, key: str, buckets: int, columns: str
) -> DataFrame:
    """Read a bucketed table written by ``write_bucketed``."""
    ddl = f"({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(buckets)} BUCKETS"
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} {ddl} LOCATION :folder",
            {"folder": files.qualify_path(spark, folder)},
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
    """
    table_name = f"rolesift_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
