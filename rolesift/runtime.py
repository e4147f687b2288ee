"""Spark session utilities used by all jobs: shared scratch space, checkpoints and size checks."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
BROADCAST_SETTING = "spark.rolesift.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
FIELD_OVERHEAD_BYTES = 8
MAX_CONCURRENT_ACTIONS = 8
DENSE_CODEC = "zstd"  # For the large tables that only this library reads.


def start_session(command: str) -> SparkSession:
    """Get or create a command's session, with cleanup of unused checkpoints enabled for long-running streams."""
    conf = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName(f"rolesift {command}")
        .config(map=conf)
        .getOrCreate()
    )


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or urlparse(configured_dir).path.rstrip("/") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="rolesift-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a large result as Parquet, which is far smaller than a checkpoint and supports column pruning."""
    return write_parquet(df, new_scratch_folder(df.sparkSession, "table"), DENSE_CODEC)


def write_parquet(df: DataFrame, folder: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back. The directory must not already exist."""
    df.write.parquet(folder, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count to use when Spark cannot infer one from the data size.

    This is the session's shuffle partition count, with a minimum of one per core. If it is unset in local mode,
    the core count is used, since Spark's default of 200 is meant for a cluster.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        return num_cores
    return max(int(spark.conf.get(PARTITIONS_SETTING)), num_cores)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast limit, estimating its size by casting rows to strings.

    Pass a materialized or checkpointed DataFrame. Rows are counted first, which reads no columns, and the
    cast is skipped if there are too many.
    """
    budget = get_broadcast_limit(
        df.sparkSession
    ) - df.count() * FIELD_OVERHEAD_BYTES * len(df.columns)
    return (
        budget >= 0
        and (
            df.agg(F.sum(octet_length(struct("*").cast("string")))).collect()[0][0] or 0
        )
        <= budget
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the limit; otherwise return it unchanged for a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def collect_if_small(df: DataFrame, row_bytes: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table if it fits the broadcast limit; otherwise return ``None``.

    ``row_bytes`` is an upper estimate of the row size; it bounds how many rows are fetched for the check.
    """
    max_bytes = get_broadcast_limit(df.sparkSession)
    max_rows = max_bytes // row_bytes
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows and table.nbytes <= max_bytes else None


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a small local collection, such as a vocabulary.

    Using Arrow gives the optimiser size statistics and lets Spark read the data without a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
