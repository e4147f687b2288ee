"""Persist a ``PostingStore`` in a versioned folder.

A full snapshot contains the base table, bucketed by ``posting_id``. A merge writes only the changes since that
snapshot. Neither merges nor reads shuffle the base, even when there are too many changed IDs to broadcast.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from rolesift.operators.recrawls import PostingStore
from rolesift.runtime import DENSE_CODEC
from rolesift.sources import files
from rolesift.sources.buckets import MAX_BUCKETS, read_bucketed, write_bucketed
from rolesift.sources.tables import live_versions, new_version

LAYOUT_FILE = "layout.json"
ROWS_PER_BUCKET = 2_000_000
# Without a shuffle, every task writes one file per bucket. Above this bucket count, the files would be too small.
MAX_UNSHUFFLED_BUCKETS = 64


def is_store(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a posting store rather than a plain table."""
    versions = live_versions(spark, path)
    return bool(versions) and files.exists(
        spark, f"{versions[-1].folder}/{LAYOUT_FILE}"
    )


def load_store(spark: SparkSession, path: str) -> PostingStore:
    """Load the latest committed version of the store."""
    versions = live_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"{path} holds no store of postings.")
    latest, snapshot = versions[0], versions[-1]
    layout = files.read_json(spark, f"{snapshot.folder}/{LAYOUT_FILE}")
    base = read_bucketed(spark, f"{snapshot.folder}/postings", "posting_id", **layout)
    changes = (
        None
        if latest.whole
        else spark.read.schema(base.schema).parquet(f"{latest.folder}/postings")
    )
    return PostingStore(base, changes)


def save_store(store: PostingStore, path: str) -> PostingStore:
    """Save a new store, or an updated one originally loaded from ``path``, and return the reloaded store."""
    with new_store_version(store, path) as folder:
        write_postings(store, folder)
    return load_store(store.base.sparkSession, path)


def new_store_version(store: PostingStore, path: str) -> AbstractContextManager[str]:
    """Open a version folder for ``write_postings`` and any other output that must be committed atomically with it."""
    return new_version(store.base.sparkSession, path, whole=store.changes is None)


def write_postings(store: PostingStore, folder: str) -> None:
    """Write the store's changes, or its base table if it has none."""
    if store.changes is not None:
        store.changes.write.parquet(f"{folder}/postings")
        return
    spark = store.base.sparkSession
    target_buckets = max(
        math.ceil(store.base.count() / ROWS_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )
    num_buckets = min(target_buckets, MAX_BUCKETS)
    base = (
        store.base
        if num_buckets <= MAX_UNSHUFFLED_BUCKETS
        else store.base.repartition(num_buckets, "posting_id")
    )
    write_bucketed(
        base, f"{folder}/postings", "posting_id", num_buckets, compression=DENSE_CODEC
    )
    schema_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in store.base.dtypes)
    files.write_json(
        spark,
        f"{folder}/{LAYOUT_FILE}",
        {"columns": schema_ddl, "buckets": num_buckets},
    )
